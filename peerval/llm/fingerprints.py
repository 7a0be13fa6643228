"""Bottom-k sketches of documents, built from Spark's own functions.

A fingerprint is the sorted k least hashes of a text's word shingles.  Two
fingerprints merge into that of both texts together and estimate how many
shingles texts have, share, or contain of each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SIZE = 64
WORDS = 5
_BITS = 48


def fingerprint(text: Column, size: int = SIZE, words: int = WORDS) -> Column:
    """The ``size`` least 48-bit hashes of the text's runs of ``words`` words, sorted.

    Words are runs without blanks, A-Z as a-z.  A shorter text is one shingle;
    null and texts without words have an empty fingerprint.
    """
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    parts = F.transform(F.filter(F.split(lower, r"[\x20\x09-\x0D]+"), lambda x: x != ""), lambda x: F.xxhash64(x))

    def shingles(tokens: Column) -> Column:
        run = lambda x, i: F.shiftrightunsigned(F.xxhash64(x, *(F.get(tokens, i + n) for n in range(1, words))), 64 - _BITS)
        full = F.slice(tokens, 1, F.greatest(F.size(tokens) - words + 1, F.least(F.size(tokens), F.lit(1))))
        return F.slice(F.array_sort(F.array_distinct(F.transform(full, run))), 1, size)

    # The tokens are bound once, not computed again wherever they are used.
    return F.get(F.transform(F.array(parts), shingles), F.lit(0))


def merge(a: Column, b: Column, size: int = SIZE) -> Column:
    """Fingerprint of two texts taken together."""
    return F.slice(F.array_sort(F.array_union(a, b)), 1, size)


def distinct_shingles(print_: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    return F.when(F.size(print_) < size, F.size(print_).cast("double")).otherwise((size - 1) * F.lit(float(1 << _BITS)) / F.element_at(print_, -1))


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated Jaccard similarity; 1 for two texts without words."""
    both = merge(a, b, size)
    shared = F.size(F.array_intersect(F.array_intersect(both, a), b))
    return F.when(F.size(both) == 0, F.lit(1.0)).otherwise(shared / F.size(both))


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of a's shingles that b has; 1 if a has none."""
    shared = resemblance(a, b, size) * distinct_shingles(merge(a, b, size), size)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, size)))


def as_text(print_: Column) -> Column:
    """A fingerprint as one string of hexadecimal digits, twelve for each hash."""
    return F.array_join(F.transform(print_, lambda x: F.lower(F.lpad(F.hex(x), _BITS // 4, "0"))), "")


def with_next_text(docs: DataFrame, buckets: int) -> DataFrame:
    """doc_id, text and next_text: that of the next lower doc_id, for the lowest that of the highest.

    Documents are dealt into ranges of doc_id, so a range is ordered by one task
    and no task has them all.  Each range also gets a copy of the highest
    document below it.  Null texts count as empty; null ids come last, rows
    with equal ids follow by text.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    cuts = docs.agg(F.percentile_approx("doc_id", [i / buckets for i in range(1, buckets)], 10_000).alias("cuts")).first().cuts if buckets > 1 else []
    cuts = sorted(set(cuts or []))
    # Bucket 0 has the null ids; the ids of bucket i are above those of i - 1.
    bucket = F.when(F.col("doc_id").isNull(), 0).otherwise(
        F.aggregate(F.array(*map(F.lit, cuts)).cast("array<long>"), F.lit(1), lambda n, cut: n + (F.col("doc_id") > cut).cast("int"))
    )
    placed = docs.withColumn("bucket", bucket)
    tops = {r.bucket: r.top for r in placed.groupBy("bucket").agg(F.max("doc_id").alias("top")).collect()}
    full = sorted(tops)
    above = dict(zip(full, full[1:] + full[:1]))
    if not full:
        return docs.withColumn("next_text", F.lit(""))
    move = F.create_map(*(F.lit(x) for pair in above.items() for x in pair))
    top = F.create_map(*(x for b, t in tops.items() for x in (F.lit(b), F.lit(t).cast("long"))))
    first = placed.where(F.col("doc_id").eqNullSafe(top[F.col("bucket")]))
    # Of several rows with the highest id (all rows, where ids are null) the first by text is the one that follows.
    first = first.groupBy("bucket").agg(F.min("text").alias("text")).select(F.lit(None).cast("long").alias("doc_id"), "text", move[F.col("bucket")].alias("bucket"))
    order = Window.partitionBy("bucket").orderBy("borrowed", F.col("doc_id").desc_nulls_last(), "text")
    rows = placed.withColumn("borrowed", F.lit(False)).unionByName(first.withColumn("borrowed", F.lit(True)))
    return rows.withColumn("next_text", F.lead("text").over(order)).where(~F.col("borrowed")).select("doc_id", "text", "next_text")


def edit(text: Column, next_text: Column) -> Column:
    """The text with its last third replaced by as much of the next text's start."""
    cut = F.floor(F.char_length(text) / 3).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.char_length(text) - cut), F.substring(next_text, F.lit(1), cut))


def fingerprint_edits(docs: DataFrame, buckets: int = 64, size: int = SIZE) -> DataFrame:
    """Each document's fingerprint beside that of an edited copy and its likeness to that and to the next document.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next.  See ``with_next_text`` for the order, nulls and
    ties; other columns of ``docs`` are not read.
    """
    rows = with_next_text(docs, buckets).withColumn("edited", edit(F.col("text"), F.col("next_text")))
    prints = rows.select(
        "doc_id",
        F.char_length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        F.array(*(fingerprint(F.col(c), size) for c in ("text", "edited", "next_text"))).alias("prints"),
    )
    return prints.select(
        "doc_id", "n_chars", "edited_sha256",
        as_text(F.col("prints")[0]).alias("fingerprint"),
        as_text(F.col("prints")[1]).alias("edited_fingerprint"),
        resemblance(F.col("prints")[0], F.col("prints")[1], size).alias("near_edited"),
        resemblance(F.col("prints")[0], F.col("prints")[2], size).alias("near_next"),
    )
