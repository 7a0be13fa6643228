"""Remove lines that repeat, also with small changes, from Spark's own functions.

A line's signature is the few least hashes of its character shingles.  Lines
that share two of them are compared exactly with the first such line.  Where it
is unlike some of them, all of them meet again under other hashes.  Similar
lines form classes, and each class keeps its first line.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peerval.llm.components import connected_components
from peerval.session import materialize

LEAST = 4
SLOTS = 1 << 20
# Lines that share a common phrase only meet under the same hashes again and again;
# each further pass leaves at most about a quarter of their near copies apart.
PASSES = 4


def _few_words(line: Column, words: Column) -> Column:
    """Whether a line has few blanks for its length, like Chinese text, addresses or encoded data."""
    return F.char_length(line) > 12 * words


def _hashes(line: Column, pattern: str, number: int) -> Column:
    return F.array_distinct(F.transform(F.regexp_extract_all(line, F.lit(pattern), F.lit(1)), lambda x: F.xxhash64(F.lit(number), x)))


def word_shingles(line: Column, number: int = 0) -> Column:
    """Hashes, by function ``number``, of the nine-character shingles that start at words."""
    return _hashes(line, r"(?<!\S)(?=(\S.{0,8}))", number)


def all_shingles(line: Column, number: int = 0) -> Column:
    """Hashes of all nine-character shingles."""
    return _hashes(line, "(?=(.{9}))", number)


def signature(shingles: Column) -> Column:
    """The ``LEAST`` least hashes, sorted."""
    return F.slice(F.array_sort(shingles), 1, LEAST)


def signatures(line: Column, number: int = 0) -> Column:
    """One signature, or two for a line with few blanks."""
    by_word, few = signature(word_shingles(line, number)), _few_words(line, F.size(F.split(line, " ")))
    return F.when(few, F.array(by_word, signature(all_shingles(line, number)))).otherwise(F.array(by_word))


def _keys(least: Column) -> Column:
    """A key for each two hashes of a signature, or for its only one."""
    marks = [F.get(least, F.lit(i)) for i in range(LEAST)]
    return F.array(*(F.when(b.isNotNull(), F.xxhash64(a, b)) for a, b in combinations(marks, 2)), F.when(marks[1].isNull(), F.xxhash64(marks[0])))


def similarity(a: Column, b: Column) -> Column:
    """Exact Jaccard similarity of two lines' five-character shingles."""
    x, y = (F.array_distinct(F.regexp_extract_all(c, F.lit("(?=(.{5}))"), F.lit(1))) for c in (a, b))
    # Nested steps, so that each set is built once; a filter would build it anew wherever it is named.
    sets = F.array(F.struct(x.alias("x"), y.alias("y")))
    sizes = F.transform(sets, lambda p: F.struct((F.size(p["x"]) + F.size(p["y"])).alias("both"), F.size(F.array_intersect(p["x"], p["y"])).alias("shared")))
    return F.get(F.transform(sizes, lambda p: p["shared"] / F.greatest(p["both"] - p["shared"], F.lit(1))), F.lit(0))


def _share_words(a: Column, b: Column) -> Column:
    """A cheap first test: similar lines of several words have many of them in common."""
    x, y = F.split(a, " "), F.split(b, " ")
    most = F.greatest(F.size(F.array_distinct(x)), F.size(F.array_distinct(y)))
    return (most < 5) | _few_words(a, most) | (F.size(F.array_intersect(x, y)) >= 0.4 * most)


def _lines(docs: DataFrame) -> DataFrame:
    """(doc, text_hash, at, line, line_id) of the lines that are not blank, without outer white space."""
    lines = docs.select(F.col("doc_id").alias("doc"), F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n")).alias("at", "line"))
    return lines.withColumn("line", F.btrim("line", F.lit(" \t\r\x0b\x0c"))).where("line <> ''").withColumn("line_id", F.xxhash64("line"))


def _first_pairs(spark: SparkSession, signed: DataFrame) -> DataFrame:
    """Pairs (a, b) of the first line of each band with each other line in it; ``signed`` has (line_id, signs)."""
    bands = materialize(signed, spark, "line-signatures").select("line_id", F.explode(F.flatten(F.transform("signs", _keys))).alias("band")).where("band is not null")
    shared = bands.groupBy("band").agg(F.min("line_id").alias("first"), F.max("line_id").alias("last")).where("first < last").select("band", "first")
    # Written first, so that the rows of a very common band can be split over tasks.
    shared = materialize(shared, spark, "line-bands")
    pairs = bands.join(shared, "band").where("line_id <> first").select(F.col("first").alias("a"), F.col("line_id").alias("b")).distinct()
    return materialize(pairs, spark, "line-pairs")


def _similar(spark: SparkSession, pairs: DataFrame, texts: DataFrame, at_least: float) -> DataFrame:
    """The pairs (a, b) of lines that are similar."""
    both = pairs.join(texts.select(F.col("line_id").alias("a"), F.col("line").alias("x")), "a").join(texts.select(F.col("line_id").alias("b"), F.col("line").alias("y")), "b")
    found = both.where(_share_words(F.col("x"), F.col("y"))).where(similarity(F.col("x"), F.col("y")) >= at_least)
    return materialize(found.select("a", "b"), spark, "similar-lines")


def _line_classes(spark: SparkSession, lines: DataFrame, at_least: float, min_chars: int) -> DataFrame:
    """(node, component) of the lines that are similar to another one."""
    signed = lines.where(F.char_length("line") >= min_chars).select("line_id", signatures(F.col("line")).alias("signs"))
    pairs = _first_pairs(spark, signed)
    # At most SLOTS rows are broadcast; they keep most lines out of the shuffle that finds the pairs' texts.
    wanted = materialize(pairs.select(F.explode(F.array("a", "b")).alias("line_id")).distinct(), spark, "pair-lines")
    slot = F.col("line_id").bitwiseAND(F.lit(SLOTS - 1)).alias("slot")
    texts = lines.select("line_id", "line", slot).join(F.broadcast(wanted.select(slot).distinct()), "slot", "left_semi")
    texts = materialize(texts.join(wanted, "line_id", "left_semi").groupBy("line_id").agg(F.min("line").alias("line")), spark, "pair-texts")

    found = links = _similar(spark, pairs, texts, at_least)
    compared = pairs
    for number in range(1, PASSES):
        # All lines that met a first line which is unlike one of them; they may be like each other.
        unlike = pairs.join(links, ["a", "b"], "left_anti").select("a").distinct()
        members = pairs.join(unlike, "a", "left_semi").select(F.explode(F.array("a", "b")).alias("line_id")).distinct()
        pairs = _first_pairs(spark, texts.join(members, "line_id", "left_semi").select("line_id", signatures(F.col("line"), number).alias("signs")))
        found = _similar(spark, pairs.join(compared, ["a", "b"], "left_anti"), texts, at_least)
        links, compared = links.unionByName(found), compared.unionByName(pairs)
    return connected_components(spark, links)


def dedup_lines(spark: SparkSession, docs: DataFrame, at_least: float = 0.8, min_chars: int = 25) -> DataFrame:
    """``docs`` with each class of similar lines kept once, and ``n_removed``, the number of lines taken out.

    Lines are compared without outer white space; blank lines always stay.
    Lines under ``min_chars`` characters are similar only if equal, others if
    their five-character shingles have a Jaccard similarity of ``at_least``, and
    similarity connects them into classes.  The first line of a class by
    doc_id and place stays.  n_chars, where ``docs`` has it, follows the new
    text; a column n_removed is replaced, all others stay.  Null and empty
    texts stay as they are; equal rows lose the same lines.  Lines are told
    apart by 64-bit hashes.
    """
    lines = _lines(docs)
    classes = materialize(_line_classes(spark, lines, at_least, min_chars), spark, "line-classes")
    places = lines.select("doc", "text_hash", "at", "line_id")
    classed = places.join(classes.withColumnRenamed("node", "line_id"), "line_id", "left").select("doc", "text_hash", "at", F.coalesce("component", "line_id").alias("class"))
    classed = materialize(classed, spark, "line-places")
    place = F.struct("doc", "text_hash", "at")
    repeated = materialize(classed.groupBy("class").agg(F.count("*").alias("n"), F.min(place).alias("first")).where("n > 1").select("class", "first"), spark, "repeated-lines")
    removed = classed.join(repeated, "class").where(~place.eqNullSafe(F.col("first"))).groupBy("doc", "text_hash").agg(F.collect_set("at").alias("removed"))

    docs, removed = docs.alias("docs"), removed.alias("found")
    same = F.col("docs.doc_id").eqNullSafe(F.col("found.doc")) & (F.xxhash64("docs.text") == F.col("found.text_hash"))
    kept = F.expr(
        """transform(array(struct(split(docs.text, '\n') as lines, found.removed as gone)),
            x -> array_join(transform(array_except(sequence(0, size(x.lines) - 1), x.gone), i -> x.lines[i]), '\n'))[0]"""
    )
    text = F.when(F.col("found.removed").isNull(), F.col("docs.text")).otherwise(kept)
    columns = {"text": text} | ({"n_chars": F.coalesce(F.char_length(text), F.lit(0)).cast(dict(docs.dtypes)["n_chars"])} if "n_chars" in docs.columns else {})
    return docs.join(removed, same, "left").select(
        *(columns.get(c, F.col(f"docs.`{c}`")).alias(c) for c in docs.columns if c != "n_removed"), F.coalesce(F.size("found.removed"), F.lit(0)).alias("n_removed")
    )
