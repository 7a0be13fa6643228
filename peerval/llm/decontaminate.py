"""Find benchmark text in documents by winnowing.

Of every few neighbouring word k-grams only the one with the least hash is
kept, on both sides by the same rule, so two texts that share a long enough
run of words always share a kept k-gram.  Documents and benchmark items are
joined on those, and each hit is extended word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peerval.llm.words import ALPHANUMERIC, mix, word_hashes
from peerval.session import materialize

SLOTS = 1 << 20
SEEDS = "array<struct<print:long,run:int,at:long,near:array<long>>>"
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def gram_size(run: int) -> int:
    """Words in a k-gram that finds shared runs of ``run`` words."""
    return (run + 1) // 2


def least_grams(words: np.ndarray, run: int) -> tuple[np.ndarray, np.ndarray]:
    """Of every ``run`` words the place of the k-gram with the least hash, and the hashes of all k-grams."""
    size = gram_size(run)
    if len(words) < run:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    count = len(words) - size + 1
    grams = np.full(count, run, np.uint64)
    for i in range(size):
        grams = grams * _FACTOR + words[i : i + count]
    grams = mix(grams)
    window = run - size + 1
    least = grams[: count - window + 1].copy()
    where = np.arange(len(least))
    for i in range(1, window):
        other = grams[i : i + len(least)]
        lower = other < least
        least[lower] = other[lower]
        where[lower] = np.flatnonzero(lower) + i
    return where, grams


def winnow(words: np.ndarray, run: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the kept k-grams; every ``run`` words hold one."""
    where, grams = least_grams(words, run)
    where = where[np.diff(where, prepend=-1) != 0]
    return where, grams[where]


def _surroundings(words: np.ndarray, at: np.ndarray, run: int, longest: int, outside: int) -> np.ndarray:
    """The words from ``longest`` less a k-gram before each place up to as many after it."""
    reach = longest - gram_size(longest)
    width = reach + longest
    padded = np.full(len(words) + reach + width, outside, np.uint64)
    padded[reach : reach + len(words)] = words
    return padded[at[:, None] + np.arange(width)]


def _scan(run_lengths: list[int], longest: int, slots: np.ndarray | None, outside: int):
    """Rows (id, n_words, seeds) of the texts in (id, text) batches."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, ends, parts = [], [0], []
            for words in word_hashes(batch.column("text"), ALPHANUMERIC):
                counts.append(len(words))
                found = 0
                runs = run_lengths if slots is not None else ([min(len(words), longest)] if len(words) else [])
                for run in runs:
                    at, prints = winnow(words, run)
                    if slots is not None:
                        known = slots[prints % np.uint64(len(slots))]
                        at, prints = at[known], prints[known]
                    if len(at):
                        parts.append((prints, np.full(len(at), run), at, _surroundings(words, at, run, longest, outside)))
                        found += len(at)
                ends.append(ends[-1] + found)
            prints, runs, at, near = (np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, np.uint64), np.zeros(0), np.zeros(0), np.zeros((0, 1), np.uint64))
            near = pa.ListArray.from_arrays(np.arange(len(near) + 1, dtype=np.int32) * near.shape[1], near.reshape(-1).view(np.int64))
            seeds = pa.StructArray.from_arrays(
                [pa.array(prints.view(np.int64)), pa.array(runs.astype(np.int32)), pa.array(at.astype(np.int64)), near], ["print", "run", "at", "near"]
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(counts, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), seeds)], ["id", "n_words", "seeds"]
            )

    return scan


def _extend(longest: int):
    """Rows (row, item, start, stop) of the shared runs around joined k-grams."""

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reach = longest - gram_size(longest)
        for batch in batches:
            shape = (batch.num_rows, reach + longest)
            same = np.equal(*(batch.column(c).flatten().to_numpy(zero_copy_only=False).reshape(shape) for c in ("near", "item_near")))
            run = batch.column("run").to_numpy(zero_copy_only=False).astype(np.int64)
            size, at = (run + 1) // 2, batch.column("at").to_numpy(zero_copy_only=False)
            before, after = np.zeros_like(at), np.zeros_like(at)
            going = np.ones(len(at), bool)
            for i in range(longest):  # the k-gram itself and then what follows it
                going &= same[:, reach + i] & (i < run)
                after += going
            going[:] = True
            for i in range(1, reach + 1):
                going &= same[:, reach - i] & (i <= run - size)
                before += going
            hit = (after >= size) & (before + after >= run)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").filter(pa.array(hit)), batch.column("item").filter(pa.array(hit)), pa.array((at - before)[hit]), pa.array((at + after)[hit])],
                ["row", "item", "start", "stop"],
            )

    return extend


def find_benchmark_text(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, run: int = 10) -> DataFrame:
    """One row per document: which of its words lie in benchmark text.

    Words are runs of letters, digits and non-ASCII characters, A-Z as a-z.  A
    word is hit if it lies in ``run`` consecutive words of a benchmark item, or
    in a whole shorter item.  Returns doc_id, text_hash (xxhash64 of the text),
    n_words, n_hit and items (the sorted ids, as strings, of the items found).
    Null and empty texts have no words, items without words or id are never
    found, repeated rows each get their row.
    """
    item_seeds = benchmark.where("item_id is not null").select(F.col("item_id").cast("string").alias("id"), "text").mapInArrow(
        _scan([], run, None, 0), f"id string, n_words long, seeds {SEEDS}"
    )
    items = materialize(
        item_seeds.select("id", F.explode("seeds").alias("seed")).select(F.col("id").alias("item"), "seed.print", "seed.run", F.col("seed.near").alias("item_near")),
        spark,
        "benchmark-prints",
    )
    lengths = sorted(r.run for r in items.select("run").distinct().collect())
    slots = np.zeros(SLOTS, bool)
    slots[[r.slot for r in items.select(F.expr(f"print & {SLOTS - 1}").alias("slot")).distinct().collect()]] = True
    scanned = materialize(
        docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash"), F.monotonically_increasing_id().alias("row")).alias("id"), "text").mapInArrow(
            _scan(lengths, run, slots, 1), f"id struct<doc_id:{dict(docs.dtypes)['doc_id']},text_hash:long,row:long>, n_words long, seeds {SEEDS}"
        ),
        spark,
        "document-prints",
    )
    pairs = scanned.select(F.col("id.row").alias("row"), F.explode("seeds").alias("seed")).select("row", "seed.*").join(items, ["print", "run"])
    hits = materialize(
        pairs.select("row", "item", "run", "at", "near", "item_near").mapInArrow(_extend(run), "row long, item string, start long, stop long").distinct(),
        spark,
        "benchmark-hits",
    )
    earlier = Window.partitionBy("row").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    covered = (
        hits.groupBy("row", "start").agg(F.max("stop").alias("stop"))
        .withColumn("from", F.greatest("start", F.coalesce(F.max("stop").over(earlier), F.lit(0))))
        .groupBy("row").agg(F.sum(F.greatest(F.col("stop") - F.col("from"), F.lit(0))).alias("n_hit"))
    )
    found = hits.groupBy("row").agg(F.sort_array(F.collect_set("item")).alias("items"))
    return (
        scanned.select("id.*", "n_words").join(covered.join(found, "row"), "row", "left")
        .select("doc_id", "text_hash", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))
    )
