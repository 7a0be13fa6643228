"""Exact similarity join of documents by the Jaccard distance of their shingle sets.

Jaccard distance is a metric, and the join uses it in two levels of regions
around pivots.

1. Every shingle is a pivot.  A document lies nearest to the pivots that it
   contains, and its own region is that of the first in a fixed order, rare
   shingles first.  A document within the radius lacks at most a share of its
   shingles, so the document is copied to that many further regions and no
   more; one of them is the partner's.
2. In each region one document is the pivot.  Documents within the radius of
   it are linked through it, so a large group of copies needs no pairs.  Those
   farther away are compared across components only, and only where sizes,
   places in the order and the triangle inequality over the pivot allow a link.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peerval.llm.components import connected_components
from peerval.llm.words import mix, shingle_hashes, word_hashes
from peerval.session import materialize

CELLS = 1 << 20
BLOCK = 1 << 12

PROFILE = 128

Scan = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def _set_key(shingles: np.ndarray) -> tuple[int, int]:
    """128 bits that tell sets apart."""
    return tuple(int(mix(shingles + np.uint64(salt)).sum().astype(np.int64)) for salt in (1, 2))


def _profile(shingles: np.ndarray) -> bytes:
    """How many of the shingles fall in each of ``PROFILE`` cells, up to 255."""
    counts = np.bincount((shingles >> np.uint64(32)).astype(np.int64) % PROFILE, minlength=PROFILE)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def _may_be_near(percent: int) -> Scan:
    """Pairs whose profiles do not rule out a link.

    Two sets share at most the lesser count of each cell.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, PROFILE) for c in ("x", "y"))
            least = np.minimum(x, y)
            enough = least.sum(axis=1, dtype=np.int64) * (100 + percent) >= percent * batch.column("sizes").to_numpy(zero_copy_only=False)
            yield batch.select(["a", "b"]).filter(pa.array(enough | (least == 255).any(axis=1)))

    return keep


def _new_sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[np.ndarray, tuple[int, int]]]:
    """The shingle sets of a task's texts, each once."""
    seen = set()
    for batch in batches:
        for text in word_hashes(batch.column("text")):
            shingles = shingle_hashes(text, words)
            key = _set_key(shingles)
            if len(shingles) and key not in seen:
                seen.add(key)
                yield shingles, key


def _frequency(words: int) -> Scan:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, held, size = np.zeros(CELLS, np.int64), [], 0
        for shingles, _ in _new_sets(batches, words):
            held.append(shingles)
            size += len(shingles)
            if size > CELLS:
                cells += np.bincount((np.concatenate(held) % np.uint64(CELLS)).astype(np.int64), minlength=CELLS)
                held, size = [], 0
        if held:
            cells += np.bincount((np.concatenate(held) % np.uint64(CELLS)).astype(np.int64), minlength=CELLS)
        yield _blocks(dict(enumerate(cells.reshape(-1, BLOCK))))

    return count


def _blocks(sums: dict[int, np.ndarray]) -> pa.RecordBatch:
    counts = pa.ListArray.from_arrays(np.arange(len(sums) + 1, dtype=np.int32) * BLOCK, pa.array(np.concatenate(list(sums.values())) if sums else [], pa.int64()))
    return pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), counts], ["block", "counts"])


def _add_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts").flatten().to_numpy().reshape(-1, BLOCK)):
            sums[block] = sums.get(block, 0) + counts
    yield _blocks(sums)


def shingle_frequency(docs: DataFrame, words: int) -> np.ndarray:
    """How many texts have a shingle, in a table of fixed size where several shingles share a cell.

    It only orders shingles, so shared cells cost time and never a link.
    """
    blocks = docs.select("text").mapInArrow(_frequency(words), "block long, counts array<long>").repartition("block").mapInArrow(_add_blocks, "block long, counts array<long>")
    out = np.zeros((CELLS // BLOCK, BLOCK), np.int64)
    for row in blocks.collect():
        out[row.block] = row.counts
    return np.minimum(out.ravel(), np.iinfo(np.int32).max).astype(np.int32)


def _regions(words: int, percent: int, frequency: np.ndarray) -> Scan:
    """Per text its set and the pivots of its regions in order."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            rows, pivots, profiles = [], [], []
            for text in word_hashes(batch.column("text")):
                shingles = shingle_hashes(text, words)
                n, key = len(shingles), _set_key(shingles)
                rows.append((n, *key))
                if n and key not in seen:
                    seen.add(key)
                    order = np.argsort(frequency[shingles % np.uint64(CELLS)], kind="stable")
                    profiles.append(_profile(shingles))
                    pivots.append(shingles[order[: n - (percent * n + 99) // 100 + 1]].view(np.int64))
                else:
                    profiles.append(None)
                    pivots.append(np.zeros(0, np.int64))
            ends = np.concatenate(([0], np.cumsum([len(x) for x in pivots]))).astype(np.int32)
            flat = pa.array(np.concatenate(pivots) if pivots else [], pa.int64())
            columns = [pa.array([r[i] for r in rows], pa.int64()) for i in range(3)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns, pa.array(profiles, pa.binary()), pa.ListArray.from_arrays(pa.array(ends), flat)], ["id", "n", "key1", "key2", "profile", "pivots"])

    return place


def _whole_sets(words: int, slots: np.ndarray) -> Scan:
    """The full sets whose key falls in a marked slot."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shingles, key in _new_sets(batches, words):
            if slots[key[0] % len(slots)]:
                yield pa.RecordBatch.from_arrays([pa.array([key[0]]), pa.array([key[1]]), pa.array([shingles.view(np.int64)])], ["key1", "key2", "shingles"])

    return collect


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether sizes and places leave room for enough shared shingles."""
    x, y = (lambda c, t=t: F.col(f"{t}.{c}") for t in (a, b))
    most = F.least(x("n") - x("at"), y("n") - y("at"))
    return most * (100 + percent) >= percent * (x("n") + y("n"))


def link_near_copies(spark: SparkSession, docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document with the class of documents it is linked with.

    Words are runs without blanks, A-Z as a-z; a document's set holds its
    distinct runs of ``words`` words, or its whole text if shorter.  Documents
    link when their sets share at least ``percent`` of a hundred of their union;
    the result is exact.  Returns doc_id, text_hash (xxhash64 of the text),
    n_shingles and component (equal for documents that links connect).  Texts
    without words are each alone.  Repeated rows each get their row.
    """
    docs = docs.select("doc_id", "text")
    frequency = shingle_frequency(docs, words)
    identity = F.struct("doc_id", F.xxhash64("text").alias("text_hash"), F.monotonically_increasing_id().alias("row")).alias("id")
    schema = f"id struct<doc_id:{dict(docs.dtypes)['doc_id']},text_hash:long,row:long>, n long, key1 long, key2 long, profile binary, pivots array<long>"
    placed = materialize(docs.select(identity, "text").mapInArrow(_regions(words, percent, frequency), schema), spark, "regions")
    # Equal sets count once from here on: node is the least row that has the set and names its pivots.
    same = placed.where("size(pivots) > 0").groupBy("key1", "key2").agg(F.min("id.row").alias("node"))
    sets = materialize(same, spark, "sets")
    nodes = placed.join(sets.select(F.col("node").alias("row")), F.col("id.row") == F.col("row"), "left_semi").select(F.col("id.row").alias("node"), "n", "profile", "pivots")
    profiles = materialize(nodes.select("node", "n", "profile"), spark, "profiles")
    copies = nodes.select("node", "n", F.posexplode("pivots").alias("at", "pivot"))
    used = copies.groupBy("pivot").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last").select("pivot", "first")
    regions = materialize(copies.join(used, "pivot"), spark, "shared-regions")

    star = regions.alias("a").join(regions.where("node = first").alias("b"), "pivot").where("a.node <> a.first").where(_may_link("a", "b", percent))
    near = _measure(spark, docs, sets, profiles, star.select(F.col("b.node").alias("a"), F.col("a.node").alias("b")), words, percent)
    links = near.where(f"shared * 100 >= {percent} * total").select("a", "b")
    found = connected_components(spark, links)

    # What is left: documents outside the component of their region's pivot, against other components.
    distance = near.select(F.col("a").alias("first"), F.col("b").alias("node"), (1 - F.col("shared") / F.col("total")).alias("distance"))
    known = found.withColumnRenamed("component", "part")
    parts = (
        regions.join(known, "node", "left").join(known.select(F.col("node").alias("first"), F.col("part").alias("main")), "first", "left").join(distance, ["first", "node"], "left")
        .withColumn("part", F.coalesce("part", "node")).withColumn("main", F.coalesce("main", "first"))
    )
    parts = materialize(parts.where("node <> first"), spark, "region-parts")
    triangle = F.coalesce(F.abs(F.col("a.distance") - F.col("b.distance")) <= 1 - percent / 100 + 1e-9, F.lit(True))
    across = parts.where("part <> main").alias("a").join(parts.alias("b"), "pivot").where("a.part <> b.part").where(_may_link("a", "b", percent) & triangle)
    across = across.select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b"))
    more = _measure(spark, docs, sets, profiles, across, words, percent).where(f"shared * 100 >= {percent} * total").select("a", "b")
    components = connected_components(spark, found.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))

    rows = placed.select("id.*", "n", "key1", "key2").join(sets, ["key1", "key2"], "left").join(components, "node", "left")
    return rows.select("doc_id", "text_hash", F.col("n").alias("n_shingles"), F.coalesce("component", F.when(F.col("n") > 0, F.col("node")), "row").alias("component"))


def _measure(spark: SparkSession, docs: DataFrame, sets: DataFrame, profiles: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs (a, b) of nodes with the exact sizes of their sets' intersection and union.

    Pairs that their profiles show to be too far apart are left out.
    """
    x, y = (profiles.select(F.col("node").alias(c), F.col("n").alias(f"n{c}"), F.col("profile").alias(p)) for c, p in (("a", "x"), ("b", "y")))
    rough = pairs.distinct().join(x, "a").join(y, "b").select("a", "b", "x", "y", (F.col("na") + F.col("nb")).alias("sizes"))
    pairs = materialize(rough.mapInArrow(_may_be_near(percent), "a long, b long"), spark, "pairs")
    wanted = materialize(pairs.select(F.col("a").alias("node")).unionByName(pairs.select(F.col("b").alias("node"))).distinct().join(sets, "node"), spark, "pair-sets")
    slots = np.zeros(CELLS, bool)
    slots[[r.slot for r in wanted.select(F.pmod("key1", F.lit(CELLS)).alias("slot")).distinct().toLocalIterator()]] = True
    whole = docs.select("text").mapInArrow(_whole_sets(words, slots), "key1 long, key2 long, shingles array<long>")
    whole = materialize(whole.join(wanted, ["key1", "key2"]).dropDuplicates(["node"]).select("node", "shingles"), spark, "whole-sets")
    both = pairs.join(whole.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a").join(whole.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b")
    shared = F.size(F.array_intersect("x", "y"))
    sized = both.select("a", "b", shared.alias("shared"), (F.size("x") + F.size("y")).alias("sizes"))
    return materialize(sized.select("a", "b", "shared", (F.col("sizes") - F.col("shared")).alias("total")), spark, "measured")


def keep_one_of_each(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """``docs`` without all but one document of each class from ``link_near_copies``.

    The one with the least doc_id stays; equal rows count as one document.
    """
    key = F.struct("doc_id", "text_hash")
    kept = classes.groupBy("component").agg(F.min(key).alias("kept")).select(F.col("kept.doc_id").alias("kept id"), F.col("kept.text_hash").alias("kept hash"))
    marked = docs.withColumn("kept hash", F.xxhash64("text")).withColumn("kept id", F.col("doc_id"))
    same = marked["kept id"].eqNullSafe(kept["kept id"]) & (marked["kept hash"] == kept["kept hash"])
    return marked.join(kept, same, "left_semi").dropDuplicates(["kept id", "kept hash"]).drop("kept id", "kept hash")
