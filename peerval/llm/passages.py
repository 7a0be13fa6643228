"""Find passages that repeat across documents, word by word and without comparing pairs.

A word is repeated if it lies in a long enough run of words that also stands in
another document.  Runs are counted by their hashes, so every run meets all its
copies at once.  Each run belongs to a seed, a shorter run in it picked by its
content, and only runs whose seed several documents have are looked at.
Neighbouring runs of one seed form a block.  Where a seed stands in the same
block everywhere, as it does inside long copies, the block is counted as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerval.llm.decontaminate import gram_size, least_grams, winnow
from peerval.llm.words import mix, word_hashes
from peerval.session import materialize

SHINGLE = 5
SLOTS = 1 << 27
BLOCK = 1 << 19
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _lists(arrays: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(arrays) if arrays else [], kind))


def _seeds(run: int):
    """Per text the hashes of its seeds."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seeds = [winnow(words, run)[1].view(np.int64) for words in word_hashes(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("row"), _lists(seeds, pa.int64())], ["row", "seeds"])

    return pick


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One bit per slot that is met, in blocks of ``BLOCK`` slots."""
    marked: dict[int, np.ndarray] = {}
    for batch in batches:
        slots = batch.column("slot").to_numpy()
        for block in np.unique(slots // BLOCK).tolist():
            marked.setdefault(block, np.zeros(BLOCK, bool))[slots[slots // BLOCK == block] % BLOCK] = True
    for block, met in marked.items():
        yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([np.packbits(met, bitorder="little").tobytes()])], ["block", "bits"])


def _marked_slots(seeds: DataFrame) -> np.ndarray:
    """A bit for each slot, set where a hash in the column ``seed`` falls."""
    blocks = seeds.select(F.expr(f"seed & {SLOTS - 1}L").alias("slot")).repartition(F.expr(f"slot div {BLOCK}")).mapInArrow(_mark, "block long, bits binary")
    slots = np.zeros((SLOTS // BLOCK, BLOCK // 8), np.uint8)
    for row in blocks.toLocalIterator():
        slots[row.block] = np.frombuffer(row.bits, np.uint8)
    return slots.ravel()


def _is_marked(slots: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    slot = seeds % np.uint64(SLOTS)
    return (slots[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _blocks(words: np.ndarray, run: int, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of runs, seed and hash of each block with a shared seed, and the hashes of all k-grams."""
    where, grams = least_grams(words, run)
    at = np.flatnonzero(np.diff(where, prepend=-1))
    sizes = np.diff(at, append=len(where))
    seeds = grams[where[at]]
    kept = _is_marked(shared, seeds)
    at, sizes, seeds = at[kept], sizes[kept], seeds[kept]
    # The first and the last run hold all words of the block.
    hashes = mix(_run_hashes(grams, at, run) * _FACTOR + _run_hashes(grams, at + sizes - 1, run) + sizes.astype(np.uint64))
    return at, sizes, seeds, hashes, grams


def _run_hashes(grams: np.ndarray, at: np.ndarray, run: int) -> np.ndarray:
    """Hashes of the runs at ``at``, from the two k-grams that make up each."""
    return mix(grams[at] * _FACTOR + grams[at + run - gram_size(run)])


def _surrounded_seeds(run: int, shared: np.ndarray):
    """Per text its shared seeds, each with the hash of its block."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_blocks(words, run, shared)[2:4] for words in word_hashes(batch.column("text"))]
            seeds, blocks = (np.concatenate([x[i] for x in found] or [np.zeros(0, np.uint64)]).view(np.int64) for i in (0, 1))
            yield pa.RecordBatch.from_arrays([pa.array(seeds), pa.array(blocks)], ["seed", "block"])

    return collect


def _runs(run: int, shared: np.ndarray, varied: np.ndarray):
    """Per text its blocks with a shared seed; those of a seed with varied blocks are cut into single runs."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, lengths, hashes = [], [], []
            for words in word_hashes(batch.column("text")):
                at, sizes, seeds, blocks, grams = _blocks(words, run, shared)
                cut = _is_marked(varied, seeds)
                single = np.repeat(at[cut], sizes[cut]) + _steps(sizes[cut])
                places.append(np.concatenate((at[~cut], single)).astype(np.int32))
                lengths.append(np.concatenate((sizes[~cut], np.ones(len(single), np.int64))).astype(np.int32))
                hashes.append(np.concatenate((blocks[~cut], _run_hashes(grams, single, run))).view(np.int64))
            lists = [_lists(places, pa.int32()), _lists(lengths, pa.int32()), _lists(hashes, pa.int64())]
            out = pa.RecordBatch.from_arrays([batch.column("id"), *lists], ["id", "places", "sizes", "runs"])
            yield out.filter(pa.array([len(x) > 0 for x in places], pa.bool_()))

    return collect


def _steps(sizes: np.ndarray) -> np.ndarray:
    """0, 1, 2 ... for each size in turn."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def join_runs(at: np.ndarray, other: np.ndarray, other_at: np.ndarray, run: int, similarity: float) -> list[tuple[int, int, int]]:
    """(first run, start, stop) of the passages that repeated runs of one text make up.

    ``at`` is sorted; ``other`` and ``other_at`` name another place of each run.
    Words in between are taken in if the same other text goes on after them and
    the two whole passages keep a Jaccard similarity of ``similarity``.
    """
    firsts = np.flatnonzero(np.concatenate(([True], at[1:] > at[:-1] + run)))
    lasts = np.append(firsts[1:], len(at)) - 1
    out: list[tuple[int, int, int]] = []
    shared = both = 0
    for i, j in zip(firsts.tolist(), lasts.tolist()):
        start, stop = int(at[i]), int(at[j]) + run
        size = max(stop - start - SHINGLE + 1, 1)
        if out and other[i] == other[i - 1]:
            gap, other_gap = start - out[-1][2], int(other_at[i]) - int(other_at[i - 1]) - run
            sizes = both + 2 * size + gap + other_gap + 2 * (SHINGLE - 1)
            if other_gap >= 0 and shared + size >= similarity * (sizes - shared - size):
                out[-1] = (out[-1][0], out[-1][1], stop)
                shared, both = shared + size, sizes
                continue
        out.append((i, start, stop))
        shared, both = size, 2 * size
    return out


def _sorted_runs(column: pa.ListArray, places: tuple[str, ...]) -> Iterator[dict[str, np.ndarray]]:
    """The fields of each list of blocks, by run and sorted by the field ``at``.

    ``places`` names the fields that go on by one word from run to run; ``step``
    is a run's number in its block.
    """
    ends, flat = column.offsets.to_numpy(), column.values
    fields = {flat.type.field(i).name: flat.field(i).to_numpy(zero_copy_only=False) for i in range(flat.type.num_fields)}
    for a, b in zip(ends[:-1], ends[1:]):
        sizes = fields["size"][a:b].astype(np.int64)
        runs = {name: np.repeat(values[a:b], sizes) for name, values in fields.items()} | {"step": _steps(sizes)}
        for name in places:
            runs[name] = runs[name] + runs["step"].astype(runs[name].dtype)
        order = np.argsort(runs["at"], kind="stable")
        yield {name: values[order] for name, values in runs.items()}


def _name(run: int, similarity: float):
    """Name the blocks that a text has first by the passage they make up there."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for row, x in zip(batch.column("first").to_pylist(), _sorted_runs(batch.column("found"), ("at", "last_at"))):
                passages = join_runs(x["at"], x["last"], x["last_at"], run, similarity)
                starts = np.array([(i, start) for i, start, _ in passages])
                names = mix(np.array([row], np.uint64) * _FACTOR + starts[:, 1].astype(np.uint64)).view(np.int64)
                passage = np.repeat(names, np.diff(np.append(starts[:, 0], len(x["at"]))))
                first = x["step"] == 0
                parts.append((x["run"][first], np.full(first.sum(), row), x["at"][first], x["last"][first], x["last_at"][first], passage[first]))
            if parts:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts)], ["run", "first", "first_at", "last", "last_at", "passage"])

    return name


def _passages(run: int, similarity: float):
    """The passages of each text: those to remove, and what is left of those that stay."""

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for k, x in enumerate(_sorted_runs(batch.column("found"), ("at", "other_at"))):
                removed: list[tuple[int, int]] = []
                for keep in (False, True):
                    at, other, other_at, passage = (x[c][x["keep"] == keep] for c in ("at", "other", "other_at", "passage"))
                    for i, start, stop in join_runs(at, other, other_at, run, similarity) if len(at) else []:
                        if not keep:
                            removed.append((start, stop))
                            rows.append((k, start, stop, int(passage[i]), False))
                            continue
                        for a, b in [x for x in removed if x[0] < stop and x[1] > start] + [(stop, stop)]:
                            if a - start >= run:
                                rows.append((k, start, a, int(passage[i]), True))
                            start = max(start, b)
            columns = list(zip(*rows)) or [()] * 5
            ids = batch.column("doc_id").take(pa.array(columns[0], pa.int64()))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.bool_())
            yield pa.RecordBatch.from_arrays([ids, *(pa.array(c, t) for c, t in zip(columns[1:], kinds))], ["doc_id", "start", "stop", "passage", "keep"])

    return passages


def find_repeated_passages(spark: SparkSession, docs: DataFrame, similarity: float = 0.8, min_words: int = 16) -> DataFrame:
    """Passages of at least ``min_words`` words that also stand in another document.

    Every run of ``min_words`` words that two documents share is found, whatever
    surrounds it.  Runs that touch form one passage, and so do runs with changed
    words in between while the five-word shingles of the passage and its other
    place have a Jaccard similarity of at least ``similarity``.  (Two texts of
    more than 16 words with a similarity of 0.8 always share 16 words in a row.)
    Fewer than ``min_words`` words beyond a change are not part of the passage.

    Returns doc_id, start and stop (word positions, stop exclusive), passage
    (names the place that stays, by its first run) and keep: true for the first
    place of a text, false for repetitions to remove.  Documents without such a
    passage, so also null and empty texts, have no row.  Repeated rows count as
    separate documents.
    """
    docs = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    kind = dict(docs.dtypes)["doc_id"]
    seeds = docs.select("row", "text").mapInArrow(_seeds(min_words), "row long, seeds array<long>").select("row", F.explode("seeds").alias("seed"))
    shared = seeds.groupBy("seed").agg(F.min("row").alias("first"), F.max("row").alias("last")).where("first < last")
    slots = _marked_slots(shared)
    surrounded = docs.select("text").mapInArrow(_surrounded_seeds(min_words, slots), "seed long, block long")
    varied = _marked_slots(surrounded.groupBy("seed").agg(F.min("block").alias("least"), F.max("block").alias("most")).where("least < most"))

    runs = docs.select(F.struct("doc_id", "row").alias("id"), "text").mapInArrow(_runs(min_words, slots, varied), f"id struct<doc_id:{kind},row:long>, places array<int>, sizes array<int>, runs array<long>")
    runs = materialize(runs, spark, "runs").select("id.*", F.explode(F.arrays_zip("places", "sizes", "runs")).alias("r")).select("doc_id", "row", F.col("r.places").alias("at"), F.col("r.sizes").alias("size"), F.col("r.runs").alias("run"))
    ends = runs.groupBy("run").agg(F.min("row").alias("first"), F.min_by("at", "row").alias("first_at"), F.max("row").alias("last"), F.max_by("at", "row").alias("last_at"), F.max("size").alias("size")).where("first < last")
    firsts = ends.groupBy("first").agg(F.collect_list(F.struct(F.col("first_at").alias("at"), "last", "last_at", "run", "size")).alias("found"))
    named = materialize(firsts.mapInArrow(_name(min_words, similarity), "run long, first long, first_at int, last long, last_at int, passage long"), spark, "repeated-runs")

    keep = F.col("row") == F.col("first")
    place = F.struct("at", "size", keep.alias("keep"), F.when(keep, F.col("last")).otherwise(F.col("first")).alias("other"), F.when(keep, F.col("last_at")).otherwise(F.col("first_at")).alias("other_at"), "passage")
    found = runs.join(named, "run").groupBy("row", "doc_id").agg(F.collect_list(place).alias("found"))
    return found.select("doc_id", "found").mapInArrow(_passages(min_words, similarity), f"doc_id {kind}, start long, stop long, passage long, keep boolean")
