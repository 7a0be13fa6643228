"""Find text that repeats with a period, such as a sentence pasted over and over.

Each word looks back at the latest earlier place of the phrase that starts with
it.  While that place stays equally far behind, the match along this lag grows by
one word at a time; where the lag changes, the match ends and is reported if it
is long enough.  A phrase at least as long as a run's period has no nearer copy
inside the run, so one lag per word is enough, and the work stays near linear
also for a text of one repeated word.  Phrases double in length until no longer
period fits into the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from peerval.llm.words import mix

BATCH_BYTES = 1 << 22
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _latest_lags(phrases: np.ndarray) -> np.ndarray:
    """How far behind each phrase its latest earlier copy is; 0 if it has none."""
    order = np.argsort(phrases, kind="stable")
    later = np.flatnonzero(phrases[order[1:]] == phrases[order[:-1]]) + 1
    lags = np.zeros(len(phrases), np.int64)
    lags[order[later]] = order[later] - order[later - 1]
    return lags


def periodic_runs(words: np.ndarray, min_words: int = 24, min_periods: int = 3) -> np.ndarray:
    """(start, length, period) of each run in a text given by one number per distinct word.

    A run is a longest stretch with this smallest period, of at least
    ``min_words`` words and ``min_periods`` periods.  Sorted by start and period.
    """
    if min_periods < 3 or min_words < min_periods:
        raise ValueError("a run needs three periods and as many words")
    size, shorter = min_words - min_words // min_periods, 0
    found = [np.zeros((0, 3), np.int64)]
    codes = mix(words.astype(np.uint64) + np.uint64(1))
    phrases = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for i in range(size if len(phrases) else 0):
        phrases = phrases * _FACTOR + codes[i : i + len(phrases)]
    while min_periods * (shorter + 1) <= len(words) and len(phrases):
        lags = _latest_lags(mix(phrases))
        if not lags.any():
            break
        starts = np.concatenate(([0], np.flatnonzero(np.diff(lags)) + 1))
        period = lags[starts]
        length = np.diff(np.append(starts, len(lags))) - 1 + size + period
        long_enough = (period > shorter) & (period <= size) & (length >= np.maximum(min_words, min_periods * period))
        found.append(np.stack([starts - period, length, period], axis=1)[long_enough])
        phrases = mix(phrases[: max(0, len(phrases) - size)]) * _FACTOR + phrases[size:]
        size, shorter = 2 * size, size
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``BATCH_BYTES``, one row at least."""
    total = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(total, (total[start - 1] if start else 0) + BATCH_BYTES, side="right"))
        yield start, max(stop, start + 1)
        start = max(stop, start + 1)


def _find(min_words: int, min_periods: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "")
            for start, stop in _slices(texts):
                counts, ends, runs, collapsed = [], [0], [], []
                for text in texts[start:stop]:
                    # Bytes split at the same six blanks that part words here.
                    words = text.as_buffer().to_pybytes().split()
                    numbers: dict[bytes, int] = {}
                    found = periodic_runs(np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words)), min_words, min_periods)
                    if len(found):
                        edges = np.zeros(len(words) + 1, np.int64)
                        np.add.at(edges, found[:, 0] + found[:, 2], 1)
                        np.add.at(edges, found[:, 0] + found[:, 1], -1)
                        words = [words[i] for i in np.flatnonzero(edges.cumsum()[:-1] == 0).tolist()]
                    counts.append(len(numbers) and len(words))
                    ends.append(ends[-1] + len(found))
                    runs.append(found)
                    collapsed.append(b" ".join(words))
                flat = np.concatenate(runs)
                fields = pa.StructArray.from_arrays([pa.array(flat[:, i]) for i in range(3)], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[start:stop], pa.array(counts, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), fields), pa.array(collapsed, pa.binary()).cast(pa.string())],
                    ["doc_id", "n_kept", "runs", "collapsed"],
                )

    return find


def find_periodic_runs(docs: DataFrame, min_words: int = 24, min_periods: int = 3) -> DataFrame:
    """Periodic runs of each text, and the text with each run cut down to its first period.

    Words are parted by ASCII blanks and compared exactly.  A run is a stretch of
    words that repeats with a smallest period, holds at least ``min_words`` words
    and ``min_periods`` periods (three or more), and is extended by no
    neighbouring word.  Runs may overlap.

    Returns one row per row of ``docs``: doc_id; n_kept, the words that stay;
    runs, an array of (start, length, period) in words by start and period;
    collapsed, the words that stay, joined by single blanks.  A word goes if it
    lies in any run beyond that run's first period.  Null and empty texts have no
    runs and an empty collapsed text; repeated rows give repeated results; other
    columns are not read.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_kept long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return docs.select("doc_id", "text").mapInArrow(_find(min_words, min_periods), schema)
