"""Find personal data with patterns and a semi-Markov conditional random field.

The patterns find well separated e-mail addresses, IP addresses, card and
phone numbers.  Where such data touch, a pattern takes both for one and drops
it.  The field scores whole candidate segments of neighbouring tokens and
chooses boundaries and kinds together.  It learns from segments on which the
patterns are sure.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerval.llm.sampling import bounded_sample

KINDS = ("email", "ip", "card", "phone")
MAX_TOKENS = 6

Span = tuple[int, int, str]

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_NUMBERS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_SIGN = re.compile(r"[0-9@]")
_BLANK = re.compile(r"\s")
_DIGITS = re.compile(r"[0-9]+")


def _luhn(digits: str) -> bool:
    values = [int(x) for x in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * x, 10)) for x in values[1::2])) % 10 == 0


def is_valid(kind: str, text: str) -> bool:
    """Whether a match of the kind's pattern counts."""
    if kind == "email":
        return True
    if kind == "ip":
        return all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in text.split("."))
    digits = "".join(_DIGITS.findall(text))
    return 12 <= len(digits) <= 19 and _luhn(digits) if kind == "card" else 9 <= len(digits) <= 15


def pattern_matches(text: str) -> Iterator[Span]:
    """Leftmost matches of each kind, valid or not, in time linear in the text."""
    taken = 0
    for m in _DOMAIN.finditer(text) if "@" in text else ():
        start = m.start()
        while start > taken and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            taken = m.end()
            yield start, taken, "email"
    for kind, pattern in _NUMBERS.items():
        for m in pattern.finditer(text):
            yield m.start(), m.end(), kind


def islands(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of neighbouring tokens that hold a digit or @, without outer punctuation."""
    found = _SIGN.search(text)
    run: list[tuple[int, int]] = []
    last = -2
    while found:
        start = found.start()
        while start > last + 1 and start and not text[start - 1].isspace():
            start -= 1
        blank = _BLANK.search(text, found.end())
        end = blank.start() if blank else len(text)
        if run and start > last + 1:
            yield run
            run = []
        last, right = end, end
        while text[right - 1] in ".,;:!?)\"'":
            right -= 1
        run.append((start, right))
        found = _SIGN.search(text, end)
    if run:
        yield run


def features(text: str) -> list[str]:
    """What the field sees of a whole candidate segment."""
    shape = re.sub(r"[^\W\d_]+", "a", _DIGITS.sub("9", text[:64]))
    groups = [len(x) for x in _DIGITS.findall(text)]
    out = ["any", f"shape {shape[:24]}", f"digits {min(sum(groups), 20)}", f"groups {groups[:6]}"]
    for start, end, kind in pattern_matches(text):
        if (start, end) == (0, len(text)):
            out.append(f"{kind} {is_valid(kind, text)}")
    return out


@dataclass
class SegmentField:
    """Weights of a semi-Markov field; label 0 is text, the others are ``KINDS``."""

    index: dict[str, int]
    weights: np.ndarray
    steps: np.ndarray

    def scores(self, text: str, run: list[tuple[int, int]]) -> dict[tuple[int, int], np.ndarray]:
        """Score of each label for each segment of tokens [i, j)."""
        out = {}
        for i in range(len(run)):
            for j in range(i + 1, min(len(run), i + MAX_TOKENS) + 1):
                seen = features(text[run[i][0] : run[j - 1][1]])
                # Text is labelled token by token; the other labels need a segment that is valid by itself.
                open_ = [j == i + 1, *(f"{kind} True" in seen for kind in KINDS)]
                total = self.weights[[self.index[f] for f in seen if f in self.index]].sum(axis=0)
                out[i, j] = np.where(open_, total, -np.inf)
        return out

    def decode(self, text: str, run: list[tuple[int, int]]) -> list[Span]:
        """The best segmentation's spans of personal data."""
        best, back = [np.zeros(len(KINDS) + 1)], [None]
        best[0][1:] = -np.inf
        scores = self.scores(text, run)
        for j in range(1, len(run) + 1):
            options = [(i, (best[i][:, None] + self.steps), scores[i, j]) for i in range(max(0, j - MAX_TOKENS), j)]
            total = np.stack([o[1].max(axis=0) + o[2] for o in options])
            which = total.argmax(axis=0)
            best.append(total.max(axis=0))
            back.append([(options[w][0], int(options[w][1][:, k].argmax())) for k, w in enumerate(which)])
        out, j, label = [], len(run), int(best[-1].argmax())
        while j:
            i, before = back[j][label]
            if label:
                out.append((run[i][0], run[j - 1][1], KINDS[label - 1]))
            j, label = i, before
        return out[::-1]


def _log_sum(x: np.ndarray, axis=None) -> np.ndarray:
    top = np.max(x, axis=axis, keepdims=True)
    top = np.where(np.isfinite(top), top, 0)
    with np.errstate(divide="ignore"):
        return np.squeeze(np.log(np.exp(x - top).sum(axis=axis, keepdims=True)) + top, axis=axis)


def fit_field(examples: list[tuple[str, list[tuple[int, int, int]]]], rounds: int = 8, rate: float = 0.3) -> SegmentField:
    """Fit by stochastic gradient on the likelihood of labelled runs of tokens.

    An example is a text that is one run, with its segments (i, j, label).
    """
    runs = [(text, next(islands(text)), gold) for text, gold in examples]
    index: dict[str, int] = {}
    for text, run, _ in runs:
        for i in range(len(run)):
            for j in range(i + 1, min(len(run), i + MAX_TOKENS) + 1):
                for f in features(text[run[i][0] : run[j - 1][1]]):
                    index.setdefault(f, len(index))
    labels = len(KINDS) + 1
    field = SegmentField(index, np.zeros((len(index), labels)), np.zeros((labels, labels)))
    order = np.random.default_rng(0)
    for step in range(rounds):
        pace = rate / (1 + step)
        for at in order.permutation(len(runs)):
            text, run, gold = runs[at]
            scores, n = field.scores(text, run), len(run)
            ahead, behind = np.full((n + 1, labels), -np.inf), np.full((n + 1, labels), -np.inf)
            ahead[0, 0], behind[n] = 0, 0
            for j in range(1, n + 1):
                ahead[j] = _log_sum(np.stack([_log_sum(ahead[i][:, None] + field.steps, 0) + scores[i, j] for i in range(max(0, j - MAX_TOKENS), j)]), 0)
            for i in range(n - 1, -1, -1):
                behind[i] = _log_sum(np.stack([_log_sum(field.steps + (scores[i, j] + behind[j])[None, :], 1) for j in range(i + 1, min(n, i + MAX_TOKENS) + 1)]), 0)
            total = _log_sum(ahead[n])
            right, before = {(i, j): label for i, j, label in gold}, 0
            change = np.zeros_like(field.steps)
            for i, j, label in gold:
                change[before, label] += 1
                before = label
            for (i, j), score in scores.items():
                share = np.exp(ahead[i][:, None] + field.steps + (score + behind[j])[None, :] - total)
                change -= share
                slope = -share.sum(axis=0)
                if (i, j) in right:
                    slope[right[i, j]] += 1
                known = [index[f] for f in features(text[run[i][0] : run[j - 1][1]])]
                field.weights[known] += pace * slope
            field.steps += pace * change
    return field


def sure_examples(text: str) -> Iterator[tuple[str, list[tuple[int, int, int]]]]:
    """Runs of tokens whose labels the patterns settle.

    A run is left out if a match crosses tokens and fails, cuts a token or
    overlaps another.
    """
    matches = sorted(pattern_matches(text))
    at = 0
    for run in islands(text):
        if len(run) > 2 * MAX_TOKENS:
            continue
        while at < len(matches) and matches[at][1] <= run[0][0]:
            at += 1
        starts, ends = {s: i for i, (s, _) in enumerate(run)}, {e: i + 1 for i, (_, e) in enumerate(run)}
        gold, sure, k = {}, True, at
        while sure and k < len(matches) and matches[k][0] < run[-1][1]:
            start, end, kind = matches[k]
            k += 1
            if is_valid(kind, text[start:end]):
                i, j = starts.get(start), ends.get(end)
                sure = i is not None and j is not None and j - i <= MAX_TOKENS and not any(x in gold for x in range(i, j))
                if sure:
                    gold |= {x: (i, j, KINDS.index(kind) + 1) for x in range(i, j)}
            else:
                sure = not any(start < s < end for s, _ in run[1:])
        if sure:
            yield text[run[0][0] : run[-1][1]], sorted({gold.get(i, (i, i + 1, 0)) for i in range(len(run))})


def find_spans(text: str, field: SegmentField) -> tuple[list[Span], list[Span]]:
    """The patterns' spans, and all spans with those the field adds beside them."""
    by_place = lambda x: (x[0], KINDS.index(x[2]))
    base = sorted((x for x in pattern_matches(text) if is_valid(x[2], text[x[0] : x[1]])), key=by_place)
    added, at = [], 0
    for run in islands(text):
        while at < len(base) and base[at][1] <= run[0][0]:
            at += 1
        near, k = [], at
        while k < len(base) and base[k][0] < run[-1][1]:
            near.append(base[k])
            k += 1
        if len(run) == 1 and near:
            continue
        # Of the spans that start before x ends, the one that reaches furthest tells whether any meets x.
        starts, reach = [x[0] for x in near], list(accumulate((x[1] for x in near), max))
        for x in field.decode(text, run):
            before = bisect_left(starts, x[1])
            if not before or reach[before - 1] <= x[0]:
                added.append(x)
    return base, sorted(base + added, key=by_place)


def _sample_examples(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        found = [x for text in frame["text"] for x in sure_examples(text or "")]
        yield pd.DataFrame({"text": [t for t, _ in found], "gold": [[v for s in g for v in s] for _, g in found]})


def train_field(docs: DataFrame, sample_docs: int = 20_000, sample_runs: int = 3_000) -> SegmentField:
    """Fit the field on at most ``sample_runs`` runs of tokens from at most ``sample_docs`` texts."""
    texts = bounded_sample(docs.select("doc_id", "text"), "doc_id", sample_docs)
    found = texts.select("text").mapInPandas(_sample_examples, "text string, gold array<int>").distinct()
    rows = found.orderBy(F.xxhash64("text"), "text").limit(sample_runs).collect()
    return fit_field([(r.text, [tuple(r.gold[i : i + 3]) for i in range(0, len(r.gold), 3)]) for r in rows])


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def _finder(field: SegmentField) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [find_spans(text or "", field) for text in frame.pop("text")]
            yield frame.assign(
                base_spans=[_joined(base) for base, _ in found],
                spans=[_joined(spans) for _, spans in found],
                **{f"n_{kind}": [sum(s[2] == kind for s in base) for base, _ in found] for kind in KINDS},
            )

    return find


def find_personal_data(docs: DataFrame, field: SegmentField | None = None) -> DataFrame:
    """Per document the spans of personal data in its whole text.

    Returns doc_id, base_spans (the patterns' spans), spans (those and the ones
    the field adds) as comma-joined kind:start:end in code points, and the
    number of base spans of each kind.  Null and empty texts have none; repeated
    rows each get their row.  Other columns of ``docs`` are not read.
    """
    field = field or train_field(docs)
    kind = dict(docs.dtypes)["doc_id"]
    ids = docs.select(F.col("doc_id").cast("string"), "text")  # as text, so that nulls stay nulls
    counts = ", ".join(f"n_{x} long" for x in KINDS)
    found = ids.mapInPandas(_finder(field), f"doc_id string, base_spans string, spans string, {counts}")
    return found.withColumn("doc_id", F.col("doc_id").cast(kind))
