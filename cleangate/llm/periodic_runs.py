"""Find stretches of a text that repeat the same words over and over, and collapse them.

A run is a maximal stretch of consecutive words in which words ``period``
apart are equal, at least ``MIN_LENGTH`` words long and ``MIN_REPEATS`` periods
long; the period is the smallest that fits.

All suffixes of a document's words are sorted.  Neighbouring suffixes are then
united in order of falling common prefix, each class keeping its start
positions in order.  When a union makes two positions neighbours whose distance
is short for the words that they share, those words repeat at that distance:
they are a run, unless the word before them fits too and an earlier pair has
reported the run from its start.  Suffixes that share fewer words than any run
needs are never united, so texts without long repeats cost one sort.

Words are separated by the six ASCII white space characters.  Null texts have
no words and no runs.  Every row stands for itself, whatever its other columns.
"""

from __future__ import annotations

from bisect import bisect, insort
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_LENGTH = 24
MIN_REPEATS = 3
#: Words shared by the first two periods' starts in the shortest run.
_MIN_SHARED = MIN_LENGTH - MIN_LENGTH // MIN_REPEATS

_RUN = "struct<start:bigint,length:bigint,period:bigint>"
_FOUND = f"struct<n_words:bigint,runs:array<{_RUN}>,collapsed:string>"
_RUN_ARROW = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_FOUND_ARROW = pa.struct([("n_words", pa.int64()), ("runs", pa.list_(_RUN_ARROW)), ("collapsed", pa.string())])


def _sorted_suffixes(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix starts in order and, for each but the last, the words it shares with the next.

    Both are empty if no two suffixes share ``_MIN_SHARED`` words.
    """
    size, length, ranks = len(numbers), 1, np.append(numbers, -1)
    levels = []
    while True:
        levels.append(ranks)
        ahead = np.full(size, -1)
        ahead[: max(size - length, 0)] = ranks[length:size]
        keys = ranks[:size] * (size + 1) + ahead + 1
        order = np.argsort(keys, kind="stable")
        differ = np.diff(keys[order]) != 0
        ranks = np.full(size + 1, -1)
        ranks[order] = np.concatenate(([0], np.cumsum(differ)))
        length *= 2
        if differ.all():
            break
    if length <= _MIN_SHARED:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    first, second = order[:-1], order[1:]
    shared = np.zeros(size - 1, np.int64)
    for level in reversed(range(len(levels))):
        ranks = levels[level]
        equal = ranks[np.minimum(first + shared, size)] == ranks[np.minimum(second + shared, size)]
        shared += equal << level
    return order, shared


class PositionClasses:
    """Classes of suffixes, each with its start positions in ascending order."""

    def __init__(self, order: list[int]):
        self.parent = list(range(len(order)))
        self.positions = [[start] for start in order]

    def find(self, row: int) -> int:
        parent = self.parent
        while parent[row] != row:
            parent[row] = row = parent[parent[row]]
        return row

    def unite(self, row: int) -> list[tuple[int, int]]:
        """Join the classes of ``row`` and the next row; returns the positions that become neighbours."""
        small, large = self.find(row), self.find(row + 1)
        if len(self.positions[small]) > len(self.positions[large]):
            small, large = large, small
        self.parent[small] = large
        added, kept = self.positions[small], self.positions[large]
        self.positions[small] = []
        pairs, before = [], -1
        for at, position in enumerate(added):
            place = bisect(kept, position)
            if place and kept[place - 1] != before:
                pairs.append((kept[place - 1], position))
            if place < len(kept) and (at + 1 == len(added) or kept[place] < added[at + 1]):
                pairs.append((position, kept[place]))
            kept.insert(place, position)
            before = position
        return pairs


def find_runs(words: list) -> list[tuple[int, int, int]]:
    """Start, length and period of every run of ``words``, by start and then period."""
    if len(words) < MIN_LENGTH:
        return []
    known = {word: number for number, word in enumerate(dict.fromkeys(words))}
    numbers = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
    order, shared = _sorted_suffixes(numbers)
    rows = np.flatnonzero(shared >= _MIN_SHARED)
    if not len(rows):
        return []
    rows = rows[np.argsort(-shared[rows], kind="stable")]
    classes = PositionClasses(order.tolist())
    runs = []
    for row, common in zip(rows.tolist(), shared[rows].tolist()):
        for first, second in classes.unite(row):
            period = second - first
            length = common + period
            if length < max(MIN_LENGTH, MIN_REPEATS * period):
                continue
            if not first or words[first - 1] != words[second - 1]:
                insort(runs, (first, period, length))
    return [(first, length, period) for first, period, length in runs]


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """``words`` without those that a run contains after its first period."""
    if not runs:
        return words
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]


def _search(texts: pa.Array) -> pa.Array:
    rows = []
    for text in texts:
        words = (text.as_py() or "").encode().split()
        runs = find_runs(words)
        listed = [{"start": s, "length": n, "period": p} for s, n, p in runs]
        kept = b" ".join(collapse(words, runs)).decode()
        rows.append({"n_words": len(words), "runs": listed, "collapsed": kept})
    return pa.array(rows, _FOUND_ARROW)


def mark_runs(docs: DataFrame, text_col: str = "text", into: str = "periodic_runs") -> DataFrame:
    """Add column ``into``: each text's word count, its runs, and its words with every run cut to one period.

    All other columns stay as they are; a column named ``into`` is replaced.
    """
    return docs.withColumn(into, F.arrow_udf(_search, _FOUND)(F.col(text_col).cast("string")))


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with every run in ``text`` cut to one period.  Texts without a run keep their white space."""
    found = "_periodic_runs"
    marked = mark_runs(docs, into=found)
    text = F.when(F.size(F.col(found)["runs"]) > 0, F.col(found)["collapsed"]).otherwise(F.col("text"))
    return marked.withColumn("text", text).drop(found)


def _most_repeated(all_runs: pa.Array) -> pa.Array:
    best = []
    for runs in all_runs.to_pylist():
        order = lambda run: (-Fraction(run["length"], run["period"]), run["start"], run["period"])
        best.append(min(runs, key=order) if runs else None)
    return pa.array(best, _RUN_ARROW)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: its number of runs, the one with most repeats, and digests of all runs and of the collapsed text."""
    found = mark_runs(docs.select("doc_id", "text"), into="found").select("doc_id", "found.*")
    found = found.withColumn("top", F.arrow_udf(_most_repeated, _RUN)("runs"))
    lines: Column = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    ended = F.concat_ws("", F.transform(lines, lambda line: F.concat(line, F.lit("\n"))))
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "top.start",
        "top.length",
        "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(ended, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
