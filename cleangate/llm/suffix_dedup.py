"""Remove long byte strings that occur earlier in the corpus, with a run-length suffix index.

Every byte covered by a ``WINDOW`` bytes long string that also starts earlier
(in a document of smaller id, or earlier in the same document) goes.  Strings
never cross documents and are judged on the input.

Spark brings the segments that can hold equal strings together (see
:mod:`cleangate.llm.segments`).  Each batch of segments gets a Burrows-Wheeler
transform, kept as runs; in repetitive text there are few.  Stepping backwards
through the runs streams all segments at once past the index.  Rows of the
index that share WINDOW bytes are neighbours; each such interval keeps its
earliest position, and a string found at any other place is a repeat.
Segments too many for one batch are compared string by string in Spark instead.

Bytes are those of the UTF-8 text, so what is left may not be valid text.
Documents that share an id are ordered by content; repeated rows are one document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleangate.llm.inputs import put_back, read_documents, set_aside
from cleangate.llm.segments import covered, crowded_repeats, shared_segments, with_spans
from cleangate.llm.stored import stored

WINDOW = 100
_GRAM = 32
#: Bytes of segments indexed together; a batch ends with the first key at which it has as many.
BATCH_BYTES = 500_000


def byte_symbols(text: str) -> np.ndarray:
    return np.frombuffer(text.encode(), np.uint8).astype(np.uint64)


def byte_cutter(text: str) -> Callable[[int, int], bytes]:
    data = text.encode()
    return lambda first, last: data[first:last]


def _strings(content: bytes) -> Iterator[bytes]:
    return (content[i : i + WINDOW] for i in range(len(content) - WINDOW + 1))


class RunLengthIndex:
    """A run-compressed Burrows-Wheeler transform of segments, each ended by a separator."""

    #: Two ranks and a position must fit into 63 bits.
    MAX_BYTES = (1 << 21) - 1

    def __init__(self, segments: list[bytes], window: int):
        self.ends = np.cumsum([len(s) + 1 for s in segments]) - 1
        text = np.frombuffer(b"\0".join(segments) + b"\0", np.uint8).astype(np.int64) + 1
        text[self.ends] = 0
        if len(text) > self.MAX_BYTES:
            raise ValueError(f"an index holds at most {self.MAX_BYTES} bytes")
        rows, alike = self._sort_suffixes(text, window)
        before = text[rows - 1]
        heads = np.flatnonzero(np.concatenate(([True], before[1:] != before[:-1])))
        lengths = np.diff(np.append(heads, len(rows)))
        by_symbol = np.argsort(before[heads], kind="stable")
        targets = np.empty(len(heads), np.int64)
        targets[by_symbol] = np.cumsum(lengths[by_symbol]) - lengths[by_symbol]
        self.run_heads, self.run_shifts = heads, targets - heads
        self.separators = rows[: len(segments)]
        starts = np.flatnonzero(~alike)
        self.earliest = np.repeat(np.minimum.reduceat(rows, starts), np.diff(np.append(starts, len(rows))))

    @staticmethod
    def _sort_suffixes(text: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
        """Suffixes in order, and whether each shares ``window`` symbols with the one before it.

        The first round sorts by as many symbols as fit into a number beside the position.  Each
        further one doubles their number and sorts only the rows that are still alike.
        """
        size = len(text)
        bits = size.bit_length()
        order, ranks = np.arange(size), np.full(size + 1, -1)

        def refine(rows: np.ndarray, keys: np.ndarray) -> np.ndarray:
            packed = np.sort(keys << bits | order[rows])
            at = order[rows] = packed & (1 << bits) - 1
            packed >>= bits
            alike = np.concatenate(([False], packed[1:] == packed[:-1]))
            ranks[at] = np.maximum.accumulate(np.where(alike, 0, rows))
            alike[:-1] |= alike[1:]
            return rows[alike]

        symbols = np.cumsum(np.bincount(text) > 0)[text]
        symbol_bits = int(symbols.max()).bit_length()
        length = min((63 - bits) // symbol_bits, window)
        packed = symbols
        for ahead in range(1, length):
            packed = packed << symbol_bits
            packed[:-ahead] |= symbols[ahead:]
        rows = refine(np.arange(size), packed)
        known, ranks_known = length, ranks.copy()
        while len(rows):
            at = order[rows]
            rows = refine(rows, ranks[at] << bits | ranks[np.minimum(at + length, size)] + 1)
            length *= 2
            if length <= window:
                known, ranks_known = length, ranks.copy()
        alike = np.concatenate(([False], np.ones(size - 1, bool)))
        for ahead in (*range(0, window - known, known), window - known):
            part = ranks_known[np.minimum(order + ahead, size - 1)]
            alike[1:] &= part[1:] == part[:-1]
        return order, alike

    def repeats(self, window: int) -> np.ndarray:
        """Positions at which a string of ``window`` bytes begins that also begins earlier."""
        found = [np.zeros(0, np.int64)]
        sizes = np.diff(np.concatenate(([-1], self.ends))) - 1
        left = sizes[np.searchsorted(self.ends, self.separators)]
        row = np.argsort(-left, kind="stable")
        at = self.separators[row]
        longer = len(left) - np.cumsum(np.bincount(left))
        for step, active in enumerate(longer[:-1].tolist(), 1):
            row, at = row[:active], at[:active] - 1
            row = row + self.run_shifts[np.searchsorted(self.run_heads, row, "right") - 1]
            if step >= window:
                found.append(at[self.earliest[row] != at])
        return np.concatenate(found)


def _index_batch(batch: list[tuple[int, int, bytes]]) -> Iterator[tuple[int, int, int]]:
    index = RunLengthIndex([content for _, _, content in batch], WINDOW)
    begins = np.concatenate(([0], index.ends[:-1] + 1))
    places = np.sort(index.repeats(WINDOW))
    cut = np.flatnonzero(np.diff(places) != 1) + 1
    for run in np.split(places, cut):
        if len(run):
            segment = int(np.searchsorted(begins, run[0], "right")) - 1
            doc, first, _ = batch[segment]
            start = first + int(run[0] - begins[segment])
            yield doc, start, start + len(run) - 1 + WINDOW


def _find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Segments come sorted by key, then in corpus order; equal ones are indexed once."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))

    def spans() -> Iterator[tuple[int, int, int]]:
        waiting, size = [], 0
        for _, same_key in groupby(rows, key=lambda row: row[0]):
            known: dict[bytes, tuple[int, int]] = {}
            previous = None
            for _, _, doc, first, content in same_key:
                if (doc, first) == previous:
                    continue
                previous = (doc, first)
                if content in known:
                    yield doc, first, first + len(content)
                    continue
                known[content] = previous
                waiting.append((doc, first, content))
                size += len(content)
            if size >= BATCH_BYTES:
                yield from _index_batch(waiting)
                waiting, size = [], 0
        if waiting:
            yield from _index_batch(waiting)

    found = spans()
    while chunk := [span for _, span in zip(range(50_000), found)]:
        arrays = [pa.array(values, kind) for values, kind in zip(zip(*chunk), (pa.int64(), pa.int32(), pa.int32()))]
        yield pa.RecordBatch.from_arrays(arrays, ["doc", "first", "last"])


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """``docs`` with ``kept`` (the bytes that stay), ``n_bytes``, ``n_removed`` and ``n_spans``.

    Columns of those names are replaced.
    """
    keyed = set_aside(docs, "doc_id", "text").withColumn("doc", F.xxhash64("doc_id", "text"))
    segments, crowded = shared_segments(keyed, byte_symbols, byte_cutter, WINDOW, _GRAM, within_documents=True)
    together = segments.drop("last").repartition("key").sortWithinPartitions("key", "doc_id", "doc", "first")
    spans = together.mapInArrow(_find_repeats, "doc bigint, first int, last int")
    several = crowded_repeats(crowded, _strings, WINDOW, within_documents=True)
    spans = stored(spans.unionByName(several), "repeats")

    @F.arrow_udf("struct<kept:binary,n_bytes:bigint,n_removed:bigint,n_spans:bigint>")
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        rows = []
        for text, own in zip(texts, found):
            data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
            gone = covered(own.as_py(), len(data))
            begins = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[:1].sum())
            rows.append((data[~gone].tobytes(), len(data), int(gone.sum()), begins))
        names = ("kept", "n_bytes", "n_removed", "n_spans")
        kinds = (pa.binary(), pa.int64(), pa.int64(), pa.int64())
        columns = zip(*rows) if rows else [()] * 4
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    result = with_spans(keyed, spans).withColumn("spans", cut("text", "spans"))
    columns = {name: F.col(f"spans.{name}") for name in ("kept", "n_bytes", "n_removed", "n_spans")}
    return put_back(result.withColumns(columns), docs.columns, *columns)


def repeats_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its bytes, how many were removed in how many runs, and the digest of those that stay."""
    result = remove_repeated_bytes(read_documents(spark, sf_dir).select("doc_id", "text"))
    return result.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
