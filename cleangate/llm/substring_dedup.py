"""Remove passages that already occur in earlier documents, by relative Lempel-Ziv parsing.

A passage is a window of ``WINDOW`` words that also starts in a document of
smaller id.  Spark brings the segments that can hold the same windows together
(see :mod:`cleangate.llm.segments`); those of earlier documents are the
reference block that the next document is parsed against.  Each factor is the
longest continuation of a reference match.  A window that crosses the end of a
factor can still occur elsewhere in the block, so all those are looked up too.
Segments too many for one block are compared window by window in Spark instead.

Windows are judged on the input, not on what is left.  A null text has no
words; documents without an id come before all others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cleangate.llm.inputs import put_back, read_documents, set_aside
from cleangate.llm.segments import covered, crowded_repeats, shared_segments, with_spans
from cleangate.llm.stored import stored

WINDOW = 13
_GRAM = 4


def word_symbols(text: str) -> np.ndarray:
    words = text.encode().split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def word_cutter(text: str) -> Callable[[int, int], bytes]:
    words = text.encode().split()
    return lambda first, last: b" ".join(words[first:last])


def _windows(content: bytes) -> Iterator[bytes]:
    words = content.split(b" ")
    return (b" ".join(words[i : i + WINDOW]) for i in range(len(words) - WINDOW + 1))


class ReferenceBlock:
    """Word sequences of earlier documents, indexed by their windows."""

    def __init__(self):
        self.texts: list[list[bytes]] = []
        self.windows: dict[bytes, tuple[int, int]] = {}

    def add(self, words: list[bytes]) -> None:
        for i in range(len(words) - WINDOW + 1):
            self.windows.setdefault(b" ".join(words[i : i + WINDOW]), (len(self.texts), i))
        self.texts.append(words)

    def parse(self, words: list[bytes]) -> list[tuple[int, int]]:
        """Ranges of ``words`` covered by windows of the block."""
        found, at = [], 0
        while at + WINDOW <= len(words):
            match = self.windows.get(b" ".join(words[at : at + WINDOW]))
            if match is None:
                at += 1
                continue
            source, length = self.texts[match[0]][match[1] :], WINDOW
            while length < len(source) and at + length < len(words) and source[length] == words[at + length]:
                length += 1
            found.append((at, at + length))
            at += length - WINDOW + 1  # the first window that crosses the factor's end
        return found


def _parse_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Segments come sorted by key and document; one block is held at a time."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    docs, first, last = [], [], []
    for _, same_key in groupby(rows, key=lambda row: row[0]):
        block, known = ReferenceBlock(), set()
        for _, same_id in groupby(same_key, key=lambda row: row[1]):
            new = set()
            for _, _, doc, start, content in same_id:
                words = content.split(b" ")
                spans = [(0, len(words))] if content in known else block.parse(words)
                docs += [doc] * len(spans)
                first += [start + a for a, _ in spans]
                last += [start + b for _, b in spans]
                new.add(content)
            for content in sorted(new - known):
                block.add(content.split(b" "))
            known |= new
        if len(docs) > 50_000:
            yield _spans(docs, first, last)
            docs, first, last = [], [], []
    yield _spans(docs, first, last)


def _spans(docs: list[int], first: list[int], last: list[int]) -> pa.RecordBatch:
    arrays = [pa.array(docs, pa.int64()), pa.array(first, pa.int32()), pa.array(last, pa.int32())]
    return pa.RecordBatch.from_arrays(arrays, ["doc", "first", "last"])


def remove_earlier_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with ``kept`` (the words that stay, joined by blanks), ``n_words`` and ``n_removed``.

    Columns of those names are replaced.
    """
    keyed = set_aside(docs, "doc_id", "text").withColumn("doc", F.xxhash64("doc_id", "text"))
    segments, crowded = shared_segments(keyed, word_symbols, word_cutter, WINDOW, _GRAM, within_documents=False)
    together = segments.drop("last").repartition("key").sortWithinPartitions("key", "doc_id")
    spans = together.mapInArrow(_parse_segments, "doc bigint, first int, last int")
    several = crowded_repeats(crowded, _windows, WINDOW, within_documents=False)
    spans = stored(spans.unionByName(several), "passages")

    @F.arrow_udf("struct<kept:string,n_words:bigint,n_removed:bigint>")
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        rows = []
        for text, own in zip(texts, found):
            words = (text.as_py() or "").encode().split()
            gone = covered(own.as_py(), len(words))
            kept = b" ".join(w for w, g in zip(words, gone.tolist()) if not g)
            rows.append({"kept": kept.decode(), "n_words": len(words), "n_removed": int(gone.sum())})
        kind = pa.struct([("kept", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())])
        return pa.array(rows, kind)

    result = with_spans(keyed, spans).withColumn("spans", cut("text", "spans"))
    columns = {name: F.col(f"spans.{name}") for name in ("kept", "n_words", "n_removed")}
    return put_back(result.withColumns(columns), docs.columns, *columns)


def passages_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its words, how many were removed, and the digest of those that stay."""
    result = remove_earlier_passages(read_documents(spark, sf_dir).select("doc_id", "text"))
    return result.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
