"""Bring together the stretches of documents that can hold a repeated window.

A window of ``size`` symbols is represented by the smallest hash of the
``gram`` symbols long strings in it.  Neighbouring windows mostly share it and
form one segment, so equal windows lie in segments of equal key wherever they
occur, and segments whose key occurs once need not be looked at again.

The segments of most keys are few enough to be compared in one task.  A passage
that very many documents share, each with other text around it, gives one key
more segments than a task can hold; their windows are compared one by one,
spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from cleangate.llm.stored import stored

_FACTOR = 0x9E3779B97F4A7C15
_PLACES = "key bigint, doc bigint, first int, last int, twice boolean"
_SEGMENTS = "key bigint, doc_id bigint, doc bigint, first int, last int, content binary"
_WINDOWS = "digest binary, doc_id bigint, doc bigint, first int"
#: Symbols in the segments of one key above which no single task gets them all.
CROWDED = 200_000
#: Small batches are joined until they hold this many bytes.
_BATCH_BYTES = 4_000_000


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in fewer batches."""
    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += batch.nbytes
        if size >= _BATCH_BYTES:
            yield pa.concat_batches(waiting)
            waiting, size = [], 0
    if waiting:
        yield pa.concat_batches(waiting)


def window_keys(symbols: np.ndarray, size: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """The key of every window and the hash of every gram.

    ``symbols`` are unsigned 64-bit, ``gram`` is a power of two.
    """
    if len(symbols) < size:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes, length, factor = symbols, 1, _FACTOR
    while length < gram:
        hashes = hashes[:-length] * np.uint64(factor) + hashes[length:]
        length, factor = 2 * length, factor * factor % (1 << 64)
    hashes = (hashes ^ hashes >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(32)
    smallest, covered, wanted = hashes, 1, size - gram + 1
    while covered < wanted:
        step = min(covered, wanted - covered)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        covered += step
    return smallest.view(np.int64), hashes.view(np.int64)


def shared_segments(
    docs: DataFrame,
    symbols: Callable[[str], np.ndarray],
    cutter: Callable[[str], Callable[[int, int], bytes]],
    size: int,
    gram: int,
    within_documents: bool,
) -> tuple[DataFrame, DataFrame]:
    """Segments that can hold a repeated window: key, doc_id, doc, first symbol, last (exclusive) and content.

    Their key occurs in another segment or, for repeats ``within_documents``,
    again in the same document.  The second table has the segments of crowded
    keys, the first all others.

    ``docs`` has doc_id, doc (a hash that tells documents apart) and text.
    ``symbols`` turns a text into its symbols, ``cutter`` into a function that
    gives the content between two of them.
    """

    names = ["key", "doc", "first", "last", "twice"]

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text in zip(batch.column("doc").to_pylist(), batch.column("text")):
                keys, hashes = window_keys(symbols(text.as_py() or ""), size, gram)
                if len(keys):
                    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
                    last = np.append(first[1:], len(keys)) - 1 + size
                    columns = [keys[first], np.full(len(first), doc), first.astype(np.int32), last.astype(np.int32)]
                    twice = np.zeros(len(first), bool)
                    if within_documents:
                        hashes.sort()
                        begin = np.searchsorted(hashes, columns[0])
                        twice = hashes[np.minimum(begin + 1, len(hashes) - 1)] == columns[0]
                        twice &= begin + 1 < len(hashes)
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*columns, twice)], names)

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key", "doc_id", "doc", "first", "last", "content"]
        for batch in batches:
            for doc_id, doc, text, found in zip(*batch.columns):
                between = cutter(text.as_py())
                key, first, last, _ = found.values.flatten()
                cut = pa.array(map(between, first.to_pylist(), last.to_pylist()), pa.binary())
                columns = [key, pa.repeat(doc_id, len(key)), pa.repeat(doc, len(key)), first, last, cut]
                yield pa.RecordBatch.from_arrays(columns, names)

    placed = docs.select("doc", "text").mapInArrow(lambda batches: _gathered(places(batches)), _PLACES)
    same_key = Window.partitionBy("key")
    counted = placed.select(
        "*",
        F.count("*").over(same_key).alias("n"),
        F.bool_or("twice").over(same_key).alias("again"),
        (F.sum(F.col("last") - F.col("first")).over(same_key) > CROWDED).alias("crowded"),
    )
    by_doc = counted.where("n > 1 or again").groupBy("doc").agg(
        F.collect_set(F.struct("key", "first", "last", "crowded")).alias("found")
    )
    by_doc = stored(by_doc, "segments")

    def cut_out(chosen: Callable[[Column], Column]) -> DataFrame:
        found = by_doc.select("doc", F.filter("found", chosen).alias("found")).where(F.size("found") > 0)
        wanted = docs.select("doc_id", "doc", "text").join(found, "doc").select("doc_id", "doc", "text", "found")
        return wanted.mapInArrow(lambda batches: _gathered(contents(batches)), _SEGMENTS)

    return cut_out(lambda place: ~place["crowded"]), cut_out(lambda place: place["crowded"])


def crowded_repeats(
    segments: DataFrame, windows: Callable[[bytes], Iterator[bytes]], size: int, within_documents: bool
) -> DataFrame:
    """Columns doc, first and last: what windows cover that also stand at an earlier place.

    ``windows`` gives the windows of a segment's content, each ``size`` symbols
    long.  An aggregate finds the first place of each; all other places are
    repeats.  Unless ``within_documents``, every place in the documents of
    smallest id counts as first.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            smallest: dict[bytes, tuple[bool, int]] = {}
            for doc_id, doc, first, content in zip(*batch.columns):
                own, data = (doc_id.is_valid, doc_id.as_py() or 0), content.as_py()
                if smallest.get(data, own) < own:  # none of its windows is a first one
                    continue
                smallest[data] = own
                found = pa.array(map(xxh3_128_digest, windows(data)), pa.binary())
                starts = pa.array(np.arange(len(found), dtype=np.int32) + first.as_py(), pa.int32())
                columns = [found, pa.repeat(doc_id, len(found)), pa.repeat(doc, len(found)), starts]
                yield pa.RecordBatch.from_arrays(columns, ["digest", "doc_id", "doc", "first"])

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, found, firsts in zip(*batch.columns):
                places = zip(*(column.to_pylist() for column in found.values.flatten()))
                starts = np.concatenate([np.arange(first, last - size + 1) for first, last in places])
                if firsts.is_valid:
                    starts = np.setdiff1d(starts, firsts.values.to_numpy())
                starts.sort()
                runs = np.split(starts, np.flatnonzero(np.diff(starts) != 1) + 1)
                rows += [(doc.as_py(), int(run[0]), int(run[-1]) + size) for run in runs if len(run)]
            kinds = (pa.int64(), pa.int32(), pa.int32())
            columns = [pa.array(values, kind) for values, kind in zip(zip(*rows) if rows else [()] * 3, kinds)]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "first", "last"])

    segments = stored(segments, "crowded-segments")
    placed = segments.select("doc_id", "doc", "first", "content").mapInArrow(
        lambda batches: _gathered(digests(batches)), _WINDOWS
    )
    if within_documents:
        earliest = placed.groupBy("digest").agg(F.min(F.struct("doc_id", "doc", "first")).alias("at"))
        firsts = earliest.select("at.doc", "at.first")
    else:
        by_id = placed.groupBy("digest", "doc_id").agg(F.collect_set(F.struct("doc", "first")).alias("places"))
        earliest = by_id.groupBy("digest").agg(F.min(F.struct("doc_id", "places")).alias("at"))
        firsts = earliest.select(F.inline("at.places"))
    firsts = firsts.groupBy("doc").agg(F.collect_set("first").alias("firsts"))
    by_doc = segments.groupBy("doc").agg(F.collect_set(F.struct("first", "last")).alias("found"))
    return by_doc.join(firsts, "doc", "left").mapInArrow(others, "doc bigint, first int, last int")


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``docs`` and, in ``spans``, all (first, last) symbols to remove from each; null if none."""
    by_doc = spans.groupBy("doc").agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    return docs.join(by_doc, "doc", "left")


def covered(spans: list[dict] | None, length: int) -> np.ndarray:
    """Which of ``length`` symbols lie in a span."""
    change = np.zeros(length + 1, np.int64)
    if spans:
        np.add.at(change, [s["first"] for s in spans], 1)
        np.add.at(change, [s["last"] for s in spans], -1)
    return np.cumsum(change[:-1]) > 0
