"""Find benchmark passages in training documents and take them out.

Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased.
A benchmark item contributes every window of ``window`` consecutive words, or
all its words as one window when it has fewer.  The windows are broadcast as a
hash set, in blocks of bounded size, and every document is scanned whole.

Null and empty texts have no words and no hits.  Items without an id mark
words but are not listed; repeated items count once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cleangate.llm.inputs import read_documents, read_table
from cleangate.session import ensure_checkpoint_dir

WINDOW = 13
#: Benchmark text held in one broadcast, in bytes; longer benchmarks take several scans.
BLOCK_BYTES = 16_000_000
#: A document is contaminated when at least this share of its words is hit.
MIN_SHARE = 0.05

_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256)
)
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_HITS = "struct<n_words:bigint,spans:array<struct<start:bigint,end:bigint>>,items:array<string>>"
_HITS_ARROW = pa.struct(
    [
        ("n_words", pa.int64()),
        ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        ("items", pa.list_(pa.string())),
    ]
)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORD_BYTES).split()


class WindowSet(NamedTuple):
    """Windows of one block of items: their words, and by length the window's items."""

    vocabulary: frozenset[bytes]
    windows: dict[int, dict[bytes, set[str | None]]]


def window_set(items: list[tuple[str | None, str | None]], window: int) -> WindowSet:
    vocabulary: set[bytes] = set()
    windows: dict[int, dict[bytes, set[str | None]]] = {}
    for item_id, text in items:
        words = words_of(text)
        if not words:
            continue
        vocabulary.update(words)
        size = min(window, len(words))
        found = windows.setdefault(size, {})
        for i in range(len(words) - size + 1):
            found.setdefault(b" ".join(words[i : i + size]), set()).add(item_id)
    return WindowSet(frozenset(vocabulary), windows)


def scan(words: list[bytes], known: WindowSet) -> tuple[np.ndarray, set[str | None]]:
    """Which words lie in an occurrence of a known window, and the items it came from.

    Only stretches in which every word is known to the benchmark are looked up.
    """
    hit = np.zeros(len(words) + 1, np.int64)
    items: set[str | None] = set()
    strange = np.fromiter((w not in known.vocabulary for w in words), bool, len(words))
    before = np.concatenate(([0], np.cumsum(strange)))
    for size, windows in known.windows.items():
        for i in np.flatnonzero(before[size:] == before[:-size]).tolist():
            if found := windows.get(b" ".join(words[i : i + size])):
                items |= found
                hit[i] += 1
                hit[i + size] -= 1
    return np.cumsum(hit[:-1]) > 0, items


def _spans(hit: np.ndarray) -> list[dict[str, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate(([0], hit.view(np.int8), [0]))))
    return [{"start": s, "end": e} for s, e in edges.reshape(-1, 2).tolist()]


def _blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple]]:
    block, size = [], 0
    rows = benchmark.select(F.col(id_col).cast("string"), F.col(text_col).cast("string"))
    for item_id, text in rows.toLocalIterator():
        if block and size + len(text or "") > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += len(text or "")
    yield block


def _finder(known: Broadcast[WindowSet]):
    """Find one block's windows and add them to those of the blocks before."""

    @F.arrow_udf(_HITS)
    def find(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        rows = []
        for text, old in zip(texts, earlier):
            words = words_of(text.as_py())
            hit, items = scan(words, known.value)
            if old.is_valid:
                seen = old.as_py()
                items |= set(seen["items"])
                for span in seen["spans"]:
                    hit[span["start"] : span["end"]] = True
            listed = sorted(x for x in items if x is not None)
            rows.append({"n_words": len(words), "spans": _spans(hit), "items": listed})
        return pa.array(rows, _HITS_ARROW)

    return find


def mark_benchmark_windows(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW,
    into: str = "benchmark_hits",
) -> DataFrame:
    """Add column ``into``: word count, hit word ranges and hit items of each document.

    All other columns stay as they are; a column named ``into`` is replaced.
    """
    spark = docs.sparkSession
    marked = docs.withColumn(into, F.lit(None).cast(_HITS))
    for number, block in enumerate(_blocks(benchmark, item_id_col, item_text_col)):
        if number:
            ensure_checkpoint_dir(spark)
            marked = marked.checkpoint()
        known = spark.sparkContext.broadcast(window_set(block, window))

        find = _finder(known).asNondeterministic()
        marked = marked.withColumn(into, find(F.col(text_col), F.col(into)))
    return marked


def hit_words(hits: Column) -> Column:
    lengths = F.transform(hits["spans"], lambda s: s["end"] - s["start"])
    return F.aggregate(lengths, F.lit(0).cast("bigint"), lambda total, n: total + n)


def is_contaminated(hits: Column, min_share: float = MIN_SHARE) -> Column:
    """At least one word is hit, and ``min_share`` of all words or more."""
    n_hit = hit_words(hits)
    return (n_hit > 0) & (n_hit * round(1 / min_share) >= hits["n_words"])


@F.arrow_udf(StringType())
def cut_hit_passages(texts: pa.Array, hits: pa.Array) -> pa.Array:
    """Each text without its hit words and what stands between them."""
    out = []
    for text, hit in zip(texts, hits):
        value, spans = text.as_py(), hit["spans"].as_py() if hit.is_valid else None
        if value and spans:
            at = [m.span() for m in _WORD.finditer(value)]
            for span in reversed(spans):
                value = value[: at[span["start"]][0]] + value[at[span["end"] - 1][1] :]
        out.append(value)
    return pa.array(out, pa.string())


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that are not contaminated, with all their columns unchanged."""
    hits = "_benchmark_hits"
    marked = mark_benchmark_windows(docs, benchmark, into=hits)
    return marked.where(~is_contaminated(F.col(hits))).drop(hits)


def remove_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """All documents, with the passages that occur in the benchmark cut from their texts."""
    hits = "_benchmark_hits"
    marked = mark_benchmark_windows(docs, benchmark, into=hits)
    return marked.withColumn("text", cut_hit_passages("text", hits)).drop(hits)


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: how many words lie in benchmark passages, of how many items, and the verdict."""
    docs = read_documents(spark, sf_dir).select("doc_id", "text")
    marked = mark_benchmark_windows(docs, read_table(spark, sf_dir, "benchmark"), into="hits")
    hits = F.col("hits")
    return marked.select(
        "doc_id",
        hits["n_words"].alias("n_words"),
        hit_words(hits).alias("n_hit"),
        F.size(hits["items"]).cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", hits["items"]), 256).alias("items_sha256"),
        is_contaminated(hits).alias("contaminated"),
    )
