"""Rank all documents for each query item by the terms they share, with exact integer scores.

Terms are runs of letters, digits and non-ASCII characters, A-Z lower-cased.
A term counts more the fewer documents hold it, and less for each further
occurrence and the longer the document is; every part of a score is an integer.

Items are few and documents many, so the items' terms are given to every task
and the documents stay where they are.  Each task multiplies tiles: the weights
of some items over a compact vocabulary, times the impacts of some documents
over the same terms.  A product of at most ``TILE_TERMS`` terms stays below
2**53, so the matrix product of doubles is exact in any order of summation.
Only each task's best documents per item leave it.

Items that share an id are one item with the terms of all its texts; null is an
id like any other.  Repeated documents are ranked one by one.  Null and empty
texts have no terms and are never found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from cleangate.llm.inputs import read_documents, read_table
from cleangate.operators.topk import top_k_per_group

BEST = 10
#: Item terms and items searched for in one pass over the documents; others take further passes.
PASS_TERMS, PASS_ITEMS = 200_000, 5_000
#: Sides of the tiles: 8 MB of weights, 16 MB of impacts.
TILE_ITEMS, TILE_TERMS, TILE_DOCUMENTS = 256, 4096, 512
#: Words held at once; a tile of long documents has fewer of them.
TILE_WORDS = 2_000_000

_TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


class Vocabulary(dict):
    """Numbers of the item terms; all other words share the number after the last."""

    def __missing__(self, term: bytes) -> int:
        return len(self)


class ItemTile(NamedTuple):
    """Up to ``TILE_ITEMS`` items and up to ``TILE_TERMS`` of their terms, as places in a matrix."""

    first_item: int
    n_items: int
    terms: np.ndarray
    rows: np.ndarray
    columns: np.ndarray


class Items(NamedTuple):
    """The items of one pass."""

    ids: pa.Array
    vocabulary: Vocabulary
    tiles: list[ItemTile]


class DocumentTile(NamedTuple):
    """Some documents and how often each holds each item term."""

    ids: pa.Array
    n_terms: np.ndarray
    document: np.ndarray
    term: np.ndarray
    count: np.ndarray


class Corpus(NamedTuple):
    """What the scores need to know of all documents."""

    n_documents: int
    n_terms: int
    weights: np.ndarray


def _terms_per_item(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    lowered = F.translate(F.col(text_col).cast("string"), _UPPER, _LOWER)
    terms = items.select(F.col(id_col), F.explode(F.regexp_extract_all(lowered, F.lit(_TERM), F.lit(0))).alias("term"))
    return terms.groupBy(id_col).agg(F.collect_set("term").alias("terms"))


def _lay_out(block: list[tuple], id_type: pa.DataType) -> Items:
    vocabulary, tiles = Vocabulary(), []
    for _, terms in block:
        for term in terms:
            vocabulary.setdefault(term.encode(), len(vocabulary))
    for first in range(0, len(block), TILE_ITEMS):
        members = [[vocabulary[t.encode()] for t in terms] for _, terms in block[first : first + TILE_ITEMS]]
        rows = np.repeat(np.arange(len(members)), [len(m) for m in members])
        numbers, columns = np.unique(np.concatenate(members), return_inverse=True)
        for start in range(0, len(numbers), TILE_TERMS):
            here = (columns >= start) & (columns < start + TILE_TERMS)
            terms = numbers[start : start + TILE_TERMS]
            tiles.append(ItemTile(first, len(members), terms, rows[here], columns[here] - start))
    return Items(pa.array([i for i, _ in block], id_type), vocabulary, tiles)


def _passes(items: DataFrame, id_col: str, text_col: str) -> Iterator[Items]:
    """Items in blocks of bounded size; the Spark driver holds one block at a time."""
    id_type = to_arrow_type(items.schema[id_col].dataType)
    block, size = [], 0
    for item_id, terms in _terms_per_item(items, id_col, text_col).toLocalIterator():
        if block and (size + len(terms) > PASS_TERMS or len(block) == PASS_ITEMS):
            yield _lay_out(block, id_type)
            block, size = [], 0
        block.append((item_id, terms))
        size += len(terms)
    if block:
        yield _lay_out(block, id_type)


def _document_tiles(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[DocumentTile]:
    def tile() -> DocumentTile:
        lengths = np.array([len(n) for n in numbers], np.int64)
        every = np.concatenate(numbers).astype(np.int64)
        owner = np.repeat(np.arange(len(numbers)), lengths)
        known = every < len(vocabulary)
        places, count = np.unique(owner[known] * len(vocabulary) + every[known], return_counts=True)
        return DocumentTile(pa.array(ids, pa.int64()), lengths, *np.divmod(places, len(vocabulary)), count)

    ids, numbers, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            words = (text.as_py() or "").encode().translate(_TERM_BYTES).split()
            ids.append(doc_id)
            numbers.append(np.fromiter(map(vocabulary.__getitem__, words), np.int32, len(words)))
            size += len(words)
            if len(ids) == TILE_DOCUMENTS or size >= TILE_WORDS:
                yield tile()
                ids, numbers, size = [], [], 0
    if ids:
        yield tile()


def _survey(docs: DataFrame, items) -> Corpus:
    """Count documents, terms, and the documents that hold each item term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = items.value.vocabulary
        totals = np.zeros(len(vocabulary) + 2, np.int64)
        for tile in _document_tiles(batches, vocabulary):
            totals[:-2] += np.bincount(tile.term, minlength=len(vocabulary))
            totals[-2:] += np.count_nonzero(tile.n_terms), tile.n_terms.sum()
        found = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(totals[found])], ["number", "total"])

    counted = docs.mapInArrow(count, "number bigint, total bigint").groupBy("number").agg(F.sum("total"))
    size = len(items.value.vocabulary)
    totals = dict.fromkeys(range(size + 2), 0) | dict(map(tuple, counted.collect()))
    n_documents, n_terms = totals[size], totals[size + 1]
    rarity = ((2 * n_documents + 2) / (2 * totals[number] + 1) for number in range(size))
    return Corpus(n_documents, n_terms, np.array([math.floor(1000 * math.log(r)) for r in rarity], np.float64))


def _impacts(tile: DocumentTile, corpus: Corpus) -> np.ndarray:
    """Below 10**6 each.  Long documents are damped relative to the mean length."""
    damping = [10 + 90 * n * corpus.n_documents // max(corpus.n_terms, 1) for n in tile.n_terms.tolist()]
    return 1_000_000_000 * tile.count // (1000 * tile.count + 8 * np.array(damping, np.int64)[tile.document])


def _scores(tile: DocumentTile, items: Items, corpus: Corpus) -> np.ndarray:
    """One row per item, one column per document."""
    impacts = _impacts(tile, corpus)
    scores = np.zeros((len(items.ids), len(tile.ids)), np.int64)
    for part in items.tiles:
        column_of = np.full(len(items.vocabulary), -1)
        column_of[part.terms] = np.arange(len(part.terms))
        column = column_of[tile.term]
        here = column >= 0
        weights = np.zeros((part.n_items, len(part.terms)))
        weights[part.rows, part.columns] = corpus.weights[part.terms[part.columns]]
        dense = np.zeros((len(part.terms), len(tile.ids)))
        dense[column[here], tile.document[here]] = impacts[here]
        scores[part.first_item : part.first_item + part.n_items] += (weights @ dense).astype(np.int64)
    return scores


class Best:
    """The best documents of each item so far; equal scores go by document id, null ids first."""

    def __init__(self, n_items: int, k: int):
        self.k = k
        self.least = np.ones(n_items, np.int64)
        self.found = np.zeros((4, 0), np.int64)

    def add(self, ids: pa.Array, scores: np.ndarray) -> None:
        item, document = np.nonzero(scores >= self.least[:, None])
        has_id = ids.is_valid().to_numpy(zero_copy_only=False)
        doc_id = ids.fill_null(0).to_numpy(zero_copy_only=False)
        new = np.stack([item, scores[item, document], has_id[document], doc_id[document]])
        every = np.concatenate([self.found, new], axis=1)
        every = every[:, np.lexsort((every[3], every[2], -every[1], every[0]))]
        starts = np.searchsorted(every[0], np.arange(len(self.least)))
        rank = np.arange(every.shape[1]) - starts[every[0]]
        self.found = every[:, rank < self.k]
        last = every[:, rank == self.k - 1]
        self.least[last[0]] = last[1]


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    best: int = BEST,
) -> DataFrame:
    """Each item's ``best`` documents with a score above 0: ``item_id_col``, ``rank``, ``doc_id``, ``score``."""
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string"))
    item_type = items.schema[item_id_col].dataType.simpleString()
    schema = f"item {item_type}, doc_id bigint, score bigint"

    def search(known, corpus: Corpus) -> DataFrame:
        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            top = Best(len(known.value.ids), best)
            for tile in _document_tiles(batches, known.value.vocabulary):
                top.add(tile.ids, _scores(tile, known.value, corpus))
            item, scores, has_id, doc_id = top.found
            columns = [known.value.ids.take(pa.array(item)), pa.array(doc_id, mask=has_id == 0), pa.array(scores)]
            yield pa.RecordBatch.from_arrays(columns, ["item", "doc_id", "score"])

        return texts.mapInArrow(score, schema)

    found = [spark.createDataFrame([], schema)]
    for block in _passes(items, item_id_col, item_text_col):
        known = spark.sparkContext.broadcast(block)
        found.append(search(known, _survey(texts, known)))
    candidates = reduce(DataFrame.unionByName, found)
    ranked = top_k_per_group(candidates, ["item"], [F.desc("score"), F.asc("doc_id")], best)
    return ranked.select(F.col("item").alias(item_id_col), "rank", "doc_id", "score")


def benchmark_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents closest to each benchmark item, to review what training texts resemble the benchmark."""
    return rank_documents(read_documents(spark, sf_dir), read_table(spark, sf_dir, "benchmark"))
