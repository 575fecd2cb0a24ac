"""Ranked search against a plain scorer, with tiles small enough that several are needed."""

import math
import random
import re
from collections import Counter

import pytest

from cleangate.llm import lexical_search
from cleangate.llm.lexical_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}


def plain_ranking(docs, items, best=10):
    counts = [(doc_id, Counter(TERM.findall((text or "").translate(LOWER)))) for doc_id, text in docs]
    n = sum(bool(c) for _, c in counts)
    total = sum(c.total() for _, c in counts)
    holding = Counter(term for _, c in counts for term in c)
    out = []
    for item_id, text in items:
        scored = []
        for doc_id, c in counts:
            score = 0
            for term in set(TERM.findall((text or "").translate(LOWER))) & set(c):
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * holding[term] + 1)))
                damping = 10 + 90 * c.total() * n // total
                score += weight * (10**9 * c[term] // (1000 * c[term] + 8 * damping))
            if score > 0:
                scored.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:best], 1)]
    return sorted(out)


@pytest.fixture()
def small_tiles(monkeypatch):
    for name, value in {"PASS_TERMS": 60, "TILE_ITEMS": 3, "TILE_TERMS": 8, "TILE_DOCUMENTS": 16}.items():
        monkeypatch.setattr(lexical_search, name, value)


def made_up_texts():
    source = random.Random(11)
    words = [f"w{i}" for i in range(60)] + ["Ärger", "ärger", "ABC", "abc", "日本", "x-y", "10%"]
    text = lambda longest: " ".join(source.choices(words, k=source.randint(0, longest)))
    docs = [(i, text(40)) for i in range(150)]
    docs += [(200 + i, docs[3][1]) for i in range(40)]  # copies, whose scores are equal
    docs += [(300, None), (301, ""), (302, "... !"), (303, "w1 " * 3000)]
    return docs, [(i, text(12)) for i in range(20)] + [(50, None), (51, "unseen")]


@pytest.mark.parametrize("parts", [1, 7])
def test_every_rank_matches_a_plain_scorer(spark, small_tiles, parts):
    docs, items = made_up_texts()
    found = rank_documents(
        spark.createDataFrame(docs, "doc_id bigint, text string").repartition(parts),
        spark.createDataFrame(items, "item_id bigint, text string"),
    )
    assert sorted(map(tuple, found.collect())) == plain_ranking(docs, items)


def test_items_that_share_an_id_are_one_item(spark):
    docs = spark.createDataFrame(
        [(1, "red fox", "x"), (1, "red fox", "x"), (None, "red fox", "y"), (2, "blue", None), (3, "other", "z")],
        "doc_id bigint, text string, item string",
    )
    items = spark.createDataFrame([("a", "red", 1), ("a", "blue red", 2), (None, "fox", 3)], "item_id string, text string, rank int")
    rows = [tuple(r)[:3] for r in rank_documents(docs, items).orderBy("item_id", "rank").collect()]
    assert rows == [(None, 1, None), (None, 2, 1), (None, 3, 1), ("a", 1, 2), ("a", 2, None), ("a", 3, 1), ("a", 4, 1)]


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([(1, "red fox")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "red")], "item_id bigint, text string")
    assert rank_documents(docs.limit(0), items).collect() == []
    assert rank_documents(docs, items.limit(0)).collect() == []


def test_products_of_a_full_tile_are_exact():
    largest_weight = 1000 * math.log(2.0**63)
    assert largest_weight * 10**6 * lexical_search.TILE_TERMS < 2**53
