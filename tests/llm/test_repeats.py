"""Removal of repeated bytes, passages and lines against brute-force versions.

All documents here are made up from random letters.
"""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from cleangate.llm import line_dedup, segments, substring_dedup, suffix_dedup

SCHEMA = "doc_id long, text string, doc string"
SCHEMA_KEYED = "doc_id long, doc long, text string"


def made_documents(alphabet, blank, seed):
    rng = random.Random(seed)
    passages = ["".join(rng.choices(alphabet, k=400)) for _ in range(8)]
    docs = []
    for number in range(120):
        parts = []
        for _ in range(rng.randint(0, 4)):
            start = rng.randrange(300)
            parts.append(rng.choice(passages)[start : start + rng.randint(20, 300)])
        docs.append((number, blank.join(parts), "clashing name"))
    odd = [None, "", "a " * 700, "a " * 300, "ab" * 300, docs[5][1]]
    return docs + [(1000 + i, text, None) for i, text in enumerate(odd)]


def digest(data):
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize("crowded", [segments.CROWDED, 2000, 0])
def test_repeated_bytes(spark, monkeypatch, crowded):
    monkeypatch.setattr(segments, "CROWDED", crowded)
    docs = made_documents("abé\0 \n", "", 1)
    seen, expected = set(), {}
    for doc_id, text, _ in docs:
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - suffix_dedup.WINDOW + 1):
            window = data[i : i + suffix_dedup.WINDOW]
            if window in seen:
                gone[i : i + suffix_dedup.WINDOW] = [True] * suffix_dedup.WINDOW
            seen.add(window)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(b for b, g in zip(data, gone) if not g)
        expected[doc_id] = (len(data), sum(gone), runs, digest(kept))
    result = suffix_dedup.remove_repeated_bytes(spark.createDataFrame(docs, SCHEMA))
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, digest(r.kept)) for r in result.collect()}
    assert found == expected


@pytest.mark.parametrize("crowded", [segments.CROWDED, 200, 0])
def test_earlier_passages(spark, monkeypatch, crowded):
    monkeypatch.setattr(segments, "CROWDED", crowded)
    docs = made_documents("ab c ", " ", 2)
    first, expected = {}, {}
    size = substring_dedup.WINDOW
    for doc_id, text, _ in docs:
        words = (text or "").split()
        for i in range(len(words) - size + 1):
            first.setdefault(tuple(words[i : i + size]), doc_id)
    for doc_id, text, _ in docs:
        words = (text or "").split()
        gone = [False] * len(words)
        for i in range(len(words) - size + 1):
            if first[tuple(words[i : i + size])] < doc_id:
                gone[i : i + size] = [True] * size
        kept = " ".join(w for w, g in zip(words, gone) if not g)
        expected[doc_id] = (len(words), sum(gone), kept)
    result = substring_dedup.remove_earlier_passages(spark.createDataFrame(docs, SCHEMA))
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in result.collect()} == expected


def test_no_task_gets_all_segments_of_a_crowded_key(spark, monkeypatch):
    """Made-up documents that share one passage, each with other text around it."""
    monkeypatch.setattr(segments, "CROWDED", 5000)
    rng = random.Random(5)
    passage = "".join(rng.choices("abcdefgh", k=150))
    around = ["".join(rng.choices("abcdefgh", k=200)) for _ in range(200)]
    docs = spark.createDataFrame([(n, n, x[:100] + passage + x[100:]) for n, x in enumerate(around)], SCHEMA_KEYED)
    few, many = segments.shared_segments(
        docs, suffix_dedup.byte_symbols, suffix_dedup.byte_cutter, suffix_dedup.WINDOW, 32, within_documents=True
    )
    sizes = [r.size for r in few.groupBy("key").agg(F.sum(F.length("content")).alias("size")).collect()]
    assert max(sizes, default=0) <= 5000
    assert many.select("content").distinct().count() > 100


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def changed(line, times, rng):
    for _ in range(times):
        i = rng.randrange(len(line))
        line = line[:i] + rng.choice(["", "é", "🙂x"]) + line[i + rng.randint(0, 1) :]
    return line


def same_line(a, b):
    if a == b:
        return True
    long_enough = min(len(a), len(b)) >= line_dedup.MIN_CHARS
    return long_enough and abs(len(a) - len(b)) <= 2 and edits(a, b) <= line_dedup.MAX_EDITS


def test_repeated_lines(spark):
    rng = random.Random(3)
    base = ["".join(rng.choices("abcdefgh ", k=rng.randint(30, 80))) for _ in range(40)]
    docs = [
        (n, "\n".join(changed(rng.choice([*base, " short"]), rng.randint(0, 3), rng) for _ in range(rng.randint(0, 5))))
        for n in range(100)
    ]
    docs += [(1000, None), (1001, ""), (1002, "\n \n")]
    earlier, expected = [], {}
    for doc_id, text in docs:
        kept = []
        for line in (text or "").split("\n"):
            if not line.strip():
                kept.append(line)
                continue
            if not any(same_line(line, other) for other in earlier):
                kept.append(line)
            earlier.append(line)
        expected[doc_id] = None if text is None else "\n".join(kept)
    result = line_dedup.remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in result.collect()} == expected


def test_family_of_line_variants(spark):
    """Made-up lines that all share most of their text, some within reach of each other and some not."""
    rng = random.Random(8)
    line = "the report of page 0000 was sent to all members of the board in good time"
    variants = [changed(line.replace("0000", str(n)), rng.randint(0, 2), rng) for n in range(950, 1050)]
    docs = [(n, variant) for n, variant in enumerate(variants)] + [(None, line), (7, "another line under the same id")]
    result = line_dedup.remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"))
    gone = {r.doc_id for r in result.collect() if r.n_removed}
    ordered = [line, *variants]
    assert gone == {n - 1 for n in range(1, 101) if any(same_line(ordered[n], other) for other in ordered[:n])}


@pytest.mark.parametrize(
    "remove",
    [suffix_dedup.remove_repeated_bytes, substring_dedup.remove_earlier_passages, line_dedup.remove_repeated_lines],
)
def test_empty_table(spark, remove):
    assert remove(spark.createDataFrame([], "doc_id long, text string")).count() == 0
