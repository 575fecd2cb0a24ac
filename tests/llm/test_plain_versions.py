"""Fingerprints, text statistics, benchmark passages and archives against plain versions of the same rules.

All texts are made up from random words.
"""

import hashlib
import random
import re
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from cleangate.llm import decontaminate, quality, simhash, warc
from cleangate.session import fresh_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " \t\n\x0b\f\r", "one", "É é", "a b c \x1cd", "x " * 5000, "\0 \0\0"]


def made_texts(count, words, seed):
    """Texts of few different words, so that they repeat lines and passages; some repeat another text."""
    rng = random.Random(seed)
    texts = []
    for _ in range(count):
        parts = []
        for _ in range(rng.randint(0, 6)):
            line = rng.choices(words, k=rng.randint(0, 12))
            parts += [rng.choice([" ", "  ", "\t"]).join(line)] * rng.choice([1, 1, 1, 3])
        texts.append(rng.choice(["\n", "\n", "\r\n", " "]).join(parts))
    return ODD_TEXTS + texts + texts[:5]


def ascii_lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("shingle_words", [1, 3, 5])
def test_fingerprints(shingle_words):
    for text in made_texts(200, ["a", "B", "Ça", "É", "d,", "🙂", "ß"], 1) + ["Long text " * 40_000]:
        words = WORD.findall(ascii_lower(text))
        starts = range(max(len(words) - shingle_words, 0) + 1) if words else []
        hashes = [xxh64_intdigest(" ".join(words[i : i + shingle_words]).encode(), 42) for i in starts]
        expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text, shingle_words) % (1 << 64) == expected


def plain_statistics(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if times[window] > 1 for k in range(8)}
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def test_text_statistics(spark):
    texts = made_texts(300, ["a", "b#", "<c>", "dé", "🙂", *"efghijklmnop"], 2)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    judged = quality.judge(docs, spark.createDataFrame([], "doc_id long, quality int"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    found = {row[0]: tuple(row[1:]) for row in judged.select("doc_id", *names).collect()}
    assert found == {i: plain_statistics(text) for i, text in enumerate(texts)}


def plain_hits(text, items):
    """Words, hit words and items of a text."""
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    words, hit, found = split(ascii_lower(text)), set(), set()
    for item_id, item in items:
        item_words = split(ascii_lower(item))
        size = min(13, len(item_words))
        windows = {tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(item_id))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block_bytes", [decontaminate.BLOCK_BYTES, 100])
def test_benchmark_hits(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block_bytes)
    rng = random.Random(3)
    passages = [[rng.choice(["a", "B", "é9", "c-d", "_e", "f's"]) for _ in range(30)] for _ in range(6)]

    def cut(longest):
        start = rng.randrange(15)
        return " ".join(rng.choice(passages)[start : start + rng.randint(1, longest)])

    items = [(i, cut(25)) for i in range(8)] + [(20, None), (21, "-"), (22, "É9 a"), (3, "another text of an item")]
    texts = ODD_TEXTS + [", ".join(cut(30) for _ in range(rng.randint(0, 4))) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    marked = decontaminate.mark_benchmark_windows(docs, benchmark, into="hits")
    rows = marked.select("doc_id", "hits", decontaminate.hit_words(marked["hits"]).alias("n_hit")).collect()
    found = {r.doc_id: (r.hits["n_words"], r.n_hit, sorted(r.hits["items"])) for r in rows}
    assert found == {i: plain_hits(text, items) for i, text in enumerate(texts)}


def test_archived_payloads(spark):
    texts = made_texts(150, ["<p>", "é", "text\r\n\r\n", "WARC/1.1", "🙂"], 4)
    rng = random.Random(4)
    ids = rng.sample(range(1000), len(texts))
    pages = spark.createDataFrame([(i, f"http://h/{i}", t) for i, t in zip(ids, texts)], "page_id long, url string, html string")
    first, expected = {}, {}
    for page_id, text in sorted(zip(ids, texts)):
        payload = (text or "").encode()
        original = first.setdefault(payload, page_id) if len(payload) >= 100 else page_id
        refers_to = None if original == page_id else original
        kept = payload if refers_to is None else None
        expected[page_id] = (f"http://h/{page_id}", len(payload), hashlib.sha256(payload).hexdigest(), refers_to, kept)
    assert any(row[3] is not None for row in expected.values())
    archives = warc.write_archives(pages, fresh_dir(spark, "t"))
    found = {
        r.page_id: (r.url, r.payload_bytes, r.payload_digest, r.refers_to, None if r.payload is None else bytes(r.payload))
        for r in warc.read_archives(archives).collect()
    }
    assert found == expected
