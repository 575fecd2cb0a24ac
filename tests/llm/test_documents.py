"""Near-duplicates, benchmark passages, quality rules, token ids, pages and archives on made-up rows."""

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from cleangate.llm import bpe, decontaminate, html_text, quality, simhash, token_files, warc
from cleangate.session import fresh_dir

ODD_TEXTS = [None, "", " \n\t ", "one", "a" * 3000, "It's 12 o'clock.\r\n", "<|endoftext|>x", "Σ ς é 🙂   日本"]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def made_texts(count, seed=1):
    rng = random.Random(seed)
    pieces = [*"ab  \n'sTé.,019\x1c\x85ß²本🙂_", "<|endoftext|>", "'re", "word "]
    return ODD_TEXTS + ["".join(rng.choices(pieces, k=rng.randint(0, 40))) for _ in range(count)]


def test_near_links_connect_what_is_linked(spark):
    rng = random.Random(4)
    values = set()
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(12):
            value ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
            values.add(value)
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    expected = list(range(len(signed)))
    for i, a in enumerate(signed):
        for j in range(i):
            if ((a ^ signed[j]) & (1 << 64) - 1).bit_count() <= simhash.RADIUS:
                old, new = expected[i], expected[j]
                expected = [new if e == old else e for e in expected]
    links = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "print long"))
    groups = {v: v for v in signed}
    for row in links.collect():
        old, new = groups[row.src], groups[row.dst]
        groups = {k: new if g == old else g for k, g in groups.items()}
    found = [groups[v] for v in signed]
    assert [expected.index(x) for x in expected] == [found.index(x) for x in found]


def test_near_duplicate_groups(spark):
    rows = [(3, "a b c d"), (1, "A b  c d"), (2, None), (5, ""), (None, "a b c d"), (7, "x"), (7, "x")]
    docs = spark.createDataFrame([(*r, "kept") for r in rows], "doc_id long, text string, root string")
    groups = simhash.near_duplicate_groups(docs)
    assert sorted((r.doc_id or 0, r.component_id) for r in groups.collect()) == [
        (0, 1), (1, 1), (2, 2), (3, 1), (5, 2), (7, 7), (7, 7),
    ]
    assert sorted(r.doc_id for r in simhash.keep_one_per_group(docs).collect()) == [1, 2, 7]


def test_benchmark_passages(spark):
    passage = " ".join(f"w{i}" for i in range(15))
    benchmark = spark.createDataFrame([(1, passage), (2, "Tiny item"), (3, None)], "item_id long, text string")
    filler = " ".join(["other"] * 400)
    docs = [(1, f"x {passage.upper()}, y"), (2, "a TINY-item!"), (3, f"{filler} tiny item"), (4, None), (5, filler)]
    marked = decontaminate.mark_benchmark_windows(
        spark.createDataFrame(docs, "doc_id long, text string"), benchmark, into="hits"
    ).withColumn("bad", decontaminate.is_contaminated(decontaminate.F.col("hits")))
    found = {r.doc_id: (r.hits["items"], r.bad) for r in marked.collect()}
    assert found == {1: (["1"], True), 2: (["2"], True), 3: (["2"], False), 4: ([], False), 5: ([], False)}
    cut = decontaminate.remove_benchmark_passages(spark.createDataFrame(docs, "doc_id long, text string"), benchmark)
    assert {r.doc_id: r.text for r in cut.collect()}[1] == "x , y"


def test_quality_counts(spark):
    repeated = "a b c d e f g h i a b c d e f g h"
    docs = spark.createDataFrame([(1, repeated), (2, None), (3, "x#\nx#\n \n")], "doc_id long, text string")
    rows = {r.doc_id: r for r in quality.judge(docs, spark.createDataFrame([], "doc_id long, quality int")).collect()}
    assert (rows[1].n_words, rows[1].n_repeat_words, rows[1].kept) == (17, 16, False)
    assert (rows[2].n_words, rows[2].word_chars, rows[2].base_failed) == (0, 0, True)
    assert (rows[3].n_symbols, rows[3].n_dup_lines, rows[3].word_chars) == (2, 1, 4)


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_clean_documents_stay_without_trusted_ones(spark, labels):
    varied = " ".join(f"{a}{b}" for a in "bcdfgh" for b in ("ation", "ing", "ed", "er", "ous"))
    docs = spark.createDataFrame([(i, f"{varied} {i}") for i in range(1, 2000)] + [(0, "short")], "doc_id long, text string")
    judged = quality.judge(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    assert [r.doc_id for r in judged.where("not kept").collect()] == [0]


@pytest.mark.parametrize("name, make", [("word_bpe_49k.json", bpe.ForcedBoundaryCodec), ("byte_bpe_50k.json", token_files.TextEncoder)])
def test_ids_equal_the_librarys(name, make):
    with open(tokenizer(name), encoding="utf-8") as file:
        encoder = make(file.read())
    library = Tokenizer.from_file(tokenizer(name))
    for text in made_texts(1500):
        expected = library.encode(text or "", add_special_tokens=False).ids
        ids = encoder.encode(text)
        assert np.frombuffer(ids, getattr(encoder, "id_type", "<u4")).tolist() == expected
        if make is bpe.ForcedBoundaryCodec:
            assert encoder.decode(ids) == library.decode(expected, skip_special_tokens=False)


def test_token_shards_by_key(spark):
    rows = [(i * 3, t) for i, t in enumerate(made_texts(60))] + [(3, "again"), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    shards = token_files.write_token_shards(docs, tokenizer("byte_bpe_50k.json"), fresh_dir(spark, "t")).checkpoint()
    wanted = docs.select("doc_id").union(spark.createDataFrame([(1,), (10**9,)], "doc_id long"))
    found = token_files.read_documents_by_key(shards, wanted).collect()
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    expected = sorted([*library.encode(t or "", add_special_tokens=False).ids, token_files.END] for _, t in rows)
    assert sorted(np.frombuffer(r.ids, "<u4").tolist() for r in found) == expected
    place = 0
    for row in sorted(found, key=lambda r: r.start):
        assert row.start == place
        place += len(row.ids) // 4


def test_main_text():
    page = """<html><head><title>T</title></head><body><nav>menu</nav><article><h1>A &amp; B</h1><p><b>one
      two<br>three<p>four<div class="comments">no</div><form>no</form></article><footer>no</footer>"""
    assert html_text.main_text(page) == "A & B\none two three\nfour"
    assert html_text.main_text(None) == ""
    assert html_text.main_text('<p title="open>x</p>') == "x"


def test_article_sections_stay_whatever_their_name():
    page = """<article><header><h1>Title</h1></header><section id="related-work"><h2 id="search">Search</h2>
      <p>text</p></section><div class="share-prices">prices</div><div class="ad">no</div></article><footer>no</footer>"""
    assert html_text.main_text(page) == "Title\nSearch\ntext\nprices"


def test_template_of_a_small_site_is_removed(spark):
    block, footer = "<div>All about us</div>", "<footer>Follow us</footer>"
    rows = [(i, f"http://h/{i}", f"<article>{block}<p>text {i}</p>{footer}</article>") for i in range(8)]
    rows += [(9, "http://h/9", "<article><p>text 9</p><footer>Written at sea</footer></article>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    texts = {r.page_id: r.text for r in html_text.extract_main_text(pages).collect()}
    assert texts == {i: f"text {i}" for i in range(8)} | {9: "text 9\nWritten at sea"}


def test_site_template_is_removed(spark):
    rows = [(i, "http://h/x", f"<body><div>All about us</div><div><p>text {i}</p></div></body>") for i in range(25)]
    rows += [(99, "http://other/", "<div>All about us</div>"), (100, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    texts = {r.page_id: r.text for r in html_text.extract_main_text(pages, min_surroundings=20).collect()}
    assert texts == {i: f"text {i}" for i in range(25)} | {99: "All about us", 100: ""}


def test_archives(spark):
    long = "<p>é</p>" * 40
    rows = [(4, "http://a/é b", long), (2, None, long), (3, "u", "short"), (5, "u", "short"), (6, "u", None), (None, "u", long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archives = warc.write_archives(pages, fresh_dir(spark, "t"))
    found = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes) for r in warc.read_archives(archives).collect()}
    size = len(long.encode())
    assert found == {
        2: ("response", None, size), 4: ("revisit", 2, size), None: ("revisit", 2, size),
        3: ("response", None, 5), 5: ("response", None, 5), 6: ("response", None, 0),
    }


def test_damaged_payload_shows(spark, tmp_path):
    """The payload is made up, and differs from what its record's headers say."""
    page = {"page_id": 1, "url": "u", "payload": b"damaged", "payload_bytes": 5, "digest": "0" * 64, "refers_to": None}
    path = str(tmp_path / "pages.warc.zst")
    with open(path, "wb") as stream:
        writer = warc.ArchiveWriter(stream)
        writer.add(warc.record(page, "2020-01-01T00:00:00Z"))
        writer.flush()
    row = warc.read_archives(spark.createDataFrame([(path,)], "path string")).first()
    assert (row.payload_bytes, row.payload_digest) == (7, hashlib.sha256(b"damaged").hexdigest())
