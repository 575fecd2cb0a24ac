"""Token counts against the tokenizer library."""

import os
import random

import pytest
from tokenizers import Tokenizer

from cleangate.llm.token_counts import TokenCounter, prove_whole_tokens, with_token_counts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def known():
    with open(PATH, encoding="utf-8") as file:
        return prove_whole_tokens(file.read())


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(PATH)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_whole_tokens_encode_alone_as_one(known, library):
    assert len(known.whole) > 45_000
    assert all(library(text) == 1 for text in random.Random(1).sample(sorted(known.whole), 3000))


def test_mixed_texts_match_the_library(known, library):
    source, counter = random.Random(2), TokenCounter(known)
    parts = ["a", "foo", "Wörter", " ", " ", "  ", "\n", "\t", "\r\n", "\xa0", "'s", "'S", "'ll", "’", "12", "٣", "é"]
    parts += ["<|endoftext|>", "<|endof", "中文", "😀", " ", "\x1c", "\x85", "՘", "\U0003134f", ".", ", ", "\x00", "\u200b"]
    for _ in range(20_000):
        text = "".join(source.choices(parts, k=source.randint(0, 12)))
        assert counter.count(text) == library(text), repr(text)


def test_very_long_texts_match_the_library(known, library):
    counter = TokenCounter(known)
    for text in ("ab" * 50_000, " " * 30_000 + "x", "word " * 40_000, "\n" * 20_000):
        assert counter.count(text) == library(text)


def test_other_tokenizers_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        with pytest.raises(ValueError, match="byte-level"):
            prove_whole_tokens(file.read())


def test_rows_and_other_columns_stay(spark, library):
    rows = [(1, "one two", 5), (1, "one two", 5), (None, "", 6), (2, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, over_limit int")
    counted = with_token_counts(docs, PATH)
    assert sorted(map(tuple, counted.collect()), key=str) == sorted(
        [(*row, library(row[1] or "")) for row in rows], key=str
    )
    assert with_token_counts(docs.limit(0), PATH).collect() == []
