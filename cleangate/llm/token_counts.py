"""Count the tokens of whole texts without encoding most of them.

A byte-level tokenizer first splits a text into pre-tokens and then merges
each one into tokens.  Most pre-tokens are vocabulary entries themselves.
:func:`prove_whole_tokens` asks the tokenizer once, on the Spark driver, which
entries it really gives back as one token; a pre-token found among them counts
as one, and only the others are merged.

Counts equal those of the ``tokenizers`` library's ``encode(text,
add_special_tokens=False)`` without truncation and padding.  Special tokens
written out in a text count as the library reads them.  A null text is an
empty one and has no tokens.
"""

from __future__ import annotations

from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from cleangate.llm.bpe import Cache
from cleangate.llm.inputs import read_documents, tokenizer_file

#: Longest text, in tokens, that fits a training window.
MAX_TOKENS = 512

#: How byte-level tokenizers split a text into pre-tokens.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Latin text; whether other characters are letters depends on the Unicode version, so the library splits those.
_LATIN = r"[\x00-\u024F]*"


class WholeTokens(NamedTuple):
    """A tokenizer file and the texts that it gives back as one token."""

    tokenizer_json: str
    whole: frozenset[str]


def _load(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


def prove_whole_tokens(tokenizer_json: str) -> WholeTokens:
    """Encode every vocabulary string on its own and keep those that give exactly their own id."""
    tokenizer = _load(tokenizer_json)
    if tokenizer.normalizer or not isinstance(tokenizer.pre_tokenizer, ByteLevel):
        raise ValueError("only byte-level tokenizers without a normalizer are supported")
    ids = list(tokenizer.get_vocab(with_added_tokens=False).values())
    texts = [tokenizer.decode([i], skip_special_tokens=False) for i in ids]
    encoded = tokenizer.encode_batch(texts, add_special_tokens=False)
    return WholeTokens(tokenizer_json, frozenset(t for t, i, e in zip(texts, ids, encoded) if e.ids == [i]))


class _NotAlone(ValueError):
    """A piece that starts with white space, which belongs to what stands before it."""


class TokenCounter:
    """Counts tokens in one Python worker, remembering the counts of short pieces and words.

    A blank before a visible character always starts a pre-token, so texts are
    cut there and each piece is counted with its blank in front.
    """

    def __init__(self, known: WholeTokens):
        self.whole = known.whole
        self.tokenizer = _load(known.tokenizer_json)
        self.model = self.tokenizer.model
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.as_symbols = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.is_latin = regex.compile(_LATIN).fullmatch
        self.find_pre_tokens = regex.compile(PRE_TOKEN).findall
        self.pieces = Cache(self._count_piece)
        self.merged = Cache(self._merge)

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if any(special in text for special in self.special):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        first, *rest = text.split(" ")
        try:
            return self._count(first) + sum(map(self.pieces.__getitem__, rest))
        except _NotAlone:
            return self._count(text)

    def _count_piece(self, piece: str) -> int:
        if not piece or piece[0].isspace():
            raise _NotAlone
        return self._count(" " + piece)

    def _count(self, text: str) -> int:
        words = self._split(text)
        others = [word for word in words if word not in self.whole]
        return len(words) - len(others) + sum(map(self.merged.__getitem__, others))

    def _split(self, text: str) -> list[str]:
        if self.is_latin(text):
            return self.find_pre_tokens(text)
        return [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def _merge(self, word: str) -> int:
        return len(self.model.tokenize(self.as_symbols(word)[0][0]))


class TokenCounts:
    """The same counter on every executor, made once per Python worker."""

    _made: dict[int, TokenCounter] = {}

    def __init__(self, spark: SparkSession, tokenizer_path: str):
        with open(tokenizer_path, encoding="utf-8") as file:
            self.known = spark.sparkContext.broadcast(prove_whole_tokens(file.read()))
        self.key = hash(self.known.value.tokenizer_json)

    def here(self) -> TokenCounter:
        if self.key not in self._made:
            self._made[self.key] = TokenCounter(self.known.value)
        return self._made[self.key]

    def of(self, text: Column | str) -> Column:
        @F.arrow_udf("bigint")
        def counted(texts: pa.Array) -> pa.Array:
            counter = self.here()
            return pa.array([counter.count(t.as_py()) for t in texts], pa.int64())

        return counted(text)


def with_token_counts(docs: DataFrame, tokenizer_path: str, into: str = "n_tokens") -> DataFrame:
    """All columns and rows of ``docs`` and the number of tokens of ``text`` in ``into``.

    A column of that name is replaced; all others stay as they are.
    """
    return docs.withColumn(into, TokenCounts(docs.sparkSession, tokenizer_path).of("text"))


def document_token_counts(spark: SparkSession, sf_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Per document: its bytes, its tokens, and whether it is too long for one training window."""
    docs = read_documents(spark, sf_dir).select("doc_id", "text")
    counted = with_token_counts(docs, tokenizer_path or tokenizer_file("byte_bpe_50k.json"))
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > MAX_TOKENS).alias("over_limit"),
    )
