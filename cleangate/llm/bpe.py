"""Byte-pair encoding with forced boundaries, and decoding.

Merging only ever joins neighbours into tokens of the vocabulary.  Where two
neighbouring symbols occur side by side inside no token, no merge can cross,
so a word can be cut there, its fragments encoded on their own and the ids
put together again.  Fragments repeat far more than words do, and each is
merged once per worker as long as it stays in a cache of bounded size.

Normalization, splitting into words and vocabulary come from a tokenizer file
in the format of the ``tokenizers`` library; ids equal those of its
``encode(text, add_special_tokens=False)``.  A null text is an empty one.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

from cleangate.llm.inputs import read_documents, tokenizer_file

#: Entries of a cache; about 150 MB for words of usual length.
CACHE_ENTRIES = 700_000
CACHED_LENGTH = 64


class Cache(dict):
    """Computes missing values; forgets all when full and keeps no long keys."""

    def __init__(self, compute: Callable[[str], bytes]):
        super().__init__()
        self.compute = compute

    def __missing__(self, key: str) -> bytes:
        value = self.compute(key)
        if len(key) <= CACHED_LENGTH:
            if len(self) >= CACHE_ENTRIES:
                self.clear()
            self[key] = value
        return value


def _merge(model: BPE, fragment: str) -> bytes:
    return np.array([token.id for token in model.tokenize(fragment)], "<u4").tobytes()


class ForcedBoundaryCodec:
    """Encodes texts to little-endian 32-bit ids and decodes those."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        self.splitter = Tokenizer.from_str(tokenizer_json)
        self.splitter.no_padding()
        self.splitter.no_truncation()
        self.suffix = model.get("end_of_word_suffix") or ""
        self.vocabulary: dict[str, int] = model["vocab"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        listed = "|".join(map(re.escape, sorted(self.special, key=len, reverse=True)))
        self.special_parts = re.compile(f"({listed})" if listed else r"(?!)()")
        self.tokens = {i: token for token, i in (self.vocabulary | self.special).items()}
        stems = (t.removesuffix(self.suffix) for t in self.vocabulary if t not in self.special)
        self.joined = {stem[i : i + 2] for stem in stems for i in range(len(stem) - 1)}
        self.chunks = Cache(self._encode_chunk)
        self.inner = Cache(partial(_merge, BPE(self.vocabulary, merges)))
        self.final = Cache(partial(_merge, self.splitter.model))

    def encode(self, text: str | None) -> bytes:
        """Blanks and line breaks are in no token, so they are boundaries too."""
        chunks = (text or "").replace("\n", " ").split(" ")
        return b"".join(map(self.chunks.__getitem__, chunks))

    def decode(self, ids: bytes) -> str:
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def _encode_chunk(self, chunk: str) -> bytes:
        out = []
        for part in self.special_parts.split(chunk):
            if part in self.special:
                out.append(self.special[part].to_bytes(4, "little"))
            elif part:
                normal = self.splitter.normalizer.normalize_str(part) if self.splitter.normalizer else part
                for word, _ in self.splitter.pre_tokenizer.pre_tokenize_str(normal):
                    out += self._encode_word(word)
        return b"".join(out)

    def _encode_word(self, word: str) -> list[bytes]:
        cuts = [i for i in range(1, len(word)) if word[i - 1 : i + 1] not in self.joined]
        starts = [0, *cuts]
        parts = [self.inner[word[a:b]] for a, b in zip(starts, cuts)]
        return [*parts, self.final[word[starts[-1] :]]]


class Codec:
    """The same codec on every executor, made once per worker from a broadcast tokenizer file."""

    _made: dict[int, ForcedBoundaryCodec] = {}

    def __init__(self, spark: SparkSession, tokenizer_path: str):
        with open(tokenizer_path, encoding="utf-8") as file:
            self.file = spark.sparkContext.broadcast(file.read())
        self.key = hash(self.file.value)

    def here(self) -> ForcedBoundaryCodec:
        if self.key not in self._made:
            self._made[self.key] = ForcedBoundaryCodec(self.file.value)
        return self._made[self.key]

    def encode(self, text: Column | str) -> Column:
        """Ids of each text as little-endian unsigned 32-bit integers in one binary value."""

        @F.arrow_udf("binary")
        def encoded(texts: pa.Array) -> pa.Array:
            codec = self.here()
            return pa.array([codec.encode(t.as_py()) for t in texts], pa.binary())

        return encoded(text)

    def decode(self, ids: Column | str) -> Column:
        @F.arrow_udf("string")
        def decoded(values: pa.Array) -> pa.Array:
            codec = self.here()
            return pa.array([codec.decode(v.as_py() or b"") for v in values], pa.string())

        return decoded(ids)


def encode_documents(docs: DataFrame, tokenizer_path: str, into: str = "token_ids") -> DataFrame:
    """All columns of ``docs`` and the ids of ``text`` in ``into``, which replaces a column of that name."""
    return docs.withColumn(into, Codec(docs.sparkSession, tokenizer_path).encode("text"))


def token_round_trip(spark: SparkSession, sf_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Per document: number and digest of its ids, and digest of the text decoded from them."""
    codec = Codec(spark, tokenizer_path or tokenizer_file("word_bpe_49k.json"))
    encoded = read_documents(spark, sf_dir).select("doc_id", codec.encode("text").alias("ids"))
    return encoded.select(
        "doc_id",
        F.expr("cast(octet_length(ids) / 4 as bigint)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )
