"""Token-id files with keyed access.

Documents are written in ascending id order as shards of raw little-endian
ids.  Beside each shard lies its index: a minimal perfect hash that gives
every document key its own slot, and per slot a fingerprint of the key and
the place of its documents.  A lookup computes a few hashes, compares one
fingerprint and reads one slice, however many documents a shard has.

Documents that share an id lie side by side under one key.  Null ids come
first and share a key.  A null text is an empty one; every document ends with
the id ``END``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from io import BytesIO
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh3_128_intdigest

from cleangate.llm import shared_files
from cleangate.llm.bpe import Cache
from cleangate.llm.inputs import read_documents, tokenizer_file
from cleangate.session import fresh_dir

END = 0
#: Ids handed to Spark at once when documents are read back, in bytes.
READ_BYTES = 4_000_000
_LEVEL_SLOTS = 2.0
_LOW = (1 << 64) - 1
_END_OF_LATIN = "\u0250"
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")


class SpacedPiece(ValueError):
    """A piece that is empty or has white space at an end, so it can't be encoded alone."""


class TextEncoder:
    """The ids of a byte-level tokenizer for a text, with repeated words encoded once.

    Such a tokenizer starts a new token at every blank between two other
    characters, and between a letter and a full stop or comma.  Texts are cut
    at those blanks and each piece is looked up with its blank in front.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        size = self.tokenizer.get_vocab_size()
        self.id_type = "<u2" if size <= 1 << 16 else "<u4"
        ids = np.arange(size, dtype=self.id_type)
        self.stored_ids = [one.tobytes() for one in ids]
        self.model = self.tokenizer.model
        self.letters = {i: symbol for i, symbol in enumerate(_byte_symbols())}
        self.pieces = Cache(self._encode_piece)
        self.words = Cache(self._encode_word)

    def encode(self, text: str | None) -> bytes:
        first, *rest = (text or "").split(" ")
        try:
            return self._encode(first) + b"".join(map(self.pieces.__getitem__, rest))
        except SpacedPiece:
            first, *rest = _BETWEEN_WORDS.split(text)
            return self._encode(first) + b"".join(self._encode(" " + piece) for piece in rest)

    def _encode_piece(self, piece: str) -> bytes:
        if piece != piece.strip() or not piece:
            raise SpacedPiece
        stem = piece.rstrip(".,")
        if stem.isalpha() and max(stem) < _END_OF_LATIN:
            return self.words[" " + stem] + (self.words[piece[len(stem) :]] if stem != piece else b"")
        return self._encode(" " + piece)

    def _encode_word(self, word: str) -> bytes:
        symbols = word.encode().decode("latin-1").translate(self.letters)
        return b"".join([self.stored_ids[t.id] for t in self.model.tokenize(symbols)])

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.id_type).tobytes()


@lru_cache(maxsize=1)
def text_encoder(tokenizer_json: str) -> TextEncoder:
    """The encoder of a Python worker, which keeps its known words from task to task."""
    return TextEncoder(tokenizer_json)


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in own else next(others)) for b in range(256)]


def key_hash(key: object) -> int:
    return xxh3_128_intdigest(b"" if key is None else str(key).encode())


def _place(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = (hashes ^ np.uint64(level * 0x9E3779B97F4A7C15 & _LOW)) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed ^ mixed >> np.uint64(32)) % np.uint64(size)


class KeyIndex(NamedTuple):
    """A minimal perfect hash over a shard's keys.

    On each level a key that has its place to itself sets that place's bit;
    the others go on to the next level.  A key's slot is the number of bits
    set before its own.  ``starts`` has the first id of each document in file
    order and, last, the number of ids.
    """

    level_sizes: np.ndarray
    bits: np.ndarray
    ranks: np.ndarray
    fingerprints: np.ndarray
    first: np.ndarray
    count: np.ndarray
    starts: np.ndarray

    @classmethod
    def build(cls, keys: list[object], starts: np.ndarray) -> KeyIndex:
        """``keys`` in file order, equal ones side by side."""
        changes = [i for i, key in enumerate(keys) if not i or key != keys[i - 1]]
        digests = [key_hash(keys[i]) for i in changes]
        hashes = np.array([d & _LOW for d in digests], np.uint64)
        left, sizes, levels, slots_of = np.arange(len(hashes)), [], [], []
        while len(left):
            size = max(8, int(len(left) * _LEVEL_SLOTS))
            at = _place(hashes[left], len(sizes), size)
            alone = np.bincount(at.astype(np.int64), minlength=size) == 1
            settled = alone[at]
            slots_of.append(left[settled][np.argsort(at[settled])])
            left = left[~settled]
            sizes.append(size)
            levels.append(alone)
        order = np.concatenate(slots_of) if slots_of else np.zeros(0, np.int64)
        bits = np.concatenate(levels) if levels else np.zeros(0, bool)
        first = np.array(changes, np.int64)
        count = np.diff(np.append(first, len(keys)))
        marks = np.array([d >> 96 for d in digests], np.uint32)
        packed = np.packbits(bits, bitorder="little")
        padded = np.concatenate((packed, np.zeros(-len(packed) % 8, np.uint8)))
        words = padded.view("<u8")
        ranks = np.concatenate(([0], np.cumsum(np.bitwise_count(words), dtype=np.int64)))
        return cls(np.array(sizes, np.int64), words, ranks, marks[order], first[order], count[order], starts)

    def save(self, stream) -> None:
        buffer = BytesIO()
        np.savez(buffer, **self._asdict())
        stream.write(buffer.getvalue())

    @classmethod
    def load(cls, stream) -> KeyIndex:
        with np.load(BytesIO(stream.read())) as arrays:
            return cls(**{name: arrays[name] for name in cls._fields})

    def documents(self, key: object) -> range:
        """Numbers, in file order, of the documents stored under ``key``; none if it is absent."""
        digest, base = key_hash(key), 0
        for level, size in enumerate(self.level_sizes.tolist()):
            at = base + int(_place(np.array([digest & _LOW], np.uint64), level, size)[0])
            word, bit = int(self.bits[at >> 6]), at & 63
            if word >> bit & 1:
                slot = int(self.ranks[at >> 6]) + (word & (1 << bit) - 1).bit_count()
                if int(self.fingerprints[slot]) != digest >> 96:
                    break
                return range(int(self.first[slot]), int(self.first[slot] + self.count[slot]))
            base += size
        return range(0)


_SHARD = "shard int, ids_path string, index_path string, id_type string, last_key bigint, n_tokens bigint"


def write_token_shards(docs: DataFrame, tokenizer_path: str, folder: str, id_col: str = "doc_id") -> DataFrame:
    """Encode ``text`` and write shards and indexes under ``folder``; returns one row per shard.

    Only texts are shuffled: they are encoded where they are written, one
    document at a time.  Shards are numbered in ascending order of ``id_col``.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer.value)
        end = np.array([END], encoder.id_type).tobytes()
        keys, lengths = [], []
        shard = TaskContext.get().partitionId()
        with shared_files.create(folder, f"tokens-{shard:06d}", ".ids") as (ids_path, stream):
            for batch in batches:
                keys += batch.column(0).to_pylist()
                for text in batch.column(1):
                    ids = encoder.encode(text.as_py()) + end
                    lengths.append(len(ids) // len(end))
                    stream.write(ids)
        if not keys:
            return
        starts = np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))
        with shared_files.create(folder, f"tokens-{shard:06d}", ".index") as (index_path, stream):
            KeyIndex.build(keys, starts).save(stream)
        row = {"shard": shard, "ids_path": ids_path, "index_path": index_path, "id_type": encoder.id_type}
        yield pa.RecordBatch.from_pylist(
            [row | {"last_key": keys[-1], "n_tokens": int(starts[-1])}],
            pa.schema(
                [("shard", pa.int32()), *((k, pa.string()) for k in list(row)[1:])]
                + [("last_key", pa.int64()), ("n_tokens", pa.int64())]
            ),
        )

    ordered = docs.select(F.col(id_col).cast("bigint"), "text").repartitionByRange(id_col)
    return ordered.sortWithinPartitions(id_col).mapInArrow(write, _SHARD)


def read_documents_by_key(shards: DataFrame, keys: DataFrame) -> DataFrame:
    """Look up every distinct value of the one column of ``keys``.

    Returns, for each stored document, its key, ``start`` (ids of all
    documents before it) and ``ids`` (little-endian unsigned 32-bit).  Only the
    list of shards, one short row per file, is held by the Spark driver.
    """
    id_col = keys.columns[0]
    listed = sorted(shards.collect(), key=lambda row: row["shard"])
    before = np.concatenate(([0], np.cumsum([row["n_tokens"] for row in listed], dtype=np.int64)))
    last_keys = [row["last_key"] for row in listed]
    bounds = np.array([np.iinfo(np.int64).min if k is None else k for k in last_keys], np.int64)

    @F.arrow_udf("int")
    def shard_of(values: pa.Array) -> pa.Array:
        found = np.searchsorted(bounds, values.fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False))
        return pa.array(found.astype(np.int32))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_encoder.cache_clear()  # all texts are written, and its known words take much memory
        schema = pa.schema([("key", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])
        opened, index, ids = None, None, None
        rows, size = [], 0
        for batch in batches:
            for number, key in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if number >= len(listed):
                    continue
                if number != opened:
                    opened = number
                    with shared_files.open_input(listed[number]["index_path"]) as stream:
                        index = KeyIndex.load(stream)
                    ids = shared_files.open_input(listed[number]["ids_path"])
                width = np.dtype(listed[number]["id_type"]).itemsize
                for i in index.documents(key):
                    start, end = index.starts[i : i + 2].tolist()
                    raw = ids.read_at((end - start) * width, start * width)
                    found = np.frombuffer(raw, listed[number]["id_type"]).astype("<u4").tobytes()
                    rows.append({"key": key, "start": int(before[number]) + start, "ids": found})
                    size += len(found)
                if size >= READ_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    # With a number of its own, the deal is not undone because keys are small.
    wanted = keys.select(F.col(id_col).cast("bigint").alias("key")).distinct()
    by_shard = wanted.select(shard_of("key").alias("shard"), "key").repartition(max(1, len(listed)), "shard")
    found = by_shard.sortWithinPartitions("shard", "key").mapInArrow(
        look_up, "key bigint, start bigint, ids binary"
    )
    return found.withColumnRenamed("key", id_col)


def token_file_digests(spark: SparkSession, sf_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write all documents as token shards, read each back by its id and digest what was read."""
    docs = read_documents(spark, sf_dir)
    shards = write_token_shards(
        docs, tokenizer_path or tokenizer_file("byte_bpe_50k.json"), fresh_dir(spark, "token-shards")
    )
    found = read_documents_by_key(shards, docs.select("doc_id"))
    return found.select(
        "doc_id",
        "start",
        F.expr("cast(octet_length(ids) / 4 as bigint)").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
