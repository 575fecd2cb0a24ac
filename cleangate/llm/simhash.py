"""SimHash near-duplicate groups by covering locality-sensitive hashing.

A document's fingerprint has one bit per position of its shingles' 64-bit
hashes, set when over half of them have it set.  Documents link when their
fingerprints differ in at most ``RADIUS`` bits.

Every bit position gets a non-zero vector of RADIUS + 1 bits.  For each
non-zero vector v there is a table keyed by the fingerprint bits whose vector
has an odd product with v.  Any RADIUS positions leave some v whose product
with all of them is even, so two fingerprints within the radius are equal in
that table's key: no linked pair is missed.  Buckets of more than
``SMALL_BUCKET`` fingerprints are covered again over the bits their key left
out; after ``LEVELS`` rounds so few bits are left that a bucket can't be
larger.  Fingerprints are distinct from the start, so copies never meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cleangate.llm.inputs import read_documents
from cleangate.operators.components import component_roots
from cleangate.session import ensure_checkpoint_dir

SHINGLE_WORDS = 3
RADIUS = 3
LEVELS = 3
SMALL_BUCKET = 256
_TABLES = 2 ** (RADIUS + 1) - 1
_HASH_SEED = 42
_CHUNK = 255 * 256


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    total = len(words) - size + 1
    set_in = np.zeros(64, np.int64)
    for start in range(0, total, _CHUNK):
        count = min(_CHUNK, total - start)
        shingles = map(b" ".join, zip(*(words[start + i : start + i + count] for i in range(size))))
        hashes = np.zeros(-(-count // 255) * 255, "<u8")
        hashes[:count] = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8", count)
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 255, 64)
        set_in += np.add.reduce(bits, axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    majority = np.packbits(2 * set_in > total, bitorder="little")
    return int(majority.view("<i8")[0])


def fingerprints(docs: DataFrame, text_col: str = "text", shingle_words: int = SHINGLE_WORDS):
    """A column expression holding each text's fingerprint as a signed 64-bit integer."""

    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return of(docs[text_col])


@lru_cache(maxsize=None)
def covering_masks(path: int) -> tuple[int, ...]:
    """Masks of the tables that refine the bucket kind ``path`` (0: all fingerprints)."""
    fixed = covering_masks((path - 1) // _TABLES)[(path - 1) % _TABLES] if path else 0
    free = [bit for bit in range(64) if not fixed >> bit & 1]
    masks = []
    for v in range(1, _TABLES + 1):
        odd = (bit for i, bit in enumerate(free) if (1 + i % _TABLES & v).bit_count() & 1)
        masks.append(fixed | sum(1 << bit for bit in odd))
    return tuple(masks)


def _bucket_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = batch.column("path").to_numpy()
        prints = batch.column("print").to_numpy()
        for path in np.unique(paths).tolist():
            own = prints[paths == path]
            for v, mask in enumerate(covering_masks(path)):
                table = np.full(len(own), path * _TABLES + v + 1, np.int64)
                key = own & np.uint64(mask).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(table), pa.array(key), pa.array(own)], ["path", "key", "print"]
                )


def _bucket_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Enough links to connect what is linked within each bucket, not all pairs."""
    for batch in batches:
        src, dst = [], []
        for bucket in batch.column("prints"):
            members = np.sort(np.asarray(bucket.values))
            waiting = np.ones(len(members), bool)
            while waiting.any():
                reached = [int(np.argmax(waiting))]
                waiting[reached[0]] = False
                for at in reached:
                    near = np.bitwise_count((members[at] ^ members).view(np.uint64)) <= RADIUS
                    new = np.flatnonzero(near & waiting)
                    waiting[new] = False
                    reached += new.tolist()
                    src += [int(members[at])] * len(new)
                    dst += members[new].tolist()
        yield pa.RecordBatch.from_arrays(
            [pa.array(src, pa.int64()), pa.array(dst, pa.int64())], ["src", "dst"]
        )


def near_links(prints: DataFrame) -> DataFrame:
    """Links (src, dst) that connect all ``print`` values within the radius, directly or by steps."""
    found = None
    level = prints.select(F.lit(0).cast("bigint").alias("path"), "print")
    for depth in range(1, LEVELS + 1):
        keyed = level.mapInArrow(_bucket_keys, "path bigint, key bigint, print bigint")
        sizes = keyed.groupBy("path", "key").count().where("count > 1")
        shared = keyed.join(sizes, ["path", "key"])
        small = shared if depth == LEVELS else shared.where(F.col("count") <= SMALL_BUCKET)
        links = (
            small.groupBy("path", "key")
            .agg(F.collect_list("print").alias("prints"))
            .select("prints")
            .mapInArrow(_bucket_links, "src bigint, dst bigint")
        )
        found = links if found is None else found.unionByName(links)
        level = shared.where(F.col("count") > SMALL_BUCKET).select("path", "print")
    return found.distinct()


def near_duplicate_groups(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Per document: ``id_col``, ``text_hash``, ``print``, its group's ``root`` and smallest id, ``component_id``.

    Null ids are passed over in choosing the smallest; a group of null ids
    only has a null ``component_id``.  Texts without words have fingerprint 0.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    printed = docs.select(
        F.col(id_col),
        F.xxhash64(text_col).alias("text_hash"),
        fingerprints(docs, text_col, shingle_words).alias("print"),
    ).checkpoint()
    smallest = printed.groupBy("print").agg(F.min(id_col).alias("smallest"))
    roots = component_roots(near_links(smallest.select("print")))
    rooted = smallest.join(roots.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "smallest", F.coalesce("root", "print").alias("root")
    )
    groups = rooted.groupBy("root").agg(F.min("smallest").alias("component_id"))
    by_print = rooted.join(groups, "root").select("print", "root", "component_id")
    return printed.join(by_print, "print")


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The document of smallest ``doc_id`` of each near-duplicate group, all columns unchanged.

    Of rows that repeat both id and text one stays, and one of a group that
    has no ids.
    """
    groups = near_duplicate_groups(docs, shingle_words=shingle_words)
    leaders = (
        groups.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
        .groupBy("root")
        .agg(F.min(F.struct("component_id", "text_hash")).alias("leader"))
        .select("leader.*")
    )
    hashed = docs.withColumn("_text_hash", F.xxhash64("text"))
    same = hashed["doc_id"].eqNullSafe(leaders["component_id"]) & (
        hashed["_text_hash"] == leaders["text_hash"]
    )
    kept = hashed.join(leaders, same, "left_semi")
    return kept.dropDuplicates(["doc_id", "_text_hash"]).drop("_text_hash")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its fingerprint and the smallest id among its near-duplicates."""
    groups = near_duplicate_groups(read_documents(spark, sf_dir))
    as_hex = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return groups.select("doc_id", as_hex.alias("fingerprint"), "component_id")
