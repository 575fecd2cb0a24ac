"""Remove lines that repeat earlier lines of the corpus, exactly or but for a few characters.

A line goes when an earlier line (by document id, then line number) equals it
or lies within ``MAX_EDITS`` single-character edits of it.  Lines are judged on
the input.  Lines under ``MIN_CHARS`` characters must be equal, and blank lines
always stay.

Lines within k edits of each other share at least one of k + 1 segments of the
shorter line, moved by at most k.  Distinct lines are therefore indexed by
their segments and lengths, and probed with the few substrings that a line of
each possible length could have kept.  Pairs that meet, and whose characters
occur about equally often, are checked with a bit-parallel edit distance over
the 2k + 1 diagonals around the main one.

Documents that share an id are read as one: of equal lines with the same number
in several of them, none repeats the others.

Everything is computed with Spark's built-in functions.  A null text stays null.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cleangate.llm.inputs import read_documents
from cleangate.llm.stored import stored

MAX_EDITS = 2
MIN_CHARS = 40
_BLANKS = " \t\x0b\f\r"
_BEFORE_ALL = -(1 << 63)


def document_lines(docs: DataFrame) -> DataFrame:
    """Columns doc (document hash), number, line and place, without blank lines.

    ``place`` orders lines by document id and line number in one number, which Spark can
    aggregate in a hash table.  Null ids come first.
    """
    # Selected first, so that a text is hashed once and not again for each of its lines.
    hashed = docs.select(
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_BEFORE_ALL)).cast("decimal(20,0)").alias("id"),
        F.xxhash64("doc_id", "text").alias("doc"),
        "text",
    )
    lines = hashed.select("id", "doc", F.posexplode(F.split("text", "\n")).alias("number", "line"))
    place = F.col("id") * F.lit(1 << 31).cast("decimal(10,0)") + F.col("number").cast("decimal(10,0)")
    return lines.where(F.translate("line", _BLANKS, "") != "").select("doc", "number", "line", place.alias("place"))


def _segment(length: Column, number: int) -> tuple[Column, Column]:
    """First character (from 1) and length of segment ``number`` of MAX_EDITS + 1 near-equal ones."""
    sizes = [F.floor((length + i) / (MAX_EDITS + 1)).cast("int") for i in range(number + 1)]
    return sum(sizes[:-1], F.lit(1)), sizes[-1]


def _probes() -> Iterator[tuple[int, int, int]]:
    """Length difference, segment and move of every substring that can match another line's segment.

    A line's own segments are left out, as the index has them already.  With
    ``s`` segments before it, a matching segment needs to be looked for only
    where at most ``s`` edits lie to its left and the others to its right.
    """
    for shorter in range(MAX_EDITS + 1):
        for s in range(MAX_EDITS + 1):
            right = MAX_EDITS - s
            for move in range(max(-s, shorter - right), min(s, shorter + right) + 1):
                if shorter or move:
                    yield shorter, s, move


def _key(line: Column, length: Column, number: int, move: int = 0) -> Column:
    start, size = _segment(length, number)
    return F.xxhash64(length, F.lit(number), F.substring(line, start + move, size))


def shared_keys(lines: DataFrame) -> DataFrame:
    """Columns key, hash and indexed: segments (indexed) and probes of distinct lines that meet another line's."""
    line, length = F.col("line"), F.col("length")
    segments = [_key(line, length, s) for s in range(MAX_EDITS + 1)]
    probes = [_key(line, length - shorter, s, move) for shorter, s, move in _probes()]
    keyed = (
        lines.where(length >= MIN_CHARS)
        .select("hash", F.posexplode(F.array(*segments, *probes)).alias("at", "key"))
        .select("key", "hash", (F.col("at") < len(segments)).alias("indexed"))
    )
    same_key = Window.partitionBy("key")
    met = keyed.select(
        "*",
        F.bool_or("indexed").over(same_key).alias("any_indexed"),
        (F.min("hash").over(same_key) != F.max("hash").over(same_key)).alias("others"),
    )
    return met.where("any_indexed and others").select("key", "hash", "indexed")


def _signature(chars: Column) -> Column:
    """One bit per kind of character, set if it occurs an odd number of times; an edit changes at most two."""
    return F.aggregate(
        chars,
        F.lit(0).cast("bigint"),
        lambda bits, char: bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.ascii(char))),
    )


def within_edits(a_chars: Column, b_chars: Column) -> Column:
    """Whether two strings, given as columns of characters, are at most MAX_EDITS edits apart.

    There is one bit per diagonal for each number of edits e: after i
    characters of ``a``, bit d is set if they turn into the first
    i + d - MAX_EDITS characters of ``b`` with at most e edits.  All are moved
    on together, packed into one number.
    """
    width = 2 * MAX_EDITS + 1
    mask = (1 << width) - 1

    def equal_diagonals(char: Column, i: Column) -> Column:
        bits = [
            F.when(F.get(b_chars, i + d - MAX_EDITS) == char, F.lit(1 << d)).otherwise(F.lit(0)) for d in range(width)
        ]
        return sum(bits[1:], bits[0])

    def step(packed: Column, equal: Column) -> Column:
        words = [F.shiftright(packed, e * width).bitwiseAND(mask) for e in range(MAX_EDITS + 1)]
        moved = [words[0].bitwiseAND(equal)]
        for e in range(1, MAX_EDITS + 1):
            fewer = words[e - 1]
            replaced_or_deleted = fewer.bitwiseOR(F.shiftright(fewer, 1))
            inserted = F.shiftleft(moved[-1], 1).bitwiseAND(mask)
            moved.append(words[e].bitwiseAND(equal).bitwiseOR(replaced_or_deleted).bitwiseOR(inserted))
        return sum((F.shiftleft(word, e * width) for e, word in enumerate(moved[1:], 1)), moved[0])

    start = sum(((1 << e + 1) - 1) << MAX_EDITS << e * width for e in range(MAX_EDITS + 1))
    end = F.aggregate(F.transform(a_chars, equal_diagonals), F.lit(start), step)
    last = F.size(b_chars) - F.size(a_chars) + MAX_EDITS
    reached = F.call_function("shiftright", end, last + MAX_EDITS * width)
    return last.between(0, width - 1) & (reached.bitwiseAND(1) == 1)


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The hashes of lines ``later`` that are within MAX_EDITS edits of their line ``earlier``."""
    later = texts.select(F.col("hash").alias("later"), F.col("chars").alias("later_chars"))
    earlier = texts.select(F.col("hash").alias("earlier"), F.col("chars").alias("earlier_chars"))
    both = pairs.distinct().join(later, "later").join(earlier, "earlier")
    return both.where(within_edits(F.col("later_chars"), F.col("earlier_chars"))).select(F.col("later").alias("hash")).distinct()


def near_earlier_lines(lines: DataFrame) -> DataFrame:
    """Column hash: the distinct lines within MAX_EDITS edits of a different, earlier one.

    Each line is first compared with the earliest line under each of its keys.
    That settles most lines of a large family of variants, so that only the
    others have to be compared with everything they share a key with.
    """
    keys = stored(shared_keys(lines), "line-keys")
    chars = F.split("line", "")
    texts = lines.join(keys.select("hash").distinct(), "hash", "left_semi").select(
        "hash", "first", chars.alias("chars"), _signature(chars).alias("signature")
    )
    texts = stored(texts, "line-texts")
    placed = keys.join(texts.drop("chars"), "hash")

    earliest = F.min(F.when(F.col("indexed"), F.struct("first", "hash"))).over(Window.partitionBy("key"))
    led = placed.withColumn("earliest", earliest).where("first > earliest.first")
    settled = _verified(led.select(F.col("hash").alias("later"), F.col("earliest.hash").alias("earlier")), texts)
    settled = stored(settled, "settled-lines")

    open_ = placed.join(settled.withColumn("settled", F.lit(True)), "hash", "left")
    probe, index = open_.alias("a"), open_.where("indexed").alias("b")
    a_later = F.col("a.first") > F.col("b.first")
    pairs = probe.join(
        index,
        (F.col("a.key") == F.col("b.key"))
        & (F.col("a.hash") != F.col("b.hash"))
        & F.when(a_later, F.col("a.settled").isNull()).otherwise(F.col("b.settled").isNull())
        & (F.bit_count(F.col("a.signature").bitwiseXOR(F.col("b.signature"))) <= 2 * MAX_EDITS),
    ).select(
        F.when(a_later, F.col("a.hash")).otherwise(F.col("b.hash")).alias("later"),
        F.when(a_later, F.col("b.hash")).otherwise(F.col("a.hash")).alias("earlier"),
    )
    return settled.unionByName(_verified(pairs, texts))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Per document hash ``doc``, the numbers (from 0) of its ``repeated`` lines."""
    lines = document_lines(docs)
    distinct = lines.groupBy("line").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    distinct = distinct.select("*", F.xxhash64("line").alias("hash"), F.length("line").alias("length"))
    distinct = stored(distinct, "lines")
    near = stored(near_earlier_lines(distinct).withColumn("near", F.lit(True)), "near-lines")
    doubtful = distinct.select("hash", "first", "n").join(near, "hash", "left").where("n > 1 or near")
    found = lines.select("doc", "number", "place", F.xxhash64("line").alias("hash")).join(doubtful, "hash")
    repeated = found.where("near or place > first")
    return repeated.groupBy("doc").agg(F.collect_set("number").alias("repeated"))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """All columns of ``docs``, ``text`` without its repeated lines, and ``n_lines`` and ``n_removed``.

    Rows that repeat another's id and text are treated like that one.  Columns
    named n_lines or n_removed are replaced.
    """
    numbers = repeated_lines(docs)
    keyed = docs.withColumn("_doc", F.xxhash64("doc_id", "text"))
    joined = keyed.join(numbers.withColumnsRenamed({"doc": "_doc", "repeated": "_repeated"}), "_doc", "left")
    joined = joined.withColumn("_lines", F.split("text", "\n"))
    all_numbers = F.sequence(F.lit(0), F.size("_lines") - 1)
    kept = F.transform(F.array_except(all_numbers, F.col("_repeated")), lambda i: F.get("_lines", i))
    text = F.when(F.col("_repeated").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    counts = {
        "n_lines": F.coalesce(F.size("_lines"), F.lit(0)).cast("bigint"),
        "n_removed": F.coalesce(F.size("_repeated"), F.lit(0)).cast("bigint"),
    }
    return joined.withColumns({"text": text, **counts}).drop("_doc", "_lines", "_repeated")


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its text without repeated lines, and how many lines it had and lost."""
    return remove_repeated_lines(read_documents(spark, sf_dir).select("doc_id", "text"))
