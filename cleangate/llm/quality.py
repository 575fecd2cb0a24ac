"""Keep documents that read like trusted text.

Fixed rules reject very short and very repetitive documents.  All others are
scored by how much likelier their word endings, single and in pairs, are in
trusted documents than in the whole corpus: the mean log ratio of two hashed
multinomials.  Endings stay informative for words never seen before.

The corpus counts cover every document.  The trusted counts come from at most
``TRUSTED_DOCUMENTS`` documents labelled as good, chosen by a hash of their id.
Only the ratios, one number per bucket, reach the Spark driver.  Without trusted
documents there is nothing to compare with: every score is 0, and all documents
that pass the fixed rules are kept.

A null text has no words and fails the rules.  Everything is computed with
Spark's built-in functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cleangate.llm.inputs import put_back, read_documents, read_table, set_aside

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEATED_PERCENT = 30
BUCKETS = 1 << 14
ENDING_CHARS = 2
TRUSTED_DOCUMENTS = 20_000
#: Below this mean log ratio a document's endings are e times rarer in trusted text than in the corpus.
MIN_SCORE = -1.0

_BLANKS = " \t\n\x0b\f\r"
_SYMBOLS = "#*$%&|<>"


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    blanked = F.translate(F.coalesce(text, F.lit("")), _BLANKS, " " * len(_BLANKS))
    return F.array_remove(F.split(blanked, " "), "")


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _steps(first: int, last: Column) -> Column:
    """The numbers from ``first`` to ``last``; none if there are none."""
    return F.when(last >= first, F.sequence(F.lit(first), last)).otherwise(F.array().cast("array<int>"))


def _repeated_words(ordered: Column) -> Column:
    """Words covered by windows that occur twice or more; ``ordered`` has all windows' hashes and places, sorted."""

    def same(x: Column, i: Column) -> Column:
        return F.get(ordered, i)["hash"] == x["hash"]

    twice = F.filter(ordered, lambda x, i: same(x, i - 1) | same(x, i + 1))
    places = F.sort_array(F.transform(twice, lambda x: x["place"]))
    start = F.struct(F.lit(0).alias("covered"), F.lit(0).alias("end"))

    def extend(so_far: Column, at: Column) -> Column:
        end = at + REPEAT_WINDOW
        covered = so_far["covered"] + F.least(F.lit(REPEAT_WINDOW), end - so_far["end"])
        return F.struct(covered.alias("covered"), end.alias("end"))

    return F.aggregate(places, start, extend, lambda so_far: so_far["covered"])


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words, and ``endings`` for the score."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: _without(line, _BLANKS) != "")
    split = docs.withColumns({"_words": words(F.col("text")), "_lines": lines})
    hashed = split.withColumns(
        {
            "endings": F.transform("_words", lambda w: F.right(w, F.lit(ENDING_CHARS))),
            "_hashes": F.transform("_words", lambda w: F.xxhash64(w)),
            "n_words": F.size("_words").cast("bigint"),
            "word_chars": F.length(_without(text, _BLANKS)).cast("bigint"),
            "n_symbols": (F.length(text) - F.length(_without(text, _SYMBOLS))).cast("bigint"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
        }
    ).drop("_words", "_lines")
    starts = _steps(1, (F.col("n_words") - REPEAT_WINDOW + 1).cast("int"))
    windows = hashed.withColumn(
        "_windows", F.transform(starts, lambda i: F.xxhash64(F.slice("_hashes", i, REPEAT_WINDOW)))
    ).drop("_hashes")
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    placed = F.transform("_windows", lambda h, i: F.struct(h.alias("hash"), i.alias("place")))
    ordered = windows.withColumn("_ordered", F.when(repeats, F.sort_array(placed)))
    repeated = F.coalesce(_repeated_words(F.col("_ordered")), F.lit(0))
    return ordered.withColumn("n_repeat_words", repeated.cast("bigint")).drop("_windows", "_ordered")


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT
    )


def ngram_buckets(endings: Column) -> Column:
    """Bucket of every ending and every pair of neighbouring endings."""

    def bucket(*parts: Column) -> Column:
        return F.pmod(F.xxhash64(*parts), F.lit(BUCKETS)).cast("int")

    pairs = F.transform(_steps(1, F.size(endings) - 1), lambda i: bucket(F.get(endings, i - 1), F.get(endings, i)))
    return F.concat(F.transform(endings, lambda e: bucket(e)), pairs)


def fit_log_ratios(docs: DataFrame, trusted_ids: DataFrame) -> list[float]:
    """Per bucket, the log of its share in trusted documents over its share in all documents; 0 without trusted ones.

    ``trusted_ids`` has one column, ``doc_id``; a bounded number of them is used.
    """
    chosen = trusted_ids.select(F.col("doc_id").alias("_trusted")).distinct()
    chosen = chosen.orderBy(F.xxhash64("_trusted"), "_trusted").limit(TRUSTED_DOCUMENTS)
    endings = docs.select("doc_id", words(F.col("text")).alias("words")).select(
        "doc_id", F.transform("words", lambda w: F.right(w, F.lit(ENDING_CHARS))).alias("endings")
    )
    marked = endings.join(F.broadcast(chosen), F.col("doc_id") == F.col("_trusted"), "left")
    grams = marked.select(
        F.col("_trusted").isNotNull().alias("trusted"), F.explode(ngram_buckets(F.col("endings"))).alias("bucket")
    )
    counted = grams.groupBy("bucket").agg(F.count("*").alias("n"), F.count_if("trusted").alias("n_trusted"))
    corpus, trusted = [1] * BUCKETS, [1] * BUCKETS
    for row in counted.collect():
        corpus[row["bucket"]] += row["n"]
        trusted[row["bucket"]] += row["n_trusted"]
    if sum(trusted) == BUCKETS:
        return [0.0] * BUCKETS
    shift = math.log(sum(corpus)) - math.log(sum(trusted))
    return [math.log(t) - math.log(c) + shift for t, c in zip(trusted, corpus)]


def score(endings: Column, log_ratios: list[float]) -> Column:
    """Mean log ratio over a document's n-grams; null without words."""
    table = F.split(F.lit(",".join(f"{x:.6g}" for x in log_ratios)), ",").cast("array<double>")
    buckets = ngram_buckets(endings)
    total = F.aggregate(buckets, F.lit(0.0), lambda sum_, bucket: sum_ + F.get(table, bucket))
    return F.try_divide(total, F.size(endings) * 2 - 1)


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """All columns of ``docs`` with text statistics, ``base_failed``, ``score`` and ``kept``.

    ``labels`` has doc_id and quality, 1 for trusted documents.
    """
    ratios = fit_log_ratios(docs, labels.where("quality = 1").select("doc_id"))
    scored = text_statistics(docs).withColumn("score", score(F.col("endings"), ratios)).drop("endings")
    # The row number is never negative; it keeps Spark from computing the statistics again in each filter on ``kept``.
    once = F.monotonically_increasing_id() >= 0
    kept = ~base_failed() & F.coalesce(F.col("score") >= MIN_SCORE, F.lit(False)) & once
    return scored.withColumns({"base_failed": base_failed(), "kept": kept})


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents that pass the rules and read like trusted ones, with all their columns unchanged."""
    return put_back(judge(set_aside(docs, "doc_id", "text"), labels).where("kept"), docs.columns)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its text statistics, score and whether it is kept."""
    docs = read_documents(spark, sf_dir).select("doc_id", "text")
    return judge(docs, read_table(spark, sf_dir, "labels")).drop("text")
