"""Prepare a training corpus from raw documents, stage by stage.

Each stage takes the documents that the one before it kept, and all but the
last return them with the same columns:

1. ``quality rules``: documents that fail the rules or read unlike trusted text go.
2. ``line dedup``: lines that repeat earlier lines go, and documents left without a word.
3. ``near duplicates``: one document of each near-duplicate group stays.
4. ``benchmark decontamination``: documents with benchmark passages go.
5. ``token ids``: the texts are encoded for training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleangate.llm import bpe, decontaminate, line_dedup, quality, simhash
from cleangate.llm.inputs import put_back, read_documents, read_table, set_aside, tokenizer_file
from cleangate.llm.stored import stored


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality.keep_good_documents(docs, read_table(spark, sf_dir, "labels"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    cleaned = put_back(line_dedup.remove_repeated_lines(set_aside(docs, "doc_id", "text")), docs.columns)
    cleaned = cleaned.withColumn("n_chars", F.length("text").cast("bigint"))
    return cleaned.where(F.col("text").rlike(r"[^ \t\n\x0b\f\r]"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.keep_one_per_group(docs)


def remove_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontaminate.remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return bpe.encode_documents(docs, tokenizer_file("word_bpe_49k.json")).drop("text")


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", remove_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", remove_benchmark_documents),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
