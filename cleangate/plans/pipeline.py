"""The end-to-end batch job: read an extract, clean it, gate it, publish it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleangate.operators.gate import gate_profile, verdict_columns
from cleangate.operators.normalize import normalize_table
from cleangate.operators.versions import publish_version
from cleangate.rules import Policy, RuleSet
from cleangate.session import ensure_checkpoint_dir
from cleangate.sources.files import read_csv


def gated_pipeline(
    spark: SparkSession,
    csv_path: str,
    output_dir: str,
    rules: RuleSet,
    policy: Policy,
) -> DataFrame:
    """Read comma-separated extracts, normalize them, gate the batch and publish it.

    The extract is read under an explicit all-string schema, normalized by
    ``rules`` in one projection and profiled in one aggregate (empty,
    duplicates, then per column null-like before sentinel).  The verdict is
    materialized once; only a passing batch is published, as Parquet and as
    CSV with a header, in one version that replaces the earlier one as a whole
    (read it with :func:`cleangate.operators.versions.read_published`).  A
    rejected batch writes nothing, so earlier output stays current.
    Returns one row: passed, reason, column_name, violations, rows_published.
    """
    raw = read_csv(spark, csv_path)
    normalized = normalize_table(raw, rules, policy)
    columns = normalized.columns
    profile = gate_profile(normalized, columns, policy)
    ensure_checkpoint_dir(spark)
    verdict = profile.select(*verdict_columns(columns), F.col("rows")).checkpoint()
    if verdict.first()["passed"]:
        publish_version(normalized, verdict, output_dir)
    return verdict.select(
        "passed",
        "reason",
        "column_name",
        "violations",
        F.when(F.col("passed"), F.col("rows")).otherwise(F.lit(0)).cast("bigint").alias("rows_published"),
    )
