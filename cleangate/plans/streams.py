"""Streaming jobs over the raw employee table, run until it is fully consumed.

Each job streams ``raw_employees`` (in micro-batches of bounded size), keeps its
checkpoint and micro-batch outputs in a fresh folder under the shared
checkpoint folder unless one is given, and returns the settled result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cleangate.plans.inputs import NORMALIZED_EMPLOYEES_SQL, SHIPPED_RULE_SET
from cleangate.plans.quality import PRESENT_FILE_VERDICTS_SQL, SENTINEL_PROFILE_SQL
from cleangate.rules import EMPLOYEE_COLUMNS, Policy, RuleSet
from cleangate.session import fresh_dir
from cleangate.sources.tables import read_table
from cleangate.streaming import jobs
from cleangate.streaming.sources import table_stream

# Size of the files that one micro-batch takes; a single larger file is a batch of its own.
BATCH_BYTES = 1 << 30


def _setup(spark: SparkSession, tables_dir: str):
    rules = RuleSet.from_table(read_table(spark, tables_dir, "column_rules"), SHIPPED_RULE_SET)
    policy = Policy.from_table(read_table(spark, tables_dir, "token_lists"))
    return table_stream(spark, tables_dir, "raw_employees", max_bytes_per_trigger=BATCH_BYTES), rules, policy


def streaming_error_counts(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Running per-column sentinel counts over the record stream."""
    stream, rules, policy = _setup(spark, tables_dir)
    return jobs.running_error_counts(stream, rules, policy, state_dir or fresh_dir(spark, "error-counts"))


def streaming_staged_gate(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Per-file gate verdicts settled from a record stream with late rows."""
    stream, rules, policy = _setup(spark, tables_dir)
    return jobs.staged_gate(stream, rules, policy, state_dir or fresh_dir(spark, "staged-gate"))


def streaming_record_dedup(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Each (file_id, line_no) record once, as first received."""
    stream, _, _ = _setup(spark, tables_dir)
    return jobs.deduplicated_records(stream, state_dir or fresh_dir(spark, "record-dedup"))


def streaming_daily_intake(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Records, files and records with errors per delivery day."""
    stream, rules, policy = _setup(spark, tables_dir)
    files = read_table(spark, tables_dir, "landing_files")
    return jobs.daily_intake(stream, files, rules, policy, state_dir or fresh_dir(spark, "daily-intake"))


# Reference SQL (DuckDB dialect) of the settled results.
STREAMING_ERROR_COUNTS_SQL = SENTINEL_PROFILE_SQL
STREAMING_STAGED_GATE_SQL = PRESENT_FILE_VERDICTS_SQL
STREAMING_RECORD_DEDUP_SQL = "SELECT DISTINCT * FROM raw_employees"
STREAMING_DAILY_INTAKE_SQL = (
    f"WITH n AS ({NORMALIZED_EMPLOYEES_SQL}) SELECT CAST(l.delivered_at AS DATE) AS day, "
    "CAST(count(DISTINCT n.file_id) AS BIGINT) AS files, CAST(count(*) AS BIGINT) AS rows, "
    "CAST(count_if("
    + " OR ".join(f"n.{c} = 'ERROR'" for c in EMPLOYEE_COLUMNS)
    + ") AS BIGINT) AS error_rows FROM n JOIN landing_files l USING (file_id) GROUP BY 1"
)
