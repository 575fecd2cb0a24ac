"""Employee tables kept over many deliveries: the current employees and the history of every row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cleangate.operators.publish import rows_of_files
from cleangate.operators.versions import current_versions, publish_version, read_published
from cleangate.plans.files import LATEST_DELIVERY_PER_BATCH_SQL, latest_delivery_per_batch
from cleangate.plans.inputs import NORMALIZED_EMPLOYEES_SQL, RECORD_KEYS, EmployeeInputs, usable_records
from cleangate.rules import EMPLOYEE_COLUMNS, quote
from cleangate.session import fresh_dir

BATCH = ("source_system", "batch_date")


def current_employees(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Bring the dated employee table under ``table_dir`` up to date and read it.

    The table holds the usable records of each batch's latest delivery, in one
    folder per sending system and batch date.  Only batches whose latest
    delivery is not in the table yet are read and written; the files of all
    others stay untouched.  A delivery without a usable record empties its batch.
    """
    inputs = EmployeeInputs.load(spark, tables_dir)
    out = table_dir or fresh_dir(spark, "current-employees")
    latest = latest_delivery_per_batch(spark, tables_dir).select(*BATCH, "file_id")
    known = current_versions(spark, out, BATCH)
    if known is not None:
        latest = latest.join(known, [*BATCH, "file_id"], "left_anti")
    delivered = rows_of_files(inputs.raw, latest.select("file_id"))
    rows = usable_records(inputs, delivered, inputs.policy.null_like_tokens).join(latest, "file_id")
    columns = [*BATCH, *RECORD_KEYS, *inputs.normalized_columns()]
    rows = rows.select(*[quote(c) for c in columns])
    if known is None or not latest.isEmpty():
        publish_version(rows, latest.withColumn("passed", F.lit(True)), out, BATCH, with_csv=False)
    return read_published(spark, out, rows.schema, BATCH)


def employee_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From when until when successive deliveries of a sending system contained each employee row.

    A system's staged files in order of delivery are its snapshots.  Snapshots
    are numbered, and a row's numbers fall into unbroken runs, so each row
    meets only the snapshots that hold it.  A window holds one entry per
    snapshot at most, however common a row is.
    """
    inputs = EmployeeInputs.load(spark, tables_dir)
    columns = inputs.normalized_columns()
    in_order = Window.partitionBy("source_system").orderBy("delivered_at", "file_id")
    snapshots = (
        inputs.table("landing_files")
        .where(F.col("channel") == "staged")
        .select(
            "file_id",
            "source_system",
            F.col("delivered_at").cast("timestamp_ntz").alias("delivered_at"),
            F.row_number().over(in_order).alias("number"),
            F.lead("delivered_at").over(in_order).cast("timestamp_ntz").alias("followed_at"),
        )
    )
    held = inputs.normalized(keep=("file_id",)).distinct().join(snapshots, "file_id")
    row = ["source_system", *[quote(c) for c in columns]]
    place = F.row_number().over(Window.partitionBy(*row).orderBy("number"))
    periods = held.withColumn("run", F.col("number") - place).groupBy(*row, "run").agg(
        F.min_by("file_id", "number").alias("first_file_id"),
        F.min("delivered_at").alias("valid_from"),
        F.max_by("followed_at", "number").alias("valid_to"),
        F.count(F.lit(1)).alias("snapshots"),
    )
    return periods.select("source_system", "first_file_id", *row[1:], "valid_from", "valid_to", "snapshots")


# Reference SQL (DuckDB dialect).
_COLUMNS = ", ".join(EMPLOYEE_COLUMNS)
_NULL_LIKE = "(SELECT token FROM token_lists WHERE list_name = 'null_like')"

CURRENT_EMPLOYEES_SQL = (
    f"SELECT DISTINCT d.source_system, d.batch_date, n.* FROM ({NORMALIZED_EMPLOYEES_SQL}) n "
    f"JOIN ({LATEST_DELIVERY_PER_BATCH_SQL}) d USING (file_id) WHERE "
    + " AND ".join(f"n.{c} <> 'ERROR' AND n.{c} NOT IN {_NULL_LIKE}" for c in EMPLOYEE_COLUMNS)
)

# A period starts where the row was not in the snapshot before.
EMPLOYEE_HISTORY_SQL = (
    "WITH s AS (SELECT file_id, source_system, delivered_at, row_number() OVER w AS k, "
    "lead(delivered_at) OVER w AS followed_at FROM landing_files WHERE channel = 'staged' "
    "WINDOW w AS (PARTITION BY source_system ORDER BY delivered_at, file_id)), "
    f"h AS (SELECT DISTINCT s.*, {_COLUMNS} FROM ({NORMALIZED_EMPLOYEES_SQL}) JOIN s USING (file_id)), "
    f"b AS (SELECT *, CASE WHEN k - 1 = lag(k) OVER r THEN 0 ELSE 1 END AS starts FROM h "
    f"WINDOW r AS (PARTITION BY source_system, {_COLUMNS} ORDER BY k)), "
    f"p AS (SELECT *, sum(starts) OVER (PARTITION BY source_system, {_COLUMNS} ORDER BY k) AS period FROM b) "
    f"SELECT source_system, arg_min(file_id, k) AS first_file_id, {_COLUMNS}, min(delivered_at) AS valid_from, "
    "CASE WHEN count(followed_at) = count(*) THEN max(followed_at) END AS valid_to, "
    f"CAST(count(*) AS BIGINT) AS snapshots FROM p GROUP BY source_system, {_COLUMNS}, period"
)
