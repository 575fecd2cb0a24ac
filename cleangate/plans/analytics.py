"""Workforce and data-quality analytics on the normalized employee table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cleangate.plans.inputs import EmployeeInputs
from cleangate.plans.quality import FILE_VERDICTS_SQL, file_gate_verdicts, staged_files
from cleangate.plans.inputs import NORMALIZED_EMPLOYEES_SQL
from cleangate.rules import EMPLOYEE_COLUMNS, quote


def _usable(inputs: EmployeeInputs, columns: list[str]) -> F.Column:
    """True when none of ``columns`` holds the sentinel.

    Reports aggregate with this flag (``count_if``, or a value that is NULL
    when unusable) instead of filtering first: a filter would be pushed
    into the scan and evaluate every rule twice, once to filter and once to
    project.  Groups without any usable row are removed after aggregating.
    """
    s = F.lit(inputs.policy.sentinel)
    cond = F.lit(True)
    for c in columns:
        cond = cond & (F.col(c) != s)
    return cond


def attrition_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees and leave rates over every subset of education, city and payment tier."""
    inputs = EmployeeInputs.load(spark, tables_dir)
    usable = _usable(inputs, ["Education", "City", "PaymentTier", "LeaveOrNot"])
    rows = inputs.normalized().select("Education", "City", "PaymentTier", "LeaveOrNot", usable.alias("_usable"))
    cube = rows.cube("Education", "City", "PaymentTier").agg(
        F.grouping_id().cast("int").alias("level"),
        F.count_if("_usable").cast("bigint").alias("employees"),
        F.count_if(F.col("_usable") & (F.col("LeaveOrNot") == "1")).cast("bigint").alias("leavers"),
    )
    return cube.where(F.col("employees") > 0).select(
        "level",
        "Education",
        "City",
        "PaymentTier",
        "employees",
        "leavers",
        (F.col("leavers") / F.col("employees")).cast("double").alias("leave_rate"),
    )


def joining_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees and leavers per joining year, with a running total over the years.

    The running total is a window over the per-year aggregate, which holds
    one row per year, so its single partition stays tiny.
    """
    inputs = EmployeeInputs.load(spark, tables_dir)
    usable = _usable(inputs, ["JoiningYear", "LeaveOrNot"])
    rows = inputs.normalized().select(
        F.when(usable, F.col("JoiningYear").cast("bigint")).alias("joining_year"), "LeaveOrNot"
    )
    per_year = (
        rows.groupBy("joining_year")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("employees"),
            F.count_if(F.col("LeaveOrNot") == "1").cast("bigint").alias("leavers"),
        )
        .where(F.col("joining_year").isNotNull() & (F.col("employees") > 0))
    )
    running = Window.orderBy("joining_year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_year.select(
        "joining_year",
        "employees",
        "leavers",
        (F.col("leavers") / F.col("employees")).cast("double").alias("leave_rate"),
        F.sum("employees").over(running).cast("bigint").alias("cumulative_employees"),
    )


def source_reject_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each sending system's staged files pass or fail, by reason."""
    inputs = EmployeeInputs.load(spark, tables_dir)
    verdicts = file_gate_verdicts(inputs).select("file_id", "reason")
    files = staged_files(inputs).select("file_id", "source_system")
    per_reason = files.join(verdicts, "file_id").groupBy("source_system", "reason").agg(
        F.count(F.lit(1)).cast("bigint").alias("files")
    )
    per_source = files.groupBy("source_system").agg(F.count(F.lit(1)).alias("_total"))
    return per_reason.join(per_source, "source_system").select(
        "source_system", "reason", "files", (F.col("files") / F.col("_total")).cast("double").alias("share")
    )


def monthly_error_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentinel rate per column and batch month.

    Cells are counted per file first; only the per-file totals meet the
    file catalog, so the join is between two small tables.
    """
    inputs = EmployeeInputs.load(spark, tables_dir)
    s = F.lit(inputs.policy.sentinel)
    cols = inputs.normalized_columns()
    per_file = (
        inputs.normalized(keep=("file_id",))
        .groupBy("file_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.count_if(F.col(quote(c)) == s).alias(f"__e{i}") for i, c in enumerate(cols)],
        )
        .select(
            "file_id",
            "rows",
            F.inline(
                F.array(
                    *[
                        F.struct(F.lit(c).alias("column_name"), F.col(f"__e{i}").alias("error_count"))
                        for i, c in enumerate(cols)
                    ]
                )
            ),
        )
    )
    months = inputs.table("landing_files").select(
        "file_id", F.date_format("batch_date", "yyyy-MM").alias("month")
    )
    return (
        per_file.join(months, "file_id")
        .groupBy("month", "column_name")
        .agg(F.sum("rows").cast("bigint").alias("rows"), F.sum("error_count").cast("bigint").alias("error_cells"))
        .withColumn("error_rate", (F.col("error_cells") / F.col("rows")).cast("double"))
    )


# Reference SQL (DuckDB dialect).
ATTRITION_BY_SEGMENT_SQL = (
    f"WITH n AS ({NORMALIZED_EMPLOYEES_SQL}) SELECT CAST(grouping(Education, City, PaymentTier) AS INT) AS level, "
    "Education, City, PaymentTier, CAST(count(*) AS BIGINT) AS employees, "
    "CAST(count_if(LeaveOrNot = '1') AS BIGINT) AS leavers, count_if(LeaveOrNot = '1') / count(*) AS leave_rate "
    "FROM n WHERE Education <> 'ERROR' AND City <> 'ERROR' AND PaymentTier <> 'ERROR' AND LeaveOrNot <> 'ERROR' "
    "GROUP BY CUBE (Education, City, PaymentTier)"
)

JOINING_COHORTS_SQL = (
    f"WITH n AS ({NORMALIZED_EMPLOYEES_SQL}), y AS (SELECT CAST(JoiningYear AS BIGINT) AS joining_year, "
    "CAST(count(*) AS BIGINT) AS employees, CAST(count_if(LeaveOrNot = '1') AS BIGINT) AS leavers "
    "FROM n WHERE JoiningYear <> 'ERROR' AND LeaveOrNot <> 'ERROR' GROUP BY 1) "
    "SELECT joining_year, employees, leavers, leavers / employees AS leave_rate, "
    "CAST(sum(employees) OVER (ORDER BY joining_year) AS BIGINT) AS cumulative_employees FROM y"
)

SOURCE_REJECT_RATES_SQL = (
    f"WITH v AS ({FILE_VERDICTS_SQL}), f AS (SELECT file_id, source_system FROM landing_files WHERE channel = 'staged') "
    "SELECT source_system, reason, CAST(count(*) AS BIGINT) AS files, "
    "count(*) / sum(count(*)) OVER (PARTITION BY source_system) AS share "
    "FROM f JOIN v USING (file_id) GROUP BY source_system, reason"
)

MONTHLY_ERROR_TREND_SQL = f"WITH n AS ({NORMALIZED_EMPLOYEES_SQL}), m AS (SELECT n.*, strftime(l.batch_date, '%Y-%m') AS month " + (
    "FROM n JOIN landing_files l USING (file_id)) "
) + " UNION ALL ".join(
    f"SELECT month, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if({c} = 'ERROR') AS BIGINT) "
    f"AS error_cells, count_if({c} = 'ERROR') / count(*) AS error_rate FROM m GROUP BY month"
    for c in EMPLOYEE_COLUMNS
)
