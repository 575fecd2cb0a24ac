"""Quality checks on the employee table: profiles, duplicates and the gate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleangate.functions.text import is_null_like
from cleangate.operators.gate import (
    Tolerance,
    first_failure,
    gate_failures,
    gate_profile,
    quality_gate,
    verdict_columns,
)
from cleangate.operators.normalize import normalize_table
from cleangate.operators.profile import content_hash, count_cells
from cleangate.plans.inputs import (
    NORMALIZED_EMPLOYEES_SQL,
    RAW_AND_NORMALIZED_EMPLOYEES_SQL,
    RECORD_KEYS,
    EmployeeInputs,
)
from cleangate.rules import EMPLOYEE_COLUMNS, quote


def staged_files(inputs: EmployeeInputs) -> DataFrame:
    """Delivered files whose records were staged into ``raw_employees``."""
    return inputs.table("landing_files").where(F.col("channel") == "staged")


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw column, cells that are NULL or exactly a null-like token."""
    inputs = EmployeeInputs.load(spark, tables_dir)
    tokens = inputs.policy.null_like_tokens
    return count_cells(inputs.raw, inputs.columns, lambda c: is_null_like(c, tokens), "null_count")


def sentinel_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per normalized column, cells equal to the sentinel."""
    inputs = EmployeeInputs.load(spark, tables_dir)
    s = inputs.policy.sentinel
    return count_cells(
        inputs.normalized(), inputs.normalized_columns(), lambda c: c == F.lit(s), "error_count"
    )


def duplicate_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct rows (NULLs equal) and surplus rows of the normalized table."""
    inputs = EmployeeInputs.load(spark, tables_dir)
    cols = inputs.normalized_columns()
    counted = inputs.normalized().groupBy(*[quote(c) for c in cols]).agg(F.count(F.lit(1)).alias("w"))
    return counted.agg(
        F.coalesce(F.sum("w"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
    ).select(
        "total_rows",
        "distinct_rows",
        (F.col("total_rows") - F.col("distinct_rows")).alias("duplicate_rows"),
    )


def employee_quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the whole normalized table may be published, with the first failure."""
    inputs = EmployeeInputs.load(spark, tables_dir)
    return quality_gate(inputs.normalized(), inputs.normalized_columns(), inputs.policy)


def files_with_records(raw: DataFrame) -> DataFrame:
    """Distinct ``file_id`` values of a record table (partial aggregate, no skew)."""
    return raw.groupBy("file_id").agg(F.count(F.lit(1)).alias("records"))


def empty_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each staged file, whether it delivered no record at all."""
    inputs = EmployeeInputs.load(spark, tables_dir)
    present = files_with_records(inputs.raw).select("file_id", F.lit(True).alias("_present"))
    return staged_files(inputs).select("file_id").join(present, "file_id", "left").select(
        "file_id", F.col("_present").isNull().alias("is_empty")
    )


def file_gate_profile(inputs: EmployeeInputs) -> DataFrame:
    """The gate profile of every file present in ``raw_employees``."""
    return gate_profile(
        inputs.normalized(keep=("file_id",)), inputs.normalized_columns(), inputs.policy, by=("file_id",)
    )


def all_gate_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every failed check of every staged file with records, in reporting order."""
    inputs = EmployeeInputs.load(spark, tables_dir)
    profile = file_gate_profile(inputs).join(
        staged_files(inputs).select("file_id"), "file_id", "left_semi"
    )
    return gate_failures(profile, inputs.normalized_columns(), by=("file_id",))


def file_gate_verdicts(inputs: EmployeeInputs) -> DataFrame:
    """The gate verdict and row count of every staged file; empty files included."""
    cols = inputs.normalized_columns()
    profile = file_gate_profile(inputs)
    verdicts = profile.select("file_id", "rows", *verdict_columns(cols))
    staged = staged_files(inputs).select("file_id")
    return staged.join(verdicts, "file_id", "left").select(
        "file_id",
        F.coalesce(F.col("passed"), F.lit(False)).alias("passed"),
        F.coalesce(F.col("reason"), F.lit("empty")).alias("reason"),
        "column_name",
        F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
    )


# Shares of a file's rows that the tolerant gate lets through per check.
DEFAULT_TOLERANCE = Tolerance(duplicates=0.01, null_like=0.01, sentinel=0.01)


def gate_with_tolerances(
    spark: SparkSession, tables_dir: str, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Each staged file's verdict when every check allows a small share of failures.

    Beside the zero-tolerance reason (``strict_reason``), the file is gated
    again with ``tolerance``: surplus duplicate rows, and the null-like or
    sentinel cells of any one column, fail only above their share of the
    file's rows.  ``share`` is the first failure's violations over the rows.
    Comparing the two shows how many rejections a small allowance would
    turn into publications.  Both verdicts come from the same per-file
    profile, so the records are aggregated once.
    """
    inputs = EmployeeInputs.load(spark, tables_dir)
    cols = inputs.normalized_columns()
    profile = file_gate_profile(inputs)
    verdicts = profile.select(
        "file_id",
        "rows",
        F.coalesce(first_failure(cols)["reason"], F.lit("ok")).alias("strict_reason"),
        *verdict_columns(cols, tolerance),
    )
    staged = staged_files(inputs).select("file_id")
    return staged.join(verdicts, "file_id", "left").select(
        "file_id",
        F.coalesce(F.col("strict_reason"), F.lit("empty")).alias("strict_reason"),
        F.coalesce(F.col("passed"), F.lit(False)).alias("passed"),
        F.coalesce(F.col("reason"), F.lit("empty")).alias("reason"),
        "column_name",
        F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations"),
        F.when(F.col("rows") > 0, F.col("violations") / F.col("rows")).cast("double").alias("share"),
    )


def file_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file and column: rows, raw null-like cells, sentinel cells, error rate."""
    inputs = EmployeeInputs.load(spark, tables_dir)
    tokens = inputs.policy.null_like_tokens
    s = inputs.policy.sentinel
    ruled = {r.column: r for r in inputs.rules.applied_to(inputs.columns)}
    cols = [c for c in inputs.columns if c in ruled]
    # Raw null-like flags and normalized sentinel flags from the same scan.
    flags = inputs.raw.select(
        "file_id",
        *[is_null_like(F.col(quote(c)), tokens).alias(f"__n{i}") for i, c in enumerate(cols)],
        *[(ruled[c].expression(inputs.policy) == F.lit(s)).alias(f"__e{i}") for i, c in enumerate(cols)],
    )
    per_file = flags.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(f"__n{i}")).alias(f"__n{i}") for i in range(len(cols))],
        *[F.count_if(F.col(f"__e{i}")).alias(f"__e{i}") for i in range(len(cols))],
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"__n{i}").alias("null_like_raw"),
                F.col(f"__e{i}").alias("error_after"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return per_file.select("file_id", F.col("rows").cast("bigint").alias("rows"), F.inline(entries)).select(
        "file_id",
        "column_name",
        "rows",
        F.col("null_like_raw").cast("bigint").alias("null_like_raw"),
        F.col("error_after").cast("bigint").alias("error_after"),
        (F.col("error_after") / F.col("rows")).cast("double").alias("error_rate"),
    )


def dead_columns_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files in which a column is the sentinel in every record."""
    profile = file_quality_profile(spark, tables_dir)
    return profile.where((F.col("error_after") == F.col("rows")) & (F.col("rows") > 0)).select(
        "file_id", "column_name", "rows"
    )


def cleaning_created_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file, how many distinct raw records normalization merges together.

    Each record is normalized in the scan and keeps a hash of its raw values,
    which tells the raw variants of one normalized row apart.  Grouping by both,
    then by the normalized row, gives per file the row count, the distinct raw
    rows and the distinct normalized rows in a single pass over the records.
    """
    inputs = EmployeeInputs.load(spark, tables_dir)
    norm_cols = [quote(c) for c in inputs.normalized_columns()]
    hashed = inputs.raw.withColumn("_raw", content_hash(inputs.columns)).drop("line_no")
    normalized = normalize_table(hashed, inputs.rules, inputs.policy, keep=("file_id", "_raw"))
    variants = normalized.groupBy("file_id", *norm_cols, "_raw").agg(F.count(F.lit(1)).alias("w"))
    merged = variants.groupBy("file_id", *norm_cols).agg(
        F.sum("w").alias("rows"), F.count(F.lit(1)).alias("raw_variants")
    )
    return (
        merged.groupBy("file_id")
        .agg(
            F.sum("rows").cast("bigint").alias("rows"),
            F.sum("raw_variants").cast("bigint").alias("distinct_raw"),
            F.count(F.lit(1)).cast("bigint").alias("distinct_normalized"),
        )
        .withColumn("merged_by_cleaning", F.col("distinct_raw") - F.col("distinct_normalized"))
    )


def exact_repeated_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records present more than once, equal in every column.

    Only the record's keys and a 64-bit hash of its other columns are shuffled.
    """
    inputs = EmployeeInputs.load(spark, tables_dir)
    return (
        inputs.raw.select(*RECORD_KEYS, content_hash(inputs.columns).alias("_content"))
        .groupBy(*RECORD_KEYS, "_content")
        .agg(F.count(F.lit(1)).cast("bigint").alias("copies"))
        .where(F.col("copies") > 1)
        .select("file_id", "line_no", "copies")
    )


__all__ = [
    "RECORD_KEYS",
    "all_gate_failures",
    "cleaning_created_duplicates",
    "dead_columns_per_file",
    "duplicate_count",
    "empty_check",
    "employee_quality_gate",
    "exact_repeated_records",
    "file_gate_verdicts",
    "file_quality_profile",
    "null_profile",
    "sentinel_profile",
]


# Reference SQL (DuckDB dialect) for the exact reports above.

_NULL_LIKE = "(SELECT token FROM token_lists WHERE list_name = 'null_like')"

NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count_if({c} IS NULL OR {c} IN {_NULL_LIKE}) AS BIGINT) AS null_count "
    "FROM raw_employees"
    for c in EMPLOYEE_COLUMNS
)

SENTINEL_PROFILE_SQL = f"WITH n AS ({NORMALIZED_EMPLOYEES_SQL}) " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count_if({c} = 'ERROR') AS BIGINT) AS error_count FROM n"
    for c in EMPLOYEE_COLUMNS
)

DUPLICATE_COUNT_SQL = (
    f"WITH n AS ({NORMALIZED_EMPLOYEES_SQL}), "
    f"d AS (SELECT {', '.join(EMPLOYEE_COLUMNS)}, count(*) AS w FROM n GROUP BY ALL) "
    "SELECT CAST(coalesce(sum(w), 0) AS BIGINT) AS total_rows, CAST(count(*) AS BIGINT) AS distinct_rows, "
    "CAST(coalesce(sum(w), 0) - count(*) AS BIGINT) AS duplicate_rows FROM d"
)

EMPTY_CHECK_SQL = (
    "SELECT f.file_id, NOT EXISTS (SELECT 1 FROM raw_employees r WHERE r.file_id = f.file_id) AS is_empty "
    "FROM landing_files f WHERE f.channel = 'staged'"
)

FILE_QUALITY_PROFILE_SQL = f"WITH n AS ({RAW_AND_NORMALIZED_EMPLOYEES_SQL}) " + " UNION ALL ".join(
    f"SELECT file_id, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST(count_if(raw_{c} IS NULL OR raw_{c} IN {_NULL_LIKE}) AS BIGINT) AS null_like_raw, "
    f"CAST(count_if({c} = 'ERROR') AS BIGINT) AS error_after, "
    f"count_if({c} = 'ERROR') / count(*) AS error_rate FROM n GROUP BY file_id"
    for c in EMPLOYEE_COLUMNS
)

EXACT_REPEATED_RECORDS_SQL = (
    "SELECT file_id, line_no, CAST(count(*) AS BIGINT) AS copies FROM raw_employees "
    "GROUP BY ALL HAVING count(*) > 1"
).replace("GROUP BY ALL", "GROUP BY file_id, line_no, " + ", ".join(EMPLOYEE_COLUMNS))


def _gate_checks_sql(by_file: bool, share: float = 0.0) -> str:
    """Every gate check as a row (ord, reason, column_name, violations, failed).

    Per file when ``by_file``, else over the whole normalized table.
    """
    key = "file_id, " if by_file else ""
    group = "GROUP BY file_id" if by_file else ""
    counts = ", ".join(
        f"count_if({c} IS NULL OR {c} IN {_NULL_LIKE}) AS n_{c}, count_if({c} = 'ERROR') AS e_{c}"
        for c in EMPLOYEE_COLUMNS
    )
    distinct = (
        f"(SELECT {key}count(*) AS distinct_rows FROM "
        f"(SELECT DISTINCT {key}{', '.join(EMPLOYEE_COLUMNS)} FROM n) {group})"
    )
    join = "USING (file_id)" if by_file else "ON true"
    limit = f"{share!r} * rows"
    checks = [
        "SELECT {k}0 AS ord, 'empty' AS reason, NULL AS column_name, 0 AS violations, rows = 0 AS failed FROM p",
        f"SELECT {{k}}1, 'duplicates', NULL, rows - distinct_rows, rows - distinct_rows > {limit} FROM p",
    ]
    for i, c in enumerate(EMPLOYEE_COLUMNS):
        checks.append(f"SELECT {{k}}{2 + 2 * i}, 'null_like', '{c}', n_{c}, n_{c} > {limit} FROM p")
        checks.append(f"SELECT {{k}}{3 + 2 * i}, 'sentinel', '{c}', e_{c}, e_{c} > {limit} FROM p")
    union = " UNION ALL ".join(s.format(k=key) for s in checks)
    return (
        f"WITH n AS ({NORMALIZED_EMPLOYEES_SQL}), "
        f"c AS (SELECT {key}count(*) AS rows, {counts} FROM n {group}), "
        f"p AS (SELECT * FROM c JOIN {distinct} d {join}), "
        f"checks AS ({union}) "
    )


QUALITY_GATE_SQL = _gate_checks_sql(False) + (
    ", ranked AS (SELECT ord, reason, column_name, violations FROM checks WHERE failed "
    "UNION ALL SELECT 1000, 'ok', NULL, 0) "
    "SELECT reason = 'ok' AS passed, reason, column_name, CAST(violations AS BIGINT) AS violations "
    "FROM ranked ORDER BY ord LIMIT 1"
)

ALL_GATE_FAILURES_SQL = _gate_checks_sql(True) + (
    "SELECT file_id, CAST(row_number() OVER (PARTITION BY file_id ORDER BY ord) AS INT) AS rank, reason, "
    "column_name, CAST(violations AS BIGINT) AS violations FROM checks "
    "WHERE failed AND ord > 0 AND file_id IN (SELECT file_id FROM landing_files WHERE channel = 'staged')"
)

# Each staged file's verdict; files without records are 'empty'.
FILE_VERDICTS_SQL = _gate_checks_sql(True) + (
    ", first AS (SELECT file_id, reason, column_name, violations FROM (SELECT *, row_number() OVER "
    "(PARTITION BY file_id ORDER BY ord) AS k FROM checks WHERE failed) WHERE k = 1) "
    "SELECT f.file_id, coalesce(x.reason, CASE WHEN p.rows > 0 THEN 'ok' ELSE 'empty' END) AS reason, "
    "x.column_name, CAST(coalesce(x.violations, 0) AS BIGINT) AS violations, coalesce(p.rows, 0) AS rows "
    "FROM landing_files f LEFT JOIN p USING (file_id) LEFT JOIN first x USING (file_id) "
    "WHERE f.channel = 'staged'"
)

DEAD_COLUMNS_PER_FILE_SQL = f"WITH n AS ({NORMALIZED_EMPLOYEES_SQL}) " + " UNION ALL ".join(
    f"SELECT file_id, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows FROM n "
    f"GROUP BY file_id HAVING bool_and({c} = 'ERROR')"
    for c in EMPLOYEE_COLUMNS
)

CLEANING_CREATED_DUPLICATES_SQL = (
    f"WITH n AS ({NORMALIZED_EMPLOYEES_SQL}), "
    "r AS (SELECT file_id, count(*) AS rows FROM raw_employees GROUP BY file_id), "
    f"dr AS (SELECT file_id, count(*) AS distinct_raw FROM (SELECT DISTINCT file_id, {', '.join(EMPLOYEE_COLUMNS)} "
    "FROM raw_employees) GROUP BY file_id), "
    f"dn AS (SELECT file_id, count(*) AS distinct_normalized FROM (SELECT DISTINCT file_id, {', '.join(EMPLOYEE_COLUMNS)} "
    "FROM n) GROUP BY file_id) "
    "SELECT file_id, CAST(rows AS BIGINT) AS rows, CAST(distinct_raw AS BIGINT) AS distinct_raw, "
    "CAST(distinct_normalized AS BIGINT) AS distinct_normalized, "
    "CAST(distinct_raw - distinct_normalized AS BIGINT) AS merged_by_cleaning "
    "FROM r JOIN dr USING (file_id) JOIN dn USING (file_id)"
)

# The verdict of every file present in raw_employees.
PRESENT_FILE_VERDICTS_SQL = _gate_checks_sql(True) + (
    ", first AS (SELECT file_id, reason, column_name, violations FROM (SELECT *, row_number() OVER "
    "(PARTITION BY file_id ORDER BY ord) AS k FROM checks WHERE failed) WHERE k = 1) "
    "SELECT p.file_id, coalesce(x.reason, 'ok') = 'ok' AS passed, coalesce(x.reason, 'ok') AS reason, "
    "x.column_name, CAST(coalesce(x.violations, 0) AS BIGINT) AS violations "
    "FROM p LEFT JOIN first x USING (file_id)"
)

# The tolerant gate (1% for every check) beside the strict reason, per staged file.
GATE_WITH_TOLERANCES_SQL = (
    f"WITH s AS ({FILE_VERDICTS_SQL}), t AS ({_gate_checks_sql(True, 0.01)} "
    ", first AS (SELECT file_id, reason, column_name, violations FROM (SELECT *, row_number() OVER "
    "(PARTITION BY file_id ORDER BY ord) AS k FROM checks WHERE failed) WHERE k = 1) "
    "SELECT p.file_id, p.rows, coalesce(x.reason, 'ok') AS reason, x.column_name, "
    "coalesce(x.violations, 0) AS violations FROM p LEFT JOIN first x USING (file_id)) "
    "SELECT s.file_id, s.reason AS strict_reason, coalesce(t.reason, 'empty') = 'ok' AS passed, "
    "coalesce(t.reason, 'empty') AS reason, t.column_name, CAST(coalesce(t.violations, 0) AS BIGINT) AS violations, "
    "CASE WHEN t.rows > 0 THEN t.violations / t.rows END AS share "
    "FROM s LEFT JOIN t USING (file_id)"
)
