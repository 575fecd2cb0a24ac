"""Value-level reports: what normalization flags, changes or leaves behind."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cleangate.functions.normalize import positive_int_digits
from cleangate.operators.profile import distinct_values, unpivot_cells
from cleangate.operators.topk import top_k_per_group
from cleangate.plans.inputs import (
    NORMALIZED_EMPLOYEES_SQL,
    RAW_AND_NORMALIZED_EMPLOYEES_SQL,
    RECORD_KEYS,
    EmployeeInputs,
)
from cleangate.rules import CATEGORICAL, EMPLOYEE_COLUMNS, INTEGER, TEXT, quote

# Invisible and non-ASCII space characters that cleaning does not touch.
ODD_SPACES = "[\\u00A0\\u1680\\u2000-\\u200B\\u202F\\u205F\\u3000\\uFEFF]"

# One code point outside ASCII.
NON_ASCII = "[^\\x00-\\x7F]"


def distinct_raw_values(inputs: EmployeeInputs, kind: str | None = None) -> DataFrame:
    """Per ruled column and distinct raw value: its row count and normalized value.

    Normalization is a function of the raw value alone, so rows are counted
    per (column, raw value) first, combining map-side, and each rule then
    runs once per distinct value instead of once per cell.
    """
    rules = [r for r in inputs.rules.applied_to(inputs.columns) if kind is None or r.kind == kind]
    return distinct_values(inputs.raw, rules, inputs.policy)


def invalid_value_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw value that normalizes to the sentinel, per column, with its count."""
    inputs = EmployeeInputs.load(spark, tables_dir)
    return (
        distinct_raw_values(inputs)
        .where(F.col("normalized") == F.lit(inputs.policy.sentinel))
        .select("column_name", "raw_value", "cells")
    )


def top_invalid_values(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Per column, the ``k`` most frequent raw values that normalize to the sentinel."""
    catalog = invalid_value_catalog(spark, tables_dir)
    ranked = top_k_per_group(
        catalog,
        ["column_name"],
        [F.col("cells").desc(), F.col("raw_value").asc_nulls_first()],
        k,
    )
    return ranked.select("column_name", "rank", "raw_value", "cells")


def lossy_integer_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw integer values that normalization changes without flagging them."""
    inputs = EmployeeInputs.load(spark, tables_dir)
    changed = (F.col("normalized") != F.lit(inputs.policy.sentinel)) & (
        F.col("normalized") != F.trim(F.col("raw_value"))
    )
    return (
        distinct_raw_values(inputs, INTEGER)
        .where(changed)
        .select("column_name", "raw_value", F.col("normalized").alias("normalized_value"), "cells")
    )


def integer_overflow_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer cells whose digits exceed the 32-bit range, with the longest digit count."""
    inputs = EmployeeInputs.load(spark, tables_dir)
    rules = [r for r in inputs.rules.applied_to(inputs.columns) if r.kind == INTEGER]
    aggs = []
    for i, r in enumerate(rules):
        digits = F.regexp_replace(positive_int_digits(quote(r.column), inputs.policy.invalid_tokens), "^0+", "")
        n = F.length(digits)
        over = (n > 10) | ((n == 10) & (digits > F.lit("2147483647")))
        aggs.append(F.count_if(F.coalesce(over, F.lit(False))).cast("bigint").alias(f"__c{i}"))
        aggs.append(F.max(F.when(over, n)).cast("int").alias(f"__m{i}"))
    agg = inputs.raw.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(r.column).alias("column_name"),
                F.col(f"__c{i}").alias("cells"),
                F.col(f"__m{i}").alias("max_digits"),
            )
            for i, r in enumerate(rules)
        ]
    )
    return agg.select(F.inline(entries))


def surviving_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized text values that still carry edge spaces or odd space characters."""
    inputs = EmployeeInputs.load(spark, tables_dir)
    cols = [r.column for r in inputs.rules.applied_to(inputs.columns) if r.kind == TEXT]
    norm = inputs.normalized()
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(quote(c))
        aggs.append(F.count_if(v.startswith(" ") | v.endswith(" ")).cast("bigint").alias(f"__e{i}"))
        aggs.append(F.count_if(v.rlike(ODD_SPACES)).cast("bigint").alias(f"__o{i}"))
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"__e{i}").alias("edge_space"),
                F.col(f"__o{i}").alias("odd_space"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return norm.agg(*aggs).select(F.inline(entries))


def _normalized_value_counts(inputs: EmployeeInputs, columns: list[str]) -> DataFrame:
    """Per column and normalized value, the number of rows holding it."""
    cells = unpivot_cells(inputs.normalized(), columns)
    return cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("bigint").alias("cells"))


def accent_residue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-ASCII code points left in folded text values, per column."""
    inputs = EmployeeInputs.load(spark, tables_dir)
    cols = [r.column for r in inputs.rules.applied_to(inputs.columns) if r.kind == TEXT]
    counts = _normalized_value_counts(inputs, cols).where(F.col("value") != F.lit(inputs.policy.sentinel))
    chars = counts.select(
        "column_name",
        "cells",
        F.explode(F.array_distinct(F.regexp_extract_all("value", F.lit(NON_ASCII), 0))).alias("code_point"),
    )
    return chars.groupBy("column_name", "code_point").agg(F.sum("cells").cast("bigint").alias("cells"))


def column_value_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many rows hold each normalized value of each column."""
    inputs = EmployeeInputs.load(spark, tables_dir)
    return _normalized_value_counts(inputs, inputs.normalized_columns())


def distinct_values_per_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct counts per column before and after normalization.

    Normalization is a function of the raw value, so distinct raw values are
    found first and the normalized distinct count is taken over them.
    """
    inputs = EmployeeInputs.load(spark, tables_dir)
    per_value = distinct_raw_values(inputs)
    return per_value.groupBy("column_name").agg(
        F.count("raw_value").cast("bigint").alias("raw_distinct"),
        (F.count_if(F.col("raw_value").isNull()) > 0).alias("has_null"),
        F.count_distinct("normalized").cast("bigint").alias("normalized_distinct"),
    )


def value_length_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length statistics of raw values per column, in code points."""
    inputs = EmployeeInputs.load(spark, tables_dir)
    cols = inputs.columns
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(quote(c))
        n = F.length(v)
        aggs += [
            F.count(v).cast("bigint").alias(f"__n{i}"),
            F.count_if(v == "").cast("bigint").alias(f"__z{i}"),
            F.min(n).cast("int").alias(f"__lo{i}"),
            F.max(n).cast("int").alias(f"__hi{i}"),
            F.avg(n).cast("double").alias(f"__avg{i}"),
        ]
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"__n{i}").alias("non_null"),
                F.col(f"__z{i}").alias("empty"),
                F.col(f"__lo{i}").alias("min_length"),
                F.col(f"__hi{i}").alias("max_length"),
                F.col(f"__avg{i}").alias("avg_length"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return inputs.raw.agg(*aggs).select(F.inline(entries))


def error_columns(inputs: EmployeeInputs) -> F.Column:
    """Names of the normalized columns holding the sentinel, in table order."""
    s = F.lit(inputs.policy.sentinel)
    return F.array_compact(
        F.array(*[F.when(F.col(quote(c)) == s, F.lit(c)) for c in inputs.normalized_columns()])
    )


def row_error_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every raw record, which columns normalize to the sentinel."""
    inputs = EmployeeInputs.load(spark, tables_dir)
    flagged = inputs.normalized(keep=RECORD_KEYS).select(
        "file_id", "line_no", error_columns(inputs).alias("error_columns")
    )
    return flagged.withColumn("error_count", F.size("error_columns").cast("int"))


def first_violations_per_file(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The first ``k`` offending records per file and column, by line number.

    Copies of a record (same file and line) are counted once.
    """
    inputs = EmployeeInputs.load(spark, tables_dir)
    rules = inputs.rules.applied_to(inputs.columns)
    found = [
        F.when(
            F.expr(r.sql(inputs.policy)) == F.lit(inputs.policy.sentinel),
            F.struct(F.lit(r.column).alias("column_name"), F.col(quote(r.column)).alias("raw_value")),
        )
        for r in rules
    ]
    # Only offending cells become rows.
    offending = inputs.raw.select(*RECORD_KEYS, F.inline(F.array_compact(F.array(*found))))
    # Copies share a rank, so all but the first lines go before the shuffle and copies only afterwards.
    by_line = Window.partitionBy("file_id", "column_name").orderBy("line_no")
    first = offending.withColumn("rank", F.dense_rank().over(by_line)).where(F.col("rank") <= k)
    place = ["file_id", "column_name", "rank", "line_no"]
    return first.groupBy(*place).agg(F.first("raw_value").alias("raw_value"))


# Accented Latin letters and their plain forms, for loose comparisons.
ACCENTED = "áéíóúàèìòùäëïöüâêîôûñçÁÉÍÓÚÀÈÌÒÙÄËÏÖÜÂÊÎÔÛÑÇ"
UNACCENTED = "aeiouaeiouaeiouaeiouncAEIOUAEIOUAEIOUAEIOUNC"

# Characters a loose comparison ignores: ASCII whitespace, no-break, zero-width
# and byte-order-mark spaces, and combining marks U+0300 to U+036F.
LOOSE_IGNORED = "[\\t\\n\\x0B\\f\\r \\u00A0\\u200B\\uFEFF\\u0300-\\u036F]"


def loose_spelling(c: F.Column) -> F.Column:
    """Lower-cased, accent-free spelling without spaces, to match variants of one word."""
    return F.lower(F.regexp_replace(F.translate(c, ACCENTED, UNACCENTED), LOOSE_IGNORED, ""))


def domain_mapping_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-of-domain categorical values that are spelling variants of one allowed value.

    For each categorical column, distinct raw values that normalize to the
    sentinel are compared with the allowed values by loose spelling (case,
    accents and spaces ignored).  A value whose loose spelling matches
    exactly one allowed value is suggested for mapping to it, with the rows
    that mapping would rescue.  Values are counted before any comparison,
    and the domains (a few values per rule) are broadcast.
    """
    inputs = EmployeeInputs.load(spark, tables_dir)
    rules = [r for r in inputs.rules.applied_to(inputs.columns) if r.kind == CATEGORICAL]
    invalid = (
        distinct_raw_values(inputs, CATEGORICAL)
        .where(F.col("normalized") == F.lit(inputs.policy.sentinel))
        .where(F.col("raw_value").isNotNull())
    )
    domain_rows = [(r.column, a) for r in rules for a in (r.allowed_values or ()) if a is not None]
    domains = (
        spark.createDataFrame(domain_rows, "column_name string, allowed string")
        .withColumn("loose", loose_spelling(F.col("allowed")))
        .groupBy("column_name", "loose")
        .agg(F.count(F.lit(1)).alias("_matches"), F.min("allowed").alias("suggested_value"))
        .where(F.col("_matches") == 1)
        .drop("_matches")
    )
    return (
        invalid.withColumn("loose", loose_spelling(F.col("raw_value")))
        .join(domains, ["column_name", "loose"])
        .select("column_name", "raw_value", "suggested_value", "cells")
    )


def typed_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized records with real integer columns and a separate quality flag."""
    inputs = EmployeeInputs.load(spark, tables_dir)
    s = F.lit(inputs.policy.sentinel)
    int_columns = {"JoiningYear", "PaymentTier", "Age", "ExperienceInCurrentDomain", "LeaveOrNot"}
    norm = inputs.normalized(keep=RECORD_KEYS)
    exprs = []
    for c in inputs.normalized_columns():
        v = F.when(F.col(quote(c)) != s, F.col(quote(c)))
        exprs.append((v.cast("int") if c in int_columns else v).alias(c))
    valid = F.size(error_columns(inputs)) == 0
    return norm.select("file_id", "line_no", *exprs, valid.alias("valid"))


# Reference SQL (DuckDB dialect).
INVALID_VALUE_CATALOG_SQL = f"WITH n AS ({RAW_AND_NORMALIZED_EMPLOYEES_SQL}) " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, raw_{c} AS raw_value, CAST(count(*) AS BIGINT) AS cells "
    f"FROM n WHERE {c} = 'ERROR' GROUP BY raw_{c}"
    for c in EMPLOYEE_COLUMNS
)

COLUMN_VALUE_FREQUENCIES_SQL = f"WITH n AS ({NORMALIZED_EMPLOYEES_SQL}) " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, CAST(count(*) AS BIGINT) AS cells FROM n GROUP BY {c}"
    for c in EMPLOYEE_COLUMNS
)

VALUE_LENGTH_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS non_null, "
    f"CAST(count_if({c} = '') AS BIGINT) AS empty, CAST(min(length({c})) AS INT) AS min_length, "
    f"CAST(max(length({c})) AS INT) AS max_length, CAST(avg(length({c})) AS DOUBLE) AS avg_length "
    "FROM raw_employees"
    for c in EMPLOYEE_COLUMNS
)

ROW_ERROR_FLAGS_SQL = (
    f"WITH n AS ({NORMALIZED_EMPLOYEES_SQL}) SELECT file_id, line_no, list_filter(["
    + ", ".join(f"CASE WHEN {c} = 'ERROR' THEN '{c}' END" for c in EMPLOYEE_COLUMNS)
    + "], lambda x: x IS NOT NULL) AS error_columns, CAST(" + " + ".join(
        f"CAST({c} = 'ERROR' AS INT)" for c in EMPLOYEE_COLUMNS
    ) + " AS INT) AS error_count FROM n"
)

TOP_INVALID_VALUES_SQL = (
    f"SELECT column_name, CAST(rank AS INT) AS rank, raw_value, cells FROM (SELECT *, row_number() OVER "
    f"(PARTITION BY column_name ORDER BY cells DESC, raw_value ASC NULLS FIRST) AS rank "
    f"FROM ({INVALID_VALUE_CATALOG_SQL})) WHERE rank <= 5"
)

_INT_COLUMNS = ("JoiningYear", "PaymentTier", "Age", "ExperienceInCurrentDomain")
_TEXT_COLUMNS = ("Education", "City", "EverBenched")
_INVALID_SQL = "(SELECT token FROM token_lists WHERE list_name = 'invalid')"

LOSSY_INTEGER_VALUES_SQL = f"WITH n AS ({RAW_AND_NORMALIZED_EMPLOYEES_SQL}) " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, raw_{c} AS raw_value, {c} AS normalized_value, CAST(count(*) AS BIGINT) AS cells "
    f"FROM n WHERE {c} <> 'ERROR' AND {c} <> trim(raw_{c}, ' ') GROUP BY raw_{c}, {c}"
    for c in _INT_COLUMNS
)


def _overflow_sql(c: str) -> str:
    r = f"trim({c}, ' ')"
    d = f"ltrim(regexp_replace({r}, '[^0-9]', '', 'g'), '0')"
    over = (
        f"({r} IS NOT NULL AND {r} <> '' AND {r} NOT IN {_INVALID_SQL} "
        f"AND (length({d}) > 10 OR (length({d}) = 10 AND {d} > '2147483647')))"
    )
    return (
        f"SELECT '{c}' AS column_name, CAST(count_if({over}) AS BIGINT) AS cells, "
        f"CAST(max(CASE WHEN {over} THEN length({d}) END) AS INT) AS max_digits FROM raw_employees"
    )


INTEGER_OVERFLOW_CELLS_SQL = " UNION ALL ".join(_overflow_sql(c) for c in _INT_COLUMNS)

_ODD_SPACES_RE2 = "[\\x{00A0}\\x{1680}\\x{2000}-\\x{200B}\\x{202F}\\x{205F}\\x{3000}\\x{FEFF}]"

SURVIVING_WHITESPACE_SQL = f"WITH n AS ({NORMALIZED_EMPLOYEES_SQL}) " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count_if(starts_with({c}, ' ') OR ends_with({c}, ' ')) AS BIGINT) AS edge_space, "
    f"CAST(count_if(regexp_matches({c}, '{_ODD_SPACES_RE2}')) AS BIGINT) AS odd_space FROM n"
    for c in _TEXT_COLUMNS
)

ACCENT_RESIDUE_SQL = (
    f"WITH n AS ({NORMALIZED_EMPLOYEES_SQL}), v AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS value FROM n" for c in _TEXT_COLUMNS)
    + "), chars AS (SELECT column_name, unnest(list_distinct(regexp_extract_all(value, '[^\\x00-\\x7F]'))) AS code_point "
    "FROM v WHERE value <> 'ERROR') "
    "SELECT column_name, code_point, CAST(count(*) AS BIGINT) AS cells FROM chars GROUP BY column_name, code_point"
)

DISTINCT_VALUES_PER_COLUMN_SQL = f"WITH n AS ({RAW_AND_NORMALIZED_EMPLOYEES_SQL}) " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(DISTINCT raw_{c}) AS BIGINT) AS raw_distinct, "
    f"bool_or(raw_{c} IS NULL) AS has_null, CAST(count(DISTINCT {c}) AS BIGINT) AS normalized_distinct FROM n"
    for c in EMPLOYEE_COLUMNS
)

FIRST_VIOLATIONS_PER_FILE_SQL = (
    f"WITH n AS ({RAW_AND_NORMALIZED_EMPLOYEES_SQL}), v AS ("
    + " UNION ALL ".join(
        f"SELECT DISTINCT file_id, '{c}' AS column_name, line_no, raw_{c} AS raw_value FROM n WHERE {c} = 'ERROR'"
        for c in EMPLOYEE_COLUMNS
    )
    + ") SELECT file_id, column_name, CAST(rank AS INT) AS rank, line_no, raw_value FROM (SELECT *, "
    "row_number() OVER (PARTITION BY file_id, column_name ORDER BY line_no) AS rank FROM v) WHERE rank <= 3"
)

_TYPED_INT = ("JoiningYear", "PaymentTier", "Age", "ExperienceInCurrentDomain", "LeaveOrNot")

TYPED_EMPLOYEES_SQL = (
    "SELECT file_id, line_no, "
    + ", ".join(
        f"CAST(nullif({c}, 'ERROR') AS INT) AS {c}" if c in _TYPED_INT else f"nullif({c}, 'ERROR') AS {c}"
        for c in EMPLOYEE_COLUMNS
    )
    + ", NOT ("
    + " OR ".join(f"{c} = 'ERROR'" for c in EMPLOYEE_COLUMNS)
    + f") AS valid FROM ({NORMALIZED_EMPLOYEES_SQL})"
)

_LOOSE_RE2 = "[\\t\\n\\x0B\\f\\r \\x{00A0}\\x{200B}\\x{FEFF}\\x{0300}-\\x{036F}]"


def _loose_sql(v: str) -> str:
    return f"lower(regexp_replace(translate({v}, '{ACCENTED}', '{UNACCENTED}'), '{_LOOSE_RE2}', '', 'g'))"


DOMAIN_MAPPING_SUGGESTIONS_SQL = (
    f"WITH n AS ({RAW_AND_NORMALIZED_EMPLOYEES_SQL}), v AS ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, raw_{c} AS raw_value, count(*) AS cells FROM n "
        f"WHERE {c} = 'ERROR' AND raw_{c} IS NOT NULL GROUP BY raw_{c}"
        for c in ("Gender", "LeaveOrNot")
    )
    + "), d AS (SELECT column_name, unnest(allowed_values) AS allowed FROM column_rules "
    "WHERE rule_set = 'employee_v1' AND rule_kind = 'categorical'), "
    f"k AS (SELECT column_name, {_loose_sql('allowed')} AS loose, min(allowed) AS suggested_value FROM d "
    "GROUP BY ALL HAVING count(*) = 1) "
    f"SELECT v.column_name, v.raw_value, k.suggested_value, CAST(v.cells AS BIGINT) AS cells FROM v "
    f"JOIN k ON k.column_name = v.column_name AND k.loose = {_loose_sql('v.raw_value')}"
)
