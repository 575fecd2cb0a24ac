"""Rule-set audits, the wide extract profile and strict integer validation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleangate.functions.text import is_null_like
from cleangate.plans.inputs import (
    NORMALIZED_EMPLOYEES_SQL,
    REVISED_RULE_SET,
    SHIPPED_RULE_SET,
    WIDE_RULE_SET,
    EmployeeInputs,
)
from cleangate.operators.normalize import normalize_cell_values, rules_table, values_lost
from cleangate.operators.profile import unpivot_cells
from cleangate.rules import CATEGORICAL, INTEGER, Policy, RuleSet, quote
from cleangate.sources.tables import read_table

# Which table each audited rule set is meant for.
RULE_SET_TABLES = (
    (SHIPPED_RULE_SET, "raw_employees"),
    (REVISED_RULE_SET, "raw_employees"),
    (WIDE_RULE_SET, "wide_extract"),
)


def dropped_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns that each rule set leaves out of its table, and how many values go with each."""
    column_rules = read_table(spark, tables_dir, "column_rules")
    lost = [
        values_lost(read_table(spark, tables_dir, table), RuleSet.from_table(column_rules, rule_set)).select(
            F.lit(rule_set).alias("rule_set"), "column_name", "lost_values"
        )
        for rule_set, table in RULE_SET_TABLES
    ]
    return reduce(DataFrame.unionByName, lost)


def rule_set_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Findings per rule set: unruled columns, rules for absent columns,
    columns with several kinds and categorical rules with an empty domain."""
    rules = read_table(spark, tables_dir, "column_rules").select(
        "rule_set", "column_name", "rule_kind", "allowed_values"
    )
    table_columns = spark.createDataFrame(
        [
            (rule_set, c)
            for rule_set, table in RULE_SET_TABLES
            for c in read_table(spark, tables_dir, table).columns
        ],
        "rule_set string, column_name string",
    )
    audited = rules.join(table_columns.select("rule_set").distinct(), "rule_set", "left_semi")
    ruled = audited.select("rule_set", "column_name").distinct()
    no_rule = table_columns.join(ruled, ["rule_set", "column_name"], "left_anti").withColumn(
        "finding", F.lit("no_rule")
    )
    no_column = ruled.join(table_columns, ["rule_set", "column_name"], "left_anti").withColumn(
        "finding", F.lit("no_column")
    )
    several = (
        audited.groupBy("rule_set", "column_name")
        .agg(F.count_distinct("rule_kind").alias("_kinds"))
        .where(F.col("_kinds") > 1)
        .select("rule_set", "column_name", F.lit("several_kinds").alias("finding"))
    )
    empty = (
        audited.where(
            (F.col("rule_kind") == CATEGORICAL)
            & (F.col("allowed_values").isNull() | (F.size("allowed_values") == 0))
        )
        .select("rule_set", "column_name", F.lit("empty_domain").alias("finding"))
    )
    return no_rule.unionByName(no_column).unionByName(several).unionByName(empty).distinct()


def wide_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null-like cells (raw) and sentinel cells (after the wide rules) of every wide column.

    The table is unpivoted into (column, value) cells and counted per
    distinct value, combining map-side; the rules are then joined in as data
    and run once per distinct value.  Neither the plan nor its build time
    grows with one expression per column, so thousands of columns profile
    the same way as a few.
    """
    wide = read_table(spark, tables_dir, "wide_extract")
    rules = RuleSet.from_table(read_table(spark, tables_dir, "column_rules"), WIDE_RULE_SET)
    policy = Policy.from_table(read_table(spark, tables_dir, "token_lists"))
    cols = [c for c in wide.columns if c not in ("record_id", "file_id")]
    counts = (
        unpivot_cells(wide, cols)
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("cells"))
    )
    normalized = normalize_cell_values(counts, rules_table(spark, rules, cols, policy), policy)
    null_like = is_null_like(F.col("value"), policy.null_like_tokens)
    is_error = F.col("normalized") == F.lit(policy.sentinel)
    per_column = normalized.groupBy("column_name").agg(
        F.sum(F.when(null_like, F.col("cells")).otherwise(0)).alias("null_count"),
        # Unruled columns have no normalized value, so their sum stays NULL.
        F.sum(F.when(F.col("normalized").isNotNull(), F.when(is_error, F.col("cells")).otherwise(0))).alias(
            "error_count"
        ),
    )
    ruled = {r.column for r in rules.applied_to(cols)}
    names = spark.createDataFrame([(c, c in ruled) for c in cols], "column_name string, ruled boolean")
    return names.join(per_column, "column_name", "left").select(
        "column_name",
        F.coalesce(F.col("null_count"), F.lit(0)).cast("bigint").alias("null_count"),
        F.when(F.col("ruled"), F.coalesce(F.col("error_count"), F.lit(0))).cast("bigint").alias("error_count"),
    )


def strict_integer_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict digit-only validation against the lenient keep-the-digits rule."""
    inputs = EmployeeInputs.load(spark, tables_dir)
    rules = [r for r in inputs.rules.applied_to(inputs.columns) if r.kind == INTEGER]
    aggs = []
    for i, r in enumerate(rules):
        t = F.trim(F.col(quote(r.column)))
        digits = F.regexp_replace(t, "^0+", "")
        n = F.length(digits)
        fits = (n < 10) | ((n == 10) & (digits <= F.lit("2147483647")))
        strict = t.rlike("^[0-9]+\\z") & fits
        lenient = r.expression(inputs.policy) != F.lit(inputs.policy.sentinel)
        aggs.append(F.count_if(F.coalesce(strict, F.lit(False))).alias(f"__s{i}"))
        aggs.append(F.count_if(lenient).alias(f"__l{i}"))
    entries = F.array(
        *[
            F.struct(
                F.lit(r.column).alias("column_name"),
                F.col(f"__s{i}").cast("bigint").alias("strict_valid"),
                F.col(f"__l{i}").cast("bigint").alias("lenient_valid"),
                (F.col(f"__l{i}") - F.col(f"__s{i}")).cast("bigint").alias("lenient_only"),
            )
            for i, r in enumerate(rules)
        ]
    )
    return inputs.raw.agg(*aggs).select(F.inline(entries))


# Reference SQL (DuckDB dialect).
_AUDITED = "('employee_v1', 'employee_v2', 'wide_v1')"

RULE_SET_AUDIT_SQL = (
    "WITH t AS (SELECT 'employee_v1' AS rule_set, column_name FROM (DESCRIBE raw_employees) "
    "UNION ALL SELECT 'employee_v2', column_name FROM (DESCRIBE raw_employees) "
    "UNION ALL SELECT 'wide_v1', column_name FROM (DESCRIBE wide_extract)), "
    f"r AS (SELECT * FROM column_rules WHERE rule_set IN {_AUDITED}) "
    "SELECT rule_set, column_name, 'no_rule' AS finding FROM t WHERE NOT EXISTS "
    "(SELECT 1 FROM r WHERE r.rule_set = t.rule_set AND r.column_name = t.column_name) "
    "UNION SELECT rule_set, column_name, 'no_column' FROM r WHERE NOT EXISTS "
    "(SELECT 1 FROM t WHERE r.rule_set = t.rule_set AND r.column_name = t.column_name) "
    "UNION SELECT rule_set, column_name, 'several_kinds' FROM r GROUP BY rule_set, column_name "
    "HAVING count(DISTINCT rule_kind) > 1 "
    "UNION SELECT rule_set, column_name, 'empty_domain' FROM r WHERE rule_kind = 'categorical' "
    "AND (allowed_values IS NULL OR len(allowed_values) = 0)"
)


def _strict_sql(c: str) -> str:
    r = f"trim({c}, ' ')"
    d = f"ltrim({r}, '0')"
    strict = f"(regexp_full_match({r}, '[0-9]+') AND (length({d}) < 10 OR (length({d}) = 10 AND {d} <= '2147483647')))"
    return (
        f"SELECT '{c}' AS column_name, CAST(count_if({strict}) AS BIGINT) AS strict_valid, "
        f"CAST(count_if(n_{c} <> 'ERROR') AS BIGINT) AS lenient_valid, "
        f"CAST(count_if(n_{c} <> 'ERROR') - count_if({strict}) AS BIGINT) AS lenient_only FROM n"
    )


_INTEGER_COLUMNS = ("JoiningYear", "PaymentTier", "Age", "ExperienceInCurrentDomain")

STRICT_INTEGER_CHECK_SQL = (
    "WITH n AS (SELECT r.*, "
    + ", ".join(f"x.{c} AS n_{c}" for c in _INTEGER_COLUMNS)
    + f" FROM (SELECT row_number() OVER () AS k, * FROM raw_employees) r JOIN "
    f"(SELECT row_number() OVER () AS k, * FROM ({NORMALIZED_EMPLOYEES_SQL})) x USING (k)) "
    + " UNION ALL ".join(_strict_sql(c) for c in _INTEGER_COLUMNS)
)

# The wide extract unpivoted, each cell normalized by its column's wide_v1 rule
# (text before integer before categorical), then counted per column.
_CLEAN_V = "regexp_replace(trim(value, ' '), '[\\t\\n\\x0B\\f\\r ]+', ' ', 'g')"
_FOLDED_V = f"CASE WHEN fold_accents THEN translate({_CLEAN_V}, 'áéíóúÁÉÍÓÚ', 'aeiouAEIOU') ELSE {_CLEAN_V} END"
_TOKENS = "(SELECT token FROM token_lists WHERE list_name = 'invalid')"
_DIGITS_V = "regexp_replace(trim(value, ' '), '[^0-9]', '', 'g')"

WIDE_NULL_PROFILE_SQL = (
    "WITH w AS (SELECT * EXCLUDE (record_id, file_id) FROM wide_extract), "
    "cells AS (SELECT * FROM w UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))), "
    "rules AS (SELECT column_name, arg_min(struct_pack(rule_kind, fold_accents, allowed_values), "
    "CASE rule_kind WHEN 'text' THEN 0 WHEN 'integer' THEN 1 ELSE 2 END) AS r "
    "FROM column_rules WHERE rule_set = 'wide_v1' GROUP BY column_name), "
    "j AS (SELECT c.column_name, c.value, r.r.rule_kind AS kind, r.r.fold_accents AS fold_accents, "
    "r.r.allowed_values AS allowed FROM cells c LEFT JOIN rules r USING (column_name)), "
    "n AS (SELECT column_name, value, kind, CASE "
    f"WHEN kind = 'text' THEN CASE WHEN {_FOLDED_V} IS NULL OR {_FOLDED_V} = '' OR {_FOLDED_V} IN {_TOKENS} "
    f"THEN 'ERROR' ELSE {_FOLDED_V} END "
    f"WHEN kind = 'integer' THEN CASE WHEN trim(value, ' ') IS NULL OR trim(value, ' ') = '' "
    f"OR trim(value, ' ') IN {_TOKENS} OR {_DIGITS_V} = '' THEN 'ERROR' "
    f"ELSE coalesce(CAST(TRY_CAST({_DIGITS_V} AS INTEGER) AS VARCHAR), 'ERROR') END "
    f"WHEN kind = 'categorical' THEN CASE WHEN list_contains(allowed, {_FOLDED_V}) AND {_FOLDED_V} NOT IN {_TOKENS} "
    f"AND {_FOLDED_V} <> '' THEN {_FOLDED_V} ELSE 'ERROR' END END AS normalized FROM j) "
    "SELECT column_name, CAST(count_if(value IS NULL OR value IN "
    "(SELECT token FROM token_lists WHERE list_name = 'null_like')) AS BIGINT) AS null_count, "
    "CAST(CASE WHEN any_value(kind) IS NULL THEN NULL ELSE count_if(normalized = 'ERROR') END AS BIGINT) "
    "AS error_count FROM n GROUP BY column_name"
)

# Every column of each rule set's table that no rule of the set names.
DROPPED_COLUMNS_SQL = (
    "WITH sets(rule_set, t) AS (VALUES "
    + ", ".join(f"('{rule_set}', '{table}')" for rule_set, table in RULE_SET_TABLES)
    + "), cells AS ("
    + " UNION ALL ".join(
        f"SELECT '{table}' AS t, column_name, count_if(value <> '') AS n FROM (UNPIVOT "
        f"(SELECT COLUMNS(*)::VARCHAR FROM {table}) ON COLUMNS(*) INTO NAME column_name VALUE value) GROUP BY ALL"
        for table in ("raw_employees", "wide_extract")
    )
    + "), listed AS ("
    + " UNION ALL ".join(
        f"SELECT '{table}' AS t, column_name FROM (DESCRIBE {table})" for table in ("raw_employees", "wide_extract")
    )
    + ") SELECT s.rule_set, l.column_name, CAST(coalesce(c.n, 0) AS BIGINT) AS lost_values FROM sets s "
    "JOIN listed l USING (t) LEFT JOIN cells c USING (t, column_name) WHERE NOT EXISTS "
    "(SELECT 1 FROM column_rules r WHERE r.rule_set = s.rule_set AND r.column_name = l.column_name)"
)
