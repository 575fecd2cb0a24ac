"""Column-level cleaning jobs over every raw employee record.

Each job keeps every input row (repeats included) with its ``file_id`` and
``line_no`` and is a single projection over the scan: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleangate.functions import (
    clean_text,
    extract_digits,
    flag_invalid,
    flag_outside_domain,
    fold_accents,
)
from cleangate.plans.inputs import (
    NORMALIZED_EMPLOYEES_SQL,
    RECORD_KEYS,
    REVISED_NORMALIZED_SQL,
    REVISED_RULE_SET,
    EmployeeInputs,
)
from cleangate.rules import EMPLOYEE_COLUMNS
from cleangate.rules import CATEGORICAL, INTEGER, TEXT, quote
from cleangate.sources.tables import read_table


def _columns_of_kind(inputs: EmployeeInputs, kind: str) -> list:
    return [r for r in inputs.rules.applied_to(inputs.columns) if r.kind == kind]


def _project(inputs: EmployeeInputs, exprs: list) -> DataFrame:
    return inputs.raw.select(*[F.col(k) for k in RECORD_KEYS], *exprs)


def clean_text_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trim and collapse whitespace in the text columns, without folding."""
    inputs = EmployeeInputs.load(spark, tables_dir)
    rules = _columns_of_kind(inputs, TEXT)
    return _project(inputs, [clean_text(quote(r.column)).alias(r.column) for r in rules])


def fold_accent_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the text columns, then fold the ten acute vowels."""
    inputs = EmployeeInputs.load(spark, tables_dir)
    rules = _columns_of_kind(inputs, TEXT)
    return _project(
        inputs, [fold_accents(clean_text(quote(r.column))).alias(r.column) for r in rules]
    )


def extract_digit_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep only the ASCII digits of the integer columns, without trimming."""
    inputs = EmployeeInputs.load(spark, tables_dir)
    rules = _columns_of_kind(inputs, INTEGER)
    return _project(inputs, [extract_digits(quote(r.column)).alias(r.column) for r in rules])


def flag_invalid_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag NULL, empty and invalid tokens in the raw text columns, uncleaned."""
    inputs = EmployeeInputs.load(spark, tables_dir)
    rules = _columns_of_kind(inputs, TEXT)
    p = inputs.policy
    return _project(
        inputs,
        [flag_invalid(quote(r.column), p.invalid_tokens, p.sentinel).alias(r.column) for r in rules],
    )


def flag_outside_domain_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag raw categorical values outside their allowed list, uncleaned."""
    inputs = EmployeeInputs.load(spark, tables_dir)
    rules = _columns_of_kind(inputs, CATEGORICAL)
    return _project(
        inputs,
        [
            flag_outside_domain(quote(r.column), r.allowed_values or (), inputs.policy.sentinel).alias(
                r.column
            )
            for r in rules
        ],
    )


def _normalize_kind(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    inputs = EmployeeInputs.load(spark, tables_dir)
    rules = _columns_of_kind(inputs, kind)
    return _project(inputs, [r.expression(inputs.policy) for r in rules])


def normalize_text_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalize the free-text columns: clean, fold, flag."""
    return _normalize_kind(spark, tables_dir, TEXT)


def normalize_categorical_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalize the closed-domain columns: clean, flag tokens and outsiders."""
    return _normalize_kind(spark, tables_dir, CATEGORICAL)


def normalize_integer_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalize the integer columns to canonical digit strings."""
    return _normalize_kind(spark, tables_dir, INTEGER)


def normalize_employee_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw employee table under the shipped rule set; identifiers dropped."""
    return EmployeeInputs.load(spark, tables_dir).normalized()


def normalize_with_revised_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw employee table under the revised rule set read from the rules table.

    Dispatch precedence (text, then integer, then categorical), exact name
    binding and per-rule folding all come from the rule rows.
    """
    return EmployeeInputs.load(spark, tables_dir, REVISED_RULE_SET).normalized()


def clean_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean and fold long free-text documents with the employee text rule.

    Whole texts are processed; the projection is JVM-side and splits with
    the Parquet scan, so document size only affects per-row cost.
    """
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", fold_accents(clean_text("text")).alias("text"))


# Reference SQL (DuckDB dialect).
NORMALIZED_TABLE_SQL = f"SELECT {', '.join(EMPLOYEE_COLUMNS)} FROM ({NORMALIZED_EMPLOYEES_SQL})"

CLEAN_TEXT_SQL = "SELECT file_id, line_no, " + ", ".join(
    f"regexp_replace(trim({c}, ' '), '[\\t\\n\\x0B\\f\\r ]+', ' ', 'g') AS {c}"
    for c in ("Education", "City", "EverBenched")
) + " FROM raw_employees"

EXTRACT_DIGITS_SQL = "SELECT file_id, line_no, " + ", ".join(
    f"regexp_replace({c}, '[^0-9]', '', 'g') AS {c}"
    for c in ("JoiningYear", "PaymentTier", "Age", "ExperienceInCurrentDomain")
) + " FROM raw_employees"

_TEXT = ("Education", "City", "EverBenched")
_INTEGER = ("JoiningYear", "PaymentTier", "Age", "ExperienceInCurrentDomain")
_CATEGORICAL = ("Gender", "LeaveOrNot")
_CLEAN_SQL = "regexp_replace(trim({c}, ' '), '[\\t\\n\\x0B\\f\\r ]+', ' ', 'g')"
_INVALID_SQL = "(SELECT token FROM token_lists WHERE list_name = 'invalid')"

FOLD_ACCENTS_SQL = "SELECT file_id, line_no, " + ", ".join(
    f"translate({_CLEAN_SQL.format(c=c)}, 'áéíóúÁÉÍÓÚ', 'aeiouAEIOU') AS {c}" for c in _TEXT
) + " FROM raw_employees"

FLAG_INVALID_SQL = "SELECT file_id, line_no, " + ", ".join(
    f"CASE WHEN {c} IS NULL OR {c} = '' OR {c} IN {_INVALID_SQL} THEN 'ERROR' ELSE {c} END AS {c}" for c in _TEXT
) + " FROM raw_employees"

FLAG_OUTSIDE_DOMAIN_SQL = "SELECT file_id, line_no, " + ", ".join(
    f"CASE WHEN {c} IN (SELECT unnest(allowed_values) FROM column_rules WHERE rule_set = 'employee_v1' "
    f"AND column_name = '{c}') THEN {c} ELSE 'ERROR' END AS {c}"
    for c in _CATEGORICAL
) + " FROM raw_employees"

NORMALIZE_TEXT_SQL = f"SELECT file_id, line_no, {', '.join(_TEXT)} FROM ({NORMALIZED_EMPLOYEES_SQL})"
NORMALIZE_CATEGORICAL_SQL = f"SELECT file_id, line_no, {', '.join(_CATEGORICAL)} FROM ({NORMALIZED_EMPLOYEES_SQL})"
NORMALIZE_POSITIVE_INT_SQL = f"SELECT file_id, line_no, {', '.join(_INTEGER)} FROM ({NORMALIZED_EMPLOYEES_SQL})"
NORMALIZE_BY_RULE_SET_SQL = REVISED_NORMALIZED_SQL

DOCUMENT_TEXT_CLEANUP_SQL = (
    f"SELECT doc_id, translate({_CLEAN_SQL.format(c='text')}, 'áéíóúÁÉÍÓÚ', 'aeiouAEIOU') AS text FROM documents"
)
