"""Loading the employee tables together with their rules and tokens."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleangate.operators.normalize import normalize_table
from cleangate.rules import EMPLOYEE_COLUMNS, Policy, RuleSet, quote
from cleangate.sources.tables import read_table

SHIPPED_RULE_SET = "employee_v1"
REVISED_RULE_SET = "employee_v2"
WIDE_RULE_SET = "wide_v1"

RECORD_KEYS = ("file_id", "line_no")


@dataclass
class EmployeeInputs:
    """Raw employee records plus the rule set and token policy that clean them."""

    spark: SparkSession
    tables_dir: str
    raw: DataFrame
    rules: RuleSet
    policy: Policy

    @staticmethod
    def load(
        spark: SparkSession, tables_dir: str, rule_set: str = SHIPPED_RULE_SET
    ) -> "EmployeeInputs":
        raw = read_table(spark, tables_dir, "raw_employees")
        rules = RuleSet.from_table(read_table(spark, tables_dir, "column_rules"), rule_set)
        policy = Policy.from_table(read_table(spark, tables_dir, "token_lists"))
        return EmployeeInputs(spark, tables_dir, raw, rules, policy)

    @property
    def columns(self) -> list[str]:
        """The attribute columns, in table order."""
        return [c for c in self.raw.columns if c not in RECORD_KEYS]

    def normalized(self, keep: tuple[str, ...] = ()) -> DataFrame:
        """Raw records after the rule set, optionally keeping identifiers."""
        return normalize_table(self.raw, self.rules, self.policy, keep=keep)

    def normalized_columns(self) -> list[str]:
        return [r.column for r in self.rules.applied_to(self.columns)]

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    def is_error(self, column: str) -> F.Column:
        return F.col(column) == F.lit(self.policy.sentinel)


def usable_records(inputs: EmployeeInputs, raw: DataFrame | None = None, unusable: Sequence[str] = ()) -> DataFrame:
    """Normalized records, each once, in which no value is the sentinel or one of ``unusable``.

    ``raw`` narrows the records down; all are taken without it.
    """
    columns = [quote(c) for c in inputs.normalized_columns()]
    normalized = normalize_table(inputs.raw if raw is None else raw, inputs.rules, inputs.policy, keep=RECORD_KEYS)
    counted = normalized.groupBy(*RECORD_KEYS, *columns).agg(F.count(F.lit(1)).alias("_copies"))
    banned = [F.lit(value) for value in (inputs.policy.sentinel, *unusable)]
    usable = reduce(and_, [~F.col(c).isin(banned) for c in columns])
    # A condition on the values alone would move below the count and run every rule once more.
    return counted.where(F.when(F.col("_copies") > 0, usable)).drop("_copies")


# Reference SQL (DuckDB dialect) of the shipped rule set over raw_employees,
# used as an independent statement of what normalization returns.  Tokens
# and domains are read from the token_lists and column_rules tables.
_INVALID = "(SELECT token FROM token_lists WHERE list_name = 'invalid')"
_CLEAN = "regexp_replace(trim({c}, ' '), '[\\t\\n\\x0B\\f\\r ]+', ' ', 'g')"
_FOLD = "translate({v}, 'áéíóúÁÉÍÓÚ', 'aeiouAEIOU')"


def _text_sql(c: str, fold: bool = True) -> str:
    v = _CLEAN.format(c=c)
    if fold:
        v = _FOLD.format(v=v)
    return f"CASE WHEN {v} IS NULL OR {v} = '' OR {v} IN {_INVALID} THEN 'ERROR' ELSE {v} END"


def _int_sql(c: str) -> str:
    r = f"trim({c}, ' ')"
    d = f"regexp_replace({r}, '[^0-9]', '', 'g')"
    return (
        f"CASE WHEN {r} IS NULL OR {r} = '' OR {r} IN {_INVALID} OR {d} = '' THEN 'ERROR' "
        f"ELSE coalesce(CAST(TRY_CAST({d} AS INTEGER) AS VARCHAR), 'ERROR') END"
    )


def _cat_sql(c: str, rule_set: str = SHIPPED_RULE_SET, fold: bool = False) -> str:
    v = _CLEAN.format(c=c)
    if fold:
        v = _FOLD.format(v=v)
    allowed = (
        "(SELECT unnest(allowed_values) FROM column_rules "
        f"WHERE rule_set = '{rule_set}' AND column_name = '{c}' AND rule_kind = 'categorical')"
    )
    return f"CASE WHEN {v} IN {allowed} AND {v} NOT IN {_INVALID} AND {v} <> '' THEN {v} ELSE 'ERROR' END"


_KIND_SQL = {
    "Education": _text_sql,
    "City": _text_sql,
    "EverBenched": _text_sql,
    "JoiningYear": _int_sql,
    "PaymentTier": _int_sql,
    "Age": _int_sql,
    "ExperienceInCurrentDomain": _int_sql,
    "Gender": _cat_sql,
    "LeaveOrNot": _cat_sql,
}

NORMALIZED_EMPLOYEES_SQL = (
    "SELECT file_id, line_no, "
    + ", ".join(f"{_KIND_SQL[c](c)} AS {c}" for c in EMPLOYEE_COLUMNS)
    + " FROM raw_employees"
)

# The same, with each raw value kept beside its normalized value as raw_<name>.
RAW_AND_NORMALIZED_EMPLOYEES_SQL = (
    "SELECT file_id, line_no, "
    + ", ".join(f"{_KIND_SQL[c](c)} AS {c}, {c} AS raw_{c}" for c in EMPLOYEE_COLUMNS)
    + " FROM raw_employees"
)

# The revised rule set as its rule rows dispatch it: Age drops (its rule
# names 'age'), EverBenched is text (text wins over categorical), Gender
# folds before its domain check, Department and Shift are absent.
REVISED_NORMALIZED_SQL = (
    "SELECT "
    + ", ".join(
        [
            f"{_text_sql('Education')} AS Education",
            f"{_int_sql('JoiningYear')} AS JoiningYear",
            f"{_text_sql('City')} AS City",
            f"{_int_sql('PaymentTier')} AS PaymentTier",
            f"{_cat_sql('Gender', REVISED_RULE_SET, fold=True)} AS Gender",
            f"{_text_sql('EverBenched')} AS EverBenched",
            f"{_int_sql('ExperienceInCurrentDomain')} AS ExperienceInCurrentDomain",
            f"{_cat_sql('LeaveOrNot', REVISED_RULE_SET)} AS LeaveOrNot",
        ]
    )
    + " FROM raw_employees"
)
