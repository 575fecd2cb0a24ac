"""Table normalization and the publication gate on small hand-made tables.

The rows are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F
from cleangate.operators.normalize import normalize_table
from cleangate.rules import CATEGORICAL, EMPLOYEE_COLUMNS, INTEGER, TEXT, Policy, Rule, RuleSet

POLICY = Policy(
    invalid_tokens=("N/A", "Unknown", "Error", "ERROR", "null", "NULL"),
    null_like_tokens=("null", "NULL", "NA", "N/A"),
)
RULES = RuleSet.employee_default()

ROW_A = dict(zip(EMPLOYEE_COLUMNS, ["Bachelors", "2016", "Lima", "3", "31", "Female", "No", "0", "0"]))
ROW_B = dict(zip(EMPLOYEE_COLUMNS, ["Masters", "2019", "Quito", "1", "44", "Male", "Yes", "6", "1"]))


def _table(spark, rows):
    schema = ", ".join(f"{c} string" for c in EMPLOYEE_COLUMNS)
    return spark.createDataFrame([tuple(r[c] for c in EMPLOYEE_COLUMNS) for r in rows], schema)


def _with(row, **changes):
    out = dict(row)
    out.update(changes)
    return out


CASES = [
    ([ROW_A, ROW_B], (True, "ok", None, 0)),
    ([], (False, "empty", None, 0)),
    ([ROW_A, ROW_A, ROW_A, ROW_B], (False, "duplicates", None, 2)),
    ([ROW_A, _with(ROW_A, City=" Lima ")], (False, "duplicates", None, 1)),
    ([_with(ROW_A, Age="x"), _with(ROW_A, Age=None)], (False, "duplicates", None, 1)),
    ([_with(ROW_A, City="NA"), ROW_B], (False, "null_like", "City", 1)),
    ([_with(ROW_A, City=None), ROW_B], (False, "sentinel", "City", 1)),
    ([_with(ROW_A, City="NA"), _with(ROW_B, City="N/A")], (False, "null_like", "City", 1)),
    ([_with(ROW_A, City="NA"), _with(ROW_B, Education="")], (False, "sentinel", "Education", 1)),
    ([_with(ROW_A, Age="-31", EverBenched="maybe"), ROW_B], (True, "ok", None, 0)),
]


def test_normalize_table_drops_unruled_and_keeps_order(spark):
    df = spark.createDataFrame(
        [("x", " Lima ", "007", "Male")], "Notes string, City string, Age string, Gender string"
    )
    out = normalize_table(df, RULES, POLICY)
    assert out.columns == ["City", "Age", "Gender"]
    assert tuple(out.collect()[0]) == ("Lima", "7", "Male")


def test_rule_precedence_and_exact_names():
    rules = RuleSet(
        "r",
        (
            Rule("EverBenched", CATEGORICAL, False, ("No", "Yes")),
            Rule("EverBenched", TEXT, True),
            Rule("age", INTEGER),
            Rule("Shift", CATEGORICAL, False, ()),
        ),
    )
    assert rules.rule_for("EverBenched").kind == TEXT
    assert [r.column for r in rules.applied_to(["Age", "EverBenched", "Shift"])] == ["EverBenched", "Shift"]


def test_no_rules_gives_rows_without_columns(spark):
    df = spark.createDataFrame([("a",), ("b",)], "Notes string")
    out = normalize_table(df, RULES, POLICY)
    assert out.columns == [] and out.count() == 2
