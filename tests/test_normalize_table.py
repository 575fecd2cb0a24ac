"""What a normalization leaves out, and what it costs."""

import re
import warnings

import pytest

from cleangate.operators.normalize import DroppedColumns, normalize_table, values_lost
from cleangate.plans.inputs import RECORD_KEYS, EmployeeInputs
from cleangate.rules import INTEGER, TEXT, Policy, Rule, RuleSet

RULES = RuleSet("made_up", (Rule("a.b", TEXT), Rule("missing", TEXT)))


def test_dropped_columns_are_named_in_a_warning(spark):
    df = spark.createDataFrame([("x", "y", 1), ("x", "", None)], "`a.b` string, `A.b ``c` string, n int")
    with pytest.warns(DroppedColumns, match="A.b `c, n"):
        assert normalize_table(df, RULES, Policy()).columns == ["a.b"]
    assert sorted(map(tuple, values_lost(df, RULES).collect())) == [("A.b `c", 1), ("n", 1)]
    assert sorted(map(tuple, values_lost(df.limit(0), RULES).collect())) == [("A.b `c", 0), ("n", 0)]


def test_no_warning_when_all_columns_stay(spark):
    df = spark.createDataFrame([("x", 1)], "`a.b` string, n int")
    with warnings.catch_warnings():
        warnings.simplefilter("error")
        assert normalize_table(df, RULES, Policy(), keep=("n",)).columns == ["n", "a.b"]
    assert values_lost(df, RULES, keep=("n",)).collect() == []


def test_employee_rules_stay_small_enough_to_be_compiled(spark, sf0001, capsys):
    # The JVM interprets methods of more than 8000 bytes, which makes every record cost twice as much.
    EmployeeInputs.load(spark, sf0001).normalized(keep=RECORD_KEYS).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_integer_rule_flags_tokens_with_and_without_digits(spark):
    rules = RuleSet("made_up", (Rule("n", INTEGER),))
    policy = Policy(invalid_tokens=("999", "n/a", "it's 1"))
    values = {" 999 ": "ERROR", "9999": "9999", "\t999": "999", "n/a": "ERROR", "it's 1": "ERROR", "it's 2": "2"}
    values |= {"": "ERROR", None: "ERROR", "-007": "7", "0": "0", "2147483648": "ERROR"}
    df = spark.createDataFrame([(v,) for v in values], "n string")
    assert [r.n for r in normalize_table(df, rules, policy).collect()] == list(values.values())
