"""Rules under both ways of reading string literals, and re-delivered files with NULLs."""

import datetime
import os
import tempfile

import pytest

from cleangate.operators.normalize import normalize_table
from cleangate.plans import files
from cleangate.rules import EMPLOYEE_COLUMNS, TEXT, Policy, Rule, RuleSet


@pytest.mark.parametrize("escaped", ["true", "false"])
def test_rules_do_not_depend_on_literal_escapes(spark, escaped):
    # Made-up values, one of them an invalid token with a backslash and a quote.
    raw = spark.createDataFrame([("Trenton \t fox",), ("a\\b'c",), ("a\\n",)], "City string")
    spark.conf.set("spark.sql.parser.escapedStringLiterals", escaped)
    try:
        clean = normalize_table(raw, RuleSet("r", (Rule("City", TEXT, True),)), Policy(("a\\b'c",)))
        assert [r[0] for r in clean.collect()] == ["Trenton fox", "ERROR", "a\\n"]
    finally:
        spark.conf.unset("spark.sql.parser.escapedStringLiterals")


def test_redelivered_files_tell_shifted_nulls_and_ties_apart(spark, odd):
    folder = tempfile.mkdtemp(prefix="run-")
    for name in ("column_rules", "token_lists", "load_log"):
        spark.read.parquet(os.path.join(odd, f"{name}.parquet")).write.parquet(os.path.join(folder, f"{name}.parquet"))
    # Made-up records: files 2, 3 and 4 are equal, file 1 has the same value in another column.
    rest = (None,) * 7
    records = [(1, 2, None, "x", *rest)] + [(f, 2, "x", None, *rest) for f in (2, 3, 4)]
    schema = "file_id bigint, line_no bigint, " + ", ".join(f"{c} string" for c in EMPLOYEE_COLUMNS)
    spark.createDataFrame(records, schema).write.parquet(os.path.join(folder, "raw_employees.parquet"))
    days = {1: 1, 2: 2, 3: 3, 4: 2}
    listed = [(f, f"{f}.csv", "s", datetime.datetime(2024, 1, day), "staged") for f, day in days.items()]
    spark.createDataFrame(
        listed, "file_id bigint, file_name string, source_system string, delivered_at timestamp_ntz, channel string"
    ).write.parquet(os.path.join(folder, "landing_files.parquet"))
    assert [tuple(r) for r in files.redelivered_files(spark, folder).collect()] == [(3, 2, False)]
