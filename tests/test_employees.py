"""Employee tables over several deliveries, and the audit of published files.  All rows are made up for the tests."""

import glob
import os
from datetime import date, datetime

import pytest

from cleangate.plans.employees import current_employees, employee_history
from cleangate.plans.files import audit_outputs
from cleangate.rules import EMPLOYEE_COLUMNS
from tests.oracle import rows_of

FILES = "file_id bigint, source_system string, batch_date date, delivered_at timestamp_ntz, channel string"
RECORDS = "file_id bigint, line_no bigint, " + ", ".join(f"{c} string" for c in EMPLOYEE_COLUMNS)


def employee(city, gender="Male"):
    return ("Masters", "2017", city, "3", "34", gender, "No", "0", "1")


@pytest.fixture()
def tables(spark, sf0001, scratch_dir):
    """A tables folder with the shipped rules, and a function that replaces its files and records."""
    for name in ("column_rules", "token_lists"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{scratch_dir}/{name}.parquet")

    def deliver(files, records):
        spark.createDataFrame(files, FILES).write.mode("overwrite").parquet(f"{scratch_dir}/landing_files.parquet")
        spark.createDataFrame(records, RECORDS).write.mode("overwrite").parquet(f"{scratch_dir}/raw_employees.parquet")
        return scratch_dir

    return deliver


def delivery(file_id, source, day, hour):
    return (file_id, source, date(2024, 1, day), datetime(2024, 2, 1, hour), "staged")


def test_a_new_delivery_replaces_only_its_own_batch(spark, tables, tmp_path):
    out = str(tmp_path / "table")
    files = [delivery(1, "a", 1, 1), delivery(2, "a", 2, 1), delivery(3, "b", 1, 1)]
    records = [(i, 2, *employee(city)) for i, city in ((1, "Lima"), (2, "Cusco"), (3, "Piura"))]
    records += [(1, 3, *employee("Lima", "F")), (1, 2, *employee("Lima"))]
    read = lambda: [(r.source_system, r.batch_date.day, r.file_id, r.City) for r in current_employees(spark, folder, out).collect()]
    folder = tables(files, records)
    assert sorted(read()) == [("a", 1, 1, "Lima"), ("a", 2, 2, "Cusco"), ("b", 1, 3, "Piura")]
    parts = {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{out}/parquet/**/part-*", recursive=True)}

    # File 4 replaces one batch; file 5 replaces another and has nothing usable.
    tables(
        [*files, delivery(4, "a", 1, 5), delivery(5, "b", 1, 5)],
        [*records, (4, 2, *employee("Tacna")), (5, 2, *employee("NA"))],
    )
    assert sorted(read()) == [("a", 1, 4, "Tacna"), ("a", 2, 2, "Cusco")]
    assert {p: os.stat(p).st_mtime_ns for p in parts} == parts
    versions = glob.glob(f"{out}/parquet/version=*")
    assert len(versions) == 2
    assert sorted(read()) == [("a", 1, 4, "Tacna"), ("a", 2, 2, "Cusco")]
    assert glob.glob(f"{out}/parquet/version=*") == versions


def test_rows_that_vanish_and_return_have_several_periods(spark, tables):
    """Row "x" is in snapshots 1, 2 and 5; 3 has no records; 9 belongs to another system."""
    files = [delivery(i, "a", i, i) for i in (1, 2, 3, 4, 5)] + [delivery(9, "b", 1, 3)]
    records = [(i, 2, *employee("x")) for i in (1, 2, 5, 9)] + [(1, 3, *employee("x"))]
    records += [(4, 2, *employee("y"))]
    rows = employee_history(spark, tables(files, records)).collect()
    hour = lambda at: at and at.hour
    assert sorted((r.source_system, r.City, r.first_file_id, hour(r.valid_from), r.snapshots) for r in rows) == [
        ("a", "x", 1, 1, 2),
        ("a", "x", 5, 5, 1),
        ("a", "y", 4, 4, 1),
        ("b", "x", 9, 3, 1),
    ]
    assert {(r.first_file_id, hour(r.valid_to)) for r in rows} == {(1, 3), (5, None), (4, 5), (9, None)}


def test_every_kind_of_wrong_output_is_found(spark):
    at = lambda hour: datetime(2024, 1, 1, hour)
    log = spark.createDataFrame(
        [
            (10, 1, at(1), "published"),
            (11, 1, at(5), "published"),
            (12, 2, at(1), "rejected"),
            (13, 2, at(2), None),
            (14, 3, at(1), "published"),
            (15, 4, at(1), "published"),
        ],
        "run_id bigint, file_id bigint, started_at timestamp_ntz, outcome string",
    )
    outputs = spark.createDataFrame(
        [
            (1, "csv", 10, at(2)),
            (1, "csv", None, at(3)),
            (1, "csv", 12, at(4)),
            (1, "csv", 11, at(6)),
            (2, "parquet", 12, at(1)),
            (2, "parquet", 13, at(2)),
            (2, "parquet", 99, at(2)),
            (3, "csv", 14, at(1)),
            (3, "parquet", 14, at(1)),
        ],
        "file_id bigint, format string, run_id bigint, written_at timestamp_ntz",
    )
    assert rows_of(audit_outputs(outputs, log).collect()) == [
        (1, "csv", "rejected", 1),
        (1, "csv", "stale", 3),
        (1, "parquet", "missing", 0),
        (2, "parquet", "rejected", 1),
        (2, "parquet", "unfinished", 1),
        (4, "csv", "missing", 0),
        (4, "parquet", "missing", 0),
    ]
