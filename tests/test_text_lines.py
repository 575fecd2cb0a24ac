"""Comma-separated files read line by line and record by record, whole and in many small splits.

All files are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

from cleangate.plans.inbox import reassembled_records
from cleangate.rules import EMPLOYEE_COLUMNS
from cleangate.sources.text_lines import fields_of, read_records


@pytest.fixture(params=["128m", "7"])
def split_bytes(spark, request):
    """Files in one split, and in splits of a few bytes each."""
    settings = {"spark.sql.files.maxPartitionBytes": request.param}
    if request.param != "128m":
        settings["spark.sql.files.openCostInBytes"] = "3"
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield request.param
    for name, value in before.items():
        spark.conf.set(name, value)


def land(folder, files):
    for file_id, data in files.items():
        target = folder / f"file_id={file_id}"
        target.mkdir(parents=True)
        (target / "part.txt").write_bytes(data)
    return str(folder)


def test_records_are_put_together_across_lines(spark, tmp_path, split_bytes):
    files = {
        1: b'h1,h2\n"a\nb",c\nd,"e ""f"", g"\n"x\ny\n\nz",1\n',
        2: b'"header\nin two lines",b\na,b\n',
        3: b'h\nback\\slash,"\\"\n\r\n  \n"cr\r\ninside",end\r\n',
        4: b'h\nfine,1\n"never closed,2\nlast,3\n',
        5: b"\n\nfirst is blank,1",
    }
    records = read_records(spark, land(tmp_path, files), "file_id bigint")
    rows = records.select("file_id", "line_no", "lines", *fields_of(F.col("value"), ["one", "two"])).collect()
    found = {(r.file_id, r.line_no, r.lines): (r.one, r.two) for r in rows}
    assert len(rows) == len(found)
    unclosed = found.pop((4, 3, 2))
    assert unclosed[0].startswith('"never closed')
    assert found == {
        (1, 2, 2): ("a\nb", "c"),
        (1, 4, 1): ("d", 'e "f", g'),
        (1, 5, 4): ("x\ny\n\nz", "1"),
        (2, 3, 1): ("a", "b"),
        (3, 2, 1): ("back\\slash", "\\"),
        (3, 5, 2): ("cr\r\ninside", "end"),
        (4, 2, 1): ("fine", "1"),
        (5, 3, 1): ("first is blank", "1"),
    }


def test_differing_records_are_counted_per_file(spark, tmp_path):
    folder = land(tmp_path / "in", {1: b'h\n"a\nb",c\nd,e\n', 2: b"h\na,b\n"})
    out = str(tmp_path / "out")
    records = reassembled_records(spark, folder, out)
    assert records.columns == ["file_id", "line_no", "lines", *EMPLOYEE_COLUMNS, "differs"]
    assert {(r.file_id, r.line_no): r.differs for r in records.collect()} == {(1, 2): True, (1, 4): False, (2, 2): False}
    assert sorted(map(tuple, spark.read.parquet(f"{out}/differing").collect())) == [(1, 2, 1), (2, 1, 0)]


def test_long_quoted_fields_do_not_exhaust_the_stack(spark):
    record = '"' + 'say ""hi"", ' * 20_000 + '",end'
    row = spark.createDataFrame([(record,)], "value string").select(*fields_of(F.col("value"), ["one", "two"])).first()
    assert row.one == 'say "hi", ' * 20_000
    assert row.two == "end"
