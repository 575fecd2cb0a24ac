"""Landed-line checks on made-up byte lines: encodings, line endings, quotes."""

import datetime
import os
import tempfile

from cleangate.plans import inbox
from tests.oracle import assert_same, duckdb_over

HEADER = b"Education,JoiningYear,City,PaymentTier,Age,Gender,EverBenched,ExperienceInCurrentDomain,LeaveOrNot"

# All lines below are made up for the test, including the broken ones.
LINES = {
    1: [
        HEADER + b"\r",
        b"Masters,2017,Lima,3,34,Male,No,0,0\r",
        b"\r",
        b"",
        b"Bachelors,2013,Cusco,1,28,Female,Yes,3\r",
        b"Bachelors,2013,Cusco,1,28,Female,Yes,3,1,extra",
        b'"Master, Science",2017,Lima,3,34,Male,No,0,0',
        b'Masters,"20""17",Lima,3,34,Male,No,0,0',
        b'Masters,"2017,Lima,3,34,Male,No,0,0',
        b"Ma\\sters,2017,Lima,3,34,Male,No,0,0",
        b"Log\xedstica,2017,Lima,3,34,Male,No,0,0",
        b"Log\xc3,2017",
        HEADER,
    ],
    2: [b"\xef\xbb\xbf" + HEADER.lower()],
}


def test_malformed_line_report_on_bytes(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    rows = [(fid, n + 1, line) for fid, lines in LINES.items() for n, line in enumerate(lines)]
    spark.createDataFrame(rows, "file_id bigint, line_no bigint, raw binary").write.parquet(
        os.path.join(folder, "landed_lines.parquet")
    )
    when = datetime.datetime(2024, 1, 2, 3, 4, 5)
    files = [(fid, f"f{fid}.csv", "s", when.date(), when, "inbox", None) for fid in (1, 2, 3)]
    spark.createDataFrame(
        files,
        "file_id bigint, file_name string, source_system string, batch_date date, "
        "delivered_at timestamp_ntz, channel string, declared_rows bigint",
    ).write.parquet(os.path.join(folder, "landing_files.parquet"))
    report = inbox.malformed_line_report(spark, folder)
    got = {r["file_id"]: r for r in report.collect()}
    assert got[1]["invalid_utf8_lines"] == 2
    assert got[1]["blank_lines"] == 2 and got[1]["header_lines"] == 1
    assert got[3]["lines"] == 0
    assert_same(report, duckdb_over(folder), inbox.MALFORMED_LINE_REPORT_SQL)


def test_only_one_final_carriage_return_is_dropped(spark):
    lines = spark.createDataFrame([(b"a\r\r",), (b"b\r",), (b"c\r\n",)], "raw binary")
    assert [r[0] for r in lines.select(inbox.line_text(lines.raw)).collect()] == ["a\r", "b", "c\r\n"]


def test_header_check_tells_kinds_of_headers_apart(spark, scratch_dir):
    """Header lines are made up: exact, with byte-order mark, in other order, absent, and no line at all."""
    header = inbox.EXPECTED_HEADER
    swapped = ",".join(reversed(header.split(",")))
    first_lines = {1: header + "\r", 2: "\ufeff" + header.lower(), 3: swapped, 4: "Masters,2017,Lima", 5: None}
    lines = [(i, n, text.encode()) for i, text in first_lines.items() if text for n, text in ((1, text), (2, header))]
    files = [(i, "inbox") for i in first_lines] + [(9, "staged")]
    spark.createDataFrame(lines, "file_id long, line_no long, raw binary").write.parquet(f"{scratch_dir}/landed_lines.parquet")
    spark.createDataFrame(files, "file_id long, channel string").write.parquet(f"{scratch_dir}/landing_files.parquet")
    found = {r.file_id: (r.exact, r.loose, r.same_names) for r in inbox.header_check(spark, scratch_dir).collect()}
    assert found == {
        1: (True, True, True),
        2: (False, True, True),
        3: (False, False, True),
        4: (False, False, False),
        5: (False, False, False),
    }
