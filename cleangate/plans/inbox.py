"""Checks on landed CSV text, and records put together from several lines.

The reports read files kept one row per line (``file_id``, ``line_no``, raw
bytes) and look at each line on its own, so they run as one projection plus a
per-file aggregate.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cleangate.rules import EMPLOYEE_COLUMNS
from cleangate.sources.files import write_parquet
from cleangate.sources.tables import read_table
from cleangate.sources.text_lines import fields_of, line_text, read_records

# The header line an employee extract is expected to start with.
EXPECTED_HEADER = ",".join(EMPLOYEE_COLUMNS)


def inbox_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_files").where(F.col("channel") == "inbox")


def header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each inbox file's first line against the expected header: exact, loose, same names."""
    lines = read_table(spark, tables_dir, "landed_lines")
    first = (
        lines.where(F.col("line_no") == 1)
        .groupBy("file_id")
        .agg(F.first(line_text(F.col("raw"))).alias("first_line"))
    )
    expected = F.lit(EXPECTED_HEADER)
    loose_line = F.lower(F.regexp_replace(F.col("first_line"), "^\\uFEFF", ""))
    expected_names = F.array_sort(F.split(F.lower(expected), ","))
    checked = first.select(
        "file_id",
        "first_line",
        (F.col("first_line") == expected).alias("exact"),
        (loose_line == F.lower(expected)).alias("loose"),
        (F.array_sort(F.split(loose_line, ",")) == expected_names).alias("same_names"),
    )
    return inbox_files(spark, tables_dir).select("file_id").join(checked, "file_id", "left").select(
        "file_id",
        "first_line",
        *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in ("exact", "loose", "same_names")],
    )


def _field_count(text: Column) -> Column:
    """Fields of one line split at commas outside double quotes (quotes toggle)."""
    unquoted = F.regexp_replace(text, '"[^"]*("|$)', "")
    return F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","), F.lit(""))) + 1


def malformed_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per inbox file: blank, repeated-header, non-UTF-8, short, long and odd-quote lines."""
    lines = read_table(spark, tables_dir, "landed_lines")
    text = line_text(F.col("raw"))
    valid = F.is_valid_utf8(F.col("raw").cast("string"))
    blank = text == ""
    later = F.col("line_no") > 1
    header = later & (text == F.lit(EXPECTED_HEADER))
    fields = _field_count(text)
    body = later & ~blank & ~header
    quotes = F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))
    per_file = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(blank).alias("blank_lines"),
        F.count_if(header).alias("header_lines"),
        F.count_if(~valid).alias("invalid_utf8_lines"),
        F.count_if(body & (fields < 9)).alias("short_lines"),
        F.count_if(body & (fields > 9)).alias("long_lines"),
        F.count_if(quotes % 2 == 1).alias("odd_quote_lines"),
    )
    counts = ["lines", "blank_lines", "header_lines", "invalid_utf8_lines", "short_lines", "long_lines", "odd_quote_lines"]
    return inbox_files(spark, tables_dir).select("file_id").join(per_file, "file_id", "left").select(
        "file_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts]
    )


def reassembled_records(spark: SparkSession, folder: str, output_dir: str) -> DataFrame:
    """Read landed files with quoted fields that span lines joined into one record.

    ``folder`` holds one ``file_id=<id>`` sub-folder per file.  ``differs`` marks
    records that a reader taking every line for a record gets wrong.  The
    records are written to ``output_dir/records`` and, per file, how many
    differ to ``output_dir/differing``, so a sender's files can be judged
    without reading them again.
    """
    records = read_records(spark, folder, "file_id bigint")
    values = records.select("file_id", "line_no", "lines", *fields_of(F.col("value"), EMPLOYEE_COLUMNS))
    broken = [F.coalesce(F.col(c).contains("\n"), F.lit(False)) for c in EMPLOYEE_COLUMNS]
    marked = values.withColumn("differs", reduce(or_, broken))
    write_parquet(marked, f"{output_dir}/records")
    written = spark.read.schema(marked.schema).parquet(f"{output_dir}/records")
    per_file = written.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("records"), F.count_if("differs").alias("differing_records")
    )
    write_parquet(per_file, f"{output_dir}/differing")
    return written


# Reference SQL (DuckDB dialect).  A line's bytes are cast to text, which
# writes every byte outside printable ASCII, and also '"' and '\', as \xNN,
# so commas, quotes and a final CR can be counted without decoding; the
# quote escape is then turned back into '"'.  Invalid UTF-8 is what decode
# rejects.
_LINES_SQL = r"""WITH l AS (SELECT file_id, line_no, try(decode(raw)) IS NULL AS bad,
replace(regexp_replace(CAST(raw AS VARCHAR), '\\x0D$', ''), '\x22', '"') AS text FROM landed_lines),
f AS (SELECT *, regexp_replace(text, '"[^"]*("|$)', '', 'g') AS unquoted FROM l),
g AS (SELECT *, length(unquoted) - length(replace(unquoted, ',', '')) + 1 AS fields,
length(text) - length(replace(text, '"', '')) AS quotes FROM f) """

MALFORMED_LINE_REPORT_SQL = (
    _LINES_SQL
    + "SELECT i.file_id, CAST(count(g.line_no) AS BIGINT) AS lines, "
    "CAST(coalesce(count_if(g.text = ''), 0) AS BIGINT) AS blank_lines, "
    f"CAST(coalesce(count_if(g.line_no > 1 AND g.text = '{EXPECTED_HEADER}'), 0) AS BIGINT) AS header_lines, "
    "CAST(coalesce(count_if(g.bad), 0) AS BIGINT) AS invalid_utf8_lines, "
    f"CAST(coalesce(count_if(g.line_no > 1 AND g.text <> '' AND g.text <> '{EXPECTED_HEADER}' AND g.fields < 9), 0) AS BIGINT) "
    "AS short_lines, "
    f"CAST(coalesce(count_if(g.line_no > 1 AND g.text <> '' AND g.text <> '{EXPECTED_HEADER}' AND g.fields > 9), 0) AS BIGINT) "
    "AS long_lines, "
    "CAST(coalesce(count_if(g.quotes % 2 = 1), 0) AS BIGINT) AS odd_quote_lines "
    "FROM (SELECT file_id FROM landing_files WHERE channel = 'inbox') i LEFT JOIN g USING (file_id) "
    "GROUP BY i.file_id"
)
