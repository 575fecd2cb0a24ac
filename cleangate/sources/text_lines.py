"""Delivered text files, line by line and record by record.

Lines end at line feeds only: a carriage return inside a line belongs to it.
Files are read in splits, so a file of any size is shared by many tasks.  What
depends on the lines before (which line comes first, whether a quoted field is
still open) is settled inside each split and, where needed, carried from split
to split by a small table with one row per split.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cleangate.session import ensure_checkpoint_dir

#: A line or record that the readers skip.
BLANK = r"\A[ \t\n\x0B\f\r]*\z"

#: Text up to the next comma outside quotes; a quote that never closes runs to the end.
_FIELD = r'((?:[^,"]++|"[^"]*+(?:"|\z))*+)(?:,|\z)'


def line_text(raw: Column) -> Column:
    """A line's bytes as text with invalid UTF-8 replaced by U+FFFD and no final CR."""
    return F.regexp_replace(F.make_valid_utf8(raw.cast("string")), "\\r\\z", "")


def _scan(
    spark: SparkSession, path: str | Sequence[str], partition_columns: str = "", base_path: str | None = None
) -> DataFrame:
    """Raw lines in file order within each split, with the file and the byte at which the split begins."""
    schema = "value string" + (f", {partition_columns}" if partition_columns else "")
    reader = spark.read.schema(schema).option("lineSep", "\n")
    if base_path:
        reader = reader.option("basePath", base_path)
    lines = reader.text(path if isinstance(path, str) else list(path))
    place = {"_file": F.col("_metadata.file_path"), "_split": F.col("_metadata.file_block_start")}
    return lines.select(*lines.columns, *[value.alias(name) for name, value in place.items()])


def _begins_file() -> Callable[..., Column]:
    """A function of two columns, file and split, that is true for the first line of each split at byte 0."""

    def mark(places: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        last = np.full((2, 1), -1)
        for files, splits in places:
            here = np.stack([files.to_numpy(), splits.to_numpy()])
            before = np.concatenate([last, here], axis=1)
            last = before[:, -1:]
            yield pa.array((here != before[:, :-1]).any(axis=0) & (here[1] == 0))

    # Not deterministic, so that no filter on the lines moves below it.
    return F.arrow_udf(mark, "boolean").asNondeterministic()


def read_data_lines(
    spark: SparkSession, path: str | Sequence[str], partition_columns: str = "", base_path: str | None = None
) -> DataFrame:
    """All lines but each file's first, as ``value`` and the partition columns.

    Only two numbers per line go through Python to find the first lines; the
    text stays in the JVM and nothing is shuffled.
    """
    lines = _scan(spark, path, partition_columns, base_path)
    marked = lines.withColumn("_first", _begins_file()(F.xxhash64("_file"), "_split"))
    return marked.where(~F.col("_first")).drop("_first", "_file", "_split")


def _numbered_lines(lines: DataFrame) -> DataFrame:
    """Each line's number in its file and the number of the line at which its record begins.

    A record goes on while its double quotes so far are odd in number.
    """
    split = Window.partitionBy("_file", "_split").orderBy("_at")
    so_far = split.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"'), F.lit("")))
    local = (
        lines.withColumn("_at", F.monotonically_increasing_id())
        .withColumn("_odd", quotes % 2)
        .withColumn("_n", F.row_number().over(split).cast("bigint"))
        .withColumn("_open", (F.sum("_odd").over(so_far) - F.col("_odd")) % 2)
    )
    # Both uses below must see the same splits, whatever is filtered later.
    ensure_checkpoint_dir(lines.sparkSession)
    local = local.checkpoint()

    # Whether a record is open where a split begins is not known inside the split, so both cases are kept.
    pieces = local.groupBy("_file", "_split").agg(
        F.count(F.lit(1)).alias("size"),
        F.sum("_odd").alias("odd"),
        F.max(F.when(F.col("_open") == 0, F.col("_n"))).alias("last_if_closed"),
        F.max(F.when(F.col("_open") == 1, F.col("_n"))).alias("last_if_open"),
    )
    earlier = Window.partitionBy("_file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumns(
        {
            "_lines_before": F.coalesce(F.sum("size").over(earlier), F.lit(0)),
            "_open_before": F.coalesce(F.sum("odd").over(earlier), F.lit(0)) % 2,
        }
    )
    last = F.when(F.col("_open_before") == 0, F.col("last_if_closed")).otherwise(F.col("last_if_open"))
    pieces = pieces.withColumn("last", F.col("_lines_before") + last)
    pieces = pieces.withColumn("_begun_before", F.max("last").over(earlier))
    pieces = pieces.select("_file", "_split", "_lines_before", "_open_before", "_begun_before")

    placed = local.join(pieces, ["_file", "_split"])
    placed = placed.withColumn("line_no", F.col("_lines_before") + F.col("_n"))
    begins = F.when(F.col("_open") == F.col("_open_before"), F.col("line_no"))
    record = F.coalesce(F.max(begins).over(so_far), F.col("_begun_before"))
    return placed.withColumn("_record", record)


def read_records(spark: SparkSession, path: str, partition_columns: str = "") -> DataFrame:
    """Records of comma-separated files, with quoted fields that span lines put together again.

    Returns the partition columns, ``line_no`` (the record's first line),
    ``lines`` (how many it spans) and ``value`` (its text, lines joined by line
    feeds, without a final CR).  The record at each file's first line is the
    header and left out, as are records of white space only.  A quote that
    never closes makes one record of the rest of its file.
    """
    lines = _scan(spark, path, partition_columns)
    keys = [c for c in lines.columns if c not in ("value", "_file", "_split")]
    numbered = _numbered_lines(lines).where(F.col("_record") > 1)
    alone = (F.col("_record") == F.col("line_no")) & (F.col("_odd") == 0)
    single = numbered.where(alone).select(*keys, "line_no", F.lit(1).cast("bigint").alias("lines"), "value")
    parts = F.array_sort(F.collect_list(F.struct("line_no", "value")))
    joined = (
        numbered.where(~alone)
        .groupBy(*keys, "_file", F.col("_record").alias("first"))
        .agg(parts.alias("parts"))
        .select(
            *keys,
            F.col("first").alias("line_no"),
            F.size("parts").cast("bigint").alias("lines"),
            F.array_join("parts.value", "\n").alias("value"),
        )
    )
    records = single.unionByName(joined).withColumn("value", line_text(F.col("value")))
    return records.where(~F.col("value").rlike(BLANK))


def fields_of(record: Column, columns: Sequence[str]) -> list[Column]:
    """The fields of a record by position.

    Commas outside quotes separate fields.  A field in quotes loses them, and
    doubled quotes inside become one; backslashes are ordinary.  Missing and
    empty fields are NULL, extra ones are ignored.
    """
    fields = F.regexp_extract_all(record, F.lit(_FIELD), F.lit(1))
    found = []
    for position, name in enumerate(columns):
        field = F.get(fields, F.lit(position))
        inner = F.replace(F.regexp_extract(field, r'(?s)\A"(.*)"\z', 1), F.lit('""'), F.lit('"'))
        value = F.when(field.rlike(r'(?s)\A".*"\z'), inner).otherwise(field)
        found.append(F.nullif(value, F.lit("")).alias(name))
    return found
