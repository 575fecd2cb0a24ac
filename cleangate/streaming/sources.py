"""Streaming readers for record tables and landing folders."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cleangate.sources.tables import read_table, table_path


def table_stream(
    spark: SparkSession, tables_dir: str, name: str, max_bytes_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files of table ``name`` as they appear.

    ``max_bytes_per_trigger`` bounds a micro-batch by the size of its files, so
    many small files do not make many batches.

    A table stored as a folder streams its part files; a table stored as a
    single file streams that file from its parent folder.
    """
    schema = read_table(spark, tables_dir, name).schema
    reader = spark.readStream.schema(schema)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    path = table_path(tables_dir, name)
    if "://" in path or os.path.isdir(path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(tables_dir)
