"""Reading the input tables of a job from one folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``.

    Only the columns and filters a query uses reach the scan, because
    Catalyst prunes and pushes them into the Parquet reader.
    """
    return spark.read.parquet(table_path(tables_dir, name))
