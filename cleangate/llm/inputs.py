"""The tables these jobs read, with the columns they rely on."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleangate.rules import quote
from cleangate.sources.tables import read_table

__all__ = ["put_back", "read_documents", "read_table", "set_aside", "tokenizer_file"]

_OTHERS = "_others"


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table; texts stored as another type are read as strings."""
    docs = read_table(spark, tables_dir, "documents")
    return docs.withColumn("text", F.col("text").cast("string"))


def set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """The columns ``used`` and all others packed into one, so that none clashes with a helper column."""
    others = [F.col(quote(c)) for c in docs.columns if c not in used]
    return docs.select(*used, *([F.struct(*others).alias(_OTHERS)] if others else []))


def put_back(df: DataFrame, columns: list[str], *added: str) -> DataFrame:
    """``columns`` as they were before :func:`set_aside`, and those of ``added``, which replace columns of their name."""
    used = set(df.columns) if _OTHERS not in df.columns else set(df.columns) - set(df.schema[_OTHERS].dataType.names)
    kept = [F.col(quote(c)) if c in used else F.col(_OTHERS)[c].alias(c) for c in columns if c not in added]
    return df.select(*kept, *added)


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
