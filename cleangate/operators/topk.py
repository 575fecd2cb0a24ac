"""Exact top-k rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    k: int,
    rank_name: str = "rank",
) -> DataFrame:
    """Keep the first ``k`` rows of each group under a total order, numbered 1..k.

    ``row_number() <= k`` is planned with a partial ``WindowGroupLimit``
    before the shuffle, so every map task forwards at most ``k`` rows per
    group and a hot group never reaches one task whole.
    """
    w = Window.partitionBy(*[F.col(c) for c in group_cols]).orderBy(*order_cols)
    return df.withColumn(rank_name, F.row_number().over(w).cast("int")).where(F.col(rank_name) <= k)
