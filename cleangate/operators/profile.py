"""Per-column cell counts computed in one aggregate and unpivoted."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cleangate.rules import Policy, Rule, quote


def content_hash(columns: Sequence[str], salt: int | None = None) -> Column:
    """A 64-bit hash of ``columns``; hashing skips NULLs, so which of them are NULL is hashed too.

    Each ``salt`` gives another hash of the same values.
    """
    values = [F.col(quote(c)) for c in columns]
    return F.xxhash64(*([] if salt is None else [F.lit(salt)]), *values, *[v.isNull() for v in values])


def count_cells(
    df: DataFrame,
    columns: Sequence[str],
    predicate: Callable[[Column], Column],
    count_name: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Per column (and group), the number of rows whose cell satisfies ``predicate``.

    All columns are counted in one partial/final aggregate, then unpivoted
    into ``column_name``/``count_name`` rows in column order.
    """
    aggs = [
        F.count_if(F.coalesce(predicate(F.col(quote(c))), F.lit(False))).cast("bigint").alias(f"__c{i}")
        for i, c in enumerate(columns)
    ]
    grouped = df.groupBy(*[F.col(quote(b)) for b in by]).agg(*aggs)
    entries = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"__c{i}").alias(count_name))
            for i, c in enumerate(columns)
        ]
    )
    return grouped.select(*[F.col(quote(b)) for b in by], F.inline(entries))


def unpivot_cells(
    df: DataFrame,
    columns: Sequence[str],
    value_name: str = "value",
    keep: Sequence[str] = (),
    extra: dict[str, Callable[[str], Column]] | None = None,
) -> DataFrame:
    """One row per input row and column: ``keep`` columns, ``column_name``, the cell.

    ``extra`` adds more per-cell fields computed from the column name.  The
    unpivot is a generator in the scan's stage, so aggregates that follow
    combine its rows map-side before any shuffle.
    """
    extra = extra or {}
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(quote(c)).cast("string").alias(value_name),
                *[fn(c).alias(name) for name, fn in extra.items()],
            )
            for c in columns
        ]
    )
    return df.select(*[F.col(quote(k)) for k in keep], F.inline(entries))


def distinct_values(df: DataFrame, rules: Sequence[Rule], policy: Policy) -> DataFrame:
    """Per column of ``rules`` and distinct value: ``raw_value``, its ``cells`` and its ``normalized`` value.

    Each rule runs once per distinct value, after the cells are counted.
    """
    counts = (
        unpivot_cells(df, [r.column for r in rules], value_name="raw_value")
        .groupBy("column_name", "raw_value")
        .agg(F.count(F.lit(1)).cast("bigint").alias("cells"))
    )
    normalized = F.lit(None).cast("string")
    for r in reversed(rules):
        normalized = F.when(
            F.col("column_name") == F.lit(r.column), r.expression(policy, F.col("raw_value"))
        ).otherwise(normalized)
    # Guarding on the count (always positive) ties the rules to the aggregate's
    # output, so a filter on the normalized value stays above the aggregation
    # instead of being pushed below it, where it would run on every cell.
    return counts.withColumn("normalized", F.when(F.col("cells") > 0, normalized))
