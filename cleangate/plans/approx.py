"""Approximate statistics with stated error bounds.

Sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna summaries for
quantiles) merge map-side, so their cost is one pass and a tiny shuffle no
matter how skewed the keys are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleangate.operators.profile import unpivot_cells
from cleangate.plans.inputs import EmployeeInputs
from cleangate.plans.values import distinct_raw_values
from cleangate.rules import quote

# Relative standard deviation of the distinct-count sketches (1%), well
# inside the 5% error the reports promise.
DISTINCT_RSD = 0.01

# Quantile sketch accuracy: rank error at most rows / 10000.
QUANTILE_ACCURACY = 10000


def approx_distinct_per_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct values per column, raw (non-NULL) and normalized.

    A sketch depends only on which values it has seen, so equal raw values are
    brought together first and each rule runs once per different value.  Each
    column group keeps two sketches, so the aggregation buffer stays small
    however many columns the table has, and partial sketches merge map-side.
    """
    return distinct_raw_values(EmployeeInputs.load(spark, tables_dir)).groupBy("column_name").agg(
        F.approx_count_distinct("raw_value", DISTINCT_RSD).cast("double").alias("raw_distinct_approx"),
        F.approx_count_distinct("normalized", DISTINCT_RSD).cast("double").alias("normalized_distinct_approx"),
    )


def approx_file_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: exact row count and an estimate of its distinct normalized rows."""
    inputs = EmployeeInputs.load(spark, tables_dir)
    cols = inputs.normalized_columns()
    # Normalized values are never NULL, so a hash of the row identifies it.
    row_hash = F.xxhash64(*[F.col(quote(c)) for c in cols])
    return (
        inputs.normalized(keep=("file_id",))
        .groupBy("file_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.approx_count_distinct(row_hash, DISTINCT_RSD).cast("double").alias("distinct_rows_approx"),
        )
    )


def approx_age_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate age quartiles per city over usable rows."""
    inputs = EmployeeInputs.load(spark, tables_dir)
    s = F.lit(inputs.policy.sentinel)
    # Unusable rows carry a NULL age, which the sketch and the count skip;
    # cities with no usable row are removed after aggregating.
    age = F.when((F.col("City") != s) & (F.col("Age") != s), F.col("Age").cast("int")).alias("_age")
    rows = inputs.normalized().select("City", age)
    q = F.percentile_approx(F.col("_age"), [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    agg = rows.groupBy("City").agg(F.count("_age").cast("bigint").alias("employees"), q.alias("_q"))
    return agg.where(F.col("employees") > 0).select(
        "City",
        "employees",
        F.col("_q")[0].cast("int").alias("p25"),
        F.col("_q")[1].cast("int").alias("p50"),
        F.col("_q")[2].cast("int").alias("p75"),
    )


def heavy_hitter_values(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Normalized values held by at least ``share`` of all rows, per column.

    Counts are exact: per (column, value) partial aggregation already
    collapses repeated values map-side, and exact counts satisfy both the
    recall and the precision bound.
    """
    inputs = EmployeeInputs.load(spark, tables_dir)
    cells = unpivot_cells(inputs.normalized(), inputs.normalized_columns())
    counts = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cells"))
    totals = counts.groupBy("column_name").agg(F.sum("cells").alias("_n"))
    return (
        counts.join(totals, "column_name")
        .where(F.col("cells") >= F.col("_n") * F.lit(share))
        .select("column_name", "value", F.col("cells").cast("bigint").alias("cells_approx"))
    )
