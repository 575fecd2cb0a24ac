"""Exactly-once micro-batch outputs.

Streaming jobs here write each micro-batch's result into its own folder,
``<dir>/batch_id=<n>``, replacing that folder if the batch runs again.
Spark records offsets before running a batch and re-runs the same batch
with the same data after a failure, so a replayed batch overwrites its own
earlier output instead of adding to it: no row is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def write_batch(df: DataFrame, output_dir: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{output_dir}/batch_id={batch_id}")


def run_batches(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint_dir: str) -> None:
    """Run ``handle(batch_df, batch_id)`` for every micro-batch until all data present is processed.

    Run it again with the same checkpoint to go on with what arrived since.
    """
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
    writer.trigger(availableNow=True).start().awaitTermination()


def read_batches(spark: SparkSession, output_dir: str, schema) -> DataFrame:
    """All micro-batch outputs written so far (none yet gives an empty table)."""
    try:
        return spark.read.schema(schema).parquet(output_dir)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise
