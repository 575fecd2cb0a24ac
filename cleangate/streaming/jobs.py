"""Streaming jobs: running error counts, file gating with late rows, record
de-duplication, daily intake and continuous inbox loading.

Each job takes a streaming DataFrame (or a landing folder), a state folder
for its checkpoint and micro-batch outputs, and returns the settled result
read from those outputs.  Restarting a job with the same state folder
resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cleangate.operators.gate import gate_profile, gate_verdict
from cleangate.operators.normalize import normalize_table
from cleangate.operators.profile import distinct_values
from cleangate.operators.publish import gate_and_publish
from cleangate.operators.versions import commits_of, read_commits
from cleangate.rules import Policy, RuleSet, quote
from cleangate.sources.files import read_landed_csv
from cleangate.streaming.batches import read_batches, run_batches, write_batch

COUNTS_SCHEMA = T.StructType(
    [T.StructField("column_name", T.StringType()), T.StructField("error_count", T.LongType())]
)


def _columns(stream: DataFrame, rules: RuleSet, keep: Sequence[str]) -> list[str]:
    return [r.column for r in rules.applied_to([c for c in stream.columns if c not in set(keep)])]


def running_error_counts(
    records: DataFrame, rules: RuleSet, policy: Policy, state_dir: str
) -> DataFrame:
    """Per column, the records seen so far whose normalized value is the sentinel."""
    keep = ("file_id", "line_no")
    cols = _columns(records, rules, keep)
    s = F.lit(policy.sentinel)
    out = f"{state_dir}/counts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Equal values are counted first, so each rule runs once per different value.
        values = distinct_values(batch, rules.applied_to(cols), policy)
        errors = F.sum(F.when(F.col("normalized") == s, F.col("cells")).otherwise(0))
        write_batch(values.groupBy("column_name").agg(errors.alias("error_count")), out, batch_id)

    run_batches(records, handle, f"{state_dir}/checkpoint")
    done = read_batches(records.sparkSession, out, COUNTS_SCHEMA).groupBy("column_name").agg(
        F.sum("error_count").cast("bigint").alias("error_count")
    )
    names = records.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(done, "column_name", "left").select(
        "column_name", F.coalesce(F.col("error_count"), F.lit(0)).cast("bigint").alias("error_count")
    )


def deduplicated_records(
    records: DataFrame, state_dir: str, keys: Sequence[str] = ("file_id", "line_no")
) -> DataFrame:
    """Emit each record the first time its key arrives, never again.

    Seen keys live in the streaming state store (partitioned by key and
    checkpointed); the file sink commits each batch exactly once.
    """
    out = f"{state_dir}/records"
    writer = (
        records.dropDuplicates(list(keys))
        .writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    return records.sparkSession.read.schema(records.schema).parquet(out)


def staged_gate(records: DataFrame, rules: RuleSet, policy: Policy, state_dir: str) -> DataFrame:
    """Gate each file over all of its records, however late they arrive.

    One query counts each batch's different normalized rows per file and keeps
    these counts on disk.  Rows, repeats and unusable cells of a file all follow
    from its counts, so they always speak of the same records, and a late row
    simply adds to its file.
    """
    raw_cols = [c for c in records.columns if c not in ("file_id", "line_no")]
    cols = _columns(records.select(*[quote(c) for c in raw_cols]), rules, ())
    counts_dir = f"{state_dir}/row-counts"

    def count_rows(batch: DataFrame, batch_id: int) -> None:
        # The rules run before the rows are grouped: above the aggregate, each cleaned
        # value would be worked out again wherever its rule mentions it.
        normalized = normalize_table(batch, rules, policy, keep=("file_id",))
        counts = normalized.groupBy("file_id", *[quote(c) for c in cols]).agg(F.count(F.lit(1)).alias("__n"))
        write_batch(counts.select("file_id", "__n", *[quote(c) for c in cols]), counts_dir, batch_id)

    run_batches(records.drop("line_no"), count_rows, f"{state_dir}/checkpoint")
    schema = T.StructType(
        [T.StructField("file_id", T.LongType()), T.StructField("__n", T.LongType())]
        + [T.StructField(c, T.StringType()) for c in cols]
    )
    counts = read_batches(records.sparkSession, counts_dir, schema)
    return gate_verdict(gate_profile(counts, cols, policy, by=("file_id",), weight="__n"), cols, by=("file_id",))


def daily_intake(
    records: DataFrame,
    files: DataFrame,
    rules: RuleSet,
    policy: Policy,
    state_dir: str,
) -> DataFrame:
    """Records, files and records with errors per delivery day of their file.

    The stream is joined with the static file catalog; each batch adds its
    per-(day, file) counts, and the settled result sums them per day.
    """
    keep = ("file_id", "line_no")
    cols = _columns(records, rules, keep)
    s = F.lit(policy.sentinel)
    normalized = normalize_table(records, rules, policy, keep=keep)
    any_error = F.lit(False)
    for c in cols:
        any_error = any_error | (F.col(quote(c)) == s)
    days = files.select("file_id", F.to_date("delivered_at").alias("day"))
    joined = normalized.select("file_id", any_error.alias("_error")).join(days, "file_id")
    out = f"{state_dir}/intake"

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(
            batch.groupBy("day", "file_id").agg(
                F.count(F.lit(1)).cast("bigint").alias("rows"),
                F.count_if("_error").cast("bigint").alias("error_rows"),
            ),
            out,
            batch_id,
        )

    run_batches(joined, handle, f"{state_dir}/checkpoint")
    schema = T.StructType(
        [
            T.StructField("day", T.DateType()),
            T.StructField("file_id", T.LongType()),
            T.StructField("rows", T.LongType()),
            T.StructField("error_rows", T.LongType()),
        ]
    )
    return read_batches(records.sparkSession, out, schema).groupBy("day").agg(
        F.count_distinct("file_id").cast("bigint").alias("files"),
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("error_rows").cast("bigint").alias("error_rows"),
    )


VERDICT_SCHEMA = (
    "file_id bigint, passed boolean, reason string, column_name string, violations bigint, rows_published bigint"
)


def inbox_load(
    spark: SparkSession,
    landing_dir: str,
    rules: RuleSet,
    policy: Policy,
    state_dir: str,
    files_per_trigger: int = 1000,
) -> DataFrame:
    """Gate and publish each CSV file as it lands in ``landing_dir``.

    The landing folder holds ``file_id=<id>/`` sub-folders.  A file-listing
    stream (paths only; contents are not read by the listing) tells which
    files are new; each micro-batch reads exactly those files with the CSV
    reader, normalizes, gates every file on its own and publishes the
    passing ones.  Files that wait together share a batch, up to
    ``files_per_trigger``, so a backlog does not cost a batch per file.  The
    checkpoint records which files were processed, and a batch that was
    published just before a stop is known by its commit, so a restart neither
    repeats nor skips a file.
    """
    listing_schema = T.StructType(
        [
            T.StructField("path", T.StringType()),
            T.StructField("modificationTime", T.TimestampType()),
            T.StructField("length", T.LongType()),
            T.StructField("content", T.BinaryType()),
        ]
    )
    listing = (
        spark.readStream.format("binaryFile")
        .schema(listing_schema)
        .option("recursiveFileLookup", True)
        .option("maxFilesPerTrigger", files_per_trigger)
        .load(landing_dir)
        .select("path")
    )
    published = f"{state_dir}/published"

    def handle(batch: DataFrame, batch_id: int) -> None:
        version = f"batch-{batch_id:09d}"
        paths = [r["path"] for r in batch.select("path").distinct().collect()]
        if not paths or commits_of(spark, published, version) is not None:
            return
        ids = spark.createDataFrame(
            [(int(p.split("file_id=")[1].split("/")[0]),) for p in paths], "file_id bigint"
        ).distinct()
        raw = read_landed_csv(spark, landing_dir, paths=paths)
        normalized = normalize_table(raw, rules, policy, keep=("file_id",))
        cols = [r.column for r in rules.applied_to([c for c in raw.columns if c != "file_id"])]
        gate_and_publish(normalized, cols, policy, ids, published, version)

    run_batches(listing, handle, f"{state_dir}/checkpoint")
    commits = read_commits(spark, published)
    return commits if commits is not None else spark.createDataFrame([], VERDICT_SCHEMA)
