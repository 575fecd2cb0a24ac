"""Streaming jobs settle to the batch answers, also across a stop and restart.

The raw employee table is split into several Parquet files.  The first half
arrives, the job runs and stops, the second half arrives and the job is
started again on the same state folder; the settled result must equal the
batch report over the whole table.
"""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from cleangate.plans import quality, streams
from cleangate.plans.inputs import SHIPPED_RULE_SET, EmployeeInputs
from cleangate.rules import Policy, RuleSet
from cleangate.sources.tables import read_table
from cleangate.streaming import jobs
from cleangate.streaming.batches import run_batches
from cleangate.streaming.sources import table_stream
from tests.oracle import rows_of


@pytest.fixture(scope="module")
def split_source(spark, sf001):
    """The raw table written as 8 files, plus a folder the files arrive in."""
    base = tempfile.mkdtemp(prefix="run-")
    parts = os.path.join(base, "parts")
    read_table(spark, sf001, "raw_employees").repartition(8).write.parquet(parts)
    names = sorted(n for n in os.listdir(parts) if n.endswith(".parquet"))
    return base, parts, names


def _arrive(parts, names, landing):
    os.makedirs(landing, exist_ok=True)
    for n in names:
        shutil.copyfile(os.path.join(parts, n), os.path.join(landing, n))


def _stream(spark, landing, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 2).parquet(landing)


def _rules(spark, tables):
    return (
        RuleSet.from_table(read_table(spark, tables, "column_rules"), SHIPPED_RULE_SET),
        Policy.from_table(read_table(spark, tables, "token_lists")),
    )


def _run_in_two_halves(spark, sf001, split_source, run):
    base, parts, names = split_source
    landing = tempfile.mkdtemp(prefix="landing-", dir=base)
    state = tempfile.mkdtemp(prefix="state-", dir=base)
    schema = read_table(spark, sf001, "raw_employees").schema
    half = len(names) // 2
    _arrive(parts, names[:half], landing)
    run(_stream(spark, landing, schema), state)
    _arrive(parts, names[half:], landing)
    return run(_stream(spark, landing, schema), state)


def test_error_counts_survive_restart(spark, sf001, split_source):
    rules, policy = _rules(spark, sf001)
    got = _run_in_two_halves(
        spark, sf001, split_source, lambda s, d: jobs.running_error_counts(s, rules, policy, d)
    )
    assert rows_of(got.collect()) == rows_of(quality.sentinel_profile(spark, sf001).collect())


def test_staged_gate_survives_restart_with_late_rows(spark, sf001, split_source):
    rules, policy = _rules(spark, sf001)
    got = _run_in_two_halves(spark, sf001, split_source, lambda s, d: jobs.staged_gate(s, rules, policy, d))
    inputs = EmployeeInputs.load(spark, sf001)
    expected = quality.file_gate_verdicts(inputs).join(
        inputs.raw.select("file_id").distinct(), "file_id"
    ).select("file_id", "passed", "reason", "column_name", "violations")
    assert rows_of(got.collect()) == rows_of(expected.collect())


def test_record_dedup_emits_each_key_once_across_restart(spark, sf001, split_source):
    got = _run_in_two_halves(spark, sf001, split_source, lambda s, d: jobs.deduplicated_records(s, d))
    raw = read_table(spark, sf001, "raw_employees")
    assert got.count() == raw.select("file_id", "line_no").distinct().count()
    assert rows_of(got.collect()) == rows_of(raw.distinct().collect())


def test_daily_intake_survives_restart(spark, sf001, split_source):
    rules, policy = _rules(spark, sf001)
    files = read_table(spark, sf001, "landing_files")
    got = _run_in_two_halves(
        spark, sf001, split_source, lambda s, d: jobs.daily_intake(s, files, rules, policy, d)
    )
    inputs = EmployeeInputs.load(spark, sf001)
    any_error = F.lit(False)
    for c in inputs.normalized_columns():
        any_error = any_error | (F.col(c) == "ERROR")
    expected = (
        inputs.normalized(keep=("file_id",))
        .join(files.select("file_id", F.to_date("delivered_at").alias("day")), "file_id")
        .groupBy("day")
        .agg(
            F.count_distinct("file_id").cast("bigint").alias("files"),
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.count_if(any_error).cast("bigint").alias("error_rows"),
        )
    )
    assert rows_of(got.collect()) == rows_of(expected.collect())


@pytest.mark.parametrize(
    "job,batch",
    [
        (streams.streaming_error_counts, quality.sentinel_profile),
    ],
)
def test_registered_stream_jobs_match_batch(spark, odd, job, batch):
    assert rows_of(job(spark, odd).collect()) == rows_of(batch(spark, odd).collect())


def test_registered_staged_gate_matches_gated_load(spark, odd):
    inputs = EmployeeInputs.load(spark, odd)
    expected = quality.file_gate_verdicts(inputs).join(
        inputs.raw.select("file_id").distinct(), "file_id"
    ).select("file_id", "passed", "reason", "column_name", "violations")
    assert rows_of(streams.streaming_staged_gate(spark, odd).collect()) == rows_of(expected.collect())


def _batch_sizes(stream, state):
    """Rows of each micro-batch until all is read."""
    sizes = []
    run_batches(stream, lambda batch, _: sizes.append(batch.count()), state)
    return sizes


def test_small_files_share_a_batch(spark):
    base = tempfile.mkdtemp(prefix="run-")
    spark.range(0, 60, 1, 6).write.parquet(f"{base}/numbers.parquet")
    shared = table_stream(spark, base, "numbers", max_bytes_per_trigger=streams.BATCH_BYTES)
    assert _batch_sizes(shared, f"{base}/shared") == [60]
    alone = table_stream(spark, base, "numbers", max_bytes_per_trigger=1)
    assert _batch_sizes(alone, f"{base}/alone") == [10] * 6


def test_waiting_inbox_files_share_a_batch_and_are_gated_alone(spark):
    """Made-up deliveries: one sound file, one with a repeated row."""
    base = tempfile.mkdtemp(prefix="run-")
    header = "Education,JoiningYear,City,PaymentTier,Age,Gender,EverBenched,ExperienceInCurrentDomain,LeaveOrNot"
    row = "Masters,2016,Lima,3,31,Male,No,2,0"
    for file_id, lines in ((1, [header, row]), (2, [header, row, row])):
        os.makedirs(f"{base}/landing/file_id={file_id}")
        with open(f"{base}/landing/file_id={file_id}/part.csv", "w") as f:
            f.write("\n".join(lines) + "\n")
    verdicts = jobs.inbox_load(spark, f"{base}/landing", RuleSet.employee_default(), Policy(), f"{base}/state")
    rows = verdicts.orderBy("file_id").collect()
    assert [(r["file_id"], r["reason"], r["rows_published"]) for r in rows] == [(1, "ok", 1), (2, "duplicates", 0)]
    assert len({r["version"] for r in rows}) == 1
