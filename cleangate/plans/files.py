"""Delivery bookkeeping: re-deliveries, superseded files, counts and load history.

Per-file questions are answered by aggregating records per file first and
only then joining the (small) per-file results with the file catalog, so
no record-level join is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cleangate.plans.inputs import NORMALIZED_EMPLOYEES_SQL, EmployeeInputs
from cleangate.plans.quality import staged_files
from cleangate.rules import EMPLOYEE_COLUMNS, quote
from cleangate.session import ensure_checkpoint_dir
from cleangate.sources.tables import read_table


def latest_delivery_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source system and batch date, the latest staged delivery and how many it supersedes."""
    files = read_table(spark, tables_dir, "landing_files").where(F.col("channel") == "staged")
    latest = F.max_by(F.col("file_id"), F.struct("delivered_at", "file_id"))
    return files.groupBy("source_system", "batch_date").agg(
        latest.alias("file_id"),
        F.count(F.lit(1)).cast("bigint").alias("deliveries"),
    ).withColumn("superseded", F.col("deliveries") - 1)


def _last_attempt(log: DataFrame) -> DataFrame:
    """Per file: attempts, first/last start, stopped runs, published flag, last outcome."""
    latest = F.struct("started_at", "run_id")
    return log.groupBy("file_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("attempts"),
        F.min("started_at").alias("first_started_at"),
        F.max("started_at").alias("last_started_at"),
        F.count_if(F.col("finished_at").isNull()).cast("bigint").alias("stopped_runs"),
        (F.count_if(F.col("outcome") == "published") > 0).alias("published"),
        F.max_by(
            F.when(F.col("finished_at").isNotNull(), F.col("outcome")), latest
        ).alias("last_outcome"),
    )


def load_attempt_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earlier load attempts per file, including runs stopped before finishing."""
    log = read_table(spark, tables_dir, "load_log")
    return _last_attempt(log).select(
        "file_id",
        "attempts",
        F.col("first_started_at").cast("timestamp_ntz").alias("first_started_at"),
        F.col("last_started_at").cast("timestamp_ntz").alias("last_started_at"),
        "stopped_runs",
        "published",
        "last_outcome",
    )


def pending_from(files: DataFrame, log: DataFrame) -> DataFrame:
    """Staged files without a published attempt, with their attempt summary."""
    summary = _last_attempt(log)
    return (
        files.where(F.col("channel") == "staged")
        .select("file_id", "delivered_at")
        .join(summary, "file_id", "left")
        .where(~F.coalesce(F.col("published"), F.lit(False)))
        .select(
            "file_id",
            "delivered_at",
            F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
            F.col("last_started_at").cast("timestamp_ntz").alias("last_started_at"),
            "last_outcome",
        )
    )


def pending_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged files that still need loading: no load attempt of theirs was published."""
    files = read_table(spark, tables_dir, "landing_files")
    log = read_table(spark, tables_dir, "load_log")
    return pending_from(files, log).drop("delivered_at")


#: Formats in which every published file must be found.
PUBLISHED_FORMATS = ("csv", "parquet")


def audit_outputs(outputs: DataFrame, log: DataFrame) -> DataFrame:
    """What is wrong with the part files found under a publish folder, by the log of load attempts.

    Per file and format: ``missing`` (published, but nothing is there),
    ``stale`` (written before its latest published attempt began), ``rejected``
    and ``unfinished`` (written by an attempt that did not publish), each with
    the number of part files concerned.  One part file can count in several.
    """
    published = log.where(F.col("outcome") == "published").groupBy("file_id").agg(
        F.max("started_at").alias("published_at")
    )
    writers = log.select("run_id", F.coalesce("outcome", F.lit("error")).alias("written_by"))
    stale = F.when(F.col("written_at") < F.col("published_at"), F.lit("stale"))
    unpublished = F.when(F.col("written_by") == "rejected", F.lit("rejected")).when(
        F.col("written_by") == "error", F.lit("unfinished")
    )
    findings = F.array_compact(F.array(stale, unpublished))
    wrong = (
        outputs.join(writers, "run_id", "left")
        .join(published, "file_id", "left")
        .select("file_id", "format", F.explode(findings).alias("finding"))
        .groupBy("file_id", "format", "finding")
        .agg(F.count(F.lit(1)).alias("outputs"))
    )
    formats = F.array(*[F.lit(name) for name in PUBLISHED_FORMATS])
    expected = published.select("file_id", F.explode(formats).alias("format"))
    missing = expected.join(outputs, ["file_id", "format"], "left_anti").select(
        "file_id", "format", F.lit("missing").alias("finding"), F.lit(0).cast("bigint").alias("outputs")
    )
    return wrong.unionByName(missing)


def published_snapshot_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published files whose output is missing, stale or written by an attempt that did not publish."""
    return audit_outputs(read_table(spark, tables_dir, "published_outputs"), read_table(spark, tables_dir, "load_log"))


def declared_count_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose sender-declared record count differs from the records received."""
    files = read_table(spark, tables_dir, "landing_files")
    raw = read_table(spark, tables_dir, "raw_employees")
    wide = read_table(spark, tables_dir, "wide_extract")
    staged_counts = (
        raw.select("file_id", "line_no")
        .groupBy("file_id", "line_no")
        .agg(F.lit(1).alias("_one"))
        .groupBy("file_id")
        .agg(F.count(F.lit(1)).alias("actual"))
        .withColumn("channel", F.lit("staged"))
    )
    wide_counts = wide.groupBy("file_id").agg(F.count(F.lit(1)).alias("actual")).withColumn(
        "channel", F.lit("wide")
    )
    counts = staged_counts.unionByName(wide_counts)
    return (
        files.where(F.col("channel").isin("staged", "wide") & F.col("declared_rows").isNotNull())
        .select("file_id", "channel", "declared_rows")
        .join(counts, ["file_id", "channel"], "left")
        .select(
            "file_id",
            "channel",
            F.col("declared_rows").cast("bigint").alias("declared_rows"),
            F.coalesce(F.col("actual"), F.lit(0)).cast("bigint").alias("actual_rows"),
        )
        .withColumn("difference", F.col("actual_rows") - F.col("declared_rows"))
        .where(F.col("difference") != 0)
    )


def _fingerprint(records: DataFrame, element_cols: list[str]) -> DataFrame:
    """An order-free fingerprint of each file's set of distinct elements.

    Two independent 64-bit hashes stand for an element, so only they are
    shuffled.  They are summed exactly (as decimals) together with the element
    count; equal sets always get equal fingerprints.
    """
    # Hashes pass over NULLs, so which values are NULL is hashed too.
    cols = [F.col(quote(c)) for c in element_cols]
    cols += [c.isNull() for c in cols]
    hashes = [F.xxhash64(F.lit(f"cleangate-content-{i}"), *cols).alias(f"h{i}") for i in (1, 2)]
    return records.select("file_id", *hashes).distinct().groupBy("file_id").agg(
        F.count(F.lit(1)).alias("elements"),
        F.sum(F.col("h1").cast("decimal(38,0)")).alias("h1"),
        F.sum(F.col("h2").cast("decimal(38,0)")).alias("h2"),
    )


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged files whose record set repeats an earlier delivered file.

    Candidates come from equal content fingerprints; each candidate is then
    verified element by element against its proposed original, so a hash
    collision can never produce a false match.
    """
    inputs = EmployeeInputs.load(spark, tables_dir)
    element_cols = ["line_no", *inputs.columns]
    elements = inputs.raw.select("file_id", *[quote(c) for c in element_cols])
    prints = _fingerprint(elements, element_cols)
    files = staged_files(inputs).select("file_id", "file_name", "delivered_at")
    keyed = prints.join(files, "file_id")
    order = Window.partitionBy("elements", "h1", "h2").orderBy("delivered_at", "file_id")
    candidates = (
        keyed.withColumn("original_file_id", F.first("file_id").over(order))
        .withColumn("original_name", F.first("file_name").over(order))
        .withColumn("original_delivered_at", F.first("delivered_at").over(order))
        .where(F.col("delivered_at") > F.col("original_delivered_at"))
        .select("file_id", "original_file_id", "elements", (F.col("file_name") == F.col("original_name")).alias("same_name"))
    )
    ensure_checkpoint_dir(spark)
    candidates = candidates.checkpoint()
    # Exact check: every element of the candidate is present in the original.
    # Raw values may be NULL, and a NULL matches a NULL (null-safe keys).
    # Only records of these files are read again, in full.
    pairs = F.broadcast(candidates.select("file_id", "original_file_id"))
    cand_elems = elements.join(pairs, "file_id").distinct().alias("c")
    originals = F.broadcast(candidates.select("original_file_id").distinct())
    orig_elems = elements.withColumnRenamed("file_id", "original_file_id").join(
        originals, "original_file_id", "left_semi"
    ).alias("o")
    same = F.col("c.original_file_id") == F.col("o.original_file_id")
    for c in element_cols:
        same = same & F.col(f"c.{quote(c)}").eqNullSafe(F.col(f"o.{quote(c)}"))
    matched = (
        cand_elems.join(orig_elems, same, "left_semi")
        .groupBy("file_id")
        .agg(F.count(F.lit(1)).alias("matched"))
    )
    return (
        candidates.join(matched, "file_id")
        .where(F.col("matched") == F.col("elements"))
        .select("file_id", "original_file_id", "same_name")
    )


def snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each staged file against the previous delivery of the same source, as bags of rows.

    Rows are counted once per file.  Each count is then emitted twice: for
    its own file (when that file has a predecessor) and for the file's
    successor, as the successor's previous content.  Grouping by the file
    being compared and the row lines both bags up, so the records are
    scanned and aggregated once and no file is joined to itself.
    """
    inputs = EmployeeInputs.load(spark, tables_dir)
    cols = inputs.normalized_columns()
    files = staged_files(inputs).select("file_id", "source_system", "delivered_at")
    seq = Window.partitionBy("source_system").orderBy("delivered_at", "file_id")
    links = files.select(
        "file_id",
        F.lag("file_id").over(seq).alias("previous_file_id"),
        F.lead("file_id").over(seq).alias("next_file_id"),
    )
    counts = inputs.normalized(keep=("file_id",)).groupBy("file_id", *[quote(c) for c in cols]).agg(
        F.count(F.lit(1)).alias("n")
    )
    roles = F.array(
        F.struct(
            F.when(F.col("previous_file_id").isNotNull(), F.col("file_id")).alias("compared"),
            F.col("n").alias("current"),
            F.lit(0).cast("bigint").alias("previous"),
        ),
        F.struct(
            F.col("next_file_id").alias("compared"),
            F.lit(0).cast("bigint").alias("current"),
            F.col("n").alias("previous"),
        ),
    )
    bags = (
        counts.join(links, "file_id")
        .select(*[quote(c) for c in cols], F.inline(roles))
        .where(F.col("compared").isNotNull())
        .groupBy("compared", *[quote(c) for c in cols])
        .agg(F.sum("current").alias("c"), F.sum("previous").alias("p"))
    )
    per_file = bags.groupBy(F.col("compared").alias("file_id")).agg(
        F.sum(F.greatest(F.col("c") - F.col("p"), F.lit(0))).alias("added"),
        F.sum(F.greatest(F.col("p") - F.col("c"), F.lit(0))).alias("removed"),
        F.sum(F.least(F.col("c"), F.col("p"))).alias("unchanged"),
    )
    pairs = links.where(F.col("previous_file_id").isNotNull()).select("file_id", "previous_file_id")
    return pairs.join(per_file, "file_id", "left").select(
        "file_id",
        "previous_file_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("added", "removed", "unchanged")],
    )


def seen_before_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file, its distinct normalized rows and how many appeared in an earlier delivery.

    Exact: each distinct row learns the earliest delivery holding it through
    one window partitioned by the row, whose partitions hold at most one
    entry per file.
    """
    inputs = EmployeeInputs.load(spark, tables_dir)
    cols = inputs.normalized_columns()
    order = inputs.table("landing_files").select(
        "file_id", F.struct("delivered_at", "file_id").alias("_order")
    )
    distinct_rows = (
        inputs.normalized(keep=("file_id",)).groupBy("file_id", *[quote(c) for c in cols]).agg(F.lit(1).alias("_one"))
    )
    ordered = distinct_rows.join(order, "file_id", "left")
    first_seen = F.min("_order").over(Window.partitionBy(*[quote(c) for c in cols]))
    flagged = ordered.select("file_id", (first_seen < F.col("_order")).alias("_seen"))
    return flagged.groupBy("file_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        F.count_if(F.coalesce(F.col("_seen"), F.lit(False))).cast("bigint").alias("seen_rows_approx"),
    )


# Reference SQL (DuckDB dialect).
LATEST_DELIVERY_PER_BATCH_SQL = (
    "SELECT source_system, batch_date, arg_max(file_id, (delivered_at, file_id)) AS file_id, "
    "CAST(count(*) AS BIGINT) AS deliveries, CAST(count(*) - 1 AS BIGINT) AS superseded "
    "FROM landing_files WHERE channel = 'staged' GROUP BY source_system, batch_date"
)

_LAST_ATTEMPT_SQL = (
    "SELECT file_id, CAST(count(*) AS BIGINT) AS attempts, min(started_at) AS first_started_at, "
    "max(started_at) AS last_started_at, CAST(count_if(finished_at IS NULL) AS BIGINT) AS stopped_runs, "
    "bool_or(coalesce(outcome = 'published', false)) AS published, "
    "arg_max(CASE WHEN finished_at IS NOT NULL THEN outcome END, (started_at, run_id)) AS last_outcome "
    "FROM load_log GROUP BY file_id"
)

LOAD_ATTEMPT_HISTORY_SQL = _LAST_ATTEMPT_SQL

PENDING_FILES_SQL = (
    f"WITH a AS ({_LAST_ATTEMPT_SQL}) SELECT f.file_id, CAST(coalesce(a.attempts, 0) AS BIGINT) AS attempts, "
    "a.last_started_at, a.last_outcome FROM landing_files f LEFT JOIN a USING (file_id) "
    "WHERE f.channel = 'staged' AND NOT coalesce(a.published, false)"
)

DECLARED_COUNT_MISMATCH_SQL = (
    "WITH c AS (SELECT file_id, 'staged' AS channel, count(DISTINCT line_no) AS actual FROM raw_employees "
    "GROUP BY file_id UNION ALL SELECT file_id, 'wide', count(*) FROM wide_extract GROUP BY file_id) "
    "SELECT f.file_id, f.channel, f.declared_rows, CAST(coalesce(c.actual, 0) AS BIGINT) AS actual_rows, "
    "CAST(coalesce(c.actual, 0) - f.declared_rows AS BIGINT) AS difference "
    "FROM landing_files f LEFT JOIN c ON c.file_id = f.file_id AND c.channel = f.channel "
    "WHERE f.channel IN ('staged', 'wide') AND f.declared_rows IS NOT NULL "
    "AND coalesce(c.actual, 0) <> f.declared_rows"
)

SNAPSHOT_DIFF_SQL = (
    f"WITH n AS ({NORMALIZED_EMPLOYEES_SQL}), "
    "f AS (SELECT file_id, lag(file_id) OVER (PARTITION BY source_system ORDER BY delivered_at, file_id) AS prev "
    "FROM landing_files WHERE channel = 'staged'), "
    f"b AS (SELECT file_id, {', '.join(EMPLOYEE_COLUMNS)}, count(*) AS k FROM n GROUP BY ALL), "
    "cur AS (SELECT f.file_id, b.* EXCLUDE (file_id) FROM f JOIN b USING (file_id) WHERE f.prev IS NOT NULL), "
    "prv AS (SELECT f.file_id, b.* EXCLUDE (file_id) FROM f JOIN b ON b.file_id = f.prev), "
    "j AS (SELECT coalesce(cur.file_id, prv.file_id) AS file_id, coalesce(cur.k, 0) AS a, coalesce(prv.k, 0) AS p "
    "FROM cur FULL JOIN prv ON cur.file_id = prv.file_id AND "
    + " AND ".join(f"cur.{c} = prv.{c}" for c in EMPLOYEE_COLUMNS)
    + ") SELECT f.file_id, f.prev AS previous_file_id, "
    "CAST(coalesce(sum(greatest(a - p, 0)), 0) AS BIGINT) AS added, "
    "CAST(coalesce(sum(greatest(p - a, 0)), 0) AS BIGINT) AS removed, "
    "CAST(coalesce(sum(least(a, p)), 0) AS BIGINT) AS unchanged "
    "FROM f LEFT JOIN j USING (file_id) WHERE f.prev IS NOT NULL GROUP BY f.file_id, f.prev"
)

# A file's content as one text: its distinct (line_no, nine raw values) rows as
# JSON arrays, sorted and joined.
REDELIVERED_FILES_SQL = (
    "WITH e AS (SELECT DISTINCT file_id, to_json([CAST(line_no AS VARCHAR), "
    + ", ".join(EMPLOYEE_COLUMNS)
    + "]) AS element FROM raw_employees), "
    "c AS (SELECT file_id, string_agg(element, chr(10) ORDER BY element) AS content FROM e GROUP BY file_id), "
    "s AS (SELECT c.file_id, c.content, l.file_name, l.delivered_at FROM c JOIN landing_files l USING (file_id) "
    "WHERE l.channel = 'staged'), "
    "o AS (SELECT *, first_value(file_id) OVER w AS original_file_id, first_value(file_name) OVER w AS original_name, "
    "first_value(delivered_at) OVER w AS original_delivered_at "
    "FROM s WINDOW w AS (PARTITION BY content ORDER BY delivered_at, file_id)) "
    "SELECT file_id, original_file_id, file_name = original_name AS same_name FROM o WHERE delivered_at > original_delivered_at"
)

# Each finding is stated on its own.
PUBLISHED_SNAPSHOT_AUDIT_SQL = (
    "WITH p AS (SELECT file_id, max(started_at) AS published_at FROM load_log WHERE outcome = 'published' GROUP BY file_id), "
    "o AS (SELECT o.*, l.run_id IS NOT NULL AS logged, l.outcome FROM published_outputs o "
    "LEFT JOIN load_log l ON o.run_id = l.run_id) "
    "SELECT p.file_id, f.format, 'missing' AS finding, CAST(0 AS BIGINT) AS outputs "
    "FROM p CROSS JOIN (VALUES ('csv'), ('parquet')) f(format) WHERE NOT EXISTS "
    "(SELECT 1 FROM o WHERE o.file_id = p.file_id AND o.format = f.format) "
    "UNION ALL SELECT file_id, format, 'stale', count(*) FROM o JOIN p USING (file_id) WHERE written_at < published_at GROUP BY ALL "
    "UNION ALL SELECT file_id, format, 'rejected', count(*) FROM o WHERE outcome = 'rejected' GROUP BY ALL "
    "UNION ALL SELECT file_id, format, 'unfinished', count(*) FROM o "
    "WHERE logged AND (outcome IS NULL OR outcome = 'error') GROUP BY ALL"
)
