"""Apply a rule set to a whole table in one projection."""

from __future__ import annotations

import warnings
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleangate.functions import clean_text, fold_accents, normalize_positive_int, normalize_text
from cleangate.rules import CATEGORICAL, INTEGER, TEXT, Policy, RuleSet, quote


class DroppedColumns(UserWarning):
    """Names the columns that a normalization leaves out because no rule names them."""


def dropped_columns(df: DataFrame, rules: RuleSet, keep: Sequence[str] = ()) -> list[str]:
    """Columns of ``df`` that :func:`normalize_table` leaves out, in input order."""
    ruled = rules.by_column()
    return [c for c in df.columns if c not in keep and c not in ruled]


def values_lost(df: DataFrame, rules: RuleSet, keep: Sequence[str] = ()) -> DataFrame:
    """Per dropped column, the rows whose value there is neither NULL nor empty.

    Returns ``column_name`` and ``lost_values``; a column without values is
    listed with 0.  All columns are counted in one scan of only those columns.
    """
    dropped = dropped_columns(df, rules, keep)
    if not dropped:
        return df.sparkSession.createDataFrame([], "column_name string, lost_values bigint")
    counts = df.agg(*[F.count_if(F.col(quote(c)).cast("string") != "").alias(f"n{i}") for i, c in enumerate(dropped)])
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("lost_values")) for i, c in enumerate(dropped)
    ]
    return counts.select(F.inline(F.array(*entries)))


def normalize_table(
    df: DataFrame,
    rules: RuleSet,
    policy: Policy,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Normalize every ruled column, in input order, in a single ``select``.

    Columns without a rule are dropped with a :class:`DroppedColumns` warning
    (see :func:`values_lost` for what goes with them), except those named in
    ``keep`` (identifiers such as ``file_id``), which lead the output unchanged.
    Rules for absent columns are ignored.  No shuffle is introduced: the
    projection runs inside the scan's stage.
    """
    keep = list(keep)
    if dropped := dropped_columns(df, rules, keep):
        warnings.warn(f"rule set {rules.name} names no rule for {', '.join(dropped)}", DroppedColumns, stacklevel=2)
    data_columns = [c for c in df.columns if c not in keep]
    exprs = [F.col(quote(c)) for c in keep]
    exprs += [r.expression(policy) for r in rules.applied_to(data_columns)]
    return df.select(*exprs)


def normalized_columns(df: DataFrame, rules: RuleSet, keep: Sequence[str] = ()) -> list[str]:
    """Names of the columns ``normalize_table`` keeps, in output order."""
    data_columns = [c for c in df.columns if c not in set(keep)]
    return [r.column for r in rules.applied_to(data_columns)]


def rules_table(spark, rules: RuleSet, columns: Sequence[str], policy: Policy) -> DataFrame:
    """The rules that apply to ``columns`` as a small table, one row per column.

    Columns: ``column_name``, ``kind``, ``fold`` and ``domain`` (the allowed
    values that are not invalid tokens or empty, for categorical rules).
    Its size is bounded by the number of ruled columns.
    """
    banned = set(policy.invalid_tokens) | {""}
    rows = [
        (
            r.column,
            r.kind,
            bool(r.fold_accents),
            [a for a in (r.allowed_values or ()) if a is not None and a not in banned],
        )
        for r in rules.applied_to(list(columns))
    ]
    return spark.createDataFrame(
        rows, "column_name string, kind string, fold boolean, domain array<string>"
    )


def normalize_cell_values(values: DataFrame, rules: DataFrame, policy: Policy, value: str = "value") -> DataFrame:
    """Normalize a long table of (``column_name``, ``value``) cells by rules held as data.

    ``rules`` is a :func:`rules_table`.  Each cell takes its column's kind,
    folding flag and domain from a join with the rules, so the
    plan has the same size however many columns there are; cells of
    columns without a rule get a NULL ``normalized``.  Apply it to distinct
    values (after counting them) so each rule runs once per distinct value.
    """
    v = F.col(value)
    s = F.lit(policy.sentinel)
    cleaned = F.when(F.col("fold"), fold_accents(clean_text(v))).otherwise(clean_text(v))
    text = F.when(F.col("fold"), normalize_text(v, policy.invalid_tokens, policy.sentinel, True)).otherwise(
        normalize_text(v, policy.invalid_tokens, policy.sentinel, False)
    )
    integer = normalize_positive_int(v, policy.invalid_tokens, policy.sentinel)
    categorical = F.when(F.array_contains(F.col("domain"), cleaned), cleaned).otherwise(s)
    normalized = (
        F.when(F.col("kind") == TEXT, text)
        .when(F.col("kind") == INTEGER, integer)
        .when(F.col("kind") == CATEGORICAL, categorical)
    )
    joined = values.join(rules, "column_name", "left")
    return joined.withColumn("normalized", normalized).drop("kind", "fold", "domain")
