"""Plan shapes: no shuffle or Python in normalization, one scan per profile, wide tables."""

import os
import shutil
import tempfile
from cleangate.plans.inputs import EmployeeInputs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _split_tables(spark, sf001) -> str:
    """The employee tables with raw_employees written as 16 files."""
    out = tempfile.mkdtemp(prefix="run-")
    spark.read.parquet(f"{sf001}/raw_employees.parquet").repartition(16).write.parquet(
        f"{out}/raw_employees.parquet"
    )
    for name in ("column_rules", "token_lists", "landing_files"):
        shutil.copyfile(f"{sf001}/{name}.parquet", os.path.join(out, f"{name}.parquet"))
    return out


def test_normalization_is_one_projection_over_the_scan(spark, sf001):
    tables = _split_tables(spark, sf001)
    inputs = EmployeeInputs.load(spark, tables)
    plan = _plan(inputs.normalized())
    assert "Exchange" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert plan.count("FileScan") == 1


def test_rules_as_data_match_column_expressions(spark, odd):
    from pyspark.sql import functions as F

    from cleangate.operators.normalize import normalize_cell_values, rules_table
    from cleangate.operators.profile import unpivot_cells
    from cleangate.plans.inputs import REVISED_RULE_SET, SHIPPED_RULE_SET

    for rule_set in (SHIPPED_RULE_SET, REVISED_RULE_SET):
        inputs = EmployeeInputs.load(spark, odd, rule_set)
        ruled = {r.column: r for r in inputs.rules.applied_to(inputs.columns)}
        cells = unpivot_cells(
            inputs.raw,
            inputs.columns,
            extra={"expected": lambda c: ruled[c].expression(inputs.policy) if c in ruled else F.lit(None).cast("string")},
        ).distinct()
        got = normalize_cell_values(cells, rules_table(spark, inputs.rules, inputs.columns, inputs.policy), inputs.policy)
        assert got.where(~F.col("normalized").eqNullSafe(F.col("expected"))).count() == 0
        assert got.count() == cells.count()
