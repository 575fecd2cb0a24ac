"""Rules run once per different value, and shuffles carry no more than they need."""
from cleangate.plans import approx, quality
from cleangate.plans.inputs import SHIPPED_RULE_SET, EmployeeInputs
from cleangate.rules import EMPLOYEE_COLUMNS, Policy, RuleSet
from cleangate.sources.tables import read_table
from cleangate.streaming import jobs
from cleangate.streaming.sources import table_stream


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def _below_value_counts(plan):
    """The part of a plan that runs for every cell, before equal values are counted."""
    assert "Aggregate [column_name" in plan
    return plan[plan.rindex("Aggregate [column_name") :].split("\n", 1)[1]


def _batch_plans(spark, tables, monkeypatch, job, state_dir):
    plans = []
    write = jobs.write_batch

    def record(df, *args):
        plans.append(_plan(df))
        write(df, *args)

    monkeypatch.setattr(jobs, "write_batch", record)
    rules = RuleSet.from_table(read_table(spark, tables, "column_rules"), SHIPPED_RULE_SET)
    policy = Policy.from_table(read_table(spark, tables, "token_lists"))
    job(table_stream(spark, tables, "raw_employees"), rules, policy, str(state_dir))
    return plans


def test_distinct_estimates_run_rules_after_counting_values(spark, sf0001):
    plan = _plan(approx.approx_distinct_per_column(spark, sf0001))
    assert "regexp_replace" in plan
    assert "regexp_replace" not in _below_value_counts(plan)


def test_streamed_error_counts_run_rules_after_counting_values(spark, sf0001, monkeypatch, tmp_path):
    for plan in _batch_plans(spark, sf0001, monkeypatch, jobs.running_error_counts, tmp_path):
        assert "regexp_replace" in plan
        assert "regexp_replace" not in _below_value_counts(plan)


def test_streamed_gate_keeps_rules_out_of_the_aggregate(spark, sf0001, monkeypatch, tmp_path):
    for plan in _batch_plans(spark, sf0001, monkeypatch, jobs.staged_gate, tmp_path):
        aggregates = [line for line in plan.splitlines() if "Aggregate [" in line]
        assert aggregates and not any("regexp_replace" in line for line in aggregates)


def test_merged_records_keep_rules_out_of_the_aggregate(spark, sf0001):
    plan = _plan(quality.cleaning_created_duplicates(spark, sf0001))
    aggregates = [line for line in plan.splitlines() if "Aggregate [" in line]
    assert aggregates and not any("regexp_replace" in line for line in aggregates)


def test_repeated_records_are_equal_in_every_column(spark, tmp_path, sf0001):
    """NULLs count as equal, and the same value in another column is a difference."""
    for name in ("column_rules", "token_lists"):
        read_table(spark, sf0001, name).write.parquet(str(tmp_path / f"{name}.parquet"))
    rest = [None] * (len(EMPLOYEE_COLUMNS) - 2)
    rows = [(1, 1, "a", None, *rest)] * 3 + [(1, 1, None, "a", *rest), (1, 2, "a", None, *rest)]
    schema = "file_id bigint, line_no bigint, " + ", ".join(f"{c} string" for c in EMPLOYEE_COLUMNS)
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "raw_employees.parquet"))
    found = quality.exact_repeated_records(spark, str(tmp_path))
    assert [tuple(r) for r in found.collect()] == [(1, 1, 3)]
    grouped = [line for line in _plan(found).splitlines() if "Aggregate [" in line]
    assert grouped and not any(c in line for line in grouped for c in EMPLOYEE_COLUMNS)


def test_file_verdicts_take_one_profile(spark, sf0001):
    plan = _plan(quality.file_gate_verdicts(EmployeeInputs.load(spark, sf0001)))
    assert len([line for line in plan.splitlines() if "- Join " in line]) == 1
