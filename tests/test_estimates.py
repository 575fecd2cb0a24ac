"""Approximate, sampled and learned reports against brute-force answers.

Each test recomputes the exact answer in plain Python from collected rows of
the small tables and checks the report against the bound it promises.
"""

import math
import unicodedata
from collections import Counter, defaultdict

import pytest

from cleangate.plans import approx, files, quality, values
from cleangate.plans.inputs import EmployeeInputs
from cleangate.rules import EMPLOYEE_COLUMNS


@pytest.fixture(scope="module", params=["sf001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def _normalized_rows(spark, tables_dir, keep=("file_id", "line_no")):
    return EmployeeInputs.load(spark, tables_dir).normalized(keep=keep).collect()


def test_approx_distinct_within_five_percent(spark, tables):
    exact = {r["column_name"]: r for r in values.distinct_values_per_column(spark, tables).collect()}
    for r in approx.approx_distinct_per_column(spark, tables).collect():
        e = exact[r["column_name"]]
        assert abs(r["raw_distinct_approx"] - e["raw_distinct"]) <= 0.05 * e["raw_distinct"]
        assert abs(r["normalized_distinct_approx"] - e["normalized_distinct"]) <= 0.05 * e["normalized_distinct"]


def test_approx_file_duplicates_within_five_percent(spark, tables):
    exact = {r["file_id"]: r for r in quality.cleaning_created_duplicates(spark, tables).collect()}
    got = approx.approx_file_duplicates(spark, tables).collect()
    assert {r["file_id"] for r in got} == set(exact)
    for r in got:
        e = exact[r["file_id"]]
        assert r["rows"] == e["rows"]
        assert abs(r["distinct_rows_approx"] - e["distinct_normalized"]) <= 0.05 * e["distinct_normalized"]


def test_approx_age_quantiles_rank_error(spark, tables):
    ages = defaultdict(list)
    for r in _normalized_rows(spark, tables):
        if r["City"] != "ERROR" and r["Age"] != "ERROR":
            ages[r["City"]].append(int(r["Age"]))
    got = approx.approx_age_quantiles(spark, tables).collect()
    assert {r["City"] for r in got} == set(ages)
    for r in got:
        sorted_ages = sorted(ages[r["City"]])
        n = len(sorted_ages)
        assert r["employees"] == n
        slack = math.ceil(0.01 * n)
        for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            target = math.ceil(q * n)
            allowed = {sorted_ages[k - 1] for k in range(max(1, target - slack), min(n, target + slack) + 1)}
            assert r[name] in allowed, (r["City"], name, r[name])


def test_heavy_hitters_recall_and_precision(spark, tables):
    rows = _normalized_rows(spark, tables)
    n = len(rows)
    got = {(r["column_name"], r["value"]): r["cells_approx"] for r in values_heavy(spark, tables)}
    for c in EMPLOYEE_COLUMNS:
        counts = Counter(r[c] for r in rows)
        for v, k in counts.items():
            if k >= 0.01 * n:
                assert (c, v) in got
            if k < 0.009 * n:
                assert (c, v) not in got
            if (c, v) in got:
                assert abs(got[(c, v)] - k) <= 0.001 * n


def values_heavy(spark, tables):
    return approx.heavy_hitter_values(spark, tables).collect()


def test_seen_before_rows_never_misses(spark, tables):
    order = {
        r["file_id"]: (r["delivered_at"], r["file_id"])
        for r in spark.read.parquet(f"{tables}/landing_files.parquet").collect()
    }
    per_file = defaultdict(set)
    for r in _normalized_rows(spark, tables, keep=("file_id",)):
        per_file[r["file_id"]].add(tuple(r[c] for c in EMPLOYEE_COLUMNS))
    got = {r["file_id"]: r for r in files.seen_before_rows(spark, tables).collect()}
    assert set(got) == set(per_file)
    for f, rows in per_file.items():
        earlier = set()
        for g, other in per_file.items():
            if g != f and g in order and f in order and order[g] < order[f]:
                earlier |= other
        s = len(rows & earlier)
        assert got[f]["distinct_rows"] == len(rows)
        assert s <= got[f]["seen_rows_approx"] <= s + 0.01 * (len(rows) - s)


def _loose(v):
    d = unicodedata.normalize("NFD", v)
    d = "".join(ch for ch in d if not ("̀" <= ch <= "ͯ"))
    return "".join(ch for ch in d.lower() if not ch.isspace())


def _levenshtein(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]
