"""Estimates against exact answers computed by brute force in DuckDB."""

import math

from compare import duckdb_rows
from qualitygate.plans import estimate_queries as E

FIELDS = ["id", "name", "age", "salary", "department", "experience_years",
          "performance_rating", "location", "education", "bonus"]


def test_distinct_ids_per_department_within_5_percent(spark, sf01):
    got = {r["department"]: (r["distinct_ids"], r["row_count"]) for r in E.approx_distinct_keys(spark, sf01).collect()}
    _, exact = duckdb_rows(
        "SELECT department, count(DISTINCT id), count(*) FROM employee_feed GROUP BY department", sf01
    )
    assert len(got) == len(exact)
    for dept, ids, rows in exact:
        est, n = got[dept]
        assert n == rows
        if ids == 0:
            assert est == 0
        else:
            assert abs(est - ids) <= 0.05 * ids


def test_heavy_hitters_bounds(spark, sf01):
    got = {r["id"]: r["est_lines"] for r in E.approx_hot_keys(spark, sf01).collect()}
    _, exact = duckdb_rows("SELECT id, count(*) FROM employee_feed WHERE id IS NOT NULL GROUP BY id", sf01)
    _, total = duckdb_rows("SELECT count(*) FROM employee_feed", sf01)
    n = total[0][0]
    counts = dict(exact)
    for k, c in counts.items():
        if c >= 0.01 * n:
            assert k in got
        if c < 0.005 * n:
            assert k not in got
    for k, est in got.items():
        assert abs(est - counts[k]) <= 0.01 * counts[k]
    assert "0" in got


def test_heavy_hitters_small_counter_budget(spark):
    # Made-up keys: one hot key among many cold ones, with a tight counter budget.
    from qualitygate.operators.estimates import heavy_hitters

    rows = [("hot",)] * 3000 + [(f"k{i}",) for i in range(7000)] + [(None,)] * 50
    df = spark.createDataFrame(rows, "id string").repartition(4)
    got = {r["id"]: r["est_lines"] for r in heavy_hitters(df, "id", min_share=0.01, counters=500).collect()}
    assert set(got) == {"hot"}
    assert abs(got["hot"] - 3000) <= 0.01 * 3000


def test_length_quantiles_rank_bounds(spark, sf01):
    got = {r["field_name"]: r for r in E.approx_value_length_quantiles(spark, sf01).collect()}
    for f in FIELDS:
        _, rows = duckdb_rows(f"SELECT length({f}) FROM employee_feed WHERE {f} IS NOT NULL ORDER BY 1", sf01)
        lengths = [r[0] for r in rows]
        n = len(lengths)
        r = got[f]
        assert r["n"] == n
        assert r["max_length"] == max(lengths)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = r[name]
            lo = sum(1 for x in lengths if x < v)
            hi = sum(1 for x in lengths if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n, (f, name, v)


def test_sampled_invalid_share_close_to_exact(spark, sf01):
    from qualitygate.plans import sql_text as Q

    r = E.sampled_invalid_rate(spark, sf01).collect()[0]
    _, exact = duckdb_rows(
        f"SELECT avg(CASE WHEN {Q.any_invalid_sql(Q.EMPLOYEE_CHECKS)} THEN 1.0 ELSE 0.0 END), count(*) FROM employee_feed",
        sf01,
    )
    share, n = exact[0]
    p = max(0.01, min(1.0, 10000 / n))
    assert abs(r["sampled_rows"] - p * n) <= 5 * math.sqrt(n * p * (1 - p)) + 1
    assert abs(r["invalid_share"] - float(share)) <= 0.02


def test_distinct_records_per_date_within_3_percent(spark, sf01):
    got = {r["extract_date"]: r for r in E.approx_distinct_records(spark, sf01).collect()}
    cols = ", ".join(FIELDS)
    _, exact = duckdb_rows(
        f"SELECT extract_date, count(*), count(DISTINCT ({cols})), count(DISTINCT id) FROM employee_feed GROUP BY 1",
        sf01,
    )
    assert len(got) == len(exact)
    for d, rows, recs, ids in exact:
        r = got[d]
        assert r["row_count"] == rows
        assert abs(r["est_records"] - recs) <= 0.03 * recs
        assert abs(r["est_ids"] - ids) <= 0.03 * ids
