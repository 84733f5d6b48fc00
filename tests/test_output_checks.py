"""Checks of written outputs count every missing, surplus or changed record, and move digests only."""

from qualitygate.plans.run_queries import uncovered, unmatched

SCHEMA = "id string, department string"


def _violations(df):
    # Records go into digests before they are moved.
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(digest" in plan and "Exchange hashpartitioning(id" not in plan
    return df.first()["violations"]


def test_unmatched_counts_repeated_rows(spark):
    left = spark.createDataFrame([("1", "a"), ("1", "a"), ("2", None), (None, "2")], SCHEMA)
    right = spark.createDataFrame([("1", "a"), ("2", None), ("3", "")], SCHEMA)
    assert _violations(unmatched(left, right, ["id", "department"])) == 3
    assert _violations(unmatched(left, left, ["id", "department"])) == 0


def test_uncovered_tells_empty_from_missing_partition_values(spark):
    records = spark.createDataFrame([("1", ""), ("1", None), ("1", None), ("2", "a"), ("2", "a")], SCHEMA)
    sides = spark.createDataFrame([("1", None), ("1", None), ("2", "a")], SCHEMA)
    assert _violations(uncovered(sides, records, ["id", "department"], "department")) == 0
    assert _violations(uncovered(sides.limit(0), records, ["id", "department"], "department")) == 3
    assert _violations(uncovered(sides.unionAll(sides), records, ["id", "department"], "department")) == 3
