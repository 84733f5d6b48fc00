"""The single-shuffle salted split equals a brute-force version at every slice size."""

from hypothesis import HealthCheck, given, settings

from qualitygate.operators.duplicates import repeated_keys_semi_join
from qualitygate.operators.salted_split import SaltedSplit
from test_split_properties import ROWS, brute_force_split


def sides(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_split_equals_brute_force_with_and_without_hot_keys(spark):
    # Made-up rows: one hot id with many versions and copies, a NULL-id group, cold ids.
    rows = [("hot", f"v{i % 40}") for i in range(400)] + [(None, "a"), (None, "b"), ("1", "x"), ("2", "y"), ("2", "z")]
    df = spark.createDataFrame(rows, "id string, v string")
    unique, duplicate = brute_force_split(rows)
    plain = sorted([(*r, "unique") for r in unique] + [(*r, "duplicate") for r in duplicate], key=repr)
    for share, per_slice in ((0.5, 100), (0.01, 7), (0.0, 1)):
        salted = SaltedSplit(df, ["id"], hot_share=share, rows_per_slice=per_slice)
        assert sides(salted.sides(), ["id", "v", "side"]) == plain
        assert salted.unique().count() == sum(1 for r in plain if r[2] == "unique")


def test_numbering_on_the_salted_split(spark):
    from pyspark.sql import functions as F

    rows = [("hot", f"v{i:04d}") for i in range(300)] + [("k", "a"), ("k", "b"), (None, "x"), (None, "y")]
    df = spark.createDataFrame(rows, "id string, v string")
    numbered = SaltedSplit(df, ["id"], hot_share=0.1, rows_per_slice=50).numbered()
    stats = numbered.groupBy("id").agg(F.count("*").alias("n"), F.max("rn").alias("mx"), F.countDistinct("rn").alias("nd"))
    for r in stats.collect():
        assert r["n"] == r["mx"] == r["nd"]
    assert {r["id"]: r["v"] for r in numbered.where("rn = 1").collect()} == {"hot": "v0000", "k": "a", None: "x"}


def test_composite_key_with_null_parts(spark):
    rows = [(1, None, "a"), (1, None, "b"), (None, 2, "c"), (1, 2, "d"), (1, 2, "e"), (3, 4, "f"), (3, 4, "f")]
    df = spark.createDataFrame(rows, "k1 int, k2 int, v string")
    got = sorted((r["v"], r["side"]) for r in SaltedSplit(df, ["k1", "k2"], hot_share=0.2, rows_per_slice=1).sides().collect())
    assert got == [("a", "duplicate"), ("b", "duplicate"), ("c", "unique"), ("d", "duplicate"), ("e", "duplicate"), ("f", "unique")]


def test_records_and_slice_statistics_share_one_exchange(spark):
    df = spark.createDataFrame([(str(i % 7), str(i)) for i in range(200)], "id string, v string")
    out = SaltedSplit(df, ["id"]).sides()
    out.collect()
    final = out._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "Python" not in final
    # One exchange moves the records; the other exchange only counts rows per key hash.
    assert final.count("REPARTITION_BY_COL") == 1
    record_exchanges = [line for line in final.splitlines() if "Exchange hashpartitioning" in line and "__qg_salt" in line]
    assert len(record_exchanges) == 1


def test_only_hot_keys_are_joined(spark):
    df = spark.createDataFrame([(str(i % 7), str(i)) for i in range(200)], "id string, v string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = SaltedSplit(df, ["id"]).sides()._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_salted_split_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "id string, a string, b string")
    out = SaltedSplit(df, ["id"], hot_share=0.05, rows_per_slice=2).sides().collect()
    unique = {(r["id"], r["a"], r["b"]) for r in out if r["side"] == "unique"}
    duplicate = {(r["id"], r["a"], r["b"]) for r in out if r["side"] == "duplicate"}
    assert len(out) == len(unique) + len(duplicate)
    assert (unique, duplicate) == brute_force_split(rows)


def test_zero_and_negative_zero_are_one_key(spark):
    df = spark.createDataFrame([(0.0, "a"), (-0.0, "b"), (1.0, "a")], "id double, name string")
    found = sides(SaltedSplit(df, ["id"]).sides(), ["name", "side"])
    assert found == [("a", "duplicate"), ("a", "unique"), ("b", "duplicate")]


def test_telling_sides_apart_numbers_no_records(spark):
    df = spark.createDataFrame([(str(i % 7), str(i)) for i in range(50)], "id string, v string")
    plan = SaltedSplit(df, ["id"]).sides()._jdf.queryExecution().optimizedPlan().toString()
    assert "row_number" not in plan


def test_first_and_surplus_records_share_one_exchange(spark):
    df = spark.createDataFrame([(str(i % 7), str(i)) for i in range(50)] + [("k", "a"), (None, "b")], "id string, v string")
    split = SaltedSplit(df, ["id"])
    out = repeated_keys_semi_join(split.first_per_key(), split.surplus(), ["id"])
    assert sides(out, ["id", "v"]) == [(str(i), str(min(range(i, 50, 7), key=str))) for i in range(7)]
    final = out._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    moved = [line for line in final.splitlines() if "REPARTITION_BY_COL" in line and "ReusedExchange" not in line]
    assert len({line.split("plan_id=")[1] for line in moved}) == 1
