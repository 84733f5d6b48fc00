"""Copy removal and the duplicate split on small built inputs, including odd keys."""

import pytest
from pyspark.sql import functions as F

from qualitygate.operators import duplicates as D
from qualitygate.operators.salted_split import SaltedSplit

KEY_GROUPS = [
    ("1", "a"),
    ("2", "a"),
    ("2", "a"),
    ("3", "a"),
    ("3", "b"),
    ("4", "a"),
    ("4", "a"),
    ("4", "b"),
    (" 1", "z"),
    ("NO_VALUE", "a"),
    ("NO_VALUE", "b"),
    (None, "a"),
    (None, "b"),
    (None, "c"),
]


@pytest.fixture(scope="module")
def groups(spark):
    return spark.createDataFrame(KEY_GROUPS, "id string, payload string")


def srt(rows):
    return sorted(rows, key=lambda t: tuple((x is None, "" if x is None else str(x)) for x in t))


def sides(df):
    return srt((r["id"], r["payload"], r["side"]) for r in df.collect())


def test_key_groups_split(groups):
    out = sides(SaltedSplit(groups, ["id"]).sides())
    unique = srt((i, p) for i, p, s in out if s == "unique")
    dup = srt((i, p) for i, p, s in out if s == "duplicate")
    assert unique == srt([("1", "a"), ("2", "a"), (" 1", "z"), (None, "a")])
    assert dup == srt([("3", "a"), ("3", "b"), ("4", "a"), ("4", "b"), ("NO_VALUE", "a"), ("NO_VALUE", "b"),
                          (None, "b"), (None, "c")])


def test_forced_hot_path_gives_same_split(groups):
    assert sides(SaltedSplit(groups, ["id"], hot_share=0.0).sides()) == sides(SaltedSplit(groups, ["id"], hot_share=1.0).sides())


def test_result_independent_of_partitioning(groups):
    assert sides(SaltedSplit(groups.repartition(7), ["id"]).sides()) == sides(SaltedSplit(groups.coalesce(1), ["id"]).sides())


def test_join_forms_equal_split(groups):
    whole = SaltedSplit(groups, ["id"])
    first, surplus = whole.first_per_key(), whole.surplus()
    anti = srt(tuple(r) for r in D.unique_keys_anti_join(first, surplus, ["id"]).collect())
    union = srt(tuple(r) for r in D.duplicate_groups_union(surplus, D.repeated_keys_semi_join(first, surplus, ["id"])).collect())
    split = sides(whole.sides())
    assert anti == srt((i, p) for i, p, s in split if s == "unique")
    assert union == srt((i, p) for i, p, s in split if s == "duplicate")
    assert first.count() == 6 + 1  # six non-NULL ids plus the NULL group


def test_surplus_count(groups):
    r = SaltedSplit(groups, ["id"]).surplus_count().first()
    assert r["surplus_rows"] == 5 and r["any_repeats"] is True


@pytest.fixture
def separate_partitions(spark):
    """Keeps small partitions apart, so that small inputs are cut like large ones."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def test_numbering_follows_field_order_for_keys_of_any_size(spark, separate_partitions):
    rows = [("hot", f"v{i:04d}") for i in range(500)] + [("k", "b"), ("k", "a"), ("k", None), (None, "y"), (None, "x")]
    d = spark.createDataFrame(rows, "id string, v string").repartition(5)
    parts = d.repartitionByRange("id", "v").withColumn("part", F.spark_partition_id()).where("id = 'hot'")
    assert parts.select("part").distinct().count() > 1
    numbered = D.number_records(d, ["id"], ["id", "v"]).collect()
    expected = {("hot", f"v{i:04d}"): i + 1 for i in range(500)}
    expected |= {("k", None): 1, ("k", "a"): 2, ("k", "b"): 3, (None, "x"): 1, (None, "y"): 2}
    assert len(numbered) == len(rows) and {(r["id"], r["v"]): r["rn"] for r in numbered} == expected


def test_empty_input_keeps_schema(spark):
    d = spark.createDataFrame([], "id string, payload string")
    out = SaltedSplit(d, ["id"]).sides()
    assert out.columns == ["id", "payload", "side"] and out.count() == 0


def test_key_not_first_and_helper_name_collisions(spark):
    rows = [("a", "1", 1), ("b", "1", 2), ("c", "2", 3)]
    d = spark.createDataFrame(rows, "row_number string, id string, _versions int")
    out = SaltedSplit(d, ["id"]).sides()
    assert out.columns == ["row_number", "id", "_versions", "side"]
    assert srt((r["id"], r["side"]) for r in out.collect()) == [("1", "duplicate"), ("1", "duplicate"), ("2", "unique")]


def test_composite_key_is_null_when_any_part_is(spark):
    rows = [(1, None, "a"), (1, None, "b"), (None, 2, "c"), (1, 2, "d"), (1, 2, "e"), (3, 4, "f")]
    d = spark.createDataFrame(rows, "k1 int, k2 int, v string")
    out = sorted((r["v"], r["side"]) for r in SaltedSplit(d, ["k1", "k2"]).sides().collect())
    # NULL-key group {a, b, c}: exactly one unique (the smallest record); (1, 2) repeats; (3, 4) unique.
    assert out == [("a", "duplicate"), ("b", "duplicate"), ("c", "unique"), ("d", "duplicate"), ("e", "duplicate"), ("f", "unique")]


def test_distinct_collapses_exact_copies_only(spark):
    rows = [("1", "a"), ("1", "a"), ("1", "a "), (None, None), (None, None)]
    d = D.distinct_records(spark.createDataFrame(rows, "id string, v string"))
    assert d.count() == 3


def test_split_plan_runs_no_python(groups):
    plan = SaltedSplit(groups, ["id"]).sides()._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
