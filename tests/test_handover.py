"""Typed records, stewards' tasks and the counts of past days on small made-up rows."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from pyspark.sql import types as T

from qualitygate.operators.daily_counts import daily_run_counts
from qualitygate.operators.steward_queue import open_decisions, shared_out
from qualitygate.operators.typed_records import typed_records
from qualitygate.plans import handover_queries as H
from qualitygate.plans.common import EMPLOYEE_FIELDS
from qualitygate.spec import RuleSet

RULES = RuleSet.uniform("people", ["id", "name"])
LINE = "src_file string, line_no int, id string, name string, landed_at timestamp"


def at(day, hour=12):
    return dt.datetime(2026, 1, day, hour, tzinfo=dt.timezone.utc)


def test_numbers_and_unreadable_text(spark):
    kinds = {"n": T.IntegerType(), "d": T.DecimalType(3, 1)}
    texts = ["45", "45.0", "45.5", "5,164", "51,64", "3,5", " 7\t", "-0", "2147483648", "n/a", "", None, "1,2345", "٣"]
    rows = [(i, t, t) for i, t in enumerate(texts)]
    found = typed_records(spark.createDataFrame(rows, "i int, n string, d string"), kinds).orderBy("i").collect()
    assert [r.n for r in found] == [45, 45, None, 5164, None, None, 7, 0, None, None, None, None, None, None]
    tenths = ["45.0", "45.0", "45.5", None, None, "3.5", "7.0", "0.0", None, None, None, None, None, None]
    assert [r.d for r in found] == [t and Decimal(t) for t in tenths]
    assert found[0].unreadable_fields is None and found[11].unreadable_fields is None
    assert found[2].unreadable_fields == ["n"] and found[9].unreadable_fields == ["n", "d"]
    assert found[2]["__text"].n == "45.5"


def test_typed_and_quarantined_records_are_all_records(spark, sf001, tmp_path):
    typed = typed_records(H.clean_rows_extract(spark, sf001), H.EMPLOYEE_NUMBERS)
    for _ in range(2):
        H.write_typed(typed, str(tmp_path))
    kept, apart = (spark.read.parquet(f"{tmp_path}/{name}") for name in ("typed", "quarantine"))
    assert kept.count() + apart.count() == typed.count() and apart.count() > 0
    assert dict(kept.dtypes)["salary"] == "bigint" and dict(apart.dtypes)["salary"] == "string"


def test_a_key_turns_from_unique_to_conflicting(spark):
    rows = [
        ("a", 1, "1", "Ann", at(1)),
        ("a", 1, "1", "Ann", at(2)),
        ("a", 2, "2", " ", at(1, 23)),
        ("b", 1, "1", "Anne", at(4)),
        ("b", 2, None, "Bo", at(4)),
        ("b", 3, None, "Cy", at(5)),
    ]
    feed = spark.createDataFrame(rows, LINE)
    found = daily_run_counts(feed, ["id", "name"], ["id"], RULES).orderBy("run_date").collect()
    assert [tuple(r) for r in found] == [
        ("20260101", 2, 0, 1),
        ("20260102", 2, 0, 1),
        ("20260103", 2, 0, 1),
        ("20260104", 2, 2, 2),
        ("20260105", 2, 3, 2),
    ]
    assert daily_run_counts(feed.limit(0), ["id", "name"], ["id"], RULES).count() == 0


def test_reviews_settle_until_a_record_changes(spark):
    rows = [
        ("a", 1, "1", "Ann", at(1)),
        ("a", 2, "1", "Anne", at(3)),
        ("a", 3, "2", None, at(1)),
        ("a", 3, "2", None, at(9)),
        ("a", 4, "3", "Cy", at(1)),
        ("a", 5, "0", " ", at(1)),
        ("a", 6, None, "Di", at(1)),
        ("a", 7, "4", "BLANK", at(1)),
    ]
    reviews = spark.createDataFrame([("a", 1, at(2), "x"), ("a", 3, at(1), "y")], "src_file string, line_no int, reviewed_at timestamp, reviewer string")
    found = open_decisions(spark.createDataFrame(rows, LINE), reviews, ["id", "name"], RULES, ["0"]).collect()
    assert sorted((r.id, r.problem, r.fields) for r in found) == [("1", "conflict", ["name"]), ("4", "invalid", ["name"])]


def test_tasks_are_shared_evenly(spark):
    tasks = spark.range(1000).selectExpr("CAST(id AS string) AS id")
    people = spark.createDataFrame([("x",), ("y",), ("z",), ("x",), (None,)], "reviewer string")
    counts = Counter(r.reviewer for r in shared_out(tasks, people).collect())
    assert sorted(counts.values()) == [333, 333, 334] and set(counts) == {"x", "y", "z"}
    assert {r.reviewer for r in shared_out(tasks, people.limit(0)).collect()} == {None}


def test_queue_of_the_feed(spark, sf001):
    found = H.steward_queue_run(spark, sf001).collect()
    counts = Counter(r.reviewer for r in found)
    assert len({r.id for r in found}) == len(found) > 0 and max(counts.values()) - min(counts.values()) <= 1
    assert all(r.fields and set(r.fields) <= set(EMPLOYEE_FIELDS) for r in found)
