"""Streaming jobs over made-up landing files: resume after a stop, late copies, order within a batch."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import types as T

from qualitygate.spec import RuleSet
from qualitygate.streaming import pipelines as P

SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("src_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("extract_date", T.DateType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)
FIELDS = ["id", "name"]


def ts(day, hour=0):
    return dt.datetime(2026, 1, day, hour, tzinfo=dt.timezone.utc)


def land(spark, path, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(path)


# Made-up landed lines: two deliveries of f1 (the second within the same batch), a copy of
# record ("1", "A") in a later file, and a conflict for id "2".
WEEK1 = [
    ("1", "A", "f1", 2, dt.date(2026, 1, 1), ts(1, 5)),
    ("2", "B", "f1", 3, dt.date(2026, 1, 1), ts(1, 5)),
    ("1", "A", "f1", 2, dt.date(2026, 1, 1), ts(1, 3)),
]
WEEK2 = [
    ("1", "A", "f2", 2, dt.date(2026, 1, 8), ts(8, 1)),
    ("2", "B2", "f2", 3, dt.date(2026, 1, 8), ts(8, 1)),
    (None, "N", "f2", 4, dt.date(2026, 1, 8), ts(8, 1)),
]


def test_exact_copy_drop_resumes_and_keeps_earliest_line(spark):
    landing, out = tempfile.mkdtemp(prefix="qg-land-"), tempfile.mkdtemp(prefix="qg-out-")
    land(spark, landing, WEEK1)
    first = P.exact_copy_drop(spark, landing, SCHEMA, FIELDS, out)
    assert sorted((r["id"], r["name"], r["landed_at"].hour) for r in first.collect()) == [("1", "A", 3), ("2", "B", 5)]
    land(spark, landing, WEEK2)
    second = P.exact_copy_drop(spark, landing, SCHEMA, FIELDS, out)
    got = sorted(((r["id"] or ""), r["name"], r["src_file"]) for r in second.collect())
    assert got == [("", "N", "f2"), ("1", "A", "f1"), ("2", "B", "f1"), ("2", "B2", "f2")]


def test_replay_filter_emits_each_line_once(spark):
    landing, out = tempfile.mkdtemp(prefix="qg-land-"), tempfile.mkdtemp(prefix="qg-out-")
    land(spark, landing, WEEK1)
    P.replay_filter(spark, landing, SCHEMA, out)
    land(spark, landing, WEEK2 + [("1", "A", "f1", 2, dt.date(2026, 1, 1), ts(9, 1))])
    lines = P.replay_filter(spark, landing, SCHEMA, out).collect()
    got = sorted((r["src_file"], r["line_no"], r["landed_at"].day, r["landed_at"].hour) for r in lines)
    assert got == [("f1", 2, 1, 3), ("f1", 3, 1, 5), ("f2", 2, 8, 1), ("f2", 3, 8, 1), ("f2", 4, 8, 1)]


def test_daily_counts_accept_late_rows_and_resume(spark):
    landing, out = tempfile.mkdtemp(prefix="qg-land-"), tempfile.mkdtemp(prefix="qg-out-")
    rules = RuleSet.uniform("t", ["id", "name"])
    land(spark, landing, WEEK1)
    P.daily_quality_counts(spark, landing, SCHEMA, rules, out)
    late = [("9", "BLANK", "f0", 2, dt.date(2026, 1, 1), ts(20, 0))]
    land(spark, landing, WEEK2 + late)
    got = {r["extract_date"].day: (r["lines"], r["invalid_lines"]) for r in
           P.daily_quality_counts(spark, landing, SCHEMA, rules, out).collect()}
    assert got == {1: (4, 1), 8: (3, 1)}


WEEK3 = [
    ("2", "B3", "f3", 2, dt.date(2026, 1, 9), ts(9, 2)),
    ("3", "C2", "f3", 3, dt.date(2026, 1, 9), ts(9, 3)),
    ("3", "C1", "f3", 4, dt.date(2026, 1, 9), ts(9, 2)),
    (None, "M", "f3", 5, dt.date(2026, 1, 9), ts(9, 2)),
]
# After each week: unique and duplicate records, and alerts with the number of records.
AFTER = [
    ({("1", "A"), ("2", "B")}, set(), set()),
    ({("1", "A"), (None, "N")}, {("2", "B"), ("2", "B2")}, {("2", 8, 1, 2)}),
    ({("1", "A"), (None, "M")}, {("2", "B"), ("2", "B2"), ("2", "B3"), ("3", "C1"), ("3", "C2"), (None, "N")}, {("2", 8, 1, 3), ("3", 9, 3, 2)}),
]


def test_all_outputs_are_current_after_each_batch_and_after_a_stop(spark, monkeypatch):
    landing, out = tempfile.mkdtemp(prefix="qg-land-"), tempfile.mkdtemp(prefix="qg-out-")

    def check(run, expected):
        written = spark.read.schema("id string, name string")
        status, duplicates = (written.parquet(f"{out}/{name}").select(*FIELDS).collect() for name in ("status", "duplicate"))
        alerts = {(r["id"], r["conflict_at"].day, r["conflict_at"].hour, r["versions"]) for r in run.conflict_alerts().collect()}
        assert ({tuple(r) for r in status}, {tuple(r) for r in duplicates}, alerts) == expected
        assert len(status) == len(expected[0]) and len(duplicates) == len(expected[1])

    for week, expected in zip([WEEK1, WEEK2, WEEK3], AFTER):
        land(spark, landing, week)
        run = P.RecordStream(spark, SCHEMA, FIELDS, ["id"], out, RuleSet.uniform("t", FIELDS), "20260701")
        if week is WEEK2:
            with monkeypatch.context() as m:
                # The batch stops after its records and key states are written, and is repeated.
                m.setattr(P, "write_partitioned", lambda *a, **k: 1 / 0)
                with pytest.raises(Exception):
                    run.run(landing)
        run.run(landing)
        check(run, expected)


def test_key_states_are_shuffled_once_with_new_records(spark, monkeypatch):
    landing, out = tempfile.mkdtemp(prefix="qg-land-"), tempfile.mkdtemp(prefix="qg-out-")
    plans, write = [], P.BatchSink.write

    def noted(sink, rows, batch_id):
        if sink.path.endswith(P.KEYS):
            plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return write(sink, rows, batch_id)

    monkeypatch.setattr(P.BatchSink, "write", noted)
    for week in (WEEK1, WEEK2):
        land(spark, landing, week)
        P.RecordStream(spark, SCHEMA, FIELDS, ["id"], out).run(landing)
    # One for the earliest times of each key, and one in which they, the records and earlier states meet.
    assert [plan.count("Exchange hashpartitioning") for plan in plans] == [2, 2]
