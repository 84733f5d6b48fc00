"""Whole runs on small built inputs: outputs, overwrite scopes, catalog tables, multi-target runs."""

import os
import tempfile

import pytest

from qualitygate.plans.multi_run import check_paths, configuration_problems, run_targets, source_columns_table
from qualitygate.plans import quality_run
from qualitygate.plans.quality_run import DUPLICATE, NON_DUPLICATE, OUTPUTS, STATUS, run_quality
from qualitygate.sources.parquet import register_external_table, with_folder_values
from qualitygate.spec import RuleSet, RuleSetError, Target

ROWS = [
    ("1", "Ann", "Sales"),
    ("1", "Ann", "Sales"),
    ("2", "Bob", ""),
    ("3", "Cy", "HR"),
    ("3", "Cyd", "HR"),
    ("4", None, "Sales"),
    (None, "Nil", "HR"),
    (None, "Nix", "HR"),
]
SCHEMA = "id string, name string, department string"


@pytest.fixture()
def root():
    return tempfile.mkdtemp(prefix="qg-run-")


@pytest.fixture(scope="module")
def records(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def run(spark, df, root, day="2026-07-01", **kw):
    return run_quality(
        spark, df, table_name="t", keys=["id"], rule_set=RuleSet.uniform("t", ["id", "name", "department"]),
        out_root=root, partition_columns=["currentDate", "department"], run_date=day, **kw
    )


def test_three_outputs_partitioned_and_read_back(spark, records, root):
    result = run(spark, records, root)
    status = result.read(spark, STATUS).collect()
    assert sorted(r["id"] or "" for r in status) == ["", "1", "2", "4"]
    dup = result.read(spark, DUPLICATE).collect()
    assert sorted((r["id"] or "", r["name"]) for r in dup) == [("", "Nix"), ("3", "Cy"), ("3", "Cyd")]
    assert result.read(spark, NON_DUPLICATE).count() == len(status)
    # Empty department reads back as NULL; partition folders name run date, then department.
    assert any(r["department"] is None and r["id"] == "2" for r in status)
    assert os.path.isdir(os.path.join(root, "status", "currentDate=20260701"))
    assert {r["currentDate"] for r in status} == {"20260701"}
    bob = [r for r in status if r["id"] == "2"][0]
    assert bob["department_isValid"] == "No" and bob["department_invalidStatus"] == ["isNotBlank"]


def test_static_overwrite_replaces_and_dynamic_keeps_other_dates(spark, records, root):
    run(spark, records, root, day="2026-07-01")
    run(spark, records.where("id = '1'"), root, day="2026-07-02")
    assert {r[0] for r in spark.read.parquet(os.path.join(root, "status")).select("currentDate").distinct().collect()} == {20260702}
    run(spark, records, root, day="2026-07-01", overwrite="dynamic")
    run(spark, records, root, day="2026-07-01", overwrite="dynamic")
    result = run(spark, records.where("id = '1'"), root, day="2026-07-03", overwrite="dynamic")
    dates = sorted(r["currentDate"] for r in result.read(spark, STATUS).select("currentDate").distinct().collect())
    assert dates == ["20260701", "20260702", "20260703"]
    counts = {r["currentDate"]: r["count"] for r in result.read(spark, STATUS).groupBy("currentDate").count().collect()}
    assert counts["20260701"] == 4 and counts["20260703"] == 1


def test_rerun_leaves_same_outputs(spark, records, root):
    first = sorted(map(tuple, run(spark, records, root).read(spark, STATUS).collect()), key=repr)
    second = sorted(map(tuple, run(spark, records, root).read(spark, STATUS).collect()), key=repr)
    assert first == second


def test_empty_duplicates_written_by_default_or_skipped(spark, root):
    df = spark.createDataFrame([("1", "a", "x")], SCHEMA)
    result = run(spark, df, root)
    assert result.written[DUPLICATE] and result.read(spark, DUPLICATE).count() == 0
    other = tempfile.mkdtemp(prefix="qg-run-")
    skipped = run(spark, df, other, skip_empty_duplicates=True)
    assert skipped.written[DUPLICATE] is False


def test_bad_rule_set_fails_before_writing(spark, records, root):
    with pytest.raises(RuleSetError):
        run_quality(spark, records, table_name="t", keys=["id"], rule_set=RuleSet.uniform("t", ["id", "salary"]),
                    out_root=root, partition_columns=["currentDate"], run_date="2026-07-01")
    assert not os.path.exists(os.path.join(root, "status"))


def test_external_table_sees_every_partition_and_drop_keeps_files(spark, records, root):
    result = run(spark, records, root)
    schema = result.schemas[STATUS]
    table = register_external_table(spark, "qg_status_test", result.path(STATUS), schema, ["currentDate", "department"])
    assert table.count() == 4
    again = register_external_table(spark, "qg_status_test", result.path(STATUS), schema, ["currentDate", "department"])
    assert again.count() == 4
    spark.sql("DROP TABLE qg_status_test")
    assert result.read(spark, STATUS).count() == 4


def test_external_registration_never_replaces_a_managed_table(spark, records, root):
    result = run(spark, records, root)
    spark.range(3).write.mode("overwrite").saveAsTable("qg_managed_test")
    with pytest.raises(ValueError):
        register_external_table(spark, "qg_managed_test", result.path(STATUS), result.schemas[STATUS], ["currentDate"])
    assert spark.table("qg_managed_test").count() == 3
    spark.sql("DROP TABLE qg_managed_test")


def test_multi_target_run_stops_at_first_failure(spark, records, root):
    targets = [
        Target("a", "src", ("id",), ("currentDate",), 1),
        Target("b", "src", ("id",), ("currentDate",), 2),
        Target("c", "src", ("id",), ("currentDate",), 3),
    ]
    rule_sets = {n: RuleSet.uniform(n, ["id", "name"]) for n in "abc"}
    report, written = run_targets(
        spark, targets, rule_sets, {"b": ["unknown_rule name isBogus"]}, lambda name: records, root, "2026-07-01"
    )
    rows = {r["table_name"]: r for r in report.collect()}
    assert rows["a"]["outcome"] == "completed" and rows["a"]["unique_rows"] + rows["a"]["duplicate_rows"] == 7
    assert rows["b"]["outcome"] == "failed" and "isBogus" in rows["b"]["error"]
    assert rows["c"]["outcome"] == "skipped" and rows["c"]["unique_rows"] is None
    assert {r["table_name"] for r in written.collect()} == {"a"}
    assert not os.path.exists(os.path.join(root, "b"))
    assert os.path.isdir(os.path.join(root, "run_report"))


def test_runtime_error_fails_target_and_report_is_written(spark, records, root):
    targets = [Target("a", "missing", ("id",), ("currentDate",), 1), Target("b", "src", ("id",), ("currentDate",), 2)]
    rule_sets = {n: RuleSet.uniform(n, ["id", "name"]) for n in "ab"}

    def load(name):
        if name == "missing":
            raise FileNotFoundError("no source table named missing")
        return records

    report, written = run_targets(spark, targets, rule_sets, {}, load, root, "2026-07-01")
    rows = {r["table_name"]: r for r in report.collect()}
    assert rows["a"]["outcome"] == "failed" and "missing" in rows["a"]["error"]
    assert rows["b"]["outcome"] == "skipped"
    assert written.count() == 0
    with pytest.raises(FileNotFoundError):
        run_targets(spark, targets, rule_sets, {}, load, tempfile.mkdtemp(prefix="qg-run-"), "2026-07-01", on_error="raise")


def test_colliding_output_paths_rejected():
    with pytest.raises(ValueError):
        check_paths({"a": "/x/out", "b": "/x/out/status"})
    check_paths({"a": "/x/out1", "b": "/x/out2"})


def test_configuration_problems(spark):
    targets = spark.createDataFrame(
        [("t1", "src"), ("t2", "src"), ("t3", "src")], "table_name string, source_table string"
    )
    spec = spark.createDataFrame(
        [
            ("t1", "id", ["isNotNull"], True),
            ("t1", "manager", ["isKnown"], False),
            ("t2", "id", ["isNotNull", "isValidThing"], True),
            ("t2", "name", [], True),
            ("t2", "zip", ["isNotNull"], True),
        ],
        "table_name string, field_name string, validation_rules array<string>, flag boolean",
    )
    cols = source_columns_table(spark, {"src": ["id", "name"]})
    got = sorted((r["table_name"], r["field_name"] or "", r["rule_name"] or "", r["problem"])
                 for r in configuration_problems(targets, spec, cols).collect())
    assert got == [
        ("t2", "id", "isValidThing", "unknown_rule"),
        ("t2", "name", "", "empty_rules"),
        ("t2", "zip", "", "missing_column"),
        ("t3", "", "", "no_rule_set"),
    ]


def test_nothing_stays_cached(spark, records, root):
    result = run(spark, records, root, keep_status=True)
    assert {r["department"] for r in result.plan.status.collect()} == {"Sales", "", "HR"}
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_non_duplicate_records_are_not_shuffled_again(spark, records, root, monkeypatch):
    plans, write = {}, quality_run.write_partitioned

    def noted(df, path, *args, **options):
        plans[os.path.basename(path)] = df._jdf.queryExecution().executedPlan().toString()
        write(df, path, *args, **options)

    monkeypatch.setattr(quality_run, "write_partitioned", noted)
    result = run(spark, records, root)
    assert "Exchange" in plans["status"] and "Exchange" not in plans["non_duplicate"]
    names = result.read(spark, "non_duplicate").columns
    assert sorted(map(str, result.read(spark, "status").select(*names).collect())) == sorted(map(str, result.read(spark, "non_duplicate").collect()))


def test_only_records_are_shuffled_for_the_status_output(spark, records, root, monkeypatch):
    plans, write = {}, quality_run.write_partitioned

    def noted(df, path, *args, **options):
        plans[os.path.basename(path)] = df._jdf.queryExecution().optimizedPlan().toString()
        write(df, path, *args, **options)

    monkeypatch.setattr(quality_run, "write_partitioned", noted)
    run(spark, records, root)
    above, below = plans["status"].split("RebalancePartitions")
    assert "name_isValid" in above and "name_isValid" not in below


def test_verdicts_are_added_to_sorted_records(spark, records, root, monkeypatch):
    plans, write = {}, quality_run.write_partitioned

    def noted(df, path, parts, **options):
        # The plan of a write into a table with the same partitions.
        ready = with_folder_values(df, parts).select(*[c for c in df.columns if c not in parts], *parts)
        spark.createDataFrame([], ready.schema).write.partitionBy(*parts).saveAsTable("qg_sorted_test", mode="overwrite")
        ready.createOrReplaceTempView("qg_sorted_rows")
        plan = spark.sql("EXPLAIN EXTENDED INSERT INTO qg_sorted_test SELECT * FROM qg_sorted_rows").first()[0]
        plans[os.path.basename(path)] = plan.split("== Optimized Logical Plan ==")[1].split("InMemoryRelation")[0]
        write(df, path, parts, **options)

    monkeypatch.setattr(quality_run, "write_partitioned", noted)
    run(spark, records, root)
    spark.sql("DROP TABLE qg_sorted_test")
    above, below = plans["status"].split("Sort [")
    assert "name_isValid" in above.split("WriteFiles")[1] and "name_isValid" not in below


def test_a_run_counts_the_rows_that_it_writes(spark, records, root):
    result = run(spark, records, root)
    status = result.read(spark, STATUS)
    invalid = status.where(" OR ".join(f"{c} = 'No'" for c in status.columns if c.endswith("_isValid"))).count()
    assert result.counts == {name: result.read(spark, name).count() for name in OUTPUTS} | {"invalid": invalid}
    assert run(spark, records.limit(0), f"{root}-empty").counts == dict.fromkeys([*OUTPUTS, "invalid"], 0)
