"""A run with an unreadable source reports it and keeps the outputs of earlier targets."""

import os

import pytest
from pyspark.errors import AnalysisException

from qualitygate.plans.multi_run import configured_run
from qualitygate.spec import RuleSetError


def test_a_missing_source_fails_its_own_target(spark, sf001, tmp_path):
    tables = tmp_path / "tables"
    tables.mkdir()
    targets = spark.read.parquet(f"{sf001}/check_target.parquet").orderBy("run_order").collect()
    first, second = [t for t in targets if t.table_name in ("employee", "payroll")][:2]
    for name in ("rule_spec", first.source_table):
        os.symlink(f"{sf001}/{name}.parquet", tables / f"{name}.parquet")
    spark.createDataFrame([first, second, second.asDict() | {"table_name": "later", "run_order": 99}], spark.read.parquet(f"{sf001}/check_target.parquet").schema).write.parquet(str(tables / "check_target.parquet"))
    report, _ = configured_run(spark, str(tables), str(tmp_path / "out"), "2026-07-01", on_error="report")
    outcomes = {r["table_name"]: r["outcome"] for r in report.collect()}
    assert outcomes == {first.table_name: "completed", second.table_name: "failed", "later": "skipped"}
    assert spark.read.parquet(str(tmp_path / "out" / first.table_name / "status")).count() > 0
    with pytest.raises(AnalysisException):
        configured_run(spark, str(tables), str(tmp_path / "again"), "2026-07-01")
    assert spark.read.parquet(str(tmp_path / "again" / "run_report")).count() == 3


def test_an_unusable_rule_set_is_raised_after_the_report(spark, sf001, tmp_path):
    with pytest.raises(RuleSetError):
        configured_run(spark, sf001, str(tmp_path / "out"), "2026-07-01")
    outcomes = [r["outcome"] for r in spark.read.parquet(str(tmp_path / "out" / "run_report")).collect()]
    assert "failed" in outcomes
