"""The command-line job over a small CSV file and JSON rule file built here."""

import json
import os
import tempfile

import pytest

from qualitygate.__main__ import main
from qualitygate.sources.csv import read_csv_named_by_header


def test_csv_run_writes_outputs_and_reports(spark):
    work = tempfile.mkdtemp(prefix="qg-cli-")
    rules = {"validationFields": {"employee": [
        {"name": "id", "validationRule": ["isNotNull", "isNotBlank"], "errorMessage": "id", "dataType": "string", "flag": True},
        {"name": "name", "validationRule": ["notContainsInvalidValue"], "errorMessage": "n", "dataType": "string", "flag": True},
        {"name": "note", "validationRule": ["isSomethingElse"], "errorMessage": "x", "dataType": "string", "flag": False},
    ]}}
    with open(os.path.join(work, "rules.json"), "w") as fh:
        json.dump(rules, fh)
    with open(os.path.join(work, "in.csv"), "w") as fh:
        fh.write('id,name,department\n1,Ann,Sales\n1,Ann,Sales\n2,NO_VALUE,HR\n3,Cy,HR\n3,Cyd,HR\n,Nil,\n" 4",Dee,""\n')
    out = os.path.join(work, "out")
    code = main(["csv", "--source", os.path.join(work, "in.csv"), "--rules", os.path.join(work, "rules.json"),
                 "--table", "employee", "--key", "id", "--partition", "currentDate,department",
                 "--out", out, "--run-date", "2026-07-01"])
    assert code == 0
    status = spark.read.parquet(os.path.join(out, "status"))
    assert sorted((r["id"] or "") for r in status.collect()) == ["", " 4", "1", "2"]
    assert spark.read.parquet(os.path.join(out, "duplicate")).count() == 2
    assert "note_isValid" not in status.columns


def test_configured_run_from_tables(spark):
    # Made-up configuration and source tables for the test.
    base = tempfile.mkdtemp(prefix="qg-cfg-")
    spark.createDataFrame(
        [("people", "people_feed", ["id"], ["currentDate"], 1), ("broken", "people_feed", ["id"], ["currentDate"], 2)],
        "table_name string, source_table string, key_columns array<string>, partition_columns array<string>, run_order int",
    ).write.parquet(os.path.join(base, "check_target.parquet"))
    spark.createDataFrame(
        [
            (1, "people", "id", ["isNotNull"], None, "string", True, 1),
            (2, "people", "name", ["isNotBlank"], "name blank", "string", True, 2),
            (3, "broken", "id", ["isSomethingElse"], None, "string", True, 1),
        ],
        "spec_id long, table_name string, field_name string, validation_rules array<string>, error_message string, "
        "data_type string, flag boolean, position int",
    ).write.parquet(os.path.join(base, "rule_spec.parquet"))
    spark.createDataFrame(
        [("1", "Ann", "f.csv", 2), ("2", " ", "f.csv", 3), ("2", "Bo", "f.csv", 4), (None, "Nil", "f.csv", 5)],
        "id string, name string, src_file string, line_no int",
    ).write.parquet(os.path.join(base, "people_feed.parquet"))
    out = os.path.join(base, "out")
    code = main(["configured", "--tables", base, "--out", out, "--run-date", "2026-07-01"])
    assert code == 1
    report = {r["table_name"]: r for r in spark.read.parquet(os.path.join(out, "run_report")).collect()}
    assert report["people"]["outcome"] == "completed"
    assert (report["people"]["unique_rows"], report["people"]["duplicate_rows"]) == (2, 2)
    assert report["broken"]["outcome"] == "failed" and "isSomethingElse" in report["broken"]["error"]


def test_csv_files_with_differing_headers_are_rejected(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,name\n1,Ann\n")
    (tmp_path / "b.csv").write_text("name,id\nBob,2\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_csv_named_by_header(spark, str(tmp_path)).collect()


def test_csv_value_with_a_line_break_survives(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,note\n1,"two\nlines"\n2,one\n')
    rows = read_csv_named_by_header(spark, str(tmp_path), multi_line=True).collect()
    assert sorted(tuple(r) for r in rows) == [("1", "two\nlines"), ("2", "one")]
