"""Merged records, drift alerts, payroll cost and growing tables on small built tables."""

import datetime as dt
import random
import statistics
from decimal import Decimal

from qualitygate.operators.drift import field_drift
from qualitygate.operators.golden_records import golden_records
from qualitygate.operators.payroll_cost import department_cost
from qualitygate.plans.growing_schema import run_into_table
from qualitygate.sources.csv import read_csv_by_name
from qualitygate.spec import RuleSet

LINE = "extract_date date, src_file string, line_no int, landed_at timestamp"


def test_latest_valid_value_of_each_field(spark):
    landed = dt.datetime(2026, 2, 1)
    rows = [
        ("1", "Ann", "x", 1, 1), ("1", "BLANK", "y", 2, 1), ("1", "BLANK", "y", 2, 1), ("1", None, "y", 2, 2),
        ("2", None, "", 1, 2), (" ", "no id", "x", 1, 3), ("0", "shared", "x", 1, 4), (None, "no id", "x", 1, 5),
    ]
    df = spark.createDataFrame([(i, n, c, dt.date(2026, 1, d), "f", l, landed) for i, n, c, d, l in rows], f"id string, name string, city string, {LINE}")
    rules = RuleSet.uniform("t", ["id", "name"])
    found = {r["id"]: tuple(r)[1:] for r in golden_records(df, ["id", "name", "city"], rules, not_keys=["0"]).collect()}
    assert found == {"1": ("Ann", "y", ["name"], 3), "2": (None, "", None, 1)}


def test_drift_equals_a_plain_version(spark):
    rng, rows, shares = random.Random(2), [], []
    for day in range(45):
        bad = rng.randint(1, 4) + 12 * (day in (5, 20, 40))
        shares.append(bad / 30)
        rows += [(dt.date(2026, 1, 1) + dt.timedelta(days=day + day // 5), "" if i < bad else "v") for i in range(30)]
    found = field_drift(spark.createDataFrame(rows, "extract_date date, v string"), RuleSet.uniform("t", ["v"])).orderBy("extract_date").collect()
    for i, row in enumerate(found):
        before = shares[max(0, i - 28) : i]
        usual = statistics.mean(before) if before else None
        assert row["lines"] == 30 and abs(row["invalid_share"] - shares[i]) < 1e-12
        assert row["baseline_share"] is None if usual is None else abs(row["baseline_share"] - usual) < 1e-12
        assert row["alert"] == (len(before) >= 7 and shares[i] > usual + 3 * statistics.pstdev(before))
    assert [i for i, r in enumerate(found) if r["alert"]] == [20, 40]


def test_payroll_lines_are_never_lost(spark):
    lines = [("1", "2026-01", "10.10", "eur"), ("1", "202601", " -0.20 ", "EUR "), ("2", "2026/01", "1,5", "EUR"), ("9", "2026-13", "5.00", "\t"), ("9", None, None, None)]
    staff = spark.createDataFrame([("1", " Sales"), ("2", "SALES")], "id string, department string")
    found = department_cost(spark.createDataFrame(lines, "employee_id string, pay_period string, gross_pay string, currency string"), staff)
    assert {tuple(r) for r in found.collect()} == {("2026-01", "sales", "EUR", 3, 2, Decimal("9.90"), 1), (None, None, None, 2, 1, Decimal("5.00"), 1)}


def test_columns_meet_by_name_and_a_table_gains_one(spark, tmp_path):
    (tmp_path / "old").mkdir()
    (tmp_path / "new x%").mkdir()
    (tmp_path / "old" / "a.csv").write_text('id,name,dept\n1,Ann,A\n2,"B, o",B\n')
    (tmp_path / "new x%" / "b.csv").write_text("boss,dept,name,id\nC,A,Ann,1\nD,B,Cy,3\n")
    both = read_csv_by_name(spark, str(tmp_path))
    assert {(r["id"], r["name"], r["dept"], r["boss"]) for r in both.collect()} == {("1", "Ann", "A", None), ("2", "B, o", "B", None), ("1", "Ann", "A", "C"), ("3", "Cy", "B", "D")}

    def run(folder, day):
        records = read_csv_by_name(spark, str(tmp_path / folder))
        return run_into_table(
            spark, records, name="growing", out_root=str(tmp_path / "out"), keys=["id"], rule_set=RuleSet.uniform("t", ["id", "name"]), partition_columns=["currentDate", "dept"], run_date=day
        )

    run("old", "2026-07-01")
    files = {p: p.stat().st_mtime_ns for p in (tmp_path / "out" / "status").rglob("*.parquet")}
    table = run("new x%", "2026-07-02")
    rows = {(r["id"], r["name"], r["dept"], r["boss"], r["currentDate"]) for r in table.collect()}
    assert rows == {("1", "Ann", "A", None, "20260701"), ("2", "B, o", "B", None, "20260701"), ("1", "Ann", "A", "C", "20260702"), ("3", "Cy", "B", "D", "20260702")}
    assert all(p.stat().st_mtime_ns == time for p, time in files.items())
    again = run("old", "2026-07-01")
    assert {(r["id"], r["name"], r["dept"], r["boss"], r["currentDate"]) for r in again.collect()} == rows
    spark.sql("DROP TABLE growing")
