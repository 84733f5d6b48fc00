"""Whole quality runs over the HR feeds, their written outputs and audits of them.

Each query performs a run into a fresh folder under the shared working folder
(``spark.checkpoint.dir``) and returns the rows it is about: the status rows,
or what was written and read back.  Run date: ``FEED_RUN_DATE``.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualitygate.functions.records import RUN_DATE_COLUMN, record_digest, stamp_run_date
from qualitygate.functions.rules import col
from qualitygate.operators import duplicates as D
from qualitygate.operators.validate import validate_pass_fail
from qualitygate.plans import sql_text as Q
from qualitygate.plans.common import (
    EMPLOYEE_FIELDS,
    EMPLOYEE_KEY,
    EMPLOYEE_PARTITIONS,
    FEED_RUN_DATE,
    FEED_RUN_STAMP,
    PAYROLL_FIELDS,
    PAYROLL_KEY,
    PAYROLL_PARTITIONS,
    employee_feed,
    employee_records,
    employee_rules,
    payroll_feed,
    payroll_rules,
)
from qualitygate.plans.quality_run import (
    DUPLICATE,
    NON_DUPLICATE,
    OUTPUTS,
    STATUS,
    RunResult,
    run_quality,
)
from qualitygate.sources.parquet import DYNAMIC, read_partitioned, register_external_table, write_partitioned
from qualitygate.sources.tables import fresh_folder

FIELDS = list(EMPLOYEE_FIELDS)

# Landing cut-off of the earlier of two compared runs.
EARLIER_RUN_CUTOFF = _dt.datetime(2026, 4, 1, tzinfo=_dt.timezone.utc)


def employee_run(spark: SparkSession, sf_dir: str, *, keep_status: bool = False) -> RunResult:
    """The employee job over the whole feed, written to a fresh folder."""
    return run_quality(
        spark,
        employee_records(spark, sf_dir),
        table_name="employee",
        keys=EMPLOYEE_KEY,
        rule_set=employee_rules(spark, sf_dir),
        out_root=fresh_folder(spark, "employee-run"),
        partition_columns=EMPLOYEE_PARTITIONS,
        run_date=FEED_RUN_DATE,
        keep_status=keep_status,
    )


def employee_quality_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole employee job: copies dropped, ids split, verdicts added, three outputs written.

    Returns the status rows with values exactly as landed.
    """
    return employee_run(spark, sf_dir, keep_status=True).plan.status


def payroll_quality_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole job for payroll lines keyed by (employee_id, pay_period), partitioned by currency."""
    feed = payroll_feed(spark, sf_dir)
    result = run_quality(
        spark,
        feed.select(*PAYROLL_FIELDS),
        table_name="payroll",
        keys=PAYROLL_KEY,
        rule_set=payroll_rules(spark, sf_dir),
        out_root=fresh_folder(spark, "payroll-run"),
        partition_columns=PAYROLL_PARTITIONS,
        run_date=FEED_RUN_DATE,
        keep_status=True,
    )
    return result.plan.status


def status_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The status folder of an employee run, read back."""
    return employee_run(spark, sf_dir).read(spark, STATUS)


def duplicate_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The duplicate folder of an employee run, read back."""
    return employee_run(spark, sf_dir).read(spark, DUPLICATE)


def non_duplicate_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The non_duplicate folder of an employee run, read back."""
    return employee_run(spark, sf_dir).read(spark, NON_DUPLICATE)


def partitioned_parquet_write(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stamped employee records written partitioned by run date and department, read back."""
    stamped = stamp_run_date(employee_records(spark, sf_dir), FEED_RUN_STAMP)
    path = fresh_folder(spark, "stamped-records")
    write_partitioned(stamped, path, EMPLOYEE_PARTITIONS)
    return read_partitioned(spark, path, stamped.schema, EMPLOYEE_PARTITIONS, stamped.columns)


def external_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The status folder of an employee run exposed as the external table ``employee_status``."""
    result = employee_run(spark, sf_dir)
    schema = result.schemas[STATUS]
    register_external_table(spark, "employee_status", result.path(STATUS), schema, EMPLOYEE_PARTITIONS)
    return spark.table("employee_status").select(*[col(f.name) for f in schema.fields])


def readme_quality_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """PASS/FAIL and failure reasons for the unique employee records, as an external table.

    Same copy removal and split as the employee job; the unique records get
    ``validation_status_<f>`` and ``failure_reason_<f>`` per enabled field, are
    written partitioned by run date and department, and are registered as the
    external table ``employee_validation``.
    """
    rules = employee_rules(spark, sf_dir)
    distinct = D.distinct_records(employee_records(spark, sf_dir), FIELDS)
    unique = D.unique_records(distinct, EMPLOYEE_KEY, FIELDS)
    out = stamp_run_date(validate_pass_fail(unique, rules), FEED_RUN_STAMP)
    path = fresh_folder(spark, "employee-validation")
    write_partitioned(out, path, EMPLOYEE_PARTITIONS)
    register_external_table(spark, "employee_validation", path, out.schema, EMPLOYEE_PARTITIONS)
    return spark.table("employee_validation").select(*[col(c) for c in out.columns])


def status_history_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Two run dates kept side by side: each run replaces only its own date's partitions.

    Run A (lines landed before the cut-off, run date 2026-07-01), then run B
    (all lines, 2026-07-02), then run A again, all into one output folder.
    """
    root = fresh_folder(spark, "employee-history")
    rules = employee_rules(spark, sf_dir)
    feed = employee_feed(spark, sf_dir)
    early = feed.where(F.col("landed_at") < F.lit(EARLIER_RUN_CUTOFF)).select(*FIELDS)
    full = feed.select(*FIELDS)
    runs = [(early, FEED_RUN_DATE), (full, FEED_RUN_DATE + _dt.timedelta(days=1)), (early, FEED_RUN_DATE)]
    result = None
    for rows, day in runs:
        result = run_quality(
            spark,
            rows,
            table_name="employee",
            keys=EMPLOYEE_KEY,
            rule_set=rules,
            out_root=root,
            partition_columns=EMPLOYEE_PARTITIONS,
            run_date=day,
            overwrite=DYNAMIC,
        )
    return result.read(spark, STATUS)


def partition_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows per output and written partition of an employee run."""
    result = employee_run(spark, sf_dir)
    parts = []
    for name in OUTPUTS:
        df = result.read(spark, name)
        parts.append(
            df.groupBy(RUN_DATE_COLUMN, "department")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("output"), RUN_DATE_COLUMN, "department", "row_count")
        )
    return reduce(DataFrame.unionByName, parts)


def unmatched(left: DataFrame, right: DataFrame, columns: list[str]) -> DataFrame:
    """One row, ``violations``: how many rows of either side have no equal row on the other; rows may repeat."""
    digest = F.substring(record_digest(columns), 1, 16).alias("digest")
    both = left.select(digest, F.lit(1).alias("side")).unionAll(right.select(digest, F.lit(-1).alias("side")))
    return both.groupBy("digest").agg(F.abs(F.sum("side")).alias("n")).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations"))


def uncovered(sides: DataFrame, records: DataFrame, fields: list[str], partition: str) -> DataFrame:
    """One row, ``violations``: how far the rows of ``sides`` are from holding each distinct one of ``records`` once.

    ``sides`` was read back, so an empty ``partition`` value is NULL there.  Two records
    that differ only in that give two equal rows.
    """
    digest = F.substring(record_digest(fields), 1, 16).alias("digest")
    empty = F.coalesce(col(partition) == "", F.lit(False))
    # One bit for each of the two forms that a record can have.
    found = records.withColumn("form", F.when(empty, 2).otherwise(1)).withColumn(partition, F.when(~empty, col(partition)))
    both = sides.select(digest, F.lit(1).alias("written"), F.lit(0).alias("form")).unionAll(found.select(digest, F.lit(0), "form"))
    n = F.abs(F.sum("written") - F.bit_count(F.bit_or("form"))).alias("n")
    return both.groupBy("digest").agg(n).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations"))


def output_consistency_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Checks of an employee run's three written outputs against each other and the input.

    Every check is an aggregation or a key join over the read-back outputs, and
    records are compared by digests; the six one-row results are unioned.
    """
    result = employee_run(spark, sf_dir)
    rules = employee_rules(spark, sf_dir)
    status = result.read(spark, STATUS)
    dup = result.read(spark, DUPLICATE)
    nondup = result.read(spark, NON_DUPLICATE)
    rec = FIELDS + [RUN_DATE_COLUMN]

    c1 = unmatched(status, nondup, rec)

    both = (
        nondup.where(F.col("id").isNotNull()).select("id").distinct()
        .join(dup.where(F.col("id").isNotNull()).select("id").distinct(), "id", "left_semi")
    )
    c2 = both.agg(F.count(F.lit(1)).alias("violations"))

    sides = nondup.select(*FIELDS).unionByName(dup.select(*FIELDS))
    c3 = uncovered(sides, employee_records(spark, sf_dir), FIELDS, "department")

    verdict_cols = [f.verdict_column for f in rules.enabled]
    reason_cols = [f.reason_column for f in rules.enabled]
    bad_verdicts = reduce(
        lambda a, b: a + b,
        [F.when(~F.coalesce(col(v).isin("Yes", "No"), F.lit(False)), 1).otherwise(0) for v in verdict_cols],
    )
    c4 = status.agg(F.coalesce(F.sum(bad_verdicts), F.lit(0)).cast("bigint").alias("violations"))

    bad_reasons = reduce(
        lambda a, b: a + b,
        [
            F.when((col(v) == "Yes") & col(r).isNotNull(), 1).otherwise(0)
            for v, r in zip(verdict_cols, reason_cols)
        ],
    )
    c5 = status.agg(F.coalesce(F.sum(bad_reasons), F.lit(0)).cast("bigint").alias("violations"))

    dates = status.select(RUN_DATE_COLUMN).unionByName(dup.select(RUN_DATE_COLUMN)).unionByName(
        nondup.select(RUN_DATE_COLUMN)
    )
    c6 = dates.agg(F.greatest(F.countDistinct(RUN_DATE_COLUMN) - 1, F.lit(0)).cast("bigint").alias("violations"))

    checks = [
        ("status_matches_non_duplicate", c1),
        ("no_id_on_both_sides", c2),
        ("sides_cover_distinct", c3),
        ("verdicts_complete", c4),
        ("reasons_match_verdicts", c5),
        ("single_run_date", c6),
    ]
    parts = [
        df.select(F.lit(name).alias("check_name"), (F.col("violations") == 0).alias("holds"), F.col("violations").cast("bigint"))
        for name, df in checks
    ]
    return reduce(DataFrame.unionByName, parts)


# DuckDB statements that state the same results.

_F = ", ".join(FIELDS)
_ORDER = ", ".join(f"{f} NULLS FIRST" for f in FIELDS)
_UNIQUE = f"""
WITH d AS (SELECT DISTINCT {_F} FROM employee_feed),
n AS (SELECT {_F}, row_number() OVER (PARTITION BY id ORDER BY {_ORDER}) AS rn,
             count(*) OVER (PARTITION BY id) AS versions FROM d),
u AS (SELECT {_F} FROM n WHERE rn = 1 AND (id IS NULL OR versions = 1))
"""
EMPLOYEE_STATUS_SQL = _UNIQUE + f"SELECT {Q.verdict_pairs_sql(Q.EMPLOYEE_CHECKS)}, {_F}, '20260701' AS currentDate FROM u"

EMPLOYEE_STATUS_READ_BACK_SQL = _UNIQUE + "SELECT {pairs}, {f}, '20260701' AS currentDate FROM u".format(
    pairs=Q.verdict_pairs_sql(Q.EMPLOYEE_CHECKS),
    f=", ".join("nullif(department, '') AS department" if f == "department" else f for f in FIELDS),
)

NON_DUPLICATE_READ_BACK_SQL = _UNIQUE + "SELECT {f}, '20260701' AS currentDate FROM u".format(
    f=", ".join("nullif(department, '') AS department" if f == "department" else f for f in FIELDS)
)

DUPLICATE_READ_BACK_SQL = f"""
WITH d AS (SELECT DISTINCT {_F} FROM employee_feed),
n AS (SELECT {_F}, row_number() OVER (PARTITION BY id ORDER BY {_ORDER}) AS rn,
             count(*) OVER (PARTITION BY id) AS versions FROM d)
SELECT {{f}}, '20260701' AS currentDate FROM n
WHERE (id IS NOT NULL AND versions > 1) OR (id IS NULL AND rn > 1)""".format(
    f=", ".join("nullif(department, '') AS department" if f == "department" else f for f in FIELDS)
)

STAMPED_RECORDS_READ_BACK_SQL = "SELECT {f}, '20260701' AS currentDate FROM employee_feed".format(
    f=", ".join("nullif(department, '') AS department" if f == "department" else f for f in FIELDS)
)

_PK = "employee_id, pay_period"
_PF = ", ".join(PAYROLL_FIELDS)
_PORDER = ", ".join(f"{f} NULLS FIRST" for f in PAYROLL_FIELDS)
PAYROLL_STATUS_SQL = f"""
WITH d AS (SELECT DISTINCT {_PF} FROM payroll_feed),
k AS (SELECT *, CASE WHEN employee_id IS NULL OR pay_period IS NULL THEN NULL ELSE employee_id END AS k1,
             CASE WHEN employee_id IS NULL OR pay_period IS NULL THEN NULL ELSE pay_period END AS k2 FROM d),
n AS (SELECT *, row_number() OVER (PARTITION BY k1, k2 ORDER BY {_PORDER}) AS rn,
             count(*) OVER (PARTITION BY k1, k2) AS versions FROM k),
u AS (SELECT {_PF} FROM n WHERE rn = 1 AND (k1 IS NULL OR versions = 1))
SELECT {Q.verdict_pairs_sql(Q.PAYROLL_CHECKS)}, {_PF}, '20260701' AS currentDate FROM u"""

PARTITION_ROW_COUNTS_SQL = f"""
WITH d AS (SELECT DISTINCT {_F} FROM employee_feed),
n AS (SELECT {_F}, row_number() OVER (PARTITION BY id ORDER BY {_ORDER}) AS rn,
             count(*) OVER (PARTITION BY id) AS versions FROM d),
s AS (SELECT CASE WHEN rn = 1 AND (id IS NULL OR versions = 1) THEN 'unique' ELSE 'duplicate' END AS side,
             nullif(department, '') AS department FROM n)
SELECT output, '20260701' AS currentDate, department, CAST(count(*) AS BIGINT) AS row_count FROM (
  SELECT 'status' AS output, department FROM s WHERE side = 'unique'
  UNION ALL SELECT 'non_duplicate', department FROM s WHERE side = 'unique'
  UNION ALL SELECT 'duplicate', department FROM s WHERE side = 'duplicate')
GROUP BY output, department"""

OUTPUT_CONSISTENCY_SQL = """
SELECT * FROM (VALUES
  ('status_matches_non_duplicate', true, CAST(0 AS BIGINT)),
  ('no_id_on_both_sides', true, CAST(0 AS BIGINT)),
  ('sides_cover_distinct', true, CAST(0 AS BIGINT)),
  ('verdicts_complete', true, CAST(0 AS BIGINT)),
  ('reasons_match_verdicts', true, CAST(0 AS BIGINT)),
  ('single_run_date', true, CAST(0 AS BIGINT))) AS t(check_name, holds, violations)"""
