"""What became of the employees' records over time: versions, defects, merged records, drift and payroll cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualitygate.functions.records import stamp_run_date
from qualitygate.operators.compaction import partition_files
from qualitygate.operators.drift import field_drift
from qualitygate.operators.golden_records import golden_records
from qualitygate.operators.payroll_cost import department_cost
from qualitygate.operators.status_views import clean_rows
from qualitygate.operators.version_history import VersionHistory, daily_states, defect_episodes as episodes
from qualitygate.plans import sql_text as Q
from qualitygate.plans.common import (
    EMPLOYEE_FIELDS,
    EMPLOYEE_KEY,
    EMPLOYEE_PARTITIONS,
    FEED_RUN_STAMP,
    PAYROLL_FIELDS,
    PAYROLL_KEY,
    employee_feed,
    employee_records,
    employee_rules,
    payroll_feed,
    payroll_rules,
)
from qualitygate.plans.quality_run import STATUS, plan_run
from qualitygate.plans.run_queries import EARLIER_RUN_CUTOFF, employee_run
from qualitygate.sources.parquet import write_partitioned
from qualitygate.sources.tables import ensure_checkpoint_dir, fresh_folder

FIELDS = list(EMPLOYEE_FIELDS)
# An upstream system sends this id for staff without one, so it stands for many people.
PLACEHOLDER_IDS = ["0"]


def employee_version_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every version of each employee's record with its dates, from a stored history that two landings extend."""
    feed = employee_feed(spark, sf_dir)
    history = VersionHistory(spark, fresh_folder(spark, "employee-history"), FIELDS, not_keys=PLACEHOLDER_IDS)
    early = F.col("landed_at") < F.lit(EARLIER_RUN_CUTOFF)
    history.apply(feed.where(early))
    history.apply(feed.where(~early))
    return history.read()


def defect_episodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per employee and field, when the field turned invalid and when a later extract mended it."""
    return episodes(daily_states(employee_feed(spark, sf_dir), "id", FIELDS, PLACEHOLDER_IDS), employee_rules(spark, sf_dir))


def golden_employee_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One merged record per employee, written partitioned by run date and department."""
    ensure_checkpoint_dir(spark)
    merged = golden_records(employee_feed(spark, sf_dir), FIELDS, employee_rules(spark, sf_dir), not_keys=PLACEHOLDER_IDS)
    merged = stamp_run_date(merged, FEED_RUN_STAMP).checkpoint()
    write_partitioned(merged, fresh_folder(spark, "golden-employees"), EMPLOYEE_PARTITIONS)
    return merged


def field_drift_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per extract date and field, the invalid share beside that of the 28 extracts before, and whether to alert."""
    return field_drift(employee_feed(spark, sf_dir), employee_rules(spark, sf_dir))


def status_partition_sizes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Files, bytes and rows of every partition of an employee run's status output."""
    result = employee_run(spark, sf_dir)
    sizes = partition_files(spark, result.path(STATUS), result.schemas[STATUS], EMPLOYEE_PARTITIONS)
    return sizes.select(*EMPLOYEE_PARTITIONS, "files", "bytes", "row_count")


def department_payroll_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Payroll cost per month, department and currency, from valid payroll lines and valid employees only."""
    payroll, rules = payroll_feed(spark, sf_dir).select(*PAYROLL_FIELDS), payroll_rules(spark, sf_dir)
    lines = clean_rows(plan_run(payroll, keys=PAYROLL_KEY, rule_set=rules, run_date=FEED_RUN_STAMP).status, rules, PAYROLL_FIELDS)
    rules = employee_rules(spark, sf_dir)
    staff = clean_rows(plan_run(employee_records(spark, sf_dir), keys=EMPLOYEE_KEY, rule_set=rules, run_date=FEED_RUN_STAMP).status, rules, FIELDS)
    return department_cost(lines, staff)


# DuckDB statements that state the same results.

_F = ", ".join(FIELDS)
_STATES = f"""
WITH s AS (SELECT {_F}, extract_date FROM employee_feed WHERE id IS NOT NULL AND id <> '0'
  QUALIFY row_number() OVER (PARTITION BY id, extract_date ORDER BY src_file DESC, line_no DESC, landed_at DESC) = 1)"""
EMPLOYEE_VERSIONS_SQL = _STATES + f""",
c AS (SELECT *, row({_F}) AS r, lag(row({_F})) OVER w AS before, row_number() OVER w AS n FROM s WINDOW w AS (PARTITION BY id ORDER BY extract_date))
SELECT {_F}, extract_date AS valid_from, lead(extract_date) OVER (PARTITION BY id ORDER BY extract_date) AS valid_to
FROM c WHERE n = 1 OR r IS DISTINCT FROM before"""

DEFECT_EPISODES_SQL = _STATES + ", n AS (SELECT *, row_number() OVER w AS n, lead(extract_date) OVER w AS following FROM s WINDOW w AS (PARTITION BY id ORDER BY extract_date)), d AS (" + " UNION ALL ".join(
    f"SELECT id, '{f}' AS field_name, extract_date, n, following FROM n WHERE {Q.verdict_sql(f, r)} = 'No'" for f, r, _ in Q.EMPLOYEE_CHECKS
) + """),
e AS (SELECT *, n - row_number() OVER (PARTITION BY id, field_name ORDER BY n) AS run FROM d)
SELECT id, field_name, min(extract_date) AS opened_on, arg_max(coalesce(following, DATE '9999-12-31'), n) AS fixed_on, count(*) AS states
FROM e GROUP BY id, field_name, run""".replace("arg_max(coalesce(following, DATE '9999-12-31'), n)", "nullif(arg_max(coalesce(following, DATE '9999-12-31'), n), DATE '9999-12-31')")

_OTHERS = [c for c in Q.EMPLOYEE_CHECKS if c[0] != "id"]
_LINE = "row(extract_date, src_file, line_no, landed_at)"
GOLDEN_EMPLOYEES_SQL = """
WITH l AS (SELECT *, {line} AS o, row_number() OVER (PARTITION BY id ORDER BY extract_date DESC, src_file DESC, line_no DESC, landed_at DESC) AS place
  FROM employee_feed WHERE id <> '0' AND {id_ok}),
g AS (SELECT id, {latest}, {newest}, count(DISTINCT row({f})) AS versions FROM l GROUP BY id),
r AS (SELECT *, list_filter([{repaired}], lambda x: x IS NOT NULL) AS repaired FROM g)
SELECT {f}, CASE WHEN len(repaired) > 0 THEN repaired END AS repaired_fields, versions, '20260701' AS currentDate FROM r""".format(
    line=_LINE,
    f=_F,
    id_ok=Q.ok_sql("id", Q.EMPLOYEE_CHECKS[0][1]),
    latest=", ".join(f"arg_max({f}, o) FILTER (WHERE {Q.ok_sql(f, r)}) AS {f}, coalesce(bool_or({Q.ok_sql(f, r)}), false) AS {f}_ever" for f, r, _ in _OTHERS),
    newest=", ".join(f"coalesce(bool_or({Q.ok_sql(f, r)}) FILTER (WHERE place = 1), false) AS {f}_now" for f, r, _ in _OTHERS),
    repaired=", ".join(f"CASE WHEN {f}_ever AND NOT {f}_now THEN '{f}' END" for f, _, _ in _OTHERS),
)

FIELD_DRIFT_SQL = "WITH s AS (" + " UNION ALL ".join(
    f"SELECT extract_date, '{f}' AS field_name, count(*) AS lines, count(*) FILTER (WHERE {Q.verdict_sql(f, r)} = 'No') AS invalid_lines FROM employee_feed GROUP BY extract_date"
    for f, r, _ in Q.EMPLOYEE_CHECKS
) + """),
b AS (SELECT *, invalid_lines / lines AS invalid_share, count(*) OVER w AS n, avg(invalid_lines / lines) OVER w AS baseline_share,
        stddev_pop(invalid_lines / lines) OVER w AS spread
  FROM s WINDOW w AS (PARTITION BY field_name ORDER BY extract_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT extract_date, field_name, lines, invalid_lines, invalid_share, baseline_share,
  coalesce(n >= 7 AND invalid_share > baseline_share + 3 * spread, false) AS alert FROM b"""

_SPACES = r"'^[\s\x0B\x85\p{Z}]+|[\s\x0B\x85\p{Z}]+$', '', 'g'"
_P = ", ".join(PAYROLL_FIELDS)
DEPARTMENT_PAYROLL_SQL = f"""
WITH e AS (SELECT min(department) AS department, id FROM (SELECT DISTINCT {_F} FROM employee_feed WHERE id IS NOT NULL)
    GROUP BY id HAVING count(*) = 1 AND min(CASE WHEN {Q.any_invalid_sql(Q.EMPLOYEE_CHECKS)} THEN 0 ELSE 1 END) = 1),
p AS (SELECT DISTINCT {_P} FROM payroll_feed WHERE NOT {Q.any_invalid_sql(Q.PAYROLL_CHECKS)}
    AND (employee_id, pay_period) IN (SELECT (employee_id, pay_period) FROM (SELECT DISTINCT {_P} FROM payroll_feed)
      WHERE employee_id IS NOT NULL AND pay_period IS NOT NULL GROUP BY employee_id, pay_period HAVING count(*) = 1)),
t AS (SELECT employee_id, regexp_replace(pay_period, {_SPACES}) AS period, nullif(upper(regexp_replace(currency, {_SPACES})), '') AS currency,
    nullif(lower(regexp_replace(department, {_SPACES})), '') AS department, regexp_replace(gross_pay, {_SPACES}) AS pay
  FROM p LEFT JOIN e ON employee_id = id)
SELECT CASE WHEN regexp_full_match(period, '[0-9]{{4}}[-/]?(0[1-9]|1[0-2])') THEN period[:4] || '-' || period[-2:] END AS pay_month, department, currency,
  count(*) AS lines, count(DISTINCT employee_id) AS employees,
  CAST(sum(CASE WHEN regexp_full_match(pay, '-?[0-9]+\\.[0-9]{{2}}') THEN CAST(pay AS DECIMAL(30, 2)) END) AS DECIMAL(38, 2)) AS total_pay,
  count(*) FILTER (WHERE NOT coalesce(regexp_full_match(pay, '-?[0-9]+\\.[0-9]{{2}}'), false)) AS unreadable_amounts
FROM t GROUP BY ALL"""
