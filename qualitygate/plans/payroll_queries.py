"""Reports over the payroll feed, built from the same operators as the employee reports.

Payroll lines are keyed by (employee_id, pay_period); corrections resend a key
with another amount, and files land after month end, so the useful views are
per pay period, per field and per conflicting key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from qualitygate.operators import feed_audit as A
from qualitygate.operators import profile as P
from qualitygate.plans import sql_text as Q
from qualitygate.plans.common import PAYROLL_FIELDS, PAYROLL_KEY, payroll_feed, payroll_rules

FIELDS = list(PAYROLL_FIELDS)


def payroll_period_quality_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per raw pay_period value: lines, distinct records, invalid lines, placeholder and NULL employee ids."""
    return A.daily_quality_trend(
        payroll_feed(spark, sf_dir), FIELDS, payroll_rules(spark, sf_dir), key="employee_id", date_col="pay_period"
    )


def payroll_field_value_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per raw payroll field: NULLs, blanks, placeholders, distinct values and lengths."""
    return P.value_profile(payroll_feed(spark, sf_dir), FIELDS)


def payroll_key_conflict_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every (employee_id, pay_period) with two or more distinct payroll records."""
    return P.conflict_groups(payroll_feed(spark, sf_dir), FIELDS, list(PAYROLL_KEY))


def payroll_conflict_amounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The competing amounts of every payroll key with several distinct records, with landing times."""
    return P.conflict_values(payroll_feed(spark, sf_dir), FIELDS, list(PAYROLL_KEY), ["gross_pay", "currency"])


_F = ", ".join(FIELDS)

PERIOD_TREND_SQL = f"""
SELECT pay_period, CAST(count(*) AS BIGINT) AS lines,
  CAST(count(DISTINCT ({_F})) AS BIGINT) AS distinct_records,
  CAST(count(*) FILTER (WHERE {Q.any_invalid_sql(Q.PAYROLL_CHECKS)}) AS BIGINT) AS invalid_lines,
  CAST(count(*) FILTER (WHERE employee_id = '0') AS BIGINT) AS placeholder_id_lines,
  CAST(count(*) FILTER (WHERE employee_id IS NULL) AS BIGINT) AS null_id_lines
FROM payroll_feed GROUP BY pay_period"""

PAYROLL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{f}' AS field_name, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE {f} IS NULL) AS BIGINT) AS nulls,
  CAST(count(*) FILTER (WHERE trim({f}, ' ') = '') AS BIGINT) AS blanks,
  CAST(count(*) FILTER (WHERE trim({f}, ' ') IN ('NO_VALUE', 'BLANK')) AS BIGINT) AS placeholders,
  CAST(count(DISTINCT {f}) AS BIGINT) AS distinct_values,
  CAST(min(length({f})) AS INTEGER) AS min_length, CAST(max(length({f})) AS INTEGER) AS max_length
FROM payroll_feed"""
    for f in FIELDS
)

PAYROLL_CONFLICTS_SQL = f"""
WITH v AS (SELECT employee_id, pay_period, count(*) AS versions FROM (SELECT DISTINCT {_F} FROM payroll_feed)
           WHERE employee_id IS NOT NULL AND pay_period IS NOT NULL GROUP BY ALL HAVING count(*) >= 2)
SELECT v.employee_id, v.pay_period, CAST(v.versions AS BIGINT) AS versions, CAST(count(*) AS BIGINT) AS lines,
  CAST(count(DISTINCT p.src_file) AS BIGINT) AS files, min(p.landed_at) AS first_landed, max(p.landed_at) AS last_landed
FROM v JOIN payroll_feed p USING (employee_id, pay_period) GROUP BY v.employee_id, v.pay_period, v.versions"""


PAYROLL_AMOUNTS_SQL = f"""
WITH v AS (SELECT employee_id, pay_period FROM (SELECT DISTINCT {_F} FROM payroll_feed)
           WHERE employee_id IS NOT NULL AND pay_period IS NOT NULL GROUP BY ALL HAVING count(*) >= 2)
SELECT employee_id, pay_period, gross_pay, currency, min(landed_at) AS first_landed, max(landed_at) AS last_landed,
  CAST(count(*) AS BIGINT) AS lines
FROM v JOIN payroll_feed USING (employee_id, pay_period) GROUP BY ALL"""
