"""Per-line rule evaluation over the landed employee lines, and rule-set resolution.

Each query keeps every landed line (repeats included) with its load columns
``src_file``, ``line_no`` and ``landed_at``; all are single projections with no
shuffle, so they scale linearly with the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qualitygate.functions.records import stamp_run_date
from qualitygate.operators import validate as V
from qualitygate.plans import sql_text as Q
from qualitygate.plans.common import (
    EMPLOYEE_FIELDS,
    FEED_RUN_STAMP,
    PAYROLL_FIELDS,
    RULE_SPEC,
    employee_feed,
    employee_rules,
    payroll_feed,
    payroll_rules,
)
from qualitygate.sources.tables import load_table

FIELDS = list(EMPLOYEE_FIELDS)
LOAD = ["src_file", "line_no", "landed_at"]


def _rule_per_field(spark: SparkSession, sf_dir: str, rule_name: str, suffix: str) -> DataFrame:
    feed = employee_feed(spark, sf_dir)
    return V.per_field_rule(feed, FIELDS, rule_name, suffix, LOAD)


def rule_not_null(spark: SparkSession, sf_dir: str) -> DataFrame:
    """isNotNull on every record field of every landed line."""
    return _rule_per_field(spark, sf_dir, "isNotNull", "not_null")


def rule_not_blank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """isNotBlank on every record field of every landed line."""
    return _rule_per_field(spark, sf_dir, "isNotBlank", "not_blank")


def rule_not_invalid_value(spark: SparkSession, sf_dir: str) -> DataFrame:
    """notContainsInvalidValue on every record field of every landed line."""
    return _rule_per_field(spark, sf_dir, "notContainsInvalidValue", "not_invalid_value")


def rule_not_blank_keyword(spark: SparkSession, sf_dir: str) -> DataFrame:
    """notContainsBlankString on every record field of every landed line."""
    return _rule_per_field(spark, sf_dir, "notContainsBlankString", "not_blank_keyword")


def field_verdict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Yes/No per enabled employee field of every landed line."""
    return V.per_field_verdicts(employee_feed(spark, sf_dir), employee_rules(spark, sf_dir), LOAD)


def field_failed_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Names of the false rules per enabled employee field of every landed line."""
    return V.per_field_failed_rules(employee_feed(spark, sf_dir), employee_rules(spark, sf_dir), LOAD)


def pass_fail_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """PASS/FAIL per enabled employee field of every landed line."""
    return V.per_field_pass_fail(employee_feed(spark, sf_dir), employee_rules(spark, sf_dir), LOAD)


def failure_reason(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The configured failure message per failing employee field of every landed line."""
    return V.per_field_failure_reason(employee_feed(spark, sf_dir), employee_rules(spark, sf_dir), LOAD)


def compact_reason_array(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The failing enabled fields of every landed line, in order, without empty slots."""
    return V.failed_field_list(employee_feed(spark, sf_dir), employee_rules(spark, sf_dir), LOAD)


def run_date_stamp(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every landed record stamped with the run date as ``yyyyMMdd`` text."""
    feed = employee_feed(spark, sf_dir)
    return stamp_run_date(feed.select(*FIELDS), FEED_RUN_STAMP)


def validate_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The payroll rule set applied to every payroll line: verdict pairs, then the six fields."""
    feed = payroll_feed(spark, sf_dir)
    return V.validate_table(feed.select(*PAYROLL_FIELDS), payroll_rules(spark, sf_dir))


def field_toggle(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which configured fields produce verdict columns, and where the verdict column lands.

    Computed over the rule-spec table itself: a running count of enabled fields
    per table (window over a configuration table of fixed size).
    """
    spec = load_table(spark, sf_dir, RULE_SPEC)
    w = Window.partitionBy("table_name").orderBy("position", "field_name").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    checked = F.col("flag")
    enabled_before = F.sum(F.when(checked, 1).otherwise(0)).over(w)
    return spec.select(
        "table_name",
        "field_name",
        checked.alias("checked"),
        F.when(checked, F.concat(F.col("field_name"), F.lit("_isValid"))).alias("verdict_column"),
        F.when(checked, F.concat(F.col("field_name"), F.lit("_invalidStatus"))).alias("reason_column"),
        F.when(checked, (enabled_before * 2 - 1).cast("int")).alias("column_position"),
    )


# DuckDB statements that state the same results.

_LOAD = "src_file, line_no, landed_at"
_RULE_COLS = {
    "isNotNull": "not_null",
    "isNotBlank": "not_blank",
    "notContainsInvalidValue": "not_invalid_value",
    "notContainsBlankString": "not_blank_keyword",
}


def _per_field_rule_sql(rule: str) -> str:
    cols = ", ".join(f"{Q.rule_sql(rule, f)} AS {f}_{_RULE_COLS[rule]}" for f in FIELDS)
    return f"SELECT {_LOAD}, {cols} FROM employee_feed"


NOT_NULL_PER_FIELD_SQL = _per_field_rule_sql("isNotNull")
NOT_BLANK_PER_FIELD_SQL = _per_field_rule_sql("isNotBlank")
NOT_INVALID_VALUE_PER_FIELD_SQL = _per_field_rule_sql("notContainsInvalidValue")
NOT_BLANK_KEYWORD_PER_FIELD_SQL = _per_field_rule_sql("notContainsBlankString")

FIELD_VERDICTS_SQL = "SELECT {load}, {cols} FROM employee_feed".format(
    load=_LOAD, cols=", ".join(f"{Q.verdict_sql(f, r)} AS {f}_isValid" for f, r, _ in Q.EMPLOYEE_CHECKS)
)
FIELD_FAILED_RULES_SQL = "SELECT {load}, {cols} FROM employee_feed".format(
    load=_LOAD,
    cols=", ".join(f"{Q.failed_rules_sql(f, r)} AS {f}_invalidStatus" for f, r, _ in Q.EMPLOYEE_CHECKS),
)
PASS_FAIL_SQL = "SELECT {load}, {cols} FROM employee_feed".format(
    load=_LOAD,
    cols=", ".join(
        f"CASE WHEN {Q.ok_sql(f, r)} THEN 'PASS' ELSE 'FAIL' END AS validation_status_{f}"
        for f, r, _ in Q.EMPLOYEE_CHECKS
    ),
)
FAILURE_REASONS_SQL = "SELECT {load}, {cols} FROM employee_feed".format(
    load=_LOAD,
    cols=", ".join(
        f"CASE WHEN {Q.ok_sql(f, r)} THEN NULL ELSE coalesce((SELECT error_message FROM rule_spec "
        f"WHERE table_name = 'employee' AND field_name = '{f}'), '{f} has to pass {', '.join(r)}') "
        f"END AS failure_reason_{f}"
        for f, r, _ in Q.EMPLOYEE_CHECKS
    ),
)


def _failed_fields_sql() -> str:
    parts = [
        f"CASE WHEN coalesce({Q.ok_sql(f, r)}, false) THEN []::VARCHAR[] ELSE ['{f}'] END"
        for f, r, _ in Q.EMPLOYEE_CHECKS
    ]
    expr = parts[0]
    for p in parts[1:]:
        expr = f"list_concat({expr}, {p})"
    return f"""SELECT {_LOAD},
  CASE WHEN len(ff) = 0 THEN NULL ELSE ff END AS failed_fields,
  CAST(len(ff) AS INTEGER) AS failed_count
FROM (SELECT *, {expr} AS ff FROM employee_feed)"""


FAILED_FIELDS_SQL = _failed_fields_sql()

RUN_DATE_STAMP_SQL = "SELECT {f}, '20260701' AS currentDate FROM employee_feed".format(f=", ".join(FIELDS))

PAYROLL_VALIDATED_SQL = "SELECT {pairs}, {f} FROM payroll_feed".format(
    pairs=Q.verdict_pairs_sql(Q.PAYROLL_CHECKS), f=", ".join(PAYROLL_FIELDS)
)

FIELD_TOGGLE_SQL = """
SELECT table_name, field_name, flag AS checked,
  CASE WHEN flag THEN field_name || '_isValid' END AS verdict_column,
  CASE WHEN flag THEN field_name || '_invalidStatus' END AS reason_column,
  CASE WHEN flag THEN CAST(2 * sum(CASE WHEN flag THEN 1 ELSE 0 END) OVER (
    PARTITION BY table_name ORDER BY position, field_name
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS INTEGER) END AS column_position
FROM rule_spec"""
