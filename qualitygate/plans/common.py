"""Shared pieces of the HR-feed jobs: table names, record fields, rule sets and the run date."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from qualitygate.sources.tables import load_table, record_columns
from qualitygate.spec import RuleSet, load_rule_sets

EMPLOYEE_FEED = "employee_feed"
PAYROLL_FEED = "payroll_feed"
STEWARD_REVIEW = "steward_review"
RULE_SPEC = "rule_spec"
CHECK_TARGET = "check_target"

# The ten record fields of an HR extract line, in file order.
EMPLOYEE_FIELDS = (
    "id",
    "name",
    "age",
    "salary",
    "department",
    "experience_years",
    "performance_rating",
    "location",
    "education",
    "bonus",
)
# The six record fields of a payroll line, in file order.
PAYROLL_FIELDS = ("employee_id", "pay_period", "gross_pay", "currency", "cost_center", "bank_ref")
EMPLOYEE_KEY = ("id",)
PAYROLL_KEY = ("employee_id", "pay_period")
LOAD_KEYS = ("src_file", "line_no", "landed_at")

# The nightly run after the extracts' last business date (2026-06-30).
FEED_RUN_DATE = _dt.date(2026, 7, 1)
FEED_RUN_STAMP = "20260701"
EMPLOYEE_PARTITIONS = ("currentDate", "department")
PAYROLL_PARTITIONS = ("currentDate", "currency")


def employee_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load_table(spark, sf_dir, EMPLOYEE_FEED)


def payroll_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load_table(spark, sf_dir, PAYROLL_FEED)


def employee_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten record fields of every landed employee line (repeats kept)."""
    feed = employee_feed(spark, sf_dir)
    return feed.select(*record_columns(feed))


def rule_sets(spark: SparkSession, sf_dir: str) -> dict[str, RuleSet]:
    return load_rule_sets(load_table(spark, sf_dir, RULE_SPEC))


def employee_rules(spark: SparkSession, sf_dir: str) -> RuleSet:
    return rule_sets(spark, sf_dir)["employee"]


def payroll_rules(spark: SparkSession, sf_dir: str) -> RuleSet:
    return rule_sets(spark, sf_dir)["payroll"]
