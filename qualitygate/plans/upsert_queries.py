"""The current employee table, kept up to date by upserting landed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from qualitygate.operators.current_table import CurrentTable
from qualitygate.plans.common import EMPLOYEE_FIELDS, employee_feed
from qualitygate.sources.tables import fresh_folder

CURRENT_COLUMNS = list(EMPLOYEE_FIELDS) + ["src_file", "line_no", "landed_at"]


def apply_landed(spark: SparkSession, feed: DataFrame, root: str) -> CurrentTable:
    """Brings the current table under ``root`` up to date with the feed's lines."""
    lines = feed.select(*CURRENT_COLUMNS)
    table = CurrentTable(spark, root, lines.schema)
    table.catch_up(lines)
    return table


def employee_current_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per raw id with the fields and load columns of its latest landed line."""
    table = apply_landed(spark, employee_feed(spark, sf_dir), fresh_folder(spark, "employee-current"))
    return table.read()


CURRENT_EMPLOYEE_SQL = """
SELECT id, name, age, salary, department, experience_years, performance_rating, location, education, bonus,
       src_file, line_no, landed_at
FROM employee_feed WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, src_file DESC, line_no DESC) = 1"""
