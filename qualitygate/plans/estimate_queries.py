"""Estimates over the employee feed, cheap enough to run before or beside every quality run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from qualitygate.operators import estimates as E
from qualitygate.plans.common import EMPLOYEE_FIELDS, employee_feed, employee_rules

FIELDS = list(EMPLOYEE_FIELDS)


def approx_distinct_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated distinct ids per raw department value, with exact row counts."""
    return E.distinct_keys_per_group(employee_feed(spark, sf_dir), "department", "id")


def approx_hot_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ids carrying at least one percent of all landed lines, from one bounded-memory pass."""
    return E.heavy_hitters(employee_feed(spark, sf_dir), "id", min_share=0.01)


def approx_value_length_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of value length per record field."""
    return E.length_quantiles(employee_feed(spark, sf_dir), FIELDS)


def sampled_invalid_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of invalid landed lines, estimated from a random sample."""
    return E.sampled_invalid_share(employee_feed(spark, sf_dir), employee_rules(spark, sf_dir), seed=42)


def approx_distinct_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per extract date: exact rows, estimated distinct records and distinct ids."""
    return E.distinct_records_per_group(employee_feed(spark, sf_dir), "extract_date", FIELDS, "id")
