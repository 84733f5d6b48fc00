"""Applying a rule set to a table: one projection, no shuffle, no row ever dropped."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualitygate.functions import rules as R
from qualitygate.spec import RuleSet


def validate_table(df: DataFrame, rule_set: RuleSet) -> DataFrame:
    """Prepend ``<f>_isValid`` and ``<f>_invalidStatus`` per enabled field; keep every row and column.

    The rule set is checked against ``df``'s columns first, so a bad
    configuration fails before any data is read.
    """
    R.check_columns_exist(rule_set, df.columns)
    return df.select(*R.verdict_columns(rule_set), *[R.col(c) for c in df.columns])


def validate_pass_fail(df: DataFrame, rule_set: RuleSet) -> DataFrame:
    """Prepend ``validation_status_<f>`` (PASS/FAIL) and ``failure_reason_<f>`` per enabled field."""
    R.check_columns_exist(rule_set, df.columns)
    return df.select(*R.pass_fail_columns(rule_set), *[R.col(c) for c in df.columns])


def per_field_rule(df: DataFrame, fields: Sequence[str], rule_name: str, suffix: str, keep: Sequence[str]) -> DataFrame:
    """One boolean column ``<f>_<suffix>`` per field: the named rule on that field."""
    return df.select(
        *[R.col(c) for c in keep],
        *[R.rule(rule_name, R.col(f)).alias(f"{f}_{suffix}") for f in fields],
    )


def per_field_verdicts(df: DataFrame, rule_set: RuleSet, keep: Sequence[str]) -> DataFrame:
    R.check_columns_exist(rule_set, df.columns)
    return df.select(
        *[R.col(c) for c in keep],
        *[R.verdict(R.col(f.name), f.rules).alias(f.verdict_column) for f in rule_set.enabled],
    )


def per_field_failed_rules(df: DataFrame, rule_set: RuleSet, keep: Sequence[str]) -> DataFrame:
    R.check_columns_exist(rule_set, df.columns)
    return df.select(
        *[R.col(c) for c in keep],
        *[R.failed_rules(R.col(f.name), f.rules).alias(f.reason_column) for f in rule_set.enabled],
    )


def per_field_pass_fail(df: DataFrame, rule_set: RuleSet, keep: Sequence[str]) -> DataFrame:
    R.check_columns_exist(rule_set, df.columns)
    return df.select(
        *[R.col(c) for c in keep],
        *[R.pass_fail(R.col(f.name), f.rules).alias(f"validation_status_{f.name}") for f in rule_set.enabled],
    )


def per_field_failure_reason(df: DataFrame, rule_set: RuleSet, keep: Sequence[str]) -> DataFrame:
    R.check_columns_exist(rule_set, df.columns)
    return df.select(
        *[R.col(c) for c in keep],
        *[
            R.failure_reason(R.col(f.name), f.rules, f.message).alias(f"failure_reason_{f.name}")
            for f in rule_set.enabled
        ],
    )


def failed_field_list(df: DataFrame, rule_set: RuleSet, keep: Sequence[str]) -> DataFrame:
    """``failed_fields``: enabled fields with verdict ``No`` in order (NULL if none), and their count."""
    R.check_columns_exist(rule_set, df.columns)
    failed = R.failed_fields(rule_set)
    return df.select(
        *[R.col(c) for c in keep],
        failed.alias("failed_fields"),
        F.when(failed.isNull(), F.lit(0)).otherwise(F.size(failed)).cast("int").alias("failed_count"),
    )


def with_invalid_flag(df: DataFrame, rule_set: RuleSet, name: str = "_invalid") -> DataFrame:
    """Add a boolean: at least one enabled field gets ``No``."""
    R.check_columns_exist(rule_set, df.columns)
    return df.withColumn(name, R.any_invalid(rule_set))
