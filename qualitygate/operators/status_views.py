"""Views over a status table: counts per rule, quarantine rows, the clean extract, shares per partition."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualitygate.functions.records import record_fingerprint
from qualitygate.functions.rules import NO, YES, col
from qualitygate.spec import RuleSet


def _unique_rules(rules: Sequence[str]) -> list[str]:
    seen: list[str] = []
    for r in rules:
        if r not in seen:
            seen.append(r)
    return seen


def invalid_counts(status: DataFrame, rule_set: RuleSet) -> DataFrame:
    """Per enabled field and rule: status rows failing it, rows with verdict No, all rows.

    One global aggregation (partial per task), then the single result row is
    unpivoted into one row per (field, rule).
    """
    aggs = [F.count(F.lit(1)).alias("__checked")]
    entries = []
    for i, f in enumerate(rule_set.enabled):
        aggs.append(F.sum(F.when(col(f.verdict_column) == NO, 1).otherwise(0)).alias(f"__inv{i}"))
        for j, r in enumerate(_unique_rules(f.rules)):
            name = f"__f{i}_{j}"
            aggs.append(
                F.sum(F.when(F.coalesce(F.array_contains(col(f.reason_column), r), F.lit(False)), 1).otherwise(0)).alias(name)
            )
            entries.append((f.name, r, name, f"__inv{i}"))
    totals = status.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(field).alias("field_name"),
                F.lit(r).alias("rule_name"),
                F.coalesce(F.col(failed), F.lit(0)).cast("bigint").alias("failed"),
                F.coalesce(F.col(inv), F.lit(0)).cast("bigint").alias("invalid"),
                F.col("__checked").cast("bigint").alias("checked"),
            )
            for field, r, failed, inv in entries
        ]
    )
    return totals.select(F.inline(rows))


def invalid_fields_long(status: DataFrame, rule_set: RuleSet, fields: Sequence[str], key: str = "id") -> DataFrame:
    """One row per status row and enabled field with verdict No: fingerprint, key, field, value, reasons."""
    per_field = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("field_name"),
                col(f.verdict_column).alias("__verdict"),
                col(f.name).cast("string").alias("value"),
                col(f.reason_column).alias("reasons"),
            )
            for f in rule_set.enabled
        ]
    )
    return (
        status.select(record_fingerprint(fields).alias("record_hash"), col(key).alias(key), F.inline(per_field))
        .where(F.col("__verdict") == NO)
        .select("record_hash", key, "field_name", "value", "reasons")
    )


def all_valid(rule_set: RuleSet):
    cond = F.lit(True)
    for f in rule_set.enabled:
        cond = cond & (col(f.verdict_column) == YES)
    return cond


def any_no(rule_set: RuleSet):
    return ~all_valid(rule_set)


def clean_rows(status: DataFrame, rule_set: RuleSet, keep: Sequence[str]) -> DataFrame:
    """Status rows whose every verdict is Yes, with only the ``keep`` columns; values untouched."""
    return status.where(all_valid(rule_set)).select(*[col(c) for c in keep])


def invalid_share(status: DataFrame, rule_set: RuleSet, partition_columns: Sequence[str]) -> DataFrame:
    """Per output partition: status rows, rows with any No, and their share."""
    bad = F.when(any_no(rule_set), 1).otherwise(0)
    return (
        status.groupBy(*[col(p) for p in partition_columns])
        .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"), F.sum(bad).cast("bigint").alias("invalid_rows"))
        .withColumn("invalid_share", (F.col("invalid_rows") / F.col("row_count")).cast("double"))
    )
