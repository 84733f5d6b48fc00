"""Alerts on dates on which a field is invalid clearly more often than in the extracts before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qualitygate.functions.rules import col, field_ok
from qualitygate.spec import RuleSet

# Extract dates that the usual share is taken from, and how many there have to be for an alert.
BASELINE_DATES, LEAST_DATES = 28, 7
# Standard deviations above the usual share that raise an alert.
DEVIATIONS = 3


def field_drift(lines: DataFrame, rule_set: RuleSet, date: str = "extract_date") -> DataFrame:
    """(date, field_name, lines, invalid_lines, invalid_share, baseline_share, alert) per date and enabled field.

    The baseline is the mean share on the BASELINE_DATES dates before, or as many as
    there are.  The lines are read once and counted per date; all that follows works on
    one row per date and field.
    """
    rule_set.require_valid(lines.columns)
    invalid = [F.count_if(~F.coalesce(field_ok(col(f.name), f.rules), F.lit(False))).alias(f"__{i}") for i, f in enumerate(rule_set.enabled)]
    daily = lines.groupBy(date).agg(F.count(F.lit(1)).alias("lines"), *invalid)
    fields = F.array(*[F.struct(F.lit(f.name).alias("field_name"), F.col(f"__{i}").alias("invalid_lines")) for i, f in enumerate(rule_set.enabled)])
    shares = daily.select(date, "lines", F.inline(fields)).withColumn("invalid_share", F.col("invalid_lines") / F.col("lines"))
    before = Window.partitionBy("field_name").orderBy(date).rowsBetween(-BASELINE_DATES, -1)
    share = F.col("invalid_share")
    raised = (F.count(share).over(before) >= LEAST_DATES) & (share > F.avg(share).over(before) + DEVIATIONS * F.stddev_pop(share).over(before))
    return shares.select(
        date, "field_name", "lines", "invalid_lines", "invalid_share", F.avg(share).over(before).alias("baseline_share"), F.coalesce(raised, F.lit(False)).alias("alert")
    )
