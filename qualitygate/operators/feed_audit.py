"""Audits of the landing feed itself: per date, per file, per delivery, against other feeds.

Every operator is a chain of partial aggregations (fine-grained keys first,
coarse keys last), so a hot date, file or id is pre-aggregated map-side and
never concentrates its raw rows in one task.  Joins between per-key tables use
``hot_split_join`` where one side can carry a hot key.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qualitygate.functions.rules import NO, any_invalid, col, rule, verdict
from qualitygate.operators import duplicates as D
from qualitygate.operators.skew import hot_split_join
from qualitygate.spec import RuleSet

PLACEHOLDER_ID = "0"
# Flags that one long holds; its sign bit stays free.
WORD_BITS = 63


def daily_quality_trend(
    feed: DataFrame, fields: Sequence[str], rule_set: RuleSet, key: str = "id", date_col: str = "extract_date"
) -> DataFrame:
    """Per extract date: lines, distinct records, invalid lines, placeholder-id and NULL-id lines.

    Lines are first counted per (date, record); validity is a function of the
    record, so the rules run once per distinct record and date.
    """
    per_record = feed.groupBy(date_col, *[col(f) for f in fields]).agg(F.count(F.lit(1)).alias("__lines"))
    lines = F.col("__lines")
    return (
        per_record.select(
            date_col,
            lines,
            any_invalid(rule_set).alias("__inv"),
            (col(key) == PLACEHOLDER_ID).alias("__ph"),
            col(key).isNull().alias("__nullid"),
        )
        .groupBy(date_col)
        .agg(
            F.sum(lines).cast("bigint").alias("lines"),
            F.count(F.lit(1)).cast("bigint").alias("distinct_records"),
            F.sum(F.when(F.col("__inv"), lines).otherwise(0)).cast("bigint").alias("invalid_lines"),
            F.sum(F.when(F.col("__ph"), lines).otherwise(0)).cast("bigint").alias("placeholder_id_lines"),
            F.sum(F.when(F.col("__nullid"), lines).otherwise(0)).cast("bigint").alias("null_id_lines"),
        )
    )


def file_quality_summary(feed: DataFrame, rule_set: RuleSet) -> DataFrame:
    """Per landed file: deliveries, lines, double-loaded lines and invalid lines."""
    per_line_load = (
        feed.select("src_file", "line_no", "landed_at", "extract_date", any_invalid(rule_set).alias("__inv"))
        .groupBy("src_file", "line_no", "landed_at")
        .agg(
            F.count(F.lit(1)).alias("__rows"),
            F.sum(F.col("__inv").cast("int")).alias("__inv"),
            F.min("extract_date").alias("__ed"),
        )
    )
    return per_line_load.groupBy("src_file").agg(
        F.min("__ed").alias("extract_date"),
        F.countDistinct("landed_at").cast("bigint").alias("deliveries"),
        F.sum("__rows").cast("bigint").alias("row_count"),
        F.countDistinct("line_no").cast("bigint").alias("distinct_lines"),
        F.sum(F.col("__rows") - 1).cast("bigint").alias("double_loaded_rows"),
        F.sum("__inv").cast("bigint").alias("invalid_rows"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )


def _hours_since_midnight(ts: str, day: str):
    seconds = F.unix_micros(F.col(ts)) / F.lit(1_000_000.0) - F.unix_date(F.col(day)).cast("double") * F.lit(86400.0)
    return seconds / F.lit(3600.0)


def deliveries(feed: DataFrame) -> DataFrame:
    """One row per (src_file, landed_at) delivery with its size and extract date."""
    return feed.groupBy("src_file", "landed_at").agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"), F.min("extract_date").alias("extract_date")
    )


def late_deliveries(feed: DataFrame, min_delay_hours: float = 24.0) -> DataFrame:
    """Deliveries landing at or after midnight UTC ending their extract date.

    ``redelivery`` marks a delivery of a file that had landed before.  The
    window runs over the per-delivery table, one row per delivery.
    """
    per = deliveries(feed)
    first_of_file = F.min("landed_at").over(Window.partitionBy("src_file"))
    delay = _hours_since_midnight("landed_at", "extract_date")
    return (
        per.select("src_file", "landed_at", "extract_date", "row_count", delay.alias("delay_hours"),
                   (F.col("landed_at") > first_of_file).alias("redelivery"))
        .where(F.col("delay_hours") >= F.lit(min_delay_hours))
    )


def replayed_files(feed: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Files delivered more than once; lines whose record changed or that some delivery lacks."""
    rec = F.struct(*[col(f) for f in fields])
    per_line = feed.groupBy("src_file", "line_no").agg(
        F.countDistinct(rec).alias("__versions"), F.countDistinct("landed_at").alias("__line_deliveries")
    )
    per_file = (
        feed.groupBy("src_file")
        .agg(
            F.countDistinct("landed_at").cast("bigint").alias("deliveries"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
        )
        .where(F.col("deliveries") >= 2)
    )
    joined = hot_split_join(per_line, per_file, ["src_file"], how="inner", null_safe=False)
    return joined.groupBy("src_file").agg(
        F.max("deliveries").alias("deliveries"),
        F.min("first_landed").alias("first_landed"),
        F.max("last_landed").alias("last_landed"),
        F.sum(F.when(F.col("__versions") > 1, 1).otherwise(0)).cast("bigint").alias("changed_lines"),
        F.sum(F.when(F.col("__line_deliveries") < F.col("deliveries"), 1).otherwise(0)).cast("bigint").alias("missing_lines"),
    )


def key_mismatches(
    lines: DataFrame,
    line_key: str,
    records: DataFrame,
    record_key: str,
    fields: Sequence[str],
) -> DataFrame:
    """Lines whose key matches no record key ('unknown') or a key with several distinct records ('conflicting').

    Keys compare as raw values; a NULL line key is unknown.  The per-key
    record counts (one row per key) are joined with hot keys broadcast.
    """
    distinct = D.distinct_records(records, fields)
    per_key = distinct.groupBy(col(record_key).alias(line_key)).agg(F.count(F.lit(1)).alias("__versions"))
    joined = hot_split_join(lines, per_key, [line_key], how="left", null_safe=False)
    problem = (
        F.when(F.col("__versions").isNull(), F.lit("unknown"))
        .when(F.col("__versions") >= 2, F.lit("conflicting"))
    )
    return joined.select(*[col(c) for c in lines.columns], problem.alias("problem")).where(F.col("problem").isNotNull())


def review_agreement(reviews: DataFrame, feed: DataFrame, rule_set: RuleSet) -> DataFrame:
    """Confusion counts of steward labels against rule verdicts, per reviewed line.

    Only reviewed lines matter, so the feed is first restricted to them (a
    semi join on the line key) before validity is aggregated per line.
    """
    reviewed = reviews.select("src_file", "line_no").distinct()
    line_invalid = (
        feed.join(reviewed, ["src_file", "line_no"], "left_semi")
        .select("src_file", "line_no", any_invalid(rule_set).alias("__inv"))
        .groupBy("src_file", "line_no")
        .agg(F.max("__inv").alias("rules_invalid"))
    )
    return (
        reviews.select("src_file", "line_no", "is_defect")
        .join(line_invalid, ["src_file", "line_no"], "left")
        .groupBy("is_defect", "rules_invalid")
        .agg(F.count(F.lit(1)).cast("bigint").alias("reviews"))
    )


def id_outcomes(records: DataFrame, fields: Sequence[str], key: str, rule_set: RuleSet) -> DataFrame:
    """Per non-NULL id of one run: its split side and, when unique, whether its record is invalid."""
    distinct = D.distinct_records(records, fields)
    stats = D.key_versions(distinct, [key], fields)
    firsts = stats.where(F.col(D.group_key_names([key])[0]).isNotNull()).select(
        F.col(D.VERSIONS), *[F.col(D.FIRST).getField(f).alias(f) for f in fields]
    )
    unique = F.col(D.VERSIONS) == 1
    return firsts.select(
        col(key),
        F.when(unique, F.lit(D.UNIQUE)).otherwise(F.lit(D.DUPLICATE)).alias("side"),
        F.when(unique, any_invalid(rule_set)).alias("invalid"),
    )


def run_difference(earlier: DataFrame, later: DataFrame, key: str) -> DataFrame:
    """Ids whose (side, invalid) differs between two runs' per-id outcomes; full outer join on the id."""
    a = earlier.select(col(key), F.col("side").alias("side_a"), F.col("invalid").alias("invalid_a"))
    b = later.select(col(key).alias("__kb"), F.col("side").alias("side_b"), F.col("invalid").alias("invalid_b"))
    joined = a.join(b, col(key) == F.col("__kb"), "full_outer")
    same = F.col("side_a").eqNullSafe(F.col("side_b")) & F.col("invalid_a").eqNullSafe(F.col("invalid_b"))
    return joined.where(~same).select(
        F.coalesce(col(key), F.col("__kb")).alias(key), "side_a", "side_b", "invalid_a", "invalid_b"
    )


def rule_failures_by_file(df: DataFrame, rule_set: RuleSet) -> DataFrame:
    """Per landed file, enabled field and rule: lines, lines that fail the rule, and lines where the field is invalid.

    A line counts once however often it was loaded, and fails if any of its rows does.
    """
    fields = rule_set.enabled
    checks = [(f, r) for f in fields for r in f.rules]
    flags = {f"__f{i}": F.coalesce(~rule(r, col(f.name)), F.lit(False)) for i, (f, r) in enumerate(checks)}
    flags |= {f"__i{i}": verdict(col(f.name), f.rules) == NO for i, f in enumerate(fields)}
    # One bit for each flag keeps a line's row small, as there are as many of them as lines.
    names = list(flags)
    words = {f"__w{n // WORD_BITS}": names[n : n + WORD_BITS] for n in range(0, len(names), WORD_BITS)}
    bits = [F.bit_or(reduce(Column.bitwiseOR, [F.when(flags[c], F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, c in enumerate(own)])).alias(w) for w, own in words.items()]
    lines = df.groupBy("src_file", "line_no").agg(*bits)
    sums = [F.sum(F.getbit(w, F.lit(i))).alias(c) for w, own in words.items() for i, c in enumerate(own)]
    files = lines.groupBy("src_file").agg(F.count(F.lit(1)).alias("lines"), *sums)
    rows = [
        F.struct(F.lit(f.name).alias("field_name"), F.lit(r).alias("rule_name"), F.col("lines"), F.col(f"__f{i}").alias("failed"), F.col(f"__i{fields.index(f)}").alias("invalid_lines"))
        for i, (f, r) in enumerate(checks)
    ]
    return files.select(F.lit(rule_set.table_name).alias("table_name"), "src_file", F.inline(F.array(*rows)))
