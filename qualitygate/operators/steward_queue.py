"""Open decisions about employee ids, shared out evenly among the stewards."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qualitygate.functions.rules import col, failed_fields
from qualitygate.spec import RuleSet

BUCKETS = 1024


def open_decisions(feed: DataFrame, reviews: DataFrame, fields: Sequence[str], rule_set: RuleSet, not_keys: Sequence[str], key: str = "id") -> DataFrame:
    """(key, problem, fields, changed_at) per key whose records conflict or whose only record is invalid.

    ``changed_at`` is when the key's newest distinct record first landed.  A review
    of one of the key's lines from that time on settles it.  NULL and ``not_keys``
    name nobody.  Lines delivered again unchanged make no new record.
    """
    rule_set.require_valid(feed.columns)
    named = feed.where(col(key).isNotNull() & ~col(key).isin(*not_keys))
    records = named.groupBy(*[col(f) for f in fields]).agg(F.min("landed_at").alias("__landed"))
    others = [f for f in fields if f != key]
    spread = [F.struct(F.count(col(f)).alias("n"), F.min(col(f)).alias("low"), F.max(col(f)).alias("high")).alias(f"__{i}") for i, f in enumerate(others)]
    ids = records.groupBy(col(key).alias(key)).agg(
        F.count(F.lit(1)).alias("__n"), F.max("__landed").alias("changed_at"), F.max(failed_fields(rule_set)).alias("__failed"), *spread
    )
    none = F.array().cast("array<string>")
    differing = []
    for i, field in enumerate(others):
        s = F.col(f"__{i}")
        same = (s.n == 0) | ((s.n == F.col("__n")) & (s.low == s.high))
        differing.append(F.when(same, none).otherwise(F.array(F.lit(field))))
    conflict = F.col("__n") > 1
    found = ids.select(
        key,
        F.when(conflict, "conflict").when(F.col("__failed").isNotNull(), "invalid").alias("problem"),
        F.when(conflict, F.concat(none, *differing)).otherwise(F.col("__failed")).alias("fields"),
        "changed_at",
    ).where("problem IS NOT NULL")
    lines = named.select("src_file", "line_no", col(key).alias(key)).distinct()
    newest = reviews.groupBy("src_file", "line_no").agg(F.max("reviewed_at").alias("__reviewed"))
    reviewed = lines.join(newest, ["src_file", "line_no"]).groupBy(key).agg(F.max("__reviewed").alias("__reviewed"))
    left = found.join(reviewed, key, "left").where("__reviewed IS NULL OR __reviewed < changed_at")
    return left.select(key, "problem", "fields", "changed_at")


def shared_out(tasks: DataFrame, people: DataFrame, key: str = "id") -> DataFrame:
    """Adds ``reviewer``: each of ``people`` (reviewer) gets as many ``tasks`` as any other, or one more or less.

    Tasks are numbered bucket by bucket, so no task sorts them all.  ``tasks`` is
    read twice and must give the same rows.  Without people, ``reviewer`` is NULL.
    """
    people = people.where("reviewer IS NOT NULL").select("reviewer").distinct()
    turns = people.count()
    if not turns:
        return tasks.withColumn("reviewer", F.lit(None).cast("string"))
    people = people.withColumn("__turn", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("reviewer")) - 1)
    dealt = tasks.withColumn("__bucket", F.pmod(F.xxhash64(key), F.lit(BUCKETS)))
    before = F.sum("n").over(Window.partitionBy(F.lit(0)).orderBy("__bucket")) - F.col("n")
    starts = dealt.groupBy("__bucket").agg(F.count(F.lit(1)).alias("n")).select("__bucket", before.alias("__before"))
    place = F.row_number().over(Window.partitionBy("__bucket").orderBy(key)) - 1
    numbered = dealt.withColumn("__place", place).join(starts, "__bucket")
    numbered = numbered.withColumn("__turn", F.pmod(F.col("__before") + F.col("__place"), F.lit(turns)))
    return numbered.join(people, "__turn").select(*tasks.columns, "reviewer")
