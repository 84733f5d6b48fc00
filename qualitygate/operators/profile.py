"""Profiles of raw field values and of the record keys.

Fields are profiled by unpivoting to (field, value) and counting each pair
first: repeated values (departments, ages, placeholders) collapse map-side, so
the shuffle carries distinct pairs, not rows.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qualitygate.functions.records import id_normal_form, is_ascii_digits, strip_unicode_space, text_length
from qualitygate.functions.rules import BLANK_KEYWORD, INVALID_VALUE, col, rule
from qualitygate.operators import duplicates as D
from qualitygate.spec import KNOWN_RULES

# Look-alikes of empty or placeholder values, compared trimmed and lower-cased.
NEAR_MISS_FORMS = ("", "no_value", "blank", "n/a")


def field_values(df: DataFrame, fields: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """One row per input row and field: ``field_name`` and the value as text."""
    pairs = F.array(*[F.struct(F.lit(f).alias("field_name"), col(f).cast("string").alias("value")) for f in fields])
    return df.select(*[col(c) for c in keep], F.inline(pairs))


def value_profile(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Per field: rows, NULLs, blanks, placeholders, distinct values, shortest and longest value."""
    counted = field_values(df, fields).groupBy("field_name", "value").agg(F.count(F.lit(1)).alias("__c"))
    v = F.col("value")
    c = F.col("__c")
    trimmed = F.trim(v)
    return counted.groupBy("field_name").agg(
        F.sum(c).cast("bigint").alias("row_count"),
        F.sum(F.when(v.isNull(), c).otherwise(0)).cast("bigint").alias("nulls"),
        F.sum(F.when(v.isNotNull() & (trimmed == ""), c).otherwise(0)).cast("bigint").alias("blanks"),
        F.sum(F.when(trimmed.isin(INVALID_VALUE, BLANK_KEYWORD), c).otherwise(0)).cast("bigint").alias("placeholders"),
        F.count(v).cast("bigint").alias("distinct_values"),
        F.min(text_length(v)).cast("int").alias("min_length"),
        F.max(text_length(v)).cast("int").alias("max_length"),
    )


def passes_all_rules(v: Column) -> Column:
    oks = [rule(r, v) for r in KNOWN_RULES]
    out = oks[0]
    for o in oks[1:]:
        out = out & o
    return F.coalesce(out, F.lit(False))


def near_misses(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Values that pass every rule yet, stripped of Unicode space and lower-cased, look empty or like a placeholder."""
    v = F.col("value")
    looks_empty = F.lower(strip_unicode_space(v)).isin(*NEAR_MISS_FORMS)
    return (
        field_values(df, fields)
        .where(passes_all_rules(v) & looks_empty)
        .groupBy("field_name", "value")
        .agg(F.count(F.lit(1)).cast("bigint").alias("occurrences"))
    )


def padded_key_collisions(df: DataFrame, key: str = "id") -> DataFrame:
    """Normal forms (spaces trimmed, leading zeros stripped) shared by two or more raw ids.

    Lines are counted per raw id first, so each normal form groups distinct
    raw ids only; the variant list is bounded by the padding forms of one number.
    """
    per_id = df.where(col(key).isNotNull()).groupBy(col(key).alias("__id")).agg(F.count(F.lit(1)).alias("__lines"))
    norm = id_normal_form(F.col("__id"))
    return (
        per_id.select("__id", "__lines", norm.alias("normal_id"))
        .where(is_ascii_digits(F.col("normal_id")))
        .groupBy("normal_id")
        .agg(
            F.count(F.lit(1)).alias("__n"),
            F.sort_array(F.collect_list("__id")).alias("variants"),
            F.sum("__lines").cast("bigint").alias("lines"),
        )
        .where(F.col("__n") >= 2)
        .select("normal_id", "variants", "lines")
    )


def conflict_groups(feed: DataFrame, fields: Sequence[str], key: str | Sequence[str] = "id") -> DataFrame:
    """Per key with two or more distinct records: versions, lines, files, first and last landing.

    Keys with a NULL part are left out.  Both per-key tables hold one row per
    key, so the final join carries no hot key.
    """
    keys = [key] if isinstance(key, str) else list(key)
    present = reduce(lambda a, b: a & b, [col(k).isNotNull() for k in keys])
    distinct = D.distinct_records(feed, fields)
    versions = (
        distinct.where(present)
        .groupBy(*[col(k) for k in keys])
        .agg(F.count(F.lit(1)).cast("bigint").alias("versions"))
        .where(F.col("versions") >= 2)
    )
    lines = (
        feed.where(present)
        .groupBy(*[col(k).alias(f"__k{i}") for i, k in enumerate(keys)])
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("lines"),
            F.countDistinct("src_file").cast("bigint").alias("files"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
        )
    )
    cond = reduce(lambda a, b: a & b, [col(k) == F.col(f"__k{i}") for i, k in enumerate(keys)])
    return versions.join(lines, cond, "inner").select(
        *keys, "versions", "lines", "files", "first_landed", "last_landed"
    )


def conflict_field_differences(
    feed: DataFrame, fields: Sequence[str], key: str = "id", exclude: Sequence[str] = ("0",)
) -> DataFrame:
    """Per repeated key, the fields whose values are not the same in all its distinct records.

    A field is constant when all its values are NULL, or none is NULL and the
    minimum equals the maximum; all partial aggregates.
    """
    distinct = D.distinct_records(feed, fields)
    others = [f for f in fields if f != key]
    aggs = [F.count(F.lit(1)).alias("__n")]
    for i, f in enumerate(others):
        aggs += [
            F.count(col(f)).alias(f"__c{i}"),
            F.min(col(f)).alias(f"__lo{i}"),
            F.max(col(f)).alias(f"__hi{i}"),
        ]
    per_key = distinct.where(col(key).isNotNull() & ~col(key).isin(*exclude)).groupBy(col(key).alias(key)).agg(*aggs)
    empty = F.array().cast("array<string>")
    parts = []
    for i, f in enumerate(others):
        c, n = F.col(f"__c{i}"), F.col("__n")
        differs = ((c > 0) & (c < n)) | (F.col(f"__lo{i}") != F.col(f"__hi{i}"))
        parts.append(F.when(differs, F.array(F.lit(f))).otherwise(empty))
    return per_key.where(F.col("__n") >= 2).select(
        key, F.col("__n").cast("bigint").alias("versions"), F.concat(*parts).alias("differing_fields")
    )


def top_keys(feed: DataFrame, fields: Sequence[str], key: str = "id", k: int = 20) -> DataFrame:
    """The ``k`` keys with most lines (ties by key), their distinct records and share of all lines.

    The ranking is a per-partition top-k merged on the driver side of the
    plan (``TakeOrderedAndProject``); only the winners' rows are deduplicated
    to count versions.
    """
    total = feed.agg(F.count(F.lit(1))).scalar()
    per_key = feed.where(col(key).isNotNull()).groupBy(col(key).alias(key)).agg(
        F.count(F.lit(1)).cast("bigint").alias("lines")
    )
    top = per_key.orderBy(F.col("lines").desc(), col(key).asc()).limit(k)
    winners = feed.join(F.broadcast(top.select(col(key).alias("__t"))), col(key) == F.col("__t"), "left_semi")
    versions = (
        D.distinct_records(winners, fields)
        .groupBy(col(key).alias("__v"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("versions"))
    )
    ranked = top.join(F.broadcast(versions), col(key) == F.col("__v"), "left")
    rank = F.row_number().over(Window.orderBy(F.col("lines").desc(), col(key).asc()))
    return ranked.select(
        rank.cast("int").alias("hot_rank"),
        col(key),
        "lines",
        F.coalesce(F.col("versions"), F.lit(0)).cast("bigint").alias("versions"),
        (F.col("lines") / total).cast("double").alias("share"),
    )


def conflict_values(df: DataFrame, fields: Sequence[str], keys: Sequence[str], values: Sequence[str], landed: str = "landed_at") -> DataFrame:
    """Per non-NULL key with several distinct records: its distinct ``values``, when they landed, and their lines.

    Two records differ exactly if the smallest and the largest of a key do, so
    rows are reduced to one per key and values before keys are compared.
    """
    record = F.struct(*[col(f) for f in fields])
    known = df.where(" AND ".join(f"`{k}` IS NOT NULL" for k in keys))
    found = known.groupBy(*keys, *values).agg(
        F.min(landed).alias("first_landed"),
        F.max(landed).alias("last_landed"),
        F.count(F.lit(1)).alias("lines"),
        F.min(record).alias("__low"),
        F.max(record).alias("__high"),
    )
    conflicts = found.groupBy(*keys).agg(F.min("__low").alias("__low"), F.max("__high").alias("__high"))
    conflicts = conflicts.where("__low != __high").select(*keys)
    return found.drop("__low", "__high").join(conflicts, list(keys), "left_semi")
