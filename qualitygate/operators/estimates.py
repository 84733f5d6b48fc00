"""Cheap estimates for sizing and monitoring runs: sketches instead of exact passes.

* distinct counts use HyperLogLog++ (``approx_count_distinct``), whose
  per-group state is a few kilobytes however many values there are;
* heavy hitters use Spark's frequent-items sketch, whose size is bounded and which
  partial aggregation merges;
* quantiles use Spark's ``percentile_approx`` (a mergeable quantile sketch);
* rates come from a Bernoulli sample of the rows.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualitygate.functions.records import FINGERPRINT_NULL, FINGERPRINT_SEPARATOR, text_length
from qualitygate.functions.rules import any_invalid, col
from qualitygate.spec import RuleSet

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
# Counters per Misra-Gries summary: the estimate is low by at most rows / (counters + 1).
HEAVY_HITTER_COUNTERS = 20_000
# Accuracy of the quantile sketch: rank error at most rows / accuracy.
QUANTILE_ACCURACY = 10_000


def record_text(fields: Sequence[str]):
    """An injective text form of a record (for values without U+001F), NULL marked by U+0000."""
    return F.concat_ws(FINGERPRINT_SEPARATOR, *[F.coalesce(col(f).cast("string"), F.lit(FINGERPRINT_NULL)) for f in fields])


def distinct_keys_per_group(df: DataFrame, group: str, key: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per raw group value: estimated distinct non-NULL keys and the exact row count."""
    return df.groupBy(col(group)).agg(
        F.approx_count_distinct(col(key), rsd).cast("double").alias("distinct_ids"),
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
    )


def distinct_records_per_group(
    df: DataFrame, group: str, fields: Sequence[str], key: str, rsd: float = DISTINCT_RSD
) -> DataFrame:
    """Per group: exact rows, estimated distinct records and distinct non-NULL keys."""
    return df.groupBy(col(group)).agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.approx_count_distinct(record_text(fields), rsd).cast("double").alias("est_records"),
        F.approx_count_distinct(col(key), rsd).cast("double").alias("est_ids"),
    )


def heavy_hitters(
    df: DataFrame,
    key: str,
    min_share: float = 0.01,
    counters: int = HEAVY_HITTER_COUNTERS,
) -> DataFrame:
    """Keys carrying at least ``min_share`` of all rows, with an estimated row count.

    One aggregation with Spark's frequent-items sketch, which tracks at most
    ``counters`` keys.  At most ``1 / min_share`` keys can qualify; twice as many
    are taken from the sketch, as NULL may be among them.
    """
    most = int(2 / min_share) + 1
    item = col(key).cast("string")
    row = df.select(item.alias("value")).agg(
        F.expr(f"approx_top_k(value, {most}, {max(counters, most)})").alias("top"), F.count(F.lit(1)).alias("total")
    )
    found = row.select("total", F.inline("top"))
    return found.where(F.col("item").isNotNull() & (F.col("count") >= F.col("total") * F.lit(min_share))).select(
        F.col("item").alias(key), F.col("count").cast("double").alias("est_lines")
    )


def length_quantiles(df: DataFrame, fields: Sequence[str], accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per field: non-NULL values, approximate 50/90/99th percentile of length, exact maximum."""
    aggs = []
    for i, f in enumerate(fields):
        length = text_length(col(f).cast("string"))
        aggs += [
            F.count(col(f)).alias(f"__n{i}"),
            F.percentile_approx(length, [0.5, 0.9, 0.99], accuracy).alias(f"__q{i}"),
            F.max(length).alias(f"__m{i}"),
        ]
    row = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(f).alias("field_name"),
                F.col(f"__n{i}").cast("bigint").alias("n"),
                F.col(f"__q{i}")[0].cast("int").alias("p50"),
                F.col(f"__q{i}")[1].cast("int").alias("p90"),
                F.col(f"__q{i}")[2].cast("int").alias("p99"),
                F.col(f"__m{i}").cast("int").alias("max_length"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return row.select(F.inline(entries))


def sampled_invalid_share(
    df: DataFrame, rule_set: RuleSet, seed: int = 42, target_rows: int = 10_000, min_fraction: float = 0.01
) -> DataFrame:
    """Invalid share estimated on a Bernoulli sample of about ``target_rows`` rows.

    Each row is kept with probability max(min_fraction, min(1, target_rows / N));
    the rules run on the sample only.
    """
    total = df.agg(F.count(F.lit(1))).scalar()
    fraction = F.greatest(F.lit(min_fraction), F.least(F.lit(1.0), F.lit(float(target_rows)) / total))
    sample = df.where(F.rand(seed) < fraction)
    return sample.agg(
        F.count(F.lit(1)).cast("bigint").alias("sampled_rows"),
        F.avg(any_invalid(rule_set).cast("double")).alias("invalid_share"),
    )
