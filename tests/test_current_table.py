"""The current table loses no line when more of a period lands after it was applied."""

from pyspark.sql import functions as F

from qualitygate.plans.common import employee_feed
from qualitygate.plans.upsert_queries import apply_landed


def test_lines_landed_later_are_merged_and_reruns_change_nothing(spark, sf001, tmp_path):
    feed = employee_feed(spark, sf001)
    middle = feed.agg(F.expr("percentile_approx(landed_at, 0.5)")).first()[0]
    part, whole = str(tmp_path / "part"), str(tmp_path / "whole")
    apply_landed(spark, feed.where(F.col("landed_at") <= F.lit(middle)), part)
    expected = sorted(map(repr, apply_landed(spark, feed, whole).read().collect()))
    for _ in range(2):
        assert sorted(map(repr, apply_landed(spark, feed, part).read().collect())) == expected
