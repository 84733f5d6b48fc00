"""Row positions in a total order without sorting a whole group in one task.

``spread_positions`` cuts each group into buckets that follow the order, numbers
rows inside each bucket, and adds the rows of earlier buckets.  A group of any
size is thus numbered by many tasks; only one row per bucket meets in a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def spread_positions(
    df: DataFrame, group: list[str], bucket: Column, order: list[Column], measures: dict[str, Column]
) -> DataFrame:
    """Adds running sums of ``measures`` up to and including each row, in the order of its group.

    ``bucket`` must not decrease along ``order``.  ``df`` is read twice, so it
    must give the same rows each time.  Group columns must not hold NULL.
    """
    rows = df.withColumn("__bucket", bucket).withColumns({f"__{name}": value for name, value in measures.items()})
    keys = [*group, "__bucket"]
    sums = rows.groupBy(*keys).agg(*[F.sum(f"__{name}").alias(f"__sum_{name}") for name in measures])
    earlier = Window.partitionBy(*group).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(*keys, *[F.coalesce(F.sum(f"__sum_{name}").over(earlier), F.lit(0)).alias(f"__before_{name}") for name in measures])
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = rows.join(before, keys)
    running = {name: F.col(f"__before_{name}") + F.sum(f"__{name}").over(inside) for name in measures}
    return joined.withColumns(running).drop("__bucket", *[f"__{n}" for n in measures], *[f"__before_{n}" for n in measures])
