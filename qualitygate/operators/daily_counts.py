"""What a quality run would have counted on every past evening, from one pass over the feed.

A key's records fall on few days, so each key is first reduced to its new
records per day.  The running number of its records tells on which day the key
turned from unique to conflicting; only the changes are added up over the days.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qualitygate.functions.rules import any_invalid, col
from qualitygate.spec import RuleSet

COUNTS = ("unique_rows", "duplicate_rows", "invalid_rows")


def daily_run_counts(feed: DataFrame, fields: Sequence[str], keys: Sequence[str], rule_set: RuleSet) -> DataFrame:
    """(run_date, unique_rows, duplicate_rows, invalid_rows) for every UTC day from the first landing to the last.

    ``feed`` has the record ``fields`` and ``landed_at``.  Each day counts all
    records landed up to its end.  Keys with a NULL part form one group, of which
    one record is unique.  An empty feed gives no rows.
    """
    rule_set.require_valid(feed.columns)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("landed_at") / 86400).cast("int"))
    records = feed.groupBy(*[col(f) for f in fields]).agg(F.min(day).alias("__day"))
    whole = F.lit(True)
    for key in keys:
        whole = whole & col(key).isNotNull()
    names = [f"__key{i}" for i in range(len(keys))]
    keyed = records.select(*[F.when(whole, col(k)).alias(n) for k, n in zip(keys, names)], "__day", any_invalid(rule_set).cast("int").alias("__bad"))
    landed = keyed.groupBy(*names, "__day").agg(F.count(F.lit(1)).alias("__new"), F.sum("__bad").alias("__bad"))

    by_key = Window.partitionBy(*names).orderBy("__day")
    total = F.sum("__new").over(by_key)
    unique = (F.col(names[0]).isNull() | (total == 1)).cast("long")
    state = landed.select(*names, "__day", unique.alias(COUNTS[0]), (total - unique).alias(COUNTS[1]), (unique * F.least(F.lit(1), F.sum("__bad").over(by_key))).alias(COUNTS[2]))
    changes = state.select("__day", *[(F.col(c) - F.lag(c, 1, 0).over(by_key)).alias(c) for c in COUNTS])
    changes = changes.groupBy("__day").agg(*[F.sum(c).alias(c) for c in COUNTS])

    span = feed.agg(F.min(day).alias("first"), F.max(day).alias("last")).where("first IS NOT NULL")
    days = span.select(F.explode(F.sequence("first", "last")).alias("__day"))
    so_far = Window.partitionBy(F.lit(0)).orderBy("__day")
    counts = [F.sum(F.coalesce(F.col(c), F.lit(0))).over(so_far).cast("long").alias(c) for c in COUNTS]
    return days.join(changes, "__day", "left").select(F.date_format("__day", "yyyyMMdd").alias("run_date"), *counts)
