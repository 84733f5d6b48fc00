"""One record per key, merged field by field from all of its lines by the latest valid value."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualitygate.functions.rules import col, field_ok
from qualitygate.spec import RuleSet

# Which of several lines is the later one.
LINE_ORDER = ("extract_date", "src_file", "line_no", "landed_at")
REPAIRED, VERSIONS = "repaired_fields", "versions"


def golden_records(lines: DataFrame, fields: Sequence[str], rule_set: RuleSet, key: str = "id", not_keys: Sequence[str] = ()) -> DataFrame:
    """(fields, repaired_fields, versions): one row per valid key other than ``not_keys``.

    Each field has its value in the key's last line where the rules accept it, or NULL
    if they never do.  ``repaired_fields`` names those that are invalid in the very
    last line but were valid before, NULL if there are none, and ``versions`` counts the
    key's distinct records.  Fields without enabled rules are always valid.

    Equal records are reduced to their last line first, so repeated deliveries and keys
    with very many lines are settled by partial aggregation.
    """
    rules = {f.name: f.rules for f in rule_set.enabled}

    def valid(name: str) -> Column:
        return F.coalesce(field_ok(col(name), rules[name]), F.lit(False)) if name in rules else F.lit(True)

    usable = lines.where(col(key).isNotNull() & valid(key) & ~col(key).isin(list(not_keys)))
    records = usable.groupBy(*[col(f) for f in fields]).agg(F.max(F.struct(*[col(c) for c in LINE_ORDER])).alias("__last"))
    others = [f for f in fields if f != key]
    latest = [F.max(F.when(valid(f), F.struct("__last", col(f).alias("value")))).alias(f"__{i}") for i, f in enumerate(others)]
    newest = F.max(F.struct("__last", F.array(*[valid(f) for f in others]).alias("valid"))).alias("__newest")
    merged = records.groupBy(col(key)).agg(*latest, newest, F.count(F.lit(1)).alias(VERSIONS))
    mended = [F.when(~F.col("__newest.valid")[i] & F.col(f"__{i}").isNotNull(), F.lit(f)) for i, f in enumerate(others)]
    repaired = F.array_compact(F.array(*mended))
    values = {f: F.col(f"__{i}.value").alias(f) for i, f in enumerate(others)} | {key: col(key)}
    return merged.select(*[values[f] for f in fields], F.when(F.size(repaired) > 0, repaired).alias(REPAIRED), VERSIONS)
