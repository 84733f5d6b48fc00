"""Exact-copy removal, per-key statistics and numbering of records.

Semantics, shared by every operator here:

* a record is the tuple of record fields; rows equal in all of them (NULL equal
  to NULL, exact text) are copies and count once;
* keys compare exactly as stored (no trimming, case matters); a composite key
  counts as NULL when any part is NULL, and all NULL keys form one group;
* a non-NULL key with one distinct record is *unique*; a key with several is
  *repeated* and every one of its records is a *duplicate*;
* of the NULL-key records exactly one is unique: joins never match NULL, so
  the NULL group is never "repeated", yet only its first record survives.

Each key's records are ordered by their fields, ascending with NULLs first; the
smallest is the key's *first* record (number 1).  The choice is deterministic,
independent of partitioning, and the same in every operator.

Scale design.  Per-key statistics (number of versions and the first record) are
a partial aggregation, so a key holding a third of all rows never lands in one
task.  The unique side comes straight from those statistics.  What labels every
record of a key (the duplicate side, surplus rows) is in ``salted_split``.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qualitygate.functions.records import record_struct
from qualitygate.functions.rules import col
from qualitygate.sources.tables import ensure_checkpoint_dir

VERSIONS = "__qg_versions"
FIRST = "__qg_first"
IS_FIRST = "__qg_is_first"
SIDE = "side"
TAG = "__qg_side"
UNIQUE, DUPLICATE = "unique", "duplicate"
PART = "__qg_part"


def group_key_names(keys: Sequence[str]) -> list[str]:
    return [f"__qg_k{i}" for i in range(len(keys))]


def group_key_columns(keys: Sequence[str]) -> list[Column]:
    """The key as grouping columns; for a composite key all parts are NULL when any is."""
    names = group_key_names(keys)
    if len(keys) == 1:
        return [col(keys[0]).alias(names[0])]
    any_null = reduce(lambda a, b: a | b, [col(k).isNull() for k in keys])
    return [F.when(~any_null, col(k)).alias(n) for k, n in zip(keys, names)]


def distinct_records(df: DataFrame, fields: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct record; map-side partial aggregation drops most copies before the shuffle."""
    fields = list(fields or df.columns)
    return df.select(*[col(f) for f in fields]).distinct()


def key_versions(distinct: DataFrame, keys: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Per key group: the number of distinct records and the first record (a struct).

    Input must already be distinct.  Columns: the group keys, ``VERSIONS`` and ``FIRST``.
    """
    return (
        distinct.select(*group_key_columns(keys), record_struct(fields).alias("__qg_rec"))
        .groupBy(*group_key_names(keys))
        .agg(F.count(F.lit(1)).alias(VERSIONS), F.min("__qg_rec").alias(FIRST))
    )


def _first_fields(stats: DataFrame, fields: Sequence[str]) -> DataFrame:
    return stats.select(*[F.col(FIRST).getField(f).alias(f) for f in fields])


def unique_records(distinct: DataFrame, keys: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """The unique side: the record of every single-version key, plus the first NULL-key record.

    Read from the per-key statistics alone; no join.
    """
    stats = key_versions(distinct, keys, fields)
    keep = col(group_key_names(keys)[0]).isNull() | (F.col(VERSIONS) == 1)
    return _first_fields(stats.where(keep), fields)


def number_records(distinct: DataFrame, keys: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Number each key's distinct records 1..n as ``rn``, in field order; NULL keys are one group.

    Records are range-partitioned by key and fields, so a key of any size lies in
    neighbouring partitions in its final order.  Each partition numbers its own
    records and adds what the key has in earlier ones.  Only the first key of a
    partition can have begun before it, so the table of these offsets has at
    most one row per partition and is broadcast.
    """
    gk = group_key_names(keys)
    ensure_checkpoint_dir(distinct.sparkSession)
    order = [col(f).asc_nulls_first() for f in fields]
    rows = distinct.select(*[col(f) for f in fields], *group_key_columns(keys))
    ranged = rows.repartitionByRange(*[col(g).asc_nulls_first() for g in gk], *order)
    # Range bounds come from a sample, so the partition numbers are stored before they are read twice.
    ranged = ranged.withColumn(PART, F.spark_partition_id()).checkpoint()

    sizes = ranged.groupBy(*gk, PART).agg(F.count(F.lit(1)).alias("__qg_n"))
    earlier = Window.partitionBy(*gk).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    other = [f"__qg_o{i}" for i in range(len(gk))]
    offsets = sizes.select(
        *[col(g).alias(o) for g, o in zip(gk, other)], F.col(PART).alias("__qg_opart"), F.sum("__qg_n").over(earlier).alias("__qg_off")
    ).where("__qg_off IS NOT NULL")
    same = reduce(lambda a, b: a & b, [col(g).eqNullSafe(col(o)) for g, o in zip(gk, other)], F.col(PART) == F.col("__qg_opart"))

    local = F.row_number().over(Window.partitionBy(*gk, PART).orderBy(*order))
    numbered = ranged.withColumn("__qg_lrn", local).join(F.broadcast(offsets), same, "left")
    return numbered.select(*[col(f) for f in fields], (F.col("__qg_lrn") + F.coalesce("__qg_off", F.lit(0))).cast("int").alias("rn"))


# Join-based forms.  They combine a table of first records with a table of
# surplus records of the same key, like an analyst would with two result
# tables.  NULL keys never match, so a NULL-key first record is always unique.


def _key_set(surplus: DataFrame, keys: Sequence[str]) -> DataFrame:
    # One row per surplus key, so the join's right side carries no hot key.
    return surplus.select(*[col(k) for k in keys]).distinct()


def unique_keys_anti_join(first: DataFrame, surplus: DataFrame, keys: Sequence[str]) -> DataFrame:
    """First records whose key has no surplus record (NULL keys never match)."""
    return first.join(_key_set(surplus, keys), on=list(keys), how="left_anti")


def repeated_keys_semi_join(first: DataFrame, surplus: DataFrame, keys: Sequence[str]) -> DataFrame:
    """First records whose key has a surplus record (NULL keys never match)."""
    return first.join(_key_set(surplus, keys), on=list(keys), how="left_semi")


def duplicate_groups_union(surplus: DataFrame, first_repeated: DataFrame) -> DataFrame:
    """Bag union by column name of surplus records and first records of repeated keys."""
    return surplus.unionByName(first_repeated)
