"""Joins that stay balanced when a few keys carry a large share of the rows.

A placeholder id, a NULL key or one huge file can hold a third of a table.  A
plain shuffle join sends all rows of such a key to one task.  ``hot_split_join``
splits the keys instead:

* hot keys carry more than ``hot_share`` of the large side's rows.  Fewer than
  ``1 / hot_share`` keys can qualify, so their per-key rows are broadcast (a
  proven size bound) and joined map-side without moving the large side;
* every other key carries at most ``hot_share`` of the rows and is joined by an
  ordinary shuffle on the key.

The share threshold is computed inside the plan as a scalar subquery, so no
driver round trip is needed and the plan stays lazy.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualitygate.functions.rules import col

# Keys above this share of the rows are joined by broadcast; fewer than 1000 keys qualify.
DEFAULT_HOT_SHARE = 0.001
HOT = "__qg_hot"
FOUND = "__qg_found"


def _equal(left: Sequence[str], right: Sequence[str], null_safe: bool) -> Column:
    parts = [
        col(a).eqNullSafe(col(b)) if null_safe else col(a) == col(b) for a, b in zip(left, right)
    ]
    return reduce(lambda x, y: x & y, parts)


def _aliased_keys(df: DataFrame, keys: Sequence[str], prefix: str) -> tuple[DataFrame, list[str]]:
    """Rename the key columns so both join sides have distinct attributes."""
    names = [f"{prefix}{i}" for i in range(len(keys))]
    mapping = dict(zip(keys, names))
    renamed = df.select(*[col(c).alias(mapping.get(c, c)) for c in df.columns])
    return renamed, names


def restrict_to_keys(
    df: DataFrame, key_df: DataFrame, keys: Sequence[str], how: str, null_safe: bool = True
) -> DataFrame:
    """Semi (``left_semi``) or anti (``left_anti``) join of ``df`` with a small, broadcast key set."""
    other, names = _aliased_keys(key_df.select(*[col(k) for k in keys]), keys, "__hk")
    return df.join(F.broadcast(other), _equal(keys, names, null_safe), how)


def hot_keys(big: DataFrame, keys: Sequence[str], hot_share: float = DEFAULT_HOT_SHARE) -> DataFrame:
    """Keys holding more than ``hot_share`` of ``big``'s rows; fewer than ``1/hot_share`` of them.

    Counting is a partial aggregation, so a hot key never concentrates in one task.
    """
    total = big.agg(F.count(F.lit(1))).scalar()
    return (
        big.groupBy(*[col(k) for k in keys])
        .agg(F.count(F.lit(1)).alias("__rows"))
        .where(F.col("__rows") > total * F.lit(hot_share))
        .select(*[col(k) for k in keys])
    )


def hot_split_join(
    big: DataFrame,
    per_key: DataFrame,
    keys: Sequence[str],
    *,
    how: str = "inner",
    weight: str | None = None,
    hot_share: float = DEFAULT_HOT_SHARE,
    null_safe: bool = True,
) -> DataFrame:
    """Join ``big`` to ``per_key`` (at most one row per key) on ``keys``.

    ``how`` is ``inner`` or ``left``.  ``weight`` names a ``per_key`` column
    holding the number of ``big`` rows of each key; when given, hot keys are
    read from it instead of counting ``big`` again.  With ``null_safe`` a NULL
    key matches a NULL key.  The result has ``big``'s columns followed by
    ``per_key``'s non-key columns.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type {how!r}")

    if not null_safe:
        # A NULL key can never match: such rows skip the join instead of all
        # hashing to one shuffle partition.
        any_null = reduce(lambda a, b: a | b, [col(k).isNull() for k in keys])
        matched = hot_split_join(
            big.where(~any_null), per_key, keys, how=how, weight=weight, hot_share=hot_share, null_safe=True
        )
        if how == "inner":
            return matched
        extra = [F.lit(None).cast(f.dataType).alias(f.name) for f in per_key.schema.fields if f.name not in keys]
        unmatched = big.where(any_null).select(*[col(c) for c in big.columns], *extra)
        return matched.unionByName(unmatched)

    if weight is not None:
        total = per_key.agg(F.sum(col(weight))).scalar()
        is_hot = col(weight) > total * F.lit(hot_share)
        hot_per_key = per_key.where(is_hot).withColumn(FOUND, F.lit(True))
        cold_per_key = per_key.where(~is_hot)
    else:
        hot_key_df = hot_keys(big, keys, hot_share)
        found = restrict_to_keys(per_key, hot_key_df, keys, "left_semi", null_safe).withColumn(FOUND, F.lit(True))
        # Every hot key gets a row, also when ``per_key`` lacks it; both sides are bounded.
        hk, hk_names = _aliased_keys(hot_key_df, keys, "__hk")
        hot_per_key = hk.join(F.broadcast(found), _equal(hk_names, keys, null_safe), "left").drop(*keys)
        hot_per_key = hot_per_key.select(
            *[col(n).alias(k) for n, k in zip(hk_names, keys)], *[c for c in found.columns if c not in keys]
        )
        cold_per_key = restrict_to_keys(per_key, hot_key_df, keys, "left_anti", null_safe)

    # One pass over ``big``: a broadcast left join attaches the hot keys' rows
    # and marks them; only unmarked rows go on to the shuffle join.
    hot_pk, names = _aliased_keys(hot_per_key.withColumn(HOT, F.lit(True)), keys, "__pk")
    cold_pk, _ = _aliased_keys(cold_per_key, keys, "__pk")
    cond = _equal(keys, names, null_safe)
    marked = big.join(F.broadcast(hot_pk), cond, "left")
    hot_part = marked.where(F.col(HOT).isNotNull())
    if how == "inner":
        hot_part = hot_part.where(F.col(FOUND).isNotNull())
    hot_part = hot_part.drop(HOT, FOUND)
    cold_rows = marked.where(F.col(HOT).isNull()).select(*[col(c) for c in big.columns])
    cold_part = cold_rows.join(cold_pk, cond, how)
    return hot_part.unionByName(cold_part).drop(*names)
