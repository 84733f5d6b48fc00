"""The duplicate split with one large shuffle, salting hot keys.

A plain split shuffles the records three times: by all fields to drop copies, by
key for the statistics, and by key again to join the two.  Here the records are
shuffled once, by a hash of the key and a salt:

1. a pass over the key column alone finds the hot keys and how many slices
   each needs (about ``rows_per_slice`` rows per slice).  The table holds a
   hash and a count per hot key and is broadcast;
2. every record gets a salt: a hash of its fields modulo its key's slice
   count for a hot key, 0 otherwise.  Equal records get equal salts, so
   copies meet;
3. one exchange partitions the records by a hash of key and salt, the only column that
   moves with them.  All later steps need only that partitioning;
4. within its slice every record gets its place and the number of records.  For a
   cold key that is all there is to know.  A hot key's slices combine into one row,
   and these few rows are broadcast, so no record moves again.

Telling the sides apart takes less: a cold key's number of records, and of the hot keys
and the NULL key the smallest and the largest record.

No slice of a hot key holds much more than ``rows_per_slice`` rows, and no
record is ever broadcast.  Copies are shuffled once before they are dropped,
which is the price of the single exchange.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qualitygate.functions.records import record_struct
from qualitygate.functions.rules import col
from qualitygate.operators import duplicates as D
from qualitygate.operators.skew import DEFAULT_HOT_SHARE

KEY_HASH = "__qg_kh"
# A hash of key and salt; odd for the slices of hot keys, even for other keys.
SALTED = "__qg_salted"
SALTS = "__qg_nsalts"
PLACE, IN_SLICE = "__qg_place", "__qg_in_slice"
LAST = "__qg_last"
# A hot key is cut into slices of about this many rows.
ROWS_PER_SLICE = 1_000_000
# Key hashes are first counted by this many buckets.
BUCKETS = 1 << 16


def _key_hash(keys: Sequence[str]) -> Column:
    names = D.group_key_names(keys)
    # Values are hashed, not their text: 0.0 and -0.0 are one key.  A NULL leaves the hash as it is, so flags tell it apart.
    parts = [col(n) for n in names] + [col(n).isNull() for n in names]
    return F.xxhash64(*parts)


def _same_key(left: Sequence[str], right: Sequence[str]) -> Column:
    return reduce(lambda x, y: x & y, [col(a).eqNullSafe(col(b)) for a, b in zip(left, right)])


def _is_hot() -> Column:
    return F.col(SALTED).bitwiseAND(F.lit(1)) == 1


class SaltedSplit:
    """Distinct records, per-key statistics and side labels from one shuffle.

    A key is hot when it carries more than ``hot_share`` of all rows or more than
    ``rows_per_slice`` rows, so there are fewer than ``1 / hot_share`` or
    ``total / rows_per_slice`` of them.  It is cut into
    ``ceil(rows / rows_per_slice)`` slices, at least two.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        fields: Sequence[str] | None = None,
        hot_share: float = DEFAULT_HOT_SHARE,
        rows_per_slice: int = ROWS_PER_SLICE,
    ):
        self.keys = list(keys)
        self.fields = list(fields or df.columns)
        gk = D.group_key_names(self.keys)
        self.gk = gk

        recs = df.select(*[col(f) for f in self.fields], *D.group_key_columns(self.keys))
        recs = recs.withColumn(KEY_HASH, _key_hash(self.keys))

        # Hot keys from the key column alone.  Only those of crowded buckets are counted one by one,
        # so what is shuffled does not grow with the number of keys.
        total = recs.agg(F.count(F.lit(1))).scalar()
        threshold = F.least(total * F.lit(hot_share), F.lit(float(rows_per_slice)))
        bucket = F.pmod(F.col(KEY_HASH), F.lit(BUCKETS))
        crowded = recs.groupBy(bucket.alias("__qg_crowded")).agg(F.count(F.lit(1)).alias("__qg_rows")).where(F.col("__qg_rows") > threshold)
        hot = (
            recs.join(F.broadcast(crowded.select("__qg_crowded")), bucket == F.col("__qg_crowded"), "left_semi")
            .groupBy(KEY_HASH)
            .agg(F.count(F.lit(1)).alias("__qg_rows"))
            .where(F.col("__qg_rows") > threshold)
            .select(
                F.col(KEY_HASH).alias("__qg_hh"),
                F.greatest(F.lit(2), F.ceil(F.col("__qg_rows") / F.lit(rows_per_slice))).cast("int").alias(SALTS),
            )
        )
        marked = recs.join(F.broadcast(hot), F.col(KEY_HASH) == F.col("__qg_hh"), "left").drop("__qg_hh")
        is_hot = F.col(SALTS).isNotNull()
        salt = F.when(is_hot, F.pmod(F.xxhash64(*[col(f) for f in self.fields]), F.col(SALTS))).otherwise(F.lit(0))
        salted = F.shiftleft(F.xxhash64(KEY_HASH, salt.cast("int")), 1).bitwiseOR(is_hot.cast("long"))
        spread = marked.select(*[col(f) for f in self.fields], salted.alias(SALTED)).repartition(SALTED)

        # Every added column is a function of the fields, so this is the distinct records.
        self.distinct = spread.distinct().select("*", *D.group_key_columns(self.keys))
        # The smallest and the largest record of each hot key and of the NULL key.
        self.extremes = (
            marked.where(is_hot | col(gk[0]).isNull())
            .select(*gk, record_struct(self.fields).alias("__qg_rec"))
            .groupBy(*gk)
            .agg(F.min("__qg_rec").alias(D.FIRST), F.max("__qg_rec").alias(LAST))
        )
        self.slices = self.distinct.groupBy(SALTED, *gk).agg(
            F.count(F.lit(1)).alias(D.VERSIONS), F.min(record_struct(self.fields)).alias(D.FIRST)
        )
        # A hot key's slices combine into its statistics: at most its slice count of rows each.
        hot_stats = (
            self.slices.where(_is_hot())
            .groupBy(*gk)
            .agg(F.sum(D.VERSIONS).alias(D.VERSIONS), F.min(D.FIRST).alias(D.FIRST))
        )
        cold_stats = self.slices.where(~_is_hot()).select(*gk, D.VERSIONS, D.FIRST)
        self.stats = cold_stats.unionByName(hot_stats.select(*gk, D.VERSIONS, D.FIRST))

        in_order = Window.partitionBy(SALTED, *gk).orderBy(*[col(f).asc_nulls_first() for f in self.fields])
        whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        # The distinct records with their place in their key's slice, and the slice's number of records.
        self.placed = self.distinct.select("*", F.row_number().over(in_order).alias(PLACE), F.count(F.lit(1)).over(whole).alias(IN_SLICE))

    def unique(self) -> DataFrame:
        """The unique side, from the per-key statistics alone."""
        keep = col(self.gk[0]).isNull() | (F.col(D.VERSIONS) == 1)
        return self.stats.where(keep).select(*[F.col(D.FIRST).getField(f).alias(f) for f in self.fields])

    def tagged(self) -> DataFrame:
        """Every distinct record with its key's versions and whether it is the key's first.

        Only hot keys need more than their slice: one row for each of them is broadcast.
        """
        gk = self.gk
        other = [f"__qg_o{i}" for i in range(len(gk))]
        # One condition on both columns stays above the records' exchange, which is then shared.
        firsts = self.placed.where(F.when(_is_hot(), F.col(PLACE)).otherwise(0) == 1)
        hot = firsts.groupBy(*[col(g).alias(o) for g, o in zip(gk, other)]).agg(
            F.sum(IN_SLICE).alias(D.VERSIONS), F.min(record_struct(self.fields)).alias(D.FIRST)
        )
        both = self.placed.join(F.broadcast(hot), _same_key(gk, other), "left")
        is_first = (F.col(PLACE) == 1) & (F.col(D.VERSIONS).isNull() | record_struct(self.fields).eqNullSafe(F.col(D.FIRST)))
        both = both.withColumn(D.IS_FIRST, is_first).withColumn(D.VERSIONS, F.coalesce(D.VERSIONS, IN_SLICE))
        is_first = F.col(D.IS_FIRST)
        null_key = col(gk[0]).isNull()
        unique = (null_key & is_first) | (~null_key & (F.col(D.VERSIONS) == 1))
        return both.select(
            *[col(f) for f in self.fields],
            *[col(g) for g in gk],
            F.col(D.VERSIONS),
            is_first,
            F.when(unique, F.lit(D.UNIQUE)).otherwise(F.lit(D.DUPLICATE)).alias(D.TAG),
        )

    def duplicates(self) -> DataFrame:
        """The duplicate side: every record of repeated keys and all but the first NULL-key record."""
        return self.tagged().where(F.col(D.TAG) == D.DUPLICATE).select(*[col(f) for f in self.fields])

    def sides(self) -> DataFrame:
        """Every distinct record once with ``side``."""
        gk = self.gk
        other = [f"__qg_o{i}" for i in range(len(gk))]
        counted = self.distinct.select("*", F.count(F.lit(1)).over(Window.partitionBy(SALTED, *gk)).alias(D.VERSIONS))
        extremes = self.extremes.select(*[col(g).alias(o) for g, o in zip(gk, other)], D.FIRST, LAST)
        both = counted.join(F.broadcast(extremes), _same_key(gk, other), "left")
        unique = (
            F.when(F.col(D.FIRST).isNull(), F.col(D.VERSIONS) == 1)
            .when(col(gk[0]).isNull(), record_struct(self.fields).eqNullSafe(F.col(D.FIRST)))
            .otherwise(F.col(D.FIRST).eqNullSafe(F.col(LAST)))
        )
        return both.select(*[col(f) for f in self.fields], F.when(unique, F.lit(D.UNIQUE)).otherwise(F.lit(D.DUPLICATE)).alias(D.SIDE))

    def first_per_key(self) -> DataFrame:
        """Exactly one record per key group (NULL keys one group): the first one.

        Like the other records of a key it comes from ``tagged``, so a query of both moves the records once.
        """
        return self.tagged().where(F.col(D.IS_FIRST)).select(*[col(f) for f in self.fields])

    def first_of_repeated(self) -> DataFrame:
        """The first record of every non-NULL key with two or more distinct records."""
        keep = F.col(D.IS_FIRST) & col(self.gk[0]).isNotNull() & (F.col(D.VERSIONS) > 1)
        return self.tagged().where(keep).select(*[col(f) for f in self.fields])

    def surplus(self) -> DataFrame:
        """Every distinct record except the first of its key."""
        return self.tagged().where(~F.col(D.IS_FIRST)).select(*[col(f) for f in self.fields])

    def numbered(self) -> DataFrame:
        """Every distinct record with its number 1..n within its key, in field order."""
        return D.number_records(self.distinct, self.keys, self.fields)

    def surplus_count(self) -> DataFrame:
        """One row: records beyond the first of each key, and whether any key repeats."""
        total = F.coalesce(F.sum(F.col(D.VERSIONS) - 1), F.lit(0)).cast("bigint")
        return self.stats.agg(total.alias("surplus_rows")).select(
            "surplus_rows", (F.col("surplus_rows") > 0).alias("any_repeats")
        )
