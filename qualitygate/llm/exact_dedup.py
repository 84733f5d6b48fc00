"""Exact deduplication of texts, with frequent texts settled before the shuffle.

Texts are compared by the SHA-256 of their normal form: every run of ASCII
white space counts as one space, and NULL counts as the empty text.

A boilerplate text can make up a third of a corpus, and a plain grouping sends
all its copies to one task.  So a Misra-Gries summary first names the frequent
digests: every task keeps at most ``counters`` counters, and a digest whose
summed counters exceed ``rows / counters`` is a candidate.  There are fewer than
``counters`` of them, whatever the data, and every digest with more than
``2 * rows / counters`` copies is among them.  Their exact sizes and first rows
are then counted and broadcast, which settles their copies where they lie.  All
other digests are grouped by an ordinary shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qualitygate.sources.tables import ensure_checkpoint_dir, load_table

COUNTERS = 4096


def text_digest(text: str) -> Column:
    """SHA-256, in lower-case hex, of a text with runs of white space made one space."""
    return F.sha2(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ").cast("binary"), 256)


def frequent_digests(digests: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Fewer than ``counters`` digests that hold every one with over ``2 * rows / counters`` rows."""

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept, rows = pd.Series(dtype=np.int64), 0
        for batch in batches:
            rows += len(batch)
            kept = kept.add(batch["digest"].value_counts(), fill_value=0)
            if len(kept) > counters:
                # Merging two summaries: what the largest left-out counter holds is taken from all.
                kept = kept - kept.nlargest(counters + 1).iloc[-1]
                kept = kept[kept > 0]
        yield pd.DataFrame({"digest": [*kept.index, None], "counted": [*kept.astype(np.int64), rows]})

    summaries = digests.select("digest").mapInPandas(summarise, "digest string, counted long")
    summed = summaries.groupBy("digest").agg(F.sum("counted").alias("counted")).checkpoint()
    rows = summed.where("digest IS NULL").first()
    least = (rows["counted"] if rows else 0) / counters
    return summed.where(F.col("digest").isNotNull() & (F.col("counted") > least)).select("digest")


def _frequent_groups(digests: DataFrame, counters: int) -> DataFrame:
    """(digest, first_id, size) of the frequent digests, counted exactly; fewer than ``counters`` rows."""
    found = digests.join(F.broadcast(frequent_digests(digests, counters)), "digest")
    first = F.min(F.struct(F.col("id").isNull().alias("missing"), F.col("id").alias("id")))
    return found.groupBy("digest").agg(first["id"].alias("__first_id"), F.count(F.lit(1)).alias("__size"))


def _split_settled(rows: DataFrame, digests: DataFrame, row_id: str, digest: str, counters: int) -> tuple[DataFrame, DataFrame]:
    """Copies of frequent texts that go, and all other rows, whose groups are small."""
    groups = _frequent_groups(digests, counters).withColumnRenamed("digest", digest)
    joined = rows.join(F.broadcast(groups), digest, "left")
    goes = F.col("__size").isNotNull() & ~F.col(row_id).eqNullSafe(F.col("__first_id"))
    return joined.where(goes), joined.where(~goes)


def mark_exact_copies(digests: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """(id, digest, keep_id, group_size, kept) for every row of ``digests`` (id, digest).

    Of equal digests, the row with the smallest id stays; a row without an id
    stays only if none of its copies has one (``keep_id`` is then NULL).  Where
    several rows with equal digests share the smallest id, one of them stays.
    An empty table gives an empty result.  ``digests`` is read several times,
    so it should be a table or a checkpoint.
    """
    ensure_checkpoint_dir(digests.sparkSession)
    settled, others = _split_settled(digests.select("id", "digest"), digests, "id", "digest", counters)
    settled = settled.select("id", "digest", F.col("__first_id").alias("keep_id"), F.col("__size").alias("group_size"), F.lit(False).alias("kept"))
    group = Window.partitionBy("digest")
    ranked = others.select(
        "id",
        "digest",
        F.min("id").over(group).alias("keep_id"),
        F.coalesce("__size", F.count(F.lit(1)).over(group)).alias("group_size"),
        (F.row_number().over(group.orderBy(F.col("id").asc_nulls_last())) == 1).alias("kept"),
    )
    return settled.unionByName(ranked)


def drop_exact_copies(df: DataFrame, text: str = "text", row_id: str = "doc_id", counters: int = COUNTERS) -> DataFrame:
    """The rows of ``df`` that ``mark_exact_copies`` keeps for its texts, with all their columns.

    Copies of frequent texts are dropped before the one shuffle that carries
    whole rows.
    """
    ensure_checkpoint_dir(df.sparkSession)
    rows = df.withColumn("__digest", text_digest(text))
    digests = rows.select(F.col(row_id).alias("id"), F.col("__digest").alias("digest")).checkpoint()
    _, others = _split_settled(rows, digests, row_id, "__digest", counters)
    first = Window.partitionBy("__digest").orderBy(F.col(row_id).asc_nulls_last())
    return others.withColumn("__place", F.row_number().over(first)).where("__place = 1").select(*[F.col(f"`{c}`") for c in df.columns])


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document: the copy that stays, how many share its text, and whether it stays."""
    ensure_checkpoint_dir(spark)
    documents = load_table(spark, base_dir, "documents")
    digests = documents.select(F.col("doc_id").alias("id"), text_digest("text").alias("digest")).checkpoint()
    return mark_exact_copies(digests).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )


# Every document's group of equal texts.
DOCUMENT_COPIES_SQL = """
WITH digests AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256 FROM documents)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       row_number() OVER (PARTITION BY text_sha256 ORDER BY doc_id) = 1 AS kept, text_sha256
FROM digests WINDOW same AS (PARTITION BY text_sha256)"""
