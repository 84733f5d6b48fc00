"""Shards whose mixture of sources matches the whole corpus.

Proportional stratified interleaving: the rows of each source are put in a
seeded random order, the k-th of n rows gets the fractional rank (k - 1/2) / n,
and all rows are sorted by that rank.  Every stretch of the sorted corpus then
holds each source in its overall proportion, so cutting it into equal stretches
gives shards with the same mixture and with row counts at most one apart.

Both rankings run over buckets (see ``numbering``), so a source with a third of
all rows is ranked by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualitygate.llm.numbering import spread_positions
from qualitygate.sources.tables import load_table

BUCKETS = 4096


def interleaved_shards(
    df: DataFrame, strata: str, tie_break: list[str], shards: int, seed: int = 0, buckets: int = BUCKETS
) -> DataFrame:
    """Adds ``shard`` (from 0) and ``slot``, the row's gapless position in its shard (from 0).

    Columns already named like these are replaced.
    A NULL stratum is a stratum of its own.  ``tie_break`` names the columns
    that tell rows apart; rows equal in all of them are interchangeable.  With
    fewer rows than shards, some shards stay empty.  An empty table gives an
    empty result.  ``buckets`` sets how many tasks can share one ranking.
    """
    rows = df.withColumns(
        {
            "__stratum": F.coalesce(F.concat(F.lit("s"), F.col(strata).cast("string")), F.lit("")),
            "__shuffle": F.xxhash64(F.lit(seed), *[F.col(c) for c in tie_break]),
        }
    )
    sizes = rows.groupBy("__stratum").agg(F.count(F.lit(1)).alias("__size"))
    one = {"__place": F.lit(1).cast("long")}
    ties = [F.col(c) for c in tie_break]
    ranked = spread_positions(
        rows, ["__stratum"], F.floor(F.col("__shuffle") / (2.0**64 / buckets)), [F.col("__shuffle"), *ties], one
    )
    total = sizes.agg(F.sum("__size").alias("__total"))
    ranked = ranked.join(sizes, "__stratum").withColumn("__rank", (F.col("__place") - 0.5) / F.col("__size")).drop("__place")
    placed = spread_positions(
        ranked.withColumn("__all", F.lit(0)),
        ["__all"],
        F.floor(F.col("__rank") * buckets),
        [F.col("__rank"), F.col("__stratum"), F.col("__shuffle"), *ties],
        one,
    )
    first = F.expr(f"(__shard * __total + {shards - 1}) div {shards}")
    return (
        placed.crossJoin(F.broadcast(total))
        .withColumn("__at", F.col("__place") - 1)
        .withColumn("__shard", F.expr(f"(__at * {shards}) div __total"))
        .withColumns({"shard": F.col("__shard").cast("int"), "slot": F.col("__at") - first})
        .select(*[c for c in df.columns if c not in ("shard", "slot")], "shard", "slot")
    )


def document_shards(spark: SparkSession, base_dir: str, shards: int = 40) -> DataFrame:
    """Every document's shard of ``shards``, with its size, text checksum and place in the shard."""
    text = F.coalesce("text", F.lit(""))
    rows = load_table(spark, base_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        "source",
    )
    return interleaved_shards(rows, "source", ["doc_id", "text_crc32", "size"], shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )
