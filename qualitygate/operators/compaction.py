"""Files of a partitioned Parquet folder: how many there are, and merging the small ones.

Merging first copies the rows of the partitions concerned to ``_merged`` inside the
folder, which readers of the folder skip.  Then Spark writes them anew and puts each new
partition in the old one's place.  If a run stops there, a partition is the old one, the
new one, or missing.  The next run brings back missing ones from the copy, so run it
again before anything else writes to the folder.  The folder needs a file system with
atomic renames, such as HDFS.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qualitygate.functions.rules import col
from qualitygate.sources.parquet import DYNAMIC, text_partition_schema
from qualitygate.sources.snapshots import is_complete
from qualitygate.sources.tables import ensure_checkpoint_dir, path_of_uri

# Partitions with several files under SMALL_FILE bytes, or one over LARGEST_FILE, are rewritten in files of about MERGED_FILE.
# One task writes each file, and its rows take several times the file's size on their way there.
SMALL_FILE, MERGED_FILE, LARGEST_FILE = 32 << 20, 128 << 20, 1 << 30


def partition_files(spark: SparkSession, path: str, schema: T.StructType, partition_columns: Sequence[str]) -> DataFrame:
    """(partition columns, files, bytes, row_count, small, large, folder) of every partition, from Spark's file metadata.

    ``small`` and ``large`` count the files under SMALL_FILE and over LARGEST_FILE bytes.
    Only Parquet footers are read.  A partition value of empty text is NULL.
    """
    table = spark.read.schema(text_partition_schema(schema, partition_columns)).parquet(path)
    names = [col(c) for c in partition_columns]
    file, size = F.col("_metadata.file_path").alias("__file"), F.col("_metadata.file_size").alias("__size")
    return table.groupBy(*names, file, size).agg(F.count(F.lit(1)).alias("__rows")).groupBy(*names).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("__size").alias("bytes"),
        F.sum("__rows").alias("row_count"),
        F.count_if(F.col("__size") < SMALL_FILE).alias("small"),
        F.count_if(F.col("__size") > LARGEST_FILE).alias("large"),
        F.min(F.regexp_extract("__file", "^(.*)/[^/]*$", 1)).alias("folder"),
    )


def _renamed(df: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, Column, list[str]]:
    """``df`` with its partition columns renamed, and the condition that they equal the other side's."""
    names = [f"__same{i}" for i in range(len(columns))]
    same = reduce(lambda a, b: a & b, [col(c).eqNullSafe(F.col(n)) for c, n in zip(columns, names)])
    return df.select(*[col(c).alias(n) for c, n in zip(columns, names)], *[col(c) for c in df.columns if c not in columns]), same, names


class PartitionedFolder:
    """A Parquet folder at ``path`` whose rows have ``schema``, partitioned by text columns."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, partition_columns: Sequence[str]):
        self.spark, self.path, self.partitions = spark, path.rstrip("/"), list(partition_columns)
        self.schema = text_partition_schema(schema, partition_columns)
        self.copy, self.plan = f"{self.path}/_merged/rows", f"{self.path}/_merged/plan"
        self.plan_schema = T.StructType([*[self.schema[c] for c in self.partitions], T.StructField("parts", T.LongType())])

    def files(self) -> DataFrame:
        return partition_files(self.spark, self.path, self.schema, self.partitions)

    def _copy_rows(self, wanted: DataFrame) -> None:
        """Copies the rows of the ``wanted`` partitions, then writes down which these are and how many files each gets."""
        # One path for each partition, as Spark's own listing of the folder holds on the driver too.
        folders = [path_of_uri(row["folder"]) for row in wanted.select("folder").collect()]
        rows = self.spark.read.schema(self.schema).option("basePath", self.path).parquet(*folders)
        rows.write.mode("overwrite").parquet(self.copy)
        parts = F.greatest(F.lit(1), F.ceil(F.col("bytes") / MERGED_FILE)).cast("long")
        wanted.select(*[col(c) for c in self.partitions], parts.alias("parts")).write.mode("overwrite").parquet(self.plan)

    def _put_in_place(self, plan: DataFrame) -> None:
        """Writes the partitions of ``plan`` anew from the copy, each file by a task of its own."""
        # Files are numbered through all partitions; the plan has one row for each partition.
        earlier = Window.orderBy(*[col(c) for c in self.partitions]).rowsBetween(Window.unboundedPreceding, -1)
        plan = plan.withColumn("offset", F.coalesce(F.sum("parts").over(earlier), F.lit(0)))
        files = plan.agg(F.sum("parts")).first()[0]
        plan, same, names = _renamed(plan, self.partitions)
        rows = self.spark.read.schema(self.schema).parquet(self.copy).join(F.broadcast(plan), same)
        number = F.col("offset") + F.monotonically_increasing_id() % F.col("parts")
        dealt = rows.withColumn("offset", number.cast("int")).repartitionById(files, "offset").drop("parts", "offset", *names)
        dealt.write.mode("overwrite").option("partitionOverwriteMode", DYNAMIC).partitionBy(*self.partitions).parquet(self.path)

    def _finish(self) -> None:
        """Empties the plan, then the copy."""
        for path, schema in ((self.plan, self.plan_schema), (self.copy, self.schema)):
            self.spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)

    def repair(self) -> None:
        """Brings back partitions that a stopped run left missing."""
        if not is_complete(self.spark, self.plan):
            return
        plan = self.spark.read.schema(self.plan_schema).parquet(self.plan)
        if plan.isEmpty():
            return
        present, same, _ = _renamed(self.files().select(*[col(c) for c in self.partitions]), self.partitions)
        missing = plan.join(present, same, "left_anti").checkpoint()
        if not missing.isEmpty():
            self._put_in_place(missing)
        self._finish()

    def compact(self) -> DataFrame:
        """Merges small files; returns (partition columns, files_before, files_after, row_count) of every partition.

        Afterwards a partition has at most one file under SMALL_FILE bytes and none over
        LARGEST_FILE.  Partitions that are so already aren't touched, and no row changes.
        """
        ensure_checkpoint_dir(self.spark)
        self.repair()
        before = self.files().checkpoint()
        wanted = before.where("small > 1 OR large > 0")
        if not wanted.isEmpty():
            self._copy_rows(wanted)
            self._put_in_place(self.spark.read.schema(self.plan_schema).parquet(self.plan))
            self._finish()
        earlier, same, _ = _renamed(before.select(*[col(c) for c in self.partitions], F.col("files").alias("files_before")), self.partitions)
        return self.files().join(earlier, same).select(*[col(c) for c in self.partitions], "files_before", F.col("files").alias("files_after"), "row_count")
