"""A current table: one row per key, maintained by upserting batches of landed lines.

Lines are ordered by (landed_at, src_file, line_no); for each key the greatest
line wins.  Merging is a per-key maximum, so it is commutative and idempotent:
applying the same lines again, or batches out of order, gives the same table.

The table is stored as versioned Parquet snapshots ``<root>/v=<n>``.  A version
becomes visible only when Spark's commit protocol has written its ``_SUCCESS``
marker, so a run stopped mid-write leaves the previous version current.  A later
run takes every line landed since the newest line of the table, that instant
included; lines that it applies twice change nothing.
"""

from __future__ import annotations

import re
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qualitygate.functions.rules import col

ORDER_COLUMNS = ("landed_at", "src_file", "line_no")
_VERSION = re.compile(r"^v=(\d{8})$")


def latest_lines(lines: DataFrame, key: str, columns: Sequence[str], order: Sequence[str] = ORDER_COLUMNS) -> DataFrame:
    """Per non-NULL key, the line with the greatest ``order`` tuple; a partial aggregation per key."""
    rest = [c for c in columns if c not in order and c != key]
    packed = F.struct(*[col(c) for c in order], *[col(c) for c in rest]).alias("__w")
    best = lines.where(col(key).isNotNull()).groupBy(col(key).alias(key)).agg(F.max(packed).alias("__w"))
    return best.select(*[col(key) if c == key else F.col("__w").getField(c).alias(c) for c in columns])


class CurrentTable:
    """Versioned snapshots of a keyed current table under ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: str = "id"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.key = key

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def versions(self) -> list[tuple[int, str]]:
        """Complete versions as (number, path), oldest first."""
        root, fs = self._fs()
        if not fs.exists(root):
            return []
        out = []
        jvm = self.spark.sparkContext._jvm
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            m = _VERSION.match(name)
            if m and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append((int(m.group(1)), f"{self.root}/{name}"))
        return sorted(out)

    def read(self) -> DataFrame:
        """The current contents (empty before the first upsert)."""
        versions = self.versions()
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(versions[-1][1])

    def upsert(self, lines: DataFrame) -> None:
        """Merge ``lines`` into the table as a new version."""
        versions = self.versions()
        number = versions[-1][0] + 1 if versions else 1
        columns = [f.name for f in self.schema.fields]
        merged = latest_lines(self.read().unionByName(lines.select(*columns)), self.key, columns)
        merged.write.mode("overwrite").parquet(f"{self.root}/v={number:08d}")

    def catch_up(self, lines: DataFrame, landed: str = ORDER_COLUMNS[0]) -> None:
        """Merge the lines landed at or after the newest line of the table, in one step."""
        newest = self.read().agg(F.max(landed)).first()[0]
        self.upsert(lines if newest is None else lines.where(col(landed) >= F.lit(newest)))
