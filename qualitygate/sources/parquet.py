"""Partitioned Parquet outputs and the catalog tables over them.

Outputs are Snappy Parquet with one directory level per partition column.
Reading them back always uses an explicit schema: schema inference would turn
partition values such as ``20260701`` or ``007`` into numbers and fails on an
empty folder.  Spark writes an empty or NULL partition value as
``__HIVE_DEFAULT_PARTITION__``, which reads back as NULL.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qualitygate.functions.rules import col

STATIC, DYNAMIC = "static", "dynamic"


def clustered_by(df: DataFrame, partition_columns: Sequence[str]) -> DataFrame:
    """``df`` with the rows of a partition together, in tasks that AQE sizes and splits when skewed."""
    return df.hint("rebalance", *partition_columns) if partition_columns else df


def _folder_value(df: DataFrame, name: str) -> Column:
    """A partition column as its folder tells rows apart: NULL and empty text share one."""
    return F.coalesce(col(name), F.lit("")) if isinstance(df.schema[name].dataType, T.StringType) else col(name)


def with_folder_values(df: DataFrame, partition_columns: Sequence[str]) -> DataFrame:
    """``df`` ready to be written; Spark then sees whether its rows are in folder order already."""
    return df.select(*[_folder_value(df, c).alias(c) if c in partition_columns else col(c) for c in df.columns])


def in_folder_order(df: DataFrame, partition_columns: Sequence[str]) -> DataFrame:
    """``df`` with the rows of each task ordered by partition folder.

    Spark writes one folder after another and would sort the finished rows for that.
    Columns that are added to ordered rows are never sorted.
    """
    return df.sortWithinPartitions(*[_folder_value(df, p) for p in partition_columns]) if partition_columns else df


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_columns: Sequence[str],
    *,
    overwrite: str = STATIC,
    clustered: bool = False,
) -> None:
    """Write ``df`` as Snappy Parquet partitioned by ``partition_columns``.

    ``overwrite="static"`` replaces the whole folder; ``"dynamic"`` replaces
    only the partitions present in ``df`` and keeps the others (history).

    Rows are first clustered by the partition columns, so each task writes few partition
    folders instead of every task writing into every folder.  Rows that are ``clustered``
    already, such as those of another folder with the same partitions, stay as they are.
    """
    partition_columns = list(partition_columns)
    if partition_columns and set(partition_columns) >= set(df.columns):
        raise ValueError("at least one column must stay outside the partition columns")
    out = df if clustered else clustered_by(df, partition_columns)
    (
        with_folder_values(out, partition_columns)
        .write.mode("overwrite")
        .option("compression", "snappy")
        .option("partitionOverwriteMode", overwrite)
        .partitionBy(*partition_columns)
        .parquet(path)
    )


def text_partition_schema(schema: T.StructType, partition_columns: Sequence[str]) -> T.StructType:
    """The schema a partitioned folder reads back with: data columns, then partition columns as text."""
    parts = list(partition_columns)
    data = [f for f in schema.fields if f.name not in parts]
    by_name = {f.name: f for f in schema.fields}
    part_fields = [
        T.StructField(p, by_name[p].dataType if p in by_name and isinstance(by_name[p].dataType, T.StringType) else T.StringType(), True)
        for p in parts
    ]
    return T.StructType(data + part_fields)


def read_partitioned(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    partition_columns: Sequence[str],
    column_order: Sequence[str] | None = None,
) -> DataFrame:
    """Read a partitioned folder back with an explicit schema; columns in ``column_order`` if given."""
    full = text_partition_schema(schema, partition_columns)
    df = spark.read.schema(full).parquet(path)
    if column_order:
        df = df.select(*[col(c) for c in column_order])
    return df


def register_external_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: T.StructType,
    partition_columns: Sequence[str],
) -> DataFrame:
    """Expose a written folder as an external, partitioned Parquet table named ``name``.

    The table is (re)created with ``schema`` and a ``LOCATION``, so dropping it
    keeps the files; recovering partitions makes every written partition
    visible.  Returns the table.
    """
    full = text_partition_schema(schema, partition_columns)
    if spark.catalog.tableExists(name):
        # Only an external registration is replaced; dropping it keeps its files.
        kind = spark.catalog.getTable(name).tableType
        if kind != "EXTERNAL":
            raise ValueError(f"{name} exists as a {kind} table; refusing to replace it")
        spark.sql(f"DROP TABLE {name}")
    if partition_columns:
        _create_partitioned(spark, name, path, full, partition_columns)
        spark.catalog.recoverPartitions(name)
    else:
        spark.catalog.createTable(name, path=path, source="parquet", schema=full)
    return spark.table(name)


def external_path(spark: SparkSession, path: str) -> str:
    """``path`` as an address with its file system, which is how the catalog names it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()


def external_location(spark: SparkSession, name: str) -> str | None:
    """The folder of the external table ``name``; None if there is no such table."""
    if not spark.catalog.tableExists(name) or spark.catalog.getTable(name).tableType != "EXTERNAL":
        return None
    return external_path(spark, spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()["data_type"])


def _create_partitioned(
    spark: SparkSession, name: str, path: str, schema: T.StructType, partition_columns: Sequence[str]
) -> None:
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = ", ".join(f"`{p}`" for p in partition_columns)
    location = path.replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE {name} ({cols}) USING parquet PARTITIONED BY ({parts}) LOCATION '{location}'"
    )
