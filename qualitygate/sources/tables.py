"""Loading landed tables and locating shared working folders."""

from __future__ import annotations

import os
import tempfile
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

# Load columns of the landing tables; a record is every column before these.
LOAD_COLUMNS = ("src_file", "line_no", "extract_date", "landed_at")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def path_of_uri(uri: str) -> str:
    """The path that Spark reads a file by, from the escaped address in its ``_metadata``."""
    return unquote(uri)


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A Parquet table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def record_columns(df: DataFrame, first_load_column: str = "src_file") -> list[str]:
    """The record fields of a landing table: its columns before the first load column."""
    cols = df.columns
    if first_load_column in cols:
        return cols[: cols.index(first_load_column)]
    return [c for c in cols if c not in LOAD_COLUMNS]


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared working folder, as named by ``spark.checkpoint.dir``.

    Intermediate tables and lineage cuts go here so that every executor can
    read them.  Only a local-mode session without the setting gets a fresh
    folder on the local disk (which is then the shared storage).
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="qualitygate-")
        spark.sparkContext.setCheckpointDir(folder)
        return folder
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable: the context gets the shared folder if it has none."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return spark.sparkContext.getCheckpointDir()


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared working folder for one run's outputs."""
    base = shared_dir(spark)
    name = f"{purpose}-{uuid.uuid4().hex[:12]}"
    if "://" in base and not base.startswith("file:"):
        return f"{base}/{name}"
    local = base[len("file:") :] if base.startswith("file:") else base
    path = os.path.join(local, name)
    return path
