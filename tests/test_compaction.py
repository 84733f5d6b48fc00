"""Merging small files keeps every row, also when a run stops between its steps."""

import shutil
from pathlib import Path

import pytest

from qualitygate.operators import compaction
from qualitygate.operators.compaction import PartitionedFolder

SCHEMA = "name string, day string, dept string"


@pytest.fixture()
def folder(spark, tmp_path):
    path = str(tmp_path / "out")
    rows = [("a", "1", "x y"), ("b", "1", None), ("a", "1", "x y"), ("c", "1", "50%/=é"), (None, "1", ""), ("d", "2", "once")]
    for part in (rows[:5], rows[:4], rows[3:]):
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").partitionBy("day", "dept").parquet(path)
    return PartitionedFolder(spark, path, spark.createDataFrame([], SCHEMA).schema, ["day", "dept"])


def _rows(folder):
    return sorted(map(str, folder.spark.read.schema(folder.schema).parquet(folder.path).collect()))


def test_one_file_per_partition_and_untouched_ones(folder):
    before, files = _rows(folder), {r["dept"]: r["folder"] for r in folder.files().collect()}
    once = Path(folder.path) / "day=2" / "dept=once"
    single = set(once.glob("*.parquet"))
    found = {r["dept"]: (r["files_before"], r["files_after"], r["row_count"]) for r in folder.compact().collect()}
    assert found == {"x y": (2, 1, 4), None: (3, 1, 4), "50%/=é": (3, 1, 3), "once": (1, 1, 1)} and len(files) == 4
    assert _rows(folder) == before and set(once.glob("*.parquet")) == single
    again = {r["dept"]: (r["files_before"], r["files_after"]) for r in folder.compact().collect()}
    assert set(again.values()) == {(1, 1)} and _rows(folder) == before


@pytest.mark.parametrize("lost", [[], ["dept=x y"], ["dept=x y", "dept=__HIVE_DEFAULT_PARTITION__"]])
def test_a_stop_while_partitions_are_replaced(folder, monkeypatch, lost):
    before = _rows(folder)

    def stopped(self, plan):
        # What a stop leaves behind: partitions that were taken away and not yet put back.
        for name in lost:
            shutil.rmtree(f"{self.path}/day=1/{name}")
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(PartitionedFolder, "_put_in_place", stopped)
        with pytest.raises(RuntimeError):
            folder.compact()
    assert all(r["files_after"] == 1 for r in folder.compact().collect())
    assert _rows(folder) == before


def test_large_partitions_get_several_files(folder, monkeypatch):
    before = _rows(folder)
    monkeypatch.setattr(compaction, "MERGED_FILE", 500)
    # Spark joins parts as small as these in one task, which would write one file.
    folder.spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert max(r["files_after"] for r in folder.compact().collect()) > 1
    finally:
        folder.spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert _rows(folder) == before


def test_each_file_is_written_by_a_task_of_its_own(spark, tmp_path):
    path = str(tmp_path / "out")
    rows = spark.range(400).selectExpr("CAST(id AS STRING) AS name", "CAST(id % 40 AS STRING) AS dept")
    for _ in range(2):
        rows.coalesce(1).write.mode("append").partitionBy("dept").parquet(path)
    PartitionedFolder(spark, path, rows.schema, ["dept"]).compact()
    # Spark names a file after the task that wrote it.
    tasks = [file.name.split("-")[1] for file in Path(path).glob("dept=*/*.parquet")]
    assert len(tasks) == len(set(tasks)) == 40
