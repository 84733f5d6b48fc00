"""Streaming versions of the quality jobs over a landing folder.

Files land in time order.  Every micro-batch is reduced by built-in aggregates and
written to a folder of its own, ``<output>/batch=<id>``, so all outputs reflect what has
landed so far after each batch.  A batch looks only at folders of earlier ones and
replaces its own, so a batch that is repeated after a stop neither loses nor doubles
anything.  Progress is kept in a checkpoint under the output folder; running a job
again goes on from there.

* ``replay_filter``: every (src_file, line_no) once, from its first delivery;
* ``exact_copy_drop``: every distinct record once, with its earliest line;
* ``RecordStream``: the same records, and with them each key's number of records, an
  alert when a key gets its second one, and the ``status`` and ``duplicate`` outputs;
* ``daily_quality_counts``: lines and invalid lines per extract date, with a watermark
  on the extract date so old dates' state is dropped.
"""

from __future__ import annotations

from typing import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qualitygate.functions.records import RUN_DATE_COLUMN, record_digest, record_struct
from qualitygate.functions.rules import any_invalid, col
from qualitygate.operators import duplicates as D
from qualitygate.operators.skew import hot_split_join
from qualitygate.operators.validate import validate_table
from qualitygate.sources.parquet import clustered_by, in_folder_order, write_partitioned
from qualitygate.sources.snapshots import complete_versions
from qualitygate.spec import RuleSet
from qualitygate.streaming.landing import landing_stream, run_until_caught_up

LINE_ORDER = ("landed_at", "src_file", "line_no")
RECORDS, KEYS, ALERTS, STATUS, DUPLICATE = "records", "keys", "alerts", "status", "duplicate"


def _path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def _short(digest: Column) -> Column:
    """The first 16 bytes of a digest, which still tell all rows apart."""
    return F.substring(digest, 1, 16)


class BatchSink:
    """Rows written by micro-batches, each in its own folder under ``root/name``."""

    def __init__(self, root: str, name: str, schema: T.StructType):
        self.path, self.schema = _path(root, name), schema

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Replaces what the batch wrote before, and returns it as written."""
        path = f"{self.path}/batch={batch_id:010d}"
        rows.select(*[col(c) for c in self.schema.names]).write.mode("overwrite").parquet(path)
        return rows.sparkSession.read.schema(self.schema).parquet(path)

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """All rows with their ``batch`` number, or those of batches ``before`` one."""
        schema = T.StructType([*self.schema.fields, T.StructField("batch", T.LongType())])
        paths = [path for number, path in complete_versions(spark, self.path, "batch") if before is None or number < before]
        return spark.read.schema(schema).option("basePath", self.path).parquet(*paths) if paths else spark.createDataFrame([], schema)


class FirstSeen:
    """Keeps, for every value of ``keys``, the first row by ``order`` from the batch in which it first lands."""

    def __init__(self, root: str, name: str, schema: T.StructType, keys: Sequence[str], order: Sequence[str]):
        self.columns, self.keys, self.order = schema.names, list(keys), list(order)
        self.sink = BatchSink(root, name, T.StructType([*schema.fields, T.StructField("digest", T.BinaryType())]))

    def add(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Writes the rows whose keys no earlier batch had, and returns them."""
        ordered = [*self.order, *[c for c in self.columns if c not in self.order]]
        # Grouping and the join share the digest, so the rows are shuffled once.
        first = batch.groupBy(_short(record_digest(self.keys)).alias("digest")).agg(F.min(F.struct(*[col(c) for c in ordered])).alias("__row"))
        seen = self.sink.read(batch.sparkSession, before=batch_id).select(_short(F.col("digest")).alias("digest"))
        new = first.join(seen, "digest", "left_anti")
        return self.sink.write(new.select("digest", *[F.col("__row").getField(c).alias(c) for c in self.columns]), batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.sink.read(spark).select(*[col(c) for c in self.columns])


def _run(stream: DataFrame, step: Callable[[DataFrame, int], object], root: str, mode: str = "append") -> None:
    run_until_caught_up(stream.writeStream.outputMode(mode).foreachBatch(lambda batch, i: step(batch, i) and None), _path(root, "_checkpoint"))


def _selected(schema: T.StructType, columns: Sequence[str]) -> T.StructType:
    return T.StructType([schema[c] for c in columns])


def exact_copy_drop(
    spark: SparkSession, landing: str, schema: T.StructType, fields: Sequence[str], out_root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Emits each distinct record once with the load columns of its earliest line; returns all emitted so far."""
    columns = [*fields, "src_file", "line_no", "landed_at"]
    records = FirstSeen(out_root, RECORDS, _selected(schema, columns), fields, LINE_ORDER)
    _run(landing_stream(spark, landing, schema, files_per_batch).select(*columns), records.add, out_root)
    return records.read(spark)


def replay_filter(spark: SparkSession, landing: str, schema: T.StructType, out_root: str, files_per_batch: int | None = None) -> DataFrame:
    """Emits each landed line once, from its first delivery; returns all emitted so far."""
    lines = FirstSeen(out_root, "lines", schema, ["src_file", "line_no"], ["landed_at"])
    _run(landing_stream(spark, landing, schema, files_per_batch), lines.add, out_root)
    return lines.read(spark)


class RecordStream:
    """The quality run kept current over a landing folder.

    Each batch adds its new distinct records, then the changed state of their keys: the
    number of distinct records and the two earliest landing times, and for the NULL key
    also its smallest record, which is the unique one.  An alert goes out in the batch in which a key gets its second record.  With a
    ``rule_set``, ``status`` and ``duplicate`` are then written anew, partitioned by
    ``partition_columns``.
    """

    def __init__(
        self,
        spark: SparkSession,
        schema: T.StructType,
        fields: Sequence[str],
        keys: Sequence[str],
        out_root: str,
        rule_set: RuleSet | None = None,
        run_date: str = "",
        partition_columns: Sequence[str] = (RUN_DATE_COLUMN,),
    ):
        self.spark, self.schema, self.fields, self.root = spark, schema, list(fields), out_root
        self.keys, self.group = list(keys), D.group_key_names(keys)
        self.rule_set, self.run_date, self.partition_columns = rule_set, run_date, list(partition_columns)
        columns = [*fields, "src_file", "line_no", "landed_at"]
        self.records = FirstSeen(out_root, RECORDS, _selected(schema, columns), fields, LINE_ORDER)
        names = [T.StructField(g, schema[k].dataType) for g, k in zip(self.group, keys)]
        counts = [T.StructField("versions", T.LongType()), T.StructField("earlier_versions", T.LongType())]
        state = [T.StructField("first", _selected(schema, fields)), T.StructField("times", T.ArrayType(T.TimestampType()))]
        self.states = BatchSink(out_root, KEYS, T.StructType([*names, *counts, *state]))
        self.alerts = BatchSink(out_root, ALERTS, T.StructType([*[schema[k] for k in keys], T.StructField("conflict_at", T.TimestampType())]))

    def run(self, landing: str, files_per_batch: int | None = None) -> None:
        """Takes up everything that has landed since the last run."""
        stream = landing_stream(self.spark, landing, self.schema, files_per_batch)
        _run(stream.select(*[col(c) for c in self.records.columns]), self._step, self.root)

    def _step(self, batch: DataFrame, batch_id: int) -> None:
        new = self.records.add(batch, batch_id).select("landed_at", *D.group_key_columns(self.keys), record_struct(self.fields).alias("record"))
        states = self.states.write(self._changed_states(new, batch_id), batch_id)
        second = states.where(col(self.group[0]).isNotNull() & (F.col("earlier_versions") < 2) & (F.col("versions") > 1))
        self.alerts.write(second.select(*[col(g).alias(k) for g, k in zip(self.group, self.keys)], F.col("times")[1].alias("conflict_at")), batch_id)
        if self.rule_set:
            tagged = self._tagged().persist(StorageLevel.MEMORY_AND_DISK)
            try:
                # Verdicts are added where the rows are written, so only the records are shuffled and sorted.
                unique = in_folder_order(clustered_by(self._side(tagged, unique=True), self.partition_columns), self.partition_columns)
                write_partitioned(validate_table(unique, self.rule_set), _path(self.root, STATUS), self.partition_columns, clustered=True)
                write_partitioned(self._side(tagged, unique=False), _path(self.root, DUPLICATE), self.partition_columns)
            finally:
                tagged.unpersist()

    def _changed_states(self, new: DataFrame, batch_id: int) -> DataFrame:
        """The state of every key with new records: what it was, and what they add."""
        # Two times per key are enough, and Spark drops the others before it shuffles.
        place = F.row_number().over(Window.partitionBy(*self.group).orderBy("landed_at"))
        earliest = new.select(*self.group, "landed_at").withColumn("place", place).where("place <= 2").drop("place")
        added = new.select(*self.group, F.lit(1).alias("added"), F.when(col(self.group[0]).isNull(), F.col("record")).alias("first"))
        known = self.states.read(new.sparkSession, before=batch_id).select(*self.group, "first", F.struct("versions", "times").alias("known"), "batch")
        # New records, their times and earlier states meet in one grouping, so each is shuffled once.
        both = added.unionByName(earliest, allowMissingColumns=True).unionByName(known, allowMissingColumns=True)
        both = both.groupBy(*self.group).agg(
            F.sum("added").alias("added"), F.min("first").alias("first"), F.max_by("known", "batch").alias("known"), F.collect_list("landed_at").alias("times")
        )
        earlier = F.coalesce("known.versions", F.lit(0).cast("long"))
        times = F.array_sort(F.concat(F.coalesce("known.times", F.array().cast("array<timestamp>")), "times"))
        return both.where("added > 0").select(
            *self.group, (earlier + F.col("added")).alias("versions"), earlier.alias("earlier_versions"), "first", F.slice(times, 1, 2).alias("times")
        )

    def key_states(self) -> DataFrame:
        """(group key columns, versions, first, times) of every key as of the last batch."""
        names = ["versions", "first", "times"]
        latest = self.states.read(self.spark).groupBy(*self.group).agg(F.max_by(F.struct(*names), "batch").alias("s"))
        return latest.select(*self.group, *[F.col("s").getField(n).alias(n) for n in names])

    def conflict_alerts(self) -> DataFrame:
        """(keys, conflict_at, versions): all alerts so far, with the key's present number of distinct records."""
        keys = self.key_states().select(*[col(g).alias(k) for g, k in zip(self.group, self.keys)], "versions")
        return self.alerts.read(self.spark).drop("batch").join(keys, self.keys)

    def _tagged(self) -> DataFrame:
        """The records so far and whether each is ``unique``: the only one of its key, or the smallest of the NULL key."""
        records = self.records.read(self.spark).select(*[col(f) for f in self.fields], *D.group_key_columns(self.keys))
        tagged = hot_split_join(records, self.key_states().select(*self.group, "versions", "first"), self.group, weight="versions")
        unique = F.when(col(self.group[0]).isNull(), record_struct(self.fields).eqNullSafe(F.col("first"))).otherwise(F.col("versions") == 1)
        return tagged.select(*[col(f) for f in self.fields], F.lit(self.run_date).alias(RUN_DATE_COLUMN), unique.alias("__unique"))

    def _side(self, tagged: DataFrame, unique: bool) -> DataFrame:
        return tagged.where(F.col("__unique") == unique).select(*[col(f) for f in self.fields], RUN_DATE_COLUMN)

    def status(self) -> DataFrame:
        """The unique records so far, with their verdicts."""
        return validate_table(self._side(self._tagged(), unique=True), self.rule_set)

    def duplicates(self) -> DataFrame:
        """The records so far whose key has several; of the NULL key's, all but the smallest."""
        return self._side(self._tagged(), unique=False)


def daily_quality_counts(
    spark: SparkSession,
    landing: str,
    schema: T.StructType,
    rule_set: RuleSet,
    out_root: str,
    lateness: str = "35 days",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Lines and invalid lines per extract date; state older than ``lateness`` is dropped.

    The aggregation runs in update mode; each micro-batch writes the dates that it
    changed, and the result is the latest value per date.
    """
    stream = landing_stream(spark, landing, schema, files_per_batch)
    counts = (
        stream.select(F.to_timestamp(F.col("extract_date")).alias("__event"), any_invalid(rule_set).alias("__inv"))
        .withWatermark("__event", lateness)
        .groupBy("__event")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum(F.col("__inv").cast("long")).alias("invalid_lines"))
        .select(F.to_date("__event").alias("extract_date"), "lines", "invalid_lines")
    )
    sink = BatchSink(out_root, "daily", counts.schema)
    _run(counts, sink.write, out_root, "update")
    latest = sink.read(spark).groupBy("extract_date").agg(F.max_by(F.struct("lines", "invalid_lines"), "batch").alias("l"))
    return latest.select("extract_date", "l.lines", "l.invalid_lines")
