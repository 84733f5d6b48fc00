"""The change history of keyed records, kept as a stored table that landings extend.

A key's *state* on a date is the last of its lines for that date.  Neighbouring states
with the same record form one *version*, in force until the next one begins.

The history's folder holds two kinds of tables:

* ``states/batch=<n>``: the states of one applied landing.  Batches are only ever
  added.  A state is the greatest line of its key and date, so it doesn't matter in
  which order batches came, or whether the same lines came twice;
* ``versions/v=<n>``: the versions after batch ``n``.  Only keys in newer batches
  are derived anew, from all of their states, so a late file corrects the spans that it
  falls into.  The other keys' versions are carried over.

Both become visible when Spark has written them whole.  After a stop, the next call
takes up every batch that the newest versions don't include yet.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qualitygate.functions.records import record_struct
from qualitygate.functions.rules import col, field_ok
from qualitygate.sources.snapshots import complete_versions, next_version
from qualitygate.spec import RuleSet

DATE = "extract_date"
# Which of several lines for one date is the last.
LINE_ORDER = ("src_file", "line_no", "landed_at")
VALID_FROM, VALID_TO = "valid_from", "valid_to"


def daily_states(lines: DataFrame, key: str, fields: Sequence[str], not_keys: Sequence[str] = ()) -> DataFrame:
    """(key, extract_date, line): the last line per key and date as a struct of LINE_ORDER and the record.

    Lines with a NULL key, or one of ``not_keys``, which many share, have no state.
    """
    own = lines.where(col(key).isNotNull() & ~col(key).isin(list(not_keys)))
    line = F.struct(*[col(c) for c in LINE_ORDER], record_struct(fields).alias("record"))
    return own.groupBy(col(key).alias("key"), DATE).agg(F.max(line).alias("line"))


def _in_order() -> Window:
    return Window.partitionBy("key").orderBy(DATE)


def record_versions(states: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Every version: the record's ``fields``, ``valid_from``, and ``valid_to``, NULL for the newest."""
    before = F.lag("line.record").over(_in_order())
    first = F.row_number().over(_in_order()) == 1
    changes = states.withColumn("changed", first | ~F.col("line.record").eqNullSafe(before)).where("changed")
    changes = changes.withColumn(VALID_TO, F.lead(DATE).over(_in_order()))
    return changes.select(*[F.col("line.record").getField(f).alias(f) for f in fields], F.col(DATE).alias(VALID_FROM), VALID_TO)


def defect_episodes(states: DataFrame, rule_set: RuleSet, key: str = "id") -> DataFrame:
    """(key, field_name, opened_on, fixed_on, states): every unbroken run of states in which a field is invalid.

    ``fixed_on`` is the date of the key's next state, NULL while there is none.
    States are numbered per key once; only defective ones are spread over fields, and
    all later steps keep the partitioning by key.
    """

    def defect(name: str, rules: Sequence[str]) -> Column:
        return F.when(F.coalesce(field_ok(F.col("line.record").getField(name), rules), F.lit(False)), F.lit(None)).otherwise(F.lit(name))

    numbered = states.select(
        "key",
        DATE,
        F.row_number().over(_in_order()).alias("number"),
        F.lead(DATE).over(_in_order()).alias("next"),
        F.array_compact(F.array(*[defect(f.name, f.rules) for f in rule_set.enabled])).alias("defects"),
    )
    found = numbered.select("key", DATE, "number", "next", F.explode("defects").alias("field_name"))
    # Neighbouring states differ by one in both numbers, so their difference names the run.
    run = F.col("number") - F.row_number().over(Window.partitionBy("key", "field_name").orderBy("number"))
    episodes = found.withColumn("run", run).groupBy("key", "field_name", "run")
    episodes = episodes.agg(F.min(DATE).alias("opened_on"), F.max_by("next", "number").alias("fixed_on"), F.count(F.lit(1)).alias("states"))
    return episodes.select(F.col("key").alias(key), "field_name", "opened_on", "fixed_on", "states")


class VersionHistory:
    """The stored history under ``root`` of records with ``fields``, one of which is ``key``."""

    def __init__(self, spark: SparkSession, root: str, fields: Sequence[str], key: str = "id", not_keys: Sequence[str] = ()):
        self.spark, self.fields, self.key, self.not_keys = spark, list(fields), key, list(not_keys)
        self.batches, self.tables = f"{root.rstrip('/')}/states", f"{root.rstrip('/')}/versions"
        text = T.StructType([T.StructField(f, T.StringType()) for f in self.fields])
        order = [T.StructField(c, t) for c, t in zip(LINE_ORDER, (T.StringType(), T.IntegerType(), T.TimestampType()))]
        self.state_schema = T.StructType([T.StructField("key", T.StringType()), T.StructField(DATE, T.DateType()), T.StructField("line", T.StructType([*order, T.StructField("record", text)]))])
        self.version_schema = T.StructType([*text.fields, T.StructField(VALID_FROM, T.DateType()), T.StructField(VALID_TO, T.DateType())])

    def _states(self, after: int = 0) -> DataFrame:
        paths = [path for number, path in complete_versions(self.spark, self.batches, "batch") if number > after]
        return self.spark.read.schema(self.state_schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.state_schema)

    def states(self, keys: DataFrame | None = None) -> DataFrame:
        """The states of every key, or of those in ``keys``, as ``daily_states`` over all lines applied so far gives them.

        They lie together by key, so whatever follows per key moves them no further.
        """
        found = self._states() if keys is None else self._states().join(keys, "key", "left_semi")
        return found.repartition("key").groupBy("key", DATE).agg(F.max("line").alias("line"))

    def read(self) -> DataFrame:
        """The versions after the last landing; empty before the first."""
        versions = complete_versions(self.spark, self.tables, "v")
        return self.spark.read.schema(self.version_schema).parquet(versions[-1][1]) if versions else self.spark.createDataFrame([], self.version_schema)

    def apply(self, lines: DataFrame) -> None:
        """Extends the history by landed ``lines`` (the record's fields, extract_date and LINE_ORDER)."""
        found = daily_states(lines, self.key, self.fields, self.not_keys)
        found.write.mode("overwrite").parquet(next_version(self.spark, self.batches, "batch"))
        self.refresh()

    def refresh(self) -> None:
        """Brings the versions up to date with all batches; does nothing if they are."""
        batches, versions = complete_versions(self.spark, self.batches, "batch"), complete_versions(self.spark, self.tables, "v")
        included = versions[-1][0] if versions else 0
        if not batches or batches[-1][0] == included:
            return
        changed = self._states(after=included).select("key").distinct()
        anew = record_versions(self.states(changed), self.fields)
        kept = self.read().join(changed.withColumnRenamed("key", self.key), self.key, "left_anti").select(*anew.columns)
        kept.unionByName(anew).write.mode("overwrite").parquet(f"{self.tables}/v={batches[-1][0]:08d}")
