"""The quality run: copies removed, records split by key, verdicts added, three outputs written.

One run over one table:

1. the records are shuffled once by key and a salt that spreads hot keys
   (``SaltedSplit``); exact copies collapse and records are counted per key inside
   those partitions;
2. the counts tell the unique from the duplicate side without another shuffle;
3. the unique records get a verdict and a reason column per enabled field;
4. ``status`` (unique + verdicts), ``duplicate`` and ``non_duplicate``
   (unique, no verdicts) are written as Snappy Parquet partitioned by the run
   date and the configured columns.  ``non_duplicate`` is copied from the files of
   ``status``, which hold the same records in the same partitions already.  Each write replaces the output's earlier
   contents (or, with dynamic overwrite, only the run date's partitions), so a
   rerun after a stop leaves the same outputs.

The distinct records are persisted for the writes and released afterwards; a lost executor only recomputes its lost blocks.  A caller that
goes on with the status rows gets them from a checkpoint, so nothing stays cached.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, replace
from typing import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qualitygate.functions.records import RUN_DATE_COLUMN, run_date_text
from qualitygate.functions.rules import any_invalid, col
from qualitygate.operators import duplicates as D
from qualitygate.operators.salted_split import SaltedSplit
from qualitygate.operators.skew import DEFAULT_HOT_SHARE
from qualitygate.operators.validate import validate_table
from qualitygate.sources.parquet import STATIC, clustered_by, in_folder_order, read_partitioned, write_partitioned
from qualitygate.sources.tables import ensure_checkpoint_dir
from qualitygate.spec import RuleSet, RuleSetError

STATUS, DUPLICATE, NON_DUPLICATE = "status", "duplicate", "non_duplicate"
OUTPUTS = (STATUS, DUPLICATE, NON_DUPLICATE)


@dataclass(frozen=True)
class RunPlan:
    """The three lazy outputs of a run, before writing."""

    status: DataFrame
    duplicate: DataFrame
    non_duplicate: DataFrame
    sides: DataFrame

    def output(self, name: str) -> DataFrame:
        return {STATUS: self.status, DUPLICATE: self.duplicate, NON_DUPLICATE: self.non_duplicate}[name]


@dataclass(frozen=True)
class RunResult:
    """Where a run wrote and how to read it back."""

    table_name: str
    run_date: str
    root: str
    partition_columns: tuple[str, ...]
    schemas: dict
    written: dict
    plan: RunPlan | None = None
    counts: dict | None = None

    def path(self, output: str) -> str:
        return output_path(self.root, output)

    def read(self, spark: SparkSession, output: str) -> DataFrame:
        schema = self.schemas[output]
        return read_partitioned(
            spark, self.path(output), schema, self.partition_columns, [f.name for f in schema.fields]
        )


def _rows() -> Column:
    return F.count(F.lit(1)).alias("rows")


def output_path(root: str, output: str) -> str:
    return f"{root.rstrip('/')}/{output}"


def plan_run(
    df: DataFrame,
    *,
    keys: Sequence[str],
    rule_set: RuleSet,
    run_date: str,
    fields: Sequence[str] | None = None,
    hot_share: float = DEFAULT_HOT_SHARE,
) -> RunPlan:
    """Build the lazy status, duplicate and non-duplicate outputs of a run.

    ``run_date`` is the ``yyyyMMdd`` stamp.  Raises ``RuleSetError`` before
    touching data when the rule set or key does not fit the table.
    """
    fields = list(fields or df.columns)
    missing = [k for k in keys if k not in fields]
    if missing:
        raise RuleSetError(f"key columns not among the record fields: {missing}")
    rule_set.require_valid(fields)
    if RUN_DATE_COLUMN in fields:
        fields = [f for f in fields if f != RUN_DATE_COLUMN]

    split = SaltedSplit(df, keys, fields, hot_share)
    # The run date is kept with the records, as a column by which they can be sorted.
    sides = split.sides().withColumn(RUN_DATE_COLUMN, F.lit(run_date))
    unique = sides.where(F.col(D.SIDE) == D.UNIQUE).select(*[col(f) for f in fields], RUN_DATE_COLUMN)
    duplicate = sides.where(F.col(D.SIDE) == D.DUPLICATE)

    return RunPlan(
        status=validate_table(unique, rule_set),
        duplicate=duplicate.select(*[col(f) for f in fields], RUN_DATE_COLUMN),
        non_duplicate=unique,
        sides=sides,
    )


def run_quality(
    spark: SparkSession,
    df: DataFrame,
    *,
    table_name: str,
    keys: Sequence[str],
    rule_set: RuleSet,
    out_root: str,
    partition_columns: Sequence[str] = (RUN_DATE_COLUMN,),
    run_date: _dt.date | str | None = None,
    fields: Sequence[str] | None = None,
    overwrite: str = STATIC,
    skip_empty_duplicates: bool = False,
    hot_share: float = DEFAULT_HOT_SHARE,
    keep_status: bool = False,
) -> RunResult:
    """Run the whole job on ``df`` and write ``status/``, ``duplicate/`` and ``non_duplicate/`` under ``out_root``.

    ``overwrite="static"`` replaces each output folder; ``"dynamic"`` replaces
    only the partitions of this run date and keeps earlier dates.  With
    ``skip_empty_duplicates`` an empty duplicate side writes nothing (leaving
    any earlier folder in place); by default it is written, so stale rows go.
    With ``keep_status`` the returned plan's ``status`` stands on a checkpoint of the unique
    records: its rows can be read again, with partition values exactly as landed, without
    another split.
    """
    stamp = run_date_text(spark, run_date)
    plan = plan_run(df, keys=keys, rule_set=rule_set, run_date=stamp, fields=fields, hot_share=hot_share)
    parts = tuple(partition_columns)
    for p in parts:
        if p not in plan.status.columns:
            raise RuleSetError(f"partition column {p!r} is not an output column")

    plan.sides.persist(StorageLevel.MEMORY_AND_DISK)
    if keep_status:
        ensure_checkpoint_dir(spark)
    schemas: dict[str, T.StructType] = {}
    written: dict[str, bool] = {}
    counts: dict[str, int] = {}
    try:
        if keep_status:
            kept = plan.non_duplicate.checkpoint()
            plan = replace(plan, status=validate_table(kept, rule_set), non_duplicate=kept)
        for name in (STATUS, DUPLICATE, NON_DUPLICATE):
            out = plan.output(name)
            schemas[name] = out.schema
            if name == DUPLICATE and skip_empty_duplicates and out.isEmpty():
                written[name], counts[DUPLICATE] = False, 0
                continue
            # Rows are counted as they are written, not in a pass of their own.
            seen = Observation()
            if name == STATUS:
                # Verdicts are added where the rows are written, so only the records are shuffled and sorted.
                records = clustered_by(plan.non_duplicate, parts).observe(seen, _rows(), F.count_if(any_invalid(rule_set)).alias("invalid"))
                out = validate_table(in_folder_order(records, parts), rule_set)
            elif name == DUPLICATE:
                out = clustered_by(out, parts).observe(seen, _rows())
            elif name == NON_DUPLICATE:
                status = read_partitioned(spark, output_path(out_root, STATUS), schemas[STATUS], parts, out.columns)
                out = status.where(F.col(RUN_DATE_COLUMN) == stamp)
            write_partitioned(out, output_path(out_root, name), parts, overwrite=overwrite, clustered=True)
            written[name] = True
            if name == STATUS:
                counts |= {STATUS: seen.get["rows"], NON_DUPLICATE: seen.get["rows"], "invalid": seen.get["invalid"]}
            elif name == DUPLICATE:
                counts[DUPLICATE] = seen.get["rows"]
    finally:
        plan.sides.unpersist()
    return RunResult(table_name, stamp, out_root, parts, schemas, written, plan, counts)


def count_written(spark: SparkSession, result: RunResult) -> dict[str, int]:
    """Rows per written output, read back from the files (Parquet footers only)."""
    return {name: result.read(spark, name).count() for name in OUTPUTS if result.written.get(name)}
