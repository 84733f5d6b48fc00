"""Quality runs into one status table whose columns grow as the source files gain some."""

from __future__ import annotations

import datetime as _dt
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from qualitygate.functions.rules import col
from qualitygate.plans.quality_run import STATUS, run_quality
from qualitygate.sources.parquet import DYNAMIC, external_location, external_path, register_external_table
from qualitygate.spec import RuleSet


def grown_schema(schema: T.StructType, earlier: T.StructType) -> T.StructType:
    """The fields of ``schema``, then those that only ``earlier`` has; a field may not change its type."""
    # A stored table's types allow NULLs everywhere, which their short names leave out.
    types = {f.name: f.dataType.simpleString() for f in schema.fields}
    changed = [f.name for f in earlier.fields if types.get(f.name, f.dataType.simpleString()) != f.dataType.simpleString()]
    if changed:
        raise ValueError(f"columns changed their type: {changed}")
    return T.StructType([*schema.fields, *[f for f in earlier.fields if f.name not in types]])


def run_into_table(
    spark: SparkSession,
    records: DataFrame,
    *,
    name: str,
    out_root: str,
    keys: Sequence[str],
    rule_set: RuleSet,
    partition_columns: Sequence[str],
    run_date: _dt.date | str,
) -> DataFrame:
    """Runs the job on ``records`` and returns the external table ``name`` over the status rows of all run dates.

    Only this run date's partitions are replaced.  If ``records`` has columns that
    earlier runs lacked, the table gains them; earlier files stay as they are and
    give NULL there.  A column that only earlier runs had stays, as the last one.
    """
    result = run_quality(
        spark, records, table_name=name, keys=keys, rule_set=rule_set, out_root=out_root, partition_columns=partition_columns, run_date=run_date, overwrite=DYNAMIC
    )
    schema = result.schemas[STATUS]
    if external_location(spark, name) == external_path(spark, result.path(STATUS)):
        schema = grown_schema(schema, spark.table(name).schema)
    register_external_table(spark, name, result.path(STATUS), schema, partition_columns)
    return spark.table(name).select(*[col(c) for c in schema.names])
