"""Record-level expressions: run-date stamps, fingerprints and id normal forms."""

from __future__ import annotations

import datetime as _dt
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qualitygate.functions.rules import col

RUN_DATE_COLUMN = "currentDate"

# Separator and NULL marker of the record fingerprint: unit separator and NUL.
FINGERPRINT_SEPARATOR = "\u001f"
FINGERPRINT_NULL = "\u0000"


def run_date_text(spark: SparkSession, run_date: _dt.date | str | None = None) -> str:
    """The run date as ``yyyyMMdd`` text, fixed once per run.

    ``None`` means today in the session time zone, evaluated once on the
    driver so that a run crossing midnight still stamps one value.
    """
    if run_date is None:
        return spark.range(1).select(F.date_format(F.current_date(), "yyyyMMdd")).first()[0]
    if isinstance(run_date, str):
        run_date = _dt.date.fromisoformat(run_date) if "-" in run_date else _dt.datetime.strptime(run_date, "%Y%m%d").date()
    return run_date.strftime("%Y%m%d")


def stamp_run_date(df: DataFrame, stamp: str) -> DataFrame:
    """Add, or replace, the ``currentDate`` column with the run's stamp."""
    return df.withColumn(RUN_DATE_COLUMN, F.lit(stamp))


def record_struct(fields: Sequence[str]) -> Column:
    """The record as one struct; structs compare field by field with NULLs first."""
    return F.struct(*[col(f) for f in fields])


def record_fingerprint(fields: Sequence[str]) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 field values joined by U+001F, NULL written as U+0000."""
    parts = [F.coalesce(col(f).cast("string"), F.lit(FINGERPRINT_NULL)) for f in fields]
    return F.sha2(F.concat_ws(FINGERPRINT_SEPARATOR, *parts), 256)


def record_digest(columns: Sequence[str]) -> Column:
    """A binary digest by which rows are equal exactly if all ``columns`` are; NULL equals NULL."""
    return F.unhex(F.sha2(F.to_json(F.struct(*[col(c) for c in columns])), 256))


def id_normal_form(c: Column) -> Column:
    """Trim U+0020 spaces, then strip leading zeros while keeping a lone final digit."""
    return F.regexp_replace(F.trim(c), r"^0+(?=.)", "")


def is_ascii_digits(c: Column) -> Column:
    return c.rlike(r"^[0-9]+$")


def strip_unicode_space(c: Column) -> Column:
    """Remove all Unicode white space (the White_Space property) from both ends."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def text_length(c: Column) -> Column:
    """Length in Unicode code points."""
    return F.length(c)
