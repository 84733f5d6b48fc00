"""Checked text records with real number columns, and the values that are no numbers."""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qualitygate.functions.rules import col

UNREADABLE = "unreadable_fields"
EDGE_SPACE = r"(?U)\A\s+|\s+\z"
# 5164, 5,164 or 5164.00, and the decimal comma of 3,5.
NUMBER = r"\A-?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]+)?\z"
DECIMAL_COMMA = r"\A-?[0-9]+,[0-9]{1,2}\z"


def read_number(value: Column, kind: T.DataType) -> Column:
    """``value`` as an integer or decimal type; NULL if it is no number or the type can't hold it exactly."""
    value = F.regexp_replace(value, EDGE_SPACE, "")
    plain = F.when(value.rlike(NUMBER), F.translate(value, ",", "")).when(value.rlike(DECIMAL_COMMA), F.translate(value, ",", "."))
    if isinstance(kind, T.DecimalType):
        exact = rf"\A-?0*[0-9]{{0,{kind.precision - kind.scale}}}(\.[0-9]{{1,{kind.scale}}}0*)?\z"
        return F.when(plain.rlike(exact), plain).try_cast(kind)
    return F.when(plain.rlike(r"\A-?[0-9]+(\.0+)?\z"), F.substring_index(plain, ".", 1)).try_cast(kind)


def typed_records(records: DataFrame, kinds: Mapping[str, T.DataType], text: str = "__text") -> DataFrame:
    """``records`` with the columns of ``kinds`` as numbers, then ``unreadable_fields`` and the original ``text``.

    ``unreadable_fields`` lists the fields whose text can't be read, in column
    order, and is NULL when all can.  A NULL value stays NULL and isn't listed.
    ``text`` is a struct of all columns as they came.
    """
    fields = [c for c in records.columns if c in kinds]
    typed = {f: read_number(col(f), kinds[f]) for f in fields}
    none = F.array().cast("array<string>")
    unread = F.concat(none, *[F.when(col(f).isNotNull() & typed[f].isNull(), F.array(F.lit(f))).otherwise(none) for f in fields])
    return records.select(
        *[typed[c].alias(c) if c in typed else col(c) for c in records.columns],
        F.when(F.size(unread) > 0, unread).alias(UNREADABLE),
        F.struct(*[col(c) for c in records.columns]).alias(text),
    )
