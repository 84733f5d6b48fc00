"""Embeddings as fixed-point integers, so that sums over them are exact in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Entries are held within this size; eight million vectors of such entries still add up exactly.
LARGEST = float(1 << 40)


def integer_vectors(embeddings: DataFrame, scale: int, shift: int = 0, vector: str = "embedding") -> tuple[DataFrame, int, int]:
    """``embeddings`` with ``vector`` replaced by floor(scale * entry) + shift, its length, and the number of rows.

    Vectors that are NULL, empty, or hold a NULL or non-finite entry are dropped.
    Of the others, those of the commonest length stay, the longer one at a tie.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = embeddings.where(F.coalesce(finite & (F.size(vector) > 0), F.lit(False)))
    common = usable.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length, rows = common or (0, 0)
    held = lambda x: F.greatest(F.least(x.cast("double") * scale, F.lit(LARGEST)), F.lit(-LARGEST))
    return usable.where(F.size(vector) == length).withColumn(vector, F.transform(vector, lambda x: F.floor(held(x)) + F.lit(shift).cast("long"))), length, rows
