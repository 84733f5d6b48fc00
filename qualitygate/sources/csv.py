"""CSV landing files: a header names the columns and every value is text.

Reading uses a declared all-text schema (no inference).  An empty field,
quoted or not, reads as NULL; a short line gives NULL for its missing fields
and extra fields are dropped.  Leading and trailing spaces are kept.
"""

from __future__ import annotations

import csv
from functools import reduce
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qualitygate.functions.rules import col
from qualitygate.sources.tables import path_of_uri


def text_schema(columns: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


# Reader options shared by every CSV scan: RFC 4180 quoting, spaces kept.
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
}


def read_csv_text(
    spark: SparkSession,
    path: str | Sequence[str],
    columns: Sequence[str],
    *,
    check_header: bool = True,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files with a header into nullable text columns named ``columns``.

    With ``check_header`` each file's header must name exactly ``columns`` in
    order, otherwise the scan fails: a file that lacks a configured field is
    rejected instead of being read under the wrong names.

    ``multi_line`` reads quoted values that hold line breaks.  Each file is then
    read by one task, so leave it off for large files without such values.
    """
    reader = spark.read.schema(text_schema(columns)).options(**CSV_READ_OPTIONS)
    reader = reader.option("enforceSchema", "false" if check_header else "true")
    reader = reader.option("recursiveFileLookup", "true").option("multiLine", multi_line)
    return reader.csv(path if isinstance(path, str) else list(path))


def read_csv_named_by_header(spark: SparkSession, path: str, *, multi_line: bool = False) -> DataFrame:
    """Read CSV files as text columns named by their header, which must be the same in every file."""
    header = spark.read.options(**CSV_READ_OPTIONS).option("recursiveFileLookup", "true").option("multiLine", multi_line)
    return read_csv_text(spark, path, header.csv(path).columns, multi_line=multi_line)


def read_csv_by_name(spark: SparkSession, path: str, *, multi_line: bool = False) -> DataFrame:
    """Read CSV files whose headers differ: columns meet by name, and a file without a column gives NULL there.

    The columns are those of all headers, in the order in which they first appear
    from the smallest to the largest file path.  The first line of each file is found in
    a pass over the text; then the files of each distinct header are read together.
    Headers hold no line breaks.  A folder without files, or with empty ones only, is an error.
    """
    text = spark.read.option("recursiveFileLookup", "true").text(path)
    place = F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id())
    headers = text.select("value", F.col("_metadata.file_path").alias("file"), place.alias("place")).groupBy("file").agg(F.min_by("value", "place").alias("header"))
    # One entry per file, as in Spark's own file listing.
    files: dict[str, list[str]] = {}
    for row in headers.orderBy("file").collect():
        files.setdefault(row["header"], []).append(path_of_uri(row["file"]))
    if not files:
        raise ValueError(f"no CSV file with a header under {path}")
    parts = [read_csv_text(spark, own, next(csv.reader([header])), multi_line=multi_line) for header, own in files.items()]
    every = list(dict.fromkeys(name for part in parts for name in part.columns))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).select(*[col(name) for name in every])
