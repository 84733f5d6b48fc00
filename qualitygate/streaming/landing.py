"""The landing folder as a stream, and running a streaming query until it has caught up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def landing_stream(
    spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None
) -> DataFrame:
    """Parquet files landing in ``path`` as a stream, oldest files first.

    ``files_per_batch`` bounds a micro-batch; by default Spark takes what has landed.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(path)


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Process everything that has landed, in as many micro-batches as needed, then stop.

    Progress and state live in ``checkpoint``; running again later resumes
    from there, so nothing is lost or repeated after a stop.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query
