"""The delivered-calls stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.schemas import MEMBER_CALLS, SENTIMENT_SIGNALS


def delivered_calls(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream of call rows from the Parquet files under ``landing``.

    The declared fourteen-column schema is always used; files of older
    deliveries without ``duration_sec`` read it as null.
    """
    reader = spark.readStream.schema(MEMBER_CALLS).option("recursiveFileLookup", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing)


def logged_signals(spark: SparkSession, landing: str) -> DataFrame:
    """Stream of the hosted model's log rows from the Parquet files under ``landing``."""
    return spark.readStream.schema(SENTIMENT_SIGNALS).option("recursiveFileLookup", "true").parquet(landing)


def run_available(query_writer, checkpoint: str):
    """Start a writer with ``availableNow`` (process what has landed, then
    stop) and wait for it."""
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception():
        raise q.exception()
    return q
