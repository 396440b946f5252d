"""Delivery checks: late rows, manifest reconciliation and duplicate calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.schemas import CALL_COLUMNS
from . import inputs


def late_arrival_of(calls: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per manifest row: delivered rows, rows whose call started before the
    delivery's window, and the largest such lateness in hours."""
    windows = manifest.select("delivery_id", "window_start")
    rows = calls.select("delivery_id", "call_ts").join(windows, "delivery_id")
    late = F.col("call_ts") < F.col("window_start")
    hours = F.timestamp_diff("MICROSECOND", F.col("call_ts"), F.col("window_start")) / 3.6e9
    per = rows.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(late).alias("late_rows"),
        F.max(F.when(late, hours)).alias("max_late_hours"),
    )
    return manifest.select("delivery_id", "source_system", "window_start").join(per, "delivery_id", "left").select(
        "delivery_id",
        "source_system",
        "window_start",
        F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
        F.coalesce("late_rows", F.lit(0)).cast("long").alias("late_rows"),
        "max_late_hours",
    )


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    return late_arrival_of(inputs.calls(spark, folder), inputs.deliveries(spark, folder))


def row_fingerprint(columns) -> F.Column:
    """128-bit fingerprint of a whole row, nulls equal to nulls.

    Two seeded 64-bit hashes of the values plus a mask of which values are
    null (Spark's hashes skip nulls, so without the mask (NULL, 'x') and
    ('x', NULL) would collide).  Grouping on it instead of on the row moves
    two longs through the shuffle instead of the transcripts; two different
    versions of one call collide with odds of about 2**-128.
    """
    mask = F.concat_ws("", *[F.when(F.col(c).isNull(), F.lit("1")).otherwise(F.lit("0")) for c in columns])
    values = [F.col(c) for c in columns]
    return F.struct(
        F.xxhash64(F.lit(1), mask, *values).alias("h1"),
        F.xxhash64(F.lit(2), mask, *values).alias("h2"),
    )


def whole_row_versions(calls: DataFrame, columns=None) -> DataFrame:
    """Distinct whole rows (nulls equal) with how often each occurs, keyed by
    call_id, delivery_id and the survey answers.  Rows are compared by
    fingerprint, and copies are combined map-side before the shuffle."""
    columns = columns or CALL_COLUMNS
    return calls.groupBy("call_id", "delivery_id", "nps", "ncr", "fcr", row_fingerprint(columns).alias("fp")).agg(
        F.count(F.lit(1)).alias("copies")
    )


def reconciliation_of(calls: DataFrame, manifest: DataFrame) -> DataFrame:
    versions = whole_row_versions(calls)
    per = versions.groupBy("delivery_id").agg(
        F.sum("copies").cast("long").alias("row_count"),
        F.count_distinct("call_id").alias("distinct_calls"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
    ids = manifest.select("delivery_id", "file_name")
    j = ids.join(per, "delivery_id", "full_outer")
    return j.select(
        "delivery_id",
        "file_name",
        F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
        F.coalesce("distinct_calls", F.lit(0)).cast("long").alias("distinct_calls"),
        (F.coalesce("row_count", F.lit(0)) - F.coalesce("distinct_rows", F.lit(0))).cast("long").alias(
            "duplicate_rows"
        ),
    )


def delivery_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return reconciliation_of(inputs.calls(spark, folder), inputs.deliveries(spark, folder))


def duplicates_of(calls: DataFrame) -> DataFrame:
    """Calls delivered more than once: copies, distinct whole rows, distinct
    deliveries, and whether the survey answers changed."""
    versions = whole_row_versions(calls)
    return (
        versions.groupBy("call_id")
        .agg(
            F.sum("copies").cast("long").alias("copies"),
            F.count(F.lit(1)).alias("versions"),
            F.count_distinct("delivery_id").alias("deliveries"),
            (F.count_distinct(F.struct("nps", "ncr", "fcr")) > 1).alias("survey_changed"),
        )
        .filter(F.col("copies") > 1)
    )


def duplicate_call_report(spark: SparkSession, folder: str) -> DataFrame:
    return duplicates_of(inputs.calls(spark, folder))


# Reference SQL (DuckDB, over views named after the tables).
_ALL = ", ".join(CALL_COLUMNS)

LATE_ARRIVAL_SQL = """
SELECT d.delivery_id, d.source_system, d.window_start,
       count(m.delivery_id) AS row_count,
       count(*) FILTER (WHERE m.call_ts < d.window_start) AS late_rows,
       max(epoch_us(d.window_start) - epoch_us(m.call_ts)) FILTER (WHERE m.call_ts < d.window_start) / 3.6e9
           AS max_late_hours
FROM call_deliveries d LEFT JOIN member_calls m ON m.delivery_id = d.delivery_id
GROUP BY d.delivery_id, d.source_system, d.window_start
"""

RECONCILIATION_SQL = f"""
WITH v AS (SELECT delivery_id, call_id, count(*) AS copies FROM member_calls GROUP BY {_ALL}),
per AS (
    SELECT delivery_id, sum(copies) AS row_count, count(DISTINCT call_id) AS distinct_calls, count(*) AS distinct_rows
    FROM v GROUP BY delivery_id
)
SELECT coalesce(d.delivery_id, p.delivery_id) AS delivery_id, d.file_name,
       coalesce(p.row_count, 0)::BIGINT AS row_count,
       coalesce(p.distinct_calls, 0)::BIGINT AS distinct_calls,
       (coalesce(p.row_count, 0) - coalesce(p.distinct_rows, 0))::BIGINT AS duplicate_rows
FROM call_deliveries d FULL OUTER JOIN per p ON d.delivery_id = p.delivery_id
"""

DUPLICATE_CALLS_SQL = f"""
WITH v AS (SELECT call_id, delivery_id, nps, ncr, fcr, count(*) AS copies FROM member_calls GROUP BY {_ALL})
SELECT call_id, sum(copies)::BIGINT AS copies, count(*) AS versions, count(DISTINCT delivery_id) AS deliveries,
       count(DISTINCT (nps, ncr, fcr)) > 1 AS survey_changed
FROM v GROUP BY call_id HAVING sum(copies) > 1
"""
