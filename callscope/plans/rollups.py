"""Quartiles of any date range from small hourly summaries.

Quantiles cannot be added up, sketches can: each hour, topic and metric keeps a
sketch of its values, and a range merges the sketches it covers.  The error in
rank does not grow with the number of merges.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import METRICS
from ..functions.quantiles import unpivot_metrics
from ..session import scratch_path
from . import inputs
from .reports import hour_of, normal_tag

SKETCH_SIZE = 1000  # ranks are off by about 0.3% of the values

RANGES = (
    (dt.date(2025, 5, 5), dt.date(2025, 5, 11)),
    (dt.date(2025, 5, 12), dt.date(2025, 5, 25)),
    (dt.date(2025, 5, 5), dt.date(2025, 6, 1)),
)


def write_hourly_sketches(scored: DataFrame, out: str, metrics: Sequence[str] = METRICS) -> None:
    """Write the sketches of each hour, tag and metric, partitioned by date.

    Dates in ``scored`` replace those in the table, so a day can be summarised
    again when late calls arrive, without touching the others.
    """
    timed = scored.filter("call_ts is not null").select(hour_of().alias("hour"), normal_tag().alias("tag"), *metrics)
    values = unpivot_metrics(timed, ["hour", "tag"], metrics).filter("value is not null")
    sketches = values.groupBy("hour", "tag", "metric").agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch")
    )
    dated = sketches.withColumn("date", F.to_date("hour")).hint("rebalance", "date")
    dated.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(out)


def quartiles_of_ranges(sketches: DataFrame, ranges: Sequence[tuple[dt.date, dt.date]]) -> DataFrame:
    """Number of values and quartiles per date range, tag and metric, both ends included."""
    asked = F.array(*[F.struct(F.lit(a).alias("range_start"), F.lit(b).alias("range_end")) for a, b in ranges])
    covering = F.filter(asked, lambda r: F.col("date").between(r["range_start"], r["range_end"]))
    days = sketches.filter(F.col("date").between(min(a for a, _ in ranges), max(b for _, b in ranges)))
    merged = days.select(F.inline(covering), "tag", "metric", "n", "sketch").groupBy("range_start", "range_end", "tag", "metric").agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch")
    )
    at = [F.kll_sketch_get_quantile_double("sketch", F.lit(p)).alias(name) for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75))]
    return merged.select("range_start", "range_end", "tag", "metric", "n", *at)


def quartiles_by_date_range(spark: SparkSession, folder: str, ranges: Sequence[tuple[dt.date, dt.date]] = RANGES, out: str | None = None) -> DataFrame:
    """Write hourly summaries of the scored calls, then answer all ranges from them alone."""
    out = out or scratch_path(spark, "hourly_sketches")
    write_hourly_sketches(inputs.scored_current(spark, folder), out)
    schema = "hour timestamp_ntz, tag string, metric string, n long, sketch binary, date date"
    return quartiles_of_ranges(spark.read.schema(schema).parquet(out), ranges)
