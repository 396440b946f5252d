"""Reports on the hosted sentiment model's request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import NEGATIVE
from ..operators.sentiment import latest_successful_signals, score_texts
from . import inputs


def failure_report_of(signals: DataFrame) -> DataFrame:
    """Requests and calls per model version and outcome, plus per version the
    calls that never succeeded."""
    outcome = F.coalesce(F.col("error"), F.lit("ok"))
    by_outcome = signals.groupBy("model_version", outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("call_id").alias("calls")
    )
    per_call = signals.groupBy("model_version", "call_id").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("error").isNull()).alias("ok")
    )
    never_ok = F.col("ok") == 0
    never = per_call.groupBy("model_version").agg(
        F.coalesce(F.sum(F.when(never_ok, F.col("requests"))), F.lit(0)).cast("long").alias("requests"),
        F.count_if(never_ok).alias("calls"),
    ).select("model_version", F.lit("never_ok").alias("outcome"), "requests", "calls")
    return by_outcome.unionByName(never)


def signal_failure_report(spark: SparkSession, folder: str) -> DataFrame:
    return failure_report_of(inputs.signals(spark, folder))


def utc_date(ts: str) -> F.Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))


def drift_of(signals: DataFrame) -> DataFrame:
    ok = signals.filter(F.col("error").isNull() & F.col("label").isNotNull())
    return ok.groupBy(utc_date("scored_at").alias("scored_date"), "model_version").agg(
        F.count(F.lit(1)).alias("requests"),
        F.avg("score").alias("mean_score"),
        (F.count_if(F.col("label") == NEGATIVE) / F.count(F.lit(1))).alias("negative_share"),
    )


def score_drift_by_model_version(spark: SparkSession, folder: str) -> DataFrame:
    return drift_of(inputs.signals(spark, folder))


def agreement_of(current: DataFrame, signals: DataFrame) -> DataFrame:
    scored = score_texts(current.select("call_id", "summary"), signed=True).filter(F.col("num_chunks") > 0)
    best = latest_successful_signals(signals).select("call_id", F.col("label").alias("endpoint_label"),
                                                     "model_version")
    lex = F.when(F.col("signed_average_score") >= 0, F.lit("POSITIVE")).otherwise(F.lit("NEGATIVE"))
    return (
        scored.select("call_id", lex.alias("lexicon_label"))
        .join(best, "call_id")
        .groupBy("model_version", "endpoint_label", "lexicon_label")
        .agg(F.count(F.lit(1)).alias("calls"))
    )


def endpoint_vs_lexicon_agreement(spark: SparkSession, folder: str) -> DataFrame:
    return agreement_of(inputs.current(spark, folder), inputs.signals(spark, folder))


# Reference SQL (DuckDB, over views named after the tables).
FAILURE_REPORT_SQL = """
WITH o AS (
    SELECT model_version, coalesce(error, 'ok') AS outcome, count(*) AS requests, count(DISTINCT call_id) AS calls
    FROM sentiment_signals GROUP BY 1, 2
),
pc AS (
    SELECT model_version, call_id, count(*) AS requests, count(*) FILTER (WHERE error IS NULL) AS ok
    FROM sentiment_signals GROUP BY 1, 2
),
n AS (
    SELECT model_version, 'never_ok' AS outcome,
           coalesce(sum(requests) FILTER (WHERE ok = 0), 0)::BIGINT AS requests,
           count(*) FILTER (WHERE ok = 0) AS calls
    FROM pc GROUP BY 1
)
SELECT * FROM o UNION ALL SELECT * FROM n
"""

DRIFT_SQL = """
SELECT (DATE '1970-01-01' + CAST(floor(epoch_us(scored_at) / 86400000000) AS INTEGER)) AS scored_date,
       model_version, count(*) AS requests, avg(score) AS mean_score,
       count(*) FILTER (WHERE label = 'NEGATIVE') / count(*) AS negative_share
FROM sentiment_signals WHERE error IS NULL AND label IS NOT NULL GROUP BY 1, 2
"""
