"""Shared inputs of the jobs: the delivered tables, the current calls and the
scored current calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import CHUNK_WIDTH
from ..operators.current import current_calls
from ..operators.sentiment import score_texts
from ..sources.tables import load

SCORED_EXTRA = ["average_score", "first_chunk_score", "last_chunk_score", "num_chunks", "failed_chunks",
                "signed_average_score"]


def calls(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "member_calls")


def deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "call_deliveries")


def signals(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "sentiment_signals")


def agents(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "agents")


def current(spark: SparkSession, folder: str) -> DataFrame:
    """The current version of every call (latest delivered row per call_id)."""
    return current_calls(calls(spark, folder))


def halves(calls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of the earlier half of all deliveries, and those of the others, as two runs would see them."""
    cut = calls.agg(F.percentile_approx("delivery_id", 0.5)).first()[0]
    early = F.col("delivery_id") <= (cut if cut is not None else 0)
    return calls.filter(early), calls.filter(~early)


def score_calls(df: DataFrame, width: int = CHUNK_WIDTH, scorer=None, text: str = "summary") -> DataFrame:
    """Input columns plus the five summary columns and ``signed_average_score``."""
    scored = score_texts(df, text=text, width=width, scorer=scorer, signed=True)
    return scored.drop("signed_first_chunk_score", "signed_last_chunk_score")


def scored_current(spark: SparkSession, folder: str, scorer=None) -> DataFrame:
    return score_calls(current(spark, folder), scorer=scorer)


def stand_in_flag(nps: str = "nps", ncr: str = "ncr") -> F.Column:
    """Rule-based anomaly flag used by the reports when no forest output is
    given: 1 when both survey answers are at most 2, else 0 (nulls give 0)."""
    return F.when((F.col(nps) <= 2) & (F.col(ncr) <= 2), F.lit(1)).otherwise(F.lit(0))


# SQL (DuckDB dialect) of the current calls, as a CTE named ``cur`` over a
# ``member_calls`` view; the reference SQL of the jobs builds on it.
CURRENT_CALLS_CTE = """cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY call_id ORDER BY loaded_at DESC, delivery_id DESC) AS rn
        FROM member_calls
    ) WHERE rn = 1
)"""

# The stand-in anomaly flag in SQL.
STAND_IN_FLAG_SQL = "CASE WHEN nps <= 2 AND ncr <= 2 THEN 1 ELSE 0 END"
