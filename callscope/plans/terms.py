"""Words that spread suddenly through the calls of a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from . import inputs


def emerging_terms_of(calls: DataFrame, k: int = 20, baseline: int = 7, text: str = "summary") -> DataFrame:
    """Per date, the ``k`` terms whose calls grew most over the ``baseline`` days before.

    A term is a run of letters in the lower-cased text and counts once a call.
    Growth is the date's calls with the term over one more than those of the
    days before.  Dates without any call in those days are left out.  Calls are
    counted per date and term first, so a common word is one row a date.
    """
    day = F.unix_date(F.to_date("call_ts")).alias("day")
    dated = calls.filter(F.col("call_ts").isNotNull())
    terms = F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0))
    counts = dated.select(day, F.explode(terms).alias("term")).groupBy("day", "term").agg(F.count(F.lit(1)).alias("calls"))
    before = Window.partitionBy("term").orderBy("day").rangeBetween(-baseline, -1)
    grown = counts.withColumn("prior_calls", F.coalesce(F.sum("calls").over(before), F.lit(0)))
    days_after = F.explode(F.sequence(F.col("day") + 1, F.col("day") + baseline)).alias("day")
    with_history = dated.select(day).distinct().select(days_after).distinct()
    growth = F.col("calls") / (F.col("prior_calls") + 1)
    best = Window.partitionBy("day").orderBy(F.desc("growth"), F.desc("calls"), F.asc("term"))
    ranked = grown.withColumn("growth", growth).join(with_history, "day", "left_semi").withColumn("rank_no", F.row_number().over(best))
    return ranked.filter(F.col("rank_no") <= k).select(
        F.date_from_unix_date("day").alias("call_date"), "rank_no", "term", "calls", "prior_calls", "growth"
    )


def emerging_terms(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 fastest growing terms of each date, against the week before."""
    return emerging_terms_of(inputs.current(spark, folder))


# Reference SQL (DuckDB, over views named after the tables).
EMERGING_TERMS_SQL = f"""
WITH {inputs.CURRENT_CALLS_CTE},
dated AS (SELECT call_id, call_ts::DATE AS d, summary FROM cur WHERE call_ts IS NOT NULL),
terms AS (SELECT DISTINCT call_id, d, unnest(regexp_extract_all(lower(summary), '\\p{{L}}+')) AS term FROM dated),
counts AS (SELECT d, term, count(*) AS calls FROM terms GROUP BY ALL),
grown AS (
    SELECT a.d, a.term, a.calls, coalesce(sum(b.calls), 0)::BIGINT AS prior_calls
    FROM counts a LEFT JOIN counts b ON a.term = b.term AND b.d BETWEEN a.d - 7 AND a.d - 1
    GROUP BY ALL
),
ranked AS (
    SELECT *, calls / (prior_calls + 1) AS growth,
           row_number() OVER (PARTITION BY d ORDER BY calls / (prior_calls + 1) DESC, calls DESC, term) AS rank_no
    FROM grown WHERE EXISTS (SELECT 1 FROM dated WHERE dated.d BETWEEN grown.d - 7 AND grown.d - 1)
)
SELECT d AS call_date, rank_no::INTEGER AS rank_no, term, calls, prior_calls, growth FROM ranked WHERE rank_no <= 20
"""
