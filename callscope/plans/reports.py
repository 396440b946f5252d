"""Reports over scored current calls: the tables behind the anomaly charts,
the dashboard breakdowns and the investigation lists.

Unless a flag column is passed in, reports use the rule-based stand-in flag
(both survey answers at most 2), so they can be read apart from the forest.
Every report aggregates with map-side partial aggregation; Spark broadcasts
lookup tables (the agent roster) when their size is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import METRICS
from ..functions.quantiles import box_statistics, unpivot_metrics
from ..session import checkpoint_root
from . import inputs

BOX = ["n", "mean", "sd", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers"]


def hour_of(ts: str = "call_ts") -> F.Column:
    """Local wall-clock hour of a ``timestamp_ntz``, kept as ``timestamp_ntz``.

    Built from the wall-clock fields, so no session time zone (and no
    daylight-saving gap) can shift it, as a round trip through ``timestamp``
    would.
    """
    t = F.col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def hour_label(ts: str = "call_ts") -> F.Column:
    """'yyyy-MM-dd HH:00' of the wall-clock hour, independent of the session time zone."""
    t = F.col(ts)
    label = F.format_string("%04d-%02d-%02d %02d:00", F.year(t), F.month(t), F.dayofmonth(t), F.hour(t))
    return F.when(t.isNotNull(), label)


def flagged_scored(spark: SparkSession, folder: str) -> DataFrame:
    """Scored current calls with the stand-in ``flag``, materialised once
    because every report reads them several times."""
    checkpoint_root(spark)
    cols = ["call_id", "call_ts", "app_tag", *METRICS, "flag"]
    scored = inputs.scored_current(spark, folder).withColumn("flag", inputs.stand_in_flag())
    return scored.select(*cols).checkpoint(eager=True)


# ------------------------------------------------------------------ chart tables
def anomaly_vs_rest_of(df: DataFrame, flag: str = "flag") -> DataFrame:
    long = unpivot_metrics(df.withColumn("flag", F.col(flag).cast("int")), ["call_id", "flag"], METRICS)
    return box_statistics(long, ["flag", "metric"])


def anomaly_vs_rest(spark: SparkSession, folder: str) -> DataFrame:
    """Per flag and metric: count, mean, sample sd and box statistics."""
    return anomaly_vs_rest_of(flagged_scored(spark, folder))


def distribution_of(df: DataFrame, group: str, flag: str = "flag") -> DataFrame:
    long = unpivot_metrics(df, ["call_id", group, flag], METRICS)
    return box_statistics(long, [group, "metric"], flag=flag)


def topic_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and metric: box statistics of all calls, count and mean of flagged ones."""
    return distribution_of(flagged_scored(spark, folder), "app_tag")


def hourly_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Per clock hour and metric: as the topic distribution."""
    df = flagged_scored(spark, folder).filter(F.col("call_ts").isNotNull()).withColumn("hour", hour_of())
    return distribution_of(df, "hour")


def hourly_share_of(df: DataFrame, flag: str = "flag") -> DataFrame:
    """Per hour with calls: two rows (flag 0 and 1) with calls and percentage."""
    per_hour = (
        df.filter(F.col("call_ts").isNotNull())
        .groupBy(hour_of().alias("hour"))
        .agg(F.count(F.lit(1)).alias("total"), F.sum(F.col(flag)).cast("long").alias("flagged"))
    )
    return per_hour.select(
        "hour",
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("flag"), (F.col("total") - F.col("flagged")).alias("calls")),
                F.struct(F.lit(1).alias("flag"), F.col("flagged").alias("calls")),
            )
        ).alias("s"),
        "total",
    ).select("hour", "s.flag", "s.calls", (100.0 * F.col("s.calls") / F.col("total")).alias("pct"))


def hourly_anomaly_share(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_share_of(inputs.current(spark, folder).withColumn("flag", inputs.stand_in_flag()))


# ------------------------------------------------------------------ lists
def hides_distress(min_nps: int = 9, below: float = 0.0) -> F.Column:
    """Whether a scored call has a good survey answer though its text reads negative."""
    return (F.col("nps") >= min_nps) & (F.col("num_chunks") > 0) & (F.col("signed_average_score") < below)


def masked_distress_of(scored: DataFrame, min_nps: int = 9, below: float = 0.0) -> DataFrame:
    """Calls with a good survey answer whose text reads negative."""
    return scored.filter(hides_distress(min_nps, below)).select("call_id", "call_ts", "agent_id", "app_tag", "nps", "ncr", "signed_average_score")


def masked_distress(spark: SparkSession, folder: str) -> DataFrame:
    return masked_distress_of(inputs.scored_current(spark, folder))


def latest_flagged(df: DataFrame, k: int = 20, flag: str = "flag") -> DataFrame:
    """The k latest flagged calls, ties to the smaller call_id."""
    flagged = df.filter((F.col(flag) == 1) & F.col("call_ts").isNotNull())
    return flagged.orderBy(F.col("call_ts").desc(), F.col("call_id").asc()).limit(k)


def recent_of(df: DataFrame, k: int = 20, flag: str = "flag") -> DataFrame:
    """The k latest flagged calls of scored rows, ranked from 1."""
    # At most k rows remain, so a single ordered window is cheap.
    w = Window.orderBy(F.col("call_ts").desc(), F.col("call_id").asc())
    return latest_flagged(df, k, flag).select(
        F.row_number().over(w).alias("rank_no"),
        "call_id", "call_ts", "agent_id", "app_tag", "nps", "ncr", "average_score", "summary",
    )


def recent_anomalies(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The latest flagged calls with their scores; only those k are scored."""
    top = latest_flagged(inputs.current(spark, folder).withColumn("flag", inputs.stand_in_flag()), k)
    return recent_of(inputs.score_calls(top), k)


def affected_of(df: DataFrame, id_col: str = "member_number", flag: str = "flag") -> DataFrame:
    """Each ID with a flagged call: flagged calls, first and last call time."""
    return (
        df.filter((F.col(flag) == 1) & F.col(id_col).isNotNull())
        .groupBy(id_col)
        .agg(F.count(F.lit(1)).alias("flagged_calls"), F.min("call_ts").alias("first_ts"),
             F.max("call_ts").alias("last_ts"))
    )


def affected_ids(spark: SparkSession, folder: str) -> DataFrame:
    return affected_of(inputs.current(spark, folder).withColumn("flag", inputs.stand_in_flag()))


# ------------------------------------------------------------------ dashboards
def default_dimensions() -> dict[str, F.Column]:
    """Dashboard dimensions: agent, wall-clock hour ('yyyy-MM-dd HH:00') and tag."""
    return {"agent": F.col("agent_id"), "hour": hour_label(), "tag": F.col("app_tag")}


def breakdown_of(df: DataFrame, dims: dict[str, F.Column] | None = None, flag: str = "flag") -> DataFrame:
    """Calls, anomalies and anomaly rate per value of each dimension and in
    total, in one grouping-sets aggregation (map-side partial aggregation;
    a null value is a group of its own, told apart from the roll-up by
    ``grouping_id``)."""
    dims = dims or default_dimensions()
    names = list(dims)
    cols = [f"_d{i}" for i in range(len(names))]
    base = df.select(*[c.cast("string").alias(a) for c, a in zip(dims.values(), cols)],
                     F.col(flag).cast("long").alias("flag"))
    g = base.groupingSets([[F.col(c)] for c in cols] + [[]], *cols).agg(
        F.count(F.lit(1)).alias("calls"), F.sum("flag").alias("anomalies"), F.grouping_id().alias("gid")
    )
    full = (1 << len(cols)) - 1
    # grouping_id has a set bit for each rolled-up column, the first column highest.
    dimension, value = F.lit("total"), F.lit(None).cast("string")
    for i, (name, c) in enumerate(zip(names, cols)):
        only = full ^ (1 << (len(cols) - 1 - i))
        dimension = F.when(F.col("gid") == only, F.lit(name)).otherwise(dimension)
        value = F.when(F.col("gid") == only, F.col(c)).otherwise(value)
    return g.select(
        dimension.alias("dimension"),
        value.alias("dim_value"),
        "calls",
        F.col("anomalies").cast("long").alias("anomalies"),
        (F.col("anomalies") / F.col("calls")).alias("rate"),
    )


def anomaly_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return breakdown_of(inputs.current(spark, folder).withColumn("flag", inputs.stand_in_flag()))


def agent_scorecard_of(scored: DataFrame, agents: DataFrame, flag: str = "flag") -> DataFrame:
    per_agent = (
        scored.filter(F.col("agent_id").isNotNull())
        .groupBy("agent_id")
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.count("nps").alias("surveyed"),
            F.avg("nps").alias("mean_nps"),
            F.avg("ncr").alias("mean_ncr"),
            F.avg("fcr").alias("fcr_rate"),
            F.avg(F.when(F.col("num_chunks") > 0, F.col("signed_average_score"))).alias("mean_signed"),
            F.sum(F.col(flag)).cast("long").alias("flagged"),
        )
    )
    roster = agents.select("agent_id", "agent_name", "team", "site")
    return per_agent.join(roster, "agent_id", "left").select(
        "agent_id", "agent_name", "team", "site", "calls", "surveyed", "mean_nps", "mean_ncr", "fcr_rate",
        "mean_signed", "flagged",
    )


def agent_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    scored = inputs.scored_current(spark, folder).withColumn("flag", inputs.stand_in_flag())
    return agent_scorecard_of(scored, inputs.agents(spark, folder))


def site_team_of(calls: DataFrame, agents: DataFrame, flag: str = "flag") -> DataFrame:
    """Calls, mean NPS and flagged calls per site and team, per site, and in total."""
    roster = agents.select("agent_id", "site", "team")
    j = calls.filter(F.col("agent_id").isNotNull()).join(roster, "agent_id", "inner")
    g = j.groupingSets([[F.col("site"), F.col("team")], [F.col("site")], []], "site", "team").agg(
        F.count(F.lit(1)).alias("calls"),
        F.avg("nps").alias("mean_nps"),
        F.sum(F.col(flag)).cast("long").alias("flagged"),
        F.grouping_id().alias("gid"),
    )
    level = F.when(F.col("gid") == 0, F.lit("team")).when(F.col("gid") == 1, F.lit("site")).otherwise(F.lit("total"))
    return g.select(level.alias("grouping_level"), "site", "team", "calls", "mean_nps", "flagged")


def site_team_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    calls = inputs.current(spark, folder).withColumn("flag", inputs.stand_in_flag())
    return site_team_of(calls, inputs.agents(spark, folder))


def top_negative_of(scored: DataFrame, k: int = 3) -> DataFrame:
    """Per agent, the k calls with the lowest signed average (ties to the
    smaller call_id).  Planned as a per-agent top-k with a partial limit before
    the shuffle, so a busy agent is reduced map-side."""
    w = Window.partitionBy("agent_id").orderBy(F.col("signed_average_score").asc(), F.col("call_id").asc())
    return (
        scored.filter(F.col("agent_id").isNotNull() & (F.col("num_chunks") > 0))
        .select("agent_id", "call_id", "signed_average_score")
        .withColumn("rank_no", F.row_number().over(w))
        .filter(F.col("rank_no") <= k)
        .select("agent_id", "rank_no", "call_id", "signed_average_score")
    )


def top_negative_calls_per_agent(spark: SparkSession, folder: str) -> DataFrame:
    return top_negative_of(inputs.scored_current(spark, folder))


# ------------------------------------------------------------------ volume and topics
def hourly_call_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Calls per hour of day and their share of all calls."""
    cur = inputs.current(spark, folder).filter(F.col("call_ts").isNotNull())
    per = cur.groupBy(F.hour("call_ts").alias("hour_of_day")).agg(F.count(F.lit(1)).alias("calls"))
    total = F.sum("calls").over(Window.partitionBy())
    # At most 24 rows remain, so the total is a tiny single-partition window.
    return per.select(F.col("hour_of_day").cast("int"), "calls", (100.0 * F.col("calls") / total).alias("pct"))


PHRASES = ["private hospital", "infusion therapy", "gap payment"]


# White space: space, tab, newline, carriage return, vertical tab, form feed.
WS = "[ \\t\\n\\r\\x0B\\f]"


def normalized_text(col: str) -> F.Column:
    """Lower-cased, each run of white space made one space."""
    return F.regexp_replace(F.lower(F.col(col)), WS + "+", " ")


def phrase_hits_of(calls: DataFrame, phrases=PHRASES) -> DataFrame:
    text = normalized_text("summary")
    hits = F.filter(F.array(*[F.lit(p) for p in phrases]), lambda p: F.coalesce(F.contains(text, p), F.lit(False)))
    return (
        calls.filter(F.col("call_ts").isNotNull() & F.col("summary").isNotNull())
        .select(hour_of().alias("hour"), F.explode(hits).alias("phrase"))
        .groupBy("hour", "phrase")
        .agg(F.count(F.lit(1)).alias("calls"))
    )


def phrase_hits_by_hour(spark: SparkSession, folder: str, phrases=PHRASES) -> DataFrame:
    return phrase_hits_of(inputs.current(spark, folder), phrases)


def normal_tag(col: str = "app_tag") -> F.Column:
    """A tag's normal form: lower-cased, trimmed, inner white space runs made
    one space; null for null or blank tags."""
    t = F.trim(F.regexp_replace(F.lower(F.col(col)), WS + "+", " "))
    return F.when(t != "", t)


def normalize_app_tags(spark: SparkSession, folder: str) -> DataFrame:
    cur = inputs.current(spark, folder).withColumn("tag", normal_tag())
    return (
        cur.filter(F.col("tag").isNotNull())
        .groupBy("tag")
        .agg(F.count_distinct("app_tag").alias("variants"), F.count(F.lit(1)).alias("calls"))
    )


def member_status(col: str = "member_number") -> tuple[F.Column, F.Column]:
    """(cleaned number, status) of a typed member number."""
    raw = F.col(col)
    clean = F.regexp_replace(raw, WS, "")
    valid = clean.rlike(r"^[0-9]{8}\z")
    status = (
        F.when(raw.isNull(), F.lit("missing"))
        .when(~valid, F.lit("invalid"))
        .when(clean == "00000000", F.lit("unknown"))
        .when(clean != raw, F.lit("fixed"))
        .otherwise(F.lit("ok"))
    )
    return F.when(raw.isNotNull() & valid, clean), status


def normalize_member_numbers(spark: SparkSession, folder: str) -> DataFrame:
    clean, status = member_status()
    return inputs.current(spark, folder).select("call_id", clean.alias("member_clean"), status.alias("status"))


def _in_scale(c: str) -> F.Column:
    return F.when(F.col(c).between(1, 10), F.col(c))


def daily_theme_summary(spark: SparkSession, folder: str) -> DataFrame:
    cur = inputs.current(spark, folder).filter(F.col("call_ts").isNotNull())
    return cur.groupBy(F.to_date("call_ts").alias("call_date"), "theme").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count("nps").alias("surveyed"),
        F.avg(_in_scale("nps")).alias("mean_nps"),
        F.avg(_in_scale("ncr")).alias("mean_ncr"),
        F.avg(F.when(F.col("fcr").isin(0, 1), F.col("fcr"))).alias("fcr_rate"),
    )


def repeat_callers_of(calls: DataFrame, days: int = 7) -> DataFrame:
    """Members whose previous call started at most ``days`` days earlier.

    The previous call is found in two levels so that a member with very many
    calls is not one task: a lag within (member, hour), and for the first
    call of each hour, the last call of the member's previous hour with calls
    (a window over that member's hourly summaries only).
    """
    cur = calls.filter(
        F.col("call_ts").isNotNull() & F.col("member_number").isNotNull() & (F.col("member_number") != "00000000")
    ).select("member_number", "call_id", "call_ts", hour_of().alias("slot"))
    in_slot = Window.partitionBy("member_number", "slot").orderBy("call_ts", "call_id")
    rows = cur.withColumn("prev", F.lag("call_ts").over(in_slot))
    slots = rows.groupBy("member_number", "slot").agg(F.max("call_ts").alias("last_ts"))
    by_slot = Window.partitionBy("member_number").orderBy("slot")
    prev_slot = slots.select("member_number", "slot", F.lag("last_ts").over(by_slot).alias("prev_slot_last"))
    joined = rows.join(prev_slot, ["member_number", "slot"])
    prev = F.coalesce(F.col("prev"), F.col("prev_slot_last"))
    gap = F.timestamp_diff("MICROSECOND", prev, F.col("call_ts"))
    marked = joined.select("member_number", "call_ts", F.when(gap <= days * 86_400_000_000, 1).otherwise(0).alias("rep"))
    return (
        marked.groupBy("member_number")
        .agg(F.count(F.lit(1)).alias("calls"), F.sum("rep").cast("long").alias("repeats"),
             F.min("call_ts").alias("first_ts"), F.max("call_ts").alias("last_ts"))
        .filter(F.col("repeats") > 0)
    )


def repeat_callers(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    return repeat_callers_of(inputs.current(spark, folder), days)


def approx_distinct_members_by_day(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct members per call date (all rows)."""
    rows = inputs.calls(spark, folder).filter(F.col("call_ts").isNotNull() & F.col("member_number").isNotNull())
    return rows.groupBy(F.to_date("call_ts").alias("call_date")).agg(
        F.approx_count_distinct("member_number", rsd).alias("members_est")
    )


def approx_duration_quartiles(spark: SparkSession, folder: str, accuracy: int = 1000) -> DataFrame:
    """Sketch-based quartiles of handling time per theme; rank error at most n / accuracy."""
    cur = inputs.current(spark, folder).filter(F.col("duration_sec").isNotNull())
    q = F.percentile_approx("duration_sec", [0.25, 0.5, 0.75], accuracy)
    return cur.groupBy("theme").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "theme", "n", F.col("q")[0].cast("int").alias("q1"), F.col("q")[1].cast("int").alias("median"),
        F.col("q")[2].cast("int").alias("q3"),
    )



# Reference SQL (DuckDB, over views named after the tables) of the reports
# that do not depend on chunk scores.
_CUR = inputs.CURRENT_CALLS_CTE
_FLAG = inputs.STAND_IN_FLAG_SQL
_WS = "[ \\t\\n\\r\\x0B\\f]"

HOURLY_ANOMALY_SHARE_SQL = f"""
WITH {_CUR},
h AS (
    SELECT date_trunc('hour', call_ts) AS hour, count(*) AS total, sum({_FLAG}) AS flagged
    FROM cur WHERE call_ts IS NOT NULL GROUP BY 1
)
SELECT hour, 0 AS flag, (total - flagged)::BIGINT AS calls, 100.0::DOUBLE * (total - flagged) / total AS pct FROM h
UNION ALL
SELECT hour, 1 AS flag, flagged::BIGINT AS calls, 100.0::DOUBLE * flagged / total AS pct FROM h
"""

ANOMALY_BREAKDOWN_SQL = f"""
WITH {_CUR},
b AS (
    SELECT agent_id, strftime(date_trunc('hour', call_ts), '%Y-%m-%d %H:00') AS hour, app_tag, {_FLAG} AS flag
    FROM cur
)
SELECT 'agent' AS dimension, agent_id AS dim_value, count(*) AS calls, sum(flag)::BIGINT AS anomalies,
       sum(flag)::DOUBLE / count(*) AS rate FROM b GROUP BY agent_id
UNION ALL
SELECT 'hour', hour, count(*), sum(flag)::BIGINT, sum(flag)::DOUBLE / count(*) FROM b GROUP BY hour
UNION ALL
SELECT 'tag', app_tag, count(*), sum(flag)::BIGINT, sum(flag)::DOUBLE / count(*) FROM b GROUP BY app_tag
UNION ALL
SELECT 'total', NULL, count(*), sum(flag)::BIGINT, sum(flag)::DOUBLE / count(*) FROM b
"""

AFFECTED_IDS_SQL = f"""
WITH {_CUR}
SELECT member_number, count(*) AS flagged_calls, min(call_ts) AS first_ts, max(call_ts) AS last_ts
FROM cur WHERE nps <= 2 AND ncr <= 2 AND member_number IS NOT NULL GROUP BY member_number
"""

SITE_TEAM_SQL = f"""
WITH {_CUR},
j AS (
    SELECT a.site, a.team, c.nps, CASE WHEN c.nps <= 2 AND c.ncr <= 2 THEN 1 ELSE 0 END AS flag
    FROM cur c JOIN agents a ON c.agent_id = a.agent_id
)
SELECT 'team' AS grouping_level, site, team, count(*) AS calls, avg(nps) AS mean_nps, sum(flag)::BIGINT AS flagged
FROM j GROUP BY site, team
UNION ALL
SELECT 'site', site, NULL, count(*), avg(nps), sum(flag)::BIGINT FROM j GROUP BY site
UNION ALL
SELECT 'total', NULL, NULL, count(*), avg(nps), sum(flag)::BIGINT FROM j
"""

HOURLY_CALL_VOLUME_SQL = f"""
WITH {_CUR},
h AS (SELECT hour(call_ts)::INTEGER AS hour_of_day, count(*) AS calls FROM cur WHERE call_ts IS NOT NULL GROUP BY 1)
SELECT hour_of_day, calls, 100.0::DOUBLE * calls / sum(calls) OVER () AS pct FROM h
"""

PHRASE_HITS_SQL = f"""
WITH {_CUR},
t AS (
    SELECT date_trunc('hour', call_ts) AS hour, regexp_replace(lower(summary), '{_WS}+', ' ', 'g') AS s
    FROM cur WHERE call_ts IS NOT NULL AND summary IS NOT NULL
),
p AS (SELECT unnest(['private hospital', 'infusion therapy', 'gap payment']) AS phrase)
SELECT hour, phrase, count(*) AS calls FROM t JOIN p ON contains(t.s, p.phrase) GROUP BY hour, phrase
"""

NORMAL_TAGS_SQL = f"""
WITH {_CUR},
t AS (SELECT app_tag, nullif(trim(regexp_replace(lower(app_tag), '{_WS}+', ' ', 'g')), '') AS tag FROM cur)
SELECT tag, count(DISTINCT app_tag) AS variants, count(*) AS calls FROM t WHERE tag IS NOT NULL GROUP BY tag
"""

MEMBER_STATUS_SQL = f"""
WITH {_CUR},
c AS (SELECT call_id, member_number AS raw, regexp_replace(member_number, '{_WS}', '', 'g') AS clean FROM cur)
SELECT call_id,
       CASE WHEN raw IS NOT NULL AND regexp_full_match(clean, '[0-9]{{8}}') THEN clean END AS member_clean,
       CASE WHEN raw IS NULL THEN 'missing'
            WHEN NOT regexp_full_match(clean, '[0-9]{{8}}') THEN 'invalid'
            WHEN clean = '00000000' THEN 'unknown'
            WHEN clean <> raw THEN 'fixed'
            ELSE 'ok' END AS status
FROM c
"""

DAILY_THEME_SQL = f"""
WITH {_CUR}
SELECT CAST(call_ts AS DATE) AS call_date, theme, count(*) AS calls, count(nps) AS surveyed,
       avg(nps) FILTER (WHERE nps BETWEEN 1 AND 10) AS mean_nps,
       avg(ncr) FILTER (WHERE ncr BETWEEN 1 AND 10) AS mean_ncr,
       avg(fcr) FILTER (WHERE fcr IN (0, 1)) AS fcr_rate
FROM cur WHERE call_ts IS NOT NULL GROUP BY 1, 2
"""

REPEAT_CALLERS_SQL = f"""
WITH {_CUR},
c AS (
    SELECT member_number, call_ts,
           lag(call_ts) OVER (PARTITION BY member_number ORDER BY call_ts, call_id) AS prev
    FROM cur WHERE call_ts IS NOT NULL AND member_number IS NOT NULL AND member_number <> '00000000'
)
SELECT member_number, count(*) AS calls,
       count(*) FILTER (WHERE prev IS NOT NULL AND epoch_us(call_ts) - epoch_us(prev) <= 168 * 3600000000::BIGINT)
           AS repeats,
       min(call_ts) AS first_ts, max(call_ts) AS last_ts
FROM c GROUP BY member_number HAVING repeats > 0
"""
