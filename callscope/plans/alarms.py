"""Telling an emerging issue from an ordinary hour.

The share of anomalous calls differs by weekday and hour, so each hour is judged
against the same hour of earlier weeks.  Evidence for a doubled rate adds up
from hour to hour (a cumulative sum test): one odd hour is not enough, and a
moderate rise that lasts still is.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import scratch_path
from ..sources.tables import read_table, write_table
from . import inputs
from .reports import hour_of, member_status, normal_tag

LIMIT = 7.0
PRIOR_CALLS = 500
WARM_UP_DAYS = 7


def hourly_alarms_of(calls: DataFrame, flag: str = "flag", limit: float = LIMIT, prior: int = PRIOR_CALLS, warm_up: int = WARM_UP_DAYS) -> DataFrame:
    """Per hour with calls: its calls and flagged calls, the usual flagged share at that
    time of the week, the evidence that the rate has doubled, and whether it
    raises an alarm.

    The usual share is that of the same weekday and hour on earlier dates, drawn
    towards the share of all earlier dates as if ``prior`` calls had had it.
    Later calls never change a row.  The first ``warm_up`` days have no rows.

    Calls are reduced to hours first; only hours (fewer than 9,000 a year,
    however many calls there are) meet in one task.
    """
    hours = calls.filter(F.col("call_ts").isNotNull()).groupBy(hour_of().alias("hour")).agg(
        F.count(F.lit(1)).alias("calls"), F.sum(flag).cast("long").alias("flagged")
    ).withColumn("date", F.to_date("hour"))
    earlier = (Window.unboundedPreceding, -1)
    by_date = Window.orderBy("date")
    dates = hours.groupBy("date").agg(F.sum("calls").alias("c"), F.sum("flagged").alias("f")).select(
        "date", F.min("date").over(Window.partitionBy()).alias("first"),
        (F.sum("f").over(by_date.rowsBetween(*earlier)) / F.sum("c").over(by_date.rowsBetween(*earlier))).alias("overall"),
    )
    same = Window.partitionBy(F.dayofweek("hour"), F.hour("hour")).orderBy("hour").rowsBetween(*earlier)
    c, f = (F.coalesce(F.sum(x).over(same), F.lit(0)) for x in ("calls", "flagged"))
    judged = (
        hours.withColumns({"c": c, "f": f}).join(dates, "date")
        .filter(F.col("date") >= F.date_add("first", warm_up))
        .select("hour", "calls", "flagged", ((F.col("f") + prior * F.col("overall")) / (F.col("c") + prior)).alias("baseline_share"))
    )

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("hour")
        evidence, found = 0.0, []
        for n, flagged, share in zip(rows["calls"], rows["flagged"], rows["baseline_share"]):
            evidence = max(0.0, evidence + flagged * math.log(2) - n * share)
            found.append(evidence)
            if evidence >= limit:
                evidence = 0.0
        return rows.assign(evidence=found, alarm=[int(e >= limit) for e in found]).astype({"alarm": "int32"})

    schema = "hour timestamp_ntz, calls long, flagged long, baseline_share double, evidence double, alarm int"
    return judged.groupBy(F.lit("all")).applyInPandas(add_up, schema)


def hourly_issue_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """Decide hour by hour whether the share of anomalous calls is unusual for its time of the week."""
    return hourly_alarms_of(inputs.current(spark, folder).withColumn("flag", inputs.stand_in_flag()))


def issues_of(calls: DataFrame, alarms: DataFrame, flag: str = "flag") -> DataFrame:
    """Issues: longest runs of hours with evidence, with the calls that fall into them.

    Issues without an alarm are a watch list.  ``members``, ``agents`` and
    ``tag`` (the most frequent topic, ties to the smaller) are those of the flagged calls.
    """
    in_time = Window.orderBy("hour")  # a row per hour
    starts = F.lag("evidence", 1, 0.0).over(in_time) <= 0
    hours = alarms.withColumn("new", starts.cast("int")).withColumn("issue", F.sum("new").over(in_time)).filter("evidence > 0")
    hours = hours.withColumn("issue_start", F.min("hour").over(Window.partitionBy("issue")))
    issues = hours.groupBy("issue_start").agg(
        (F.max("hour") + F.expr("INTERVAL 1 HOUR")).alias("issue_end"), F.max("evidence").alias("peak_evidence"), F.max("alarm").alias("alarm"),
        F.sum("calls").alias("calls"), F.sum("flagged").alias("flagged_calls"),
    )
    clean, _ = member_status()
    known = F.when(clean != "00000000", clean)
    flagged = calls.filter((F.col(flag) == 1) & F.col("call_ts").isNotNull()).select(
        hour_of().alias("hour"), known.alias("member"), "agent_id", normal_tag().alias("tag")
    ).join(hours.select("hour", "issue_start"), "hour")
    about = flagged.groupBy("issue_start").agg(F.count_distinct("member").alias("members"), F.count_distinct("agent_id").alias("agents"))
    tags = flagged.filter("tag is not null").groupBy("issue_start", "tag").count()
    main = tags.groupBy("issue_start").agg(F.min(F.struct(-F.col("count"), "tag")).alias("top")).select("issue_start", "top.tag")
    none = {"members": 0, "agents": 0}
    return issues.join(about, "issue_start", "left").join(main, "issue_start", "left").fillna(none).select(
        "issue_start", "issue_end", "peak_evidence", "alarm", "calls", "flagged_calls", "members", "agents", "tag"
    )


def emerging_issue_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Whole watch job: find the hours with unusually many anomalous calls, join them
    into issues, write the issues as a table and return it."""
    calls = inputs.current(spark, folder).withColumn("flag", inputs.stand_in_flag())
    hours = scratch_path(spark, "hourly_alarms")
    write_table(hourly_alarms_of(calls), hours)
    out = out or scratch_path(spark, "issues")
    write_table(issues_of(calls, read_table(spark, hours)), out)
    return read_table(spark, out)
