"""Alarms, issues, explanations, stored predictions and hourly summaries, on made-up calls."""

from __future__ import annotations

import datetime as dt
import math
import uuid
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import brute
from callscope.functions.lexicon import lexicon_predict_one
from callscope.operators.sentiment import model_scorer
from callscope.plans import alarms, anomaly, mart, rollups
from callscope.session import scratch_path
from tables_and_rows import assert_same_rows, table_folder

MONDAY = dt.datetime(2025, 3, 3)


# ------------------------------------------------------------------ alarms
def weeks_of_calls(spark, weeks, seed, incident=None):
    """Made-up calls: 30 an hour from 8 to 20 o'clock, more of them flagged on Mondays;
    ``incident`` is a span of hours with four times as many."""
    rng = np.random.default_rng(seed)
    rows = []
    for day in range(7 * weeks):
        for hour in range(8, 20):
            at = MONDAY + dt.timedelta(days=day, hours=hour)
            usual = 0.06 if at.weekday() == 0 else 0.03
            rate = usual * 4 if incident and incident[0] <= at < incident[1] else usual
            for i in range(30):
                rows.append((len(rows), at + dt.timedelta(minutes=2 * i), f"1000{rng.integers(1000, 1100)}", f"AG{i % 7}", "  Gap  PAYMENT" if i % 3 else "Other", int(rng.random() < rate)))
    return spark.createDataFrame(rows, "call_id long, call_ts timestamp_ntz, member_number string, agent_id string, app_tag string, flag int")


def alarms_by_hand(calls):
    hours = defaultdict(lambda: [0, 0])
    for r in calls:
        if r.call_ts is not None:
            at = hours[r.call_ts.replace(minute=0, second=0, microsecond=0)]
            at[0] += 1
            at[1] += r.flag
    first = min(hours).date()
    found, evidence = [], 0.0
    for hour in sorted(hours):
        if (hour.date() - first).days < 7:
            continue
        n, flagged = hours[hour]
        before = [v for h, v in hours.items() if h.date() < hour.date()]
        same = [v for h, v in hours.items() if h.date() < hour.date() and h.weekday() == hour.weekday() and h.hour == hour.hour]
        overall = sum(f for _, f in before) / sum(c for c, _ in before)
        share = (sum(f for _, f in same) + 500 * overall) / (sum(c for c, _ in same) + 500)
        evidence = max(0.0, evidence + flagged * math.log(2) - n * share)
        found.append((hour, n, flagged, share, evidence, int(evidence >= 7)))
        if evidence >= 7:
            evidence = 0.0
    return found


def test_alarms_and_issues_match_a_plain_count(spark):
    incident = (MONDAY + dt.timedelta(days=22, hours=10), MONDAY + dt.timedelta(days=22, hours=15))
    calls = weeks_of_calls(spark, 5, 1, incident)
    calls = calls.unionByName(calls.limit(1).withColumn("call_ts", F.lit(None).cast("timestamp_ntz")))
    found = alarms.hourly_alarms_of(calls)
    expected = alarms_by_hand(calls.collect())
    assert_same_rows([tuple(r) for r in found.collect()], expected)
    assert any(alarm and incident[0] <= hour < incident[1] for hour, *_, alarm in expected)

    runs, last = [], 0.0
    for row in expected:
        if row[4] > 0:
            runs = runs if last > 0 else [*runs, []]
            runs[-1].append(row)
        last = row[4]
    issues = {r.issue_start: r for r in alarms.issues_of(calls, found).collect()}
    assert sorted(issues) == [run[0][0] for run in runs]
    rows = [r for r in calls.collect() if r.call_ts is not None]
    for run in runs:
        issue = issues[run[0][0]]
        inside = [r for r in rows if issue.issue_start <= r.call_ts < issue.issue_end]
        flagged = [r for r in inside if r.flag]
        tags = Counter(" ".join(r.app_tag.lower().split()) for r in flagged)
        assert issue.issue_end == run[-1][0] + dt.timedelta(hours=1)
        assert (issue.peak_evidence, issue.alarm) == (pytest.approx(max(r[4] for r in run)), max(r[5] for r in run))
        assert (issue.calls, issue.flagged_calls) == (len(inside), len(flagged))
        assert (issue.members, issue.agents) == (len({r.member_number for r in flagged}), len({r.agent_id for r in flagged}))
        assert issue.tag == min(tags, key=lambda t: (-tags[t], t), default=None)


def test_ordinary_weeks_raise_few_alarms(spark):
    found = alarms.hourly_alarms_of(weeks_of_calls(spark, 26, 7)).agg(F.sum("alarm"), F.count("*")).first()
    assert found[1] == 25 * 7 * 12
    assert found[0] <= 5  # in 25 weeks


def test_later_calls_never_change_a_row(spark):
    calls = weeks_of_calls(spark, 3, 2)
    cut = MONDAY + dt.timedelta(days=16, hours=12)
    early = alarms.hourly_alarms_of(calls.filter(F.col("call_ts") < F.lit(cut).cast("timestamp_ntz"))).collect()
    late = {r.hour: r for r in alarms.hourly_alarms_of(calls).collect()}
    assert early and all(late[r.hour] == r for r in early)
    assert alarms.hourly_alarms_of(calls.limit(0)).count() == 0


# ------------------------------------------------------------------ explanations
def scored_calls(spark, outlier):
    """Made-up scored calls that differ little, and one with a single extreme input."""
    rng = np.random.default_rng(5)
    rows = [(i, "claim", *(float(x) for x in rng.normal(5, 0.5, 2)), 0.7, *(float(x) for x in rng.normal(0.7, 0.02, 2))) for i in range(600)]
    rows.append((999, "claim", *[outlier.get(c, v) for c, v in (("nps", 5.0), ("ncr", 5.0), ("average_score", 0.7), ("first_chunk_score", 0.7), ("last_chunk_score", 0.7))]))
    return spark.createDataFrame(rows, "call_id long, app_tag string, nps double, ncr double, average_score double, first_chunk_score double, last_chunk_score double")


@pytest.mark.parametrize("name,value", [("ncr", 40.0), ("last_chunk_score", 0.0)])
def test_an_extreme_input_explains_its_call(spark, name, value):
    scored = scored_calls(spark, {name: value})
    _, model, _ = anomaly.fit_detector(scored)
    flagged = anomaly.score_with_model(scored, model)
    shares = defaultdict(dict)
    for r in anomaly.explain_scores(flagged, model).collect():
        shares[r.call_id][r.input] = r
    assert len({r.baseline for parts in shares.values() for r in parts.values()}) == 1
    for parts in shares.values():
        any_part = parts["nps"]
        assert any_part.baseline + sum(r.share for r in parts.values()) == pytest.approx(any_part.anomaly_score, abs=1e-9)
        assert sorted(r.rank_no for r in parts.values()) == [1, 2, 3, 4, 5, 6]
        assert parts["average_score"].share == parts["app_tag"].share == 0  # the same in all calls
    assert shares[999][name].rank_no == 1 and shares[999][name].share < 0


@pytest.mark.parametrize("job", [anomaly.flag_anomalous_calls, mart.publish_call_mart])
def test_every_chunk_is_scored_once(spark, tmp_path, job):
    seen = str(tmp_path)

    def factory():
        def predict(chunks):
            with open(f"{seen}/{uuid.uuid4().hex}", "w") as f:
                f.write(str(len(chunks)))
            return [lexicon_predict_one(c, inject_failures=False)[:2] for c in chunks]

        return predict

    folder = table_folder("sf0.001")
    job(spark, folder, scorer=model_scorer(factory)).count()
    scored = sum(int(p.read_text()) for p in tmp_path.iterdir())
    assert scored == sum(len(brute.chunks(c["summary"])) for c in brute.current_calls(folder))


# ------------------------------------------------------------------ stored predictions
def once(chunk):
    """The lexicon's rule with each word counted once."""
    words = sorted(set("".join(c if "a" <= c <= "z" else " " for c in chunk.lower()).split()))
    return brute.predict(chunk, failures=True) if brute.predict(chunk)[2] else brute.predict(" ".join(words))


# ------------------------------------------------------------------ hourly summaries
def test_quartiles_of_any_range_keep_their_bound(spark):
    rng = np.random.default_rng(6)
    rows = [(MONDAY + dt.timedelta(hours=int(h)), [" A  b", "a b", None, " "][i % 4], float(v) if i % 9 else None) for i, (h, v) in enumerate(zip(rng.integers(0, 24 * 20, 30_000), rng.lognormal(size=30_000)))]
    rows.append((None, "a b", 1e9))
    out = scratch_path(spark, "sketches")
    scored = spark.createDataFrame(rows, "call_ts timestamp_ntz, app_tag string, nps double")
    rollups.write_hourly_sketches(scored, out, ["nps"])
    rollups.write_hourly_sketches(scored.filter(F.to_date("call_ts") == F.lit(MONDAY.date())), out, ["nps"])  # a day summarised again
    day = MONDAY.date()
    ranges = [(day, day), (day, day + dt.timedelta(19)), (day + dt.timedelta(3), day + dt.timedelta(11)), (day - dt.timedelta(9), day - dt.timedelta(1))]
    found = rollups.quartiles_of_ranges(spark.read.parquet(out), ranges).collect()
    assert {(r.range_start, r.tag) for r in found} == {(a, t) for a, _ in ranges[:3] for t in ("a b", None)}
    for r in found:
        values = np.array([v for at, tag, v in rows if at and v is not None and r.range_start <= at.date() <= r.range_end and (" ".join((tag or "").lower().split()) or None) == r.tag])
        assert r.n == len(values)
        for p, v in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert v in values
            assert (values < v).mean() <= p + 0.01 and (values <= v).mean() >= p - 0.01
