"""Box statistics and reports against NumPy and plain Python."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
import pytest

import brute
from callscope.functions.quantiles import box_statistics, exact_quantiles
from callscope.plans import reports as R
from tables_and_rows import assert_same_rows, table_folder

METRICS = ["nps", "ncr", "average_score", "first_chunk_score", "last_chunk_score"]


def box(values):
    v = np.array(sorted(values), dtype=float)
    q1, med, q3 = np.quantile(v, [0.25, 0.5, 0.75])
    lf, uf = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    sd = float(np.std(v, ddof=1)) if len(v) > 1 else None
    return [len(v), float(v.mean()), sd, q1, med, q3, float(v[v >= lf].min()), float(v[v <= uf].max()),
            int(((v < lf) | (v > uf)).sum())]


def test_worked_box_statistics(spark):
    df = spark.createDataFrame([(1, float(x)) for x in [1, 2, 3, 4, 5, 6, 7, 8, 30]] + [(2, 4.0)], "g int, value double")
    rows = {r["g"]: r for r in box_statistics(df, ["g"]).collect()}
    r = rows[1]
    assert (r.q1, r.median, r.q3, r.whisker_low, r.whisker_high, r.outliers) == (3.0, 5.0, 7.0, 1.0, 8.0, 1)
    assert r.mean == pytest.approx(7.333333, abs=1e-6) and r.sd == pytest.approx(8.803408, abs=1e-6)
    assert rows[2].sd is None and rows[2].n == 1


@pytest.mark.parametrize("accuracy", [10, 100_000])
def test_quantiles_with_ties_and_skew(spark, accuracy):
    rng = np.random.default_rng(7)
    # One hot group holds most rows; values repeat heavily.
    groups = rng.choice([0, 1, 2], size=6000, p=[0.8, 0.15, 0.05])
    values = np.round(rng.normal(size=6000), 1)
    df = spark.createDataFrame([(int(g), float(v)) for g, v in zip(groups, values)] + [(3, None)], "g int, v double")
    got = {(r.g, r.prob): r.quantile for r in exact_quantiles(df, ["g"], "v", [0.0, 0.01, 0.5, 0.99, 1.0], accuracy).collect()}
    for g in range(3):
        exp = np.quantile(values[groups == g], [0.0, 0.01, 0.5, 0.99, 1.0])
        assert [got[(g, p)] for p in [0.0, 0.01, 0.5, 0.99, 1.0]] == pytest.approx(list(exp))
    assert not any(k[0] == 3 for k in got)


def _flagged(folder):
    rows = []
    for c in brute.current_calls(folder):
        s = brute.summary(c["summary"])
        flag = 1 if (c["nps"] is not None and c["ncr"] is not None and c["nps"] <= 2 and c["ncr"] <= 2) else 0
        rows.append({**c, **s, "flag": flag})
    return rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_chart_tables(spark, scale):
    folder = table_folder(scale)
    rows = _flagged(folder)

    def grouped(keyf):
        out = defaultdict(list)
        for r in rows:
            k = keyf(r)
            if k is None:
                continue
            for m in METRICS:
                if r[m] is not None:
                    out[(k[0], m)].append((float(r[m]), r["flag"]))
        return out

    vs = [(k[0], k[1], *box([v for v, _ in vals])) for k, vals in grouped(lambda r: (r["flag"],)).items()]
    assert_same_rows([tuple(r) for r in R.anomaly_vs_rest(spark, folder).collect()], vs)

    def with_flags(k, vals):
        f = [v for v, fl in vals if fl == 1]
        return (k[0], k[1], *box([v for v, _ in vals]), len(f), (sum(f) / len(f)) if f else None)

    topic = [with_flags(k, v) for k, v in grouped(lambda r: (r["app_tag"],)).items()]
    assert_same_rows([tuple(r) for r in R.topic_distribution(spark, folder).collect()], topic)
    hourly = grouped(lambda r: None if r["call_ts"] is None else (r["call_ts"].replace(minute=0, second=0, microsecond=0),))
    assert_same_rows([tuple(r) for r in R.hourly_distribution(spark, folder).collect()],
                     [with_flags(k, v) for k, v in hourly.items()])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lists_and_scorecards(spark, scale):
    folder = table_folder(scale)
    rows = _flagged(folder)
    masked = [(r["call_id"], r["call_ts"], r["agent_id"], r["app_tag"], r["nps"], r["ncr"], r["signed_average_score"])
              for r in rows if r["nps"] is not None and r["nps"] >= 9 and r["num_chunks"] > 0
              and r["signed_average_score"] < 0]
    assert_same_rows([tuple(x) for x in R.masked_distress(spark, folder).collect()], masked)

    recent = sorted([r for r in rows if r["flag"] == 1 and r["call_ts"] is not None],
                    key=lambda r: (-r["call_ts"].timestamp(), r["call_id"]))[:20]
    exp = [(i + 1, r["call_id"], r["call_ts"], r["agent_id"], r["app_tag"], r["nps"], r["ncr"], r["average_score"],
            r["summary"]) for i, r in enumerate(recent)]
    # rank_no is part of each row, so an order-insensitive comparison checks the ranking.
    assert_same_rows([tuple(x) for x in R.recent_anomalies(spark, folder).collect()], exp)

    per = defaultdict(list)
    for r in rows:
        if r["agent_id"] is not None and r["num_chunks"] > 0:
            per[r["agent_id"]].append((r["signed_average_score"], r["call_id"]))
    top = [(a, i + 1, cid, s) for a, xs in per.items() for i, (s, cid) in enumerate(sorted(xs)[:3])]
    assert_same_rows([tuple(x) for x in R.top_negative_calls_per_agent(spark, folder).collect()], top)

    import duckdb

    roster = {a[0]: a for a in duckdb.sql(f"SELECT agent_id, agent_name, team, site FROM read_parquet('{folder}/agents.parquet')").fetchall()}
    cards = defaultdict(list)
    for r in rows:
        if r["agent_id"] is not None:
            cards[r["agent_id"]].append(r)

    def mean(xs):
        xs = [x for x in xs if x is not None]
        return sum(xs) / len(xs) if xs else None

    exp_cards = []
    for a, rs in cards.items():
        ro = roster.get(a, (a, None, None, None))
        exp_cards.append((a, ro[1], ro[2], ro[3], len(rs), sum(r["nps"] is not None for r in rs),
                          mean([r["nps"] for r in rs]), mean([r["ncr"] for r in rs]), mean([r["fcr"] for r in rs]),
                          mean([r["signed_average_score"] for r in rs if r["num_chunks"] > 0]),
                          sum(r["flag"] for r in rs)))
    assert_same_rows([tuple(x) for x in R.agent_scorecard(spark, folder).collect()], exp_cards)


def test_repeat_callers_across_hours_and_days(spark):
    import datetime as dt

    base = dt.datetime(2025, 5, 5, 8, 0)
    offsets_h = [0, 0, 0.5, 3, 30, 30 + 168, 30 + 168 + 168.01, 600, 600]
    # Made-up calls for the test: one busy member, one occasional, the placeholder and a null member.
    rows = [(i, "11111111", base + dt.timedelta(hours=h)) for i, h in enumerate(offsets_h)]
    rows += [(100, "22222222", base), (101, "22222222", base + dt.timedelta(days=9))]
    rows += [(200, "00000000", base), (201, "00000000", base), (300, None, base)]
    df = spark.createDataFrame(rows, "call_id long, member_number string, call_ts timestamp_ntz")
    got = {r.member_number: r for r in R.repeat_callers_of(df).collect()}
    assert set(got) == {"11111111"}
    r = got["11111111"]
    # Repeats: the second call at 0h, 0.5h, 3h, 30h, the gap of exactly 168h, and the second call at 600h;
    # not the first call, the gap of 168.01h, nor the first call at 600h.
    assert (r.calls, r.repeats) == (9, 6)
    assert r.first_ts == base and r.last_ts == base + dt.timedelta(hours=600)


def test_hours_ignore_the_session_time_zone(spark):
    import datetime as dt

    # Made-up calls for the test; 02:30 on 2025-03-09 does not exist in New York local time.
    rows = [(1, dt.datetime(2025, 3, 9, 2, 30), 1, 1, "a1"), (2, dt.datetime(2025, 5, 19, 9, 59, 59), 5, 5, "a1"),
            (3, dt.datetime(2025, 5, 19, 10, 0), 1, 2, "a2"), (4, None, 1, 1, "a2")]
    df = spark.createDataFrame(rows, "call_id long, call_ts timestamp_ntz, nps int, ncr int, agent_id string")
    df = df.withColumn("app_tag", F.lit("t")).withColumn("flag", F.when((F.col("nps") <= 2) & (F.col("ncr") <= 2), 1).otherwise(0))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for tz in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            share = sorted(tuple(r) for r in R.hourly_share_of(df).collect())
            labels = sorted(r.dim_value for r in R.breakdown_of(df).filter("dimension = 'hour'").collect()
                            if r.dim_value is not None)
            results.append((share, labels))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == results[2]
    assert results[0][1] == ["2025-03-09 02:00", "2025-05-19 09:00", "2025-05-19 10:00"]


def test_breakdown_with_custom_dimensions(spark):
    rows = [(1, "a", "x", 1), (2, "a", None, 0), (3, None, "x", 1)]
    df = spark.createDataFrame(rows, "call_id long, site string, team string, flag int")
    got = {(r.dimension, r.dim_value): (r.calls, r.anomalies)
           for r in R.breakdown_of(df, {"site": F.col("site"), "team": F.col("team")}).collect()}
    assert got == {("site", "a"): (2, 1), ("site", None): (1, 1), ("team", "x"): (2, 2), ("team", None): (1, 0),
                   ("total", None): (3, 2)}
