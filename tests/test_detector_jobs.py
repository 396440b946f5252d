"""Detector inputs, incident figures and the alert streams, against plain Python."""

from __future__ import annotations

import datetime as dt
import statistics

import numpy as np
from pyspark.sql import functions as F

import brute
from callscope.plans import anomaly, inputs, sentiment, tables
from callscope.session import checkpoint_root, scratch_path
from callscope.sources.schemas import CALL_COLUMNS
from callscope.streaming import jobs
from callscope.streaming.batches import BatchTable
from tables_and_rows import assert_same_rows, table_folder

NUMBERS = ["nps", "ncr", "average_score", "first_chunk_score", "last_chunk_score"]
UTC = dt.timezone.utc


def scored(folder):
    return [c | brute.summary(c["summary"]) for c in brute.current_calls(folder)]


def test_selected_features_are_the_calls_own_values(spark):
    folder = table_folder("odd")
    expected = [(c["call_id"], c["app_tag"], *[c[n] for n in NUMBERS]) for c in scored(folder)]
    assert_same_rows([tuple(r) for r in anomaly.select_features(spark, folder).collect()], expected)


def test_later_calls_get_the_features_of_the_earlier_fit(spark):
    folder = table_folder("sf0.01")
    calls = [c for c in scored(folder) if c["call_ts"] is not None]
    before, after = ([c for c in calls if (c["call_ts"] < anomaly.SPLIT_TS) == side] for side in (True, False))
    columns = {}
    for name in NUMBERS:
        median = statistics.median(c[name] for c in before if c[name] is not None)
        values = np.array([median if c[name] is None else c[name] for c in before], float)
        columns[name] = median, values.mean(), values.std()
    tags = [c["app_tag"] for c in before if c["app_tag"] is not None]
    usual = min(set(tags), key=lambda t: (-tags.count(t), t.encode()))
    order = sorted(set(tags))
    expected = []
    for c in after:
        numbers = [((columns[n][0] if c[n] is None else c[n]) - columns[n][1]) / columns[n][2] for n in NUMBERS]
        expected.append((c["call_id"], numbers + [float(t == (c["app_tag"] or usual)) for t in order]))
    assert len(order) > 2
    assert_same_rows([tuple(r) for r in anomaly.apply_preprocessor(spark, folder).collect()], expected)


def test_chunk_counts(spark):
    folder = table_folder("odd")
    expected = {}
    for c in brute.current_calls(folder):
        at = expected.setdefault(len(brute.chunks(c["summary"])), [0, 0])
        at[0] += 1
        at[1] += len(c["summary"] or "")
    found = sentiment.chunk_count_distribution(spark, folder).collect()
    assert_same_rows([tuple(r) for r in found], [(n, *v) for n, v in expected.items()])


def test_incident_figures_add_up(spark):
    folder = table_folder("sf0.1")
    rows = {r.segment: r for r in anomaly.planted_incident_recall(spark, folder).collect()}
    phrases = ("private hospital", "infusion therapy", "gap payment")
    count = {}
    for c in brute.current_calls(folder):
        inside = c["call_ts"] is not None and anomaly.INCIDENT_START <= c["call_ts"] < anomaly.INCIDENT_END
        text = " ".join((c["summary"] or "").lower().split())
        name = "outside" if not inside else "incident" if any(p in text for p in phrases) else "incident_window_other"
        count[name] = count.get(name, 0) + 1
    assert {k: r.calls for k, r in rows.items()} == count
    rate = sum(r.flagged for r in rows.values()) / sum(count.values())
    assert 0.005 < rate <= 0.011
    assert all(abs(r.flag_rate - r.flagged / r.calls) < 1e-12 and abs(r.lift - r.flag_rate / rate) < 1e-9 for r in rows.values())


def test_the_clean_table_holds_the_other_calls_unchanged(spark):
    folder, out = table_folder("odd"), scratch_path(spark, "split")
    bad = {r.call_id for r in tables.quarantine_invalid_calls(spark, folder, out).collect()}
    clean = spark.read.parquet(f"{out}/clean")
    assert clean.columns == CALL_COLUMNS and bad
    assert_same_rows([tuple(r) for r in clean.collect()], [tuple(c[n] for n in CALL_COLUMNS) for c in brute.current_calls(folder) if c["call_id"] not in bad])


def _detector(spark, calls):
    checkpoint_root(spark)
    rows = inputs.score_calls(calls).select(*anomaly.DETECTOR_COLUMNS).checkpoint(eager=True)
    _, model, nodes = anomaly.fit_detector(rows, contamination=0.05)
    return model, nodes


def test_streams_flag_what_their_detectors_flag_in_a_batch(spark):
    calls = inputs.calls(spark, table_folder("sf0.01"))
    early, late = inputs.halves(calls)
    first, second = _detector(spark, inputs.current_calls(early)), _detector(spark, inputs.current_calls(calls))
    since = [dt.datetime(2025, 5, day, tzinfo=UTC) for day in (10, 20)]
    store, landing, out, ckpt, alerts = (scratch_path(spark, n) for n in ("store", "landing", "verdicts", "ckpt", "alerts"))

    anomaly.publish_detector(*first, store, 1, since[0])
    early.write.parquet(f"{landing}/early")
    jobs.newest_detector_stream(spark, landing, store, out, ckpt)
    anomaly.publish_detector(*second, store, 2, since[1])
    late.write.parquet(f"{landing}/late")
    found = jobs.newest_detector_stream(spark, landing, store, out, ckpt)

    at = F.col("loaded_at")
    # The first run knew version 1 only.
    parts = [(early, at < since[0], None), (early, at >= since[0], 1), (late, at < since[0], None), (late, (at >= since[0]) & (at < since[1]), 1), (late, at >= since[1], 2)]
    expected = []
    for rows, when, version in parts:
        rows = inputs.score_calls(rows.filter(when))
        if version:
            rows = anomaly.score_with_model(rows, (first, second)[version - 1][0])
        else:
            rows = rows.withColumns({"anomaly_score": F.lit(None), "AnomalyFlag": F.lit(None)})
        expected += [(r.call_id, r.delivery_id, r.loaded_at, version, r.anomaly_score, r.AnomalyFlag) for r in rows.collect()]
    assert_same_rows([tuple(r) for r in found.collect()], expected)
    flagged = [r for r in expected if r[-1] == 1]
    assert flagged
    assert_same_rows([tuple(r) for r in BatchTable(spark, f"{out}_alerts", jobs.VERDICT_SCHEMA).rows().collect()], flagged)

    single = jobs.alert_stream(spark, landing, second[0], alerts, scratch_path(spark, "ckpt"))
    whole = anomaly.score_with_model(inputs.score_calls(calls), second[0]).filter("AnomalyFlag = 1")
    names = ["call_id", "delivery_id", "nps", "anomaly_score"]
    assert_same_rows([tuple(r) for r in single.select(*names).collect()], [tuple(r) for r in whole.select(*names).collect()])


def test_each_negative_verdict_on_a_well_rated_call_alerts_once(spark):
    from callscope.sources.schemas import MEMBER_CALLS, SENTIMENT_SIGNALS
    from callscope.streaming.sources import delivered_calls, logged_signals

    now = dt.datetime(2025, 5, 1, tzinfo=UTC)
    calls = spark.createDataFrame([(1, 9), (1, 9), (2, 8), (3, 10), (4, None)], "call_id long, nps int")
    calls = calls.select(*[F.col(f.name) if f.name in calls.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in MEMBER_CALLS])
    log = [(1, 1, "a", "NEGATIVE", 0.9, None, now), (2, 1, "b", "NEGATIVE", 0.8, None, now), (3, 2, "a", "NEGATIVE", 0.9, None, now),
           (4, 3, "a", "POSITIVE", 0.9, None, now), (5, 3, "a", None, None, "timeout", now), (6, 4, "a", "NEGATIVE", 0.9, None, now), (7, 3, "a", "NEGATIVE", 0.7, None, now)]
    signals = spark.createDataFrame(log, SENTIMENT_SIGNALS)
    land_calls, land_log, out, ckpt = (scratch_path(spark, n) for n in ("calls", "log", "out", "ckpt"))
    for some_calls, some_log in (("call_id < 3", "signal_id > 5"), ("call_id >= 3", "signal_id <= 5")):
        calls.filter(some_calls).write.mode("append").parquet(land_calls)
        signals.filter(some_log).write.mode("append").parquet(land_log)
        found = jobs.discrepancy_stream(delivered_calls(spark, land_calls), logged_signals(spark, land_log), out, ckpt)
    assert sorted(r.signal_id for r in found.collect()) == [1, 2, 7]
