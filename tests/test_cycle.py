"""The delivery cycle and the history of calls."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

import brute
from callscope.operators.current import current_calls
from callscope.operators.history import extend_history, read_history
from callscope.plans import cycle, inputs
from callscope.session import checkpoint_root, scratch_path
from tables_and_rows import assert_same_rows, duck, scratch_files, table_folder

START = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_history_matches_sql(spark, folder):
    found = cycle.call_history(spark, table_folder(folder))
    expected = duck(table_folder(folder)).execute(cycle.CALL_HISTORY_SQL)
    assert found.columns == [c[0] for c in expected.description]
    assert_same_rows(found.collect(), expected.fetchall())


def revised_calls(spark, seed=3):
    """Made-up deliveries of eight calls whose answers change, return and repeat; some rows share a time."""
    rng = random.Random(seed)
    rows = []
    for delivery in range(1, 25):
        for call in rng.sample(range(8), 4):
            at = START + dt.timedelta(hours=rng.randrange(12))
            rows.append((call, delivery, at, dt.datetime(2025, 3, 1 + call % 3 + delivery % 2), rng.choice([None, 1, 2]), rng.choice(["a", "b"])))
    return spark.createDataFrame(rows, "call_id long, delivery_id long, loaded_at timestamp, call_ts timestamp_ntz, nps int, summary string")


def test_deliveries_in_any_order_give_one_history(spark):
    calls = revised_calls(spark).checkpoint()
    whole, parts = scratch_path(spark, "history"), scratch_path(spark, "history")
    extend_history(calls, whole)
    for rest in (2, 0, 1, 2):  # the last one is loaded twice
        extend_history(calls.filter(F.col("delivery_id") % 3 == rest), parts)
    history = read_history(spark, parts).checkpoint()
    assert_same_rows(history.collect(), read_history(spark, whole).collect())
    assert history.count() > 20
    for hours in range(0, 12, 3):
        at = F.lit(START + dt.timedelta(hours=hours))
        valid = history.filter((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
        then = current_calls(calls.filter(F.col("loaded_at") <= at))
        columns = ["call_id", "call_ts", "nps", "summary"]
        assert_same_rows(valid.select(columns).collect(), then.select(columns).collect())


def test_history_of_no_calls(spark):
    calls, out = revised_calls(spark), scratch_path(spark, "history")
    extend_history(calls.limit(1), out)
    extend_history(calls.limit(0), out)
    assert read_history(spark, out).count() == 1


def test_history_is_extended_in_place(spark):
    calls, out = revised_calls(spark).checkpoint(), scratch_path(spark, "history")
    before = scratch_files(checkpoint_root(spark), out)
    for rest in (0, 1):
        extend_history(calls.filter(F.col("delivery_id") % 2 == rest), out)
    assert scratch_files(checkpoint_root(spark), out) <= before  # no second copy of the texts


def runs_by_hand(calls, windows):
    """Replay the windows one by one over all rows taken in so far; ``windows`` maps deliveries to theirs."""
    order = sorted(set(windows.values()))
    order += [None] * any(c["delivery_id"] not in windows for c in calls)
    current, alerted, log = {}, set(), []
    for end in order:
        rows = [c for c in calls if windows.get(c["delivery_id"]) == end]
        before = dict(current)
        for c in rows:
            old = current.get(c["call_id"])
            if old is None or (c["loaded_at"], c["delivery_id"]) > (old["loaded_at"], old["delivery_id"]):
                current[c["call_id"]] = c
        now = set()
        for call_id, c in current.items():
            if (c["nps"] or 0) >= 9:
                found = brute.summary(c["summary"])
                if found["num_chunks"] and found["signed_average_score"] < 0:
                    now.add(call_id)
        updated = sum(current[k]["delivery_id"] != before[k]["delivery_id"] for k in before)
        log.append((end, sum(w == end for w in windows.values()), len(rows), len(current) - len(before), updated, len(now - alerted)))
        alerted = now
    return log


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_cycle_matches_a_replay(spark, folder):
    found = cycle.four_hourly_cycle(spark, table_folder(folder)).collect()
    manifest = duck(table_folder(folder)).execute("SELECT delivery_id, window_end FROM call_deliveries").fetchall()
    assert_same_rows(found, runs_by_hand(brute.all_calls(table_folder(folder)), dict(manifest)))


def test_cycle_survives_a_failure_and_keeps_unlisted_deliveries(spark):
    """One window at a time, with a model that fails once, and two deliveries missing from the manifest."""
    folder = table_folder("sf0.1")
    calls = inputs.calls(spark, folder)
    manifest = inputs.deliveries(spark, folder).filter("delivery_id % 9 <> 0")
    windows = dict(manifest.select("delivery_id", "window_end").collect())
    assert {r[0] for r in calls.select("delivery_id").distinct().collect()} - set(windows)
    store = cycle.Cycle(spark, scratch_path(spark, "cycle"))

    def broken(chunks):
        raise RuntimeError("the model is away")

    ends = sorted(set(windows.values()))
    store.take_in(calls, manifest, until=ends[5])
    first = store.runs().collect()
    with pytest.raises(RuntimeError):
        store.take_in(calls, manifest, until=ends[12], scorer=broken)
    assert_same_rows(store.runs().collect(), first)
    for until in (ends[6], ends[7], None, None):
        store.take_in(calls, manifest, until=until)
    assert_same_rows(store.runs().collect(), runs_by_hand(brute.all_calls(folder), windows))
    columns = ["call_id", "delivery_id", "nps", "average_score", "num_chunks", "signed_average_score"]
    assert_same_rows(store.scored().select(columns).collect(), inputs.scored_current(spark, folder).select(columns).collect())
    assert store.alerts().count() == store.runs().agg(F.sum("alerts")).first()[0]


def test_cycle_without_calls_or_deliveries(spark):
    calls, manifest = (read(spark, table_folder("odd")) for read in (inputs.calls, inputs.deliveries))
    store = cycle.Cycle(spark, scratch_path(spark, "cycle"))
    store.take_in(calls.limit(0), manifest.limit(0))
    assert store.runs().count() == 0
    store.take_in(calls.limit(0), manifest)
    assert {tuple(r[2:]) for r in store.runs().collect()} == {(0, 0, 0, 0)}
