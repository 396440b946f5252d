"""Agent ratings and expected survey answers."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

import brute
from callscope.plans import surveys
from tables_and_rows import table_folder


def ratings_by_hand(calls):
    """Solve the penalised normal equations over one column per effect."""
    rated = [(c["agent_id"], " ".join((c["app_tag"] or "").lower().split()), c["call_ts"].hour, c["ncr"])
             for c in calls if None not in (c["agent_id"], c["call_ts"], c["ncr"])]
    names = [None] + sorted({(i, r[i]) for r in rated for i in range(3)}, key=str)
    place = {n: i for i, n in enumerate(names)}
    x = np.zeros((len(rated), len(names)))
    for row, r in zip(x, rated):
        row[[0] + [place[i, r[i]] for i in range(3)]] = 1
    y = np.array([r[3] for r in rated], float)
    weights = np.linalg.solve(x.T @ x + 5 * np.diag([0] + [1] * (len(names) - 1)), x.T @ y)
    own = {a: [r[3] for r in rated if r[0] == a] for a in {r[0] for r in rated}}
    return {a: (len(v), np.mean(v), weights[0] + weights[place[0, a]]) for a, v in own.items()}


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_ratings_solve_the_penalised_least_squares(spark, folder):
    found = {r.agent_id: r[1:] for r in surveys.fair_agent_ratings(spark, table_folder(folder)).collect()}
    expected = ratings_by_hand(brute.current_calls(table_folder(folder)))
    assert found.keys() == expected.keys()
    for agent, values in expected.items():
        assert found[agent] == pytest.approx(values, abs=1e-7)


CALLS = "call_id long, nps int, ncr int, agent_id string, app_tag string, call_ts timestamp_ntz, summary string"


def test_an_agent_with_hard_topics_is_rated_above_the_plain_mean(spark):
    """Made-up calls: both agents do equally well on each topic, but one gets mostly complaints."""
    at = dt.datetime(2025, 3, 3, 10)
    rows = [(i, 5, 3 if i % 10 < hard else 9, agent, " Complaint" if i % 10 < hard else "PRAISE", at, None)
            for agent, hard in (("A", 8), ("B", 2)) for i in range(400)]
    found = {r.agent_id: r for r in surveys.fair_ratings_of(spark.createDataFrame(rows, CALLS)).collect()}
    assert found["B"].mean_ncr - found["A"].mean_ncr > 3.5
    assert abs(found["B"].adjusted_ncr - found["A"].adjusted_ncr) < 0.1


def test_no_calls_and_equal_ratings(spark):
    assert surveys.fair_ratings_of(spark.createDataFrame([], CALLS)).collect() == []
    assert surveys.expected_answers_of(spark.createDataFrame([], CALLS)).collect() == []
    rows = [(i, 7, 7, "A", None, dt.datetime(2025, 3, 3, 10), None) for i in range(12)]
    same = spark.createDataFrame(rows, CALLS)
    assert surveys.fair_ratings_of(same).first().adjusted_ncr == pytest.approx(7, abs=1e-6)
    assert {r.expected_nps for r in surveys.expected_answers_of(same).collect()} == {7.0}
    assert {r.expected_nps for r in surveys.expected_answers_of(same.limit(9)).collect()} == {None}


def test_expected_answers_beat_the_mean_and_ignore_the_own_answer(spark):
    calls = surveys.inputs.current(spark, table_folder("sf0.1"))
    rows = surveys.expected_answers_of(calls).collect()
    assert len(rows) == calls.count() and all(1 <= r.expected_nps <= 10 for r in rows)
    answered = [(r.nps, r.expected_nps) for r in rows if r.nps is not None and 1 <= r.nps <= 10]
    nps, expected = np.array(answered, float).T
    assert len(answered) > 1000 and ((nps - expected) ** 2).mean() < 0.7 * nps.var()
    one = next(r for r in rows if r.nps == 10)
    changed = calls.withColumn("nps", F.when(F.col("call_id") == one.call_id, 1).otherwise(F.col("nps")))
    again = {r.call_id: r.expected_nps for r in surveys.expected_answers_of(changed).collect()}
    assert again[one.call_id] == one.expected_nps
    assert any(again[r.call_id] != r.expected_nps for r in rows)
