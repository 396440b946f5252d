"""Word search and mood groups, against plain Python on made-up calls."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import brute
from callscope.operators.current import current_calls
from callscope.plans import moods, search
from callscope.session import scratch_path
from tables_and_rows import assert_same_rows, table_folder

UTC = dt.timezone.utc


def best_by_hand(calls, query, k):
    texts = {c.call_id: Counter(re.findall(r"[^\W\d_]+", c.transcript.lower())) for c in calls if c.transcript is not None}
    sizes = {i: sum(t.values()) for i, t in texts.items()}
    mean = sum(sizes.values()) / len(sizes)
    score = Counter()
    for word in set(re.findall(r"[^\W\d_]+", query.lower())):
        d = sum(word in t for t in texts.values())
        for i, t in texts.items():
            if word in t:
                score[i] += math.log(1 + (len(texts) - d + 0.5) / (d + 0.5)) * 2.2 * t[word] / (t[word] + 0.3 + 0.9 * sizes[i] / mean)
    best = sorted((-round(s, 6), i) for i, s in score.items())[:k]
    about = {c.call_id: c for c in calls}
    return [(r, i, about[i].call_ts, about[i].agent_id, -s) for r, (s, i) in enumerate(best, 1)]


def test_search_over_a_growing_index_matches_scoring_every_text(spark):
    rng = random.Random(4)
    words = ["claim", "gap", "payment", "über", "HOSPITAL", "the", "ok", "therapy"]
    rows = []
    for i in range(120):
        text = None if i % 17 == 3 else " ".join(rng.choices(words, [1, 2, 1, 1, 3, 40, 20, 1], k=rng.randint(0, 50))) + " 12, x9"
        rows.append((i % 90, dt.datetime(2025, 5, 1 + i // 30, tzinfo=UTC), i // 30, dt.datetime(2025, 5, 1, 9), f"AG{i % 3}", text))
    rows += [rows[0], rows[100]]  # copies; ids 0 to 29 come again later with another text
    calls = spark.createDataFrame(rows, "call_id long, loaded_at timestamp, delivery_id long, call_ts timestamp_ntz, agent_id string, transcript string")
    current = current_calls(calls).collect()
    index = scratch_path(spark, "index")
    for delivery in (0, 2, 1, 2, 3):  # late, and one twice
        search.extend_index(calls.filter(F.col("delivery_id") == delivery), index)
    for query in ("Gap payment, THERAPY", "therapy payment gap gap", "Über", "the"):
        assert_same_rows([tuple(r) for r in search.search(spark, index, query, 15).collect()], best_by_hand(current, query, 15))
    assert search.search(spark, index, "absent 12").count() == 0


def test_words_are_counted_inside_their_text(spark):
    rows = spark.createDataFrame([(1, "gap Gap, the gap"), (2, ""), (3, None), (4, "12"), (5, "über"), (5, "the über")], "call_id long, text string")
    found = search.counted_words(rows, "text")
    assert sorted(tuple(r) for r in found.collect()) == [(1, "gap", 3), (1, "the", 1), (5, "the", 1), (5, "über", 1), (5, "über", 1)]
    assert "Aggregate" not in found._jdf.queryExecution().toString()  # no table of all words of a task


def test_a_search_run_that_failed_halfway_is_repeated(spark, monkeypatch):
    rows = [(i, dt.datetime(2025, 5, 1, tzinfo=UTC), 1, None, None, "gap " * i) for i in range(1, 9)]
    calls = spark.createDataFrame(rows, "call_id long, loaded_at timestamp, delivery_id long, call_ts timestamp_ntz, agent_id string, transcript string")
    index = scratch_path(spark, "index")
    write = search.BatchTable.write

    def broken(self, rows, batch_id):
        if self.path.endswith("/texts"):
            raise OSError("the executor is gone")
        write(self, rows, batch_id)

    monkeypatch.setattr(search.BatchTable, "write", broken)
    with pytest.raises(OSError):
        search.extend_index(calls, index)
    monkeypatch.setattr(search.BatchTable, "write", write)
    search.extend_index(calls, index)
    assert_same_rows([tuple(r) for r in search.search(spark, index, "gap").collect()], best_by_hand(current_calls(calls).collect(), "gap", 20))


def test_mood_curves_match_plain_python(spark):
    folder = table_folder("sf0.001")
    expected = {}
    for call in brute.current_calls(folder):
        lines = [x[len("Member:"):].strip(" ") for x in (call["transcript"] or "").split("\n") if x.startswith("Member:")]
        scores = [brute.summary(x)["signed_average_score"] for x in lines if brute.chunks(x)]
        if scores:
            n, curve = len(scores), []
            for j in range(5):
                parts = [max(0.0, min((i + 1) / n, (j + 1) / 5) - max(i / n, j / 5)) for i in range(n)]
                curve.append(sum(p * s for p, s in zip(parts, scores)) * 5)
            expected[call["call_id"]] = curve
    found = {r.call_id: r.curve for r in moods.mood_curves(moods.inputs.current(spark, folder)).collect()}
    assert found.keys() == expected.keys()
    assert all(found[i] == pytest.approx(c, abs=1e-9) for i, c in expected.items())


@pytest.mark.parametrize("bunches", [True, False])
def test_calls_are_in_the_group_of_the_nearest_mean_curve(spark, bunches):
    rng = np.random.default_rng(3)
    shapes = np.array([[0.9, 0.5, 0, -0.5, -0.9], [-0.9, -0.5, 0, 0.5, 0.9], [0.8] * 5, [-0.8] * 5])
    sizes = [900, 60, 30, 10]
    curves = np.repeat(shapes, sizes, axis=0) + rng.normal(0, 0.03, (1000, 5)) if bunches else rng.normal(0, 0.4, (1000, 5))
    rows = [(i, c.tolist()) for i, c in enumerate(curves)]
    table = spark.createDataFrame(rows, "call_id long, curve array<double>")
    found = {r.call_id: r.path for r in moods.group_curves(table).collect()}
    other = {r.call_id: r.path for r in moods.group_curves(table.orderBy(F.col("call_id").desc()).repartition(3)).collect()}
    assert found == other
    path = np.array([found[i] for i in range(1000)])
    assert set(path) == {0, 1, 2, 3}
    means = np.array([curves[path == k].mean(axis=0) for k in range(4)])
    nearest = ((curves[:, None] - means) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest != path).sum() <= 1
    if bunches:
        assert all(len(set(path[a:a + n])) == 1 for a, n in zip(np.cumsum([0, *sizes]), sizes))


def test_few_different_curves(spark):
    table = spark.createDataFrame([(i, [float(i % 2)] * 5) for i in range(10)], "call_id long, curve array<double>")
    groups = {(r.call_id % 2, r.path) for r in moods.group_curves(table).collect()}
    assert len(groups) == 2 and len({p for _, p in groups}) == 2
    assert moods.group_curves(table.limit(0)).count() == 0
