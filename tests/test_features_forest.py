"""Preprocessor statistics and the Isolation Forest."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import brute
from callscope.operators import features as FE
from callscope.operators import iforest as IF
from callscope.plans import anomaly as A
from tables_and_rows import assert_same_rows, table_folder


def _feats(spark, rows):
    return spark.createDataFrame(
        rows, "call_id long, app_tag string, nps int, ncr int, average_score double, first_chunk_score double, "
        "last_chunk_score double")


def test_impute_scale_encode_worked_cases(spark):
    df = _feats(spark, [(1, "b", 1, 5, 0.5, None, 0.5), (2, None, None, 5, 0.6, None, 0.5),
                        (3, "a", 3, 5, 0.7, None, 0.5), (4, "b", 10, 5, 0.8, None, 0.5)])
    pre = FE.fit_preprocessor(df)
    imp = {r.call_id: r for r in pre.impute(df).collect()}
    assert imp[2].nps == 3.0 and imp[2].app_tag == "b"
    assert pre.medians["nps"] == 3.0 and pre.medians["first_chunk_score"] is None
    scaled = {r.call_id: r for r in pre.scale(pre.impute(df)).collect()}
    assert scaled[1].ncr == 0.0 and scaled[1].last_chunk_score == 0.0
    vals = np.array([1, 3, 3, 10], dtype=float)
    assert scaled[4].nps == pytest.approx((10 - vals.mean()) / vals.std())
    enc = {r.call_id: list(r.tag_vector) for r in pre.encode(pre.impute(df)).collect()}
    assert pre.vocabulary == ["a", "b"] and enc[1] == [1.0] and enc[3] == [0.0]


def test_scaling_example_and_encoding_sizes(spark):
    df = _feats(spark, [(i, t, i, 1, 0.5, 0.5, 0.5) for i, t in [(1, "x"), (2, "y"), (3, "z")]])
    pre = FE.fit_preprocessor(df)
    got = sorted(r.nps for r in pre.scale(pre.impute(df)).collect())
    assert got == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)
    enc = {r.call_id: list(r.tag_vector) for r in pre.encode(pre.impute(df)).collect()}
    assert enc[1] == [1.0, 0.0, 0.0] and enc[3] == [0.0, 0.0, 1.0]
    unseen = spark.createDataFrame([(9, "w")], "call_id long, app_tag string")
    assert list(pre.encode(unseen).first().tag_vector) == [0.0, 0.0, 0.0]


def test_frozen_statistics_round_trip(spark):
    df = _feats(spark, [(1, "b", 1, 5, 0.5, 0.1, 0.5), (2, "a", 7, 2, 0.6, 0.3, 0.9)])
    pre = FE.fit_preprocessor(df)
    back = FE.Preprocessor.from_frame(pre.to_frame(spark))
    assert back == pre
    assert back.vocabulary == pre.vocabulary == ["a", "b"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_impute_against_python(spark, scale):
    folder = table_folder(scale)
    rows = [{**c, **brute.summary(c["summary"])} for c in brute.current_calls(folder)]
    cols = ["nps", "ncr", "average_score", "first_chunk_score", "last_chunk_score"]
    med = {c: float(np.median([r[c] for r in rows if r[c] is not None])) for c in cols}
    tags = [r["app_tag"] for r in rows if r["app_tag"] is not None]
    mode = sorted(set(tags), key=lambda t: (-tags.count(t), t))[0]
    exp = [(r["call_id"], r["app_tag"] if r["app_tag"] is not None else mode,
            *[float(r[c]) if r[c] is not None else med[c] for c in cols]) for r in rows]
    assert_same_rows([tuple(x) for x in A.impute_features(spark, folder).collect()], exp)


def test_average_path_length():
    assert list(IF.average_path_length([1, 2, 3, 256])) == pytest.approx([0, 1, 1.207392, 10.244771], abs=1e-6)


def test_training_sample_laws(spark):
    keys = spark.range(0, 3000).select(F.col("id").alias("call_id"), F.array(F.lit(0.0)).alias("features"))
    a = IF.training_sample(keys, trees=20, sample_size=64, seed=42)
    b = IF.training_sample(keys.repartition(7).orderBy(F.rand(3)), trees=20, sample_size=64, seed=42)
    ra, rb = sorted(map(tuple, a.collect())), sorted(map(tuple, b.collect()))
    assert ra == rb
    per = {}
    for t, k in ra:
        per.setdefault(t, set()).add(k)
    assert len(per) == 20 and all(len(v) == 64 for v in per.values())
    small = IF.training_sample(keys.limit(10), trees=5, sample_size=64)
    assert small.groupBy("tree_id").count().filter("count != 10").count() == 0


def test_planted_outliers_are_flagged_under_any_partitioning(spark):
    rng = np.random.default_rng(0)
    normal = rng.normal(size=(990, 3))
    outliers = rng.normal(size=(10, 3)) + 8.0
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(np.vstack([normal, outliers]))]
    df = spark.createDataFrame(rows, "call_id long, features array<double>")
    flags = []
    for parts in (1, 5):
        d = df.repartition(parts)
        nodes, forest, n = IF.fit_forest(d)
        raw = IF.with_raw_scores(d, forest)
        offset = IF.score_offset(raw, 0.01)
        flagged = {r.call_id for r in IF.with_decision(raw, offset).filter("AnomalyFlag = 1").collect()}
        flags.append(flagged)
        assert nodes.count() <= 100 * 511
    assert flags[0] == flags[1]
    assert flags[0] == set(range(990, 1000))


def test_identical_rows_flag_nothing(spark):
    df = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(300)], "call_id long, features array<double>")
    _, forest, _ = IF.fit_forest(df)
    raw = IF.with_raw_scores(df, forest)
    assert IF.with_decision(raw, IF.score_offset(raw, 0.01)).filter("AnomalyFlag = 1").count() == 0


@pytest.mark.parametrize("n,expected", [(200, 2), (1000, 10)])
def test_one_percent_of_distinct_scores(spark, n, expected):
    df = spark.createDataFrame([(i, float(i) / n) for i in range(n)], "call_id long, raw_score double")
    off = IF.score_offset(df, 0.01)
    assert IF.with_decision(df, off).filter("AnomalyFlag = 1").count() == expected


def test_forest_reports_cover_every_call(spark):
    folder = table_folder("sf0.01")
    agree = A.forest_vs_rule_agreement(spark, folder).collect()
    n = len(brute.current_calls(folder))
    assert sum(r.calls for r in agree) == n
    flagged = sum(r.calls for r in agree if r.forest_flag == 1)
    assert 0 < flagged <= max(2, round(0.01 * n) + 1)
    vs = {(r.flag, r.metric): r.n for r in A.forest_anomaly_vs_rest(spark, folder).collect()}
    assert vs[(1, "nps")] + vs[(0, "nps")] <= n


def test_compact_features_score_like_dense_ones(spark):
    rng = np.random.default_rng(5)
    tags = ["a", "b", "c", "d"]
    # Made-up feature rows for the test: three numbers and a tag, some tags unseen.
    rows = [(i, [float(v) for v in rng.normal(size=3)], str(rng.choice(tags + ["zz"]))) for i in range(400)]
    df = spark.createDataFrame(rows, "call_id long, num array<double>, tag string")
    idx = F.coalesce(F.array_position(F.array(*[F.lit(t) for t in tags]), F.col("tag")), F.lit(0)) - 1
    compact = df.select("call_id", "num", F.when(idx >= 0, F.col("tag")).alias("cat"))
    onehot = F.transform(F.sequence(F.lit(0), F.lit(len(tags) - 1)), lambda j: F.when(idx == j, 1.0).otherwise(0.0))
    dense = df.select("call_id", F.concat("num", onehot).alias("features"))
    _, f_compact, _ = IF.fit_forest(compact, "call_id", "num", trees=20, cat="cat")
    _, f_dense, _ = IF.fit_forest(dense, "call_id", "features", trees=20)
    a = {r.call_id: r.raw_score for r in IF.with_raw_scores(compact, f_compact, "num", cat="cat").collect()}
    b = {r.call_id: r.raw_score for r in IF.with_raw_scores(dense, f_dense).collect()}
    assert a.keys() == b.keys()
    assert all(a[k] == pytest.approx(b[k]) for k in a)


@pytest.mark.parametrize("n", [0, 1])
def test_detector_on_tiny_inputs(spark, n):
    from callscope.plans import inputs

    scored = inputs.score_calls(inputs.current(spark, table_folder("sf0.001")).orderBy("call_id").limit(n))
    flagged, model, _ = A.fit_detector(scored)
    rows = flagged.collect()
    assert len(rows) == n
    assert all(r.AnomalyFlag == 0 for r in rows)


def test_nan_scores_are_imputed_like_nulls(spark):
    df = _feats(spark, [(1, "a", 1, 5, float("nan"), 0.5, 0.5), (2, "a", 2, 5, 0.6, 0.5, 0.5),
                        (3, "b", 3, 5, 0.8, 0.5, 0.5)])
    pre = FE.fit_preprocessor(df)
    assert pre.medians["average_score"] == pytest.approx(0.7)
    imp = {r.call_id: r.average_score for r in pre.impute(df).collect()}
    assert imp[1] == pytest.approx(0.7)
    scaled = [r.average_score for r in pre.scale(pre.impute(df)).collect()]
    assert not any(np.isnan(v) for v in scaled)


def test_many_tags_pass_through_the_detector(spark):
    # Made-up calls, each with a tag of its own.
    rows = spark.range(20_000).select(
        F.col("id").alias("call_id"), F.concat(F.lit("tag "), F.col("id")).alias("app_tag"), (F.col("id") % 10).cast("int").alias("nps"),
        (F.col("id") % 7).cast("int").alias("ncr"), *[(F.rand(i) / 2 + 0.5).alias(c) for i, c in enumerate(["average_score", "first_chunk_score", "last_chunk_score"])])
    pre = FE.fit_preprocessor(rows)
    assert len(pre.vocabulary) == 20_000
    encoded = pre.encode(pre.impute(rows.filter("call_id < 50")))
    assert "tag 7777" not in encoded._jdf.queryExecution().toString()
    for r in encoded.collect():
        assert r.tag_vector.index(1.0) == pre.vocabulary.index(f"tag {r.call_id}") and sum(r.tag_vector) == 1.0
    flagged, model, nodes = A.fit_detector(rows)
    assert flagged.filter("AnomalyFlag = 1").count() == pytest.approx(200, abs=5)
    assert nodes.filter("tag is not null").count() > 0


def test_flagged_table_and_sweep_agree_with_the_flags(spark):
    folder = table_folder("sf0.01")
    flags = {r.call_id: r.AnomalyFlag for r in A.anomaly_flag(spark, folder).collect()}
    table = A.flag_anomalous_calls(spark, folder).select("call_id", "AnomalyFlag").collect()
    assert len(table) == len(flags) and {r.call_id: r.AnomalyFlag for r in table} == flags
    sweep = A.contamination_sweep(spark, folder).collect()
    assert {r.call_id for r in sweep if r.contamination <= 0.01} == {c for c, flag in flags.items() if flag}
    for level in {r.contamination for r in sweep}:
        assert sum(r.contamination <= level for r in sweep) == next(r.flagged for r in sweep if r.contamination == level)


def test_scoring_many_rows_takes_little_memory():
    tree = pd.DataFrame({"node_id": [0, 1, 2], "feature": [0, -1, -1], "threshold": [0.5, 0.0, 0.0], "left": [1, -1, -1], "right": [2, -1, -1],
                         "depth": [0, 1, 1], "size": [9, 3, 6], "tag": [None] * 3})
    forest = IF.Forest.from_nodes(pd.concat([tree.assign(tree_id=i) for i in range(100)]), 9)
    x = np.random.default_rng(1).random((10_000, 5))
    tracemalloc.start()
    scores, (_, credit) = forest.raw_scores(x), forest.shares(x)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20e6
    assert len(set(scores[x[:, 0] <= 0.5])) == len(set(scores[x[:, 0] > 0.5])) == 1 and len(set(scores)) == 2
    assert credit.shape == (10_000, 6) and not credit[:, 1:].any()
