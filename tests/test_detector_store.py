"""A stored detector flags like the fitted one; the forest's samples at scale."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from callscope.operators import iforest as IF
from callscope.plans import anomaly as A
from callscope.plans import inputs
from callscope.session import scratch_path
from tables_and_rows import assert_same_rows, table_folder


def test_loaded_detector_gives_the_scores_it_had_before_storing(spark):
    scored = inputs.scored_current(spark, table_folder("odd")).select(*A.DETECTOR_COLUMNS).checkpoint()
    flagged, model, nodes = A.fit_detector(scored)
    store = scratch_path(spark, "detector")
    A.save_detector(model, nodes, store)
    again = A.score_with_model(scored, A.load_detector(spark, store))
    cols = ["call_id", "raw_score", "anomaly_score", "AnomalyFlag"]
    assert [tuple(r) for r in again.select(*cols).orderBy("call_id").collect()] == [
        tuple(r) for r in flagged.select(*cols).orderBy("call_id").collect()]


@pytest.mark.parametrize("rows", [0, 1])
def test_detector_of_fewer_than_two_calls_scores_zero(spark, rows):
    scored = inputs.scored_current(spark, table_folder("odd")).select(*A.DETECTOR_COLUMNS).checkpoint()
    _, model, nodes = A.fit_detector(scored.orderBy("call_id").limit(rows))
    store = scratch_path(spark, "detector")
    A.save_detector(model, nodes, store)
    got = A.score_with_model(scored, A.load_detector(spark, store)).select("anomaly_score", "AnomalyFlag").distinct()
    assert [tuple(r) for r in got.collect()] == [(0.0, 0)]


def test_stored_detector_job_covers_the_newer_calls(spark):
    folder = table_folder("sf0.01")
    got = A.flag_with_stored_detector(spark, folder)
    newer = inputs.current(spark, folder).filter(F.col("call_ts") >= F.lit(A.SPLIT_TS).cast("timestamp_ntz"))
    rows = got.collect()
    assert sorted(r.call_id for r in rows) == sorted(r.call_id for r in newer.select("call_id").collect())
    assert all(r.AnomalyFlag == int(r.anomaly_score < 0) for r in rows)
    assert_same_rows([tuple(r) for r in A.flag_with_stored_detector(spark, folder).collect()], [tuple(r) for r in rows])


def test_trees_draw_full_samples_from_a_pool(spark):
    keys = spark.range(20_000).withColumnRenamed("id", "call_id")
    draw = lambda df: {tuple(r) for r in IF.training_sample(df, trees=20, sample_size=64).collect()}  # pool: 2,560 rows
    sample = draw(keys)
    assert len(sample) == 20 * 64 and {t for t, _ in sample} == set(range(20))
    assert sample == draw(keys.repartition(5))
    assert len({k for _, k in sample}) > 600  # the trees' samples differ
