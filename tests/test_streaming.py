"""Streams equal their batch counterparts, across a stop and restart."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from callscope.operators.current import current_calls, latest_per_key
from callscope.plans import inputs, reports
from callscope.session import checkpoint_root
from callscope.sources.schemas import CALL_COLUMNS, MEMBER_CALLS
from callscope.streaming import jobs
from callscope.streaming.batches import BatchTable, children, numbered
from tables_and_rows import assert_same_rows, table_folder

UTC = dt.timezone.utc


def _rows():
    """Made-up call rows for the test, with copies, a re-delivery that changes
    the survey answers, a late row, a null time and blank text."""
    base = dt.datetime(2025, 5, 19, 10, 5)

    def t(h):
        return dt.datetime(2025, 5, 19, h, tzinfo=UTC)

    r = []
    for i in range(6):
        r.append((i, 100, t(1), base + dt.timedelta(minutes=20 * i), "12345678", "AG00001", "Service",
                  "Claim status", 1 if i % 2 else 8, 1 if i % 2 else 9, 1, 300,
                  "the member of the fund called about the gap payment", None))
    r.append(r[0])  # exact copy in the same delivery
    r.append((1, 200, t(5), base + dt.timedelta(minutes=20), "12345678", "AG00001", "Service", "claim  STATUS",
              9, 9, 1, 300, "the member thanked the agent", None))  # re-delivery, answers revised
    r.append((7, 200, t(5), base - dt.timedelta(days=3), None, None, None, None, None, None, None, None, "  ", None))
    r.append((8, 200, t(5), None, "0000000", "AG00002", "Sales", None, 2, 2, 0, None, None, None))
    return r


def _land(spark, landing, rows, wave):
    df = spark.createDataFrame(rows, MEMBER_CALLS)
    df.write.mode("overwrite").parquet(f"{landing}/wave={wave}")


@pytest.fixture()
def paths(spark):
    root = checkpoint_root(spark)
    tag = uuid.uuid4().hex
    return {k: f"{root}/{k}-{tag}" for k in ("landing", "out", "ckpt")}


def _run_twice(spark, paths, job):
    rows = _rows()
    _land(spark, paths["landing"], rows[:6], 0)
    job()
    _land(spark, paths["landing"], rows[6:], 1)
    return job(), spark.createDataFrame(rows, MEMBER_CALLS)


def test_ingest_keeps_every_row_once(spark, paths):
    manifest = spark.createDataFrame([(100, "file_100.parquet")], "delivery_id long, file_name string")
    out, batch = _run_twice(spark, paths, lambda: jobs.ingest_deliveries(
        spark, paths["landing"], manifest, paths["out"], paths["ckpt"], files_per_trigger=1))
    expected = batch.withColumn("ingest_file", F.when(F.col("delivery_id") == 100, "file_100.parquet"))
    assert_same_rows([tuple(r) for r in out.select(*CALL_COLUMNS, "ingest_file").collect()],
                     [tuple(r) for r in expected.collect()])


def test_row_scoring_stream_equals_batch(spark, paths):
    out, batch = _run_twice(spark, paths, lambda: jobs.score_stream(spark, paths["landing"], paths["out"], paths["ckpt"]))
    cols = ["call_id", "delivery_id", "loaded_at", "average_score", "first_chunk_score", "last_chunk_score",
            "num_chunks", "failed_chunks", "signed_average_score"]
    exp = inputs.score_calls(batch).select(*cols)
    assert_same_rows([tuple(r) for r in out.select(*cols).collect()], [tuple(r) for r in exp.collect()])


def test_dedup_stream_keeps_first_arrival(spark, paths):
    out, batch = _run_twice(spark, paths, lambda: jobs.dedup_stream(spark, paths["landing"], paths["out"], paths["ckpt"]))
    exp = latest_per_key(batch, "call_id", ("loaded_at", "delivery_id"), earliest=True).select(*jobs.DEDUP_COLUMNS)
    assert_same_rows([tuple(r) for r in out.select(*jobs.DEDUP_COLUMNS).collect()], [tuple(r) for r in exp.collect()])


def test_hourly_share_stream_equals_batch_after_redelivery(spark, paths):
    out, batch = _run_twice(spark, paths, lambda: jobs.hourly_share_stream(spark, paths["landing"], paths["out"], paths["ckpt"]))
    exp = reports.hourly_share_of(current_calls(batch).withColumn("flag", inputs.stand_in_flag()))
    assert_same_rows([tuple(r) for r in out.collect()], [tuple(r) for r in exp.collect()])


def test_topic_sentiment_stream_equals_batch(spark, paths):
    out, batch = _run_twice(spark, paths, lambda: jobs.topic_sentiment_stream(spark, paths["landing"], paths["out"], paths["ckpt"]))
    cur = inputs.score_calls(current_calls(batch)).filter(F.col("call_ts").isNotNull())
    exp = cur.groupBy(reports.hour_of().alias("hour"), reports.normal_tag().alias("tag")).agg(
        F.count(F.lit(1)).alias("calls"), F.count_if(F.col("num_chunks") > 0).alias("scored_calls"),
        F.avg(F.when(F.col("num_chunks") > 0, F.col("signed_average_score"))).alias("mean_signed"))
    assert_same_rows([tuple(r) for r in out.collect()], [tuple(r) for r in exp.collect()])


def test_real_tables_replay_once(spark, paths):
    """A restart with nothing new adds nothing."""
    folder = table_folder("sf0.001")
    calls = inputs.calls(spark, folder)
    calls.write.parquet(paths["landing"] + "/all")
    manifest = inputs.deliveries(spark, folder)
    first = jobs.ingest_deliveries(spark, paths["landing"], manifest, paths["out"], paths["ckpt"]).count()
    again = jobs.ingest_deliveries(spark, paths["landing"], manifest, paths["out"], paths["ckpt"]).count()
    assert first == again == calls.count()


def test_compacted_deltas_equal_the_batches(spark, paths):
    out, batch = _run_twice(spark, paths, lambda: jobs.hourly_share_stream(spark, paths["landing"], paths["out"], paths["ckpt"]))
    snapshots = children(spark, paths["out"] + "/_compacted")
    assert len(snapshots) == 2
    # A batch id written again (a replay after a restart) is already in the
    # latest snapshot and must not be counted twice.
    last = max(numbered(children(spark, paths["out"]), "batch_id="))
    copy = paths["ckpt"] + "-replayed-batch"
    spark.read.parquet(f"{paths['out']}/batch_id={last}").write.parquet(copy)
    spark.read.parquet(copy).write.mode("overwrite").parquet(f"{paths['out']}/batch_id={last}")
    jobs.compact_deltas(spark, paths["out"])
    exp = reports.hourly_share_of(current_calls(batch).withColumn("flag", inputs.stand_in_flag()))
    assert_same_rows([tuple(r) for r in jobs.hourly_share_view(spark, paths["out"]).collect()],
                     [tuple(r) for r in exp.collect()])


def test_a_batch_that_runs_again_changes_nothing(spark, paths):
    rows = spark.createDataFrame(_rows(), MEMBER_CALLS)
    parts = [rows.filter("delivery_id = 100"), rows.filter("delivery_id = 200"), rows.filter("delivery_id = 100")]
    none = F.lit(None).cast("string")
    for number, part in [(0, parts[0]), (1, parts[1]), (1, parts[1]), (2, parts[2]), (2, parts[2])]:
        batch = jobs.contributions(part, none, inputs.stand_in_flag(), F.lit(0.0), F.lit(0))
        jobs.merge_versions(spark, paths["out"], batch, number)
        if number == 1:
            jobs.version_table(spark, paths["out"]).compact(before=1)  # as a long-running stream does
    exp = reports.hourly_share_of(current_calls(rows).withColumn("flag", inputs.stand_in_flag()))
    assert_same_rows([tuple(r) for r in jobs.hourly_share_view(spark, paths["out"]).collect()],
                     [tuple(r) for r in exp.collect()])


def test_no_python_runs_for_a_call(spark, paths):
    rows = jobs.contributions(spark.createDataFrame(_rows(), MEMBER_CALLS), F.lit(None).cast("string"), inputs.stand_in_flag(), F.lit(0.0), F.lit(0))
    stored = f"{paths['landing']}/rows"
    rows.write.parquet(stored)
    jobs.merge_versions(spark, paths["out"], spark.read.parquet(stored), 0)
    seen = []

    class Watched(BatchTable):
        def write(self, rows, batch_id):
            seen.append(rows._jdf.queryExecution().executedPlan().toString())
            super().write(rows, batch_id)

    original, jobs.BatchTable = jobs.BatchTable, Watched
    try:
        jobs.merge_versions(spark, paths["out"], spark.read.parquet(stored), 1)
    finally:
        jobs.BatchTable = original
    assert len(seen) == 2 and not any("Python" in plan or "Pandas" in plan or "Arrow" in plan for plan in seen)
