"""Write modes, guards, upserts and incremental rescoring."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from callscope.operators import current
from callscope.operators.current import current_calls, read_keyed, upsert_latest
from callscope.operators.quality import require_columns
from callscope.plans import inputs
from callscope.plans import sentiment as P
from callscope.session import checkpoint_root, scratch_path
from callscope.sources import tables as T
from tables_and_rows import assert_same_rows, scratch_files, table_folder


def _target(spark):
    return f"{checkpoint_root(spark)}/t-{uuid.uuid4().hex}"


def _start(spark):
    path = _target(spark)
    T.write_table(spark.createDataFrame([(1, "a")], "id int, s string"), path)
    return path, spark.createDataFrame([(2, "b", 1.5)], "id int, s string, z double")


def test_overwrite_replaces_rows_and_schema(spark):
    path, wide = _start(spark)
    T.write_table(wide, path, mode="overwrite")
    assert [tuple(r) for r in T.read_table(spark, path).collect()] == [(2, "b", 1.5)]


def test_append_widens_with_schema_merging(spark):
    path, wide = _start(spark)
    T.write_table(wide, path, mode="append", merge_schema=True)
    assert sorted(tuple(r) for r in T.read_table(spark, path).select("id", "s", "z").collect()) == [
        (1, "a", None), (2, "b", 1.5)]


def test_append_without_merging_fails_and_leaves_table(spark):
    path, wide = _start(spark)
    with pytest.raises(ValueError):
        T.write_table(wide, path, mode="append", merge_schema=False)
    assert [tuple(r) for r in T.read_table(spark, path).collect()] == [(1, "a")]


@pytest.mark.parametrize("mode", ["ignore", "error"])
def test_guarded_modes_leave_existing_table(spark, mode):
    path, wide = _start(spark)
    if mode == "error":
        with pytest.raises(ValueError):
            T.write_table(wide, path, mode=mode)
    else:
        T.write_table(wide, path, mode=mode)
    assert [tuple(r) for r in T.read_table(spark, path).collect()] == [(1, "a")]


def test_missing_required_column_raises_before_writing(spark):
    path, wide = _start(spark)
    with pytest.raises(ValueError, match="missing required columns: Summary, AppTag"):
        T.write_table(wide, path, mode="overwrite", required_columns=["id", "Summary", "AppTag"])
    assert [tuple(r) for r in T.read_table(spark, path).collect()] == [(1, "a")]


def test_require_columns_lists_all_missing_in_order(spark):
    df = spark.createDataFrame([(1, "x")], "call_id long, summary string")
    with pytest.raises(ValueError) as err:
        require_columns(df, ["call_id", "nps", "summary", "AppTag"])
    assert str(err.value) == "missing required columns: nps, AppTag"


def test_scan_limit_zero_means_everything(spark):
    df = spark.range(30)
    assert T.scan_limit(df, 0).count() == 30 and T.scan_limit(df, None).count() == 30
    assert T.scan_limit(df, 7).count() == 7


def test_overwrite_of_a_table_the_plan_reads(spark):
    path, _ = _start(spark)
    df = T.read_table(spark, path).withColumn("id", F.col("id") + 1)
    T.write_table(df, path, mode="overwrite")
    assert [tuple(r) for r in T.read_table(spark, path).collect()] == [(2, "a")]


def test_missing_table_names_it(spark):
    with pytest.raises(ValueError, match="no_such_schema.no_such_table"):
        T.table_scan(spark, "no_such_table", schema="no_such_schema")


def test_schema_qualified_scan(spark):
    T.register_folder(spark, table_folder("sf0.001"), ["agents"], global_views=True)
    assert T.table_scan(spark, "agents", schema="global_temp").count() == T.load(spark, table_folder("sf0.001"), "agents").count()


def test_upsert_is_idempotent_and_order_free(spark):
    calls = inputs.calls(spark, table_folder("odd"))
    deliveries = [r[0] for r in calls.select("delivery_id").distinct().collect()]
    expected = [tuple(r) for r in current_calls(calls).collect()]
    path = _target(spark)
    for d in reversed(sorted(deliveries)):
        upsert_latest(calls.filter(F.col("delivery_id") == d), path)
    upsert_latest(calls.filter(F.col("delivery_id") == deliveries[0]), path)
    got = read_keyed(spark, path).select(*calls.columns)
    assert got.count() == calls.select("call_id").distinct().count()
    assert_same_rows([tuple(r) for r in got.collect()], expected)


def test_incremental_rescore_equals_full_scoring(spark):
    folder = table_folder("odd")
    calls = inputs.calls(spark, folder)
    first = sorted(r[0] for r in calls.select("delivery_id").distinct().collect())[:1]
    path = _target(spark)
    n1 = P.rescore_changed(calls.filter(F.col("delivery_id").isin(first)), path)
    n2 = P.rescore_changed(calls, path)
    n3 = P.rescore_changed(calls, path)
    assert n1 > 0 and n2 > 0 and n3 == 0
    full = inputs.score_calls(current_calls(calls)).select(*P.INCREMENTAL_COLUMNS)
    got = read_keyed(spark, path).select(*P.INCREMENTAL_COLUMNS)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in full.collect()])


def test_score_calls_to_table_empty_input_keeps_schema(spark):
    empty = inputs.current(spark, table_folder("sf0.001")).limit(0)
    out = P.score_to_table(empty, _target(spark))
    assert out.count() == 0
    assert set(inputs.SCORED_EXTRA) <= set(out.columns)


def test_partitioned_export_replaces_only_written_dates(spark):
    from callscope.plans.tables import export_by_date

    out = _target(spark)
    d1, d2 = dt.datetime(2025, 5, 5, 9), dt.datetime(2025, 5, 6, 9)
    first = spark.createDataFrame([(1, d1, "a"), (2, d2, "b"), (3, None, "c")], "call_id long, call_ts timestamp_ntz, app_tag string")
    export_by_date(first, out)
    export_by_date(spark.createDataFrame([(4, d2, "d")], "call_id long, call_ts timestamp_ntz, app_tag string"), out)
    back = sorted((r.call_id, str(r.call_date)) for r in spark.read.parquet(out).collect())
    assert back == [(1, "2025-05-05"), (3, "None"), (4, "2025-05-06")]


def test_chunk_score_table_rows(spark):
    import brute

    folder = table_folder("odd")
    expected = []
    for c in brute.current_calls(folder):
        chunks = brute.chunks(c["summary"])
        for i, ch in enumerate(chunks):
            p = brute.predict(ch)
            expected.append((c["call_id"], i, ch, *p, brute.signed(p), len(chunks)))
    got = P.chunk_score_table(spark, folder, out=_target(spark))
    assert_same_rows([tuple(r) for r in got.collect()], expected)


def test_scoring_job_may_overwrite_its_own_source(spark):
    path = _target(spark)
    T.write_table(inputs.current(spark, table_folder("odd")), path)
    source = T.read_table(spark, path)
    expected = sorted(tuple(r) for r in inputs.score_calls(source).select("call_id", "average_score").collect())
    out = P.score_to_table(T.read_table(spark, path), path)
    assert sorted(tuple(r) for r in out.select("call_id", "average_score").collect()) == expected
    again = P.score_to_table(T.read_table(spark, path), path)
    assert sorted(tuple(r) for r in again.select("call_id", "average_score").collect()) == expected


def test_pandas_frames_are_written_and_null_texts_counted(spark, caplog):
    import logging

    import pandas as pd

    path = _target(spark)
    # Made-up rows for the test.
    frame = pd.DataFrame({"call_id": [1, 2, 3], "summary": ["fine", None, " "]})
    with caplog.at_level(logging.WARNING, logger="callscope.sources.tables"):
        T.write_table(frame, path, spark=spark, required_columns=["call_id", "summary"], null_text_column="summary")
    assert sorted(r.call_id for r in T.read_table(spark, path).collect()) == [1, 2, 3]
    assert any("1 rows written" in m for m in caplog.messages)
    with pytest.raises(ValueError, match="Summary"):
        T.write_table(frame, path, spark=spark, required_columns=["Summary"])
    T.write_table(frame, path, mode="ignore", spark=spark, null_text_column="summary")


def test_score_table_by_catalog_name(spark):
    T.register_folder(spark, table_folder("sf0.001"), ["member_calls"])
    current = current_calls(T.table_scan(spark, "member_calls"))
    current.createOrReplaceTempView("current_calls_view")
    out = P.score_table(spark, "current_calls_view", _target(spark))
    assert out.count() == current.count()
    assert set(inputs.SCORED_EXTRA) <= set(out.columns)


def test_upsert_keeps_a_call_once_when_its_date_changes(spark):
    import datetime as dt

    schema = "call_id long, delivery_id long, loaded_at timestamp, call_ts timestamp_ntz, nps int"
    t = dt.datetime(2025, 5, 5, 9, tzinfo=dt.timezone.utc)
    path = _target(spark)
    upsert_latest(spark.createDataFrame([], schema), path)
    upsert_latest(spark.createDataFrame([(1, 10, t, None, None), (2, 10, t, dt.datetime(2025, 5, 5, 9), 3)], schema), path)
    later = t + dt.timedelta(days=2)
    # Re-deliveries: call 1 gains a time, call 2 moves to another day; call 3 is new.
    upsert_latest(spark.createDataFrame([(1, 11, later, dt.datetime(2025, 5, 6, 9), 8),
                                         (2, 11, later, dt.datetime(2025, 5, 7, 9), 4),
                                         (3, 11, later, dt.datetime(2025, 5, 7, 10), 5)], schema), path)
    # An older copy arriving late changes nothing.
    upsert_latest(spark.createDataFrame([(2, 10, t, dt.datetime(2025, 5, 5, 9), 3)], schema), path)
    got = sorted((r.call_id, r.delivery_id, r.nps) for r in read_keyed(spark, path).collect())
    assert got == [(1, 11, 8), (2, 11, 4), (3, 11, 5)]


def test_tables_without_a_success_marker_are_kept(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(5).write.parquet(path)
    (tmp_path / "t" / "_SUCCESS").unlink()
    T.write_table(spark.range(5, 7), path, mode="append")
    assert T.read_table(spark, path).count() == 7
    T.write_table(spark.range(1), path, mode="ignore")
    assert T.read_table(spark, path).count() == 7
    with pytest.raises(ValueError):
        T.write_table(spark.range(1), path, mode="error")
    T.write_table(T.read_table(spark, path).filter("id > 2"), path, mode="overwrite")
    assert T.read_table(spark, path).count() == 4


def test_a_streams_folder_is_a_table_that_only_the_stream_extends(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "in"))
    out = str(tmp_path / "out")
    stream = spark.readStream.schema("id long").parquet(str(tmp_path / "in"))
    stream.writeStream.trigger(availableNow=True).option("checkpointLocation", str(tmp_path / "cp")).format("parquet").start(out).awaitTermination()
    with pytest.raises(ValueError):
        T.write_table(spark.range(9), out, mode="append")
    T.write_table(spark.range(9), out, mode="ignore")
    assert T.read_table(spark, out).count() == 3


def test_a_merge_of_no_rows_changes_nothing(spark):
    calls = inputs.current(spark, table_folder("sf0.001"))
    for first in (calls, calls.limit(0)):
        path = scratch_path(spark, "keyed")
        for updates in (first, calls.limit(0), calls):
            upsert_latest(updates, path)
        assert_same_rows([tuple(r) for r in read_keyed(spark, path).select(*calls.columns).collect()], [tuple(r) for r in calls.collect()])


@pytest.mark.parametrize("take_in", [upsert_latest, P.rescore_changed])
def test_merges_write_their_table_only(spark, take_in):
    calls, path = inputs.calls(spark, table_folder("sf0.001")), scratch_path(spark, "keyed")
    before = scratch_files(checkpoint_root(spark), path)
    for part in inputs.halves(calls):
        take_in(part, path)
    assert scratch_files(checkpoint_root(spark), path) <= before
    assert read_keyed(spark, path).count() == calls.select("call_id").distinct().count()


def test_calls_without_an_id_are_one_call(spark):
    path, day = scratch_path(spark, "keyed"), dt.datetime(2025, 5, 5)
    for delivery in (1, 2):
        rows = [(None, delivery, day, day + dt.timedelta(days=delivery)), (7, delivery, day, day)]
        upsert_latest(spark.createDataFrame(rows, "call_id long, delivery_id long, loaded_at timestamp, call_ts timestamp_ntz"), path)
    assert sorted(r.delivery_id for r in read_keyed(spark, path).collect()) == [2, 2]


def test_only_calls_that_come_again_are_compared_with_stored_ones(spark, monkeypatch):
    compared, latest = [], current.latest_per_key

    def spy(rows, *args):
        compared.append({r.call_id for r in rows.select("call_id").collect()})
        return latest(rows, *args)

    path, day = scratch_path(spark, "keyed"), dt.datetime(2025, 5, 5)
    monkeypatch.setattr(current, "latest_per_key", spy)
    for delivery, ids in ((1, [1, 2, 3]), (2, [2, 4, 4, 5])):
        rows = [(i, delivery, day, day) for i in ids]
        upsert_latest(spark.createDataFrame(rows, "call_id long, delivery_id long, loaded_at timestamp, call_ts timestamp_ntz"), path)
    # Of each merge: the ids whose rows are narrowed down first, and those that meet stored rows.
    assert compared == [set(), {1, 2, 3}, {2, 4}, {2, 4, 5}]
    assert sorted((r.call_id, r.delivery_id) for r in read_keyed(spark, path).collect()) == [(1, 1), (2, 2), (3, 1), (4, 2), (5, 2)]


def test_merges_of_many_repeated_calls_leave_the_same_rows(spark, monkeypatch):
    monkeypatch.setattr(current, "FEW_KEYS", 0)
    calls, path = inputs.calls(spark, table_folder("odd")), scratch_path(spark, "keyed")
    for part in (*inputs.halves(calls), calls):
        upsert_latest(part, path)
    assert_same_rows([tuple(r) for r in read_keyed(spark, path).select(*calls.columns).collect()], [tuple(r) for r in current_calls(calls).collect()])
