"""Catalog tables, the published call table, strict scoring and emerging terms."""

from __future__ import annotations

import uuid

import pytest

import brute
from callscope.plans import anomaly, inputs, mart, reports, sentiment, terms
from callscope.session import scratch_path
from callscope.sources import tables as T
from tables_and_rows import assert_same_rows, duck, table_folder


@pytest.fixture()
def schema(spark):
    name = f"test_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE SCHEMA {name} LOCATION '{scratch_path(spark, name)}'")
    return name


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_write_modes_accept_names(spark, schema):
    name = f"{schema}.calls"
    T.write_table(spark.createDataFrame([(1, "a")], "id long, t string"), name, mode="error")
    T.write_table(spark.createDataFrame([(9, "z")], "id long, t string"), name, mode="ignore")
    with pytest.raises(ValueError, match="exists"):
        T.write_table(spark.createDataFrame([(9, "z")], "id long, t string"), name, mode="error")
    T.write_table(spark.createDataFrame([(2, 5)], "id long, n int"), name, mode="append")
    assert_same_rows(_rows(T.read_table(spark, name)), [(1, "a", None), (2, None, 5)])
    T.write_table(T.read_table(spark, name).select("id"), name)  # reads its own target
    assert_same_rows(_rows(spark.table(name)), [(1,), (2,)])


def test_scoring_job_between_named_tables(spark, schema):
    T.write_table(spark.createDataFrame([(1, "the end of the call")], "call_id long, summary string"), f"{schema}.calls")
    sentiment.score_table(spark, f"{schema}.calls", f"{schema}.scored")
    row = spark.table(f"{schema}.scored").first()
    assert row.average_score == pytest.approx(brute.summary("the end of the call")["average_score"])


def test_call_mart_has_each_call_once_with_its_parts(spark, schema):
    folder = table_folder("odd")
    got = {r.call_id: r for r in mart.publish_call_mart(spark, folder, f"{schema}.mart").collect()}
    calls = brute.current_calls(folder)
    assert spark.table(f"{schema}.mart").count() == len(got) == len(calls)
    labels = {r.call_id: r.label for r in sentiment.classify_whole_text(spark, folder).collect()}
    members = {r.call_id: (r.member_clean, r.status) for r in reports.normalize_member_numbers(spark, folder).collect()}
    flags = {r.call_id: r.AnomalyFlag for r in anomaly.anomaly_flag(spark, folder).collect()}
    agents = {r.agent_id: r.site for r in inputs.agents(spark, folder).collect()}
    for c in calls:
        r = got[c["call_id"]]
        assert (r.summary, r.call_ts, r.nps) == (c["summary"], c["call_ts"], c["nps"])
        assert r.endpoint_label == labels[r.call_id] and (r.member_clean, r.member_status) == members[r.call_id]
        assert r.AnomalyFlag == flags[r.call_id] and r.site == agents.get(c["agent_id"])
        assert r.average_score == pytest.approx(brute.summary(c["summary"])["average_score"])


def test_deliveries_are_scored_whole_or_not_at_all(spark):
    folder = table_folder("odd")
    out = scratch_path(spark, "strict")
    calls = brute.all_calls(folder)
    nulls = {}
    for c in calls:
        if c["summary"] is None:
            nulls[c["delivery_id"]] = nulls.get(c["delivery_id"], 0) + 1
    assert nulls
    names = ["average_score", "first_chunk_score", "last_chunk_score", "num_chunks"]
    expected = [(c["call_id"], c["delivery_id"], c["loaded_at"], *[brute.summary(c["summary"])[n] for n in names])
                for c in calls if c["delivery_id"] not in nulls]
    for _ in range(2):  # a second run adds nothing
        assert_same_rows(_rows(sentiment.strict_delivery_scoring(spark, folder, out)), expected)
    assert_same_rows(_rows(spark.read.parquet(f"{out}/failed")), list(nulls.items()))


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_emerging_terms(spark, scale):
    folder = table_folder(scale)
    assert_same_rows(_rows(terms.emerging_terms(spark, folder)), duck(folder).execute(terms.EMERGING_TERMS_SQL).fetchall())
