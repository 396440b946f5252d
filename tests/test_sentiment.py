"""Sentiment jobs against the row-by-row statement of the rules."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import brute
from callscope.operators import sentiment as S
from callscope.plans import sentiment as P
from callscope.plans import signals as SG
from tables_and_rows import assert_same_rows, table_folder

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_chunk_text(spark, scale):
    folder = table_folder(scale)
    expected = [(c["call_id"], i, ch) for c in brute.current_calls(folder) for i, ch in enumerate(brute.chunks(c["summary"]))]
    assert_same_rows([tuple(r) for r in P.chunk_text(spark, folder).collect()], expected)


@pytest.mark.parametrize("scale", SCALES)
def test_classify(spark, scale):
    folder = table_folder(scale)
    cur = brute.current_calls(folder)
    plain = [(c["call_id"], i, *brute.predict(ch, failures=False)[:2]) for c in cur for i, ch in enumerate(brute.chunks(c["summary"]))]
    assert_same_rows([tuple(r) for r in P.classify_chunks(spark, folder).collect()], plain)
    fallback = [(c["call_id"], i, *brute.predict(ch)) for c in cur for i, ch in enumerate(brute.chunks(c["summary"]))]
    assert_same_rows([tuple(r) for r in P.classify_with_fallback(spark, folder).collect()], fallback)


@pytest.mark.parametrize("scale", SCALES)
def test_summaries_and_signed(spark, scale):
    folder = table_folder(scale)
    cur = brute.current_calls(folder)
    sums = {c["call_id"]: brute.summary(c["summary"]) for c in cur}
    keys = ["average_score", "first_chunk_score", "last_chunk_score", "num_chunks", "failed_chunks"]
    assert_same_rows([tuple(r) for r in P.summarize_sentiment(spark, folder).collect()],
                     [(k, *[s[x] for x in keys]) for k, s in sums.items()])
    assert_same_rows([tuple(r) for r in P.signed_scores(spark, folder).collect()],
                     [(k, s["signed_average_score"], s["signed_first"], s["signed_last"]) for k, s in sums.items()])
    tags = {c["call_id"]: c["app_tag"] for c in cur}
    assert_same_rows([tuple(r) for r in P.attach_scores(spark, folder).collect()],
                     [(k, tags[k], *[s[x] for x in keys[:4]]) for k, s in sums.items()])


@pytest.mark.parametrize("scale", SCALES)
def test_topic_sentiment_summary(spark, scale):
    folder = table_folder(scale)
    groups = defaultdict(list)
    for c in brute.current_calls(folder):
        groups[c["app_tag"]].append(brute.summary(c["summary"]))

    def mean(xs):
        xs = [x for x in xs if x is not None]
        return sum(xs) / len(xs) if xs else None

    expected = [
        (tag, len(ss), sum(s["num_chunks"] for s in ss),
         sum(1 for s in ss for p in s["preds"] if p[0] == "NEGATIVE"),
         mean([s["average_score"] for s in ss]), mean([s["first_chunk_score"] for s in ss]),
         mean([s["last_chunk_score"] for s in ss]))
        for tag, ss in groups.items()
    ]
    assert_same_rows([tuple(r) for r in P.topic_sentiment_summary(spark, folder).collect()], expected)


@pytest.mark.parametrize("scale", SCALES)
def test_trajectories(spark, scale):
    folder = table_folder(scale)
    chunks, calls = [], []
    for c in brute.current_calls(folder):
        s = [brute.signed(p) for p in brute.summary(c["summary"])["preds"]]
        for i, v in enumerate(s):
            chunks.append((c["call_id"], i, v, None if i == 0 else v - s[i - 1], sum(s[: i + 1]) / (i + 1)))
        if s:
            n = len(s)
            if n > 1:
                mx, my = (n - 1) / 2, sum(s) / n
                slope = sum((i - mx) * (v - my) for i, v in enumerate(s)) / sum((i - mx) ** 2 for i in range(n))
            else:
                slope = None
            calls.append((c["call_id"], n, slope, s[-1] - s[0]))
    assert_same_rows([tuple(r) for r in P.sentiment_trajectory_chunks(spark, folder).collect()], chunks, tol=1e-9)
    assert_same_rows([tuple(r) for r in P.sentiment_trajectory_calls(spark, folder).collect()], calls, tol=1e-9)


def test_worked_summary_with_failure(spark):
    preds = [("NEGATIVE", 0.9, False), ("NEUTRAL", 0.5, True), ("POSITIVE", 0.7, False)]
    df = spark.createDataFrame([(1, preds), (2, [])], "k int, p array<struct<label:string,score:double,failed:boolean>>")
    cols = {**S.summary_columns(F.col("p")), **S.signed_columns(F.col("p"))}
    rows = {r["k"]: r for r in df.select("k", *[c.alias(n) for n, c in cols.items()]).collect()}
    r = rows[1]
    assert (r.average_score, r.first_chunk_score, r.last_chunk_score, r.num_chunks, r.failed_chunks) == pytest.approx(
        (0.7, 0.9, 0.7, 3, 1))
    assert (r.signed_average_score, r.signed_first_chunk_score, r.signed_last_chunk_score) == pytest.approx(
        (-0.133333, -0.8, 0.4), abs=1e-6)
    e = rows[2]
    assert (e.average_score, e.first_chunk_score, e.last_chunk_score, e.num_chunks) == (0.0, None, None, 0)


@pytest.mark.parametrize("slice_rows", [1, 7, 1000])
def test_batch_sentiment_is_slice_free(spark, slice_rows):
    folder = table_folder("odd")
    rows = brute.all_calls(folder)
    keys = ["average_score", "first_chunk_score", "last_chunk_score", "num_chunks", "failed_chunks"]
    expected = [(c["call_id"], c["loaded_at"], *[brute.summary(c["summary"])[k] for k in keys]) for c in rows]
    got = P.batch_sentiment(spark, folder, slice_rows=slice_rows).repartition(3).collect()
    assert_same_rows([tuple(r) for r in got], expected)


def test_model_scorer_retries_and_falls_back(spark):
    # Defined inside the test so that it ships to Python workers by value.
    def flaky_model():
        """Made-up model for the test: fails on any chunk containing 'zz', and
        whole batches fail when they hold such a chunk."""

        def predict(chunks):
            if any("zz" in c for c in chunks):
                raise RuntimeError("inference failed")
            return [("POSITIVE", 0.75) for _ in chunks]

        return predict

    df = spark.createDataFrame([(1, "aa bb zz cc"), (2, "aa bb"), (3, None), (4, "   ")], "k int, t string")
    scored = S.score_texts(df, text="t", width=5, scorer=S.model_scorer(flaky_model, max_chunks=2)).orderBy("k")
    r = {x.k: x for x in scored.collect()}
    assert r[1].num_chunks == 2 and r[1].failed_chunks == 1
    assert r[1].average_score == pytest.approx((0.75 + 0.5) / 2)
    assert r[2].failed_chunks == 0 and r[2].average_score == 0.75
    assert r[3].num_chunks == 0 and r[4].num_chunks == 0


@pytest.mark.parametrize("scale", SCALES)
def test_classify_whole_text(spark, scale):
    import duckdb

    folder = table_folder(scale)
    cur = brute.current_calls(folder)
    sig = duckdb.sql(f"SELECT * FROM read_parquet('{folder}/sentiment_signals.parquet')").fetchall()
    best = {}
    for s in sig:
        _sid, cid, ver, label, score, err, at = s
        if err is None and label is not None:
            if cid not in best or (at, _sid) > (best[cid][0], best[cid][1]):
                best[cid] = (at, _sid, label, score, ver)
    expected = []
    for c in cur:
        b = best.get(c["call_id"])
        if b:
            expected.append((c["call_id"], b[2], b[3], b[4], False))
        else:
            expected.append((c["call_id"], None, brute.summary(c["summary"])["average_score"], None, True))
    assert_same_rows([tuple(r) for r in P.classify_whole_text(spark, folder).collect()], expected)
    agreement = defaultdict(int)
    for c in cur:
        b = best.get(c["call_id"])
        s = brute.summary(c["summary"])
        if b and s["num_chunks"]:
            agreement[(b[4], b[2], "POSITIVE" if s["signed_average_score"] >= 0 else "NEGATIVE")] += 1
    assert_same_rows([tuple(r) for r in SG.endpoint_vs_lexicon_agreement(spark, folder).collect()],
                     [(*k, v) for k, v in agreement.items()])


def test_model_cache_tells_factories_apart(spark):
    def make_factory(score):
        def factory():
            def predict(chunks):
                return [("POSITIVE", score) for _ in chunks]

            return predict

        return factory

    df = spark.createDataFrame([(1, "aa bb")], "k int, t string")
    a = S.score_texts(df, text="t", scorer=S.model_scorer(make_factory(0.6))).first().average_score
    b = S.score_texts(df, text="t", scorer=S.model_scorer(make_factory(0.9))).first().average_score
    assert (a, b) == (0.6, 0.9)


def test_lexicon_counts_whole_tokens_only(spark):
    from callscope.functions.lexicon import lexicon_predict_one, lexicon_prediction

    # Made-up chunks for the test: lexicon words inside longer words, split by
    # digits, accents and hyphens, in mixed case, and strong words repeated.
    chunks = ["The other THE thE", "the1the théthe", "fund und ünd", "de-de deder", "moron moronic idiot idiots",
              "STUPID", "", "le der el of", "x" * 101 + " the"]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(chunks)], "i int, c string")
    got = {r.i: r.p for r in df.select("i", lexicon_prediction(F.col("c")).alias("p")).collect()}
    for i, c in enumerate(chunks):
        label, score, failed = lexicon_predict_one(c)
        assert (got[i].label, got[i].failed) == (label, failed), c
        assert got[i].score == pytest.approx(score), c


def _turns(text):
    said = [line[len("Member:"):].strip(" ") for line in (text or "").split("\n") if line.startswith("Member:")]
    scores = [brute.summary(s) for s in said]
    return [s["signed_average_score"] for s in scores if s["num_chunks"]]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_member_turn_sentiment(spark, scale):
    folder = table_folder(scale)
    expected = []
    for c in brute.current_calls(folder):
        t = _turns(c["transcript"])
        own = (sum(t) / len(t), t[0], t[-1]) if t else (None, None, None)
        expected.append((c["call_id"], len(t), *own, brute.summary(c["summary"])["signed_average_score"]))
    assert_same_rows([tuple(r) for r in P.member_turn_sentiment(spark, folder).collect()], expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_negative_chunks_by_agent_and_hour(spark, scale):
    folder = table_folder(scale)
    groups = {}
    for c in brute.current_calls(folder):
        preds = brute.summary(c["summary"])["preds"]
        if c["agent_id"] is not None and c["call_ts"] is not None and preds:
            groups.setdefault((c["agent_id"], c["call_ts"].hour), []).append(preds)
    expected = []
    for key, calls in groups.items():
        labels = [p[0] for preds in calls for p in preds]
        bad = labels.count("NEGATIVE")
        expected.append((*key, len(calls), len(labels), bad, bad / len(labels)))
    assert_same_rows([tuple(r) for r in P.scored_chunk_negativity_by_agent_hour(spark, folder).collect()], expected)
