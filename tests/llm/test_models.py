"""What the models learn from, where they run, and how documents are drawn, on made-up texts."""

from __future__ import annotations

import os
import subprocess
import sys

import numpy as np
import pytest
from pyspark.sql import functions as F

from callscope.llm import language, mixture, toxicity
from callscope.llm.tables import labelled_sample
from test_operators import prose

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from callscope.session import build_session
from callscope.llm import language, quality, toxicity
from pyspark.sql import functions as F

spark = build_session("local[2]")
docs = spark.range(40).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, "abc cab bca").otherwise("xyz zyx").alias("text"), F.when(F.col("id") % 2 == 0, "xa").otherwise("xb").alias("lang"))
labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"), (F.col("doc_id") % 2).cast("int").alias("toxic"))


def has_package(batches):
    import importlib.util

    for batch in batches:
        yield batch.assign(id=int(importlib.util.find_spec("callscope") is not None))


assert spark.range(4).mapInPandas(has_package, "id long").agg(F.sum("id")).first()[0] == 0
free = F.lit(True)
quality.score_quality(docs, quality.fit_quality(docs, labels, free)).collect()
toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels, free)).collect()
language.predict_language(docs, language.fit_language(docs, free)).collect()
print("all models ran")
"""


def test_models_run_on_workers_without_the_package(tmp_path):
    (tmp_path / "job.py").write_text(SCRIPT)
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, str(tmp_path / "job.py"), ROOT], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=300)
    assert "all models ran" in done.stdout, done.stderr[-2000:]


def test_rare_labels_are_in_the_sample_and_texts_are_whole(spark):
    rows = [(i, prose(i, 30), "rare" if i % 1000 == 3 else "common") for i in range(6000)] + [(9000, prose(1, 5000), "common"), (None, "x", "rare"), (9001, "y", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    sample = labelled_sample(docs, docs, "text", "doc_id", "lang", 200, F.lit(True)).collect()
    count = {k: sum(r._label == k for r in sample) for k in ("rare", "common")}
    assert count["rare"] == 6 and 190 <= count["common"] <= 200
    assert all(r._text == rows[r._id if r._id < 6000 else 6000][1] for r in sample)
    stands_for = {k: sum(r._weight for r in sample if r._label == k) for k in count}
    assert stands_for == pytest.approx({"rare": 6, "common": 5995})
    short = labelled_sample(docs, docs, "text", "doc_id", "lang", 200, F.lit(True), chars=5000).collect()
    assert 3000 < sum(len(r._text) for r in short) <= 5000
    assert sum(r._label == "rare" for r in short) == 6


def test_a_language_of_six_texts_is_learned(spark):
    rows = [(i, prose(i, 12, "mnopq" if i % 1000 == 3 else "abcde"), "xb" if i % 1000 == 3 else "xa") for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_language(docs, F.lit(True), rows=300)
    new = spark.createDataFrame([(1, prose(7001, 30, "mnopq")), (2, prose(7002, 30, "abcde"))], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in language.predict_language(new, model).collect()} == {1: "xb", 2: "xa"}


def test_words_of_long_texts_keep_their_context():
    """Cutting a text into stretches changes no word's probabilities."""
    import pyarrow as pa

    texts = [prose(i, 700, "abcde" if i % 2 else "bcdef") for i in range(8)]
    model = language.fit_chains(texts, ["xa", "xb"] * 4)
    column = pa.array([prose(50, 300, "abcde") + " " + prose(51, 900, "bcdef"), "", prose(52, 192, "abcde"), prose(53, 193, "abcde")])
    cut, bounds = model.word_probabilities(column)
    core, language.CORE = language.CORE, 10_000
    try:
        whole, _ = model.word_probabilities(column)
    finally:
        language.CORE = core
    assert np.diff(bounds).tolist() == [1200, 0, 192, 193]
    assert np.abs(cut - whole).max() < 1e-3


def test_several_weak_passages_count_as_one_strong_one():
    none = np.zeros(1)
    model = toxicity.ToxicityModel(none, none, none, none, none, 0.1, spread=1.5, center=0.5)
    one, many = model.surprise([[5.0], [5.0] * 6], np.array([20, 20]))
    assert many > one
    weak = model.surprise([[2.0], [2.0, 0.1, 0.1]], np.array([20, 20]))
    assert weak[0] == weak[1]
    assert np.isfinite(model.surprise([[], [1.0]], np.array([0, 1]))).all()


def test_longer_documents_are_likelier_to_be_taken(spark):
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("w "), F.element_at(F.array(*map(F.lit, (3, 8, 14, 60))), (F.col("id") % 4 + 1).cast("int"))).alias("text"),
        F.when(F.col("id") < 9000, "a").otherwise("b").alias("source"),
    )
    rows = mixture.mix_sources(docs).groupBy("source", "size").agg(F.avg("chance").alias("chance"), F.avg("copies").alias("copies"), F.count("*").alias("n")).collect()
    assert len({round(r.chance, 6) for r in rows if r.source == "a"}) == 3
    for r in rows:
        extra = r.copies - (r.source == "b")
        assert abs(extra - r.chance) < 5 * np.sqrt(r.chance * (1 - r.chance) / r.n)


def test_equal_rows_without_ids_still_meet_the_targets(spark):
    docs = spark.range(30_000).select(F.lit(None).cast("long").alias("doc_id"), F.lit("a b c").alias("text"), F.when(F.col("id") < 9000, "a").otherwise("b").alias("source"))
    docs = docs.withColumns({c: F.lit("x") for c in ("order", "left", "s", "d")})
    for r in mixture.mix_sources(docs).groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect():
        assert abs(r.taken - r.target) < 0.001 * r.target


def test_the_pipeline_keeps_the_same_documents_wherever_the_files_lie(spark, tmp_path):
    import corpus_pipeline

    rows = [(i // 2, prose(i % 150, 30 + i % 7), "aa", f"s{i % 3}") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumns({"_copies": F.lit(1), "copies": F.lit(2), "taken": F.lit(3)})
    kept = []
    for name, parts in (("one", 1), ("other", 5)):
        docs.repartition(parts).write.parquet(str(tmp_path / name))
        now = spark.read.parquet(str(tmp_path / name))
        for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies, corpus_pipeline.mix):
            out = str(tmp_path / f"{name}-{stage.__name__}")
            stage(spark, now, "").write.parquet(out)
            now = spark.read.parquet(out)
            assert now.columns == docs.columns
        kept.append(sorted(map(tuple, now.collect())))
    assert kept[0] == kept[1] and len(kept[0]) > 50


def test_the_pipeline_stages_take_an_empty_table(spark, tmp_path):
    import corpus_pipeline

    spark.createDataFrame([], "doc_id long, text string, lang string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
