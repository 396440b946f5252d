"""Anomaly jobs: features, the Isolation Forest and the flagged-call table.

Scored calls are materialised once (checkpoint to the shared checkpoint
folder) before fitting, because the fit reads them several times: statistics,
sampling, growing, scoring and the offset quantile.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import CONTAMINATION, FOREST_SAMPLE, FOREST_SEED, FOREST_TREES, NUMERIC_FEATURES
from ..operators import features as FE
from ..operators import iforest as IF
from ..session import checkpoint_root, scratch_path
from ..sources.tables import read_table, table_exists, write_table
from . import inputs
from .reports import normalized_text


# Columns the detector and its reports read; checkpoints keep only these, so
# the long texts are not copied.
DETECTOR_COLUMNS = ["call_id", "call_ts", "app_tag", "nps", "ncr", "average_score", "first_chunk_score",
                    "last_chunk_score", "num_chunks", "signed_average_score"]


def _scored(spark: SparkSession, folder: str, extra: list[Column] | None = None) -> DataFrame:
    """Scored current calls, materialised once in the checkpoint folder."""
    checkpoint_root(spark)
    scored = inputs.scored_current(spark, folder).select(*DETECTOR_COLUMNS, *(extra or []))
    return scored.checkpoint(eager=True)


# ------------------------------------------------------------------ features
def select_features(spark: SparkSession, folder: str) -> DataFrame:
    return FE.select_features(inputs.scored_current(spark, folder))


def _fitted(spark, folder):
    feats = FE.select_features(_scored(spark, folder))
    return feats, FE.fit_preprocessor(feats)


def impute_features(spark: SparkSession, folder: str) -> DataFrame:
    feats, pre = _fitted(spark, folder)
    return pre.impute(feats)


def scale_features(spark: SparkSession, folder: str) -> DataFrame:
    feats, pre = _fitted(spark, folder)
    return pre.scale(pre.impute(feats))


def encode_categories(spark: SparkSession, folder: str) -> DataFrame:
    feats, pre = _fitted(spark, folder)
    return pre.encode(pre.impute(feats))


def fit_preprocessor(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Fits the statistics and stores them as a table; returns the table."""
    _, pre = _fitted(spark, folder)
    out = out or scratch_path(spark, "preprocessor")
    write_table(pre.to_frame(spark), out, mode="overwrite")
    return read_table(spark, out)


SPLIT_TS = dt.datetime(2025, 5, 19)


def apply_preprocessor(spark: SparkSession, folder: str, split: dt.datetime = SPLIT_TS) -> DataFrame:
    """Fit on calls before ``split``, store, reload and apply unchanged to
    calls from ``split`` on."""
    scored = _scored(spark, folder)
    before = scored.filter(F.col("call_ts") < F.lit(split).cast("timestamp_ntz"))
    after = scored.filter(F.col("call_ts") >= F.lit(split).cast("timestamp_ntz"))
    pre = FE.fit_preprocessor(FE.select_features(before))
    stored = scratch_path(spark, "preprocessor")
    write_table(pre.to_frame(spark), stored, mode="overwrite")
    frozen = FE.Preprocessor.from_frame(read_table(spark, stored))
    return frozen.transform(FE.select_features(after)).select("call_id", "features")


# ------------------------------------------------------------------ forest
@dataclass
class AnomalyModel:
    """Everything needed to score new calls: frozen statistics, forest, offset."""

    preprocessor: FE.Preprocessor
    forest: IF.Forest
    offset: float
    contamination: float


def fit_detector(scored: DataFrame, contamination: float = CONTAMINATION, trees: int = FOREST_TREES,
                 sample_size: int = FOREST_SAMPLE, seed: int = FOREST_SEED):
    """Fit preprocessor and forest on scored calls and score them.

    Returns (rows with raw_score, anomaly_score and AnomalyFlag; model; nodes).
    The forest is fitted on and applied to the same rows, and the offset is the
    contamination quantile of their scores.
    """
    feats = FE.select_features(scored)
    pre = FE.fit_preprocessor(feats)
    # Compact features: scaled numbers plus the tag, so rows
    # do not grow with the tag vocabulary.
    vectors = feats.select("call_id", pre.numeric_vector().alias("num"), pre.indicator_tag().alias("cat")).checkpoint(
        eager=True
    )
    nodes, forest, _ = IF.fit_forest(vectors, "call_id", "num", trees, sample_size, seed, cat="cat")
    raw = IF.with_raw_scores(vectors, forest, "num", cat="cat").select("call_id", "raw_score").checkpoint(eager=True)
    offset = IF.score_offset(raw, contamination)
    forest.offset = offset
    model = AnomalyModel(pre, forest, offset, contamination)
    return IF.with_decision(raw, offset), model, nodes


def score_with_model(df: DataFrame, model: AnomalyModel) -> DataFrame:
    """Apply a frozen model to new scored rows (batch or stream): adds
    features, raw_score, anomaly_score and AnomalyFlag."""
    pre = model.preprocessor
    with_vec = df.withColumn("_num", pre.numeric_vector()).withColumn("_cat", pre.indicator_tag())
    scored = IF.with_raw_scores(with_vec, model.forest, "_num", cat="_cat").drop("_num", "_cat")
    return IF.with_decision(scored, model.offset)


def save_detector(model: AnomalyModel, nodes: DataFrame, path: str) -> None:
    """Store a fitted detector as three tables under ``path``: the preprocessor's
    statistics, the forest's nodes, and its sample size, offset and contamination."""
    spark = nodes.sparkSession
    write_table(model.preprocessor.to_frame(spark), f"{path}/preprocessor")
    write_table(nodes, f"{path}/nodes")
    settings = [(model.forest.sample_size, float(model.offset), float(model.contamination))]
    write_table(spark.createDataFrame(settings, "sample_size int, offset double, contamination double"), f"{path}/settings")


def load_detector(spark: SparkSession, path: str) -> AnomalyModel:
    """The detector stored at ``path``, with the scores it had when it was saved."""
    settings = read_table(spark, f"{path}/settings").first()
    forest = IF.collect_forest(read_table(spark, f"{path}/nodes"), settings["sample_size"])
    forest.offset = settings["offset"]
    statistics = FE.Preprocessor.from_frame(read_table(spark, f"{path}/preprocessor"))
    return AnomalyModel(statistics, forest, settings["offset"], settings["contamination"])


def version_path(store: str, version: int) -> str:
    """Where a store keeps one version of the detector."""
    return f"{store}/version_{version}"


def publish_detector(model: AnomalyModel, nodes: DataFrame, store: str, version: int, since: dt.datetime) -> None:
    """Add a version to a store of detectors, in force for calls loaded from ``since`` on.

    The version is listed last, so readers never see half of one.  Earlier versions stay.
    """
    save_detector(model, nodes, version_path(store, version))
    write_table(nodes.sparkSession.createDataFrame([(version, since)], "version int, since timestamp"), f"{store}/versions/{version}")


def detector_versions(spark: SparkSession, store: str) -> list[tuple[int, dt.datetime]]:
    """All published versions with the time from which each is in force, in that order."""
    if not table_exists(spark, f"{store}/versions"):
        return []
    found = spark.read.schema("version int, since timestamp").option("recursiveFileLookup", "true").parquet(f"{store}/versions")
    return [tuple(r) for r in found.orderBy("since", "version").collect()]


def flag_with_stored_detector(spark: SparkSession, folder: str, store: str | None = None,
                              split: dt.datetime = SPLIT_TS) -> DataFrame:
    """Fit on calls before ``split`` and store the detector at ``store``; then
    load it from there and flag the calls from ``split`` on, without a refit."""
    store = store or scratch_path(spark, "detector")
    scored = inputs.scored_current(spark, folder).select(*DETECTOR_COLUMNS)
    split_ts = F.lit(split).cast("timestamp_ntz")
    _, model, nodes = fit_detector(scored.filter(F.col("call_ts") < split_ts).checkpoint(eager=True))
    save_detector(model, nodes, store)
    newer = scored.filter(F.col("call_ts") >= split_ts)
    return score_with_model(newer, load_detector(spark, store)).select("call_id", "anomaly_score", "AnomalyFlag")


def _features(spark, folder):
    """Compact feature rows (call_id, num, cat)."""
    scored = _scored(spark, folder)
    feats = FE.select_features(scored)
    pre = FE.fit_preprocessor(feats)
    rows = feats.select("call_id", pre.numeric_vector().alias("num"), pre.indicator_tag().alias("cat"))
    return rows.checkpoint(eager=True)


def iforest_training_sample(spark: SparkSession, folder: str) -> DataFrame:
    rows = _features(spark, folder)
    return IF.training_sample(rows, "call_id")


def iforest_fit(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Fits the forest and stores its nodes as a table; returns the table."""
    rows = _features(spark, folder)
    nodes, _, _ = IF.fit_forest(rows, "call_id", "num", cat="cat")
    out = out or scratch_path(spark, "forest")
    write_table(nodes, out, mode="overwrite")
    return read_table(spark, out)


def iforest_score(spark: SparkSession, folder: str) -> DataFrame:
    flagged, _, _ = fit_detector(_scored(spark, folder))
    return flagged.select("call_id", "raw_score", "anomaly_score")


def anomaly_flag(spark: SparkSession, folder: str) -> DataFrame:
    flagged, _, _ = fit_detector(_scored(spark, folder))
    return flagged.select("call_id", "anomaly_score", "AnomalyFlag")


SWEEP = (0.005, 0.01, 0.02, 0.05)


def contamination_sweep(spark: SparkSession, folder: str, levels=SWEEP) -> DataFrame:
    """One fitted forest, several contamination levels: every call that any of
    them flags, with the lowest level that does, that level's offset, and how
    many calls the level flags in all (``flagged``)."""
    scored, _, _ = fit_detector(_scored(spark, folder))
    rows = IF.exact_quantiles(scored, [], "raw_score", sorted(levels)).collect()
    cuts = sorted((float(r["prob"]), float(r["quantile"])) for r in rows)
    if not cuts:
        cuts = [(float(level), 0.0) for level in sorted(levels)]
    counts = scored.agg(*[F.count_if(F.col("raw_score") < F.lit(cut)) for _, cut in cuts]).first()
    flags = [
        F.when(F.col("raw_score") < F.lit(cut), F.struct(F.lit(level).alias("contamination"), F.lit(cut).alias("offset"), F.lit(n).cast("long").alias("flagged")))
        for (level, cut), n in zip(cuts, counts)
    ]
    return scored.select("call_id", "raw_score", F.coalesce(*flags).alias("lowest")).filter("lowest is not null").select(
        "call_id", "raw_score", "lowest.*"
    )


INCIDENT_START = dt.datetime(2025, 5, 19, 10, 0)
INCIDENT_END = dt.datetime(2025, 5, 19, 14, 0)
INCIDENT_PHRASES = ["private hospital", "infusion therapy", "gap payment"]


def planted_incident_recall(spark: SparkSession, folder: str) -> DataFrame:
    """How strongly forest flags concentrate in the incident: per segment
    (incident calls, other calls in the incident window, calls outside it),
    calls, flagged calls, flag rate and lift over the overall rate."""
    text = normalized_text("summary")
    mentions = F.lit(False)
    for p in INCIDENT_PHRASES:
        mentions = mentions | F.coalesce(text.contains(p), F.lit(False))
    in_window = (F.col("call_ts") >= F.lit(INCIDENT_START).cast("timestamp_ntz")) & (
        F.col("call_ts") < F.lit(INCIDENT_END).cast("timestamp_ntz")
    )
    seg = (
        F.when(in_window & mentions, F.lit("incident"))
        .when(in_window, F.lit("incident_window_other"))
        .otherwise(F.lit("outside"))
    )
    scored = _scored(spark, folder, extra=[seg.alias("segment")])
    flagged, _, _ = fit_detector(scored)
    j = scored.select("call_id", "segment").join(flagged.select("call_id", "AnomalyFlag"), "call_id")
    per = j.groupBy("segment").agg(
        F.count(F.lit(1)).alias("calls"), F.sum("AnomalyFlag").cast("long").alias("flagged")
    )
    tot = j.agg(F.count(F.lit(1)).alias("n"), F.sum("AnomalyFlag").alias("f")).first()
    overall = (tot["f"] or 0) / tot["n"] if tot["n"] else None
    return per.select(
        "segment",
        "calls",
        "flagged",
        (F.col("flagged") / F.col("calls")).alias("flag_rate"),
        (F.col("flagged") / F.col("calls") / F.lit(overall) if overall else F.lit(None).cast("double")).alias("lift"),
    )


def flag_all(scored: DataFrame) -> tuple[DataFrame, AnomalyModel]:
    """Fit a detector at 1% contamination on scored calls and flag each of them.

    The calls are written once with their scores, so each text is scored once;
    the fit reads the narrow columns of that table.
    """
    spark = scored.sparkSession
    place = scratch_path(spark, "scored_calls")
    write_table(scored, place)
    table = read_table(spark, place)
    _, model, _ = fit_detector(table.select(*DETECTOR_COLUMNS))
    return score_with_model(table, model).drop("raw_score"), model


def flag_anomalous_calls(spark: SparkSession, folder: str, out: str | None = None, scorer=None) -> DataFrame:
    """Whole anomaly job: score current calls, fit at 1% contamination, flag
    and score every call, write the flagged table and return it."""
    table, _ = flag_all(inputs.scored_current(spark, folder, scorer))
    out = out or scratch_path(spark, "flagged_calls")
    write_table(table, out, mode="overwrite")
    return read_table(spark, out)


#: Detector inputs in the order that breaks ties of equal shares.
DETECTOR_INPUTS = ["app_tag", *NUMERIC_FEATURES]


def explain_scores(scored: DataFrame, model: AnomalyModel) -> DataFrame:
    """How much each detector input adds to a call's ``anomaly_score``.

    One row per call and input: ``share`` (negative makes the call more
    anomalous), ``rank_no`` from the most anomalous input on, the ``baseline``
    that all calls share, and the ``anomaly_score``, which is the baseline plus
    all shares.
    """
    pre, forest = model.preprocessor, model.forest
    rows = scored.select("call_id", "anomaly_score", pre.numeric_vector().alias("_num"), pre.indicator_tag().alias("_cat"))
    baseline = forest.shares(np.zeros((1, len(pre.numeric))), np.array([-1]))[0] - model.offset
    place = {name: i for i, name in enumerate(pre.numeric)} | {"app_tag": len(pre.numeric)}
    credits = F.array(
        *[F.struct(F.col("shares")[place[c]].alias("share"), F.lit(i).alias("i"), F.lit(c).alias("input")) for i, c in enumerate(DETECTOR_INPUTS)]
    )
    ranked = IF.with_score_shares(rows, forest, "_num", "_cat").select("call_id", "anomaly_score", F.posexplode(F.array_sort(credits)).alias("at", "x"))
    return ranked.select(
        "call_id", "x.input", "x.share", (F.col("at") + 1).alias("rank_no"), F.lit(float(baseline)).alias("baseline"), "anomaly_score"
    )


def explain_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Say why each flagged call is anomalous: the share of every detector input in its score."""
    flagged, model = flag_all(inputs.scored_current(spark, folder))
    return explain_scores(flagged.filter("AnomalyFlag = 1"), model)


def _forest_flagged(spark: SparkSession, folder: str) -> DataFrame:
    scored = _scored(spark, folder)
    flagged, _, _ = fit_detector(scored)
    return scored.join(flagged.select("call_id", "anomaly_score", "AnomalyFlag"), "call_id")


def forest_anomaly_vs_rest(spark: SparkSession, folder: str) -> DataFrame:
    """The anomaly-versus-rest box statistics with the forest's own flag
    (``AnomalyFlag``) instead of the rule-based stand-in."""
    from .reports import anomaly_vs_rest_of

    return anomaly_vs_rest_of(_forest_flagged(spark, folder), flag="AnomalyFlag")


def forest_vs_rule_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-tab of the forest's flag against the rule flag (both survey
    answers at most 2) per call topic: what the forest adds to the rule."""
    j = _forest_flagged(spark, folder).withColumn("rule_flag", inputs.stand_in_flag())
    return j.groupBy("app_tag", F.col("AnomalyFlag").alias("forest_flag"), "rule_flag").agg(
        F.count(F.lit(1)).alias("calls"), F.avg("anomaly_score").alias("mean_anomaly_score")
    )
