"""Sentiment jobs over the current calls.

All of them chunk and score on the call's own row, so none shuffles except
where it groups (topic summary) or dedupes (current calls).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..config import CHUNK_WIDTH, NEGATIVE, SLICE_ROWS
from ..functions.lexicon import lexicon_predict_one, lexicon_scorer
from ..operators import sentiment as S
from ..operators.quality import require_columns
from ..session import scratch_path
from ..sources.tables import read_table, write_table
from . import inputs

log = logging.getLogger(__name__)

SUMMARY_OUT = ["call_id", "average_score", "first_chunk_score", "last_chunk_score", "num_chunks", "failed_chunks"]


def chunk_text(spark: SparkSession, folder: str) -> DataFrame:
    """One row per chunk of each current call's summary."""
    return S.chunk_rows(inputs.current(spark, folder))


def classify_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Lexicon label and confidence per chunk (no failure injection)."""
    return S.chunk_predictions(inputs.current(spark, folder), scorer=lexicon_scorer(inject_failures=False)).select(
        "call_id", "chunk_idx", "label", "score"
    )


def classify_with_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Label and confidence per chunk; chunks whose inference fails are NEUTRAL 0.5."""
    return S.chunk_predictions(inputs.current(spark, folder)).select(
        "call_id", "chunk_idx", "label", "score", "failed"
    )


def summarize_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Per current call: mean, first and last chunk score, chunk and failure counts."""
    return S.score_texts(inputs.current(spark, folder), signed=False).select(*SUMMARY_OUT)


def signed_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per current call: mean, first and last signed chunk score."""
    scored = S.with_predictions(S.with_chunks(inputs.current(spark, folder).select("call_id", "summary")))
    return scored.select("call_id", *[c.alias(n) for n, c in S.signed_columns(F.col(S.PREDICTIONS)).items()])


def attach_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Current calls with the four score columns attached (replacing any of
    the same name).  Scores are computed on the call's own row, so no join."""
    out = S.score_texts(inputs.current(spark, folder), signed=False)
    return out.select("call_id", "app_tag", "average_score", "first_chunk_score", "last_chunk_score", "num_chunks")


def _python_lexicon_model():
    """Factory of a Python model with the lexicon's rule, for the model path."""

    def predict(chunks: list[str]) -> list[tuple[str, float]]:
        out = []
        for c in chunks:
            label, score, failed = lexicon_predict_one(c)
            if failed:
                raise RuntimeError("inference failed")
            out.append((label, score))
        return out

    return predict


def batch_sentiment(spark: SparkSession, folder: str, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Every delivered row, duplicates included, scored through the model
    adapter in slices of ``slice_rows``; one result per input row."""
    rows = inputs.calls(spark, folder).select("call_id", "loaded_at", "summary")
    scorer = S.model_scorer(_python_lexicon_model, slice_rows=slice_rows)
    return S.score_texts(rows, scorer=scorer, signed=False).select(
        "call_id", "loaded_at", "average_score", "first_chunk_score", "last_chunk_score", "num_chunks",
        "failed_chunks",
    )


def topic_sentiment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, opening and closing score by call topic, with call, chunk and
    negative-chunk counts.  Partial aggregation runs before the shuffle."""
    scored = S.with_predictions(S.with_chunks(inputs.current(spark, folder).select("call_id", "app_tag", "summary")))
    preds = F.col(S.PREDICTIONS)
    per_call = scored.select(
        "app_tag",
        *[c.alias(n) for n, c in S.summary_columns(preds).items() if n != "failed_chunks"],
        F.size(F.filter(preds, lambda p: p["label"] == F.lit(NEGATIVE))).alias("neg"),
    )
    return per_call.groupBy("app_tag").agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum("num_chunks").cast("long").alias("chunks"),
        F.sum("neg").cast("long").alias("negative_chunks"),
        F.avg("average_score").alias("mean_average_score"),
        F.avg("first_chunk_score").alias("mean_first_chunk_score"),
        F.avg("last_chunk_score").alias("mean_last_chunk_score"),
    )


def chunk_score_table(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Writes (overwrites) one row per scored chunk for drill-down; returns the table."""
    out = out or scratch_path(spark, "chunk_scores")
    write_table(S.chunk_predictions(inputs.current(spark, folder)), out, mode="overwrite")
    return read_table(spark, out)


def sentiment_trajectory_chunks(spark: SparkSession, folder: str) -> DataFrame:
    return S.trajectory_chunks(inputs.current(spark, folder))


def sentiment_trajectory_calls(spark: SparkSession, folder: str) -> DataFrame:
    return S.trajectory_calls(inputs.current(spark, folder))


def classify_whole_text(spark: SparkSession, folder: str) -> DataFrame:
    """Hosted-model verdict per current call, falling back to the chunked score."""
    return S.classify_whole_text(inputs.current(spark, folder), inputs.signals(spark, folder))


def member_turn_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Sentiment of the member's own turns per current call: overall, opening
    and closing, beside the summary's."""
    return S.turn_sentiment(inputs.current(spark, folder), "Member:").withColumnsRenamed(
        {"turns": "member_turns", "mean_sentiment": "member_sentiment"}
    )


def scored_chunk_negativity_by_agent_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Share of negative chunks per agent and hour of the day, for coaching rosters."""
    known = inputs.current(spark, folder).filter(F.col("agent_id").isNotNull() & F.col("call_ts").isNotNull())
    scored = S.with_predictions(S.with_chunks(known.select("agent_id", "call_ts", "summary")))
    per_call = scored.select(
        "agent_id", F.hour("call_ts").alias("hour_of_day"), F.size(S.PREDICTIONS).cast("long").alias("n"),
        F.size(F.filter(S.PREDICTIONS, lambda p: p["label"] == F.lit(NEGATIVE))).cast("long").alias("negative"),
    )
    return (
        per_call.filter("n > 0").groupBy("agent_id", "hour_of_day")
        .agg(F.count(F.lit(1)).alias("calls"), F.sum("n").alias("chunks"), F.sum("negative").alias("negative_chunks"))
        .withColumn("negative_share", F.col("negative_chunks") / F.col("chunks"))
    )


SCORED_TABLE_COLUMNS = [
    "call_id", "delivery_id", "loaded_at", "call_ts", "member_number", "agent_id", "theme", "app_tag", "nps",
    "ncr", "fcr", "duration_sec", "summary", "transcript", "average_score", "first_chunk_score",
    "last_chunk_score", "num_chunks", "failed_chunks", "signed_average_score",
]


def score_to_table(source: DataFrame, out: str, text: str = "summary", key: str = "call_id",
                   width: int = CHUNK_WIDTH, scorer=None) -> DataFrame:
    """The whole scoring job on a frame of current calls: check the input
    columns, score, check the score columns, overwrite the target (schema
    included) and report null texts counted during the write.  Returns the
    written table."""
    spark = source.sparkSession
    require_columns(source, [key, text])
    # Null texts are counted while the rows are written, not in a pass of their own.
    audit = Observation("null_text_audit")
    observed = source.observe(
        audit, F.count(F.lit(1)).alias("rows"), F.count_if(F.col(text).isNull()).alias("null_texts")
    )
    scored = inputs.score_calls(observed, width=width, scorer=scorer, text=text)
    require_columns(scored, inputs.SCORED_EXTRA)
    write_table(scored, out, mode="overwrite")
    counts = audit.get
    if counts.get("null_texts"):
        log.warning("%d of %d rows have a null %s; they were scored as blank", counts["null_texts"],
                    counts["rows"], text)
    return read_table(spark, out)


def score_table(spark: SparkSession, source: str, target: str, text: str = "summary", key: str = "call_id",
                width: int = CHUNK_WIDTH, scorer=None) -> DataFrame:
    """The scoring job between two tables, each a folder or a catalog name
    (optionally schema-qualified).  The target is overwritten; it may be the
    source itself."""
    return score_to_table(read_table(spark, source), target, text=text, key=key, width=width, scorer=scorer)


class NullTexts(ValueError):
    """A strict scoring run was given texts that are null."""

    def __init__(self, nulls: int, what: str):
        super().__init__(f"{what} has {nulls} null texts; nothing was written")
        self.nulls = nulls


def score_delivery(calls: DataFrame, delivery_id: int, out: str, text: str = "summary", scorer=None) -> None:
    """Score one delivered file, all or nothing: raises :class:`NullTexts`
    before the write if any text is null.  A repeated run replaces its rows."""
    rows = calls.filter(F.col("delivery_id") == delivery_id)
    nulls = rows.filter(F.col(text).isNull()).count()
    if nulls:
        raise NullTexts(nulls, f"delivery {delivery_id}")
    _write_deliveries(rows, out, text, scorer)


def _write_deliveries(rows: DataFrame, out: str, text: str, scorer) -> None:
    scored = S.score_texts(rows, text, scorer=scorer, signed=False).select(
        "call_id", "delivery_id", "loaded_at", "average_score", "first_chunk_score", "last_chunk_score", "num_chunks"
    )
    scored.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("delivery_id").parquet(out)


def strict_delivery_scoring(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Score every delivered file so that none is half scored.

    Files without a null summary are scored in one write.  Each of the others
    gets a run of its own, which fails; ``<out>/failed`` lists them with their
    null summaries.  Returns the scored table, ``<out>/scored``.
    """
    out = out or scratch_path(spark, "strict_scores")
    calls = inputs.calls(spark, folder).select("call_id", "delivery_id", "loaded_at", "summary")
    bad = calls.filter(F.col("summary").isNull()).select("delivery_id").distinct()
    _write_deliveries(calls.join(bad, "delivery_id", "left_anti"), f"{out}/scored", "summary", None)
    failed = []
    for row in bad.orderBy("delivery_id").toLocalIterator():  # one row per failing file
        try:
            score_delivery(calls, row["delivery_id"], f"{out}/scored")
        except NullTexts as error:
            log.warning("%s", error)
            failed.append((row["delivery_id"], error.nulls))
    write_table(spark.createDataFrame(failed, "delivery_id long, null_summaries long"), f"{out}/failed")
    schema = "call_id long, loaded_at timestamp, average_score double, first_chunk_score double, last_chunk_score double, num_chunks long, delivery_id long"
    return spark.read.schema(schema).parquet(f"{out}/scored").select(
        "call_id", "delivery_id", "loaded_at", "average_score", "first_chunk_score", "last_chunk_score", "num_chunks"
    )


def score_calls_to_table(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    out = out or scratch_path(spark, "scored_calls")
    return score_to_table(inputs.current(spark, folder), out).select(*SCORED_TABLE_COLUMNS)


def chunk_count_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Calls and total summary length per chunk count."""
    cur = S.with_chunks(inputs.current(spark, folder).select("summary"))
    return (
        cur.select(
            F.size(S.CHUNKS).cast("long").alias("num_chunks"),
            F.coalesce(F.length("summary"), F.lit(0)).cast("long").alias("chars"),
        )
        .groupBy("num_chunks")
        .agg(F.count(F.lit(1)).alias("calls"), F.sum("chars").cast("long").alias("chars"))
    )


INCREMENTAL_COLUMNS = ["call_id", "loaded_at", "average_score", "first_chunk_score", "last_chunk_score",
                       "num_chunks", "failed_chunks", "signed_average_score"]


def rescore_changed(calls: DataFrame, scored_path: str, width: int = CHUNK_WIDTH, scorer=None) -> int:
    """One incremental run: score only current calls that are new or have a
    later ``loaded_at`` than their stored row, and upsert them by call_id.

    Runs are idempotent, so a run repeated after a failure leaves the same
    table.  Returns the number of calls scored.
    """
    from ..operators.current import current_calls, read_keyed, upsert_latest
    from ..sources.tables import table_exists

    spark = calls.sparkSession
    cur = current_calls(calls)
    if table_exists(spark, scored_path):
        stored = read_keyed(spark, scored_path).select("call_id", F.col("loaded_at").alias("_stored_at"))
        todo = cur.join(stored, "call_id", "left").filter(
            F.col("_stored_at").isNull() | (F.col("loaded_at") > F.col("_stored_at"))
        ).drop("_stored_at")
    else:
        todo = cur
    n = todo.count()  # reads ids and load times only
    if n:
        upsert_latest(todo, scored_path, complete=lambda rows: inputs.score_calls(rows, width=width, scorer=scorer))
    return n


def incremental_rescore(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    from ..operators.current import read_keyed

    out = out or scratch_path(spark, "scored_incremental")
    early, late = inputs.halves(inputs.calls(spark, folder))
    for delivered in (early, early.unionByName(late)):
        rescore_changed(delivered, out)
    return read_keyed(spark, out).select(*INCREMENTAL_COLUMNS)
