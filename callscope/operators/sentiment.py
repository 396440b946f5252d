"""Sentiment scoring of a text column.

A call's chunks and their predictions stay as arrays on the call's row, so the
whole scoring path (chunk, predict, summarise, attach) is a narrow map with no
shuffle; blank texts keep their row, and the same code serves streams.  The
one-row-per-chunk table is an explode of those arrays.

A *scorer* maps an ``array<string>`` chunk column to an
``array<struct<label string, score double, failed boolean>>`` column.  Two
kinds exist: the lexicon scorer (native column expressions, see
:mod:`callscope.functions.lexicon`) and :func:`model_scorer`, which wraps any
Python model behind a picklable factory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, StringType, StructField, StructType

from ..config import CHUNK_WIDTH, NEGATIVE, NEUTRAL, POSITIVE, SLICE_ROWS
from ..functions.chunking import chunk_column
from ..functions.lexicon import lexicon_scorer

CHUNKS = "chunks"
PREDICTIONS = "predictions"

PREDICTION = StructType(
    [
        StructField("label", StringType()),
        StructField("score", DoubleType()),
        StructField("failed", BooleanType()),
    ]
)


# ---------------------------------------------------------------- chunking
def with_chunks(df: DataFrame, text: str = "summary", width: int = CHUNK_WIDTH, out: str = CHUNKS) -> DataFrame:
    """Adds ``out``: the ordered chunks of ``text`` (empty for null or blank)."""
    return df.withColumn(out, chunk_column(text, width))


def chunk_rows(df: DataFrame, key: str = "call_id", text: str = "summary", width: int = CHUNK_WIDTH) -> DataFrame:
    """One row per chunk: key, ``chunk_idx`` from 0 and ``chunk``."""
    return with_chunks(df.select(key, text), text, width).select(
        key, F.posexplode(CHUNKS).alias("chunk_idx", "chunk")
    )


# ---------------------------------------------------------------- scoring
def with_predictions(df: DataFrame, scorer: Callable[[Column], Column] | None = None,
                     chunks: str = CHUNKS, out: str = PREDICTIONS) -> DataFrame:
    """Adds ``out``: one prediction per chunk, in chunk order."""
    scorer = scorer or lexicon_scorer()
    return df.withColumn(out, scorer(F.col(chunks)))


def signed_value(pred: Column) -> Column:
    """Direction-bearing score of one prediction: 2s-1, negated for NEGATIVE,
    0 for NEUTRAL (failed chunks)."""
    s = 2 * pred["score"] - 1
    return (
        F.when(pred["label"] == F.lit(POSITIVE), s)
        .when(pred["label"] == F.lit(NEGATIVE), -s)
        .otherwise(F.lit(0.0))
    )


def _mean(values: Column) -> Column:
    n = F.size(values)
    total = F.aggregate(values, F.lit(0.0), lambda a, x: a + x)
    return F.when(n > 0, total / n).otherwise(F.lit(0.0))


def summary_columns(preds: Column) -> dict[str, Column]:
    """Per-call summary of a prediction array.

    ``average_score`` is the unweighted mean (0.0 with no chunks; failed chunks
    count as 0.5); first and last chunk scores are null with no chunks.
    """
    scores = F.transform(preds, lambda p: p["score"])
    return {
        "average_score": _mean(scores),
        "first_chunk_score": F.try_element_at(scores, F.lit(1)),
        "last_chunk_score": F.try_element_at(scores, F.lit(-1)),
        "num_chunks": F.size(preds).cast("long"),
        "failed_chunks": F.size(F.filter(preds, lambda p: p["failed"])).cast("long"),
    }


def signed_columns(preds: Column) -> dict[str, Column]:
    signed = F.transform(preds, signed_value)
    return {
        "signed_average_score": _mean(signed),
        "signed_first_chunk_score": F.try_element_at(signed, F.lit(1)),
        "signed_last_chunk_score": F.try_element_at(signed, F.lit(-1)),
    }


def score_texts(df: DataFrame, text: str = "summary", width: int = CHUNK_WIDTH,
                scorer: Callable[[Column], Column] | None = None, signed: bool = True,
                keep_arrays: bool = False) -> DataFrame:
    """Adds the summary columns (and the signed ones) for ``text`` to each row.

    Existing columns of the same names are replaced.  Null texts score as
    blank: 0.0, null, null, 0 chunks.
    """
    scored = with_predictions(with_chunks(df, text, width), scorer)
    preds = F.col(PREDICTIONS)
    cols = summary_columns(preds)
    if signed:
        cols.update(signed_columns(preds))
    out = scored.withColumns(cols)
    return out if keep_arrays else out.drop(CHUNKS, PREDICTIONS)


def chunk_predictions(df: DataFrame, key: str = "call_id", text: str = "summary", width: int = CHUNK_WIDTH,
                      scorer: Callable[[Column], Column] | None = None) -> DataFrame:
    """One row per chunk with its prediction, signed value and the call's chunk count."""
    scored = with_predictions(with_chunks(df.select(key, text), text, width), scorer)
    return scored.select(
        key,
        F.size(PREDICTIONS).cast("long").alias("num_chunks"),
        F.posexplode(F.arrays_zip(F.col(CHUNKS).alias("chunk"), F.col(PREDICTIONS).alias("pred"))).alias(
            "chunk_idx", "z"
        ),
    ).select(
        key,
        "chunk_idx",
        F.col("z.chunk").alias("chunk"),
        F.col("z.pred.label").alias("label"),
        F.col("z.pred.score").alias("score"),
        F.col("z.pred.failed").alias("failed"),
        signed_value(F.col("z.pred")).alias("signed"),
        "num_chunks",
    )


def attach_scores(source: DataFrame, scores: DataFrame, key: str = "call_id",
                  columns: list[str] | None = None) -> DataFrame:
    """Left-join per-call score columns onto the source rows by ``key``.

    Every source row is kept; same-named columns are replaced; keys without a
    score row (no chunks) get 0.0, null, null, 0.
    """
    columns = columns or [c for c in scores.columns if c != key]
    base = source.drop(*[c for c in columns if c in source.columns])
    joined = base.join(scores.select(key, *columns), on=key, how="left")
    fills = {c: 0.0 for c in ("average_score", "signed_average_score") if c in columns}
    fills.update({c: 0 for c in ("num_chunks", "failed_chunks") if c in columns})
    return joined.fillna(fills)


# ---------------------------------------------------------------- turns
def scored_turns(calls: DataFrame, speaker: str = "Member:", key: str = "call_id", text: str = "summary",
                 transcript: str = "transcript", width: int = CHUNK_WIDTH, scorer=None) -> DataFrame:
    """The signed score of each of one speaker's turns (transcript lines that start with
    ``speaker``), numbered from 0, and of the call's summary as turn -1."""
    lines = F.filter(F.split(transcript, "\n"), lambda line: line.startswith(speaker))
    said = F.transform(lines, lambda line, i: F.struct(i.alias("turn"), F.trim(F.substr(line, F.lit(len(speaker) + 1))).alias("said")))
    own = F.array(F.struct(F.lit(-1).alias("turn"), F.col(text).alias("said")))
    turns = calls.select(key, F.inline(F.concat(own, F.coalesce(said, F.array()))))
    return score_texts(turns, "said", width, scorer).select(key, "turn", "num_chunks", "signed_average_score")


def turn_sentiment(calls: DataFrame, speaker: str = "Member:", key: str = "call_id", text: str = "summary",
                   transcript: str = "transcript", width: int = CHUNK_WIDTH, scorer=None) -> DataFrame:
    """Sentiment of one speaker's own turns beside that of the call's summary.

    Returns per call the number of turns with text, their mean signed score, that
    of the first and of the last (null without turns), and the summary's.  The
    summary goes along as turn -1, so each call is read, scored and grouped once.
    """
    scored = scored_turns(calls, speaker, key, text, transcript, width, scorer)
    score, counts = F.col("signed_average_score"), (F.col("turn") >= 0) & (F.col("num_chunks") > 0)
    turn = F.when(counts, F.col("turn"))
    return scored.groupBy(key).agg(
        F.count_if(counts).alias("turns"),
        F.avg(F.when(counts, score)).alias("mean_sentiment"),
        F.min_by(score, turn).alias("opening_sentiment"),
        F.max_by(score, turn).alias("closing_sentiment"),
        F.max(F.when(F.col("turn") == -1, score)).alias("summary_sentiment"),
    )


# ---------------------------------------------------------------- trajectory
def trajectory_columns(preds: Column) -> dict[str, Column]:
    """Per-chunk signed values, deltas and running means, as aligned arrays,
    plus per-call least-squares slope and closing-minus-opening."""
    signed = F.transform(preds, signed_value)
    prefix = F.aggregate(
        signed,
        F.struct(F.array().cast("array<double>").alias("acc"), F.lit(0.0).alias("s")),
        lambda st, x: F.struct(F.array_append(st["acc"], st["s"] + x).alias("acc"), (st["s"] + x).alias("s")),
    )["acc"]
    running = F.transform(prefix, lambda s, i: s / (i + 1))
    delta = F.transform(signed, lambda x, i: F.when(i > 0, x - signed[i - 1]))
    n = F.size(signed).cast("double")
    sx = F.aggregate(F.transform(signed, lambda x, i: i.cast("double")), F.lit(0.0), lambda a, v: a + v)
    sxx = F.aggregate(F.transform(signed, lambda x, i: (i * i).cast("double")), F.lit(0.0), lambda a, v: a + v)
    sy = F.aggregate(signed, F.lit(0.0), lambda a, v: a + v)
    sxy = F.aggregate(F.transform(signed, lambda x, i: x * i), F.lit(0.0), lambda a, v: a + v)
    denom = n * sxx - sx * sx
    slope = F.when(F.size(signed) > 1, (n * sxy - sx * sy) / denom)
    return {
        "signed_values": signed,
        "deltas": delta,
        "running_means": running,
        "slope": slope,
        "closing_minus_opening": F.try_element_at(signed, F.lit(-1)) - F.try_element_at(signed, F.lit(1)),
    }


def trajectory_chunks(df: DataFrame, key: str = "call_id", text: str = "summary", width: int = CHUNK_WIDTH,
                      scorer=None) -> DataFrame:
    """Per chunk: signed score, change from the previous chunk (null for the
    first) and running mean of signed scores up to and including it."""
    scored = with_predictions(with_chunks(df.select(key, text), text, width), scorer)
    t = trajectory_columns(F.col(PREDICTIONS))
    return scored.select(
        key,
        F.posexplode(F.arrays_zip(t["signed_values"].alias("signed"), t["deltas"].alias("delta"),
                                  t["running_means"].alias("running_mean"))).alias("chunk_idx", "z"),
    ).select(key, "chunk_idx", "z.signed", "z.delta", "z.running_mean")


def trajectory_calls(df: DataFrame, key: str = "call_id", text: str = "summary", width: int = CHUNK_WIDTH,
                     scorer=None) -> DataFrame:
    """Per call with chunks: chunk count, OLS slope of signed score on chunk
    index (null with one chunk) and closing minus opening signed score."""
    scored = with_predictions(with_chunks(df.select(key, text), text, width), scorer)
    t = trajectory_columns(F.col(PREDICTIONS))
    return scored.filter(F.size(PREDICTIONS) > 0).select(
        key,
        F.size(PREDICTIONS).cast("long").alias("num_chunks"),
        t["slope"].alias("slope"),
        t["closing_minus_opening"].alias("closing_minus_opening"),
    )


# ---------------------------------------------------------------- model scorer
_MODELS: dict[str, object] = {}


def _model(key: str, factory):
    # One model per Python worker process and factory, built on first use.
    if key not in _MODELS:
        _MODELS[key] = factory()
    return _MODELS[key]


def _factory_key(factory) -> str:
    """Identity of a factory by its pickled code and captured values, so two
    factories with the same name but different settings get their own models."""
    import hashlib

    from pyspark import cloudpickle

    return hashlib.sha1(cloudpickle.dumps(factory)).hexdigest()


def _neutral():
    return NEUTRAL, 0.5, True


def _predict_all(model, chunks: list[str], max_chunks: int) -> list[tuple[str, float, bool]]:
    out: list[tuple[str, float, bool]] = []
    for start in range(0, len(chunks), max_chunks):
        part = chunks[start:start + max_chunks]
        try:
            preds = [(str(lbl), float(s), False) for lbl, s in model(part)]
            if len(preds) != len(part):
                raise ValueError("model returned a wrong number of predictions")
        except Exception:
            # Retry one by one, so one bad chunk does not fail its neighbours.
            preds = []
            for c in part:
                try:
                    ((lbl, s),) = model([c])
                    preds.append((str(lbl), float(s), False))
                except Exception:
                    preds.append(_neutral())
        out.extend(preds)
    return out


def model_scorer(factory: Callable[[], Callable[[list[str]], list[tuple[str, float]]]],
                 max_chunks: int = 64, slice_rows: int = SLICE_ROWS) -> Callable[[Column], Column]:
    """A scorer backed by a Python model.

    ``factory()`` returns ``predict(list_of_chunks) -> [(label, score), ...]``;
    it is called once per Python worker.  Rows arrive in Arrow batches, are
    cut into slices of ``slice_rows``, and each slice's chunks are flattened
    and sent to the model in batches of at most ``max_chunks`` chunks, so long
    texts do not make oversized model calls.  A chunk whose inference fails is
    NEUTRAL, 0.5, failed.
    """
    out_type = StructType(
        [
            StructField("labels", ArrayType(StringType())),
            StructField("scores", ArrayType(DoubleType())),
            StructField("failed", ArrayType(BooleanType())),
        ]
    )

    key = _factory_key(factory)

    @F.pandas_udf(out_type)
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = _model(key, factory)
        for series in batches:
            labels, scores, failed = [], [], []
            for start in range(0, len(series), slice_rows):
                rows = [list(v) if v is not None else [] for v in series.iloc[start:start + slice_rows]]
                flat = [c for r in rows for c in r]
                preds = _predict_all(model, flat, max_chunks) if flat else []
                pos = 0
                for r in rows:
                    part = preds[pos:pos + len(r)]
                    pos += len(r)
                    labels.append([p[0] for p in part])
                    scores.append([p[1] for p in part])
                    failed.append([p[2] for p in part])
            yield pd.DataFrame({"labels": labels, "scores": scores, "failed": failed})

    def score(chunks: Column) -> Column:
        r = predict(chunks)
        return F.transform(
            F.arrays_zip(r["labels"].alias("label"), r["scores"].alias("score"), r["failed"].alias("failed")),
            lambda z: F.struct(z["label"].alias("label"), z["score"].alias("score"), z["failed"].alias("failed")),
        )

    return score


# ---------------------------------------------------------------- whole-text verdicts
def latest_successful_signals(signals: DataFrame) -> DataFrame:
    """Per call, the latest successful signal (error null, label not null);
    ties on ``scored_at`` go to the highest ``signal_id``."""
    from .current import latest_per_key

    ok = signals.filter(F.col("error").isNull() & F.col("label").isNotNull())
    return latest_per_key(ok.select("call_id", "signal_id", "scored_at", "label", "score", "model_version"),
                          "call_id", ("scored_at", "signal_id"))


def classify_whole_text(calls: DataFrame, signals: DataFrame, text: str = "summary", width: int = CHUNK_WIDTH,
                        scorer: Callable[[Column], Column] | None = None) -> DataFrame:
    """Per call: the hosted model's latest successful whole-text verdict, or,
    when no request succeeded, the chunked ``average_score`` with a null label
    and ``used_fallback`` true.  Only texts without a verdict are scored."""
    best = latest_successful_signals(signals).select(
        "call_id", F.col("label").alias("_label"), F.col("score").alias("_score"), "model_version"
    )
    found = F.col("_label").isNotNull()
    j = calls.select("call_id", text).join(best, "call_id", "left").withColumn(text, F.when(~found, F.col(text)))
    return score_texts(j, text, width, scorer, signed=False).select(
        "call_id",
        F.col("_label").alias("label"),
        F.when(found, F.col("_score")).otherwise(F.col("average_score")).alias("score"),
        "model_version",
        (~found).alias("used_fallback"),
    )


__all__ = [
    "attach_scores",
    "chunk_predictions",
    "chunk_rows",
    "classify_whole_text",
    "model_scorer",
    "score_texts",
    "summary_columns",
    "trajectory_calls",
    "trajectory_chunks",
    "turn_sentiment",
    "with_chunks",
    "with_predictions",
]
