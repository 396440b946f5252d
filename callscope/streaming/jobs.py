"""Streaming jobs: raw ingest, row scoring, first-arrival dedup, alerts, and
hourly views kept current under re-deliveries.

Jobs where a newer row of a call replaces the older one keep what each call's
current version adds to the counts in a table keyed by call_id.  Each micro-batch
is reduced to one row per call, joined with that table, and written as changes:
what the new versions add less what the versions they replace had added.  The
view is the sum of all changes, so late rows are counted whenever they arrive.
Every batch is written under its own number, so a restart never double counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import NEGATIVE
from ..operators.current import latest_per_key
from ..operators.sentiment import score_texts
from ..plans.inputs import stand_in_flag
from ..plans.reports import hour_of, normal_tag
from ..sources.schemas import CALL_COLUMNS
from .batches import BatchTable, with_keys_of
from .sources import delivered_calls, run_available


# ------------------------------------------------------------------ raw ingest
def ingest_deliveries(spark: SparkSession, landing: str, manifest: DataFrame, raw: str, checkpoint: str,
                      files_per_trigger: int | None = None) -> DataFrame:
    """Append every landed row once to the raw table at ``raw``, with
    ``ingest_file`` from the delivery manifest (null if the delivery is not
    in it).  Nothing is deduplicated or cleaned.  Returns the raw table."""
    files = manifest.select("delivery_id", F.col("file_name").alias("ingest_file"))
    stream = delivered_calls(spark, landing, files_per_trigger).join(files, "delivery_id", "left")
    ordered = stream.select(*CALL_COLUMNS, "ingest_file")
    run_available(ordered.writeStream.format("parquet").option("path", raw).outputMode("append"), checkpoint)
    return spark.read.parquet(raw)


# ------------------------------------------------------------------ row scoring
def score_stream(spark: SparkSession, landing: str, out: str, checkpoint: str,
                 files_per_trigger: int | None = None, scorer=None) -> DataFrame:
    """Score each arriving row alone (no state) and append it with its
    sentiment columns to the table at ``out``.  Returns the table."""
    rows = delivered_calls(spark, landing, files_per_trigger).select("call_id", "delivery_id", "loaded_at", "summary")
    scored = score_texts(rows, scorer=scorer, signed=True).select(
        "call_id", "delivery_id", "loaded_at", "average_score", "first_chunk_score", "last_chunk_score",
        "num_chunks", "failed_chunks", "signed_average_score",
    )
    run_available(scored.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint)
    return spark.read.parquet(out)


# ------------------------------------------------------------------ first arrival
DEDUP_COLUMNS = ["call_id", "delivery_id", "loaded_at", "call_ts", "agent_id", "nps", "ncr"]
DEDUP_SCHEMA = "call_id long, delivery_id long, loaded_at timestamp, call_ts timestamp_ntz, agent_id string, nps int, ncr int"


def first_arrivals(spark: SparkSession, out: str) -> BatchTable:
    """The table of calls passed on so far."""
    return BatchTable(spark, out, DEDUP_SCHEMA)


def dedup_stream(spark: SparkSession, landing: str, out: str, checkpoint: str,
                 files_per_trigger: int | None = None) -> DataFrame:
    """Pass each call on once, at its first arrival (earliest loaded_at in
    its first batch, ties to the smaller delivery_id).

    The calls already passed on are those in the output, so nothing else needs
    to survive a restart.
    """
    table = first_arrivals(spark, out)

    def write(batch: DataFrame, batch_id: int) -> None:
        seen = with_keys_of(table.rows(before=batch_id), batch, "call_id").select("call_id")
        table.write(latest_per_key(batch, "call_id", earliest=True).join(seen, "call_id", "left_anti").select(*DEDUP_COLUMNS), batch_id)

    rows = delivered_calls(spark, landing, files_per_trigger).select(*DEDUP_COLUMNS)
    run_available(rows.writeStream.foreachBatch(write), checkpoint)
    return table.rows()


# ------------------------------------------------------------------ current-version deltas
CONTRIBUTION = ["hour", "grp", "flag", "scored", "signed"]
DELTA_SCHEMA = "hour timestamp_ntz, grp string, flag int, calls long, scored long, signed double"
VERSION_SCHEMA = (
    "call_id long, loaded_at timestamp, delivery_id long, hour timestamp_ntz, grp string, flag int, scored long, "
    "signed double, replaced struct<hour:timestamp_ntz,grp:string,flag:int,scored:long,signed:double>"
)


def _sum(d: DataFrame) -> DataFrame:
    return d.groupBy("hour", "grp", "flag").agg(
        F.sum("calls").alias("calls"), F.sum("scored").alias("scored"), F.sum("signed").alias("signed")
    )


def delta_table(spark: SparkSession, out: str) -> BatchTable:
    """What each batch changed in the counts per hour, group and flag."""
    return BatchTable(spark, out, DELTA_SCHEMA, _sum)


def version_table(spark: SparkSession, out: str) -> BatchTable:
    """What each call's current version adds to the counts, and what the version that it
    replaced had added."""
    return BatchTable(spark, f"{out}/_versions", VERSION_SCHEMA, latest_per_key, order="call_id")


def contributions(rows: DataFrame, group: F.Column, flag: F.Column, signed: F.Column, scored: F.Column) -> DataFrame:
    """What each row of a call would add to the counts."""
    return rows.select(
        "call_id",
        "loaded_at",
        "delivery_id",
        hour_of().alias("hour"),
        group.alias("grp"),
        flag.cast("int").alias("flag"),
        scored.cast("long").alias("scored"),
        signed.cast("double").alias("signed"),
    )


def merge_versions(spark: SparkSession, out: str, batch: DataFrame, batch_id: int) -> None:
    """Take one micro-batch of :func:`contributions` into the counts at ``out``.

    The newest row of each call is compared with the version that counts so
    far.  A newer one is added to the table of versions together with what it
    replaces; the counts change by the difference.  Both tables leave out
    this batch's own earlier attempt, so running it again changes nothing.
    """
    versions = version_table(spark, out)
    known = latest_per_key(with_keys_of(versions.rows(before=batch_id), batch, "call_id"))
    old = known.select(
        "call_id", F.struct("loaded_at", "delivery_id").alias("_known"), F.struct(*CONTRIBUTION).alias("replaced")
    )
    newest = latest_per_key(batch).join(old, "call_id", "left")
    newer = F.col("_known").isNull() | (F.struct("loaded_at", "delivery_id") > F.col("_known"))
    versions.write(newest.filter(newer).drop("_known"), batch_id)

    def change(sign: int, of: str = "") -> F.Column:
        return F.struct(
            *[F.col(of + c).alias(c) for c in ("hour", "grp", "flag")], F.lit(sign).cast("long").alias("calls"),
            *[(F.col(of + c) * sign).alias(c) for c in ("scored", "signed")],
        )

    both = F.array(change(1), F.when(F.col("replaced").isNotNull(), change(-1, "replaced.")))
    changes = versions.batch(batch_id).select(F.inline(F.filter(both, lambda x: x.isNotNull())))
    delta_table(spark, out).write(_sum(changes), batch_id)


def run_merges(rows: DataFrame, out: str, checkpoint: str, compact: bool = True) -> None:
    """Merge a stream of :func:`contributions` into the counts at ``out``."""
    spark = rows.sparkSession
    run_available(rows.writeStream.foreachBatch(lambda batch, batch_id: merge_versions(spark, out, batch, batch_id)), checkpoint)
    if compact:
        compact_deltas(spark, out)


def accumulated_deltas(spark: SparkSession, out: str) -> DataFrame:
    """All changes written under ``out`` so far, summed by (hour, group, flag)."""
    return delta_table(spark, out).current()


def compact_deltas(spark: SparkSession, out: str) -> None:
    """Fold the batches of changes into one snapshot, and those of versions when there are many."""
    delta_table(spark, out).compact()
    version_table(spark, out).compact(pending=20)


def hourly_share_view(spark: SparkSession, deltas_path: str) -> DataFrame:
    """Hourly anomaly share from the accumulated deltas: per hour with calls,
    flag 0 and flag 1 rows with calls and percentage."""
    d = accumulated_deltas(spark, deltas_path)
    per = d.filter(F.col("hour").isNotNull()).groupBy("hour").agg(
        F.sum("calls").alias("total"), F.sum(F.when(F.col("flag") == 1, F.col("calls")).otherwise(0)).alias("f")
    ).filter(F.col("total") > 0)
    return per.select(
        "hour",
        F.explode(F.array(
            F.struct(F.lit(0).alias("flag"), (F.col("total") - F.col("f")).cast("long").alias("calls")),
            F.struct(F.lit(1).alias("flag"), F.col("f").cast("long").alias("calls")),
        )).alias("s"),
        "total",
    ).select("hour", "s.flag", "s.calls", (100.0 * F.col("s.calls") / F.col("total")).alias("pct"))


def hourly_share_stream(spark: SparkSession, landing: str, out: str, checkpoint: str,
                        files_per_trigger: int | None = None) -> DataFrame:
    """Keep the hourly anomaly share (stand-in flag) current as rows arrive."""
    rows = delivered_calls(spark, landing, files_per_trigger)
    run_merges(contributions(rows, F.lit(None).cast("string"), stand_in_flag(), F.lit(0.0), F.lit(0)), out, checkpoint)
    return hourly_share_view(spark, out)


def topic_sentiment_view(spark: SparkSession, deltas_path: str) -> DataFrame:
    """Hourly sentiment by tag from the accumulated deltas."""
    d = accumulated_deltas(spark, deltas_path)
    g = d.filter(F.col("hour").isNotNull()).groupBy("hour", F.col("grp").alias("tag")).agg(
        F.sum("calls").alias("calls"), F.sum("scored").alias("scored_calls"), F.sum("signed").alias("s")
    )
    return g.filter(F.col("calls") > 0).select(
        "hour", "tag", F.col("calls").cast("long"), F.col("scored_calls").cast("long"),
        F.when(F.col("scored_calls") > 0, F.col("s") / F.col("scored_calls")).alias("mean_signed"),
    )


def topic_sentiment_stream(spark: SparkSession, landing: str, out: str, checkpoint: str,
                           files_per_trigger: int | None = None, scorer=None) -> DataFrame:
    """Hourly sentiment by normalised topic over the current version of
    each arriving call."""
    rows = score_texts(delivered_calls(spark, landing, files_per_trigger), scorer=scorer, signed=True)
    has = F.col("num_chunks") > 0
    signed = F.when(has, F.col("signed_average_score")).otherwise(0.0)
    run_merges(contributions(rows, normal_tag(), F.lit(0), signed, has.cast("long")), out, checkpoint)
    return topic_sentiment_view(spark, out)


# ------------------------------------------------------------------ alerts
def discrepancy_stream(calls: DataFrame, signals: DataFrame, out: str, checkpoint: str, min_nps: int = 9) -> DataFrame:
    """Alert once per negative verdict of the hosted model on a call whose
    member gave a good survey answer, as soon as both have arrived.

    Both inputs are streams.  Either side may come first and any time apart, so
    Spark's state keeps the ids of well-rated calls and the negative verdicts
    without a time limit.  Returns the alert table at ``out``.
    """
    rated = calls.filter(F.col("nps") >= min_nps).select("call_id").dropDuplicates()
    negative = signals.filter(F.col("error").isNull() & (F.col("label") == NEGATIVE)).select(
        "signal_id", "call_id", "model_version", "score", "scored_at"
    )
    alerts = negative.join(rated, "call_id").select(*negative.columns)
    run_available(alerts.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint)
    return calls.sparkSession.read.parquet(out)


def alert_stream(spark: SparkSession, landing: str, model, out: str, checkpoint: str,
                 files_per_trigger: int | None = None, scorer=None) -> DataFrame:
    """Score arriving calls with a frozen preprocessor, forest and offset and
    append the flagged ones to the alert table at ``out``.  Stateless."""
    from ..plans.anomaly import score_with_model

    rows = score_texts(delivered_calls(spark, landing, files_per_trigger), scorer=scorer, signed=True)
    flagged = score_with_model(rows, model).filter(F.col("AnomalyFlag") == 1).select(
        "call_id", "delivery_id", "loaded_at", "call_ts", "agent_id", "app_tag", "nps", "ncr", "average_score",
        "first_chunk_score", "last_chunk_score", "raw_score", "anomaly_score", "AnomalyFlag",
    )
    run_available(flagged.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint)
    return spark.read.parquet(out)


VERDICT_SCHEMA = "call_id long, delivery_id long, loaded_at timestamp, detector_version int, anomaly_score double, AnomalyFlag int"


def newest_detector_stream(spark: SparkSession, landing: str, store: str, out: str, checkpoint: str,
                           files_per_trigger: int | None = None, scorer=None) -> DataFrame:
    """Score arriving calls, each by the newest detector version in force when it was loaded.

    Versions are looked up in the store at every micro-batch, so a new one takes
    over while the stream runs.  Every row gives one verdict, which names its
    version (null before the first).  Flagged rows also go to the alert
    table at ``<out>_alerts``.  Returns the verdicts.
    """
    from ..plans.anomaly import detector_versions, load_detector, score_with_model, version_path

    verdicts, alerts = BatchTable(spark, out, VERDICT_SCHEMA), BatchTable(spark, f"{out}_alerts", VERDICT_SCHEMA)
    models = {}

    def write(batch: DataFrame, batch_id: int) -> None:
        first, last = batch.agg(F.min("loaded_at"), F.max("loaded_at")).first()
        versions = detector_versions(spark, store)
        parts = []
        for (version, since), (_, until) in zip([(None, None), *versions], [*versions, (None, None)]):
            if first is None or (since is not None and since > last) or (until is not None and until <= first):
                continue
            rows = batch
            if since is not None:
                rows = rows.filter(F.col("loaded_at") >= F.lit(since))
            if until is not None:
                rows = rows.filter(F.col("loaded_at") < F.lit(until))
            if version is None:
                rows = rows.withColumns({"anomaly_score": F.lit(None).cast("double"), "AnomalyFlag": F.lit(None).cast("int")})
            else:
                if version not in models:
                    models[version] = load_detector(spark, version_path(store, version))
                rows = score_with_model(rows, models[version])
            named = rows.withColumn("detector_version", F.lit(version).cast("int"))
            parts.append(named.select("call_id", "delivery_id", "loaded_at", "detector_version", "anomaly_score", "AnomalyFlag"))
        if parts:
            verdicts.write(reduce(DataFrame.unionByName, parts), batch_id)
            alerts.write(verdicts.batch(batch_id).filter("AnomalyFlag = 1"), batch_id)

    rows = score_texts(delivered_calls(spark, landing, files_per_trigger), scorer=scorer, signed=False)
    run_available(rows.writeStream.foreachBatch(write), checkpoint)
    return verdicts.rows()
