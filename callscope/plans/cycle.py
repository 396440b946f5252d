"""What every delivery sets off: scores, alerts, a log of the runs, and the history of calls.

A delivery window is one *run*.  The store of the cycle has a table for each step, and a
batch of runs writes a folder of its own in each: ``files`` (deliveries taken in), ``raw``
(their rows), ``scored`` (calls whose current row changed, with scores), ``alerts``, and
last ``runs``, the log.  A batch that is not in the log does not count, and the next
one takes its place, so a failure loses nothing and counts nothing twice.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from ..operators.current import latest_per_key
from ..operators.history import extend_history, read_history
from ..session import scratch_path
from ..streaming.batches import BatchTable, children, numbered, with_keys_of
from . import inputs
from .reports import hides_distress
from .sentiment import SCORED_TABLE_COLUMNS

COUNTS = ["files", "rows_loaded", "new_calls", "updated_calls", "alerts"]
RUNS = "window_end timestamp_ntz, " + ", ".join(f"{c} long" for c in COUNTS)
CHANGES = """call_id long, delivery_id long, loaded_at timestamp, call_ts timestamp_ntz, member_number string, agent_id string,
    theme string, app_tag string, nps int, ncr int, fcr int, duration_sec int, summary string, transcript string,
    average_score double, first_chunk_score double, last_chunk_score double, num_chunks long, failed_chunks long,
    signed_average_score double, window_end timestamp_ntz, is_new boolean, distress boolean, alert boolean"""


def _added_up(runs: DataFrame) -> DataFrame:
    return runs.groupBy("window_end").agg(*(F.sum(c).alias(c) for c in COUNTS))


@dataclass(frozen=True)
class Cycle:
    """The store of the cycle at ``path``."""

    spark: SparkSession
    path: str

    def _table(self, name: str, schema: str | StructType, fold=None, order: str | None = None) -> BatchTable:
        return BatchTable(self.spark, f"{self.path}/{name}", schema, fold, order)

    @property
    def _files(self) -> BatchTable:
        return self._table("files", "delivery_id long, window_end timestamp_ntz, listed boolean")

    @property
    def _changes(self) -> BatchTable:
        return self._table("scored", CHANGES, latest_per_key, "call_id")

    @property
    def _runs(self) -> BatchTable:
        return self._table("runs", RUNS, _added_up)

    def _next(self) -> int:
        """The number of the next batch: one more than the last that the log has whole."""
        folders = numbered(children(self.spark, self._runs.path), "batch_id=")
        return max((k + 1 for k, name in folders.items() if "_SUCCESS" in children(self.spark, f"{self._runs.path}/{name}")), default=0)

    def scored(self) -> DataFrame:
        """The current calls with their scores."""
        return self._changes.current(before=self._next()).select(*SCORED_TABLE_COLUMNS)

    def alerts(self) -> DataFrame:
        """Every alert raised: the call, and the window whose run raised it."""
        return self._table("alerts", "call_id long, window_end timestamp_ntz").rows(before=self._next())

    def runs(self) -> DataFrame:
        """What each run did."""
        return self._runs.current(before=self._next())

    def take_in(self, calls: DataFrame, manifest: DataFrame, until: datetime | None = None, scorer=None) -> None:
        """Take in all deliveries that are new, one run for each window, in order of time.

        With ``until``, later windows wait, and so do rows of deliveries that the manifest does
        not list; else those come last, in a run without a window.  Several windows are worked
        through together, with the same results as one at a time.  A delivery that
        comes after its window was run adds to that window's counts.
        """
        batch = self._next()
        files = manifest.select("delivery_id", "window_end", F.lit(True).alias("listed"))
        if until is not None:
            files = files.filter(F.col("window_end") <= F.lit(until))
        else:
            unlisted = calls.select("delivery_id").distinct().join(manifest, "delivery_id", "left_anti")
            files = files.unionByName(unlisted.select("delivery_id", F.lit(None).cast("timestamp_ntz").alias("window_end"), F.lit(False).alias("listed")))
        self._files.write(files.join(self._files.rows(before=batch), "delivery_id", "left_anti"), batch)
        files = self._files.batch(batch)
        if files.isEmpty():
            return
        raw = self._table("raw", StructType([*calls.schema, StructField("window_end", TimestampNTZType())]))
        raw.write(calls.join(files.select("delivery_id", "window_end"), "delivery_id").select(*calls.columns, "window_end"), batch)
        rows = raw.batch(batch)
        self._changes.write(self._changed(rows, batch, scorer), batch)
        changes = self._changes.batch(batch)
        self._table("alerts", "").write(changes.filter("alert").select("call_id", "window_end"), batch)

        def counted(table: DataFrame, **counts: F.Column) -> DataFrame:
            return table.select("window_end", *(counts.get(c, F.lit(False)).cast("long").alias(c) for c in COUNTS))

        one = F.lit(True)
        log = counted(files, files=F.col("listed")).unionByName(counted(rows, rows_loaded=one)).unionByName(
            counted(changes, new_calls=F.col("is_new"), updated_calls=~F.col("is_new"), alerts=F.col("alert"))
        )
        self._runs.write(_added_up(log), batch)

    def _changed(self, rows: DataFrame, batch: int, scorer) -> DataFrame:
        """The rows that were a call's current one after some run, scored."""
        version = F.struct("loaded_at", "delivery_id")
        known = with_keys_of(self._changes.rows(before=batch), rows, "call_id")
        known = latest_per_key(known).select("call_id", version.alias("_known"), F.col("distress").alias("_known_distress"))
        in_order = Window.partitionBy("call_id").orderBy(F.col("window_end").asc_nulls_last())
        earlier = F.max(version).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
        best = latest_per_key(rows, ["call_id", "window_end"]).join(known, "call_id", "left").withColumn("_before", F.greatest(earlier, "_known"))
        newer = best.filter(F.col("_before").isNull() | (version > F.col("_before"))).withColumn("is_new", F.col("_before").isNull())
        scored = inputs.score_calls(newer, scorer=scorer).withColumn("distress", F.coalesce(hides_distress(), F.lit(False)))
        distressed = F.coalesce(F.lag("distress").over(in_order), "_known_distress", F.lit(False))
        return scored.withColumn("alert", F.col("distress") & ~distressed).select(*SCORED_TABLE_COLUMNS, "window_end", "is_new", "distress", "alert")


def four_hourly_cycle(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Take in new deliveries, score the calls they change, raise alerts for calls that hide
    distress behind a good survey answer, and log what each run did.

    The first half of the windows is caught up on first, then the rest.
    """
    cycle = Cycle(spark, out or scratch_path(spark, "cycle"))
    calls, manifest = inputs.calls(spark, folder), inputs.deliveries(spark, folder)
    middle = manifest.agg(F.percentile_approx("window_end", 0.5)).first()[0]
    if middle is not None:
        cycle.take_in(calls, manifest, until=middle)
    cycle.take_in(calls, manifest)
    return cycle.runs()


def call_history(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Keep every version of every call with the time it was valid, to audit revised survey
    answers and reproduce any past report.

    The earlier half of the deliveries comes first, then the others are merged into what is there.
    """
    out = out or scratch_path(spark, "call_history")
    for part in inputs.halves(inputs.calls(spark, folder)):
        extend_history(part, out)
    return read_history(spark, out)


_VALUES = ["call_ts", "member_number", "agent_id", "theme", "app_tag", "nps", "ncr", "fcr", "duration_sec", "summary", "transcript"]
_CHANGES = ", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in _VALUES)

# Reference SQL (DuckDB) of the history of all delivered rows.
CALL_HISTORY_SQL = f"""
WITH loaded AS (
    SELECT * FROM member_calls
    QUALIFY row_number() OVER (PARTITION BY call_id, loaded_at ORDER BY delivery_id DESC) = 1
),
compared AS (
    SELECT *, row_number() OVER w = 1 AS is_first, list_filter([{_CHANGES}], lambda c: c IS NOT NULL) AS changes
    FROM loaded WINDOW w AS (PARTITION BY call_id ORDER BY loaded_at)
)
SELECT call_id, (row_number() OVER v)::INTEGER AS version_no, loaded_at AS valid_from, lead(loaded_at) OVER v AS valid_to,
       CASE WHEN is_first THEN []::VARCHAR[] ELSE changes END AS changed_columns, {", ".join(_VALUES)}
FROM compared WHERE is_first OR len(changes) > 0
WINDOW v AS (PARTITION BY call_id ORDER BY loaded_at)
"""
