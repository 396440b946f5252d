"""Table jobs: scans, guarded writes, schema evolution, current-call upserts,
quarantine and the partitioned export."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import quality as Q
from ..operators.current import read_keyed, upsert_latest
from ..session import scratch_path
from ..sources import tables as T
from ..sources.schemas import CALL_COLUMNS
from . import inputs
from .sentiment import SCORED_TABLE_COLUMNS

log = logging.getLogger(__name__)


def table_scan(spark: SparkSession, folder: str, name: str = "member_calls") -> DataFrame:
    """Registers the folder's tables in the catalog and reads one by name."""
    T.register_folder(spark, folder, [name])
    return T.table_scan(spark, name)


def scan_limit(spark: SparkSession, folder: str, n: int | None = 20) -> DataFrame:
    return T.scan_limit(inputs.deliveries(spark, folder), n)


def table_overwrite(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Overwrites a target that already has other rows and columns with the
    current calls' (call_id, app_tag, summary); returns the target."""
    out = out or scratch_path(spark, "overwrite_target")
    T.write_table(inputs.deliveries(spark, folder), out, mode="overwrite")
    frame = inputs.current(spark, folder).select("call_id", "app_tag", "summary")
    T.write_table(frame, out, mode="overwrite", required_columns=["call_id", "app_tag", "summary"])
    return T.read_table(spark, out)


def table_append_evolve(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Appends the old-schema rows (no duration_sec), then the new-schema
    rows, to one table that widens when the new column appears."""
    out = out or scratch_path(spark, "evolving_calls")
    calls = inputs.calls(spark, folder)
    versions = inputs.deliveries(spark, folder).select("delivery_id", "schema_version")
    # The manifest grows with deliveries; AQE broadcasts it at run time when it is small.
    tagged = calls.join(versions, "delivery_id", "left")
    old = tagged.filter(F.col("schema_version") == 1).select(*[c for c in CALL_COLUMNS if c != "duration_sec"])
    new = tagged.filter(~(F.col("schema_version") == 1) | F.col("schema_version").isNull()).select(*CALL_COLUMNS)
    T.write_table(old, out, mode="append")
    T.write_table(new, out, mode="append", merge_schema=True)
    return T.read_table(spark, out).select(*CALL_COLUMNS)


def table_create_guarded(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Creates the target only when missing (ignore and error modes)."""
    out = out or scratch_path(spark, "guarded")
    T.write_table(inputs.deliveries(spark, folder), out, mode="error")
    return T.read_table(spark, out)


REQUESTED = ["call_id", "summary", "Summary", "app_tag", "AppTag", "nps"]


def require_columns(spark: SparkSession, folder: str, required=REQUESTED) -> DataFrame:
    """Presence of each requested column in member_calls, in request order."""
    return Q.column_presence(spark, inputs.calls(spark, folder), required)


def null_text_audit(spark: SparkSession, folder: str) -> DataFrame:
    return Q.null_text_audit(inputs.calls(spark, folder))


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    return Q.table_shape(spark, {n: T.load(spark, folder, n) for n in T.PROJECT_TABLES})


def text_preview(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    return Q.text_preview(inputs.current(spark, folder), n)


def quarantine_invalid_calls(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Splits current calls into two tables: ``<out>/clean``, unchanged, and
    ``<out>/quarantine``, those that break a rule, with the reasons.  Returns
    the quarantine (call_id, reasons)."""
    out = out or scratch_path(spark, "quarantine")
    marked = Q.with_rule_violations(inputs.current(spark, folder))
    T.write_table(marked.filter("reasons is null").drop("reasons"), f"{out}/clean")
    T.write_table(marked.filter("reasons is not null"), f"{out}/quarantine")
    return T.read_table(spark, f"{out}/quarantine").select("call_id", "reasons")


def merge_latest_calls(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Upserts all delivered rows into the keyed current-calls table: the earlier
    half of the deliveries first, then the others into what is there."""
    out = out or scratch_path(spark, "current_calls")
    for part in inputs.halves(inputs.calls(spark, folder)):
        upsert_latest(part, out)
    return read_keyed(spark, out).select(*CALL_COLUMNS)


def partitioned_scored_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Writes scored calls partitioned by local call date (dynamic partition
    overwrite: only the dates being written are replaced)."""
    out = out or scratch_path(spark, "scored_by_date")
    scored = inputs.score_calls(inputs.current(spark, folder))
    export_by_date(scored.select(*SCORED_TABLE_COLUMNS), out)
    back = spark.read.parquet(out)
    return back.select("call_id", "call_date", "app_tag", "nps", "ncr", "average_score", "num_chunks")


def export_by_date(scored: DataFrame, out: str) -> None:
    """Replace only the call dates present in ``scored`` under ``out``."""
    (
        scored.withColumn("call_date", F.to_date("call_ts"))
        .hint("rebalance", "call_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("call_date")
        .parquet(out)
    )


# Reference SQL (DuckDB, over views named after the tables) of what the jobs return.
_CALL_COLUMN_LIST = ", ".join(CALL_COLUMNS)

TABLE_SCAN_SQL = f"SELECT {_CALL_COLUMN_LIST} FROM member_calls"

TABLE_APPEND_EVOLVE_SQL = TABLE_SCAN_SQL

TABLE_CREATE_GUARDED_SQL = "SELECT * FROM call_deliveries"

CURRENT_CALLS_SQL = f"WITH {inputs.CURRENT_CALLS_CTE} SELECT {_CALL_COLUMN_LIST} FROM cur"

OVERWRITTEN_PROJECTION_SQL = f"WITH {inputs.CURRENT_CALLS_CTE} SELECT call_id, app_tag, summary FROM cur"

COLUMN_PRESENCE_SQL = """
WITH req AS (
    SELECT * FROM (VALUES (1, 'call_id'), (2, 'summary'), (3, 'Summary'), (4, 'app_tag'), (5, 'AppTag'), (6, 'nps'))
        AS t(req_position, column_name)
)
SELECT req_position::INTEGER AS req_position, column_name,
       column_name IN (SELECT column_name FROM (DESCRIBE member_calls)) AS present
FROM req
"""

NULL_TEXT_AUDIT_SQL = """
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE summary IS NULL) AS null_summary,
       count(*) FILTER (WHERE summary IS NOT NULL AND regexp_full_match(summary, '[ \\t\\n\\r\\x0B\\f]*')) AS blank_summary,
       count(*) FILTER (WHERE regexp_matches(summary, '[^ \\t\\n\\r\\x0B\\f]{501}')) AS long_token_summary
FROM member_calls
"""

TABLE_SHAPE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS num_rows, "
    f"(SELECT count(*) FROM (DESCRIBE {t}))::INTEGER AS num_columns"
    for t in T.PROJECT_TABLES
)

TEXT_PREVIEW_SQL = f"""
WITH {inputs.CURRENT_CALLS_CTE}
SELECT call_id, substring(summary, 1, 200) || '...' AS preview FROM cur ORDER BY call_id LIMIT 5
"""

QUARANTINE_REASONS_SQL = f"""
WITH {inputs.CURRENT_CALLS_CTE},
r AS (
    SELECT call_id, concat_ws(',',
        CASE WHEN call_ts IS NULL THEN 'no_ts' END,
        CASE WHEN nps IS NOT NULL AND (nps < 1 OR nps > 10) THEN 'bad_nps' END,
        CASE WHEN ncr IS NOT NULL AND (ncr < 1 OR ncr > 10) THEN 'bad_ncr' END,
        CASE WHEN fcr IS NOT NULL AND fcr NOT IN (0, 1) THEN 'bad_fcr' END) AS reasons
    FROM cur
)
SELECT call_id, reasons FROM r WHERE reasons <> ''
"""
