"""Every version of every call, with the time it was valid.

The history is a table partitioned by each call's home date, like the table of current
calls.  A delivery is merged into the calls it touches.  A delivered row that repeats
the version before it is kept as a *sighting*, without its texts: a late
delivery may bring a version that belongs between the two, and the sighting is then
a return to the earlier version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .current import HOME, SHARE, merge_by_home

ROW = ["call_id", "loaded_at", "delivery_id"]


def _versions(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Number the versions among stored rows (``version_no`` null for sightings) and
    delivered ones (``_new``), and list what changed.  ``keys`` are the columns that a call's rows share."""
    places = [c for c in (HOME, SHARE) if c in rows.columns]
    values = [c for c in rows.columns if c not in (*ROW, "version_no", "valid_to", "changed_columns", "_new", *places)]
    rows = rows.withColumn("_new", F.coalesce("_new", F.lit(False)))
    by_call = Window.partitionBy(*keys)
    # Of rows loaded at one time the last one here counts; a stored row stands above its own repetition.
    loaded = by_call.orderBy("loaded_at", "delivery_id", F.desc("_new"), F.when(F.col("_new"), F.xxhash64(*values)))
    version = F.struct(*values)
    stored = F.last(F.when(F.col("version_no").isNotNull(), version), ignorenulls=True).over(loaded.rowsBetween(Window.unboundedPreceding, 0))
    counted = rows.select(
        *ROW, *places, F.when(F.col("_new"), version).otherwise(stored).alias("version"), F.lead("loaded_at").over(loaded).alias("_next")
    ).filter(~F.col("_next").eqNullSafe(F.col("loaded_at")))
    in_time = by_call.orderBy("loaded_at")
    before = F.lag("version").over(in_time)
    changed = F.filter(F.array(*(F.when(~F.col(f"version.{c}").eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in values)), lambda c: c.isNotNull())
    compared = counted.withColumn("_before", before).select(
        *ROW, *places, "version", F.when(F.col("_before").isNotNull(), changed).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
        (F.col("_before").isNull() | (F.size(changed) > 0)).alias("_starts"),
    )
    number = F.sum(F.col("_starts").cast("int")).over(in_time.rowsBetween(Window.unboundedPreceding, 0)).cast("int")
    until = F.expr(f"lead(if(_starts, loaded_at, null)) ignore nulls over (partition by {', '.join(keys)} order by loaded_at)")
    kept = {"version_no": "_number", "valid_to": "_until", "changed_columns": "changed_columns"} | {c: f"version.{c}" for c in values}
    return compared.withColumns({"_number": number, "_until": until}).select(
        *ROW, *(F.when(F.col("_starts"), F.col(c)).alias(name) for name, c in kept.items()), *places
    )


def extend_history(calls: DataFrame, path: str) -> None:
    """Merge delivered rows into the history at ``path``, in any order and any number of times.

    Of rows of one call with the same ``loaded_at`` the one with the highest ``delivery_id`` counts.
    """
    first = F.min(HOME).over(Window.partitionBy("call_id"))
    delivered = calls.withColumns({"_new": F.lit(True), "version_no": F.lit(None).cast("int")})
    merge_by_home(delivered, path, "call_id", F.to_date("call_ts"), lambda rows: rows.withColumn(HOME, first), _versions, one_row="version_no = 1")


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """One row per version, valid from ``valid_from`` until before ``valid_to`` (null: still)."""
    versions = read_table(spark, path).filter("version_no is not null")
    first = ["call_id", "version_no", "loaded_at", "valid_to", "changed_columns"]
    rest = [c for c in versions.columns if c not in (*first, "delivery_id", HOME)]
    return versions.select(*first, *rest).withColumnRenamed("loaded_at", "valid_from")
