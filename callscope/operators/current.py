"""Current version of each call: the latest delivered row per call_id.

Deliveries repeat rows and re-deliver calls with revised survey answers.  The
current row of a call is the one with the latest ``loaded_at``; ties go to the
highest ``delivery_id``; rows still tied are exact copies.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table, table_exists

ORDER = ("loaded_at", "delivery_id")


def latest_per_key(df: DataFrame, key: str | Sequence[str] = "call_id", order: Sequence[str] = ORDER,
                   earliest: bool = False) -> DataFrame:
    """One row per ``key``: the greatest by ``order`` (or the least, with
    ``earliest``).  Rows tied on ``order`` are copies, and either is kept.

    Planned as a ``row_number() = 1`` filter, which Spark runs as a partial
    top-1 per key before the shuffle and a final one after it, so a key with
    many copies is reduced on the map side.  Only the key and ``order``
    columns take part, so columns a caller does not select (the long
    transcripts) are pruned from the scan.
    """
    direction = (lambda c: F.col(c).asc()) if earliest else (lambda c: F.col(c).desc())
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*[direction(c) for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def current_calls(calls: DataFrame) -> DataFrame:
    """The current calls of a delivered call table."""
    return latest_per_key(calls, "call_id", ORDER)


HOME = "_home_date"
SHARE = "_share"
#: So many keys at most are sent to every task, to tell their rows from the others.
FEW_KEYS = 500_000


def upsert_latest(updates: DataFrame, path: str, key: str = "call_id", order: Sequence[str] = ORDER,
                  home: Column | None = None, complete: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
    """Merge ``updates`` into the keyed table at ``path`` (latest row per key wins).

    The table is partitioned by each key's *home* date: the call date of the
    row that first brought the key in (``home``, default the date of
    ``call_ts``).  Later versions stay in their key's home partition even if
    their own date differs, so rows never move between partitions.  A merge
    finds the homes of the incoming keys with a narrow two-column scan, reads
    only those partitions, merges, and rewrites just them with dynamic
    partition overwrite; a delivery of recent calls rewrites a few recent
    dates, not the table.  Merging the same rows again, or deliveries out of
    order, leaves the same rows.

    ``complete`` adds columns to the latest row of each key before it is merged.
    """
    home_col = home if home is not None else F.to_date(F.col("call_ts"))

    def latest(rows: DataFrame, keys: list[str]) -> DataFrame:
        return latest_per_key(rows, keys, order)

    merge_by_home(updates, path, key, home_col, lambda rows: latest(rows, [key]), latest, complete=complete)


def merge_by_home(updates: DataFrame, path: str, key: str, home: Column, prepare: Callable[[DataFrame], DataFrame],
                  merge: Callable[[DataFrame, list[str]], DataFrame], one_row: str = "true",
                  complete: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
    """Merge ``updates`` into a table partitioned by the home date of each key.

    ``home`` is the home that an updating row suggests for its key, should that be new.  ``prepare``
    gets the updates with it in the column ``_home_date``, and leaves each key one of its suggestions.
    ``merge`` makes the table's rows from those of the touched partitions and the prepared updates;
    it is given the columns that rows of one key share.  If a key has several rows in the table,
    ``one_row`` is a condition that one of them meets.  ``complete`` adds columns to the prepared updates.

    Most keys are new and come once.  Their rows skip ``prepare``, and stored rows whose
    key does not come again skip ``merge``, so that long rows are shuffled once or not at all.

    The updates are read more than once, and must have the same keys and homes each time.
    """
    spark = updates.sparkSession
    # Rows without a key belong together, whatever their dates.
    suggested = updates.withColumn(HOME, F.when(F.col(key).isNotNull(), home))
    table = read_table(spark, path) if _has_data(spark, path) else None
    same_key = F.col(key).eqNullSafe(F.col("_key"))
    # The keys with more than one row, and their homes: only keys and dates are read for it.
    again = suggested.groupBy(F.col(key).alias("_key")).agg(F.count("*").alias("_rows"))
    if table is None:
        again = again.withColumns({"_old_home": F.lit(None).cast("date"), "_found": F.lit(False)})
    else:
        homes = table.filter(one_row).select(key, F.col(HOME).alias("_old_home"), F.lit(True).alias("_found"))
        again = again.join(homes, same_key, "left").drop(key)
    again = again.filter("_rows > 1 or _found").drop("_rows").persist()
    try:
        dates = suggested.select(HOME).unionByName(again.filter("_found").select(F.col("_old_home").alias(HOME)))
        touched = [r[0] for r in dates.distinct().collect()]
        if table is not None and not touched:  # no updates
            return
        few = again.limit(FEW_KEYS + 1).count() <= FEW_KEYS
        if few:
            again = F.broadcast(again)
        placed = (
            prepare(suggested.join(again, same_key, "left_semi") if few else suggested).join(again, same_key, "left")
            .withColumn(HOME, F.when(F.col("_found"), F.col("_old_home")).otherwise(F.col(HOME)))
            .drop("_key", "_old_home", "_found")
        )
        if few:
            placed = placed.unionByName(suggested.join(again, same_key, "left_anti"))
        rows, others = complete(placed), None
        if table is not None:
            in_touched = F.col(HOME).isin([d for d in touched if d is not None])
            if None in touched:
                in_touched = in_touched | F.col(HOME).isNull()
            old = table.filter(in_touched)
            if few:
                old, others = old.join(again, same_key, "left_semi"), old.join(again, same_key, "left_anti")
            rows = old.unionByName(rows, allowMissingColumns=True)
        # One shuffle serves the merge and the write: a task gets a share of the keys of a few dates.
        shares = -(-2 * int(spark.conf.get("spark.sql.shuffle.partitions")) // max(len(touched), 1))
        dealt = rows.withColumn(SHARE, F.pmod(F.xxhash64(key), F.lit(shares))).repartition(HOME, SHARE)
        merged = merge(dealt, [HOME, SHARE, key]).drop(SHARE)
        if others is not None:
            merged = merged.unionByName(others, allowMissingColumns=True)
        # The partitions that are read are replaced only when all new files are written.
        (
            merged.write.mode("overwrite")
            .option("partitionOverwriteMode", "static" if table is None else "dynamic")
            .partitionBy(HOME)
            .parquet(path)
        )
    finally:
        again.unpersist()


def _has_data(spark, path: str) -> bool:
    """Whether the table at ``path`` exists and holds at least one partition
    or data file (a first merge of no rows leaves none)."""
    if not table_exists(spark, path):
        return False
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    # Spark's rule for hidden names: a leading '.', or a leading '_' outside
    # a partition folder name (which holds '=').
    names = [st.getPath().getName() for st in fs.listStatus(p)]
    return any(not (n.startswith(".") or (n.startswith("_") and "=" not in n)) for n in names)


def read_keyed(spark, path: str) -> DataFrame:
    """A table written by :func:`upsert_latest`, without its partition column."""
    return read_table(spark, path).drop(HOME)
