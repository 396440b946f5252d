"""Table scans and writes.

Tables are Parquet folders (a ``format`` parameter allows others) or catalog
tables.  A target that holds a ``/`` or ``:`` is a folder; any other is a name
in the catalog, ``table`` or ``schema.table``, and a name without a schema
means the current one.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..operators.quality import missing_columns, require_columns
from ..session import scratch_path

log = logging.getLogger(__name__)

PROJECT_TABLES = ("member_calls", "call_deliveries", "sentiment_signals", "agents")


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def register_folder(spark: SparkSession, folder: str, names: Sequence[str] = PROJECT_TABLES,
                    global_views: bool = False) -> None:
    """Expose a folder's tables in the catalog under their own names.

    With ``global_views`` they are also reachable schema-qualified, as
    ``global_temp.<name>``.
    """
    for name in names:
        df = load(spark, folder, name)
        df.createOrReplaceTempView(name)
        if global_views:
            df.createOrReplaceGlobalTempView(name)


def table_scan(spark: SparkSession, name: str, schema: str | None = None) -> DataFrame:
    """All rows and columns of a catalog table, optionally schema-qualified.

    A missing table raises an error naming it; nothing is filtered or cast.
    """
    qualified = f"{schema}.{name}" if schema else name
    try:
        return spark.table(qualified)
    except AnalysisException as exc:
        raise ValueError(f"table not found: {qualified}") from exc


def scan_limit(df: DataFrame, n: int | None = 20) -> DataFrame:
    """Up to ``n`` rows of ``df``, any of them.  ``0`` and ``None`` mean no limit,
    unlike ``DataFrame.limit(0)``, which is empty."""
    if not n:
        return df
    if n < 0:
        raise ValueError("n must be >= 0")
    return df.limit(int(n))


#: Hidden entries that only finished tables have: a batch write's marker, a stream's log, a transaction log.
TABLE_MARKS = {"_SUCCESS", "_spark_metadata", "_delta_log"}


def _entries(spark: SparkSession, path: str) -> set[str]:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return {status.getPath().getName() for status in fs.listStatus(jpath)} if fs.exists(jpath) else set()


def is_name(target: str) -> bool:
    """Whether a table's address is a catalog name, not a folder."""
    return "/" not in target and ":" not in target


def table_exists(spark: SparkSession, path: str) -> bool:
    """True if the catalog has a table of that name, or if the folder holds data
    or a table's metadata, whoever wrote it."""
    if is_name(path):
        return spark.catalog.tableExists(path)
    return any(name in TABLE_MARKS or not name.startswith(("_", ".")) for name in _entries(spark, path))


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A written table, with the schemas of all its files merged by name."""
    if is_name(path):
        return table_scan(spark, path)
    return spark.read.format(fmt).option("mergeSchema", "true").load(path)


def _local(path: str) -> str:
    return re.sub(r"^file:(//)?", "", path).rstrip("/")


def _reads_path(df: DataFrame, path: str) -> bool:
    target = _local(path)
    if is_name(path):
        return bool(set(df.inputFiles()) & set(df.sparkSession.table(path).inputFiles()))
    return any(_local(f).startswith(target + "/") for f in df.inputFiles())


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    required_columns: Sequence[str] | None = None,
    merge_schema: bool = True,
    overwrite_schema: bool = True,
    fmt: str = "parquet",
    partition_by: Sequence[str] | None = None,
    null_text_column: str | None = None,
    spark: SparkSession | None = None,
) -> None:
    """Write ``df`` (a Spark or pandas frame) as the table at ``path``, a folder or
    a catalog name.

    Modes: ``overwrite`` replaces rows and, unless ``overwrite_schema`` is off,
    the schema; ``append`` adds rows, widening the table with new columns when
    ``merge_schema`` is on (matched by name, missing ones read null);
    ``ignore`` leaves an existing table alone; ``error`` fails on one.  A
    missing required column raises ``ValueError`` before anything is written.
    With ``null_text_column``, null values of that column are counted while
    the rows are written, and a warning is logged when there are any.
    """
    if not isinstance(df, DataFrame):
        spark = spark or SparkSession.getActiveSession()
        if spark is None:
            raise ValueError("a SparkSession is needed to write a pandas frame")
        if required_columns:
            require_columns_of(list(df.columns), required_columns)
        df = spark.createDataFrame(df)
    spark = df.sparkSession
    if required_columns:
        require_columns(df, required_columns)
    audit = None
    if null_text_column:
        audit = Observation(f"null {null_text_column}")
        df = df.observe(audit, F.count_if(F.col(null_text_column).isNull()).alias("nulls"))
    written = _write(df, spark, path, mode, merge_schema, overwrite_schema, fmt, partition_by)
    # Metrics exist only once a write has run (ignore mode may skip it).
    if audit is not None and written:
        nulls = audit.get.get("nulls", 0)
        if nulls:
            log.warning("%d rows written to %s have a null %s", nulls, path, null_text_column)


def _write(df: DataFrame, spark: SparkSession, path: str, mode: str, merge_schema: bool, overwrite_schema: bool,
           fmt: str, partition_by) -> bool:
    """Performs the write; returns whether any rows were written."""
    exists = table_exists(spark, path)
    if mode in ("ignore", "error", "errorifexists"):
        if exists:
            if mode == "ignore":
                return False
            raise ValueError(f"table already exists: {path}")
        _save(df, path, "append", fmt, partition_by)  # there may be an empty folder
        return True
    if mode == "overwrite":
        if exists and not overwrite_schema:
            current = read_table(spark, path, fmt)
            if [(f.name, f.dataType) for f in current.schema] != [(f.name, f.dataType) for f in df.schema]:
                raise ValueError("schema differs from the table and overwrite_schema is off")
        if exists and _reads_path(df, path):
            # The plan reads the target: materialise it elsewhere first.
            staged = scratch_path(spark, "stage")
            _save(df, staged, "overwrite", fmt, partition_by)
            df = spark.read.format(fmt).load(staged)
        _save(df, path, "overwrite", fmt, partition_by)
        return True
    if mode == "append":
        if not exists:
            _save(df, path, "overwrite", fmt, partition_by)
            return True
        if not is_name(path) and "_spark_metadata" in _entries(spark, path):
            # Readers of such a folder see only the files in the stream's log.
            raise ValueError(f"{path} is the output of a stream; only that stream can append to it")
        current = read_table(spark, path, fmt).schema
        have = {f.name: f.dataType for f in df.schema}
        for f in current:
            if f.name in have and have[f.name] != f.dataType:
                raise ValueError(f"column {f.name} is {have[f.name].simpleString()}, table has {f.dataType.simpleString()}")
        extra = [c for c in df.columns if c not in {f.name for f in current}]
        if extra and not merge_schema:
            raise ValueError(f"new columns {extra} and merge_schema is off")
        aligned = df.select(
            *[F.col(f.name) if f.name in have else F.lit(None).cast(f.dataType).alias(f.name) for f in current],
            *[F.col(c) for c in extra],
        )
        if extra and is_name(path):
            added = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if f.name in extra)
            spark.sql(f"ALTER TABLE {path} ADD COLUMNS ({added})")
        _save(aligned, path, "append", fmt, partition_by)
        return True
    raise ValueError(f"unknown mode {mode}")


def require_columns_of(columns: list[str], required: Sequence[str]) -> None:
    missing = missing_columns(columns, required)
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")


def _save(df: DataFrame, path: str, mode: str, fmt: str, partition_by) -> None:
    writer = df.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if is_name(path):
        writer.saveAsTable(path)
    else:
        writer.save(path)
