"""Tables that a stream writes one micro-batch at a time.

Each batch has a folder of its own, ``batch_id=N``.  A batch that runs again after
a restart replaces its folder, so nothing is written twice.  Now and then the
batches are folded into one snapshot under ``_compacted``, which readers of the
batches skip; no files are removed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMPACT_EVERY = 100


def children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; none if it does not exist."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [st.getPath().getName() for st in fs.listStatus(p)] if fs.exists(p) else []


def numbered(names: list[str], prefix: str) -> dict[int, str]:
    """Folders named ``prefix`` followed by an integer, by that integer."""
    return {int(n[len(prefix):]): n for n in names if n.startswith(prefix) and n[len(prefix):].isdigit()}


@dataclass(frozen=True)
class BatchTable:
    """A table at ``path`` of the rows of all batches.

    ``fold`` reduces the rows of several batches to what readers need of them:
    one row per key, or sums.  Folding folded rows again must change nothing.
    Without it the table only grows, and there is nothing to compact.
    """

    spark: SparkSession
    path: str
    schema: str
    fold: Callable[[DataFrame], DataFrame] | None = None
    order: str | None = None  # a column that snapshots are sorted by, so that readers skip files

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch, in place of an earlier attempt at it."""
        if batch_id and batch_id % COMPACT_EVERY == 0:
            self.compact(before=batch_id)  # all earlier batches are done for good
        rows.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def batch(self, batch_id: int) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/batch_id={batch_id}")

    def _snapshot(self, before: int | None) -> int | None:
        found = numbered(children(self.spark, f"{self.path}/_compacted"), "upto=")
        done = [k for k, n in found.items() if (before is None or k < before) and "_SUCCESS" in children(self.spark, f"{self.path}/_compacted/{n}")]
        return max(done, default=None)

    def rows(self, before: int | None = None) -> DataFrame:
        """All rows so far, or those of the batches before one: the latest snapshot and the
        batches after it, not folded together."""
        upto = self._snapshot(before)
        ids = [k for k in numbered(children(self.spark, self.path), "batch_id=") if (before is None or k < before) and (upto is None or k > upto)]
        folders = [f"{self.path}/batch_id={k}" for k in sorted(ids)] + ([] if upto is None else [f"{self.path}/_compacted/upto={upto}"])
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def current(self, before: int | None = None) -> DataFrame:
        """The folded rows of all batches so far, or of those before one."""
        rows = self.rows(before)
        return self.fold(rows) if self.fold else rows

    def compact(self, before: int | None = None, pending: int = 1) -> None:
        """Fold all batches (or those before one) into a snapshot, so that readers see one
        table and the few batches after it, however long the stream runs.  Fewer
        than ``pending`` new batches are left as they are."""
        if not self.fold:
            return
        upto = self._snapshot(before)
        ids = [k for k in numbered(children(self.spark, self.path), "batch_id=") if before is None or k < before]
        if sum(upto is None or k > upto for k in ids) < pending:
            return
        folded = self.current(before)
        if self.order:
            folded = folded.repartitionByRange(self.order).sortWithinPartitions(self.order)
        folded.write.mode("overwrite").parquet(f"{self.path}/_compacted/upto={max(ids)}")


def with_keys_of(rows: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """The rows whose key lies in the range of a batch's keys.

    Ids grow with time, so a batch touches a small range of them, and the scan
    skips all files and row groups outside it.
    """
    low, high = batch.agg(F.min(key), F.max(key)).first()
    return rows.filter(F.col(key).between(low, high)) if low is not None else rows.limit(0)
