"""Small helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from callscope.session import checkpoint_root


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a folder of tables."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def stored(frame: DataFrame) -> DataFrame:
    """The same rows read back from the shared checkpoint folder, with no lineage behind them."""
    checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


def held_out(doc_id: str, folds: int, fold: int) -> Column:
    """True for the documents that no model may learn from: one fold by the checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, text: str, doc_id: str, label: str, rows: int, free: Column, seed: int = 42, chars: int = 16_000_000
) -> DataFrame:
    """Labelled texts to learn from: columns ``_id``, ``_text``, ``_label`` and ``_weight``.

    ``free`` says which ids may be learned from.  Ids are drawn in the order of
    a seeded hash, so the sample is the same each time: ``rows`` of them, and
    of each label at least a twentieth as many, or all it has.  A row's weight is
    how many rows of its label it stands for.

    Texts are whole.  If they have more than ``chars`` characters in all, labels take
    turns until so many are reached, and very long texts come last.
    """
    ids = labels.select(F.col(doc_id).alias("_id"), F.col(label).alias("_label")).where("_id is not null and _label is not null").where(free)
    lot = F.xxhash64(F.lit(seed), "_id")
    place = F.row_number().over(Window.partitionBy("_label").orderBy(lot, "_id"))
    rare = ids.withColumn("_place", place).where(F.col("_place") <= max(rows // 20, 1)).drop("_place")
    drawn = ids.orderBy(lot, "_id", "_label").limit(rows).unionByName(rare).distinct()
    texts = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text"))
    sample = stored(texts.join(F.broadcast(drawn), "_id").select("_id", "_text", "_label"))

    sizes = sample.select("_id", "_label", F.xxhash64("_text").alias("_key"), F.coalesce(F.length("_text"), F.lit(0)).alias("_chars"))
    if (sizes.agg(F.sum("_chars")).first()[0] or 0) > chars:
        # Whole texts, of all labels in turn.  At most the drawn rows, without their texts, meet in a task.
        turn = F.row_number().over(Window.partitionBy("_label").orderBy(F.col("_chars") * 20 > chars, lot, "_id", "_key"))
        order = Window.orderBy(F.col("_chars") * 20 > chars, "_turn", lot, "_id", "_key").rowsBetween(Window.unboundedPreceding, 0)
        fits = sizes.withColumn("_turn", turn).withColumn("_sum", F.sum("_chars").over(order)).where(F.col("_sum") <= chars)
        sample = stored(sample.withColumn("_key", F.xxhash64("_text")).join(F.broadcast(fits.select("_id", "_key").distinct()), ["_id", "_key"]).drop("_key"))
    number, taken = (x.groupBy("_label").count() for x in (ids, sample))
    weights = number.join(taken.withColumnRenamed("count", "_taken"), "_label").select("_label", (F.col("count") / F.col("_taken")).alias("_weight"))
    return sample.join(F.broadcast(weights), "_label")


#: Tables of at most so many short rows are sent to every task instead of being joined by a shuffle.
SMALL_ROWS = 100_000


def small_if_counted(frame: DataFrame, parts: Column | None = None) -> DataFrame:
    """Mark a stored frame for broadcast if a count shows that it is small; else leave the join to Spark.

    For rows of any length, ``parts`` is how many short rows one of them is worth.
    """
    if parts is None:
        size = frame.limit(SMALL_ROWS + 1).count()
    else:
        size = frame.agg(F.sum(parts)).first()[0] or 0
    return F.broadcast(frame) if size <= SMALL_ROWS else frame
