"""Exact duplicates of long texts, found on lists of chunk identifiers.

Texts are cut where their own content says so, so equal stretches give equal
chunks.  Each distinct chunk is moved once, checked, and gets a short
identifier; from then on a text is its ordered list of identifiers (its
recipe), and texts are equal exactly if their recipes are.  Long texts that
occur many times cross the network as chunks once per task and not once per
comparison.

Everything is a DataFrame expression; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm.tables import documents, small_if_counted, stored

#: A chunk ends after the first of these letter and space pairs past its least length, or at its greatest length.
CHUNKS = r"(?s).{1024,16384}?[dkmpuz] |.{1,16384}"


def normalized(text: str | Column) -> Column:
    """The text with every run of white space as one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def recipes(texts: DataFrame, key: list[str], text: str) -> DataFrame:
    """The ordered chunk identifiers of each text: ``key`` columns, ``recipe`` and ``copies`` (rows with that key).

    A chunk's digest is verified: distinct chunks are grouped by their content,
    and the job fails if two contents ever share a digest.  The identifiers in
    a recipe are short numbers that stand for the digests.
    """
    pieces = F.when(F.col(text) == "", F.array(F.lit(""))).otherwise(F.regexp_extract_all(text, F.lit(CHUNKS), F.lit(0)))
    cut = texts.select(*key, F.posexplode(pieces).alias("place", "chunk")).withColumn("digest", F.unhex(F.sha2("chunk", 256)))
    contents = cut.groupBy("digest", "chunk").agg(F.count("*").alias("n"))
    clash = F.raise_error(F.lit("two different chunks share a digest")).cast("long")
    verified = stored(
        contents.groupBy("digest")
        .agg(F.count("*").alias("contents"))
        .select("digest", F.when(F.col("contents") == 1, F.monotonically_increasing_id()).otherwise(clash).alias("chunk_id"))
    )
    return (
        cut.select(*key, "place", "digest")
        .join(verified, "digest")
        .groupBy(*key)
        .agg(
            F.transform(F.array_sort(F.collect_set(F.struct("place", "chunk_id"))), lambda x: x["chunk_id"]).alias("recipe"),
            F.count_if(F.col("place") == 0).alias("copies"),
        )
    )


def exact_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Group the texts that are equal up to white space and say which row of each group stays.

    Returns one row per input row: the id column, ``keep_id`` (the smallest id
    among the equal texts), ``group_size``, ``kept`` and ``text_sha256`` (of
    the normalised text).

    Null texts equal empty ones.  Of rows that share id and text one is kept.
    Null ids come after all others, so such a row stays only in a group with
    no id at all.  Other columns are ignored.
    """
    texts = docs.select(F.col(doc_id).alias("_id"), normalized(F.col(text)).alias("_text"))
    texts = texts.select("_id", "_text", F.unhex(F.sha2("_text", 256)).alias("_sha"))
    rows = stored(recipes(texts, ["_id", "_sha"], "_text"))
    # Most texts have no copy and meet no group.  The groups are stored, so Spark can split the rows of a frequent text.
    groups = rows.groupBy("recipe").agg(F.min("_id").alias("_keep"), F.sum("copies").alias("_size"), F.count("*").alias("_rows"))
    shared = small_if_counted(stored(groups.where("_rows > 1").drop("_rows")), F.size("recipe"))
    alone = F.col("_size").isNull()
    keep_id, group_size = F.when(alone, F.col("_id")).otherwise(F.col("_keep")), F.coalesce("_size", "copies")
    each = rows.join(shared, "recipe", "left").select(
        "_id", "_sha", keep_id.alias("keep_id"), group_size.alias("group_size"), F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy")
    )
    return each.select(
        F.col("_id").alias(doc_id),
        "keep_id",
        "group_size",
        (F.col("_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
        F.lower(F.hex("_sha")).alias("text_sha256"),
    )


def exact_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the equal document that stands for it."""
    return exact_duplicates(documents(spark, folder))
