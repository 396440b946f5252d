"""From raw documents to packed training sequences.

Toxic documents go, of equal and of nearly equal documents one stays, sources
are mixed to their weights, and what is left is cut into sequences of tokens.
Each stage is written to the shared checkpoint folder and read again by the
next, so a lost executor never costs more than a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm.exact import exact_duplicates
from callscope.llm.mixture import mix_sources
from callscope.llm.packing import default_tokenizer, pack_documents
from callscope.llm.simhash import near_duplicates
from callscope.llm.tables import held_out, small_if_counted, stored
from callscope.llm.toxicity import THRESHOLD, fit_toxicity, toxicity
from callscope.session import scratch_path


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a unique id per row, in the order of ``doc_id``, and the name of that column.

    Rows with one ``doc_id`` come in the order of a hash of their contents.  Only
    equal rows, of which any may stay, are told apart by their place in the files, so
    what a stage keeps does not depend on where the files lie.
    """
    name = "_row"
    while name in docs.columns:
        name += "_"
    place = docs.metadataColumn("_metadata")
    contents = F.xxhash64("text", "lang", "source")
    number = F.struct("doc_id", contents.alias("contents"), F.xxhash64(place["file_path"]).alias("file"), place["row_index"].alias("place"))
    return docs.withColumn(name, number), name


def _without(docs: DataFrame, row: str, gone: DataFrame) -> DataFrame:
    """All rows but the listed ones; the texts move only if the list is long."""
    lost = small_if_counted(stored(gone.select(F.xxhash64(row).alias("_hash"), F.col(row).alias("_gone"))))
    same = (F.xxhash64(docs[row]) == lost["_hash"]) & docs[row].eqNullSafe(lost["_gone"])
    return docs.join(lost, same, "left_anti").drop(row)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the toxicity model, learned from ``labels``, does not reject."""
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), ~held_out("_id", 3, 1))
    return docs.where(toxicity(F.col("text"), model)["score"] < THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of all documents that are equal up to white space."""
    rows, row = _numbered(docs)
    return _without(rows, row, exact_duplicates(rows, doc_id=row).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group."""
    rows, row = _numbered(docs)
    return _without(rows, row, near_duplicates(rows, doc_id=row).where(~F.col(row).eqNullSafe(F.col("component_id"))))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until every source has its share; a document comes once per copy taken."""
    rows, row = _numbered(docs)
    taken = mix_sources(rows, doc_id=row, draw_by=("doc_id", "text")).where("copies > 0").select(F.col(row).alias("taken"), "copies")
    same = F.struct(*(rows[row][k] for k in ("file", "place"))) == F.struct(*(taken["taken"][k] for k in ("file", "place")))
    copies = F.explode(F.sequence(F.lit(1).cast("long"), taken["copies"])).alias(row)
    return rows.join(taken, same).select(*(rows[c] for c in docs.columns), copies).drop(row)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixture", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        out = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
