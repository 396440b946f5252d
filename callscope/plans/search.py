"""Searching conversations by words, over an index that deliveries extend.

The index is a log of batches with two tables: ``texts`` (which version of each call is
indexed, and its length) and ``words`` (how often each word occurs in it).  A
newer version of a call supersedes the older one by its place in ``texts``; its old
words stay and no longer count.  A search reads the words it asks for only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.current import latest_per_key
from ..session import scratch_path
from ..streaming.batches import BatchTable, children, numbered
from . import inputs

TEXTS = "call_id long, loaded_at timestamp, delivery_id long, call_ts timestamp_ntz, agent_id string, length long"
WORDS = "word string, call_id long, loaded_at timestamp, delivery_id long, times long"
VERSION = ["call_id", "loaded_at", "delivery_id"]


def _tables(spark: SparkSession, index: str) -> tuple[BatchTable, BatchTable]:
    return BatchTable(spark, f"{index}/texts", TEXTS, latest_per_key, order="call_id"), BatchTable(spark, f"{index}/words", WORDS)


def words_of(text: F.Column) -> F.Column:
    """All maximal runs of letters of any script, in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), F.lit(0))


def counted_words(rows: DataFrame, text: str) -> DataFrame:
    """One row for each word of each text, with ``times``, how often it occurs there.

    Words are counted inside their own row, so a task holds one text's words at a time.
    """
    kept = [c for c in rows.columns if c != text]
    listed = rows.select(*kept, F.sort_array(words_of(F.col(text))).alias("_words"))
    # Equal words lie side by side: where each begins, and how far it is to the next.
    begins = F.transform("_words", lambda word, i: F.when(~word.eqNullSafe(F.get("_words", i - 1)), i))
    begun = listed.withColumn("_begins", F.array_compact(begins))
    runs = F.transform("_begins", lambda at, k: F.struct(
        F.get("_words", at).alias("word"), (F.coalesce(F.get("_begins", k + 1), F.size("_words")) - at).cast("long").alias("times")))
    return begun.select(*kept, F.inline(runs))


def extend_index(calls: DataFrame, index: str, text: str = "transcript") -> None:
    """Take delivered calls into the index; those it has already, or has newer, are left out.

    The texts are listed after their words are written, so a run that fails halfway
    leaves the index as it was, and the next one replaces its words.
    """
    spark = calls.sparkSession
    texts, words = _tables(spark, index)
    last = max(numbered(children(spark, texts.path), "batch_id="), default=-1)
    batch_id = last + ("_SUCCESS" in children(spark, f"{texts.path}/batch_id={last}")) if last >= 0 else 0
    known = texts.current().select("call_id", F.struct("loaded_at", "delivery_id").alias("_known"))
    newer = F.col("_known").isNull() | (F.struct("loaded_at", "delivery_id") > F.col("_known"))
    new = latest_per_key(calls).join(known, "call_id", "left").filter(newer)
    found = counted_words(new.select(*VERSION, text), text).select("word", *VERSION, "times")
    # In order of the words, so that a search skips all files and row groups without its own;
    # the calls of a frequent word are spread over several files.
    words.write(found.repartitionByRange("word", "call_id").sortWithinPartitions("word", "call_id"), batch_id)
    texts.write(new.select(*VERSION, "call_ts", "agent_id", F.when(F.col(text).isNotNull(), F.size(words_of(F.col(text)))).cast("long").alias("length")), batch_id)


def search(spark: SparkSession, index: str, query: str, k: int = 20) -> DataFrame:
    """The ``k`` calls whose texts match the query's words best (BM25), ranked from 1."""
    texts, words = _tables(spark, index)
    current = texts.current().filter("length is not null")
    count, mean = current.agg(F.count(F.lit(1)), F.avg("length")).first()
    wanted = spark.range(1).select(F.array_distinct(words_of(F.lit(query)))).first()[0]
    found = words.rows().filter(F.col("word").isin(wanted)).join(current, VERSION)
    holders = {r["word"]: r["count"] for r in found.groupBy("word").count().collect()}  # at most the query's words
    score = F.lit(0.0)
    for word in sorted(holders):
        d = holders[word]
        weight = F.log(F.lit(1 + (count - d + 0.5) / (d + 0.5)))
        times = F.coalesce(F.sum(F.when(F.col("word") == word, F.col("times"))), F.lit(0))
        score = score + weight * 2.2 * times / (times + 0.3 + 0.9 * F.col("length") / (mean or 1.0))
    scored = found.groupBy("call_id", "call_ts", "agent_id", "length").agg(F.round(score, 6).alias("score"))
    best = scored.orderBy(F.col("score").desc(), "call_id").limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("score").desc(), "call_id"))  # k rows
    return best.select(rank.alias("rank_no"), "call_id", "call_ts", "agent_id", "score")


def search_transcripts(spark: SparkSession, folder: str, query: str = "infusion therapy gap payment", k: int = 20, index: str | None = None) -> DataFrame:
    """Find the conversations that best match an investigator's words.

    Deliveries are taken into the index in two runs; with an ``index`` that is there
    already, only what is new is added.
    """
    index = index or scratch_path(spark, "word_index")
    for part in inputs.halves(inputs.calls(spark, folder)):
        extend_index(part, index)
    return search(spark, index, query, k)
