"""The documents that match given texts best, by summed term weights.

Documents are gone through in small blocks.  In each, the short lists of a query
(terms that few of its documents have) are summed term by term; the sums then
count as one more list.  Over this and the long lists the search goes on document by
document: lists whose greatest weights together cannot lift a document among the
best are only looked up for documents that others brought in, or not at all (a
hybrid of term-at-a-time and document-at-a-time evaluation, with the bounds of
Turtle and Flood 1995).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from callscope.llm import arrays
from callscope.llm.tables import documents, stored

QUERIES_AT_ONCE = 1000
BLOCK_ROWS = 1024
SHORT = 8  # lists with fewer than one in so many documents of a block are summed first

_TERM = np.zeros(256, bool)
_TERM[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_NO_ID = (1 << 63) - 1


def terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all terms (runs of letters, digits and characters beyond ASCII), and the bounds of each text."""
    data, bounds = arrays.utf8(column)
    starts, ends = arrays.runs(_TERM[data], bounds)
    return arrays.word_hashes(_LOWER[data], starts, ends), np.searchsorted(starts, bounds)


@dataclass(frozen=True)
class Queries:
    """Some queries as numbers of terms in a sorted vocabulary."""

    ids: pa.Array
    vocabulary: np.ndarray
    terms: list[np.ndarray]

    @classmethod
    def of(cls, table: pa.Table) -> Queries:
        """One query for each id; several texts of one id are one query."""
        hashes, bounds = terms(table["_text"].combine_chunks())
        found: dict[object, list[np.ndarray]] = {}
        for row, query in enumerate(table["_id"].to_pylist()):
            found.setdefault(query, []).append(hashes[bounds[row] : bounds[row + 1]])
        vocabulary = np.unique(hashes)
        return cls(
            pa.array(list(found), table.schema.field("_id").type), vocabulary, [np.searchsorted(vocabulary, np.unique(np.concatenate(x))) for x in found.values()]
        )


def _index(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """For each document with terms their number, and which terms of the vocabulary it has how often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in arrays.text_slices(batches, "_text"):
            hashes, bounds = terms(part["_text"])
            owner = np.repeat(np.arange(part.num_rows), np.diff(bounds))
            place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            known = vocabulary[place] == hashes
            pairs, counts = np.unique(owner[known] * len(vocabulary) + place[known], return_counts=True)
            offsets = pa.array(np.searchsorted(pairs, np.arange(part.num_rows + 1) * len(vocabulary)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int32))) for x in (pairs % len(vocabulary), counts)]
            yield pa.RecordBatch.from_arrays([part["_id"], pa.array(np.diff(bounds)), *lists], names=["_id", "size", "terms", "counts"])

    return docs.mapInArrow(run, "_id long, size long, terms array<int>, counts array<int>").where("size > 0")


def best_in_block(lists: list[tuple[np.ndarray, np.ndarray]], size: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The documents of a block that reach ``least`` in all, and their sums.

    ``lists`` hold document numbers, ascending, and their positive weights.
    """
    short = [x for x in lists if len(x[0]) * SHORT <= size]
    ranked = [(weights.max(), docs, weights) for docs, weights in lists if len(docs) * SHORT > size]
    if short:
        sums = np.bincount(np.concatenate([d for d, _ in short]), np.concatenate([w for _, w in short]), size).astype(np.int64)
        docs = np.flatnonzero(sums)
        ranked.append((sums.max(), docs, sums[docs]))
    ranked.sort(key=lambda x: x[0])

    bound, first = 0, 0
    while first < len(ranked) and bound + ranked[first][0] < least:
        bound += ranked[first][0]
        first += 1
    total = np.zeros(size, np.int64)
    for _, docs, weights in ranked[first:]:
        total[docs] += weights
    at = np.flatnonzero(total)
    for most, docs, weights in ranked[:first][::-1]:
        at = at[total[at] + bound >= least]
        bound -= most
        place = np.minimum(np.searchsorted(docs, at), len(docs) - 1)
        hit = docs[place] == at
        total[at[hit]] += weights[place[hit]]
    at = at[total[at] >= least]
    return at, total[at]


def _search(index: DataFrame, queries: Queries, weights: np.ndarray, documents: int, length: int, k: int) -> DataFrame:
    """The ``k`` best documents of each partition for each query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries.terms)
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                block = batch.slice(start, BLOCK_ROWS)
                size = block.num_rows
                ids = pc.fill_null(block["_id"], _NO_ID).to_numpy()
                owner = np.repeat(np.arange(size), pc.list_value_length(block["terms"]).to_numpy())
                term = block["terms"].flatten().to_numpy().astype(np.int64)
                count = block["counts"].flatten().to_numpy().astype(np.int64)
                norm = 50 + 50 * block["size"].to_numpy() * documents // length
                weight = weights[term] * (1_000_000_000 * count // (1000 * count + 20 * norm[owner]))
                order = np.argsort(term, kind="stable")
                order = order[weight[order] > 0]
                owner, weight = owner[order], weight[order]
                ends = np.searchsorted(term[order], np.arange(len(weights) + 1)).tolist()
                for query, wanted in enumerate(queries.terms):
                    lists = [(owner[a:b], weight[a:b]) for a, b in ((ends[t], ends[t + 1]) for t in wanted.tolist()) if a < b]
                    scores, found = best[query]
                    at, sums = best_in_block(lists, size, int(scores[-1]) if len(scores) == k else 1)
                    if len(at):
                        scores, found = np.concatenate([scores, sums]), np.concatenate([found, ids[at]])
                        top = np.lexsort((found, -scores))[:k]
                        best[query] = scores[top], found[top]
        owner = np.repeat(np.arange(len(best)), [len(s) for s, _ in best])
        if len(owner):
            found = np.concatenate([x for _, x in best])
            columns = [queries.ids.take(pa.array(owner)), pa.array(found, mask=found == _NO_ID), pa.array(np.concatenate([s for s, _ in best]))]
            yield pa.RecordBatch.from_arrays(columns, names=["query", "doc", "score"])

    kind = {pa.int64(): "long", pa.int32(): "int"}.get(queries.ids.type, "string")
    return index.mapInArrow(run, f"query {kind}, doc long, score long")


def rank_documents(
    docs: DataFrame, queries: DataFrame, k: int = 50, text: str = "text", doc_id: str = "doc_id", query_id: str = "item_id", query_text: str = "text"
) -> DataFrame:
    """The ``k`` documents that match each query best: the query's id, ``rank``, the document's id and ``score``.

    A term weighs more the fewer documents have it, and counts less the longer the
    document and the more often it occurs there; all of it in integers, so
    results do not depend on how rows are spread.  Equal scores rank by id.

    Documents that share no term with a query are not returned, so null and empty
    texts never are, and an empty query or table gives no rows.  Texts are read
    whole.  Repeated documents each take a rank; a document without an id comes
    after its equals.  Several texts under one query id are one query.  Ids of
    documents are integers.  Other columns are ignored.

    Queries are sent to all tasks about ``QUERIES_AT_ONCE`` at a time; each such
    part reads the documents once.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("_id"), F.col(text).alias("_text"))
    asked = queries.select(F.col(query_id).alias("_id"), F.col(query_text).alias("_text"))
    parts = -(-asked.count() // QUERIES_AT_ONCE)
    found = []
    for part in range(parts):
        some = Queries.of(asked.where(F.pmod(F.xxhash64("_id"), F.lit(parts)) == part).toArrow())
        if not len(some.vocabulary):
            continue
        index = stored(_index(rows, some.vocabulary))
        count, length = index.agg(F.count("*"), F.sum("size")).first()
        holders = np.zeros(len(some.vocabulary), np.int64)
        for row in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holders[row["term"]] = row["count"]
        weights = np.array([math.floor(1000 * math.log((2 * count + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
        found.append(_search(index, some, weights, count, length or 1, k))
    if not found:
        kind = queries.schema[query_id].dataType.simpleString()
        return docs.sparkSession.createDataFrame([], f"`{query_id}` {kind}, rank int, `{doc_id}` long, score long")
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("doc").asc_nulls_last())
    ranked = reduce(DataFrame.unionAll, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("query").alias(query_id), "rank", F.col("doc").alias(doc_id), "score")


def ranking_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each item of the ``benchmark`` table best."""
    return rank_documents(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
