"""A text quality classifier: naive Bayes features under a linear support vector machine.

Each text is the set of its n-grams.  An n-gram counts as much as naive Bayes
would have it, by the log ratio of its frequencies in the two classes, and a
linear model with hinge loss is fitted on those values by dual coordinate
descent (Wang and Manning 2012, Hsieh et al. 2008).

N-grams are taken of the words and of their shapes: upper and lower case,
digits and marks, each run as one, and whether a word repeats the one before.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm import arrays
from callscope.llm.calibration import logistic, logistic_curve
from callscope.llm.tables import documents, held_out, labelled_sample

BUCKET_BITS = 18
SAMPLE_ROWS = 6000

_KINDS = np.arange(256, dtype=np.uint8)
_KINDS[list(range(ord("a"), ord("z") + 1))] = ord("a")
_KINDS[list(range(ord("A"), ord("Z") + 1))] = ord("A")
_KINDS[list(range(ord("0"), ord("9") + 1))] = ord("0")
_KINDS[128:] = ord("a")
_REPEATED = np.uint64(0x5851F42D4C957F2D)


def text_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each text as bucket numbers, end to end, and the bounds of each text."""
    data, bounds = arrays.utf8(column)
    starts, ends, texts = arrays.words(data, bounds)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(len(column) + 1, np.int64)
    owner = np.repeat(np.arange(len(column)), np.diff(texts))
    values = arrays.word_hashes(data, starts, ends)

    kinds = _KINDS[data]
    new = np.ones(len(kinds), bool)
    new[1:] = kinds[1:] != kinds[:-1]
    new[starts] = True
    kept = np.concatenate([[0], np.cumsum(new)])
    shapes = arrays.word_hashes(kinds[new], kept[starts], kept[ends])
    again = np.zeros(len(values), bool)
    again[1:] = (values[1:] == values[:-1]) & (owner[1:] == owner[:-1])
    shapes = shapes ^ (again * _REPEATED)

    found = []
    for tokens, lengths in ((values, (1, 2)), (shapes, (1, 2, 3))):
        for n in lengths:
            at = np.flatnonzero(np.arange(len(owner)) + n <= texts[owner + 1])
            grams = arrays.range_hashes(tokens, at, at + n) + np.uint64(n + 8 * (tokens is shapes))
            bucket = (arrays.mixed(grams) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
            found.append((owner[at] << BUCKET_BITS) | bucket)
    distinct = np.unique(np.concatenate(found))
    return distinct & ((1 << BUCKET_BITS) - 1), np.searchsorted(distinct >> BUCKET_BITS, np.arange(len(column) + 1))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in arrays.text_slices(batches, "_text"):
        buckets, bounds = text_features(part["_text"])
        lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(buckets.astype(np.int32)))
        yield pa.RecordBatch.from_arrays([part["_id"], part["_label"], part["_weight"], lists], names=["_id", "_label", "_weight", "buckets"])


@dataclass(frozen=True)
class LinearModel:
    """Weights per bucket, and a logistic curve from margin to probability."""

    weights: np.ndarray
    slope: float
    shift: float

    def scores(self, buckets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        sizes = np.diff(bounds)
        sums = np.diff(np.concatenate([[0.0], np.cumsum(self.weights[buckets], dtype=np.float64)])[bounds])
        return logistic(self.slope * sums / np.sqrt(np.maximum(sizes, 1)) + self.shift)


def fit_linear(texts: list[np.ndarray], labels: np.ndarray, weight: np.ndarray, cost: float = 1.0, passes: int = 12, seed: int = 42) -> LinearModel:
    """Fit on bucket lists and 0/1 labels; with one class only, every score is that class's share."""
    size = 1 << BUCKET_BITS
    total = len(labels)
    if not total or labels.min() == labels.max():
        share = (labels.sum() + 1) / (total + 2)
        return LinearModel(np.zeros(size, np.float32), 1.0, float(np.log(share / (1 - share))))
    counts = [np.bincount(np.concatenate([t for t, y in zip(texts, labels, strict=True) if y == k]), minlength=size) + 1.0 for k in (0, 1)]
    ratios = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())

    # Classes weigh the same; each text has the length of a unit in its features.
    signs = np.where(labels > 0, 1.0, -1.0)
    most = cost * total / (2 * np.where(labels > 0, labels.sum(), total - labels.sum()))
    scale = np.array([1 / np.sqrt(max(len(t), 1)) for t in texts])
    values = [ratios[t] * s for t, s in zip(texts, scale, strict=True)]
    norms = np.array([v @ v for v in values])
    weights, dual = np.zeros(size), np.zeros(total)
    rng = np.random.default_rng(seed)
    for _ in range(passes):
        for i in rng.permutation(total).tolist():
            if norms[i] == 0:
                continue
            gradient = signs[i] * (values[i] @ weights[texts[i]]) - 1
            moved = min(max(dual[i] - gradient / norms[i], 0.0), most[i])
            if moved != dual[i]:
                weights[texts[i]] += (moved - dual[i]) * signs[i] * values[i]
                dual[i] = moved
    margins = np.array([v @ weights[t] for v, t in zip(values, texts, strict=True)])
    return LinearModel((weights * ratios).astype(np.float32), *logistic_curve(margins, labels, weight))


def fit_quality(docs: DataFrame, labels: DataFrame, free, text: str = "text", doc_id: str = "doc_id", label: str = "quality", rows: int = SAMPLE_ROWS) -> LinearModel:
    """Learn from a bounded sample of whole texts, see :func:`labelled_sample`; their features reach the driver."""
    sample = labelled_sample(docs, labels, text, doc_id, label, rows, free)
    kinds = {f.name: f.dataType.simpleString() for f in sample.schema}
    found = sample.mapInArrow(_features, f"_id {kinds['_id']}, _label {kinds['_label']}, _weight double, buckets array<int>").toArrow().sort_by("_id")
    texts = [row.values.to_numpy().astype(np.int64) for row in found["buckets"]]
    return fit_linear(texts, found["_label"].to_numpy().astype(np.int64), found["_weight"].to_numpy())


def score_quality(docs: DataFrame, model: LinearModel, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Score each text: the id column and ``score``, the probability of the better class.

    Null, empty and blank texts have no features and get the score of a text
    that nothing is known about.  Rows are scored one by one, so repeated rows
    agree.  Ids may be null; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))  # plain arrays, so workers need not have this package

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LinearModel(**shared.value)
        for part in arrays.text_slices(batches, "_text"):
            scores = model.scores(*text_features(part["_text"]))
            yield pa.RecordBatch.from_arrays([part["_id"], pa.array(scores)], names=["_id", "score"])

    id_type = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text"))
    return rows.mapInArrow(run, f"_id {id_type}, score double").withColumnRenamed("_id", doc_id)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score from a model that never saw the held-out third."""
    docs, labels = documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    model = fit_quality(docs, labels, ~held_out("_id", 3, 1))
    return score_quality(docs, model).select(
        "doc_id", held_out("doc_id", 3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
