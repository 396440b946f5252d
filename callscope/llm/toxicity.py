"""Toxic passages as the highest-scoring segments of a text.

Every token has a score: how much likelier it is in toxic than in clean texts,
as log-odds with Dirichlet priors, less a constant, so that ordinary text loses
points.  A linear scan (Ruzzo and Tompa 1999) finds all segments that no longer
or shorter segment beats.  How high the best segment of a clean text of a given
length gets by chance follows an extreme-value distribution (Karlin and Altschul
1990); it is fitted on clean texts.  A text is judged by its best segment or, if
that is less likely by chance, by the sum of its best two, three and so on (Karlin
and Altschul 1993).

The prior of a word is the estimate for its first letters, and theirs the one for
fewer letters, so an inflected form that was never seen is judged by its stem.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm import arrays
from callscope.llm.calibration import logistic, logistic_curve
from callscope.llm.tables import documents, held_out, labelled_sample

SAMPLE_ROWS = 20_000
THRESHOLD = 0.7

_WORD_BITS, _STEM_BITS = 20, 18
_STEM_BYTES = 4, 6
_PRIOR = 8.0
_COST = 1.5
_EULER = 0.5772156649
_FOLDS = 4

@dataclass(frozen=True)
class Tokens:
    """The lower-case letter runs of some texts: buckets, bounds per text, and places in code points."""

    words: np.ndarray
    roots: np.ndarray
    stems: np.ndarray
    texts: np.ndarray
    first: np.ndarray
    last: np.ndarray


def tokens(column: pa.Array) -> Tokens:
    data, bounds, starts, ends, texts = arrays.letter_runs(column)
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80, dtype=np.int64)])
    head = np.repeat(chars[bounds[:-1]], np.diff(texts))
    words = (arrays.word_hashes(data, starts, ends) >> np.uint64(64 - _WORD_BITS)).astype(np.int64)
    roots, stems = ((arrays.word_hashes(data, starts, np.minimum(starts + n, ends)) >> np.uint64(64 - _STEM_BITS)).astype(np.int64) for n in _STEM_BYTES)
    return Tokens(words, roots, stems, texts, chars[starts] - head, chars[ends] - head)


def segments(scores: list[float]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments ``(first, end, score)``, in one pass over the scores."""
    found: list[list] = []  # first, end, sum before, sum after, nearest earlier segment with a lower sum before it
    total = 0.0
    for at, score in enumerate(scores):
        before, total = total, total + score
        if score <= 0:
            continue
        first = at
        while True:
            link = len(found) - 1
            while link >= 0 and found[link][2] >= before:
                link = found[link][4]
            if link < 0 or found[link][3] >= total:
                found.append([first, at + 1, before, total, link])
                break
            first, before = found[link][0], found[link][2]
            del found[link:]
    return [(first, end, after - before) for first, end, before, after, _ in found]


def _text_segments(scores: np.ndarray, texts: np.ndarray) -> list[list[tuple[int, int, float]]]:
    """The maximal segments of each text, as token numbers within it.

    A run of gains or of losses is one step of the scan; no segment ends inside one.
    """
    if not len(scores):
        return [[] for _ in texts[1:]]
    gain = scores > 0
    new = np.ones(len(gain), bool)
    new[1:] = gain[1:] != gain[:-1]
    new[texts[:-1][texts[:-1] < texts[1:]]] = True
    heads = np.flatnonzero(new)
    sums = np.add.reduceat(scores, heads)
    places = np.append(heads, len(scores)).tolist()
    out = []
    for low, a, b in zip(texts[:-1].tolist(), *(np.searchsorted(heads, texts[k]).tolist() for k in (slice(None, -1), slice(1, None))), strict=True):
        out.append([(places[a + first] - low, places[a + end] - low, score) for first, end, score in segments(sums[a:b].tolist())])
    return out


@dataclass(frozen=True)
class ToxicityModel:
    """Document counts of words and stems, the chance scores of clean texts, and a curve to probability."""

    toxic: np.ndarray
    seen: np.ndarray
    stem_toxic: np.ndarray
    stem_seen: np.ndarray
    root_share: np.ndarray
    share: float
    spread: float = 1.0
    center: float = 0.0
    slope: float = 1.0
    shift: float = -5.0

    def passages(self, t: Tokens) -> list[list[tuple[int, int, float]]]:
        share = (self.stem_toxic[t.stems] + _PRIOR * self.root_share[t.roots]) / (self.stem_seen[t.stems] + _PRIOR)
        share = (self.toxic[t.words] + _PRIOR * share) / (self.seen[t.words] + _PRIOR)
        scores = np.log(share / (1 - share)) - np.log(self.share / (1 - self.share)) - _COST
        again = t.words[1:] == t.words[:-1]
        scores[1:][again] = np.minimum(scores[1:][again], 0)  # saying a word again adds no evidence
        return _text_segments(scores, t.texts)

    def surprise(self, found: list[list[float]], length: np.ndarray) -> np.ndarray:
        """How unlikely a clean text of that length has segments this good, as minus the log of the odds.

        The chance of the best r segments together follows from their sum; of
        all r the least likely counts, less the log of 2 for each more segment.
        """
        values = []
        for scores, least in zip(found, np.log(np.maximum(length, 1)).tolist(), strict=True):
            total, value, factorials = 0.0, None, 0.0
            for r, score in enumerate(sorted(scores, reverse=True) or [0.0], 1):
                total += self.spread * (score - self.center) - least
                if r == 1:
                    value = total
                    continue
                if total <= r:  # no evidence, and the formula holds for large sums only
                    break
                factorials += math.log(r) + math.log(r - 1)
                value = max(value, total - (r - 1) * math.log(total) + factorials - (r - 1) * math.log(2))
            values.append(value)
        return np.array(values)


def _token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of each fold and label every word and stem occurs."""
    sizes = {"word": _WORD_BITS, "root": _STEM_BITS, "stem": _STEM_BITS}
    counts = {kind: np.zeros((_FOLDS, 2, 1 << bits), np.int32) for kind, bits in sizes.items()}
    for part in arrays.text_slices(batches, "_text"):
        t = tokens(part["_text"])
        owner = np.repeat(np.arange(part.num_rows), np.diff(t.texts))
        fold, label = (part[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("_fold", "_label"))
        for kind, values in (("word", t.words), ("root", t.roots), ("stem", t.stems)):
            once = np.unique((owner << sizes[kind]) | values)
            row = once >> sizes[kind]
            np.add.at(counts[kind], (fold[row], label[row], once & ((1 << sizes[kind]) - 1)), 1)
    for kind, table in counts.items():
        fold, at = np.nonzero(table.sum(axis=1))
        columns = [pa.array([kind] * len(at), pa.string()), *map(pa.array, (fold, at, *table[fold, :, at].astype(np.int64).T))]
        yield pa.RecordBatch.from_arrays(columns, names=["kind", "fold", "bucket", "clean", "toxic"])


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, free, text: str = "text", doc_id: str = "doc_id", label: str = "toxic", rows: int = SAMPLE_ROWS
) -> ToxicityModel:
    """Learn from a bounded sample of whole texts, see :func:`labelled_sample`.

    All of them count for the words.  For the calibration each text is scored
    with the counts of the other folds only, as a new text would be.
    """
    sample = labelled_sample(docs, labels, text, doc_id, label, rows, free).withColumns(
        {"_label": F.col("_label").cast("int"), "_fold": F.pmod(F.xxhash64("_id", F.lit("fold")), F.lit(_FOLDS))}
    )
    sums = sample.mapInArrow(_token_counts, "kind string, fold long, bucket long, clean long, toxic long").groupBy("kind", "fold", "bucket")
    table = sums.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow()

    def counts(kind: str, bits: int) -> np.ndarray:
        """Toxic texts and all texts, by fold and bucket."""
        rows = table.filter(pc.equal(table["kind"], kind))
        found = np.zeros((2, _FOLDS, 1 << bits), np.float32)
        found[0, rows["fold"].to_numpy(), rows["bucket"].to_numpy()] = rows["toxic"].to_numpy()
        found[1, rows["fold"].to_numpy(), rows["bucket"].to_numpy()] = rows["toxic"].to_numpy() + rows["clean"].to_numpy()
        return found

    def model(words: np.ndarray, roots: np.ndarray, stems: np.ndarray) -> ToxicityModel:
        share = float((roots[0].sum() + 1) / (roots[1].sum() + 10))
        return ToxicityModel(*words, *stems, (roots[0] + _PRIOR * share) / (roots[1] + _PRIOR), share)

    tables = counts("word", _WORD_BITS), counts("root", _STEM_BITS), counts("stem", _STEM_BITS)
    final = model(*(x.sum(axis=1) for x in tables))
    others = [vars(model(*(x.sum(axis=1) - x[:, k] for x in tables))) for k in range(_FOLDS)]
    shared = docs.sparkSession.sparkContext.broadcast(others)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = [ToxicityModel(**m) for m in shared.value]
        for part in arrays.text_slices(batches, "_text"):
            for fold, one in enumerate(models):
                rows = part.filter(pc.equal(part["_fold"], fold))
                t = tokens(rows["_text"])
                scores = pa.array([[s for *_, s in x] for x in one.passages(t)], pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([rows["_label"], rows["_weight"], pa.array(np.diff(t.texts)), scores], names=["label", "weight", "length", "scores"])

    held = sample.mapInArrow(scored, "label int, weight double, length long, scores array<double>").toArrow()
    label_, weight, length = (held[c].to_numpy() for c in ("label", "weight", "length"))
    found = held["scores"].to_pylist()
    best = np.array([max(x, default=0.0) for x in found])
    clean = (label_ == 0) & (length > 0)
    spread, center = 1.0, 0.0
    if clean.sum() >= 20:
        for _ in range(20):  # the spread sets how much a text's length explains
            rest = best[clean] - np.log(length[clean]) / spread
            spread = float(np.clip(np.pi / (np.sqrt(6) * max(rest.std(), 1e-6)), 0.5, 5.0))
        center = float(rest.mean() - _EULER / spread)
    final = replace(final, spread=spread, center=center)
    if 0 < label_.sum() < len(label_):
        slope, shift = logistic_curve(final.surprise(found, length), label_, weight)
        final = replace(final, slope=slope, shift=shift)
    return final


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """A text's ``score`` (probability that it is toxic) and ``passages``.

    Passages (``start`` and ``end`` in code points, ``score``) are the segments
    that a clean text of that length would have less than once in twenty times,
    the strongest first.

    Null and empty texts, and texts without letters, have no passage and the
    lowest score for their length.
    """
    shared = SparkSession.active().sparkContext.broadcast(vars(model))  # plain arrays, so workers need not have this package
    kind = pa.struct([("score", pa.float64()), ("passages", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])))])

    def score(texts: pa.Array) -> pa.Array:
        model, out = ToxicityModel(**shared.value), []
        for part in arrays.text_slices([pa.RecordBatch.from_arrays([texts], names=["text"])], "text"):
            t = tokens(part["text"])
            length = np.diff(t.texts)
            found = model.passages(t)
            chances = logistic(model.slope * model.surprise([[s for *_, s in x] for x in found], length) + model.shift).tolist()
            least = model.center + (np.log(20) + np.log(np.maximum(length, 1))) / model.spread
            for low, limit, segments_, chance in zip(t.texts[:-1], least, found, chances, strict=True):
                passages = [{"start": int(t.first[low + a]), "end": int(t.last[low + b - 1]), "score": s} for a, b, s in sorted(segments_, key=lambda x: (-x[2], x[0])) if s >= limit]
                out.append({"score": chance, "passages": passages})
        return pa.array(out, kind)

    return F.arrow_udf(score, "struct<score:double,passages:array<struct<start:long,end:long,score:double>>>")(text)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per input row: the id column, ``score`` and ``passages``, see :func:`toxicity`.

    Rows are scored one by one, so repeated rows agree.  Ids may be null; other
    columns are ignored.
    """
    return docs.select(F.col(doc_id), toxicity(F.col(text), model).alias("_found")).select(doc_id, "_found.score", "_found.passages")


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score from a model that never saw the held-out third."""
    docs, labels = documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    model = fit_toxicity(docs, labels, ~held_out("_id", 3, 1))
    return score_toxicity(docs, model).select(
        "doc_id", held_out("doc_id", 3, 1).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "passages"
    )
