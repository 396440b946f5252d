"""Removing long passages that occur more than once in a corpus.

Seed and extend.  Every window of ``window`` words has an anchor: the word
n-gram with the smallest hash inside it (winnowing), so equal windows agree on
their anchor wherever they stand.  Texts meet on the anchors that occur more
than once.  Around such an anchor the match is extended to both sides: over the
whole stretch of windows that share the anchor, and between stretches that agree
on one side only, window by window.  Windows that a text itself repeats are found
inside the text, and only the first of them meets those of other texts.  What is found is exact: a window counts as
repeated if and only if its word sequence also starts somewhere else.

No pair of occurrences is ever formed.  Occurrences are counted by hash, so a
passage in a third of all texts costs as much per text as one in two of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm import arrays
from callscope.llm.tables import documents, stored

WINDOW = 35
GRAM = 8

_ROW = ["_row_a", "_row_b"]
_ROW_SCHEMA = "_row_a long, _row_b int"


def _anchors(hashes: np.ndarray, span: int) -> np.ndarray:
    """For each place, where the smallest of the next ``span`` hashes stands (the first of equals)."""
    at = np.arange(len(hashes))
    done = 1
    while done < span:
        step = min(done, span - done)
        left, right = at[: len(at) - step], at[step:]
        at = np.where(hashes[left] <= hashes[right], left, right)
        done += step
    return at


def _window_repeats(values: np.ndarray, texts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows, and which of them equal an earlier one or any other one of their text."""
    text = np.repeat(np.arange(len(texts) - 1), np.diff(texts))
    at = np.flatnonzero(np.arange(len(values)) + window <= texts[text + 1])
    return at, *arrays.seen(arrays.range_hashes(values, at, at + window), text[at])


def _seeds(window: int, gram: int):
    """Per text, the stretches of consecutive windows that share an anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in arrays.text_slices(batches, "_text"):
            data, bounds = arrays.utf8(part["_text"])
            starts, ends, texts = arrays.words(data, bounds)
            if len(starts) < window:
                continue
            values = arrays.word_hashes(data, starts, ends)
            first = np.arange(len(values) - gram + 1)
            grams = arrays.range_hashes(values, first, first + gram)
            at = _anchors(grams, window - gram + 1)
            text = np.repeat(np.arange(len(texts) - 1), np.diff(texts))[: len(at)]
            used = np.zeros(len(at), bool)
            whole, earlier, _ = _window_repeats(values, texts, window)
            used[whole[~earlier]] = True
            new = np.ones(len(at), bool)
            new[1:] = (at[1:] != at[:-1]) | (text[1:] != text[:-1]) | (used[1:] != used[:-1])
            heads = np.flatnonzero(new)
            counts = np.diff(np.append(heads, len(new)))[used[heads]]
            heads = heads[used[heads]]
            if not len(heads):
                continue
            tails = heads + counts + window - 1
            stretch = arrays.range_hashes(values, heads, tails)
            # Of a window's words beside its anchor, at least half stand on one side.
            side = (window - gram + 1) // 2
            before, after = at[heads] - side, at[heads] + gram + side
            left = arrays.range_hashes(values, np.maximum(before, 0), at[heads] + gram)
            right = arrays.range_hashes(values, at[heads], np.minimum(after, len(values)))
            row = pa.array(text[heads])
            yield pa.RecordBatch.from_arrays(
                [
                    part["_row_a"].take(row),
                    part["_row_b"].take(row),
                    pa.array((heads - texts[text[heads]]).astype(np.int32)),
                    pa.array(counts.astype(np.int32)),
                    arrays.signed(grams[at[heads]]),
                    arrays.signed(stretch),
                    pa.array(left.view(np.int64).astype(np.int32), mask=before < heads),
                    pa.array(right.view(np.int64).astype(np.int32), mask=after > tails),
                ],
                names=[*_ROW, "first", "windows", "anchor", "stretch", "left", "right"],
            )

    return run


def _windows(window: int):
    """The hash of every single window in the stretches asked for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in arrays.text_slices(batches, "_text"):
            data, bounds = arrays.utf8(part["_text"])
            starts, ends, texts = arrays.words(data, bounds)
            values = arrays.word_hashes(data, starts, ends)
            asked = part["asked"]
            row = np.repeat(np.arange(part.num_rows), np.diff(asked.offsets.to_numpy()))
            asked = asked.flatten()
            first, count = (asked.field(k).to_numpy().astype(np.int64) for k in ("first", "windows"))
            which = np.repeat(np.arange(len(first)), count)
            step = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
            at = texts[row[which]] + first[which] + step
            yield pa.RecordBatch.from_arrays(
                [
                    part["_row_a"].take(pa.array(row[which])),
                    part["_row_b"].take(pa.array(row[which])),
                    pa.array((first[which] + step).astype(np.int32)),
                    asked.field("anchor").take(pa.array(which)),
                    arrays.signed(arrays.range_hashes(values, at, at + window)),
                ],
                names=[*_ROW, "first", "anchor", "hash"],
            )

    return run


def _without(window: int):
    """Each text without the words that its repeated windows cover."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in arrays.text_slices(batches, "_text"):
            data, bounds = arrays.utf8(part["_text"])
            starts, ends, texts = arrays.words(data, bounds)
            found = part["found"]
            row = np.repeat(np.arange(part.num_rows), np.diff(found.offsets.to_numpy()))
            found = found.flatten()
            head = texts[row] + found.field("first").to_numpy()
            at, _, other = _window_repeats(arrays.word_hashes(data, starts, ends), texts, window)
            gone = arrays.covered(len(starts), head, head + found.field("windows").to_numpy() + window - 1)
            gone |= arrays.covered(len(starts), at[other], at[other] + window)
            raw = data.tobytes()
            kept, removed, spans = [], [], []
            for low, high in zip(texts[:-1], texts[1:], strict=True):
                stay = np.flatnonzero(~gone[low:high]) + low
                kept.append(b" ".join([raw[a:b] for a, b in zip(starts[stay].tolist(), ends[stay].tolist(), strict=True)]))
                removed.append(int(high - low - len(stay)))
                heads, tails = arrays.runs(gone[low:high], np.array([0, high - low]))
                spans.append([{"first_word": a, "n_words": b - a} for a, b in zip(heads.tolist(), tails.tolist(), strict=True)])
            yield pa.RecordBatch.from_arrays(
                [
                    part["_id"],
                    pa.array(kept, pa.binary()).cast(pa.string()),
                    pa.array(np.diff(texts)),
                    pa.array(removed, pa.int64()),
                    pa.array(spans, pa.list_(pa.struct([("first_word", pa.int64()), ("n_words", pa.int64())]))),
                ],
                names=["_id", "kept_text", "n_words", "n_removed", "removed_spans"],
            )

    return run


def remove_repeats(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """Remove every word covered by a run of ``window`` words that also starts elsewhere.

    Elsewhere is any other place in any text, the same text included, so of
    two equal passages both go.  Windows are judged on the input.

    Returns one row per input row: the id column, ``kept_text`` (kept words
    joined by one space), ``n_words``, ``n_removed`` and ``removed_spans``
    (runs of removed words: first word and length).

    Null and empty texts have no words and give an empty text.  Texts shorter
    than ``window`` words are never cut.  A row that repeats is a second copy
    of its text, so both lose all their windows.  Ids may be null or repeat;
    other columns are ignored, whatever their names.
    """
    if not 0 < gram <= window:
        raise ValueError("gram must lie between 1 and window")
    rows = docs.select(F.col(doc_id).alias("_id"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    rows = rows.select("_id", "_text", F.xxhash64("_id", "_text").alias("_row_a"), F.hash("_text", "_id").alias("_row_b"))

    seeds = rows.select(*_ROW, "_text").mapInArrow(_seeds(window, gram), f"{_ROW_SCHEMA}, first int, windows int, anchor long, stretch long, left int, right int")
    shared = seeds.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    met = stored(seeds.join(shared, "anchor"))

    # One speaker stands for all equal stretches, so hot passages add one row.
    stretches = stored(
        met.groupBy("anchor", "stretch").agg(
            F.count("*").alias("copies"), F.min(F.struct(*_ROW, "first", "windows")).alias("speaker"), F.min("left").alias("left"), F.min("right").alias("right")
        )
    )
    whole = met.join(stretches.where("copies > 1").select("anchor", "stretch"), ["anchor", "stretch"]).select(*_ROW, "first", "windows")

    def alike(side: str) -> DataFrame:
        shared = stretches.where(F.col(side).isNotNull()).groupBy("anchor", side).agg(F.count("*").alias("n")).where("n > 1")
        return stretches.join(shared, ["anchor", side], "left_semi").select("speaker.*", "anchor")

    asked = alike("left").unionByName(alike("right")).groupBy(*_ROW).agg(F.collect_set(F.struct("first", "windows", "anchor")).alias("asked"))

    # The texts are dealt out once, by the same plan, for this join and the last one.
    singles = rows.join(asked, _ROW).mapInArrow(_windows(window), f"{_ROW_SCHEMA}, first int, anchor long, hash long")
    equal = singles.groupBy("anchor", "hash").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    extended = singles.join(equal, ["anchor", "hash"]).select(*_ROW, "first", F.lit(1).alias("windows"))
    found = whole.unionByName(extended).groupBy(*_ROW).agg(F.collect_set(F.struct("first", "windows")).alias("found"))

    none = F.array().cast("array<struct<first:int,windows:int>>")
    cut = rows.join(found, _ROW, "left").withColumn("found", F.coalesce("found", none))
    id_type = docs.schema[doc_id].dataType.simpleString()
    return cut.mapInArrow(
        _without(window),
        f"_id {id_type}, kept_text string, n_words long, n_removed long, removed_spans array<struct<first_word:long,n_words:long>>",
    ).withColumnRenamed("_id", doc_id)


def repeat_removal_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words repeated passages cost it and a digest of what stays."""
    cut = remove_repeats(documents(spark, folder))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
