"""Quality rules for texts that repeat themselves.

Rolling hashes of several n-gram lengths find the words that stand inside an
n-gram seen before in the same text, and line hashes the lines seen before.
What counts is how much of the text's characters they cover.  All texts of a
batch are measured together as NumPy arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm import arrays
from callscope.llm.tables import documents

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


@dataclass(frozen=True)
class RepetitionRules:
    """Limits above which a text is rejected."""

    min_words: int = 50
    #: Words inside 3-word windows that occur twice or more, in percent of all words.
    max_repeat_words_pct: int = 50
    #: Symbols for each hundred words.
    max_symbols_pct: int = 30
    #: Share of word characters inside n-grams seen before, by n-gram length.
    max_seen: dict[int, float] = field(default_factory=lambda: {5: 0.30, 7: 0.28, 10: 0.25})
    #: Share of word characters inside lines seen before.
    max_seen_lines: float = 0.30


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[bounds])


def measure(column: pa.Array, lengths: tuple[int, ...]) -> dict[str, np.ndarray]:
    """Counts and covered characters for each text of a column."""
    data, bounds = arrays.utf8(column)
    starts, ends, texts = arrays.words(data, bounds)
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80, dtype=np.int64)])
    size = chars[ends] - chars[starts]
    owner = np.repeat(np.arange(len(column)), np.diff(texts))
    values = arrays.word_hashes(data, starts, ends)

    def grams(n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        at = np.flatnonzero(np.arange(len(owner)) + n <= texts[owner + 1]) if len(owner) else np.zeros(0, np.int64)
        return at, *arrays.seen(arrays.range_hashes(values, at, at + n), owner[at])

    out = {"n_words": np.diff(texts), "word_chars": _sums(size, texts), "n_symbols": _sums(_SYMBOL[data], bounds)}
    at, _, other = grams(3)
    out["n_repeat_words"] = _sums(arrays.covered(len(size), at[other], at[other] + 3), texts)
    for n in lengths:
        at, earlier, _ = grams(n)
        out[f"seen_{n}"] = _sums(size * arrays.covered(len(size), at[earlier], at[earlier] + n), texts)

    breaks = np.flatnonzero(data == 10)
    heads, tails = np.sort(np.concatenate([bounds[:-1], breaks + 1])), np.sort(np.concatenate([breaks, bounds[1:]]))
    first, last = np.searchsorted(starts, heads), np.searchsorted(starts, tails)
    full = first < last
    heads, tails, first, last = heads[full], tails[full], first[full], last[full]
    earlier, _ = arrays.seen(arrays.word_hashes(data, heads, tails), owner[first])
    out["n_dup_lines"] = np.bincount(owner[first[earlier]], minlength=len(column))
    out["seen_lines"] = _sums(size * arrays.covered(len(size), first[earlier], last[earlier]), texts)
    return out


def repetition_quality(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", rules: RepetitionRules | None = None) -> DataFrame:
    """Measure how much each text repeats itself and whether it passes the rules.

    Returns one row per input row: the id column, ``n_words``, ``word_chars``
    (characters in words), ``n_symbols``, ``n_dup_lines`` (lines equal to an
    earlier one), ``n_repeat_words`` (words in 3-word windows that occur twice
    or more), ``base_failed`` (too short or too many repeated words),
    ``seen_share`` (the largest share of characters inside n-grams seen
    before), ``seen_lines_share`` and ``kept``.

    Null and empty texts have no words and are rejected as too short.  Rows
    are judged one by one, so repeated rows agree.  Ids may be null; other
    columns are ignored.
    """
    rules = rules or RepetitionRules()
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in arrays.text_slices(batches, "_text"):
            m = measure(part["_text"], tuple(rules.max_seen))
            chars = np.maximum(m["word_chars"], 1)
            shares = {n: m[f"seen_{n}"] / chars for n in rules.max_seen}
            lines = m["seen_lines"] / chars
            failed = (m["n_words"] < rules.min_words) | (100 * m["n_repeat_words"] > rules.max_repeat_words_pct * m["n_words"])
            passed = ~failed & (lines <= rules.max_seen_lines) & (100 * m["n_symbols"] <= rules.max_symbols_pct * m["n_words"])
            for n, most in rules.max_seen.items():
                passed &= shares[n] <= most
            top = np.max([*shares.values(), np.zeros(len(chars))], axis=0)
            yield pa.RecordBatch.from_arrays(
                [part["_id"], *(pa.array(m[c].astype(np.int64)) for c in counts), *map(pa.array, (failed, top, lines, passed))],
                names=["_id", *counts, "base_failed", "seen_share", "seen_lines_share", "kept"],
            )

    id_type = docs.schema[doc_id].dataType.simpleString()
    schema = f"_id {id_type}, {', '.join(f'{c} long' for c in counts)}, base_failed boolean, seen_share double, seen_lines_share double, kept boolean"
    rows = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text"))
    return rows.mapInArrow(run, schema).withColumnRenamed("_id", doc_id)


def repetition_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's repetition measures and verdict."""
    return repetition_quality(documents(spark, folder))
