"""The fixed test lexicon scorer, written as native column expressions.

It stands in for the pretrained classifier: offline, deterministic and
checkable in SQL.  It is a test double and does not measure sentiment.

Tokens are the matches of ``[a-z]+`` in the lower-cased chunk.  With weighted
totals P (positive) and N (negative), p = (P + 1) / (P + N + 2); the label is
POSITIVE when p >= 0.5, else NEGATIVE, and the score is max(p, 1 - p).
A chunk holding a run of more than 100 letters a-z/A-Z makes the scorer fail,
standing in for an inference error.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import NEGATIVE, NEUTRAL, POSITIVE

# Lexicon words and their weights.
POSITIVE_WORDS = ["the", "le", "der", "el"]  # weight 1
NEGATIVE_WORDS = ["of", "de", "und"]  # weight 1
STRONG_NEGATIVE_WORDS = [
    "idiot", "stupid", "loser", "pathetic", "trash",
    "scum", "clown", "worthless", "disgusting", "moron",
]  # weight 10
STRONG_WEIGHT = 10

TOKEN_PATTERN = "[a-z]+"
# A run this long makes the scorer fail on the chunk.
FAILURE_PATTERN = "[a-zA-Z]{101}"


# One pattern for every lexicon word, matched only as a whole token (a token
# is a maximal run of a-z, so no letter a-z may touch the match).
_HITS = "(?<![a-z])(" + "|".join(POSITIVE_WORDS + NEGATIVE_WORDS + STRONG_NEGATIVE_WORDS) + ")(?![a-z])"


def lexicon_totals(chunk: Column, once: bool = False) -> Column:
    """``struct<p int, n int>``: weighted positive and negative totals of a chunk.
    With ``once``, a word counts once however often it occurs.

    One native regular-expression scan extracts the lexicon words the chunk
    holds; only those few hits are weighed, not every token.
    """
    hits = F.regexp_extract_all(F.lower(chunk), F.lit(_HITS), 1)
    return F.aggregate(
        F.array_distinct(hits) if once else hits,
        F.struct(F.lit(0).alias("p"), F.lit(0).alias("n")),
        lambda acc, w: F.struct(
            (acc["p"] + F.when(w.isin(POSITIVE_WORDS), 1).otherwise(0)).alias("p"),
            (acc["n"] + F.when(w.isin(NEGATIVE_WORDS), 1).when(w.isin(STRONG_NEGATIVE_WORDS), STRONG_WEIGHT)
             .otherwise(0)).alias("n"),
        ),
    )


def prediction_from_totals(chunk: Column, totals: Column, inject_failures: bool = True) -> Column:
    """``struct<label string, score double, failed boolean>`` for one chunk."""
    p = (totals["p"] + 1).cast("double") / (totals["p"] + totals["n"] + 2).cast("double")
    ok = F.struct(
        F.when(p >= 0.5, F.lit(POSITIVE)).otherwise(F.lit(NEGATIVE)).alias("label"),
        F.greatest(p, 1 - p).alias("score"),
        F.lit(False).alias("failed"),
    )
    if not inject_failures:
        return ok
    failed = F.struct(F.lit(NEUTRAL).alias("label"), F.lit(0.5).alias("score"), F.lit(True).alias("failed"))
    return F.when(chunk.rlike(FAILURE_PATTERN), failed).otherwise(ok)


def lexicon_prediction(chunk: Column, inject_failures: bool = True) -> Column:
    """Prediction of one chunk column."""
    return prediction_from_totals(chunk, lexicon_totals(chunk), inject_failures)


def lexicon_scorer(inject_failures: bool = True, once: bool = False):
    """A scorer: maps an ``array<string>`` chunk column to an array of
    predictions.  Each chunk's totals are counted once, then turned into a
    label and a confidence."""

    def score(chunks: Column) -> Column:
        totals = F.transform(chunks, lambda c: F.struct(c.alias("c"), lexicon_totals(c, once).alias("t")))
        return F.transform(totals, lambda x: prediction_from_totals(x["c"], x["t"], inject_failures))

    return score


# Plain-Python form of the same rule, for model adapters and checks.
_WEIGHTS = {**{w: 1 for w in POSITIVE_WORDS}}
_NEG = {**{w: 1 for w in NEGATIVE_WORDS}, **{w: STRONG_WEIGHT for w in STRONG_NEGATIVE_WORDS}}
_TOKEN = re.compile(TOKEN_PATTERN)
_FAIL = re.compile(FAILURE_PATTERN)


def lexicon_predict_one(chunk: str, inject_failures: bool = True) -> tuple[str, float, bool]:
    if inject_failures and _FAIL.search(chunk):
        return NEUTRAL, 0.5, True
    toks = _TOKEN.findall(chunk.lower())
    pos = sum(_WEIGHTS.get(t, 0) for t in toks)
    neg = sum(_NEG.get(t, 0) for t in toks)
    p = (pos + 1) / (pos + neg + 2)
    return (POSITIVE if p >= 0.5 else NEGATIVE), max(p, 1 - p), False
