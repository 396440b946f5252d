"""The language of each word and text, by a linear-chain conditional random field.

Texts switch between languages, so words are labelled in context: features of a
word (itself, its first and last letters, its letter n-grams) say which language
it looks like, learned transitions how likely the language changes between two
words, and forward-backward gives each word's probabilities (Lafferty et al.
2001).  A text's language is the one that most of its words have.

Long texts are labelled in stretches, all stretches of a batch at once.  Each
begins and ends some words early and late, so that every word has its context.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm import arrays
from callscope.llm.tables import documents, held_out, labelled_sample

SAMPLE_ROWS, SAMPLE_CHARS = 4000, 4_000_000
CHAIN = 64
CORE, EDGE = 192, 32  # words that a stretch labels, and the words of context on both sides
UNKNOWN = "und"

_BUCKET_BITS = 16


def word_features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature buckets of all words, each with the number of its word."""
    number = np.arange(len(starts))
    found = [(number, arrays.word_hashes(data, starts, ends))]
    for n in (1, 2, 3):
        found.append((number, arrays.word_hashes(data, starts, np.minimum(starts + n, ends)) + np.uint64(n)))
        found.append((number, arrays.word_hashes(data, np.maximum(ends - n, starts), ends) + np.uint64(8 + n)))
    inner = np.maximum(ends - starts - 2, 0)  # n-grams of three bytes at every place
    owner = np.repeat(number, inner)
    at = np.repeat(starts - np.cumsum(inner) + inner, inner) + np.arange(len(owner))
    found.append((owner, arrays.word_hashes(data, at, at + 3) + np.uint64(16)))
    buckets = arrays.mixed(np.concatenate([h for _, h in found])) >> np.uint64(64 - _BUCKET_BITS)
    return np.concatenate([o for o, _ in found]), buckets.astype(np.int64)


def forward_backward(emissions: np.ndarray, real: np.ndarray, transitions: np.ndarray, moves: np.ndarray | None = None) -> np.ndarray:
    """Label probabilities at each place of each chain.

    ``emissions`` has place, chain and label; ``real`` marks the places in use,
    which come first in every chain.  The expected number of each transition
    is added to ``moves``, if given.
    """
    seen = np.exp(emissions - emissions.max(axis=2, keepdims=True))
    move = np.exp(transitions).astype(seen.dtype)
    length = len(seen)
    ahead, behind = np.empty_like(seen), np.ones_like(seen)
    ahead[0] = seen[0] / seen[0].sum(axis=1, keepdims=True)
    for t in range(1, length):
        now = (ahead[t - 1] @ move) * seen[t]
        ahead[t] = np.where(real[t, :, None], now / now.sum(axis=1, keepdims=True), ahead[t - 1])
    for t in range(length - 1, 0, -1):
        after = seen[t] * behind[t]
        if moves is not None:
            both = ahead[t - 1, :, :, None] * move * after[:, None, :]
            moves += (both / both.sum(axis=(1, 2), keepdims=True))[real[t]].sum(axis=0)
        now = after @ move.T
        behind[t - 1] = np.where(real[t, :, None], now / now.sum(axis=1, keepdims=True), behind[t])
    odds = ahead * behind
    return odds / odds.sum(axis=2, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """Weights by feature bucket and language, and between languages."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def word_probabilities(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The language probabilities of all words, and the bounds of each text in words."""
        data, _, starts, ends, texts = arrays.letter_runs(column)
        if not self.languages:
            return np.zeros((len(starts), 0)), texts
        _, first, word = np.unique(arrays.word_hashes(data, starts, ends), return_index=True, return_inverse=True)
        owner, buckets = word_features(data, starts[first], ends[first])
        scores = np.stack([np.bincount(owner, w[buckets], len(first)) for w in self.weights], axis=1).astype(np.float32)
        size = np.diff(texts)
        stretches = -(-size // CORE)
        text = np.repeat(np.arange(len(size)), stretches)
        first_of = np.cumsum(stretches) - stretches
        core = (np.arange(len(text)) - first_of[text]) * CORE
        low, high = np.maximum(core - EDGE, 0), np.minimum(core + CORE + EDGE, size[text])

        length = high - low
        chain = np.repeat(np.arange(len(text)), length)
        at = np.arange(len(chain)) - np.repeat(np.cumsum(length) - length, length)
        emissions = np.zeros((int(length.max(initial=1)), len(text), len(self.languages)), np.float32)
        real = np.zeros(emissions.shape[:2], bool)
        emissions[at, chain] = scores[word[(texts[:-1][text] + low)[chain] + at]]
        real[at, chain] = True
        place = np.arange(len(starts)) - np.repeat(texts[:-1], size)
        own = np.repeat(first_of, size) + place // CORE
        return forward_backward(emissions, real, self.transitions)[place - low[own], own], texts


def fit_chains(whole: list[str], languages: list[str], passes: int = 4, seed: int = 42) -> LanguageModel:
    """Learn from texts in one language each, cut up and joined into chains that switch between them."""
    known = sorted(set(languages))
    order = {name: k for k, name in enumerate(known)}
    weights, transitions = np.zeros((len(known), 1 << _BUCKET_BITS)), np.zeros((len(known), len(known)))
    data, _, starts, ends, texts = arrays.letter_runs(pa.array(whole, pa.string()))
    if len(known) < 2 or not len(starts):
        return LanguageModel(known, weights, transitions)
    _, first, word = np.unique(arrays.word_hashes(data, starts, ends), return_index=True, return_inverse=True)
    owner, buckets = word_features(data, starts[first], ends[first])
    by_word = np.argsort(owner, kind="stable")
    owner, buckets = owner[by_word], buckets[by_word]
    bounds = np.searchsorted(owner, np.arange(len(first) + 1))
    label = np.repeat([order[x] for x in languages], np.diff(texts))

    rng = np.random.default_rng(seed)
    squares, move_squares = np.full(weights.shape, 1e-6), np.full(transitions.shape, 1e-6)
    for _ in range(passes):
        # Runs of 4 to 40 words from all texts, in random order: the text switches where they meet.
        cuts = np.unique(np.concatenate([texts[:-1], np.cumsum(rng.integers(4, 41, len(starts) // 4))]))
        cuts = cuts[cuts < len(starts)]
        pieces = np.split(np.arange(len(starts)), cuts[1:])
        words = np.concatenate([pieces[i] for i in rng.permutation(len(pieces))])
        chains = words[: len(words) // CHAIN * CHAIN].reshape(-1, CHAIN) if len(words) >= CHAIN else words[None, :]
        for at in range(0, len(chains), 64):
            part = chains[at : at + 64].T
            flat = part.ravel()
            kind = word[flat]
            count = bounds[kind + 1] - bounds[kind]
            place = np.repeat(np.arange(len(flat)), count)
            used = buckets[np.repeat(bounds[kind] - np.cumsum(count) + count, count) + np.arange(len(place))]
            scores = np.stack([np.bincount(place, w[used], len(flat)) for w in weights], axis=1).reshape(*part.shape, -1)
            moves = np.zeros_like(transitions)
            chances = forward_backward(scores, np.ones(part.shape, bool), transitions, moves)
            truth = label[flat]
            wrong = chances.reshape(len(flat), -1)
            wrong[np.arange(len(flat)), truth] -= 1
            for k in range(len(known)):
                slope = np.bincount(used, wrong[place, k], 1 << _BUCKET_BITS) / part.shape[1]
                squares[k] += slope**2
                weights[k] -= 0.2 * slope / np.sqrt(squares[k])
            pairs = label[part]
            np.add.at(moves, (pairs[:-1].ravel(), pairs[1:].ravel()), -1)
            moves /= part.shape[1]
            move_squares += moves**2
            transitions -= 0.2 * moves / np.sqrt(move_squares)
    return LanguageModel(known, weights.astype(np.float32), transitions)


def fit_language(docs: DataFrame, free, text: str = "text", doc_id: str = "doc_id", lang: str = "lang", rows: int = SAMPLE_ROWS, chars: int = SAMPLE_CHARS) -> LanguageModel:
    """Learn from a bounded sample of whole texts with a known language, see :func:`labelled_sample`.
    Every language is in it, however rare."""
    sample = labelled_sample(docs, docs, text, doc_id, lang, rows, free, chars=chars).where("_text is not null")
    found = sample.select("_id", "_text", "_label").toArrow().sort_by([("_id", "ascending"), ("_text", "ascending")])
    return fit_chains(found["_text"].to_pylist(), found["_label"].to_pylist())


def predict_language(docs: DataFrame, model: LanguageModel, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The language of each text: the id column, ``lang_pred``, ``score`` and ``shares``.

    ``shares`` maps every language to its share of the text's words, ``score``
    is the largest of them; of equal shares the first language in order wins.
    Null texts and texts without a letter are ``und`` with score 0 and no
    shares, as is every text if nothing could be learned.  Repeated rows
    agree.  Ids may be null; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))  # plain arrays, so workers need not have this package

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageModel(**shared.value)
        for part in arrays.text_slices(batches, "_text"):
            chances, texts = model.word_probabilities(part["_text"])
            sums = np.diff(np.concatenate([np.zeros((1, len(model.languages))), np.cumsum(chances, axis=0)])[texts], axis=0)
            names, scores, shares = [], [], []
            for row, (size, total) in enumerate(zip(np.diff(texts).tolist(), sums, strict=True)):
                if size and model.languages and any(map(str.isalpha, part["_text"][row].as_py())):
                    share = np.clip(total / size, 0, 1).tolist()
                    top = int(np.argmax(total))
                    names.append(model.languages[top])
                    scores.append(share[top])
                    shares.append(list(zip(model.languages, share, strict=True)))
                else:
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    shares.append([])
            kind = pa.map_(pa.string(), pa.float64())
            yield pa.RecordBatch.from_arrays([part["_id"], pa.array(names), pa.array(scores), pa.array(shares, kind)], names=["_id", "lang_pred", "score", "shares"])

    id_type = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text"))
    return rows.mapInArrow(run, f"_id {id_type}, lang_pred string, score double, shares map<string,double>").withColumnRenamed("_id", doc_id)


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language from a model that never saw the held-out fifth."""
    docs = documents(spark, folder)
    model = fit_language(docs, ~held_out("_id", 5, 0))
    return predict_language(docs, model).select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), "lang_pred", "score")
