"""Packing tokenized documents into training sequences of a fixed length.

Documents longer than a sequence are cut.  The pieces go to random groups, and
each group is packed on its own by first-fit decreasing: longest piece first,
into the first sequence with room for it.  That sequence is found in a
tournament tree whose nodes hold the most room below them.  Groups are large
enough for their last, half-filled sequence not to matter, and small enough for
one task.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from callscope.llm import arrays
from callscope.llm.tables import documents

LENGTH = 2048
GROUP = 1024
#: Very long documents are dealt to more groups, so that one has about so many bytes of text at most.
GROUP_BYTES = 1 << 26
END_ID = 1

_ENDING = "</w>"
#: Letters with marks behind them.
_SIMPLE = r"^(?P<letters>\p{L}+)(?P<marks>[.,;:!?)*#$%&|\-]*)$"
#: Capitals with more than one lower case, of which tokenizers and Arrow choose different ones.
_AMBIGUOUS = "[\u03a3\u0130]"
_KEPT_WORDS = 500_000
_SLICE_BYTES = 1 << 22


def _strings(words: pa.Array) -> list[str]:
    return words.to_numpy(zero_copy_only=False).tolist()  # much faster than to_pylist


def _binary(ids: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Token ids end to end as one binary value for each word, given where each word ends."""
    bounds = np.concatenate([[0], 4 * ends]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(bounds), pa.py_buffer(ids.astype("<u4"))])


class _Store:
    """The ids of the words seen so far.  It starts again when it is full, so memory is bounded."""

    def __init__(self, encode: Callable[[list[str]], pa.Array]):
        self.encode = encode
        self.words, self.ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())

    def __call__(self, words: pa.Array) -> pa.Array:
        different = words.dictionary_encode()
        if len(self.words) > _KEPT_WORDS:
            self.words, self.ids = self.words[:0], self.ids[:0]
        places = pc.index_in(different.dictionary, self.words)
        missing = places.is_null()
        new = different.dictionary.filter(missing)
        places = places.fill_null(0).to_numpy().copy()
        places[missing.to_numpy(zero_copy_only=False)] = np.arange(len(self.words), len(self.words) + len(new))
        if len(new):
            self.words = pa.concat_arrays([self.words, new])
            self.ids = pa.concat_arrays([self.ids, self.encode(_strings(new))])
        return self.ids.take(pa.array(places).take(different.indices))


class WordEncoder:
    """Token ids of texts, for tokenizers that treat words apart and drop white space.

    Words repeat, so each different one is looked at once per call, and the ids of its
    letters and of its marks are kept for later calls.  New plain words are encoded
    many at a time: each ends with a token marked as word end.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        # Words of lower-case letters in normal form need neither normalizing nor splitting.
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith(_ENDING)]] = True
        self.letters, self.others = _Store(self._encode_plain), _Store(self._encode_each)

    def _encode_each(self, words: list[str]) -> pa.Array:
        ids = [self.tokenizer.encode(word, add_special_tokens=False).ids for word in words]
        return _binary(np.array([i for word in ids for i in word], "<u4"), np.cumsum([len(word) for word in ids]))

    def _encode_plain(self, words: list[str]) -> pa.Array:
        parts = []
        for at in range(0, len(words), 1000):
            part = words[at : at + 1000]
            ids = np.array(self.plain.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0].ids, "<u4")
            ends = np.flatnonzero(self.ends[ids]) + 1
            parts.append(_binary(ids, ends) if len(ends) == len(part) and "" not in part else self._encode_each(part))
        return pa.concat_arrays(parts)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each UTF-8 text as little-endian unsigned 32-bit numbers."""
        split = pc.ascii_split_whitespace(pa.array(texts, pa.large_binary()).cast(pa.large_string()))
        words = split.flatten().dictionary_encode()
        different = words.dictionary
        simple = pc.extract_regex(different, _SIMPLE)
        normal = pa.array([is_normalized("NFC", word) for word in _strings(different)], pa.bool_())
        whole = pc.or_(pc.or_(simple.is_null(), pc.match_substring_regex(different, _AMBIGUOUS)), pc.invert(normal))
        # A word is its letters in lower case and the marks behind them, or no letters and the word as it is.
        letters = pc.if_else(whole, "", pc.utf8_lower(pc.struct_field(simple, "letters")))
        others = pc.if_else(whole, different, pc.struct_field(simple, "marks"))
        ids = pc.binary_join_element_wise(self.letters(letters), self.others(others), pa.scalar(b"", pa.large_binary())).take(words.indices)
        # The ids of all words lie end to end.
        bounds = np.frombuffer(ids.buffers()[1], np.int64)[split.offsets.to_numpy()].tolist()
        data = memoryview(ids.buffers()[2] or b"")
        return [bytes(data[start:end]) for start, end in zip(bounds, bounds[1:])]


def _pieces(path: str, length: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = WordEncoder(path)
        end = np.array([end_id], "<u4").tobytes()
        for part in arrays.text_slices(batches, "_text", _SLICE_BYTES):
            rows, starts, totals, pieces = [], [], [], []
            for row, ids in enumerate(encoder.encode(pc.fill_null(part["_text"], "").cast(pa.binary()).to_pylist())):
                ids += end
                cuts = range(0, len(ids), 4 * length)
                rows += [row] * len(cuts)
                starts += [at // 4 for at in cuts]
                totals += [len(ids) // 4] * len(cuts)
                pieces += [ids[at : at + 4 * length] for at in cuts]
            yield pa.RecordBatch.from_arrays(
                [
                    part["_id"].take(pa.array(rows, pa.int64())),
                    pa.array(starts, pa.int64()),
                    pa.array([len(x) // 4 for x in pieces], pa.int64()),
                    pa.array(totals, pa.int64()),
                    pa.array(pieces, pa.binary()),
                ],
                names=["_id", "start", "length", "doc_tokens", "ids"],
            )

    return run


def first_fit_decreasing(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each item and its place inside, longest items first into the first bin with room."""
    leaves = 1 << max(1, int(len(lengths) - 1).bit_length())
    most = [room] * (2 * leaves)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for item in np.argsort(-lengths, kind="stable").tolist():
        need, node = int(lengths[item]), 1
        while node < leaves:
            node *= 2
            node += most[node] < need
        bins[item], offsets[item] = node - leaves, room - most[node]
        most[node] -= need
        while node := node // 2:
            most[node] = max(most[2 * node], most[2 * node + 1])
    return bins, offsets


def _pack(length: int):
    def run(key: tuple, group: pa.Table) -> pa.Table:
        # Pieces come in any order after the shuffle; the same ones are packed the same way.
        group = group.sort_by([("start", "ascending"), ("_id", "ascending"), ("ids", "ascending")])
        bins, offsets = first_fit_decreasing(group["length"].to_numpy(), length)
        group = group.drop_columns(["_group"])
        return group.append_column("sequence_id", pa.array((key[0].as_py() << 32) + bins)).append_column("offset", pa.array(offsets))

    return run


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    text: str = "text",
    doc_id: str = "doc_id",
    length: int = LENGTH,
    end_id: int = END_ID,
    group: int = GROUP,
    seed: int = 42,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of ``length`` tokens.

    ``tokenizer`` is the path of a ``tokenizers`` file with word-end tokens, on
    every worker.  Every document ends with ``end_id``.

    Returns one row per piece of a document: the id column, ``start`` (tokens
    of the document before it), ``length``, ``doc_tokens``, ``ids`` (little-endian
    unsigned 32-bit token ids), ``sequence_id`` and ``offset`` (its place in the
    sequence).  The pieces of a sequence follow each other without gaps.

    Null and empty texts are a single end token.  Repeated rows are packed as
    documents of their own; their pieces can only be told apart by place.  Ids
    may be null; other columns are ignored.
    """
    id_type = docs.schema[doc_id].dataType.simpleString()
    schema = f"_id {id_type}, start long, length long, doc_tokens long, ids binary"
    rows = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text"))
    number, size = rows.agg(F.count("*"), F.sum(F.octet_length("_text"))).first()
    groups = max(1, round(number / group), (size or 0) // GROUP_BYTES)
    pieces = rows.mapInArrow(_pieces(tokenizer, length, end_id), schema)
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(F.lit(seed), "_id", "start", F.crc32("ids")), F.lit(groups)))
    return dealt.groupBy("_group").applyInArrow(_pack(length), f"{schema}, sequence_id long, offset long").withColumnRenamed("_id", doc_id)


def default_tokenizer() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies, with a checksum of its tokens."""
    packed = pack_documents(documents(spark, folder), default_tokenizer())
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
