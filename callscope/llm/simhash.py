"""Near-duplicate texts by SimHash fingerprints and a self-join of their binary trie.

A fingerprint has one bit per position, set where more than half of the text's
word shingles have it set in their hash, so similar texts differ in few bits.
Pairs within the allowed distance are found by walking a binary trie of the
fingerprints against itself: two nodes go down together, differing bits add up,
and a pair of nodes is left as soon as its bits exceed the error budget.

Fingerprints that differ in at most ``d`` bits differ in at most ``d // 2`` of
them in one of their halves.  The trie is therefore walked twice, once with each
half first, and the first half has that smaller budget: most node pairs end
within a few levels.  The top levels of the trie are dealt out as cells, each
joined with itself and with the cells that are within budget of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from callscope.llm import arrays
from callscope.llm.components import components
from callscope.llm.tables import documents, stored

SHINGLE = 3
DISTANCE = 3
CELL = 2048

_HASH_SEED = 42
_LANES = np.uint64(0x0101010101010101)
_FRONTIER = 1 << 17


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each of the 64 bits set, lowest bit first."""
    counts = np.zeros((8, 8), np.int64)
    for bit in range(8):
        lanes = (hashes >> np.uint64(bit)) & _LANES
        # Eight byte-wide counters share a word; 255 additions cannot overflow them.
        sums = np.add.reduceat(lanes, np.arange(0, len(lanes), 255))
        counts[:, bit] = sums.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return counts.ravel()


def fingerprint(text: str, shingle: int = SHINGLE) -> int:
    """The 64-bit SimHash of one text; zero if it has no word."""
    tokens = text.encode().lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1)
    starts = [0, *ends[:-1].tolist()]
    tails = (ends - 1)[min(shingle, len(tokens)) - 1 :].tolist()
    digest = partial(xxh64_intdigest, seed=_HASH_SEED)
    hashes = np.fromiter((digest(joined[a:b]) for a, b in zip(starts, tails, strict=False)), np.uint64, len(tails))
    return int(np.packbits(2 * _bit_counts(hashes) > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in arrays.text_slices(batches, "_text"):
            prints = np.fromiter((fingerprint(x or "", shingle) for x in part["_text"].to_pylist()), np.uint64, part.num_rows)
            yield pa.RecordBatch.from_arrays([part["_id"], arrays.signed(prints)], names=["_id", "print"])

    return run


def _join_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Roots of the components after linking places ``a`` and ``b``."""
    while True:
        low, high = np.minimum(roots[a], roots[b]), np.maximum(roots[a], roots[b])
        apart = low < high
        if not apart.any():
            return roots
        np.minimum.at(roots, high[apart], low[apart])
        while not np.array_equal(deeper := roots[roots], roots):
            roots = deeper


def walk_trie(keys: np.ndarray, pairs: np.ndarray, depth: int, half_budget: int, budget: int) -> np.ndarray:
    """Link the keys within ``budget`` bits by walking pairs of trie nodes together.

    ``keys`` are sorted and distinct; a node is a range of them that share
    their first ``depth`` bits.  ``pairs`` has a row for each pair of nodes to
    begin with: first and end of one, first and end of the other, bits that
    differ so far.  In the first 32 bits at most ``half_budget`` may differ.
    Returns for each key the place of the first key of its component.

    Pairs wait on a stack and go down in blocks, so memory stays bounded.
    """
    roots = np.arange(len(keys))
    stack = [(depth, pairs)]
    ones: dict[int, np.ndarray] = {}
    while stack:
        depth, pairs = stack.pop()
        if len(pairs) > _FRONTIER:
            stack += [(depth, pairs[at : at + _FRONTIER]) for at in range(0, len(pairs), _FRONTIER)]
            continue
        single = (pairs[:, 1] - pairs[:, 0] == 1) & (pairs[:, 3] - pairs[:, 2] == 1)
        a, b = pairs[single, 0], pairs[single, 2]
        near = (np.bitwise_count(keys[a] ^ keys[b]) <= budget) & (a != b)
        roots = _join_roots(roots, a[near], b[near])
        pairs = pairs[~single]
        if not len(pairs) or depth == 64:
            continue
        if depth not in ones:
            ones[depth] = np.concatenate([[0], np.cumsum((keys >> np.uint64(63 - depth)) & np.uint64(1)).astype(np.int64)])
        a0, a2, b0, b2, bits = pairs.T
        a1, b1 = a2 - (ones[depth][a2] - ones[depth][a0]), b2 - (ones[depth][b2] - ones[depth][b0])
        allowed = half_budget if depth < 32 else budget
        other = a0 != b0  # a node beside itself needs only one of its two mixed pairs
        below = np.concatenate(
            [
                np.stack([a0, a1, b0, b1, bits], axis=1),
                np.stack([a1, a2, b1, b2, bits], axis=1),
                np.stack([a0, a1, b1, b2, bits + 1], axis=1),
                np.stack([a1, a2, b0, b1, bits + 1], axis=1)[other],
            ]
        )
        alive = (below[:, 0] < below[:, 1]) & (below[:, 2] < below[:, 3]) & (below[:, 4] <= allowed)
        stack.append((depth + 1, below[alive]))
    return roots


def _swap_halves(keys: np.ndarray) -> np.ndarray:
    return (keys << np.uint64(32)) | (keys >> np.uint64(32))


def _link_cell(depth: int, distance: int):
    """Links among one cell of the trie and the smaller cells within budget of it."""

    def run(key: tuple, cell: pa.Table) -> pa.Table:
        turned, home = (x.as_py() for x in key)
        keys = np.sort(cell["print"].to_numpy().view(np.uint64))
        keys = np.sort(_swap_halves(keys)) if turned else keys
        tops = (keys >> np.uint64(64 - depth)).astype(np.int64)
        nodes, first = np.unique(tops, return_index=True)
        end = np.append(first[1:], len(keys))
        bits = np.bitwise_count(nodes ^ home).astype(np.int64)
        own = np.flatnonzero(nodes == home)
        if not len(own):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        mine = np.repeat(own, len(nodes))
        pairs = np.stack([first[mine], end[mine], first, end, bits], axis=1).astype(np.int64)
        roots = walk_trie(keys, pairs, depth, distance // 2, distance)
        linked = np.flatnonzero(roots != np.arange(len(roots)))
        back = _swap_halves(keys) if turned else keys
        return pa.table({"a": arrays.signed(back[linked]), "b": arrays.signed(back[roots[linked]])})

    return run


def _cells(depth: int, reach: int) -> list[int]:
    """Patterns of at most ``reach`` set bits among ``depth``: the way to every cell within budget."""
    found = {0}
    for _ in range(reach):
        found |= {x | 1 << bit for x in found for bit in range(depth)}
    return sorted(found)


def link_fingerprints(prints: DataFrame, distance: int = DISTANCE, cell: int = CELL) -> DataFrame:
    """Links that join all fingerprints within ``distance`` bits, transitively.

    ``prints`` has distinct fingerprints in the long column ``print``.  Returns
    links ``(a, b)`` such that two fingerprints within ``distance`` bits always
    are in one component; not every close pair gets a link of its own.
    """
    if not 0 <= distance < 8:
        raise ValueError("distance must lie between 0 and 7")
    depth = min(30, max(3, (prints.count() // cell).bit_length()))
    turned = F.explode(F.array(F.lit(False), F.lit(True))).alias("turned")
    both = prints.select("print", turned)
    key = F.when(F.col("turned"), F.shiftleft("print", 32).bitwiseOR(F.shiftrightunsigned("print", 32))).otherwise(F.col("print"))
    top = F.shiftrightunsigned(key, 64 - depth)
    masks = F.array(*(F.lit(x).cast("long") for x in _cells(depth, distance // 2)))
    # Each pair of cells meets once, in the smaller of the two.
    dealt = both.select("print", "turned", top.alias("top")).select(
        "print", "turned", F.explode(F.filter(F.transform(masks, lambda x: F.col("top").bitwiseXOR(x)), lambda x: x <= F.col("top"))).alias("cell")
    )
    return dealt.groupBy("turned", "cell").applyInArrow(_link_cell(depth, distance), "a long, b long")


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """Group the texts whose SimHash fingerprints differ in few bits.

    Letters A to Z count as lower case.  A text is fingerprinted by the XXH64
    hashes (seed 42) of its runs of ``shingle`` words, repeats included; a
    shorter text by its whole word sequence.  Texts within ``distance`` bits
    are linked, and links are followed from text to text.

    Returns one row per input row: the id column, ``fingerprint`` (16
    lowercase hex digits) and ``component_id``, the smallest id in the group.

    Null, empty and blank texts have fingerprint zero and are grouped like any
    other.  Equal rows share a group.  A null id gets its group's id, which is
    null only if all ids in the group are.  Other columns are ignored.
    """
    id_type = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text"))
    prints = stored(rows.mapInArrow(_fingerprints(shingle), f"_id {id_type}, print long"))
    classes = stored(prints.groupBy("print").agg(F.min("_id").alias("least")))
    linked = components(link_fingerprints(classes.select("print"), distance), "a", "b").withColumnRenamed("node", "print")
    rooted = classes.join(linked, "print", "left").withColumn("root", F.coalesce("root", "print"))
    groups = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.select("print", "root").join(groups, "root").drop("root")
    return prints.join(named, "print").select(
        F.col("_id").alias(doc_id), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and the smallest document of its near-duplicate group."""
    return near_duplicates(documents(spark, folder))
