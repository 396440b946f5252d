"""A distributed Isolation Forest (Liu, Ting and Zhou, ICDM 2008).

* **Training sets.**  Tree t takes the min(256, n) rows with the smallest
  ``xxhash64(seed, t, key)``: a sample without replacement that depends only
  on the seed, the tree and the key, never on partitioning or row order.  A
  large table is first reduced, by one hash a row, to a pool of about twice the
  rows all trees need; every tree draws from the pool.  A second threshold
  keeps a few times more candidates than needed, then a per-tree top-k (planned
  as partial and final ``WindowGroupLimit``) picks the exact set; if a tree
  comes up short, both thresholds are dropped.
* **Growing.**  One group per tree in ``applyInPandas``; each tree sees at
  most 256 rows.  Node splits pick a random non-constant feature and a uniform
  threshold from a generator seeded by (seed, tree).
* **Scoring.**  The forest has at most trees * (2 * 256 - 1) nodes, so it is
  broadcast and every row is scored in a vectorised pandas UDF.
* **Offset.**  The exact ``contamination`` quantile of the training scores;
  decision = raw score - offset, and negative decisions are anomalies.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from ..config import CONTAMINATION, FOREST_SAMPLE, FOREST_SEED, FOREST_TREES
from ..functions.quantiles import exact_quantiles
from ..session import checkpoint_root

EULER_GAMMA = 0.5772156649015329

NODE_SCHEMA = StructType(
    [
        StructField("tree_id", IntegerType(), False),
        StructField("node_id", IntegerType(), False),
        StructField("depth", IntegerType(), False),
        StructField("feature", IntegerType(), False),
        StructField("threshold", DoubleType(), False),
        StructField("left", IntegerType(), False),
        StructField("right", IntegerType(), False),
        StructField("size", LongType(), False),
        StructField("tag", StringType()),
    ]
)


def average_path_length(m) -> np.ndarray:
    """c(m): mean path length of an unsuccessful search in a binary search
    tree of m points; c(1) = 0 and c(2) = 1."""
    m = np.asarray(m, dtype=float)
    out = np.zeros_like(m)
    big = m > 2
    out[m == 2] = 1.0
    out[big] = 2.0 * (np.log(m[big] - 1.0) + EULER_GAMMA) - 2.0 * (m[big] - 1.0) / m[big]
    return out


# ------------------------------------------------------------------ sampling
def training_sample(features: DataFrame, key: str = "call_id", trees: int = FOREST_TREES,
                    sample_size: int = FOREST_SAMPLE, seed: int = FOREST_SEED, n: int | None = None,
                    oversample: float = 8.0) -> DataFrame:
    """Rows (tree_id, key): for each tree, min(sample_size, n) distinct keys."""
    keys = features.select(key)
    n = keys.count() if n is None else n
    psi = min(sample_size, n)
    if psi == 0:
        return features.sparkSession.createDataFrame([], f"tree_id int, {key} long")

    pool_size = min(n, 2 * trees * psi)

    def lowest(share: float) -> int:
        """Hashes below this value are the lowest ``share`` of the 64-bit range."""
        return int(-(2**63) + share * 2**64)

    def pick(threshold: float | None) -> DataFrame:
        pool = keys
        if threshold is not None and pool_size < n:
            pool = keys.filter(F.xxhash64(F.lit(seed), F.col(key)) < F.lit(lowest(pool_size / n)))
        exploded = pool.select(key, F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree_id")).withColumn(
            "h", F.xxhash64(F.lit(seed), F.col("tree_id"), F.col(key))
        )
        if threshold is not None:
            exploded = exploded.filter(F.col("h") < F.lit(lowest(threshold)))
        w = Window.partitionBy("tree_id").orderBy("h", key)
        return (
            exploded.withColumn("rn", F.row_number().over(w))
            .filter(F.col("rn") <= psi)
            .select(F.col("tree_id").cast("int"), key)
        )

    share = oversample * psi / pool_size
    if share >= 1.0:
        return pick(None)
    checkpoint_root(features.sparkSession)
    # The sample is small (at most trees * sample_size rows) and read twice.
    sample = pick(share).checkpoint(eager=True)
    sizes = sample.groupBy("tree_id").count().collect()
    if len(sizes) < trees or any(r["count"] < psi for r in sizes):
        return pick(None)
    return sample


# ------------------------------------------------------------------ growing
def _grow_tree(x: np.ndarray, rng: np.random.Generator, max_depth: int) -> list[tuple]:
    """Nodes of one tree as (node_id, depth, feature, threshold, left, right, size)."""
    nodes: list[list] = []

    def build(idx: np.ndarray, depth: int) -> int:
        node_id = len(nodes)
        nodes.append([node_id, depth, -1, 0.0, -1, -1, int(idx.size)])
        if depth >= max_depth or idx.size <= 1:
            return node_id
        sub = x[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        varying = np.flatnonzero(hi > lo)
        if varying.size == 0:
            return node_id
        f = int(varying[rng.integers(varying.size)])
        thr = float(rng.uniform(lo[f], hi[f]))
        go_left = sub[:, f] <= thr
        left = build(idx[go_left], depth + 1)
        right = build(idx[~go_left], depth + 1)
        nodes[node_id][2:6] = [f, thr, left, right]
        return node_id

    build(np.arange(x.shape[0]), 0)
    return [tuple(n) for n in nodes]


def dense_matrix(vectors, tags=None) -> tuple[np.ndarray, list[str]]:
    """Rows of numeric vectors, followed by an indicator column for each of the
    rows' own tags in order, and those tags.  A tag that none of the rows has
    would be a constant column, which no tree can split on."""
    x = np.stack([np.asarray(v, dtype=float) for v in vectors]) if len(vectors) else np.zeros((0, 0))
    if tags is None:
        return x, []
    own = sorted({t for t in tags if t is not None})
    place = {t: i for i, t in enumerate(own)}
    onehot = np.zeros((len(x), len(own)))
    for row, t in enumerate(tags):
        if t is not None:
            onehot[row, place[t]] = 1.0
    return np.hstack([x, onehot]), own


def grow_forest(features: DataFrame, sample: DataFrame, key: str = "call_id", vector: str = "features",
                seed: int = FOREST_SEED, sample_size: int = FOREST_SAMPLE, cat: str | None = None) -> DataFrame:
    """Grow one tree per ``tree_id`` of ``sample``; returns the node table.

    Features are ``vector`` (numbers), plus, in compact form, one indicator
    per tag in ``cat``; they are expanded only for the at most ``sample_size``
    rows of one tree.  A node that splits on a tag names it in ``tag``.
    """
    cols = [key, vector] + ([cat] if cat else [])
    # The sample has at most trees * sample_size rows, a fixed bound.
    rows = features.select(*cols).join(F.broadcast(sample), on=key)

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(key, kind="stable")
        tree = int(pdf["tree_id"].iloc[0])
        x, tags = dense_matrix(list(pdf[vector]), pdf[cat].tolist() if cat else None)
        numbers = x.shape[1] - len(tags)
        psi = len(pdf)
        max_depth = int(math.ceil(math.log2(max(psi, 2))))
        rng = np.random.default_rng([seed, tree])
        nodes = _grow_tree(x, rng, max_depth)
        out = pd.DataFrame(nodes, columns=["node_id", "depth", "feature", "threshold", "left", "right", "size"])
        out.insert(0, "tree_id", tree)
        out["tag"] = [tags[f - numbers] if f >= numbers and tags else None for f in out["feature"]]
        out["feature"] = out["feature"].clip(upper=numbers) if tags else out["feature"]
        return out.astype({"tree_id": "int32", "node_id": "int32", "depth": "int32", "feature": "int32",
                           "left": "int32", "right": "int32", "size": "int64"})

    return rows.groupBy("tree_id").applyInPandas(grow, NODE_SCHEMA)


# ------------------------------------------------------------------ scoring
#: Rows that walk the trees together.  Each takes several numbers per tree, so this bounds a worker's memory.
SCORED_TOGETHER = 500


def _slices(m: int) -> Iterator[slice]:
    return (slice(at, at + SCORED_TOGETHER) for at in range(0, m, SCORED_TOGETHER))


@dataclass
class Forest:
    """Flat node arrays of all trees, small enough to broadcast."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    leaf_path: np.ndarray  # depth + c(size) at leaves
    roots: np.ndarray
    sample_size: int
    max_depth: int
    tags: list[str]  # those that nodes split on; feature d + j is the j-th of them
    mean_path: np.ndarray  # of the training rows that passed each node
    offset: float | None = None

    @classmethod
    def from_nodes(cls, nodes: pd.DataFrame, sample_size: int) -> Forest:
        nodes = nodes.sort_values(["tree_id", "node_id"]).reset_index(drop=True)
        # Global index of each tree's first node.
        start = np.arange(len(nodes)) - nodes.groupby("tree_id").cumcount().to_numpy()
        left = np.where(nodes["left"] >= 0, nodes["left"] + start, -1)
        right = np.where(nodes["right"] >= 0, nodes["right"] + start, -1)
        leaf_path = nodes["depth"].to_numpy(float) + average_path_length(nodes["size"].to_numpy())
        roots = np.flatnonzero(nodes["node_id"].to_numpy() == 0)
        tags = sorted(nodes["tag"].dropna().unique())
        mean_path, size, depth = leaf_path.copy(), nodes["size"].to_numpy(float), nodes["depth"].to_numpy()
        for level in range(int(depth.max()) - 1 if len(nodes) else -1, -1, -1):  # children before their parents
            at = np.flatnonzero((depth == level) & (left >= 0))
            a, b = left[at].astype(np.int64), right[at].astype(np.int64)
            mean_path[at] = (size[a] * mean_path[a] + size[b] * mean_path[b]) / size[at]
        return cls(
            feature=nodes["feature"].to_numpy(np.int64) + nodes["tag"].map({t: j for j, t in enumerate(tags)}).fillna(0).to_numpy(np.int64),
            threshold=nodes["threshold"].to_numpy(float),
            left=left.astype(np.int64),
            right=right.astype(np.int64),
            leaf_path=leaf_path,
            roots=roots.astype(np.int64),
            sample_size=sample_size,
            max_depth=int(nodes["depth"].max()) if len(nodes) else 0,
            tags=tags,
            mean_path=mean_path,
        )

    def raw_scores(self, x: np.ndarray, cats: np.ndarray | None = None) -> np.ndarray:
        """-(2 ** (-mean path length / c(psi))): lower is more anomalous.

        ``x`` holds the numeric features; with ``cats``, feature ``d + j``
        (d numeric features) is 1.0 exactly where ``cats == j``.
        """
        m = x.shape[0]
        if m == 0 or self.roots.size == 0:
            return np.zeros(m)
        if m > SCORED_TOGETHER:
            return np.concatenate([self.raw_scores(x[at], None if cats is None else cats[at]) for at in _slices(m)])
        node = np.tile(self.roots, (m, 1))
        for node, _ in self._walk(x, cats):
            pass
        return self._score(self.leaf_path[node].mean(axis=1))

    def _walk(self, x: np.ndarray, cats: np.ndarray | None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The nodes that the rows reach in all trees, one step further each time, and the
        features split on to get there (-1 where a row had already reached a leaf)."""
        d = x.shape[1]
        node = np.tile(self.roots, (x.shape[0], 1))
        rows = np.arange(x.shape[0])[:, None]
        for _ in range(self.max_depth + 1):
            f = self.feature[node]
            inner = f >= 0
            if not inner.any():
                break
            numeric = inner & (f < d)
            val = x[rows, np.where(numeric, f, 0)] if d else np.zeros(f.shape)
            if cats is not None:
                val = np.where(numeric, val, (cats[:, None] == (f - d)).astype(float))
            nxt = np.where(val <= self.threshold[node], self.left[node], self.right[node])
            node = np.where(inner, nxt, node)
            yield node, f

    def _score(self, mean_path: np.ndarray) -> np.ndarray:
        c = float(average_path_length([self.sample_size])[0])
        if c == 0.0:
            return np.full(len(mean_path), -1.0)
        return -np.power(2.0, -mean_path / c)

    def shares(self, x: np.ndarray, cats: np.ndarray | None = None) -> tuple[float, np.ndarray]:
        """How each row's raw score comes about: a baseline, and what each numeric feature and
        (in the last column) the tag add to it.

        A split moves a row from a node to one of its children.  The change in the
        mean path of the training rows there is credited to the feature split on.
        Credits add up to the row's path length less that of all rows, and are
        scaled so that they also add up in the score.
        """
        m, d = x.shape
        credit = np.zeros((m, d + 1))
        if m == 0 or self.roots.size == 0:
            return 0.0, credit
        if m > SCORED_TOGETHER:
            parts = [self.shares(x[at], None if cats is None else cats[at]) for at in _slices(m)]
            return parts[0][0], np.concatenate([credits for _, credits in parts])
        before = np.tile(self.roots, (m, 1))
        for node, f in self._walk(x, cats):
            row, tree = np.nonzero(f >= 0)
            moved = self.mean_path[node] - self.mean_path[before]
            np.add.at(credit, (row, np.minimum(f[row, tree], d)), moved[row, tree] / self.roots.size)
            before = node
        start = float(self.mean_path[self.roots].mean())
        total = credit.sum(axis=1)
        baseline = float(self._score(np.array([start]))[0])
        c = float(average_path_length([self.sample_size])[0])
        if c == 0.0:
            return baseline, np.zeros_like(credit)
        # The score's mean slope between the baseline's path length and the row's own.
        flat = np.abs(total) < 1e-9
        slope = np.where(flat, -baseline * np.log(2) / c, (self._score(start + total) - baseline) / np.where(flat, 1.0, total))
        return baseline, credit * slope[:, None]


def collect_forest(nodes: DataFrame, sample_size: int) -> Forest:
    """Bring the node table to the driver; its size is bounded by
    trees * (2 * sample_size - 1) rows."""
    return Forest.from_nodes(nodes.toPandas(), sample_size)


def with_raw_scores(df: DataFrame, forest: Forest, vector: str = "features", out: str = "raw_score",
                    cat: str | None = None) -> DataFrame:
    """Adds the forest's raw score per row (vectorised, broadcast forest).
    With ``cat``, features are in compact form (numbers plus the row's tag)."""
    # Plain arrays, so workers need nothing installed to read the broadcast.
    bc = df.sparkSession.sparkContext.broadcast(dict(vars(forest)))

    def scores(vectors: pd.Series, cats: pd.Series | None) -> pd.Series:
        f = Forest(**bc.value)
        if len(vectors) == 0:
            return pd.Series([], dtype=float)
        x = np.stack([np.asarray(v, dtype=float) for v in vectors])
        codes = None if cats is None else cats.map({t: j for j, t in enumerate(f.tags)}).fillna(-1).to_numpy(np.int64)
        return pd.Series(f.raw_scores(x, codes))

    if cat is None:
        @F.pandas_udf(DoubleType())
        def dense(vectors: pd.Series) -> pd.Series:
            return scores(vectors, None)

        return df.withColumn(out, dense(F.col(vector)))

    @F.pandas_udf(DoubleType())
    def compact(vectors: pd.Series, cats: pd.Series) -> pd.Series:
        return scores(vectors, cats)

    return df.withColumn(out, compact(F.col(vector), F.col(cat)))


def with_score_shares(df: DataFrame, forest: Forest, vector: str, cat: str, out: str = "shares") -> DataFrame:
    """Adds what each numeric feature and, last, the tag add to a row's raw score, see
    :meth:`Forest.shares`.  Features are in compact form."""
    bc = df.sparkSession.sparkContext.broadcast(dict(vars(forest)))

    @F.pandas_udf("array<double>")
    def shares(vectors: pd.Series, cats: pd.Series) -> pd.Series:
        f = Forest(**bc.value)
        if len(vectors) == 0:
            return pd.Series([], dtype=object)
        x = np.stack([np.asarray(v, dtype=float) for v in vectors])
        codes = cats.map({t: j for j, t in enumerate(f.tags)}).fillna(-1).to_numpy(np.int64)
        return pd.Series(list(f.shares(x, codes)[1]))

    return df.withColumn(out, shares(F.col(vector), F.col(cat)))


def score_offset(scored: DataFrame, contamination: float = CONTAMINATION, raw: str = "raw_score") -> float:
    """Exact linearly interpolated ``contamination`` quantile of the raw scores."""
    rows = exact_quantiles(scored, [], raw, [contamination]).collect()
    return float(rows[0]["quantile"]) if rows else 0.0


def with_decision(df: DataFrame, offset: float, raw: str = "raw_score") -> DataFrame:
    """Adds ``anomaly_score`` (raw - offset; negative is an outlier) and
    ``AnomalyFlag`` (1 anomaly, 0 normal)."""
    decision = F.col(raw) - F.lit(float(offset))
    return df.withColumn("anomaly_score", decision).withColumn("AnomalyFlag", (decision < 0).cast("int"))


def fit_forest(features: DataFrame, key: str = "call_id", vector: str = "features", trees: int = FOREST_TREES,
               sample_size: int = FOREST_SAMPLE, seed: int = FOREST_SEED, cat: str | None = None) -> tuple[DataFrame, Forest, int]:
    """Sample and grow; returns (node table, driver-side forest, n)."""
    n = features.count()
    sample = training_sample(features, key, trees, sample_size, seed, n=n)
    nodes = grow_forest(features, sample, key, vector, seed, sample_size, cat)
    psi = min(sample_size, n)
    pdf = nodes.toPandas()
    forest = Forest.from_nodes(pdf, psi)
    nodes_df = features.sparkSession.createDataFrame(pdf, NODE_SCHEMA) if len(pdf) else nodes
    return nodes_df, forest, n
