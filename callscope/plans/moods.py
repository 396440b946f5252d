"""Groups of calls by how the member's mood moves through the conversation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.sentiment import scored_turns
from ..session import checkpoint_root
from . import inputs

PARTS, PATHS = 5, 4
SCALE = 10**9  # curves are grouped as integers, whose sums do not depend on the order of rows


def mood_curves(calls: DataFrame, parts: int = PARTS, scorer=None) -> DataFrame:
    """Per call with member turns, its ``curve``: mean sentiment in each of ``parts`` equal stretches.

    Each turn covers an equal part of the call and counts in a stretch by how much of it lies there.
    """
    turns = scored_turns(calls, scorer=scorer).filter("turn >= 0 and num_chunks > 0")
    said = turns.groupBy("call_id").agg(F.transform(F.array_sort(F.collect_list(F.struct("turn", "signed_average_score"))), lambda x: x["signed_average_score"]).alias("said"))
    n = F.size("said")

    def stretch(j: int) -> Column:
        # In units of one part of one turn: turn i covers [i * parts, (i + 1) * parts), stretch j [j * n, (j + 1) * n).
        shares = F.transform("said", lambda s, i: s * F.greatest(F.least((i + 1) * parts, n * (j + 1)) - F.greatest(i * parts, n * j), F.lit(0)))
        return F.aggregate(shares, F.lit(0.0), lambda a, x: a + x) / n

    return said.select("call_id", F.array(*[stretch(j) for j in range(parts)]).alias("curve"))


def _distance(point: Column, center: list[float]) -> Column:
    return sum(((point[j].cast("double") - c) * (point[j].cast("double") - c) for j, c in enumerate(center)), F.lit(0.0))


def group_curves(curves: DataFrame, groups: int = PATHS) -> DataFrame:
    """Adds ``path``: the group whose mean curve is nearest to a call's own.

    The first centers are curves far from each other, so well separated bunches each get
    one.  Then calls are assigned and means taken until (almost) none moves, at most one in
    2,000.  The groups depend on the set of curves only, not on the order of rows.
    """
    checkpoint_root(curves.sparkSession)
    whole = F.transform("curve", lambda x: F.round(x * SCALE).cast("long"))
    rows = curves.withColumn("_point", whole).checkpoint(eager=True)
    point = F.col("_point")
    parts = len((rows.select("_point").first() or [[]])[0])
    if not parts:
        return curves.withColumn("path", F.lit(0))
    total = rows.agg(F.count(F.lit(1)), *[F.sum(point[j].cast("decimal(20,0)")) for j in range(parts)]).first()
    centers: list[list[float]] = [[float(x) / total[0] for x in total[1:]]]
    starts: list[list[float]] = []
    for _ in range(groups):  # the curve farthest from the mean, then from all chosen ones
        far = F.least(*[_distance(point, c) for c in centers], F.lit(float("inf")))
        best = rows.agg(F.max(F.struct(far.alias("far"), "_point"))).first()[0]
        if starts and best["far"] == 0:
            break  # fewer different curves than groups
        starts.append([float(x) for x in best["_point"]])
        centers = starts
    centers, before = sorted(starts), None
    while True:
        nearest = F.array_min(F.array(*[F.struct(_distance(point, c).alias("far"), F.lit(i).alias("path")) for i, c in enumerate(centers)]))["path"]
        if before is not None:
            moved = rows.filter(nearest != before).count()
            if moved * 2000 <= total[0]:
                return rows.select("*", before.alias("path")).drop("_point")
        sums = rows.groupBy(nearest.alias("path")).agg(F.count(F.lit(1)).alias("n"), *[F.sum(point[j].cast("decimal(20,0)")).alias(f"s{j}") for j in range(parts)]).collect()
        means = {r["path"]: [float(r[f"s{j}"]) / r["n"] for j in range(parts)] for r in sums}
        if len(means) < len(centers):  # a group lost all its calls: it starts again at the curve worst served
            worst = F.least(*[_distance(point, c) for c in means.values()], F.lit(float("inf")))
            far = rows.agg(F.max(F.struct(worst.alias("far"), "_point"))).first()[0]["_point"]
            centers, before = sorted([*means.values(), [float(x) for x in far]]), None
            continue
        centers, before = [means[i] for i in range(len(centers))], nearest


def mood_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Tell calls that recover from calls that turn sour."""
    return group_curves(mood_curves(inputs.current(spark, folder)))
