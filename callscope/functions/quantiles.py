"""Exact, linearly interpolated quantiles and box statistics at scale.

Spark's exact ``percentile`` keeps every distinct value of a group in one
in-memory map, so a hot group (say a third of all rows) would sit in one task.
Here each quantile is found in three distributed steps:

1. ``percentile_approx`` (a mergeable sketch with map-side partial
   aggregation) brackets the target rank of every group and probability;
2. one aggregation counts, per group, the values below each bracket and the
   distinct values inside it;
3. a window over the distinct values inside the bracket only finds the two
   values that surround the rank, and they are interpolated.

A group of at most ``accuracy`` values uses its whole range as the bracket;
a larger group's bracket spans about 8 * n / accuracy ranks around the
target, several ranks wider than the sketch's error (n / accuracy), so no
step holds more than a bounded share of a group's values.

Quantile positions follow the usual linear rule: position (n - 1) * p between
the sorted values, as NumPy's default and DuckDB's ``quantile_cont`` do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .joins import join_keys

ACCURACY = 10_000


def exact_quantiles(df: DataFrame, groups: Sequence[str], value: str, probs: Sequence[float],
                    accuracy: int = ACCURACY) -> DataFrame:
    """Exact quantiles of ``value`` per group: rows (groups..., prob, quantile).

    Null values are skipped; groups with no values are absent.
    """
    quantiles, _ = _quantiles_and_stats(df, groups, value, probs, accuracy, [])
    return quantiles


def _quantiles_and_stats(df: DataFrame, groups: Sequence[str], value: str, probs: Sequence[float],
                         accuracy: int, extra: list[Column]) -> tuple[DataFrame, DataFrame]:
    """Quantiles per group, plus a per-group frame of ``n`` and the ``extra``
    aggregates computed in the same pass as the sketch."""
    groups = list(groups)
    probs = [float(p) for p in probs]
    delta = 4.0 / accuracy
    cuts = []
    for p in probs:
        cuts += [max(0.0, p - delta), min(1.0, p + delta)]
    vals = df.withColumn("v", F.col(value).cast("double")).filter(F.col("v").isNotNull())

    sketch = vals.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", F.array(*[F.lit(c) for c in cuts]), accuracy).alias("cuts"),
        F.min("v").alias("vmin"),
        F.max("v").alias("vmax"),
        *extra,
    )
    bounds = sketch.select(
        *groups,
        "n",
        F.posexplode(F.array(*[F.lit(p) for p in probs])).alias("pi", "prob"),
        "cuts",
        "vmin",
        "vmax",
    ).select(
        *groups,
        "n",
        "pi",
        "prob",
        # Groups of at most `accuracy` values bracket their whole range: the
        # sketch's margin could be under one rank there, and the group is small.
        F.when((F.col("prob") - delta <= 0) | (F.col("n") <= accuracy), F.col("vmin"))
        .otherwise(F.col("cuts")[F.col("pi") * 2])
        .alias("lo"),
        F.when((F.col("prob") + delta >= 1) | (F.col("n") <= accuracy), F.col("vmax"))
        .otherwise(F.col("cuts")[F.col("pi") * 2 + 1])
        .alias("hi"),
        F.floor((F.col("n") - 1) * F.col("prob")).cast("long").alias("r_lo"),
        F.ceil((F.col("n") - 1) * F.col("prob")).cast("long").alias("r_hi"),
        ((F.col("n") - 1) * F.col("prob") - F.floor((F.col("n") - 1) * F.col("prob"))).alias("frac"),
    )
    # Pack the per-group brackets into one array so each value row is joined once.
    packed = bounds.groupBy(*groups).agg(
        F.sort_array(F.collect_list(F.struct("pi", "lo", "hi"))).alias("br")
    )
    vals = vals.select(*groups, "v")
    if groups:
        joined = join_keys(vals, packed, groups)
    else:
        # One bracket set for the whole table: a handful of numbers, inlined.
        row = packed.first()
        if row is None:
            empty = df.sparkSession.createDataFrame([], "prob double, quantile double")
            return empty, sketch.drop("cuts", "vmin", "vmax")
        lit = F.array(*[F.struct(F.lit(b["pi"]).alias("pi"), F.lit(b["lo"]).cast("double").alias("lo"),
                                 F.lit(b["hi"]).cast("double").alias("hi")) for b in row["br"]])
        joined = vals.withColumn("br", lit)
    # One aggregation counts, per bracket, the values below it (under a null
    # value) and each distinct value inside it; values above are dropped
    # before the shuffle, and the many values below collapse map-side.
    hits = joined.select(
        *groups,
        F.explode(
            F.filter(
                F.transform("br", lambda b: F.struct(
                    b["pi"].alias("pi"),
                    F.when(F.col("v") >= b["lo"], F.col("v")).alias("v"),
                    (F.col("v") <= b["hi"]).alias("keep"),
                )),
                lambda t: t["keep"],
            )
        ).alias("t"),
    )
    counted = hits.groupBy(*groups, F.col("t.pi").alias("pi"), F.col("t.v").alias("v")).agg(
        F.count(F.lit(1)).alias("c")
    )
    below = counted.filter(F.col("v").isNull()).select(*groups, "pi", F.col("c").alias("below"))
    inside = counted.filter(F.col("v").isNotNull())
    w = Window.partitionBy(*groups, "pi").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (
        join_keys(
            join_keys(inside.withColumn("cum", F.sum("c").over(w)), below, [*groups, "pi"], how="left"),
            bounds.select(*groups, "pi", "prob", "r_lo", "r_hi", "frac"),
            [*groups, "pi"],
        )
        .withColumn("below", F.coalesce(F.col("below"), F.lit(0)))
        .withColumn("first_rank", F.col("below") + F.col("cum") - F.col("c"))
        .withColumn("last_rank", F.col("below") + F.col("cum") - 1)
    )

    def at(rank: str) -> Column:
        hit = (F.col("first_rank") <= F.col(rank)) & (F.col("last_rank") >= F.col(rank))
        return F.max(F.when(hit, F.col("v")))

    picked = ranked.groupBy(*groups, "pi", "prob", "frac").agg(at("r_lo").alias("v_lo"), at("r_hi").alias("v_hi"))
    quantiles = picked.select(
        *groups,
        "prob",
        (F.col("v_lo") + (F.col("v_hi") - F.col("v_lo")) * F.col("frac")).alias("quantile"),
    )
    return quantiles, sketch.drop("cuts", "vmin", "vmax")


def box_statistics(long: DataFrame, groups: Sequence[str], value: str = "value",
                   flag: str | None = None, accuracy: int = ACCURACY) -> DataFrame:
    """Per group: n, mean, sample sd, quartiles, whiskers and outlier count.

    Whiskers are the most extreme values within 1.5 IQR beyond the quartiles;
    outliers count the values outside the whiskers.  With ``flag``, also the
    count and mean of the values whose row has flag 1.  Three passes over
    the values: sketch and moments, bracket counts, whiskers.
    """
    groups = list(groups)
    vals = long.filter(F.col(value).isNotNull())
    v = F.col(value)
    aggs = [F.avg(v).alias("mean"), F.stddev_samp(v).alias("sd")]
    if flag:
        aggs += [
            F.count_if(F.col(flag) == 1).alias("flagged_n"),
            F.avg(F.when(F.col(flag) == 1, v)).alias("flagged_mean"),
        ]
    quantiles, moments = _quantiles_and_stats(vals, groups, value, [0.25, 0.5, 0.75], accuracy, aggs)
    q = quantiles.groupBy(*groups).agg(
        F.max(F.when(F.col("prob") == 0.25, F.col("quantile"))).alias("q1"),
        F.max(F.when(F.col("prob") == 0.5, F.col("quantile"))).alias("median"),
        F.max(F.when(F.col("prob") == 0.75, F.col("quantile"))).alias("q3"),
    )
    fences = q.select(
        *groups,
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("lf"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("uf"),
    )
    whiskers = (
        join_keys(vals.select(*groups, value), fences, groups)
        .groupBy(*groups)
        .agg(
            F.min(F.when(v >= F.col("lf"), v)).alias("whisker_low"),
            F.max(F.when(v <= F.col("uf"), v)).alias("whisker_high"),
            F.count_if((v < F.col("lf")) | (v > F.col("uf"))).alias("outliers"),
        )
    )
    cols = ["n", "mean", "sd", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers"]
    if flag:
        cols += ["flagged_n", "flagged_mean"]
    return join_keys(join_keys(moments, q, groups), whiskers, groups).select(*groups, *cols)


def unpivot_metrics(df: DataFrame, ids: Sequence[str], metrics: Sequence[str]) -> DataFrame:
    """Long form (ids..., metric, value) with every metric cast to double; the
    rows are also the points a chart would draw."""
    return df.select(*ids, *[F.col(m).cast("double").alias(m) for m in metrics]).unpivot(
        list(ids), list(metrics), "metric", "value"
    )
