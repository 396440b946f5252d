"""Detector features: impute, scale and one-hot encode.

The fitted statistics are a handful of numbers, so they are computed with a few
aggregations, kept on the driver as a small :class:`Preprocessor`, stored as a
table, and applied to any later batch or stream as plain column expressions (no
join, no UDF).  The tag vocabulary can be long, so it stays a table: only the
dense encoding reads it, as a scalar subquery.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from ..config import NUMERIC_FEATURES
from ..functions.quantiles import exact_quantiles

FEATURE_COLUMNS = ["call_id", "app_tag", *NUMERIC_FEATURES]

STATS_SCHEMA = StructType(
    [
        StructField("feature", StringType(), False),
        StructField("median", DoubleType()),
        StructField("mean", DoubleType()),
        StructField("sd", DoubleType()),
        StructField("fill", StringType()),
        StructField("vocabulary", ArrayType(StringType())),
    ]
)


def select_features(scored: DataFrame, key: str = "call_id", tag: str = "app_tag",
                    numeric: list[str] | None = None) -> DataFrame:
    """The detector's inputs keyed by call, values unchanged."""
    numeric = numeric or NUMERIC_FEATURES
    return scored.select(key, tag, *numeric)


@dataclass
class Preprocessor:
    """Frozen imputation, scaling and vocabulary statistics."""

    numeric: list[str]
    medians: dict[str, float | None]
    means: dict[str, float | None]
    sds: dict[str, float | None]
    tag: str = "app_tag"
    fill: str | None = None
    pair: list[str] | None = None  # the sorted tags, if there are exactly two
    tags: DataFrame | None = field(default=None, compare=False, repr=False)  # one row: the sorted ``vocabulary``

    @property
    def vocabulary(self) -> list[str]:
        """All tags in order, brought to the driver for inspection."""
        return list(self.tags.first()["vocabulary"]) if self.tags is not None else []

    # ------------------------------------------------------------ columns
    def imputed(self, name: str) -> Column:
        med = self.medians.get(name)
        c = _nan_to_null(F.col(name))
        return c if med is None else F.coalesce(c, F.lit(float(med)))

    def scaled(self, name: str) -> Column:
        mean, sd = self.means.get(name), self.sds.get(name)
        x = self.imputed(name)
        if mean is None:
            return x
        if not sd:
            return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(F.lit(0.0))
        return (x - F.lit(float(mean))) / F.lit(float(sd))

    def imputed_tag(self) -> Column:
        t = F.col(self.tag)
        return t if self.fill is None else F.coalesce(t, F.lit(self.fill))

    def encoded(self, tag: Column | None = None) -> Column:
        """One-hot in vocabulary order; with exactly two values one indicator
        (1.0 for the second); unseen values give all zeros."""
        tag = self.imputed_tag() if tag is None else tag
        if self.pair:
            return F.array(F.when(tag == F.lit(self.pair[1]), 1.0).otherwise(0.0))
        if self.tags is None:
            return F.array().cast("array<double>")
        vocabulary = self.tags.select("vocabulary").scalar()
        size, place = F.size(vocabulary), F.array_position(vocabulary, tag).cast("int")
        zero = F.lit(0.0)
        seen = F.concat(F.array_repeat(zero, place - 1), F.array(F.lit(1.0)), F.array_repeat(zero, size - place))
        return F.when(place > 0, seen).otherwise(F.array_repeat(zero, size))

    def features(self) -> Column:
        """Scaled numeric values in order, then the tag encoding."""
        return F.concat(F.array(*[self.scaled(n) for n in self.numeric]), self.encoded())

    # ------------------------------------------------------------ compact form
    def numeric_vector(self) -> Column:
        """Scaled numeric values in order."""
        return F.array(*[self.scaled(n) for n in self.numeric])

    def indicator_tag(self) -> Column:
        """The tag whose indicator column is 1.0 in this row, or null.  With
        :meth:`numeric_vector` it is the feature vector in compact form: its
        size does not grow with the vocabulary."""
        tag = self.imputed_tag()
        return F.when(tag == F.lit(self.pair[1]), tag) if self.pair else tag

    # ------------------------------------------------------------ frames
    def impute(self, df: DataFrame, key: str = "call_id") -> DataFrame:
        return df.select(key, self.imputed_tag().alias(self.tag), *[self.imputed(n).alias(n) for n in self.numeric])

    def scale(self, imputed: DataFrame, key: str = "call_id") -> DataFrame:
        return imputed.select(key, self.tag, *[self.scaled(n).alias(n) for n in self.numeric])

    def encode(self, imputed: DataFrame, key: str = "call_id") -> DataFrame:
        return imputed.select(key, self.encoded(F.col(self.tag)).alias("tag_vector"))

    def transform(self, df: DataFrame, key: str = "call_id", out: str = "features") -> DataFrame:
        return df.withColumn(out, self.features())

    # ------------------------------------------------------------ storage
    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(n, self.medians.get(n), self.means.get(n), self.sds.get(n), None, None) for n in self.numeric]
        numbers = spark.createDataFrame(rows, STATS_SCHEMA)
        none = F.lit(None).cast("double")
        tags = self.tags if self.tags is not None else spark.range(1).select(F.array().cast("array<string>").alias("vocabulary"))
        return numbers.unionByName(
            tags.select(
                F.lit(self.tag).alias("feature"), none.alias("median"), none.alias("mean"), none.alias("sd"),
                F.lit(self.fill).cast("string").alias("fill"), "vocabulary",
            )
        )

    @classmethod
    def from_frame(cls, stats: DataFrame, tag: str = "app_tag") -> Preprocessor:
        tags = stats.filter(F.col("feature") == tag).select("vocabulary")
        pair = F.when(F.size("vocabulary") == 2, F.col("vocabulary")).alias("pair")
        rows = {r["feature"]: r for r in stats.select("feature", "median", "mean", "sd", "fill", pair).collect()}
        numeric = [n for n in rows if n != tag]
        order = [n for n in NUMERIC_FEATURES if n in numeric] + [n for n in numeric if n not in NUMERIC_FEATURES]
        t = rows.get(tag)
        return cls(
            numeric=order,
            medians={n: rows[n]["median"] for n in order},
            means={n: rows[n]["mean"] for n in order},
            sds={n: rows[n]["sd"] for n in order},
            tag=tag,
            fill=t["fill"] if t else None,
            pair=t["pair"] if t else None,
            tags=tags if t else None,
        )


def _nan_to_null(col: Column) -> Column:
    """A double column with NaN read as missing: one NaN would make every
    mean and scaled value NaN."""
    c = col.cast("double")
    return F.when(~F.isnan(c), c)


def most_frequent(df: DataFrame, col: str) -> str | None:
    """The most frequent non-null value, ties to the smallest in code-point
    order.  Counts are partially aggregated; only the top row reaches the driver."""
    top = (
        df.filter(F.col(col).isNotNull())
        .groupBy(col)
        .count()
        .orderBy(F.col("count").desc(), F.col(col).cast("binary").asc())
        .limit(1)
        .collect()
    )
    return top[0][col] if top else None


def fit_preprocessor(features: DataFrame, numeric: list[str] | None = None, tag: str = "app_tag") -> Preprocessor:
    """Fit medians, mode, post-imputation means and population sds, and the
    sorted tag vocabulary, however many tags there are."""
    numeric = numeric or [n for n in NUMERIC_FEATURES if n in features.columns]
    long = features.select(*[_nan_to_null(F.col(n)).alias(n) for n in numeric]).unpivot(
        [], numeric, "feature", "value"
    )
    med_rows = exact_quantiles(long, ["feature"], "value", [0.5]).collect()
    medians = {n: None for n in numeric}
    medians.update({r["feature"]: r["quantile"] for r in med_rows})
    fill = most_frequent(features, tag)
    pre = Preprocessor(numeric=numeric, medians=medians, means={}, sds={}, tag=tag, fill=fill)
    imputed = features.select(*[pre.imputed(n).alias(n) for n in numeric], pre.imputed_tag().alias(tag))
    stats = imputed.agg(
        *[F.avg(n).alias(f"mean_{n}") for n in numeric],
        *[F.stddev_pop(n).alias(f"sd_{n}") for n in numeric],
    ).first()
    values = imputed.select(tag).filter(F.col(tag).isNotNull()).distinct()
    few = sorted(r[0] for r in values.limit(3).collect())
    pre.pair = few if len(few) == 2 else None
    pre.tags = values.agg(F.array_sort(F.collect_list(tag)).alias("vocabulary"))
    pre.means = {n: stats[f"mean_{n}"] for n in numeric}
    pre.sds = {n: stats[f"sd_{n}"] for n in numeric}
    return pre
