"""Guards and data-quality checks that run before or beside the jobs."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType

log = logging.getLogger(__name__)

# White space as the chunker and the audits understand it:
# space, tab, newline, carriage return, vertical tab, form feed.
WHITESPACE_CLASS = "[ \\t\\n\\r\\x0B\\f]"


def missing_columns(columns: Sequence[str], required: Sequence[str]) -> list[str]:
    have = set(columns)
    return [c for c in required if c not in have]


def require_columns(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Raise ``ValueError`` naming every missing column, in request order.

    Names match exactly (case-sensitive).  Only the schema is inspected, so no
    Spark job runs.  Returns ``df`` so it can sit in a ``transform`` chain.
    """
    missing = missing_columns(df.columns, required)
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    return df


def column_presence(spark: SparkSession, df: DataFrame, required: Sequence[str]) -> DataFrame:
    """One row per requested name: its 1-based position and whether it exists."""
    have = set(df.columns)
    schema = StructType(
        [
            StructField("req_position", IntegerType(), False),
            StructField("column_name", StringType(), False),
            StructField("present", BooleanType(), False),
        ]
    )
    return spark.createDataFrame([(i + 1, c, c in have) for i, c in enumerate(required)], schema)


def null_text_audit(df: DataFrame, text: str = "summary", width: int = 500, warn: bool = True) -> DataFrame:
    """Counts of texts that cannot be scored: null, blank, and holding a run of
    more than ``width`` characters without white space.  One row; logs a warning
    when any text is null."""
    t = F.col(text)
    out = df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(t.isNull()).alias("null_summary"),
        F.count_if(t.isNotNull() & t.rlike(f"^{WHITESPACE_CLASS}*$")).alias("blank_summary"),
        F.count_if(t.rlike(f"[^ \\t\\n\\r\\x0B\\f]{{{width + 1}}}")).alias("long_token_summary"),
    )
    if warn:
        row = out.first()
        out = df.sparkSession.createDataFrame([row], out.schema)
        nulls = row["null_summary"]
        if nulls:
            log.warning("%d rows have a null %s; they are scored as blank", nulls, text)
    return out


def table_shape(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Row and column counts per table, in one job."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("num_rows")).select(
            F.lit(name).alias("table_name"), "num_rows", F.lit(len(df.columns)).cast("int").alias("num_columns")
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def text_preview(df: DataFrame, n: int = 5, key: str = "call_id", text: str = "summary",
                 length: int = 200) -> DataFrame:
    """The first ``length`` characters of the text of the ``n`` rows with the
    smallest key, always followed by '...'.  Null text gives a null preview."""
    return (
        df.select(key, text)
        .orderBy(F.col(key).asc())
        .limit(n)
        .select(key, F.concat(F.substring(F.col(text), 1, length), F.lit("...")).alias("preview"))
    )


def quarantine_rules():
    """Input rules of a call, in the order their names are reported."""
    return [
        ("no_ts", F.col("call_ts").isNull()),
        ("bad_nps", F.col("nps").isNotNull() & ~F.col("nps").between(1, 10)),
        ("bad_ncr", F.col("ncr").isNotNull() & ~F.col("ncr").between(1, 10)),
        ("bad_fcr", F.col("fcr").isNotNull() & ~F.col("fcr").isin(0, 1)),
    ]


def with_rule_violations(df: DataFrame, rules=None) -> DataFrame:
    """Adds ``reasons``: the names of the broken input rules, comma-joined in rule
    order, or null when the row is clean."""
    rules = rules or quarantine_rules()
    broken = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    return df.withColumn("reasons", F.when(F.size(broken) > 0, F.array_join(broken, ",")))


def split_quarantine(df: DataFrame, rules=None) -> tuple[DataFrame, DataFrame]:
    """(clean rows unchanged, quarantined rows with ``reasons``)."""
    marked = with_rule_violations(df, rules)
    clean = marked.filter(F.col("reasons").isNull()).drop("reasons")
    bad = marked.filter(F.col("reasons").isNotNull())
    return clean, bad
