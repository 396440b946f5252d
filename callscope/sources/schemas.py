"""Declared schemas of the delivered tables.  Streams and raw loads use these,
never an inferred schema."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

MEMBER_CALLS = StructType(
    [
        StructField("call_id", LongType(), False),
        StructField("delivery_id", LongType(), False),
        StructField("loaded_at", TimestampType(), False),
        StructField("call_ts", TimestampNTZType()),
        StructField("member_number", StringType()),
        StructField("agent_id", StringType()),
        StructField("theme", StringType()),
        StructField("app_tag", StringType()),
        StructField("nps", IntegerType()),
        StructField("ncr", IntegerType()),
        StructField("fcr", IntegerType()),
        StructField("duration_sec", IntegerType()),
        StructField("summary", StringType()),
        StructField("transcript", StringType()),
    ]
)

CALL_DELIVERIES = StructType(
    [
        StructField("delivery_id", LongType(), False),
        StructField("source_system", StringType(), False),
        StructField("file_name", StringType(), False),
        StructField("window_start", TimestampNTZType(), False),
        StructField("window_end", TimestampNTZType(), False),
        StructField("delivered_at", TimestampType(), False),
        StructField("schema_version", IntegerType(), False),
    ]
)

SENTIMENT_SIGNALS = StructType(
    [
        StructField("signal_id", LongType(), False),
        StructField("call_id", LongType(), False),
        StructField("model_version", StringType(), False),
        StructField("label", StringType()),
        StructField("score", DoubleType()),
        StructField("error", StringType()),
        StructField("scored_at", TimestampType(), False),
    ]
)

AGENTS = StructType(
    [
        StructField("agent_id", StringType(), False),
        StructField("agent_name", StringType(), False),
        StructField("team", StringType()),
        StructField("site", StringType(), False),
        StructField("start_date", DateType(), False),
        StructField("active", BooleanType(), False),
    ]
)

DECLARED = {
    "member_calls": MEMBER_CALLS,
    "call_deliveries": CALL_DELIVERIES,
    "sentiment_signals": SENTIMENT_SIGNALS,
    "agents": AGENTS,
}

CALL_COLUMNS = [f.name for f in MEMBER_CALLS.fields]
