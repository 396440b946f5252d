"""The wide call table that dashboards and ad-hoc questions read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.current import latest_per_key
from ..operators.sentiment import latest_successful_signals
from ..session import scratch_path
from ..sources.tables import read_table, write_table
from . import inputs
from .anomaly import flag_all
from .reports import member_status, normal_tag

MART_COLUMNS = [
    "call_id", "call_ts", "member_clean", "member_status", "agent_id", "agent_name", "team", "site", "theme", "tag",
    "nps", "ncr", "fcr", "summary", "average_score", "first_chunk_score", "last_chunk_score", "signed_average_score",
    "endpoint_label", "anomaly_score", "AnomalyFlag",
]


def publish_call_mart(spark: SparkSession, folder: str, table: str | None = None, scorer=None) -> DataFrame:
    """Join current calls with the roster, the hosted model's verdicts, sentiment
    and anomaly flags, and publish them as the catalog table ``table``
    (``schema.table``), replacing its rows and columns.

    Without a name it publishes ``call_reports_<run>.call_mart``, in a schema of
    its own under the checkpoint folder.
    """
    if table is None:
        place = scratch_path(spark, "call_reports")
        schema = place.rsplit("/", 1)[1].replace("-", "_")
        spark.sql(f"CREATE SCHEMA {schema} LOCATION '{place}'")
        table = f"{schema}.call_mart"
    flagged, _ = flag_all(inputs.scored_current(spark, folder, scorer))
    clean, status = member_status()
    verdicts = latest_successful_signals(inputs.signals(spark, folder)).select("call_id", F.col("label").alias("endpoint_label"))
    roster = latest_per_key(inputs.agents(spark, folder), "agent_id", ("start_date",))
    wide = (
        flagged.withColumns({"member_clean": clean, "member_status": status, "tag": normal_tag()})
        .join(verdicts, "call_id", "left")
        .join(roster.select("agent_id", "agent_name", "team", "site"), "agent_id", "left")
        .select(*MART_COLUMNS)
    )
    write_table(wide, table, required_columns=MART_COLUMNS)
    return read_table(spark, table)
