"""Projections from parsed change lines to the master-table shapes.

Each function takes the output of ``functions.changes.parse_changes`` and
returns one table's rows.  Copies of one event (retries, replays, a second
import) share a nonce and collapse to one row with ``dropDuplicates``,
which Spark runs as a partial aggregate, so even a nonce repeated across
a third of the input is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.changes import EDIT_TYPES, LOG_TYPE, reject_reason

HOUR = ["year", "month", "day", "hour"]

CHANGE_COLUMNS = ["nonce", *HOUR, "event_timestamp", "type", "content"]

EDIT_FLAT_COLUMNS = [
    "nonce", *HOUR, "event_timestamp", "id", "server_url", "server_name",
    "server_script_path", "wiki", "type", "namespace", "editor", "bot", "comment",
    "title", "minor", "patrolled", "length_old", "length_new", "revision_old", "revision_new",
]

EDIT_MASTER_COLUMNS = [
    "nonce", *HOUR, "event_timestamp", "id", "server_url", "server_name",
    "server_script_path", "wiki", "type", "namespace", "editor", "bot", "comment",
    "title", "minor", "patrolled", "length", "revision",
]

LOG_COLUMNS = [
    "nonce", *HOUR, "event_timestamp", "id", "server_url", "server_name",
    "server_script_path", "wiki", "type", "namespace", "editor", "bot", "comment",
    "title", "log_id", "log_type", "log_action", "log_params", "log_action_comment",
]


def with_reason(parsed: DataFrame) -> DataFrame:
    """Adds ``reason``: null for a storable line, else why it is rejected."""
    return parsed.withColumn("reason", reject_reason())


def assign_nonce(parsed: DataFrame) -> DataFrame:
    """Every record with the identity of the event it carries (kept columns + nonce)."""
    return parsed.select("topic", "topic_partition", "record_offset", "nonce")


def project_changes(parsed: DataFrame) -> DataFrame:
    """Every event of any type: nonce, hour, time, type and the raw line as ``content``.

    Only lines that are not JSON objects or lack a usable timestamp or type
    are left out.
    """
    rows = parsed.where(F.col("is_event")).select(
        "nonce", *HOUR, "event_timestamp", "type", F.col("line").alias("content")
    )
    return rows.dropDuplicates(["nonce"])


def project_edits(parsed: DataFrame) -> DataFrame:
    """Edits (types edit and new) that carry every required field, with flat sizes."""
    rows = with_reason(parsed).where(
        F.col("type").isin(*EDIT_TYPES) & F.col("reason").isNull()
    )
    return rows.select(*EDIT_FLAT_COLUMNS).dropDuplicates(["nonce"])


def project_logs(parsed: DataFrame) -> DataFrame:
    """Log events that carry every required field; ``log_params`` as JSON text."""
    rows = with_reason(parsed).where((F.col("type") == LOG_TYPE) & F.col("reason").isNull())
    return rows.select(*LOG_COLUMNS).dropDuplicates(["nonce"])


def split_rejects(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, rejected): the input rows passed on unchanged, and the rejected ones with a reason."""
    tagged = with_reason(parsed)
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    rejected = tagged.where(F.col("reason").isNotNull())
    return valid, rejected


def nest_sizes(edits: DataFrame) -> DataFrame:
    """Flat ``length_old/new`` and ``revision_old/new`` back to the stored struct columns."""
    return edits.select(
        *[c for c in EDIT_FLAT_COLUMNS if not c.startswith(("length_", "revision_"))],
        F.struct(F.col("length_old").alias("old"), F.col("length_new").alias("new")).alias("length"),
        F.struct(F.col("revision_old").alias("old"), F.col("revision_new").alias("new")).alias("revision"),
    ).select(*EDIT_MASTER_COLUMNS)


def reject_summary(rejected: DataFrame, time_col: str = "arrival_ts") -> DataFrame:
    """Rejected records counted per reason and arrival hour: ``(hour_start, reason, records)``.

    A watch on producer health: a burst of cut-off lines or of events
    missing a field shows up as one reason spiking in one hour.
    """
    hour = F.date_trunc("hour", F.col(time_col)).alias("hour_start")
    return rejected.groupBy(hour, "reason").agg(F.count(F.lit(1)).alias("records"))
