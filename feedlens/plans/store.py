"""Layout of the stored tables and the writes that keep them consistent.

All tables of one deployment live under a root folder:

``master/changes``, ``master/edits``, ``master/logs``
    Master tables partitioned by event hour (``year, month, day, hour``).
    Appends are idempotent: rows whose nonce the hour already holds are
    skipped, so a replayed file or micro-batch adds nothing.
``master/rejects``
    Lines that could not be stored, with a reason, keyed by a line hash and
    partitioned by the first digit of it.
``views/hourly``
    All hourly views in one table ``(id, hour, name, value)`` partitioned by
    date (``year, month, day``).  Ranking views store counts; the
    ``partial_metrics`` view stores its three metrics, zeros included, so
    every refreshed day has rows and a dynamic overwrite replaces it whole.
``views/final_rankings``
    Complete rankings ``(position, name, value)``, one folder per ranking id,
    each replaced whole and sorted by position.
``views/final_metrics``
    ``(id, value, as_of)`` partitioned by metric ``name``; writes upsert the
    names they carry and leave the others.
``views/status``
    Progress rows ``(id, year, month, day, hour)``: one per finished hour of
    an hourly view, one per run of a final view.
``views/added``
    Nonces of events that were added to the stored counts of hours whose raw
    edits are no longer kept.
``views/stale``
    Hours that late events fell in, noted before these are stored.
``master/taken``
    The feed records that a cycle has taken in, by their place in the log.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from feedlens.functions.hours import distinct_hour_keys
from feedlens.sources.tables import Scratch, exists, scan_hours, scan_table

H = ["year", "month", "day", "hour"]
D = ["year", "month", "day"]

_SIZE = StructType([StructField("old", LongType()), StructField("new", LongType())])
_COMMON = [
    StructField("nonce", StringType()),
    StructField("event_timestamp", TimestampType()),
    StructField("id", LongType()),
    StructField("server_url", StringType()),
    StructField("server_name", StringType()),
    StructField("server_script_path", StringType()),
    StructField("wiki", StringType()),
    StructField("type", StringType()),
    StructField("namespace", IntegerType()),
    StructField("editor", StringType()),
    StructField("bot", BooleanType()),
    StructField("comment", StringType()),
    StructField("title", StringType()),
]
_HOUR_FIELDS = [StructField(c, IntegerType()) for c in H]

CHANGES_SCHEMA = StructType(
    [StructField("nonce", StringType()), StructField("event_timestamp", TimestampType()),
     StructField("type", StringType()), StructField("content", StringType()), *_HOUR_FIELDS]
)
EDITS_SCHEMA = StructType(
    _COMMON
    + [StructField("minor", BooleanType()), StructField("patrolled", BooleanType()),
       StructField("length", _SIZE), StructField("revision", _SIZE)]
    + _HOUR_FIELDS
)
LOGS_SCHEMA = StructType(
    _COMMON
    + [StructField("log_id", LongType()), StructField("log_type", StringType()),
       StructField("log_action", StringType()), StructField("log_params", StringType()),
       StructField("log_action_comment", StringType())]
    + _HOUR_FIELDS
)
REJECTS_SCHEMA = StructType(
    [StructField("line_hash", StringType()), StructField("line", StringType()), StructField("reason", StringType())]
)
HOURLY_SCHEMA = StructType(
    [StructField("id", StringType()), StructField("hour", IntegerType()), StructField("name", StringType()),
     StructField("value", LongType()), *[StructField(c, IntegerType()) for c in D]]
)
FINAL_RANKINGS_SCHEMA = StructType(
    [StructField("position", LongType()), StructField("name", StringType()), StructField("value", LongType()),
     StructField("id", StringType())]
)
FINAL_METRICS_SCHEMA = StructType(
    [StructField("id", StringType()), StructField("value", LongType()), StructField("as_of", TimestampType()),
     StructField("name", StringType())]
)
STATUS_SCHEMA = StructType([StructField("id", StringType()), *_HOUR_FIELDS])

MASTER_SCHEMAS = {"changes": CHANGES_SCHEMA, "edits": EDITS_SCHEMA, "logs": LOGS_SCHEMA}


@dataclass(frozen=True)
class Store:
    """Paths of one deployment's tables under ``root``."""

    root: str

    def master(self, table: str) -> str:
        return f"{self.root}/master/{table}"

    @property
    def rejects(self) -> str:
        return f"{self.root}/master/rejects"

    @property
    def hourly(self) -> str:
        return f"{self.root}/views/hourly"

    @property
    def final_rankings(self) -> str:
        return f"{self.root}/views/final_rankings"

    @property
    def final_metrics(self) -> str:
        return f"{self.root}/views/final_metrics"

    @property
    def status(self) -> str:
        return f"{self.root}/views/status"

    @property
    def added(self) -> str:
        return f"{self.root}/views/added"

    @property
    def taken(self) -> str:
        return f"{self.root}/master/taken"

    @property
    def stale(self) -> str:
        return f"{self.root}/views/stale"

    # ------------------------------------------------------------ reads

    def read_master(self, spark: SparkSession, table: str) -> DataFrame:
        schema = MASTER_SCHEMAS[table]
        return scan_table(spark, self.master(table), schema, [f.name for f in schema.fields])

    def read_rejects(self, spark: SparkSession) -> DataFrame:
        return scan_table(spark, self.rejects, REJECTS_SCHEMA)

    def read_hourly(self, spark: SparkSession) -> DataFrame:
        """Hourly view rows as ``(id, year, month, day, hour, name, value)``."""
        return scan_table(spark, self.hourly, HOURLY_SCHEMA, ["id", *H, "name", "value"])

    def read_final_rankings(self, spark: SparkSession) -> DataFrame:
        return scan_table(spark, self.final_rankings, FINAL_RANKINGS_SCHEMA, ["id", "position", "name", "value"])

    def read_final_metrics(self, spark: SparkSession) -> DataFrame:
        return scan_table(spark, self.final_metrics, FINAL_METRICS_SCHEMA, ["id", "name", "value", "as_of"])

    def read_status(self, spark: SparkSession) -> DataFrame:
        return scan_table(spark, self.status, STATUS_SCHEMA)


def append_new_master_rows(
    spark: SparkSession, rows: DataFrame, path: str, schema: StructType, hour_keys: list[int] | None = None
) -> None:
    """Append rows whose ``(hour, nonce)`` the table does not hold yet.

    ``rows`` must already hold one row per nonce (store it: it is read twice).
    Copies of an event share its hour, so only the folders of the hours that
    the new rows touch are listed and read on the stored side.  Rows that are
    stored already are found by hour and nonce alone; there are few, but for a
    replay, so whole rows are shuffled only once, to be written.  Writing is
    rebalanced by hour: adaptive execution splits a hot hour over several
    tasks and merges quiet ones.  ``hour_keys`` may name a superset of the
    rows' hours when the caller knows them already.
    """
    keys = hour_keys if hour_keys is not None else distinct_hour_keys(rows)
    if not keys:
        return
    rows, key = rows.select(*[f.name for f in schema.fields]), [*H, "nonce"]
    with Scratch(spark, "known") as scratch:
        if exists(spark, path):
            # Merged, not broadcast: the stored nonces of a busy table must not pass through the driver.
            existing = scan_hours(spark, path, schema, keys, key).hint("merge")
            known = scratch.store(rows.select(*key).join(existing, key, "left_semi"))
            rows = rows.join(known, key, "left_anti")
        (
            rows.hint("rebalance", *H)
            .write.mode("append")
            .partitionBy(*H)
            .parquet(path)
        )


def append_rejects(spark: SparkSession, rejected: DataFrame, path: str) -> None:
    """Append rejected lines not stored yet, one row per distinct line.

    Only the buckets that the lines fall in are listed and read.
    """
    hashed = F.sha2(F.col("line"), 256)
    rows = rejected.select(hashed.alias("line_hash"), "line", "reason", F.substring(hashed, 1, 1).alias("bucket")).dropDuplicates(["line_hash"])
    touched = [r["bucket"] for r in rejected.select(F.substring(hashed, 1, 1).alias("bucket")).distinct().collect()]
    folders = [f for f in (f"{path}/bucket={b}" for b in sorted(touched)) if exists(spark, f)]
    if folders:
        stored = spark.read.schema(REJECTS_SCHEMA).parquet(*folders).select("line_hash")
        rows = rows.join(stored.hint("merge"), "line_hash", "left_anti")
    if touched:
        rows.write.mode("append").partitionBy("bucket").parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_cols: Sequence[str], sort_cols: Sequence[str] = ()) -> None:
    """Replace exactly the partitions ``df`` has rows for; other partitions stay.

    Rows are rebalanced by the partition columns: each folder is written by
    few tasks, and adaptive execution splits a folder holding a large share
    of the rows over several tasks instead of one.
    """
    out = df.hint("rebalance", *partition_cols)
    if sort_cols:
        out = out.sortWithinPartitions(*sort_cols)
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def append_status(rows: DataFrame, path: str) -> None:
    rows.select("id", *H).write.mode("append").parquet(path)


def upsert_metrics(rows: DataFrame, path: str) -> None:
    """Replace the final metrics named in ``rows`` ``(id, name, value, as_of)``; others stay.

    Totals, distinct counts and live counters share the table; each writer
    replaces only the names it computes.
    """
    out = rows.select("id", F.col("value").cast("bigint").alias("value"),
                      F.col("as_of").cast("timestamp").alias("as_of"), "name")
    overwrite_partitions(out, path, ["name"])
