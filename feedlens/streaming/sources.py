"""Streaming sources of change events.

* ``kafka_changes`` subscribes to change topics of a message broker;
* ``line_stream_changes`` watches a folder of newline-delimited JSON files;
* ``socket_lines`` reads a text socket (arrival time included).

Each returns a streaming DataFrame; ``decode_broker_records`` and
``decode_lines`` are the plain transforms on top, shared with batch reads
of the same records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlens.functions.changes import parse_changes

EVENT_KEY_COLUMNS = ["nonce", "type", "event_timestamp"]


def decode_broker_records(records: DataFrame) -> DataFrame:
    """Broker records to events: ``(topic, topic_partition, record_offset, key, nonce, type, event_timestamp)``.

    Keys and values arrive as bytes (or text) and are read as UTF-8 text.
    ``type`` and ``event_timestamp`` are null when the value is not a JSON
    object or lacks them; every record is kept, replays included.
    """
    text = records.select(
        F.col("topic"),
        F.col("partition").cast("int").alias("topic_partition"),
        F.col("offset").cast("bigint").alias("record_offset"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )
    parsed = parse_changes(text, "value", keep=("topic", "topic_partition", "record_offset", "key"))
    return parsed.select("topic", "topic_partition", "record_offset", "key", *EVENT_KEY_COLUMNS)


def kafka_changes(
    spark: SparkSession,
    brokers: str,
    topics: Sequence[str] = ("changes.live", "changes.backfill"),
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Events from the change topics of a Kafka-compatible broker, as a stream.

    Offsets are tracked in the writing query's checkpoint, so a restarted
    query resumes where it stopped.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return decode_broker_records(reader.load())


def decode_lines(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Text lines to ``(line, nonce, type, event_timestamp)``; every line kept."""
    return parse_changes(lines, line_col).select("line", *EVENT_KEY_COLUMNS)


def watched_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw lines of the text files added to a folder, as a stream with column ``value``.

    The file source records the files it has read in the query's
    checkpoint, so after a restart no file is read twice.
    """
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def line_stream_changes(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Events of the JSON change lines added to a watched folder, as a stream."""
    return decode_lines(watched_lines(spark, folder, max_files_per_trigger))


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines of a text socket with their arrival time: ``(value, arrival_ts)``."""
    return (
        spark.readStream.format("socket")
        .option("host", host)
        .option("port", str(port))
        .option("includeTimestamp", "true")
        .load()
        .select("value", F.col("timestamp").alias("arrival_ts"))
    )


def record_stream(spark: SparkSession, folder: str, schema: StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Records of the Parquet files added to a folder, as a stream with a fixed schema."""
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)
