"""Publishing feed events to a message topic.

The collector side of the pipeline stamps every event with its identity
and sends it to a topic keyed by that identity, so that consumers can
de-duplicate replays by key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlens.functions.changes import identify_changes
from feedlens.streaming.jobs import start_query


def keyed_messages(parsed: DataFrame) -> DataFrame:
    """One ``(key, value)`` message per distinct event.

    ``key`` is the event's nonce; ``value`` is the line as a JSON object with
    ``uuid`` set to the key.  A line that already carries the uuid passes
    unchanged; otherwise the object is re-serialized with ``uuid`` added (or
    replaced) and every other field kept.  Lines that are not events are not published.
    """
    # Few events are copies, so lines are sorted once, after the shuffle, and not before it too.
    events = parsed.where(F.col("is_event")).select("nonce", "line").repartition("nonce").dropDuplicates(["nonce"])
    # Without a uuid of its own, an event is known by the hash of its line.
    nameless = (F.length("nonce") == 64) & (F.col("nonce") == F.sha2("line", 256))
    stamped = F.expr(
        "to_json(map_concat("
        "map_filter(try_variant_get(try_parse_json(line), '$', 'map<string,variant>'), (k, v) -> k != 'uuid'),"
        " map('uuid', parse_json(to_json(named_struct('u', nonce))):u)))"
    )
    value = F.when(nameless, stamped).otherwise(F.col("line"))
    return events.select(F.col("nonce").alias("key"), value.alias("value"))


def publish_changes(messages: DataFrame, brokers: str, topic: str) -> None:
    """Write ``(key, value)`` string messages to a topic of a message broker."""
    (
        messages.select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("topic", topic)
        .save()
    )


def topic_writer(brokers: str, topic: str) -> Callable[[DataFrame], None]:
    """A ``send`` for ``publish_live`` that writes to a topic of a message broker."""
    return lambda messages: publish_changes(messages, brokers, topic)


def publish_live(
    lines: DataFrame, send: Callable[[DataFrame], None], checkpoint: str, line_col: str = "value", trigger: dict | None = None
) -> StreamingQuery:
    """Publish every event of a stream of change lines as it arrives.

    Each micro-batch goes to ``send`` as ``(key, value)`` messages, one for each
    of its events.  Only when all are sent, the batch counts as done; after a
    stop, an unfinished one is sent again whole.  So no event is ever missing,
    and consumers drop repeats by their key.
    """
    def send_batch(batch: DataFrame, batch_id: int) -> None:
        send(keyed_messages(identify_changes(batch, line_col)))

    return start_query(lines.writeStream.foreachBatch(send_batch).option("checkpointLocation", checkpoint), trigger)
