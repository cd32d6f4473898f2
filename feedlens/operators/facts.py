"""Fact tables derived from feed events: a flat change record, entity
properties and activity edges.

All three take parsed change lines (``functions.changes.parse_changes``),
keep feed events (JSON objects with a timestamp and a type) and count one
event per nonce.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FLAT_COLUMNS = [
    "nonce", "id", "type", "rc_namespace", "title", "comment", "timestamp", "editor", "bot",
    "server_url", "server_name", "server_script_path", "wiki", "minor", "patrolled",
    "length_old", "length_new", "revision_old", "revision_new",
    "log_id", "log_type", "log_action", "log_params", "log_action_comment",
]


def feed_events(parsed: DataFrame) -> DataFrame:
    """Feed events, one row per nonce."""
    return parsed.where(F.col("is_event")).dropDuplicates(["nonce"])


def flatten_changes(parsed: DataFrame) -> DataFrame:
    """One wide record per event of any type; fields absent or JSON null are null.

    ``log_params`` is the JSON text of its value; a JSON null reads as SQL
    null like every other field of the flat record.
    """
    events = parsed.where(F.col("is_event")).withColumnRenamed("namespace", "rc_namespace")
    events = events.withColumn("log_params", F.when(F.col("log_params") != "null", F.col("log_params")))
    return events.select(*FLAT_COLUMNS).dropDuplicates(["nonce"])


def entity_properties(parsed: DataFrame) -> DataFrame:
    """Timestamped property facts about users, pages and servers.

    Each event states: a user's ``is_bot``, a page's ``rc_namespace`` and a
    wiki's server URL, name and script path, each as of the event's time.
    A fact whose entity or value is missing is not stated.  Distinct rows of
    ``(kind, entity_id, property, value, true_as_of_secs)``.
    """
    events = parsed.where(F.col("is_event")).select(
        "nonce", "timestamp", "user", "bot", "title", "namespace",
        "wiki", "server_url", "server_name", "server_script_path",
    ).dropDuplicates(["nonce"])

    def fact(kind: str, entity: str, prop: str, value):
        return F.struct(
            F.lit(kind).alias("kind"),
            F.col(entity).alias("entity_id"),
            F.lit(prop).alias("property"),
            value.alias("value"),
        )

    facts = F.array(
        fact("user", "user", "is_bot", F.when(F.col("bot"), "true").when(~F.col("bot"), "false")),
        fact("page", "title", "rc_namespace", F.col("namespace").cast("string")),
        fact("server", "wiki", "server_url", F.col("server_url")),
        fact("server", "wiki", "server_name", F.col("server_name")),
        fact("server", "wiki", "server_script_path", F.col("server_script_path")),
    )
    rows = events.select(F.col("timestamp").alias("true_as_of_secs"), F.inline(facts))
    return (
        rows.where(F.col("entity_id").isNotNull() & F.col("value").isNotNull())
        .select("kind", "entity_id", "property", "value", "true_as_of_secs")
        .distinct()
    )


EDGE_KINDS = {"edit": "edit", "new": "edit", "log": "log", "external": "external"}


def activity_edges(parsed: DataFrame) -> DataFrame:
    """One edge per event between a person, a page and a server.

    Types edit and new give an ``edit`` edge, log a ``log`` edge and
    external an ``external`` edge; other types, and events lacking a user,
    title or wiki, give none.  A missing ``minor`` is false.
    """
    kind = F.create_map(*[F.lit(x) for kv in EDGE_KINDS.items() for x in kv])[F.col("type")]
    events = parsed.where(F.col("is_event")).select(
        kind.alias("kind"),
        F.col("user").alias("person"),
        F.col("title").alias("page"),
        F.col("wiki").alias("server"),
        F.coalesce(F.col("minor"), F.lit(False)).alias("minor"),
        "nonce",
        F.col("timestamp").alias("true_as_of_secs"),
    )
    edges = events.where(
        F.col("kind").isNotNull()
        & F.col("person").isNotNull()
        & F.col("page").isNotNull()
        & F.col("server").isNotNull()
    )
    return edges.dropDuplicates(["nonce"])
