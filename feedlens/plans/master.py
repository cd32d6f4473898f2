"""Filling the master tables from change lines.

``import_changes`` is the one write path for both the bulk import of an
archive and every micro-batch of the live stream: lines are parsed once,
each accepted event is stored under its nonce in ``changes`` and, by type,
in ``edits`` or ``logs``; rejected lines go to ``rejects`` with a reason.
Every write skips rows already stored, so importing the same lines twice,
or replaying a micro-batch after a failure, adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.addresses import hide_in_json, hide_in_text, is_address, pseudonym
from feedlens.functions.changes import EDIT_TYPES, LOG_TYPE, parse_changes
from feedlens.functions.hours import distinct_hour_keys
from feedlens.operators.activity import merged_imports
from feedlens.operators.projections import LOG_COLUMNS, nest_sizes, with_reason
from feedlens.plans.store import (
    CHANGES_SCHEMA,
    EDITS_SCHEMA,
    H,
    LOGS_SCHEMA,
    MASTER_SCHEMAS,
    Store,
    append_new_master_rows,
    append_rejects,
    overwrite_partitions,
)
from feedlens.sources.tables import Scratch, scan_hours

MASTER_TABLES = ("changes", "edits", "logs", "rejects")
#: Namespaces of people's own pages and of their talk pages, titled with their names.
PEOPLE = (2, 3)


def _parsed_once(lines: DataFrame, line_col: str, scratch: Scratch) -> DataFrame:
    """Parsed lines, one row per accepted event and one per distinct rejected line.

    The parsed lines are stored once.  Copies are then found on the keys alone
    (the nonce of an accepted line, a hash of a rejected one) and stored too, as
    every table is written from these rows.  Whole rows are only matched with
    the few that have to go.
    The keys are merged, not broadcast: there are as many as lines.
    """
    parsed = with_reason(parse_changes(lines, line_col))
    key = F.when(F.col("reason").isNull(), F.concat(F.lit("a:"), F.col("nonce"))).otherwise(
        F.concat(F.lit("r:"), F.sha2(F.col("line"), 256))
    )
    rows = scratch.store(parsed.withColumns({"_key": key, "_row": F.monotonically_increasing_id()}))
    repeated = rows.groupBy("_key").agg(F.min("_row").alias("_kept"), F.count("*").alias("_n")).where("_n > 1")
    copies = scratch.store(rows.select("_key", "_row").hint("merge").join(repeated, "_key").where("_row <> _kept").select("_row"))
    return rows.join(copies, "_row", "left_anti").drop("_key", "_row")


def _split(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    accepted = parsed.where(F.col("reason").isNull())
    rejected = parsed.where(F.col("reason").isNotNull()).select("line", "reason")
    return accepted, rejected


def import_changes(spark: SparkSession, lines: DataFrame, store: Store, line_col: str = "value") -> None:
    """Store change lines in the master tables; rejected lines go to ``rejects``.

    The lines are parsed once, into a table in shared storage that all four
    tables are written from.
    """
    with Scratch(spark, "import") as scratch:
        accepted, rejected = _split(_parsed_once(lines, line_col, scratch))
        keys = distinct_hour_keys(accepted)
        changes = accepted.select("nonce", "event_timestamp", "type", F.col("line").alias("content"), *H)
        append_new_master_rows(spark, changes, store.master("changes"), CHANGES_SCHEMA, keys)
        edits = nest_sizes(accepted.where(F.col("type").isin(*EDIT_TYPES)))
        append_new_master_rows(spark, edits, store.master("edits"), EDITS_SCHEMA, keys)
        logs = accepted.where(F.col("type") == LOG_TYPE).select(*LOG_COLUMNS)
        append_new_master_rows(spark, logs, store.master("logs"), LOGS_SCHEMA, keys)
        append_rejects(spark, rejected, store.rejects)


def table_sizes(spark: SparkSession, store: Store) -> DataFrame:
    """``(table, rows)`` for the three master tables and the rejects."""
    parts = [
        store.read_master(spark, t).select(F.lit(t).alias("table")) for t in ("changes", "edits", "logs")
    ] + [store.read_rejects(spark).select(F.lit("rejects").alias("table"))]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    counted = rows.groupBy("table").agg(F.count(F.lit(1)).alias("rows"))
    names = spark.createDataFrame([(t,) for t in MASTER_TABLES], "table string")
    return names.join(counted, "table", "left").select(
        "table", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
    )


def load_edits_master(spark: SparkSession, edits: DataFrame, store: Store) -> None:
    """Store an existing edits master table (any layout) in the hour-partitioned store."""
    rows = edits.select(*[f.name for f in EDITS_SCHEMA.fields]).dropDuplicates(["nonce"])
    append_new_master_rows(spark, rows, store.master("edits"), EDITS_SCHEMA, distinct_hour_keys(edits))


def merge_edits(spark: SparkSession, lines: DataFrame, store: Store, line_col: str = "value") -> DataFrame:
    """Upsert the accepted edit events of change lines into the stored edits by nonce.

    Only the hour partitions the new events fall in are rewritten: each is
    replaced by its stored rows plus the events it did not hold.  A nonce
    stored already keeps its row; rejected lines go to ``rejects``.
    Returns the hours that gained rows, ``(year, month, day, hour)``.
    """
    columns, path = [f.name for f in EDITS_SCHEMA.fields], store.master("edits")
    with Scratch(spark, "merge") as scratch:
        accepted, rejected = _split(_parsed_once(lines, line_col, scratch))
        incoming = nest_sizes(accepted.where(F.col("type").isin(*EDIT_TYPES))).select(*columns)
        # An event's copies share its hour, so only the incoming hours are read:
        # a stored nonce keeps its row, and late events land in their own hour.
        candidates = scan_hours(spark, path, EDITS_SCHEMA, distinct_hour_keys(incoming), [*H, "nonce"])
        fresh = scratch.store(incoming.join(candidates, [*H, "nonce"], "left_anti"))
        touched = fresh.select(*H).distinct().checkpoint(eager=True)
        keys = distinct_hour_keys(touched)
        if keys:
            overwrite_partitions(scan_hours(spark, path, EDITS_SCHEMA, keys, columns).unionByName(fresh), path, H)
        append_rejects(spark, rejected, store.rejects)
    return touched


def merge_double_imports(spark: SparkSession, edits: DataFrame, store: Store) -> DataFrame:
    """Store the edits with each repeated import merged, by event hour; return them with ``copies``.

    Dropped nonces are stored beside the kept ones in ``master/merged_nonces``.
    """
    merged = merged_imports(edits).checkpoint(eager=True)
    merged.where("nonce <> kept").select("nonce", "kept").write.mode("overwrite").parquet(store.master("merged_nonces"))
    overwrite_partitions(merged.where("nonce = kept").drop("kept"), store.master("edits"), H)
    return spark.read.parquet(store.master("edits"))


def hide_addresses(spark: SparkSession, edits: DataFrame, logs: DataFrame, store: Store, key: str) -> DataFrame:
    """Store edits and log actions, by event hour, with the IP addresses of people replaced by pseudonyms.

    Addresses are replaced in ``editor``, in titles of people's own pages and
    in the strings of ``log_params``.  The same key gives an address the same
    pseudonym in every run, so counts per editor stay as they are, and rows
    that were cleaned before don't change.  The key is part of the query plan:
    guard Spark's event logs like the key itself.

    Returns ``source, nonce, editor, title, log_params, hidden``, one row for
    each nonce; ``hidden`` marks editors that were addresses.
    """
    found = []
    for table, name, rows in (("edits", "wiki_edits", edits), ("logs", "wiki_logs", logs)):
        columns = [f.name for f in MASTER_SCHEMAS[table].fields]
        rows = rows.select(*columns).dropDuplicates(["nonce"])
        editor, title = F.col("editor"), F.col("title")
        cleaned = {
            "hidden": is_address(editor),
            "editor": F.when(is_address(editor), pseudonym(editor, key)).otherwise(editor),
            "title": F.when(F.col("namespace").isin(*PEOPLE), hide_in_text(title, key)).otherwise(title),
        }
        if table == "logs":
            cleaned["log_params"] = hide_in_json(F.col("log_params"), key)
        rows = rows.withColumns(cleaned)
        overwrite_partitions(rows.select(*columns), store.master(table), H)
        params = F.col("log_params") if table == "logs" else F.lit(None).cast("string").alias("log_params")
        found.append(rows.select(F.lit(name).alias("source"), "nonce", "editor", "title", params, "hidden"))
    return found[0].unionByName(found[1])
