"""Taking new events into a store whose views exist already.

``import_backlog`` adds events that come weeks late, also to hours whose raw
edits are gone: there, what the events give is added to the stored rows.
``run_cycle`` takes in the feed up to a point in time and brings every view up
to date.  Both can stop anywhere; a second run ends what the first has begun.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.changes import EDIT_TYPES, parse_changes
from feedlens.functions.hours import as_utc_hour, day_keys_filter, distinct_hour_keys, hour_key, hour_key_col, hour_range_filter, hours_frame
from feedlens.operators import views as V
from feedlens.operators.projections import nest_sizes, with_reason
from feedlens.plans.changesets import Changeset, apply_once, finish_stopped, new_changeset
from feedlens.plans.master import import_changes
from feedlens.plans.refresh import VIEW_IDS, refresh_final, refresh_hours, store_hourly_views
from feedlens.plans.store import EDITS_SCHEMA, H, Store, append_status
from feedlens.sources.tables import Scratch, scan_hours, scan_table

#: Records of the feed are told apart by their place in the log.
RECORD = ["topic", "topic_partition", "record_offset"]


def late_edits(spark: SparkSession, lines: DataFrame, store: Store, scratch: Scratch, columns: Sequence[str] = EDITS_SCHEMA.names) -> DataFrame:
    """The accepted edit events among the lines that the store does not hold, one row for each nonce.

    ``columns`` names those that are needed, ``nonce`` and the hour among them.
    """
    accepted = with_reason(parse_changes(lines, "value")).where(F.col("type").isin(*EDIT_TYPES) & F.col("reason").isNull())
    edits = scratch.store(nest_sizes(accepted).select(*columns).dropDuplicates(["nonce"]))
    keys = distinct_hour_keys(edits)
    known = scan_hours(spark, store.master("edits"), EDITS_SCHEMA, keys, [*H, "nonce"])
    return edits.join(known, [*H, "nonce"], "left_anti").join(_added(spark, store), "nonce", "left_anti")


def _added(spark: SparkSession, store: Store) -> DataFrame:
    """Nonces whose counts were added to hours without raw edits."""
    return scan_table(spark, store.added, EDITS_SCHEMA, ["nonce"])


def import_backlog(spark: SparkSession, lines: DataFrame, store: Store, kept_since: datetime | str) -> DataFrame:
    """Store late events and repair the hourly views of exactly the hours that they fall in.

    From ``kept_since`` on, the hours are counted anew from the edits master.
    Before it, raw edits are no longer kept: there the new events' counts are
    added to the stored ones, and the store remembers their nonces, so that
    importing them again adds nothing.  Returns the repaired hours' rows, of all
    five views.

    Everything is prepared before the first table is changed.  If the job stops
    after that, the next import ends it first.
    """
    def apply(changes: Changeset) -> None:
        import_changes(spark, changes.read("lines"), store)
        hours = changes.read("hours")
        if not hours.isEmpty():
            store_hourly_views(spark, changes.read("rows"), hours, store)
            changes.read("added").write.mode("overwrite").parquet(f"{store.added}/import={changes.name}")
            append_status(hours.select(F.explode(F.array(*map(F.lit, VIEW_IDS))).alias("id"), *H), store.status)

    finish_stopped(spark, store, "backlog", apply)
    since = hour_key(as_utc_hour(kept_since))
    columns = [f.name for f in EDITS_SCHEMA.fields]
    changes = new_changeset(spark, store, "backlog")
    with Scratch(spark, "backlog") as scratch:
        late = scratch.store(late_edits(spark, changes.add("lines", lines.select("value")), store, scratch))
        hours = changes.add("hours", late.select(*H).distinct())
        recent, old = hour_key_col() >= since, hour_key_col() < since
        keys = distinct_hour_keys(hours)
        master = scan_hours(spark, store.master("edits"), EDITS_SCHEMA, [k for k in keys if k >= since], columns)
        recounted = V.hourly_views(master.unionByName(late.where(recent)), hours.where(recent))
        stored = store.read_hourly(spark).where(day_keys_filter(keys)).join(F.broadcast(hours.where(old)), H, "left_semi")
        summed = stored.unionByName(V.hourly_views(late.where(old), hours.where(old))).groupBy("id", *H, "name").agg(F.sum("value").alias("value"))
        changes.add("added", late.where(old).select("nonce"))
        rows = changes.add("rows", recounted.unionByName(summed.select(*recounted.columns))).checkpoint(eager=True)
    apply_once(changes, apply)
    return rows


def _not_taken(feed: DataFrame, taken: DataFrame, scratch: Scratch) -> DataFrame:
    """The records whose places in the log are not in ``taken``.

    Most are those that arrived after every taken one.  The few that were missed
    before are found by their places alone, so lines are never shuffled.
    """
    arrived = F.unix_micros("arrival_ts")
    places = feed.select(*RECORD, "arrival_ts")
    last = places.join(taken, RECORD, "left_semi").agg(F.max(arrived)).first()[0]
    if last is None:
        return feed.join(taken, RECORD, "left_anti") if not taken.isEmpty() else feed
    later = F.coalesce(arrived > last, F.lit(False))
    missed = scratch.store(places.where(~later).select(*RECORD).join(taken, RECORD, "left_anti"))
    same = F.expr(" and ".join(f"f.{c} <=> m.{c}" for c in RECORD))
    return feed.where(later).unionByName(feed.where(~later).alias("f").join(missed.alias("m"), same, "left_semi"))


def run_cycle(spark: SparkSession, feed: DataFrame, store: Store, until: datetime | str, first_hour: datetime | str) -> None:
    """Take in the records that arrived before ``until``, repair and refresh the views, rebuild the final ones.

    ``feed`` holds records with their place in the log, ``arrival_ts`` and
    ``value``.  Those that an earlier cycle took are left out.  Refreshed are
    the hours of ``[first_hour, until)`` that never were, and those that got late
    events.  The hours are noted before the events are stored, and the records
    as taken after everything else, so a cycle that stopped can run again; after
    one that has finished, a second run finds nothing new.
    """
    until, first_hour = as_utc_hour(until), as_utc_hour(first_hour)
    taken = scan_table(spark, store.taken, feed.select(*RECORD).schema, RECORD)
    with Scratch(spark, "cycle") as scratch:
        new = scratch.store(_not_taken(feed.where(F.col("arrival_ts") < F.lit(until)), taken, scratch).select(*RECORD, "value"))
        stale = f"{store.stale}/until={until:%Y%m%d%H}"
        late_edits(spark, new, store, scratch, [*H, "nonce"]).select(*H).distinct().write.mode("append").parquet(stale)
        import_changes(spark, new, store)
        status = store.read_status(spark).where(F.col("id").isin(*VIEW_IDS)).groupBy(*H).agg(F.count_distinct("id").alias("n"))
        missing = hours_frame(spark, first_hour, until).join(status.where(F.col("n") == len(VIEW_IDS)), H, "left_anti")
        late = spark.read.schema(missing.schema).parquet(stale) if not new.isEmpty() else missing.limit(0)
        hours = scratch.store(missing.select(*H).unionByName(late.where(hour_range_filter(first_hour, until)).select(*H)).distinct())
        if not hours.isEmpty():
            refresh_hours(spark, store.read_master(spark, "edits"), hours, store)
        refresh_final(spark, store, until)
        new.select(*RECORD).write.mode("append").parquet(store.taken)
