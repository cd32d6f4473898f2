"""Backlog imports, daily cycles and compaction: repeated, and stopped at their worst moments."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedlens.plans import compaction, intake, master, refresh
from feedlens.plans.store import H, Store
from feedlens.sources.tables import Scratch, file_system, read_table
from tests.helpers import bag

KEPT_SINCE = "2026-02-22T00:00:00"
LAST_DAYS = "month = 3 and day >= 26"


class Stopped(Exception):
    pass


def _stop(*args, **kwargs):
    raise Stopped


def _store(spark, tables: str, path: str) -> Store:
    """The last two days of edits, and the stored views of some days of February."""
    store = Store(path)
    master.load_edits_master(spark, read_table(spark, tables, "wiki_edits").where(LAST_DAYS), store)
    views = [read_table(spark, tables, t).where("day >= 20") for t in ("partial_rankings", "partial_metrics")]
    refresh.load_hourly_views(spark, *views, store)
    return store


def _contents(spark, store: Store) -> dict:
    return {
        "hourly": bag(store.read_hourly(spark).collect()),
        "edits": bag(store.read_master(spark, "edits").select("nonce", *H).collect()),
        "rejects": bag(store.read_rejects(spark).collect()),
    }


def _backlog(spark, tables: str):
    old = F.get_json_object("value", "$.timestamp").cast("long")
    return read_table(spark, tables, "backlog_records").where(old.isNull() | (F.timestamp_seconds(old) < "2026-03-01"))


def test_a_backlog_counts_once(spark, small_tables, scratch, monkeypatch):
    lines = _backlog(spark, small_tables)
    whole, stopped = (_store(spark, small_tables, f"{scratch}/{name}") for name in ("whole", "stopped"))
    before = _contents(spark, whole)["hourly"]
    rows = intake.import_backlog(spark, lines, whole, KEPT_SINCE)
    after = _contents(spark, whole)
    assert rows.count() > 0 and after["hourly"] != before
    assert rows.where("day < 22").count() > 0 and rows.where("day >= 22").count() > 0  # added to the stored counts, and counted anew
    assert intake.import_backlog(spark, lines, whole, KEPT_SINCE).count() == 0
    assert _contents(spark, whole) == after

    with monkeypatch.context() as patched:  # the events are stored already, their counts are not
        patched.setattr(intake, "store_hourly_views", _stop)
        with pytest.raises(Stopped):
            intake.import_backlog(spark, lines, stopped, KEPT_SINCE)
    intake.import_backlog(spark, lines, stopped, KEPT_SINCE)
    assert _contents(spark, stopped) == after


def test_cycles_add_up_and_resume(spark, small_tables, scratch, monkeypatch):
    feed = read_table(spark, small_tables, "feed_records")
    once, often = (_store(spark, small_tables, f"{scratch}/{name}") for name in ("once", "often"))

    def final(store):
        return bag(store.read_final_rankings(spark).collect()), bag(store.read_final_metrics(spark).collect())

    intake.run_cycle(spark, feed, once, "2026-04-01T00:00:00", "2026-03-26T00:00:00")
    intake.run_cycle(spark, feed, often, "2026-03-30T00:00:00", "2026-03-26T00:00:00")
    with monkeypatch.context() as patched:  # late events are stored, but their hours not refreshed
        patched.setattr(intake, "refresh_hours", _stop)
        with pytest.raises(Stopped):
            intake.run_cycle(spark, feed, often, "2026-04-01T00:00:00", "2026-03-26T00:00:00")
    intake.run_cycle(spark, feed, often, "2026-04-01T00:00:00", "2026-03-26T00:00:00")
    assert final(often) == final(once)
    status = often.read_status(spark).count()
    intake.run_cycle(spark, feed.orderBy("value"), often, "2026-04-01T00:00:00", "2026-03-26T00:00:00")
    assert final(often) == final(once)
    assert often.read_status(spark).count() == status + 5  # the final views' run, and no hour


def test_compaction_survives_a_stop_while_it_replaces_hours(spark, small_tables, scratch, monkeypatch):
    store = Store(f"{scratch}/compact")
    edits = read_table(spark, small_tables, "wiki_edits").where(LAST_DAYS)
    for k in range(3):
        master.load_edits_master(spark, edits.where(F.pmod(F.xxhash64("nonce"), F.lit(3)) == k), store)
    rows = bag(store.read_master(spark, "edits").collect())
    split = compaction.hour_files(spark, store, "edits").where("files > 1").count()
    assert split > 0

    def lose_an_hour(changes, apply):
        """Made to stop after one hour is gone and before its merged file is there."""
        changes.mark("ready")
        hour = changes.read("rows").select(*H).first()
        folder = "/".join(f"{c}={hour[c]}" for c in H)
        fs, path = file_system(spark, f"{store.master('edits')}/{folder}")
        fs.delete(path, True)
        raise Stopped

    with monkeypatch.context() as patched:
        patched.setattr(compaction, "apply_once", lose_an_hour)
        with pytest.raises(Stopped):
            compaction.compact_master(spark, store)
    assert bag(store.read_master(spark, "edits").collect()) != rows
    compaction.compact_master(spark, store)
    assert bag(store.read_master(spark, "edits").collect()) == rows
    assert compaction.hour_files(spark, store, "edits").where("files > 1").count() == 0
    assert compaction.compact_master(spark, store).count() == 0


def test_new_records_are_found_without_shuffling_lines(spark):
    """A missed record and a null place count as new; a copy of a taken record doesn't."""
    # Records made up for the test: place, second of arrival, line.
    rows = [(0, 10, "taken"), (1, 20, "missed"), (2, 30, "taken"), (None, 5, "no place"), (2, 40, "copy"), (3, 50, "later"), (3, 50, "later")]
    feed = spark.createDataFrame(rows, "record_offset long, s long, value string").select(
        F.lit("changes").alias("topic"), F.lit(0).alias("topic_partition"), "record_offset", F.timestamp_seconds("s").alias("arrival_ts"), "value"
    )
    taken = feed.where("value = 'taken'").select(*intake.RECORD)
    with Scratch(spark, "test") as scratch:
        new = intake._not_taken(feed, taken, scratch)
        assert bag(new.select("value").collect()) == bag([("missed",), ("no place",), ("later",), ("later",)])
        assert "hashpartitioning" not in new._jdf.queryExecution().executedPlan().toString()
        assert intake._not_taken(feed, taken.limit(0), scratch).count() == len(rows)


def test_keys_of_imported_lines_stay_off_the_driver(spark, tmp_path):
    """Copies are found without a broadcast of the keys, as there is one for each line."""
    plans = []

    class Watched(Scratch):
        def store(self, df):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return super().store(df)

    event = '{"uuid": "%s", "type": "other", "timestamp": 1772000000}'
    lines = spark.createDataFrame([(event % n,) for n in "abcab"] + [("broken",), ("broken",)], "value string")
    with Watched(spark, "keys") as scratch:
        kept = master._parsed_once(lines, "value", scratch)
        assert sorted(r["line"] for r in kept.collect()) == sorted([event % n for n in "abc"] + ["broken"])
    assert plans and not any("BroadcastExchange" in p for p in plans)
