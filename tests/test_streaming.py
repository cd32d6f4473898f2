"""Streaming jobs: results equal the batch results, across a restart."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from feedlens.functions.changes import EDIT_TYPES, parse_changes, reject_reason
from feedlens.operators.reports import interval_counts
from feedlens.plans import master as M
from feedlens.plans.store import Store
from feedlens.plans import sql_statements as sql
from feedlens.sources.tables import exists, read_table
from feedlens.streaming import jobs as J
from feedlens.streaming.publish import keyed_messages, publish_live
from feedlens.streaming.sources import line_stream_changes, record_stream
from feedlens.streaming.top_pages import content_edits, live_top_pages, read_top_pages, window_counts

from tests.conftest import duck_for
from tests.helpers import bag

ONCE = {"availableNow": True}


def halves(spark, folder):
    feed = read_table(spark, folder, "feed_records")
    cut = feed.approxQuantile("record_offset", [0.5], 0.0)[0]
    return feed, feed.where(F.col("record_offset") <= cut), feed.where(F.col("record_offset") > cut)


def run_twice(spark, feed, parts, inbox, start):
    """Add the first part, run, add the second part, run again from the same checkpoint."""
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{inbox}/part{i}")
        q = start(record_stream(spark, f"{inbox}/*", feed.schema, max_files_per_trigger=1))
        for one in (q if isinstance(q, tuple) else (q,)):
            one.awaitTermination()
            assert one.exception() is None


def test_stream_to_master_equals_batch_import(spark, small_tables, scratch):
    feed, a, b = halves(spark, small_tables)
    streamed, batch = Store(f"{scratch}/s"), Store(f"{scratch}/b")
    run_twice(spark, feed, [a, b], f"{scratch}/in",
              lambda s: J.stream_to_master(s, streamed, f"{scratch}/cp", trigger=ONCE))
    M.import_changes(spark, feed.select("value"), batch)
    assert sorted(M.table_sizes(spark, streamed).collect()) == sorted(M.table_sizes(spark, batch).collect())


def test_counters_cover_every_record_once(spark, small_tables, scratch):
    feed, a, b = halves(spark, small_tables)
    run_twice(spark, feed, [a, b], f"{scratch}/in",
              lambda s: J.stream_counters(s, f"{scratch}/out", f"{scratch}/cp", trigger=ONCE))
    newest = interval_counts(feed).agg(F.max("window_start")).first()[0]
    assert newest not in {r[0] for r in J.read_interval_folders(spark, f"{scratch}/out").collect()}
    J.write_last_interval(spark, f"{scratch}/out", f"{scratch}/cp")
    got = J.read_interval_folders(spark, f"{scratch}/out")
    want = J.counter_rows(interval_counts(feed))
    assert sorted(got.collect()) == sorted(want.collect())
    total = got.where(F.col("name") == "stream_all_edits").agg(F.sum("value")).collect()[0][0]
    assert total == feed.count()


def test_a_batch_reads_only_the_counts_of_its_hours(spark, scratch):
    """Made-up records: five hours, then one late record of the first hour and one new one."""
    def records(seconds):
        return spark.createDataFrame([(s, "{}") for s in seconds], "at long, value string").select(F.timestamp_seconds("at").alias("arrival_ts"), "value")

    parts = [records([h * 3600 + 5]) for h in range(5)] + [records([7, 4 * 3600 + 40])]
    read = []

    def spying(*args):
        read.append(args[2])
        return stored(*args)

    stored, J.stored_counts = J.stored_counts, spying
    try:
        run_twice(spark, parts[0], parts, f"{scratch}/in", lambda s: J.stream_counters(s, f"{scratch}/out", f"{scratch}/cp", trigger=ONCE))
    finally:
        J.stored_counts = stored
    assert read == [[0], [0, 1], [1, 2], [2, 3], [3, 4], [0, 4]]
    J.write_last_interval(spark, f"{scratch}/out", f"{scratch}/cp")
    got = J.read_interval_folders(spark, f"{scratch}/out").where("name = 'stream_all_edits'").select(F.unix_seconds("window_start"), "value")
    assert bag(got.collect()) == bag([(0, 2), (3600, 1), (7200, 1), (10800, 1), (14400, 1), (14430, 1)])


def test_speed_layer_keeps_the_newest_interval(spark, small_tables, scratch):
    feed, a, b = halves(spark, small_tables)
    store = Store(f"{scratch}/store")
    run_twice(spark, feed, [a, b], f"{scratch}/in",
              lambda s: J.speed_layer(s, store, f"{scratch}/cp", trigger=ONCE))
    live = {r["name"]: (r["value"], r["as_of"]) for r in store.read_final_metrics(spark).collect()}
    newest = interval_counts(feed).orderBy(F.col("window_end").desc()).first()
    assert live["stream_all_edits"] == (newest["all"], newest["window_end"])
    assert live["stream_minor_edits"] == (newest["minor"], newest["window_end"])


def test_live_counters_keep_one_interval_however_batches_cut_it(spark, scratch):
    """The newest interval comes in two parts with older records between; its counts add up."""
    store, sizes = Store(f"{scratch}/store"), []
    # Lines made up for the test.
    for n, seconds in enumerate([(5, 65, 70), (10, 20), (75, 40), ()]):
        rows = [(s, '{"minor":true}' if s % 2 else "broken") for s in seconds]
        batch = spark.createDataFrame(rows, "s long, value string").select(F.timestamp_seconds("s").alias("arrival_ts"), "value")
        batch.write.parquet(f"{scratch}/in/{n}")
        for query in J.speed_layer(record_stream(spark, f"{scratch}/in/*", batch.schema), store, f"{scratch}/cp", trigger=ONCE):
            query.awaitTermination()
        live = {r["name"]: r["value"] for r in store.read_final_metrics(spark).collect()}
        sizes.append((live["stream_all_edits"], live["stream_minor_edits"]))
    assert sizes == [(2, 1), (2, 1), (3, 2), (3, 2)]
    assert not exists(spark, f"{scratch}/cp/counters/state")  # no interval but the newest is kept


def test_archive_then_watched_folder_round_trip(spark, small_tables, scratch):
    feed, a, b = halves(spark, small_tables)
    run_twice(spark, feed, [a, b], f"{scratch}/in",
              lambda s: J.archive_stream(s, f"{scratch}/archive", f"{scratch}/cp", trigger=ONCE))
    archived = spark.read.text(f"{scratch}/archive")
    assert sorted(archived.collect()) == sorted(feed.select("value").collect())
    events = line_stream_changes(spark, f"{scratch}/archive")
    q = (events.writeStream.format("parquet").option("path", f"{scratch}/ev")
         .option("checkpointLocation", f"{scratch}/cp2").trigger(availableNow=True).start())
    q.awaitTermination()
    assert spark.read.parquet(f"{scratch}/ev").count() == feed.count()


def test_top_pages_hold_across_a_restart(spark, small_tables, scratch):
    feed, a, b = halves(spark, small_tables)
    run_twice(spark, feed, [b, a], f"{scratch}/in",  # the later half first: no record is too late
              lambda s: live_top_pages(s, f"{scratch}/pages", f"{scratch}/cp", trigger=ONCE))
    assert bag(read_top_pages(spark, f"{scratch}/pages").collect()) == bag(duck_for(small_tables).sql(sql.LIVE_TOP_PAGES_SQL).fetchall())


def test_content_edits_of_one_file_are_parsed_by_all_cores(spark):
    """Made-up lines, some of them broken on purpose, give the same edits as the full parser."""
    good = (
        '{"uuid":"u","type":"edit","timestamp":1774642758,"id":1,"namespace":0,"title":"T","comment":"","user":"U","bot":false,"minor":true,'
        '"server_url":"s","server_name":"en.wikipedia.org","server_script_path":"/w","wiki":"w","length":{"old":1,"new":2},"revision":{"old":1},"log_params":null}'
    )
    changes = [
        ("", ""), ('"u"', "7"), ('"u"', "null"), ('"u"', '""'), ("wikipedia.org", "wikip\\u0065dia\\u002eorg"), ("wikipedia.org", "wikipedia.test"), ('"edit"', '"new"'),
        ('"edit"', '"log"'), ('"edit"', "null"), ("1774642758", '"1774642758"'), ("1774642758", "99999999999999"), ('"id":1', '"id":"x"'), (':0,', ':"0",'), (':0,', ":1,"),
        ("false", '"false"'), ("true", "1"), ('{"old":1,"new":2}', "null"), ('{"old":1,"new":2}', '{"old":1,"old":2}'), ('"log_params":null', '"log_params":{"a":1,"a":2}'),
        ('"log_params":null', '"log_params":{"a":'), ('"title":"T"', '"title":"T","title":"V"'), ('"title":"T",', ""), ('"user":"U"', '"user":null'), ("}", "} x"),
    ]
    lines = [good.replace(old, new) for old, new in changes] + [good + " x", good + good, f"[{good}]", " " + good, "wikipedia.org", "", None]
    table = spark.createDataFrame(list(enumerate(lines)), "arrival_ts long, value string").coalesce(1)
    full = parse_changes(table, keep=("arrival_ts",)).where(reject_reason().isNull() & F.col("type").isin(*EDIT_TYPES) & (F.col("namespace") == 0))
    want = full.where(F.col("server_name").endswith("wikipedia.org")).select("arrival_ts", "nonce", "title").collect()
    got = content_edits(table)
    assert bag(got.collect()) == bag(want) and len(want) > 8
    assert got.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism


def test_an_event_seen_again_counts_once_in_each_window(spark):
    panes = spark.createDataFrame([(10, "t", "a"), (12, "t", "a"), (12, "t", "a"), (11, "t", "b")], "pane long, title string, nonce string")
    got = {r["first"]: r["count"] for r in window_counts(panes, 3).collect()}
    assert got == {8: 1, 9: 2, 10: 2, 11: 2, 12: 1}


def test_publishing_goes_on_after_a_failed_send(spark, small_tables, scratch):
    feed, a, b = halves(spark, small_tables)
    sends = []

    def send(messages):
        sends.append(messages.count())
        if len(sends) == 2:
            messages.limit(5).write.mode("append").parquet(f"{scratch}/topic")
            raise OSError("made up: the broker is gone halfway")
        messages.write.mode("append").parquet(f"{scratch}/topic")

    def start(s):
        return publish_live(s, send, f"{scratch}/cp", trigger=ONCE)

    with pytest.raises(StreamingQueryException):
        run_twice(spark, feed, [a, b], f"{scratch}/in", start)
    start(record_stream(spark, f"{scratch}/in/*", feed.schema, max_files_per_trigger=1)).awaitTermination()
    want = keyed_messages(parse_changes(feed, "value")).select("key")
    topic = spark.read.parquet(f"{scratch}/topic")
    assert bag(topic.select("key").distinct().collect()) == bag(want.collect()) and len(sends) == 3
