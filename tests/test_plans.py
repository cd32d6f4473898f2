"""Plan checks: partition pruning, pushed filters, no Python on the feed, distributed numbering."""

from __future__ import annotations

import contextlib
import io

from feedlens.functions.changes import parse_changes
from feedlens.functions.hours import day_keys_filter, hour_keys_filter, hours_frame
from feedlens.operators import projections as P
from feedlens.operators import views as V
from feedlens.operators.ranking import assign_positions
from feedlens.plans import refresh as R
from feedlens.plans.master import load_edits_master
from feedlens.plans.store import EDITS_SCHEMA, Store, append_new_master_rows
from feedlens.sources.tables import read_table


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_stored_tables_are_read_by_partition(spark, small_tables, scratch):
    store = Store(scratch)
    load_edits_master(spark, read_table(spark, small_tables, "wiki_edits"), store)
    R.refresh_hourly(spark, store.read_master(spark, "edits"), "2026-03-02T00:00:00", "2026-03-03T00:00:00", store)
    master = plan(store.read_master(spark, "edits").where(hour_keys_filter([2026030205, 2026030206])))
    pruning = next(line for line in master.splitlines() if line.startswith("PartitionFilters"))
    assert "IN (2026030205,2026030206)" in pruning
    hourly = plan(store.read_hourly(spark).where(day_keys_filter([2026030200])))
    pruning = next(line for line in hourly.splitlines() if line.startswith("PartitionFilters"))
    assert "20260302" in pruning


def test_site_filter_and_columns_reach_the_scan(spark, small_tables):
    text = plan(V.hourly_view(read_table(spark, small_tables, "wiki_edits"), V.EDITORS))
    assert "StringEndsWith(server_name,wikipedia.org)" in text
    scan = next(line for line in text.splitlines() if line.startswith("ReadSchema"))
    assert "comment" not in scan and "revision" not in scan


def test_all_hourly_views_share_one_scan(spark, small_tables):
    edits = read_table(spark, small_tables, "wiki_edits")
    hours = hours_frame(spark, "2026-03-02T00:00:00", "2026-03-03T00:00:00")
    text = plan(R.compute_hourly_views(edits, hours)).split("\n\n")[0]
    assert text.count("Scan parquet") == 1
    assert text.count("Exchange") == 2  # copies of an event, then the counts


def test_no_python_runs_on_the_feed(spark, small_tables):
    parsed = parse_changes(read_table(spark, small_tables, "feed_records"), "value")
    for df in (P.project_edits(parsed), P.project_logs(parsed), P.project_changes(parsed)):
        text = plan(df)
        assert "EvalPython" not in text and "PythonUDF" not in text


def test_each_line_is_parsed_once(spark, small_tables):
    parsed = parse_changes(read_table(spark, small_tables, "feed_records"), "value")
    text = plan(P.project_edits(parsed))
    assert text.count("from_json(") <= 2


def test_rankings_are_numbered_across_partitions(spark, small_tables):
    totals = V.direct_counts(read_table(spark, small_tables, "wiki_edits"), "title")
    ranked = assign_positions(totals, "count", "name", partitions=4)
    text = plan(ranked)
    # The ranked rows stay in their range partitions; only the per-partition
    # offsets are broadcast.
    assert "BroadcastExchange" in text
    assert ranked.rdd.getNumPartitions() == 4
    assert ranked.select("position").distinct().count() == ranked.count()


def test_an_append_shuffles_whole_rows_only_to_write_them(spark, small_tables, scratch, monkeypatch):
    edits, store, written = read_table(spark, small_tables, "wiki_edits").dropDuplicates(["nonce"]), Store(scratch), []
    edits.write.parquet(f"{scratch}/edits")
    edits = spark.read.parquet(f"{scratch}/edits")
    load_edits_master(spark, edits.limit(300), store)
    hint = type(edits).hint

    def noted(df, name, *rest):
        if name == "rebalance":
            written.append(df._jdf.queryExecution().executedPlan().toString())
        return hint(df, name, *rest)

    monkeypatch.setattr(type(edits), "hint", noted)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "30k")  # less than the stored nonces take
    try:
        append_new_master_rows(spark, edits, store.master("edits"), EDITS_SCHEMA)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "hashpartitioning" not in written[0]
    assert store.read_master(spark, "edits").count() == edits.count()
