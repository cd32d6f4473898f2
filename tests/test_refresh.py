"""Stored tables: idempotent imports, range refreshes, resume and final views."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedlens.operators import reports
from feedlens.operators import views as V
from feedlens.plans import master as M
from feedlens.plans import refresh as R
from feedlens.plans.store import Store
from feedlens.sources.tables import read_table
from tests.helpers import bag


def sizes(spark, store):
    return {r["table"]: r["rows"] for r in M.table_sizes(spark, store).collect()}


def test_second_import_adds_nothing(spark, small_tables, scratch):
    store = Store(scratch)
    lines = read_table(spark, small_tables, "feed_records").select("value")
    M.import_changes(spark, lines, store)
    first = sizes(spark, store)
    M.import_changes(spark, lines, store)
    assert sizes(spark, store) == first
    assert first["changes"] >= first["edits"] + first["logs"] > 0
    nonces = store.read_master(spark, "edits").select("nonce").join(
        store.read_master(spark, "changes").select("nonce"), "nonce", "left_anti")
    assert nonces.count() == 0


def test_split_refresh_equals_one_refresh(spark, small_tables, scratch):
    edits = read_table(spark, small_tables, "wiki_edits")
    whole, split = Store(f"{scratch}/whole"), Store(f"{scratch}/split")
    R.refresh_hourly(spark, edits, "2026-03-01T00:00:00", "2026-03-10T00:00:00", whole)
    R.refresh_hourly(spark, edits, "2026-03-01T00:00:00", "2026-03-04T07:00:00", split)
    R.refresh_hourly(spark, edits, "2026-03-04T07:00:00", "2026-03-10T00:00:00", split)
    R.refresh_hourly(spark, edits, "2026-03-02T05:00:00", "2026-03-03T09:00:00", split)
    assert sorted(whole.read_hourly(spark).collect()) == sorted(split.read_hourly(spark).collect())


def test_refresh_replaces_hours_and_clears_emptied_ones(spark, small_tables, scratch):
    edits = read_table(spark, small_tables, "wiki_edits")
    store = Store(scratch)
    R.refresh_hourly(spark, edits, "2026-03-05T00:00:00", "2026-03-06T00:00:00", store)
    before = store.read_hourly(spark).where(F.col("id") != V.METRICS_ID).count()
    assert before > 0
    R.refresh_hourly(spark, edits.where(F.lit(False)), "2026-03-05T10:00:00", "2026-03-05T14:00:00", store)
    hourly = store.read_hourly(spark)
    inside = hourly.where(F.col("hour").between(10, 13) & (F.col("day") == 5))
    assert inside.where(F.col("id") != V.METRICS_ID).count() == 0
    assert inside.where(F.col("id") == V.METRICS_ID).agg(F.sum("value")).collect()[0][0] == 0
    assert hourly.where((F.col("day") == 5) & (F.col("hour") == 9)).count() > 0


def test_resume_never_revisits_finished_hours(spark, small_tables, scratch):
    edits = read_table(spark, small_tables, "wiki_edits")
    store = Store(scratch)
    first = R.refresh_resume(spark, edits, store, "2026-03-02T00:00:00")
    assert first.count() > 0
    again = R.refresh_resume(spark, edits, store, "2026-03-02T00:00:00")
    assert again.count() == 0
    more = R.refresh_resume(spark, edits, store, "2026-03-02T03:00:00")
    hours = {r["hour"] for r in more.select("hour").distinct().collect()}
    assert hours == {0, 1, 2}
    status = store.read_status(spark).where(F.col("id") == V.METRICS_ID)
    assert status.count() == status.distinct().count()


def test_final_views_replace_rankings_and_keep_other_metrics(spark, small_tables, scratch):
    store = Store(scratch)
    R.load_hourly_views(spark, read_table(spark, small_tables, "partial_rankings"),
                        read_table(spark, small_tables, "partial_metrics"), store)
    first = R.refresh_final(spark, store, "2026-03-01T00:00:00")
    second = R.refresh_final(spark, store, "2026-03-01T01:00:00")
    assert sorted(first.collect()) == sorted(second.collect())
    stored = store.read_final_rankings(spark)
    assert stored.count() == first.where(F.col("position").isNotNull()).count()
    positions = stored.groupBy("id").agg(F.min("position").alias("lo"), F.max("position").alias("hi"),
                                          F.count("*").alias("n")).collect()
    assert all(r["lo"] == 0 and r["hi"] == r["n"] - 1 for r in positions)
    finals = store.read_status(spark).where(F.col("id").endswith("final_ranking")).count()
    assert finals == 8


def test_a_ranking_that_became_empty_is_cleared(spark, scratch):
    store = Store(scratch)
    metrics = spark.createDataFrame([], "year int, month int, day int, hour int, name string, value long")
    counts = "id string, year int, month int, day int, hour int, name string, count long"
    rows = [(v, 2026, 3, 1, 5, "x", 2) for v in ("editors_partial_rankings", "pages_partial_rankings")]
    R.load_hourly_views(spark, spark.createDataFrame(rows, counts), metrics, store)
    R.refresh_final(spark, store, "2026-03-02T00:00:00")
    ids = {r["id"] for r in store.read_final_rankings(spark).collect()}
    assert ids == {"editors_final_ranking", "pages_final_ranking"}
    editors = store.read_hourly(spark).where("id = 'editors_partial_rankings'").checkpoint()
    R.replace_days(spark, editors, [2026030105], store)
    R.refresh_final(spark, store, "2026-03-02T01:00:00")
    assert {r["id"] for r in store.read_final_rankings(spark).collect()} == {"editors_final_ranking"}


def test_merge_is_idempotent_and_touches_only_new_hours(spark, small_tables, scratch):
    store = Store(scratch)
    M.load_edits_master(spark, read_table(spark, small_tables, "wiki_edits"), store)
    feed = read_table(spark, small_tables, "feed_records").select("value")
    touched = M.merge_edits(spark, feed, store).count()
    after_one = sorted(store.read_master(spark, "edits").collect())
    assert touched > 0
    assert M.merge_edits(spark, feed, store).count() == 0
    assert sorted(store.read_master(spark, "edits").collect()) == after_one


def test_custom_view_rerun_drops_days_it_no_longer_has(spark, scratch):
    store = Store(f"{scratch}/views")
    schema = "id string, year int, month int, day int, hour int, name string, count bigint"
    days = [("x_partial_rankings", 2026, 3, day, 5, "a", 1) for day in (1, 2)]
    for rows in (days, days[:1]):
        hourly = spark.createDataFrame(rows, schema)
        ranking = V.ranking(V.rollup_counts(hourly).select("name", "count"), "x_final_ranking").checkpoint()
        R.store_custom_view(spark, hourly, ranking, "x", store)
    assert [r["day"] for r in store.read_hourly(spark).collect()] == [1]


def test_each_view_can_be_refreshed_alone(spark, small_tables, scratch):
    edits = read_table(spark, small_tables, "wiki_edits")
    span = ("2026-03-02T00:00:00", "2026-03-04T00:00:00")
    together, alone = Store(f"{scratch}/together"), Store(f"{scratch}/alone")
    R.refresh_hourly(spark, edits, *span, together)
    R.refresh_final(spark, together, span[1])
    for view in [*V.VIEWS_BY_KEY, "metrics", "pages"]:
        R.refresh_view(spark, edits, view, *span, alone)
    for read in (Store.read_hourly, Store.read_final_rankings, Store.read_final_metrics):
        assert bag(read(alone, spark).collect()) == bag(read(together, spark).collect())
    served = reports.serve_ranking(alone.read_final_rankings(spark).withColumnRenamed("value", "count"), "pages_final_ranking", 3)
    assert served.count() == 3
