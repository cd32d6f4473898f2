"""Hourly and final views on small hand-made master rows."""

from __future__ import annotations

import random
from datetime import datetime, timezone

from pyspark.sql import Window
from pyspark.sql import functions as F

from feedlens.operators import views as V
from feedlens.operators.ranking import assign_positions

EDIT_SCHEMA = (
    "nonce string, year int, month int, day int, hour int, server_name string, editor string, "
    "title string, namespace int, minor boolean, bot boolean, length struct<old:bigint,new:bigint>"
)


def edits(spark, rows):
    full = []
    for r in rows:
        d = {"year": 2024, "month": 1, "day": 1, "hour": 10, "editor": "e", "title": "T", "namespace": 0,
             "minor": False, "bot": False, "length": (None, None), **r}
        full.append((d["nonce"], d["year"], d["month"], d["day"], d["hour"], d["server_name"], d["editor"],
                     d["title"], d["namespace"], d["minor"], d["bot"], d["length"]))
    return spark.createDataFrame(full, EDIT_SCHEMA)


def test_site_is_a_case_sensitive_suffix(spark):
    df = edits(spark, [
        {"nonce": "1", "server_name": "notwikipedia.org"},
        {"nonce": "2", "server_name": "EN.WIKIPEDIA.ORG"},
        {"nonce": "3", "server_name": "www.wikidata.org"},
        {"nonce": "4", "server_name": "en.wikipedia.org.proxy.test"},
    ])
    names = [r["name"] for r in V.direct_counts(df).collect()]
    assert names == ["notwikipedia.org"]


def test_title_on_two_hosts_is_one_page_and_two_languages(spark):
    df = edits(spark, [
        {"nonce": "1", "server_name": "en.wikipedia.org", "title": "X"},
        {"nonce": "2", "server_name": "de.wikipedia.org", "title": "X"},
        {"nonce": "2", "server_name": "de.wikipedia.org", "title": "X"},
    ])
    hourly = V.hourly_counts(df)
    pages = hourly.where(F.col("id") == V.PAGES.partial_id).collect()
    langs = hourly.where(F.col("id") == V.IDIOMS.partial_id).collect()
    assert [(r["name"], r["count"]) for r in pages] == [("X", 2)]
    assert len(langs) == 2


def test_content_pages_are_namespace_zero_whatever_the_title(spark):
    df = edits(spark, [
        {"nonce": "1", "server_name": "en.wikipedia.org", "title": "Category:X", "namespace": 14},
        {"nonce": "2", "server_name": "en.wikipedia.org", "title": "Talk:X", "namespace": 0},
    ])
    rows = V.hourly_view(df, V.CONTENT_PAGES).collect()
    assert [r["name"] for r in rows] == ["Talk:X"]


def test_equal_counts_take_consecutive_positions_in_byte_order(spark):
    names = ["Ωmega", "alpha", "Zeta", "école", "Участник", "beta"]
    rows = [{"nonce": str(i), "server_name": "en.wikipedia.org", "editor": n} for i, n in enumerate(names)]
    hourly = V.hourly_counts(edits(spark, rows), [V.EDITORS])
    ranking = V.final_rankings(hourly, [V.EDITORS]).orderBy("position").collect()
    assert [r["position"] for r in ranking] == list(range(6))
    assert [r["name"] for r in ranking] == sorted(names, key=lambda s: s.encode("utf-8"))


def test_empty_hours_give_three_zero_metrics(spark):
    df = edits(spark, [
        {"nonce": "1", "server_name": "en.wikipedia.org", "hour": 10, "minor": True, "length": (10, 7)},
        {"nonce": "2", "server_name": "en.wikipedia.org", "hour": 10, "length": (10, 6)},
    ])
    start = datetime(2024, 1, 1, 9, tzinfo=timezone.utc)
    stop = datetime(2024, 1, 1, 12, tzinfo=timezone.utc)
    rows = {(r["hour"], r["name"]): r["value"] for r in V.hourly_metrics(spark, df, start, stop).collect()}
    assert rows[(10, "all_edits")] == 2 and rows[(10, "minor_edits")] == 1 and rows[(10, "sum_length")] == -7
    assert all(rows[(h, m)] == 0 for h in (9, 11) for m in V.METRIC_NAMES)
    assert len(rows) == 9
    assert V.hourly_metrics(spark, df, stop, start).count() == 0


def test_distributed_positions_equal_a_global_window(spark):
    rng = random.Random(7)
    rows = []
    for g in ("a", "b", "c"):
        for i in range(rng.randint(50, 400)):
            rows.append((g, f"n{rng.randint(0, 10**6)}-{i}", rng.choice([1, 1, 1, 2, 3, 5, 8, 100])))
    df = spark.createDataFrame(rows, "g string, name string, count bigint")
    got = assign_positions(df, "count", "name", group_cols=["g"], partitions=7)
    order = Window.partitionBy("g").orderBy(F.col("count").desc(), F.col("name").asc())
    want = df.withColumn("position", (F.row_number().over(order) - 1).cast("bigint"))
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


def test_ranking_size_equals_distinct_count(spark, small_tables):
    from feedlens.sources.tables import read_table

    hourly = read_table(spark, small_tables, "partial_rankings")
    sizes = {r["id"]: r["n"] for r in V.final_rankings(hourly).groupBy("id").agg(F.count("*").alias("n")).collect()}
    distinct = {r["name"]: r["value"] for r in V.distinct_counts(hourly).collect()}
    for v in V.RANKING_VIEWS:
        assert sizes.get(v.final_id, 0) == distinct[v.distinct_metric]


def test_hourly_counts_sum_to_all_edits_and_direct_counts_equal_rollup(spark, small_tables):
    from feedlens.sources.tables import read_table

    master = read_table(spark, small_tables, "wiki_edits")
    hourly = V.hourly_counts(master)
    per_hour = hourly.where(F.col("id") == V.EDITORS.partial_id).groupBy("year", "month", "day", "hour").agg(
        F.sum("count").alias("s"))
    metrics = V.hourly_metric_values(master).select("year", "month", "day", "hour", "all_edits")
    assert per_hour.join(metrics, ["year", "month", "day", "hour"]).where(F.col("s") != F.col("all_edits")).count() == 0
    rolled = V.rollup_counts(hourly.where(F.col("id") == V.IDIOMS.partial_id)).select("name", "count")
    assert sorted(rolled.collect()) == sorted(V.direct_counts(master).collect())


def test_hourly_leaders_respect_k_and_threshold(spark):
    rows = [{"nonce": f"{e}{i}", "server_name": "en.wikipedia.org", "editor": e}
            for e, n in (("a", 3), ("b", 3), ("c", 2), ("d", 1)) for i in range(n)]
    hourly = V.hourly_view(edits(spark, rows), V.EDITORS)
    top = [(r["name"], r["count"]) for r in V.hourly_leaders(hourly, 2, 1).orderBy("name").collect()]
    assert top == [("a", 3), ("b", 3)]
    assert [r["name"] for r in V.hourly_leaders(hourly, 10, 2).collect()] != []
    assert {r["name"] for r in V.hourly_leaders(hourly, 10, 2).collect()} == {"a", "b", "c"}


def test_scale_settings_apply(spark):
    from feedlens import configure_for_scale

    before = spark.conf.get("spark.sql.shuffle.partitions")
    configure_for_scale(spark, 2)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "6"
    assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
    spark.conf.set("spark.sql.shuffle.partitions", before)
