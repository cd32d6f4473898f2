"""Keeping the hourly and final views up to date.

``refresh_hours`` recomputes the five hourly views (four rankings and the
metrics) for a set of whole hours in one job, with one scan and one
aggregation of the edits.
The stored view table is partitioned by date; each touched date is
rewritten with its new rows plus the stored rows of its other hours, so
hours outside the set keep their rows and hours that became empty lose
theirs.  Status rows are written after the data.

``refresh_final`` rebuilds every final view from all stored hourly rows.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.hours import (
    as_utc_hour,
    day_keys_filter,
    distinct_hour_keys,
    hour_key_col,
    hour_keys_filter,
    hours_frame,
)
from feedlens.operators import views as V
from feedlens.plans.store import D, H, Store, append_status, overwrite_partitions, upsert_metrics

VIEW_IDS = tuple(v.partial_id for v in V.RANKING_VIEWS) + (V.METRICS_ID,)


def compute_hourly_views(edits: DataFrame, hours: DataFrame) -> DataFrame:
    """The five hourly views for the given hours: ``(id, year..hour, name, value)``.

    ``hours`` holds one row per whole hour ``(year, month, day, hour)``.  The
    edits are read only for those hours: the hour list (bounded by the span
    of time refreshed) becomes partition filters on the scan.
    """
    return V.hourly_views(edits.where(hour_keys_filter(distinct_hour_keys(hours))), hours)


def store_hourly_views(spark: SparkSession, rows: DataFrame, hours: DataFrame, store: Store) -> None:
    """Replace the stored rows of ``hours`` with ``rows``; other hours keep theirs."""
    stored = store.read_hourly(spark).where(day_keys_filter(distinct_hour_keys(hours)))
    carried = stored.join(F.broadcast(hours), H, "left_anti")
    overwrite_partitions(carried.unionByName(rows), store.hourly, D, ["id", "hour"])


def refresh_hours(spark: SparkSession, edits: DataFrame, hours: DataFrame, store: Store) -> DataFrame:
    """Recompute and store all five hourly views for ``hours``; record each hour as finished.

    Returns the rows written.  ``hours`` is checkpointed first so the set
    cannot change while the stored table is rewritten.
    """
    hours = hours.select(*H).distinct().checkpoint(eager=True)
    rows = compute_hourly_views(edits, hours).checkpoint(eager=True)
    store_hourly_views(spark, rows, hours, store)
    status = hours.select(F.explode(F.array(*[F.lit(i) for i in VIEW_IDS])).alias("id"), *H)
    append_status(status, store.status)
    return rows


def refresh_hourly(spark: SparkSession, edits: DataFrame, start, stop, store: Store) -> DataFrame:
    """Refresh every hour of ``[start, stop)`` (whole UTC hours); no work when start >= stop."""
    return refresh_hours(spark, edits, hours_frame(spark, start, stop), store)


def default_stop(now: datetime | None = None) -> datetime:
    """The start of the current UTC hour: the open hour is never refreshed."""
    now = now or datetime.now(timezone.utc)
    return now.astimezone(timezone.utc).replace(minute=0, second=0, microsecond=0)


def resume_starts(spark: SparkSession, status: DataFrame, edits: DataFrame, lookback_hours: int = 0) -> DataFrame:
    """Per hourly view id, the first hour to refresh: ``(id, start_key)`` as an epoch-second value.

    One hour after the view's newest finished hour (minus ``lookback_hours``
    to revisit late data), or the earliest edits hour when the view has none.
    """
    ids = spark.createDataFrame([(i,) for i in VIEW_IDS], "id string")
    secs = F.unix_seconds(F.make_timestamp(F.col("year"), F.col("month"), F.col("day"), F.col("hour"),
                                           F.lit(0), F.lit(0), F.lit("UTC")))
    newest = status.where(F.col("id").isin(*VIEW_IDS)).groupBy("id").agg(F.max(secs).alias("newest"))
    # The edits are only looked through for a view that has no finished hour yet.
    complete = newest.count() == len(VIEW_IDS)
    earliest = ids.limit(1).select(F.lit(None).cast("bigint").alias("earliest")) if complete else edits.agg(F.min(secs).alias("earliest"))
    # ``earliest`` is exactly one row.
    first = ids.join(newest, "id", "left").withColumn("_one", F.lit(1)).join(
        earliest.withColumn("_one", F.lit(1)), "_one", "left"
    )
    start = F.when(
        F.col("newest").isNotNull(), F.col("newest") + 3600 * (1 - lookback_hours)
    ).otherwise(F.col("earliest"))
    return first.select("id", start.alias("start_secs"))


def refresh_resume(
    spark: SparkSession, edits: DataFrame, store: Store, stop: datetime | str | None = None, lookback_hours: int = 0
) -> DataFrame:
    """Refresh each hourly view from one hour after its newest finished hour up to ``stop``.

    Finished hours are never revisited (unless ``lookback_hours`` asks for
    it).  All views share one scan over the union of their ranges; each
    view keeps only its own hours.  Returns the rows written.
    """
    stop_dt = as_utc_hour(stop) if stop is not None else default_stop()
    starts = resume_starts(spark, store.read_status(spark), edits, lookback_hours).checkpoint(eager=True)
    bounds = starts.agg(F.min("start_secs").alias("lo")).collect()[0]
    if bounds["lo"] is None:
        return _empty_rows(spark)
    lo = datetime.fromtimestamp(int(bounds["lo"]), timezone.utc)
    if lo >= stop_dt:
        return _empty_rows(spark)
    hours = hours_frame(spark, lo, stop_dt)
    hour_secs = F.unix_seconds(F.make_timestamp(F.col("year"), F.col("month"), F.col("day"), F.col("hour"),
                                                F.lit(0), F.lit(0), F.lit("UTC")))
    # (id, hour) pairs each view still needs: five view ids times the hours of the range.
    per_view = hours.select(F.explode(F.array(*[F.lit(i) for i in VIEW_IDS])).alias("id"), *H)
    wanted = (
        per_view.join(F.broadcast(starts), "id")
        .where(hour_secs >= F.col("start_secs"))
        .select("id", *H)
        .checkpoint(eager=True)
    )
    all_hours = wanted.select(*H).distinct()
    rows = compute_hourly_views(edits, all_hours).join(wanted, ["id", *H], "left_semi").checkpoint(eager=True)
    # Each view's own hours are replaced; hours another view still owns are carried over.
    stored = store.read_hourly(spark).where(day_keys_filter(distinct_hour_keys(all_hours)))
    carried = stored.join(wanted, ["id", *H], "left_anti")
    overwrite_partitions(carried.unionByName(rows), store.hourly, D, ["id", "hour"])
    append_status(wanted, store.status)
    return rows


def _empty_rows(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [], "id string, year int, month int, day int, hour int, name string, value bigint"
    )


def write_final_ranking(rankings: DataFrame, ranking_id: str, store: Store) -> None:
    """Replace one stored final ranking whole, ordered by position; other rankings stay.

    ``rankings`` holds ``(id, position, name, count)``; only the rows of
    ``ranking_id`` are written, to that ranking's own folder.  An empty
    ranking replaces the old one with an empty file.
    """
    one = rankings.where(F.col("id") == ranking_id).select("position", "name", F.col("count").alias("value"))
    (
        one.repartitionByRange("position").sortWithinPartitions("position")
        .write.mode("overwrite").parquet(f"{store.final_rankings}/id={ranking_id}")
    )


def write_final_rankings(rankings: DataFrame, store: Store) -> None:
    """Replace every stored final ranking that ``rankings`` has rows for, in one job; others stay.

    ``rankings`` holds ``(id, position, name, count)``.  Its partitions hold
    successive parts of the rankings already, so nothing is shuffled.
    """
    (
        rankings.select("position", "name", F.col("count").alias("value"), "id")
        .sortWithinPartitions("id", "position")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("id").parquet(store.final_rankings)
    )


def store_custom_view(
    spark: SparkSession, hourly: DataFrame, rankings: DataFrame, view_id: str, store: Store
) -> None:
    """Store a caller-defined view: its hourly counts as ``<view_id>_partial_rankings`` and its ranking.

    The hourly rows replace all stored rows of the same view; rows of other
    views are kept.
    """
    partial_id = f"{view_id}_partial_rankings"
    rows = hourly.select("id", *H, "name", F.col("count").cast("bigint").alias("value")).checkpoint(eager=True)
    stored = store.read_hourly(spark)
    days = distinct_hour_keys(rows.unionByName(stored.where(F.col("id") == partial_id)))
    replace_days(spark, stored.where(day_keys_filter(days) & (F.col("id") != partial_id)).unionByName(rows), days, store)
    write_final_ranking(rankings, f"{view_id}_final_ranking", store)


def replace_days(spark: SparkSession, rows: DataFrame, keys: list[int], store: Store) -> None:
    """Replace the stored hourly rows of the dates of ``keys``; a date without new rows becomes empty."""
    emptied = {k // 100 for k in keys} - {k // 100 for k in distinct_hour_keys(rows)}
    overwrite_partitions(rows, store.hourly, D, ["id", "hour"])
    for day in sorted(emptied):
        folder = f"{store.hourly}/year={day // 10000}/month={day // 100 % 100}/day={day % 100}"
        _empty_rows(spark).select("id", "hour", "name", "value").write.mode("overwrite").parquet(folder)


def refresh_view(spark: SparkSession, edits: DataFrame, view: str, start, stop, store: Store) -> None:
    """Refresh one view for the hours of ``[start, stop)`` and its final rows; other views stay as they are.

    ``view`` is ``editors``, ``idioms``, ``pages``, ``content_pages`` or
    ``metrics``.  No work when start >= stop.
    """
    view_id = V.METRICS_ID if view == "metrics" else V.VIEWS_BY_KEY[view].partial_id
    hours = hours_frame(spark, start, stop).checkpoint(eager=True)
    keys = distinct_hour_keys(hours)
    if not keys:
        return
    if view == "metrics":
        rows = V.hourly_metrics(spark, edits, start, stop)
    else:
        rows = V.hourly_view(edits.where(hour_keys_filter(keys)), V.VIEWS_BY_KEY[view]).withColumnRenamed("count", "value")
    rows = rows.select(F.lit(view_id).alias("id"), *H, "name", "value").checkpoint(eager=True)
    stored = store.read_hourly(spark).where(day_keys_filter(keys))
    carried = stored.join(F.broadcast(hours.withColumn("id", F.lit(view_id))), ["id", *H], "left_anti")
    replace_days(spark, carried.unionByName(rows), keys, store)

    hourly = store.read_hourly(spark).where(F.col("id") == view_id)
    if view == "metrics":
        metrics, final_id = V.total_metrics(hourly.select("name", "value")), V.FINAL_METRICS_ID
    else:
        counts, one = hourly.withColumnRenamed("value", "count"), V.VIEWS_BY_KEY[view]
        metrics, final_id = V.distinct_counts(counts, [one]), one.final_id
        write_final_ranking(V.final_rankings(counts, [one]).checkpoint(eager=True), final_id, store)
    upsert_metrics(metrics.withColumn("as_of", F.lit(None).cast("timestamp")), store.final_metrics)
    run = as_utc_hour(stop)
    status = spark.createDataFrame([(final_id, run.year, run.month, run.day, run.hour)], "id string, year int, month int, day int, hour int")
    append_status(hours.select(F.lit(view_id).alias("id"), *H).unionByName(status), store.status)


def refresh_final(spark: SparkSession, store: Store, run_hour: datetime | str | None = None) -> DataFrame:
    """Rebuild the four final rankings and the final metrics from all stored hourly rows.

    Each ranking is replaced whole (its own folder) and stored ordered by
    position; metrics are upserted by name, leaving other metrics (such as
    the live counters) alone.  A status row per final view records the run
    hour.  Returns ``(id, position, name, value)``, metrics with a null
    position.
    """
    hourly = store.read_hourly(spark)
    counts = hourly.where(F.col("id") != V.METRICS_ID).select("id", *H, "name", F.col("value").alias("count"))
    rankings = V.final_rankings(counts)
    write_final_rankings(rankings, store)
    metric_rows = hourly.where(F.col("id") == V.METRICS_ID).select("name", "value")
    metrics = V.total_metrics(metric_rows).unionByName(V.distinct_counts(counts)).checkpoint(eager=True)
    sizes = {r["name"]: r["value"] for r in metrics.collect()}
    for v in V.RANKING_VIEWS:
        if not sizes[v.distinct_metric]:
            write_final_ranking(rankings, v.final_id, store)
    upsert_metrics(metrics.withColumn("as_of", F.lit(None).cast("timestamp")), store.final_metrics)
    run = as_utc_hour(run_hour) if run_hour is not None else default_stop()
    final_ids = [v.final_id for v in V.RANKING_VIEWS] + [V.FINAL_METRICS_ID]
    status = spark.createDataFrame(
        [(i, run.year, run.month, run.day, run.hour) for i in final_ids],
        "id string, year int, month int, day int, hour int",
    )
    append_status(status, store.status)
    return rankings.select("id", "position", "name", F.col("count").alias("value")).unionByName(
        metrics.select("id", F.lit(None).cast("bigint").alias("position"), "name", "value")
    )


def load_hourly_views(spark: SparkSession, rankings: DataFrame, metrics: DataFrame, store: Store) -> None:
    """Store existing hourly rows: ``partial_rankings``-shaped counts and ``partial_metrics`` rows.

    Rows are stored as given (repeated and stale rows included), since the
    final views count every stored row.
    """
    rows = rankings.select("id", *H, "name", F.col("count").cast("bigint").alias("value")).unionByName(
        metrics.select(F.lit(V.METRICS_ID).alias("id"), *H, "name", F.col("value").cast("bigint"))
    )
    (
        rows.select("id", "hour", "name", "value", *D).hint("rebalance", *D).sortWithinPartitions("id", "hour")
        .write.mode("append").partitionBy(*D).parquet(store.hourly)
    )


def hours_with_new_events(touched: DataFrame, before: datetime | str) -> DataFrame:
    """Touched hours strictly before ``before``: the already refreshed hours late events landed in."""
    b = as_utc_hour(before)
    key = b.year * 1000000 + b.month * 10000 + b.day * 100 + b.hour
    return touched.where(hour_key_col() < key)

