"""Hourly partial views and all-time final views.

The batch layer keeps two stages of aggregation:

* hourly views -- per UTC hour, site edits counted per editor, host, title
  and article title (``*_partial_rankings``), plus three metrics per hour
  (``partial_metrics``);
* final views -- the hourly rows summed over all hours into complete
  rankings (``*_final_ranking``) and totals (``final_metrics``).

Counts are exact: copies of one event share a nonce and count once, and
hourly rows are never truncated, so later sums stay exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.functions.hours import HOUR_COLS, hour_range_filter, hours_frame
from feedlens.operators.filters import SITE_SUFFIX, site_condition
from feedlens.operators.ranking import assign_positions

H = list(HOUR_COLS)

METRICS_ID = "partial_metrics"
FINAL_METRICS_ID = "final_metrics"
METRIC_NAMES = ("all_edits", "minor_edits", "sum_length")


@dataclass(frozen=True)
class RankingView:
    """A ranking view: which column names an entry and which edits count."""

    key: str
    name_col: str
    where: str | None = None

    @property
    def partial_id(self) -> str:
        return f"{self.key}_partial_rankings"

    @property
    def final_id(self) -> str:
        return f"{self.key}_final_ranking"

    @property
    def distinct_metric(self) -> str:
        return f"distinct_{self.key}_count"


# The four rankings of the batch layer.  "idioms" are language editions,
# keyed by the whole host name; pages merge equal titles across hosts;
# content pages are articles, namespace 0.
EDITORS = RankingView("editors", "editor")
IDIOMS = RankingView("idioms", "server_name")
PAGES = RankingView("pages", "title")
CONTENT_PAGES = RankingView("content_pages", "title", "namespace = 0")
RANKING_VIEWS: tuple[RankingView, ...] = (EDITORS, IDIOMS, PAGES, CONTENT_PAGES)
VIEWS_BY_KEY = {v.key: v for v in RANKING_VIEWS}
VIEWS_BY_PARTIAL_ID = {v.partial_id: v for v in RANKING_VIEWS}


def site_edits(edits: DataFrame, columns: Sequence[str], suffix: str = SITE_SUFFIX) -> DataFrame:
    """Site edits, one row per nonce, with only the columns the caller needs.

    Master rows that share a nonce are copies of one event, so removing
    repeated rows of the narrow projection leaves one row per nonce.  The
    ``distinct`` runs as a hash aggregate with a partial step, so copies
    collapse map-side even when one event is stored many times.
    """
    cols = list(dict.fromkeys(["nonce", *columns]))
    return edits.where(site_condition("server_name", suffix)).select(*cols).distinct()


def length_delta(length_col: str = "length") -> Column:
    """Signed size change ``new - old``; a missing side counts as 0."""
    return F.coalesce(F.col(f"{length_col}.new"), F.lit(0)) - F.coalesce(F.col(f"{length_col}.old"), F.lit(0))


def _entries(views: Sequence[RankingView]) -> list[Column]:
    """One ``(id, name)`` per view; the name is null where the edit does not belong to it."""
    entries = []
    for v in views:
        name = F.when(F.expr(v.where), F.col(v.name_col)) if v.where else F.col(v.name_col)
        entries.append(F.struct(F.lit(v.partial_id).alias("id"), name.alias("name")))
    return entries


def hourly_counts(
    edits: DataFrame,
    views: Sequence[RankingView] = RANKING_VIEWS,
    suffix: str = SITE_SUFFIX,
) -> DataFrame:
    """Hourly counts for several ranking views in one aggregation.

    Returns ``(id, year, month, day, hour, name, count)``.  Each edit emits
    one ``(id, name)`` entry per view it belongs to, and a single
    ``groupBy`` counts them all: one shuffle of partial counts instead of
    one per view.  A hot editor or host is absorbed by the partial
    aggregate before the shuffle.
    """
    needed = {"namespace"} | {v.name_col for v in views}
    rows = site_edits(edits, [*H, *sorted(needed)], suffix)
    exploded = rows.select(*H, F.inline(F.array(*_entries(views)))).where(F.col("name").isNotNull())
    return exploded.groupBy("id", *H, "name").agg(F.count(F.lit(1)).alias("count"))


def hourly_view(edits: DataFrame, view: RankingView, suffix: str = SITE_SUFFIX) -> DataFrame:
    """One ranking view's hourly counts: ``(year, month, day, hour, name, count)``."""
    return hourly_counts(edits, [view], suffix).drop("id")


def hourly_metric_values(edits: DataFrame, suffix: str = SITE_SUFFIX) -> DataFrame:
    """Per hour with site edits: ``all_edits``, ``minor_edits``, ``sum_length`` as columns."""
    rows = site_edits(edits, [*H, "minor", "length"], suffix)
    return rows.groupBy(*H).agg(
        F.count(F.lit(1)).alias("all_edits"),
        F.count_if(F.coalesce(F.col("minor"), F.lit(False))).alias("minor_edits"),
        F.sum(length_delta()).alias("sum_length"),
    )


def hourly_metrics(
    spark: SparkSession,
    edits: DataFrame,
    start: datetime | str,
    stop: datetime | str,
    suffix: str = SITE_SUFFIX,
) -> DataFrame:
    """Three metric rows for every hour of ``[start, stop)``: ``(year..hour, name, value)``.

    Hours without site edits give three zeros.  The hour list is generated
    by Spark and left-joined to the per-hour aggregate; both sides have one
    row per hour of the range.
    """
    in_range = edits.where(hour_range_filter(start, stop))
    values = hourly_metric_values(in_range, suffix)
    hours = hours_frame(spark, start, stop)
    filled = hours.join(values, H, "left").select(
        *H, *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in METRIC_NAMES]
    )
    return filled.unpivot(H, list(METRIC_NAMES), "name", "value")


def hourly_views(edits: DataFrame, hours: DataFrame, suffix: str = SITE_SUFFIX) -> DataFrame:
    """All hourly rankings and metrics together: ``(id, year..hour, name, value)``.

    One scan, one de-duplication and one aggregation of the edits serve all
    five views: each edit also emits an entry without a name for its hour's
    metrics.  ``hours`` (one row per hour) adds zeros to these, so hours
    without site edits get their three metric rows too.
    """
    names = sorted({v.name_col for v in RANKING_VIEWS})
    rows = site_edits(edits, [*H, "minor", "length", "namespace", *names], suffix)
    metrics_entry = F.struct(F.lit(METRICS_ID).alias("id"), F.lit(None).cast("string").alias("name"))
    counted = [
        F.lit(1).alias("all_edits"),
        F.coalesce(F.col("minor"), F.lit(False)).cast("int").alias("minor_edits"),
        length_delta().alias("sum_length"),
    ]
    is_metrics = F.col("id") == METRICS_ID
    entries = rows.select(*H, *counted, F.inline(F.array(*_entries(RANKING_VIEWS), metrics_entry))).where(
        is_metrics | F.col("name").isNotNull()
    )
    zeros = hours.select(*H, *[F.lit(0).alias(m) for m in METRIC_NAMES], F.inline(F.array(metrics_entry)))
    totals = entries.unionByName(zeros).groupBy("id", *H, "name").agg(
        *[F.sum(m).cast("bigint").alias(m) for m in METRIC_NAMES]
    )
    metrics = F.array(*[F.struct(F.lit(m).alias("name"), F.col(m).alias("value")) for m in METRIC_NAMES])
    count = F.array(F.struct(F.col("name"), F.col("all_edits").alias("value")))
    return totals.select("id", *H, F.inline(F.when(is_metrics, metrics).otherwise(count)))


def rollup_counts(hourly: DataFrame) -> DataFrame:
    """All-time count per view id and name: ``(id, name, count)``."""
    return hourly.groupBy("id", "name").agg(F.sum("count").cast("bigint").alias("count"))


def total_metrics(hourly_metrics_rows: DataFrame) -> DataFrame:
    """Each metric summed over all stored hours: ``(id='final_metrics', name, value)``."""
    return hourly_metrics_rows.groupBy("name").agg(
        F.lit(FINAL_METRICS_ID).alias("id"), F.sum("value").cast("bigint").alias("value")
    ).select("id", "name", "value")


def distinct_counts(hourly: DataFrame, views: Sequence[RankingView] = RANKING_VIEWS) -> DataFrame:
    """Exact distinct names per ranking view as final metrics; 0 for an empty view.

    Counted over the distinct ``(id, name)`` pairs of all hours, never as a
    sum of per-hour distinct counts.
    """
    spark = hourly.sparkSession
    wanted = spark.createDataFrame(
        [(v.partial_id, v.distinct_metric) for v in views], "id string, metric string"
    )
    counted = (
        hourly.where(F.col("id").isin([v.partial_id for v in views]))
        .select("id", "name")
        .groupBy("id")
        .agg(F.count_distinct("name").alias("value"))
    )
    return wanted.join(counted, "id", "left").select(
        F.lit(FINAL_METRICS_ID).alias("id"),
        F.col("metric").alias("name"),
        F.coalesce(F.col("value"), F.lit(0)).cast("bigint").alias("value"),
    )


def direct_counts(edits: DataFrame, key: str = "server_name", suffix: str = SITE_SUFFIX) -> DataFrame:
    """All-time site edits per key straight from the master table: ``(name, count)``."""
    rows = site_edits(edits, [key], suffix)
    return rows.groupBy(F.col(key).alias("name")).agg(F.count(F.lit(1)).alias("count"))


def final_rankings(hourly: DataFrame, views: Sequence[RankingView] = RANKING_VIEWS) -> DataFrame:
    """Complete final rankings from hourly counts: ``(id, position, name, count)``.

    All requested views are summed in one aggregation and numbered in one
    distributed pass; ``id`` is the final view id.
    """
    ids = {v.partial_id: v.final_id for v in views}
    mapping = F.create_map(*[F.lit(x) for kv in ids.items() for x in kv])
    totals = rollup_counts(hourly.where(F.col("id").isin(list(ids)))).select(
        mapping[F.col("id")].alias("id"), "name", "count"
    )
    ranked = assign_positions(totals, "count", "name", group_cols=["id"])
    return ranked.select("id", "position", "name", "count")


def ranking(totals: DataFrame, ranking_id: str) -> DataFrame:
    """Numbers all-time ``(name, count)`` totals into ``(id, position, name, count)``."""
    ranked = assign_positions(totals.select("name", "count"), "count", "name")
    return ranked.select(F.lit(ranking_id).alias("id"), "position", "name", "count")


def hourly_leaders(hourly: DataFrame, k: int, min_count: int = 1) -> DataFrame:
    """The first ``k`` names of each hour by count descending, name ascending, with ``count >= min_count``.

    Spark plans the per-hour ``row_number() <= k`` as a group limit, which
    keeps only k rows per hour on each task before the shuffle.
    """
    order = Window.partitionBy(*H).orderBy(F.col("count").desc(), F.col("name").asc())
    ranked = hourly.withColumn("_rank", F.row_number().over(order))
    return ranked.where((F.col("_rank") <= k) & (F.col("count") >= min_count)).select(*H, "name", "count")


def top_positions(rankings: DataFrame, ranking_id: str, size: int) -> DataFrame:
    """The first ``size`` positions of one stored final ranking, in order."""
    return (
        rankings.where((F.col("id") == ranking_id) & (F.col("position") < size))
        .select("position", "name", "count")
        .orderBy("position")
    )


def top_k(counts: DataFrame, key: str, k: int, count_col: str = "count") -> DataFrame:
    """The first ``k`` keys by count descending, key ascending (a bounded top-k report)."""
    return counts.orderBy(F.col(count_col).desc(), F.col(key).asc()).limit(k)


def custom_hourly_counts(rows: DataFrame, view_id: str, key: Column, where: Column | None = None) -> DataFrame:
    """Hourly counts for any key and filter: ``(id, year..hour, name, count)``.

    ``rows`` carry ``nonce`` and the hour parts; copies of a nonce count once.
    ``view_id`` names the view, stored as ``<view_id>_partial_rankings``.
    """
    if where is not None:
        rows = rows.where(where)
    keyed = rows.select("nonce", *H, key.alias("name")).distinct()
    return keyed.where(F.col("name").isNotNull()).groupBy(*H, "name").agg(
        F.count(F.lit(1)).alias("count")
    ).select(F.lit(f"{view_id}_partial_rankings").alias("id"), *H, "name", "count")


def custom_ranking(rows: DataFrame, view_id: str, key: Column, where: Column | None = None) -> DataFrame:
    """Hourly counts and a complete final ranking for any key and filter.

    Returns the final ranking ``(id, position, name, count)`` with id
    ``<view_id>_final_ranking``; the four built-in rankings are this with
    their preset keys and filters.
    """
    hourly = custom_hourly_counts(rows, view_id, key, where)
    return ranking(rollup_counts(hourly).select("name", "count"), f"{view_id}_final_ranking")
