"""What the dashboard serves: statistics, live counters, ratios and top lists.

Served rows are ``(key, value)`` text pairs, as the web views expect them.
Everything is computed from the final views (or from the hourly views
they are built from) and from the live feed; nothing here scans raw
events except the live counters and the feed-side top list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.changes import EDIT_TYPES, is_minor_line
from feedlens.operators import views as V
from feedlens.operators.filters import SITE_SUFFIX, site_condition

LIVE_INTERVAL_SECONDS = 30
LIVE_ALL = "stream_all_edits"
LIVE_MINOR = "stream_minor_edits"

# Order of the nine statistics the dashboard lists.
STATISTICS_ORDER = (
    "all_edits", "minor_edits", "sum_length",
    "distinct_editors_count", "distinct_idioms_count", "distinct_pages_count",
    "distinct_content_pages_count", LIVE_ALL, LIVE_MINOR,
)

# Language editions the family had when the dashboard was written; the
# dashboard shows how many more the data holds.
KNOWN_LANGUAGE_EDITIONS = 280


def final_metrics(hourly_rankings: DataFrame, hourly_metric_rows: DataFrame) -> DataFrame:
    """Totals and distinct counts as final metrics: ``(id, name, value)``."""
    return V.total_metrics(hourly_metric_rows).unionByName(V.distinct_counts(hourly_rankings))


def interval_counts(records: DataFrame, time_col: str = "arrival_ts", line_col: str = "value",
                    seconds: int = LIVE_INTERVAL_SECONDS) -> DataFrame:
    """Per epoch-aligned interval: all records and those whose line has ``minor`` true.

    Every record counts: all types and hosts, broken lines and retries too.
    Returns ``(window_start, window_end, all, minor)``.
    """
    w = F.window(F.col(time_col), f"{seconds} seconds")
    return records.groupBy(w.alias("w")).agg(
        F.count(F.lit(1)).alias("all"),
        F.count_if(is_minor_line(line_col)).alias("minor"),
    ).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "all", "minor"
    )


def latest_live_counters(records: DataFrame, time_col: str = "arrival_ts", line_col: str = "value") -> DataFrame:
    """The two live counters of the newest interval holding records: ``(id, name, value, as_of)``."""
    per = interval_counts(records, time_col, line_col)
    newest = per.agg(F.max_by(F.struct("window_end", "all", "minor"), F.col("window_end")).alias("n"))
    return newest.where(F.col("n").isNotNull()).select(
        F.lit(V.FINAL_METRICS_ID).alias("id"),
        F.inline(F.array(
            F.struct(F.lit(LIVE_ALL).alias("name"), F.col("n.all").alias("value")),
            F.struct(F.lit(LIVE_MINOR).alias("name"), F.col("n.minor").alias("value")),
        )),
        F.col("n.window_end").alias("as_of"),
    ).select("id", "name", F.col("value").cast("bigint").alias("value"), "as_of")


def statistics(metrics: DataFrame, live: DataFrame) -> DataFrame:
    """Batch totals, distinct counts and live counters as ``(key, value)`` text rows.

    Live counts are listed on their own and never added to the totals.
    """
    rows = metrics.select("name", "value").unionByName(live.select("name", "value"))
    return rows.select(F.col("name").alias("key"), F.col("value").cast("string").alias("value"))


def _round_half_up(num: Column, den: Column, decimals: int) -> Column:
    """Exact ``num / den`` rounded half away from zero to ``decimals`` places; null when den is 0."""
    scale = 10 ** decimals
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    twice = F.abs(n) * (2 * scale) + F.abs(d)
    mag = F.floor((twice - twice % (F.abs(d) * 2)) / (F.abs(d) * 2))  # a whole number before it is divided
    sign = F.signum(n) * F.signum(d)
    return F.when(d != 0, (sign * mag / scale).cast("double"))


def derived_statistics(
    metrics: DataFrame, origin_seconds: DataFrame, known_languages: int = KNOWN_LANGUAGE_EDITIONS
) -> DataFrame:
    """The dashboard's ratios from the final metrics, as one row.

    ``metrics`` holds final metrics ``(name, value)``; ``origin_seconds`` one
    row with ``origin`` (epoch seconds) from the legacy archive.
    """
    names = ["all_edits", "minor_edits", "sum_length", "distinct_editors_count", "distinct_idioms_count"]
    wide = metrics.groupBy().pivot("name", names).agg(F.sum("value"))
    for n in names:
        wide = wide.withColumn(n, F.coalesce(F.col(n), F.lit(0)).cast("bigint"))
    major = F.col("all_edits") - F.col("minor_edits")
    # Both sides are global aggregates of exactly one row.
    out = wide.withColumn("_one", F.lit(1)).join(
        origin_seconds.select("origin", F.lit(1).alias("_one")), "_one", "left"
    )
    return out.select(
        major.alias("major_edits"),
        _round_half_up(major * 100, F.col("all_edits"), 1).alias("major_percent"),
        _round_half_up(major, F.col("distinct_editors_count"), 2).alias("major_edits_per_editor"),
        _round_half_up(F.col("sum_length"), F.col("all_edits"), 2).alias("average_size"),
        (F.col("distinct_idioms_count") - known_languages).alias("extra_idioms"),
        F.to_date(F.timestamp_seconds(F.col("origin"))).alias("origin_date"),
    )


def edit_kind_split(metrics: DataFrame) -> DataFrame:
    """Total edits split into major and minor for the chart: ``(label, value)``."""
    wide = metrics.groupBy().pivot("name", ["all_edits", "minor_edits"]).agg(F.sum("value"))
    all_ = F.coalesce(F.col("all_edits"), F.lit(0)).cast("bigint")
    minor = F.coalesce(F.col("minor_edits"), F.lit(0)).cast("bigint")
    return wide.select(F.inline(F.array(
        F.struct(F.lit("Major Edits").alias("label"), (all_ - minor).alias("value")),
        F.struct(F.lit("Minor Edits").alias("label"), minor.alias("value")),
    )))


def top_entries(totals: DataFrame, size: int) -> DataFrame:
    """The first ``size`` names of all-time ``(name, count)`` totals as ``(position, key, value)``.

    A bounded top-k: Spark keeps ``size`` rows per task before merging.
    """
    top = V.top_k(totals, "name", size)
    from pyspark.sql import Window

    ordered = Window.orderBy(F.col("count").desc(), F.col("name").asc())
    return top.select(
        (F.row_number().over(ordered) - 1).cast("bigint").alias("position"),
        F.col("name").alias("key"),
        F.col("count").cast("string").alias("value"),
    )


def serve_ranking(final_rankings: DataFrame, ranking_id: str, size: int = 20) -> DataFrame:
    """First positions of a stored final ranking as ``(key, value)`` text, in position order."""
    return V.top_positions(final_rankings, ranking_id, size).select(
        F.col("name").alias("key"), F.col("count").cast("string").alias("value")
    )


def view_for(view: str, content_only: bool = False) -> V.RankingView:
    """The ranking a served view name refers to; ``content_only`` turns pages into content pages."""
    if view == "pages" and content_only:
        return V.CONTENT_PAGES
    return V.VIEWS_BY_KEY[view]


def top_n_from_hourly(hourly: DataFrame, view: str = "pages", size: int = 20, content_only: bool = False) -> DataFrame:
    """Top ``size`` of a view's all-time ranking from its hourly rows, as ``(key, value)``."""
    v = view_for(view, content_only)
    totals = V.rollup_counts(hourly.where(F.col("id") == v.partial_id)).select("name", "count")
    return top_entries(totals, size).select("key", "value")


def dashboard_views(
    hourly: DataFrame, metrics: DataFrame, live: DataFrame, size: int = 20,
    views: Sequence[V.RankingView] = V.RANKING_VIEWS,
) -> DataFrame:
    """Everything the dashboard shows as ``(endpoint, position, key, value)``."""
    stats = statistics(metrics, live).select(
        F.lit("statistics").alias("endpoint"), F.lit(None).cast("bigint").alias("position"), "key", "value"
    )
    parts = [stats]
    for v in views:
        totals = V.rollup_counts(hourly.where(F.col("id") == v.partial_id)).select("name", "count")
        parts.append(top_entries(totals, size).select(F.lit(v.key).alias("endpoint"), "position", "key", "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def top_content_pages_from_feed(parsed: DataFrame, size: int = 20, suffix: str = SITE_SUFFIX) -> DataFrame:
    """The most edited content pages straight from raw feed lines, as ``(key, value)``.

    Edits and page creations in namespace 0 on site hosts; broken lines are
    skipped; one event per nonce; bots and late events count.
    """
    events = parsed.where(
        F.col("is_event")
        & F.col("type").isin(*EDIT_TYPES)
        & (F.col("namespace") == 0)
        & F.col("title").isNotNull()
        & site_condition("server_name", suffix)
    ).select("nonce", "title").dropDuplicates(["nonce"])
    totals = events.groupBy(F.col("title").alias("name")).agg(F.count(F.lit(1)).alias("count"))
    return top_entries(totals, size).select("key", "value")
