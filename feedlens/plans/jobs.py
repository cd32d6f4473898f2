"""Jobs over a folder of input tables.

Each function here takes a session and the folder that holds the input
tables (``<folder>/<name>.parquet``), runs one job with its documented
parameters and returns the result as a DataFrame.  They are the entry
points a scheduler or a notebook calls; the work itself lives in
``operators``, ``plans`` and ``streaming``.
"""

from __future__ import annotations

import secrets
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.changes import parse_changes
from feedlens.operators import activity, facts, projections, related, reports, snapshots
from feedlens.operators import legacy as L
from feedlens.operators import views as V
from feedlens.operators.ranking import assign_positions as number_positions
from feedlens.plans import legacy_batch as legacy_plans
from feedlens.plans import intake, master, refresh
from feedlens.plans.store import Store, append_status
from feedlens.session import ensure_session
from feedlens.sources import tables
from feedlens.sources.tables import new_work_dir, read_table
from feedlens.streaming.publish import keyed_messages


def _edits(spark: SparkSession, folder: str) -> DataFrame:
    ensure_session(spark)
    return read_table(spark, folder, "wiki_edits")


def _rankings(spark: SparkSession, folder: str) -> DataFrame:
    ensure_session(spark)
    return read_table(spark, folder, "partial_rankings")


def _metrics(spark: SparkSession, folder: str) -> DataFrame:
    ensure_session(spark)
    return read_table(spark, folder, "partial_metrics")


# ---------------------------------------------------------------- hourly views

def hourly_editor_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Site edits per editor and UTC hour from the edits master, untruncated."""
    return V.hourly_view(_edits(spark, folder), V.EDITORS)


def hourly_language_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Site edits per host (language edition) and UTC hour, untruncated."""
    return V.hourly_view(_edits(spark, folder), V.IDIOMS)


def hourly_page_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Site edits per title and UTC hour (equal titles on different hosts merge)."""
    return V.hourly_view(_edits(spark, folder), V.PAGES)


def hourly_content_page_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Site edits per article (namespace 0) title and UTC hour."""
    return V.hourly_view(_edits(spark, folder), V.CONTENT_PAGES)


def hourly_metrics(
    spark: SparkSession, folder: str, start: str = "2026-02-28T22:00:00", stop: str = "2026-03-28T00:00:00"
) -> DataFrame:
    """The three edit metrics for every hour of ``[start, stop)``, zeros for empty hours."""
    return V.hourly_metrics(spark, _edits(spark, folder), start, stop)


def hourly_leaders(spark: SparkSession, folder: str, k: int = 3, min_count: int = 2) -> DataFrame:
    """The ``k`` most active editors of each hour with at least ``min_count`` edits."""
    hourly = V.hourly_view(_edits(spark, folder), V.EDITORS)
    return V.hourly_leaders(hourly, k, min_count)


def hourly_host_leaders(spark: SparkSession, folder: str, k: int = 3, min_count: int = 2) -> DataFrame:
    """The ``k`` busiest language editions (hosts) of each hour with at least ``min_count`` edits."""
    hourly = V.hourly_view(_edits(spark, folder), V.IDIOMS)
    return V.hourly_leaders(hourly, k, min_count)


def scan_hour_range(
    spark: SparkSession,
    folder: str,
    start: str = "2026-03-10T06:00:00",
    stop: str = "2026-03-12T18:00:00",
    columns: tuple[str, ...] = ("nonce", "year", "month", "day", "hour", "editor", "server_name", "title", "minor"),
) -> DataFrame:
    """Chosen columns of the edits master for a range of whole UTC hours, rows as stored."""
    return tables.scan_hour_range(_edits(spark, folder), start, stop, columns)


def direct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """All-time site edits per host straight from the edits master."""
    return V.direct_counts(_edits(spark, folder), "server_name")


def assign_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Every title numbered by its all-time site edit count into one global ranking."""
    counts = V.direct_counts(_edits(spark, folder), "title")
    return number_positions(counts, "count", "name").select("position", "name", "count")


# ---------------------------------------------------------------- final views

def rollup_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored hourly counts summed over all hours per view and name."""
    return V.rollup_counts(_rankings(spark, folder))


def total_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Stored hourly metrics summed over all hours."""
    return V.total_metrics(_metrics(spark, folder))


def distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct names of each stored hourly ranking view."""
    return V.distinct_counts(_rankings(spark, folder))


def _final(spark: SparkSession, folder: str, view: V.RankingView, store_dir: str | None = None) -> DataFrame:
    """Build one final ranking from the stored hourly rows, store it whole and return the stored rows."""
    store = _store(spark, "views", store_dir)
    ranking = V.final_rankings(_rankings(spark, folder), [view]).checkpoint(eager=True)
    refresh.write_final_ranking(ranking, view.final_id, store)
    stored = store.read_final_rankings(spark).where(F.col("id") == view.final_id)
    return stored.select("id", "position", "name", F.col("value").alias("count"))


def editor_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The complete all-time editor ranking from the stored hourly editor counts."""
    return _final(spark, folder, V.EDITORS)


def language_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The complete all-time language edition ranking from the stored hourly host counts."""
    return _final(spark, folder, V.IDIOMS)


def page_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The complete all-time page ranking from the stored hourly page counts."""
    return _final(spark, folder, V.PAGES)


def content_page_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The complete all-time content page ranking from the stored hourly counts."""
    return _final(spark, folder, V.CONTENT_PAGES)


def custom_ranking(spark: SparkSession, folder: str, store_dir: str | None = None) -> DataFrame:
    """Log actions on site hosts ranked: the extension point with a caller's key and filter.

    The hourly counts are stored as view ``log_actions_partial_rankings`` and
    the complete ranking as ``log_actions_final_ranking``.
    """
    store = _store(spark, "views", store_dir)
    logs = read_table(spark, folder, "wiki_logs")
    key, where = F.col("log_action"), F.col("server_name").endswith("wikipedia.org")
    hourly = V.custom_hourly_counts(logs, "log_actions", key, where).checkpoint(eager=True)
    ranking = V.ranking(V.rollup_counts(hourly).select("name", "count"), "log_actions_final_ranking")
    refresh.store_custom_view(spark, hourly, ranking.checkpoint(eager=True), "log_actions", store)
    stored = store.read_final_rankings(spark).where(F.col("id") == "log_actions_final_ranking")
    return stored.select("id", "position", "name", F.col("value").alias("count"))


# ---------------------------------------------------------------- feed records

def _parsed_feed(spark: SparkSession, folder: str) -> DataFrame:
    ensure_session(spark)
    records = read_table(spark, folder, "feed_records")
    return parse_changes(records, "value", keep=("topic", "topic_partition", "record_offset"))


def assign_nonce(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed record with the identity of the event it carries."""
    return projections.assign_nonce(_parsed_feed(spark, folder))


def project_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed event of any type as nonce, event hour, time, type and raw text."""
    return projections.project_changes(_parsed_feed(spark, folder))


def project_edits(spark: SparkSession, folder: str) -> DataFrame:
    """The feed's valid edit and new events as typed edit rows with flat sizes."""
    return projections.project_edits(_parsed_feed(spark, folder))


def project_logs(spark: SparkSession, folder: str) -> DataFrame:
    """The feed's valid log events as typed log rows, parameters as JSON text."""
    return projections.project_logs(_parsed_feed(spark, folder))


def split_rejects(spark: SparkSession, folder: str, rejects_dir: str | None = None) -> DataFrame:
    """Feed records that cannot be stored, with a reason, written to their own table."""
    _, rejected = projections.split_rejects(_parsed_feed(spark, folder))
    path = rejects_dir or new_work_dir(spark, "rejects")
    rejected.select("topic", "topic_partition", "record_offset", "reason", "line").write.mode(
        "append"
    ).parquet(path)
    return spark.read.parquet(path).select("topic", "topic_partition", "record_offset", "reason")


def flatten_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed event as one wide flat change record."""
    return facts.flatten_changes(_parsed_feed(spark, folder))


def entity_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Timestamped user, page and server property facts from the feed."""
    return facts.entity_properties(_parsed_feed(spark, folder))


def activity_edges(spark: SparkSession, folder: str) -> DataFrame:
    """One edit, log or external activity edge per feed event."""
    return facts.activity_edges(_parsed_feed(spark, folder))


def publish_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed messages the feed publishes: one per distinct event, uuid inside."""
    return keyed_messages(_parsed_feed(spark, folder))


def top_content_pages(spark: SparkSession, folder: str, size: int = 20) -> DataFrame:
    """The most edited content pages of the feed, straight from raw records."""
    return reports.top_content_pages_from_feed(_parsed_feed(spark, folder), size)


# ---------------------------------------------------------------- reports

def _live(spark: SparkSession, folder: str) -> DataFrame:
    return reports.latest_live_counters(read_table(spark, folder, "feed_records"), "arrival_ts", "value")


def _final_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return reports.final_metrics(_rankings(spark, folder), _metrics(spark, folder))


def statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Batch totals, distinct counts and the newest live counters as key and value text."""
    return reports.statistics(_final_metrics(spark, folder), _live(spark, folder))


def derived_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's ratios from the final metrics and the legacy observation origin."""
    accepted, _ = L.legacy_rows(read_table(spark, folder, "legacy_archive"))
    origin = L.clean(accepted).agg(F.min("timestamp").alias("origin"))
    return reports.derived_statistics(_final_metrics(spark, folder), origin)


def edit_kind_split(spark: SparkSession, folder: str) -> DataFrame:
    """Total edits split into major and minor."""
    return reports.edit_kind_split(V.total_metrics(_metrics(spark, folder)))


def top_n(spark: SparkSession, folder: str, view: str = "pages", size: int = 20,
          content_only: bool = True) -> DataFrame:
    """The first positions of a ranking as key and value text (content pages by default)."""
    return reports.top_n_from_hourly(_rankings(spark, folder), view, size, content_only)


def dashboard_views(spark: SparkSession, folder: str) -> DataFrame:
    """Everything the dashboard shows: statistics and four top-20 lists."""
    return reports.dashboard_views(_rankings(spark, folder), _final_metrics(spark, folder), _live(spark, folder))


def merge_count_maps(spark: SparkSession, folder: str) -> DataFrame:
    """Map-valued count snapshots merged into one total per view and name."""
    ensure_session(spark)
    return snapshots.merge_count_maps(read_table(spark, folder, "count_snapshots"))


# ---------------------------------------------------------------- legacy reports

def _legacy(spark: SparkSession, folder: str) -> DataFrame:
    ensure_session(spark)
    accepted, _ = L.legacy_rows(read_table(spark, folder, "legacy_archive"))
    return L.clean(accepted)


def project_legacy_edits(spark: SparkSession, folder: str, rejects_dir: str | None = None) -> DataFrame:
    """The legacy archive's Python-literal lines as flat legacy edit rows; others go to a table with a reason."""
    ensure_session(spark)
    decoded = L.decode_archive(read_table(spark, folder, "legacy_archive")).checkpoint(eager=True)
    accepted, rejected = L.split_decoded(decoded)
    rejected.write.mode("append").parquet(rejects_dir or new_work_dir(spark, "legacy-rejects"))
    return accepted


def legacy_edit_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Human site edits of the legacy archive and how many are minor."""
    return L.summary_wide(_legacy(spark, folder)).select("all_edits", "minor_edits")


def legacy_average_size(spark: SparkSession, folder: str) -> DataFrame:
    """Floor average of the signed size change of human site edits."""
    return L.summary_wide(_legacy(spark, folder)).select("average_size")


def legacy_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct pages, editors and hosts among human site edits."""
    return L.summary_wide(_legacy(spark, folder)).select("distinct_pages", "distinct_editors", "distinct_servers")


def observation_origin(spark: SparkSession, folder: str) -> DataFrame:
    """When observation of the legacy feed began: the smallest timestamp."""
    return _legacy(spark, folder).agg(F.min("timestamp").cast("bigint").alias("origin"))


def legacy_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The seven legacy statistics as field and count rows."""
    return L.summary(_legacy(spark, folder))


def legacy_summary_from_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The seven legacy statistics computed from JSON change lines."""
    ensure_session(spark)
    rows = L.legacy_rows_from_json(read_table(spark, folder, "feed_records"), "value")
    return L.summary(L.clean(rows))


def _legacy_top(spark: SparkSession, folder: str, key: str, header: str, content_only: bool = False) -> DataFrame:
    top = L.top_list(_legacy(spark, folder), key, 20, content_only)
    return top.select(F.col("key").alias(header), "count")


def legacy_top_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 pages most edited by humans on site hosts."""
    return _legacy_top(spark, folder, "edited_page", "page")


def legacy_top_content_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 content pages (by title prefix) most edited by humans on site hosts."""
    return _legacy_top(spark, folder, "edited_page", "page", content_only=True)


def legacy_top_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 hosts most edited by humans."""
    return _legacy_top(spark, folder, "server", "server")


def legacy_top_editors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most active human editors on site hosts."""
    return _legacy_top(spark, folder, "editor", "user")


# ---------------------------------------------------------------- stored tables

def _store(spark: SparkSession, label: str, store_dir: str | None):
    ensure_session(spark)
    return Store(store_dir or new_work_dir(spark, label))


def backfill_master(spark: SparkSession, folder: str, store_dir: str | None = None) -> DataFrame:
    """Import the feed's lines into the changes, edits and logs master tables; report table sizes."""
    store = _store(spark, "master", store_dir)
    lines = read_table(spark, folder, "feed_records").select("value")
    master.import_changes(spark, lines, store)
    return master.table_sizes(spark, store)


def merge_into_master(spark: SparkSession, folder: str, store_dir: str | None = None) -> DataFrame:
    """Upsert the feed's edit events into the stored edits master by nonce; return the table."""
    store = _store(spark, "master", store_dir)
    master.load_edits_master(spark, _edits(spark, folder), store)
    master.merge_edits(spark, read_table(spark, folder, "feed_records").select("value"), store)
    return store.read_master(spark, "edits").select(*_EDIT_MASTER_ORDER)


_EDIT_MASTER_ORDER = [
    "nonce", "year", "month", "day", "hour", "event_timestamp", "id", "server_url", "server_name",
    "server_script_path", "wiki", "type", "namespace", "editor", "bot", "comment", "title", "minor",
    "patrolled", "length", "revision",
]


def refresh_hourly(
    spark: SparkSession, folder: str, start: str = "2026-03-01T00:00:00", stop: str = "2026-03-28T00:00:00",
    store_dir: str | None = None,
) -> DataFrame:
    """Compute and store the five hourly views for ``[start, stop)``; return the stored rows."""
    store = _store(spark, "views", store_dir)
    refresh.refresh_hourly(spark, _edits(spark, folder), start, stop, store)
    return store.read_hourly(spark)


def refresh_resume(
    spark: SparkSession, folder: str, stop: str = "2026-03-02T00:00:00", store_dir: str | None = None
) -> DataFrame:
    """Refresh each hourly view after its newest finished hour up to ``stop``; return the rows written."""
    store = _store(spark, "views", store_dir)
    append_status(read_table(spark, folder, "view_status"), store.status)
    return refresh.refresh_resume(spark, _edits(spark, folder), store, stop)


def refresh_final(spark: SparkSession, folder: str, run_hour: str | None = None,
                  store_dir: str | None = None) -> DataFrame:
    """Rebuild the final rankings and totals from all stored hourly rows; return them."""
    store = _store(spark, "views", store_dir)
    refresh.load_hourly_views(spark, _rankings(spark, folder), _metrics(spark, folder), store)
    refresh.refresh_final(spark, store, run_hour)
    return _stored_final(spark, store)


def _stored_final(spark: SparkSession, store) -> DataFrame:
    rankings = store.read_final_rankings(spark)
    metrics = store.read_final_metrics(spark).where(F.col("id") == V.FINAL_METRICS_ID)
    return rankings.select("id", "position", "name", "value").unionByName(
        metrics.select("id", F.lit(None).cast("bigint").alias("position"), "name", "value")
    )


def batch_cycle(
    spark: SparkSession, folder: str, start: str = "2026-03-01T00:00:00", stop: str = "2026-03-28T00:00:00",
    run_hour: str | None = None, store_dir: str | None = None,
) -> DataFrame:
    """The scheduled cycle: refresh the hourly views for the master's hours, then rebuild the final views."""
    store = _store(spark, "views", store_dir)
    refresh.load_hourly_views(spark, _rankings(spark, folder), _metrics(spark, folder), store)
    refresh.refresh_hourly(spark, _edits(spark, folder), start, stop, store)
    refresh.refresh_final(spark, store, run_hour or stop)
    return _stored_final(spark, store)


def late_data_repair(
    spark: SparkSession, folder: str, refreshed_until: str = "2026-03-28T00:00:00",
    first_hour: str = "2026-03-01T00:00:00", store_dir: str | None = None,
) -> DataFrame:
    """Recompute the hourly views of exactly the refreshed hours that late feed events landed in.

    The store starts with the edits master and its views refreshed up to
    ``refreshed_until``; the feed is merged into the master, and the hours
    before ``refreshed_until`` that gained events are refreshed again.
    Returns the view rows of the repaired hours.
    """
    store = _store(spark, "repair", store_dir)
    master.load_edits_master(spark, _edits(spark, folder), store)
    refresh.refresh_hourly(spark, store.read_master(spark, "edits"), first_hour, refreshed_until, store)
    touched = master.merge_edits(spark, read_table(spark, folder, "feed_records").select("value"), store)
    repaired = refresh.hours_with_new_events(touched, refreshed_until)
    return refresh.refresh_hours(spark, store.read_master(spark, "edits"), repaired, store)


def import_backlog(
    spark: SparkSession, folder: str, kept_since: str = "2026-03-01T00:00:00", store_dir: str | None = None
) -> DataFrame:
    """Import a recovered backlog into a store with views; return the hourly rows of the repaired hours.

    Raw edits are kept from ``kept_since`` on; older hours only have their views.
    """
    store = _store(spark, "backlog", store_dir)
    master.load_edits_master(spark, _edits(spark, folder), store)
    refresh.load_hourly_views(spark, _rankings(spark, folder), _metrics(spark, folder), store)
    return intake.import_backlog(spark, read_table(spark, folder, "backlog_records"), store, kept_since)


def daily_cycles(
    spark: SparkSession, folder: str, first_hour: str = "2026-03-01T00:00:00",
    cycles: tuple[str, ...] = ("2026-03-29T00:00:00", "2026-03-30T00:00:00", "2026-03-31T00:00:00", "2026-04-01T00:00:00"),
    store_dir: str | None = None,
) -> DataFrame:
    """Run the whole system at several times: each cycle takes in the feed so far; return the final views."""
    store = _store(spark, "cycles", store_dir)
    master.load_edits_master(spark, _edits(spark, folder), store)
    refresh.load_hourly_views(spark, _rankings(spark, folder), _metrics(spark, folder), store)
    for until in cycles:
        intake.run_cycle(spark, read_table(spark, folder, "feed_records"), store, until, first_hour)
    return _stored_final(spark, store)


def legacy_batch(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The legacy full recompute: four top-20 report files and the seven statistics."""
    ensure_session(spark)
    return legacy_plans.legacy_batch(spark, read_table(spark, folder, "legacy_archive"), out_dir or new_work_dir(spark, "legacy"))


def metrics_snapshot(spark: SparkSession, folder: str, history_path: str | None = None) -> DataFrame:
    """Append the legacy summary with input size, run time and cores to a history table."""
    ensure_session(spark)
    path = history_path or new_work_dir(spark, "snapshots")
    return legacy_plans.metrics_snapshot(spark, read_table(spark, folder, "legacy_archive"), path)


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected feed records per reason and arrival hour."""
    ensure_session(spark)
    records = read_table(spark, folder, "feed_records")
    _, rejected = projections.split_rejects(parse_changes(records, "value", keep=("arrival_ts",)))
    return projections.reject_summary(rejected)


# ---------------------------------------------------------------- audits and activity

def compare_direct_and_rolled_up(spark: SparkSession, folder: str) -> DataFrame:
    """Per host, its edits in the master beside the sum of its stored hourly counts."""
    return activity.compare_host_counts(_edits(spark, folder), read_table(spark, folder, "stored_host_hours"))


def merge_double_imports(spark: SparkSession, folder: str, store_dir: str | None = None) -> DataFrame:
    """The edits master without edits that a repeated import stored again under a new nonce.

    The cleaned master is stored by event hour, and each dropped nonce beside
    the one kept in ``master/merged_nonces``.
    """
    edits = _edits(spark, folder)
    return master.merge_double_imports(spark, edits, _store(spark, "master", store_dir)).select(*edits.columns, "copies")


def hide_addresses(spark: SparkSession, folder: str, key: str | None = None, store_dir: str | None = None) -> DataFrame:
    """Both master tables with people's IP addresses replaced by pseudonyms that only ``key`` leads to.

    Give the same key in every run, to keep pseudonyms; without one, a new key is made up.
    """
    edits, logs = _edits(spark, folder), read_table(spark, folder, "wiki_logs")
    return master.hide_addresses(spark, edits, logs, _store(spark, "hidden", store_dir), key or secrets.token_hex(32))


def trending_pages(
    spark: SparkSession, folder: str, first_day: date = date(2026, 3, 8), last_day: date = date(2026, 3, 27), size: int = 20
) -> DataFrame:
    """Each day's content pages that were edited far more than in the week before."""
    return activity.trending_pages(_edits(spark, folder), first_day, last_day, size)


def editor_sessions(spark: SparkSession, folder: str, minutes: int = 60) -> DataFrame:
    """Each editor's work sessions: actions with at most ``minutes`` between one and the next."""
    return activity.editor_sessions(_edits(spark, folder), read_table(spark, folder, "wiki_logs"), minutes)


def active_editors(spark: SparkSession, folder: str, first_day: date = date(2026, 3, 14), last_day: date = date(2026, 3, 27)) -> DataFrame:
    """Each day's active, very active and returning people per language edition and overall."""
    return activity.active_editors(_edits(spark, folder), first_day, last_day)


def capture_gaps(spark: SparkSession, folder: str, start: str = "2026-03-01T00:00:00", stop: str = "2026-03-28T00:00:00") -> DataFrame:
    """The hours in which capture of the feed failed, for one host or for all."""
    return activity.capture_gaps(_edits(spark, folder), read_table(spark, folder, "wiki_logs"), start, stop)


def related_pages(spark: SparkSession, folder: str, size: int = 10, min_shared: int = 2) -> DataFrame:
    """For every content page, the pages most often edited by the same people."""
    return related.related_pages(related.page_editors(_edits(spark, folder)), size, min_shared)


def suggest_pages(spark: SparkSession, folder: str, size: int = 10) -> DataFrame:
    """Content pages for every person to edit next, related to those they have edited."""
    edited = related.page_editors(_edits(spark, folder))
    return related.suggest_pages(edited, related.related_pages(edited), size)


def refresh_view(
    spark: SparkSession, folder: str, view: str = "pages", start: str = "2026-03-01T00:00:00",
    stop: str = "2026-03-28T00:00:00", store_dir: str | None = None,
) -> DataFrame:
    """Refresh one view's hourly counts and final ranking; return all stored final rankings."""
    store = _store(spark, "views", store_dir)
    refresh.load_hourly_views(spark, _rankings(spark, folder), _metrics(spark, folder), store)
    refresh.refresh_final(spark, store, start)
    refresh.refresh_view(spark, _edits(spark, folder), view, start, stop, store)
    return store.read_final_rankings(spark)
