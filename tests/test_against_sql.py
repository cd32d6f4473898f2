"""Each table-folder job against the DuckDB statement that defines its result."""

from __future__ import annotations

import pytest

from feedlens.plans import jobs
from feedlens.plans import sql_statements as sql
from tests.conftest import duck_for
from tests.helpers import bag

CASES = [
    ("scan_hour_range", jobs.scan_hour_range, sql.SCAN_HOUR_RANGE_SQL),
    ("hourly_editor_counts", jobs.hourly_editor_counts, sql.HOURLY_EDITOR_COUNTS_SQL),
    ("hourly_language_counts", jobs.hourly_language_counts, sql.HOURLY_LANGUAGE_COUNTS_SQL),
    ("hourly_page_counts", jobs.hourly_page_counts, sql.HOURLY_PAGE_COUNTS_SQL),
    ("hourly_content_page_counts", jobs.hourly_content_page_counts, sql.HOURLY_CONTENT_PAGE_COUNTS_SQL),
    ("hourly_metrics", jobs.hourly_metrics, sql.HOURLY_METRICS_SQL),
    ("hourly_leaders", jobs.hourly_leaders, sql.HOURLY_LEADERS_SQL),
    ("hourly_host_leaders", jobs.hourly_host_leaders, sql.HOURLY_HOST_LEADERS_SQL),
    ("direct_counts", jobs.direct_counts, sql.DIRECT_COUNTS_SQL),
    ("assign_positions", jobs.assign_positions, sql.ASSIGN_POSITIONS_SQL),
    ("rollup_counts", jobs.rollup_counts, sql.ROLLUP_COUNTS_SQL),
    ("total_metrics", jobs.total_metrics, sql.TOTAL_METRICS_SQL),
    ("distinct_counts", jobs.distinct_counts, sql.DISTINCT_COUNTS_SQL),
    ("editor_ranking", jobs.editor_ranking, sql.EDITOR_RANKING_SQL),
    ("language_ranking", jobs.language_ranking, sql.LANGUAGE_RANKING_SQL),
    ("page_ranking", jobs.page_ranking, sql.PAGE_RANKING_SQL),
    ("content_page_ranking", jobs.content_page_ranking, sql.CONTENT_PAGE_RANKING_SQL),
    ("custom_ranking", jobs.custom_ranking, sql.LOG_ACTION_RANKING_SQL),
    ("assign_nonce", jobs.assign_nonce, sql.ASSIGN_NONCE_SQL),
    ("project_changes", jobs.project_changes, sql.PROJECT_CHANGES_SQL),
    ("project_edits", jobs.project_edits, sql.PROJECT_EDITS_SQL),
    ("project_logs", jobs.project_logs, sql.PROJECT_LOGS_SQL),
    ("flatten_changes", jobs.flatten_changes, sql.FLATTEN_CHANGES_SQL),
    ("entity_properties", jobs.entity_properties, sql.ENTITY_PROPERTIES_SQL),
    ("activity_edges", jobs.activity_edges, sql.ACTIVITY_EDGES_SQL),
    ("top_content_pages", jobs.top_content_pages, sql.TOP_CONTENT_PAGES_SQL),
    ("statistics", jobs.statistics, sql.STATISTICS_SQL),
    ("edit_kind_split", jobs.edit_kind_split, sql.EDIT_KIND_SPLIT_SQL),
    ("top_n", jobs.top_n, sql.TOP_N_SQL),
    ("dashboard_views", jobs.dashboard_views, sql.DASHBOARD_VIEWS_SQL),
    ("merge_count_maps", jobs.merge_count_maps, sql.MERGE_COUNT_MAPS_SQL),
    ("legacy_summary_from_feed", jobs.legacy_summary_from_feed, sql.LEGACY_SUMMARY_FROM_FEED_SQL),
    ("backfill_master", jobs.backfill_master, sql.BACKFILL_MASTER_SQL),
    ("merge_into_master", jobs.merge_into_master, sql.MERGE_INTO_MASTER_SQL),
    ("refresh_hourly", jobs.refresh_hourly, sql.REFRESH_HOURLY_SQL),
    ("refresh_resume", jobs.refresh_resume, sql.REFRESH_RESUME_SQL),
    ("refresh_final", jobs.refresh_final, sql.REFRESH_FINAL_SQL),
    ("batch_cycle", jobs.batch_cycle, sql.BATCH_CYCLE_SQL),
    ("late_data_repair", jobs.late_data_repair, sql.LATE_DATA_REPAIR_SQL),
    ("compare_direct_and_rolled_up", jobs.compare_direct_and_rolled_up, sql.COMPARE_DIRECT_AND_ROLLED_UP_SQL),
    ("merge_double_imports", jobs.merge_double_imports, sql.MERGE_DOUBLE_IMPORTS_SQL),
    ("trending_pages", jobs.trending_pages, sql.TRENDING_PAGES_SQL),
    ("editor_sessions", jobs.editor_sessions, sql.EDITOR_SESSIONS_SQL),
    ("refresh_view", jobs.refresh_view, sql.REFRESH_VIEW_SQL),
    ("import_backlog", jobs.import_backlog, sql.IMPORT_BACKLOG_SQL),
    ("daily_cycles", jobs.daily_cycles, sql.DAILY_CYCLES_SQL),
    ("related_pages", jobs.related_pages, sql.RELATED_PAGES_SQL),
    ("suggest_pages", jobs.suggest_pages, sql.SUGGEST_PAGES_SQL),
    ("active_editors", jobs.active_editors, sql.ACTIVE_EDITORS_SQL),
    ("capture_gaps", jobs.capture_gaps, sql.CAPTURE_GAPS_SQL),
]

JSON_VALUED = {"project_logs", "flatten_changes"}


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,statement", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_root, folder_name, name, job, statement):
    folder = f"{data_root}/{folder_name}"
    got = job(spark, folder).collect()
    want = duck_for(folder).sql(statement).fetchall()
    json_text = name in JSON_VALUED
    assert bag(got, json_text) == bag(want, json_text)
