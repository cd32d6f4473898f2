"""Edge cases of the hourly views and live counters."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.sql import functions as F

from feedlens.operators import views as V
from feedlens.operators.reports import interval_counts
from feedlens.plans import refresh as R
from feedlens.plans.store import Store
from tests.test_parsing import LOG
from tests.test_views import edits


def test_bots_count_in_the_current_views(spark):
    df = edits(spark, [{"nonce": "1", "server_name": "en.wikipedia.org", "editor": "Botty", "bot": True}])
    assert [r["name"] for r in V.hourly_view(df, V.EDITORS).collect()] == ["Botty"]


def test_interval_with_only_logs_counts_messages_and_no_minor(spark):
    lines = [json.dumps({**LOG, "uuid": f"l{i}"}) for i in range(3)]
    at = datetime(2026, 3, 1, 10, 0, 5)
    df = spark.createDataFrame([(v, at) for v in lines], "value string, arrival_ts timestamp")
    row = interval_counts(df).collect()[0]
    assert (row["all"], row["minor"]) == (3, 0)
    assert row["window_start"] == datetime(2026, 3, 1, 10, 0, 0)


def test_stop_bound_excludes_the_open_hour(spark, scratch):
    df = edits(spark, [
        {"nonce": "a", "server_name": "en.wikipedia.org", "hour": 13},
        {"nonce": "b", "server_name": "en.wikipedia.org", "hour": 14},
    ])
    store = Store(scratch)
    rows = R.refresh_resume(spark, df, store, "2024-01-01T14:00:00")
    metrics = rows.where((F.col("id") == V.METRICS_ID) & (F.col("name") == "all_edits"))
    assert {(r["hour"], r["value"]) for r in metrics.collect()} == {(13, 1)}
    assert R.default_stop(datetime(2024, 1, 1, 14, 59, 59, tzinfo=timezone.utc)).hour == 14
