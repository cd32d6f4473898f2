"""Dashboard ratios, the edit split and the run history."""

from __future__ import annotations

import os
from datetime import date

from pyspark.sql import functions as F

from feedlens.operators.reports import derived_statistics, edit_kind_split
from feedlens.plans.legacy_batch import metrics_snapshot
from feedlens.sources.tables import read_table


def metrics(spark, values):
    return spark.createDataFrame([("final_metrics", k, v) for k, v in values.items()], "id string, name string, value bigint")


def origin(spark, secs):
    return spark.createDataFrame([(secs,)], "origin bigint")


def test_major_edits_per_editor_divides_major_edits(spark):
    m = metrics(spark, {"all_edits": 10, "minor_edits": 4, "sum_length": -35, "distinct_editors_count": 3,
                        "distinct_idioms_count": 275})
    row = derived_statistics(m, origin(spark, 1447000000)).collect()[0]
    assert row["major_edits"] == 6
    assert row["major_percent"] == 60.0
    assert row["major_edits_per_editor"] == 2.0
    assert row["average_size"] == -3.5
    assert row["extra_idioms"] == -5
    assert row["origin_date"] == date(2015, 11, 8)


def test_ratios_round_half_up_and_are_null_without_divisor(spark):
    m = metrics(spark, {"all_edits": 8, "minor_edits": 7, "sum_length": 5, "distinct_editors_count": 0,
                        "distinct_idioms_count": 280})
    row = derived_statistics(m, origin(spark, 0)).collect()[0]
    assert row["major_percent"] == 12.5
    assert row["average_size"] == 0.63
    assert row["major_edits_per_editor"] is None
    empty = derived_statistics(metrics(spark, {}), origin(spark, None)).collect()[0]
    assert empty["major_percent"] is None and empty["average_size"] is None and empty["major_edits"] == 0


def test_edit_kind_split_counts_missing_metrics_as_zero(spark):
    rows = {r["label"]: r["value"] for r in edit_kind_split(metrics(spark, {"all_edits": 9})).collect()}
    assert rows == {"Major Edits": 9, "Minor Edits": 0}


def test_snapshot_appends_summary_with_input_size(spark, small_tables, scratch):
    archive = read_table(spark, small_tables, "legacy_archive")
    history = f"{scratch}/history"
    first = metrics_snapshot(spark, archive, history).collect()[0]
    metrics_snapshot(spark, archive, history)
    assert first["input_size"] == os.path.getsize(f"{small_tables}/legacy_archive.parquet")
    assert first["total_executor_cores"] > 0 and first["batch_elapsed_time"] >= 0
    stored = spark.read.parquet(history)
    assert stored.count() == 2
    assert stored.select(F.countDistinct("all_edits", "origin")).collect()[0][0] == 1
