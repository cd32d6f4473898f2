"""The legacy full recompute and its run history.

``legacy_batch`` decodes an archive once, keeps the decoded rows (memory,
then disk) and produces the four top-20 lists and the seven
statistics, each written as a two-column report file.  ``metrics_snapshot``
appends the run's summary, input size, run time and cores to a history
table.
"""

from __future__ import annotations

import time

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators import legacy as L
from feedlens.sources.text import export_tsv_reports

# Report name and the header of its key column, in the order they are written.
REPORT_HEADERS = (
    ("pages", "page"),
    ("pages_content", "page"),
    ("idioms", "server"),
    ("editors", "user"),
    ("absolute", "field"),
)


def legacy_batch(spark: SparkSession, archive: DataFrame, out_dir: str, k: int = 20) -> DataFrame:
    """Write the five legacy reports under ``out_dir`` and return their rows.

    Returns ``(report, position, key, count)``.  Report ``r`` is written to
    ``out_dir/report=r/`` as one tab-separated file; rejected lines are
    written apart to ``out_dir/rejects`` with a reason.  ``out_dir`` must be new: an
    existing report is never replaced.
    """
    decoded = L.decode_archive(archive).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        accepted = decoded.where(F.col("reason").isNull()).select("line_no", *L.LEGACY_COLUMNS)
        reports = L.report_rows(L.clean(accepted), k).checkpoint(eager=True)
        export_tsv_reports(reports, dict(REPORT_HEADERS), out_dir)
        rejected = decoded.where(F.col("reason").isNotNull()).select("line_no", "line", "reason")
        rejected.write.parquet(f"{out_dir}/rejects")
    finally:
        decoded.unpersist()
    return reports


def metrics_snapshot(spark: SparkSession, archive: DataFrame, history_path: str) -> DataFrame:
    """Append the dataset summary with input size, run time and cores to a history table.

    ``input_size`` is the total size of the distinct files the archive was
    read from; the run time covers parsing and the summary.
    """
    started = time.time()
    accepted, _ = L.legacy_rows(archive)
    wide = L.summary_wide(L.clean(accepted)).checkpoint(eager=True)
    files = archive.select(F.col("_metadata.file_path").alias("p"), F.col("_metadata.file_size").alias("s"))
    size = files.groupBy("p").agg(F.max("s").alias("s")).agg(F.sum("s").cast("bigint").alias("input_size"))
    elapsed_ms = int((time.time() - started) * 1000)
    cores = spark.sparkContext.defaultParallelism
    # Both sides are global aggregates of exactly one row.
    row = wide.withColumn("_one", F.lit(1)).join(size.withColumn("_one", F.lit(1)), "_one").select(
        *L.SUMMARY_FIELDS,
        "input_size",
        F.lit(elapsed_ms).cast("bigint").alias("batch_elapsed_time"),
        F.lit(cores).cast("int").alias("total_executor_cores"),
        F.current_timestamp().alias("event_time"),
    ).checkpoint(eager=True)
    row.write.mode("append").parquet(history_path)
    return row
