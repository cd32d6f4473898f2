"""The live jobs.

* ``stream_to_master`` stores every micro-batch in the master tables.  It is
  stateless and keeps no watermark: late events are stored under their own
  event hour, and a replayed micro-batch adds nothing because the master
  writes skip stored nonces.
* ``live_counters`` counts all records and minor edits per 30-second
  interval; ``stream_counters`` writes each interval to its own folder and
  ``speed_layer`` keeps the newest interval in the final metrics.
* ``archive_stream`` appends raw lines to a text archive the batch import
  reads back.

Every query takes a checkpoint folder; a restarted query resumes from it
with no loss and no duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlens.functions.changes import is_minor_line
from feedlens.operators.reports import LIVE_ALL, LIVE_INTERVAL_SECONDS, LIVE_MINOR
from feedlens.operators.views import FINAL_METRICS_ID
from feedlens.plans.master import import_changes
from feedlens.plans.store import Store, upsert_metrics
from feedlens.sources.tables import exists, scan_table


def start_query(writer, trigger: dict | None):
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def stream_to_master(lines: DataFrame, store: Store, checkpoint: str, line_col: str = "value",
                     trigger: dict | None = None) -> StreamingQuery:
    """Continuously fill the changes, edits and logs tables (and rejects) from a line stream."""
    spark = lines.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        import_changes(spark, batch.select(F.col(line_col).alias("value")), store)

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return start_query(writer, trigger)


def live_counters(
    records: DataFrame,
    time_col: str = "arrival_ts",
    line_col: str = "value",
    seconds: int = LIVE_INTERVAL_SECONDS,
) -> DataFrame:
    """Per-interval counts ``(window_start, window_end, all, minor)`` of a stream or a table.

    Every record counts, broken lines and retries too, however late it is: as
    a stream, the two counts of every interval are kept (2,880 a day).  The
    time column is a parameter (arrival time keeps the live meaning).
    """
    timed = records.select(F.col(time_col).cast("timestamp").alias("_t"), F.col(line_col).alias("_line"))
    w = F.window(F.col("_t"), f"{seconds} seconds")
    return (
        timed.groupBy(w.alias("w"))
        .agg(F.count(F.lit(1)).alias("all"), F.count_if(is_minor_line("_line")).alias("minor"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "all", "minor")
    )


def counter_rows(counts: DataFrame, keep_zero_minor: bool = True) -> DataFrame:
    """Interval counts as ``(window_start, window_end, name, value)`` rows.

    ``keep_zero_minor=False`` leaves out the minor row of an interval
    without minor edits, as the older line-stream client printed it.
    """
    rows = counts.select(
        "window_start", "window_end",
        F.inline(F.array(
            F.struct(F.lit(LIVE_ALL).alias("name"), F.col("all").cast("bigint").alias("value")),
            F.struct(F.lit(LIVE_MINOR).alias("name"), F.col("minor").cast("bigint").alias("value")),
        )),
    )
    if not keep_zero_minor:
        rows = rows.where((F.col("name") == LIVE_ALL) | (F.col("value") > 0))
    return rows


def write_interval_folders(rows: DataFrame, path: str) -> None:
    """Write each interval's rows to its own folder of tab-separated text, replacing it.

    The rows are few and the folders many, so all cores share the folders.
    """
    out = rows.withColumn("window", F.unix_seconds(F.col("window_start")))
    (
        out.select(
            F.date_format("window_start", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("window_start"),
            F.date_format("window_end", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("window_end"),
            "name", "value", "window",
        )
        .repartition(rows.sparkSession.sparkContext.defaultParallelism, "window")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("sep", "\t")
        .partitionBy("window")
        .csv(path)
    )


def read_interval_folders(spark: SparkSession, path: str) -> DataFrame:
    """Counter rows written by ``stream_counters``: ``(window_start, window_end, name, value)``."""
    rows = spark.read.schema(
        "window_start string, window_end string, name string, value bigint, window bigint"
    ).option("sep", "\t").csv(path)
    return rows.select(
        F.to_timestamp("window_start", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("window_start"),
        F.to_timestamp("window_end", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("window_end"),
        "name", "value",
    )


def stream_counters(
    records: DataFrame, out_path: str, checkpoint: str, time_col: str = "arrival_ts", line_col: str = "value",
    keep_zero_minor: bool = True, trigger: dict | None = None,
) -> StreamingQuery:
    """Count each interval and write its two counters to their own tab-separated folder.

    Each micro-batch's counts are stored beside the checkpoint, by hour and
    under its number, so a replayed batch replaces its own.  A batch reads only
    the counts of hours that it has records of, however long the job has run.
    An interval's folder is written once a record of a later interval has
    come, and written again if late records change it.  ``write_last_interval``
    writes the newest interval when the source has ended.
    """
    spark, parts = records.sparkSession, _parts_path(checkpoint)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        start = F.unix_seconds(F.col(time_col).cast("timestamp"))
        newest = F.max(F.floor(start / LIVE_INTERVAL_SECONDS) * LIVE_INTERVAL_SECONDS).alias("newest")
        hours = dict(batch.where(start.isNotNull()).groupBy(F.floor(start / 3600).alias("hour")).agg(newest).collect())
        counts = live_counters(batch, time_col, line_col).withColumns({"hour": _hour_of("window_start"), "batch": F.lit(batch_id)})
        counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("hour", "batch").parquet(f"{parts}/counts")

        before = spark.read.schema("newest bigint").parquet(f"{parts}/newest/batch={batch_id - 1}").first()[0] if batch_id else None
        now = max((s for s in (before, *hours.values()) if s is not None), default=None)
        spark.createDataFrame([(now,)], "newest bigint").coalesce(1).write.mode("overwrite").parquet(f"{parts}/newest/batch={batch_id}")
        if now is None:
            return
        closed, changed = F.unix_seconds("window_start") < now, F.col("last_batch") == batch_id
        if before is not None:
            changed = changed | (F.unix_seconds("window_start") >= before)
            hours.setdefault(before // 3600, before)
        sums = _interval_sums(stored_counts(spark, parts, sorted(hours)))
        write_interval_folders(counter_rows(sums.where(closed & changed), keep_zero_minor), out_path)

    return start_query(records.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint), trigger)


_PARTS_SCHEMA = "window_start timestamp, window_end timestamp, `all` bigint, minor bigint, hour bigint, batch bigint"


def _parts_path(checkpoint: str) -> str:
    return f"{checkpoint.rstrip('/')}-counts"


def _hour_of(moment: str) -> Column:
    return F.floor(F.unix_seconds(F.col(moment)) / 3600)


def stored_counts(spark: SparkSession, parts: str, hours: list[int]) -> DataFrame:
    """The counts that micro-batches have stored for some hours, each a number of hours since 1970."""
    folders = [f for f in (f"{parts}/counts/hour={h}" for h in hours) if exists(spark, f)]
    return spark.read.schema(_PARTS_SCHEMA).option("basePath", f"{parts}/counts").parquet(*folders)


def _interval_sums(parts: DataFrame) -> DataFrame:
    return parts.groupBy("window_start", "window_end").agg(
        F.sum("all").alias("all"), F.sum("minor").alias("minor"), F.max("batch").alias("last_batch")
    )


def write_last_interval(spark: SparkSession, out_path: str, checkpoint: str, keep_zero_minor: bool = True) -> None:
    """Write the newest interval of a ``stream_counters`` job whose source has ended."""
    parts = _parts_path(checkpoint)
    newest = spark.read.schema("newest bigint").parquet(f"{parts}/newest").agg(F.max("newest")).first()[0]
    if newest is not None:
        sums = _interval_sums(stored_counts(spark, parts, [newest // 3600]))
        write_interval_folders(counter_rows(sums.where(F.unix_seconds("window_start") == newest), keep_zero_minor), out_path)


def upsert_latest_counters(spark: SparkSession, counts: DataFrame, store: Store) -> None:
    """Keep the newest interval's two counters in the final metrics.

    Values overwrite and never accumulate; an update to an interval older
    than the stored one is ignored.  Other final metrics are untouched.
    """
    newest = counts.agg(F.max_by(F.struct("window_end", "all", "minor"), "window_end").alias("n")).collect()[0]["n"]
    if newest is None:
        return
    stored = (
        store.read_final_metrics(spark).where(F.col("name") == LIVE_ALL).agg(F.max("as_of").alias("a")).collect()[0]["a"]
    )
    if stored is not None and stored > newest["window_end"]:
        return
    rows = spark.createDataFrame(
        [
            (FINAL_METRICS_ID, int(newest["all"]), newest["window_end"], LIVE_ALL),
            (FINAL_METRICS_ID, int(newest["minor"]), newest["window_end"], LIVE_MINOR),
        ],
        "id string, value bigint, as_of timestamp, name string",
    )
    upsert_metrics(rows, store.final_metrics)


def speed_layer(
    records: DataFrame, store: Store, checkpoint_root: str, time_col: str = "arrival_ts", line_col: str = "value", trigger: dict | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """The live job: store the feed into the master tables and keep the newest live counters.

    Two checkpointed queries over the same source: one for the master tables
    and one for the counters.  Of the counters, each micro-batch stores the
    newest interval so far beside the checkpoint, under its own number: a
    replayed one starts from the same counts, and no state of older intervals
    is kept.
    """
    spark, checkpoint = records.sparkSession, f"{checkpoint_root}/counters"
    master = stream_to_master(records, store, f"{checkpoint_root}/master", line_col, trigger)
    parts = f"{_parts_path(checkpoint)}/latest"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        counts = live_counters(batch, time_col, line_col)
        before = scan_table(spark, f"{parts}/batch={batch_id - 1}", counts.schema)
        sums = counts.unionByName(before).groupBy("window_start", "window_end").agg(F.sum("all").alias("all"), F.sum("minor").alias("minor"))
        latest = f"{parts}/batch={batch_id}"
        sums.orderBy(F.desc("window_end")).limit(1).write.mode("overwrite").parquet(latest)
        upsert_latest_counters(spark, scan_table(spark, latest, counts.schema), store)

    return master, start_query(records.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint), trigger)


def archive_stream(lines: DataFrame, path: str, checkpoint: str, line_col: str = "value",
                   trigger: dict | None = None) -> StreamingQuery:
    """Append raw lines, unchanged, to newline-delimited text files under ``path``.

    The file sink commits each micro-batch in its metadata log, so readers
    see every line once even across a restart.
    """
    writer = (
        lines.select(F.col(line_col).alias("value"))
        .writeStream.format("text")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return start_query(writer, trigger)
