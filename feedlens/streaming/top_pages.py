"""The most edited content pages of the last hour, from the live feed.

Windows overlap: each is an hour long, and a new one starts every ten minutes.
Events are kept once for each ten-minute pane, and all windows are counted from
their shared panes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from feedlens.functions.changes import accepted_edits
from feedlens.operators.filters import SITE_SUFFIX, site_condition
from feedlens.sources.tables import scan_table
from feedlens.streaming.jobs import start_query

_PANES = StructType().add("pane", "long").add("title", "string").add("nonce", "string").add("block", "long").add("batch", "long")
_TOP = (
    StructType().add("window_start", "timestamp").add("window_end", "timestamp")
    .add("position", "long").add("title", "string").add("count", "long").add("block", "long")
)


def window_counts(panes: DataFrame, per_window: int) -> DataFrame:
    """``first, title, count``: distinct nonces of each title in the ``per_window`` panes from ``first`` on.

    An event seen again in a later pane only counts in the windows that don't
    hold it already.  Panes are counted before they are spread over windows.
    """
    seen = panes.select("pane", "title", "nonce").distinct()
    since = F.col("pane") - F.lag("pane").over(Window.partitionBy("title", "nonce").orderBy("pane"))
    new = seen.withColumn("windows", F.least(F.coalesce(since, F.lit(per_window)), F.lit(per_window)))
    counted = new.groupBy("pane", "title", "windows").agg(F.count("*").alias("n"))
    spread = counted.select(F.explode(F.sequence(F.col("pane") - F.col("windows") + 1, "pane")).alias("first"), "title", "n")
    return spread.groupBy("first", "title").agg(F.sum("n").alias("count"))


def content_edits(records: DataFrame, time_col: str = "arrival_ts", line_col: str = "value") -> DataFrame:
    """``time_col, nonce, title`` of the accepted edits of content pages on site hosts.

    A line without the site's name can't be one, unless it has an escaped
    character.  The others are dealt out to all cores before they are parsed,
    as a micro-batch may be a single file.
    """
    line = F.col(line_col)
    possible = records.select(time_col, line_col).where(line.contains(SITE_SUFFIX) | line.contains("\\"))
    spread = possible.repartition(3 * records.sparkSession.sparkContext.defaultParallelism, line_col)
    edits = accepted_edits(spread, line_col, keep=(time_col,))
    return edits.where((F.col("namespace") == 0) & site_condition("server_name")).select(time_col, "nonce", "title")


def live_top_pages(
    records: DataFrame, folder: str, checkpoint: str, minutes: int = 60, every: int = 10, size: int = 10,
    time_col: str = "arrival_ts", line_col: str = "value", trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the ``size`` most edited content pages of every window up to date under ``folder``.

    Windows are ``minutes`` long and start ``every`` so many minutes of arrival
    time, counted from the epoch; ``every`` must divide ``minutes``.  A
    micro-batch stores its events under its own number, so a replayed one
    replaces itself, and then counts the windows again that its panes belong
    to.  No record is too late.  Read the result with ``read_top_pages``.
    """
    if minutes % every:
        raise ValueError("windows must be made of whole panes")
    spark, per_window = records.sparkSession, minutes // every

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        pane = F.floor(F.unix_seconds(time_col) / (60 * every))
        events = content_edits(batch, time_col, line_col).select(pane.alias("pane"), "title", "nonce").distinct().withColumn("block", F.floor(F.col("pane") / per_window))
        (
            events.withColumn("batch", F.lit(batch_id)).repartition("block").write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").partitionBy("block", "batch").parquet(f"{folder}/panes")
        )
        # A pane belongs to windows that start in its own block of panes or the one before.
        stored = scan_table(spark, f"{folder}/panes", _PANES)
        touched = [r["block"] for r in stored.where(F.col("batch") == batch_id).select("block").distinct().collect()]
        changed = {b for t in touched for b in (t - 1, t)}
        if not changed:
            return
        counts = window_counts(stored.where(F.col("block").isin(sorted(changed | {b + 1 for b in changed}))), per_window)
        counts = counts.withColumn("block", F.floor(F.col("first") / per_window)).where(F.col("block").isin(sorted(changed)))
        place = F.row_number().over(Window.partitionBy("first").orderBy(F.desc("count"), "title")) - 1
        top = counts.withColumn("position", place.cast("long")).where(F.col("position") < size)
        start = F.col("first") * (60 * every)
        (
            top.select(F.timestamp_seconds(start).alias("window_start"), F.timestamp_seconds(start + 60 * minutes).alias("window_end"), "position", "title", "count", "block")
            .repartition("block").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("block").parquet(f"{folder}/top")
        )

    return start_query(records.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint), trigger)


def read_top_pages(spark: SparkSession, folder: str) -> DataFrame:
    """``window_start, window_end, position, title, count`` of all windows with counted edits."""
    return scan_table(spark, f"{folder}/top", _TOP, ["window_start", "window_end", "position", "title", "count"])
