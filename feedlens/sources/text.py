"""Line-oriented text sources and sinks.

* change archives: newline-delimited JSON, one change per line;
* the legacy archive: one Python dict literal per line;
* two-column report files: a header, then ``key<TAB>count`` lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_change_lines(spark: SparkSession, path: str) -> DataFrame:
    """Change lines of a text archive as ``value`` (the line, unchanged).

    The text source has a fixed one-column schema, so nothing is inferred;
    fields are taken out later with an explicit type per field.
    """
    return spark.read.text(path).select(F.col("value"))


def read_legacy_archive(spark: SparkSession, path: str) -> DataFrame:
    """A legacy text archive as ``(line_no, line)``; ``line_no`` follows file and line order."""
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line")
    )


def export_tsv(rows: DataFrame, key_col: str, value_col: str, order_col: str, header: str, path: str) -> None:
    """Write one UTF-8 text file: ``header<TAB>count``, then ``key<TAB>value`` lines in order.

    Keys are written unquoted and unescaped, exactly as they are.  The rows
    are a bounded report (a top list or a summary), so they are gathered
    into one task to make a single ordered file.  ``path`` must not exist yet.
    """
    head = rows.sparkSession.createDataFrame([(header, "count")], "k string, v string").select(
        F.lit(-1).cast("long").alias("_o"), F.concat_ws("\t", "k", "v").alias("value")
    )
    body = rows.select(
        F.col(order_col).cast("long").alias("_o"),
        F.concat(F.col(key_col), F.lit("\t"), F.coalesce(F.col(value_col).cast("string"), F.lit(""))).alias("value"),
    )
    (
        head.unionByName(body).repartition(1).sortWithinPartitions("_o").select("value")
        .write.option("encoding", "UTF-8").text(path)
    )


def export_tsv_reports(rows: DataFrame, headers: dict[str, str], path: str) -> None:
    """Write several two-column reports in one job, one UTF-8 file per report.

    ``rows`` holds ``(report, position, key, count)``; ``headers`` maps each
    report to the header of its key column.  Report ``r`` lands in
    ``path/report=r/``: its header line, then ``key<TAB>count`` lines in
    position order.  The rows are bounded reports, gathered into one task.
    """
    spark = rows.sparkSession
    head = spark.createDataFrame(list(headers.items()), "report string, k string").select(
        "report", F.lit(-1).cast("long").alias("_o"), F.concat_ws("\t", "k", F.lit("count")).alias("value")
    )
    body = rows.where(F.col("report").isin(list(headers))).select(
        "report",
        F.col("position").cast("long").alias("_o"),
        F.concat(F.col("key"), F.lit("\t"), F.coalesce(F.col("count").cast("string"), F.lit(""))).alias("value"),
    )
    (
        head.unionByName(body).repartition(1).sortWithinPartitions("report", "_o")
        .select("value", "report")
        .write.partitionBy("report").option("encoding", "UTF-8").text(path)
    )


def read_tsv_view(spark: SparkSession, path: str, size: int) -> DataFrame:
    """The first ``size`` data lines of exported report files as ``(key, value)`` text.

    The first line of each file is its header and is skipped.  A key is
    everything before the last tab, so titles keep quotes and any other
    characters exactly as written.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("_file"),
        F.monotonically_increasing_id().alias("_n"),
        F.col("value"),
    )
    in_file = Window.partitionBy("_file").orderBy("_n")
    data = lines.withColumn("_rn", F.row_number().over(in_file)).where(F.col("_rn") > 1)
    parsed = data.select(
        "_file", "_n",
        F.regexp_extract("value", r"(?s)^(.*)\t([^\t]*)$", 1).alias("key"),
        F.regexp_extract("value", r"(?s)^(.*)\t([^\t]*)$", 2).alias("value"),
    )
    return parsed.orderBy("_file", "_n").limit(size).select("key", "value")
