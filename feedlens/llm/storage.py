"""Intermediate tables on the storage that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.session import ensure_session
from feedlens.sources.tables import file_system, new_work_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """The rows written as Parquet under the session's checkpoint folder, and read again.

    Later steps read the files, so that neither a lost executor nor a second
    use of the rows repeats the work behind them.
    """
    spark: SparkSession = ensure_session(df.sparkSession)
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    table.stored_at = path
    return table


def discard(*tables: DataFrame) -> None:
    """Deletes tables that ``stored`` has written in this run and no later step reads."""
    for table in tables:
        fs, path = file_system(table.sparkSession, table.stored_at)
        fs.delete(path, True)
