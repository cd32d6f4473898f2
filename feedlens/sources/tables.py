"""Reading the input tables and the tables this library stores.

Input tables live in one folder as ``<folder>/<name>.parquet``.  Tables the
library writes are Parquet folders partitioned by ``year, month, day``
(master tables and hourly views), by ``id`` (final rankings) or by
``name`` (final metrics); a table that was never written reads as a typed
empty frame.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlens.functions.hours import hour_range_filter
from feedlens.session import checkpoint_root


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """An input table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as its own type."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = file_system(spark, path)
    return fs.exists(jpath)


def scan_table(
    spark: SparkSession, path: str, schema: StructType, columns: Sequence[str] | None = None
) -> DataFrame:
    """A stored Parquet table, or a typed empty frame when it was never written."""
    if exists(spark, path):
        df = spark.read.schema(schema).parquet(path)
    else:
        df = spark.createDataFrame([], schema)
    return df.select(*columns) if columns else df


def scan_hours(spark: SparkSession, path: str, schema: StructType, keys: Sequence[int], columns: Sequence[str]) -> DataFrame:
    """Columns of the given hours (``yyyymmddhh``) of a table partitioned by hour.

    Only these hours' folders are listed and read, however long the table
    reaches back.
    """
    folders = [f"{path}/year={k // 1000000}/month={k // 10000 % 100}/day={k // 100 % 100}/hour={k % 100}" for k in keys]
    folders = [f for f in folders if exists(spark, f)] if exists(spark, path) else []
    if not folders:
        return spark.createDataFrame([], schema).select(*columns)
    return spark.read.schema(schema).option("basePath", path).parquet(*folders).select(*columns)


def scan_hour_range(
    table: DataFrame,
    start: datetime | str,
    stop: datetime | str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Rows of ``[start, stop)`` whole UTC hours, with the chosen columns.

    On a day-partitioned table the day bound becomes a partition filter, so
    only the range's folders are read; the hour bound is a row
    filter inside them.  ``start >= stop`` gives no rows.
    """
    rows = table.where(hour_range_filter(start, stop))
    return rows.select(*columns) if columns else rows


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the session's checkpoint folder for one job's tables."""
    root = checkpoint_root(spark)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for stored tables")
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex}"


class Scratch:
    """Tables that a job writes for its own use and removes when it ends.

    They lie in a fresh folder under the session's checkpoint folder, which
    all executors share: a lost executor costs only the tasks that it ran.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark, self.root, self.count = spark, new_work_dir(spark, label), 0

    def store(self, df: DataFrame) -> DataFrame:
        """The rows of ``df``, written once and read again."""
        self.count += 1
        path = f"{self.root}/{self.count}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *error) -> None:
        fs, jpath = file_system(self.spark, self.root)
        fs.delete(jpath, True)
