"""Merging the small files that many appends leave in a master table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.hours import distinct_hour_keys
from feedlens.plans.changesets import Changeset, apply_once, finish_stopped, new_changeset
from feedlens.plans.store import MASTER_SCHEMAS, H, Store
from feedlens.sources.tables import exists, scan_hours


def hour_files(spark: SparkSession, store: Store, table: str) -> DataFrame:
    """``year, month, day, hour, rows, files``: how many rows and data files each hour has."""
    schema = MASTER_SCHEMAS[table]
    if not exists(spark, store.master(table)):
        return spark.createDataFrame([], "year int, month int, day int, hour int, rows bigint, files bigint")
    rows = spark.read.schema(schema).parquet(store.master(table)).select(*H, F.col("_metadata.file_path").alias("file"))
    per_file = rows.groupBy(*H, "file").agg(F.count("*").alias("n"))
    return per_file.groupBy(*H).agg(F.sum("n").alias("rows"), F.count("*").alias("files"))


def compact_master(spark: SparkSession, store: Store, table: str = "edits") -> DataFrame:
    """Give every hour of a master table that lies in several files a single one; return those hours.

    Hours in one file are left alone, so a second run rewrites nothing.  Rows
    keep all their values; events that two appends stored under one nonce
    become one.

    The merged hours are prepared aside before any is replaced.  If the job
    stops while it replaces them, the next run starts again from the prepared
    rows and those that the table has gained since.  Nothing else may write to
    the same hours while the job runs.
    """
    schema, path = MASTER_SCHEMAS[table], store.master(table)
    columns = [f.name for f in schema.fields]

    def apply(changes: Changeset) -> None:
        prepared = changes.read("rows")
        keys = distinct_hour_keys(prepared)
        gained = scan_hours(spark, path, schema, keys, columns).join(prepared, [*H, "nonce"], "left_anti")
        if not gained.isEmpty():
            prepared = changes.add("rows", gained)
        if keys:
            prepared.repartition(*H).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*H).parquet(path)

    job = f"compact-{table}"
    finish_stopped(spark, store, job, apply)
    split = hour_files(spark, store, table).where("files > 1").checkpoint(eager=True)
    keys = distinct_hour_keys(split)
    if keys:
        changes = new_changeset(spark, store, job)
        changes.add("rows", scan_hours(spark, path, schema, keys, columns).dropDuplicates([*H, "nonce"]))
        apply_once(changes, apply)
    return split
