"""Changes to several stored tables that survive a stop midway.

Files can't be changed together in one step.  So a job first writes all that
it is going to store to a folder of its own, then a mark that it is whole, and
only then touches the tables.  Each step replaces whole partitions or adds what
is missing, so that doing it again changes nothing.  A run that has stopped is
finished by the next one, before that looks at the tables.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from feedlens.plans.store import Store
from feedlens.sources.tables import exists, file_system


class Changeset:
    """The prepared tables of one run of a job."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @property
    def name(self) -> str:
        return self.folder.rsplit("/", 1)[1]

    def add(self, table: str, rows: DataFrame) -> DataFrame:
        """Stores prepared rows, in addition to those that ``table`` has already, and reads them again."""
        rows.write.mode("append").parquet(f"{self.folder}/{table}")
        return self.read(table)

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table}")

    def marked(self, mark: str) -> bool:
        return exists(self.spark, f"{self.folder}/_{mark}")

    def mark(self, mark: str) -> None:
        fs, path = file_system(self.spark, f"{self.folder}/_{mark}")
        fs.create(path, True).close()


def new_changeset(spark: SparkSession, store: Store, job: str) -> Changeset:
    return Changeset(spark, f"{store.root}/changesets/{job}/{uuid.uuid4().hex}")


def apply_once(changes: Changeset, apply: Callable[[Changeset], None]) -> None:
    """Marks the prepared tables as whole, applies them and marks that as done."""
    changes.mark("ready")
    apply(changes)
    changes.mark("done")
    _remove_prepared(changes)


def finish_stopped(spark: SparkSession, store: Store, job: str, apply: Callable[[Changeset], None]) -> None:
    """Applies the changes of earlier runs that were whole but not done.

    What a run had not marked as whole never reached the tables; it is left alone.
    """
    fs, path = file_system(spark, f"{store.root}/changesets/{job}")
    if not fs.exists(path):
        return
    for entry in fs.listStatus(path):
        changes = Changeset(spark, entry.getPath().toString())
        if changes.marked("ready") and not changes.marked("done"):
            apply(changes)
            changes.mark("done")


def _remove_prepared(changes: Changeset) -> None:
    """Deletes the tables of this run, which made them; the marks stay."""
    fs, path = file_system(changes.spark, changes.folder)
    for entry in fs.listStatus(path):
        if entry.isDirectory():
            fs.delete(entry.getPath(), True)
