"""Map-valued count snapshots.

A snapshot stores one view's counts for an hour as a map of name to
count.  Merging snapshots sums the map values per view and name over all
snapshots; names whose counts are all zero stay, with count 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_count_maps(snapshots: DataFrame, view_col: str = "view", data_col: str = "data") -> DataFrame:
    """``(view, name, count)``: map entries exploded and summed per view and key.

    The explode is a narrow step; the sum is a partial aggregate, so a key
    present in every snapshot is combined map-side before the shuffle.
    """
    entries = snapshots.select(F.col(view_col).alias("view"), F.explode(F.col(data_col)).alias("name", "value"))
    return entries.groupBy("view", "name").agg(F.sum("value").cast("bigint").alias("count"))
