"""Distributed dense numbering of a ranking.

A ranking numbers every name from 0 by count descending, ties by name
ascending in UTF-8 byte order.  ``row_number()`` over an unpartitioned
window gives that, but Spark runs such a window in a single task, which
does not hold for rankings of millions of names.  ``assign_positions``
gets the same numbers with the work spread over all tasks:

1. range-partition the rows by the ranking order, so partition ``p`` holds
   a contiguous slice of the order, and sort inside each partition;
2. tag each row with ``monotonically_increasing_id()``, whose upper bits
   are the partition index and lower bits the row's index in it;
3. cut lineage with a reliable ``checkpoint()`` so the tags cannot change
   if a lost executor forces a recompute;
4. count rows per partition (one row per partition, so its size is bounded
   by the partition count, not the data), turn the counts into starting
   offsets, broadcast them and add each row's index in its partition.

Rankings of several views are numbered in one pass: ``group_cols`` name the
columns that separate them, and positions restart at 0 in each group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 33


def assign_positions(
    df: DataFrame,
    count_col: str = "count",
    name_col: str = "name",
    group_cols: Sequence[str] = (),
    position_col: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Adds ``position`` (BIGINT, from 0) by ``count_col`` descending, ``name_col`` ascending.

    Names must be unique within a group.  Needs a checkpoint folder on the
    session (``spark.checkpoint.dir``).
    """
    spark = df.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order: list[Column] = [F.col(c).asc() for c in group_cols]
    order += [F.col(count_col).desc(), F.col(name_col).asc()]
    tagged = (
        df.repartitionByRange(partitions, *order)
        .sortWithinPartitions(*order)
        .withColumn("_rid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_rid"), _ROW_BITS)
    local = F.col("_rid") - F.shiftleft(part, _ROW_BITS)
    # Rows of one group inside one partition are contiguous: their positions
    # continue from the rows of the same group in earlier partitions.  The
    # table of (partition, group) slices has at most partitions + groups rows.
    slices = tagged.groupBy(part.alias("_part"), *group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min(local).alias("_first")
    )
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select(
        "_part",
        *[F.col(c).alias(f"_g_{c}") for c in group_cols],
        (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
    )
    cond = part == F.col("_part")
    for c in group_cols:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_g_{c}"))
    joined = tagged.join(F.broadcast(offsets), cond, "inner")
    return joined.select(
        *[F.col(c) for c in df.columns],
        (F.col("_shift") + local).cast("bigint").alias(position_col),
    )
