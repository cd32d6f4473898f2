"""Whole UTC hours: keys, range predicates and hour sequences.

Stored tables carry an event hour as four INT columns ``year, month, day,
hour`` (UTC).  Tables written by this library are partitioned by ``year,
month, day``; the predicates below name those columns alone for the day
bound, so Spark prunes partitions, and add an exact hour bound as a row
filter.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HOUR_COLS = ("year", "month", "day", "hour")
DAY_COLS = ("year", "month", "day")


def as_utc_hour(value: datetime | str) -> datetime:
    """A whole UTC hour as an aware datetime; raises on a bound inside an hour."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    value = value.astimezone(timezone.utc)
    if value.minute or value.second or value.microsecond:
        raise ValueError(f"hour bounds must be whole hours, got {value.isoformat()}")
    return value


def hour_key(dt: datetime) -> int:
    return ((dt.year * 100 + dt.month) * 100 + dt.day) * 100 + dt.hour


def day_key(dt: datetime) -> int:
    return (dt.year * 100 + dt.month) * 100 + dt.day


def hour_key_col(prefix: str = "") -> Column:
    y, m, d, h = (F.col(prefix + c) for c in HOUR_COLS)
    return ((y * 100 + m) * 100 + d) * 100 + h


def day_key_col() -> Column:
    return (F.col("year") * 100 + F.col("month")) * 100 + F.col("day")


def hour_range_filter(start: datetime | str, stop: datetime | str) -> Column:
    """Rows whose hour lies in ``[start, stop)``; false for an empty range.

    The day bound names only ``year, month, day`` so that it becomes a
    partition filter on day-partitioned tables; plain comparisons on
    single columns also reach Parquet statistics on unpartitioned files.
    """
    start, stop = as_utc_hour(start), as_utc_hour(stop)
    if start >= stop:
        return F.lit(False)
    last = stop - timedelta(hours=1)
    plain = F.col("year").between(start.year, last.year)
    if start.year == last.year:
        plain = plain & F.col("month").between(start.month, last.month)
        if start.month == last.month:
            plain = plain & F.col("day").between(start.day, last.day)
    return (
        plain
        & day_key_col().between(day_key(start), day_key(last))
        & hour_key_col().between(hour_key(start), hour_key(last))
    )


def hours_frame(spark: SparkSession, start: datetime | str, stop: datetime | str) -> DataFrame:
    """One row per whole hour of ``[start, stop)`` with ``year, month, day, hour``.

    Built by Spark from a sequence, so a long range is generated on the
    executors rather than listed on the driver.  Empty when start >= stop.
    """
    start, stop = as_utc_hour(start), as_utc_hour(stop)
    n = int((stop - start).total_seconds() // 3600)
    if n <= 0:
        return spark.range(0).select(*[F.lit(0).cast("int").alias(c) for c in HOUR_COLS]).limit(0)
    base = int(start.timestamp())
    secs = F.lit(base) + F.col("id") * 3600
    day = F.expr(f"date_from_unix_date(cast(floor(({base} + id * 3600) / 86400) as int))")
    return spark.range(n).select(
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        F.dayofmonth(day).alias("day"),
        (F.pmod(secs, F.lit(86400)) / 3600).cast("int").alias("hour"),
    )


def hour_start_col() -> Column:
    """The hour's start as a TIMESTAMP, from the four parts."""
    return F.make_timestamp(
        F.col("year"), F.col("month"), F.col("day"), F.col("hour"), F.lit(0), F.lit(0), F.lit("UTC")
    )


def distinct_hour_keys(df: DataFrame) -> list[int]:
    """The distinct hours of ``df`` as ``yyyymmddhh`` integers.

    The list is bounded by the length of time the rows span (one entry per
    hour), not by their number; it is used to name exactly the partitions a
    write or refresh touches.
    """
    rows = df.select(hour_key_col().alias("k")).distinct().collect()
    return sorted(r["k"] for r in rows if r["k"] is not None)


def hour_keys_filter(keys: list[int]) -> Column:
    """Rows whose hour is one of ``keys``, stated on the partition columns.

    The day predicate names only ``year, month, day`` and the hour predicate
    only the four hour columns, so Spark prunes folders on tables
    partitioned by date or by hour; the year bounds also reach Parquet
    statistics on unpartitioned files.
    """
    if not keys:
        return F.lit(False)
    days = sorted({k // 100 for k in keys})
    years = [d // 10000 for d in days]
    return (
        F.col("year").between(min(years), max(years))
        & day_key_col().isin(days)
        & hour_key_col().isin(keys)
    )


def day_keys_filter(keys: list[int]) -> Column:
    """Rows whose date is the date of one of the ``yyyymmddhh`` ``keys``."""
    if not keys:
        return F.lit(False)
    return day_key_col().isin(sorted({k // 100 for k in keys}))
