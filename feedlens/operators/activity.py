"""What editors and pages do over time, and audits of the stored edits and counts."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.hours import HOUR_COLS, as_utc_hour, hour_range_filter, hour_start_col
from feedlens.operators import views as V


def compare_host_counts(edits: DataFrame, hourly: DataFrame) -> DataFrame:
    """Per host, its edits in the master beside the sum of its stored hourly rows.

    ``difference`` is positive where stale or repeated hourly rows outweigh
    missing ones.  A host found on one side only has 0 on the other.
    """
    direct = V.direct_counts(edits, "server_name").withColumnRenamed("count", "direct")
    stored = hourly.groupBy("name").agg(F.sum("count").alias("stored"))
    both = direct.join(stored, "name", "full").select(
        "name",
        F.coalesce("direct", F.lit(0)).cast("bigint").alias("direct_count"),
        F.coalesce("stored", F.lit(0)).cast("bigint").alias("rolled_up_count"),
    )
    difference = F.col("rolled_up_count") - F.col("direct_count")
    return both.withColumn("difference", difference).withColumn("differs", difference != 0)


def merged_imports(edits: DataFrame) -> DataFrame:
    """Every distinct stored edit with ``kept``, the nonce that stands for it, and ``copies``, its nonces.

    Events that agree in everything but their nonce are one edit, imported
    more than once; the smallest nonce stays.
    """
    same = Window.partitionBy(*(c for c in edits.columns if c != "nonce"))
    return edits.distinct().withColumns({"kept": F.min("nonce").over(same), "copies": F.count("nonce").over(same)})


def trending_pages(edits: DataFrame, first_day: date, last_day: date, size: int = 20) -> DataFrame:
    """The content pages of each day whose edits rose most over the mean of the seven days before.

    Each day's count is added to the day itself and, as a previous one, to
    the seven after it, so one aggregation serves all days.
    """
    days = hour_range_filter(f"{first_day - timedelta(days=7)}T00:00:00", f"{last_day + timedelta(days=1)}T00:00:00")
    content = edits.where(days & (F.col("namespace") == 0))
    daily = V.site_edits(content, ["year", "month", "day", "title"]).groupBy(F.make_date("year", "month", "day").alias("on"), "title").agg(F.count("*").alias("n"))
    spread = daily.select("title", "n", F.posexplode(F.sequence("on", F.date_add("on", 7))).alias("later", "day"))
    counts = spread.where(F.col("day").between(F.lit(first_day), F.lit(last_day))).groupBy("day", "title").agg(
        F.sum(F.when(F.col("later") == 0, F.col("n")).otherwise(0)).alias("edits"),
        F.sum(F.when(F.col("later") > 0, F.col("n")).otherwise(0)).alias("previous_edits"),
    )
    rise = F.col("edits") * 7 - F.col("previous_edits")
    place = F.row_number().over(Window.partitionBy("day").orderBy(rise.desc(), "title"))
    ranked = counts.where((F.col("edits") > 0) & (rise > 0)).withColumn("place", place).where(F.col("place") <= size)
    return ranked.select("day", (F.col("place") - 1).cast("bigint").alias("position"), "title", "edits", "previous_edits")


#: Stands for all hosts together, where others have a row of their own.
ALL_HOSTS = "*"


def active_editors(edits: DataFrame, first_day: date, last_day: date, active: int = 5, very_active: int = 100) -> DataFrame:
    """``day, server_name, active_editors, very_active_editors, returning_editors`` for each day and language edition.

    Someone is active with ``active`` content edits in the seven days that end
    with the day, and returning if that held a week before too.  The edition
    ``*`` adds up what each person did in all of them, and has a row on quiet
    days as well.  Bots don't count.

    Each daily count is added to the fourteen days that it matters for, so one
    aggregation serves all days, and a busy person is a few rows by then.
    """
    days = hour_range_filter(f"{first_day - timedelta(days=13)}T00:00:00", f"{last_day + timedelta(days=1)}T00:00:00")
    content = edits.where(days & (F.col("namespace") == 0) & ~F.col("bot"))
    person = ["server_name", "editor"]
    daily = V.site_edits(content, ["year", "month", "day", *person]).groupBy(F.make_date("year", "month", "day").alias("on"), *person).agg(F.count("*").alias("n"))
    both = daily.select("on", "editor", "n", F.explode(F.array("server_name", F.lit(ALL_HOSTS))).alias("server_name"))
    spread = both.select(*person, "n", F.posexplode(F.sequence("on", F.date_add("on", 13))).alias("later", "day"))
    weeks = spread.where(F.col("day").between(F.lit(first_day), F.lit(last_day))).groupBy("day", *person).agg(
        F.sum(F.when(F.col("later") < 7, F.col("n")).otherwise(0)).alias("edits"),
        F.sum(F.when(F.col("later") >= 7, F.col("n")).otherwise(0)).alias("edits_before"),
    )
    people = weeks.where(F.col("edits") >= active).groupBy("day", "server_name").agg(
        F.count("*").alias("active_editors"),
        F.count_if(F.col("edits") >= very_active).alias("very_active_editors"),
        F.count_if(F.col("edits_before") >= active).alias("returning_editors"),
    )
    every_day = edits.sparkSession.range((last_day - first_day).days + 1).select(
        F.date_add(F.lit(first_day), F.col("id").cast("int")).alias("day"), F.lit(ALL_HOSTS).alias("server_name"), *(F.lit(0).alias(c) for c in people.columns[2:])
    )
    return people.unionByName(every_day).groupBy("day", "server_name").agg(*(F.sum(c).alias(c) for c in people.columns[2:]))


def capture_gaps(
    edits: DataFrame, logs: DataFrame, start: datetime | str, stop: datetime | str, least_expected: int = 10, share: int = 10
) -> DataFrame:
    """Runs of hours in which far fewer events were stored than usual: ``server_name, gap_start, gap_stop, events, expected_events``.

    Expected is the median of the same hour of the day over all days of
    ``[start, stop)``, which are whole days.  An hour is lost if that is
    ``least_expected`` or more and the hour has less than a ``share``-th of it.
    ``*`` stands for all hosts together.  Repeated rows count once.

    Events are counted by host and hour first; all later steps handle at most
    one row for each hour of a host.
    """
    start, stop = as_utc_hour(start), as_utc_hour(stop)
    days, rest = divmod((stop - start).total_seconds(), 86_400)
    if rest or days < 1:
        raise ValueError("the range must hold whole days")
    first = int(start.timestamp()) // 3600
    hour = (F.unix_seconds(hour_start_col()) / 3600 - first).cast("int").alias("hour")

    def counts(rows: DataFrame) -> DataFrame:
        events = rows.where(hour_range_filter(start, stop)).select("nonce", "server_name", *HOUR_COLS).distinct()
        return events.groupBy("server_name", hour).agg(F.count("*").alias("n"))

    hosts = counts(edits).unionByName(counts(logs)).select("hour", "n", F.explode(F.array("server_name", F.lit(ALL_HOSTS))).alias("server_name"))
    hourly = hosts.groupBy("server_name", "hour").agg(F.sum("n").alias("n"))
    # One row for each host and hour of the day, with an entry for every day of the range.
    by_day = F.map_from_entries(F.collect_list(F.struct((F.col("hour") / 24).cast("int"), "n")))
    clock = hourly.groupBy("server_name", (F.col("hour") % 24).alias("clock")).agg(by_day.alias("by_day"))
    every = F.transform(F.sequence(F.lit(0), F.lit(int(days) - 1)), lambda d: F.coalesce(F.try_element_at("by_day", d), F.lit(0)))
    clock = clock.select("server_name", "clock", every.alias("events")).withColumn("ordered", F.array_sort("events"))
    middle = (F.get("ordered", F.lit(int(days - 1) // 2)) + F.get("ordered", F.lit(int(days) // 2))) / 2
    usual = clock.withColumn("expected", middle).where(F.col("expected") >= least_expected)
    lost = usual.select("server_name", "clock", "expected", F.posexplode("events").alias("on", "n")).where(F.col("n") * share < F.col("expected"))
    lost = lost.withColumn("hour", F.col("on") * 24 + F.col("clock"))
    # Hours that follow each other without a break keep their distance from their number.
    run = F.col("hour") - F.row_number().over(Window.partitionBy("server_name").orderBy("hour"))
    gaps = lost.withColumn("run", run).groupBy("server_name", "run").agg(
        F.min("hour").alias("from"), F.max("hour").alias("to"), F.sum("n").alias("events"), F.sum("expected").cast("bigint").alias("expected_events")
    )

    def moment(hour: Column) -> Column:
        return F.timestamp_seconds((hour + first).cast("bigint") * 3600)

    return gaps.select("server_name", moment(F.col("from")).alias("gap_start"), moment(F.col("to") + 1).alias("gap_stop"), "events", "expected_events")


def editor_sessions(edits: DataFrame, logs: DataFrame, minutes: int = 60) -> DataFrame:
    """Each editor's runs of edits and log actions with at most ``minutes`` between one and the next.

    Actions are first combined per slot of ``minutes``: those of one slot
    always belong together.  Only slots are then put in order, so that an
    editor with a large share of all actions stays small.
    """
    gap = minutes * 60_000_000

    def actions(rows: DataFrame, is_edit: bool) -> DataFrame:
        page: Column = F.struct("server_name", "title") if is_edit else F.lit(None)
        return rows.select("nonce", "editor", "event_timestamp", page.cast("struct<server_name:string,title:string>").alias("page")).distinct()

    slot = F.floor(F.unix_micros("event_timestamp") / F.lit(gap)).alias("slot")
    every = actions(edits, True).unionByName(actions(logs, False)).select("editor", slot, "event_timestamp", "page")
    slots = every.groupBy("editor", "slot").agg(
        F.min("event_timestamp").alias("start"), F.max("event_timestamp").alias("end"),
        F.count("page").alias("edits"), F.count("*").alias("actions"),
    )
    ordered = Window.partitionBy("editor").orderBy("slot")
    pause = F.unix_micros("start") - F.unix_micros(F.lag("end").over(ordered))
    begun = slots.withColumn("begun", F.when(pause.isNull() | (pause > gap), F.col("start")))
    placed = begun.withColumn("session_start", F.last("begun", ignorenulls=True).over(ordered))
    sessions = placed.groupBy("editor", "session_start").agg(
        F.max("end").alias("session_end"), F.sum("edits").alias("edits"), F.sum(F.col("actions") - F.col("edits")).alias("log_actions")
    )
    touched = every.where("page is not null").distinct().join(placed.select("editor", "slot", "session_start"), ["editor", "slot"])
    pages = touched.groupBy("editor", "session_start").agg(F.count_distinct("page").alias("pages"))
    return sessions.join(pages, ["editor", "session_start"], "left").select(
        "editor", "session_start", "session_end", "edits", "log_actions", F.coalesce("pages", F.lit(0)).cast("bigint").alias("pages")
    )
