"""The legacy reports: a full recompute over an archive of change lines.

The legacy batch reads every archived change, keeps human edits on site
hosts, and reports four top-20 lists (pages, content pages, language
editions, editors) and seven dataset statistics.  It differs from the
current views on purpose: bots are dropped, content pages are decided by
title prefix, and the average size change is an integer floor.

Rows are ``(line_no, edited_page, editor, bot, minor, server, timestamp,
old_length, new_length)``; ``new_length = -1`` marks an edit without size.
They come from Python-literal lines (``legacy_rows``) or JSON lines
(``legacy_rows_from_json``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.changes import fields_barrier, json_boolean, marked_array, whole_object
from feedlens.functions.legacy_literal import decode_legacy
from feedlens.operators.filters import (
    LEGACY_NAMESPACE_PREFIXES,
    SITE_SUFFIX,
    site_condition,
    title_prefix_condition,
)

LEGACY_COLUMNS = [
    "edited_page", "editor", "bot", "minor", "server", "timestamp", "old_length", "new_length",
]

SUMMARY_FIELDS = (
    "all_edits", "minor_edits", "average_size", "distinct_pages", "distinct_editors",
    "distinct_servers", "origin",
)

# Report name, key column, header of its key column.
TOP_REPORTS = (
    ("pages", "edited_page", "page"),
    ("pages_content", "edited_page", "page"),
    ("idioms", "server", "server"),
    ("editors", "editor", "user"),
)


def decode_archive(
    archive: DataFrame, line_col: str = "line", id_col: str = "line_no", tasks: int | None = None
) -> DataFrame:
    """Archive lines decoded: ``line_no``, ``line``, ``reason`` and the legacy columns.

    Decoding runs in Python workers, one per task.  ``tasks`` spreads the
    lines over so many tasks first, for archives in unsplittable files.
    """
    if tasks:
        archive = archive.repartition(tasks)
    decoded = archive.select(F.col(id_col).alias("line_no"), F.col(line_col).alias("line"),
                             decode_legacy(F.col(line_col)).alias("r"))
    return decoded.select("line_no", "line", "r.*")


def legacy_rows(archive: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) legacy rows from Python-literal archive lines."""
    return split_decoded(decode_archive(archive))


def split_decoded(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decoded archive lines as (accepted, rejected)."""
    accepted = decoded.where(F.col("reason").isNull()).select("line_no", *LEGACY_COLUMNS)
    rejected = decoded.where(F.col("reason").isNotNull()).select("line_no", "line", "reason")
    return accepted, rejected


_LEGACY_JSON_SCHEMA = (
    "title string, user string, bot string, minor string, server_name string, `timestamp` string, "
    "length variant"
)


def legacy_rows_from_json(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Legacy rows from JSON change lines (no type filter, no de-duplication).

    A line must be a JSON object with ``title, user, bot, server_name,
    timestamp`` and a ``length`` key; ``minor`` absent or null is false.
    ``length`` null or empty gives ``-1, -1``; a null side counts 0.
    """
    line = F.col(line_col)
    read = fields_barrier(lines.select(line.alias("_line"), marked_array(line, _LEGACY_JSON_SCHEMA).alias("_j")))
    parsed = fields_barrier(read.select(whole_object(F.col("_line"), F.col("_j")).alias("_j")))
    parsed = parsed.where(F.col("_j").isNotNull())
    length_text = F.expr("to_json(_j.length)")
    empty = length_text.isin("null", "{}", "[]", '""', "0", "false")

    def side(name: str) -> Column:
        return F.coalesce(F.expr(f"try_variant_get(_j.length, '$.{name}', 'bigint')"), F.lit(0))

    rows = parsed.select(
        F.col("_j.title").alias("edited_page"),
        F.col("_j.user").alias("editor"),
        json_boolean(F.col("_j.bot")).alias("bot"),
        F.coalesce(json_boolean(F.col("_j.minor")), F.lit(False)).alias("minor"),
        F.col("_j.server_name").alias("server"),
        F.col("_j.timestamp").try_cast("bigint").alias("timestamp"),
        F.when(empty, F.lit(-1)).otherwise(side("old")).cast("bigint").alias("old_length"),
        F.when(empty, F.lit(-1)).otherwise(side("new")).cast("bigint").alias("new_length"),
        F.col("_j.length").isNotNull().alias("_has_length"),
    )
    ok = F.col("_has_length")
    for c in ("edited_page", "editor", "bot", "server", "timestamp"):
        ok = ok & F.col(c).isNotNull()
    return rows.where(ok).select(*LEGACY_COLUMNS)


def clean(rows: DataFrame, suffix: str = SITE_SUFFIX) -> DataFrame:
    """Human edits on site hosts: the input of every legacy report."""
    return rows.where(site_condition("server", suffix) & ~F.col("bot"))


def floor_average(total_col: str, count_col: str) -> Column:
    """Integer floor of ``total / count`` (toward minus infinity); null when count is 0.

    ``div`` truncates toward zero, so the remainder is taken off first:
    -7 / 2 gives -4.
    """
    return F.expr(
        f"cast((`{total_col}` - pmod(`{total_col}`, nullif(`{count_col}`, 0))) div nullif(`{count_col}`, 0) as bigint)"
    )


def summary_wide(rows: DataFrame) -> DataFrame:
    """The seven statistics in one row, computed in a single aggregation."""
    sized = F.col("new_length") != -1
    delta = F.when(sized, F.col("new_length") - F.col("old_length"))
    agg = rows.agg(
        F.count(F.lit(1)).alias("all_edits"),
        F.count_if(F.col("minor")).alias("minor_edits"),
        F.sum(delta).alias("_sum"),
        F.count(delta).alias("_n"),
        F.count_distinct("edited_page").alias("distinct_pages"),
        F.count_distinct("editor").alias("distinct_editors"),
        F.count_distinct("server").alias("distinct_servers"),
        F.min("timestamp").alias("origin"),
    )
    return agg.select(
        F.col("all_edits").cast("bigint").alias("all_edits"),
        F.col("minor_edits").cast("bigint").alias("minor_edits"),
        floor_average("_sum", "_n").alias("average_size"),
        F.col("distinct_pages").cast("bigint").alias("distinct_pages"),
        F.col("distinct_editors").cast("bigint").alias("distinct_editors"),
        F.col("distinct_servers").cast("bigint").alias("distinct_servers"),
        F.col("origin").cast("bigint").alias("origin"),
    )


def summary(rows: DataFrame) -> DataFrame:
    """The seven statistics as ``(field, count)`` rows."""
    return summary_wide(rows).unpivot([], list(SUMMARY_FIELDS), "field", "count")


def top_list(rows: DataFrame, key: str, k: int = 20, content_only: bool = False,
             prefixes=LEGACY_NAMESPACE_PREFIXES) -> DataFrame:
    """The first ``k`` keys by edit count descending, key ascending: ``(key, count)``.

    ``content_only`` drops titles with a listed namespace prefix before the
    limit.  Counting is a partial aggregate, so a hot key is combined
    map-side; the limit keeps k rows per task before the final merge.
    """
    if content_only:
        rows = rows.where(title_prefix_condition(key, prefixes))
    counts = rows.groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).cast("bigint").alias("count"))
    return counts.orderBy(F.col("count").desc(), F.col("key").asc()).limit(k)


def report_rows(rows: DataFrame, k: int = 20) -> DataFrame:
    """All five legacy reports as ``(report, position, key, count)``.

    Four top lists with positions 0..k-1 and the ``absolute`` report with
    the seven statistics at positions 0..6.
    """
    from pyspark.sql import Window

    parts = []
    for report, key, _ in TOP_REPORTS:
        top = top_list(rows, key, k, content_only=(report == "pages_content"))
        order = Window.orderBy(F.col("count").desc(), F.col("key").asc())
        parts.append(top.select(
            F.lit(report).alias("report"),
            (F.row_number().over(order) - 1).cast("int").alias("position"),
            F.col("key"), F.col("count"),
        ))
    stats = summary(rows)
    positions = F.create_map(*[x for i, f in enumerate(SUMMARY_FIELDS) for x in (F.lit(f), F.lit(i))])
    parts.append(stats.select(
        F.lit("absolute").alias("report"),
        positions[F.col("field")].cast("int").alias("position"),
        F.col("field").alias("key"),
        F.col("count"),
    ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
