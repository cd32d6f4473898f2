"""Queries without a SQL statement, checked against plain-Python brute force."""

from __future__ import annotations

import ast
import hashlib
import json
import re
from collections import Counter
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest

from feedlens.plans import jobs
from feedlens.plans import sql_statements as sql
from tests.conftest import duck_for

FOLDERS = ["sf0.001", "odd"]


def sizes(length: dict | None) -> dict[str, int]:
    """The sizes before and after an edit: both -1 when none is given, and 0 for a side that is None."""
    if not length:
        return dict.fromkeys(("old", "new"), -1)
    return {side: 0 if length[side] is None else length[side] for side in ("old", "new")}


def legacy_rows(folder: str) -> list[dict]:
    """Kept legacy rows, decoded line by line with the standard library."""
    rows = []
    for line_no, line in zip(*pq.read_table(f"{folder}/legacy_archive.parquet", columns=["line_no", "line"])
                             .to_pydict().values()):
        try:
            text = re.sub(r"(?<=\d)L(?=[,}\s])", "", line)
            d = ast.literal_eval(text)
            row = {"line_no": line_no, "page": d["title"], "editor": d["user"], "bot": bool(d["bot"]),
                   "minor": bool(d.get("minor", False)), "server": d["server_name"], "ts": d["timestamp"],
                   **sizes(d["length"])}
            if not all(isinstance(row[k], str) for k in ("page", "editor", "server")):
                continue
        except Exception:  # any unreadable line is rejected
            continue
        rows.append(row)
    return rows


def kept(rows):
    return [r for r in rows if r["server"].endswith("wikipedia.org") and not r["bot"]]


def summary(rows):
    sized = [r["new"] - r["old"] for r in rows if r["new"] != -1]
    return {
        "all_edits": len(rows),
        "minor_edits": sum(r["minor"] for r in rows),
        "average_size": (sum(sized) // len(sized)) if sized else None,
        "distinct_pages": len({r["page"] for r in rows}),
        "distinct_editors": len({r["editor"] for r in rows}),
        "distinct_servers": len({r["server"] for r in rows}),
        "origin": min((r["ts"] for r in rows), default=None),
    }


def top(rows, key, k=20, drop_prefixes=()):
    counts = Counter(r[key] for r in rows if not r[key].startswith(tuple(drop_prefixes)))
    return sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:k]


@pytest.mark.parametrize("name", FOLDERS)
def test_legacy_reports(spark, data_root, scratch, name):
    from feedlens.operators.filters import LEGACY_NAMESPACE_PREFIXES

    folder = f"{data_root}/{name}"
    rows = legacy_rows(folder)
    accepted = {r["line_no"] for r in rows}
    assert {r["line_no"] for r in jobs.project_legacy_edits(spark, folder).collect()} == accepted
    want = summary(kept(rows))
    assert {r["field"]: r["count"] for r in jobs.legacy_summary(spark, folder).collect()} == want
    assert tuple(jobs.legacy_edit_totals(spark, folder).collect()[0]) == (want["all_edits"], want["minor_edits"])
    assert jobs.legacy_average_size(spark, folder).collect()[0][0] == want["average_size"]
    assert jobs.observation_origin(spark, folder).collect()[0][0] == want["origin"]
    assert tuple(jobs.legacy_distinct_counts(spark, folder).collect()[0]) == (
        want["distinct_pages"], want["distinct_editors"], want["distinct_servers"])
    assert [tuple(r) for r in jobs.legacy_top_pages(spark, folder).collect()] == top(kept(rows), "page")
    assert [tuple(r) for r in jobs.legacy_top_content_pages(spark, folder).collect()] == top(
        kept(rows), "page", drop_prefixes=LEGACY_NAMESPACE_PREFIXES)
    assert [tuple(r) for r in jobs.legacy_top_languages(spark, folder).collect()] == top(kept(rows), "server")
    assert [tuple(r) for r in jobs.legacy_top_editors(spark, folder).collect()] == top(kept(rows), "editor")
    reports = jobs.legacy_batch(spark, folder, out_dir=f"{scratch}/out").collect()
    pages = sorted((r["position"], r["key"], r["count"]) for r in reports if r["report"] == "pages")
    assert [(k, c) for _, k, c in pages] == top(kept(rows), "page")
    from feedlens.sources.text import read_tsv_view

    back = [(r["key"], int(r["value"])) for r in read_tsv_view(spark, f"{scratch}/out/report=pages", 10).collect()]
    assert back == top(kept(rows), "page")[:10]


@pytest.mark.parametrize("name", FOLDERS)
def test_derived_statistics(spark, data_root, name):
    folder = f"{data_root}/{name}"
    con = duck_for(folder)
    m = dict(con.sql(sql.STORED_FINAL_METRICS).fetchall())
    origin = summary(kept(legacy_rows(folder)))["origin"]
    major = m["all_edits"] - m["minor_edits"]

    def half_up(num, den, places):
        if den == 0:
            return None
        q = abs(num) * 10 ** places * 2 + abs(den)
        mag = q // (2 * abs(den))
        return (1 if num * den >= 0 else -1) * mag / 10 ** places

    row = jobs.derived_statistics(spark, folder).collect()[0]
    assert row["major_edits"] == major
    assert row["major_percent"] == half_up(100 * major, m["all_edits"], 1)
    assert row["major_edits_per_editor"] == half_up(major, m["distinct_editors_count"], 2)
    assert row["average_size"] == half_up(m["sum_length"], m["all_edits"], 2)
    assert row["extra_idioms"] == m["distinct_idioms_count"] - 280
    want_date = datetime.fromtimestamp(origin, timezone.utc).date() if origin is not None else None
    assert row["origin_date"] == want_date


@pytest.mark.parametrize("name", FOLDERS)
def test_rejects_and_published_messages(spark, data_root, name):
    folder = f"{data_root}/{name}"
    con = duck_for(folder)
    invalid = set(con.sql(sql.FEED_PARSED + " SELECT topic, topic_partition, record_offset FROM ev WHERE NOT is_valid")
                  .fetchall())
    got = jobs.split_rejects(spark, folder).collect()
    assert {(r[0], r[1], r[2]) for r in got} == invalid
    assert all(r["reason"] for r in got)

    values = pq.read_table(f"{folder}/feed_records.parquet", columns=["value"]).column("value").to_pylist()
    want = {}
    for v in values:
        try:
            d = json.loads(v)
        except ValueError:
            continue
        if not isinstance(d, dict) or d.get("type") is None or d.get("timestamp") is None:
            continue
        uuid = d.get("uuid")
        key = uuid if isinstance(uuid, str) and uuid else hashlib.sha256(v.encode("utf-8")).hexdigest()
        want[key] = {**d, "uuid": key}
    published = {r["key"]: json.loads(r["value"]) for r in jobs.publish_changes(spark, folder).collect()}
    assert published == want
