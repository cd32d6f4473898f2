"""Legacy reports: literal decoding, cleaning, floor average and report files."""

from __future__ import annotations

import glob
import json

from pyspark.sql import functions as F

from feedlens.functions.legacy_literal import decode_legacy_line
from feedlens.operators import legacy as L
from feedlens.operators.filters import LEGACY_NAMESPACE_PREFIXES
from feedlens.plans.legacy_batch import legacy_batch
from feedlens.sources.text import read_tsv_view

# Archive lines made up for the tests.
BASE = "{u'title': u'P\\xe9', u'user': u'ed', u'bot': False, u'server_name': u'en.wikipedia.org', "


def line(rest: str) -> str:
    return BASE + rest + "}"


def test_decodes_python2_literals():
    row = decode_legacy_line(line("u'timestamp': 1447000000L, u'length': {u'old': 12L, u'new': None}"))
    assert row == (None, "Pé", "ed", False, False, "en.wikipedia.org", 1447000000, 12, 0)


def test_missing_minor_is_false_and_empty_length_is_minus_one():
    assert decode_legacy_line(line("u'timestamp': 5, u'length': None"))[7:] == (-1, -1)
    assert decode_legacy_line(line("u'timestamp': 5, u'length': {}"))[7:] == (-1, -1)
    assert decode_legacy_line(line("u'timestamp': 5, u'minor': True, u'length': None"))[4] is True


def test_unreadable_lines_are_rejected_with_a_reason():
    assert decode_legacy_line(line("u'timestamp': 5"))[0] == "missing field length"
    json_line = json.dumps({"title": "x", "user": "u", "bot": False, "server_name": "s", "timestamp": 1,
                            "length": None})
    assert decode_legacy_line(json_line)[0] is not None
    assert decode_legacy_line("")[0] == "empty line"
    assert decode_legacy_line(line("u'timestamp': 5, u'length': {u'ol")[:-10])[0] is not None
    assert decode_legacy_line("{u'title': u'it''s'}")[0] is not None


def test_long_suffix_inside_strings_is_kept():
    row = decode_legacy_line("{u'title': u'Route 12L', u'user': u'x', u'bot': False, u'server_name': u's', "
                             "u'timestamp': 3L, u'length': None}")
    assert row[1] == "Route 12L" and row[6] == 3


def rows_df(spark, rows):
    return spark.createDataFrame(rows, "edited_page string, editor string, bot boolean, minor boolean, "
                                       "server string, timestamp bigint, old_length bigint, new_length bigint")


def test_floor_average_and_origin_minimum(spark):
    rows = rows_df(spark, [
        ("a", "x", False, True, "en.wikipedia.org", 300, 10, 7),
        ("b", "y", False, False, "en.wikipedia.org", 100, 10, 6),
        ("c", "z", False, False, "en.wikipedia.org", 200, -1, -1),
        ("d", "w", True, False, "en.wikipedia.org", 50, 0, 100),
        ("e", "v", False, False, "de.wikimedia.org", 10, 0, 100),
    ])
    stats = {r["field"]: r["count"] for r in L.summary(L.clean(rows)).collect()}
    assert stats == {"all_edits": 3, "minor_edits": 1, "average_size": -4, "distinct_pages": 3,
                     "distinct_editors": 3, "distinct_servers": 1, "origin": 100}


def test_empty_input_gives_null_average_and_origin(spark):
    stats = {r["field"]: r["count"] for r in L.summary(rows_df(spark, [])).collect()}
    assert stats["all_edits"] == 0 and stats["average_size"] is None and stats["origin"] is None


def test_same_event_as_json_and_literal_gives_same_row(spark):
    event = {"title": "T", "user": "u", "bot": False, "server_name": "en.wikipedia.org", "timestamp": 9,
             "length": {"old": None, "new": 4}}
    literal = repr(event)
    from_literal = decode_legacy_line(literal)[1:]
    lines = spark.createDataFrame([(json.dumps(event),)], "value string")
    from_json = L.legacy_rows_from_json(lines).collect()[0]
    assert tuple(from_json) == from_literal


def test_prefix_list_keeps_its_order_and_duplicate():
    assert len(LEGACY_NAMESPACE_PREFIXES) == 32 and len(set(LEGACY_NAMESPACE_PREFIXES)) == 31
    assert LEGACY_NAMESPACE_PREFIXES[-1] == ":ויקיפדיה"


def test_content_top_list_drops_prefixes_before_the_limit(spark):
    rows = rows_df(spark, [("User:A", "x", False, False, "en.wikipedia.org", 1, 0, 1)] * 3
                   + [("Category:B", "x", False, False, "en.wikipedia.org", 1, 0, 1)] * 2
                   + [("C", "x", False, False, "en.wikipedia.org", 1, 0, 1)])
    top = [(r["key"], r["count"]) for r in L.top_list(rows, "edited_page", 2, content_only=True).collect()]
    assert top == [("Category:B", 2), ("C", 1)]


def test_report_files_round_trip(spark, scratch):
    title = 'Say "hi" — Ωmega'
    archive = spark.createDataFrame(
        [(i, "{u'title': %r, u'user': u'ed%d', u'bot': False, u'server_name': u'en.wikipedia.org', "
             "u'timestamp': %d, u'length': None}" % (title if i < 3 else f"P{i}", i, 100 + i))
         for i in range(6)],
        "line_no bigint, line string",
    )
    reports = legacy_batch(spark, archive, f"{scratch}/out")
    assert reports.where(F.col("report") == "absolute").count() == 7
    back = read_tsv_view(spark, f"{scratch}/out/report=pages", 2).collect()
    assert back[0]["key"] == title and back[0]["value"] == "3"
    assert len(back) == 2
    text = open(glob.glob(f"{scratch}/out/report=pages/part-*")[0], encoding="utf-8").read()
    assert text.splitlines()[0] == "page\tcount"
    headers = {"pages": "page", "pages_content": "page", "idioms": "server", "editors": "user", "absolute": "field"}
    for report, header in headers.items():
        lines = open(glob.glob(f"{scratch}/out/report={report}/part-*")[0], encoding="utf-8").read().splitlines()
        assert lines[0] == f"{header}\tcount"
        assert all(line.count("\t") >= 1 for line in lines)
    absolute = open(glob.glob(f"{scratch}/out/report=absolute/part-*")[0], encoding="utf-8").read().splitlines()
    assert [line.split("\t")[0] for line in absolute[1:]] == list(L.SUMMARY_FIELDS)
