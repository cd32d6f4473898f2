"""Parsing change lines: identity, leniency, rejects and any-valued fields."""

from __future__ import annotations

import hashlib
import json

from feedlens.functions.changes import identify_changes, parse_changes
from feedlens.operators import projections as P
from feedlens.streaming.publish import keyed_messages
from tests.helpers import bag

# Change lines made up for the tests.
EDIT = {"uuid": "u-1", "id": 1, "type": "edit", "timestamp": 1704067207, "namespace": 0, "title": "Page 1",
        "user": "editor_1", "bot": False, "minor": True, "patrolled": True, "comment": "trim",
        "length": {"old": 120, "new": 100}, "revision": {"old": 10, "new": 11},
        "server_url": "https://en.wikipedia.org", "server_name": "en.wikipedia.org",
        "server_script_path": "/w", "wiki": "enwiki"}
NEW = {"id": 2, "type": "new", "timestamp": 1704070800, "namespace": 1, "title": "Talk:Page 2",
       "user": "editor_7", "bot": True, "minor": False, "comment": "", "length": {"old": None, "new": 50},
       "revision": {"old": None, "new": 12}, "server_url": "https://de.wikipedia.org",
       "server_name": "de.wikipedia.org", "server_script_path": "/w", "wiki": "dewiki"}
LOG = {"uuid": "u-3", "id": None, "type": "log", "timestamp": 1704070801, "namespace": 2,
       "title": "User:editor_3", "user": "editor_3", "bot": False, "comment": "", "log_id": 9,
       "log_type": "newusers", "log_action": "create", "log_params": {"userid": 3},
       "log_action_comment": "created", "server_url": "https://en.wikipedia.org",
       "server_name": "en.wikipedia.org", "server_script_path": "/w", "wiki": "enwiki"}


def sha(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def lines_df(spark, lines):
    return spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "record_offset bigint, value string")


def parsed(spark, lines):
    return parse_changes(lines_df(spark, lines), "value", keep=("record_offset",))


def test_nonce_is_uuid_or_line_hash(spark):
    no_uuid = json.dumps(NEW)
    empty_uuid = json.dumps({**NEW, "uuid": ""})
    numeric_uuid = json.dumps({**NEW, "uuid": 7})
    broken = json.dumps(EDIT)[:40]
    rows = parsed(spark, [json.dumps(EDIT), no_uuid, empty_uuid, numeric_uuid, broken]).orderBy("record_offset")
    got = [r["nonce"] for r in rows.collect()]
    assert got == ["u-1", sha(no_uuid), sha(empty_uuid), sha(numeric_uuid), sha(broken)]


def test_quoted_numbers_and_booleans_count_as_values(spark):
    line = json.dumps({**EDIT, "namespace": "0", "timestamp": "1704067207", "minor": "true"})
    row = P.project_edits(parsed(spark, [line])).collect()[0]
    assert (row["namespace"], row["minor"], row["hour"], row["day"]) == (0, True, 0, 1)


def test_event_time_parts_are_utc(spark):
    row = P.project_changes(parsed(spark, [json.dumps(NEW)])).collect()[0]
    assert (row["year"], row["month"], row["day"], row["hour"]) == (2024, 1, 1, 1)


def test_edit_rows_keep_null_sides_and_absent_patrolled(spark):
    row = P.project_edits(parsed(spark, [json.dumps(NEW)])).collect()[0]
    assert row["length_old"] is None and row["length_new"] == 50
    assert row["patrolled"] is None
    assert row["editor"] == "editor_7"


def test_rejects_carry_a_reason_and_valid_rows_pass(spark):
    no_title = dict(EDIT)
    del no_title["title"]
    lines = [json.dumps(EDIT), json.dumps(no_title), "not json", "[1, 2]", json.dumps({"type": "edit"}),
             json.dumps({**LOG, "log_id": None}), json.dumps({"type": "categorize", "timestamp": 5})]
    valid, rejected = P.split_rejects(parsed(spark, lines))
    reasons = {r["record_offset"]: r["reason"] for r in rejected.collect()}
    assert set(reasons) == {1, 2, 3, 4, 5}
    assert "title" in reasons[1] and "log_id" in reasons[5]
    assert all(reasons.values())
    assert sorted(r["record_offset"] for r in valid.collect()) == [0, 6]


def test_log_params_keep_any_json_value(spark):
    variants = [{"a": [1, "x"]}, [], "duration=19 days", None]
    lines = [json.dumps({**LOG, "uuid": f"l{i}", "log_params": v}) for i, v in enumerate(variants)]
    absent = dict(LOG, uuid="l-absent")
    del absent["log_params"]
    lines.append(json.dumps(absent))
    rows = {r["nonce"]: r["log_params"] for r in P.project_logs(parsed(spark, lines)).collect()}
    assert json.loads(rows["l0"]) == {"a": [1, "x"]}
    assert rows["l1"] == "[]"
    assert rows["l2"] == '"duration=19 days"'
    assert rows["l3"] == "null"
    assert rows["l-absent"] is None


def test_copies_of_an_event_are_one_row(spark):
    line = json.dumps(EDIT)
    rows = P.project_changes(parsed(spark, [line, line, json.dumps(NEW), json.dumps(NEW)]))
    assert rows.count() == 2


def test_published_messages_carry_the_nonce_as_uuid(spark):
    lines = [json.dumps(EDIT), json.dumps(NEW), json.dumps({**NEW, "uuid": ""}), "broken {"]
    out = {r["key"]: json.loads(r["value"]) for r in keyed_messages(parsed(spark, lines)).collect()}
    assert len(out) == 3
    for key, value in out.items():
        assert value["uuid"] == key
        assert value["type"] in ("edit", "new")
    assert out["u-1"] == EDIT


def test_reject_summary_counts_each_rejected_record(spark):
    from datetime import datetime

    no_title = dict(EDIT)
    del no_title["title"]
    lines = [json.dumps(EDIT), json.dumps(no_title), json.dumps(no_title), "cut {", "cut {"]
    times = [datetime(2026, 3, 1, 10, m) for m in (0, 1, 2, 3, 59)]
    df = spark.createDataFrame(list(zip(range(5), lines, times)), "record_offset bigint, value string, arrival_ts timestamp")
    _, rejected = P.split_rejects(parse_changes(df, "value", keep=("record_offset", "arrival_ts")))
    got = {(r["reason"], r["records"]) for r in P.reject_summary(rejected).collect()}
    brute = {}
    for r in rejected.collect():
        brute[r["reason"]] = brute.get(r["reason"], 0) + 1
    assert got == set(brute.items())
    assert sum(n for _, n in got) == 4


def test_only_one_whole_object_with_a_usable_time_is_an_event(spark):
    """Lines made up for the test: the same event with something wrong around it."""
    good = '{"type":"edit","timestamp":1774000000,"minor":"true"}'
    lines = [good, good + " trailing", good + good, good + "}", good.replace('"', "'"),
             '{"type":"edit","timestamp":1774000000000000}', '{"type":"edit","timestamp":1774000000,"minor":1}']
    rows = parse_changes(spark.createDataFrame([(x,) for x in lines], "value string")).select("line", "is_event", "minor").collect()
    found = {r["line"]: (r["is_event"], r["minor"]) for r in rows}
    assert [found[x][0] for x in lines] == [True, False, False, False, False, False, True]
    assert found[lines[0]][1] is True and found[lines[6]][1] is None


def test_publishing_reads_few_fields_and_sorts_lines_once(spark):
    """The identity of a line is the same as from all its fields, and copies are found with one sort."""
    lines = ['{"type": "edit", "timestamp": 1772000000, "uuid": "u1"}', '{"type": "edit", "timestamp": "1772000000", "uuid": 5}', '{"type": "log", "timestamp": 1e99}', '{"uuid": ""}', "[1]", '{"uuid": "u2"} x', "", None]
    table = spark.createDataFrame([(x,) for x in lines * 2], "value string")
    found = identify_changes(table)
    assert bag(found.collect()) == bag(parse_changes(table).select("line", "nonce", "is_event").collect())
    plan = keyed_messages(found)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1 and "log_params" not in plan
