"""Text archives: change lines and legacy literal lines read from files."""

from __future__ import annotations

import json

from feedlens.operators import legacy as L
from feedlens.plans import master as M
from feedlens.plans.store import Store
from feedlens.sources.text import read_change_lines, read_legacy_archive
from tests.test_parsing import EDIT, LOG, NEW


def test_change_archive_imports_like_the_table(spark, scratch):
    path = f"{scratch}/archive.json"
    lines = [json.dumps(EDIT), json.dumps(NEW), json.dumps(LOG), json.dumps(EDIT), "{broken"]
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    store = Store(f"{scratch}/store")
    M.import_changes(spark, read_change_lines(spark, path), store)
    sizes = {r["table"]: r["rows"] for r in M.table_sizes(spark, store).collect()}
    assert sizes == {"changes": 3, "edits": 2, "logs": 1, "rejects": 1}


def test_legacy_archive_lines_keep_file_order(spark, scratch):
    # Archive lines made up for the test; the second line is cut off.
    lines = [
        "{u'title': u'B', u'user': u'x', u'bot': False, u'server_name': u'en.wikipedia.org', "
        "u'timestamp': 20L, u'length': {u'old': 1, u'new': 5}}",
        "{u'title': u'A', u'user'",
        "{u'title': u'C', u'user': u'y', u'bot': False, u'server_name': u'en.wikipedia.org', "
        "u'timestamp': 10, u'length': None, u'minor': True}",
    ]
    path = f"{scratch}/legacy.txt"
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    archive = read_legacy_archive(spark, path)
    ids = [r["line_no"] for r in archive.orderBy("line_no").collect()]
    assert len(ids) == 3 and ids == sorted(ids)
    accepted, rejected = L.legacy_rows(archive)
    assert sorted(r["edited_page"] for r in accepted.collect()) == ["B", "C"]
    assert rejected.count() == 1
    stats = {r["field"]: r["count"] for r in L.summary(L.clean(accepted)).collect()}
    assert stats["origin"] == 10 and stats["average_size"] == 4 and stats["minor_edits"] == 1
