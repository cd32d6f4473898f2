"""Addresses against Python's own parser; all addresses and names here are made up for the test."""

from __future__ import annotations

import ipaddress
import json
import random

from pyspark.sql import functions as F

from feedlens.functions.addresses import hide_in_json, hide_in_text, is_address, pseudonym
from feedlens.plans.master import hide_addresses
from feedlens.plans.store import Store
from feedlens.sources.tables import read_table
from tests.helpers import bag

KEY = "made up"


def valid(text: str | None) -> bool:
    try:
        return text is not None and "%" not in text and bool(ipaddress.ip_address(text))
    except ValueError:
        return False


def test_addresses_are_those_that_parse(spark):
    choose = random.Random(5)
    parts = ["0", "1f", "2001", "dB8", "::", "::", ":", ":", ":", ":", "192.0.2.1", "255", "256", ".", "01", "g"]
    texts = ["".join(choose.choices(parts, k=choose.randrange(1, 17))) for _ in range(3000)]
    for groups in range(6, 10):
        texts += [":".join(["a"] * groups), ":".join(["a"] * groups) + "::", "::" + ":".join(["a"] * groups), ":".join(["a"] * (groups - 2)) + ":192.0.2.1"]
    texts += ["192.0.2.1", "192.0.2.1\n", "192.0.2.01", "1.2.3", "::", "fe80::1%eth0", "", "Anna", None]
    found = spark.createDataFrame([(t,) for t in texts], "text string").select("text", is_address(F.col("text")).alias("found")).collect()
    assert [r["text"] for r in found if r["found"] != valid(r["text"])] == []
    assert sum(r["found"] for r in found) > 50


def test_addresses_in_titles_and_json_are_hidden(spark):
    names = {a: n for a, n in spark.createDataFrame([("192.0.2.1",), ("2001:db8::1",)], "a string").select("a", pseudonym(F.col("a"), KEY)).collect()}
    v4, v6 = names["192.0.2.1"], names["2001:db8::1"]
    texts = {"192.0.2.1": v4, "2001:db8::1": v6, "User:192.0.2.1": f"User:{v4}", "Us:2001:db8::1": f"Us:{v6}", "User:Anna": "User:Anna", "see 192.0.2.1": "see 192.0.2.1", "": ""}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", hide_in_text(F.col("t"), KEY))
    assert dict(rows.collect()) == texts
    values = [
        ({"192.0.2.1": ["192.0.2.1", 'say "x\\":2001:db8::1', 1.5, {"a": "User:2001:db8::1"}]}, {"192.0.2.1": [v4, 'say "x\\":2001:db8::1'.replace("2001:db8::1", v6), 1.5, {"a": f"User:{v6}"}]}),
        ("192.0.2.1", v4), (["no : address", None, True], ["no : address", None, True]), ([], []),
    ]
    table = spark.createDataFrame([(k, json.dumps(before)) for k, (before, _) in enumerate(values)], "k int, j string")
    once = table.select("k", hide_in_json(F.col("j"), KEY).alias("j"))
    assert {k: json.loads(j) for k, j in once.collect()} == {k: after for k, (_, after) in enumerate(values)}
    assert bag(once.select("k", hide_in_json(F.col("j"), KEY)).collect()) == bag(once.collect())


def test_cleaned_masters_keep_their_counts(spark, data_root, scratch):
    edits, logs = (read_table(spark, f"{data_root}/odd", t).where("day % 9 = 0") for t in ("wiki_edits", "wiki_logs"))
    first, second = Store(f"{scratch}/1"), Store(f"{scratch}/2")
    found = hide_addresses(spark, edits, logs, first, KEY).collect()
    assert len(found) == edits.select("nonce").distinct().count() + logs.select("nonce").distinct().count()
    assert any(r["hidden"] for r in found) and not any(valid(r["editor"]) for r in found)
    cleaned = first.read_master(spark, "edits")
    sizes = [sorted(r[0] for r in e.dropDuplicates(["nonce"]).groupBy("editor").agg(F.count("*")).select("count(1)").collect()) for e in (edits, cleaned)]
    assert sizes[0] == sizes[1]
    again = hide_addresses(spark, cleaned, first.read_master(spark, "logs"), second, KEY).drop("hidden")
    assert bag(again.collect()) == bag(tuple(r)[:-1] for r in found)
