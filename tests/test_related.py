"""Related pages and suggestions against a plain-Python version, with busy people."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import pytest

from feedlens.operators import related


def plain_related(pairs: set[tuple[str, str]], size: int) -> set[tuple]:
    editors = defaultdict(set)
    for title, editor in pairs:
        editors[title].add(editor)
    near = defaultdict(list)
    for a, b in combinations(sorted(editors), 2):
        shared = len(editors[a] & editors[b])
        if shared >= 2:
            similarity = shared / len(editors[a] | editors[b])
            near[a].append((-similarity, b.encode(), b, shared))
            near[b].append((-similarity, a.encode(), a, shared))
    return {(t, other, shared, -s) for t in near for s, _, other, shared in sorted(near[t])[:size]}


@pytest.fixture(scope="module")
def edited():
    """Made-up people and pages: one person edits every page, two more edit most of them."""
    choose = random.Random(4)
    pairs = {(f"page {p}", "busiest") for p in range(120)} | {(f"page {p}", f"busy {k}") for k in (1, 2) for p in range(k, 120, k + 1)}
    pairs |= {(f"page {int(120 * choose.random() ** 2)}", f"editor {choose.randrange(60)}") for _ in range(400)}
    return pairs | {("éa", "x"), ("éa", "y"), ("Zb", "x"), ("Zb", "y"), ("alone", "z")}


@pytest.mark.parametrize("block", [1000, 7])
def test_related_pages_equal_the_plain_version(spark, edited, monkeypatch, block):
    monkeypatch.setattr(related, "BLOCK", block)
    table = spark.createDataFrame(sorted(edited), "title string, editor string")
    got = related.related_pages(table, size=5)
    assert {tuple(r) for r in got.collect()} == plain_related(edited, 5)


def test_the_busiest_person_makes_no_pairs(spark, edited):
    """Everyone's pages together give far fewer pairs than the busiest person's alone would."""
    table = spark.createDataFrame([(f"page {p}", "busiest") for p in range(300)] + [(f"page {p}", f"e{p // 2}") for p in range(300)], "title string, editor string")
    got = related.related_pages(table).collect()
    assert len(got) == 300 and all(r.shared_editors == 2 and r.similarity == 1 for r in got)


def test_suggestions_are_new_to_the_person(spark, edited):
    table = spark.createDataFrame(sorted(edited), "title string, editor string")
    near = related.related_pages(table)
    links = defaultdict(list)
    for r in near.collect():
        links[r.title].append((r.related_title, r.similarity))
    want = set()
    for person in {e for _, e in edited}:
        own, found = {t for t, e in edited if e == person}, defaultdict(list)
        for title in own:
            for other, similarity in links[title]:
                if other not in own:
                    found[other].append(similarity)
        ranked = sorted(found, key=lambda t: (-len(found[t]), -max(found[t]), t.encode()))[:10]
        want |= {(person, k, t, len(found[t]), max(found[t])) for k, t in enumerate(ranked)}
    assert {tuple(r) for r in related.suggest_pages(table, near).collect()} == want


def test_few_or_no_pages(spark):
    table = spark.createDataFrame([("a", "x")], "title string, editor string")
    assert related.related_pages(table).count() == 0
    assert related.related_pages(table.limit(0)).count() == 0
    with pytest.raises(ValueError):
        related.related_pages(table, min_shared=1)


def shuffled_rows(plan) -> int:
    """Rows that a finished plan has sent from task to task."""
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return shuffled_rows(plan.executedPlan())
    if kind.endswith("QueryStageExec"):
        return shuffled_rows(plan.plan())
    written, below = plan.metrics().get("shuffleRecordsWritten"), plan.children()
    return (written.get().value() if written.isDefined() else 0) + sum(shuffled_rows(below.apply(k)) for k in range(below.size()))


def test_pairs_of_pages_are_not_shuffled(spark):
    """Each page has a person of its row and one of its column, so 31,200 pairs of pages share one of the first."""
    rows = [(f"page {r} {c}", e) for r in range(40) for c in range(40) for e in (f"row {r}", f"z column {c}")]
    rows += [(title, e) for title in ("left", "right") for e in ("x", "y")]
    got = related.related_pages(spark.createDataFrame(rows, "title string, editor string"))
    assert {tuple(r) for r in got.collect()} == {("left", "right", 2, 1.0), ("right", "left", 2, 1.0)}
    assert shuffled_rows(got._jdf.queryExecution().executedPlan()) < 20_000


def test_people_go_only_to_blocks_with_their_pages(spark, monkeypatch):
    """Pages are cut into sixteen blocks here, and nearly everybody has edited two pages."""
    monkeypatch.setattr(related, "BLOCK", 20)
    rows = [(f"page {p}", f"{e} {p // 2}") for p in range(2000) for e in ("x", "y")] + [(f"page {p}", "busy") for p in range(0, 600, 2)]
    got = related.related_pages(spark.createDataFrame(rows, "title string, editor string"))
    assert len(got.collect()) == 2000
    assert shuffled_rows(got._jdf.queryExecution().executedPlan()) < 50_000
