"""Pages that the same people edit."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.operators.filters import site_condition

#: A task pairs about as many pages as one person with so many edited pages gives.
#: It keeps these pairs in memory, some hundred bytes each.  Larger tasks are fewer,
#: so people are sent to fewer of them.
BLOCK = 2500


def page_editors(edits: DataFrame) -> DataFrame:
    """``title, editor``: which people edited which content pages of site hosts, each pair once."""
    human = edits.where(~F.col("bot") & (F.col("namespace") == 0) & site_condition("server_name"))
    return human.select("title", "editor").distinct()


def related_pages(edited: DataFrame, size: int = 10, min_shared: int = 2) -> DataFrame:
    """The ``size`` pages most similar to each page: ``title, related_title, shared_editors, similarity``.

    ``edited`` holds each ``title`` and ``editor`` once.  The similarity of two
    pages is the number of people who edited both, divided by those who edited
    either; pairs need ``min_shared`` of them, two at least.

    All pages are cut into blocks, and each two blocks are compared by one task.
    It gets the people of their pages and makes, counts and filters the pairs
    itself, so that people are shuffled, once for each block that holds a page of
    theirs, and pairs are not.

    Each page has a busiest editor.  Where two pages have the same one, this
    person is added to their count and makes no pair of them: someone who edits
    a large part of all pages makes hardly any pairs.  Two such pages that share
    two people still meet through the other.
    """
    if min_shared < 2:
        raise ValueError("related pages must share at least two editors")
    # Numbers that follow the order of titles stand for them until the end.
    pages = edited.groupBy("title").agg(F.count("*").alias("people")).where(F.col("people") >= min_shared)
    pages = pages.repartitionByRange("title").sortWithinPartitions("title").withColumn("page", F.monotonically_increasing_id()).checkpoint(eager=True)
    known = edited.join(pages, "title").select("editor", "page", "people")
    # People are numbered too, the busiest last.
    busy = known.groupBy("editor").agg(F.count("*").alias("pages")).where("pages > 1")
    busy = busy.repartitionByRange("pages", "editor").sortWithinPartitions("pages", "editor").withColumn("person", F.monotonically_increasing_id()).checkpoint(eager=True)
    known = known.join(busy, "editor").select("person", "page", "people")
    known = known.withColumn("busiest", F.max("person").over(Window.partitionBy("page")))

    blocks = max(1, math.ceil(math.sqrt(busy.agg(F.sum(F.col("pages").cast("double") ** 2)).first()[0] or 0) / BLOCK))
    placed = known.withColumn("own", F.pmod(F.xxhash64("page"), F.lit(blocks)).cast("int"))
    others = F.collect_set("own").over(Window.partitionBy("person"))
    spread = placed.withColumn("others", others).select("person", "page", "people", "busiest", "own", F.explode("others").alias("other"))
    spread = spread.withColumn("task", F.least("own", "other") * blocks + F.greatest("own", "other"))
    spread = spread.repartition(blocks * (blocks + 1) // 2, "task")

    page, theirs = F.struct("page", "people", "busiest"), F.col("person") == F.col("busiest")
    first, second = F.col("own") <= F.col("other"), F.col("own") >= F.col("other")
    met = spread.groupBy("task", "person").agg(
        F.collect_list(F.when(first, page)).alias("a"), F.collect_list(F.when(second, page)).alias("b"), F.collect_list(F.when(second & ~theirs, page)).alias("rest")
    )
    met = met.select("task", "person", F.explode("a").alias("a"), "b", "rest")
    met = met.select("task", "a", F.explode(F.when(F.col("a.busiest") == F.col("person"), F.col("rest")).otherwise(F.col("b"))).alias("b"))
    within = F.col("task") % (blocks + 1) == 0  # a block with itself
    pairs = met.where(~within | F.expr("a.page < b.page")).groupBy("task", F.col("a.page").alias("x"), F.col("b.page").alias("y")).agg(
        F.count("*").alias("met"), F.max(F.expr("a.people + b.people")).alias("people"), F.max(F.expr("int(a.busiest = b.busiest)")).alias("added")
    )
    both = (
        pairs.select("x", "y", "people", (F.col("met") + F.col("added")).alias("shared_editors"))
        .where(F.col("shared_editors") >= min_shared)
        .select(F.inline(F.array(F.struct(F.col("x").alias("page"), F.col("y").alias("related")), F.struct(F.col("y").alias("page"), F.col("x").alias("related")))), "shared_editors", (F.col("shared_editors") / (F.col("people") - F.col("shared_editors"))).alias("similarity"))
    )
    place = F.row_number().over(Window.partitionBy("page").orderBy(F.desc("similarity"), "related"))
    best = both.withColumn("place", place).where(F.col("place") <= size)
    titles = pages.select("page", "title")
    return best.join(titles, "page").join(titles.toDF("related", "related_title"), "related").select("title", "related_title", "shared_editors", "similarity")


def suggest_pages(edited: DataFrame, related: DataFrame, size: int = 10) -> DataFrame:
    """Up to ``size`` pages for each person to edit next: ``editor, position, title, support, similarity``.

    Suggested are pages related to those that the person has edited.  ``support``
    is the number of such edited pages, ``similarity`` the greatest of theirs.
    """
    near = edited.join(related, "title").groupBy("editor", F.col("related_title").alias("title")).agg(
        F.count("*").alias("support"), F.max("similarity").alias("similarity")
    )
    new = near.join(edited, ["editor", "title"], "left_anti")
    place = F.row_number().over(Window.partitionBy("editor").orderBy(F.desc("support"), F.desc("similarity"), "title"))
    ranked = new.withColumn("position", (place - 1).cast("long")).where(F.col("position") < size)
    return ranked.select("editor", "position", "title", "support", "similarity")
