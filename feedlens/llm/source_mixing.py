"""Mixing sources to target weights by pivotal dependent rounding.

A source whose target is 1.4 times its size needs each document 1.4 times.
One copy of each is certain; the remaining 0.4 is a probability, and these
probabilities are rounded in pairs: words move at random from one document to
the other until one of the two is in or out for certain.  The total number of
words never changes, so only the very last document of a source, which is rounded
to the nearer side, can miss the target.  Groups of documents are rounded side by side, and what each group
leaves undecided is combined up a tree.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.storage import stored
from feedlens.llm.words import WORD

#: Documents rounded together in one group, on average, and groups combined at a time.
GROUP = 20_000
#: Share of a group's words that makes a document long.
LONG = 0.002
#: Sources are listed on the driver; more than these can't be.
MOST_SOURCES = 1_000_000


def source_targets(sizes: Sequence[int], weights: Sequence[float], most: float) -> list[float]:
    """Words for each source: the total by weight, none above ``most`` times its size."""
    targets = [0.0] * len(sizes)
    open_, left = set(range(len(sizes))), float(sum(sizes))
    while open_:
        share = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if share * weights[i] > most * sizes[i]}
        if not full:
            for i in open_:
                targets[i] = share * weights[i]
            break
        for i in full:
            targets[i] = most * sizes[i]
            left -= targets[i]
        open_ -= full
    return targets


def pivotal_round(sizes: np.ndarray, chances: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, int | None]:
    """Rounds chances to 0 or 1, keeping the sum of size times chance; at most one item stays open.

    Sizes come in descending order.  An item with more than ``LONG`` of all
    words is rounded at once, against all smaller ones together.
    """
    sizes, chances = sizes.astype(float), chances.copy()
    for k in np.flatnonzero(sizes > LONG * sizes.sum()).tolist():
        rest = (chances > 0) & (chances < 1) & (np.arange(len(sizes)) > k)
        if 0 < chances[k] < 1 and rest.any():
            taken = float(draws[k] < chances[k])
            moved = chances[rest] + (chances[k] - taken) * sizes[k] / sizes[rest].sum()
            if moved.min() > 0 and moved.max() < 1:
                chances[k], chances[rest] = taken, moved
    sizes, chances = sizes.tolist(), chances.tolist()
    held = None
    for k, draw in enumerate(draws.tolist()):
        if not 0 < chances[k] < 1:
            continue
        if held is None:
            held = k
            continue
        up = min((1 - chances[held]) * sizes[held], chances[k] * sizes[k])
        down = min((1 - chances[k]) * sizes[k], chances[held] * sizes[held])
        gain, loser = (held, k) if draw * (up + down) < down else (k, held)
        room, rest = (1 - chances[gain]) * sizes[gain], chances[loser] * sizes[loser]
        if room <= rest:
            chances[gain], chances[loser] = 1.0, (rest - room) / sizes[loser]
            held = loser
        else:
            chances[gain], chances[loser] = chances[gain] + rest / sizes[gain], 0.0
            held = gain
        if not 1e-12 < chances[held] < 1 - 1e-12:
            chances[held] = float(round(chances[held]))
            held = None
    return np.array(chances), held


def mix_sources(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: Sequence[float] = (5, 2, 1),
    most: float = 3.0,
    seed: int = 1,
) -> DataFrame:
    """How often the mix takes each document.

    Sources in code point order, null last, get ``weights`` in turn and share
    as many words as all documents have; none gets more than ``most`` times
    its size.  Returns ``doc_id, size, source_size, target, copies, taken``
    for each row, where ``taken`` is ``copies * size``.  Documents without
    words take no part (no copies).  The choice depends on the ids, sizes and
    ``seed`` only, so reruns agree.  Repeated rows are drawn one by one.
    Other columns of ``docs`` are ignored, whatever their names.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.col(doc_id).alias("doc"), F.col(source).cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    )
    rows = stored(rows, "sizes")
    sources = (
        rows.groupBy("source").agg(F.sum("size").alias("words"), F.count("*").alias("docs"))
        .orderBy(F.col("source").asc_nulls_last()).limit(MOST_SOURCES + 1).collect()
    )
    if len(sources) > MOST_SOURCES:
        raise ValueError(f"more than {MOST_SOURCES} sources")
    targets = source_targets([s.words for s in sources], [weights[i % len(weights)] for i in range(len(sources))], most)
    plan = spark.createDataFrame(
        [(s.source, i, s.words, t, t / s.words if s.words else 0.0, s.docs // GROUP + 1) for i, (s, t) in enumerate(zip(sources, targets))],
        "name string, number int, source_size long, target double, times double, groups long",
    )
    rows = rows.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("name"))).withColumn("key", F.xxhash64("doc", "size"))
    chance = F.when(F.col("size") > 0, F.col("times") - F.floor("times")).otherwise(0.0)
    start = rows.select("doc", "size", "number", "key", F.pmod("key", "groups").alias("group"), chance.alias("chance"))

    def rounded(level: int, last: bool):
        def round_group(group: tuple, items: pa.Table) -> pa.Table:
            items = items.take(pa.array(np.lexsort((items["key"].to_numpy(), -items["size"].to_numpy()))))
            random = np.random.default_rng([seed, level, group[0].as_py(), group[1].as_py()])
            chances, held = pivotal_round(items["size"].to_numpy(), items["chance"].to_numpy(), random.random(items.num_rows))
            if last and held is not None:
                chances[held] = float(chances[held] >= 0.5)
            return items.set_column(items.schema.get_field_index("chance"), "chance", pa.array(chances, pa.float64()))

        return round_group

    groups = max([s.docs // GROUP + 1 for s in sources], default=1)
    decided, level = [], 0
    while True:
        last = groups <= 1
        done = stored(start.groupBy("number", "group").applyInArrow(rounded(level, last), start.schema), "rounded")
        decided.append(done.where("chance in (0, 1)"))
        if last:
            break
        start = done.where("chance not in (0, 1)").withColumn("group", F.expr(f"group div {GROUP}"))
        groups, level = -(-groups // GROUP), level + 1
    result = decided[0]
    for more in decided[1:]:
        result = result.union(more)
    copies = (F.when(F.col("size") > 0, F.floor("times")).otherwise(0) + F.col("chance")).cast("int")
    return result.join(F.broadcast(plan), "number").select(
        F.col("doc").alias(doc_id), "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )
