"""Near-duplicate documents: an exact Jaccard join on word shingles.

A document is its set of distinct shingles.  Two documents are linked when
their sets' Jaccard similarity reaches the threshold, and get the same
component when links connect them.

Candidates come from prefix filters under several global orders of all
shingles.  If two sets are similar enough, their first few shingles have one
in common under *every* order.  The first order puts rare shingles first: its
prefixes are joined, with length and position filters.  The pairs must then
also share a prefix shingle under the other orders before their whole sets
are compared.

Groups of copies stay linear:

* equal sets are one node from the start;
* where many nodes share a shingle, they are first compared with one central
  node only, and what links to it is one component;
* after that, only nodes of different components are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.components import connected_components
from feedlens.llm.storage import discard, stored
from feedlens.llm.words import distinct, scramble, shingle_sets, text_batches

#: Shingles counted together before a task reports those it saw repeatedly.
COUNTED_TOGETHER = 4_000_000
#: Bound on the frequent shingles that every task is told about (12 bytes each).
MOST_FREQUENT = 1_500_000
#: Nodes with a common prefix shingle that are compared with each other at once.
FEW = 8
#: 64-bit words of the bitmap that finds documents by id (8 MB).  Its size is
#: fixed; when it fills up, more sets than needed are built, and none is missed.
BITMAP_WORDS = 1 << 20


def frequent_shingles(docs: DataFrame, text: str, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles, sorted, and the binary logarithms of their counts.

    They only shape the order of shingles; the join is exact under any order.
    """

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def report(parts: list[np.ndarray]) -> pa.RecordBatch:
            found = np.sort(np.concatenate(parts))
            starts = np.flatnonzero(np.r_[True, found[1:] != found[:-1]])
            counts = np.diff(np.r_[starts, len(found)])
            again = counts > 1
            return pa.RecordBatch.from_arrays(
                [pa.array(found[starts[again]].view(np.int64)), pa.array(counts[again])], ["shingle", "n"]
            )

        parts, held = [], 0
        for _, texts in text_batches(batches, text):
            parts.append(shingle_sets(texts, width)[0])
            held += len(parts[-1])
            if held >= COUNTED_TOGETHER:
                yield report(parts)
                parts, held = [], 0
        if held:
            yield report(parts)

    rows = (
        docs.select(text)
        .mapInArrow(repeated, "shingle long, n long")
        .groupBy("shingle")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "shingle")
        .limit(MOST_FREQUENT)
        .select("shingle", F.floor(F.log2("n")).cast("long").alias("level"))
        .toArrow()
    )
    shingles = rows["shingle"].to_numpy().view(np.uint64)
    levels = rows["level"].to_numpy().astype(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], levels[order]


def in_order(shingles: np.ndarray, frequent: tuple[np.ndarray, np.ndarray], seed: int) -> np.ndarray:
    """Each shingle's place in global order ``seed``: rare before frequent, then by a hash of 58 bits.

    The place also stands for the shingle itself.
    """
    known, levels = frequent
    places = scramble(shingles, seed) >> np.uint64(6)
    if len(known):
        maybe = np.zeros(1 << 20, dtype=bool)
        low = np.uint64(len(maybe) - 1)
        maybe[known & low] = True
        here = np.flatnonzero(maybe[shingles & low])
        at = np.minimum(np.searchsorted(known, shingles[here]), len(known) - 1)
        found = known[at] == shingles[here]
        places[here[found]] |= levels[at[found]] << np.uint64(58)
    return places


def fingerprints(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A hash of each text's set of values; 0 for an empty set."""
    ends = np.cumsum(sizes)
    sums = np.r_[np.uint64(0), np.cumsum(scramble(values, 5), dtype=np.uint64)]
    more = np.r_[np.uint64(0), np.cumsum(scramble(values, 6), dtype=np.uint64)]
    one, two = sums[ends] - sums[ends - sizes], more[ends] - more[ends - sizes]
    return np.where(sizes > 0, scramble(one + scramble(two, 4), 3), np.uint64(0)).view(np.int64)


def id_bitmap(ids: DataFrame) -> np.ndarray:
    """``BITMAP_WORDS`` words with a bit set for each id's hash."""
    rows = (
        ids.select(F.xxhash64(ids.columns[0]).alias("key"))
        .selectExpr(f"shiftrightunsigned(key, 6) % {BITMAP_WORDS} as word", "shiftleft(1L, cast(key & 63 as int)) as bit")
        .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    )
    words = np.zeros(BITMAP_WORDS, dtype=np.uint64)
    words[rows["word"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return words


def in_bitmap(keys: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Which hashes have their bit set."""
    keys = keys.view(np.uint64)
    return (words[(keys >> np.uint64(6)) % np.uint64(len(words))] >> (keys & np.uint64(63)) & np.uint64(1)).astype(bool)


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)].astype(np.int32)), pa.array(values.view(np.int64)))


def _heads(values: np.ndarray, sizes: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """The first ``lengths`` values of each text."""
    starts, total = np.cumsum(sizes) - sizes, np.cumsum(lengths)
    at = np.arange(lengths.sum()) + np.repeat(starts - (total - lengths), lengths)
    return _lists(values[at], lengths)


def jaccard_components(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 4, percent: int = 85, orders: int = 3
) -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id that links reach, the document's own
    included.  Documents link when ``100 * intersection >= percent * union``.

    * A null or empty text, or one of white space, has no shingles, links
      with nothing and keeps its own id as component.
    * A text shorter than ``width`` words is one shingle.
    * Rows with a null id take part; the component is the smallest id that
      is not null.  Repeated rows are returned as often as they occur.
    * Other columns of ``docs`` are ignored, whatever their names.
    """
    docs = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs, "text", width))

    def prefix_lengths(sizes: np.ndarray) -> np.ndarray:
        return np.where(sizes > 0, sizes + percent * -sizes // 100 + 1, 0)

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        told = set()
        for batch, texts in text_batches(batches, "text"):
            runs, sizes = shingle_sets(texts, width)
            places, sizes = distinct(in_order(runs, frequent.value, 1), sizes)
            nodes = fingerprints(places, sizes)
            new = np.zeros(len(nodes), dtype=bool)
            for i, node in enumerate(nodes.tolist()):
                if node not in told:
                    told.add(node)
                    new[i] = True
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(nodes), pa.array(sizes.astype(np.int32)),
                 _heads(places, sizes, prefix_lengths(sizes) * new)],
                ["doc", "node", "size", "prefix"],
            )

    id_type = docs.schema["doc"].dataType.simpleString()
    profiles = stored(docs.mapInArrow(profile, f"doc {id_type}, node long, size int, prefix array<long>"), "profiles")

    postings = profiles.select("node", "size", F.posexplode("prefix").alias("place", "shingle"))
    shared = postings.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    postings = stored(postings.join(shared, "shingle").distinct(), "postings")
    few, many = postings.where(F.col("holders") <= FEW), postings.where(F.col("holders") > FEW)

    nodes = profiles.where("size > 0").groupBy("node").agg(F.min("doc").alias("doc"))

    def with_lists(pairs: DataFrame, columns: list[str], lists: Callable[..., list[pa.Array]], item: str) -> DataFrame:
        """The pairs with ``columns`` for both nodes, made by ``lists`` from one document of each node.

        The documents are found by a bitmap of their ids' hashes, so that no
        text is shuffled; a few other documents may come along.
        """
        ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        bitmap = docs.sparkSession.sparkContext.broadcast(id_bitmap(nodes.join(ends, "node").select("doc")))

        def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                wanted = in_bitmap(batch.column(0).to_numpy(), bitmap.value)
                for _, texts in text_batches(iter([batch.filter(pa.array(wanted))]), "text"):
                    runs, counts = shingle_sets(texts, width)
                    places, sizes = distinct(in_order(runs, frequent.value, 1), counts)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(fingerprints(places, sizes)), *lists(runs, counts, places, sizes)], ["node", *columns]
                    )

        schema = ", ".join(["node long", *(f"{c} array<{item}>" for c in columns)])
        found = docs.select(F.xxhash64("doc").alias("key"), "text").mapInArrow(made, schema)
        found = found.groupBy("node").agg(*(F.first(c).alias(c) for c in columns))  # ids and texts can repeat
        a, b = (found.toDF(*(f"{end}_{c}" for c in found.columns)) for end in "ab")
        return pairs.join(a, F.col("a") == F.col("a_node")).join(b, F.col("b") == F.col("b_node"))

    def other_prefixes(runs: np.ndarray, counts: np.ndarray, places: np.ndarray, sizes: np.ndarray) -> list[pa.Array]:
        return [
            _heads(*distinct(in_order(runs, frequent.value, seed), counts), prefix_lengths(sizes)).cast(pa.list_(pa.int32()), safe=False)
            for seed in range(2, orders + 1)
        ]

    def whole_sets(runs: np.ndarray, counts: np.ndarray, places: np.ndarray, sizes: np.ndarray) -> list[pa.Array]:
        return [_lists(places, sizes)]

    def possible(a: str, b: str) -> Column:
        """Length and position filter: what is left of either set from the shared shingle on can be enough."""
        left = F.least(F.expr(f"{a}.size - {a}.place"), F.expr(f"{b}.size - {b}.place"))
        return F.expr(f"{a}.node <> {b}.node") & (left * (100 + percent) >= F.expr(f"{a}.size + {b}.size") * percent)

    def pairs_of(joined: DataFrame) -> DataFrame:
        return joined.select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b")).distinct()

    def linked(pairs: DataFrame) -> DataFrame:
        """The pairs that share a prefix under every other order too, and are similar enough."""
        names = [f"order_{seed}" for seed in range(2, orders + 1)]
        pairs = stored(pairs, "pairs")
        both = with_lists(pairs, names, other_prefixes, "int")
        for name in names:
            both = both.where(F.arrays_overlap(f"a_{name}", f"b_{name}"))
        near = stored(both.select("a", "b").distinct(), "pairs")
        discard(pairs)
        both = with_lists(near, ["shingles"], whole_sets, "long")
        common = F.size(F.array_intersect("a_shingles", "b_shingles"))
        union = F.size("a_shingles") + F.size("b_shingles") - common
        return both.where(common * 100 >= union * percent).select("a", "b").distinct()

    every = few.alias("a").join(few.alias("b"), "shingle").where("a.node < b.node").where(possible("a", "b"))
    centre = many.groupBy("shingle").agg(F.min(F.struct("place", "node", "size")).alias("b")).select("shingle", "b.*")
    central = many.alias("a").join(centre.alias("b"), "shingle").where(possible("a", "b"))
    links = stored(linked(pairs_of(every).union(pairs_of(central)).distinct()), "links")
    roots = connected_components(links, "a", "b")

    placed = many.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    main = placed.groupBy("shingle").agg(
        F.min(F.struct("place", "node", "root")).alias("m"), F.min("root").alias("low"), F.max("root").alias("high")
    ).where("low <> high").select("shingle", F.col("m.root").alias("main"))
    placed = stored(placed.join(main, "shingle"), "placed")
    rest = (
        placed.where("root <> main").alias("a")
        .join(placed.alias("b"), "shingle")
        .where("a.root <> b.root and (b.root = b.main or a.node < b.node)")
        .where(possible("a", "b"))
    )
    late = stored(linked(pairs_of(rest)), "links")
    if not late.isEmpty():
        roots = connected_components(links.union(late), "a", "b")

    nodes = nodes.join(roots, "node", "left").select("node", "doc", F.coalesce("root", "node").alias("root"))
    smallest = nodes.groupBy("root").agg(F.min("doc").alias("component_id"))
    named = nodes.join(smallest, "root").select("node", "component_id")
    return profiles.join(named, "node", "left").select(
        F.col("doc").alias(doc_id),
        F.col("size").cast("long").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc")).alias("component_id"),
    )
