"""The prefix trie of many conversations, with totals for every subtree.

A node is a distinct sequence of first turns; conversations that start with it
are its members.  A node's key is a 127-bit polynomial hash of its turns'
SHA-256 digests, so keys of long conversations can be worked out in pieces.

Subtree totals go up the trie by time-forward processing.  Nodes are sorted by
falling depth, and each sends its total forward to its parent through a
priority queue that spills to disk.  Tasks do so for whole subtrees with few
members, then one task does it for the few nodes above them.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.storage import stored

PRIME = 2**127 - 1
BASE = 0x1E3779B97F4A7C15F39CC0605CEDC834
#: A node that more than one in so many conversations start with belongs to the last task.
SUBTREES = 1000
#: Totals on their way up that a queue holds in memory.
IN_MEMORY = 500_000


def _key(value: int) -> bytes:
    return value.to_bytes(16, "big")


class SpillingQueue:
    """A priority queue of tuples; what exceeds ``in_memory`` goes to temporary files in sorted runs.

    The files have no name and vanish with the task, as Spark's own spills do.
    """

    def __init__(self, in_memory: int = IN_MEMORY):
        self.in_memory, self.held, self.runs = in_memory, [], []

    def push(self, item: tuple) -> None:
        heapq.heappush(self.held, item)
        if len(self.held) > self.in_memory:
            file = tempfile.TemporaryFile()
            for one in sorted(self.held):
                pickle.dump(one, file)
            pickle.dump(None, file)
            file.seek(0)
            heapq.heappush(self.runs, (pickle.load(file), len(self.runs), file))
            self.held = []

    def pop_below(self, limit: tuple) -> Iterator[tuple]:
        """Removes and yields all items smaller than ``limit``, in no order between memory and files."""
        while self.held and self.held[0] < limit:
            yield heapq.heappop(self.held)
        while self.runs and self.runs[0][0] < limit:
            item, number, file = heapq.heappop(self.runs)
            yield item
            if (after := pickle.load(file)) is not None:
                heapq.heappush(self.runs, (after, number, file))
            else:
                file.close()


def _pass_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the totals of all nodes below to each node; the nodes come by falling depth, then key."""
    waiting = SpillingQueue()
    for batch in batches:
        rows, leaves, saved = batch.to_pydict(), [], []
        for depth, key, parent, own_leaves, own_saved in zip(*(rows[c] for c in ("depth", "key", "parent", "n_leaves", "saved"))):
            # What waits for parents that are not in this task comes earlier in the order; it is dropped here.
            for _, to, more_leaves, more_saved in waiting.pop_below((-depth, key + b"\0")):
                if to == key:
                    own_leaves, own_saved = own_leaves + more_leaves, own_saved + more_saved
            waiting.push((1 - depth, parent, own_leaves, own_saved))
            leaves.append(own_leaves)
            saved.append(own_saved)
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("depth", "key", "parent")), pa.array(leaves, pa.int64()), pa.array(saved, pa.int64())], _TOTALS.names)


_TOTALS = pa.schema([("depth", pa.int64()), ("key", pa.binary()), ("parent", pa.binary()), ("n_leaves", pa.int64()), ("saved", pa.int64())])


def _prefixes(turns: DataFrame) -> DataFrame:
    """``conv, depth, key, parent, n_bytes``: the node that each turn leads to.

    Turns are dealt out in the order of conversations, so that a long one can
    lie in several tasks.  Each task starts anew at its first turn; what came
    before it, one row for each task, is added afterwards.
    """
    order = ["conv", F.asc_nulls_first("turn"), "role", "start", "digest"]

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, now, depth, key = TaskContext.get().partitionId(), None, 0, 0
        for batch in batches:
            rows = []
            for conv, digest in zip(batch.column("conv").to_pylist(), batch.column("digest").to_pylist()):
                if conv != now:
                    now, depth, key = conv, 0, 0
                before, depth, key = key, depth + 1, (key * BASE + int.from_bytes(digest[:16], "big")) % PRIME
                rows.append((part, depth, _key(key), _key(before)))
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column("conv"), *map(pa.array, zip(*rows)), batch.column("n_bytes")], ["conv", "part", "depth", "key", "parent", "n_bytes"])

    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_turns = turns.repartitionByRange(parts, *order).sortWithinPartitions(*order).select("conv", "digest", "n_bytes")
    chained = stored(sorted_turns.mapInArrow(chain, "conv long, part long, depth long, key binary, parent binary, n_bytes long"), "prefixes")
    ends = chained.groupBy("part").agg(F.min("conv").alias("first"), F.max(F.struct("conv", "depth", "key")).alias("last")).orderBy("part").collect()
    open_, depth, key, before = None, 0, 0, {}
    for end in ends:
        last = end["last"]
        if end["first"] == open_:
            before[end["part"]] = open_, depth, key
        if last["conv"] != open_:
            open_, depth, key = last["conv"], 0, 0
        depth, key = depth + last["depth"], (key * pow(BASE, last["depth"], PRIME) + int.from_bytes(last["key"], "big")) % PRIME

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv, part, at, own, parent in zip(*(batch.column(c).to_pylist() for c in ("conv", "part", "depth", "key", "parent"))):
                begun, deep, first = before.get(part, (None, 0, 0))
                if conv == begun:
                    own = _key((first * pow(BASE, at, PRIME) + int.from_bytes(own, "big")) % PRIME)
                    parent = _key((first * pow(BASE, at - 1, PRIME) + int.from_bytes(parent, "big")) % PRIME)
                    at += deep
                rows.append((at, own, parent))
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column("conv"), *map(pa.array, zip(*rows)), batch.column("n_bytes")], ["conv", "depth", "key", "parent", "n_bytes"])

    return chained.mapInArrow(join, "conv long, depth long, key binary, parent binary, n_bytes long")


def _end_digests(ends: DataFrame) -> DataFrame:
    """``depth, key, ends_sha256`` of the conversations that end at each node: their ids, ascending and comma-joined.

    One digest has to read its ids one after the other.  They come to it as
    texts of up to 8,192 ids, and none is kept.
    """
    blocks = ends.groupBy("depth", "key", F.shiftright("conv", 13).alias("block")).agg(
        F.array_join(F.sort_array(F.collect_list("conv")).cast("array<string>"), ",").alias("ids")
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, total = None, hashlib.sha256()
        for batch in batches:
            done = []
            for *node, ids in zip(*(batch.column(c).to_pylist() for c in ("depth", "key", "ids"))):
                if node != now:
                    done += [(*now, total.hexdigest())] if now else []
                    now, total = node, hashlib.sha256(ids.encode())
                else:
                    total.update(b"," + ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*done))], ["depth", "key", "ends_sha256"])
        if now:
            yield pa.RecordBatch.from_arrays([*map(pa.array, zip((*now, total.hexdigest())))], ["depth", "key", "ends_sha256"])

    return blocks.repartition("depth", "key").sortWithinPartitions("depth", "key", "block").mapInArrow(digest, "depth long, key binary, ends_sha256 string")


def prefix_trie(
    conversations: DataFrame, also: DataFrame | None = None, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row for each distinct sequence of first turns, from the empty one (the root).

    ``conv_id, depth``
        The smallest member and the number of turns: together they name the node.
    ``parent_conv_id``
        The same of the node with one turn less; null for the root.
    ``n_convs, n_children, n_leaves``
        Members, children, and childless nodes in the subtree, itself included.
    ``saved_tokens``
        UTF-8 bytes of text that a cache of prefixes saves in the subtree:
        each node's last text counts for all members but one.
    ``ends_sha256``
        Digest of the ids of the members without further turns.

    Turns are ordered by ``turn``, nulls first, then by role and text; rows that
    repeat are turns of their own.  A null role or text counts as empty.  Rows
    without a conversation id are left out.  ``also`` may list further
    conversations, which may have no turn at all.  Other columns are ignored.
    Without any conversation there is no root.
    """
    empty = F.lit("")
    said_by, said = F.coalesce(F.col(role).cast("string"), empty), F.coalesce(F.col(text), empty)
    turns = conversations.where(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).cast("long").alias("conv"), F.col(turn).alias("turn"), said_by.alias("role"), F.substring(said, 1, 40).alias("start"),
        F.unhex(F.sha2(F.concat(F.length(said_by).cast("string"), F.lit(":"), said_by, said), 256)).alias("digest"),
        F.octet_length(said).cast("long").alias("n_bytes"),
    )
    prefixes = stored(_prefixes(turns), "prefixes")
    convs = prefixes.select("conv")
    if also is not None:
        convs = convs.union(also.where(F.col(conv_id).isNotNull()).select(F.col(conv_id).cast("long")))
    root = F.lit(_key(0))
    roots = convs.distinct().select("conv", F.lit(0).cast("long").alias("depth"), root.alias("key"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("n_bytes"))
    rows = stored(prefixes.unionByName(roots), "prefixes")
    nodes = stored(rows.groupBy("depth", "key").agg(
        F.count("*").alias("n_convs"), F.min("conv").alias("conv_id"), F.first("parent").alias("parent"), F.first("n_bytes").alias("n_bytes")
    ), "nodes")
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("key")).agg(
        F.count("*").alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("tails")
    )
    # Where one conversation goes on alone, all nodes have one leaf below them and save nothing.
    shared = stored(nodes.where("n_convs > 1").join(children, ["depth", "key"], "left").select(
        "depth", "key", "parent", "n_convs", "conv_id", F.when(F.col("n_children").isNull(), F.lit(1)).otherwise(F.col("tails")).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved"),
    ), "nodes")
    total = nodes.where("depth = 0").agg(F.max("n_convs")).first()[0] or 0
    few = F.col("n_convs") <= max(total // SUBTREES, 1)
    tops = rows.join(shared.where(few).select("depth", "key"), ["depth", "key"]).groupBy("conv").agg(F.min_by("key", "depth").alias("top"))
    columns = ["depth", "key", "parent", "n_leaves", "saved"]
    schema = "depth long, key binary, parent binary, n_leaves long, saved long"
    order = [F.desc("depth"), F.asc("key")]
    below = shared.where(few).join(tops.withColumnRenamed("conv", "conv_id"), "conv_id").repartition("top").sortWithinPartitions(*order).select(*columns)
    below = stored(below.mapInArrow(_pass_up, schema), "subtrees")
    above = shared.where(~few)
    arrived = below.groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("key")).agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved"))
    arrived = arrived.join(above.select("depth", "key"), ["depth", "key"], "left_semi")
    above = above.select(*columns).unionByName(arrived.withColumn("parent", F.lit(None).cast("binary"))).groupBy("depth", "key").agg(
        F.max("parent").alias("parent"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved")
    )
    above = above.coalesce(1).sortWithinPartitions(*order).select(*columns).mapInArrow(_pass_up, schema)
    totals = below.unionByName(above).drop("parent")
    last = rows.groupBy("conv").agg(F.max(F.struct("depth", "key")).alias("end")).select("conv", "end.*")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(parents, ["depth", "parent"], "left")
        .join(children.drop("tails"), ["depth", "key"], "left").join(totals, ["depth", "key"], "left").join(_end_digests(last), ["depth", "key"], "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
            F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"), F.coalesce("saved", F.lit(0)).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
