"""Exact duplicates by an extendible-hash index of the texts.

A text belongs to the bucket that the first bits of its 64-bit hash name.  The
directory of buckets doubles wherever a bucket would hold too many texts: each
has as many bits as it needs.  Every row is sent to the task that owns its
bucket.  There, texts with equal hashes are chained and told apart by comparing
all their bytes, and the finished buckets are stored for all tasks to look up.

Copies of very frequent texts are first combined where they lie, so that no
task gets them all.
"""

from __future__ import annotations

import string

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.storage import stored

#: Texts in a bucket before it splits.
BUCKET_TEXTS = 1000
#: The directory is kept by cells of so many bits, each with the depth of its buckets.
CELL_BITS = 14
#: A cell with so many times its share of the rows holds a very frequent text.
FREQUENT = 4


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, every other character as it is."""
    other = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(other)


def bucket_depths(texts: np.ndarray, bucket_texts: int = BUCKET_TEXTS) -> np.ndarray:
    """How many first bits of the hash name a bucket, for each cell of the directory.

    ``texts`` counts the different texts of each cell; its length is a power of
    two.  Buckets of less than a cell split evenly, as hashes do.
    """
    bits = len(texts).bit_length() - 1
    depths = bits + np.ceil(np.log2(np.maximum(texts / bucket_texts, 1))).astype(int)
    for fewer in range(bits - 1, 0, -1):
        roomy = texts.reshape(1 << fewer, -1).sum(axis=1) <= bucket_texts
        depths[np.repeat(roomy, len(texts) >> fewer)] = fewer
    return depths


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", bucket_texts: int = BUCKET_TEXTS) -> DataFrame:
    """Every document with the copy that stays of its text.

    Texts are equal when all bytes are, after lower-casing A-Z; null counts
    as empty.  Returns ``doc_id, keep_id, group_size, kept, text_sha256`` for
    each row of ``docs``.  ``keep_id`` is the group's largest id (null if it
    has none); rows that repeat an id and its text share their verdict.
    Other columns of ``docs`` are ignored, whatever their names.
    """
    rows = docs.select(F.col(doc_id).alias("doc"), lower_ascii(F.coalesce(F.col(text), F.lit(""))).alias("text"))
    rows = rows.withColumn("hash", F.xxhash64("text"))
    entries = stored(rows.select("doc", "hash", F.sha2("text", 256).alias("text_sha256")), "entries")

    cell = F.shiftrightunsigned("hash", 64 - CELL_BITS).cast("int")
    by_hash = entries.groupBy("hash").agg(F.count("*").alias("rows"))
    cells = by_hash.groupBy(cell.alias("cell")).agg(F.count("*").alias("texts"), F.sum("rows").alias("rows")).collect()  # 2 ** CELL_BITS at most
    texts, held = np.zeros((2, 1 << CELL_BITS), dtype=np.int64)
    for c in cells:
        texts[c["cell"]], held[c["cell"]] = c["texts"], c["rows"]

    def look_up(values: np.ndarray) -> Column:
        return F.get(F.split(F.lit(",".join(map(str, values.tolist()))), ",").cast("array<int>"), cell)

    # A leading 1 keeps buckets of different depths apart.
    depth = look_up(bucket_depths(texts, bucket_texts))
    bucket = F.call_function("shiftrightunsigned", "hash", 64 - depth) + F.call_function("shiftleft", F.lit(1).cast("long"), depth)
    frequent = look_up((held * len(held) > FREQUENT * held.sum()).astype(int)) == 1

    one = rows.where(~frequent).select("hash", "text", F.col("doc").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    many = rows.where(frequent).groupBy("hash", "text").agg(F.max("doc").alias("keep_id"), F.count("*").alias("group_size"))
    owned = one.union(many).withColumn("bucket", bucket).repartition("bucket")
    compared = owned.groupBy("bucket", "hash", "text").agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    link = F.struct(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    index = stored(compared.groupBy("bucket", "hash").agg(F.collect_list(link).alias("chain")).sortWithinPartitions("bucket", "hash"), "index")

    found = F.filter("chain", lambda c: c["text_sha256"] == F.col("text_sha256"))[0]
    return entries.join(index, "hash").withColumn("found", found).select(
        F.col("doc").alias(doc_id), "found.keep_id", "found.group_size", F.col("doc").eqNullSafe(F.col("found.keep_id")).alias("kept"), "text_sha256"
    )
