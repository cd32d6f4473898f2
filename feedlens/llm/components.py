"""Connected components of a table of links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.storage import discard, stored


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """One row ``node, root`` per linked node; ``root`` is the component's smallest node.

    Each pass hangs a node's larger neighbours, then its smaller ones, under
    the smallest neighbour, until the links form stars.  The number of passes
    grows with the logarithm of the component size.  Only row counts and
    checksums reach the driver; a hub's neighbours are never gathered, as the
    smallest one is a partial aggregate and the rest is an equi-join.  Links
    with a null end or from a node to itself are ignored.
    """
    edges = (
        links.select(F.col(left).alias("u"), F.col(right).alias("v"))
        .where("u <> v")
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .distinct()
    )
    edges, before = stored(edges, "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u <> v").distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").select(
            F.inline(F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v")),
                             F.struct(F.col("u").alias("u"), F.col("m").alias("v"))))
        )
        old, edges = edges, stored(small.where("u <> v").distinct(), "links")
        discard(old)
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots)
