"""URL filtering by host and path rules and by a list of unwanted URLs and host words.

The list can be far larger than memory.  A blocked Bloom filter of its
entries, of a fixed size, lets nearly all other URLs pass at once; an exact
hash join then sorts out the few that it stopped by mistake.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.exact_dedup import lower_ascii

#: Blocks of eight 64-bit words in the filter (8 MB).  Its size is fixed: a
#: longer list only sends more URLs to the exact join.
BLOCKS = 1 << 17

class Rule(NamedTuple):
    """``verdict`` for a host, its subdomains and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the path, A-Z in lower case; empty without ``://``."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """From the first slash after the host to a query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(host: Column, path: Column) -> Column:
    """Host without ``www.`` or ``m.``, and path without closing slash or ``.html``; null without a host."""
    return F.when(host != "", F.concat(F.regexp_replace(host, r"^(?:www|m)\.", ""), F.regexp_replace(path, r"(?:/|\.html?)$", "")))


def list_entries(canonical: Column) -> Column:
    """All entries that would block a canonical URL: itself, and each word of its host."""
    words = F.split(F.regexp_extract(canonical, r"^[^/]*", 0), r"\P{L}+")
    return F.array_distinct(F.concat(F.array(canonical), F.array_remove(words, "")))


def _hashes(entry: Column | str) -> tuple[Column, Column]:
    """One hash chooses an entry's block, the other a bit in each word of it."""
    return F.xxhash64(F.lit(1), entry), F.xxhash64(F.lit(2), entry)


def bloom_filter(listed: DataFrame) -> np.ndarray:
    """The filter of the entries in the only column of ``listed``, as an array of ``BLOCKS`` rows."""
    place, bits = _hashes(listed.columns[0])
    masks = [F.expr(f"shiftleft(1L, cast(shiftrightunsigned(bits, {6 * k}) & 63 as int))").alias(f"w{k}") for k in range(8)]
    rows = (
        listed.select(place.alias("place"), bits.alias("bits"))
        .select(F.expr(f"shiftrightunsigned(place, 1) % {BLOCKS}").alias("block"), *masks)
        .groupBy("block").agg(*(F.bit_or(f"w{k}").alias(f"w{k}") for k in range(8))).toArrow()
    )
    words = np.zeros((BLOCKS, 8), dtype=np.uint64)
    for k in range(8):
        words[rows["block"].to_numpy(), k] = rows[f"w{k}"].to_numpy().view(np.uint64)
    return words


def maybe_listed(place: np.ndarray, bits: np.ndarray, words: np.ndarray) -> np.ndarray:
    """False for entries that are certainly not in the filter."""
    block = (place.view(np.uint64) >> np.uint64(1)) % np.uint64(len(words))
    found = np.ones(len(place), dtype=bool)
    for k in range(8):
        bit = bits.view(np.uint64) >> np.uint64(6 * k) & np.uint64(63)
        found &= (words[block, k] >> bit & np.uint64(1)).astype(bool)
    return found


def judge_urls(
    pages: DataFrame, listed: DataFrame, page_id: str = "page_id", url: str = "url", rules: Sequence[Rule] = RULES
) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for each page.

    The longest fitting rule decides.  A URL without one is blocked if its
    canonical form or a word of its host is in ``listed``, a table with one
    column of canonical URLs and words, where nulls and repeats do no harm.  Null URLs and those without
    ``://`` have an empty host and path and are allowed.  Repeated rows are
    judged alike.  Other columns of ``pages`` are ignored, whatever their names.
    """
    rows = pages.select(F.col(page_id).alias("page"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == r.host) | F.col("host").endswith(f".{r.host}")) & F.col("path").startswith(r.path)
        rule, verdict = F.when(fits, r.host + r.path).otherwise(rule), F.when(fits, r.verdict).otherwise(verdict)
    rows = rows.select("page", "host", "path", rule.alias("rule"), verdict.alias("verdict"), canonical_url(F.col("host"), F.col("path")).alias("canonical"))

    listed = listed.select(F.col(listed.columns[0]).alias("entry")).dropna().distinct()
    words = pages.sparkSession.sparkContext.broadcast(bloom_filter(listed))

    @F.pandas_udf("array<boolean>")
    def stopped(place: pd.Series, bits: pd.Series) -> pd.Series:
        sizes = place.map(len).to_numpy()
        if not sizes.sum():
            return pd.Series([[]] * len(place))
        found = maybe_listed(np.concatenate(place.to_list()), np.concatenate(bits.to_list()), words.value)
        return pd.Series(np.split(found, np.cumsum(sizes)[:-1]))

    open_ = F.col("verdict").isNull() & F.col("canonical").isNotNull()
    rows = rows.withColumn("entries", F.when(open_, list_entries(F.col("canonical"))).otherwise(F.array().cast("array<string>")))
    found = stopped(F.transform("entries", lambda e: _hashes(e)[0]), F.transform("entries", lambda e: _hashes(e)[1]))
    rows = rows.withColumn("found", found)
    rows = rows.withColumn("entries", F.filter("entries", lambda _, at: F.get("found", at)))
    passed = rows.where(F.size("entries") == 0).select("page", "host", "path", "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict"))
    suspect = rows.where(F.size("entries") > 0)
    blocked = (
        suspect.select("canonical", F.explode("entries").alias("entry")).distinct()
        .join(listed, "entry").select(F.col("canonical").alias("blocked")).distinct()
    )
    checked = suspect.join(blocked, F.col("canonical") == F.col("blocked"), "left").select(
        "page", "host", "path", "rule", F.when(F.col("blocked").isNull(), "allow").otherwise("block").alias("verdict")
    )
    return passed.union(checked).withColumnRenamed("page", page_id)
