"""Near-duplicate lines across documents, by an exact set-similarity join.

A line is its set of distinct words.  Words are put in one global order, rare
ones first.  Two lines that are similar enough share a word among the first
few of each; length and position filters drop most of the pairs that do, and
the rest are compared whole.  Of similar lines, the later ones are removed.

Everything runs on built-in DataFrame functions.  Lines that are equal are
one node.  Where many lines share a word, they are first compared with the
earliest of them only.  Most copies are settled by that, and just the others
are compared with every earlier line.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.storage import discard, stored

#: Words are counted in so many hash slots; a slot's count stands for its words'.
SLOTS = 1 << 20
#: Slots of the filter that finds lines to compare.  When it fills up, more
#: lines than needed are looked at, and none is missed.
LINE_SLOTS = 1 << 22
#: Lines with a common prefix word that are compared with each other at once.
FEW = 8


def _text_hash(text: str) -> Column:
    """Tells texts with one id, or none, apart."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def _lines(docs: DataFrame) -> DataFrame:
    """``doc, line_no, line`` for each line with words; columns of ``docs``: ``doc, text``."""
    lines = docs.select("doc", F.posexplode(F.split("text", "\n", -1)).alias("line_no", "line"))
    return lines.where(F.col("line").rlike(r"[^\x20\x09-\x0D]"))


def _split(line: str) -> Column:
    """A line's words.  Splitting at one plain character is much faster than at a pattern."""
    spaced = F.when(F.col(line).rlike(r"[\x09-\x0D]"), F.regexp_replace(line, r"[\x09-\x0D]", " ")).otherwise(F.col(line))
    return F.array_remove(F.split(spaced, " "), "")


def _words(line: str) -> Column:
    """Hashes of a line's distinct words."""
    return F.array_distinct(F.transform(_split(line), lambda w: F.xxhash64(w)))


def _packed(values: DataFrame, slots: int, bits: int) -> Callable[[Column], Column]:
    """A lookup of small numbers by hash; those of one slot are combined with OR.

    Columns of ``values``: ``hash, value``.  ``slots * bits / 64`` numbers
    pass through the driver, however many rows there are.
    """
    each = 64 // bits

    def slot(hashed: Column) -> tuple[Column, Column]:
        number = F.pmod(hashed, F.lit(slots)).cast("int")
        return F.shiftright(number, each.bit_length() - 1), number.bitwiseAND(each - 1) * bits

    row, shift = slot(F.col("hash"))
    found = values.select(row.alias("row"), F.call_function("shiftleft", F.col("value").cast("long"), shift).alias("bits"))
    rows = dict(found.groupBy("row").agg(F.bit_or("bits")).collect())
    table = F.split(F.lit(",".join(str(rows.get(k, 0)) for k in range(slots // each))), ",").cast("array<long>")

    def look_up(hashed: Column) -> Column:
        row, shift = slot(hashed)
        return F.call_function("shiftrightunsigned", F.get(table, row), shift).bitwiseAND((1 << bits) - 1)

    return look_up


def _frequency(lines: DataFrame) -> Callable[[Column], Column]:
    """How frequent a word is, from 0 to 15, by its hash."""
    slots = lines.select(F.explode(_split("line")).alias("word")).groupBy(F.pmod(F.xxhash64("word"), F.lit(SLOTS)).alias("hash")).count()
    return _packed(slots.select("hash", F.least(F.lit(15), F.floor(F.log2("count") * 0.6)).alias("value")), SLOTS, 4)


def later_matches(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """The lines to remove from each document: ``doc_id, n_lines, removed, text_hash``.

    ``removed`` lists line numbers, from 0, of lines for which an earlier line
    (by document id, then line number) has a Jaccard similarity of
    ``percent`` or more.  ``n_lines`` counts the lines with words; others are
    never removed.  ``text_hash`` tells texts with a null or repeated id
    apart.  A null text has no lines.  Null ids come first; rows that
    repeat an id and its text count as one document, and so do not remove
    each other's lines.  Other columns of ``docs`` are ignored, whatever
    their names.
    """
    docs = docs.select(F.struct(F.col(doc_id).alias("id"), _text_hash(text).alias("text_hash")).alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    frequency = _frequency(_lines(docs))

    def place(word: Column) -> Column:
        return F.shiftleft(frequency(word), 59).bitwiseOR(F.shiftrightunsigned(word, 5))

    sizes = F.size("words")
    keyed = _lines(docs).select("doc", "line_no", F.xxhash64("line").alias("node"), _words("line").alias("words"))
    prefix = F.slice(F.sort_array(F.transform("words", place)), 1, (sizes - F.ceil(sizes * percent / 100) + 1).cast("int"))
    short = F.transform(prefix, lambda w: F.hash(w))  # words that share a hash only add pairs to compare
    lines = stored(keyed.select("doc", "line_no", "node", sizes.alias("size"), short.alias("prefix")), "lines")

    earliest_line = F.min(F.struct("doc", "line_no")).alias("first")
    nodes = stored(lines.groupBy("node").agg(earliest_line, F.first("size").alias("size"), F.first("prefix").alias("prefix")), "nodes")
    first = nodes.select("node", "first")
    postings = nodes.select("node", "size", F.posexplode("prefix").alias("place", "word"))
    shared = postings.groupBy("word").agg(F.count("*").alias("holders")).where("holders > 1")
    postings = stored(postings.join(shared, "word"), "postings")
    few, many = postings.where(F.col("holders") <= FEW), postings.where(F.col("holders") > FEW).join(first, "node")

    def possible() -> Column:
        """Length and position filter: what is left of either line from the shared word on can be enough."""
        left = F.least(F.expr("a.size - a.place"), F.expr("b.size - b.place"))
        return left * (100 + percent) >= F.expr("a.size + b.size") * percent

    def matched(pairs: DataFrame) -> DataFrame:
        """The later line of each pair that is similar enough."""
        pairs = stored(pairs.distinct(), "pairs")
        ends = pairs.select(F.explode(F.array("a", "b")).alias("hash"))
        wanted = _packed(ends.withColumn("value", F.lit(1)), LINE_SLOTS, 1)
        found = _lines(docs).select(F.xxhash64("line").alias("node"), "line").where(wanted(F.col("node")) == 1)
        sets = stored(found.groupBy("node").agg(F.first("line").alias("line")).select("node", _words("line").alias("words")), "sets")
        both = pairs.join(sets.toDF("a", "a_words"), "a").join(sets.toDF("b", "b_words"), "b")
        common = F.size(F.array_intersect("a_words", "b_words"))
        similar = common * 100 >= (F.size("a_words") + F.size("b_words") - common) * percent
        firsts = both.where(similar).select("a", "b").join(first.toDF("a", "a_first"), "a").join(first.toDF("b", "b_first"), "b")
        later = F.when(F.col("a_first") > F.col("b_first"), F.col("a")).otherwise(F.col("b"))
        later_ones = stored(firsts.select(later.alias("node")).distinct(), "matched")
        discard(pairs, sets)
        return later_ones

    def pairs_of(joined: DataFrame) -> DataFrame:
        return joined.where(possible()).select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b"))

    every = few.alias("a").join(few.alias("b"), "word").where("a.node < b.node")
    earliest = many.groupBy("word").agg(F.min(F.struct("first", "node", "size", "place")).alias("b")).select("word", "b.*")
    with_earliest = many.alias("a").join(earliest.alias("b"), "word").where("a.node <> b.node")
    done = matched(pairs_of(every).union(pairs_of(with_earliest)))
    rest = many.join(done, "node", "left_anti")
    late = matched(pairs_of(rest.alias("a").join(many.alias("b"), "word").where("b.first < a.first")))
    discard(postings)

    similar = done.union(late).withColumn("similar", F.lit(True))
    known = first.join(similar, "node", "left").select("node", F.col("first").alias("f"), F.coalesce("similar", F.lit(False)).alias("similar"))
    is_first = F.struct("doc", "line_no").eqNullSafe(F.col("f"))
    judged = lines.select("doc", "line_no", "node").distinct().join(known, "node")
    removed = judged.groupBy("doc").agg(
        F.count("*").alias("n_lines"), F.array_sort(F.collect_list(F.when(F.col("similar") | ~is_first, F.col("line_no")))).alias("removed")
    )
    return docs.select("doc").join(removed, "doc", "left").select(
        F.col("doc.id").alias(doc_id), F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
        F.coalesce("removed", F.array().cast("array<int>")).alias("removed"), F.col("doc.text_hash").alias("text_hash"),
    )


def without_lines(docs: DataFrame, removed: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the lines that ``later_matches`` lists; null texts stay null."""
    found = removed.select(F.struct(F.col(doc_id).alias("id"), "text_hash").alias("key"), "removed").dropDuplicates(["key"])
    packed = docs.select(F.struct(F.col(doc_id).alias("id"), _text_hash(text).alias("text_hash")).alias("key"), F.struct("*").alias("row"))
    # Compared null-safely: a null id has lines too.
    joined = packed.alias("d").join(found.alias("f"), F.expr("d.key <=> f.key"), "left")
    lines = F.filter(F.split(F.col("row")[text], "\n", -1), lambda _, at: ~F.coalesce(F.array_contains("removed", at), F.lit(False)))
    return joined.select(*(F.array_join(lines, "\n").alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns))
