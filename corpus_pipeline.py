"""Training corpus from raw documents, in five stages.

Each stage takes the documents that the one before it kept, as a table with
the columns of ``documents``, and is stored before the next one starts.  The
last one adds token ids.

Documents are told apart by their id, which may be null, and their text; rows
that repeat both are one document.  A document without text has no words, and
the quality rules reject it.  Further columns stay, whatever their names.
An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import bpe, exact_dedup, ngram_join, quality_rules, source_mixing
from feedlens.llm.storage import stored
from feedlens.session import ensure_session
from feedlens.sources.tables import read_table


def _keyed(docs: DataFrame) -> DataFrame:
    """What the operators read of the documents, with a ``key`` of id and text.

    Ids can be null or stand for several texts, so verdicts are given by key.
    """
    return docs.select(_key(), "text", "lang", "source")


def _key() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key")


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents whose key is in the first column of ``kept``, one for each key, with all their columns.

    Further columns of ``kept`` say how often: see ``mix``.
    """
    packed = docs.select(_key(), F.struct("*").alias("row")).dropDuplicates(["key"])
    kept = kept.toDF("key", *kept.columns[1:])
    return packed.join(kept, "key", "left_semi" if len(kept.columns) == 1 else "inner")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    keyed = _keyed(docs)
    return _only(docs, quality_rules.quality_rules(keyed, doc_id="key").where("kept").select("key")).select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    keyed = _keyed(docs)
    return _only(docs, exact_dedup.exact_duplicates(keyed, doc_id="key").where("kept").select("key")).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that five-word shingles link at a similarity of 0.8."""
    keyed = _keyed(docs)
    groups = ngram_join.jaccard_components(keyed, doc_id="key", width=5, percent=80)
    return _only(docs, groups.where("key = component_id").select("key")).select("row.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as its source's weight asks for."""
    keyed = _keyed(docs).dropDuplicates(["key"])
    copies = source_mixing.mix_sources(keyed, doc_id="key").where("copies > 0").select("key", "copies")
    return _only(docs, copies).select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their token ids, and the text that these decode to."""
    return bpe.decode(bpe.encode(docs))


STAGES = [
    ("quality rules", keep_good),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources", mix),
    ("BPE encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, from the table ``documents`` in the folder ``sf_dir``."""
    ensure_session(spark)
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus")
    return docs
