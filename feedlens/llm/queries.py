"""The operators with production parameters, over the tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import (
    bpe,
    exact_dedup,
    html_extraction,
    license_scan,
    line_dedup,
    neighbour_search,
    ngram_join,
    quality_classifier,
    quality_rules,
    source_mixing,
    url_filters,
    whitening,
)
from feedlens.llm.unwanted_hosts import HOST_WORDS
from feedlens.session import ensure_session
from feedlens.sources.tables import read_table


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-copies among all documents, by four-word shingles."""
    ensure_session(spark)
    return ngram_join.jaccard_components(read_table(spark, folder, "documents"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays of its text."""
    ensure_session(spark)
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and the tokeniser's verdict for all documents."""
    ensure_session(spark)
    return quality_rules.quality_rules(read_table(spark, folder, "documents"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page."""
    ensure_session(spark)
    return html_extraction.extract_text(read_table(spark, folder, "pages"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in all documents."""
    ensure_session(spark)
    return license_scan.scan_licenses(read_table(spark, folder, "documents"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    ensure_session(spark)
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return bpe.decode(bpe.encode(docs)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often the mix takes each document, by the weight of its source."""
    ensure_session(spark)
    return source_mixing.mix_sources(read_table(spark, folder, "documents"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's URL, by the rules and the list of unwanted host words."""
    ensure_session(spark)
    words = sorted({word for words in HOST_WORDS.values() for word in words.split()})
    return url_filters.judge_urls(read_table(spark, folder, "pages"), spark.createDataFrame([(w,) for w in words], "entry string"))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's chance of being good, learned from the labels."""
    ensure_session(spark)
    return quality_classifier.score_with_labels(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate lines to remove from each document."""
    ensure_session(spark)
    return line_dedup.later_matches(read_table(spark, folder, "documents")).drop("text_hash")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other embeddings of every hundredth one."""
    ensure_session(spark)
    vectors = read_table(spark, folder, "embeddings")
    return neighbour_search.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's coordinates on the eight leading components, each with variance 1.

    Entries are first made integers, 1024 to a unit, so that a vector's
    distance from the mean is exact.  It is null if it doesn't fit a long.
    """
    ensure_session(spark)
    whole = F.transform("embedding", lambda x: F.try_add(F.floor(x.cast("double") * 1024), F.lit(100_000)))
    vectors = whitening.usable(read_table(spark, folder, "embeddings"), "embedding").select("vec_id", whole.alias("x"))
    fitted = whitening.fit(vectors, "x")
    rows = whitening.whiten(vectors, fitted, "x")
    sums = F.array(*(F.lit(s).cast("long") for s in fitted.sums))
    apart = F.zip_with("x", sums, lambda x, total: (x * fitted.n - total).cast("decimal(19,0)"))
    squares = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda total, x: (total + x * x).cast("decimal(38,0)"))
    explained = F.array(*(F.lit(float(v / fitted.trace)) for v in fitted.values))
    return rows.select("vec_id", squares.try_cast("long").alias("deviation"), F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, "at").alias("explained"), F.lit(whitening.identity_error(rows)).alias("identity_error"),
    )
