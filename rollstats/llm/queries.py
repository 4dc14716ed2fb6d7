"""The corpus operators over a folder of tables, with their production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    curriculum, exact_dedup, languages, license_scan, neighbours, packing, quality, search, simhash, token_counts, toxicity,
    url_filter, whitening,
)

#: Which parts of the web to take pages from.
PAGE_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
#: Sites known for spam, which come back under other domain endings.
SPAM_SITES = ("ads-track", "adult-x", "casino-win", "cheap-pills", "free-bets", "spam-farm")
BLOCKED_SITES = tuple(f"{site}.example.{ending}/" for site in SPAM_SITES for ending in ("com", "net", "org"))


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def license_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Licence phrases and labels of each document."""
    return license_scan.scan_licenses(_table(spark, tables, "documents")).drop("spans")


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents are copies, and which one of each group stays."""
    return exact_dedup.exact_duplicates(_table(spark, tables, "documents"))


def near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicates(_table(spark, tables, "documents"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector id."""
    return neighbours.nearest_neighbours(_table(spark, tables, "embeddings"), F.col("vec_id") % 50 == 0)


def training_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return packing.pack(_table(spark, tables, "documents"))


def training_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document the training mixture takes, in training order."""
    return curriculum.plan_curriculum(_table(spark, tables, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", F.get("copies", F.lit(0))["position"].alias("position")
    )


def toxicity_severity(spark: SparkSession, tables: str) -> DataFrame:
    """Expected toxicity severity of each document."""
    docs = _table(spark, tables, "documents")
    return toxicity.rate_toxicity(docs, toxicity.learn_severity(docs, _table(spark, tables, "labels")))


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts of each document."""
    return token_counts.count_tokens(_table(spark, tables, "documents"))


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each page may be used, by its URL."""
    rules = spark.createDataFrame(list(PAGE_RULES.items()), "entry string, verdict string")
    listed = spark.createDataFrame([(site,) for site in BLOCKED_SITES], "entry string")
    return url_filter.judge_urls(_table(spark, tables, "pages"), rules, listed)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """A quality score for each document."""
    docs = _table(spark, tables, "documents")
    return quality.score_quality(docs, quality.learn_quality(docs, _table(spark, tables, "labels")))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The main language of each document."""
    docs = _table(spark, tables, "documents")
    return languages.identify_languages(docs, languages.learn_languages(docs)).drop("spans")


def whitened_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Every vector along the 16 leading principal components, at variance one."""
    return whitening.whiten(_table(spark, tables, "embeddings"))


def benchmark_matches(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 documents that rank highest for each benchmark item."""
    return search.search(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))
