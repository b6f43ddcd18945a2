"""Predefined corpus queries. Each applies one operator to a full table in the ``tables`` directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwatch.llm.decontamination import find_contamination
from meterwatch.llm.embedding_dedup import cluster_embedding_duplicates
from meterwatch.llm.html_text import with_main_text
from meterwatch.llm.katz import fit_and_score
from meterwatch.llm.minhash import cluster_near_duplicates
from meterwatch.llm.mixing import (
    source_sizes,
    with_copy_counts,
    with_cyclic_weights,
    with_targets,
)
from meterwatch.llm.scratch import ScratchTable
from meterwatch.llm.suffix_dedup import find_duplicate_spans
from meterwatch.llm.text import text_or_empty, word_count
from meterwatch.llm.toxicity import ToxicityModel, fit_toxicity
from meterwatch.llm.url_filter import apply_url_rules
from meterwatch.session import create_local_dataframe
from meterwatch.sources.tables import read_table

SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold`` out of ``n_folds`` deterministic folds. Null IDs match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def katz_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score document likelihood under a trigram model of the corpus, holding one in seven out of training."""
    docs = read_table(spark, tables, "documents").select(
        "doc_id", in_fold(2, 7).alias("held_out"), "text"
    )
    return fit_and_score(docs, ~F.col("held_out"))


def embedding_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster embeddings linked by a cosine similarity of at least 0.9 and mark one per cluster to keep."""
    return cluster_embedding_duplicates(read_table(spark, tables, "embeddings"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Measure each document's spans of 50+ bytes that occur in an earlier document, and hash the remaining text."""
    return find_duplicate_spans(
        read_table(spark, tables, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def weighted_mix(docs: DataFrame) -> DataFrame:
    """Add ``copies`` to ``docs`` for a mix of the same total ``size``, assigning ``SOURCE_WEIGHTS`` round-robin."""
    sized_docs = ScratchTable(docs, "sized").rows
    return with_copy_counts(
        sized_docs,
        with_targets(with_cyclic_weights(source_sizes(sized_docs), SOURCE_WEIGHTS)),
    )


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Count the words each document contributes to a source-weighted mix, with at most three copies per document."""
    docs = read_table(spark, tables, "documents").select(
        "doc_id", "source", word_count(text_or_empty()).alias("size")
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return weighted_mix(docs).select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = with_main_text(read_table(spark, tables, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster near-duplicate documents and mark one per cluster to keep."""
    return cluster_near_duplicates(read_table(spark, tables, "documents"))


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Apply ``URL_RULES`` to each page and return the allow/block verdict with the matching rule."""
    rules = create_local_dataframe(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return apply_url_rules(
        read_table(spark, tables, "pages").select("page_id", "url"), rules
    ).drop("url")


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Count the words in each document that overlap benchmark items, and hash the matching item IDs."""
    contamination = find_contamination(
        read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(
            F.array_join(F.array_sort(F.col("item_ids").cast("array<string>")), ","),
            256,
        ).alias("items_sha256"),
        "contaminated",
    )


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train the toxicity classifier on four of five label folds, holding out the fifth for evaluation."""
    return fit_toxicity(docs, labels.where(~in_fold(0, 5)))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    docs = read_table(spark, tables, "documents")
    score = train_toxicity_model(docs, read_table(spark, tables, "labels")).score(
        F.col("text")
    )
    scored = docs.select(
        "doc_id", in_fold(0, 5).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
