"""Build a training mix from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the other tables. All stages
but the last preserve the input columns. See each operator for how it handles nulls, duplicate rows and empty tables.

    python corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwatch.llm.decontamination import drop_contaminated
from meterwatch.llm.minhash import drop_near_duplicates
from meterwatch.llm.mixing import explode_copies
from meterwatch.llm.queries import train_toxicity_model, weighted_mix
from meterwatch.llm.rows import unwrap_row, wrap_row
from meterwatch.llm.scratch import ScratchTable
from meterwatch.llm.suffix_dedup import remove_duplicate_spans
from meterwatch.llm.text import text_or_empty, word_count
from meterwatch.llm.toxicity import drop_toxic
from meterwatch.session import start_session
from meterwatch.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the ``labels`` table."""
    return drop_toxic(
        docs, train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that appear in an earlier document, drop documents left empty, and recompute ``n_chars``."""
    deduplicated_df = remove_duplicate_spans(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def without_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain text from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights, adding a ``copy`` number to each row."""
    sized_df = wrap_row(
        docs,
        doc_id=F.col("doc_id"),
        source=F.col("source"),
        size=word_count(text_or_empty()),
    )
    return unwrap_row(explode_copies(weighted_mix(sized_df)), "copy")


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("decontamination", without_benchmark_text),
    ("mixing", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    previous_table = None
    for name, stage in STAGES:
        stage_table = ScratchTable(stage(spark, docs, sf_dir), name)
        if previous_table:
            previous_table.discard()
        docs = stage_table.rows
        previous_table = stage_table
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "tables",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the mix")
    arguments = parser.parse_args()
    run(start_session(), arguments.tables).write.parquet(arguments.output)
