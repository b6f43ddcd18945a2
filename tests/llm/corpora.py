"""Helpers for building small synthetic corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from meterwatch.llm.parcels import TaskSizes
from meterwatch.session import create_local_dataframe

# Small enough that a few pages of text produce many chunks and shards and require a multi-stage shuffle.
TINY_SIZES = TaskSizes(chunk_bytes=3_000, shard_records=600, fan_out=6)


def generate_text(n_words: int, seed: int, vocabulary: int = 5_000) -> str:
    """Generate synthetic text with Zipf-distributed word frequencies."""
    weights = [1 / rank for rank in range(1, vocabulary + 1)]
    return " ".join(
        f"w{word_id:x}"
        for word_id in random.Random(seed).choices(
            range(vocabulary), weights, k=n_words
        )
    )


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Replace ``n_edits`` randomly chosen words with new, unique words."""
    words = text.split()
    for i in random.Random(seed).sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def make_docs_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_local_dataframe(spark, rows, "doc_id long, text string")


def sort_rows(rows: Iterable) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
