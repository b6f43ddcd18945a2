"""Detect and remove benchmark contamination in training documents using only DataFrame operations.

Hashes of the benchmark's word n-grams are broadcast and joined map-side against each document's n-grams, so only
candidate matches are shuffled. Candidates are verified against the actual words, so hash collisions do not affect the
result. A benchmark too large for one broadcast is processed in several passes.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwatch.llm.rows import document_key, unwrap_row, wrap_row
from meterwatch.llm.text import ascii_lower, text_or_empty
from meterwatch.operators.joins import with_join_hint
from meterwatch.storage.workspace import materialize

# Words consist of ASCII letters, ASCII digits and any non-ASCII characters.
SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
WORD_PATTERN = f"[^{SEPARATORS}]+"
NGRAM_SIZE = 10
NGRAMS_PER_BROADCAST = 2_000_000
SPANS_TYPE = "array<struct<start: int, end: int>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = NGRAM_SIZE,
    per_broadcast: int = NGRAMS_PER_BROADCAST,
) -> DataFrame:
    """Annotate ``docs`` with the spans where ``text`` matches ``window`` consecutive words of a ``benchmark`` item.

    Shorter items form a single n-gram, and items without words are ignored. Matching ignores ASCII case. Adds or
    replaces the columns ``n_words``, the merged ``spans`` of matched words (zero-based ``start``, exclusive ``end``),
    the matched word count ``n_hit``, the sorted matching ``item_ids``, and ``contaminated``.

    Null texts are treated as empty. Duplicate documents are kept, and duplicate items count once. Items with a null
    id still produce matches but are omitted from ``item_ids``.
    """
    ngrams = materialize(_benchmark_ngrams(benchmark, window))
    n_passes = max(1, math.ceil(ngrams.count() / per_broadcast))
    shards = (
        ngrams.where(F.pmod(F.hash("words"), n_passes) == shard_id)
        for shard_id in range(n_passes)
    )
    candidates = reduce(
        DataFrame.union,
        (materialize(_find_candidate_matches(docs, shard)) for shard in shards),
    )

    matches = candidates.join(ngrams, "words", "left_semi")
    span = F.struct("start", (F.col("start") + F.size("words")).alias("end"))
    spans = (
        matches.distinct()
        .groupBy("document")
        .agg(_merge_spans(F.array_sort(F.collect_list(span))).alias("spans"))
    )
    matched_items = (
        candidates.select("document", "words").distinct().join(ngrams, "words")
    )
    matched_items = matched_items.groupBy("document").agg(
        F.array_sort(F.collect_set("item_id")).alias("item_ids")
    )

    annotated = wrap_row(
        docs,
        document=document_key(),
        n_words=F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long"),
    )
    annotated = annotated.join(
        with_join_hint(spans.join(matched_items, "document")), "document", "left"
    )
    annotated = annotated.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("spans", "item_ids")}
    )
    n_hit = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["start"]
    )
    annotated = annotated.withColumns(
        {"n_hit": n_hit, "contaminated": F.size("spans") > 0}
    )
    return unwrap_row(
        annotated, "n_words", "spans", "n_hit", "item_ids", "contaminated"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = NGRAM_SIZE
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_contamination`` flags as contaminated."""
    return unwrap_row(
        _with_contamination(docs, benchmark, window).where("NOT contaminated")
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = NGRAM_SIZE
) -> DataFrame:
    """Remove matched words and their trailing separators from ``text``, leaving everything else unchanged."""
    text = F.col("text")
    tokens = F.regexp_extract_all(text, F.lit(f"{WORD_PATTERN}[{SEPARATORS}]*"), 0)
    clean_tokens = F.filter(
        tokens,
        lambda _, i: ~F.exists("spans", lambda s: (s["start"] <= i) & (i < s["end"])),
    )
    clean_text = F.concat(
        F.regexp_extract(text, f"^[{SEPARATORS}]*", 0), F.array_join(clean_tokens, "")
    )
    clean_row = F.col("row").withField(
        "text", F.when(F.col("contaminated"), clean_text).otherwise(text)
    )
    return unwrap_row(
        _with_contamination(docs, benchmark, window).withColumn("row", clean_row)
    )


def _with_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int
) -> DataFrame:
    return find_contamination(
        wrap_row(docs, doc_id=F.col("doc_id"), text=F.col("text")), benchmark, window
    )


def _extract_words() -> Column:
    return F.regexp_extract_all(ascii_lower(text_or_empty()), F.lit(WORD_PATTERN), 0)


def _benchmark_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    """Return one ``(item_id, words)`` row per distinct n-gram of each benchmark item."""
    items = benchmark.select("item_id", _extract_words().alias("words")).where(
        F.size("words") > 0
    )
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    exploded = items.withColumn("first", F.explode(starts))
    return exploded.select(
        "item_id", F.slice("words", F.col("first"), window).alias("words")
    ).distinct()


def _find_candidate_matches(docs: DataFrame, ngrams: DataFrame) -> DataFrame:
    """Return the ``start`` and ``words`` of each document n-gram whose hash matches one of ``ngrams``.

    The two-word prefix determines which n-gram lengths to hash, so most positions need only one lookup, no matter how
    many distinct lengths short items add. Unigrams are keyed by their single word.
    """
    prefixes = ngrams.select(
        F.xxhash64(F.slice("words", 1, 2)).alias("opening"),
        F.size("words").alias("length"),
    )
    hashes = ngrams.select(F.xxhash64("words").alias("hash"))
    word = F.col("word")
    next_word = F.get("all_words", F.col("start") + 1)
    prefix_hash = F.xxhash64(word, next_word)
    if not prefixes.where("length = 1").isEmpty():
        prefix_hash = F.explode(F.array(F.xxhash64(word), prefix_hash))
    words = F.slice("all_words", F.col("start") + 1, F.col("length"))
    return (
        docs.select(
            document_key().alias("document"), _extract_words().alias("all_words")
        )
        .select(
            "document",
            "all_words",
            F.posexplode_outer("all_words").alias("start", "word"),
        )
        .withColumn("opening", prefix_hash)
        .join(F.broadcast(prefixes.distinct()), "opening")
        .join(
            F.broadcast(hashes.distinct()),
            F.xxhash64(words) == F.col("hash"),
            "left_semi",
        )
        .select("document", "start", words.alias("words"))
    )


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. The input must be sorted."""

    def merge_or_append(acc: Column, span: Column) -> Column:
        last_span = F.try_element_at(acc, F.lit(-1))
        extended_span = last_span.withField(
            "end", F.greatest(last_span["end"], span["end"])
        )
        merged = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended_span)
        return F.when(span["start"] <= last_span["end"], merged).otherwise(
            F.array_append(acc, span)
        )

    return F.aggregate(spans, F.array().cast(SPANS_TYPE), merge_or_append)
