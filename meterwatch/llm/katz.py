"""Distributed training and scoring of an n-gram language model with Katz backoff (Katz, 1987).

For a history ``h`` and the same history ``h'`` without its first word::

    P(w | h) = c*(h w) / total(h)        if h w was seen; c* is its Good-Turing discounted count
    P(w | h) = weight(h) * P(w | h')     otherwise

The backoff weight ``weight(h)`` redistributes the discounted mass to words never seen after ``h``, so every history's
probabilities sum to 1 over the vocabulary plus one unknown word. A history with no discounted mass adds one unseen
event to its total. Discounted counts are multiples of 1 / ``FIXED_POINT_SCALE``, so all sums are exact integers.

N-grams are not pruned. Each order is stored in a table hash-partitioned on the whole n-gram, so frequent words and
phrases do not cause skew. Each text chunk looks up its distinct n-grams and evaluates the recursion per token.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterwatch.llm.arrays import (
    Columns,
    distinct,
    hash_rows,
    look_up,
    deduplicate_adjacent,
    lengths_to_offsets,
    argsort_rows,
    sum_by,
)
from meterwatch.llm.parcels import (
    MESSAGE_SCHEMA,
    Record,
    ShuffleRouter,
    TaskSizes,
    unpack_responses,
    unpack_messages,
    pack_columns,
    assign_shards,
    unpack_columns,
)
from meterwatch.llm.rows import unwrap_row
from meterwatch.llm.scratch import ScratchTable, choose_num_partitions
from meterwatch.llm.text import deserialize_batch
from meterwatch.llm.vocabulary import END, START, Corpus, Vocabulary, tokenise

FIXED_POINT_SCALE = 1 << 16
MAX_SCORING_BATCHES = 4
SCORE_SCHEMA = (
    "n_tokens long, n_known long, train_tokens long, base_score double, score double"
)


@dataclass(frozen=True)
class KatzParams:
    """Model parameters. ``order`` is the maximum n-gram length. Counts above ``trusted_above`` are not discounted."""

    order: int = 3
    trusted_above: int = 5

    def __post_init__(self) -> None:
        if self.order < 1 or self.trusted_above < 1:
            raise ValueError("order and trusted_above must be at least 1")


class NgramStats(NamedTuple):
    """N-gram counts and, for use as histories, ``spare`` (``total - count``) and the log10 backoff weight."""

    count: np.ndarray
    spare: np.ndarray | None = None
    log_weight: np.ndarray | None = None


@dataclass(frozen=True)
class Discounts:
    """Discounts and totals for one n-gram order. ``given_up[c]`` is the fixed-point discount for a count of ``c``."""

    given_up: np.ndarray
    n_grams: int
    n_occurrences: int
    freed: int

    @classmethod
    def good_turing(
        cls, count_of_counts: Sequence[int], n_grams: int, n_occurrences: int
    ) -> Discounts:
        """Compute Katz discounts from the numbers of n-grams seen 0 to k + 1 times, ignoring ratios outside (0, 1)."""
        histogram = count_of_counts
        max_count = len(count_of_counts) - 1
        discounts = np.zeros(max_count + 1, np.int64)
        cutoff_ratio = (
            max_count * histogram[max_count] / histogram[1] if histogram[1] else 1
        )
        for count in range(1, max_count):
            if histogram[count] and cutoff_ratio < 1:
                turing_ratio = (
                    (count + 1) * histogram[count + 1] / (count * histogram[count])
                )
                discounted_count = round(
                    count
                    * FIXED_POINT_SCALE
                    * (turing_ratio - cutoff_ratio)
                    / (1 - cutoff_ratio)
                )
                discounts[count] = (
                    count * FIXED_POINT_SCALE - discounted_count
                    if 0 < discounted_count < count * FIXED_POINT_SCALE
                    else 0
                )
        return cls(
            discounts, n_grams, n_occurrences, int(discounts @ np.array(histogram))
        )

    def freed_by(self, counts: np.ndarray) -> np.ndarray:
        return self.given_up.take(counts, mode="clip")

    def kept_of(self, counts: np.ndarray) -> np.ndarray:
        return counts * FIXED_POINT_SCALE - self.freed_by(counts)

    @property
    def root_total(self) -> int:
        """Total count of the empty history, used as the unigram denominator."""
        return self.n_occurrences + (self.freed == 0)


@dataclass(frozen=True)
class NgramTable:
    """N-grams of one order, one row per shard. ``data`` packs the sorted n-grams and ``fields`` ``NgramStats`` columns.

    Backoff weights have low cardinality, so they are dictionary-encoded. The first dictionary value is 0.
    """

    order: int
    table: ScratchTable
    shards: int
    discounts: Discounts
    fields: int = 1


@dataclass(frozen=True)
class KatzModel:
    """A fitted Katz backoff model, stored as tables in the shared directory."""

    vocabulary: Vocabulary
    levels: tuple[NgramTable, ...]
    sizes: TaskSizes

    def score(self, docs: DataFrame, per_token: bool = False) -> DataFrame:
        """Score each row of ``docs``. Return all input columns except ``text``, plus:

        - ``n_tokens``: the number of words (split on ASCII whitespace, A-Z lower-cased) plus one end token;
        - ``n_known``: how many of those were seen in training; ``train_tokens``: the total training token count;
        - ``base_score``: the baseline log10 probability under a unigram model with add-one smoothing;
        - ``score``: the log10 probability under the model, which is always finite;
        - ``token_scores``: the log10 probability of each token, if ``per_token`` is set.

        Null text is treated as empty and scored on its end token. Duplicate rows are preserved. Output columns
        overwrite input columns with the same names.
        """
        return _score(
            self,
            self.vocabulary.encode(
                tokenise(docs, F.lit(False), self.sizes), self.sizes
            ),
            per_token,
        )

    def discard(self) -> None:
        """Delete the model's tables. Previously computed scores remain readable."""
        for table in (self.vocabulary.table, *(level.table for level in self.levels)):
            table.discard()


def fit_katz(
    docs: DataFrame, params: KatzParams = KatzParams(), sizes: TaskSizes = TaskSizes()
) -> KatzModel:
    """Fit a model on the ``text`` column, including duplicate rows. If ``docs`` is empty, all tokens are unknown."""
    model, corpus = _fit(docs, F.lit(True), params, sizes)
    corpus.chunks.discard()
    return model


def fit_and_score(
    docs: DataFrame,
    is_training: Column,
    params: KatzParams = KatzParams(),
    sizes: TaskSizes = TaskSizes(),
) -> DataFrame:
    """Fit on the rows where ``is_training`` is true and score all rows, reading the text only once."""
    model, corpus = _fit(docs, is_training, params, sizes)
    scores = _score(model, corpus)
    model.discard()
    return scores


def _fit(
    docs: DataFrame, is_training: Column, params: KatzParams, sizes: TaskSizes
) -> tuple[KatzModel, Corpus]:
    corpus = tokenise(docs, is_training, sizes)
    vocabulary = Vocabulary.of(corpus, sizes)
    corpus = vocabulary.encode(corpus, sizes)
    levels = [_count_ngrams(corpus, 1, params, sizes)]
    for order in range(2, params.order + 1):
        next_level = _count_ngrams(corpus, order, params, sizes)
        levels[-1:] = [_with_backoff_weights(levels, next_level, sizes), next_level]
    return KatzModel(vocabulary, tuple(levels), sizes), corpus


def _extract_ngrams(
    chunk: Record, order: int, training_only: bool = False
) -> list[np.ndarray]:
    """Return the n-gram ending at each token. For scoring, prefix each text with the history of its first token."""
    words, lengths, is_training = unpack_columns(chunk["tokens"])
    if training_only:
        words = words[np.repeat(is_training, lengths)]
        lengths = lengths[is_training]
    offsets = lengths_to_offsets(lengths)
    tokens = np.insert(words, offsets[1:], END)
    doc_starts = offsets[:-1] + np.arange(len(lengths))
    if not training_only:
        tokens = np.insert(tokens, doc_starts, START)
        doc_starts = doc_starts + np.arange(len(lengths))
    columns = [tokens]
    while len(columns) < order:
        columns.insert(0, np.roll(columns[0], 1))
        columns[0][doc_starts] = START
    return columns


def _deduplicate_ngrams(
    ngrams: Columns, n_shards: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the deduplicated n-grams sorted by shard, and the inverse indices mapping each input to its output.

    Sorting by shard, first word and a few hash bits takes one pass. It can leave rare duplicates, which are harmless.
    """
    hashes = hash_rows(ngrams)
    tiebreakers = [(hashes >> 32).astype(np.uint16) >> 4] if len(ngrams) > 1 else []
    return deduplicate_adjacent(
        ngrams, argsort_rows([assign_shards(hashes, n_shards), ngrams[0], *tiebreakers])
    )


def _shard_ngrams(
    ngrams: Columns, n_shards: int
) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Return the shard ID of each deduplicated n-gram, followed by the results of ``_deduplicate_ngrams``."""
    deduplicated, inverse = _deduplicate_ngrams(ngrams, n_shards)
    return assign_shards(hash_rows(deduplicated), n_shards), deduplicated, inverse


def _count_ngrams(
    corpus: Corpus, order: int, params: KatzParams, sizes: TaskSizes
) -> NgramTable:
    """Count the training n-grams of one order."""
    spark = corpus.chunks.rows.sparkSession
    n_shards = choose_num_partitions(
        spark,
        corpus.n_tokens if order > 1 else corpus.n_chunk_words,
        sizes.shard_records,
    )
    router = ShuffleRouter(max(n_shards, corpus.n_chunks), sizes.fan_out)
    max_count = params.trusted_above + 1

    def count_chunk(chunk: Record) -> tuple[np.ndarray, Columns]:
        shard_ids, ngrams, inverse = _shard_ngrams(
            _extract_ngrams(chunk, order, training_only=True), n_shards
        )
        return shard_ids, [*ngrams, np.bincount(inverse)]

    def merge_counts(key: int, messages: pa.Table) -> pa.Table:
        *received_ngrams, partial_counts = unpack_messages(messages)
        ngrams, inverse = distinct(received_ngrams)
        counts = sum_by(inverse, partial_counts, len(ngrams[0]))
        shard_stats = [
            *np.bincount(counts[counts <= max_count], minlength=max_count + 1),
            len(counts),
            counts.sum(),
        ]
        return pa.table(
            {
                "key": [key],
                "data": [pack_columns([*ngrams, counts])],
                "figures": [shard_stats],
            }
        )

    count_messages = router.send(
        corpus.chunks.rows.select("key", "tokens"), count_chunk
    )
    shard_rows = router.gather(
        count_messages, merge_counts, "key long, data binary, figures array<long>"
    )
    table = ScratchTable(
        shard_rows, f"{order}-grams", packed=True, buckets=router.tasks(spark)
    )
    totals = table.rows.agg(
        *(F.sum(F.col("figures")[i]) for i in range(max_count + 3))
    ).first()
    *count_of_counts, n_grams, n_occurrences = (total or 0 for total in totals)
    return NgramTable(
        order,
        table,
        n_shards,
        Discounts.good_turing(count_of_counts, n_grams, n_occurrences),
    )


def _look_up_ngram_stats(
    level: NgramTable,
    router: ShuffleRouter,
    requesters: DataFrame,
    get_ngrams: Callable[[Record], Columns],
    fields: int,
) -> tuple[DataFrame, Callable[[Record, pa.Table], NgramStats]]:
    """Look up the first ``fields`` columns of ``NgramStats`` for each requester's n-grams.

    Return the responses and a function that aligns them with the requested n-grams.
    """
    order = level.order
    n_shards = level.shards
    dtypes = [np.int64, np.int64, np.float64][:fields]

    def look_up_in_shard(shard: Record, ngrams: Columns) -> Columns:
        if not shard.get("data"):
            return [np.zeros(len(ngrams[0]), dtype) for dtype in dtypes]
        columns = unpack_columns(shard["data"])
        stats = look_up(columns[:order], columns[order : order + fields], ngrams)
        return [*stats[:2], *(columns[-1][codes] for codes in stats[2:])]

    def read_stats(requester: Record, messages: pa.Table) -> NgramStats:
        inverse = _deduplicate_ngrams(get_ngrams(requester), n_shards)[1]
        return NgramStats(
            *(
                column.take(inverse)
                for column in unpack_responses(
                    _filter_by_order(messages, order), fields
                )
            )
        )

    responses = router.ask(
        requesters,
        lambda requester: _shard_ngrams(get_ngrams(requester), n_shards)[:2],
        look_up_in_shard,
        level.table,
    )
    return responses.withColumn("order", F.lit(order)), read_stats


def _filter_by_order(messages: pa.Table, order: int) -> pa.Table:
    return messages.filter(pc.equal(messages["order"], order))


def _aggregate_histories(
    level: NgramTable, next_level: NgramTable, router: ShuffleRouter
) -> DataFrame:
    """Build messages for ``level`` with each history's count, freed mass and sum of ``c*(h' w)`` over seen words."""
    n_shards = level.shards
    discounts = level.discounts
    next_discounts = next_level.discounts
    requesters = next_level.table.rows.select("key", "data")
    responses, read_stats = _look_up_ngram_stats(
        level,
        router,
        requesters,
        lambda shard: unpack_columns(shard["data"])[1:-1],
        fields=1,
    )

    def sum_by_history(shard: Record, messages: pa.Table) -> pa.Table:
        *ngrams, counts = unpack_columns(shard["data"])
        shard_ids, histories, inverse = _shard_ngrams(ngrams[:-1], n_shards)
        terms = (
            counts,
            next_discounts.freed_by(counts),
            discounts.kept_of(read_stats(shard, messages).count),
        )
        return router.parcels(
            shard["key"],
            shard_ids,
            [*histories, *(sum_by(inverse, term, len(shard_ids)) for term in terms)],
        )

    return router.deliver(
        router.meet(next_level.table, responses, sum_by_history, MESSAGE_SCHEMA)
    )


def _with_backoff_weights(
    levels: Sequence[NgramTable], next_level: NgramTable, sizes: TaskSizes
) -> NgramTable:
    """Add history totals and backoff weights to the last of ``levels``, using the n-grams of the next higher order."""
    level = levels[-1]
    order = level.order
    root_total = level.discounts.root_total
    router = ShuffleRouter(next_level.shards, sizes.fan_out)

    def get_histories(shard: Record) -> Columns:
        """Return the shard's n-grams and counts, prepending the start-of-text history, which is never counted."""
        columns = (
            unpack_columns(shard["data"])
            if shard.get("data")
            else [np.empty(0, np.uint8)] * (order + 1)
        )
        return [
            np.insert(column, 0, value)
            for column, value in zip(columns, [*[START] * order, 0])
        ]

    history_messages, read_backoff_stats = (
        _aggregate_histories(level, next_level, router).withColumn(
            "order", F.lit(order)
        ),
        None,
    )
    if order > 1:
        shard_keys = history_messages.sparkSession.range(level.shards).toDF("key")
        requesters = shard_keys.join(
            level.table.rows.hint("merge"), "key", "left"
        ).select("key", "data")
        responses, read_backoff_stats = _look_up_ngram_stats(
            levels[-2],
            router,
            requesters,
            lambda shard: get_histories(shard)[1:-1],
            fields=2,
        )
        history_messages = history_messages.unionByName(responses)

    def compute_weights(shard: Record, messages: pa.Table) -> pa.Table:
        *ngrams, count = get_histories(shard)
        partial_sums = unpack_messages(_filter_by_order(messages, order)) or [
            np.empty(0, np.uint8)
        ] * (order + 3)
        inverse = distinct(
            [np.concatenate(pair) for pair in zip(ngrams, partial_sums)]
        )[1][len(count) :]
        total, freed_mass, seen_backoff_mass = (
            sum_by(inverse, column, len(count)) for column in partial_sums[order:]
        )
        total += (total > 0) & (freed_mass == 0)
        backoff_total = (
            np.maximum(sum(read_backoff_stats(shard, messages)[:2]), 1)
            if read_backoff_stats
            else root_total
        )
        unseen_prob = np.where(freed_mass > 0, freed_mass, FIXED_POINT_SCALE) / (
            np.maximum(total, 1) * FIXED_POINT_SCALE
        )
        unseen_backoff_prob = (
            backoff_total * FIXED_POINT_SCALE - seen_backoff_mass
        ) / (backoff_total * FIXED_POINT_SCALE)
        weights = pa.array(
            np.append(0.0, np.log10(unseen_prob / unseen_backoff_prob))
        ).dictionary_encode()
        stats = [
            count.astype(np.int64),
            np.maximum(total - count, 0),
            weights.indices.to_numpy()[1:],
        ]
        return pa.table(
            {
                "key": [shard["key"]],
                "data": [
                    pack_columns([*ngrams, *stats, weights.dictionary.to_numpy()])
                ],
            }
        )

    weighted_shards = router.meet(
        level.table, history_messages, compute_weights, "key long, data binary"
    )
    table = ScratchTable(
        weighted_shards, f"{order}-grams", packed=True, buckets=level.table.buckets
    )
    level.table.discard()
    return replace(level, table=table, fields=3)


def _log_probabilities(
    stats: Sequence[NgramStats], discounts: Sequence[Discounts], positions: np.ndarray
) -> np.ndarray:
    """Evaluate the backoff recursion at ``positions``. A token's history is the (n-1)-gram one position earlier."""
    counts = stats[-1].count[positions]
    discounted_counts = discounts[-1].kept_of(counts)
    if len(stats) == 1:
        return np.log10(
            np.where(
                counts > 0, discounted_counts, discounts[0].freed or FIXED_POINT_SCALE
            )
            / (discounts[0].root_total * FIXED_POINT_SCALE)
        )
    history, is_seen = stats[-2], counts > 0
    hits = positions[is_seen]
    misses = positions[~is_seen]
    log_probs = np.empty(len(positions))
    log_probs[is_seen] = np.log10(
        discounted_counts[is_seen]
        / ((history.count[hits - 1] + history.spare[hits - 1]) * FIXED_POINT_SCALE)
    )
    log_probs[~is_seen] = history.log_weight[misses - 1] + _log_probabilities(
        stats[:-1], discounts[:-1], misses
    )
    return log_probs


def _score(model: KatzModel, corpus: Corpus, per_token: bool = False) -> DataFrame:
    """Score an encoded corpus in batches of chunks, so only one batch's shuffle data is on disk at a time."""
    spark = corpus.chunks.rows.sparkSession
    router = ShuffleRouter(
        max(corpus.n_chunks, *(level.shards for level in model.levels)),
        model.sizes.fan_out,
    )
    n_batches = min(
        MAX_SCORING_BATCHES,
        1 + corpus.n_chunks // (4 * spark.sparkContext.defaultParallelism),
    )
    schema = StructType(
        [
            corpus.row,
            *StructType.fromDDL(
                SCORE_SCHEMA + ", token_scores array<double>" * per_token
            ),
        ]
    )
    scores = [
        _score_batch(
            model,
            router,
            corpus.chunks.where(F.pmod(F.xxhash64("key"), n_batches) == batch_id),
            schema,
        )
        for batch_id in range(n_batches)
    ]
    corpus.chunks.discard()
    return unwrap_row(reduce(DataFrame.unionByName, scores), *schema.names[1:]).drop(
        "text"
    )


def _score_batch(
    model: KatzModel, router: ShuffleRouter, chunks: ScratchTable, schema: StructType
) -> DataFrame:
    requesters = chunks.rows.select("key", "tokens")
    lookups = (
        _look_up_ngram_stats(
            level,
            router,
            requesters,
            partial(_extract_ngrams, order=level.order),
            level.fields,
        )
        for level in model.levels
    )
    responses, readers = zip(*lookups)
    discounts = [level.discounts for level in model.levels]
    train_tokens = discounts[0].n_occurrences
    vocab_size = discounts[0].n_grams

    def score_chunk(chunk: Record, messages: pa.Table) -> pa.Table:
        stats = [read_stats(chunk, messages) for read_stats in readers]
        n_tokens = unpack_columns(chunk["tokens"])[1].astype(np.int64) + 1
        doc_starts = lengths_to_offsets(n_tokens)[:-1]
        positions = np.delete(
            np.arange(len(stats[0].count)), doc_starts + np.arange(len(doc_starts))
        )
        counts = stats[0].count[positions]
        scores = _log_probabilities(stats, discounts, positions)
        return pa.table(
            {
                "row": deserialize_batch(chunk["rows"])["row"],
                "n_tokens": n_tokens,
                "n_known": np.add.reduceat(counts > 0, doc_starts, dtype=np.int64),
                "train_tokens": np.full(len(doc_starts), train_tokens),
                "base_score": np.add.reduceat(
                    np.log10((counts + 1) / (train_tokens + vocab_size + 1)), doc_starts
                ),
                "score": np.add.reduceat(scores, doc_starts),
                "token_scores": pa.ListArray.from_arrays(
                    lengths_to_offsets(n_tokens), scores
                ),
            }
        ).select(schema.names)

    return ScratchTable(
        router.meet(
            chunks, reduce(DataFrame.unionByName, responses), score_chunk, schema
        ),
        "scores",
    ).rows
