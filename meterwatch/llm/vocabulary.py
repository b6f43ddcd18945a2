"""Encode a corpus as chunks of token IDs, using a partitioned vocabulary that is never broadcast.

Frequent words get small IDs, which makes n-grams cheap to store and shuffle. Words are identified by a 64-bit
hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from meterwatch.llm.arrays import (
    Columns,
    distinct,
    look_up,
    argsort_rows,
    sum_by,
    lengths_to_indices,
)
from meterwatch.llm.parcels import (
    Record,
    ShuffleRouter,
    TaskSizes,
    unpack_responses,
    unpack_messages,
    pack_columns,
    assign_shards,
    unpack_columns,
)
from meterwatch.llm.rows import wrap_row
from meterwatch.llm.scratch import ScratchTable, choose_num_partitions
from meterwatch.llm.text import (
    TokenisedTexts,
    serialize_batch,
    hash_strings,
    iter_keyed_chunks,
    text_or_empty,
)

UNKNOWN, START, END, FIRST_WORD = range(4)
CHUNK_SCHEMA = "key long, rows binary, tokens binary"


@dataclass(frozen=True)
class Corpus:
    """Chunked documents. The ``tokens`` column packs token IDs, document lengths and per-document training flags."""

    chunks: ScratchTable
    row: StructField
    n_chunks: int
    n_tokens: int
    n_chunk_words: int


def tokenise(docs: DataFrame, is_training: Column, sizes: TaskSizes) -> Corpus:
    """Split texts into words. Each chunk assigns local token IDs and stores its word hashes and training counts."""
    df = wrap_row(
        docs, text=text_or_empty(), training=F.coalesce(is_training, F.lit(False))
    )
    df = df.withColumn("row", F.col("row").withField("text", F.lit("")))

    def tokenise_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, chunk in iter_keyed_chunks(batches, sizes.chunk_bytes):
            tokens = TokenisedTexts.between_spaces(pc.ascii_lower(chunk["text"]))
            (hashes,), inverse = distinct([hash_strings(tokens.distinct)])
            codes = inverse.astype(np.uint32)[tokens.codes]
            training_mask = chunk["training"].to_numpy(zero_copy_only=False)
            counts = np.bincount(
                codes[np.repeat(training_mask, tokens.lengths)], minlength=len(hashes)
            )
            yield pa.record_batch(
                {
                    "key": [key],
                    "rows": [serialize_batch(chunk.select(["row"]))],
                    "tokens": [pack_columns([codes, tokens.lengths, training_mask])],
                    "words": [pack_columns([hashes, counts])],
                    "n_tokens": [len(codes) + chunk.num_rows],
                    "n_words": [len(hashes)],
                }
            )

    chunks = ScratchTable(
        df.mapInArrow(
            tokenise_chunks,
            f"{CHUNK_SCHEMA}, words binary, n_tokens long, n_words long",
        ),
        "words",
        True,
    )
    return Corpus(chunks, df.schema["row"], *chunks.totals("n_tokens", "n_words"))


@dataclass(frozen=True)
class Vocabulary:
    """Sharded mapping from sorted training word hashes to token IDs. All IDs are below ``limit``."""

    table: ScratchTable
    shards: int
    limit: int

    @classmethod
    def of(cls, corpus: Corpus, sizes: TaskSizes) -> Vocabulary:
        """Assign IDs to training words by frequency bucket (the bit length of their count), then by shard and hash."""
        spark = corpus.chunks.rows.sparkSession
        n_shards = choose_num_partitions(
            spark, corpus.n_chunk_words, sizes.shard_records
        )
        router = ShuffleRouter(max(n_shards, corpus.n_chunks), sizes.fan_out)

        def emit_training_counts(chunk: Record) -> tuple[np.ndarray, Columns]:
            hashes, counts = unpack_columns(chunk["words"])
            return assign_shards(hashes[counts > 0], n_shards), [
                hashes[counts > 0],
                counts[counts > 0],
            ]

        def bucket_words(key: int, messages: pa.Table) -> pa.Table:
            received_hashes, counts = unpack_messages(messages)
            (hashes,), inverse = distinct([received_hashes])
            rarity = 64 - np.frexp(sum_by(inverse, counts, len(hashes)))[1]
            return pa.table(
                {
                    "key": [key],
                    "data": [pack_columns([hashes, rarity])],
                    "sizes": [np.bincount(rarity)],
                }
            )

        def assign_ids(shard: Record, id_offsets: pa.Table) -> pa.Table:
            hashes, rarity = unpack_columns(shard["data"])
            id_offsets = id_offsets.sort_by("rarity")
            bucket_idx, positions = lengths_to_indices(id_offsets["size"].to_numpy())
            token_ids = np.empty(len(hashes), np.int64)
            token_ids[argsort_rows([rarity])] = (
                id_offsets["first"].to_numpy()[bucket_idx] + positions
            )
            return pa.table(
                {"key": [shard["key"]], "data": [pack_columns([hashes, token_ids])]}
            )

        partial_counts = router.send(
            corpus.chunks.rows.select("key", "words"), emit_training_counts
        )
        bucketed = ScratchTable(
            router.gather(
                partial_counts, bucket_words, "key long, data binary, sizes array<long>"
            ),
            "counts",
            True,
        )
        id_offsets, limit = _compute_id_offsets(bucketed.rows)
        indexed = router.meet(bucketed, id_offsets, assign_ids, "key long, data binary")
        table = ScratchTable(
            indexed, "vocabulary", packed=True, buckets=router.tasks(spark)
        )
        bucketed.discard()
        return cls(table, n_shards, limit)

    def encode(self, corpus: Corpus, sizes: TaskSizes) -> Corpus:
        """Re-encode a tokenised corpus with this vocabulary's IDs and discard its original chunks.

        Out-of-vocabulary words map to ``UNKNOWN``.
        """
        n_shards = self.shards
        id_dtype = np.min_scalar_type(self.limit)
        router = ShuffleRouter(max(n_shards, corpus.n_chunks), sizes.fan_out)

        def build_requests(chunk: Record) -> tuple[np.ndarray, Columns]:
            hashes, _ = unpack_columns(chunk["words"])
            return assign_shards(hashes, n_shards), [hashes]

        def look_up_ids(shard: Record, requested_hashes: Columns) -> Columns:
            hashes, token_ids = (
                unpack_columns(shard["data"])
                if "data" in shard
                else np.empty((2, 0), np.int64)
            )
            return look_up([hashes], [token_ids], requested_hashes)

        def remap_ids(chunk: Record, messages: pa.Table) -> pa.Table:
            codes, lengths, training_mask = unpack_columns(chunk["tokens"])
            tokens = pack_columns(
                [
                    unpack_responses(messages)[0].astype(id_dtype)[codes],
                    lengths,
                    training_mask,
                ]
            )
            return pa.table(
                {"key": [chunk["key"]], "rows": [chunk["rows"]], "tokens": [tokens]}
            )

        responses = router.ask(
            corpus.chunks.rows.select("key", "words"),
            build_requests,
            look_up_ids,
            self.table,
        )
        chunks = ScratchTable(
            router.meet(corpus.chunks, responses, remap_ids, CHUNK_SCHEMA),
            "tokens",
            packed=True,
        )
        corpus.chunks.discard()
        return replace(corpus, chunks=chunks)


def _compute_id_offsets(shards: DataFrame) -> tuple[DataFrame, int]:
    """Return the starting ID of each frequency bucket in each shard, and the next unused ID. There are 64 buckets."""
    buckets = shards.select("key", F.posexplode("sizes").alias("rarity", "size")).where(
        "size > 0"
    )
    totals = dict(buckets.groupBy("rarity").sum("size").collect())
    start_ids = (
        FIRST_WORD + np.cumsum([0, *(totals.get(rarity, 0) for rarity in range(64))])
    ).tolist()
    shard_offset = F.sum("size").over(
        Window.partitionBy("rarity").orderBy("key")
    ) - F.col("size")
    return (
        buckets.withColumn("first", F.lit(start_ids)[F.col("rarity")] + shard_offset),
        start_ids[-1],
    )
