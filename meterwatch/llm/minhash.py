"""Near-duplicate document detection using weighted MinHash over TF-IDF shingles.

A shingle is a word n-gram, weighted by ``(1 + ln tf) * idf`` using exact corpus-wide counts. This down-weights
boilerplate and keeps repeated phrases from dominating. Improved consistent weighted sampling (Ioffe, 2010) draws
samples that match between two documents with probability equal to their weighted Jaccard similarity. Documents that
match on a whole band of samples share an LSH bucket, and are connected by an edge if their exact similarity meets the
threshold.

Buckets are never exploded into pairs. Members are first compared with a single pivot, which resolves a group of
duplicates in linear time. If a bucket still spans several clusters, the remaining pairs are compared in tiles of
bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwatch.llm.arrays import (
    Columns,
    hash_rows,
    mix64,
    lengths_to_offsets,
    argsort_rows,
    is_run_start,
    lengths_to_indices,
)
from meterwatch.llm.components import connected_components, with_roots
from meterwatch.llm.memory import release_memory, releasing
from meterwatch.llm.parcels import Record, ShuffleRouter, TaskSizes, unpack_responses
from meterwatch.llm.rows import document_key, iter_sorted_groups, unwrap_row, wrap_row
from meterwatch.llm.scratch import ScratchTable, join_aggregate, choose_num_partitions
from meterwatch.llm.text import (
    TokenisedTexts,
    texts_to_buffers,
    iter_chunks,
    hash_strings,
    store_chunks,
    text_or_empty,
    deserialize_batch,
)
from meterwatch.operators.joins import with_join_hint
from meterwatch.storage.workspace import materialize

WEIGHTED_SHINGLE = np.dtype([("shingle", "<u8"), ("weight", "<f4")])
ROUNDING_TOLERANCE = 1e-7
DRAW_BITS = 16
SHINGLES_PER_BATCH = 256
TEXT_BYTES_PER_BATCH = 1_000_000
TILES_PER_SHARD = 4
KEY_BYTES = 64
SKETCH_SCHEMA = (
    "document struct<doc_id: long, text_hash: long>, digest binary, "
    "weight double, size long, shared binary, buckets array<long>"
)


@dataclass(frozen=True)
class MinHashParams:
    """MinHash LSH parameters. By default, two documents at the threshold share a bucket with probability > 0.9999."""

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 24
    band_samples: int = 5
    seed: int = 0
    rare_share: float = 0.01

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_samples) < 1
        ):
            raise ValueError(
                "threshold must lie in (0, 1], and the counts must be at least 1"
            )
        if not 0 <= self.rare_share <= 1:
            raise ValueError(
                f"rare_share must lie between 0 and 1, got {self.rare_share}"
            )

    def idf(self, doc_freq: np.ndarray, n_docs: int) -> np.ndarray:
        """Return ``1 + ln((1 + N) / (1 + df))``, with the document frequency clamped to at least ``rare_share * N``.

        The shingles of a heavily duplicated text become common, while each copy's edits stay unique. With a
        ``rare_share`` of 0, the edits increasingly outweigh the text as the corpus grows, splitting the largest
        duplicate clusters.
        """
        return 1 + np.log(
            (1 + n_docs) / (1 + np.maximum(doc_freq, self.rare_share * n_docs))
        )


def cluster_near_duplicates(
    docs: DataFrame,
    params: MinHashParams = MinHashParams(),
    sizes: TaskSizes = TaskSizes(),
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the lowest ID in its connected component) and ``kept`` for each input row.

    Words are lower-cased and stripped of ASCII punctuation before comparison. A text shorter than a shingle forms one
    shingle, and a text without words matches only its exact duplicates. Null text is treated as empty. Exactly one row
    per cluster is marked ``kept``, even among identical rows: the one with the lowest ``doc_id``, nulls last. Other
    columns are not read.
    """
    return _assign_clusters(docs, params, sizes).select(
        "document.doc_id", "class_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    params: MinHashParams = MinHashParams(),
    sizes: TaskSizes = TaskSizes(),
) -> DataFrame:
    """Return the rows of ``docs`` that ``cluster_near_duplicates`` marks as kept, with all their columns."""
    keep_flags = (
        _assign_clusters(docs, params, sizes)
        .groupBy("document")
        .agg(F.max("kept"), F.min("kept"))
    )
    duplicate_keys = ScratchTable(
        keep_flags.toDF("document", "one_stays", "all_stay").where("NOT all_stay"),
        "duplicates",
    ).rows
    rows = wrap_row(docs, document=document_key())
    n_duplicate_keys, n_tied_keys = duplicate_keys.agg(
        F.count("*"), F.count_if("one_stays")
    ).first()
    deduplicated = rows.join(
        with_join_hint(duplicate_keys, n_duplicate_keys * KEY_BYTES),
        "document",
        "left_anti",
    ).select("row")
    if n_tied_keys:
        tied_rows = rows.join(
            with_join_hint(duplicate_keys.where("one_stays"), n_tied_keys * KEY_BYTES),
            "document",
            "left_semi",
        )
        deduplicated = deduplicated.union(
            tied_rows.groupBy("document")
            .agg(F.min_by("row", F.to_json("row")))
            .drop("document")
        )
    return unwrap_row(deduplicated)


class WeightedSampler:
    """Improved consistent weighted sampling. Random variables are looked up by shingle hash in seeded tables."""

    def __init__(self, n_samples: int, seed: int):
        rng = np.random.default_rng(seed)
        size = (1 << DRAW_BITS) + n_samples
        draws = (
            rng.gamma(2, size=size),
            np.log(rng.gamma(2, size=size)),
            rng.random(size),
        )
        self.tables = [
            sliding_window_view(draw.astype(np.float32), n_samples) for draw in draws
        ]
        self.each = np.arange(n_samples)

    def sample(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return a document's MinHash signature. Each sample encodes the chosen shingle and its quantised weight."""
        min_values = np.full(len(self.each), np.inf, np.float32)
        signature = np.zeros(len(self.each), np.uint64)
        table_indices = mix64(shingles).view(np.uint16).reshape(-1, 4)
        log_weights = np.log(weights, dtype=np.float32)[:, None]
        for start in range(0, len(shingles), SHINGLES_PER_BATCH):
            batch = slice(start, start + SHINGLES_PER_BATCH)
            rate, log_scale, phase = (
                table[table_indices[batch, i]] for i, table in enumerate(self.tables)
            )
            steps = np.floor(log_weights[batch] / rate + phase)
            log_scale -= rate * (steps - phase + 1)
            min_indices = log_scale.argmin(axis=0)
            batch_samples = shingles[batch][min_indices] + steps[
                min_indices, self.each
            ].astype(np.int64).view(np.uint64)
            batch_min = log_scale[min_indices, self.each]
            signature = np.where(batch_min < min_values, batch_samples, signature)
            min_values = np.minimum(batch_min, min_values)
        return signature


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes in text order, and the number of shingles per text."""
    words = TokenisedTexts.normalised(texts)
    offsets = lengths_to_offsets(np.maximum(words.lengths, shingle_words))
    doc_indices, positions = lengths_to_indices(words.lengths)
    tokens = np.zeros(offsets[-1], np.uint64)
    tokens[offsets[doc_indices] + positions] = hash_strings(words.distinct)[words.codes]
    tokens[offsets[:-1][words.lengths == 0]] = hash_strings(
        texts.filter(words.lengths == 0)
    )
    counts = np.diff(offsets) - shingle_words + 1
    doc_indices, positions = lengths_to_indices(counts)
    return (
        hash_rows(sliding_window_view(tokens, shingle_words).T)[
            offsets[doc_indices] + positions
        ],
        counts,
    )


def _count_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted, distinct (shingle hash, document index) pairs and their term frequencies.

    Tokens use many times the memory of the raw text, so texts are tokenised in small batches.
    """
    batches = iter_chunks([pa.record_batch({"text": texts})], TEXT_BYTES_PER_BATCH)
    shingles, counts = map(
        np.concatenate,
        zip(*(_hash_shingles(batch["text"], shingle_words) for batch in batches)),
    )
    release_memory()
    doc_indices = np.repeat(np.arange(len(texts)), counts)
    order = argsort_rows([shingles >> 32, shingles.astype(np.uint32)])
    shingles = shingles[order]
    doc_indices = doc_indices[order]
    run_starts = np.flatnonzero(is_run_start([shingles, doc_indices]))
    return (
        shingles[run_starts],
        doc_indices[run_starts],
        np.diff(run_starts, append=len(order)),
    )


def _build_sketches(
    docs: DataFrame, params: MinHashParams, sizes: TaskSizes
) -> ScratchTable:
    """Build a sketch per document: a unique ``node`` ID, total ``weight``, ``shared`` shingles and LSH ``buckets``.

    A document's similarity to any other is bounded by the fraction of its weight in shared shingles. If that fraction
    is below the threshold, the document cannot match, so its shingles and buckets are left null.
    """
    text = F.make_valid_utf8(text_or_empty())
    digest = F.unhex(F.sha2(text_or_empty(), 256))
    keyed_docs = docs.select(document_key(), digest, text).toDF(
        "document", "digest", "text"
    )
    chunks = store_chunks(keyed_docs, sizes.chunk_bytes)
    n_docs = docs.count()
    router = ShuffleRouter(
        choose_num_partitions(docs.sparkSession, chunks.totals()[0], 1), sizes.fan_out
    )

    @releasing
    def count_doc_frequencies(record: Record) -> Columns:
        shingles = _count_shingles(
            deserialize_batch(record["rows"])["text"], params.shingle_words
        )[0]
        run_starts = np.flatnonzero(is_run_start([shingles]))
        return shingles[run_starts], np.diff(run_starts, append=len(shingles))

    @releasing
    def sketch_chunk(record: Record, messages: pa.Table) -> pa.Table:
        rows = deserialize_batch(record["rows"])
        shingles, doc_indices, term_freq = _count_shingles(
            rows["text"], params.shingle_words
        )
        doc_freq = unpack_responses(messages)[0][
            np.cumsum(is_run_start([shingles])) - 1
        ]
        weights = ((1 + np.log(term_freq)) * params.idf(doc_freq, n_docs)).astype(
            np.float32
        )
        total_weight = np.bincount(doc_indices, weights)
        shared_weight = np.bincount(doc_indices, weights * (doc_freq > 1))
        doc_order = argsort_rows([doc_indices])
        offsets = lengths_to_offsets(np.bincount(doc_indices))
        sampler = WeightedSampler(params.bands * params.band_samples, params.seed)
        shared_shingles = [None] * len(total_weight)
        buckets = [None] * len(total_weight)
        for doc_index in np.flatnonzero(
            shared_weight >= (params.threshold - ROUNDING_TOLERANCE) * total_weight
        ):
            indices = doc_order[offsets[doc_index] : offsets[doc_index + 1]]
            signature = sampler.sample(shingles[indices], weights[indices]).reshape(
                params.band_samples, params.bands
            )
            buckets[doc_index] = hash_rows(
                [np.arange(params.bands, dtype=np.uint64), *signature]
            ).view(np.int64)
            indices = indices[doc_freq[indices] > 1]
            shared_shingles[doc_index] = np.rec.fromarrays(
                [shingles[indices], weights[indices]], WEIGHTED_SHINGLE
            ).tobytes()
        return pa.table(
            {
                "document": pa.StructArray.from_arrays(
                    rows["document"].flatten(), ["doc_id", "text_hash"]
                ),
                "digest": rows["digest"],
                "weight": total_weight,
                "size": np.diff(offsets),
                "shared": pa.array(shared_shingles, pa.binary()),
                "buckets": pa.array(buckets, pa.list_(pa.int64())),
            }
        )

    doc_freq_table = router.tally(chunks.rows, count_doc_frequencies)
    sketch_rows = router.meet(chunks, doc_freq_table.rows, sketch_chunk, SKETCH_SCHEMA)
    sketches = ScratchTable(
        sketch_rows.withColumn("node", F.monotonically_increasing_id()), "sketches"
    )
    doc_freq_table.discard()
    chunks.discard()
    return sketches


def _assign_clusters(
    docs: DataFrame, params: MinHashParams, sizes: TaskSizes
) -> DataFrame:
    sketches = _build_sketches(docs, params, sizes)
    sort_key = F.struct(
        F.isnull("document.doc_id"), "document.doc_id", "digest", "node"
    )
    first_per_digest = sketches.rows.groupBy("digest").agg(
        F.min(sort_key).alias("head")
    )
    unique_texts = ScratchTable(
        first_per_digest.withColumn("node", F.col("head.node")), "texts"
    )
    candidates = sketches.rows.where("buckets IS NOT NULL").join(
        unique_texts.rows, "node", "left_semi"
    )
    members = ScratchTable(
        candidates.select("node", "size", F.explode("buckets").alias("bucket")),
        "buckets",
    )
    block_size = max(1, sizes.shard_records // TILES_PER_SHARD)
    pivot_components = connected_components(
        _verify_candidates(
            _build_pivot_tiles(members.rows, block_size), sketches, params, sizes
        )
    )
    remaining_edges = _verify_candidates(
        _build_remaining_tiles(with_roots(members.rows, pivot_components), block_size),
        sketches,
        params,
        sizes,
    )
    components = connected_components(
        remaining_edges.unionByName(pivot_components.rows)
    )

    clustered_texts = with_roots(unique_texts.rows, components)
    representatives = join_aggregate(
        clustered_texts.drop("head"),
        clustered_texts.groupBy("root").agg(F.min("head").alias("head")),
        "root",
    )
    rows = sketches.rows.select("document", "digest", "node").join(
        representatives.select("digest", "head"), "digest"
    )
    cluster_columns = [
        F.col("head.doc_id").alias("class_id"),
        (F.col("node") == F.col("head.node")).alias("kept"),
    ]
    clusters = ScratchTable(rows.select("document", *cluster_columns), "classes")
    for table in (sketches, unique_texts, members, pivot_components, components):
        table.discard()
    return clusters.rows


def _num_blocks(size: Column, block_size: int) -> Column:
    return F.ceil(size / block_size)


def _build_pivot_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Build tiles comparing each bucket's lowest node with its other members, deduplicating pairs across buckets."""
    pivots = members.groupBy("bucket").agg(F.min("node").alias("group"))
    pairs = materialize(
        join_aggregate(members, pivots, "bucket")
        .where("node <> group")
        .drop("bucket")
        .distinct()
    )
    groups = materialize(
        pairs.groupBy("group").agg(
            _num_blocks(F.sum("size"), block_size).alias("blocks")
        )
    )
    non_pivots = pairs.join(groups, "group").select(
        "group", F.pmod(F.xxhash64("node"), "blocks").alias("tile"), "node"
    )
    tile_ids = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    tiles = non_pivots.union(groups.select("group", tile_ids, "group"))
    is_pivot = F.col("node") == F.col("group")
    return tiles.withColumns(
        {"root": F.col("node"), "asks": is_pivot, "answers": ~is_pivot}
    )


def _build_remaining_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Build tiles covering every pair in a bucket, except pairs within its largest cluster.

    Members outside the largest cluster fill the first (``outer``) blocks, and the largest cluster fills the remaining
    (``inner``) blocks. A tile is a pair of blocks, the first of which is an outer block. Buckets with identical
    members are deduplicated.
    """
    members = materialize(members)
    clusters = members.groupBy("bucket", "root").agg(
        F.sum("size").alias("size"), F.bit_xor(F.xxhash64("node")).alias("members")
    )
    buckets = clusters.groupBy("bucket").agg(
        F.max(F.struct("size", "root"))["root"].alias("largest"),
        _num_blocks(F.max("size"), block_size).alias("inner"),
        _num_blocks(F.sum("size") - F.max("size"), block_size).alias("outer"),
        F.bit_xor("members").alias("members"),
    )
    identical_buckets = buckets.where("outer > 0").groupBy(
        "members", "largest", "inner", "outer"
    )
    n_inner = F.col("inner")
    n_outer = F.col("outer")
    node_hash = F.xxhash64("node")
    in_largest_cluster = F.col("root") == F.col("largest")
    block = F.when(in_largest_cluster, n_outer + F.pmod(node_hash, n_inner)).otherwise(
        F.pmod(node_hash, n_outer)
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(in_largest_cluster, n_outer).otherwise(n_outer + n_inner) - 1
    )
    paired_block = F.col("partner")
    return (
        join_aggregate(
            members, identical_buckets.agg(F.min("bucket").alias("bucket")), "bucket"
        )
        .withColumn("partner", F.explode(paired_blocks))
        .select(
            F.col("bucket").alias("group"),
            (
                F.least(block, paired_block) * (n_outer + n_inner)
                + F.greatest(block, paired_block)
            ).alias("tile"),
            "node",
            "root",
            (block <= paired_block).alias("asks"),
            (block >= paired_block).alias("answers"),
        )
    )


def _verify_candidates(
    tiles: DataFrame, sketches: ScratchTable, params: MinHashParams, sizes: TaskSizes
) -> DataFrame:
    """Compute exact similarities and return enough edges to connect the similar documents in each tile."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = [
            pair
            for tile in iter_sorted_groups(batches, "group", "tile")
            for pair in _find_similar_pairs(tile, params.threshold)
        ]
        nodes, roots = np.array(edges, np.int64).reshape(-1, 2).T
        release_memory()
        yield pa.record_batch({"node": nodes, "root": roots})

    candidates = sketches.rows.where("buckets IS NOT NULL")
    n_partitions = choose_num_partitions(
        tiles.sparkSession,
        candidates.agg(F.sum("size")).first()[0] or 0,
        sizes.shard_records,
    )
    tiles_with_sketches = tiles.join(
        candidates.select("node", "weight", "shared").hint("merge"), "node"
    )
    partitioned_tiles = tiles_with_sketches.repartition(
        n_partitions, "group", "tile"
    ).sortWithinPartitions("group", "tile")
    return partitioned_tiles.mapInArrow(find_edges, "node long, root long")


def _find_similar_pairs(
    tile: pa.RecordBatch, threshold: float
) -> Iterator[tuple[int, int]]:
    """Yield edges from each query (``asks``) to the roots of similar candidates (``answers``) in other clusters."""
    data, offsets = texts_to_buffers(tile["shared"])
    entries = data.view(WEIGHTED_SHINGLE)
    offsets = offsets // WEIGHTED_SHINGLE.itemsize
    codes = (
        pa.array(entries["shingle"].copy())
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )
    weights = entries["weight"].astype(np.float64)
    total_weight = tile["weight"].to_numpy()
    shared_weight = np.add.reduceat(weights, offsets[:-1])
    nodes = tile["node"].to_numpy()
    roots = tile["root"].to_numpy().copy()
    is_query, is_candidate = (
        tile[name].to_numpy(zero_copy_only=False) for name in ("asks", "answers")
    )
    query_weights = np.zeros(len(codes))
    for query in np.flatnonzero(is_query):
        min_overlap = (
            (total_weight + total_weight[query])
            * (threshold - ROUNDING_TOLERANCE)
            / (1 + threshold - ROUNDING_TOLERANCE)
        )
        can_match = (
            is_candidate
            & (roots != roots[query])
            & (np.minimum(shared_weight, shared_weight[query]) >= min_overlap)
        )
        if not can_match.any():
            continue
        query_slice = slice(offsets[query], offsets[query + 1])
        query_weights[codes[query_slice]] = weights[query_slice]
        overlap = np.add.reduceat(
            np.minimum(query_weights[codes], weights), offsets[:-1]
        )
        query_weights[codes[query_slice]] = 0
        matched_roots = np.unique(roots[can_match & (overlap >= min_overlap)])
        yield from ((nodes[query], root) for root in matched_roots)
        roots[np.isin(roots, matched_roots)] = roots[query]
