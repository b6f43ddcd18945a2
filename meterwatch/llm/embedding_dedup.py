"""Find near-duplicate embeddings using binary codes, multi-index hashing and exact cosine reranking.

Identical vectors are deduplicated first. Each distinct vector is indexed in one hash table per substring of its code
(Norouzi et al., 2012). Only codes are shuffled into these tables. A pair within the Hamming radius becomes a candidate
in the first table where it collides, and only candidates are joined back to their vectors. Large buckets are split
into tiles. A tile emits the rows that have a candidate, then link counts and a spanning forest, but never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwatch.functions.cells import is_finite
from meterwatch.llm.arrays import hash_rows
from meterwatch.llm.components import (
    connected_components,
    local_connected_components,
    with_roots,
)
from meterwatch.llm.quantiser import Quantiser, unit_vectors
from meterwatch.llm.rows import iter_sorted_groups
from meterwatch.llm.scratch import ScratchTable, join_aggregate, choose_num_partitions
from meterwatch.llm.text import texts_to_buffers, buffers_to_texts
from meterwatch.session import create_local_dataframe

MATCH_SCHEMA = "node long, root long, n_links long"
TILE_KEYS = ("bucket", "left", "right")
ENTRIES_PER_TASK = 200_000


@dataclass(frozen=True)
class EmbeddingParams:
    """Deduplication settings. ``recall`` is the target for pairs at the ``threshold``; closer pairs have higher recall.

    The rotation is learned from at most ``sample_rows`` vectors. A tile compares blocks of about ``block_rows`` rows.
    """

    threshold: float = 0.9
    recall: float = 0.99
    sample_rows: int = 4096
    block_rows: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")


def cluster_embedding_duplicates(
    embeddings: DataFrame, params: EmbeddingParams = EmbeddingParams()
) -> DataFrame:
    """Cluster near-duplicates, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    ``n_links`` counts the other rows found with a double-precision cosine similarity of at least the threshold.
    ``component_id`` is the smallest id in the connected component, and ``kept`` is true for rows with that id. An
    ``embedding`` that is null, empty, all zeros or contains a null or non-finite value matches nothing. Vectors of
    different lengths never match. Duplicate rows match each other. ``component_id`` is null only if every ``vec_id``
    in the component is null.
    """
    vector = F.col("embedding")
    is_valid = F.forall(
        vector, lambda x: F.coalesce(is_finite(x), F.lit(False))
    ) & F.exists(vector, lambda x: x != 0)
    digest = F.when(
        is_valid, F.struct(F.xxhash64(vector), F.xxhash64(F.size(vector), vector))
    )
    hashed_df = embeddings.select(F.col("vec_id").cast("long"), digest, vector).toDF(
        "vec_id", "digest", "vector"
    )
    deduplicated_df = (
        hashed_df.dropna(subset="digest")
        .groupBy("digest")
        .agg(
            F.first("vector").alias("vector"),
            F.count("*").alias("copies"),
            F.min("vec_id").alias("first_id"),
        )
    )
    indexed_df = deduplicated_df.withColumns(
        {"length": F.size("vector"), "node": F.monotonically_increasing_id()}
    )
    vectors = ScratchTable(indexed_df, "vectors")
    matches = ScratchTable(_find_similar_vectors(vectors.rows, params), "findings")
    nodes = with_roots(vectors.rows.drop("vector"), connected_components(matches.rows))
    link_counts = matches.rows.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    component_ids = nodes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labelled_nodes = join_aggregate(
        nodes.join(link_counts, "node", "left"), component_ids, "root"
    )
    n_links = F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1
    valid_df = hashed_df.join(labelled_nodes, "digest").select(
        "vec_id", n_links.alias("n_links"), "component_id"
    )
    invalid_df = hashed_df.where("digest IS NULL").select("vec_id", F.lit(0), "vec_id")
    return valid_df.union(invalid_df).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )


def _to_normalised_matrix(vectors: pa.Array) -> np.ndarray:
    return unit_vectors(
        vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def _find_similar_vectors(vectors: DataFrame, params: EmbeddingParams) -> DataFrame:
    """Return one row per tile and matched vector, with its link count and component root within that tile."""
    spark = vectors.sparkSession
    n_vectors, modal_length = vectors.agg(
        F.count("*"), F.mode("length", deterministic=True)
    ).first()
    if not n_vectors:
        return create_local_dataframe(spark, [], MATCH_SCHEMA)
    sample = vectors.where(F.col("length") == modal_length).where(
        F.pmod("digest.col1", n_vectors) < 2 * params.sample_rows
    )
    sample = (
        sample.orderBy("digest.col2")
        .limit(params.sample_rows)
        .select("vector")
        .toArrow()["vector"]
    )
    quantiser = Quantiser.fit(
        _to_normalised_matrix(sample.combine_chunks()),
        n_vectors,
        params.threshold,
        params.recall,
        params.seed,
    )

    def select_candidates(tile: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        candidate_indices = np.union1d(*_find_candidate_pairs(tile, quantiser))
        if len(candidate_indices):
            yield tile.drop_columns("code").take(candidate_indices)

    encoded_df = _encode(vectors, quantiser)
    n_partitions = choose_num_partitions(
        spark, n_vectors * quantiser.tables, ENTRIES_PER_TASK
    )
    tiles = _build_tiles(
        encoded_df.select(
            "node", "code", F.posexplode("buckets").alias("table", "bucket")
        ),
        params.block_rows,
    )
    candidates = _map_tiles(
        tiles, n_partitions, select_candidates, tiles.drop("code").schema.toDDL()
    )
    candidate_vectors = candidates.join(
        encoded_df.select("node", "code", "copies", "vector").hint("merge"), "node"
    )
    return _map_tiles(
        candidate_vectors,
        n_partitions,
        lambda tile: _rerank(tile, quantiser, params.threshold),
        MATCH_SCHEMA,
    )


def _map_tiles(
    tiles: DataFrame,
    n_partitions: int,
    func: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    partitioned_df = tiles.repartition(n_partitions, *TILE_KEYS).sortWithinPartitions(
        *TILE_KEYS
    )
    return partitioned_df.mapInArrow(
        lambda batches: (
            result
            for tile in iter_sorted_groups(batches, *TILE_KEYS)
            for result in func(tile)
        ),
        schema,
    )


def _encode(vectors: DataFrame, quantiser: Quantiser) -> DataFrame:
    """Add each vector's binary ``code`` and its ``buckets``, one per hash table, based on its length and table key."""
    input_df = vectors.select("node", "copies", "length", "vector")

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in iter_sorted_groups([batch.sort_by("length")], "length"):
                bits = quantiser.encode(_to_normalised_matrix(group["vector"]))
                codes = np.packbits(bits, axis=1)
                keys = quantiser.keys(bits)
                offsets = np.arange(len(bits) + 1)
                bucket_keys = (
                    group["length"][0].as_py() << 40
                    | np.arange(quantiser.tables) << 32
                    | keys
                ).view(np.uint64)
                buckets = pa.ListArray.from_arrays(
                    offsets * keys.shape[1],
                    hash_rows([bucket_keys.ravel()]).view(np.int64),
                )
                group = group.append_column(
                    "code",
                    buffers_to_texts(
                        codes.ravel(), offsets * codes.shape[1], pa.binary()
                    ),
                )
                yield group.append_column("buckets", buckets)

    return ScratchTable(
        input_df.mapInArrow(
            encode_batches,
            f"{input_df.schema.toDDL()}, code binary, buckets array<long>",
        ),
        "codes",
    ).rows


def _build_tiles(entries: DataFrame, block_rows: int) -> DataFrame:
    """Split large buckets into blocks and replicate each entry to every tile (block pair) that includes its block."""
    block_counts = entries.groupBy("bucket").agg(
        F.ceil(F.count("*") / block_rows).alias("blocks")
    )
    entries_with_counts = join_aggregate(
        entries, block_counts.where("blocks > 1"), "bucket", "left"
    ).fillna({"blocks": 1})
    tile_entries = entries_with_counts.withColumn(
        "block", F.pmod(F.xxhash64("node"), "blocks")
    )
    tile_entries = tile_entries.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    block_pair_cols = {
        "left": F.least("block", "partner"),
        "right": F.greatest("block", "partner"),
    }
    return tile_entries.withColumns(block_pair_cols).drop("blocks", "partner")


def _find_candidate_pairs(
    tile: pa.RecordBatch, quantiser: Quantiser
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of pairs within the Hamming radius that do not share a bucket in an earlier table."""
    block_ids = tile["block"].to_numpy()
    table_index = tile["table"][0].as_py()
    left, right = (
        np.flatnonzero(block_ids == tile[side][0].as_py()) for side in ("left", "right")
    )
    bits = np.unpackbits(
        texts_to_buffers(tile["code"])[0].reshape(tile.num_rows, -1), axis=1
    )
    signs = bits.astype(np.float32) * 2 - 1
    within_radius = signs[left] @ signs[right].T >= bits.shape[1] - 2 * quantiser.radius
    row, column = np.nonzero(
        np.triu(within_radius, 1) if np.array_equal(left, right) else within_radius
    )
    left, right = left[row], right[column]
    for keys in quantiser.keys(bits).T[:table_index] if len(left) else ():
        is_new = keys[left] != keys[right]
        left, right = left[is_new], right[is_new]
    return left, right


def _rerank(
    tile: pa.RecordBatch, quantiser: Quantiser, threshold: float
) -> Iterator[pa.RecordBatch]:
    (left, right), normalised = _find_candidate_pairs(
        tile, quantiser
    ), _to_normalised_matrix(tile["vector"])
    is_match = (normalised @ normalised.T)[left, right] >= threshold
    left, right = left[is_match], right[is_match]
    if len(left):
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        matched = np.union1d(left, right)
        n_links = np.bincount(np.r_[left, right], copies[np.r_[right, left]]).astype(
            np.int64
        )
        roots = nodes[local_connected_components(tile.num_rows, left, right)]
        yield pa.record_batch(
            {
                "node": nodes[matched],
                "root": roots[matched],
                "n_links": n_links[matched],
            }
        )
