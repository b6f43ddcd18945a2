"""Remove substrings that occur in an earlier document, using suffix sorting with bucket-pointer refinement.

A *window* is the first ``min_bytes`` bytes of a suffix. A sharded suffix array is built to that depth:

1. Each window is keyed by its *anchor* (minimiser), the long q-gram in it with the smallest hash. Equal windows have
   equal anchors and adjacent windows usually share one, so a *run* of windows is shuffled as one short text segment.
2. Anchors are counted across the corpus. A suffix in a singleton bucket is already resolved and is never shuffled.
   Windows with a hot anchor are partitioned by their full content instead, so frequent phrases do not cause skew.
3. Each shard sorts its suffixes by bucket-pointer refinement (Schürmann and Stoye, 2007). Suffixes that still share a
   bucket at full depth have the same prefix. Hashes only determine partitioning, never whether suffixes match.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwatch.llm.arrays import (
    Columns,
    distinct,
    hash_rows,
    min_by,
    mix64,
    lengths_to_offsets,
    argsort_rows,
    is_run_start,
    lengths_to_indices,
)
from meterwatch.llm.memory import releasing
from meterwatch.llm.parcels import (
    Record,
    ShuffleRouter,
    TaskSizes,
    unpack_responses,
    pack_columns,
    assign_shards,
    unpack_columns,
)
from meterwatch.llm.rows import wrapped_row_schema, unwrap_row, wrap_row
from meterwatch.llm.scratch import ScratchTable, choose_num_partitions
from meterwatch.llm.text import (
    texts_to_buffers,
    store_chunks,
    text_or_empty,
    buffers_to_texts,
    deserialize_batch,
)

Q_GRAM = 6
LATER_OFFSETS = 2
CACHE_BYTES = 48_000
RECORDS_PER_RUN = 6
MAX_DOC_ID = np.iinfo(np.int64).max
RESULT_SCHEMA = "n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


class Runs(NamedTuple):
    """Runs of consecutive windows in a chunk, each with a start offset, window count and bucket hash."""

    start: np.ndarray
    windows: np.ndarray
    bucket: np.ndarray

    def take(self, indexer: np.ndarray) -> Runs:
        return Runs(*(column[indexer] for column in self))

    def joined_with(self, other: Runs) -> Runs:
        return Runs(*map(np.concatenate, zip(self, other)))

    def cut_to(self, max_windows: int) -> Runs:
        run, part = lengths_to_indices(-(-self.windows // max_windows))
        offset = part * max_windows
        return Runs(
            self.start[run] + offset,
            np.minimum(self.windows[run] - offset, max_windows),
            self.bucket[run],
        )


def find_duplicate_spans(
    docs: DataFrame,
    min_bytes: int = 50,
    whole_characters: bool = False,
    sizes: TaskSizes = TaskSizes(),
) -> DataFrame:
    """Find all bytes covered by a ``min_bytes`` window that also occurs in a document with a smaller ``doc_id``.

    Returns the columns of ``docs`` except ``text``, plus the text's UTF-8 length ``n_bytes``, the maximal duplicate
    ``spans`` (zero-based ``start``, exclusive ``end``) and the remaining bytes in ``kept``. With ``whole_characters``,
    spans expand to character boundaries. Matches never cross documents and are evaluated on the original input.

    Null text is treated as empty, and a null ``doc_id`` sorts last. Rows sharing a ``doc_id`` are not deduplicated
    against each other, and each produces an output row. Result columns replace input columns with the same names.
    """
    return unwrap_row(
        _compute_duplicate_spans(docs, min_bytes, whole_characters, sizes),
        "n_bytes",
        "spans",
        "kept",
    ).drop("text")


def remove_duplicate_spans(
    docs: DataFrame, min_bytes: int = 50, sizes: TaskSizes = TaskSizes()
) -> DataFrame:
    """Remove the spans found by ``find_duplicate_spans`` from each text, dropping fully duplicated documents.

    Null and empty texts are left unchanged.
    """
    deduplicated = _compute_duplicate_spans(docs, min_bytes, True, sizes).where(
        "n_bytes = 0 OR length(kept) > 0"
    )
    text = F.when(F.col("row.text").isNotNull(), F.col("kept").cast("string"))
    return unwrap_row(
        deduplicated.withColumn("row", F.col("row").withField("text", text))
    )


def _compute_duplicate_spans(
    docs: DataFrame, depth: int, whole_characters: bool, sizes: TaskSizes
) -> DataFrame:
    if depth < 16:
        raise ValueError("min_bytes must be at least 16")
    rows = wrap_row(
        docs,
        id=F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ID)),
        text=text_or_empty().cast("binary"),
    )
    rows = rows.withColumn(
        "row", F.col("row").withField("text", F.left("row.text", F.lit(0)))
    )
    chunks = _with_shared_runs(store_chunks(rows, sizes.chunk_bytes), depth, sizes)
    n_chunks, n_runs = chunks.totals("n_runs")
    n_shards = choose_num_partitions(
        docs.sparkSession, n_runs * RECORDS_PER_RUN, sizes.shard_records
    )
    router = ShuffleRouter(max(n_shards, n_chunks), sizes.fan_out)

    @releasing
    def build_requests(record: Record) -> tuple[np.ndarray, Columns]:
        chunk = _Chunk(record, depth)
        runs = Runs(*unpack_columns(record["asked"]))
        columns = [
            chunk.pieces(runs),
            runs.windows,
            chunk.ids_at(runs.start),
            runs.bucket.astype(np.uint16),
        ]
        return assign_shards(runs.bucket, n_shards), columns

    @releasing
    def remove_spans(record: Record, messages: pa.Table) -> pa.Table:
        chunk = _Chunk(record, depth)
        start, windows, pending_start, pending_windows, request_ids = unpack_columns(
            record["runs"]
        )
        if messages.num_rows:
            is_duplicate = np.unpackbits(
                unpack_responses(messages)[0][request_ids],
                axis=1,
                count=chunk.run_windows + 1,
            ).view(bool)
            is_duplicate &= np.arange(chunk.run_windows + 1) < pending_windows[:, None]
            run, edge = np.nonzero(np.diff(is_duplicate, axis=1, prepend=False))
            start = np.concatenate([start, pending_start[run[::2]] + edge[::2]])
            windows = np.concatenate([windows, edge[1::2] - edge[::2]])
        return chunk.without(start, start + windows + depth - 1, whole_characters)

    requesters = chunks.rows.select("key", "rows", "asked")
    responses = router.ask(
        requesters,
        build_requests,
        releasing(lambda _, requests: [_flag_duplicate_windows(*requests, depth)]),
    )
    return router.meet(
        chunks, responses, remove_spans, wrapped_row_schema(rows, RESULT_SCHEMA)
    )


def _with_shared_runs(
    chunks: ScratchTable, depth: int, sizes: TaskSizes
) -> ScratchTable:
    """Replace ``chunks`` with a table that also lists each chunk's runs whose anchor occurs more than once.

    The ``runs`` column packs the duplicates found within the chunk, followed by the runs pending a shard lookup.
    The ``asked`` column holds the distinct pending runs.
    """
    n_chunks, n_bytes = chunks.totals("n_bytes")
    router = ShuffleRouter(
        choose_num_partitions(chunks.rows.sparkSession, n_chunks, 1), sizes.fan_out
    )
    key_bits = min(64, n_bytes.bit_length() + 6)

    @releasing
    def count_anchors(record: Record) -> Columns:
        return np.unique(
            _Chunk(record, depth).runs().bucket >> 64 - key_bits, return_counts=True
        )

    @releasing
    def classify_runs(record: Record, messages: pa.Table) -> pa.Table:
        chunk = _Chunk(record, depth)
        runs = chunk.runs()
        anchor_counts = unpack_responses(messages)[0][
            distinct([runs.bucket >> 64 - key_bits])[1]
        ]
        is_hot = anchor_counts * RECORDS_PER_RUN > sizes.shard_records
        duplicates, hot_runs, _ = chunk.settle(runs.take(is_hot))
        candidates = runs.take((anchor_counts > 1) & ~is_hot).joined_with(
            chunk.by_content(hot_runs)
        )
        new_duplicates, pending_runs, request_ids = chunk.settle(candidates)
        duplicates = duplicates.joined_with(new_duplicates)
        requests = pending_runs.take(np.unique(request_ids, return_index=True)[1])
        return pa.table(
            {
                "key": [record["key"]],
                "rows": [record["rows"]],
                "runs": [
                    pack_columns([*duplicates[:2], *pending_runs[:2], request_ids])
                ],
                "asked": [pack_columns(requests)],
                "n_runs": [len(requests.start)],
            }
        )

    anchor_totals = router.tally(chunks.rows, count_anchors, key_bits)
    schema = "key long, rows binary, runs binary, asked binary, n_runs long"
    chunks_with_runs = ScratchTable(
        router.meet(chunks, anchor_totals.rows, classify_runs, schema),
        "runs",
        packed=True,
    )
    anchor_totals.discard()
    chunks.discard()
    return chunks_with_runs


class _Chunk:
    """The texts of one chunk, concatenated into a single byte buffer."""

    def __init__(self, record: Record, depth: int):
        self.rows = deserialize_batch(record["rows"])
        self.depth = depth
        self.anchor_bytes = depth // 16 * 8
        self.run_windows = depth - self.anchor_bytes + 1
        self.text, self.bounds = texts_to_buffers(self.rows["text"])
        self.padded = np.concatenate([self.text, np.zeros(2 * depth, np.uint8)])

    def document_at(self, offsets: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, offsets, "right") - 1

    def ids_at(self, offsets: np.ndarray) -> np.ndarray:
        return self.rows["id"].to_numpy()[self.document_at(offsets)]

    def runs(self) -> Runs:
        """Group all windows that fit within a single document into runs that share an anchor."""
        window_counts = np.maximum(np.diff(self.bounds) - self.depth + 1, 0)
        span_lengths = np.stack(
            [window_counts, np.diff(self.bounds) - window_counts], axis=1
        ).ravel()
        is_valid = np.repeat(np.tile([True, False], len(window_counts)), span_lengths)
        starts = [np.empty(0, np.int64)]
        anchors = [np.empty(0, np.uint64)]
        for block_start in range(0, len(is_valid), CACHE_BYTES // 4):
            block_mask = is_valid[block_start : block_start + CACHE_BYTES // 4]
            min_hashes = self._anchors(block_start, len(block_mask))
            run_starts = np.flatnonzero(is_run_start([min_hashes, block_mask]))
            starts.append(block_start + run_starts)
            anchors.append(min_hashes[run_starts])
        start = np.concatenate(starts)
        runs = Runs(
            start, np.diff(start, append=len(is_valid)), mix64(np.concatenate(anchors))
        )
        return runs.take(is_valid[start]).cut_to(self.run_windows)

    def _anchors(self, start: int, count: int) -> np.ndarray:
        words = _sliding_word64_view(self.padded, "<u8")[
            start : start + count + self.depth
        ].copy()
        n_qgrams = count + self.run_windows - 1
        min_hashes = hash_rows(
            [
                words[offset : offset + n_qgrams]
                for offset in range(0, self.anchor_bytes, 8)
            ]
        )
        width = 1
        while width < self.run_windows:
            step = min(width, self.run_windows - width)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step
        return min_hashes

    def by_content(self, runs: Runs) -> Runs:
        """Split ``runs`` into single windows, each bucketed by a hash of its full content."""
        single_windows = runs.cut_to(1)
        words = _sliding_word64_view(self.padded, "<u8")
        bucket = words[single_windows.start + self.depth - 8]
        for offset in range(0, self.depth - 8, 8):
            bucket = mix64(bucket) + words[single_windows.start + offset]
        return single_windows._replace(bucket=mix64(bucket))

    def pieces(self, runs: Runs) -> np.ndarray:
        """Return the bytes of each run as one zero-padded row."""
        width = self.depth + self.run_windows - 1
        masks = np.tri(self.run_windows, width, self.depth - 1, np.uint8) * 255
        return (
            sliding_window_view(self.padded, width)[runs.start]
            & masks[runs.windows - 1]
        )

    def settle(self, runs: Runs) -> tuple[Runs, Runs, np.ndarray]:
        """Return runs that duplicate an earlier document in this chunk, then the rest and their dictionary codes."""
        codes, n_unique = _factorise_pieces(self.pieces(runs), runs.windows)
        doc_ids = self.ids_at(runs.start)
        is_duplicate = doc_ids > min_by(codes, doc_ids, n_unique)[codes]
        return runs.take(is_duplicate), runs.take(~is_duplicate), codes[~is_duplicate]

    def without(
        self, starts: np.ndarray, ends: np.ndarray, whole_characters: bool
    ) -> pa.Table:
        """Remove the given byte spans, which may overlap, and return the result rows."""
        order = argsort_rows([starts])
        starts = starts[order]
        ends = np.maximum.accumulate(ends[order])
        doc_index = self.document_at(starts)
        for _ in range(3 if whole_characters else 0):
            starts = starts - (
                (self.padded[starts] >> 6 == 2) & (starts > self.bounds[doc_index])
            )
            ends = ends + (
                (self.padded[ends] >> 6 == 2) & (ends < self.bounds[doc_index + 1])
            )
        is_span_start = is_run_start([doc_index]) | (starts > np.roll(ends, 1))
        starts = starts[is_span_start]
        ends = ends[np.roll(is_span_start, -1)]
        doc_index = doc_index[is_span_start]
        span_lengths = np.diff(
            np.stack([starts, ends], axis=1).ravel(), prepend=0, append=len(self.text)
        )
        remaining_bytes = self.text[
            np.repeat(np.arange(len(span_lengths)) % 2 == 0, span_lengths)
        ]
        first_span = np.searchsorted(doc_index, np.arange(len(self.bounds)))
        doc_starts = self.bounds[doc_index]
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        return pa.table(
            {
                "row": self.rows["row"],
                "n_bytes": np.diff(self.bounds),
                "spans": pa.ListArray.from_arrays(first_span.astype(np.int32), spans),
                "kept": buffers_to_texts(
                    remaining_bytes,
                    self.bounds - lengths_to_offsets(ends - starts)[first_span],
                    pa.binary(),
                ),
            }
        )


def _sliding_word64_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a view of the 64-bit word that starts at each byte offset."""
    return np.ndarray(len(data) - 7, dtype, data, strides=(1,))


def _factorise_pieces(
    segments: np.ndarray, windows: np.ndarray
) -> tuple[np.ndarray, int]:
    """Dictionary-encode ``segments``, returning each segment's code and the number of distinct codes."""
    rows = np.hstack([segments, windows.astype(np.uint32)[:, None].view(np.uint8)])
    values = pa.Array.from_buffers(
        pa.binary(rows.shape[1]), len(rows), [None, pa.py_buffer(rows.ravel())]
    )
    encoded = values.dictionary_encode()
    return encoded.indices.to_numpy(), len(encoded.dictionary)


def _flag_duplicate_windows(
    segments: np.ndarray,
    windows: np.ndarray,
    doc_ids: np.ndarray,
    bucket: np.ndarray,
    depth: int,
):
    """Return a bitmask for each run in a shard, flagging windows that also occur in a document with a smaller ID."""
    codes, n_unique = _factorise_pieces(segments, windows)
    min_doc_ids = min_by(codes, doc_ids, n_unique)
    first_index = min_by(codes, np.arange(len(codes)), n_unique)
    is_duplicate = np.zeros((n_unique, segments.shape[1] - depth + 1), bool)
    order = argsort_rows([bucket[first_index]])
    order = order[np.bincount(bucket[first_index])[bucket[first_index[order]]] > 1]
    bucket_starts = np.flatnonzero(is_run_start([bucket[first_index[order]]]))
    batch_starts = bucket_starts[
        is_run_start([bucket_starts * segments.shape[1] // CACHE_BYTES])
    ]
    for batch in np.split(order, batch_starts)[1:]:
        batch_windows = windows[first_index[batch]]
        pointers = bucket_pointers(
            segments[first_index[batch]], batch_windows + depth - 1, depth
        )
        run, window = lengths_to_indices(batch_windows)
        final_bucket = pointers[run, window]
        window_doc_ids = min_doc_ids[batch][run]
        is_duplicate[batch[run], window] = (
            min_by(final_bucket, window_doc_ids, pointers.size)[final_bucket]
            < window_doc_ids
        )
    bitmasks = np.packbits(is_duplicate, axis=1)[codes]
    bitmasks[doc_ids > min_doc_ids[codes]] = 255
    return bitmasks


def bucket_pointers(
    segments: np.ndarray, lengths: np.ndarray, depth: int
) -> np.ndarray:
    """Sort the suffixes of ``segments``, whose rows hold ``lengths`` bytes, by their first ``depth`` bytes.

    Returns the start of the suffix array bucket for each suffix of at least ``depth`` bytes. Suffixes are first
    bucketed by q-gram. Each bucket of two or more is then sorted by the pointers at later offsets and split. The
    updated pointers represent longer prefixes, so each level of recursion triples the sorted prefix length.
    """
    suffix_lengths = (
        lengths.astype(np.int32)[:, None] - np.arange(segments.shape[1], dtype=np.int32)
    ).ravel()
    pointers = np.zeros(segments.size, np.int32)

    def refine(suffixes: np.ndarray, keys: Columns, sorted_depth: int) -> None:
        keys = [pointers[suffixes], *keys]
        order = argsort_rows(keys)
        suffixes, keys = suffixes[order], [key[order] for key in keys]
        was_first = is_run_start(keys[:1])
        is_first = is_run_start(keys)
        positions = np.arange(len(suffixes), dtype=np.int32)
        shift = np.maximum.accumulate(positions * is_first) - np.maximum.accumulate(
            positions * was_first
        )
        pointers[suffixes] = keys[0] + shift
        next_depth = min(depth, sorted_depth * (LATER_OFFSETS + 1))
        unresolved = suffixes[
            ~(is_first & np.roll(is_first, -1))
            & (suffix_lengths[suffixes] >= next_depth)
        ]
        if sorted_depth < depth and len(unresolved):
            offsets = [
                min(offset, next_depth - sorted_depth)
                for offset in range(sorted_depth, next_depth, sorted_depth)
            ]
            refine(
                unresolved,
                [pointers[unresolved + offset] for offset in offsets],
                next_depth,
            )

    all_suffixes = np.flatnonzero(suffix_lengths >= Q_GRAM)
    q_grams = (
        _sliding_word64_view(np.append(segments, np.zeros(7, np.uint8)), ">u8").astype(
            np.uint64
        )
        >> 64 - 8 * Q_GRAM
    )
    refine(all_suffixes, [q_grams[all_suffixes]], Q_GRAM)
    return pointers.reshape(segments.shape)
