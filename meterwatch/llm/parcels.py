"""Shuffle large numbers of small records as batched, compressed messages.

One Spark row per token costs about forty bytes and several microseconds at every step. Instead, each task sorts its
records by destination and emits one row per destination: a *message* of compressed columns. Spark groups messages by
``key``. Senders pre-aggregate, so even the most frequent n-gram reaches its shard only once per chunk of text.
"""

from __future__ import annotations

import gc
import math
import struct
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwatch.llm.arrays import (
    Columns,
    distinct,
    mix64,
    argsort_rows,
    is_run_start,
    sum_by,
)
from meterwatch.llm.scratch import MAX_BUCKETS, ScratchTable, choose_num_partitions
from meterwatch.operators.joins import cogroup

Record = dict[str, Any]

MESSAGE_SCHEMA = "key long, sender long, data binary"
KEYS_PER_TASK = 4
GC_FREEZE_THRESHOLD = 20_000
# Packed column header: dtype, row count, bytes per matrix row, byte plane count, delta-encoding flag, first value.
HEADER_FORMAT = "<cIIB?Q"


@dataclass(frozen=True)
class TaskSizes:
    """Limits on how much data a task holds at once. These affect the execution plan, never the result."""

    chunk_bytes: int = 6_000_000
    shard_records: int = 900_000
    fan_out: int = 1024


def pack_columns(
    columns: Columns, compressor: zstandard.ZstdCompressor | None = None
) -> bytes:
    """Compress numeric columns by byte plane, delta-encoding ascending ones. Byte matrices are compressed as is."""
    headers, planes = [bytes([len(columns)])], []
    for column in columns:
        if column.ndim == 2:
            headers.append(struct.pack(HEADER_FORMAT, b"B", *column.shape, 0, False, 0))
            planes.append(column.ravel())
            continue
        bits = column.view(f"u{column.itemsize}")
        is_delta = len(bits) > 1 and bool((bits[1:] >= bits[:-1]).all())
        first = int(bits[0]) if is_delta else 0
        bits = bits[1:] - bits[:-1] if is_delta else bits
        n_planes = (int(bits.max(initial=0)).bit_length() + 7) // 8
        headers.append(
            struct.pack(
                HEADER_FORMAT,
                column.dtype.char.encode(),
                len(column),
                0,
                n_planes,
                is_delta,
                first,
            )
        )
        planes += [
            (bits >> 8 * plane if plane else bits).astype(np.uint8)
            for plane in range(n_planes)
        ]
    stream = (compressor or zstandard.ZstdCompressor(1)).compressobj(
        sum(map(len, planes))
    )
    blocks = [
        stream.compress(plane) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([*headers, *blocks, stream.flush()])


def unpack_columns(
    data: bytes, decompressor: zstandard.ZstdDecompressor | None = None
) -> list[np.ndarray]:
    """Decode columns serialised by ``pack_columns``."""
    body_offset = 1 + data[0] * struct.calcsize(HEADER_FORMAT)
    remaining = np.frombuffer(
        (decompressor or zstandard.ZstdDecompressor()).decompress(data[body_offset:]),
        np.uint8,
    )
    columns = []
    for type_code, n_rows, row_bytes, n_planes, is_delta, first in struct.iter_unpack(
        HEADER_FORMAT, data[1:body_offset]
    ):
        if row_bytes:
            columns.append(remaining[: n_rows * row_bytes].reshape(n_rows, row_bytes))
            remaining = remaining[n_rows * row_bytes :]
            continue
        dtype = np.dtype(type_code.decode())
        bits = np.zeros(n_rows, f"<u{dtype.itemsize}")
        byte_view = bits[int(is_delta) :].view(np.uint8).reshape(-1, dtype.itemsize)
        for plane in range(n_planes):
            byte_view[:, plane], remaining = (
                remaining[: len(byte_view)],
                remaining[len(byte_view) :],
            )
        if is_delta:
            bits[0] = first
            np.cumsum(bits, out=bits)
        columns.append(bits.view(dtype))
    return columns


def unpack_messages(messages: pa.Table) -> list[np.ndarray]:
    """Unpack ``messages`` and concatenate their columns in sender order. Empty input returns no columns."""
    decompressor = zstandard.ZstdDecompressor()
    order = np.argsort(messages["sender"].to_numpy())
    unpacked = [
        unpack_columns(messages["data"][i].as_py(), decompressor) for i in order
    ]
    return [np.concatenate(parts) for parts in zip(*unpacked)]


def assign_shards(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Range-partition 64-bit hashes into ``n_shards`` shards, so that sorted hashes are also sorted by shard."""
    return ((hashes >> 32) * np.uint64(n_shards) >> 32).astype(np.uint32)


def iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[Record]:
    """Yield wide rows, such as chunks and shards, one at a time."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield from batch.slice(i, 1).to_pylist()


@dataclass(frozen=True)
class ShuffleRouter:
    """Routes records from up to ``width`` senders to up to ``width`` destinations.

    Each sender emits at most ``fan_out`` messages. If there are more destinations, records are rebatched in additional
    shuffles, so that messages stay large regardless of corpus size.
    """

    width: int
    fan_out: int

    def parcels(
        self, sender: int, destinations: np.ndarray, columns: Columns, hop: int = 1
    ) -> pa.Table:
        """Batch records into message rows for this hop towards their ``destinations``."""
        _freeze_gc()
        if self.fan_out**hop < self.width:
            destinations, columns = mix64(destinations) % np.uint64(
                self.fan_out**hop
            ), [destinations, *columns]
        if (destinations[1:] < destinations[:-1]).any():
            order = argsort_rows([destinations])
            destinations, columns = destinations[order], [
                column[order] for column in columns
            ]
        starts = np.flatnonzero(is_run_start([destinations]))
        compressor = zstandard.ZstdCompressor(1)
        spans = zip(starts, [*starts[1:], len(destinations)])
        data = [
            pack_columns([column[start:end] for column in columns], compressor)
            for start, end in spans
        ]
        senders = np.full(len(data), sender, np.int64)
        return pa.table(
            {
                "key": destinations[starts].astype(np.int64),
                "sender": senders,
                "data": pa.array(data, pa.binary()),
            }
        )

    def deliver(self, messages: DataFrame, hop: int = 1) -> DataFrame:
        """Relay ``messages`` until each is keyed by its final destination."""
        if self.fan_out**hop >= self.width:
            return messages

        def relay(group: pa.Table) -> pa.Table:
            destinations, *columns = unpack_messages(group)
            return self.parcels(
                group["relay"][0].as_py(), destinations, columns, hop + 1
            )

        salted = messages.withColumn(
            "relay",
            F.pmod(F.xxhash64("sender"), math.ceil(self.width / self.fan_out**hop)),
        )
        groups = salted.repartition(
            self.tasks(messages.sparkSession), "key", "relay"
        ).groupBy("key", "relay")
        return self.deliver(groups.applyInArrow(relay, MESSAGE_SCHEMA), hop + 1)

    def tasks(self, spark: SparkSession) -> int:
        """Return the task count, capped at ``MAX_BUCKETS``. The cap is safe because tasks process one key at a time."""
        return min(choose_num_partitions(spark, self.width, KEYS_PER_TASK), MAX_BUCKETS)

    def send(
        self,
        senders: DataFrame,
        route_fn: Callable[[Record], tuple[np.ndarray, Columns]],
    ) -> DataFrame:
        """Build and route messages for all ``senders``. ``route_fn`` returns one sender's destinations and records."""

        def build_messages(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for sender in iter_records(batches):
                yield from self.parcels(sender["key"], *route_fn(sender)).to_batches()

        return self.deliver(senders.mapInArrow(build_messages, MESSAGE_SCHEMA))

    def gather(
        self,
        messages: DataFrame,
        func: Callable[[int, pa.Table], pa.Table],
        schema: Any,
    ) -> DataFrame:
        """Group ``messages`` by key and call ``func`` with each key and its messages."""
        groups = messages.repartition(self.tasks(messages.sparkSession), "key").groupBy(
            "key"
        )
        return groups.applyInArrow(
            lambda key, group: func(key[0].as_py(), group), schema
        )

    def meet(
        self,
        table: ScratchTable,
        messages: DataFrame,
        func: Callable[[Record, pa.Table], pa.Table],
        schema: Any,
    ) -> DataFrame:
        """Cogroup ``table`` and ``messages`` by key and apply ``func``. A missing row becomes a key-only record."""
        if table.buckets:
            groups = table.rows.groupBy("key").cogroup(messages.groupBy("key"))
        else:
            groups = cogroup(
                table.rows, messages, ["key"], self.tasks(messages.sparkSession)
            )

        def process_group(key: tuple, rows: pa.Table, group: pa.Table) -> pa.Table:
            return func(
                rows.to_pylist()[0] if rows.num_rows else {"key": key[0].as_py()}, group
            )

        return groups.applyInArrow(process_group, schema)

    def ask(
        self,
        requesters: DataFrame,
        request_fn: Callable[[Record], tuple[np.ndarray, Columns]],
        response_fn: Callable[[Record, Columns], Columns],
        table: ScratchTable | None = None,
    ) -> DataFrame:
        """Send requests to shards and route one response back for each. Decode the result with ``unpack_responses``.

        ``response_fn`` receives the shard's row of ``table`` and the records sent to it by all requesters.
        """

        def with_request_ids(requester: Record) -> tuple[np.ndarray, Columns]:
            shard_ids, columns = request_fn(requester)
            return shard_ids, [
                np.full(len(shard_ids), requester["key"]),
                np.arange(len(shard_ids), dtype=np.uint32),
                *columns,
            ]

        def reply(shard: Record, messages: pa.Table) -> pa.Table:
            if not messages.num_rows:
                return self.parcels(shard["key"], np.empty(0, np.int64), [])
            requester_keys, request_ids, *columns = unpack_messages(messages)
            return self.parcels(
                shard["key"],
                requester_keys,
                [request_ids, *response_fn(shard, columns)],
            )

        requests = self.send(requesters, with_request_ids)
        if table is None:
            return self.deliver(
                self.gather(
                    requests,
                    lambda key, messages: reply({"key": key}, messages),
                    MESSAGE_SCHEMA,
                )
            )
        return self.deliver(self.meet(table, requests, reply, MESSAGE_SCHEMA))

    def tally(
        self,
        requesters: DataFrame,
        count_fn: Callable[[Record], Columns],
        key_bits: int = 64,
    ) -> ScratchTable:
        """Sum counts by key across all requesters and send each requester the totals for its keys.

        ``count_fn`` returns one requester's sorted keys, uniform over ``key_bits`` bits, and their local counts.
        """
        keys_per_shard = np.uint64((1 << key_bits) // max(self.width, 2) + 1)

        def build_requests(requester: Record) -> tuple[np.ndarray, Columns]:
            keys, counts = count_fn(requester)
            return keys // keys_per_shard, [keys % keys_per_shard, counts]

        def sum_counts(_: Record, requests: Columns) -> Columns:
            (keys,), inverse = distinct(requests[:1])
            return [sum_by(inverse, requests[1], len(keys))[inverse]]

        return ScratchTable(
            self.ask(requesters, build_requests, sum_counts), "tallies", packed=True
        )


def unpack_responses(messages: pa.Table, n_columns: int = 1) -> list[np.ndarray]:
    """Unpack one requester's responses in request order."""
    if not messages.num_rows:
        return [np.empty(0, np.int64)] * n_columns
    request_ids, *values = unpack_messages(messages)
    if (request_ids[1:] < request_ids[:-1]).any():
        order = argsort_rows([request_ids])
        return [column[order] for column in values]
    return values


def _freeze_gc() -> None:
    """Exclude loaded libraries from the worker's GC after each task. Scanning them takes as long as a small task."""
    if len(gc.get_objects(generation=2)) > GC_FREEZE_THRESHOLD:
        gc.freeze()
