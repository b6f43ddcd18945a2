"""Chunks of documents and their words, as Arrow and NumPy arrays, and the same notions as column expressions."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwatch.llm.arrays import lengths_to_offsets
from meterwatch.llm.scratch import ScratchTable

NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"
ROW_BYTES = 16
CHUNK_NUMBER_BITS = 20
PUNCTUATION_AS_SPACE = np.array(
    [code if code > 127 or chr(code).isalnum() else 32 for code in range(256)], np.uint8
)


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and nothing else."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: Column) -> Column:
    """The number of runs of characters other than ASCII white space."""
    return F.regexp_count(text, F.lit(NON_WHITESPACE_PATTERN)).cast("long")


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches with about ``chunk_bytes`` in their column ``text``. No text is ever cut."""
    waiting: list[pa.RecordBatch] = []
    filled = 0
    for batch in batches:
        ends = lengths_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + ROW_BYTES
        )
        start = 0
        while start < batch.num_rows:
            stop = min(
                int(np.searchsorted(ends, ends[start] + chunk_bytes - filled)),
                batch.num_rows,
            )
            waiting.append(batch.slice(start, stop - start))
            filled = filled + ends[stop] - ends[start]
            start = stop
            if filled >= chunk_bytes:
                yield pa.concat_batches(waiting)
                waiting, filled = [], 0
    if waiting:
        yield pa.concat_batches(waiting)


def iter_keyed_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Chunks with a key that is unique in the stage. Write them to a table before anything relies on the keys."""
    return enumerate(
        iter_chunks(batches, chunk_bytes),
        TaskContext.get().partitionId() << CHUNK_NUMBER_BITS,
    )


def serialize_batch(batch: pa.RecordBatch) -> bytes:
    """Rows of any types as one compressed value."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def deserialize_batch(data: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        data, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def store_chunks(rows: DataFrame, chunk_bytes: int) -> ScratchTable:
    """Write ``rows`` as a table of chunks: ``key``, the frozen ``rows``, and the ``n_bytes`` of their texts."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, chunk in iter_keyed_chunks(batches, chunk_bytes):
            size = len(texts_to_buffers(chunk["text"])[0])
            yield pa.record_batch(
                {"key": [key], "rows": [serialize_batch(chunk)], "n_bytes": [size]}
            )

    return ScratchTable(
        rows.mapInArrow(cut, "key long, rows binary, n_bytes long"),
        "chunks",
        packed=True,
    )


def texts_to_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all ``texts`` end to end, and the offsets at which each starts and the last ends."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def buffers_to_texts(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType
) -> pa.Array:
    """The reverse of ``bytes_of``, as strings or binary values."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def hash_strings(strings: pa.Array) -> np.ndarray:
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


@dataclass(frozen=True)
class TokenisedTexts:
    """The words of some texts: the ``distinct`` ones, each word's place among them, and the count per text."""

    distinct: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> TokenisedTexts:
        """Runs of characters other than ASCII white space."""
        pieces = pc.ascii_split_whitespace(texts)
        encoded = pieces.flatten().dictionary_encode()
        is_word = pc.binary_length(encoded.dictionary).to_numpy() > 0
        codes = encoded.indices.to_numpy()
        bounds = pieces.offsets.to_numpy()
        blanks = np.flatnonzero(~is_word[codes])
        renumbered = (np.cumsum(is_word) - 1)[np.delete(codes, blanks)]
        return cls(
            encoded.dictionary.filter(is_word),
            renumbered,
            np.diff(bounds - np.searchsorted(blanks, bounds)),
        )

    @classmethod
    def normalised(cls, texts: pa.Array) -> TokenisedTexts:
        """Words in lower case, set apart by ASCII white space or punctuation."""
        data, offsets = texts_to_buffers(pc.utf8_lower(texts))
        return cls.between_spaces(
            buffers_to_texts(PUNCTUATION_AS_SPACE[data], offsets, pa.string())
        )

    def text_numbers(self) -> np.ndarray:
        """Which text each word stands in."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)
