"""Format conversations with typed content parts for training."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterwatch.llm.chat_template import ChatParams, TurnWriter, parse_turns, unescape
from meterwatch.llm.text import text_or_empty

DEFAULT_TOKENIZER = "piece_bpe_32k.model"
TURNS_PER_SECTION = 64
PIECE_CHARS = 1 << 20
BATCH_ROWS = 64
FORMATTED_TURN_SCHEMA = (
    "formatted string, n_tokens long, loss_spans array<struct<start: long, end: long>>, "
    "attachments array<struct<type: string, uri: string, start: long, first_token: long, n_tokens: long>>"
)
DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def with_text_parts(turns: DataFrame) -> DataFrame:
    """Wrap each turn's ``text`` in the ``parts`` column that ``format_chats`` expects."""
    return turns.withColumn(
        "parts",
        F.array(F.struct(F.lit("text").alias("type"), text_or_empty().alias("text"))),
    )


def format_chats(
    turns: DataFrame,
    tokenizer_path: str | None = None,
    params: ChatParams = ChatParams(),
    piece_chars: int = PIECE_CHARS,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts`` as conversations.

    A part is a struct with a ``type`` and type-specific fields: either ``text``, or a ``uri`` with ``width`` and
    ``height``, ``seconds`` or ``pages``. ``tokenizer_path`` points to a SentencePiece model, by default in the
    ``TOKENIZER_DIR`` directory. The file only needs to exist on the driver.

    The result has ``conv_id``, ``section``, ``piece``, ``n_turns``, the ``formatted`` text, ``n_tokens`` with
    attachments expanded, the ``loss_spans`` to train on, and the ordered ``attachments``. Offsets are zero-based and
    relative to the row. Most conversations fit in one row. Long ones are split at turn boundaries into sections of 64
    turn numbers and pieces of about ``piece_chars`` characters, so no row or task has to hold a whole conversation.

    Null roles, parts and texts are treated as empty. Null turn numbers sort last, ties are broken by formatted text,
    and duplicate rows are kept. Rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    model_bytes = Path(
        tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_bytes()
    turn_type = pa.struct(to_arrow_schema(StructType.fromDDL(FORMATTED_TURN_SCHEMA)))

    @F.arrow_udf(FORMATTED_TURN_SCHEMA)
    def format_turns_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)

        def format_turn(role: pa.Scalar, parts: pa.Scalar) -> dict:
            writer = TurnWriter(
                role.as_py(), params, lambda text: len(tokenizer.encode(text))
            )
            for part in parts.as_py() or ():
                writer.visit(part)
            return writer.finish()

        return (
            pa.array(list(map(format_turn, roles, parts)), turn_type)
            for roles, parts in batches
        )

    formatted_df = turns.select(
        "conv_id",
        "turn",
        format_turns_udf(text_or_empty("role"), "parts").alias("flat"),
    )
    formatted_df = formatted_df.select(
        "conv_id",
        "turn",
        F.floor(F.col("turn") / TURNS_PER_SECTION).alias("section"),
        "flat.*",
    )
    return _assemble_conversations(formatted_df, piece_chars)


def _assemble_conversations(turns: DataFrame, piece_chars: int) -> DataFrame:
    turn_window = Window.partitionBy("conv_id", "section").orderBy(
        "turn", "formatted", F.to_json("attachments")
    )
    cumulative_window = turn_window.rowsBetween(Window.unboundedPreceding, 0)
    turns_with_offsets = turns.withColumns(
        {
            "char": F.sum(F.length("formatted")).over(cumulative_window)
            - F.length("formatted"),
            "token": F.sum("n_tokens").over(cumulative_window) - F.col("n_tokens"),
        }
    )
    turn_struct = F.struct("char", "token", "formatted", "loss_spans", "attachments")
    pieces = turns_with_offsets.groupBy(
        "conv_id", "section", F.floor(F.col("char") / piece_chars).alias("piece")
    ).agg(
        F.array_sort(F.collect_list(turn_struct)).alias("turns"),
        F.sum("n_tokens").alias("n_tokens"),
    )

    def concat_turn_arrays(name: str, **offset_units: str):
        """Concatenate the turns' ``name`` arrays, converting offsets from turn-relative to piece-relative."""

        def shift_offsets(turn, entry):
            for field, unit in offset_units.items():
                entry = entry.withField(
                    field, entry[field] + turn[unit] - F.col("turns")[0][unit]
                )
            return entry

        arrays = F.transform(
            "turns",
            lambda turn: F.transform(
                turn[name], lambda entry: shift_offsets(turn, entry)
            ),
        )
        return F.flatten(arrays).alias(name)

    return pieces.select(
        "conv_id",
        "section",
        "piece",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join("turns.formatted", "").alias("formatted"),
        "n_tokens",
        concat_turn_arrays("loss_spans", start="char", end="char"),
        concat_turn_arrays("attachments", start="char", first_token="token"),
    )


def audit_chats(chats: DataFrame) -> DataFrame:
    """Parse formatted conversations and compute checksums for validating each against its source.

    ``turns_sha256`` covers role, newline, content, newline of each turn. ``loss_chars`` and ``loss_sha256`` cover the
    unescaped text in the loss spans. Hashing is sequential, so a conversation's pieces stream through one task.
    """
    schema = to_arrow_schema(StructType.fromDDL(DIGEST_SCHEMA))

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch.slice(offset, BATCH_ROWS)
            for batch in batches
            for offset in range(0, len(batch), BATCH_ROWS)
        )
        conversations = groupby(
            (piece for rows in slices for piece in rows.to_pylist()),
            itemgetter("conv_id"),
        )
        digests = [
            dict(zip(schema.names, (conv_id, *_digest(pieces))))
            for conv_id, pieces in conversations
        ]
        yield pa.RecordBatch.from_pylist(digests, schema)

    pieces = chats.select(
        F.col("conv_id").cast("long"), "section", "piece", "formatted", "loss_spans"
    )
    sorted_pieces = pieces.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_last("section"), "piece"
    )
    return sorted_pieces.mapInArrow(compute_digests, DIGEST_SCHEMA)


def _digest(pieces: Iterable[dict]) -> tuple[int, str, int, str, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for piece in pieces:
        formatted_chars += len(piece["formatted"])
        for role, content in parse_turns(piece["formatted"]):
            turns_hash.update(f"{role}\n{content}\n".encode())
            n_turns += 1
        for span in piece["loss_spans"]:
            loss_text = unescape(piece["formatted"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
