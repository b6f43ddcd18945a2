"""Tests for chat formatting. All chat turns are synthetic."""

from hashlib import sha256

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterwatch.llm.chat import audit_chats, format_chats, with_text_parts
from meterwatch.llm.chat_template import (
    ChatParams,
    TurnWriter,
    escape,
    parse_turns,
    unescape,
)
from meterwatch.session import create_local_dataframe

CONTROL_TOKENS = ["<|", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>"]
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from(
        [*CONTROL_TOKENS, "<", "[", "\\", "|", "end|>", "/s>", "INST]", "é"]
    )
).map("".join)
PART_SCHEMA = "type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int"
TEXT_TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


@given(ADVERSARIAL_TEXT)
def test_escaping_leaves_no_control_tokens_and_round_trips(text):
    assert not any(token in escape(text) for token in CONTROL_TOKENS)
    assert unescape(escape(text)) == text


@given(ADVERSARIAL_TEXT, st.lists(ADVERSARIAL_TEXT))
def test_roles_and_text_parts_cannot_inject_turns(role, texts):
    writer = TurnWriter(role, ChatParams(), len)
    for text in texts:
        writer.visit({"text": text})
    assert (
        list(parse_turns(writer.finish()["formatted"] * 2))
        == [(role, "".join(texts))] * 2
    )


def test_attachments_become_ordered_placeholders_with_token_counts(spark):
    user_parts = [
        {"type": "image", "uri": "a.png", "width": 56, "height": 57},
        {"type": "text", "text": "Compare <|image|> with"},
        {"type": "AUDIO", "uri": "b.wav", "seconds": 2.01},
        None,
    ]
    assistant_parts = [
        {"text": "See"},
        {"type": "document", "uri": "c.pdf", "pages": 2},
        {"text": "here"},
        {"type": "video"},
    ]
    rows = [
        (1, 1, "assistant", assistant_parts),
        (1, 0, "user", user_parts),
        (1, 2, None, None),
    ]
    turns = create_local_dataframe(
        spark,
        rows,
        f"conv_id long, turn long, role string, parts array<struct<{PART_SCHEMA}>>",
    )
    (chat,) = format_chats(turns).collect()
    assert chat.formatted == (
        "<|turn|>user<|says|><|image|>Compare <\\|image|> with<|audio|><|end|>"
        "<|turn|>assistant<|says|>See<|document|>here<|file|><|end|><|turn|><|says|><|end|>"
    )
    token_counts = [
        (attachment.uri, attachment.n_tokens) for attachment in chat.attachments
    ]
    assert token_counts == [("a.png", 6), ("b.wav", 51), ("c.pdf", 512), (None, 256)]
    assert all(
        chat.formatted.startswith(f"<|{attachment.type}|>", attachment.start)
        for attachment in chat.attachments
    )
    assert [chat.formatted[span.start : span.end] for span in chat.loss_spans] == [
        "See",
        "here",
    ]
    assert chat.attachments[0].first_token == 3
    assert chat.attachments[-1].first_token + 256 + 4 == chat.n_tokens


def test_long_and_edge_case_conversations_round_trip(spark):
    long_chat = [
        (1, turn, ("user", "assistant")[turn % 2], f"</s> {turn} \N{SNOWMAN}\N{ROCKET}")
        for turn in range(300)
    ]
    edge_cases = [
        (2, -1, None, None),
        (2, 0, "assistant", "a"),
        (2, 0, "assistant", "b"),
        (2, 0, "assistant", "b"),
    ]
    rows = [
        *long_chat,
        *edge_cases,
        (2, None, "user", "x " * 50_000),
        (None, 0, "assistant", ""),
    ]
    turns = with_text_parts(
        create_local_dataframe(spark, rows[::-1], TEXT_TURNS_SCHEMA).withColumn(
            "section", F.lit("clash")
        )
    )
    chats = format_chats(turns, piece_chars=500)
    assert chats.where("conv_id = 1").agg(F.max(F.length("formatted"))).first()[0] < 600
    actual = {row.conv_id: row[1:5] for row in audit_chats(chats).collect()}
    for conv_id in (1, 2, None):
        conv_turns = [
            (role or "", text or "")
            for row_conv_id, _, role, text in rows
            if row_conv_id == conv_id
        ]
        transcript = "".join(f"{role}\n{text}\n" for role, text in conv_turns)
        loss_text = "".join(text for role, text in conv_turns if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        assert actual.pop(conv_id) == (
            len(conv_turns),
            digests[0],
            len(loss_text),
            digests[1],
        )
    assert not actual


def test_empty_input_returns_no_rows(spark):
    assert (
        audit_chats(
            format_chats(
                with_text_parts(create_local_dataframe(spark, [], TEXT_TURNS_SCHEMA))
            )
        ).collect()
        == []
    )
