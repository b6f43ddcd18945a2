"""The chat template and a visitor that renders a turn's typed content parts with it.

A turn is ``<|turn|>role<|says|>content<|end|>``. Each attachment is rendered as a single placeholder, which the
trainer expands to the attachment's recorded token count.
"""

from __future__ import annotations

import math
import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

Part = Mapping[str, Any]

TURN = "<|turn|>"
SAYS = "<|says|>"
END = "<|end|>"
# Suffix patterns for the control tokens of this and other common templates, keyed by the token's first character.
CONTROL_TOKEN_SUFFIXES = {"<": r"\||/?s>|</?SYS>>", "[": r"/?INST\]"}
ESCAPE_POSITION_PATTERN = "|".join(
    rf"(?<={re.escape(prefix)})(?=\\*+(?:{suffix}))"
    for prefix, suffix in CONTROL_TOKEN_SUFFIXES.items()
)
TURN_PATTERN = re.compile(
    f"{re.escape(TURN)}(.*?){re.escape(SAYS)}(.*?){re.escape(END)}", re.DOTALL
)


def escape(text: str) -> str:
    """Insert a backslash after the first character of each control token, including already escaped ones."""
    return (
        re.sub(ESCAPE_POSITION_PATTERN, r"\\", text)
        if "<" in text or "[" in text
        else text
    )


def unescape(text: str) -> str:
    return (
        re.sub(rf"(?:{ESCAPE_POSITION_PATTERN})\\", "", text) if "\\" in text else text
    )


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Parse formatted text into one unescaped ``(role, content)`` pair per turn."""
    return (
        (unescape(turn[1]), unescape(turn[2]))
        for turn in TURN_PATTERN.finditer(formatted)
    )


@dataclass(frozen=True)
class ChatParams:
    """Loss masking and attachment token settings. Attachments of unknown size count as ``unknown_tokens``."""

    learned_roles: Sequence[str] = ("assistant",)
    learn_turn_end: bool = False
    image_patch_pixels: int = 28
    audio_tokens_per_second: float = 25.0
    document_tokens_per_page: int = 256
    unknown_tokens: int = 256


class PartVisitor(ABC):
    """Dispatches on each part's ``type``. A missing type defaults to text, and null parts are skipped."""

    def visit(self, part: Part | None) -> None:
        if part is not None:
            handlers = {
                "text": self.text,
                "image": self.image,
                "audio": self.audio,
                "document": self.document,
            }
            handlers.get((part.get("type") or "text").lower(), self.other)(part)

    @abstractmethod
    def text(self, part: Part) -> None:
        """Visit a part with a ``text`` field."""

    @abstractmethod
    def image(self, part: Part) -> None:
        """Visit an image part with a ``uri``, and a ``width`` and ``height`` in pixels."""

    @abstractmethod
    def audio(self, part: Part) -> None:
        """Visit an audio part with a ``uri`` and a duration in ``seconds``."""

    @abstractmethod
    def document(self, part: Part) -> None:
        """Visit a document part with a ``uri`` and a number of ``pages``."""

    @abstractmethod
    def other(self, part: Part) -> None:
        """Visit a part of an unknown type."""


class TurnWriter(PartVisitor):
    """Renders one turn. Character offsets are measured in code points of the formatted turn."""

    def __init__(
        self, role: str, params: ChatParams, count_tokens: Callable[[str], int]
    ):
        self._params = params
        self._count_tokens = count_tokens
        self._is_learned = role in params.learned_roles
        self._unwritten: list[str] = []
        self._formatted = TURN + escape(role) + SAYS
        self._n_tokens = 2 + count_tokens(escape(role))
        self._loss_spans: list[dict] = []
        self._attachments: list[dict] = []

    def text(self, part: Part) -> None:
        self._unwritten.append(part.get("text") or "")

    def image(self, part: Part) -> None:
        patch_cols, patch_rows = (
            _ceil_units(part.get(dim), 1, self._params.image_patch_pixels)
            for dim in ("width", "height")
        )
        self._attach("image", part, patch_cols * patch_rows)

    def audio(self, part: Part) -> None:
        self._attach(
            "audio",
            part,
            _ceil_units(part.get("seconds"), self._params.audio_tokens_per_second),
        )

    def document(self, part: Part) -> None:
        self._attach(
            "document",
            part,
            _ceil_units(part.get("pages"), self._params.document_tokens_per_page),
        )

    def other(self, part: Part) -> None:
        self._attach("file", part, 0)

    def finish(self) -> dict[str, Any]:
        self._write_text()
        self._write(END, 1, self._is_learned and self._params.learn_turn_end)
        return {
            "formatted": self._formatted,
            "n_tokens": self._n_tokens,
            "loss_spans": self._loss_spans,
            "attachments": self._attachments,
        }

    def _attach(self, attachment_type: str, part: Part, n_tokens: int) -> None:
        self._write_text()
        n_tokens = n_tokens or self._params.unknown_tokens
        offsets = {"start": len(self._formatted), "first_token": self._n_tokens}
        self._attachments.append(
            {
                "type": attachment_type,
                "uri": part.get("uri"),
                **offsets,
                "n_tokens": n_tokens,
            }
        )
        self._write(f"<|{attachment_type}|>", n_tokens, is_learned=False)

    def _write_text(self) -> None:
        """Flush buffered text. Adjacent parts are escaped together because a control token may span them."""
        text, self._unwritten = escape("".join(self._unwritten)), []
        if text:
            self._write(text, self._count_tokens(text), self._is_learned)

    def _write(self, text: str, n_tokens: int, is_learned: bool) -> None:
        if is_learned:
            self._loss_spans.append(
                {"start": len(self._formatted), "end": len(self._formatted) + len(text)}
            )
        self._formatted += text
        self._n_tokens += n_tokens


def _ceil_units(size: float | None, multiplier: float, divisor: float = 1) -> int:
    """Return ``size * multiplier / divisor`` rounded up, or 0 if the size is missing or out of range."""
    return (
        math.ceil(size * multiplier / divisor)
        if size is not None and 0 < size < 2**31
        else 0
    )
