"""Format conversations of typed content parts as training text with a loss mask.

A turn's content is a list of parts: text, image, audio or document.  A visitor
flattens them in order; each attachment leaves a placeholder in the text, its
reference in a list and the number of tokens that it will expand to.

A formatted turn is ``<|turn|>role<|text|>content<|end|>``.  Control strings
inside roles and texts get a backslash after their first character, and one
more if they had some, so a text can never open or close a turn and the
original can be read back.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby
from math import ceil
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Control strings: this template's marks all start with "<|"; the others are common in chat vocabularies.
CONTROLS = ("<|", "<s>", "</s>", "[INST]", "[/INST]")
# Tokens that an attachment expands to: per image tile, per second of audio, per document page.
EXPANSION = {"image": 256, "audio": 25, "document": 1024}

PART = "struct<type:string, text:string, uri:string, units:double>"
_FORMATTED = "conv_id long, text string, loss array<struct<start:long, stop:long>>, attachments array<struct<type:string, uri:string, tokens:long>>, expanded_tokens long"

_PLAIN = re.compile("|".join(f"({re.escape(c[0])})(\\\\*)(?={re.escape(c[1:])})" for c in CONTROLS))
_ESCAPED = re.compile("|".join(f"(?<={re.escape(c[0])})\\\\(?=\\\\*{re.escape(c[1:])})" for c in CONTROLS))
_TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)


def escape(text: str) -> str:
    """Make control strings in a text harmless."""
    return _PLAIN.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _ESCAPED.sub("", text)


class Attachment(NamedTuple):
    type: str
    uri: str | None
    tokens: int


class Flattener:
    """Visits the parts of a conversation in order."""

    def __init__(self) -> None:
        self.attachments: list[Attachment] = []

    def visit(self, part: dict) -> str:
        """The formatted form of one part; a part without a type is text, an unknown type an error."""
        visitor = getattr(self, f"visit_{part.get('type') or 'text'}", None)
        if visitor is None:
            raise ValueError(f"unknown content part type {part['type']!r}")
        return visitor(part)

    def visit_text(self, part: dict) -> str:
        return escape(part.get("text") or "")

    def visit_image(self, part: dict) -> str:
        return self._attach("image", part)

    def visit_audio(self, part: dict) -> str:
        return self._attach("audio", part)

    def visit_document(self, part: dict) -> str:
        return self._attach("document", part)

    def _attach(self, kind: str, part: dict) -> str:
        units = part.get("units")
        tokens = EXPANSION[kind] * max(1, ceil(units) if units and units == units else 1)
        self.attachments.append(Attachment(kind, part.get("uri"), tokens))
        return f"<|{kind}:{len(self.attachments) - 1}|>"


def joined_texts(parts: list[dict]) -> Iterator[dict]:
    """The parts with neighbouring texts joined, so that no control string can hide in pieces."""
    for is_text, run in groupby(parts, lambda p: (p.get("type") or "text") == "text"):
        yield from [{"text": "".join(p.get("text") or "" for p in run)}] if is_text else run


def format_turns(turns: list[dict], trained_role: str = "assistant") -> tuple[str, list[tuple[int, int]], list[Attachment]]:
    """The text of a conversation, the character spans that the loss covers, and its attachments."""
    visitor, pieces, loss, length = Flattener(), [], [], 0
    for turn in turns:
        head = f"<|turn|>{escape(turn['role'] or '')}<|text|>"
        content = "".join(visitor.visit(p) for p in joined_texts(turn["parts"] if turn["parts"] is not None else []))
        if turn["role"] == trained_role:
            loss.append((length + len(head), length + len(head) + len(content)))
        pieces += [head, content, "<|end|>"]
        length += len(head) + len(content) + len("<|end|>")
    return "".join(pieces), loss, visitor.attachments


def read_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted conversation; attachments stay placeholders."""
    return [(unescape(role), unescape(content)) for role, content in _TURN.findall(text)]


def text_part(text: Column | str) -> Column:
    """A content column with one text part, for turns that are plain text."""
    return F.array(F.struct(F.lit("text").alias("type"), F.coalesce(text, F.lit("")).alias("text"), F.lit(None).cast("string").alias("uri"), F.lit(None).cast("double").alias("units")))


def format_conversations(turns: DataFrame, parts: Column | None = None, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: ``conv_id``, ``text``, ``loss`` spans, ``attachments`` and ``expanded_tokens``.

    ``parts`` is a column of type array of ``PART``; without it each turn is
    the text in ``text_col``.  Turns are ordered by number, then role, then
    content, nulls first; repeated rows stay repeated turns.  Null roles and
    texts are empty.  Rows without a conversation id form one conversation.
    """
    content = (text_part(F.col(text_col)) if parts is None else parts).cast(f"array<{PART}>")
    turn = F.struct(F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), content.alias("parts"))
    grouped = turns.groupBy(F.col(id_col).cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def formatted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for conv_id, turns_ in zip(frame["conv_id"], frame["turns"], strict=True):
                text, loss, attachments = format_turns(turns_)
                spans = [{"start": a, "stop": b} for a, b in loss]
                rows.append((conv_id, text, spans, [a._asdict() for a in attachments], sum(a.tokens for a in attachments)))
            yield pd.DataFrame(rows, columns=["conv_id", "text", "loss", "attachments", "expanded_tokens"]).astype({"conv_id": "Int64"})

    return grouped.mapInPandas(formatted, _FORMATTED)


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """What a reader finds in formatted conversations: the turns, and the text under the loss mask, as counts and SHA-256."""
    import hashlib

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for conv_id, text, loss in zip(frame["conv_id"], frame["text"], frame["loss"], strict=True):
                turns = read_turns(text)
                trained = "".join(unescape(text[s["start"] : s["stop"]]) for s in loss)
                said = "".join(f"{role}\n{content}\n" for role, content in turns)
                rows.append((conv_id, len(turns), hashlib.sha256(said.encode()).hexdigest(), len(trained), hashlib.sha256(trained.encode()).hexdigest(), len(text)))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")]).astype({"conv_id": "Int64"})

    return formatted.select("conv_id", "text", "loss").mapInPandas(digest, schema)
