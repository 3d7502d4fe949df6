"""Conversations as training texts: turns marked by control strings, and a mask over the tokens to learn."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import cache
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tillroll.llm.alignment import PRE_TOKENS, byte_tokenizer

#: Control strings around a turn: before its role, between role and text, and after the text.
START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
TURN = re.compile("(.*?)".join(map(re.escape, (START, MIDDLE, END))), re.DOTALL)
#: Characters of text after which a very long conversation goes on in a part of its own.
PART = 1_000_000


def escape(text: str) -> str:
    """Text that holds no ``<|``, so no control string: ``<`` and ``|`` get one more backslash between them."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text) if "<" in text else text


def unescape(text: str) -> str:
    """What :func:`escape` was given."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text) if "<" in text else text


@cache
def chat_tokenizer(path: str) -> tuple[tiktoken.Encoding, list[bytes]]:
    """A byte-level tokenizer file with each control string as one more token, and the bytes of every token."""
    pieces = byte_tokenizer(path).pieces
    control = {c: len(pieces) + i for i, c in enumerate((START, MIDDLE, END))}
    ranks = {piece: i for i, piece in enumerate(pieces) if piece}
    encoding = tiktoken.Encoding(path + " for chat", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens=control)
    return encoding, pieces + [c.encode() for c in control]


def render(turns: list[tuple[str, str]], learn: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """The text of ``(role, text)`` turns, and from which to which of its UTF-8 bytes the texts of role ``learn`` stand."""
    out, at, spans = [], 0, []
    for role, text in turns:
        head, body = START + escape(role) + MIDDLE, escape(text)
        start = at + len(head.encode())
        end = start + len(body.encode())
        if role == learn:
            spans.append((start, end))
        out += [head, body, END]
        at = end + len(END)
    return "".join(out), spans


def loss_mask(ends: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Which tokens lie in one of the spans, by the byte offset where each token ends.

    Tokens and spans are both in order, so binary searches find each span's
    first and last token.
    """
    mask = np.zeros(len(ends), bool)
    for i, j in np.searchsorted(ends, np.array(spans, np.int64).reshape(-1, 2), "right"):
        mask[i:j] = True
    return mask


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, list[tuple[str, str]]]]:
    """``(conv_id, turns)`` of sorted rows, cut where a conversation exceeds ``PART`` characters."""
    rows = (row for b in batches for row in zip(*(b.column(c).to_pylist() for c in ("conv_id", "role", "text"))))
    for conv_id, own in groupby(rows, itemgetter(0)):
        turns, size = [], 0
        for _, role, text in own:
            if size + len(text) > PART and turns:
                yield conv_id, turns
                turns, size = [], 0
            turns.append((role, text))
            size += len(text)
        yield conv_id, turns


def _batched(parts: Iterator[tuple[object, list[tuple[str, str]]]]) -> Iterator[list]:
    """Parts in lists of at least ``PART`` characters, but for the last."""
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += sum(len(text) for _, text in part[1])
        if size >= PART:
            yield held
            held, size = [], 0
    if held:
        yield held


def format_conversations(turns: DataFrame, tokenizer_path: str, learn: str = "assistant") -> DataFrame:
    """Every conversation as one marked text with its token ids and the tokens to learn.

    Takes ``(conv_id, turn, role, text)`` and ignores other columns.  Turns
    stand by ``turn``, NULL last, ties by role and text in a fixed order; NULL
    roles and texts are empty; rows with a NULL conv_id are one conversation.
    Returns ``conv_id``, ``part``, ``n_turns``, ``formatted``, ``ids`` and
    ``loss`` (true for the tokens that make up the texts of role ``learn``).

    A conversation usually has one row.  Very long ones, and those that the
    sorted table holds on both sides of a partition boundary, have several,
    to be read by ascending ``part``: control strings are tokens of their own,
    so the ids of the parts are those of the whole.
    """
    id_type = turns.schema["conv_id"].dataType
    role, text = (F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    order = [F.asc("conv_id"), F.asc_nulls_last("turn"), F.xxhash64("role", "text")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (encoding, pieces), part = chat_tokenizer(tokenizer_path), TaskContext.get().partitionId() << 33
        lengths = np.array([len(p) for p in pieces])
        for held in _batched(_parts(batches)):
            rendered = [render(own, learn) for _, own in held]
            encoded = [np.array(encoding.encode(t, allowed_special="all")) for t, _ in rendered]
            yield pa.RecordBatch.from_arrays([
                pa.array([conv_id for conv_id, _ in held], to_arrow_type(id_type)), pa.array(range(part, part + len(held)), pa.int64()),
                pa.array([len(own) for _, own in held], pa.int32()), pa.array([t for t, _ in rendered], pa.string()),
                pa.array(encoded, pa.list_(pa.int32())),
                pa.array([loss_mask(np.cumsum(lengths[ids]), spans) for ids, (_, spans) in zip(encoded, rendered)], pa.list_(pa.bool_())),
            ], names=["conv_id", "part", "n_turns", "formatted", "ids", "loss"])
            part += len(held)

    ordered = turns.select("conv_id", "turn", role, text).repartitionByRange(*order).sortWithinPartitions(*order)
    return ordered.select("conv_id", "role", "text").mapInArrow(
        encode, f"conv_id {id_type.simpleString()}, part long, n_turns int, formatted string, ids array<int>, loss array<boolean>"
    )


def learnt_texts(ids: list[int], loss: list[bool], pieces: list[bytes]) -> list[str]:
    """The texts that a mask leaves to learn, read from the token ids."""
    edges = np.flatnonzero(np.diff(np.array(loss, np.int8), prepend=0, append=0))
    return [unescape(b"".join(pieces[i] for i in ids[a:b]).decode()) for a, b in edges.reshape(-1, 2)]


def conversation_digests(formatted: DataFrame, tokenizer_path: str) -> DataFrame:
    """Checksums of what formatted conversations hold, to compare with their source without keeping either.

    Reads the turns back from the marked text and the texts to learn back from
    the masked token ids.  ``turns_sha256`` covers role, line break, text, line
    break of every turn; ``loss_sha256`` the texts to learn, one after another.
    The parts of a conversation pass through in order and are not held.
    """
    id_type = formatted.schema["conv_id"].dataType

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        pieces = byte_tokenizer(tokenizer_path).pieces  # control strings are never learnt
        rows = (row for b in batches for row in zip(*(b.column(c).to_pylist() for c in ("conv_id", "formatted", "ids", "loss"))))
        for conv_id, parts in groupby(rows, itemgetter(0)):
            turns, learnt = hashlib.sha256(), hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for _, text, ids, loss in parts:
                for role, body in TURN.findall(text):
                    turns.update(f"{unescape(role)}\n{unescape(body)}\n".encode())
                    n_turns += 1
                for own in learnt_texts(ids, loss, pieces):
                    learnt.update(own.encode())
                    loss_chars += len(own)
                formatted_chars += len(text)
            yield conv_id, n_turns, turns.hexdigest(), loss_chars, learnt.hexdigest(), formatted_chars

    types = {"conv_id": to_arrow_type(id_type), "n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(),
             "loss_sha256": pa.string(), "formatted_chars": pa.int64()}

    def in_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(digests(batches), 4096):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types.values())], names=list(types))

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return ordered.mapInArrow(
        in_batches, f"conv_id {id_type.simpleString()}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
