"""Conversations as training sequences, assembled from token ids.

A sequence is ``<s>`` and for each turn ``[INST]`` role ``[/INST]`` text ``</s>``.
Roles and texts are encoded each on its own and the four control tokens, which
have ids beyond the vocabulary, are spliced in between, so no text can produce
one. A control string inside a role or text is escaped with a backslash
(``[\\INST]``), and one more if it has some already: the sequence decoded to plain
text can therefore be read back as well. The loss mask covers the texts of
trained roles and the ``</s>`` that ends them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerval.llm.text import utf8
from peerval.llm.token_counts import byte_alphabet
from peerval.llm.token_files import ByteEncoder

CONTROL = ("<s>", "</s>", "[INST]", "[/INST]")
TRAINED_ROLES = ("assistant",)


def escape(text: str) -> str:
    """The text with a backslash put into every control string, escaped ones included."""
    return re.sub(r"([<\[])(\\*/?(?:s>|INST\]))", r"\1\\\2", text)


def unescape(text: str) -> str:
    return re.sub(r"([<\[])\\(\\*/?(?:s>|INST\]))", r"\1\2", text)


class ChatTokens:
    """The vocabulary of a byte-level tokenizer with the control tokens after its last id."""

    def __init__(self, vocabulary: bytes):
        self.encoder = ByteEncoder(vocabulary, special=False)
        self.size = self.encoder.tokenizer.get_vocab_size()
        values = {letter: value for value, letter in enumerate(byte_alphabet())}
        pieces = [self.encoder.tokenizer.id_to_token(i) for i in range(self.size)]
        plain = [bytes(values[c] for c in piece) if all(c in values for c in piece) else piece.encode() for piece in pieces]
        self.pieces = pa.array(plain + [c.encode() for c in CONTROL], pa.large_binary())

    def encode(self, texts: list[str | None]) -> list[bytes]:
        return self.encoder.encode([escape(text or "") for text in texts])

    def assemble(self, turns: list[dict]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a conversation and its loss mask; ``turns`` have ``role``, ``text`` and ``trained``."""
        encoded = [np.frombuffer(ids, "<i4") for ids in self.encode([turn[name] for turn in turns for name in ("role", "text")])]
        begin, end, header, body = (np.array([self.size + i], np.int32) for i in range(4))
        parts, changes, at = [begin], [], 1
        for turn, role, text in zip(turns, encoded[::2], encoded[1::2]):
            parts += [header, role, body, text, end]
            start = at + len(role) + 2
            at = start + len(text) + 1
            if turn["trained"]:
                changes += [(start, 1), (at, -1)]
        steps = np.zeros(at + 1, np.int32)
        for place, change in changes:
            steps[place] += change
        return np.concatenate(parts), np.cumsum(steps)[:at]

    def read(self, ids: np.ndarray, mask: np.ndarray) -> dict:
        """The turns, the texts under the mask and the plain text of a sequence."""
        data, offsets = utf8(self.pieces.take(pa.array(ids)))
        data = data.tobytes()
        ends, headers, bodies = (np.flatnonzero(ids == self.size + i) for i in (1, 2, 3))

        def texts(starts: np.ndarray, stops: np.ndarray) -> list[str]:
            return [unescape(data[a:b].decode()) for a, b in zip(offsets[starts].tolist(), offsets[stops].tolist())]

        edges = np.diff(np.concatenate(([0], (mask.astype(bool) & (ids < self.size)).astype(np.int8), [0])))
        return {
            "turns": [{"role": r, "text": t} for r, t in zip(texts(headers + 1, bodies), texts(bodies + 1, ends))],
            "loss_texts": texts(np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)), "formatted": data.decode(),
        }


_tokens: dict[int, ChatTokens] = {}


def _chat_tokens(vocabulary: bytes) -> ChatTokens:
    key = hash(vocabulary)
    return _tokens.get(key) or _tokens.setdefault(key, ChatTokens(vocabulary))


def format_conversations(rows: DataFrame, vocabulary: bytes, trained_roles: tuple[str, ...] = TRAINED_ROLES) -> DataFrame:
    """One row per conversation, ``conv_id``, ``ids`` and ``loss_mask``, from one row per turn.

    ``rows`` have conv_id, turn, role and text; other columns are ignored. A
    conversation is always one sequence. Turns stand in ascending order, null
    first, those of equal number by role and text. Null roles and texts are
    empty; repeated rows are repeated turns.
    """
    shipped = rows.sparkSession.sparkContext.broadcast(vocabulary)

    def assembled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _chat_tokens(shipped.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                made = [tokens.assemble(turns) for turns in part.column("turns").to_pylist()]
                offsets = pa.array(np.cumsum([0, *(len(ids) for ids, _ in made)]), pa.int32())
                ids, masks = (np.concatenate(x) for x in zip(*made))
                yield pa.record_batch({"conv_id": part.column("conv_id"), "ids": pa.ListArray.from_arrays(offsets, pa.array(ids)), "loss_mask": pa.ListArray.from_arrays(offsets, pa.array(masks.astype(np.int8)))})

    trained = F.coalesce(F.col("role").isin(*trained_roles), F.lit(False))
    plain = [F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")]
    turns = rows.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *plain, trained.alias("trained"))
    turns = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text", "trained"))).alias("turns"))
    return turns.mapInArrow(assembled, "conv_id long, ids array<int>, loss_mask array<tinyint>")


def read_conversations(formatted: DataFrame, vocabulary: bytes) -> DataFrame:
    """What formatted sequences say: ``conv_id``, ``turns`` (role, text), ``loss_texts`` and ``formatted``, their plain text."""
    shipped = formatted.sparkSession.sparkContext.broadcast(vocabulary)
    kinds = {"turns": pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])), "loss_texts": pa.list_(pa.string()), "formatted": pa.string()}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _chat_tokens(shipped.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                found = [tokens.read(np.array(i.values), np.array(m.values)) for i, m in zip(part.column("ids"), part.column("loss_mask"))]
                yield pa.record_batch({"conv_id": part.column("conv_id"), **{name: pa.array([f[name] for f in found], kind) for name, kind in kinds.items()}})

    return formatted.select("conv_id", "ids", "loss_mask").mapInArrow(read, "conv_id long, turns array<struct<role: string, text: string>>, loss_texts array<string>, formatted string")
