"""Encoding to and decoding from the ids of a SentencePiece BPE model, by last-token tables.

For every prefix of a word exactly one token can come last in its encoding: the
token that ends there and is compatible with the last token of the prefix
before it. Two tokens are compatible when merging their joined text gives back
just these two. An automaton lists the tokens that end at each position, the
table is filled from left to right, and the ids are read off it backwards. The
work is linear in the length of a word, however long it is.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2 as model_format

from peerval.llm.text import RecentResults, extended, slices, utf8

SPACE = "▁"
KEPT_PAIRS = 1_000_000
_NORMAL, _CONTROL, _BYTE = 1, 3, 6


class PieceTexts:
    """What the ids of a SentencePiece model stand for."""

    def __init__(self, model: model_format.ModelProto):
        plain = {_NORMAL: lambda p: p.replace(SPACE, " ").encode(), _BYTE: lambda p: bytes([int(p[1:-1], 16)]), _CONTROL: lambda p: b""}
        self.decoded = pa.array([plain.get(p.type, lambda p: b" \xe2\x81\x87 ")(p.piece) for p in model.pieces], pa.large_binary())

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """The text of each id sequence, without the leading space that encoding adds."""
        data, ends = utf8(self.decoded.take(pa.array(ids)))
        data, bounds = data.tobytes(), ends[offsets].tolist()
        texts = (data[a:b].decode("utf-8", "replace") for a, b in zip(bounds, bounds[1:]))
        return [text[1:] if text.startswith(" ") else text for text in texts]


class PieceModel(PieceTexts):
    """A SentencePiece BPE model with identity normalisation, byte fallback and a leading space added to texts."""

    def __init__(self, model: model_format.ModelProto):
        super().__init__(model)
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == _NORMAL}
        self.scores = {p.piece: p.score for p in model.pieces if p.type == _NORMAL}
        self.byte_ids = {int(p.piece[1:-1], 16): i for i, p in enumerate(model.pieces) if p.type == _BYTE}
        self.pieces = [p.piece for p in model.pieces]
        self.endings = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            if self.merge(piece) == [piece]:  # a piece that merging never makes is never a token
                self.endings.add_word(piece, (len(piece), i))
        self.endings.make_automaton()
        self.letters = {piece for piece in self.ids if len(piece) == 1}
        self.pairs: dict[int, bool] = {}
        self.joined = {piece[i : i + 2] for piece in self.ids for i in range(len(piece) - 1)}
        self.forget_words()

    def forget_words(self) -> None:
        self.known, self.known_parts = RecentResults(300_000), RecentResults(150_000)

    def merge(self, text: str) -> list[str]:
        """Plain merging: join the best-scored adjacent pair, leftmost first, until none is a piece."""
        parts = list(text)
        while len(parts) > 1:
            score, at = max((self.scores.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if score == -np.inf:
                break
            parts[-at : 2 - at] = [parts[-at] + parts[1 - at]]
        return parts

    def compatible(self, left: int, right: int) -> bool:
        """Whether the two tokens can stand side by side in an encoding; results are kept, up to a bound."""
        if len(self.pairs) > KEPT_PAIRS:
            self.pairs.clear()
        tokens = [self.pieces[left], self.pieces[right]]
        self.pairs[left << 32 | right] = found = self.merge("".join(tokens)) == tokens
        return found

    def encode_known(self, text: str) -> list[int]:
        """Ids of a text whose letters are all pieces."""
        last, starts, pairs = [-1] * len(text), [0] * len(text), self.pairs  # the last token of each prefix, and its start
        for end, (size, token) in self.endings.iter(text):
            if last[end] < 0:
                start = end - size
                if start >= 0:
                    before = last[start]
                    if before < 0 or not (pairs[key] if (key := before << 32 | token) in pairs else self.compatible(before, token)):
                        continue
                last[end], starts[end] = token, start
        ids, at = [], len(text) - 1
        while at >= 0:
            ids.append(last[at])
            at = starts[at]
        return ids[::-1]

    def encode_word(self, word: str) -> bytes:
        """Ids of a word as 32-bit integers; letters without a piece become their bytes."""
        if self.letters.issuperset(word):
            return array("i", self.encode_known(word)).tobytes()
        ids, start = [], 0
        for i, letter in enumerate(word):
            if letter not in self.letters:
                ids += self.encode_known(word[start:i])
                ids += [self.byte_ids[b] for b in letter.encode()]
                start = i + 1
        return array("i", ids + self.encode_known(word[start:])).tobytes()

    def parts(self, word: str) -> list[str]:
        """The word cut between letters that stand side by side in no piece, so that no token crosses a cut."""
        joined, cuts = self.joined, [0]
        cuts += [i for i, pair in enumerate(map(str.__add__, word, word[1:]), 1) if pair not in joined]
        return [word[a:b] for a, b in zip(cuts, [*cuts[1:], len(word)])] if len(cuts) > 1 else [word]

    def learn(self, words: list[str]) -> None:
        """Encode new words, sharing the work on parts that several words have."""
        cut = [self.parts(word) for word in words]
        new = self.known_parts.missing({part for parts in cut for part in parts})
        self.known_parts.update((part, self.encode_word(part)) for part in new)
        self.known.update((word, b"".join(map(self.known_parts.__getitem__, parts))) for word, parts in zip(words, cut))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text's ids begin and end in it."""
        split = [words_of(text) for text in texts]
        self.learn(self.known.missing({word for words in split for word in words}))
        encoded = [b"".join(map(self.known.__getitem__, words)) for words in split]
        return np.frombuffer(b"".join(encoded), np.int32), np.cumsum([0, *map(len, encoded)]) // 4


def words_of(text: str) -> list[str]:
    """The text with its spaces marked, cut before each run of marks; no piece crosses such a cut."""
    if not text:
        return []
    if text[0] != " " and "  " not in text and SPACE not in text:
        return [SPACE + word for word in text.split(" ")]
    return re.findall(f"{SPACE}+[^{SPACE}]*", SPACE + text.replace(" ", SPACE))


_models: dict[int, PieceModel] = {}


def _loaded(serialized: bytes) -> PieceModel:
    """The worker's model, with the pairs that earlier tasks have tested. Tasks forget their words, which would take most of an idle worker's memory."""
    key = hash(serialized)
    if key not in _models:
        _models[key] = PieceModel(model_format.ModelProto.FromString(serialized))
    return _models[key]


def encode(docs: DataFrame, serialized: bytes, text: str = "text", into: str = "ids", decoded: str | None = None) -> DataFrame:
    """``docs`` with the ids of each whole text in the array column ``into``.

    If ``decoded`` names a column, which may be ``text`` itself, it gets the text
    that the ids stand for. This takes one Python worker a task, while a call of
    :func:`decode` on the result takes a second one beside it.

    A null or empty text has no ids and decodes to an empty text. Existing
    columns of the new names are replaced. ``serialized`` is the content of the
    ``.model`` file.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(serialized)
    docs = docs.drop(into, *({decoded} - {text, None}))
    kept, new = (docs.drop(text) if decoded == text else docs), f"`{into}` array<int>"

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _loaded(shipped.value)
        for batch in slices(batches, text):
            ids, offsets = model.encode([t or "" for t in batch.column(text).to_pylist()])
            if decoded == text:
                batch = batch.drop_columns([text])
            batch = batch.append_column(into, pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids)))
            yield batch.append_column(decoded, pa.array(model.decode(ids, offsets), pa.string())) if decoded else batch
        model.forget_words()

    return docs.mapInArrow(encoded, extended(kept, f"{new}, `{decoded}` string" if decoded else new))


def decode(docs: DataFrame, serialized: bytes, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """``docs`` with the text that each id array stands for in the column ``into``; null ids give an empty text."""
    shipped = docs.sparkSession.sparkContext.broadcast(serialized)
    docs = docs.drop(into)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = PieceTexts(model_format.ModelProto.FromString(shipped.value))
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                column = part.column(ids)
                sizes = np.asarray(column.value_lengths().fill_null(0))
                texts = model.decode(np.asarray(column.flatten()), np.concatenate(([0], np.cumsum(sizes))))
                yield part.append_column(into, pa.array(texts, pa.string()))

    return docs.mapInArrow(decoded, extended(docs, f"`{into}` string"))
