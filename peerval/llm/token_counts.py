"""Token counts of whole texts without building tokens: batched byte-pair merging on ragged arrays.

Counting needs no ids in the end, only how many symbols survive all merges. The
distinct words of a batch are laid out as one flat symbol array; in each round
every word applies its own lowest-ranked pair, all words at once, until no word
has a pair left. Counts of frequent words are kept by the Python worker.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from peerval.llm.text import RecentResults, extended, positions, slices

_UNRANKED = np.int64(1 << 40)


def byte_alphabet() -> list[str]:
    """The printable stand-in of each byte in byte-level vocabularies: itself if printable, else from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def lowered(chunk: str) -> str:
    """Composed (NFC) lower case, letter by letter: a final sigma gets no special form."""
    if chunk.isascii():
        return chunk.lower()
    chunk = unicodedata.normalize("NFC", chunk)
    return "".join(c.lower() for c in chunk) if "\u03a3" in chunk else chunk.lower()


class MergeCounter:
    """Counts the tokens of a word-end byte-pair vocabulary file (``.json``)."""

    def __init__(self, vocabulary: bytes):
        spec = json.loads(vocabulary)
        model = spec["model"]
        ids, end = model["vocab"], model["end_of_word_suffix"] or ""
        alphabet = byte_alphabet()
        self.inner = np.array([ids[c] for c in alphabet], np.int64)
        self.last = np.array([ids[c + end] for c in alphabet], np.int64)
        self.width = np.int64(max(ids.values()) + 1)
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        keys = np.array([ids[a] * int(self.width) + ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], np.arange(len(keys))[order]
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pattern = regex.compile(split["pattern"]["Regex"])
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in spec["added_tokens"]) or "(?!)")
        self.known = RecentResults()

    def survivors(self, words: list[bytes]) -> np.ndarray:
        """Symbols left of each non-empty word after all merges."""
        sizes = np.array([len(w) for w in words], np.int64)
        data = np.frombuffer(b"".join(words), np.uint8)
        owner = np.repeat(np.arange(len(words)), sizes)
        symbols = self.inner[data]
        ends = np.cumsum(sizes) - 1
        symbols[ends] = self.last[data[ends]]
        left = sizes.copy()
        while len(symbols) > 1:
            at = positions(self.keys, symbols[:-1] * self.width + symbols[1:])
            rank = np.where((at >= 0) & (owner[:-1] == owner[1:]), self.ranks[at], _UNRANKED)
            starts = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            lengths = np.diff(np.append(starts, len(owner)))
            lowest = np.minimum.reduceat(np.append(rank, _UNRANKED), starts)
            apply = (rank < _UNRANKED) & (rank == np.repeat(lowest, lengths)[:-1])
            # In a run like "aaa" the matches overlap: take every second one from the left.
            hits = np.flatnonzero(apply)
            fresh = np.concatenate(([True], np.diff(hits) > 1))
            first = np.maximum.accumulate(np.where(fresh, np.arange(len(hits)), 0)) if len(hits) else hits
            hits = hits[(np.arange(len(hits)) - first) % 2 == 0]
            symbols[hits] = self.merged[rank[hits]]
            stay = np.repeat(lowest < _UNRANKED, lengths)  # words with no pair left are done
            np.subtract.at(left, owner[hits], 1)
            stay[hits + 1] = False
            symbols, owner = symbols[stay], owner[stay]
        return left

    def learn(self, chunks: list[str]) -> None:
        """Count the tokens of new white-space-free chunks, all in one batch."""
        split = [self.pattern.findall(lowered(chunk)) for chunk in chunks]
        distinct = list({word for found in split for word in found})
        counts = dict(zip(distinct, self.survivors([w.encode() for w in distinct]).tolist())) if distinct else {}
        self.known.update((chunk, sum(map(counts.__getitem__, found))) for chunk, found in zip(chunks, split))

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text; special tokens' strings inside a text count as one token each."""
        extra = [0] * len(texts)
        for i, text in enumerate(texts):
            if "<|" in text and (found := self.special.findall(text)):
                extra[i] = len(found)
                texts[i] = self.special.sub(" ", text)
        chunked = [regex.split(r"\s+", t) if regex.search(r"[\x1c-\x1f]", t) else t.split() for t in texts]
        if new := self.known.missing({c for chunks in chunked for c in chunks}):
            self.learn(new)
        return [n + sum(map(self.known.__getitem__, chunks)) for n, chunks in zip(extra, chunked)]


_counters: dict[int, MergeCounter] = {}


def with_token_counts(docs: DataFrame, vocabulary: bytes, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """``docs`` with a column ``into`` holding the number of tokens of each whole text.

    A null or empty text has 0 tokens. An existing column of that name is
    replaced. ``vocabulary`` is the content of the tokenizer's ``.json`` file.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(vocabulary)
    docs = docs.drop(into)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(shipped.value)
        counter = _counters.get(key) or _counters.setdefault(key, MergeCounter(shipped.value))
        for batch in slices(batches, text):
            counts = counter.count([t or "" for t in batch.column(text).to_pylist()])
            yield batch.append_column(into, pa.array(counts, pa.int64()))

    return docs.mapInArrow(counted, extended(docs, f"`{into}` long"))
