"""Which tokens of two tokenizers cover the same text, and how often they do so across a corpus.

Both tokenizers cut a text into tokens whose bytes, joined, are the text again.
A token of one is *linked* with each token of the other that it shares a byte
with, and where both end at the same byte the text is cut into *groups*.

All documents of a batch are merged in lockstep: one vector holds the current
token of tokenizer A in each document, another that of B. Each step links the
two, and the one that ends first moves on, or both where they end together.
Finished documents leave the vectors. A long document enters in stretches, so
that one long text doesn't keep the others waiting.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerval.llm.text import RecentResults, extended, positions, runs, slices, tallied, utf8, work_table

STRETCH = 256  # tokens of A that a stretch of a document has at most
PAIRS_AT_ONCE = 4_000_000  # counted id pairs that go to the tasks at once
SPACE = "▁"
#: How the byte-level vocabulary splits texts before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Tokens:
    """Ids of both tokenizers for whole texts, which start with an added space, and the bytes that each id stands for."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        import tiktoken
        from sentencepiece import SentencePieceProcessor

        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves; the others follow from 256 on
        letters = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
        vocabulary = json.loads(byte_level)
        special = {token["content"] for token in vocabulary["added_tokens"]}
        ranks = {bytes(map(letters.__getitem__, token)): i for token, i in vocabulary["model"]["vocab"].items() if token not in special}
        self.a = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=pieces)
        content = dict(zip(ranks.values(), ranks))
        self.a_bytes = pa.array([content.get(i, b"") for i in range(max(content) + 1)], pa.large_binary())
        named = (self.b.id_to_piece(i) for i in range(self.b.get_piece_size()))
        self.b_bytes = pa.array([bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(named)], pa.large_binary())
        self.known = RecentResults(250_000)

    def encode(self, texts: list[str]) -> tuple[list[bytes], list[bytes]]:
        """Ids of each text by A and by B, as 32-bit integers.

        No token goes on beyond a single space, so texts are encoded word by word
        and each word once; texts with other white space next to a space go as a whole.
        """
        split = [[text] if re.search(rf"\s\s|^\s|\s$|{SPACE}", text) else text.split(" ") for text in texts]
        new = self.known.missing({word for words in split for word in words})
        a = (array("I", self.a.encode_ordinary(" " + word)).tobytes() for word in new)
        b = (array("I", ids).tobytes() for ids in self.b.encode(new, num_threads=1))
        self.known.update(zip(new, zip(a, b)))
        found = [[self.known[word] for word in words] for words in split]
        return [b"".join([x[0] for x in words]) for words in found], [b"".join([x[1] for x in words]) for words in found]


def lockstep(a_ends: np.ndarray, b_ends: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge the tokens of many documents by the bytes at which they end.

    ``first`` has the first A token of each document, and their number at its
    end. Returns the links, as A and B tokens, and which of them end a group.
    """
    sizes = -(-np.diff(first) // STRETCH)
    a = np.repeat(first[:-1], sizes) + (runs(np.zeros(len(sizes), np.int64), sizes) * STRETCH)
    stop = np.minimum(a + STRETCH, np.repeat(first[1:], sizes))
    b = np.searchsorted(b_ends, np.concatenate(([0], a_ends))[a], side="right")
    links = [(a[:0], a[:0], np.zeros(0, bool))]
    while len(a):
        a_end, b_end = a_ends[a], b_ends[b]
        links.append((a, b, a_end == b_end))
        a, b = a + (a_end <= b_end), b + (b_end <= a_end)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    return tuple(np.concatenate(x) for x in zip(*links))


def _group_texts(a_ids: np.ndarray, b_ids: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray, last: np.ndarray, names: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All groups written as ``a,a|b;a|b,b``, and where each token's text ends; ``last`` marks the cuts that end a document."""
    a_sizes, b_sizes = np.diff(a_cuts, prepend=-1), np.diff(b_cuts, prepend=-1)
    a_mark, b_mark = np.zeros(len(a_ids), np.int64), np.zeros(len(b_ids), np.int64)
    a_mark[a_cuts], b_mark[b_cuts] = 1, 2 + last
    order = np.empty(len(a_ids) + len(b_ids), np.int64)
    order[np.arange(len(a_ids)) + np.repeat(np.cumsum(b_sizes) - b_sizes, a_sizes)] = a_ids * 4 + a_mark
    order[np.arange(len(b_ids)) + np.repeat(np.cumsum(a_sizes), b_sizes)] = b_ids * 4 + b_mark
    return utf8(names.take(pa.array(order)))


def _joined(encoded: list[bytes], keep: list[bool]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the documents to keep, and the first of each document."""
    kept = [ids if ok else b"" for ids, ok in zip(encoded, keep)]
    return np.frombuffer(b"".join(kept), np.uint32).astype(np.int64), np.cumsum([0, *map(len, kept)]) // 4


def _aligned(batches: Iterator[pa.RecordBatch], vocabularies: tuple[bytes, bytes], text: str) -> Iterator[pa.RecordBatch]:
    tokens = Tokens(*vocabularies)
    tables = tokens.a_bytes, tokens.b_bytes
    names = pa.array([f"{i}{mark}" for i in range(max(map(len, tables))) for mark in (",", "|", ";", "")]).cast(pa.large_binary())
    a_sizes, b_sizes = (np.diff(utf8(table)[1]) for table in tables)
    for batch in slices(batches, text):
        texts = [t or "" for t in batch.column(text).to_pylist()]
        encoded, whole = tokens.encode(texts), [t != "" for t in texts]
        for ids, table in zip(encoded, tables):
            data, ends = utf8(table.take(pa.array(np.frombuffer(b"".join(ids), np.uint32))))
            data, ends = data.tobytes(), ends[np.cumsum([0, *map(len, ids)]) // 4].tolist()
            whole = [ok and data[x:y] == b" " + t.encode() for ok, t, x, y in zip(whole, texts, ends, ends[1:])]
        (a_ids, a_first), (b_ids, b_first) = (_joined(ids, whole) for ids in encoded)

        a, b, cut = lockstep(np.cumsum(a_sizes[a_ids]), np.cumsum(b_sizes[b_ids]), a_first)
        a_cuts, b_cuts = np.sort(a[cut]), np.sort(b[cut])
        groups = np.searchsorted(a_cuts, a_first)
        last = np.zeros(len(a_cuts), np.int64)
        last[groups[1:][np.diff(groups) > 0] - 1] = 1
        written, ends = _group_texts(a_ids, b_ids, a_cuts, b_cuts, last, names)
        written = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(ends[a_first + b_first].astype(np.int64)), pa.py_buffer(written))

        row, pair = np.searchsorted(a_first, a, side="right") - 1, a_ids[a] << 32 | b_ids[b]
        order = np.lexsort((pair, row))
        row, pair = row[order], pair[order]
        new = np.flatnonzero(np.concatenate(([True], (pair[1:] != pair[:-1]) | (row[1:] != row[:-1]))))[: len(pair)]
        bounds = pa.array(np.searchsorted(row[new], np.arange(len(texts) + 1)), pa.int32())
        columns = {"n_a": np.diff(a_first), "n_b": np.diff(b_first), "n_groups": np.diff(groups), "n_links": np.bincount(row, minlength=len(texts))}
        columns = {name: pa.array(column.astype(np.int64)) for name, column in columns.items()} | {
            "groups": written.cast(pa.string()), "pairs": pa.ListArray.from_arrays(bounds, pa.array(pair[new])),
            "times": pa.ListArray.from_arrays(bounds, pa.array(np.diff(new, append=len(pair)), pa.int32())),
        }
        for name, column in columns.items():
            batch = batch.append_column(name, column)
        yield batch


def align(docs: DataFrame, byte_level: bytes, pieces: bytes, text: str = "text") -> DataFrame:
    """``docs`` with the alignment of a byte-level BPE vocabulary (A) and a SentencePiece model (B) on each whole text.

    Added columns: ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links``;
    ``groups``, their ids as ``a,a|b;a|b,b``; and ``pairs``, the different linked id
    pairs as ``A id << 32 | B id`` in ascending order, each linked as many ``times``.
    Both tokenizers see the text with a space in front, and strings of special
    tokens are plain text. Null and empty texts have no tokens, nor have texts that
    the tokens of either side don't spell out again. Existing columns of these
    names are replaced. ``byte_level`` and ``pieces`` are the files' contents.
    """
    docs = docs.drop("n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times")
    shipped = docs.sparkSession.sparkContext.broadcast((byte_level, pieces))
    added = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>"
    return docs.mapInArrow(lambda batches: _aligned(batches, shipped.value, text), extended(docs, added))


def pair_counts(aligned: DataFrame) -> DataFrame:
    """For each linked ``pair`` in how many documents it occurs, ``n``, and whether no pair of its A id occurs in more, ``best``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                pairs, n = np.unique(np.asarray(batch.column("pairs").slice(at, 1000).flatten()), return_counts=True)
                yield pa.record_batch({"key": pairs.astype(np.int64), "n": n.astype(np.int64)})

    found = aligned.select("pairs").mapInArrow(lambda batches: tallied(counted(batches)), "key long, n long")
    same = Window.partitionBy(F.shiftright("pair", 32))  # at most one row for each id of B
    return found.groupBy(F.col("key").alias("pair")).agg(F.sum("n").alias("n")).withColumn("best", F.col("n") == F.max("n").over(same))


def with_pair_counts(aligned: DataFrame) -> DataFrame:
    """``aligned`` with what the corpus says of its links.

    ``n_best`` counts the links whose pair is the most frequent of its A id, ties
    included; ``count_sum`` adds the documents that hold the pair, over all links.
    ``aligned`` is read twice, so it should be a stored table.
    """
    aligned = aligned.drop("n_best", "count_sum").withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    counts = work_table(pair_counts(aligned))
    blocks = 1 + counts.count() // PAIRS_AT_ONCE

    def added(batches: Iterator[pa.RecordBatch], table: tuple[np.ndarray, ...]) -> Iterator[pa.RecordBatch]:
        keys, n, best = table
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                pairs, times = batch.column("pairs"), np.asarray(batch.column("times").flatten()).astype(np.int64)
                where = positions(keys, np.asarray(pairs.flatten()))
                row = np.repeat(np.arange(len(pairs)), np.asarray(pairs.value_lengths()))[where >= 0]
                times, where = times[where >= 0], where[where >= 0]
                for name, value in (("n_best", times * best[where]), ("count_sum", times * n[where])):
                    sums = np.zeros(len(pairs), np.int64)
                    np.add.at(sums, row, value)
                    column = batch.schema.get_field_index(name)
                    batch = batch.set_column(column, name, pa.array(sums + np.asarray(batch.column(column))))
                yield batch

    for block in range(blocks):
        part = counts.where(F.pmod(F.xxhash64("pair"), F.lit(blocks)) == block).toArrow().sort_by("pair")
        table = aligned.sparkSession.sparkContext.broadcast(tuple(part[name].to_numpy() for name in ("pair", "n", "best")))
        aligned = aligned.mapInArrow(lambda batches, table=table: added(batches, table.value), aligned.schema)
    return aligned
