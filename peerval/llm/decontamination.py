"""Benchmark passages inside training documents, found with suffix arrays over shards of the training texts.

Each task keeps a suffix array of the shard it holds and looks up every suffix
of the benchmark texts in it by binary search. The suffixes that share a
window of words with a document stand together in the array, so one search
gives all places where the window occurs, and from there the longest verbatim
match. Nothing is shuffled: the benchmark, read in blocks of bounded
size, goes to the training texts.

Only stretches of at least a window's length that use no word foreign to the
benchmark enter the array, since no other suffix can match a whole window.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerval.llm.text import byte_table, positions, runs, slices, utf8, words

WINDOW = 10
BLOCK_BYTES = 16 << 20  # benchmark text that goes to the tasks at once
#: Words are runs of digits, letters and all characters beyond ASCII, in lower case.
FOLDED = byte_table(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))
COLUMNS = "n_words long, hit_words array<int>, items array<string>, longest_match int, longest_item string, longest_at int"


class Benchmark(NamedTuple):
    """Benchmark words as numbers, one item after the other, and the windows to look for."""

    vocabulary: np.ndarray  # sorted word hashes; a word's place is its number
    tokens: np.ndarray
    ends: np.ndarray  # for each token where its item ends
    item: np.ndarray  # for each token its item
    ids: list[str | None]
    windows: dict[int, np.ndarray]  # first tokens of the windows, by window length


def prepared(item_ids: list[str | None], texts: pa.Array, window: int) -> Benchmark:
    found = words(*utf8(texts), FOLDED)
    vocabulary, tokens = np.unique(found.hashes, return_inverse=True)
    sizes = np.diff(found.first)
    item = np.repeat(np.arange(len(sizes)), sizes)
    windows = {int(n): found.first[:-1][sizes == n] for n in np.unique(sizes[(sizes > 0) & (sizes < window)])}
    whole = sizes >= window
    if whole.any():
        windows[window] = runs(found.first[:-1][whole], sizes[whole] - window + 1)
    return Benchmark(vocabulary, tokens, found.first[1:][item], item, item_ids, windows)


def suffix_array(tokens: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes, sorted by their first ``depth`` tokens at least, by prefix doubling."""
    _, rank = np.unique(tokens, return_inverse=True)
    size = 1
    while size < depth and len(rank) and rank.max() < len(rank) - 1:
        later = np.zeros(len(rank), np.int64)
        later[:-size] = rank[size:] + 1
        _, rank = np.unique(rank * np.int64(len(rank) + 1) + later, return_inverse=True)
        size *= 2
    return np.argsort(rank, kind="stable")


def _place(shard: np.ndarray, order: np.ndarray, wanted: np.ndarray, after: bool) -> np.ndarray:
    """Binary search of each row of ``wanted``: where suffixes that begin with it start in ``order``, or end."""
    low, high = np.zeros(len(wanted), np.int64), np.full(len(wanted), len(order))
    columns = np.arange(wanted.shape[1])
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        there = shard[order[middle][:, None] + columns]
        differs = there != wanted[open_]
        at = differs.argmax(1)
        rows = np.arange(len(open_))
        smaller = np.where(differs[rows, at], there[rows, at] < wanted[open_][rows, at], after)
        low[open_[smaller]], high[open_[~smaller]] = middle[smaller] + 1, middle[~smaller]
    return low


def _longest(shard: np.ndarray, padded: np.ndarray, at: np.ndarray, start: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rows of length, place in the shard and place in the benchmark of the matches that begin at the given pairs."""
    length, going = np.zeros(len(at), np.int64), np.arange(len(at))
    while going.size:
        same = (shard[at[going] + length[going]] == padded[start[going] + length[going]]) & (start[going] + length[going] < ends[start[going]])
        going = going[same]
        length[going] += 1
    return np.stack([length, at, start], 1)


def _shard(batch: pa.RecordBatch, text: str, benchmark: Benchmark) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of each document; and for the stretches that may match: word numbers, documents and places in them."""
    counts, tokens, documents, places, row = [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
    shortest = min(benchmark.windows, default=WINDOW)
    for part in slices(iter([batch]), text):
        found = words(*utf8(part.column(text)), FOLDED)
        counts.append(np.diff(found.first))
        token = positions(benchmark.vocabulary, found.hashes)
        known = np.concatenate(([False], token >= 0, [False]))
        cut = found.first[1:-1]
        breaks = np.zeros(len(token) + 1, bool)
        breaks[cut] = True
        starts = np.flatnonzero(known[1:] & (~known[:-1] | breaks))
        stops = np.flatnonzero(known[:-1] & (~known[1:] | breaks))
        long = stops - starts >= shortest
        starts, sizes = starts[long], (stops - starts)[long]
        at = runs(starts, sizes + 1)  # one more, that ends the stretch
        last = np.cumsum(sizes + 1) - 1
        value = np.append(token, -1)[at]
        value[last] = -1
        document = np.repeat(np.searchsorted(found.first, starts, side="right") - 1, sizes + 1)
        tokens.append(value)
        documents.append(document + row)
        places.append(at - found.first[document])
        row += part.num_rows
    return np.concatenate(counts), np.concatenate(tokens), np.concatenate(documents), np.concatenate(places)


def _matched(docs: DataFrame, benchmark: Benchmark, text: str) -> DataFrame:
    """``docs`` with what this block of the benchmark adds to the match columns."""
    shipped = docs.sparkSession.sparkContext.broadcast(benchmark)
    names = [field.split()[0] for field in COLUMNS.split(", ")]

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        benchmark = shipped.value
        deepest = int((benchmark.ends - np.arange(len(benchmark.ends))).max(initial=1))
        padded = np.append(benchmark.tokens, np.full(deepest, -2))
        for batch in batches:
            earlier = {name: batch.column(name).to_pylist() for name in names}
            n_words, tokens, document, place = _shard(batch, text, benchmark)
            earlier["n_words"] = n_words.tolist()
            order = suffix_array(tokens, deepest)
            shard = np.append(tokens, np.full(deepest, -1))
            hits, items, longest = [], [], []
            for size, starts in benchmark.windows.items() if len(tokens) else ():
                wanted = benchmark.tokens[starts[:, None] + np.arange(size)]
                first, stop = _place(shard, order, wanted, False), _place(shard, order, wanted, True)
                some = stop > first
                at = order[runs(first[some], (stop - first)[some])]
                items.append(np.stack([document[at], np.repeat(benchmark.item[starts[some]], (stop - first)[some])], 1))
                hits.append(np.unique(at[:, None] + np.arange(size)))
                # A match is longest where the word before it differs: from there, compare to the item's end.
                start = np.repeat(starts[some], (stop - first)[some])
                whole = (at == 0) | (start == 0) | (shard[at - 1] != benchmark.tokens[start - 1]) | (benchmark.item[start - 1] != benchmark.item[start])
                longest.append(_longest(shard, padded, at[whole], start[whole], benchmark.ends))
            for length, where, start in np.concatenate(longest).tolist() if longest else ():
                row = document[where]
                if length > (earlier["longest_match"][row] or 0):
                    earlier["longest_match"][row], earlier["longest_at"][row] = length, int(place[where])
                    earlier["longest_item"][row] = benchmark.ids[benchmark.item[start]]
            if hits:
                hit = np.unique(np.concatenate(hits))
                for row, at in zip(document[hit].tolist(), place[hit].tolist()):
                    earlier["hit_words"][row].append(at)
                for row, item in np.unique(np.concatenate(items), axis=0).tolist():
                    if benchmark.ids[item] is not None:
                        earlier["items"][row].append(benchmark.ids[item])
            types = [pa.int64(), pa.list_(pa.int32()), pa.list_(pa.string()), pa.int32(), pa.string(), pa.int32()]
            for name, kind in zip(names, types):
                batch = batch.set_column(batch.schema.get_field_index(name), name, pa.array(earlier[name], kind))
            yield batch

    return docs.mapInArrow(matched, docs.schema)


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` with what of the benchmark each whole text repeats verbatim.

    Added columns: ``n_words``; ``hit_words``, the places of words that lie in an
    occurring window, ascending; ``items``, the ids whose windows occur, each
    once, sorted as strings; and of the longest match its length in words, its
    item and where it begins (null without a match). Null texts have no words,
    a benchmark text shorter than the window is one window itself, and items
    with a null id count as hits only. Existing columns of these names are
    replaced.
    """
    names = [field.split()[0] for field in COLUMNS.split(", ")]
    docs = docs.drop(*names).select("*", *(F.lit(None).cast(field.split(" ", 1)[1]).alias(name) for name, field in zip(names, COLUMNS.split(", "))))
    docs = docs.withColumns({"n_words": F.lit(0).cast("long"), "hit_words": F.array().cast("array<int>"), "items": F.array().cast("array<string>")})
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text")).where("text is not null").distinct()
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).orderBy("id", "text").toArrow()
        column = part["text"].combine_chunks() if part.num_rows else pa.array([], pa.string())
        docs = _matched(docs, prepared(part["id"].to_pylist(), column, window), text)
    return docs.withColumns({"hit_words": F.array_sort(F.array_distinct("hit_words")), "items": F.array_sort(F.array_distinct("items"))})


def without_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents in which no window of the benchmark occurs, with their own columns."""
    return find_passages(docs, benchmark, window).where(F.size("hit_words") == 0).select(*docs.columns)
