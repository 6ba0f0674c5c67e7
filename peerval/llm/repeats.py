"""Removal of long byte strings that occur earlier in the corpus, found with hash-compared suffix sorting.

A *span* is a string of a fixed number of bytes; every byte that lies in a span
which also starts earlier goes. To find the spans without moving one row per
byte, each document is cut into *pieces*: the runs of span starts whose spans
share their anchor, the short string of lowest hash within them. Equal spans have
equal anchors, so:

1. of pieces that are equal as a whole, only the first keeps its spans;
2. a piece whose anchor no other piece has keeps its spans;
3. what is left, the edges of repeated passages, is suffix-sorted: each task
   sorts the suffixes that begin there and passes on the first of each class of
   equal spans. The classes of all tasks meet by their hash, first in blocks of
   ``BLOCK`` neighbouring spans, then one by one where blocks still differ.

Suffixes are compared by hashes of their beginnings: a binary search finds their
common extension, whose next byte decides. Bytes of neighbours found equal are
compared once more, and a hash collision sorts the task's suffixes anew with
another hash base.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerval.llm.text import SLICE_BYTES, extended, rolling_hashes, runs, slices, span_hashes, utf8, work_table

SPAN = 100  # bytes
BLOCK = 8  # spans
NO_ID = -(1 << 63)  # stands for a null document id
_BASES = [np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD1342543DE82EF95), np.uint64(0xA0761D6478BD642F), np.uint64(0xE7037ED1A0B428DB)]


class Extensions:
    """Common extensions of the suffixes of a byte buffer, by binary search over prefix hashes."""

    def __init__(self, data: np.ndarray, depth: int, base: np.uint64 = _BASES[0]):
        self.depth, self.padded = depth, np.append(data, np.zeros(depth + 8, np.uint8))
        powers = np.full(len(self.padded) + 1, base)
        powers[0] = 1
        self.powers = np.cumprod(powers)
        self.sums = np.zeros(len(self.padded) + 1, np.uint64)
        np.cumsum((self.padded + np.uint64(1)) * self.powers[:-1], out=self.sums[1:])

    def common(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """How many bytes the suffixes at ``left`` and ``right`` share, ``depth`` at most."""
        low, high = np.minimum(left, right), np.maximum(left, right)
        found, shift = np.zeros(len(left), np.int64), self.powers[high - low]
        for step in (1 << k for k in reversed(range(self.depth.bit_length()))):
            a, b = low + found, high + found
            same = (self.sums[a + step] - self.sums[a]) * shift == self.sums[b + step] - self.sums[b]
            found += step * (same & (found + step <= self.depth))
        return found

    def before(self, left: np.ndarray, right: np.ndarray, ties: np.ndarray) -> np.ndarray:
        """Whether the suffix at ``left`` sorts before that at ``right``; ``ties`` where they are equal."""
        shared = self.common(left, right)
        return np.where(shared == self.depth, ties, self.padded[left + shared] < self.padded[right + shared])

    def equal(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Byte for byte, whether the suffixes agree to the full depth."""
        same = np.ones(len(left), bool)
        for at in range(self.depth):
            same &= self.padded[left + at] == self.padded[right + at]
        return same

    def sort(self, starts: np.ndarray) -> np.ndarray:
        """``starts``, which ascend, in the order of their suffixes; equal suffixes stay in ascending order.

        The first eight bytes make the first runs. Within a run, a merge sort
        moves all elements of a level at once: each finds its rank in the
        neighbouring run by binary search.
        """
        lead = np.zeros(len(starts), np.uint64)
        for at in range(8):
            lead = lead << np.uint64(8) | self.padded[starts + at]
        order = np.argsort(lead, kind="stable")
        starts, lead = starts[order], lead[order]
        edges = np.flatnonzero(np.concatenate(([True], lead[1:] != lead[:-1], [True])))
        sizes = np.diff(edges)
        width = 1
        while (open_ := sizes > width).any():
            first, size = np.repeat(edges[:-1][open_], sizes[open_]), np.repeat(sizes[open_], sizes[open_])
            at = runs(edges[:-1][open_], sizes[open_])
            run, inside = np.divmod(at - first, width)
            low = np.minimum(first + (run ^ 1) * width, first + size)
            begin, high = low.copy(), np.minimum(low + width, first + size)
            second = run % 2 == 1  # equal elements of the first run stay before those of the second
            while (busy := np.flatnonzero(low < high)).size:
                middle = (low[busy] + high[busy]) // 2
                earlier = self.before(starts[middle], starts[at[busy]], second[busy])
                low[busy[earlier]], high[busy[~earlier]] = middle[earlier] + 1, middle[~earlier]
            moved = starts[at]
            starts[first + run // 2 * 2 * width + inside + low - begin] = moved
            width *= 2
        return starts


def first_spans(data: np.ndarray, starts: np.ndarray, span: int) -> np.ndarray:
    """Of the spans at ``starts``, which ascend, the first of each class of equal ones, ascending."""
    for base in _BASES:
        suffixes = Extensions(data, span, base)
        order = suffixes.sort(starts)
        repeated = np.concatenate(([False], suffixes.common(order[1:], order[:-1]) == span))[: len(order)]
        at = np.flatnonzero(repeated)
        if suffixes.equal(order[at], order[at - 1]).all():
            return np.sort(order[~repeated])
    raise ValueError("all hash bases collide on this text")


def placed(start: np.ndarray, anchor: np.ndarray, size: np.ndarray) -> np.ndarray:
    """One number for a run of span starts: where it starts, how far on its anchor lies, and how many starts it has."""
    return start << 16 | anchor << 8 | size


def pieces(data: np.ndarray, offsets: np.ndarray, span: int) -> tuple[np.ndarray, ...]:
    """The pieces of concatenated documents: first span start, distance of the anchor, number of spans, hash of the anchor and of the content."""
    anchor = max(1, span // 3)
    width, n = span - anchor + 1, len(data) - span + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    hashes = rolling_hashes(data, anchor)
    position = np.uint64((1 << len(hashes).bit_length()) - 1)
    keys = np.full(-(-len(hashes) // width) * width, ~np.uint64(0))
    keys[: len(hashes)] = hashes & ~position | np.arange(len(hashes), dtype=np.uint64)
    blocks = keys.reshape(-1, width)
    # The least key of each run of `width`: of the end of one block and the beginning of the next.
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])
    whole = np.ones(n + 2, bool)  # whether a span begins here and ends in the same document
    whole[0] = whole[-1] = False
    sizes = np.minimum(np.diff(offsets), span - 1)
    crossing = runs(offsets[1:] - sizes, sizes)
    whole[1 + crossing[crossing < n]] = False
    changes = np.concatenate(([True], least[1:] != least[:-1], [True]))
    first = np.flatnonzero(whole[1:-1] & (changes[:-1] | ~whole[:-2]))
    last = np.flatnonzero(whole[1:-1] & (changes[1:] | ~whole[2:]))
    at = (least[first] & position).astype(np.int64)
    return first, at - first, last - first + 1, hashes[at], span_hashes(data, first, last + span)


def _ordered(batch: pa.RecordBatch) -> pa.RecordBatch:
    return batch.take(pa.array(np.argsort(np.asarray(batch.column("id")), kind="stable")))


def _pieces(batches: Iterator[pa.RecordBatch], span: int) -> Iterator[pa.RecordBatch]:
    """Anchor, content, document and place of each different piece of a slice."""
    for batch in slices(batches, "text"):
        batch = _ordered(batch)
        data, offsets = utf8(batch.column("text"))
        ids = np.asarray(batch.column("id"))
        for at in range(0, len(data), SLICE_BYTES):  # a long text comes in parts, whose spans overlap
            part = data[at : at + SLICE_BYTES + span - 1]
            start, ahead, size, anchor, content = pieces(part, np.clip(offsets - at, 0, len(part)), span)
            row = np.searchsorted(offsets, start + at, side="right") - 1
            order = np.lexsort((content, anchor))  # stable: of equal pieces the earliest comes first
            new = np.concatenate(([True], (anchor[order][1:] != anchor[order][:-1]) | (content[order][1:] != content[order][:-1])))[: len(order)]
            keep = order[new]
            place = placed(start + at - offsets[row], ahead, size)[keep]
            yield pa.record_batch({"anchor": anchor[keep].view(np.int64), "content": content[keep].view(np.int64), "id": ids[row[keep]], "place": place})


def _edges(batches: Iterator[pa.RecordBatch], span: int, block: int) -> Iterator[pa.RecordBatch]:
    """The spans at the given places without repeats within a slice, in runs of ``block`` at most, as pieces like those of :func:`_pieces`.

    Blocks are counted from the anchor, so equal spans lie in equal blocks. What
    all spans of a block have in common takes the anchor's part.
    """
    for batch in slices(batches, "text"):
        batch = _ordered(batch)
        data, offsets = utf8(batch.column("text"))
        places, row = _places(batch.column("places"))
        begin, size = (places >> 16) + offsets[row], places & 255
        order = np.argsort(begin)
        starts = runs(begin[order], size[order])
        anchor = np.repeat((begin + (places >> 8 & 255))[order], size[order])
        first = first_spans(data, starts, span)
        anchor = anchor[np.searchsorted(starts, first)]
        number = (anchor - first) // block
        breaks = (np.diff(first) != 1) | (np.diff(anchor) != 0) | (np.diff(number) != 0)
        head = np.flatnonzero(np.concatenate(([True], breaks)))[: len(first)]
        start, stop = first[head], first[np.append(head[1:], len(first)) - 1] + span if len(first) else first
        core = anchor[head] - number[head] * block
        content = span_hashes(data, start, stop)
        common = span_hashes(data, core, core - block + 1 + span if block > 1 else core + span // 2)
        row = np.searchsorted(offsets, start, side="right") - 1
        place = placed(start - offsets[row], anchor[head] - start, stop - start - span + 1)
        yield pa.record_batch({"anchor": common.view(np.int64), "content": content.view(np.int64), "id": np.asarray(batch.column("id"))[row], "place": place})


def _places(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All places of a list column, and the row of each."""
    return np.asarray(column.flatten()), np.repeat(np.arange(len(column)), np.asarray(column.value_lengths().fill_null(0)))


def _removed(data: np.ndarray, offsets: np.ndarray, begin: np.ndarray, size: np.ndarray, span: int) -> np.ndarray:
    """Whether each byte lies in a span whose start is not among the given runs of starts."""
    again = np.ones(len(data) + 1, np.int32)
    again[0] = 0
    again[1 + runs(begin, size)] = 0
    short = np.minimum(np.diff(offsets), span - 1)
    again[1 + runs(offsets[1:] - short, short)] = 0  # no span starts so near a document's end
    before = np.cumsum(again, out=again)
    covered = before[1:].copy()
    covered[span:] -= before[1 : len(before) - span]
    return covered > 0


def without_repeats(docs: DataFrame, span: int = SPAN, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with what is left of each whole text when repeats of earlier text go.

    Added columns: ``kept``, the remaining bytes joined, and ``removed``, the
    maximal runs of removed bytes as (start, stop). Texts are UTF-8 bytes, and a
    cut may fall within a character. Earlier means a smaller id or the same
    document; a null id comes first. Repeats are judged on the given texts, not
    on what is left, and never cross documents. Null texts are empty. Of rows that
    share an id, each keeps what any of them keeps at that place. Existing columns
    of the new names are replaced. ``span`` is 4 to 255 bytes.
    """
    if not 4 <= span <= 255:
        raise ValueError("span must be 4 to 255 bytes")
    key = F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID))
    docs = docs.drop("kept", "removed")
    keyed = docs.withColumn("_id", key)  # joined three times as it is, so that its texts are shuffled once
    texts = docs.select(key.alias("id"), F.col(text).alias("text")).where(F.octet_length("text") >= span)
    columns = "anchor long, content long, id long, place long"

    def firsts(rows: DataFrame) -> DataFrame:
        """The first piece of each content, and whether its anchor has other contents too."""
        ordered = Window.partitionBy("anchor").orderBy("content", "id", "place")
        everywhere = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        marked = rows.withColumns({
            "earlier": F.lag("content").over(ordered),
            "shared": F.first("content").over(everywhere) != F.last("content").over(everywhere),
        })
        return marked.where("earlier is null or earlier != content").select("id", "place", "shared")

    def edges(found: DataFrame, block: int) -> DataFrame:
        """The first pieces among those that share their anchor, cut into blocks of spans."""
        places = found.where("shared").groupBy(F.col("id").alias("_id")).agg(F.collect_list("place").alias("_places"))
        named = lambda b: b.select(["_id", text, "_places"]).rename_columns(["id", "text", "places"])
        return firsts(keyed.join(places, "_id").mapInArrow(lambda batches: _edges(map(named, batches), span, block), columns))

    found = work_table(firsts(texts.mapInArrow(lambda batches: _pieces(batches, span), columns)))
    blocks = edges(found, BLOCK)
    kept = found.where("not shared").union(blocks.where("not shared")).union(edges(blocks, 1))
    places = kept.groupBy(F.col("id").alias("_id")).agg(F.collect_list("place").alias("_places"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            data, offsets = utf8(batch.column(text))
            places, row = _places(batch.column("_places"))
            gone = _removed(data, offsets, (places >> 16) + offsets[row], places & 255, span)
            left = np.concatenate(([0], np.cumsum(~gone)))[offsets]
            edge = np.concatenate(([False], gone, [False]))
            inner = offsets[(offsets > 0) & (offsets < len(data))]
            cuts = np.zeros(len(data) + 1, bool)
            cuts[inner] = True
            starts = np.flatnonzero(edge[1:] & (~edge[:-1] | cuts))
            stops = np.flatnonzero(edge[:-1] & (~edge[1:] | cuts))
            first = np.searchsorted(starts, offsets)
            shift = np.repeat(offsets[:-1], np.diff(first))
            spans = pa.StructArray.from_arrays([pa.array(starts - shift), pa.array(stops - shift)], ["start", "stop"])
            kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(left) - 1, [None, pa.py_buffer(left.astype(np.int64)), pa.py_buffer(data[~gone])])
            batch = batch.drop_columns(["_id", "_places"]).append_column("kept", kept.cast(pa.binary()))
            yield batch.append_column("removed", pa.ListArray.from_arrays(pa.array(first, pa.int32()), spans))

    return keyed.join(places, "_id", "left").mapInArrow(cut, extended(docs, "kept binary, removed array<struct<start: long, stop: long>>"))
