"""Text helpers the corpus operators share: bounded Arrow slices, whole-buffer word splitting and hashing.

Documents are processed as UTF-8 buffers with numpy, many documents at a time,
so no Python object is made per word. Slices are bounded in bytes, not rows: a
task's memory stays the same whether it holds many short texts or one long one
(a single text longer than the bound is its own slice).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20
TALLY_ROWS = 2 << 20  # counts that a task holds before it merges and hands them on
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """``df`` written to the cluster's shared checkpoint folder and cut from its lineage.

    The folder comes from ``spark.checkpoint.dir``; only where that is unset
    does the session get one, under its warehouse folder.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        shared = context.getConf().get("spark.checkpoint.dir", None)
        context.setCheckpointDir(shared or f"{df.sparkSession.conf.get('spark.sql.warehouse.dir')}/checkpoints")
    return df.checkpoint()


def extended(df: DataFrame, columns: str) -> StructType:
    """The schema of ``df`` with more columns, given as ``name type, ...``."""
    return StructType([*df.schema.fields, *StructType.fromDDL(columns).fields])


def shared_folder(spark: SparkSession) -> str:
    """The folder that the driver and every executor can write to: ``spark.checkpoint.dir``, else the warehouse."""
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return (shared or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def work_table(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet to a new shared folder and read again: later steps neither compute it anew nor depend on its executors."""
    path = f"{shared_folder(df.sparkSession)}/work-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that ``column`` holds at most ``most_bytes`` a slice, or one row."""
    for batch in batches:
        _, offsets = utf8(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(offsets, offsets[start] + most_bytes, side="right")) - 1
            stop = max(start + 1, min(stop, batch.num_rows))
            yield batch.slice(start, stop - start)
            start = stop


def _tally(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Rows of equal ``key`` merged, their ``n`` added."""
    table = pa.Table.from_batches(parts).combine_chunks()
    keys = np.asarray(table["key"].chunk(0))
    order = np.argsort(keys)
    first = np.flatnonzero(np.concatenate(([True], keys[order][1:] != keys[order][:-1])))
    merged = table.take(pa.array(order[first])).combine_chunks().to_batches()[0]
    return merged.set_column(merged.schema.get_field_index("n"), "n", pa.array(np.add.reduceat(np.asarray(table["n"].chunk(0))[order], first)))


def tallied(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The counts of a task, merged as far as memory allows."""
    held = []
    for part in parts:
        if part.num_rows:
            held.append(_tally([part]))
        if sum(p.num_rows for p in held) > TALLY_ROWS:
            yield _tally(held)
            held = []
    if held:
        yield _tally(held)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and its row offsets into them; null rows are empty."""
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    large = column.cast(pa.large_binary())
    _, offset_buffer, data = large.buffers()
    if len(large) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(large) + 1, np.int64)
    offsets = np.frombuffer(offset_buffer, np.int64, len(large) + 1, large.offset * 8)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def byte_table(breaks: bytes, lower: bool = True) -> np.ndarray:
    """A 256-entry byte map: ``breaks`` become 0, A-Z lower case, all others stay."""
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[65:91] += 32
    table[list(breaks)] = 0
    return table


class Words(NamedTuple):
    """Words of many documents in order: a 64-bit hash and byte span each, and the first word of each document."""

    hashes: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    first: np.ndarray  # document i has the words first[i]:first[i + 1]


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that every bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


_powers: dict[str, np.ndarray] = {}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, kept for the worker's next slices."""
    if not _powers or len(_powers["up"]) < size:
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            steps = np.full(max(size, SLICE_BYTES + 1), base)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"], _powers["down"]


def span_hashes(units: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of ``units``, equal for equal content wherever the span lies."""
    up, down = _power_tables(len(units) + 1)
    sums = np.zeros(len(units) + 1, np.uint64)
    np.cumsum((units.astype(np.uint64) + np.uint64(1)) * up[: len(units)], out=sums[1:])
    lengths = (stops - starts).astype(np.uint64)
    return mixed((sums[stops] - sums[starts]) * down[starts] + lengths * _MIX_1)


def rolling_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` bytes from each place on."""
    hashes = np.zeros(len(data) - size + 1, np.uint64)
    block = 1 << 16  # stays in the processor's cache
    up, down = _power_tables(block + size)
    for at in range(0, len(hashes), block):
        part = data[at : at + block + size - 1]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part + np.uint64(1)) * up[: len(part)], out=sums[1:])
        rolled = sums[size:] - sums[:-size]
        hashes[at : at + len(rolled)] = mixed(rolled * down[: len(rolled)])
    return hashes


def words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> Words:
    """Split each document at the bytes that ``table`` maps to 0 and hash its words as mapped."""
    folded = table[data]
    inside = np.zeros(len(folded) + 2, bool)
    inside[1:-1] = folded != 0
    before, after = inside[:-2].copy(), inside[2:].copy()
    edges = offsets[(offsets > 0) & (offsets < len(folded))]
    before[edges] = False
    after[edges - 1] = False
    starts = np.flatnonzero(inside[1:-1] & ~before)
    stops = np.flatnonzero(inside[1:-1] & ~after) + 1
    return Words(span_hashes(folded, starts, stops), starts, stops, np.searchsorted(starts, offsets))


def text_hash(word: str, table: np.ndarray) -> int:
    """The hash that :func:`words` gives a single word."""
    data = np.frombuffer(word.encode(), np.uint8)
    return int(words(data, np.array([0, len(data)]), table).hashes[0])


def positions(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Index in the sorted ``keys`` of each value, -1 where absent."""
    if not len(keys):
        return np.full(len(values), -1, np.int64)
    at = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
    return np.where(keys[at] == values, at, -1)


def runs(firsts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The ranges ``first, first + 1, ...`` of the given lengths, joined."""
    total = int(counts.sum())
    shift = np.repeat(firsts - np.concatenate(([0], np.cumsum(counts)[:-1])), counts) if total else np.zeros(0, np.int64)
    return np.arange(total) + shift


class RecentResults(dict):
    """Results per word that a worker keeps between batches, in two generations of bounded size.

    When the young generation is full it becomes the old one and the previous
    old one is forgotten; words seen again move back to the young one. Frequent
    words therefore stay and memory stays bounded whatever the corpus holds.
    """

    def __init__(self, most: int = 600_000):
        super().__init__()
        self.most, self.older = most, {}

    def missing(self, wanted: set) -> list:
        """The words of ``wanted`` without a result; the others are in this dict afterwards."""
        if len(self) > self.most:
            self.older = dict(self)
            self.clear()
        new = []
        for word in wanted:
            if word in self:
                continue
            if (found := self.older.get(word)) is None:
                new.append(word)
            else:
                self[word] = found
        return new
