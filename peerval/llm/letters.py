"""Texts as arrays of lower-case letters: what the word-based classifiers read."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerval.llm.text import slices, span_hashes


class Letters(NamedTuple):
    """Documents side by side, one number a character: lower-case letters as code points, all else 0."""

    units: np.ndarray
    codes: np.ndarray  # the characters themselves
    begins: np.ndarray  # where each document's first character is
    starts: np.ndarray  # each word's first letter
    stops: np.ndarray
    first: np.ndarray  # document i has the words first[i]:first[i + 1]

    def hashes(self) -> np.ndarray:
        return span_hashes(self.units, self.starts, self.stops)


@cache
def _lower_letters() -> np.ndarray:
    """Per code point its lower case if it is a letter, else 0."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        letter = chr(code)
        if letter.isalpha():
            lower = letter.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


def letters(texts: list[str | None]) -> Letters:
    """Split texts into words, the longest runs of letters; null texts are empty."""
    texts = [text or "" for text in texts]
    codes = np.frombuffer(("\n" + "\n".join(texts) + "\n").encode("utf-32-le", "replace"), np.uint32)
    units = _lower_letters()[codes]
    begins = 1 + np.cumsum([0, *(len(text) + 1 for text in texts)])
    inside = (units != 0).view(np.int8)
    edges = np.diff(inside)
    starts, stops = np.flatnonzero(edges == 1) + 1, np.flatnonzero(edges == -1) + 1
    return Letters(units, codes, begins, starts, stops, np.searchsorted(starts, begins))


def sampled(rows: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` of the rows, or all if there are fewer, chosen by a hash of ``key``."""
    every = max(1, -(-rows.count() // max(1, most)))
    return rows.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(every)) == 0)


def sampled_each(rows: DataFrame, key: str, most: int, group: str) -> DataFrame:
    """About ``most`` of the rows of each value of ``group``, or all if there are fewer; rows without a value are left out."""
    sizes = rows.groupBy(group).agg(F.ceil(F.count("*") / most).alias("_every"))
    return rows.join(sizes, group).where(F.pmod(F.xxhash64(key, F.lit("sample")), F.col("_every")) == 0).drop("_every")


def text_slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, Letters]]:
    """Bounded slices of the batches, each with the letters of its texts."""
    for batch in slices(batches, column, 1 << 20):
        yield batch, letters(batch.column(column).to_pylist())
