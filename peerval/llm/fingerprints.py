"""Document fingerprints that keep a fixed fraction of all shingle hashes, built from SQL functions alone.

A sketch holds every shingle hash below a fixed threshold, so its size follows
the document's. Sketches of parts merge by union into the sketch of the whole,
and how much of a short document lies in a much longer one can be estimated
from the two sketches, which sketches of one fixed size do not allow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
SCALE = 8  # one in so many hashes is kept


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def sketch(text: Column, shingle_words: int = SHINGLE_WORDS, scale: int = SCALE) -> Column:
    """The sorted distinct hashes below the threshold of a text's word shingles.

    Words are lower-case runs without white space. Fewer words than a shingle's
    are one shingle. A text with words of which no hash lies below the threshold
    keeps its lowest hash, so that only a text without words (or null) has an
    empty sketch.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda word: word != "")
    hashed = F.transform(words, lambda word: F.xxhash64(word))

    def shingles(of: Column) -> Column:
        places = F.sequence(F.lit(0), F.greatest(F.size(of) - shingle_words, F.lit(0)))
        # Places past the end are null, which the hash skips.
        hashes = F.transform(places, lambda i: F.xxhash64(*(F.get(of, i + k) for k in range(shingle_words))).bitwiseAND(F.lit((1 << 63) - 1)))
        low = _bound(hashes, lambda all_: _bound(F.filter(all_, lambda h: h < (1 << 63) // scale), lambda kept: F.when(F.size(kept) > 0, kept).otherwise(F.array(F.array_min(all_)))))
        return F.when(F.size(of) > 0, F.array_sort(F.array_distinct(low))).otherwise(F.array().cast("array<bigint>"))

    return _bound(hashed, shingles)


def fingerprint(of: Column) -> Column:
    """A sketch as text: its hashes in hexadecimal, ascending, separated by spaces."""
    return F.concat_ws(" ", F.transform(of, lambda h: F.hex(h)))


def merged(sketches: Column) -> Column:
    """The sketch of several texts taken together, from an array of their sketches."""
    return F.array_sort(F.array_distinct(F.flatten(sketches)))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles among all of two texts (Jaccard); two texts without words are alike."""
    together = F.size(F.array_union(a, b))
    return F.when(together == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / together)


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the first text's shingles that the second also has; 1 for a text without words."""
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / F.size(a))


def with_sketches(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``docs`` with the sketch of each text column named by a key in the column its value names.

    Null texts have empty sketches. Existing columns of the new names are replaced.
    """
    return docs.withColumns({into: sketch(F.col(text)) for text, into in columns.items()})
