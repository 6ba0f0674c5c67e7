"""Language identification by words first, backing off to shorter and shorter character n-grams.

A word that the model knows is scored by its log frequency in each language. A
word it does not know is scored by its n-grams of five letters; if none of
those is known either, by those of four, and so on down to single letters. A
text's language is the one with the best mean word score.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerval.llm.letters import Letters, sampled_each, text_slices
from peerval.llm.text import extended, positions, runs, span_hashes

SAMPLE_DOCUMENTS = 8_000  # labelled documents of each language that a model is learned from, about
MOST_UNITS = 50_000  # words, and n-grams of each length, kept per language: the most frequent ones
NGRAM_SIZES = (5, 4, 3, 2, 1)
UNSEEN = -7.0  # log10 frequency that stands for a unit not seen in a language
SHARPNESS = 4.0  # how fast the certainty rises with the lead in mean log10 frequency
UNDETERMINED = "und"


class LanguageModel(NamedTuple):
    """Languages, and for words (0) and each n-gram length the known hashes with a row of log frequencies each."""

    languages: list[str]
    tables: dict[int, tuple[np.ndarray, np.ndarray]]


def _ngrams(text: Letters, starts: np.ndarray, stops: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words' n-grams, a word edge counting as a letter, and how many each word has."""
    counts = np.maximum(stops - starts + 2 - size + 1, 0) if size > 1 else stops - starts
    at = runs(starts - (size > 1), counts)
    return span_hashes(text.units, at, at + size), counts


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id") -> LanguageModel:
    """Learn from a bounded sample of each language's labelled documents; rows without a label or text teach nothing."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in text_slices(batches, "text"):
            labels = np.array(batch.column("lang").to_pylist(), object)
            languages, label = np.unique(labels, return_inverse=True)
            label = np.repeat(label, np.diff(found.first))
            for size in (0, *NGRAM_SIZES):
                if size:
                    hashes, counts = _ngrams(found, found.starts, found.stops, size)
                    of = np.repeat(label, counts)
                else:
                    hashes, of = found.hashes(), label
                for i, language in enumerate(languages):
                    units, n = np.unique(hashes[of == i], return_counts=True)
                    yield pa.record_batch({
                        "lang": pa.array([language] * len(units), pa.string()), "size": pa.array(np.full(len(units), size, np.int32)),
                        "unit": pa.array(units.view(np.int64)), "n": pa.array(n, pa.int64()),
                    })

    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    rows = rows.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    rows = sampled_each(rows, "key", SAMPLE_DOCUMENTS, "lang").select("text", "lang")
    totals = rows.mapInArrow(counted, "lang string, size int, unit long, n long").groupBy("lang", "size", "unit").agg(F.sum("n").alias("n"))
    group = Window.partitionBy("lang", "size")
    best = totals.select("*", F.row_number().over(group.orderBy(F.desc("n"), "unit")).alias("place"), F.sum("n").over(group).alias("all"))
    units = best.where(F.col("place") <= MOST_UNITS).select("lang", "size", "unit", F.log10(F.col("n") / F.col("all")).alias("score")).toArrow().to_pandas()
    languages = sorted(units["lang"].unique())
    tables = {}
    for size in (0, *NGRAM_SIZES):
        part = units[units["size"] == size]
        hashes, row = np.unique(part["unit"].to_numpy(np.int64).view(np.uint64), return_inverse=True)
        scores = np.full((len(hashes), len(languages)), UNSEEN, np.float32)
        scores[row, np.searchsorted(languages, part["lang"].to_numpy(str)) if len(part) else row] = part["score"]
        tables[size] = (hashes, scores)
    return LanguageModel(languages, tables)


def _word_scores(model: LanguageModel, text: Letters) -> np.ndarray:
    """Per word and language the log frequency of the word, or the mean of its longest known n-grams."""
    keys, table = model.tables[0]
    at = positions(keys, text.hashes())
    scores = np.full((len(at), len(model.languages)), UNSEEN, np.float32)
    scores[at >= 0] = table[at[at >= 0]]
    left = np.flatnonzero(at < 0)
    for size in NGRAM_SIZES:
        keys, table = model.tables[size]
        hashes, counts = _ngrams(text, text.starts[left], text.stops[left], size)
        at, word = positions(keys, hashes), np.repeat(np.arange(len(left)), counts)
        word, at = word[at >= 0], at[at >= 0]
        known = np.bincount(word, minlength=len(left))
        sums = np.stack([np.bincount(word, table[at, i], len(left)) for i in range(len(model.languages))], 1)
        scores[left[known > 0]] = sums[known > 0] / known[known > 0, None]
        left = left[known == 0]
    return scores


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the certainty from 0 to 1, for each whole text.

    A text that is null or has no letter gets ``und`` and 0, as does every text
    if the model was learned from nothing. Existing columns of these names are
    replaced.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("lang_pred", "score")

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shipped.value
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch, found in text_slices(batches, text):
            n_words = np.diff(found.first)
            best, certainty = np.full(len(n_words), len(names) - 1), np.zeros(len(n_words))
            some = n_words > 0
            if model.languages and some.any():
                sums = np.add.reduceat(_word_scores(model, found).astype(np.float64), found.first[:-1][some])
                means = sums / n_words[some, None]
                shares = np.exp(SHARPNESS * (means - means.max(1, keepdims=True)))
                best[some], certainty[some] = means.argmax(1), (shares.max(1) / shares.sum(1))
            yield batch.append_column("lang_pred", pa.array(names[best], pa.string())).append_column("score", pa.array(certainty))

    return docs.mapInArrow(identified, extended(docs, "lang_pred string, score double"))
