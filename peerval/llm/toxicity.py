"""Toxic spans and document scores from a linear-chain conditional random field.

Documents carry one label each, so token labels come from them: a word is toxic
where its document is labelled toxic and the word, or how it begins, is found in
many toxic documents and hardly in any other. The field has two states, tags the
words of a sentence as one chain, and learns a weight for each word or beginning
and for staying in or changing the state. Its forward-backward marginals say how
likely each word is part of a toxic span. A document's score rests on the sum of
their squares, so that faint marginals do not add up over a long text, less what
a text of its length collects by chance; words more likely toxic than not are its
offending spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerval.llm.letters import Letters, letters, sampled, text_slices
from peerval.llm.text import extended, positions, span_hashes

SAMPLE_DOCUMENTS = 1_500  # labelled documents of either label to learn from, about; their whole texts are read
SLICE_CHARS = 1 << 20  # characters of the sample worked on at once, or one text
CHANCE_PART = 4  # every so many documents that are not toxic tell how often the features occur by chance
PREFIXES = (3, 4, 5, 6)  # lengths of the word beginnings that are features beside whole words
LEAST_SHARE = 0.01  # of the toxic sample, in which a feature must occur
LEAST_RATIO = 20.0  # how many times more frequent it must be there than in the other sample
SENTENCE_ENDS = (ord("."), ord("!"), ord("?"), ord("\n"))
STEPS, RATE, DECAY = 50, 0.7, 1e-3


class ToxicityModel(NamedTuple):
    """Feature hashes and weights, log-odds bias, transition weights [from, to], chance amount a word, and the document score's line."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    moves: np.ndarray
    chance: float
    intercept: float
    slope: float


def _features(text: Letters) -> list[tuple[np.ndarray, np.ndarray]]:
    """Word indices and feature hashes: whole words, then each length of beginning."""
    sizes = text.stops - text.starts
    found = [(np.arange(len(sizes)), text.hashes())]
    for size in PREFIXES:
        long = np.flatnonzero(sizes > size)
        starts = text.starts[long]
        found.append((long, span_hashes(text.units, starts, starts + size) ^ np.uint64(size)))
    return found


def _chains(text: Letters) -> np.ndarray:
    """Index of the first word of each sentence; documents never share one."""
    if not len(text.starts):
        return np.zeros(0, np.int64)
    ends = np.cumsum(np.isin(text.codes, SENTENCE_ENDS))
    sentence = ends[text.starts]
    new = np.concatenate(([True], sentence[1:] != sentence[:-1]))
    new[text.first[:-1][text.first[:-1] < len(new)]] = True
    return np.flatnonzero(new)


def _steps(first: np.ndarray, total: int) -> Iterator[np.ndarray]:
    """Word indices at place 0, 1, 2, ... of all chains that reach so far."""
    sizes = np.diff(np.append(first, total))
    order = np.argsort(-sizes, kind="stable")
    reach = len(first) - np.searchsorted(np.sort(sizes), np.arange(sizes.max(initial=0)), side="right")
    for place, n in enumerate(reach):
        yield first[order[:n]] + place


def marginals(emission: np.ndarray, steps: list[np.ndarray], moves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per word the probability of the toxic state, with the forward and backward log-odds it comes from."""
    forward, backward = emission.copy(), np.zeros(len(emission))
    (stay, enter), (leave, remain) = np.exp(moves)
    for here in steps[1:]:
        odds = np.exp(np.minimum(forward[here - 1], 50))
        forward[here] += np.log((odds * remain + enter) / (odds * leave + stay))
    for here in steps[:0:-1]:
        odds = np.exp(np.minimum(emission[here] + backward[here], 50))
        backward[here - 1] = np.log((odds * remain + leave) / (odds * enter + stay))
    return 1 / (1 + np.exp(-np.clip(forward + backward, -50, 50))), forward, backward


def _fit_field(word: np.ndarray, feature: np.ndarray, n_features: int, tags: np.ndarray, first: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, float, np.ndarray]:
    """Weights, bias and moves by gradient ascent on the tags' penalised log-likelihood; each word counts ``times``."""
    inner, steps = np.setdiff1d(np.arange(len(tags)), first), list(_steps(first, len(tags)))
    held = np.zeros((2, 2))
    np.add.at(held, (tags[inner - 1], tags[inner]), times[inner])
    values, speed = np.zeros(n_features + 5), np.full(n_features + 5, 1e-8)
    values[n_features] = -3
    for _ in range(STEPS):
        weights, bias, moves = values[:n_features], values[n_features], values[n_features + 1 :].reshape(2, 2)
        emission = bias + np.bincount(word, weights[feature], len(tags))
        likely, forward, backward = marginals(emission, steps, moves)
        before, after = forward[inner - 1], emission[inner] + backward[inner]
        pair = np.stack([moves[0, 0] + 0 * before, moves[0, 1] + after, moves[1, 0] + before, moves[1, 1] + before + after])
        pair = np.exp(pair - pair.max(0))
        missed = times * (tags - likely)
        slope = np.concatenate((np.bincount(feature, missed[word], n_features), [missed.sum()], (held - (pair / pair.sum(0) * times[inner]).sum(1).reshape(2, 2)).ravel()))
        slope -= DECAY * times.sum() ** 0.5 * values
        speed += slope**2
        values = values + RATE * slope / np.sqrt(speed)
    return values[:n_features], float(values[n_features]), values[n_features + 1 :].reshape(2, 2)


def _toxic_words(model: ToxicityModel, text: Letters) -> np.ndarray:
    emission = np.full(len(text.starts), model.bias)
    for word, hashes in _features(text):
        at = positions(model.features, hashes)
        emission[word[at >= 0]] += model.weights[at[at >= 0]]
    return marginals(emission, list(_steps(_chains(text), len(emission))), model.moves)[0]


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The sum of the squares of each document's values."""
    totals = np.concatenate(([0.0], np.cumsum(values**2)))
    return np.maximum(totals[first[1:]] - totals[first[:-1]], 0)


def _amount(sums: np.ndarray, n_words: np.ndarray, chance: float) -> np.ndarray:
    """Log of one plus what each document's sum exceeds the likely most that its number of words collects by chance."""
    usual = chance * n_words
    return np.log1p(np.maximum(sums - usual - 2 * np.sqrt(usual), 0))


def _text_parts(texts: list[str | None]) -> Iterator[tuple[int, Letters]]:
    """The letters of bounded parts of the texts, with the number of texts before each."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= SLICE_CHARS or i == len(texts) - 1:
            yield start, letters(texts[start : i + 1])
            start, size = i + 1, 0


def _document_counts(texts: list[str | None], among: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of features, all or those ``among`` the given, and in how many of the texts each occurs."""
    units, counts = (np.zeros(0, np.uint64), np.zeros(0, np.int64)) if among is None else (among, np.zeros(len(among), np.int64))
    for _, found in _text_parts(texts):
        total = len(found.first) - 1
        document = np.repeat(np.arange(total), np.diff(found.first))
        for word, hashes in _features(found):
            if among is None:
                new, at = np.unique(hashes, return_inverse=True)
            else:
                new, at = among, positions(among, hashes)
                word, at = word[at >= 0], at[at >= 0]
            n = np.bincount(np.unique(at * np.int64(total) + document[word]) // total, minlength=len(new))
            if among is None:
                units, at = np.unique(np.concatenate((units, new)), return_inverse=True)
                counts = np.bincount(at, np.concatenate((counts, n)), len(units)).astype(np.int64)
            else:
                counts += n
    return units, counts


def _telling_features(toxic: list[str | None], others: list[str | None]) -> np.ndarray:
    """Sorted hashes of the features found in enough toxic documents and hardly in any other."""
    units, n_toxic = _document_counts(toxic)
    often = n_toxic >= max(3, LEAST_SHARE * len(toxic))
    units, n_toxic = units[often], n_toxic[often]
    _, n_others = _document_counts(others, units)
    ratio = (n_toxic + 0.5) / (len(toxic) + 1) / ((n_others + 0.5) / (len(others) + 1))
    return units[ratio >= LEAST_RATIO]


def _learned_field(texts: list[str | None], label: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, float, np.ndarray]:
    """Weights, bias and moves from all sentences; of those without a feature, one of each length stands for all."""
    words, known, tags, sizes, plain, total = [], [], [], [], [np.zeros(0, np.int64)], 0
    for start, found in _text_parts(texts):
        if not len(found.starts):
            continue
        first = _chains(found)
        size = np.diff(np.append(first, len(found.starts)))
        chain = np.repeat(np.arange(len(first)), size)
        word, at = (np.concatenate(x) for x in zip(*((word, positions(features, hashes)) for word, hashes in _features(found))))
        word, at = word[at >= 0], at[at >= 0]
        kept = np.zeros(len(first), bool)
        kept[chain[word]] = True
        place = np.cumsum(kept[chain]) - 1 + total
        tag = np.zeros(len(chain), np.int64)
        tag[word] = label[start + np.searchsorted(found.first, word, side="right") - 1]
        words.append(place[word])
        known.append(at)
        tags.append(tag[kept[chain]])
        sizes.append(size[kept])
        plain.append(size[~kept])
        total += int(size[kept].sum())
    lengths, times = np.unique(np.concatenate(plain), return_counts=True)
    sizes = np.concatenate([*sizes, lengths])
    times = np.concatenate((np.ones(total), np.repeat(times, lengths)))
    tags = np.concatenate([*tags, np.zeros(int(lengths.sum()), np.int64)])
    return _fit_field(np.concatenate(words), np.concatenate(known), len(features), tags, np.cumsum(sizes) - sizes, times)


def learned(texts: list[str | None], label: np.ndarray) -> ToxicityModel:
    """The model of labelled texts: 1 for toxic, 0 for others."""
    share = (label.sum() + 0.5) / (len(label) + 2)  # without labels a document is rather not toxic
    start = float(np.log(share / (1 - share)))
    empty = ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -3.0, np.zeros((2, 2)), 0.0, start, 0.0)
    if label.min(initial=1) == label.max(initial=0):
        return empty
    # Features are chosen for being rare in the other documents they are counted in, so others tell their chance rate.
    apart = np.zeros(len(label), bool)
    apart[np.flatnonzero(label == 0)[CHANCE_PART - 1 :: CHANCE_PART]] = True
    taught = np.flatnonzero(~apart)
    taught_texts = [texts[i] for i in taught]
    features = _telling_features([texts[i] for i in taught if label[i]], [texts[i] for i in taught if not label[i]])
    if not len(features):
        return empty
    weights, bias, moves = _learned_field(taught_texts, label[taught], features)
    model = ToxicityModel(features, weights, bias, moves, 0.0, start, 0.0)
    parts = [(_sums(_toxic_words(model, found), found.first), np.diff(found.first)) for _, found in _text_parts(texts)]
    sums, n_words = (np.concatenate(x) for x in zip(*parts))
    chance = float(sums[apart].sum() / max(1, n_words[apart].sum()))
    amount = _amount(sums, n_words, chance)
    line, inputs = np.array([start, 0.0]), np.stack([np.ones(len(amount)), amount], 1)
    for _ in range(25):  # logistic regression by Newton's steps, slightly penalised
        guess = 1 / (1 + np.exp(-inputs @ line))
        spread = (inputs * (guess * (1 - guess))[:, None]).T @ inputs + 0.1 * np.eye(2)
        line = line + np.linalg.solve(spread, inputs.T @ (label - guess) - 0.1 * line)
    return model._replace(chance=chance, intercept=float(line[0]), slope=float(line[1]))


def fit(labelled: DataFrame, text: str = "text", toxic: str = "toxic", key: str = "doc_id") -> ToxicityModel:
    """Learn from the whole texts of a bounded sample of labelled documents; only text and label are read.

    Equal texts count once. With no toxic or no other document, every document
    later gets the share of toxic ones as its score.
    """
    rows = labelled.where(F.col(toxic).isNotNull())
    parts = [sampled(rows.where(F.col(toxic) == label), key, SAMPLE_DOCUMENTS) for label in (0, 1)]
    sample = parts[0].union(parts[1]).select(F.col(text).alias("text"), F.col(toxic).alias("toxic"))
    sample = sample.distinct().orderBy("toxic", "text").toArrow()
    return learned(sample["text"].to_pylist(), sample["toxic"].to_numpy().astype(np.int64))


def score(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``toxicity``, from 0 to 1, and ``toxic_spans``, the offending stretches of each whole text.

    Spans are character offsets (``start`` inclusive, ``stop`` exclusive). A null
    text scores like an empty one and has no spans. Existing columns of these
    names are replaced.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("toxicity", "toxic_spans")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shipped.value
        for batch, found in text_slices(batches, text):
            likely = _toxic_words(model, found)
            amount = _amount(_sums(likely, found.first), np.diff(found.first), model.chance)
            hits = np.flatnonzero(likely >= 0.5)
            document = np.searchsorted(found.first, hits, side="right") - 1
            opens = np.ones(len(hits), bool)
            opens[1:] = (np.diff(hits) > 1) | (document[1:] != document[:-1])
            closes = np.append(opens[1:], True) if len(hits) else opens
            of = document[opens]
            spans = pa.StructArray.from_arrays(
                [pa.array(found.starts[hits[opens]] - found.begins[of], pa.int32()), pa.array(found.stops[hits[closes]] - found.begins[of], pa.int32())],
                ["start", "stop"],
            )
            offsets = np.searchsorted(of, np.arange(batch.num_rows + 1))
            toxicity = 1 / (1 + np.exp(-(model.intercept + model.slope * amount)))
            yield batch.append_column("toxicity", pa.array(toxicity)).append_column("toxic_spans", pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans))

    return docs.mapInArrow(scored, extended(docs, "toxicity double, toxic_spans array<struct<start: int, stop: int>>"))
