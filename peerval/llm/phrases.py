"""Collocations: phrases whose words stand together more often than their parts would alone.

Phrases that can be frequent are gathered level by level: a phrase is a
candidate only where both phrases of one word less inside it are frequent.
Candidates then go to the texts as double-array tries of bounded size. All words
of a batch are positions in the trie at once; each step moves every position
one label on, and the states reached are counted. The sums over all tasks are
the counts that phrases are judged by.

What is known of shorter phrases is passed to the next level as a filter of fixed
size. It may let an infrequent phrase through, never hold a frequent one back.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerval.llm.text import byte_table, mixed, positions, runs, slices, tallied, text_hash, utf8, words, work_table

ENDS = b".,;:!?\n\x0b\x0c\r"  # no phrase goes on beyond these
UNKNOWN = "und"  # the language of texts without one
FILTER_BITS = 24
TRIE_PHRASES = 1_300_000  # phrases that go to the tasks at once
_LABELS = 1 << 11  # a word is two labels, so a trie can hold 4 million words
_STEP = np.uint64(0xC2B2AE3D27D4EB4F)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_FOLDED = byte_table(b" \t" + ENDS)
_FOLDED[0] = 255  # a zero byte is part of a word; 255 never occurs in UTF-8


class Stream(NamedTuple):
    """All words of a slice in order: a key for language and word, whether the next word belongs to the same piece, and where it stands."""

    keys: np.ndarray
    joined: np.ndarray
    row: np.ndarray
    starts: np.ndarray
    stops: np.ndarray


def word_stream(batch: pa.RecordBatch) -> tuple[np.ndarray, Stream]:
    data, offsets = utf8(batch.column("text"))
    found = words(data, offsets, _FOLDED)
    row = np.repeat(np.arange(batch.num_rows), np.diff(found.first))
    languages = batch.column("lang").dictionary_encode()
    salts = np.array([text_hash(f"{name}#", _FOLDED) for name in languages.dictionary.to_pylist()] or [0], np.uint64)
    ends = np.isin(data, np.frombuffer(ENDS, np.uint8)).cumsum(dtype=np.int32)
    piece = ends[found.starts] if len(data) else found.starts
    joined = np.zeros(len(row), bool)
    joined[:-1] = (piece[1:] == piece[:-1]) & (row[1:] == row[:-1])
    return data, Stream(mixed(found.hashes + salts[np.asarray(languages.indices)[row]]), joined, row, found.starts, found.stops)


def longer(keys: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The keys of phrases, one word longer."""
    return mixed(keys * _STEP + last)


def _counted_words(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Every word of a slice with its language; and for each language a row without a word that counts them all."""
    data, stream = word_stream(batch)
    keys, first, n = np.unique(stream.keys, return_index=True, return_counts=True)
    sizes = (stream.stops - stream.starts)[first]
    letters = _LOWER[data][runs(stream.starts[first], sizes)]
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    text = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    languages = batch.column("lang")
    totals = languages.take(pa.array(stream.row)).value_counts()
    salts = np.array([text_hash(f"{name}##", _FOLDED) for name in totals.field(0).to_pylist()], np.uint64)
    return pa.record_batch({
        "key": np.concatenate((keys, salts)).view(np.int64), "lang": pa.concat_arrays([languages.take(pa.array(stream.row[first])), totals.field(0)]),
        "word": pa.concat_arrays([text.cast(pa.binary()).cast(pa.string()), pa.nulls(len(totals), pa.string())]),
        "n": np.concatenate((n, totals.field(1))).astype(np.int64),
    })


def _counted_phrases(batch: pa.RecordBatch, size: int, known: np.ndarray) -> pa.RecordBatch:
    """The phrases of ``size`` words of a slice whose two parts of one word less pass the filter."""
    _, stream = word_stream(batch)
    keys, whole = stream.keys, np.ones(len(stream.keys), bool)
    for length in range(1, size - 1):
        keys, whole = longer(keys[:-1], stream.keys[length:]), whole[:-1] & stream.joined[length - 1 : -1]
    passed = whole & known[keys & np.uint64(len(known) - 1)]
    at = np.flatnonzero(passed[:-1] & passed[1:] & stream.joined[: max(0, len(passed) - 1)])
    keys, first, n = np.unique(longer(keys[at], stream.keys[at + size - 1]), return_index=True, return_counts=True)
    parts = {f"w{i}": stream.keys[at[first] + i].view(np.int64) for i in range(size)}
    return pa.record_batch({"key": keys.view(np.int64), **parts, "n": n.astype(np.int64)})


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Phrases, given by the keys of their words, with their own keys in front."""
    for batch in batches:
        parts = [np.asarray(column).view(np.uint64) for column in batch.columns]
        yield pa.record_batch([pa.array(reduce(longer, parts).view(np.int64)), *batch.columns], names=["key", *batch.schema.names])


def _filter(frequent: DataFrame) -> np.ndarray:
    """A table of ``2 ** FILTER_BITS`` entries, true where a key of ``frequent`` falls."""
    bits = frequent.select(F.col("key").bitwiseAND((1 << FILTER_BITS) - 1).cast("int").alias("bit")).distinct().toArrow()["bit"]
    known = np.zeros(1 << FILTER_BITS, bool)
    known[bits.to_numpy()] = True
    return known


class Trie(NamedTuple):
    """A double-array trie: the state after label x from state s is ``base[s] + x``, if ``check`` there says s."""

    words: np.ndarray  # sorted keys of all words in it; a word's place is its number
    base: np.ndarray
    check: np.ndarray
    phrase: np.ndarray  # the key of the phrase that each state completes, else 0

    @classmethod
    def of(cls, phrases: np.ndarray, keys: np.ndarray) -> Trie:
        """The trie of phrases, given as rows of word keys with zeros after their end."""
        vocabulary = np.unique(phrases[phrases != 0])
        if len(vocabulary) > _LABELS**2:
            raise ValueError(f"a trie holds {_LABELS**2} words at most")
        node, parents, labels, count = np.zeros(len(phrases), np.int64), [], [], 1
        for column in phrases.T:
            there = np.flatnonzero(column)
            for label in np.divmod(np.searchsorted(vocabulary, column[there]), _LABELS):
                made, which = np.unique(node[there] * _LABELS + label, return_inverse=True)
                parents.append(made // _LABELS)
                labels.append(made % _LABELS)
                node[there] = count + which
                count += len(made)
        parent, label = np.concatenate([[], *parents]).astype(np.int64), np.concatenate([[], *labels]).astype(np.int64)
        bases, size = _placed(parent, label)
        slot = np.concatenate(([0], bases[parent] + label))
        base, check, phrase = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.zeros(size, np.uint64)
        base[slot[: len(bases)]] = bases
        check[slot[1:]] = slot[parent]
        phrase[slot[node]] = keys
        return cls(vocabulary, base, check, phrase)

    def count(self, stream: Stream, counts: np.ndarray) -> None:
        """Add to ``counts`` how often the stream reaches each state at the end of a word."""
        number = positions(self.words, stream.keys)
        at = np.flatnonzero(number >= 0)
        state = word = np.zeros(len(at), np.int64)
        while len(at):
            high, low = np.divmod(number[at + word], _LABELS)
            middle = self.base[state] + high
            right = np.flatnonzero(self.check[middle] == state)
            at, word, middle, low = at[right], word[right], middle[right], low[right]
            state = self.base[middle] + low
            right = np.flatnonzero(self.check[state] == middle)
            at, word, state = at[right], word[right], state[right]
            np.add.at(counts, state, 1)
            on = np.flatnonzero(stream.joined[at + word])
            at, word, state = at[on], word[on] + 1, state[on]
            known = np.flatnonzero(number[at + word] >= 0)
            at, word, state = at[known], word[known], state[known]


def _placed(parent: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, int]:
    """A base for each node, such that no two children, given by ascending parent and label, share a slot; and the number of slots.

    Large families draw their bases first, all of like size at once, until each
    has found one; single children fill the gaps.
    """
    size = len(parent) * 3 // 2 + 4 * _LABELS
    bases, free, claim = np.zeros(len(parent) + 1, np.int64), np.ones(size, bool), np.zeros(size, np.int32)
    free[0] = False  # the root
    edges = np.flatnonzero(np.concatenate((parent[:1] == parent[:1], parent[1:] != parent[:-1], [True])))
    first, sizes = edges[:-1], np.diff(edges)
    draw = np.random.default_rng(0)
    for power in reversed(range(1, _LABELS.bit_length())):
        open_ = np.flatnonzero(sizes >> power == 1)
        while len(open_):
            base = draw.integers(0, size - _LABELS, len(open_))
            child, family = runs(first[open_], sizes[open_]), np.repeat(np.arange(len(open_)), sizes[open_])
            slot = base[family] + label[child]
            claim[slot] = family
            lost = np.zeros(len(open_), bool)
            lost[family[~free[slot] | (claim[slot] != family)]] = True
            free[slot[~lost[family]]] = False
            bases[parent[first[open_[~lost]]]] = base[~lost]
            open_ = open_[lost]
    single = first[sizes == 1]
    bases[parent[single]] = np.flatnonzero(free[_LABELS:])[: len(single)] + _LABELS - label[single]
    return bases, size + _LABELS


def _counted_states(batches: Iterator[pa.RecordBatch], trie: Trie) -> Iterator[pa.RecordBatch]:
    """How often each phrase of the trie occurs in a task's texts."""
    counts = np.zeros(len(trie.base), np.int64)
    for batch in slices(batches, "text"):
        trie.count(word_stream(batch)[1], counts)
    found = np.flatnonzero((counts > 0) & (trie.phrase != 0))
    yield pa.record_batch({"key": trie.phrase[found].view(np.int64), "n": counts[found]})


def frequent_phrases(docs: DataFrame, least: int = 10, longest: int = 3, text: str = "text", lang: str = "lang") -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that occur ``least`` times in a language, and the number of words of each language.

    The first result has ``lang``, ``phrase`` (words joined by spaces), ``size`` in
    words and ``n``, its occurrences, overlaps included; the second ``lang`` and
    ``n``. Words are cut at spaces and tabs, with A-Z in lower case, and no phrase
    crosses a mark of ``ENDS``. Null texts are empty; texts without a language
    count as ``und``.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(text).alias("text"), F.coalesce(F.col(lang), F.lit(UNKNOWN)).alias("lang")).where("text != ''")
    names = [f"w{i}" for i in range(longest)]
    enough = F.sum("n").alias("n")

    counted = docs.mapInArrow(lambda b: tallied(map(_counted_words, slices(b, "text"))), "key long, lang string, word string, n long")
    words_ = work_table(counted.groupBy("key", "lang", "word").agg(enough).where((F.col("n") >= least) | F.col("word").isNull()))
    vocabulary = words_.where("word is not null")
    level = vocabulary.select("key", F.col("key").alias("w0"))
    candidates = level
    for size in range(2, longest + 1):
        known, parts = spark.sparkContext.broadcast(_filter(level)), names[:size]
        columns = ", ".join(f"{name} long" for name in ["key", *parts, "n"])
        found = docs.mapInArrow(lambda b, size=size, known=known: tallied(_counted_phrases(part, size, known.value) for part in slices(b, "text")), columns)
        frequent = found.groupBy(*parts).agg(enough).where(F.col("n") >= least).select(*parts)
        level = work_table(frequent.mapInArrow(_keyed, ", ".join(f"{name} long" for name in ["key", *parts])))
        candidates = candidates.unionByName(level, allowMissingColumns=True)

    blocks, sums = 1 + candidates.count() // TRIE_PHRASES, []
    for block in range(blocks):
        part = candidates.where(F.pmod(F.xxhash64("key"), F.lit(blocks)) == block).na.fill(0).toArrow()
        rows = np.stack([part[name].to_numpy().view(np.uint64) for name in candidates.columns], 1)
        trie = spark.sparkContext.broadcast(Trie.of(rows[:, 1:], rows[:, 0]))
        sums.append(docs.mapInArrow(lambda b, trie=trie: _counted_states(b, trie.value), "key long, n long").groupBy("key").agg(enough))
    phrases = candidates.join(reduce(DataFrame.union, sums), "key")
    for name in candidates.columns[1:]:
        text_of = vocabulary.select(F.col("key").alias(name), F.col("word").alias(f"{name}_text"), *(["lang"] if name == "w0" else []))
        phrases = phrases.join(text_of, name, "left")
    texts = [F.col(f"{name}_text") for name in candidates.columns[1:]]
    size = sum(t.isNotNull().cast("int") for t in texts)
    return work_table(phrases.select("lang", F.concat_ws(" ", *texts).alias("phrase"), size.alias("size"), "n")), words_.where("word is null").select("lang", "n")


def collocations(docs: DataFrame, most: int = 2000, least: int = 10, longest: int = 3, covered: int = 50, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``most`` strongest collocations of each language.

    A phrase that occurs ``a`` times, cut in two parts that occur ``l`` and ``r``
    times, scores ``1000000 * a * a / (l * r)``, rounded down; its weakest cut
    counts, the first of several. A phrase goes where a longer one contains it and
    occurs at least ``covered`` percent as often. Result: ``lang``, ``rank``,
    ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and
    ``score``; equal scores rank by ``a``, then by the phrase's bytes. What
    :func:`frequent_phrases` says of nulls holds here.
    """
    phrases, totals = frequent_phrases(docs, least, longest, text, lang)
    several = phrases.where("size > 1").withColumnRenamed("n", "a")
    cuts = several.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumn("left", F.expr("substring_index(phrase, ' ', cut)")).withColumn("right", F.expr("substring(phrase, length(left) + 2)"))
    for side in ("left", "right"):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(side[0])), ["lang", side])
    wide = {name: F.col(name).cast("decimal(15,0)") for name in "alr"}  # exact beyond 64 bits
    cuts = cuts.withColumns({f"wide_{name}": column for name, column in wide.items()}).withColumn("score", F.expr("(1000000 * wide_a * wide_a) div (wide_l * wide_r)"))
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest")).select("lang", "phrase", "a", "weakest.*")

    # Of all longer phrases around a phrase, those with one word more are the most frequent.
    inner = F.explode(F.array(F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)")))
    around = phrases.where("size > 2").select("lang", inner.alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("around"))
    kept = weakest.join(around, ["lang", "phrase"], "left").where(F.col("around").isNull() | (100 * F.col("around") < covered * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
