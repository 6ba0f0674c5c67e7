"""Collocations against a direct count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from peerval.llm import phrases, text


def counted(rows: list[tuple], least: int, longest: int, most: int, covered: int) -> list[tuple]:
    """The ranked phrases, from a dictionary of all phrases of each language."""
    counts = defaultdict(Counter)
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            split = re.findall("[^ \t]+", piece)
            counts[lang or "und"].update(tuple(split[i : i + k]) for k in range(1, longest + 1) for i in range(len(split) - k + 1))
    found = []
    for lang, f in counts.items():
        ranked = []
        for phrase, a in f.items():
            if len(phrase) == 1 or a < least:
                continue
            cuts = [(10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            inside = lambda long: any(long[i : i + len(phrase)] == phrase for i in range(len(long) - len(phrase) + 1))
            if not any(len(q) > len(phrase) and b >= least and 100 * b >= covered * a and inside(q) for q, b in f.items()):
                ranked.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        n = sum(b for q, b in f.items() if len(q) == 1)
        found += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:most], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts of a few words, so that phrases and ties are frequent; with odd white space, marks and letters."""
    draw = random.Random(11)
    vocabulary = [*"abcdefgh", "New", "York", "new", "É", "é", "中文", "\x00", "x\x00", "\u3000", "—"]
    gaps = [" "] * 12 + ["  ", "\t", ", ", ".", "\n", "\x0b", " ! "]
    texts = ["".join(draw.choice(vocabulary) + draw.choice(gaps) for _ in range(draw.randrange(60))) for _ in range(300)]
    texts += ["new york city hall " * 20, "to be, or not to be. " * 15, None, "", " . ", "z"]
    return [(text, draw.choice(["en", "en", "fr", None])) for text in texts]


@pytest.mark.parametrize(("least", "longest", "covered"), [(10, 3, 50), (3, 4, 90)])
def test_equals_a_count_of_all_phrases(spark, rows, least, longest, covered):
    df = spark.createDataFrame(rows, "text string, lang string").repartition(3)
    found = phrases.collocations(df, 500, least, longest, covered)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == counted(rows, least, longest, 500, covered)


def test_several_tries_count_as_one(spark, rows, monkeypatch):
    monkeypatch.setattr(phrases, "TRIE_PHRASES", 100)
    monkeypatch.setattr(text, "TALLY_ROWS", 50)
    df = spark.createDataFrame(rows, "text string, lang string").repartition(2)
    assert sorted(map(tuple, phrases.collocations(df, 40).collect())) == counted(rows, 10, 3, 40, 50)


def test_a_trie_holds_its_phrases_only():
    draw = np.random.default_rng(1)
    made = np.unique(draw.integers(1, 4000, (30000, 3)).astype(np.uint64), axis=0)
    trie = phrases.Trie.of(made, np.arange(1, len(made) + 1, dtype=np.uint64))
    other = draw.integers(1, 4000, (3000, 3)).astype(np.uint64)
    sequence = np.concatenate([made[::7], other])
    joined = np.tile([True, True, False], len(sequence))
    counts = np.zeros(len(trie.base), np.int64)
    trie.count(phrases.Stream(sequence.ravel(), joined, joined, joined, joined), counts)
    whole = {tuple(row): i for i, row in enumerate(made.tolist(), 1)}
    wanted = Counter(whole[tuple(row)] for row in sequence.tolist() if tuple(row) in whole)
    assert {int(k): int(n) for k, n in zip(trie.phrase, counts) if k and n} == wanted


def test_odd_tables(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
    clashing = spark.createDataFrame([("so it goes " * 12, "en", 1, 2, "x")] * 2, "text string, lang string, key long, n long, word string")
    assert phrases.collocations(clashing).first().phrase == "so it goes"
