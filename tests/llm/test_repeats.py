"""Removal of repeated byte strings against a direct scan of all strings."""

from __future__ import annotations

import random

import numpy as np
import pytest

from peerval.llm import repeats


def scanned(rows: list[tuple], span: int) -> dict:
    """What is left of each text, by looking every string up in a set: id -> (kept bytes, runs of removed bytes)."""
    seen, found = set(), {}
    for key, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        data = (text or "").encode()
        gone = [False] * len(data)
        for at in range(len(data) - span + 1):
            if (part := data[at : at + span]) in seen:
                gone[at : at + span] = [True] * span
            seen.add(part)
        edges = [i for i, (a, b) in enumerate(zip([False, *gone], [*gone, False])) if a != b]
        found[key] = bytes(b for b, g in zip(data, gone) if not g), list(zip(edges[::2], edges[1::2]))
    return found


def removed(df, span: int) -> dict:
    return {r.doc_id: (bytes(r.kept), [tuple(x) for x in r.removed]) for r in repeats.without_repeats(df, span).collect()}


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: passages shared whole, in part and off by one letter, runs of one letter, accents, nulls and short texts."""
    draw = random.Random(3)
    passages = ["".join(draw.choices("abcdé ", k=draw.randrange(10, 300))) for _ in range(12)]
    texts = [None, "", "short", "a" * 500, "ab" * 200, "a" * 130, *passages[:2], passages[0]]
    for _ in range(80):
        parts = [draw.choice(passages) for _ in range(draw.randrange(1, 4))]
        parts = [p[draw.randrange(40) :] if draw.random() < 0.5 else p for p in parts]
        text = "".join(parts)
        at = draw.randrange(len(text))
        texts.append(text if draw.random() < 0.4 else text[:at] + "#" + text[at + 1 :])
    draw.shuffle(texts)
    return [(None, passages[3] * 2), *((7 * i - 30, text) for i, text in enumerate(texts))]


@pytest.mark.parametrize("span", [8, 33, 100])
def test_equals_a_scan_of_all_strings(spark, rows, span):
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert removed(df, span) == scanned(rows, span)


def test_parts_of_a_long_text_hold_each_span_once(rows):
    data = np.frombuffer("".join(t or "" for _, t in rows).encode()[:4000], np.uint8)
    starts = []
    for at in range(0, 4000, 257):
        part = data[at : at + 257 + 49]
        first, _, size, _, _ = repeats.pieces(part, np.array([0, len(part)]), 50)
        starts += [at + f + i for f, n in zip(first, size) for i in range(n)]
    assert sorted(set(starts)) == starts == list(range(4000 - 49))


def test_suffixes_sort_as_their_bytes(rows):
    data = np.frombuffer("".join(t or "" for _, t in rows).encode()[:3000] + b"a" * 300, np.uint8)
    starts = np.arange(0, len(data) - 60)
    content = data.tobytes()
    assert repeats.Extensions(data, 60).sort(starts).tolist() == sorted(starts.tolist(), key=lambda i: (content[i : i + 60], i))


def test_hash_collisions_change_nothing(rows, monkeypatch):
    data = np.frombuffer(("".join(t or "" for _, t in rows) * 2).encode()[:6000], np.uint8)
    starts = np.arange(len(data) - 49)
    right = repeats.first_spans(data, starts, 50)
    monkeypatch.setattr(repeats, "_BASES", [np.uint64(0), np.uint64(1), *repeats._BASES])  # under these, different strings collide
    assert (repeats.first_spans(data, starts, 50) == right).all()


def test_odd_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert removed(none, 20) == {}
    # Repeated rows, and columns that clash with those the operator uses.
    text = "the same made-up sentence in every row, long enough to count. " * 2
    rows = [(1, text, "x", 5, 6), (1, text, "x", 5, 6), (2, text, "y", 7, 8)]
    found = repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string, kept string, id long, place long"), 70)
    assert found.columns == ["doc_id", "text", "id", "place", "kept", "removed"]
    assert sorted((r.doc_id, r.id, r.place, len(r.kept)) for r in found.collect()) == [(1, 5, 6, 124), (1, 5, 6, 124), (2, 7, 8, 0)]
