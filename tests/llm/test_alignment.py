"""Tokenizer alignment against the tokenizers' libraries and a comparison of all token ranges."""

from __future__ import annotations

import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from peerval.llm import alignment


@pytest.fixture(scope="module")
def tokens(vocabulary):
    return vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def odd(spark, docs):
    draw = random.Random(8)
    letters = [*"aAbBcd    \n\t'sTre019éÉß中🙂!?._▁", "\x1c", "　", "the ", " and", "</s>", "<|endoftext|>", "<0x41>"]
    texts = ["".join(draw.choices(letters, k=draw.randrange(60))) for _ in range(1500)]
    made = spark.createDataFrame(list(enumerate(texts, 100)), "doc_id long, text string")
    return docs.select("doc_id", "text").union(made).repartition(3).cache()


def ranges(sizes: list[int]) -> list[tuple[int, int]]:
    ends = [sum(sizes[: i + 1]) for i in range(len(sizes))]
    return list(zip([0, *ends], ends))


def compared(text: str | None, a: Tokenizer, b, letters: dict) -> tuple[list, list, list, str]:
    """Ids of both sides, all links as index pairs, and the groups, by comparing every two ranges."""
    text = text or ""
    a_ids, b_ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    a_bytes = [bytes(letters[c] for c in a.id_to_token(i)) for i in a_ids]
    b_bytes = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
    if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return [], [], [], ""
    a_ranges, b_ranges = ranges(list(map(len, a_bytes))), ranges(list(map(len, b_bytes)))
    links = [(i, j) for i, (s, e) in enumerate(a_ranges) for j, (t, f) in enumerate(b_ranges) if s < f and t < e]
    cuts = sorted({e for _, e in a_ranges} & {e for _, e in b_ranges})
    inside = lambda ids, spans, low, high: ",".join(str(x) for x, (s, e) in zip(ids, spans) if low < e <= high)
    groups = ";".join(f"{inside(a_ids, a_ranges, x, y)}|{inside(b_ids, b_ranges, x, y)}" for x, y in zip([0, *cuts], cuts))
    return a_ids, b_ids, links, groups


@pytest.mark.parametrize(("stretch", "at_once"), [(256, 4_000_000), (3, 500)])
def test_equals_a_comparison_of_all_ranges(odd, tokens, monkeypatch, stretch, at_once):
    monkeypatch.setattr(alignment, "STRETCH", stretch)
    monkeypatch.setattr(alignment, "PAIRS_AT_ONCE", at_once)
    a, b = Tokenizer.from_str(tokens[0].decode()), sentencepiece.SentencePieceProcessor(model_proto=tokens[1])
    a.encode_special_tokens = True
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(x): x for x in visible} | {chr(256 + i): x for i, x in enumerate(sorted({*range(256)} - {*visible}))}
    texts = odd.where("length(text) < 3000 or text is null")
    wanted = {row.doc_id: compared(row.text, a, b, letters) for row in texts.collect()}
    pairs = {key: Counter((a_ids[i], b_ids[j]) for i, j in links) for key, (a_ids, b_ids, links, _) in wanted.items()}
    counts = Counter(pair for found in pairs.values() for pair in found)
    highest = Counter()
    for (x, _), n in counts.items():
        highest[x] = max(highest[x], n)

    found = alignment.with_pair_counts(alignment.align(texts, *tokens).cache()).collect()
    assert len(found) == len(wanted)
    for row in found:
        a_ids, b_ids, links, groups = wanted[row.doc_id]
        assert (row.n_a, row.n_b, row.n_links, row.groups) == (len(a_ids), len(b_ids), len(links), groups), row.text
        assert row.n_groups == (groups.count("|"))
        assert row.count_sum == sum(counts[p] * n for p, n in pairs[row.doc_id].items())
        assert row.n_best == sum(n for p, n in pairs[row.doc_id].items() if counts[p] == highest[p[0]])


def test_odd_tables(spark, tokens):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.with_pair_counts(alignment.align(none, *tokens)).count() == 0
    clashing = spark.createDataFrame([(1, "one two", "x", 7)] * 2 + [(2, None, "y", 8)], "doc_id long, text string, groups string, key long")
    found = alignment.with_pair_counts(alignment.align(clashing, *tokens))
    assert sorted((r.doc_id, r.key, r.n_a, r.count_sum) for r in found.collect()) == [(1, 7, 2, 4), (1, 7, 2, 4), (2, 8, 0, 0)]
