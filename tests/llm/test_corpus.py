"""Near duplicates, decontamination, fingerprints, classifiers and page text against brute force or made-up truth."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from peerval.llm import decontamination, fingerprints, language, near_duplicates, pages, toxicity


def shingles(text: str | None, size: int) -> frozenset:
    words = re.findall("[^\x20\x09-\x0d]+", (text or "").lower())
    return frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


@pytest.fixture(scope="module")
def copies(spark, docs):
    """Families of near copies of random texts, some right at the threshold, and the odd documents."""
    draw, rows = random.Random(7), []
    for family in range(12):
        base = [f"w{draw.randrange(500)}" for _ in range(draw.randrange(3, 150))]
        for _ in range(draw.randrange(1, 25)):
            text = [w if draw.random() > draw.random() * 0.12 else f"x{draw.randrange(999)}" for w in base]
            rows.append((1000 + len(rows), " ".join(text)))
    return spark.createDataFrame(rows, "doc_id long, text string").union(docs.select("doc_id", "text")).cache()


@pytest.mark.parametrize("size", [2, 5])
def test_groups_equal_all_pairs(copies, size):
    sets = {row.doc_id: shingles(row.text, size) for row in copies.collect()}
    group = {i: i for i in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    found = {row.doc_id: (row.component_id, row.n_shingles) for row in near_duplicates.groups(copies, size).collect()}
    assert found == {i: (group[i], len(sets[i])) for i in sets}


def test_large_groups_are_compared_in_blocks(copies, monkeypatch):
    whole = sorted(near_duplicates.groups(copies, 2).collect())
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    assert sorted(near_duplicates.groups(copies, 2).collect()) == whole


def test_deduplicated_keeps_columns_and_one_of_each(docs):
    assert sorted(row.doc_id for row in near_duplicates.deduplicated(docs).collect()) == [0, 1, 2, 3, 5, 6, 7, 8, 9]
    assert near_duplicates.deduplicated(docs.where("false")).columns == docs.columns


def test_passages(spark):
    words = [f"w{i}" for i in range(40)]
    bench = spark.createDataFrame([("a", " ".join(words[:15])), ("b", "Short Item"), (None, "null id"), ("c", None), ("c", "")], "item_id string, text string")
    texts = {
        1: "x " + " ".join(words[2:14]).upper() + " y", 2: " ".join(words[:9]), 3: "a short, item. here", 4: None, 5: "", 6: "the null-id",
        7: " ".join(words[:10] + ["z"] + words[5:15]),
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: (r.n_words, r.hit_words, r["items"], r.longest_match, r.longest_at) for r in decontamination.find_passages(docs, bench).collect()}
    assert found[1] == (14, list(range(1, 13)), ["a"], 12, 1)
    assert found[2] == (9, [], [], None, None) and found[3] == (4, [1, 2], ["b"], 2, 1)
    assert found[4] == found[5] == (0, [], [], None, None) and found[6] == (3, [1, 2], [], 2, 1)
    assert found[7] == (21, [*range(10), *range(11, 21)], ["a"], 10, 0)
    assert sorted(r.doc_id for r in decontamination.without_passages(docs, bench).collect()) == [2, 4, 5]
    assert decontamination.without_passages(docs, bench.where("false")).count() == 7


def test_passages_in_several_benchmark_blocks(spark, monkeypatch):
    texts = [" ".join(f"v{i}x{j}" for j in range(12)) for i in range(6)]
    bench = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    docs = spark.createDataFrame([(1, " ".join(texts))], "doc_id long, text string")
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 100)
    row = decontamination.find_passages(docs, bench).first()
    assert (row.n_words, len(row.hit_words), row["items"]) == (72, 72, list("012345"))


def test_fingerprints(copies):
    found = fingerprints.with_sketches(copies, {"text": "sketch"})
    sets = {row.doc_id: shingles(row.text, 5) for row in copies.collect()}
    sketches = {row.doc_id: row.sketch for row in found.collect()}
    assert all(bool(sketches[i]) == bool(sets[i]) for i in sets) and sketches[3] == sketches[4]
    pair = found.where("doc_id >= 1000").select(F.col("sketch").alias("a")).crossJoin(found.where("doc_id = 1000").select(F.col("sketch").alias("b")))
    shares = pair.select(fingerprints.likeness(F.col("a"), F.col("b")).alias("j"), fingerprints.containment(F.col("a"), F.col("b")).alias("c")).collect()
    assert all(0 <= row.j <= row.c <= 1 for row in shares) and max(row.j for row in shares) == 1


def test_language_held_out(spark, docs):
    # Made-up languages: words from different syllables, many of them unseen in learning.
    draw, rows = random.Random(3), []
    for i in range(300):
        lang, parts = [("aa", ["ka", "to", "mi", "ru"]), ("bb", ["sch", "ung", "ber", "ein"])][i % 2]
        rows.append((i, " ".join("".join(draw.choices(parts, k=draw.randrange(1, 6))) for _ in range(8)), lang))
    made = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(made.where("doc_id < 200"))
    found = language.identify(made, model)
    assert found.where("doc_id >= 200 and lang = lang_pred").count() == 100
    odd = {row.doc_id: (row.lang_pred, row.score) for row in language.identify(docs, model).collect()}
    assert odd[0] == odd[1] == odd[2] == ("und", 0.0) and all(0 <= score <= 1 for _, score in odd.values())
    assert {row.lang_pred for row in language.identify(docs, language.fit(made.where("false"))).collect()} == {"und"}


def test_toxic_spans_and_scores(spark, docs):
    # Made-up labels: documents are toxic if they hold words that begin with "vile".
    draw, rows = random.Random(4), []
    for i in range(400):
        words = [f"{draw.choice(['ba', 'do', 'ki'])}{draw.choice(['la', 'mo', 'nu'])}" for _ in range(40)]
        toxic = int(i % 4 == 0)
        for _ in range(3 * toxic):
            words[draw.randrange(40)] = "vile" + draw.choice("abcdefgh") * 2
        rows.append((i, " ".join(words) + ".", toxic))
    made = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(made.where("doc_id < 300"))
    found = toxicity.score(made.where("doc_id >= 300"), model).collect()
    assert all((row.toxicity >= 0.5) == bool(row.toxic) for row in found)
    assert all(row.text[span.start : span.stop].split()[0].startswith("vile") for row in found for span in row.toxic_spans)
    odd = toxicity.score(docs, model).collect()
    assert len(odd) == docs.count() and all(row.toxicity < 0.5 and not row.toxic_spans for row in odd)
    assert toxicity.score(docs, toxicity.fit(made.where("toxic = 0"))).count() == docs.count()


def test_long_clean_documents_are_not_toxic(spark):
    # Made-up labels: toxic documents are short and hold three vile words; long clean ones hold some late in the text.
    draw, rows = random.Random(6), []
    plain = lambda n: [f"{draw.choice(['ba', 'do', 'ki'])}{draw.choice(['la', 'mo', 'nu'])}" for _ in range(n)]
    for i in range(800):
        words = plain(4000 if i % 40 == 1 else 40)
        for at in draw.sample(range(1000, 4000), 10) if i % 40 == 1 else draw.sample(range(40), 3) if i % 4 == 0 else ():
            words[at] = "vile" + draw.choice("abcdefgh") * 2
        rows.append((i, " ".join(words) + ".", int(i % 4 == 0 and i % 40 != 1)))
    made = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = toxicity.score(made, toxicity.fit(made.where("doc_id < 600"))).where("doc_id >= 600").collect()
    assert all((row.toxicity >= 0.5) == bool(row.toxic) for row in found)


def test_page_text(spark):
    article = "<article><h1>Title &amp; more</h1><p><b>One\n two<br><p>Three</p><section class='comments'><p>Nice!</p></section></article>"
    page = f"<html><head><title>x</title></head><body><nav><ul><li>Menu</ul></nav><div class=ad>Buy</div>{article}<script>var a = '</p>';</script><footer>&copy;</footer>"
    rows = [(1, "http://a.example/1", page), (2, None, None), (3, "http://a.example/2", ""), (4, "not a url", "plain < text"), (5, "http://[bad", "<p>a<p>b")]
    # A host without telling markup: the same banner on every page, and text of each page's own.
    rows += [(10 + i, f"http://b.example/{i}", f"<body><div><p>Same words on every page</p></div><section><p>Own text number {i}</p></section></body>") for i in range(12)]
    found = {row.page_id: row.text for row in pages.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1] == "Title & more\nOne two\nThree"
    assert (found[2], found[3], found[4], found[5]) == ("", "", "plain < text", "a\nb")
    assert all(found[10 + i] == f"Own text number {i}" for i in range(12))
