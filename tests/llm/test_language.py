"""Languages with few documents."""

from __future__ import annotations

from peerval.llm import language


def test_a_rare_language_is_learned(spark, monkeypatch):
    # Made-up languages: one has a hundredth of the documents.
    monkeypatch.setattr(language, "SAMPLE_DOCUMENTS", 20)
    rows = [(i, "zuxo vexi quzo" if i % 100 == 7 else "kato miru tomi", "rare" if i % 100 == 7 else "common") for i in range(2000)]
    made = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(made)
    assert model.languages == ["common", "rare"]
    assert language.identify(made, model).where("lang <> lang_pred").isEmpty()
