"""Classification metrics against a hand computation."""

from __future__ import annotations

import pytest

from peerval.operators import metrics


def test_metrics_small(spark):
    pairs = [("m", "undervalued", "undervalued")] * 3 + [("m", "undervalued", "fairly_valued")] + \
        [("m", "fairly_valued", "fairly_valued")] * 4 + [("m", "overvalued", "fairly_valued")] * 2
    pred = spark.createDataFrame(pairs, "model string, truth string, prediction string")
    rep = {r["label"]: r for r in metrics.class_report(pred).collect()}
    assert rep["undervalued"]["precision"] == 1.0 and rep["undervalued"]["recall"] == 0.75
    assert rep["overvalued"]["f1"] == 0.0 and rep["overvalued"]["support"] == 2
    m = metrics.classification_metrics(pred).first()
    f_u, f_f = 2 * 0.75 / 1.75, 2 * (4 / 7) * 1.0 / (4 / 7 + 1.0)
    assert m["accuracy"] == pytest.approx(0.7)
    assert m["f1_macro"] == pytest.approx((f_u + f_f + 0) / 3)
    assert m["f1_weighted"] == pytest.approx((4 * f_u + 4 * f_f) / 10)
    cm = {r["truth"]: r for r in metrics.confusion_matrix(pred).collect()}
    assert len(cm) == 3 and cm["overvalued"]["pred_fairly_valued"] == 2 and cm["overvalued"]["pred_overvalued"] == 0


def test_model_comparison_flags(spark):
    df = spark.createDataFrame([("a", 0.91), ("b", 0.87), ("c", 0.90)], "model string, f1_macro double")
    out = {r["model"]: r for r in metrics.model_comparison(df).collect()}
    assert out["a"]["rank"] == 1 and out["b"]["flagged"] and not out["c"]["flagged"]


def test_importance_audit(spark):
    imp = spark.createDataFrame([("n_sales", 100), ("x", 0), ("y", 900), ("z", 1000)], "feature string, importance bigint")
    r = metrics.importance_audit(imp).first()
    assert (r["zero_features"], r["low_features"]) == (1, 1)
    assert r["top10_share"] == 1.0 and r["sales_share"] == pytest.approx(0.05)
