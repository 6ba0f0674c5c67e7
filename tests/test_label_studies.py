"""Spells, parameter sensitivity, the moved feature window and feature drift against plain versions."""

from __future__ import annotations

import math
import random
from itertools import groupby

import numpy as np

from peerval import config
from peerval.operators import features, forecast, label_studies, peers

O, F_, U = "overvalued", "fairly_valued", config.UNKNOWN


def test_spells(spark):
    history = {("a", 1): [O, O, U, O, F_, F_, F_], ("a", 2): [U] * 7, ("b", 1): [O] * 7, ("c", 1): [F_, O, F_, O, U, U, O]}
    rows = [(b, s, 2020 + i, st) for (b, s), sts in history.items() for i, st in enumerate(sts)]
    out = label_studies.status_spells(spark.createDataFrame(rows, "bbl string, seq long, fy int, status string")).collect()
    expected = []
    for (b, _), sts in history.items():
        for st, run in groupby(enumerate(sts), key=lambda p: p[1]):
            years = [2020 + i for i, _ in run]
            if st != U:
                expected.append((b, st, years[0], years[-1], len(years), years[-1] == 2026))
    assert sorted(tuple(r) for r in out) == sorted(expected)


def test_sensitivity_equals_single_cascades(spark):
    rng = random.Random(5)
    rows = [(f"r{i}", 0, 1, rng.choice(["A1", "B2", None]), rng.choice("12"), rng.choice(["1920", "1990"]), "xs", "q1",
             rng.choice([None, *range(60, 140)])) for i in range(90)]
    rows = [(*r[:-1], None if r[-1] is None else float(r[-1])) for r in rows]
    schema = "bbl string, seq long, boro long, bldg_class string, fintaxclass string, yrbuilt_bin string, resarea_bin string, mktval_bin string, v double"
    df = spark.createDataFrame(rows, schema)
    out = {(r["threshold_pct"], r["min_group"]): r for r in label_studies.label_sensitivity(df, (15, 25), (10, 20)).collect()}

    def single(t, g):
        return {r["bbl"]: r["status"] for r in peers.classify_peers(df, threshold=t / 100, min_size=g).collect()}

    standard = single(15, 10)
    for t, g in ((15, 10), (25, 20)):
        labels = single(t, g)
        assert [out[t, g][s] for s in label_studies.STATUSES] == [sum(v == s for v in labels.values()) for s in label_studies.STATUSES]
        assert out[t, g]["relabelled"] == sum(labels[k] != standard[k] for k in labels)
    empty = label_studies.label_sensitivity(df.limit(0)).collect()
    assert len(empty) == 16 and all(r["unknown"] == 0 for r in empty)


def test_window_moves_one_year(spark):
    values = {"bbl": "x", "target_2026": "overvalued"}
    for m in config.MEASURES:
        values[m] = 26.0
        values |= {f"{m}_fy{y}": float(y - 2000) for y in config.HISTORY_YEARS}
    for s in config.LABELS:
        values |= {f"{s}_{y}": int(s == "undervalued" and y == 2021) for y in config.HISTORY_YEARS}
    row = forecast.year_later(spark.createDataFrame([values])).first()
    assert [row[f"finmkttot_fy{y}"] for y in config.HISTORY_YEARS] == [21.0, 22.0, 23.0, 24.0, 25.0, 26.0]
    assert (row["undervalued_2020"], row["undervalued_2021"]) == (1, 0)
    assert (row["overvalued_2025"], row["fairly_valued_2025"], row["undervalued_2025"]) == (1, 0, 0)


def test_unseen_category_has_its_own_code(spark):
    learned = spark.createDataFrame([(1, "A1", "10001", "R1"), (2, "B2", None, "R1")], "boro long, bldg_class string, zip_code string, zoning string")
    new = spark.createDataFrame([(2, "C3", None, "R1")], learned.schema)
    row = features.with_category_codes(new, features.category_dictionary(learned)).first()
    assert (row["boro_code"], row["bldg_class_code"], row["zip_code_code"], row["zoning_code"]) == (1, features.UNSEEN, 1, 0)


def test_drift_equals_plain_version(spark):
    rng = np.random.default_rng(3)
    old = np.column_stack([rng.normal(size=200), rng.integers(0, 3, 200), np.ones(200)])
    new = np.column_stack([rng.normal(1, 1, 150), rng.integers(0, 3, 150), np.ones(150)])

    def frame(a):
        return spark.createDataFrame([(r.tolist(),) for r in a], "features array<double>")

    out = {r["feature"]: r for r in forecast.feature_drift(frame(old), frame(new), ("a", "b", "c")).collect()}
    for j, name in enumerate("abc"):
        edges = np.unique(np.quantile(old[:, j], np.arange(1, 10) / 10))
        p, q = (np.maximum(np.bincount(np.searchsorted(edges, x[:, j]), minlength=len(edges) + 1) / len(x), 1e-4) for x in (old, new))
        assert math.isclose(out[name]["psi"], float(((q - p) * np.log(q / p)).sum()), abs_tol=1e-9)
        assert math.isclose(out[name]["new_mean"], new[:, j].mean(), abs_tol=1e-9)
        assert out[name]["position"] == j + 1
    assert forecast.feature_drift(frame(old[:0]), frame(new[:0])).count() == 0
