"""The forecast backtest: what was known before a year, and how forecasts fare against repeating the old status."""

from __future__ import annotations

import pytest

from peerval import config
from peerval.operators import forecast
from peerval.operators.panel import history_column


def labelled(spark):
    """One made-up record whose values name their year and whose status alternates."""
    row = {"bbl": "1", "target_2026": "overvalued"}
    for y in config.HISTORY_YEARS:
        row |= {history_column(m, y): float(y) for m in config.MEASURES}
        row |= {f"{s}_{y}": int(s == ("overvalued" if y % 2 else "undervalued") and y != 2023) for s in config.LABELS}
    return spark.createDataFrame([row])


def test_only_what_was_known_before_the_year(spark):
    row = forecast.before_year(labelled(spark), 2025).first().asDict()
    assert (row["target_2026"], row["status_before"]) == ("overvalued", "undervalued")
    assert [row[f"finmkttot_fy{y}"] for y in range(2021, 2026)] == [2020.0, 2021.0, 2022.0, 2023.0, 2024.0]
    assert [row[f"undervalued_{y}"] for y in range(2021, 2026)] == [1, 0, 1, 0, 1]
    assert not [c for c in row if c.endswith("2020")]
    later = forecast.before_year(labelled(spark), 2026).first().asDict()
    assert later["finmkttot_fy2025"] == 2025.0 and later["status_before"] == "overvalued"
    assert forecast.before_year(labelled(spark), 2024, history=3).first()["status_before"] == config.UNKNOWN
    with pytest.raises(ValueError):
        forecast.before_year(labelled(spark), 2024)


def test_backtest_counts(spark):
    u, f, o = config.LABELS
    rows = [(1, u, u, u), (1, u, o, o), (1, f, o, f), (1, f, f, f), (2, o, o, u)]
    out = {r["boro"]: r for r in forecast.backtest(spark.createDataFrame(rows, "boro long, status_before string, status string, forecast string")).collect()}
    assert (out[1]["records"], out[1]["changed"], out[1]["changes_found"]) == (4, 2, 1)
    assert (out[1]["model_accuracy"], out[1]["repeat_accuracy"]) == (0.75, 0.5)
    # Model: u 1, f 2/3, o 2/3; repeating: u 2/3, f 2/3, o 0.
    assert out[1]["model_f1_macro"] == pytest.approx(7 / 9) and out[1]["repeat_f1_macro"] == pytest.approx(4 / 9)
    assert (out[2]["changed"], out[2]["model_accuracy"], out[2]["repeat_accuracy"]) == (0, 0.0, 1.0)
