"""Features of a lot's assessment history, against values worked out by hand."""

from __future__ import annotations

import math

import pytest

from peerval import config
from peerval.operators import features

TOTALS = [100.0, 110.0, 121.0, 121.0, 242.0, 254.1]
MARKET = [200.0, 200.0, 200.0, 200.0, 200.0, 400.0]


@pytest.fixture(scope="module")
def rows(spark):
    """Lot 'a' with a full history, and lot 'n' of which nothing but the year built is known."""
    known = {"bbl": "a", "yrbuilt": 2000.0, "gross_sqft": 10.0, "finactland_fy2025": 127.05, "finactland_fy2020": 500.0}
    known |= {f"finacttot_fy{y}": v for y, v in zip(config.HISTORY_YEARS, TOTALS)}
    known |= {f"finmkttot_fy{y}": v for y, v in zip(config.HISTORY_YEARS, MARKET)}
    columns = {"bbl": "string"} | dict.fromkeys(("yrbuilt", "gross_sqft", "land_area", "units", "lot_frt", "lot_dep"), "double")
    columns |= {f"{m}_fy{y}": "double" for m in config.MEASURES for y in config.HISTORY_YEARS}
    columns |= {f"{s}_{y}": "int" for s in ("overvalued", "undervalued", "fairly_valued") for y in config.HISTORY_YEARS}
    values = [tuple(r.get(c, 0 if t == "int" else None) for c, t in columns.items()) for r in (known, {"bbl": "n", "yrbuilt": 1990.0})]
    found = features.with_row_features(spark.createDataFrame(values, ", ".join(f"{c} {t}" for c, t in columns.items())))
    return {r["bbl"]: r.asDict() for r in found.collect()}


EXPECTED = {
    # FY2025 snapshot
    "assess_per_sqft": 25.41, "log_assess_per_sqft": math.log(26.41), "land_to_total": 0.5, "mkt_to_assess": 400 / 254.1,
    "age_x_assess_per_sqft": 26 * 25.41,
    # logged values
    "log_finacttot_fy2020": math.log(101), "log_finmkttot_fy2025": math.log(401), "log_finactland_fy2021": 0.0,
    # yearly growth, how much it varies and how it changes
    "assess_yoy_fy2021": 0.1, "assess_yoy_fy2024": 1.0, "mkt_yoy_fy2025": 1.0, "assess_volatility": math.sqrt(0.71 / 4),
    "assess_accel_fy2022": 0.0, "assess_accel_fy2024": 1.0, "assess_accel_fy2025": -0.95,
    # growth over all years, and of the market against the assessment
    "assess_trend": 1.541, "mkt_trend": 1.0, "mkt_vs_assess_trend_spread": -0.541, "mkt_assess_gap_yoy_fy2021": -0.1, "mkt_assess_gap_yoy_fy2025": 0.95,
    "cumul_growth_fy2024": 1.42, "cumul_mkt_growth_fy2024": 0.0, "cumul_mkt_growth_fy2025": 1.0,
    # per area, and the land's share, which is 1 at most
    "assess_per_sqft_fy2020": 10.0, "land_ratio_fy2025": 0.5, "land_ratio_fy2020": 1.0, "land_ratio_fy2021": 0.0,
    # 5 % in the last year lies in the band of capped growth
    "assess_at_cap": 1,
}


@pytest.mark.parametrize("name", EXPECTED)
def test_feature_of_a_full_history(rows, name):
    assert rows["a"][name] == pytest.approx(EXPECTED[name], abs=1e-9)


def test_missing_history_counts_as_no_growth(rows):
    names = ("assess_volatility", "assess_trend", "mkt_vs_assess_trend_spread", "cumul_growth_fy2025", "assess_accel_fy2025", "mkt_assess_gap_yoy_fy2025", "assess_at_cap")
    assert {rows["n"][name] for name in names} == {0}


def test_missing_area_leaves_ratios_per_area_open(rows):
    assert rows["n"]["assess_per_sqft"] is None and rows["n"]["age_x_assess_per_sqft"] is None
