"""The panel and the report tables on hand-built rows, with expected values worked out by hand."""

from __future__ import annotations

import pytest

from peerval import config
from peerval.operators import panel, reports

COLUMNS = {
    "bbl": "string", "boro": "bigint", "bldg_class": "string", "zip_code": "string", "gross_sqft": "double", "finacttot": "double",
    "yrbuilt": "double", "units": "double", "num_bldgs": "double", "bld_story": "double", "target_2026": "string",
    **{f"finacttot_fy{y}": "double" for y in config.HISTORY_YEARS},
    **{f"{s}_{y}": "int" for y in config.HISTORY_YEARS for s in ("overvalued", "undervalued", "fairly_valued")},
}


def labelled(spark, *rows):
    """Labelled records with the given values; all others are NULL."""
    return spark.createDataFrame([tuple(r.get(c) for c in COLUMNS) for r in rows], ", ".join(f"{c} {t}" for c, t in COLUMNS.items()))


@pytest.fixture(scope="module")
def boroughs(spark):
    return spark.createDataFrame([(1, "Manhattan"), (2, "Bronx")], "boro_code int, boro_name string")


@pytest.fixture(scope="module")
def lots(spark):
    """Borough 1 with three labels, borough 2 with one, and records of an unlisted and of no borough."""
    return labelled(
        spark,
        dict(bbl="a", boro=1, bldg_class="A1", zip_code=" 10001 ", target_2026="overvalued", overvalued_2025=1),
        dict(bbl="b", boro=1, bldg_class="A1", zip_code="10001", target_2026="undervalued", overvalued_2025=1),
        dict(bbl="c", boro=1, bldg_class="B2", zip_code="", target_2026="fairly_valued", fairly_valued_2025=1),
        dict(bbl="d", boro=2, bldg_class="B2", target_2026="overvalued", undervalued_2025=1),
        dict(bbl="e", boro=9, bldg_class="C3", target_2026="unknown"),
        dict(bbl="f", target_2026="unknown"),
    )


def by_key(df, key):
    return {row[key]: row.asDict() for row in df.collect()}


def test_panel_takes_the_greatest_history_record_and_keeps_repeated_base_rows(spark):
    rows = [
        ("x", "FY2026", 1.0, 1.0, 9.0), ("x", "FY2026", 2.0, 1.0, 9.0), ("y", "FY2026", 5.0, None, None),
        ("x", "FY2025", 10.0, None, 3.0), ("x", "FY2025", 10.0, 4.0, 2.0), ("x", "FY2025", None, 99.0, 99.0), ("z", "FY2025", 7.0, 7.0, 7.0),
    ]
    roll = spark.createDataFrame(rows, "bbl string, fiscal_year string, finacttot double, finactland double, finmkttot double")
    out = panel.build_panel(roll, years=(2024, 2025), measures=("finacttot", "finactland", "finmkttot")).orderBy("bbl", "finacttot").collect()
    assert [(r["bbl"], r["finacttot"]) for r in out] == [("x", 1.0), ("x", 2.0), ("y", 5.0)]
    # Equal totals: the record with a land value beats the one without, whatever their market values.
    assert [(r["finacttot_fy2025"], r["finactland_fy2025"], r["finmkttot_fy2025"]) for r in out] == [(10.0, 4.0, 2.0), (10.0, 4.0, 2.0), (None, None, None)]
    assert {r["finacttot_fy2024"] for r in out} == {None}


def test_label_totals_count_unknown_in_the_denominator(lots):
    out = by_key(reports.label_totals(lots), "target_2026")
    assert {k: v["rows"] for k, v in out.items()} == {"overvalued": 2, "undervalued": 1, "fairly_valued": 1, "unknown": 2}
    assert out["overvalued"]["pct"] == pytest.approx(100 / 3)


def test_borough_crosstab_is_zero_filled_without_unknown(lots, boroughs):
    out = by_key(reports.borough_label_crosstab(lots, boroughs), "boro_name")
    assert out == {
        "Manhattan": dict(boro_name="Manhattan", overvalued=1, fairly_valued=1, undervalued=1),
        "Bronx": dict(boro_name="Bronx", overvalued=1, fairly_valued=0, undervalued=0),
    }


def test_top_building_classes_break_ties_by_class(lots):
    out = reports.top_building_classes(lots, k=2).orderBy("rank").collect()
    assert [(r["bldg_class"], r["rank"], r["total"], r["overvalued"]) for r in out] == [("A1", 1, 2, 1), ("B2", 2, 2, 1)]


def test_value_histogram_puts_outliers_in_the_edge_bins(spark, boroughs):
    values = [0.0, 9.9, 10.0, 20.0, 999.0, -5.0, None]
    rows = labelled(spark, *(dict(bbl=str(i), boro=1, gross_sqft=1.0, finacttot=v) for i, v in enumerate(values)))
    out = reports.value_histogram(rows, boroughs, lo=0.0, hi=30.0, bins=3).orderBy("bin").collect()
    # A missing total counts as 0.
    assert [(r["bin"], r["bin_center"], r["rows"]) for r in out] == [(1, 5.0, 4), (2, 15.0, 1), (3, 25.0, 2)]
    assert sum(r["share"] for r in out) == pytest.approx(1.0)


def test_borough_summary_counts_unknown_and_unlisted_boroughs(lots, boroughs):
    out = by_key(reports.borough_summary(lots, boroughs), "boro_name")
    assert (out["Manhattan"]["total"], out["Manhattan"]["pct_over"], out["Manhattan"]["pct_under"]) == (3, 33.3, 33.3)
    assert (out["Unknown"]["total"], out["Unknown"]["overvalued"], out["Unknown"]["pct_fair"]) == (2, 0, 0.0)


def test_value_history_leaves_out_missing_and_zero_values(spark):
    rows = labelled(spark, dict(bbl="a", finacttot=7.0, finacttot_fy2024=0.0, finacttot_fy2025=5.0), dict(bbl="b"))
    assert sorted(map(tuple, reports.value_history(rows).collect())) == [("a", 2025, 5.0), ("a", 2026, 7.0)]


def test_status_history_has_every_year(lots):
    out = {(r["bbl"], r["fy"]): r["status"] for r in reports.status_history(lots).collect()}
    assert len(out) == 6 * len(config.HISTORY_YEARS)
    assert [out[b, 2025] for b in "abcde"] == ["overvalued", "overvalued", "fairly_valued", "undervalued", "unknown"]
    assert out["a", 2024] == "unknown"


def test_peer_comparison_uses_interpolated_quartiles_of_valued_peers(spark):
    values = [10.0, 20.0, 30.0, 40.0]
    rows = [dict(bbl=str(i), boro=1, bldg_class="A1", gross_sqft=2.0, finacttot=2 * v) for i, v in enumerate(values)]
    odd = [dict(bbl="z", boro=1, bldg_class="A1", gross_sqft=2.0, finacttot=0.0), dict(bbl="n", boro=1, gross_sqft=2.0, finacttot=8.0)]
    out = by_key(reports.peer_comparison(labelled(spark, *rows, *odd)), "bbl")
    assert sorted(out) == ["0", "1", "2", "3"]
    first = out["0"]
    assert (first["peer_size"], first["peer_p25"], first["peer_median"], first["peer_p75"]) == (4, 17.5, 25.0, 32.5)
    assert first["pct_vs_median"] == pytest.approx(-60.0)
    assert (first["band_low"], first["band_high"]) == (pytest.approx(21.25), pytest.approx(28.75))
    assert first["spread"] == pytest.approx(15 / 1.35)


def test_label_transitions_pair_last_status_with_label(lots, boroughs):
    out = {tuple(r)[:3]: r["rows"] for r in reports.label_transitions(lots, boroughs).collect()}
    assert out == {
        ("Manhattan", "overvalued", "overvalued"): 1, ("Manhattan", "overvalued", "undervalued"): 1,
        ("Manhattan", "fairly_valued", "fairly_valued"): 1, ("Bronx", "undervalued", "overvalued"): 1, ("Unknown", "unknown", "unknown"): 2,
    }


def test_zip_shares_join_null_and_empty_codes(lots):
    out = by_key(reports.zip_label_shares(lots), "zip")
    assert (out["10001"]["rows"], out["10001"]["share_over"], out["10001"]["share_fair"]) == (2, 0.5, 0.0)
    assert (out[None]["rows"], out[None]["share_over"], out[None]["share_fair"]) == (2, 0.5, 0.5)


def test_lot_lookup_strips_white_space_and_answers_unmatched_requests(spark, lots, boroughs):
    twice = lots.union(lots.where("bbl = 'd'"))
    typed = [(1, " a\n"), (2, "nowhere"), (3, None), (4, "d"), (5, "")]
    out = reports.lot_lookup(spark.createDataFrame(typed, "request_id bigint, bbl_text string"), twice, boroughs).collect()
    found = sorted((r["request_id"], r["matched"], r["bbl"], r["boro_name"], r["zip_code"]) for r in out if r["matched"])
    assert found == [(1, True, "a", "Manhattan", "10001"), (4, True, "d", "Bronx", None), (4, True, "d", "Bronx", None)]
    assert sorted((r["request_id"], r["lookup_key"], r["bbl"]) for r in out if not r["matched"]) == [(2, "nowhere", None), (3, None, None), (5, "", None)]
