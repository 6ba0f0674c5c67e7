"""Sales ingest and per-lot sale statistics on hand-built workbook rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from peerval.operators import sales_stats
from peerval.sources import sales as sales_source

HEADER = ["BOROUGH", "NEIGHBORHOOD\n", "BLOCK", "LOT", "SALE  PRICE", "SALE DATE", "APARTMENT NUMBER"]


def rows_df(spark, rows):
    return spark.createDataFrame(rows, "source_file string, sheet_no int, row_no int, cells array<string>")


def book(name, header_at, data, header=HEADER, sheet=0):
    rows = [(name, sheet, i, ["note"]) for i in range(header_at)]
    rows.append((name, sheet, header_at, header))
    rows += [(name, sheet, header_at + 1 + i, d) for i, d in enumerate(data)]
    return rows


def test_header_detection_and_cleaning(spark):
    data = [
        ["1", "A ", "23", "4", "60000", "2020-01-05", " 4B "],
        ["1", "A", "123456", "4", "10000", "2020-02-01", None],  # at the floor: dropped
        ["1", "A", "23", "4", "50000", "43900", None],  # serial day number
        ["x", "A", "23", "4", "90000", "UNKNOWN", None],  # bad key part
        ["1", "A", "23", "4", None, "2020-01-05", None],  # no price
    ]
    rows = book("2020_a_000.xlsx", 5, data) + book("2021_b_000.xlsx", 2, [["2", "B", "1", "1", "70000", "2021-03-03", None]])
    # No header among the first ten rows: row 4 is taken.
    rows += [("2019_c_000.xlsx", 0, i, ["x"]) for i in range(12)]
    rows += [("~$2020_a_000.xlsx", 0, 0, HEADER)]
    df = rows_df(spark, rows)
    heads = {r["source_file"]: r["header_row"] for r in sales_source.header_rows(df).collect()}
    assert heads == {"2020_a_000.xlsx": 5, "2021_b_000.xlsx": 2, "2019_c_000.xlsx": 4}
    out = sales_source.clean_sales(df).orderBy("sale_price").collect()
    assert [r["sale_price"] for r in out] == [50000.0, 60000.0, 70000.0]
    assert out[0]["sale_date"] == dt.datetime(2020, 3, 10)
    assert out[1]["apartment_number"] == "4B" and out[0]["apartment_number"] == ""
    assert out[1]["neighborhood"] == "A " and out[1]["bbl"] == "1000230004" and out[1]["sale_year"] == 2020
    inv = {r["source_file"]: r for r in sales_source.workbook_inventory(df).collect()}
    assert inv["~$2020_a_000.xlsx"]["is_book"] is False and inv["~$2020_a_000.xlsx"]["header_row"] is None
    assert "YEAR BUILT" in inv["2020_a_000.xlsx"]["missing_columns"]
    assert "SALE PRICE" not in inv["2020_a_000.xlsx"]["missing_columns"]


def sales_df(spark, rows):
    return spark.createDataFrame(
        rows, "bbl string, sale_price double, sale_year int, sale_date timestamp_ntz"
    )


def test_aggregates_trend_and_last_sale(spark):
    d = dt.datetime
    rows = [
        ("a", 100000.0, 2020, d(2020, 1, 1)),
        ("a", 200000.0, 2022, d(2022, 1, 1)),
        ("b", 60000.0, 2021, d(2021, 5, 1)),
        ("b", 80000.0, 2021, d(2021, 3, 1)),
        ("c", 50000.0, 2024, None),
        ("c", 70000.0, 2024, d(2024, 1, 1)),
        ("c", 49999.0, 2024, d(2024, 2, 1)),  # below the market floor
        ("d", 90000.0, 2026, d(2026, 1, 1)),  # after the cutoff
    ]
    out = {r["bbl"]: r for r in sales_stats.sale_aggregates(sales_df(spark, rows)).collect()}
    assert set(out) == {"a", "b", "c"}
    assert out["a"]["sale_price_trend"] == pytest.approx(50000.0)
    assert out["b"]["sale_price_trend"] == 0.0
    assert out["b"]["last_sale_price"] == 60000.0 and out["b"]["median_sale_price"] == 70000.0
    assert out["c"]["last_sale_price"] == 70000.0 and out["c"]["n_sales"] == 2


def test_unsold_lot_features(spark):
    known = spark.createDataFrame([("z", 1000.0, 5000.0)], "bbl string, gross_sqft double, finacttot_fy2025 double")
    aggs = sales_stats.sale_aggregates(sales_df(spark, [("a", 100000.0, 2020, None)]))
    r = sales_stats.sale_features(known, aggs).first()
    assert r["years_since_sale"] == 26 and r["has_recent_sale"] == 0 and r["last_sale_price"] == 0.0
    assert F is not None


def test_sale_price_index_against_plain_python(spark):
    from statistics import median

    from peerval.operators import sales_stats

    # Made-up sales: two classes over three years, one zero-area row, one sale under the market floor.
    rows = [
        (1, "A1", 2019, 600000.0, 1000.0), (1, "A1", 2019, 900000.0, 1500.0), (1, "A1", 2019, 700000.0, 1000.0),
        (1, "A1", 2020, 800000.0, 1000.0), (1, "A1", 2020, 820000.0, 0.0), (1, "A1", 2021, 40000.0, 100.0),
        (1, "A1", 2021, 990000.0, 1100.0), (2, "B2", 2020, 300000.0, 600.0), (2, "B2", 2021, 330000.0, 600.0),
        (2, None, 2021, 500000.0, 500.0),
    ]
    df = spark.createDataFrame(rows, "borough long, building_class_at_time_of_sale string, sale_year int, sale_price double, gross_square_feet double")
    got = {(r["borough"], r["building_class_at_time_of_sale"], r["sale_year"]): r for r in sales_stats.sale_price_index(df).collect()}
    groups = {}
    for b, c, y, p, a in rows:
        if p >= 50000 and y <= 2025 and a > 0:
            groups.setdefault((b, c, y), []).append(p / a)
    assert set(got) == set(groups)
    for k, v in groups.items():
        assert got[k]["sales"] == len(v)
        assert got[k]["median_price_per_sqft"] == pytest.approx(median(v))
        first = min(y for (b, c, y) in groups if (b, c) == k[:2])
        assert got[k]["index_vs_first_year"] == pytest.approx(100 * median(v) / median(groups[(k[0], k[1], first)]))


def test_assessment_equity_against_plain_python(spark):
    from statistics import mean, median

    from peerval.operators import sales_stats

    # Made-up lots: market values and last sale prices in two boroughs, one unsold lot, one zero value.
    known = spark.createDataFrame(
        [("1", 1, 100.0), ("2", 1, 220.0), ("3", 1, 90.0), ("4", 1, 400.0), ("5", 2, 50.0), ("6", 2, 0.0), ("7", 2, 75.0)],
        "bbl string, boro long, finmkttot double",
    )
    aggs = spark.createDataFrame(
        [("1", 200.0), ("2", 200.0), ("3", 100.0), ("4", 1000.0), ("5", 100.0), ("6", 100.0)],
        "bbl string, last_sale_price double",
    )
    got = {r["boro"]: r for r in sales_stats.assessment_equity(known, aggs).collect()}
    pairs = {1: [(100, 200), (220, 200), (90, 100), (400, 1000)], 2: [(50, 100)]}
    assert set(got) == set(pairs)
    for b, ps in pairs.items():
        r = [m / s for m, s in ps]
        med = median(r)
        assert got[b]["lots"] == len(ps)
        assert got[b]["median_ratio"] == pytest.approx(med)
        assert got[b]["cod"] == pytest.approx(100 * mean(abs(x - med) for x in r) / med)
        weighted = sum(m for m, _ in ps) / sum(s for _, s in ps)
        assert got[b]["prd"] == pytest.approx(mean(r) / weighted)
