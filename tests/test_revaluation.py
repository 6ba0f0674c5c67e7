"""Comparable sales, roll reconciliation and revaluation impact against plain loops over small made-up rows."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime

import pytest

from peerval.operators import comparables, revaluation


def nearest(subject: tuple, sales: set, most: int) -> list[tuple]:
    boro, kind, area, bbl = subject
    like = [s for s in sales if s[:2] == (boro, kind) and s[2] != bbl and None not in (*subject, s[2])]
    age = lambda s: -(s[6] - datetime(1970, 1, 1)).total_seconds() if s[6] else float("inf")
    like.sort(key=lambda s: (abs(s[4] - area), age(s), -s[5], s[2], s[4]))
    return [(bbl, area, i, s[2], s[4], s[5], s[6]) for i, s in enumerate(like[:most], 1)]


@pytest.mark.parametrize("reach", [2, 64])
def test_comparables_equal_a_full_comparison(spark, reach):
    draw = random.Random(4)
    dates = [None, *(datetime(2020, 1, d) for d in range(1, 5))]
    lots = [f"lot{i}" for i in range(12)] + [None]

    def sale(bbl=None):
        # Half of all sales are of one class, many areas are equal, and lot0 sold forty units.
        return draw.choice([1, 2, None]), draw.choice(["A1", "A1", "B2", None]), bbl or draw.choice(lots), draw.choice("xyz"), float(draw.choice([100, 110, 120, 500, draw.randrange(50, 900)])), float(draw.choice([40_000, 60_000, 70_000])), draw.choice(dates)

    rows = [sale() for _ in range(150)] + [(1, "A1", "lot0", str(i), 100.0 + i % 9, 90_000.0, None) for i in range(40)]
    rows += rows[:20]
    names = "borough long, building_class_at_time_of_sale string, bbl string, apartment_number string, gross_square_feet double, sale_price double, sale_date timestamp_ntz"
    subjects = [(draw.choice([1, 2, None]), draw.choice(["A1", "B2", "C3"]), float(draw.choice([100, 104, 300, 1000])), bbl) for bbl in lots for _ in range(3)]
    subjects += [(1, "A1", 100.0, "lot0")] * 2
    market = comparables.market_sales(spark.createDataFrame(rows, names))
    found = comparables.comparable_sales(spark.createDataFrame(subjects, "boro long, bldg_class string, gross_sqft double, bbl string"), market, 5, reach)
    kept = [s for s in {*rows} if s[5] >= 50_000]
    wanted = [row for subject in subjects for row in nearest(subject, kept, 5)]
    key = lambda row: tuple(map(str, row))
    assert sorted(map(tuple, found.collect()), key=key) == sorted(wanted, key=key)


def test_no_lot_or_no_sale_gives_no_row(spark):
    subject = spark.createDataFrame([(1, "A1", 100.0, "a")], "boro long, bldg_class string, gross_sqft double, bbl string")
    sale = spark.createDataFrame([(1, "A1", "b", "", 90.0, 60_000.0, None)], "borough long, building_class_at_time_of_sale string, bbl string, apartment_number string, gross_square_feet double, sale_price double, sale_date timestamp_ntz")
    market = comparables.market_sales(sale)
    assert comparables.comparable_sales(subject.limit(0), market).count() == 0
    assert comparables.comparable_sales(subject, market.limit(0)).count() == 0
    assert comparables.comparable_sales(subject, market).count() == 1


def test_reconciliation_accounts_for_both_rolls(spark):
    draw = random.Random(6)
    rows = [(str(year), draw.choice([1, 2, None]), f"lot{draw.randrange(40)}", draw.choice([None, 100.0, 250.0]), draw.choice([None, 0.0, 900.0])) for year in (2019, 2021, 2022) for _ in range(60)]
    found = revaluation.roll_reconciliation(spark.createDataFrame(rows, "fiscal_year string, boro long, bbl string, finacttot double, gross_sqft double")).collect()
    years = defaultdict(lambda: defaultdict(lambda: [0.0, 0.0]))
    for year, boro, bbl, value, area in rows:
        lot = years[year][boro, bbl]
        lot[0], lot[1] = lot[0] + (value or 0), max(lot[1], area or 0)
    wanted = defaultdict(lambda: [0, 0.0, 0.0])
    for before, after in (("2019", "2021"), ("2021", "2022")):
        for lot in {*years[before], *years[after]}:
            old, new = years[before].get(lot), years[after].get(lot)
            change = "new" if not old else "retired" if not new else "altered" if old[1] != new[1] else "revalued"
            row = wanted[after, lot[0], change]
            row[0], row[1], row[2] = row[0] + 1, row[1] + (old or [0])[0], row[2] + (new or [0])[0]
    assert {tuple(r)[:3]: [*r][3:] for r in found} == dict(wanted)
    # What a year's rows hold after the change is its whole roll, and before it the whole roll of the year compared.
    whole = {year: sum(lot[0] for lot in lots.values()) for year, lots in years.items()}
    assert sum(r.value_after for r in found if r.fiscal_year == "2022") == whole["2022"]
    assert sum(r.value_before for r in found if r.fiscal_year == "2022") == whole["2021"]


def test_revaluation_moves_excess_and_shortfall(spark):
    rows = [(1, "1", 30000.0, 1000.0, 20.0, "overvalued"), (1, "1", 5000.0, 1000.0, 20.0, "undervalued"), (1, "1", 21000.0, 1000.0, 20.0, "fairly_valued"),
            (2, None, 100.0, 10.0, 10.0, "fairly_valued"), (1, "1", 7.0, 1.0, None, "unknown")]
    labelled = spark.createDataFrame(rows, "boro long, fintaxclass string, finacttot double, gross_sqft double, peer_median double, target_2026 string")
    found = revaluation.revaluation_impact(labelled, spark.createDataFrame([(1, "North")], "boro_code int, boro_name string"))
    assert {tuple(r) for r in found.collect()} == {("North", "1", 3, 56000.0, 10000.0, 15000.0, 61000.0), ("Unknown", None, 1, 100.0, 0.0, 0.0, 100.0)}
