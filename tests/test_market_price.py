"""Market price estimates: one sale counts once, errors equal plain Python's, and the model finds what prices depend on."""

from __future__ import annotations

import math
import random
from statistics import median

import pytest
from pyspark.sql import functions as F

from peerval import config
from peerval.models import market_price

SOLD = "bbl string, boro long, block long, zip_code string, bldg_class string, gross_sqft double, land_area double, units double, yrbuilt double, sale_year int, sale_price double"


def made_up_sales(n=600, seed=5):
    """Prices made up from a rate per class and block; flats carry the floor area of their whole building."""
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        boro, block, kind = draw.choice([1, 2]), draw.randrange(4), draw.choice(["A1", "D4", None])
        units = float(draw.choice([20, 50, 100])) if kind == "D4" else 1.0
        area = draw.uniform(600, 3000) * units
        rate = 300 * boro * (1 + block) * {"A1": 1.0, "D4": 0.5, None: 2.0}[kind]
        price = rate * area / units * math.exp(draw.gauss(0, 0.05))
        rows.append((f"{boro}{block:05d}{i:04d}", boro, block, None if i % 50 == 0 else "7", kind, area, None, units, 1950.0, 2020 + i % 5, price))
    return rows


def test_a_sale_in_two_books_is_one(spark):
    names = {name: kind for _, name, kind in config.SALE_COLUMNS} | {"bbl": "string", "source_file": "string", "sale_year": "int"}

    def sale(**values):
        return tuple({"gross_square_feet": 900.0, "sale_price": 60_000.0, **values}.get(n) for n in names)

    rows = [sale(source_file="a", sale_year=2023), sale(source_file="b", sale_year=2022), sale(sale_year=2022, bbl="1"),
            sale(sale_year=2022, sale_price=49_999.0), sale(sale_year=2022, gross_square_feet=0.0), sale(sale_year=2022, gross_square_feet=None)]
    sold = market_price.priced_sales(spark.createDataFrame(rows, ", ".join(f"{n} {t}" for n, t in names.items())))
    assert sorted((r["bbl"] or "", r["sale_year"]) for r in sold.collect()) == [("", 2022), ("1", 2022)]


def test_estimates_beat_the_plain_rate_and_errors_are_exact(spark, scratch):
    rows = made_up_sales()
    sold = spark.createDataFrame(rows, SOLD)
    train, test = sold.where("sale_year < 2024"), sold.where("sale_year = 2024")
    market_price.fit(train, f"{scratch}/model")
    priced = market_price.estimated(test, f"{scratch}/model")
    report = {r["borough"]: r for r in market_price.error_report(priced, train).collect()}
    estimates = priced.collect()
    assert len(estimates) == test.count()
    for boro in (1, 2):
        mine = [r for r in estimates if r["boro"] == boro]
        assert report[boro]["test_sales"] == len(mine)
        assert report[boro]["model_error"] == pytest.approx(median(abs(r["estimate"] - r["sale_price"]) / r["sale_price"] for r in mine))
        rates = {}
        for r in rows:
            if r[1] == boro and r[9] < 2024:
                rates.setdefault(r[4], []).append(r[10] / r[5])
        plain = [abs(r["gross_sqft"] * median(rates[r["bldg_class"]]) - r["sale_price"]) / r["sale_price"] for r in mine]
        assert report[boro]["baseline_error"] == pytest.approx(median(plain))
        assert report[boro]["model_error"] < 0.15 < report[boro]["baseline_error"]


def test_lots_never_sold_and_with_missing_traits_get_a_price(spark, scratch):
    market_price.fit(spark.createDataFrame(made_up_sales(100), SOLD), f"{scratch}/model")
    unsold = spark.createDataFrame([("x", None, None, None, "Q9", 500.0, None, None, None, 2024), ("y", 1, 1, "7", "A1", 900.0, -1.0, 0.0, 0.0, 2024)],
                                   SOLD.rsplit(",", 1)[0])
    assert all(r["estimate"] > 0 for r in market_price.estimated(unsold, f"{scratch}/model").collect())


def test_boroughs_without_earlier_sales_have_no_plain_rate(spark):
    test = spark.createDataFrame(made_up_sales(20), SOLD).withColumn("estimate", F.lit(None).cast("double"))
    report = market_price.error_report(test, test.limit(0)).collect()
    assert len(report) == 2 and all(r["model_error"] is None and r["baseline_error"] is None for r in report)
