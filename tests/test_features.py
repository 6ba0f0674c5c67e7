"""Feature formulas on hand-built rows (edge cases of each rule)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from peerval import config
from peerval.operators import features

HIST = [f"{m}_fy{y}" for y in config.HISTORY_YEARS for m in config.MEASURES]
FLAGS = [f"{s}_{y}" for y in config.HISTORY_YEARS for s in ("overvalued", "undervalued", "fairly_valued")]


def record(**kw):
    base = {c: None for c in ["bbl", "boro", "bldg_class", "zip_code", "zoning", "yrbuilt", "gross_sqft", "land_area",
                              "units", "lot_frt", "lot_dep", *HIST]}
    base.update({f: 0 for f in FLAGS})
    base.update(kw)
    return base


def frame(spark, recs):
    cols = list(recs[0])
    types = {c: "string" for c in ("bbl", "bldg_class", "zip_code", "zoning")}
    types.update({f: "int" for f in FLAGS})
    types["boro"] = "bigint"
    schema = ", ".join(f"{c} {types.get(c, 'double')}" for c in cols)
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in recs], schema)


def test_era_and_age(spark):
    recs = [record(bbl=str(i), yrbuilt=y) for i, y in enumerate([0.0, 1900.0, 1901.0, 2031.0, None])]
    out = features.with_row_features(frame(spark, recs)).orderBy("bbl").collect()
    assert [r["building_era"] for r in out] == [0, 1, 2, 0, 0]
    assert [r["building_age"] for r in out] == [200.0, 126.0, 125.0, 0.0, None]


def test_units_and_area(spark):
    recs = [record(bbl="a", gross_sqft=1000.0, units=None), record(bbl="b", gross_sqft=1000.0, units=0.0)]
    out = {r["bbl"]: r for r in features.with_row_features(frame(spark, recs)).collect()}
    assert out["a"]["sqft_per_unit"] is None and out["b"]["sqft_per_unit"] == 1000.0


def test_growth_examples(spark):
    recs = [
        record(bbl="a", finacttot_fy2020=None, finacttot_fy2021=100.0),
        record(bbl="b", finacttot_fy2020=100.0, finacttot_fy2021=None),
        record(bbl="c"),
    ]
    out = {r["bbl"]: r["assess_yoy_fy2021"] for r in features.with_row_features(frame(spark, recs)).collect()}
    assert out == {"a": 5.0, "b": -1.0, "c": 0.0}


def test_projection_example(spark):
    vals = dict(zip([f"finacttot_fy{y}" for y in config.HISTORY_YEARS], [10.0, 20.0, 30.0, 40.0, 50.0, 60.0]))
    recs = [record(bbl="a", **vals), record(bbl="b")]
    out = {r["bbl"]: r for r in features.with_row_features(frame(spark, recs)).collect()}
    assert out["a"]["proj_finacttot_fy2026"] == pytest.approx(70.0)
    assert out["a"]["proj_ratio_finacttot_fy2026"] == pytest.approx(7 / 6)
    assert out["a"]["proj_resid_finacttot_fy2026"] == pytest.approx(10.0)
    assert (out["b"]["proj_finacttot_fy2026"], out["b"]["proj_ratio_finacttot_fy2026"], out["b"]["proj_resid_finacttot_fy2026"]) == (0.0, 1.0, 0.0)


def test_dominant_class(spark):
    def flags(o, u, f):
        d = {}
        for i, y in enumerate(config.HISTORY_YEARS):
            d[f"overvalued_{y}"] = 1 if i < o else 0
            d[f"undervalued_{y}"] = 1 if o <= i < o + u else 0
            d[f"fairly_valued_{y}"] = 1 if o + u <= i < o + u + f else 0
        return d

    recs = [record(bbl="a", **flags(2, 2, 2)), record(bbl="b", **flags(0, 3, 3)), record(bbl="c")]
    out = {r["bbl"]: r["dominant_class"] for r in features.with_row_features(frame(spark, recs)).collect()}
    assert out == {"a": 0, "b": 1, "c": 0}


def test_category_codes(spark):
    recs = [record(bbl="a", bldg_class="2"), record(bbl="b", bldg_class="10"), record(bbl="c", bldg_class=None)]
    d = features.category_dictionary(frame(spark, recs)).where(F.col("column_name") == "bldg_class").collect()
    assert {r["category"]: r["code"] for r in d} == {"2": 1, "10": 0, "Unknown": 2}


def test_benchmarks_null_key(spark):
    recs = [record(bbl=str(i), zip_code="1", bldg_class="A", finacttot_fy2025=float(v)) for i, v in enumerate([10, 20, 30, 40])]
    recs.append(record(bbl="n", zip_code=None, bldg_class="A", finacttot_fy2025=5.0))
    out = {r["bbl"]: r for r in features.with_benchmarks(frame(spark, recs)).collect()}
    assert out["0"]["zip_median_assess"] == 25.0 and out["0"]["zip_mean_assess"] == 25.0
    assert out["n"]["zip_median_assess"] is None and out["n"]["assess_vs_zip_median"] is None
    assert out["n"]["bldg_class_median_assess"] == 20.0


def test_records_are_shuffled_for_sales_only(spark):
    known = frame(spark, [record(bbl="a", zip_code="1", bldg_class="A", boro=1)]).withColumn("target_2026", F.lit("overvalued"))
    sold = spark.createDataFrame([("a", 2, 5e5, 2024, 6e5, 5.5e5, 0.1)], "bbl string, n_sales long, last_sale_price double, last_sale_year int, "
                                 "max_sale_price double, median_sale_price double, sale_price_trend double")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        table = features.feature_table(known, sold)
        # The plan shows the records' own steps first, down to where they are read.
        steps = table._jdf.queryExecution().executedPlan().toString().split("BroadcastExchange")[0]
        assert (steps.count("SortMergeJoin"), steps.count("BroadcastHashJoin")) == (1, 6)
        row = table.first()
        assert (row["n_sales"], row["last_sale_price"], row["boro_code"]) == (2.0, 5e5, 0.0)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
