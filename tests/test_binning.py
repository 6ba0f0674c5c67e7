"""Quantile bins: duplicate edges dropped, right-closed bins, constant columns."""

from pyspark.sql import functions as F

from peerval.operators import binning


def test_duplicate_edges_and_labels(spark):
    df = spark.createDataFrame([(float(x),) for x in [0, 0, 0, 0, 0, 0, 1, 2, 3, 4, 5]], "x double")
    edges = binning.quantile_edges(df, F.col("x"), 5)
    assert edges == [0.0, 1.0, 3.0, 5.0]
    labels = ["xs", "sm", "md", "lg", "xl"]
    got = dict(df.select("x", binning.bin_label(F.col("x"), edges, labels).alias("b")).distinct().collect())
    assert got == {0.0: "xs", 1.0: "xs", 2.0: "sm", 3.0: "sm", 4.0: "md", 5.0: "md"}


def test_constant_column_is_one_bin(spark):
    df = spark.createDataFrame([(7.0,)] * 5, "x double")
    edges = binning.quantile_edges(df, F.col("x"), 20)
    assert edges == [7.0]
    got = {r[0] for r in df.select(binning.bin_label(F.col("x"), edges, ["q1", "q2"])).collect()}
    assert got == {"q1"}


def test_decade_bin(spark):
    df = spark.createDataFrame([(None,), (0.0,), (1927.0,), (2000.0,)], "y double")
    assert [r[0] for r in df.select(binning.decade_bin("y")).collect()] == ["0", "0", "1920", "2000"]


def test_approximate_edges_within_rank_bound(spark):
    df = spark.range(10000).select(((F.col("id") * 7919) % 10000).cast("double").alias("x"))
    exact = binning.quantile_edges(df, F.col("x"), 20)
    approx = binning.quantile_edges(df, F.col("x"), 20, approx_accuracy=10000)
    assert approx[0] == exact[0] and approx[-1] == exact[-1]
    for a, e in zip(approx[1:-1], exact[1:-1]):
        assert abs(a - e) <= 0.005 * 10000


def test_bin_plan_edges_equal_percentile_of_median_filled_columns(spark):
    import random

    rnd = random.Random(5)
    # Made-up rows: repeated values and NULLs in both binned columns.
    rows = [
        (None if rnd.random() < 0.1 else float(rnd.randint(0, 40) * 100), None if rnd.random() < 0.05 else rnd.lognormvariate(12, 1))
        for _ in range(400)
    ]
    df = spark.createDataFrame(rows, "residential_area_gross double, finmkttot_fy2025 double")
    plan = binning.bin_plan(df)
    for name, c, q in (("resarea_bin", "residential_area_gross", 5), ("mktval_bin", "finmkttot_fy2025", 20)):
        median = df.agg(F.percentile(c, 0.5)).first()[0]
        x = F.coalesce(F.col(c), F.lit(median))
        ref = df.agg(F.percentile(x, F.array(*[F.lit(i / q) for i in range(q + 1)]))).first()[0]
        assert plan[name]["edges"] == binning.dedupe_sorted([float(e) for e in ref])


def test_bin_edges_job_counts_every_eligible_row(spark):
    import os

    from peerval.plans import pipeline, queries

    small = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    edges = queries.bin_edges(spark, small)
    eligible = pipeline.eligible(pipeline.assessment_panel(spark, small)).count()
    per_column = {r["column_name"]: r["rows"] for r in edges.groupBy("column_name").agg(F.sum("rows").alias("rows")).collect()}
    assert per_column == {"resarea_bin": eligible, "mktval_bin": eligible}
    for r in edges.collect():
        assert r["lower_edge"] <= r["upper_edge"]
