"""Distributed exact quantiles equal Spark's percentile aggregate, also for a group holding most rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from peerval.operators import quantiles

PROBS = [0.0, 0.05, 0.25, 0.5, 0.75, 0.95, 1.0]
NAMES = [f"p{i}" for i in range(len(PROBS))]


def skewed(spark, n=6000, seed=3):
    """One group holds 60% of the rows; values repeat; some keys and values are NULL."""
    rng = np.random.default_rng(seed)
    g = np.where(rng.random(n) < 0.6, "hot", rng.choice(["a", "b", "c", None], n))
    v = np.round(rng.normal(size=n) * 5, 0)
    pdf = pd.DataFrame({"id": np.arange(n), "g": g, "h": rng.integers(0, 2, n), "v": v, "null_v": rng.random(n) < 0.05})
    df = spark.createDataFrame(pdf)
    return df.withColumn("v", F.when(~F.col("null_v"), F.col("v"))).drop("null_v")


def by_key(pdf, keys):
    return pdf.sort_values(keys, na_position="first").reset_index(drop=True)


def test_group_quantiles_equal_percentile(spark):
    df = skewed(spark)
    mine = quantiles.group_quantiles(df, ["g", "h"], "v", PROBS, NAMES).toPandas()
    ref = df.groupBy("g", "h").agg(
        F.count("v").alias("n"), *[F.percentile("v", p).alias(nm) for p, nm in zip(PROBS, NAMES)]
    ).toPandas()
    pd.testing.assert_frame_equal(by_key(mine, ["g", "h"])[ref.columns], by_key(ref, ["g", "h"]), check_dtype=False)


def test_whole_column_and_empty(spark):
    df = skewed(spark)
    mine = quantiles.group_quantiles(df, [], "v", PROBS, NAMES).toPandas()
    ref = df.agg(F.count("v").alias("n"), *[F.percentile("v", p).alias(nm) for p, nm in zip(PROBS, NAMES)]).toPandas()
    pd.testing.assert_frame_equal(mine, ref, check_dtype=False)
    assert quantiles.group_quantiles(df.where("v > 1e9"), [], "v", [0.5], ["m"]).collect() == []


def test_equal_neighbours_give_the_value(spark):
    df = spark.createDataFrame([(7.0,)] * 5 + [(1.0,)], "x double")
    row = quantiles.group_quantiles(df, [], "x", [0.3, 0.5, 0.9], ["a", "b", "c"]).first()
    assert (row["a"], row["b"], row["c"]) == (7.0, 7.0, 7.0)


def test_with_group_quantiles_keeps_every_valued_row(spark):
    df = skewed(spark)
    out = quantiles.with_group_quantiles(df, ["g"], "v", [0.5], ["med"])
    assert out.count() == df.where("v is not null").count()
    assert sorted(out.columns) == sorted([*df.columns, "n", "med"])
    ref = df.groupBy("g").agg(F.count("v").alias("n_ref"), F.percentile("v", 0.5).alias("med_ref"))
    joined = out.join(ref, out["g"].eqNullSafe(ref["g"]))
    assert joined.where((F.col("n") != F.col("n_ref")) | (F.col("med") != F.col("med_ref"))).count() == 0


def test_group_row_number_equals_window_row_number(spark):
    from pyspark.sql import Window

    df = skewed(spark).withColumn("w", (F.col("id") * 7919) % 101)
    mine = quantiles.with_group_row_number(df, ["g"], ["v", "w", "id"], "pos")
    w = Window.partitionBy("g").orderBy(F.col("v").asc_nulls_first(), "w", "id")
    ref = df.withColumn("pos_ref", F.row_number().over(w))
    assert mine.count() == df.count()
    joined = mine.join(ref.select("id", "pos_ref"), "id")
    assert joined.where(F.col("pos") != F.col("pos_ref")).count() == 0


def test_heavy_ties_collapse_before_the_sort(spark):
    # Made-up column: a third of the rows hold the same value, as zero floor areas do.
    rows = [(0.0,)] * 2000 + [(float(i % 1500),) for i in range(4000)]
    df = spark.createDataFrame(rows, "x double")
    keyed = quantiles._keyed(df, [])
    pairs = quantiles.value_runs(keyed.select(quantiles.KEY, "x"), "x")
    assert pairs.count() == df.distinct().count()
    assert pairs.agg(F.sum("_c")).first()[0] == df.count()
    mine = quantiles.group_quantiles(df, [], "x", PROBS, NAMES).first()
    ref = df.agg(*[F.percentile("x", p).alias(nm) for p, nm in zip(PROBS, NAMES)]).first()
    assert [mine[nm] for nm in NAMES] == [ref[nm] for nm in NAMES]


def test_rows_do_not_carry_their_keys_twice_into_the_join(spark):
    df = spark.createDataFrame([(1.0, "a", "x"), (3.0, "a", "y"), (5.0, None, "z")], "v double, g string, other string")
    out = quantiles.with_group_quantiles(df, ["g"], "v", [0.5], ["med"])
    assert out.columns == ["v", "g", "other", "n", "med"]
    assert {tuple(r) for r in out.collect()} == {(1.0, "a", "x", 2, 2.0), (3.0, "a", "y", 2, 2.0), (5.0, None, "z", 1, 5.0)}
    node = out._jdf.queryExecution().optimizedPlan()
    while node.nodeName() != "Join":
        node = node.children().head()
    carried = {c.split("#")[0] for c in node.children().head().output().mkString(",").split(",")}
    assert carried == {"v", "other", quantiles.KEY}
