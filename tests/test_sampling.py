"""Splits, samples and folds: exact quotas, reproducibility, independence of partitioning."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from peerval.operators import sampling


def labelled(spark, counts: dict[str, int]):
    rows = [(f"{c}{i}", c) for c, n in counts.items() for i in range(n)]
    return spark.createDataFrame(rows, "bbl string, target_2026 string")


def test_sample_quotas_example():
    assert sampling.sample_quotas({"a": 5, "b": 3, "c": 2}, 5) in ({"a": 2, "b": 2, "c": 1}, {"a": 3, "b": 1, "c": 1}, {"a": 3, "b": 2, "c": 0})
    q = sampling.sample_quotas({"a": 5, "b": 3, "c": 2}, 5)
    assert sum(q.values()) == 5


def test_stratified_sample_size_and_order_independence(spark):
    df = labelled(spark, {"a": 5, "b": 3, "c": 2})
    s1 = sorted(r["bbl"] for r in sampling.stratified_sample(df, 5).collect())
    s2 = sorted(r["bbl"] for r in sampling.stratified_sample(df.repartition(7).orderBy(F.rand(3)), 5).collect())
    assert len(s1) == 5 and s1 == s2


def test_split_quotas_exact(spark):
    df = labelled(spark, {"fairly_valued": 57, "overvalued": 23, "undervalued": 21})
    out = sampling.stratified_split(df)
    test = Counter(r["target_2026"] for r in out.where("split = 'test'").collect())
    assert sum(test.values()) == 21  # ceil(0.2 * 101)
    assert test == Counter(sampling.split_quotas({"fairly_valued": 57, "overvalued": 23, "undervalued": 21}, 0.2))
    again = sampling.stratified_split(df.repartition(5))
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, again.collect()))


def test_folds_balanced(spark):
    df = labelled(spark, {"a": 23, "b": 11})
    out = sampling.assign_folds(df, 5)
    sizes = Counter((r["target_2026"], r["fold"]) for r in out.collect())
    for c in ("a", "b"):
        s = [sizes[(c, f)] for f in range(5)]
        assert max(s) - min(s) <= 1


def test_uniform_sample(spark):
    df = labelled(spark, {"a": 40})
    assert sampling.uniform_sample(df, 15).count() == 15
    assert sampling.uniform_sample(df, 100).count() == 40


def test_weights_and_majority(spark):
    df = labelled(spark, {"a": 6, "b": 3, "c": 3})
    w = {r["target_2026"]: r["weight"] * r["rows"] for r in sampling.balanced_weights(df).collect()}
    assert all(abs(v - 4.0) < 1e-9 for v in w.values())
    m = sampling.majority_baseline(df).first()
    assert (m["majority_class"], m["share"], m["rows"]) == ("a", 0.5, 12)


def test_equal_remainders_favour_the_larger_class():
    assert sampling.split_quotas({"a": 1, "b": 1, "c": 4}, 0.2) == {"a": 0, "b": 0, "c": 2}


def test_split_ignores_computed_columns_where_rows_have_an_id(spark):
    df = labelled(spark, {"a": 60, "b": 30}).withColumn("row_id", F.md5("bbl"))
    one = sampling.stratified_split(df.withColumn("computed", F.lit(0.1 + 0.2))).select("bbl", "split")
    other = sampling.stratified_split(df.repartition(5).withColumn("computed", F.lit(0.3))).select("bbl", "split")
    assert sorted(one.collect()) == sorted(other.collect())


def test_nulls_count_by_their_place(spark):
    row = spark.createDataFrame([("x", None, None, "x")], "a string, b string, c string, d string")
    hashes = row.select(sampling.row_hash(row, 1, ["a", "b"]), sampling.row_hash(row, 1, ["c", "d"])).first()
    assert hashes[0] != hashes[1]


def test_split_and_sample_shuffle_no_records(spark, scratch):
    labelled(spark, {"a": 300, "b": 170}).withColumn("text", F.concat(F.lit("text of "), "bbl")).write.parquet(f"{scratch}/rows")
    df = spark.read.parquet(f"{scratch}/rows")
    ranks = {r["bbl"]: r["_rank"] for r in sampling.ranked(df, ["target_2026"], 42).collect()}
    split = sampling.stratified_split(df)
    assert "Exchange" not in split._jdf.queryExecution().executedPlan().toString()
    quotas = sampling.split_quotas({"a": 300, "b": 170}, 0.2)
    assert all((r["split"] == "test") == (ranks[r["bbl"]] <= quotas[r["target_2026"]]) for r in split.collect())


def test_split_of_equal_rows_keeps_quotas(spark):
    df = spark.createDataFrame([("same", "a")] * 50 + [("same", "b")] * 30, "bbl string, target_2026 string")
    found = Counter(tuple(r) for r in sampling.stratified_split(df).select("target_2026", "split").collect())
    assert found == {("a", "test"): 10, ("a", "train"): 40, ("b", "test"): 6, ("b", "train"): 24}
    assert sampling.stratified_sample(df, 8).count() == 8
