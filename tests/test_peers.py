"""Peer cascade: boundary cases on hand-built groups and a brute-force check on the real tables."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from peerval import config
from peerval.operators import peers, quantiles
from peerval.plans import pipeline, stages

SCHEMA = "id long, boro long, bldg_class string, fintaxclass string, yrbuilt_bin string, resarea_bin string, mktval_bin string, v double"


def rows_of(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def labels(df):
    return {r["id"]: (r["status"], r["peer_level"]) for r in df.collect()}


def test_groups_of_ten_and_nine(spark):
    rows = [(i, 1, "A1", "1", "1920", "xs", "q1", 100.0) for i in range(10)]
    rows += [(100 + i, 1, "A1", "1", "1930", "sm", "q2", 100.0) for i in range(9)]
    out = labels(peers.classify_peers(rows_of(spark, rows)))
    assert all(out[i] == ("fairly_valued", 0) for i in range(10))
    # The nine share boro, class and tax class with the resolved ten only; they stay alone at every level.
    assert all(out[100 + i] == ("unknown", None) for i in range(9))


def test_small_groups_resolve_at_parent(spark):
    rows = [(i, 1, "A1", "1", "1920", "xs", "q1", 100.0) for i in range(6)]
    rows += [(100 + i, 1, "A1", "1", "1930", "sm", "q1", 100.0) for i in range(4)]
    out = labels(peers.classify_peers(rows_of(spark, rows)))
    assert {lv for _, lv in out.values()} == {2}


def test_strict_thresholds_in_doubles(spark):
    vals = [100.0] * 7 + [85.0, 84.9, 115.0]
    rows = [(i, 1, "A1", "1", "1920", "xs", "q1", v) for i, v in enumerate(vals)]
    out = labels(peers.classify_peers(rows_of(spark, rows)))
    assert out[7][0] == "fairly_valued"
    assert out[8][0] == "undervalued"
    assert out[9][0] == "overvalued"  # 100 * 1.15 is just below 115 in doubles


def test_null_keys(spark):
    rows = [(i, 1, "A1", None, "1920", "xs", "q1", 100.0) for i in range(10)]
    rows += [(100 + i, 1, None, "1", "1920", "xs", "q1", 100.0) for i in range(10)]
    rows += [(200, 1, "A1", "1", "1920", "xs", "q1", None)]
    out = labels(peers.classify_peers(rows_of(spark, rows)))
    assert all(out[i] == ("fairly_valued", 4) for i in range(10))
    assert all(out[100 + i] == ("unknown", None) for i in range(10))
    assert out[200] == ("unknown", None)


def brute_force(df: pd.DataFrame) -> dict:
    """Plain pandas cascade: level by level over the rows no finer level resolved."""
    keys_by_level = [["fy", *level] for level in config.PEER_LEVELS]
    status = {}
    pending = df[df["v"].notna()].copy()
    for level, keys in enumerate(keys_by_level):
        g = pending.dropna(subset=keys).groupby(keys, dropna=True)["v"]
        stats = pd.DataFrame({"n": g.transform("size"), "m": g.transform("median")}).join(pending[["v"]], how="left")
        ok = stats[stats["n"] >= config.MIN_GROUP_SIZE]
        for idx, r in ok.iterrows():
            v, m = r["v"], r["m"]
            s = "overvalued" if v > m * (1 + config.THRESHOLD) else "undervalued" if v < m * (1 - config.THRESHOLD) else "fairly_valued"
            status[idx] = (s, level)
        pending = pending.drop(ok.index)
    return status


def test_cascade_matches_brute_force(spark, small_dir):
    long = pipeline.yearly_values(pipeline.binned(spark, small_dir))
    pdf = long.toPandas()
    want = brute_force(pdf)
    got = peers.classify_peers(long, prefix=("fy",)).toPandas()
    merged = pdf.reset_index().merge(got, on=["bbl", "seq", "fy"], suffixes=("", "_got"))
    assert len(merged) == len(pdf)
    for _, r in merged.iterrows():
        exp = want.get(r["index"], ("unknown", None))
        lv = None if pd.isna(r["peer_level"]) else int(r["peer_level"])
        assert (r["status"], lv) == exp


def test_coverage_identities(spark, small_dir):
    res = pipeline.peer_results(spark, small_dir)
    cov = peers.level_coverage(res).collect()
    with_value = {r["fy"]: r["n"] for r in res.where(F.col("v").isNotNull()).groupBy("fy").agg(F.count("*").alias("n")).collect()}
    unknown = {r["fy"]: r["n"] for r in res.where(F.col("v").isNotNull() & (F.col("status") == "unknown")).groupBy("fy").agg(F.count("*").alias("n")).collect()}
    for r in cov:
        if r["peer_level"] == 0:
            assert r["resolved"] + r["remaining"] == with_value[r["fy"]]
        if r["peer_level"] == 4:
            assert r["remaining"] == unknown.get(r["fy"], 0)


def test_hot_group_with_ties_matches_brute_force(spark):
    import random

    rnd = random.Random(11)
    # Made-up lots: one peer group holds a third of the rows, most of them at the same value per square foot.
    rows = [(i, 2026, 1, "A1", "1", "1920", "xs", "q1", 100.0 if i % 3 else float(rnd.choice([80, 100, 120]))) for i in range(900)]
    for i in range(900, 2700):
        v = round(rnd.uniform(50, 150), 1) if rnd.random() > 0.05 else None
        rows.append((i, 2026, rnd.randint(1, 3), rnd.choice(["A1", "B2", "C3"]), rnd.choice(["1", "2"]),
                     rnd.choice(["1920", "1950", None]), rnd.choice(["xs", "sm"]), rnd.choice(["q1", "q2", "q3"]), v))
    df = spark.createDataFrame(rows, "id long, fy int, " + SCHEMA.removeprefix("id long, "))
    pdf = df.toPandas()
    want = brute_force(pdf)
    got = peers.classify_peers(df, prefix=("fy",)).select("id", "status", "peer_level").toPandas()
    merged = pdf.reset_index().merge(got, on="id")
    assert len(merged) == len(pdf)
    for _, r in merged.iterrows():
        lv = None if pd.isna(r["peer_level"]) else int(r["peer_level"])
        assert (r["status"], lv) == want.get(r["index"], ("unknown", None))


def test_number_of_written_tables_does_not_grow_with_the_levels(spark, monkeypatch):
    written = []
    for module in (peers, quantiles):
        monkeypatch.setattr(module, "fresh_dir", lambda spark, purpose: written.append(purpose) or stages.fresh_dir(spark, purpose))
    rows = rows_of(spark, [(i, 1, "A1", "1", "1920", "xs", "q1", float(i)) for i in range(12)])
    counts = []
    for levels in (config.PEER_LEVELS[-1:], config.PEER_LEVELS):
        written.clear()
        assert {r["peer_median"] for r in peers.classify_peers(rows, levels=levels).collect()} == {5.5}
        counts.append(len(written))
    assert counts[0] == counts[1]
