"""Labels refreshed after changes equal those of labelling everything anew."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from peerval.operators import peers, relabel

SCHEMA = "bbl string, seq long, boro long, bldg_class string, fintaxclass string, yrbuilt_bin string, resarea_bin string, mktval_bin string, v double"
CHANGES = "bbl string, seq long, new_v double"


def outcome(df):
    return {(r["bbl"], r["seq"]): (r["v"], r["status"], r["peer_level"], r["peer_size"], r["peer_median"]) for r in df.collect()}


def random_rows(rng, n):
    """Records in groups around the least size of five, some without a key or a value."""
    def key(values, missing=0.05):
        return None if rng.random() < missing else rng.choice(values)

    return [
        (f"lot{i // 2}", i, rng.choice([1, 1, 1, 2]), key(["A1", "B2"]), key(["1", "2"]), key(["1920", "1990"]), key(["xs", "md"]),
         key(["q1", "q2"]), None if rng.random() < 0.1 else float(rng.randint(50, 150)))
        for i in range(n)
    ]


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_labelling_anew(spark, seed):
    rng = random.Random(seed)
    rows = random_rows(rng, 160)
    changes = [(r[0], r[1], None if rng.random() < 0.4 else float(rng.randint(50, 150))) for r in rng.sample(rows, 14)]
    changes.append(("elsewhere", 1, 5.0))
    new = {(b, s): v for b, s, v in changes}
    labels = peers.written(peers.classify_peers(spark.createDataFrame(rows, SCHEMA), min_size=5))
    renewed = relabel.relabelled(labels, spark.createDataFrame(changes, CHANGES), min_size=5)
    table = relabel.refreshed(labels, renewed)
    anew = [(*r[:-1], new.get((r[0], r[1]), r[-1])) for r in rows]
    expected = outcome(peers.classify_peers(spark.createDataFrame(anew, SCHEMA), min_size=5))
    assert outcome(table) == expected
    before = outcome(labels)
    changed = {k for k in expected if expected[k][1:] != before[k][1:]}
    assert {(r["bbl"], r["seq"]) for r in relabel.label_changes(table).collect()} == changed
    assert renewed.count() == renewed.select("bbl", "seq").distinct().count()


def test_only_touched_groups_are_measured(spark):
    rows = [(f"a{i}", 0, 1, "A1", "1", "1920", "xs", "q1", 100.0 + i) for i in range(12)]
    rows += [(f"b{i}", 0, 1, "A1", "1", "1990", "xs", "q1", 100.0 + i) for i in range(12)]
    labels = peers.written(peers.classify_peers(spark.createDataFrame(rows, SCHEMA)))
    renewed = relabel.relabelled(labels, spark.createDataFrame([("a3", 0, 500.0)], CHANGES))
    assert {r["bbl"] for r in renewed.collect()} == {f"a{i}" for i in range(12)}
    nothing = relabel.relabelled(labels, spark.createDataFrame([], CHANGES))
    assert nothing.count() == 0
    assert relabel.label_changes(relabel.refreshed(labels, nothing)).count() == 0
    assert relabel.relabelled(labels.where(F.lit(False)), spark.createDataFrame([("a3", 0, 1.0)], CHANGES)).count() == 0
