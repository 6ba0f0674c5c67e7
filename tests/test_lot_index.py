"""A few lots are found in the stored table without reading most of it."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from peerval.sources import lot_index


def rows_read(df):
    """The rows that the scan of ``df`` hands on before they are filtered."""
    plan = df._jdf.queryExecution().executedPlan()
    df._jdf.queryExecution().toRdd().count()
    leaves = plan.collectLeaves()
    return sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size()))


def test_few_keys_read_few_rows(spark, scratch):
    lots = spark.range(0, 200_000, 2, 4).select(F.format_string("1%09d", "id").alias("bbl"), F.sha2(F.col("id").cast("string"), 256).alias("owner"))
    lots = lots.unionByName(lots.where("bbl = '1000000010'")).unionByName(spark.createDataFrame([(None, "x")], "bbl string, owner string"))
    lot_index.write_index(lots, f"{scratch}/lots", row_group_bytes=256 << 10)
    found = lot_index.read_lots(spark, f"{scratch}/lots", ["1000000010", "1000150000", "1000150000", None, "nothing"])
    assert sorted(r["bbl"] for r in found.collect()) == ["1000000010", "1000000010", "1000150000"]
    assert rows_read(found) < 40_000
    # An unknown key inside the range of a row group: its Bloom filter tells.
    assert rows_read(lot_index.read_lots(spark, f"{scratch}/lots", ["1000000011"])) < 10_000
    assert lot_index.read_lots(spark, f"{scratch}/lots", []).isEmpty()
    with pytest.raises(ValueError):
        lot_index.read_lots(spark, f"{scratch}/lots", [str(i) for i in range(lot_index.MOST_KEYS + 1)])
