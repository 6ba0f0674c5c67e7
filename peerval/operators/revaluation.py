"""Where assessed value comes from and where a revaluation would move it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerval import config
from peerval.operators.reports import with_boro_name


def roll_reconciliation(roll: DataFrame) -> DataFrame:
    """Each fiscal year's roll against the latest earlier one: lots and value by kind of change, per borough.

    A lot is ``new``, ``retired``, ``altered`` (its floor area differs) or
    ``revalued``. Its records of a year count together. One aggregation puts all
    years of a lot side by side, so the comparison itself moves no data.
    """
    years = sorted(r[0] for r in roll.select("fiscal_year").distinct().collect())
    value, area = F.coalesce("finacttot", F.lit(0.0)), F.coalesce("gross_sqft", F.lit(0.0))
    sums = []
    for i, year in enumerate(years):
        there = F.col("fiscal_year") == year
        sums += [F.sum(F.when(there, value)).alias(f"value_{i}"), F.max(F.when(there, area)).alias(f"area_{i}")]
    if len(years) < 2:
        return roll.sparkSession.createDataFrame([], "fiscal_year string, boro long, change string, lots long, value_before double, value_after double")
    lots = roll.groupBy("boro", "bbl").agg(*sums)
    pairs = []
    for i, year in enumerate(years[1:], 1):
        before, after = F.col(f"value_{i - 1}"), F.col(f"value_{i}")
        change = (
            F.when(before.isNull() & after.isNull(), None).when(before.isNull(), "new").when(after.isNull(), "retired")
            .when(F.col(f"area_{i - 1}") != F.col(f"area_{i}"), "altered").otherwise("revalued")
        )
        pairs.append(F.struct(F.lit(year).alias("fiscal_year"), change.alias("change"), before.alias("before"), after.alias("after")))
    total = lambda name: F.coalesce(F.sum(name), F.lit(0.0))
    return lots.select("boro", F.inline(F.array(*pairs))).where("change is not null").groupBy("fiscal_year", "boro", "change").agg(
        F.count(F.lit(1)).alias("lots"), total("before").alias("value_before"), total("after").alias("value_after")
    )


def revaluation_impact(labelled: DataFrame, boroughs: DataFrame) -> DataFrame:
    """What moving over- and undervalued records to their peers' median would shift, per borough and tax class.

    ``labelled`` has each record's ``peer_median`` per square foot. ``excess`` is
    the value that overvalued records would lose, ``shortfall`` what undervalued
    ones would gain, and ``revalued_total`` the sum afterwards.
    """
    rows = with_boro_name(labelled.where(F.col("target_2026") != config.UNKNOWN), boroughs).withColumn("peer", F.col("peer_median") * F.col("gross_sqft"))
    total = lambda label, amount: F.sum(F.when(F.col("target_2026") == label, amount).otherwise(0.0))
    moved = F.when(F.col("target_2026") == "fairly_valued", F.col("finacttot")).otherwise(F.col("peer"))
    return rows.groupBy("boro_name", "fintaxclass").agg(
        F.count(F.lit(1)).alias("records"), F.sum("finacttot").cast("double").alias("assessed_total"),
        total("overvalued", F.col("finacttot") - F.col("peer")).alias("excess"), total("undervalued", F.col("peer") - F.col("finacttot")).alias("shortfall"),
        F.sum(moved).alias("revalued_total"),
    )
