"""What labels do over the years, and how far they depend on the rule's parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerval import config
from peerval.functions.expr import label_of
from peerval.operators.peers import classify_peers

STATUSES = ("overvalued", "fairly_valued", "undervalued", config.UNKNOWN)


def status_spells(results: DataFrame, last_fy: int = config.BASE_YEAR) -> DataFrame:
    """Longest runs of consecutive years in which a record keeps one known status.

    ``results`` has one row per record (bbl, seq) and ``fy``. Years without a
    known status belong to no spell and end the one before.
    """
    known = results.where(F.col("status") != config.UNKNOWN).select("bbl", "seq", "status", F.col("fy").cast("int").alias("fy"))
    # Within one status, year minus position stays the same exactly as long as no year is left out.
    position = F.row_number().over(Window.partitionBy("bbl", "seq", "status").orderBy("fy"))
    spells = known.withColumn("run", F.col("fy") - position).groupBy("bbl", "seq", "status", "run")
    found = spells.agg(F.min("fy").alias("first_fy"), F.max("fy").alias("last_fy"))
    return found.select(
        "bbl",
        "status",
        "first_fy",
        "last_fy",
        (F.col("last_fy") - F.col("first_fy") + 1).alias("years"),
        (F.col("last_fy") == last_fy).alias("ongoing"),
    )


def label_sensitivity(
    rows: DataFrame,
    thresholds: tuple[int, ...] = (10, 15, 20, 25),
    min_groups: tuple[int, ...] = (5, 10, 20, 30),
    standard: tuple[int, int] = (15, 10),
) -> DataFrame:
    """Label counts for each pair of threshold (in percent) and least group size, and records labelled unlike at ``standard``.

    ``rows`` are records of one year (bbl, seq, peer keys, v). One cascade
    serves all group sizes, as a leading key; medians do not depend on the
    threshold. Always one row per pair, with zeros for an empty table.
    """
    copies = rows.withColumn("min_group", F.explode(F.array(*[F.lit(g) for g in min_groups])))
    labelled = classify_peers(copies, prefix=("min_group",), min_size=F.col("min_group"))
    per_record = labelled.groupBy("bbl", "seq").agg(
        F.first("v").alias("v"), *[F.max(F.when(F.col("min_group") == g, F.col("peer_median"))).alias(f"m{g}") for g in min_groups]
    )

    def label(pct: int, group: int):
        median = F.col(f"m{group}")
        return F.when(median.isNull(), config.UNKNOWN).otherwise(label_of(F.col("v"), median, pct / 100))

    pairs = [(t, g) for t in thresholds for g in min_groups]
    wide = per_record.select(label(*standard).alias("standard"), *[label(t, g).alias(f"l{t}_{g}") for t, g in pairs])
    counts = wide.agg(
        *[
            F.struct(
                F.lit(t).alias("threshold_pct"),
                F.lit(g).alias("min_group"),
                *[F.count_if(F.col(f"l{t}_{g}") == s).alias(s) for s in STATUSES],
                F.count_if(F.col(f"l{t}_{g}") != F.col("standard")).alias("relabelled"),
            ).alias(f"c{t}_{g}")
            for t, g in pairs
        ]
    )
    return counts.select(F.inline(F.array(*[F.col(f"c{t}_{g}") for t, g in pairs])))
