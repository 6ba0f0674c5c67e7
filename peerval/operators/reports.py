"""Report tables over the labelled panel: totals, crosstabs, histograms, summaries and lookups.

Each report is one aggregation over the whole labelled table. The borough
name lookup is a fixed five-row table, broadcast into the aggregation's
map side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerval import config
from peerval.functions.expr import strip_ws
from peerval.operators.quantiles import with_group_quantiles

LABEL_ORDER = ("overvalued", "fairly_valued", "undervalued")


def with_boro_name(df: DataFrame, boroughs: DataFrame) -> DataFrame:
    """Adds ``boro_name``; a code absent from the lookup, or NULL, is 'Unknown'.

    The lookup holds one row per borough code (a fixed, tiny table), so it is broadcast.
    """
    names = boroughs.select(F.col("boro_code").cast("bigint").alias("_code"), F.col("boro_name").alias("_name"))
    return df.join(F.broadcast(names), df["boro"] == names["_code"], "left").select(
        *[df[c] for c in df.columns], F.coalesce(F.col("_name"), F.lit("Unknown")).alias("boro_name")
    )


def count_label(label: str) -> Column:
    return F.count_if(F.col("target_2026") == label)


def label_totals(labelled: DataFrame) -> DataFrame:
    """Count and percent per FY2026 label; the denominator includes unknown."""
    counts = labelled.groupBy("target_2026").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(
        "target_2026", "rows", (F.lit(100.0) * F.col("rows") / F.sum("rows").over(Window.partitionBy())).alias("pct")
    )


def borough_label_crosstab(labelled: DataFrame, boroughs: DataFrame) -> DataFrame:
    """Borough by label counts, unknown left out, zero-filled."""
    rows = with_boro_name(labelled.where(F.col("target_2026") != config.UNKNOWN), boroughs)
    return rows.groupBy("boro_name").agg(*[count_label(lb).alias(lb) for lb in LABEL_ORDER])


def top_building_classes(labelled: DataFrame, k: int = 15) -> DataFrame:
    """The k most frequent building classes (ties by class) with label counts, unknown left out."""
    per_class = labelled.where(F.col("bldg_class").isNotNull()).groupBy("bldg_class").agg(
        F.count(F.lit(1)).alias("total"), *[count_label(lb).alias(lb) for lb in LABEL_ORDER]
    )
    w = Window.orderBy(F.col("total").desc(), F.col("bldg_class").asc())
    # The per-class table has one row per building class; ranking it is a small global sort.
    return (
        per_class.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("bldg_class", "rank", "total", *LABEL_ORDER)
    )


def value_histogram(labelled: DataFrame, boroughs: DataFrame, lo: float = 0.0, hi: float = 500.0, bins: int = 60) -> DataFrame:
    """Per borough histogram of coalesce(finacttot,0)/gross_sqft: equal bins, overflow in the edge bins."""
    width = (hi - lo) / bins
    rows = with_boro_name(labelled, boroughs)
    v = F.coalesce(F.col("finacttot"), F.lit(0.0)) / F.col("gross_sqft")
    b = F.floor((v - F.lit(lo)) / F.lit(width)) + 1
    b = F.when(b < 1, 1).when(b > bins, bins).otherwise(b).cast("int")
    counts = rows.groupBy("boro_name", b.alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
    names = rows.select("boro_name").distinct()
    grid = names.select("boro_name", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    full = grid.join(counts, ["boro_name", "bin"], "left").select(
        "boro_name", "bin", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )
    return full.select(
        "boro_name",
        "bin",
        ((F.col("bin") - 0.5) * F.lit(width) + F.lit(lo)).alias("bin_center"),
        "rows",
        (F.col("rows") / F.sum("rows").over(Window.partitionBy("boro_name"))).alias("share"),
    )


def borough_summary(labelled: DataFrame, boroughs: DataFrame) -> DataFrame:
    """Per borough: total (unknown included), three label counts and percentages to one decimal."""
    rows = with_boro_name(labelled, boroughs)
    agg = rows.groupBy("boro_name").agg(
        F.count(F.lit(1)).alias("total"), *[count_label(lb).alias(lb) for lb in LABEL_ORDER]
    )

    def pct(c):
        return F.round(F.lit(100.0) * F.col(c) / F.col("total"), 1)

    return agg.select(
        "boro_name",
        "total",
        "overvalued",
        "fairly_valued",
        "undervalued",
        pct("overvalued").alias("pct_over"),
        pct("fairly_valued").alias("pct_fair"),
        pct("undervalued").alias("pct_under"),
    )


def value_history(labelled: DataFrame, years=config.HISTORY_YEARS, base_year: int = config.BASE_YEAR) -> DataFrame:
    """(bbl, fy, value) of assessed total per year, leaving out NULL and 0."""
    entries = [F.struct(F.lit(y).alias("fy"), F.col(f"finacttot_fy{y}").alias("value")) for y in years]
    entries.append(F.struct(F.lit(base_year).alias("fy"), F.col("finacttot").alias("value")))
    return (
        labelled.select("bbl", F.inline(F.array(*entries)))
        .where(F.col("value").isNotNull() & (F.col("value") != 0))
        .select("bbl", F.col("fy").cast("int").alias("fy"), F.col("value").cast("double").alias("value"))
    )


def status_history(labelled: DataFrame, years=config.HISTORY_YEARS) -> DataFrame:
    """One status per record and history year from the flags; unknown when no flag is set."""

    def status(y):
        return (
            F.when(F.col(f"overvalued_{y}") == 1, "overvalued")
            .when(F.col(f"undervalued_{y}") == 1, "undervalued")
            .when(F.col(f"fairly_valued_{y}") == 1, "fairly_valued")
            .otherwise(config.UNKNOWN)
        )

    entries = [F.struct(F.lit(y).alias("fy"), status(y).alias("status")) for y in years]
    return labelled.select("bbl", F.inline(F.array(*entries))).select(
        "bbl", F.col("fy").cast("int").alias("fy"), "status"
    )


def peer_comparison(labelled: DataFrame, keys=("boro", "bldg_class")) -> DataFrame:
    """Each record's value per square foot against its borough and building-class peers."""
    peers = labelled.where((F.col("finacttot") > 0) & (F.col("gross_sqft") > 0)).withColumn(
        "v", F.col("finacttot") / F.col("gross_sqft")
    )
    keyed = peers
    for k in keys:
        keyed = keyed.where(F.col(k).isNotNull())
    # Each row gets its group's size and quartiles through the (group, partition) runs: no hot-key join.
    joined = with_group_quantiles(
        keyed.select("bbl", *keys, "v"), list(keys), "v", [0.25, 0.5, 0.75], ["peer_p25", "peer_median", "peer_p75"]
    ).withColumnRenamed("n", "peer_size").where(F.col("peer_median") > 0)
    spread = (F.col("peer_p75") - F.col("peer_p25")) / 1.35
    return joined.select(
        "bbl",
        F.col("v").alias("value_per_sqft"),
        "peer_size",
        "peer_median",
        "peer_p25",
        "peer_p75",
        ((F.col("v") / F.col("peer_median") - 1) * 100).alias("pct_vs_median"),
        (F.lit(0.85) * F.col("peer_median")).alias("band_low"),
        (F.lit(1.15) * F.col("peer_median")).alias("band_high"),
        F.when(spread > 1, spread).otherwise(F.lit(1.0)).alias("spread"),
    )


def label_transitions(labelled: DataFrame, boroughs: DataFrame, from_year: int = 2025) -> DataFrame:
    """Per borough, counts of (last year's status, this year's label) pairs."""
    y = from_year
    from_status = (
        F.when(F.col(f"overvalued_{y}") == 1, "overvalued")
        .when(F.col(f"undervalued_{y}") == 1, "undervalued")
        .when(F.col(f"fairly_valued_{y}") == 1, "fairly_valued")
        .otherwise(config.UNKNOWN)
    )
    rows = with_boro_name(labelled, boroughs)
    return rows.groupBy("boro_name", from_status.alias("from_status"), F.col("target_2026").alias("to_status")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def zip_label_shares(labelled: DataFrame) -> DataFrame:
    """Per trimmed ZIP code (NULL and '' together): rows and label shares of known rows."""
    z = strip_ws("zip_code")
    rows = labelled.where(F.col("target_2026") != config.UNKNOWN).withColumn(
        "zip", F.when(z != "", z)
    )
    agg = rows.groupBy("zip").agg(F.count(F.lit(1)).alias("rows"), *[count_label(lb).alias(lb) for lb in LABEL_ORDER])
    return agg.select(
        "zip",
        "rows",
        (F.col("overvalued") / F.col("rows")).alias("share_over"),
        (F.col("undervalued") / F.col("rows")).alias("share_under"),
        (F.col("fairly_valued") / F.col("rows")).alias("share_fair"),
    )


LOOKUP_COLUMNS = ("bbl", "boro_name", "bldg_class", "gross_sqft", "yrbuilt", "zip_code", "units", "num_bldgs", "bld_story", "target_2026")


def lot_lookup(requests: DataFrame, labelled: DataFrame, boroughs: DataFrame) -> DataFrame:
    """Answer each typed lot key: one row per matching labelled record, or one unmatched row.

    The typed text is stripped of surrounding Unicode white space and matched
    exactly. The join is a left join on the lot key; a key asked for very
    often is a skewed join key on the request side, which AQE's skew handling
    splits across tasks.
    """
    lots = with_boro_name(labelled, boroughs).select(
        F.col("bbl").alias("_key"),
        "bbl",
        "boro_name",
        "bldg_class",
        "gross_sqft",
        "yrbuilt",
        strip_ws("zip_code").alias("zip_code"),
        "units",
        "num_bldgs",
        "bld_story",
        "target_2026",
    )
    req = requests.select("request_id", strip_ws("bbl_text").alias("lookup_key"))
    j = req.join(lots, req["lookup_key"] == lots["_key"], "left")
    return j.select(
        "request_id", "lookup_key", F.col("_key").isNotNull().alias("matched"), *[F.col(c) for c in LOOKUP_COLUMNS]
    )


def exemplars(labelled: DataFrame, n: int = 100, seed: int = config.SEED) -> DataFrame:
    """A reproducible set of n known lots stratified by (label, borough), with one quick pick per label."""
    from peerval.operators import sampling

    rows = labelled.where(F.col("target_2026") != config.UNKNOWN).withColumn(
        "_stratum", F.concat_ws("|", F.col("target_2026"), F.coalesce(F.col("boro").cast("string"), F.lit("")))
    )
    counts = sampling.class_counts(rows, "_stratum")
    if sum(counts.values()) <= n:
        picked = sampling.ranked(rows, ["_stratum"], seed)
    else:
        quotas = sampling.sample_quotas(counts, n)
        q = F.create_map(*[x for c, k in quotas.items() for x in (F.lit(c), F.lit(k))])
        picked = sampling.ranked(rows, ["_stratum"], seed).where(F.col("_rank") <= q[F.col("_stratum")])
    # The picked set has at most n rows; the quick pick is its smallest hash per label.
    w = Window.partitionBy("target_2026").orderBy("_h", "bbl")
    return picked.select(
        "bbl", "target_2026", "boro", (F.row_number().over(w) == 1).alias("quick_pick")
    )
