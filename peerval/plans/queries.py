"""Query entry points: each takes the session and the folder of input tables and returns a DataFrame.

These are the jobs a user runs. Each reads the raw tables (or the stage tables
the pipeline derived from them) and does its whole work on Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerval import config
from peerval.functions.expr import strip_ws
from peerval.operators import binning, comparables, forecast, label_studies, peers, quantiles, relabel, reports, revaluation
from peerval.plans import pipeline, stages
from peerval.sources import lot_index as lots
from peerval.sources import roll as roll_source

table = pipeline.table


# ── Roll ingest and its reports ────────────────────────────────────────────────


def roll_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean yearly roll: property records, lot key, parsed numbers, repeats removed, one table per year."""
    return pipeline.roll(spark, tables_dir)


def roll_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine list of roll lines the ingest does not keep, with the first rule each fails, written as a stage table."""
    lines, layout = table(spark, tables_dir, "roll_lines"), table(spark, tables_dir, "roll_layout")
    return stages.stage(spark, tables_dir, "roll_quarantine", lambda: roll_source.roll_rejects(lines, layout))


def roll_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per roll file: year, class file, width, line count, property records and whether its year is processed."""
    return roll_source.roll_inventory(table(spark, tables_dir, "roll_lines"), table(spark, tables_dir, "roll_layout"))


def roll_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per fiscal year and NULL counts per column and year of the clean roll (non-zero only)."""
    roll = pipeline.roll(spark, tables_dir)
    names = [n for n, _ in config.ROLL_COLUMNS]
    per_year = roll.groupBy("fiscal_year").agg(
        F.count(F.lit(1)).alias("row_count"), *[F.count_if(F.col(c).isNull()).alias(f"_nulls_{c}") for c in names]
    )
    stacked = per_year.select(
        "fiscal_year",
        "row_count",
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_nulls_{c}").alias("null_count")) for c in names])
        ),
    )
    return stacked.where(F.col("null_count") > 0).select("fiscal_year", "column_name", "null_count", "row_count")


def duplicate_lot_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lots with more than one clean roll record in a fiscal year."""
    roll = pipeline.roll(spark, tables_dir)
    return (
        roll.groupBy("fiscal_year", "bbl")
        .agg(F.count(F.lit(1)).alias("records"))
        .where(F.col("records") >= 2)
    )


# ── Panel, bins and labels ─────────────────────────────────────────────────────


def assessment_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every base-year roll record with six history years of assessed total, land and market value."""
    return pipeline.assessment_panel(spark, tables_dir).select(*pipeline.PANEL_COLUMNS)


def peer_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decade, residential-size quintile and FY2025 market-value ventile bins of each eligible record."""
    return pipeline.binned(spark, tables_dir).select(
        "bbl", "finacttot", "gross_sqft", "yrbuilt_bin", "resarea_bin", "mktval_bin"
    )


def bin_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantile edges of the two quantile bins with the eligible rows in each bin."""
    el = pipeline.eligible(pipeline.assessment_panel(spark, tables_dir))
    plan = binning.bin_plan(el)
    return binning.edge_table(binning.assign_bins(el, plan), plan)


def peer_labels_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    """FY2026 label of each eligible record against the median of its finest peer group of ten or more."""
    res = pipeline.peer_results(spark, tables_dir).where(F.col("fy") == config.BASE_YEAR)
    base = pipeline.binned(spark, tables_dir).select("bbl", "seq", "finacttot", "gross_sqft")
    return res.join(base, ["bbl", "seq"]).select(
        "bbl",
        "boro",
        "bldg_class",
        "fintaxclass",
        "finacttot",
        "gross_sqft",
        F.col("v").alias("value_per_sqft"),
        F.col("status").alias("target_2026"),
        F.col("peer_level").cast("int").alias("peer_level"),
        F.col("peer_size").cast("bigint").alias("peer_size"),
        "peer_median",
    )


def label_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of each eligible record in each history year 2020-2025, by the same peer rule."""
    res = pipeline.peer_results(spark, tables_dir).where(F.col("fy").isin(list(config.HISTORY_YEARS)))
    return res.select("bbl", F.col("fy").cast("int").alias("fy"), "status", F.col("peer_level").cast("int"))


def fallback_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year and peer level: records resolved there and records with a value still unresolved after it."""
    return peers.level_coverage(pipeline.peer_results(spark, tables_dir))


def label_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and shares of each status per year over the eligible records, unknown included."""
    return peers.status_distribution(pipeline.peer_results(spark, tables_dir))


def peer_group_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cascade level: number of resolving FY2026 peer groups and their smallest, median and largest size."""
    res = pipeline.peer_results(spark, tables_dir).where(
        (F.col("fy") == config.BASE_YEAR) & F.col("peer_level").isNotNull()
    )
    levels = peers.usable_levels(res.columns)
    # A group is identified by its level and that level's keys; coarser keys are masked out.
    group_key = F.struct(
        *[
            F.when(F.array_contains(F.array(*[F.lit(lv) for lv, ks in enumerate(levels) if k in ks]), F.col("peer_level")), F.col(k)).alias(k)
            for k in pipeline.BIN_KEYS
            if k in res.columns
        ]
    )
    groups = res.groupBy("peer_level", group_key.alias("g")).agg(F.first("peer_size").alias("size"), F.count(F.lit(1)).alias("n"))
    medians = quantiles.group_medians(groups.select("peer_level", F.col("size").cast("double").alias("size")), ["peer_level"], "size", "median_size")
    return groups.groupBy("peer_level").agg(
        F.count(F.lit(1)).alias("groups"),
        F.min("size").cast("bigint").alias("min_size"),
        F.max("size").cast("bigint").alias("max_size"),
        F.sum("n").cast("bigint").alias("rows"),
    ).join(medians, "peer_level", "left").select(
        F.col("peer_level").cast("int"), "groups", "min_size", "median_size", "max_size", "rows"
    )


# ── Reports over the labelled panel ────────────────────────────────────────────


def status_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each record has stayed over-, under- or fairly valued without a break, and which spells still last."""
    return label_studies.status_spells(pipeline.peer_results(spark, tables_dir))


def label_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """FY2026 label counts for sixteen pairs of valuation threshold and least peer group size."""
    return label_studies.label_sensitivity(pipeline.yearly_values(pipeline.binned(spark, tables_dir), (config.BASE_YEAR,)).drop("fy"))


def label_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose FY2026 label, peer level, group size or median changes when the lots looked up are corrected."""
    changed = relabel.label_changes(pipeline.refreshed_labels(spark, tables_dir))
    corrected = pipeline.corrections(spark, tables_dir).select("bbl", "seq", F.lit(True).alias("corrected"))
    return changed.join(corrected, ["bbl", "seq"], "left").select(
        "bbl",
        F.coalesce("corrected", F.lit(False)).alias("corrected"),
        "old_status",
        F.col("status").alias("new_status"),
        F.col("old_peer_level").alias("old_level"),
        F.col("peer_level").alias("new_level"),
        F.col("old_peer_median").alias("old_median"),
        F.col("peer_median").alias("new_median"),
    )


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each model feature has moved between the year the models learned from and the next."""
    return forecast.feature_drift(pipeline.training_matrix(spark, tables_dir), pipeline.forecast_matrix(spark, tables_dir))


def label_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and percentage of records per FY2026 label, unknown included in the denominator."""
    return reports.label_totals(pipeline.labelled_panel(spark, tables_dir))


def borough_label_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Borough by FY2026 label counts, unknown left out, zero-filled."""
    return reports.borough_label_crosstab(pipeline.labelled_panel(spark, tables_dir), table(spark, tables_dir, "boroughs"))


def top_building_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifteen most frequent building classes crossed with the FY2026 label."""
    return reports.top_building_classes(pipeline.labelled_panel(spark, tables_dir))


def value_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per borough histogram of FY2026 assessed value per square foot, 60 bins from 0 to 500, as shares."""
    return reports.value_histogram(pipeline.labelled_panel(spark, tables_dir), table(spark, tables_dir, "boroughs"))


def borough_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per borough totals and percentages of over-, fairly and undervalued records for FY2026, written as a stage table."""
    boroughs = table(spark, tables_dir, "boroughs")
    return stages.stage(spark, tables_dir, "borough_summary", lambda: reports.borough_summary(pipeline.labelled_panel(spark, tables_dir), boroughs))


def value_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assessed total per fiscal year 2020-2026 of each labelled record, leaving out missing and zero values."""
    return reports.value_history(pipeline.labelled_panel(spark, tables_dir))


def status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One status per labelled record and history year, unknown where no flag is set."""
    return reports.status_history(pipeline.labelled_panel(spark, tables_dir))


def peer_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's FY2026 value per square foot against its borough and building-class peers."""
    return reports.peer_comparison(pipeline.labelled_panel(spark, tables_dir))


def label_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per borough, counts of records for each pair of FY2025 status and FY2026 label."""
    return reports.label_transitions(pipeline.labelled_panel(spark, tables_dir), table(spark, tables_dir, "boroughs"))


def zip_label_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ZIP code, labelled records and their over-, under- and fairly valued shares."""
    return reports.zip_label_shares(pipeline.labelled_panel(spark, tables_dir))


def stage_root(spark: SparkSession, tables_dir: str) -> str:
    """The folder holding the stage tables derived from ``tables_dir``."""
    return stages.stage_dir(spark, tables_dir, "")


# ── Sales ──────────────────────────────────────────────────────────────────────


def sales_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean sales: header detection, name alignment, market-price filter, parsed values, lot key, repeats removed."""
    return pipeline.sales(spark, tables_dir)


def workbook_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sales file: is it a book, its header row, its data rows and the wanted columns its header lacks."""
    from peerval.sources import sales as sales_source

    return sales_source.workbook_inventory(table(spark, tables_dir, "sale_rows"))


def sales_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which sales books could be read and what each gave, and which wanted columns no book has (stage).

    Fails, like the load itself, when no book is readable.
    """
    from peerval.sources import sales as sales_source

    clean = pipeline.sales(spark, tables_dir)
    return stages.stage(spark, tables_dir, "sales_load_report", lambda: sales_source.load_report(workbook_inventory(spark, tables_dir), table(spark, tables_dir, "sale_rows"), clean))


def sales_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per sales year, lot-key length distribution and NULL counts per column of the clean sales."""
    s = pipeline.sales(spark, tables_dir)
    by_year = s.groupBy(F.col("sale_year").cast("string").alias("item")).agg(F.count(F.lit(1)).alias("value"))
    by_len = s.groupBy(F.length("bbl").cast("string").alias("item")).agg(F.count(F.lit(1)).alias("value"))
    nulls = s.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in s.columns]).select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("item"), F.col(c).alias("value")) for c in s.columns]))
    ).where(F.col("value") > 0)
    return (
        by_year.select(F.lit("rows_by_year").alias("measure"), "item", "value")
        .unionByName(by_len.select(F.lit("key_length").alias("measure"), "item", "value"))
        .unionByName(nulls.select(F.lit("nulls").alias("measure"), "item", F.col("value").cast("bigint")))
    )


def sale_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lot: count, maximum, median and most recent price and year of qualifying sales."""
    return pipeline.sale_aggregates(spark, tables_dir).drop("sale_price_trend")


def sale_price_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lot least-squares slope of qualifying sale price on sales year."""
    return pipeline.sale_aggregates(spark, tables_dir).select("bbl", "sale_price_trend")


def lot_sale_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve sales features of each known labelled record, zero-filled without qualifying sales."""
    from peerval.operators import sales_stats

    out = sales_stats.sale_features(pipeline.known(spark, tables_dir), pipeline.sale_aggregates(spark, tables_dir))
    return out.select(
        "bbl", "has_recent_sale", "n_sales", "max_sale_price", "median_sale_price", "last_sale_price",
        "last_sale_year", "sale_price_trend", "log_last_sale_price", "years_since_sale", "sale_price_per_sqft",
        "sale_to_assess_ratio", "log_sale_to_assess",
    )


def sale_join_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of known labelled records with a qualifying sale, with a warning below thirty percent."""
    from peerval.operators import sales_stats

    return sales_stats.join_coverage(lot_sale_features(spark, tables_dir))


def sale_to_assessment_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median sale price to base-year market value per borough, building class and sales year."""
    from peerval.operators import sales_stats

    return sales_stats.sale_to_assessment_ratio(pipeline.sales(spark, tables_dir), pipeline.roll(spark, tables_dir))


def sale_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly exact median sale price per square foot per borough and building class, indexed to the first year."""
    from peerval.operators import sales_stats

    return sales_stats.sale_price_index(pipeline.sales(spark, tables_dir))


def assessment_equity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales ratio study per borough: median market-value-to-sale-price ratio, its dispersion and regressivity."""
    from peerval.operators import sales_stats

    return sales_stats.assessment_equity(pipeline.known(spark, tables_dir), pipeline.sale_aggregates(spark, tables_dir))


def approx_distinct_sold_lots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct lots sold per borough and sales year."""
    from peerval.operators import sales_stats

    return sales_stats.approx_distinct_sold_lots(pipeline.sales(spark, tables_dir))


def label_vs_sale_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per FY2026 label, median and mean ratio of last sale price to FY2025 assessed value, sold records only."""
    from peerval.operators import sales_stats

    f = sales_stats.sale_features(pipeline.known(spark, tables_dir), pipeline.sale_aggregates(spark, tables_dir))
    sold = f.where(F.col("has_recent_sale") == 1).select("target_2026", "sale_to_assess_ratio")
    medians = quantiles.group_medians(sold, ["target_2026"], "sale_to_assess_ratio", "median_sale_to_assess")
    per = sold.groupBy("target_2026").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("sale_to_assess_ratio").alias("mean_sale_to_assess")
    )
    return per.join(medians, per["target_2026"].eqNullSafe(medians["target_2026"]), "left").select(
        per["target_2026"], "rows", "median_sale_to_assess", "mean_sale_to_assess"
    )


# ── Features of the known records ─────────────────────────────────────────────


def _row_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    from peerval.operators import features

    return features.with_row_features(pipeline.known(spark, tables_dir))


def _select(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select("bbl", *cols)


def structure_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age, logged areas, area per unit, coverage, lot area and construction era of each known record."""
    from peerval.operators import features

    return _select(_row_features(spark, tables_dir), list(features.structure_columns()))


def snapshot_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """FY2025 assessed value per square foot, land share, market-to-assessed ratio, their logs and the age interaction."""
    return _select(
        _row_features(spark, tables_dir),
        ["assess_per_sqft", "log_assess_per_sqft", "land_to_total", "mkt_to_assess", "log_mkt_to_assess", "age_x_assess_per_sqft"],
    )


def log_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ln(1 + value) of assessed total, land and market value in each history year."""
    from peerval.operators import features

    return _select(_row_features(spark, tables_dir), list(features.log_history_columns()))


def yoy_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clipped year-over-year growth of assessed total, land and market value."""
    from peerval.operators import features

    return _select(_row_features(spark, tables_dir), list(features.yoy_columns()))


def assessment_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample standard deviation of each known record's five yearly assessed growth rates."""
    return _select(_row_features(spark, tables_dir), ["assess_volatility"])


def value_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """FY2020 to FY2025 growth of assessed and market value and their spread."""
    return _select(_row_features(spark, tables_dir), ["assess_trend", "mkt_trend", "mkt_vs_assess_trend_spread"])


def next_year_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Straight-line FY2026 projection of each measure, its ratio and residual to the last history year."""
    from peerval.operators import features

    return _select(_row_features(spark, tables_dir), list(features.projection_columns()))


def growth_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly gap between market-value and assessed-value growth."""
    from peerval.operators import features

    return _select(_row_features(spark, tables_dir), list(features.gap_columns()))


def cumulative_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative growth of assessed and market value since FY2020, per year."""
    from peerval.operators import features

    return _select(_row_features(spark, tables_dir), list(features.cumulative_columns()))


def growth_acceleration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change in assessed growth rate from one year to the next."""
    from peerval.operators import features

    return _select(_row_features(spark, tables_dir), list(features.acceleration_columns()))


def area_normalised_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assessed value per square foot and land share of assessed value in each history year."""
    from peerval.operators import features

    return _select(_row_features(spark, tables_dir), list(features.area_history_columns()))


def label_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Years each known record spent in each status and its dominant status code."""
    from peerval.operators import features

    return _select(_row_features(spark, tables_dir), list(features.consistency_columns()))


def assessment_cap_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1 when the latest assessed growth lies in the four-to-seven percent cap band."""
    return _select(_row_features(spark, tables_dir), ["assess_at_cap"])


def category_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer codes of borough, building class, ZIP code and zoning by sorted position of their text."""
    from peerval.operators import features

    return features.category_dictionary(pipeline.known(spark, tables_dir))


def zip_benchmarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, median and spread of FY2025 assessed value per ZIP code and each record's ratio to its ZIP median."""
    from peerval.operators import features

    df = features.with_benchmarks(pipeline.known(spark, tables_dir), ("zip_code",))
    return df.select("bbl", "zip_code", "zip_mean_assess", "zip_median_assess", "zip_assess_std", "assess_vs_zip_median")


def bldg_class_benchmarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and median FY2025 assessed value per building class and each record's ratio to its class median."""
    from peerval.operators import features

    df = features.with_benchmarks(pipeline.known(spark, tables_dir), ("bldg_class",))
    return df.select(
        "bbl", "bldg_class", "bldg_class_mean_assess", "bldg_class_median_assess", "assess_vs_bldg_class_median"
    )


def assessment_cap_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per history year and tax class, the share of known records whose assessed growth is in the cap band."""
    df = _row_features(spark, tables_dir)
    years = config.HISTORY_YEARS[1:]
    long = df.select(
        "fintaxclass",
        F.inline(F.array(*[F.struct(F.lit(y).alias("fy"), F.col(f"assess_yoy_fy{y}").alias("g")) for y in years])),
    )
    agg = long.groupBy("fy", "fintaxclass").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("g").between(0.04, 0.07)).alias("at_cap")
    )
    return agg.select(F.col("fy").cast("int"), "fintaxclass", "rows", "at_cap", (F.col("at_cap") / F.col("rows")).alias("share"))


def borough_assessment_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median yearly growth of assessed and market value per borough over the known records."""
    df = reports.with_boro_name(_row_features(spark, tables_dir), table(spark, tables_dir, "boroughs"))
    years = config.HISTORY_YEARS[1:]
    long = df.select(
        "boro_name",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(y).alias("fy"), F.col(f"assess_yoy_fy{y}").alias("a"), F.col(f"mkt_yoy_fy{y}").alias("m"))
                    for y in years
                ]
            )
        ),
    )
    keys = ["boro_name", "fy"]
    per = long.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    for c, name in (("a", "median_assess_yoy"), ("m", "median_mkt_yoy")):
        med = quantiles.group_medians(long, keys, c, name)
        per = per.join(med, [per[k].eqNullSafe(med[k]) for k in keys], "left").select(per["*"], med[name])
    return per.select("boro_name", F.col("fy").cast("int"), "rows", "median_assess_yoy", "median_mkt_yoy")


def feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """bbl, FY2026 label and the 138 model features of every known record."""
    return pipeline.feature_table(spark, tables_dir).drop("row_id")


# ── Splits, samples, folds and weights ─────────────────────────────────────────


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """80/20 train/test split of the known records with exact per-label quotas (seed 42)."""
    return pipeline.model_table(spark, tables_dir).select("bbl", "target_2026", "split")


def training_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each known record's 138 features as an array (NULL as 0), its label and its split."""
    return pipeline.training_matrix(spark, tables_dir).drop("row_id")


def _train(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pipeline.model_table(spark, tables_dir).where(F.col("split") == "train")


def stratified_sample(spark: SparkSession, tables_dir: str, n: int = 100000) -> DataFrame:
    """Label-stratified sample of n training records (seed 42), as the linear model job draws."""
    from peerval.operators import sampling

    return sampling.stratified_sample(_train(spark, tables_dir), n).select("bbl", "target_2026")


def uniform_sample(spark: SparkSession, tables_dir: str, n: int = 20000) -> DataFrame:
    """Simple random sample of n known records (seed 42)."""
    from peerval.operators import sampling

    return sampling.uniform_sample(pipeline.model_table(spark, tables_dir), n).select("bbl", "target_2026")


def fold_assignment(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Training records assigned to k label-stratified folds (seed 42)."""
    from peerval.operators import sampling

    return sampling.assign_folds(_train(spark, tables_dir), k).select("bbl", "target_2026", "fold")


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balanced class weights of the training records."""
    from peerval.operators import sampling

    return sampling.balanced_weights(_train(spark, tables_dir))


def majority_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of the most frequent label among the training records."""
    from peerval.operators import sampling

    return sampling.majority_baseline(_train(spark, tables_dir))


# ── Metrics and diagnostics ────────────────────────────────────────────────────


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, macro and weighted F1 of the year-status stand-in models against the FY2026 labels."""
    from peerval.operators import metrics

    return metrics.classification_metrics(pipeline.stand_in_predictions(spark, tables_dir))


def class_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-label precision, recall, F1 and support of the stand-in models."""
    from peerval.operators import metrics

    return metrics.class_report(pipeline.stand_in_predictions(spark, tables_dir))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero-filled 3x3 confusion counts of the stand-in models."""
    from peerval.operators import metrics

    return metrics.confusion_matrix(pipeline.stand_in_predictions(spark, tables_dir))


def model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stand-in models ranked by macro F1, flagged when more than three points below the best."""
    from peerval.operators import metrics

    return metrics.model_comparison(metrics.classification_metrics(pipeline.stand_in_predictions(spark, tables_dir)))


def confidence_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confidence profile of add-one smoothed status-count probabilities of each known record."""
    from peerval.operators import metrics

    lc = label_consistency(spark, tables_dir)
    o, u, f = F.col("consistent_overvalued"), F.col("consistent_undervalued"), F.col("consistent_fair")
    n = o + u + f + 3
    po, pu, pf = (o + 1) / n, (u + 1) / n, (f + 1) / n
    conf = F.greatest(po, pu, pf)
    pred = F.when(po == conf, "overvalued").when(pu == conf, "undervalued").otherwise("fairly_valued")
    return metrics.confidence_profile(lc.select(conf.alias("confidence"), pred.alias("prediction")))


def label_sanity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per label: value per square foot and market-to-assessed ratio, with a pass flag."""
    from peerval.operators import metrics

    return metrics.label_sanity(pipeline.known(spark, tables_dir))


def collinear_features(spark: SparkSession, tables_dir: str, threshold: float = 0.97) -> DataFrame:
    """Feature pairs whose absolute Pearson correlation over all known records exceeds the threshold."""
    from peerval.models import matrix

    return matrix.collinear_pairs(pipeline.training_matrix(spark, tables_dir), threshold)


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-feature mean, population deviation and scale fitted on the training records."""
    from peerval.models import matrix

    return matrix.standardizer(pipeline.training_matrix(spark, tables_dir).where(F.col("split") == "train"))


def pca_fit(spark: SparkSession, tables_dir: str, k: int = 60) -> DataFrame:
    """Explained variance share of the first k principal components of the standardised training features."""
    from peerval.models import matrix

    train = pipeline.training_matrix(spark, tables_dir).where(F.col("split") == "train")
    return matrix.pca_variance(train, k)


# ── Lookups, exemplars, approximate statistics and the dashboard ──────────────


def lot_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer typed lot lookups with the lot's attributes and FY2026 label, reporting keys that match nothing."""
    return reports.lot_lookup(
        table(spark, tables_dir, "lot_requests"), pipeline.labelled_panel(spark, tables_dir), table(spark, tables_dir, "boroughs")
    )


def look_up(spark: SparkSession, tables_dir: str, typed: list[str]) -> DataFrame:
    """Answer a few lookups at once, as a service does for its users: as ``lot_lookup``, but reading only those lots.

    ``request_id`` is the text's place in ``typed``.
    """
    requests = spark.createDataFrame(list(enumerate(typed)), "request_id long, bbl_text string")
    keys = [r["key"] for r in requests.select(strip_ws("bbl_text").alias("key")).collect()]
    found = lots.read_lots(spark, pipeline.lot_index(spark, tables_dir), keys)
    return reports.lot_lookup(requests, found, table(spark, tables_dir, "boroughs"))


def exemplar_lots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One hundred labelled lots stratified by label and borough, with one quick pick per label."""
    return reports.exemplars(pipeline.labelled_panel(spark, tables_dir))


def approx_peer_medians(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median value per square foot per borough and building class (rank error about n / accuracy)."""
    base = peer_labels_base(spark, tables_dir).where(
        F.col("value_per_sqft").isNotNull() & F.col("boro").isNotNull() & F.col("bldg_class").isNotNull()
    )
    return base.groupBy("boro", "bldg_class").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("value_per_sqft", 0.5, accuracy).alias("approx_median")
    )


def approx_market_bins(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """FY2025 market-value ventile bins from approximate inner edges and exact outer edges."""
    el = pipeline.eligible(pipeline.assessment_panel(spark, tables_dir))
    plan = binning.bin_plan(el.select("finmkttot_fy2025"), approx_accuracy=accuracy)
    p = plan["mktval_bin"]
    return el.select("bbl", p["x"].alias("x"), binning.bin_label(p["x"], p["edges"], p["labels"]).alias("mktval_bin"))


def dashboard_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every dashboard report from the labelled table into one folder; return (report, rows, path)."""
    out = stages.fresh_dir(spark, "dashboard")
    parts = {
        "label_totals": label_totals,
        "borough_label_crosstab": borough_label_crosstab,
        "top_building_classes": top_building_classes,
        "value_histogram": value_histogram,
        "borough_summary": borough_summary,
    }
    rows = []
    for name, fn in parts.items():
        path = f"{out}/{name}"
        fn(spark, tables_dir).coalesce(1).write.parquet(path)
        rows.append((name, path))
    listing = spark.createDataFrame(rows, "report string, path string")
    counts = None
    for name, path in rows:
        c = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return listing.join(counts, "report").select("report", "rows", "path")


def lot_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per typed lot key: attributes, label, assessment history, peer comparison and yearly status history."""
    look = lot_lookup(spark, tables_dir)
    labelled = pipeline.labelled_panel(spark, tables_dir)
    keys = table(spark, tables_dir, "lot_requests").select(strip_ws("bbl_text").alias("bbl")).distinct()
    asked = labelled.join(keys, "bbl", "left_semi")
    hist = reports.value_history(asked).groupBy("bbl").agg(
        F.array_sort(F.collect_set(F.struct("fy", "value"))).alias("assessment_history")
    )
    status = reports.status_history(asked).groupBy("bbl").agg(
        F.array_sort(F.collect_set(F.struct("fy", "status"))).alias("status_history")
    )
    # Peers are all lots; only the comparison is limited to those asked for.
    peers_ = reports.peer_comparison(labelled).join(keys, "bbl", "left_semi").groupBy("bbl").agg(
        F.array_sort(F.collect_list(F.struct("value_per_sqft", "peer_size", "peer_median", "peer_p25", "peer_p75", "pct_vs_median",
                         "band_low", "band_high", "spread"))).alias("peer_comparisons")
    )
    return look.join(hist, "bbl", "left").join(status, "bbl", "left").join(peers_, "bbl", "left")


def comparable_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each lot looked up, the five sales of its borough and building class nearest in floor area."""
    asked = table(spark, tables_dir, "lot_requests").select(strip_ws("bbl_text").alias("bbl")).distinct()
    subjects = pipeline.labelled_panel(spark, tables_dir).join(asked, "bbl", "left_semi")
    return comparables.comparable_sales(subjects, comparables.market_sales(pipeline.sales(spark, tables_dir)))


def roll_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value of each year's roll that came from new, retired, altered and revalued lots, per borough."""
    return revaluation.roll_reconciliation(pipeline.roll(spark, tables_dir))


def revaluation_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assessed value above and below the peer median, and the total after a peer-neutral revaluation."""
    return revaluation.revaluation_impact(peer_labels_base(spark, tables_dir), table(spark, tables_dir, "boroughs"))


# ── Streaming jobs ─────────────────────────────────────────────────────────────


def _stream_root(spark: SparkSession, tables_dir: str, name: str) -> str:
    if stages.reuse_enabled(spark):
        return stages.stage_dir(spark, tables_dir, name)
    return stages.fresh_dir(spark, name)


def roll_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest roll lines arriving as a stream into the clean yearly roll (same final rows as the batch ingest)."""
    from peerval.streaming import jobs as streams

    root = _stream_root(spark, tables_dir, "roll_stream")
    lines = streams.table_stream(spark, tables_dir, "roll_lines")
    return streams.roll_stream_ingest(spark, lines, table(spark, tables_dir, "roll_layout"), root)


def sale_stream_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-lot sale aggregates maintained while workbook rows arrive as a stream."""
    from peerval.streaming import jobs as streams

    root = _stream_root(spark, tables_dir, "sale_stream")
    return streams.sale_stream_aggregates(spark, streams.table_stream(spark, tables_dir, "sale_rows"), root)


def lot_lookup_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lot lookups arriving as a stream, answered against the labelled table and appended to an output table."""
    from peerval.streaming import jobs as streams

    root = _stream_root(spark, tables_dir, "lookup_stream")
    requests = streams.table_stream(spark, tables_dir, "lot_requests")
    return streams.lot_lookup_stream(
        spark, requests, pipeline.labelled_panel(spark, tables_dir), table(spark, tables_dir, "boroughs"), root
    )


def lookup_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily usage of the lot lookup, kept up to date while requests arrive as a stream."""
    from peerval.streaming import jobs as streams

    root = _stream_root(spark, tables_dir, "lookup_activity")
    requests = streams.table_stream(spark, tables_dir, "lot_requests")
    return streams.lookup_activity(spark, requests, pipeline.labelled_panel(spark, tables_dir), root)


def diagnostics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six checks with a verdict each: tree importances, model gap, collinearity, confidence, label sanity, sales coverage."""
    from peerval.plans import model_jobs

    audit, comparison = model_jobs.side_by_side(
        spark,
        tables_dir,
        lambda *of: model_jobs.forest_importance_audit(*of).first(),
        lambda *of: model_jobs.linear_comparison(*of).collect(),
    )
    collinear = collinear_features(spark, tables_dir).count()
    scored = model_jobs.model_scoring(spark, tables_dir)
    borderline = scored.agg(F.avg(F.when(F.col("confidence") < 0.5, 1.0).otherwise(0.0)).alias("b")).first()["b"] or 0.0
    sanity = label_sanity(spark, tables_dir).first()
    coverage = sale_join_coverage(spark, tables_dir).first()
    flagged = [r["model"] for r in comparison if r["flagged"]]
    rows = [
        ("importance", f"{audit['zero_features']} unused, {audit['low_features']} weak, top-10 share {audit['top10_share']:.3f}, "
         f"sales share {audit['sales_share']:.3f}", audit["zero_features"] == 0),
        ("model_gap", "models more than 3 points below the best: " + (", ".join(flagged) or "none"), not flagged),
        ("collinearity", f"{collinear} feature pairs above 0.97", collinear == 0),
        ("confidence", f"borderline share (confidence < 0.5): {100 * borderline:.1f}%", borderline < 0.2),
        ("label_sanity", "overvalued mean value per square foot above undervalued" if sanity and sanity["passes"]
         else "overvalued mean value per square foot not above undervalued", bool(sanity and sanity["passes"])),
        ("sales_coverage", f"{coverage['pct_matched']:.1f}% of known records have a qualifying sale", not coverage["warning"]),
    ]
    return spark.createDataFrame(rows, "check string, detail string, passed boolean")
