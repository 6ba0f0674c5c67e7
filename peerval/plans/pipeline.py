"""The valuation pipeline as stage tables.

raw roll lines -> clean roll (one table per fiscal year) -> wide panel ->
eligible rows with peer bins -> peer labels for every year -> labelled panel.

Each function takes the session and the folder holding the input tables and
returns a DataFrame read from the stage it wrote (or found already written,
see ``stages``). All of them are whole-table Spark jobs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerval import config
from peerval.functions.expr import strip_ws
from peerval.operators import binning, panel, peers
from peerval.plans import stages
from peerval.sources import lot_index as lots
from peerval.sources import roll as roll_source

PANEL_HISTORY = [panel.history_column(m, y) for y in config.HISTORY_YEARS for m in config.MEASURES]
ROLL_NAMES = [n for n, _ in config.ROLL_COLUMNS]
PANEL_COLUMNS = ROLL_NAMES + PANEL_HISTORY
FLAG_COLUMNS = [f"{s}_{y}" for y in config.HISTORY_YEARS for s in ("overvalued", "undervalued", "fairly_valued")]
LABELLED_COLUMNS = PANEL_COLUMNS + FLAG_COLUMNS + ["target_2026"]
BIN_KEYS = ("boro", "bldg_class", "fintaxclass", "yrbuilt_bin", "resarea_bin", "mktval_bin")


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def roll(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean yearly roll, ingested once into the stage folder (one table per fiscal year)."""
    if stages.reuse_enabled(spark):
        root = stages.stage_dir(spark, tables_dir, "roll")
    else:
        root = stages.fresh_dir(spark, "roll")
    return roll_source.ingest_roll(table(spark, tables_dir, "roll_lines"), table(spark, tables_dir, "roll_layout"), root)


def assessment_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every FY2026 roll row with six history years of the three measures."""
    return stages.stage(spark, tables_dir, "panel", lambda: panel.build_panel(roll(spark, tables_dir)))


def eligible(panel_df: DataFrame) -> DataFrame:
    """Rows that can be labelled: gross_sqft > 0."""
    return panel_df.where(F.col("gross_sqft") > 0)


def with_row_seq(df: DataFrame) -> DataFrame:
    """Adds ``seq``, a hash of the row's raw columns that tells the rows of one lot apart.

    The base year can hold several records of a lot, all distinct; (bbl, seq)
    names each one, independent of input order and partitioning and without a
    shuffle. JSON names the columns, so a NULL counts by its place.
    """
    return df.withColumn("seq", F.xxhash64(F.to_json(F.struct(*PANEL_COLUMNS))))


def binned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible panel rows with ``seq`` and the three peer bins (stage)."""

    def build():
        el = eligible(assessment_panel(spark, tables_dir))
        plan = binning.bin_plan(el)
        return with_row_seq(binning.assign_bins(el, plan))

    return stages.stage(spark, tables_dir, "binned", build)


def yearly_values(rows: DataFrame, years=(*config.HISTORY_YEARS, config.BASE_YEAR)) -> DataFrame:
    """Long form: one row per record and year with v = value / gross_sqft where value > 0."""

    def value_col(y):
        return "finacttot" if y == config.BASE_YEAR else panel.history_column("finacttot", y)

    keys = [k for k in BIN_KEYS if k in rows.columns]
    entries = []
    for y in years:
        c = value_col(y)
        if c not in rows.columns:
            continue
        v = F.when(F.col(c) > 0, F.col(c) / F.col("gross_sqft"))
        entries.append(F.struct(F.lit(y).alias("fy"), v.cast("double").alias("v")))
    return rows.select("bbl", "seq", *keys, F.inline(F.array(*entries)))


def peer_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peer labels of every eligible record in every year 2020-2026, one cascade for all years (stage)."""
    return stages.stage(
        spark,
        tables_dir,
        "peer_results",
        lambda: peers.classify_peers(yearly_values(binned(spark, tables_dir)), prefix=("fy",)),
    )


def labelled_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible panel rows with the 18 yearly status flags and ``target_2026`` (stage)."""

    def build():
        res = peer_results(spark, tables_dir)
        flags = res.groupBy("bbl", "seq").agg(
            *[
                F.max(F.when((F.col("fy") == y) & (F.col("status") == s), 1).otherwise(0)).cast("int").alias(f"{s}_{y}")
                for y in config.HISTORY_YEARS
                for s in ("overvalued", "undervalued", "fairly_valued")
            ],
            F.max(F.when(F.col("fy") == config.BASE_YEAR, F.col("status"))).alias("target_2026"),
        )
        base = binned(spark, tables_dir)
        return base.join(flags, ["bbl", "seq"], "left").select(
            *PANEL_COLUMNS,
            *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in FLAG_COLUMNS],
            F.coalesce(F.col("target_2026"), F.lit(config.UNKNOWN)).alias("target_2026"),
        )

    return stages.stage(spark, tables_dir, "labelled", build)


def lot_index(spark: SparkSession, tables_dir: str) -> str:
    """Folder of the labelled records stored for lookups of a few lots (stage)."""
    base = stages.stage_dir(spark, tables_dir, "lot_index")
    done = stages.committed(spark, base) if stages.reuse_enabled(spark) else None
    if done is None:
        done = f"{base}/run-{uuid.uuid4().hex[:12]}"
        lots.write_index(labelled_panel(spark, tables_dir), done)
    return done


def known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled rows whose FY2026 label is not unknown."""
    return labelled_panel(spark, tables_dir).where(F.col("target_2026") != config.UNKNOWN)


def sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean sales from the workbook rows (stage). Fails when no sales book is readable."""
    from peerval.sources import sales as sales_source

    def build():
        rows = table(spark, tables_dir, "sale_rows")
        books = rows.where(sales_source.is_book(F.col("source_file")) & (F.col("sheet_no") == 0)).limit(1).count()
        if books == 0:
            raise ValueError(f"no readable sales book in {tables_dir}")
        return sales_source.clean_sales(rows)

    return stages.stage(spark, tables_dir, "sales", build)


def sale_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-lot qualifying sale aggregates and price trend (stage)."""
    from peerval.operators import sales_stats

    return stages.stage(spark, tables_dir, "sale_aggregates", lambda: sales_stats.sale_aggregates(sales(spark, tables_dir)))


def feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """bbl, target_2026 and the 138 model features of every known record (stage)."""
    from peerval.operators import features

    return stages.stage(
        spark,
        tables_dir,
        "features",
        lambda: features.feature_table(
            known(spark, tables_dir), sale_aggregates(spark, tables_dir), categories=categories(spark, tables_dir)
        ),
    )


def model_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature table with the 80/20 stratified ``split``: the model input of every fit.

    A row's hash tells its side, so the table is not stored a second time.
    """
    from peerval.operators import sampling

    return sampling.stratified_split(feature_table(spark, tables_dir))


def feature_array():
    """The 138 feature columns as one array, NULL and NaN as 0."""
    return F.array(*[F.coalesce(F.nanvl(F.col(f), F.lit(0.0)), F.lit(0.0)) for f in config.FEATURES])


def training_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """bbl, target_2026, split and the 138 features as one array, NULL and NaN as 0 (stage, reused by every fit)."""

    def build():
        t = model_table(spark, tables_dir)
        return t.select("bbl", "row_id", "target_2026", "split", feature_array().alias("features"))

    return stages.stage(spark, tables_dir, "training_matrix", build)


def categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The category codes that models learn with (stage)."""
    from peerval.operators import features

    return stages.stage(spark, tables_dir, "categories", lambda: features.category_dictionary(known(spark, tables_dir)))


def forecast_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """bbl, target_2026 and the 138 features of every known record for FY2027: all years one later, codes as learned (stage)."""
    from peerval.operators import features, forecast, sales_stats

    def build():
        sold = sales_stats.sale_aggregates(sales(spark, tables_dir), cutoff=config.SALE_CUTOFF_YEAR + 1)
        moved = forecast.year_later(known(spark, tables_dir))
        table = features.feature_table(moved, sold, config.BASE_YEAR + 1, categories(spark, tables_dir))
        return table.select("bbl", "target_2026", feature_array().alias("features"))

    return stages.stage(spark, tables_dir, "forecast_matrix", build)


def backtest_matrix(spark: SparkSession, tables_dir: str, year: int) -> DataFrame:
    """Records whose status in ``year`` is known, with the features that were known before it (stage).

    Category codes are those of the first year of the backtest, which its model learns with.
    """
    from peerval.operators import features, forecast, sales_stats

    def seen(y: int) -> DataFrame:
        return forecast.before_year(labelled_panel(spark, tables_dir), y).where(F.col("target_2026") != config.UNKNOWN)

    def build():
        codes = features.category_dictionary(seen(config.BASE_YEAR - 1))
        sold = sales_stats.sale_aggregates(sales(spark, tables_dir), cutoff=year - 1)
        table = features.feature_table(seen(year), sold, year, codes, config.HISTORY_YEARS[1:], ("boro", "status_before"))
        return table.select("bbl", "boro", "status_before", "target_2026", feature_array().alias("features"))

    return stages.stage(spark, tables_dir, f"backtest_{year}", build)


def labels_before(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The FY2026 label of every record as first given, in the order of its peer groups (stage)."""
    return stages.stage(
        spark,
        tables_dir,
        "labels_before",
        lambda: peer_results(spark, tables_dir)
        .where(F.col("fy") == config.BASE_YEAR)
        .drop("fy")
        .sortWithinPartitions("boro", "bldg_class"),
    )


def corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(bbl, seq, new_v) of the records asked for in lookups: their prior-year value takes the place of the assessed one."""
    asked = table(spark, tables_dir, "lot_requests").select(strip_ws("bbl_text").alias("bbl")).distinct()
    value = F.when(F.col("pyacttot") > 0, F.col("pyacttot") / F.col("gross_sqft"))
    return binned(spark, tables_dir).join(asked, "bbl", "left_semi").select("bbl", "seq", value.alias("new_v"))


def refreshed_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The FY2026 labels after the corrections, with the earlier ones as ``old_*`` (stage)."""
    from peerval.operators import relabel

    def build():
        labels = labels_before(spark, tables_dir)
        return relabel.refreshed(labels, relabel.relabelled(labels, corrections(spark, tables_dir)))

    return stages.stage(spark, tables_dir, "labels_refreshed", build)


def stand_in_predictions(spark: SparkSession, tables_dir: str, years=(2025, 2024)) -> DataFrame:
    """(model, truth, prediction): each history year's status as a stand-in model of the FY2026 label.

    Model 'fy{y}' predicts a known record's FY{y} status; records whose FY{y}
    status is unknown are left out of that model.
    """
    k = known(spark, tables_dir)

    def status(y):
        return (
            F.when(F.col(f"overvalued_{y}") == 1, "overvalued")
            .when(F.col(f"undervalued_{y}") == 1, "undervalued")
            .when(F.col(f"fairly_valued_{y}") == 1, "fairly_valued")
        )

    entries = [F.struct(F.lit(f"fy{y}").alias("model"), status(y).alias("prediction")) for y in years]
    return (
        k.select(F.col("target_2026").alias("truth"), F.inline(F.array(*entries)))
        .where(F.col("prediction").isNotNull())
        .select("model", "truth", "prediction")
    )
