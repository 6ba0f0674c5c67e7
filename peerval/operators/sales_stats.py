"""Per-lot sale statistics and the sales features built from them.

All per-lot values come from one ``groupBy(bbl)`` with map-side partial
aggregation: count, max, exact median, the last sale by (year, date, price)
through ``max_by`` over a struct, and the least-squares slope of price on
year through ``regr_slope``. A lot with many sales (a coop building) is
combined map-side before it reaches its reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerval import config
from peerval.functions.expr import cap, clip, min1, z
from peerval.operators.quantiles import group_medians, group_quantiles, with_group_quantiles


def qualifying(sales: DataFrame, min_price: float = config.MARKET_PRICE_FLOOR, cutoff: int = config.SALE_CUTOFF_YEAR) -> DataFrame:
    """Sales of at least the market floor up to the cutoff year."""
    return sales.where((F.col("sale_price") >= min_price) & (F.col("sale_year") <= cutoff))


def sale_aggregates(sales: DataFrame, min_price: float = config.MARKET_PRICE_FLOOR, cutoff: int = config.SALE_CUTOFF_YEAR) -> DataFrame:
    """Per lot: n_sales, max, exact median, last price and year, and the price trend."""
    q = qualifying(sales, min_price, cutoff)
    # Ordering key of the last sale; a NULL date counts lowest (struct ordering puts NULL first).
    order = F.struct(F.col("sale_year"), F.col("sale_date"), F.col("sale_price"))
    year = F.col("sale_year").cast("double")
    agg = q.groupBy("bbl").agg(
        F.count(F.lit(1)).alias("n_sales"),
        F.max("sale_price").alias("max_sale_price"),
        F.max_by(F.struct(F.col("sale_price"), F.col("sale_year")), order).alias("last"),
        F.regr_slope(F.col("sale_price"), year).alias("slope"),
        F.count_distinct("sale_year").alias("years"),
    )
    # A lot's median comes from the distributed sort, so a lot with very many sales is not one task's work.
    medians = group_medians(q.select("bbl", "sale_price"), ["bbl"], "sale_price", "median_sale_price")
    agg = agg.join(medians, agg["bbl"].eqNullSafe(medians["bbl"]), "left").select(agg["*"], "median_sale_price")
    return agg.select(
        "bbl",
        F.col("n_sales").cast("bigint"),
        "max_sale_price",
        "median_sale_price",
        F.col("last.sale_price").alias("last_sale_price"),
        F.col("last.sale_year").cast("int").alias("last_sale_year"),
        F.when((F.col("n_sales") >= 2) & (F.col("years") >= 2), F.coalesce("slope", F.lit(0.0)))
        .otherwise(F.lit(0.0))
        .alias("sale_price_trend"),
    )


def sale_features(known: DataFrame, aggs: DataFrame, as_of: int = config.BASE_YEAR) -> DataFrame:
    """``known`` with the twelve sales features added, zero-filled for lots without qualifying sales.

    ``known`` carries bbl, gross_sqft and finacttot_fy2025; the per-lot
    aggregate is joined by lot key (AQE picks broadcast or a sort-merge join
    from its measured size).
    """
    per_lot = aggs.select(
        "bbl",
        F.lit(1).alias("_matched"),
        *[F.col(c).alias(f"_{c}") for c in aggs.columns if c != "bbl"],
    )
    j = known.join(per_lot, "bbl", "left")
    last_price = F.coalesce(F.col("_last_sale_price"), F.lit(0.0))
    last_year = F.coalesce(F.col("_last_sale_year"), F.lit(0))
    ratio = clip(last_price / min1(z("finacttot_fy2025")), 0.0, 50.0)
    features = {
        "has_recent_sale": F.when(F.col("_matched") == 1, 1).otherwise(0).cast("int"),
        "n_sales": F.coalesce("_n_sales", F.lit(0)).cast("bigint"),
        "max_sale_price": F.coalesce("_max_sale_price", F.lit(0.0)),
        "median_sale_price": F.coalesce("_median_sale_price", F.lit(0.0)),
        "last_sale_price": last_price,
        "last_sale_year": last_year.cast("int"),
        "sale_price_trend": F.coalesce("_sale_price_trend", F.lit(0.0)),
        "log_last_sale_price": F.log1p(last_price),
        "years_since_sale": F.when(last_year == 0, F.lit(config.UNSOLD_YEARS_SINCE_SALE))
        .otherwise(F.lit(as_of) - last_year)
        .cast("int"),
        "sale_price_per_sqft": cap(last_price / min1(z("gross_sqft")), 50000.0),
        "sale_to_assess_ratio": ratio,
        "log_sale_to_assess": F.log1p(ratio),
    }
    return j.select(*[F.col(c) for c in known.columns if c not in features], *[v.alias(k) for k, v in features.items()])


def join_coverage(features: DataFrame, warn_below: float = 30.0) -> DataFrame:
    """One row: known rows, rows with a qualifying sale, their percentage and a warning flag."""
    agg = features.agg(
        F.count(F.lit(1)).alias("known_rows"), F.count_if(F.col("has_recent_sale") == 1).alias("matched_rows")
    )
    pct = F.try_divide(F.lit(100.0) * F.col("matched_rows"), F.col("known_rows"))
    return agg.select("known_rows", "matched_rows", pct.alias("pct_matched"), (pct < warn_below).alias("warning"))


def sale_to_assessment_ratio(sales: DataFrame, roll: DataFrame, base_year: int = config.BASE_YEAR) -> DataFrame:
    """Median of sale price / base-year market value per borough, building class and sales year."""
    base = roll.where((F.col("fiscal_year") == f"FY{base_year}") & (F.col("finmkttot") > 0)).select(
        "bbl", "boro", "bldg_class", "finmkttot"
    )
    pairs = qualifying(sales).select("bbl", "sale_year", "sale_price").join(base, "bbl", "inner")
    keys = ["boro", "bldg_class", "sale_year"]
    ratios = pairs.select(*keys, (F.col("sale_price") / F.col("finmkttot")).alias("ratio"))
    counts = ratios.groupBy(*keys).agg(F.count(F.lit(1)).alias("pairs"))
    medians = group_medians(ratios, keys, "ratio", "median_ratio")
    return counts.join(medians, [counts[k].eqNullSafe(medians[k]) for k in keys], "left").select(
        *[counts[k] for k in keys[:2]], counts["sale_year"].cast("int").alias("sale_year"), "pairs", "median_ratio"
    )


def sale_price_index(sales: DataFrame, min_price: float = config.MARKET_PRICE_FLOOR, cutoff: int = config.SALE_CUTOFF_YEAR) -> DataFrame:
    """Per borough, building class at sale and sales year: qualifying sales with floor area, their exact median
    price per square foot, and that median as a percentage of the same class's median in its first sales year."""
    keys = ["borough", "building_class_at_time_of_sale", "sale_year"]
    priced = qualifying(sales, min_price, cutoff).where(F.col("gross_square_feet") > 0).select(
        *keys, (F.col("sale_price") / F.col("gross_square_feet")).alias("price_per_sqft")
    )
    medians = group_quantiles(priced, keys, "price_per_sqft", [0.5], ["median_price_per_sqft"])
    # One row per (borough, class, year): the window over a class's years is over an aggregated table.
    first = Window.partitionBy("borough", "building_class_at_time_of_sale").orderBy("sale_year")
    base = F.first("median_price_per_sqft").over(first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return medians.select(
        "borough",
        "building_class_at_time_of_sale",
        F.col("sale_year").cast("int").alias("sale_year"),
        F.col("n").alias("sales"),
        "median_price_per_sqft",
        F.when(base > 0, F.lit(100.0) * F.col("median_price_per_sqft") / base).alias("index_vs_first_year"),
    )


def assessment_equity(known: DataFrame, aggs: DataFrame) -> DataFrame:
    """Sales ratio study per borough: market value over last qualifying sale price of each sold lot.

    Measures: lots, median ratio, coefficient of dispersion (mean absolute
    deviation from the median, as a percentage of the median) and
    price-related differential (mean ratio over the value-weighted ratio;
    above 1 means cheaper lots are assessed higher relative to their price).
    """
    sold = known.where(F.col("finmkttot") > 0).select("bbl", "boro", "finmkttot").join(
        aggs.where(F.col("last_sale_price") > 0).select("bbl", "last_sale_price"), "bbl", "inner"
    )
    ratios = sold.withColumn("ratio", F.col("finmkttot") / F.col("last_sale_price"))
    # Each lot meets its borough's median through the (borough, partition) runs: no one-task borough.
    with_median = with_group_quantiles(ratios, ["boro"], "ratio", [0.5], ["median_ratio"])
    per = with_median.groupBy("boro").agg(
        F.count(F.lit(1)).alias("lots"),
        F.first("median_ratio").alias("median_ratio"),
        F.avg(F.abs(F.col("ratio") - F.col("median_ratio"))).alias("_mad"),
        F.avg("ratio").alias("mean_ratio"),
        (F.sum("finmkttot") / F.sum("last_sale_price")).alias("weighted_ratio"),
    )
    return per.select(
        "boro",
        "lots",
        "median_ratio",
        F.when(F.col("median_ratio") > 0, F.lit(100.0) * F.col("_mad") / F.col("median_ratio")).alias("cod"),
        "mean_ratio",
        "weighted_ratio",
        F.when(F.col("weighted_ratio") > 0, F.col("mean_ratio") / F.col("weighted_ratio")).alias("prd"),
    )


def approx_distinct_sold_lots(sales: DataFrame, rsd: float = 0.004) -> DataFrame:
    """Per borough and sales year: qualifying rows and an HyperLogLog++ estimate of distinct lots.

    Small groups (under 100 estimated lots) are counted exactly; the sketch
    keeps constant memory per group otherwise.
    """
    q = sales.where(F.col("sale_price") >= config.MARKET_PRICE_FLOOR)
    agg = q.groupBy("borough", "sale_year").agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("bbl", rsd).alias("approx")
    )
    small = agg.where(F.col("approx") < 200).select("borough", "sale_year")
    exact = (
        q.join(small, ["borough", "sale_year"], "left_semi")
        .groupBy("borough", "sale_year")
        .agg(F.count_distinct("bbl").alias("exact"))
    )
    return agg.join(exact, ["borough", "sale_year"], "left").select(
        "borough",
        F.col("sale_year").cast("int"),
        "rows",
        F.coalesce(F.col("exact"), F.col("approx")).cast("bigint").alias("approx_lots"),
    )


def _sale_aggregates_sql() -> str:
    from peerval.sources.sales import CLEAN_SALES_SQL

    return f"""
WITH clean AS ({CLEAN_SALES_SQL}),
q AS (SELECT * FROM clean WHERE sale_price >= {config.MARKET_PRICE_FLOOR} AND sale_year <= {config.SALE_CUTOFF_YEAR}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY bbl ORDER BY sale_year DESC, sale_date DESC NULLS LAST, sale_price DESC) AS r
  FROM q
)
SELECT bbl, count(*) AS n_sales, max(sale_price) AS max_sale_price, median(sale_price) AS median_sale_price,
       max(CASE WHEN r = 1 THEN sale_price END) AS last_sale_price,
       CAST(max(CASE WHEN r = 1 THEN sale_year END) AS INTEGER) AS last_sale_year
FROM ranked GROUP BY bbl
"""


# Reference SQL (DuckDB, over the sale_rows table) of the per-lot sale aggregates, from the stated rules.
SALE_AGGREGATES_SQL = _sale_aggregates_sql()


def _qualifying_sql() -> str:
    from peerval.sources.sales import CLEAN_SALES_SQL

    return f"""clean AS ({CLEAN_SALES_SQL}),
q AS (SELECT * FROM clean WHERE sale_price >= {config.MARKET_PRICE_FLOOR} AND sale_year <= {config.SALE_CUTOFF_YEAR})"""


# Reference SQL (DuckDB, over sale_rows) of the per-lot price trend and of the yearly price index.
SALE_PRICE_TREND_SQL = f"""
WITH {_qualifying_sql()}
SELECT bbl,
       CASE WHEN count(*) >= 2 AND count(DISTINCT sale_year) >= 2
            THEN coalesce(regr_slope(sale_price, sale_year), 0) ELSE 0 END AS sale_price_trend
FROM q GROUP BY bbl
"""

SALE_PRICE_INDEX_SQL = f"""
WITH {_qualifying_sql()},
med AS (
  SELECT borough, building_class_at_time_of_sale, CAST(sale_year AS INTEGER) AS sale_year, count(*) AS sales,
         median(sale_price / gross_square_feet) AS median_price_per_sqft
  FROM q WHERE gross_square_feet > 0
  GROUP BY borough, building_class_at_time_of_sale, sale_year
)
SELECT borough, building_class_at_time_of_sale, sale_year, sales, median_price_per_sqft,
       CASE WHEN base > 0 THEN 100.0 * median_price_per_sqft / base END AS index_vs_first_year
FROM (
  SELECT *, first_value(median_price_per_sqft) OVER (
           PARTITION BY borough, building_class_at_time_of_sale ORDER BY sale_year) AS base
  FROM med
)
"""
