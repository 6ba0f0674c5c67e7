"""Model features of each known labelled record.

The panel is already one row per record with its history as columns, so the
time features (growth, trends, projections) are plain column arithmetic: no
window and no shuffle. Only four features need grouped data, each one
aggregation and one join by its key:

- ZIP and building-class benchmarks of FY2025 assessed value;
- category codes (sorted position of each category's text);
- the per-lot sales aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerval import config
from peerval.functions.expr import cap, clip, growth, log1p0, min1, z
from peerval.operators.panel import history_column
from peerval.operators.quantiles import group_medians

YEARS = config.HISTORY_YEARS
ERA_EDGES = (0, 1900, 1940, 1960, 1980, 2000, 2010, 2030)


def h(measure: str, y: int) -> Column:
    return F.col(f"{measure}_fy{y}")


def structure_columns(as_of: int = config.BASE_YEAR) -> dict[str, Column]:
    """Building age, logged areas, area per unit, coverage, lot area and construction era."""
    yb = F.col("yrbuilt")
    era = F.lit(0)
    for i in range(len(ERA_EDGES) - 1, 0, -1):
        era = F.when((yb > ERA_EDGES[i - 1]) & (yb <= ERA_EDGES[i]), F.lit(i)).otherwise(era)
    return {
        "building_age": clip(F.lit(float(as_of)) - yb, 0.0, 200.0),
        "log_gross_sqft": log1p0("gross_sqft"),
        "log_land_area": log1p0("land_area"),
        "sqft_per_unit": cap(F.col("gross_sqft") / min1("units"), 50000.0),
        "coverage_ratio": cap(F.col("gross_sqft") / min1("land_area"), 50.0),
        "lot_area": F.col("lot_frt") * F.col("lot_dep"),
        "building_era": F.coalesce(era, F.lit(0)).cast("int"),
    }


def snapshot_columns(year: int = 2025) -> dict[str, Column]:
    """FY2025 assessment snapshot ratios (needs building_age)."""
    t = h("finacttot", year)
    aps = z(t) / min1("gross_sqft")
    mta = clip(z(h("finmkttot", year)) / min1(t), 0.0, 20.0)
    return {
        "assess_per_sqft": aps,
        "log_assess_per_sqft": F.log1p(aps),
        "land_to_total": clip(z(h("finactland", year)) / min1(t), 0.0, 1.0),
        "mkt_to_assess": mta,
        "log_mkt_to_assess": F.log1p(mta),
        "age_x_assess_per_sqft": cap(F.col("building_age") * aps, 1e6),
    }


def log_history_columns(years=YEARS) -> dict[str, Column]:
    return {f"log_{m}_fy{y}": log1p0(h(m, y)) for m in config.MEASURES for y in years}


def yoy_columns(years=YEARS) -> dict[str, Column]:
    out = {}
    for prefix, m in (("assess", "finacttot"), ("land", "finactland"), ("mkt", "finmkttot")):
        for y in years[1:]:
            out[f"{prefix}_yoy_fy{y}"] = clip(growth(h(m, y), h(m, y - 1)), -1.0, 5.0)
    return out


def trend_columns(years=YEARS) -> dict[str, Column]:
    first, last = years[0], years[-1]
    at = clip(growth(h("finacttot", last), h("finacttot", first)), -1.0, 10.0)
    mt = clip(growth(h("finmkttot", last), h("finmkttot", first)), -1.0, 10.0)
    return {"assess_trend": at, "mkt_trend": mt, "mkt_vs_assess_trend_spread": clip(mt - at, -10.0, 10.0)}


def volatility_column(years=YEARS) -> Column:
    """Sample standard deviation of the assessed YoY values; 0 when undefined."""
    vals = [F.col(f"assess_yoy_fy{y}") for y in years[1:]]
    n = len(vals)
    mean = sum(vals[1:], vals[0]) / n
    ss = sum([(v - mean) * (v - mean) for v in vals[1:]], (vals[0] - mean) * (vals[0] - mean))
    return F.coalesce(F.sqrt(ss / (n - 1)), F.lit(0.0))


def projection_columns(years=YEARS) -> dict[str, Column]:
    """Least-squares line through the history years (positions 0, 1, ...), evaluated at the next position.

    For six years x is centred at 2.5 and slope = sum((x - 2.5) * y) / 17.5; the
    projection is mean + slope * 3.5.
    """
    n = len(years)
    xbar = (n - 1) / 2
    sxx = sum((i - xbar) ** 2 for i in range(n))
    out = {}
    for m in config.MEASURES:
        ys = [z(h(m, y)) for y in years]
        mean = sum(ys[1:], ys[0]) / n
        slope = sum([(i - xbar) * ys[i] for i in range(1, n)], (0 - xbar) * ys[0]) / sxx
        proj = F.greatest(F.lit(0.0), mean + slope * (n - xbar))
        last = ys[-1]
        out[f"proj_{m}_fy2026"] = proj
        out[f"proj_ratio_{m}_fy2026"] = F.when(last <= 0, F.lit(1.0)).otherwise(clip(proj / last, 0.0, 5.0))
        out[f"proj_resid_{m}_fy2026"] = clip(proj - last, -1e7, 1e7)
    return out


def gap_columns(years=YEARS) -> dict[str, Column]:
    return {
        f"mkt_assess_gap_yoy_fy{y}": clip(F.col(f"mkt_yoy_fy{y}") - F.col(f"assess_yoy_fy{y}"), -5.0, 5.0)
        for y in years[1:]
    }


def cumulative_columns(years=YEARS) -> dict[str, Column]:
    first = years[0]
    out = {f"cumul_growth_fy{y}": clip(growth(h("finacttot", y), h("finacttot", first)), -1.0, 10.0) for y in years[1:]}
    out.update(
        {f"cumul_mkt_growth_fy{y}": clip(growth(h("finmkttot", y), h("finmkttot", first)), -1.0, 10.0) for y in years[1:]}
    )
    return out


def acceleration_columns(years=YEARS) -> dict[str, Column]:
    return {
        f"assess_accel_fy{y}": clip(F.col(f"assess_yoy_fy{y}") - F.col(f"assess_yoy_fy{y - 1}"), -5.0, 5.0)
        for y in years[2:]
    }


def area_history_columns(years=YEARS) -> dict[str, Column]:
    out = {f"assess_per_sqft_fy{y}": z(h("finacttot", y)) / min1("gross_sqft") for y in years}
    out.update(
        {
            f"land_ratio_fy{y}": clip(z(h("finactland", y)) / min1(F.coalesce(h("finacttot", y), F.lit(1.0))), 0.0, 1.0)
            for y in years
        }
    )
    return out


def consistency_columns(years=YEARS) -> dict[str, Column]:
    def total(s):
        cols = [F.col(f"{s}_{y}") for y in years]
        return sum(cols[1:], cols[0]).cast("int")

    o, u, f = total("overvalued"), total("undervalued"), total("fairly_valued")
    dominant = F.when((o >= u) & (o >= f), 0).when(u >= f, 1).otherwise(2)
    return {
        "consistent_overvalued": o,
        "consistent_undervalued": u,
        "consistent_fair": f,
        "dominant_class": dominant.cast("int"),
    }


def cap_flag_column(lo: float = 0.04, hi: float = 0.07) -> Column:
    y = YEARS[-1]
    return F.when(F.col(f"assess_yoy_fy{y}").between(lo, hi), 1).otherwise(0).cast("int")


def with_row_features(known: DataFrame, as_of: int = config.BASE_YEAR, years=YEARS) -> DataFrame:
    """All per-row features over the history ``years``, layered so each layer reads the one before (no withColumn loops)."""
    df = known.withColumns(structure_columns(as_of))
    df = df.withColumns({**snapshot_columns(), **log_history_columns(years), **yoy_columns(years), **trend_columns(years),
                         **projection_columns(years), **cumulative_columns(years), **area_history_columns(years),
                         **consistency_columns(years)})
    df = df.withColumns({"assess_volatility": volatility_column(years), **gap_columns(years), **acceleration_columns(years),
                         "assess_at_cap": cap_flag_column()})
    return df


def group_benchmarks(known: DataFrame, key: str, prefix: str, with_std: bool) -> DataFrame:
    """Mean, exact median (and sample deviation) of FY2025 assessed value per key; NULL key joins none."""
    t = F.col("finacttot_fy2025")
    aggs = [F.avg(t).alias(f"{prefix}_mean_assess")]
    if with_std:
        aggs.append(F.coalesce(F.stddev_samp(t), F.lit(0.0)).alias(f"{prefix}_assess_std"))
    keyed = known.where(F.col(key).isNotNull())
    medians = group_medians(keyed.select(key, "finacttot_fy2025"), [key], "finacttot_fy2025", f"{prefix}_median_assess")
    return keyed.groupBy(key).agg(*aggs).join(medians, key, "left")


#: Group key -> prefix of its benchmark columns, and whether they include the deviation.
BENCHMARKS = {"zip_code": ("zip", True), "bldg_class": ("bldg_class", False)}


def with_benchmarks(df: DataFrame, keys: tuple[str, ...] = tuple(BENCHMARKS), known: DataFrame | None = None) -> DataFrame:
    """Adds the benchmarks of each key's groups and each record's ratio to its group median.

    ``known`` holds the same records with fewer columns, if there is such a table.
    """
    known = df if known is None else known
    for key in keys:
        prefix, with_std = BENCHMARKS[key]
        ratio = clip(z("finacttot_fy2025") / min1(f"{prefix}_median_assess"), 0.0, 10.0)
        # A row per ZIP code or building class: the records need no shuffle for it.
        df = df.join(F.broadcast(group_benchmarks(known, key, prefix, with_std)), key, "left").withColumn(f"assess_vs_{prefix}_median", ratio)
    return df


CATEGORY_COLUMNS = (("boro", "boro_code"), ("bldg_class", "bldg_class_code"), ("zip_code", "zip_code_code"), ("zoning", "zoning_code"))


#: Code of a category that the dictionary does not hold.
UNSEEN = -1


def category_text(c: str) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit("Unknown"))


def category_dictionary(known: DataFrame) -> DataFrame:
    """(column_name, category, code, rows): code = 0-based position of the text in code-point order.

    One aggregation over all four columns; the dictionary has one row per
    distinct category, ranked by a window over that small table.
    """
    stacked = known.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), category_text(c).alias("category")) for c, _ in CATEGORY_COLUMNS]))
    )
    counts = stacked.groupBy("column_name", "category").agg(F.count(F.lit(1)).alias("rows"))
    # Binary collation orders strings by UTF-8 bytes, which is code-point order.
    w = Window.partitionBy("column_name").orderBy(F.col("category").cast("binary"))
    return counts.select("column_name", "category", (F.row_number().over(w) - 1).cast("int").alias("code"), "rows")


def with_category_codes(known: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Adds each category's code in ``dictionary``; ``UNSEEN`` for one that it lacks."""
    df = known
    for c, code_name in CATEGORY_COLUMNS:
        d = dictionary.where(F.col("column_name") == c).select(
            F.col("category").alias(f"_{c}_text"), F.col("code").alias(code_name)
        )
        df = df.withColumn(f"_{c}_text", category_text(c)).join(F.broadcast(d), f"_{c}_text", "left").drop(f"_{c}_text")
        df = df.withColumn(code_name, F.coalesce(code_name, F.lit(UNSEEN)))
    return df


def feature_table(
    known: DataFrame,
    sale_aggs: DataFrame | None,
    as_of: int = config.BASE_YEAR,
    categories: DataFrame | None = None,
    years: tuple[int, ...] = YEARS,
    also: tuple[str, ...] = (),
) -> DataFrame:
    """bbl, row_id, target_2026 and the 138 features in model order, one row per known record.

    ``row_id`` is a hash of the record's raw columns: what samples and splits
    know it by.

    ``sale_aggs`` is the per-lot sale aggregate; without it the sales
    features are zero. Ages count up to ``as_of``. ``categories`` is the
    dictionary that a model learned with; without it the records' own is taken.
    With fewer history ``years``, the features of the others are zero. Columns
    named in ``also`` are kept.
    """
    from peerval.operators.sales_stats import sale_features

    history = {history_column(m, y) for y in config.HISTORY_YEARS for m in config.MEASURES}
    raw = [c for c in known.columns if c in history or c in dict(config.ROLL_COLUMNS)]
    # Sales are the one large table to join: they come first, while the records have few columns to shuffle.
    df = known if sale_aggs is None else sale_features(known, sale_aggs, as_of)
    # Benchmarks are taken from the records before any join, which would be done again for each of them.
    df = with_benchmarks(df, known=known)
    df = with_category_codes(df, category_dictionary(known) if categories is None else categories)
    # The many features of single rows come last, so that no join passes them on.
    df = with_row_features(df.withColumn("row_id", F.md5(F.to_json(F.struct(*raw)))), as_of, years)
    cols = []
    for f in config.FEATURES:
        if f in df.columns:
            cols.append(F.col(f).cast("double").alias(f))
        else:
            cols.append(F.lit(0.0).alias(f))
    return df.select("bbl", "row_id", "target_2026", *also, *cols)
