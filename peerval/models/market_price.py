"""Market prices of lots, sold or not, learned from sales and independent of assessments.

The unit of comparison is price per square foot of a dwelling: a flat in a
building is sold with the building's whole floor area on its record, so areas are
divided by the number of units. Its logarithm is explained by the lot's kind and
place and by a few traits. Kind and place have thousands of values with few
sales each, so each level of them adds only what it deviates from the levels
before it, shrunk towards nothing where sales are few. A linear regression weighs
those deviations and the traits. In training, a sale doesn't count towards its own.

A saved model is one small table per level and MLlib's regression.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerval import config
from peerval.functions.expr import min1, strip_ws, z
from peerval.operators.quantiles import group_medians

LEVELS = (("boro", "bldg_class"), ("boro", "zip_code"), ("boro", "block", "bldg_class"), ("bbl",))
SHRINKAGE = 2.0  # sales of no deviation that each group is given
UNKNOWN_AGE = 70.0
TRAITS = ("log_area", "log_units", "log_land", "log_age", "sale_year")


def priced_sales(sales: DataFrame, least_price: float = config.MARKET_PRICE_FLOOR) -> DataFrame:
    """Sales at a market price with a known floor area, with traits named as the roll names them.

    A sale listed in several books is one sale, of the earliest book's year.
    """
    same = [c for c in sales.columns if c not in ("source_file", "sale_year")]
    known = sales.where((F.col("sale_price") >= least_price) & (F.col("gross_square_feet") > 0))
    once = known.groupBy(*same).agg(F.min("sale_year").alias("sale_year"))
    return once.select(
        "bbl", F.col("borough").alias("boro"), "block", "zip_code", F.col("building_class_at_time_of_sale").alias("bldg_class"),
        F.col("gross_square_feet").alias("gross_sqft"), F.col("land_square_feet").alias("land_area"), F.col("total_units").alias("units"),
        F.col("year_built").alias("yrbuilt"), "sale_year", "sale_price",
    )


def lot_traits(roll: DataFrame, sale_year: int | None, base_year: int = config.BASE_YEAR) -> DataFrame:
    """Every record of the base year's roll with a floor area, as if for sale in ``sale_year``."""
    lots = roll.where((F.col("fiscal_year") == f"FY{base_year}") & (F.col("gross_sqft") > 0))
    traits = ("bbl", "boro", "block", "zip_code", "bldg_class", "gross_sqft", "land_area", "units", "yrbuilt")
    return lots.select(*traits, F.lit(sale_year).cast("int").alias("sale_year"))


def _units():
    return F.coalesce(min1("units"), F.lit(1.0))


def _with_traits(df: DataFrame) -> DataFrame:
    age = F.when(F.col("yrbuilt") > 1700, F.greatest(F.col("sale_year") - F.col("yrbuilt"), F.lit(0.0))).otherwise(UNKNOWN_AGE)
    return df.withColumns({
        "log_area": F.log("gross_sqft"), "log_units": F.log(_units()), "log_land": F.log1p(F.greatest(z("land_area"), F.lit(0.0))), "log_age": F.log1p(age),
    })


def _group(keys: tuple[str, ...]):
    """A group's key as one text; NULL counts as a value of its own."""
    return F.to_json(F.struct(*[strip_ws(F.col(k).cast("string")).alias(k) for k in keys]))


def _with_level(df: DataFrame, level: int, deviations: DataFrame, training: bool) -> DataFrame:
    """Adds a level's shrunk deviation and moves ``_expected`` by it; in training without the row's own part."""
    total, n = F.coalesce("_total", F.lit(0.0)), F.coalesce("_n", F.lit(0))
    if training:
        total, n = total - (F.col("_rate") - F.col("_expected")), n - 1
    joined = df.withColumn("_group", _group(LEVELS[level])).join(deviations, "_group", "left")
    moved = joined.withColumn(f"level_{level}", total / (n + SHRINKAGE)).drop("_group", "_total", "_n")
    return moved.withColumn("_expected", F.col("_expected") + F.col(f"level_{level}"))


def _vectors(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=[*(f"level_{i}" for i in range(len(LEVELS))), *TRAITS], outputCol="_features").transform(df)


def fit(sales: DataFrame, path: str) -> None:
    """Learn from the rows of :func:`priced_sales` and save the model under ``path``. There must be some."""
    spark = sales.sparkSession
    rows = _with_traits(sales).withColumn("_rate", F.log(F.col("sale_price") * _units() / F.col("gross_sqft")))
    rows.agg(F.avg("_rate").alias("mean")).write.parquet(f"{path}/mean")
    rows = rows.withColumn("_expected", F.lit(spark.read.parquet(f"{path}/mean").first()["mean"]))
    for level, keys in enumerate(LEVELS):
        deviation = F.col("_rate") - F.col("_expected")
        groups = rows.groupBy(_group(keys).alias("_group")).agg(F.sum(deviation).alias("_total"), F.count(F.lit(1)).alias("_n"))
        groups.write.parquet(f"{path}/level-{level}")
        rows = _with_level(rows, level, spark.read.parquet(f"{path}/level-{level}"), training=True)
    LinearRegression(featuresCol="_features", labelCol="_rate", regParam=1e-4).fit(_vectors(rows)).save(f"{path}/regression")


def estimated(df: DataFrame, path: str) -> DataFrame:
    """``df`` with ``estimate``, the market price by the model saved under ``path``; its columns are those of :func:`lot_traits`."""
    spark = df.sparkSession
    rows = _with_traits(df).withColumn("_expected", F.lit(spark.read.parquet(f"{path}/mean").first()["mean"]))
    for level in range(len(LEVELS)):
        rows = _with_level(rows, level, spark.read.parquet(f"{path}/level-{level}"), training=False)
    scored = LinearRegressionModel.load(f"{path}/regression").setPredictionCol("_log_rate").transform(_vectors(rows))
    return scored.select(*df.columns, (F.exp("_log_rate") * F.col("gross_sqft") / _units()).alias("estimate"))


def error_report(test: DataFrame, train: DataFrame) -> DataFrame:
    """Per borough: the median relative error of ``estimate`` and of a plain rate per square foot.

    The plain rate is the median over training sales of the same borough and
    building class, or of the borough where that class has none.
    """
    rates = train.select("boro", "bldg_class", (F.col("sale_price") / F.col("gross_sqft")).alias("rate"))
    of_class = group_medians(rates, ["boro", "bldg_class"], "rate", "class_rate").select(
        F.col("boro").alias("_boro"), F.col("bldg_class").alias("_class"), "class_rate"
    )
    of_boro = group_medians(rates, ["boro"], "rate", "boro_rate").select(F.col("boro").alias("_boro"), "boro_rate")
    rated = test.join(of_class, test["boro"].eqNullSafe(F.col("_boro")) & test["bldg_class"].eqNullSafe(F.col("_class")), "left")
    rated = rated.drop("_boro", "_class").join(of_boro, F.col("boro").eqNullSafe(F.col("_boro")), "left")
    error = lambda price: F.abs(price - F.col("sale_price")) / F.col("sale_price")
    errors = rated.select(
        "boro", error(F.col("estimate")).alias("model"), error(F.col("gross_sqft") * F.coalesce("class_rate", "boro_rate")).alias("baseline")
    )
    report = errors.groupBy(F.col("boro").alias("borough")).agg(F.count(F.lit(1)).alias("test_sales"))
    for name in ("model", "baseline"):
        medians = group_medians(errors.select("boro", name), ["boro"], name, f"{name}_error")
        report = report.join(medians, F.col("borough").eqNullSafe(medians["boro"]), "left").drop("boro")
    return report
