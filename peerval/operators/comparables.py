"""Comparable sales: for each lot the sales of like buildings that are nearest in floor area.

Lots and sales of a building class are numbered together in order of floor area,
once upwards and once downwards, by a distributed sort (see ``quantiles``). The
sales nearest to a lot then have the numbers after its own, so an equality join on
blocks of numbers finds them, whatever the size of the class. Sales of the lot
itself don't count; where they fill the blocks, those few lots look further.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerval.operators.quantiles import with_group_row_number
from peerval.plans.stages import fresh_dir

GROUP = ["boro", "bldg_class"]
SUBJECT = [*GROUP, "gross_sqft", "bbl"]
SALE = ["sale_bbl", "gross_square_feet", "sale_price", "sale_date"]
#: Of sales at the same distance: the later, then the dearer, then by lot.
TIES = ["_age", "_cheapness", "sale_bbl"]
REACH = 64  # numbers that a lot looks at first


def market_sales(sales: DataFrame, least_price: float = 50_000) -> DataFrame:
    """Sales at a market price with a known floor area, each once, named for the comparison."""
    same = ["borough", "bbl", "apartment_number", "building_class_at_time_of_sale", "gross_square_feet", "sale_price", "sale_date"]
    rows = sales.where((F.col("sale_price") >= least_price) & (F.col("gross_square_feet") > 0)).select(*same).distinct()
    age = F.coalesce(-F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', sale_date)"), F.lit((1 << 63) - 1))
    return rows.select(
        F.col("borough").alias("boro"), F.col("building_class_at_time_of_sale").alias("bldg_class"), F.col("bbl").alias("sale_bbl"),
        "gross_square_feet", "sale_price", "sale_date", age.alias("_age"), (-F.col("sale_price")).alias("_cheapness"),
    )


def _nearest_above(lots: DataFrame, sales: DataFrame, most: int, sign: int, reach: int) -> DataFrame:
    """For each lot the ``most`` nearest sales of others that are at least as large, or with ``sign`` -1 smaller."""
    # A lot stands before sales of its own area on the way up and behind them on the way down.
    points = lots.withColumns({"_area": sign * F.col("gross_sqft"), "_side": F.lit(-sign)}).unionByName(
        sales.withColumns({"_area": sign * F.col("gross_square_feet"), "_side": F.lit(0)}), allowMissingColumns=True
    )
    path = fresh_dir(lots.sparkSession, "comparables")
    with_group_row_number(points, GROUP, ["_area", "_side", *TIES], "_at").write.parquet(path)
    points = lots.sparkSession.read.parquet(path)
    ends = points.groupBy(*GROUP).agg(F.max("_at").alias("_end"))
    looking = points.where("bbl is not null").select(*SUBJECT, "_at").join(ends, GROUP)
    there = points.where("sale_bbl is not null").select(*GROUP, *SALE, *TIES[:2], F.col("_at").alias("_there"))
    nearest = Window.partitionBy(*SUBJECT).orderBy("_there")
    found = None
    while not looking.isEmpty():
        block = lambda column: F.floor(F.col(column) / reach)
        blocks = looking.withColumn("_block", F.explode(F.array(block("_at"), block("_at") + 1)))
        near = blocks.join(there.withColumn("_block", block("_there")), [*GROUP, "_block"])
        near = near.where((F.col("_there") > F.col("_at")) & (F.col("_there") <= F.col("_at") + reach) & (F.col("sale_bbl") != F.col("bbl")))
        near = near.withColumn("_nth", F.row_number().over(nearest)).where(F.col("_nth") <= most)
        enough = near.where(F.col("_nth") == most).select(*SUBJECT)
        short = looking.where(F.col("_at") + reach < F.col("_end")).join(enough, SUBJECT, "left_anti")
        path = fresh_dir(lots.sparkSession, "comparables")
        short.write.parquet(f"{path}/short")
        looking = lots.sparkSession.read.parquet(f"{path}/short")
        near = near.join(looking.select(*SUBJECT), SUBJECT, "left_anti").select(*SUBJECT, *SALE, *TIES[:2])
        found, reach = near if found is None else found.union(near), reach * 8
    return lots.join(sales, GROUP).select(*SUBJECT, *SALE, *TIES[:2]).limit(0) if found is None else found


def comparable_sales(subjects: DataFrame, sales: DataFrame, most: int = 5, reach: int = REACH) -> DataFrame:
    """The ``most`` sales nearest in floor area to each row of ``subjects``, among the same borough and building class.

    ``subjects`` has ``boro``, ``bldg_class``, ``gross_sqft`` and ``bbl``; ``sales``
    comes from :func:`market_sales`. Equal subjects each get their rows; a subject
    with a NULL among these columns, or without comparables, gets none.
    """
    subjects = subjects.select(*SUBJECT).dropna()
    lots, sales = subjects.distinct(), sales.dropna(subset=[*GROUP, "sale_bbl"])
    sales = sales.join(lots.select(*GROUP).distinct(), GROUP, "left_semi")
    near = _nearest_above(lots, sales, most, 1, reach).union(_nearest_above(lots, sales, most, -1, reach))
    distance = F.abs(F.col("gross_square_feet") - F.col("gross_sqft"))
    order = Window.partitionBy(*SUBJECT).orderBy(distance, *TIES, "gross_square_feet")
    best = near.withColumn("position", F.row_number().over(order)).where(F.col("position") <= most)
    return subjects.join(best, SUBJECT).select("bbl", "gross_sqft", "position", *SALE)
