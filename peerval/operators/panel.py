"""The wide assessment panel: base-year records with their history attached."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerval import config


def history_column(measure: str, year: int) -> str:
    return f"{measure}_fy{year}"


def build_panel(
    roll: DataFrame,
    base_year: int = config.BASE_YEAR,
    years: tuple[int, ...] = config.HISTORY_YEARS,
    measures: tuple[str, ...] = config.MEASURES,
) -> DataFrame:
    """Every base-year row (not deduplicated) with ``{measure}_fy{y}`` for each history year.

    A lot with several rows in a history year contributes the greatest by
    (finacttot, finactland, finmkttot), NULL lowest: ``max`` over a struct
    compares field by field with NULL first. All years are pivoted by one
    aggregation on the lot key, map-side combined, and joined once to the
    base year; the aggregate is already partitioned by lot key, so only the
    base side shuffles for the join.
    """
    base_cols = roll.columns
    base = roll.where(F.col("fiscal_year") == f"FY{base_year}")
    labels = [f"FY{y}" for y in years]
    hist = roll.where(F.col("fiscal_year").isin(labels)).select(
        "bbl", "fiscal_year", F.struct(*[F.col(m) for m in measures]).alias("m")
    )
    wide = hist.groupBy("bbl").agg(
        *[F.max(F.when(F.col("fiscal_year") == f"FY{y}", F.col("m"))).alias(f"m{y}") for y in years]
    )
    cols = [F.col(f"m{y}")[m].alias(history_column(m, y)) for y in years for m in measures]
    wide = wide.select("bbl", *cols)
    return base.join(wide, "bbl", "left").select(*base_cols, *[history_column(m, y) for y in years for m in measures])
