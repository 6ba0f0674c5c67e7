"""Peer labelling: the fallback cascade over a hierarchy of peer groups.

Each row with a value ``v`` (value per square foot) is compared with the
exact median of ``v`` in its finest peer group that has at least
``min_size`` members. Groups at each level are formed **only from rows no
finer level resolved**, so this is not a rollup.

Which level resolves a row depends on group sizes alone, and rows with the same
keys share their fate. So the cascade runs over the counts of the key
combinations (``placed``), a table far smaller than the rows. Then one
distributed sort gives the exact medians of all resolved groups of all levels
(``quantiles.group_quantiles``, where a group of any size is spread over as many
tasks as its rows need), and each row looks up its combination's group.

A NULL grouping key joins no group: the combination waits for a level without
that key. Key columns absent from the input are dropped from every
level. Extra leading keys (``fy`` for the history years) make one cascade
label all years at once, each year forming its own groups.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerval import config
from peerval.functions.expr import label_of
from peerval.operators.quantiles import group_quantiles
from peerval.plans.stages import fresh_dir


def usable_levels(columns: list[str], levels=config.PEER_LEVELS) -> list[list[str]]:
    return [[k for k in level if k in columns] for level in levels]


def written(df: DataFrame) -> DataFrame:
    """``df`` written once to a fresh folder of the shared work area and read back.

    What is read several times is then computed once, and Spark knows its size
    when it plans a join.
    """
    path = fresh_dir(df.sparkSession, "peer-level")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def has_keys(keys: list[str]):
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys], F.lit(True))


def placed(combinations: DataFrame, level_keys: list[list[str]]) -> DataFrame:
    """Each key combination with the level that resolves its rows and that level's group; both NULL where none does.

    ``combinations`` has the keys, a ``_combination`` number, its row count ``_rows`` and the ``_least`` group size.
    A group goes by the smallest number among its combinations.
    """
    out = combinations.withColumns({"peer_level": F.lit(None).cast("int"), "_group": F.lit(None).cast("bigint")})
    for level, keys in enumerate(level_keys):
        # A window holds one row per combination, however many rows share it.
        group = Window.partitionBy(*keys, F.col("peer_level").isNull() & has_keys(keys))
        sized = out.withColumns({"_size": F.sum("_rows").over(group), "_first": F.min("_combination").over(group)})
        hit = F.col("peer_level").isNull() & has_keys(keys) & (F.col("_size") >= F.col("_least"))
        out = sized.withColumns(
            {"_group": F.when(hit, F.col("_first")).otherwise(F.col("_group")), "peer_level": F.when(hit, level).otherwise(F.col("peer_level"))}
        ).drop("_size", "_first")
    return out


def classify_peers(
    rows: DataFrame,
    value: str = "v",
    levels=config.PEER_LEVELS,
    prefix: tuple[str, ...] = (),
    threshold: float = config.THRESHOLD,
    min_size: int | Column = config.MIN_GROUP_SIZE,
) -> DataFrame:
    """All input rows with ``status``, ``peer_level``, ``peer_size`` and ``peer_median``.

    ``min_size`` may be a column that is the same throughout a group.

    Rows with NULL ``value`` and rows no level resolves are ``unknown`` with
    NULL peer columns.
    """
    level_keys = [[*prefix, *keys] for keys in usable_levels(rows.columns, levels)]
    keys = list(dict.fromkeys(k for level in level_keys for k in level))
    # Fields of a struct compare equal when both are NULL, in joins too.
    fields = keys or [F.lit(0).alias("all")]
    packed = F.struct(*fields).alias("_keys")
    valued = rows.where(F.col(value).isNotNull())
    least = min_size if isinstance(min_size, Column) else F.lit(min_size)
    combinations = valued.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"), F.max(least).alias("_least"))
    combinations = written(combinations.withColumn("_combination", F.monotonically_increasing_id()))
    groups = written(placed(combinations, level_keys).where(F.col("_group").isNotNull()).select(packed, "peer_level", "_group"))
    members = valued.select(packed, value).join(groups, "_keys")
    medians = group_quantiles(members, ["_group"], value, [0.5], ["peer_median"]).withColumnRenamed("n", "peer_size")
    found = written(groups.join(medians, "_group").select("_keys", "peer_level", "peer_size", "peer_median"))
    # Rows without a value look up no group.
    key = F.when(F.col(value).isNotNull(), F.struct(*fields)).alias("_keys")
    labelled = rows.select("*", key).join(found, "_keys", "left")
    status = F.when(F.col("peer_level").isNull(), config.UNKNOWN).otherwise(label_of(F.col(value), F.col("peer_median"), threshold))
    return labelled.select(*rows.columns, status.alias("status"), "peer_level", "peer_size", "peer_median")


def level_coverage(results: DataFrame, n_levels: int = len(config.PEER_LEVELS), value: str = "v") -> DataFrame:
    """Per fy and level: rows resolved there, and rows with a value still unresolved after it; 0 in a year without values."""
    per_level = results.groupBy("fy").agg(
        F.count(value).alias("with_value"),
        *[F.count_if(F.col("peer_level") == lv).alias(f"r{lv}") for lv in range(n_levels)],
    )
    stacked = per_level.select(
        "fy",
        "with_value",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(lv).alias("peer_level"), F.col(f"r{lv}").alias("resolved"))
                    for lv in range(n_levels)
                ]
            )
        ),
    )
    w = Window.partitionBy("fy").orderBy("peer_level").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return stacked.select(
        F.col("fy").cast("int").alias("fy"),
        F.col("peer_level").cast("int").alias("peer_level"),
        F.col("resolved").cast("bigint").alias("resolved"),
        (F.col("with_value") - F.sum("resolved").over(w)).cast("bigint").alias("remaining"),
    )


def status_distribution(results: DataFrame) -> DataFrame:
    """Per fy and status: rows and share of all eligible rows of that fy (unknown included)."""
    counts = results.groupBy("fy", "status").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("fy")
    return counts.select(
        F.col("fy").cast("int").alias("fy"),
        "status",
        "rows",
        (F.col("rows") / F.sum("rows").over(w)).alias("share"),
    )


def flags_by_year(results: DataFrame, years, id_cols: list[str]) -> DataFrame:
    """One row per record id: overvalued_{y}, undervalued_{y}, fairly_valued_{y} for each year."""
    aggs = []
    for y in years:
        for s in ("overvalued", "undervalued", "fairly_valued"):
            aggs.append(F.max(F.when((F.col("fy") == y) & (F.col("status") == s), 1).otherwise(0)).alias(f"{s}_{y}"))
    return results.groupBy(*id_cols).agg(*aggs)
