"""Exact group quantiles and row numbers with no group held by one task.

Spark's ``percentile`` aggregate merges every distinct value of a group in
one reducer, a global ``percentile`` merges a whole column in one task, and a
window partitioned by a hot key sorts that key's rows in one task. Here both
come from a distributed sort instead.

Quantiles:

1. (group, value) pairs are counted, combined map-side, so equal values of a
   group, however many, become one row with a count;
2. the pairs are range-partitioned on (group, value), so a group with many
   values spans as many partitions as it needs, and each pair learns how many
   rows of its group come before it in its partition (a window per
   (partition, group) run, bounded by the partition size);
3. a small per-(group, partition) run table gives each run its rank offset
   and the group size; the ranks linear interpolation needs (floor and
   ceiling of p * (n - 1)) are located in their runs and matched to the pair
   holding them, and each quantile is ``(hi - pos) * v[lo] + (pos - lo) *
   v[hi]``, or ``v[lo]`` when the two values are equal, the same rule as
   Spark's ``percentile``.

Row numbers (``with_group_row_number``) range-partition whole rows on (group,
order), number them with ``monotonically_increasing_id`` and add the run
offsets, giving the numbers ``row_number()`` over the group would give.

The sorted pairs or rows are written once as Parquet to a fresh folder of the
shared work area (the session's ``spark.checkpoint.dir``), so every later
read sees the same partitions even if an executor is lost and work is
recomputed, and reads take only the columns they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerval.plans.stages import fresh_dir

PART = "_qpart"
ROW = "_qrow"
KEY = "_qkey"


def _keyed(df: DataFrame, keys: list[str]) -> DataFrame:
    """``df`` with its group keys packed in one struct column (NULL fields compare equal in joins)."""
    return df.withColumn(KEY, F.struct(*keys) if keys else F.struct(F.lit(0).alias("all")))


def numbered(df: DataFrame, order: list[str]) -> DataFrame:
    """Rows in (group, order) order (NULLs first), each with its partition and row number, written once."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(parts, KEY, *order).sortWithinPartitions(KEY, *order)
    rows = ordered.withColumns({PART: F.spark_partition_id(), ROW: F.monotonically_increasing_id()})
    path = fresh_dir(df.sparkSession, "numbered")
    rows.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def runs_of(rows: DataFrame) -> DataFrame:
    """Per (group, partition): rows, first row number, rank offset within the group and group size n."""
    runs = rows.groupBy(KEY, PART).agg(F.count(F.lit(1)).alias("_cnt"), F.min(ROW).alias("_first"))
    group = Window.partitionBy(KEY)
    before = group.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    return runs.withColumns(
        {"_offset": F.coalesce(F.sum("_cnt").over(before), F.lit(0)), "n": F.sum("_cnt").over(group)}
    )


def value_runs(df: DataFrame, value: str) -> DataFrame:
    """Distinct (group, value) pairs with their row counts, in (group, value) order, written once.

    Each pair carries its partition and ``_before``, the rows of its group in
    its partition with a smaller value. Counting pairs first (combined
    map-side) collapses any number of equal values into one row, so the range
    partitioning has distinct keys to split and no task gets a pile of ties.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = df.where(F.col(value).isNotNull()).groupBy(KEY, value).agg(F.count(F.lit(1)).alias("_c"))
    ordered = counts.repartitionByRange(parts, KEY, value).withColumn(PART, F.spark_partition_id())
    # One window partition per (partition, group) run: bounded by the range partition size.
    before = Window.partitionBy(PART, KEY).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    rows = ordered.withColumn("_before", F.coalesce(F.sum("_c").over(before), F.lit(0)))
    path = fresh_dir(spark, "value-runs")
    rows.write.parquet(path)
    return spark.read.parquet(path)


def value_run_table(pairs: DataFrame) -> DataFrame:
    """Per (group, partition): rows, rank offset within the group and group size n."""
    runs = pairs.groupBy(KEY, PART).agg(F.sum("_c").alias("_cnt"))
    group = Window.partitionBy(KEY)
    earlier = group.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    return runs.withColumns(
        {"_offset": F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)), "n": F.sum("_cnt").over(group)}
    )


def _targets(runs: DataFrame, probs: list[float]) -> DataFrame:
    """Ranks each quantile interpolates between, located in their runs, with weights and the group size."""
    picks = []
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        picks.append(F.struct(F.lit(i).alias("qi"), F.lit(0).alias("side"), lo.alias("rank"), (hi - pos).alias("w")))
        picks.append(F.struct(F.lit(i).alias("qi"), F.lit(1).alias("side"), hi.alias("rank"), (pos - lo).alias("w")))
    wanted = runs.select(KEY, PART, "n", "_cnt", "_offset", F.inline(F.array(*picks)))
    inside = (F.col("rank") >= F.col("_offset")) & (F.col("rank") < F.col("_offset") + F.col("_cnt"))
    return wanted.where(inside).select(KEY, PART, "n", (F.col("rank") - F.col("_offset")).alias("_local"), "qi", "side", "w")


def quantiles_of(df: DataFrame, value: str, probs: list[float], names: list[str]) -> DataFrame:
    """One row per group key of ``df`` (keyed): n and one column per probability."""
    pairs = value_runs(df, value)
    targets = _targets(value_run_table(pairs), probs)
    # A target rank falls on the pair whose rows [before, before + count) within the run hold it.
    hit = (F.col("_local") >= F.col("_before")) & (F.col("_local") < F.col("_before") + F.col("_c"))
    picked = pairs.join(targets, [KEY, PART], "inner").where(hit)

    def pick(i: int, side: int, c: str):
        return F.max(F.when((F.col("qi") == i) & (F.col("side") == side), F.col(c)))

    aggs = [F.max("n").alias("n")]
    for i in range(len(probs)):
        aggs += [pick(i, 0, value).alias(f"_lo{i}"), pick(i, 0, "w").alias(f"_wlo{i}"),
                 pick(i, 1, value).alias(f"_hi{i}"), pick(i, 1, "w").alias(f"_whi{i}")]
    wide = picked.groupBy(KEY).agg(*aggs)
    out = []
    for i, nm in enumerate(names):
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        # As Spark's percentile: a whole position, or equal neighbours, give the value itself.
        q = F.when(lo == hi, lo).otherwise(F.col(f"_wlo{i}") * lo + F.col(f"_whi{i}") * hi)
        out.append(q.cast("double").alias(nm))
    return wide.select(KEY, "n", *out)


def group_quantiles(df: DataFrame, keys: list[str], value: str, probs: list[float], names: list[str]) -> DataFrame:
    """Exact, linearly interpolated quantiles of ``value`` per group of ``keys``, and the group's value count n.

    NULL values are ignored and NULL keys form their own groups, as in
    ``groupBy(keys).agg(percentile(value, p))``. With no keys the result is
    one row over the whole column (none when the column has no values).
    """
    result = quantiles_of(_keyed(df, keys).select(KEY, value), value, probs, names)
    return result.select(*[F.col(f"{KEY}.{k}").alias(k) for k in keys], "n", *names)


def group_medians(df: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """Exact median of ``value`` per group of ``keys`` (see ``group_quantiles``), without the count."""
    return group_quantiles(df, keys, value, [0.5], [name]).drop("n")


def with_group_quantiles(df: DataFrame, keys: list[str], value: str, probs: list[float], names: list[str]) -> DataFrame:
    """Each row with a non-NULL value, plus its group's value count ``n`` and quantiles.

    The group table is joined back on the group key: AQE broadcasts it when
    its measured size allows, and otherwise splits the partitions of hot keys
    on the row side (skew join), so a huge group is not one task's join.
    """
    keyed = _keyed(df, keys)
    stats = quantiles_of(keyed.select(KEY, value), value, probs, names)
    # The key struct holds the key columns already; rows need not carry them twice through the shuffle.
    slim = keyed.where(F.col(value).isNotNull()).drop(*keys)
    columns = [F.col(f"{KEY}.{c}").alias(c) if c in keys else F.col(c) for c in df.columns]
    return slim.join(stats, KEY, "inner").select(*columns, "n", *names)


def with_group_row_number(df: DataFrame, keys: list[str], order: list[str], name: str) -> DataFrame:
    """Each row with ``name``: its 1-based position within its group of ``keys`` in ``order`` (NULLs first).

    The same numbers as ``row_number()`` over a window partitioned by the keys,
    but a group is spread over as many tasks as its rows need: the position is
    the run's offset within the group plus the row's place in its run.
    """
    rows = numbered(_keyed(df, keys), order)
    runs = runs_of(rows).select(KEY, PART, "_first", "_offset")
    position = F.col("_offset") + F.col(ROW) - F.col("_first") + 1
    return rows.join(runs, [KEY, PART], "inner").withColumn(name, position.cast("int")).drop(
        KEY, PART, ROW, "_first", "_offset"
    )
