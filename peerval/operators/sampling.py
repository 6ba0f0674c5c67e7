"""Reproducible samples, splits and folds.

Every selection ranks rows by a seeded 64-bit hash of what identifies them, so
it depends only on the seed and the rows, never on input order or partitioning.
A column ``row_id``, derived from raw values, identifies rows where there is one:
computed values can differ in their last digit with the order they are summed in.

Ranking a whole class with one window would put the class (possibly half
the table) in one task. Instead the hash's top bits name one of ``2**bits``
buckets whose order agrees with the hash order; a small aggregate counts rows
per (class, bucket), a window over that small table gives each bucket its
starting offset, and rows are ranked only within their bucket. The offset
table has at most classes x 65,536 rows, a proven bound, so it is broadcast.

Splits and samples take the first rows of each class. They need no ranks, only
the hash of the last row taken, so the rows are not shuffled (``picked``).
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerval import config

BUCKET_BITS = 16
ROW_ID = "row_id"


def row_hash(df: DataFrame, seed: int, cols: list[str] | None = None) -> Column:
    """Seeded hash of the given columns, else of ``row_id``, else of all columns; NULLs count by their place."""
    cols = [ROW_ID] if ROW_ID in df.columns else cols or df.columns
    return F.xxhash64(F.lit(seed), *[x for c in cols for x in (F.col(c), F.col(c).isNull())])


def ranked(df: DataFrame, by: list[str], seed: int, bits: int = BUCKET_BITS, cols: list[str] | None = None) -> DataFrame:
    """Adds ``_rank`` (1-based) within each group of ``by``, ordered by the seeded row hash."""
    h = row_hash(df, seed, cols)
    h2 = row_hash(df, seed + 1, cols)
    keyed = df.withColumn("_h", h).withColumn("_h2", h2).withColumn("_bucket", F.shiftright("_h", 64 - bits))
    counts = keyed.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*by, "_bucket", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*by, "_bucket").orderBy("_h", "_h2")
    out = keyed.join(F.broadcast(offsets), [*by, "_bucket"]).withColumn(
        "_rank", F.col("_offset") + F.row_number().over(within)
    )
    return out.drop("_bucket", "_offset", "_h2")


def class_counts(df: DataFrame, label: str) -> dict[str, int]:
    """Rows per class (one row per class reaches the driver)."""
    return {r[label]: int(r["n"]) for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def split_quotas(counts: dict[str, int], share: float) -> dict[str, int]:
    """Exact per-class test quotas: T = ceil(share * N) by largest remainders.

    Equal remainders favour the larger class, then the label that sorts first.
    """
    n = sum(counts.values())
    total = math.ceil(share * n - 1e-9)
    quotas = {c: total * k // n for c, k in counts.items()}
    left = total - sum(quotas.values())
    order = sorted(counts, key=lambda c: (-(total * counts[c] % n), -counts[c], c))
    for c in order[:left]:
        quotas[c] += 1
    return quotas


def quota_of(quotas: dict[str, int], label: Column) -> Column:
    """The quota of each row's class as a column; 0 for classes without one (and when there are none)."""
    if not quotas:
        return F.lit(0)
    q = F.create_map(*[x for c, k in quotas.items() for x in (F.lit(c), F.lit(k))])
    return F.coalesce(q[label], F.lit(0))


def last_picked(df: DataFrame, by: str, quotas: dict[str, int], seed: int) -> list | None:
    """The hashes of the last row that each class's quota takes; None if a row left out has the same."""
    keyed = df.select(by, row_hash(df, seed).alias("_h"), row_hash(df, seed + 1).alias("_h2"))
    keyed = keyed.withColumn("_bucket", F.shiftright("_h", 64 - BUCKET_BITS))
    before = Window.partitionBy(by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = keyed.groupBy(by, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    open_ = counts.withColumn("_open", quota_of(quotas, F.col(by)) - F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # One bucket a class holds its last row.
    last = open_.where((F.col("_open") > 0) & (F.col("_open") <= F.col("_n"))).drop("_n")
    place = F.row_number().over(Window.partitionBy(by).orderBy("_h", "_h2")) - F.col("_open")
    near = keyed.join(F.broadcast(last), [by, "_bucket"]).withColumn("_place", place).where(F.col("_place").isin(0, 1)).collect()
    after = {(r[by], r["_h"], r["_h2"]) for r in near if r["_place"] == 1}
    found = [(r[by], r["_h"], r["_h2"]) for r in near if r["_place"] == 0]
    return None if after & {*found} else found


def picked(df: DataFrame, by: str, quotas: dict[str, int], seed: int) -> DataFrame:
    """Adds ``_picked``: whether a row is among the first of its class, as many as the class's quota, by seeded hash."""
    last = last_picked(df, by, quotas, seed)
    if last is None:  # equal rows, of which some are taken and some are not
        return ranked(df, [by], seed).withColumn("_picked", F.col("_rank") <= quota_of(quotas, F.col(by))).drop("_rank", "_h")
    h, h2 = row_hash(df, seed), row_hash(df, seed + 1)
    taken = [(F.col(by) == c) & ((h < at) | ((h == at) & (h2 <= at2))) for c, at, at2 in last]
    return df.withColumn("_picked", F.coalesce(reduce(or_, taken, F.lit(False)), F.lit(False)))


def stratified_split(df: DataFrame, label: str = "target_2026", test: float = 0.2, seed: int = config.SEED) -> DataFrame:
    """Adds ``split`` ('train' / 'test') with exact per-class test quotas."""
    quotas = split_quotas(class_counts(df, label), test)
    return picked(df, label, quotas, seed).withColumn("split", F.when(F.col("_picked"), "test").otherwise("train")).drop("_picked")


def sample_quotas(counts: dict[str, int], n: int) -> dict[str, int]:
    """ceil(n * n_c / N) per class, then the surplus over n removed one row per class (classes in label order)."""
    total = sum(counts.values())
    quotas = {c: math.ceil(n * k / total) for c, k in counts.items()}
    surplus = sum(quotas.values()) - n
    for c in sorted(quotas):
        if surplus <= 0:
            break
        if quotas[c] > 0:
            quotas[c] -= 1
            surplus -= 1
    return quotas


def stratified_sample(df: DataFrame, n: int, label: str = "target_2026", seed: int = config.SEED) -> DataFrame:
    """Label-stratified sample of exactly min(n, rows) rows."""
    counts = class_counts(df, label)
    if sum(counts.values()) <= n:
        return df
    quotas = sample_quotas(counts, n)
    return picked(df, label, quotas, seed).where("_picked").drop("_picked")


def uniform_sample(df: DataFrame, n: int, seed: int = config.SEED) -> DataFrame:
    """Exactly min(n, rows) rows, each equally likely: the n smallest seeded hashes."""
    r = ranked(df.withColumn("_all", F.lit(1)), ["_all"], seed, cols=df.columns)
    return r.where(F.col("_rank") <= n).drop("_rank", "_h", "_all")


def assign_folds(df: DataFrame, k: int, label: str = "target_2026", seed: int = config.SEED) -> DataFrame:
    """Adds ``fold`` in 0..k-1: the hash rank within each class modulo k, so fold sizes differ by at most one."""
    r = ranked(df, [label], seed)
    return r.withColumn("fold", ((F.col("_rank") - 1) % k).cast("int")).drop("_rank", "_h")


def balanced_weights(df: DataFrame, label: str = "target_2026") -> DataFrame:
    """One row per label: rows and weight N / (L * n_c)."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy()
    # The per-label table has one row per class, so a global window over it is trivial.
    return counts.select(
        label,
        "rows",
        (F.sum("rows").over(w) / (F.count(F.lit(1)).over(w) * F.col("rows"))).alias("weight"),
    )


def majority_baseline(df: DataFrame, label: str = "target_2026") -> DataFrame:
    """The most frequent label (ties: the label sorting first), its share and the row count.

    Works on the per-label count table, which has one row per class.
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    ranked_counts = counts.select(
        label,
        "n",
        F.sum("n").over(Window.partitionBy()).alias("rows"),
        F.row_number().over(Window.orderBy(F.col("n").desc(), F.col(label).asc())).alias("_r"),
    )
    return ranked_counts.where(F.col("_r") == 1).select(
        F.col(label).alias("majority_class"), (F.col("n") / F.col("rows")).alias("share"), "rows"
    )
