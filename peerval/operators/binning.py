"""Peer-group bins: decade of construction, residential-size quintiles, market-value ventiles.

NULLs of a binned column are filled with its median, then quantile edges are
computed over the eligible rows with exact, linearly interpolated quantiles
from a distributed sort (``quantiles.group_quantiles``, so no task holds a
whole column). Both columns share one sort for the medians and one for the
edges (stacked as (column, value) rows). Repeated edges are dropped, and the
few edges are brought to the driver as literals, so assigning a bin is a
plain projection with no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerval import config
from peerval.operators.quantiles import group_quantiles


def decade_bin(c: str | Column) -> Column:
    """floor(coalesce(x, 0) / 10) * 10 as integer text; NULL and 0 share '0'."""
    x = F.col(c) if isinstance(c, str) else c
    return (F.floor(F.coalesce(x, F.lit(0.0)) / 10) * 10).cast("bigint").cast("string")


def dedupe_sorted(edges: list[float]) -> list[float]:
    out: list[float] = []
    for e in edges:
        if not out or e != out[-1]:
            out.append(e)
    return out


def quantile_edges(df: DataFrame, x: Column, q: int, approx_accuracy: int | None = None) -> list[float]:
    """Distinct quantile edges at 0, 1/q, ..., 1 of x (exact and interpolated unless approximate)."""
    probs = [i / q for i in range(q + 1)]
    if approx_accuracy is None:
        names = [f"e{i}" for i in range(len(probs))]
        row = group_quantiles(df.select(x.alias("_x")), [], "_x", probs, names).first()
        if row is None:
            return []
        edges = [row[nm] for nm in names]
    else:
        row = df.agg(
            F.min(x).alias("lo"),
            F.max(x).alias("hi"),
            F.percentile_approx(x, [p for p in probs[1:-1]], approx_accuracy).alias("inner"),
        ).first()
        if row["lo"] is None:
            return []
        edges = [row["lo"], *sorted(row["inner"]), row["hi"]]
    if not edges:
        return []
    return dedupe_sorted([float(e) for e in edges])


def bin_label(x: Column, edges: list[float], labels: list[str]) -> Column:
    """Right-closed bins over the edges, the first including the minimum.

    Bin k holds edge(k-1) < x <= edge(k); the label index is the number of
    inner edges below x. With a single edge every row gets the first label.
    """
    if not edges:
        return F.lit(None).cast("string")
    inner = edges[1:-1]
    idx = F.lit(0)
    for e in inner:
        idx = idx + F.when(x > F.lit(e), 1).otherwise(0)
    return F.element_at(F.array(*[F.lit(l) for l in labels[: max(len(edges) - 1, 1)]]), idx + 1)


def column_quantiles(df: DataFrame, columns: dict[str, Column], probs: list[float]) -> dict[str, list[float | None]]:
    """Exact quantiles of several columns from one distributed sort: the columns are stacked as
    (column, value) rows and grouped by column name. Columns without values are absent."""
    if not columns:
        return {}
    stacked = df.select(
        F.inline(F.array(*[F.struct(F.lit(n).alias("column"), c.cast("double").alias("value")) for n, c in columns.items()]))
    )
    names = [f"q{i}" for i in range(len(probs))]
    rows = group_quantiles(stacked, ["column"], "value", probs, names).collect()
    return {r["column"]: [r[nm] for nm in names] for r in rows}


def bin_plan(
    eligible: DataFrame,
    resarea_col: str = "residential_area_gross",
    mktval_col: str = "finmkttot_fy2025",
    mkt_q: int = config.MKTVAL_QUANTILES,
    approx_accuracy: int | None = None,
) -> dict:
    """Edges and filled columns of both quantile bins over the eligible rows."""
    specs = [
        (name, c, labels)
        for name, c, labels in (
            ("resarea_bin", resarea_col, list(config.RESAREA_LABELS)),
            ("mktval_bin", mktval_col, [f"q{i + 1}" for i in range(mkt_q)]),
        )
        if c in eligible.columns
    ]
    # The NULL-filling medians of all columns come from one sort, and so do all exact edges.
    medians = column_quantiles(eligible, {c: F.col(c) for _, c, _ in specs}, [0.5])
    xs = {c: F.coalesce(F.col(c), F.lit(float(medians[c][0]))) if c in medians else F.col(c) for _, c, _ in specs}
    exact = [(name, c, labels) for name, c, labels in specs if not (approx_accuracy is not None and name == "mktval_bin")]
    probs = sorted({i / len(labels) for _, _, labels in exact for i in range(len(labels) + 1)})
    edge_values = column_quantiles(eligible, {c: xs[c] for _, c, _ in exact}, probs)
    plan = {}
    for name, c, labels in specs:
        q = len(labels)
        if (name, c, labels) in exact:
            values = edge_values.get(c)
            at = dict(zip(probs, values)) if values else {}
            edges = dedupe_sorted([float(at[i / q]) for i in range(q + 1)]) if at else []
        else:
            edges = quantile_edges(eligible, xs[c], q, approx_accuracy)
        plan[name] = {"x": xs[c], "edges": edges, "labels": labels, "source": c}
    return plan


def assign_bins(eligible: DataFrame, plan: dict, yrbuilt_col: str = "yrbuilt") -> DataFrame:
    """Adds yrbuilt_bin, resarea_bin and mktval_bin (those whose source column exists)."""
    cols = {}
    if yrbuilt_col in eligible.columns:
        cols["yrbuilt_bin"] = decade_bin(yrbuilt_col)
    for name, p in plan.items():
        cols[name] = bin_label(p["x"], p["edges"], p["labels"])
    return eligible.withColumns(cols)


def edge_table(eligible: DataFrame, plan: dict) -> DataFrame:
    """One row per bin: its edges and the number of eligible rows in it."""
    spark = eligible.sparkSession
    rows = []
    for name, p in plan.items():
        edges, labels = p["edges"], p["labels"]
        if len(edges) == 1:
            rows.append((name, labels[0], edges[0], edges[0]))
        for k in range(len(edges) - 1):
            rows.append((name, labels[k], edges[k], edges[k + 1]))
    bins = spark.createDataFrame(rows, "column_name string, bin_label string, lower_edge double, upper_edge double")
    counts = (
        eligible.select(F.stack(F.lit(len(plan)), *[x for n in plan for x in (F.lit(n), F.col(n))]).alias("column_name", "bin_label"))
        .groupBy("column_name", "bin_label")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return bins.join(counts, ["column_name", "bin_label"], "left").select(
        "column_name", "bin_label", "lower_edge", "upper_edge", F.coalesce("rows", F.lit(0)).alias("rows")
    )
