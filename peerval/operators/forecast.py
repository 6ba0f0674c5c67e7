"""Forecasting the next year's label: the feature window moved forward, and how far the features have moved.

Features are defined over columns named for the years 2020 to 2025. Moving the
window means handing the same definitions later values under those names, so
a model reads each value at the place where it learned it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerval import config
from peerval.operators.metrics import classification_metrics
from peerval.operators.panel import history_column
from peerval.operators.quantiles import group_quantiles

LEAST_SHARE = 0.0001


def year_later(labelled: DataFrame) -> DataFrame:
    """``labelled`` with each history column holding the following year's value; the latest is the record's own."""
    later = {}
    for y in config.HISTORY_YEARS:
        newest = y == config.HISTORY_YEARS[-1]
        for m in config.MEASURES:
            later[history_column(m, y)] = F.col(m if newest else history_column(m, y + 1))
        for s in config.LABELS:
            own = F.coalesce(F.col("target_2026") == s, F.lit(False)).cast("int")
            later[f"{s}_{y}"] = own if newest else F.col(f"{s}_{y + 1}")
    return labelled.select(*[later[c].alias(c) if c in later else F.col(c) for c in labelled.columns])


def feature_drift(old: DataFrame, new: DataFrame, names=config.FEATURES) -> DataFrame:
    """Per feature: means and population stability index between two tables of ``features`` arrays.

    Bins are bounded by the deciles of the old values; a share below
    ``LEAST_SHARE`` counts as that much. No rows when ``old`` is empty.
    """
    old_values = old.select(F.posexplode("features").alias("place", "value"), F.lit(1).alias("old"))
    new_values = new.select(F.posexplode("features").alias("place", "value"), F.lit(0).alias("old"))
    deciles = [f"d{i}" for i in range(1, 10)]
    edges = group_quantiles(old_values, ["place"], "value", [i / 10 for i in range(1, 10)], deciles)
    edges = edges.select("place", F.array(*deciles).alias("edges"))  # one row per feature
    bin_of = F.size(F.array_distinct(F.filter("edges", lambda e: e < F.col("value"))))
    bins = (
        old_values.unionByName(new_values)
        .join(F.broadcast(edges), "place")
        .groupBy("place", bin_of.alias("bin"))
        .agg(
            F.sum("old").alias("n_old"),
            F.sum(1 - F.col("old")).alias("n_new"),
            F.sum(F.col("value") * F.col("old")).alias("sum_old"),
            F.sum(F.col("value") * (1 - F.col("old"))).alias("sum_new"),
        )
    )
    totals = bins.groupBy("place").agg(*[F.sum(c).alias(f"all_{c}") for c in ("n_old", "n_new", "sum_old", "sum_new")])
    p = F.greatest(F.col("n_old") / F.col("all_n_old"), F.lit(LEAST_SHARE))
    q = F.greatest(F.coalesce(F.try_divide("n_new", "all_n_new"), F.lit(0.0)), F.lit(LEAST_SHARE))
    psi = bins.join(totals, "place").groupBy("place").agg(
        F.first(F.col("all_sum_old") / F.col("all_n_old")).alias("old_mean"),
        F.first(F.try_divide("all_sum_new", "all_n_new")).alias("new_mean"),
        F.sum((q - p) * F.log(q / p)).alias("psi"),
    )
    feature = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("place") + 1)
    return psi.select((F.col("place") + 1).alias("position"), feature.alias("feature"), "old_mean", "new_mean", "psi")


def status_of(year: int):
    """The status of a labelled record in ``year``; unknown where no flag is set."""
    if year == config.BASE_YEAR:
        return F.col("target_2026")
    status = F.lit(config.UNKNOWN)
    for s in config.LABELS:
        status = F.when(F.col(f"{s}_{year}") == 1, s).otherwise(status)
    return status


def before_year(labelled: DataFrame, year: int, history: int = 5) -> DataFrame:
    """``labelled`` as it stood when fiscal year ``year`` was still to come.

    The label column holds the status of ``year`` and ``status_before`` that of the
    year before. The last ``history`` years before ``year`` stand under the names
    of the years before the base year, where a model finds them; columns of
    earlier years are left out.
    """
    back = config.BASE_YEAR - year
    names = config.HISTORY_YEARS[-history:]
    if names[0] - back < config.HISTORY_YEARS[0]:
        raise ValueError(f"no {history} years of history before {year}")
    moved = {"target_2026": status_of(year)}
    for y in config.HISTORY_YEARS:
        columns = {history_column(m, y): history_column(m, y - back) for m in config.MEASURES}
        columns |= {f"{s}_{y}": f"{s}_{y - back}" for s in config.LABELS}
        moved |= {name: F.col(source) if y in names else None for name, source in columns.items()}
    kept = [(c, moved.get(c, F.col(c))) for c in labelled.columns]
    return labelled.select(*[value.alias(c) for c, value in kept if value is not None], status_of(year - 1).alias("status_before"))


def backtest(forecasts: DataFrame) -> DataFrame:
    """Per borough: how often forecasts met the status that came, beside repeating the year before's.

    ``forecasts`` has boro, status_before, status and forecast, all of them known.
    """
    changed = F.col("status_before") != F.col("status")
    counts = forecasts.groupBy("boro").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(changed).alias("changed"),
        F.count_if(changed & (F.col("forecast") == F.col("status"))).alias("changes_found"),
    )
    for name, guess in (("model", "forecast"), ("repeat", "status_before")):
        pairs = forecasts.select(F.col("boro").alias("model"), F.col("status").alias("truth"), F.col(guess).alias("prediction"))
        scores = classification_metrics(pairs).select(
            F.col("model").alias("boro"), F.col("accuracy").alias(f"{name}_accuracy"), F.col("f1_macro").alias(f"{name}_f1_macro")
        )
        counts = counts.join(scores, "boro")
    return counts
