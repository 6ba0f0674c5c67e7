"""Classification metrics and diagnostics.

Metrics start from a prediction table (model, truth, prediction): one
``groupBy(model, truth, prediction).count()`` gives the confusion counts, and
every metric is arithmetic over that small table, so the cost is one pass
over the predictions whatever their number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerval import config
from peerval.operators.quantiles import group_medians

LABELS = config.LABELS


def confusion_counts(pred: DataFrame) -> DataFrame:
    """(model, truth, prediction, n) over all pairs."""
    return pred.groupBy("model", "truth", "prediction").agg(F.count(F.lit(1)).alias("n"))


def class_report(pred: DataFrame) -> DataFrame:
    """Per model and label: precision, recall, F1 (0 where undefined) and support."""
    cc = confusion_counts(pred)
    per = cc.groupBy("model").agg(
        *[
            F.sum(F.when((F.col("truth") == lb) & (F.col("prediction") == lb), F.col("n")).otherwise(0)).alias(f"tp_{i}")
            for i, lb in enumerate(LABELS)
        ],
        *[F.sum(F.when(F.col("prediction") == lb, F.col("n")).otherwise(0)).alias(f"pp_{i}") for i, lb in enumerate(LABELS)],
        *[F.sum(F.when(F.col("truth") == lb, F.col("n")).otherwise(0)).alias(f"sup_{i}") for i, lb in enumerate(LABELS)],
    )
    entries = [
        F.struct(F.lit(lb).alias("label"), F.col(f"tp_{i}").alias("tp"), F.col(f"pp_{i}").alias("pp"), F.col(f"sup_{i}").alias("sup"))
        for i, lb in enumerate(LABELS)
    ]
    long = per.select("model", F.inline(F.array(*entries)))
    precision = F.when(F.col("pp") > 0, F.col("tp") / F.col("pp")).otherwise(F.lit(0.0))
    recall = F.when(F.col("sup") > 0, F.col("tp") / F.col("sup")).otherwise(F.lit(0.0))
    out = long.select("model", "label", precision.alias("precision"), recall.alias("recall"), F.col("sup").cast("bigint").alias("support"))
    f1 = F.when(F.col("precision") + F.col("recall") > 0, 2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(
        F.lit(0.0)
    )
    return out.select("model", "label", "precision", "recall", f1.alias("f1"), "support")


def classification_metrics(pred: DataFrame) -> DataFrame:
    """Per model: pairs, accuracy, macro F1 and support-weighted F1."""
    rep = class_report(pred)
    acc = confusion_counts(pred).groupBy("model").agg(
        F.sum("n").alias("pairs"), F.sum(F.when(F.col("truth") == F.col("prediction"), F.col("n")).otherwise(0)).alias("correct")
    )
    f1s = rep.groupBy("model").agg(
        F.avg("f1").alias("f1_macro"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("f1_weighted"),
    )
    return acc.join(f1s, "model").select(
        "model", F.col("pairs").cast("bigint"), (F.col("correct") / F.col("pairs")).alias("accuracy"), "f1_macro", "f1_weighted"
    )


def confusion_matrix(pred: DataFrame) -> DataFrame:
    """Per model and truth label: zero-filled prediction counts (three rows per model)."""
    cc = confusion_counts(pred)
    models = cc.select("model").distinct()
    grid = models.select("model", F.explode(F.array(*[F.lit(lb) for lb in LABELS])).alias("truth"))
    per = cc.groupBy("model", "truth").agg(
        *[F.sum(F.when(F.col("prediction") == lb, F.col("n")).otherwise(0)).alias(f"pred_{lb}") for lb in LABELS]
    )
    return grid.join(per, ["model", "truth"], "left").select(
        "model", "truth", *[F.coalesce(F.col(f"pred_{lb}"), F.lit(0)).cast("bigint").alias(f"pred_{lb}") for lb in LABELS]
    )


def model_comparison(metrics: DataFrame, gap: float = 0.03) -> DataFrame:
    """Rank models by macro F1 rounded to 4 decimals and flag those more than ``gap`` below the best."""
    m = metrics.select("model", F.round("f1_macro", 4).alias("f1_macro"))
    # One row per model: the ranking window covers a handful of rows.
    w = Window.partitionBy()
    return m.select(
        "model",
        "f1_macro",
        F.rank().over(Window.orderBy(F.col("f1_macro").desc())).cast("int").alias("rank"),
        (F.max("f1_macro").over(w) - F.col("f1_macro")).alias("gap"),
    ).withColumn("flagged", F.col("gap") > gap)


def confidence_profile(probs: DataFrame, thresholds=(0.4, 0.5, 0.6, 0.7, 0.8, 0.9)) -> DataFrame:
    """Share of rows below each confidence threshold and mean confidence per predicted label.

    ``probs`` has ``confidence`` and ``prediction``.
    """
    below = probs.agg(
        *[(F.lit(100.0) * F.avg(F.when(F.col("confidence") < t, 1.0).otherwise(0.0))).alias(f"t{i}") for i, t in enumerate(thresholds)]
    ).select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit("pct_below").alias("measure"), F.lit(str(t)).alias("item"), F.col(f"t{i}").alias("value"))
                    for i, t in enumerate(thresholds)
                ]
            )
        )
    )
    means = probs.groupBy("prediction").agg(F.avg("confidence").alias("value")).select(
        F.lit("mean_confidence").alias("measure"), F.col("prediction").alias("item"), "value"
    )
    return below.unionByName(means)


def label_sanity(known: DataFrame) -> DataFrame:
    """Per label: mean, exact median and sample deviation of value per square foot and market-to-assessed ratio."""
    rows = known.where(F.col("finacttot").isNotNull() & F.col("finmkttot").isNotNull() & F.col("gross_sqft").isNotNull())
    vps = F.col("finacttot") / F.greatest(F.col("gross_sqft"), F.lit(1.0))
    mta = F.col("finmkttot") / F.greatest(F.col("finacttot"), F.lit(1.0))
    measured = rows.select("target_2026", vps.alias("vps"), mta.alias("mta"))
    per = measured.groupBy("target_2026").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("vps").alias("vps_mean"),
        F.stddev_samp("vps").alias("vps_std"),
        F.avg("mta").alias("mta_mean"),
        F.stddev_samp("mta").alias("mta_std"),
    )
    # A label holds a large share of all rows: its medians come from the distributed sort.
    for m in ("vps", "mta"):
        per = per.join(group_medians(measured, ["target_2026"], m, f"{m}_median"), ["target_2026"], "left")
    per = per.select(
        "target_2026", "rows", "vps_mean", "vps_median", "vps_std", "mta_mean", "mta_median", "mta_std"
    )
    # One row per label: the pass flag compares two of those rows.
    w = Window.partitionBy()
    over = F.max(F.when(F.col("target_2026") == "overvalued", F.col("vps_mean"))).over(w)
    under = F.max(F.when(F.col("target_2026") == "undervalued", F.col("vps_mean"))).over(w)
    return per.withColumn("passes", F.coalesce(over > under, F.lit(False)))


def importance_audit(importance: DataFrame, low: float = 500.0, group: tuple[str, ...] = config.SALE_FEATURES) -> DataFrame:
    """Zero and low importances, top-10 share and the share held by a named feature group."""
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    # The importance table has one row per model feature (138).
    r = importance.withColumn("_r", F.row_number().over(w))
    total = F.sum("importance")
    agg = r.agg(
        F.count_if(F.col("importance") == 0).alias("zero_features"),
        F.count_if((F.col("importance") > 0) & (F.col("importance") < low)).alias("low_features"),
        F.sum(F.when(F.col("_r") <= 10, F.col("importance")).otherwise(0)).alias("top10"),
        F.sum(F.when(F.col("feature").isin(list(group)), F.col("importance")).otherwise(0)).alias("grp"),
        total.alias("total"),
    )
    return agg.select(
        F.col("zero_features").cast("bigint"),
        F.col("low_features").cast("bigint"),
        F.when(F.col("total") > 0, F.col("top10") / F.col("total")).otherwise(F.lit(0.0)).alias("top10_share"),
        F.when(F.col("total") > 0, F.col("grp") / F.col("total")).otherwise(F.lit(0.0)).alias("sales_share"),
    )
