"""Model jobs: fit, evaluate, cross-validate, save, score and explain.

Each job writes its outputs (saved models, result tables) into one run folder
of its stage; the ``results`` table is written last, so its ``_SUCCESS``
marks a finished job, and a finished job is read back instead of refitted.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerval import config
from peerval.models import forest, joint_search, market_price
from peerval.models.linear import N_COMPONENTS, VARIANTS, LinearValuationModel, params_json
from peerval.operators import forecast, metrics, sampling
from peerval.plans import pipeline, stages
from peerval.sources import csv_tables

REPORT_FOLDS = 10
REPORT_SEED = 99
REPORT_SAMPLE = 100000


def finished_run(spark: SparkSession, base: str) -> str | None:
    for d in stages.list_dirs(spark, base):
        if d.rsplit("/", 1)[-1].startswith("run-") and stages.exists(spark, f"{d}/results/_SUCCESS"):
            return d
    return None


def job_run(spark: SparkSession, tables_dir: str, name: str, run_job) -> str:
    """The folder of a finished run of the named job, running it first when there is none."""
    base = stages.stage_dir(spark, tables_dir, name)
    if stages.reuse_enabled(spark):
        done = finished_run(spark, base)
        if done:
            return done
    run = f"{base}/run-{uuid.uuid4().hex[:12]}"
    run_job(run)
    return run


def predictions_of(scored: DataFrame, model: str) -> DataFrame:
    return scored.select(F.lit(model).alias("model"), F.col("target_2026").alias("truth"), "prediction")


def cross_validate(train: DataFrame, names: list[str], k: int, seed: int) -> list[tuple[str, int, float]]:
    """Macro F1 of each fold of each configuration, refitted on the other folds.

    All configurations and folds are fitted together, so the rows are passed
    over a few dozen times in all, not for every single fit.
    """
    folded = sampling.assign_folds(train, k, seed=seed).persist()
    out = []

    def finished(places: list[int], scores: np.ndarray) -> None:
        out.extend((names[place], fold, float(score)) for place, row in zip(places, scores) for fold, score in enumerate(row))

    joint_search.fold_scores(folded, [(VARIANTS[name]["alpha"], VARIANTS[name]["l1_ratio"]) for name in names], k, finished)
    folded.unpersist()
    return sorted(out)


def run_linear_models(spark: SparkSession, tables_dir: str, run: str) -> None:
    """Fit and save the three linear models, with their test scores and principal components."""
    mat = pipeline.training_matrix(spark, tables_dir)
    train = mat.where(F.col("split") == "train").persist()
    test = mat.where(F.col("split") == "test")
    # The penalties differ, the standardiser and the projection do not.
    parts = LinearValuationModel.components(train)
    results, coefs, variance = [], [], []
    # Each fit is a row of short jobs, so the three run side by side.
    with ThreadPoolExecutor(len(VARIANTS)) as pool:
        fits = {name: pool.submit(inheritable_thread_target(spark)(LinearValuationModel.fit_components), *parts, v["alpha"], v["l1_ratio"]) for name, v in VARIANTS.items()}
    for name, fit in fits.items():
        model = fit.result()
        model.save(f"{run}/models/{name}")
        m = metrics.classification_metrics(predictions_of(model.transform(test), name)).first()
        results.append((name, params_json(name), float(m["accuracy"]), float(m["f1_macro"]), float(m["f1_weighted"])))
        cm = model.lr.coefficientMatrix.toArray()
        for ci, label in enumerate(config.LABELS):
            for j in range(cm.shape[1]):
                coefs.append((name, label, j + 1, float(cm[ci][j])))
        ev = model.pca.explainedVariance.toArray()
        for j, r in enumerate(ev):
            variance.append((name, j + 1, float(r)))
    train.unpersist()
    spark.createDataFrame(coefs, "model string, label string, component int, coefficient double").coalesce(1).write.parquet(
        f"{run}/coefficients"
    )
    spark.createDataFrame(variance, "model string, component int, explained_variance_ratio double").coalesce(1).write.parquet(
        f"{run}/explained_variance"
    )
    spark.createDataFrame(
        results, "model string, params_json string, test_accuracy double, test_f1_macro double, test_f1_weighted double"
    ).coalesce(1).write.parquet(f"{run}/results")


def linear_models_run(spark: SparkSession, tables_dir: str) -> str:
    """Folder of the saved linear models; scoring needs no cross-validation, so it does not wait for one."""
    return job_run(spark, tables_dir, "linear_models", lambda run: run_linear_models(spark, tables_dir, run))


def run_linear_job(spark: SparkSession, tables_dir: str, run: str) -> None:
    """Cross-validate the configurations of the saved models and put all their scores in one table."""
    scores = spark.read.parquet(f"{linear_models_run(spark, tables_dir)}/results")
    train = pipeline.training_matrix(spark, tables_dir).where(F.col("split") == "train")
    folds = cross_validate(sampling.stratified_sample(train, REPORT_SAMPLE, seed=REPORT_SEED), list(VARIANTS), REPORT_FOLDS, REPORT_SEED)
    summary = []
    for name in VARIANTS:
        values = [score for model, _, score in folds if model == name]
        mean = sum(values) / len(values)
        summary.append((name, mean, (sum((s - mean) ** 2 for s in values) / len(values)) ** 0.5))
    spark.createDataFrame(folds, "model string, fold int, f1_macro double").coalesce(1).write.parquet(f"{run}/cv_folds")
    validated = spark.createDataFrame(summary, "model string, cv_f1_macro_mean double, cv_f1_macro_std double")
    scores.join(validated, "model").coalesce(1).write.parquet(f"{run}/results")


def linear_run(spark: SparkSession, tables_dir: str) -> str:
    return job_run(spark, tables_dir, "linear_job", lambda run: run_linear_job(spark, tables_dir, run))


def run_forest_job(spark: SparkSession, tables_dir: str, run: str) -> None:
    mat = pipeline.training_matrix(spark, tables_dir)
    model = forest.fit(mat.where(F.col("split") == "train"))
    model.save(f"{run}/model")
    scored = forest.transform(model, mat.where(F.col("split") == "test"))
    m = metrics.classification_metrics(predictions_of(scored, "random_forest")).first()
    forest.split_counts(spark, f"{run}/model").coalesce(1).write.parquet(f"{run}/importance")
    spark.createDataFrame(
        [("random_forest", json.dumps(forest.PARAMS, sort_keys=True), *(float(m[c]) if m else None for c in ("accuracy", "f1_macro", "f1_weighted")))],
        "model string, params_json string, test_accuracy double, test_f1_macro double, test_f1_weighted double",
    ).coalesce(1).write.parquet(f"{run}/results")


def forest_run(spark: SparkSession, tables_dir: str) -> str:
    return job_run(spark, tables_dir, "forest_job", lambda run: run_forest_job(spark, tables_dir, run))


def side_by_side(spark: SparkSession, tables_dir: str, *jobs) -> list:
    """Results of ``jobs``, functions of session and tables folder, that all start from the training matrix.

    The linear models take many short Spark jobs and the forest a few long ones, so together they keep all cores busy.
    """
    if stages.reuse_enabled(spark):
        pipeline.training_matrix(spark, tables_dir)
    with ThreadPoolExecutor(len(jobs)) as pool:
        started = [pool.submit(inheritable_thread_target(spark)(job), spark, tables_dir) for job in jobs]
    return [job.result() for job in started]


# ── Queries ────────────────────────────────────────────────────────────────────


def linear_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardise, project on 60 components and fit three class-balanced penalised multinomial classifiers."""
    return spark.read.parquet(f"{linear_run(spark, tables_dir)}/results")


def cross_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-fold cross-validated macro F1 of each linear configuration on a seed-99 sample of the training records."""
    return spark.read.parquet(f"{linear_run(spark, tables_dir)}/cv_folds")


def model_scoring(spark: SparkSession, tables_dir: str, model: str = "linear_l2") -> DataFrame:
    """Every known record scored with a saved (reloaded) linear model: label and three probabilities."""
    path = f"{linear_models_run(spark, tables_dir)}/models/{model}"
    scored = LinearValuationModel.load(path).transform(pipeline.training_matrix(spark, tables_dir))
    return scored.select(
        "bbl", F.lit(model).alias("model"), "prediction", "p_undervalued", "p_fairly_valued", "p_overvalued", "confidence"
    )


def label_forecast(spark: SparkSession, tables_dir: str, model: str = "linear_l2") -> DataFrame:
    """Next year's label of every known record, by a saved model and the features moved forward one year (stage).

    Without known records there is nothing to learn from or to forecast, and no rows.
    """

    def build():
        matrix = pipeline.forecast_matrix(spark, tables_dir)
        if matrix.isEmpty():
            columns = "bbl string, model string, status_2026 string, forecast_2027 string"
            return spark.createDataFrame([], columns + "".join(f", p_{c} double" for c in config.LABELS))
        scored = LinearValuationModel.load(f"{linear_models_run(spark, tables_dir)}/models/{model}").transform(matrix)
        return scored.select(
            "bbl",
            F.lit(model).alias("model"),
            F.col("target_2026").alias("status_2026"),
            F.col("prediction").alias("forecast_2027"),
            "p_undervalued",
            "p_fairly_valued",
            "p_overvalued",
        )

    return stages.stage(spark, tables_dir, f"forecast_{model}", build)


def run_backtest(spark: SparkSession, tables_dir: str, run: str, variant: str = "linear_l2") -> None:
    """Fit a model on last year's statuses, save it, and write its forecast of each record beside the base year's status."""
    known, coming = (pipeline.backtest_matrix(spark, tables_dir, y) for y in (config.BASE_YEAR - 1, config.BASE_YEAR))
    coming = coming.where(F.col("status_before") != config.UNKNOWN)
    columns = ["bbl", "boro", "status_before", F.col("target_2026").alias("status")]
    if known.isEmpty():
        forecasts = coming.select(*columns, F.lit(None).cast("string").alias("forecast")).limit(0)
    else:
        v = VARIANTS[variant]
        LinearValuationModel.fit(known.persist(), v["alpha"], v["l1_ratio"]).save(f"{run}/model")
        known.unpersist()
        forecasts = LinearValuationModel.load(f"{run}/model").transform(coming).select(*columns, F.col("prediction").alias("forecast"))
    forecasts.write.parquet(f"{run}/forecasts")
    forecast.backtest(spark.read.parquet(f"{run}/forecasts")).coalesce(1).write.parquet(f"{run}/results")


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well last year's model forecasts the labels of the base year, per borough, beside repeating the old status."""
    run = job_run(spark, tables_dir, "forecast_backtest", lambda run: run_backtest(spark, tables_dir, run))
    return spark.read.parquet(f"{run}/results")


def run_market_prices(spark: SparkSession, tables_dir: str, run: str) -> None:
    """Fit the price model on all but the latest year's sales, price every lot, and compare both with that year's sales."""
    market_price.priced_sales(pipeline.sales(spark, tables_dir)).write.parquet(f"{run}/sales")
    sold = spark.read.parquet(f"{run}/sales")
    latest = sold.agg(F.max("sale_year")).first()[0]
    train, test = sold.where(F.col("sale_year") < latest), sold.where(F.col("sale_year") == latest)
    lots = market_price.lot_traits(pipeline.roll(spark, tables_dir), latest)
    if train.isEmpty():
        unpriced = F.lit(None).cast("double").alias("estimate")
        priced_lots, priced_sales = lots.select("*", unpriced), test.select("*", unpriced)
    else:
        market_price.fit(train, f"{run}/model")
        priced_lots, priced_sales = (market_price.estimated(df, f"{run}/model") for df in (lots, test))
    priced_lots.select("bbl", "bldg_class", "gross_sqft", "estimate").write.parquet(f"{run}/estimates")
    market_price.error_report(priced_sales, train).coalesce(1).write.parquet(f"{run}/results")


def market_price_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median relative error of estimated market prices on the latest year's sales, per borough, beside a plain area rate."""
    run = job_run(spark, tables_dir, "market_prices", lambda run: run_market_prices(spark, tables_dir, run))
    return spark.read.parquet(f"{run}/results")


def run_result_tables(spark: SparkSession, tables_dir: str, run: str) -> None:
    """Write the results of the linear models and the forest as CSV tables, then list them as read back."""
    linear, forest_folder = side_by_side(spark, tables_dir, linear_run, forest_run)
    models = linear_models_run(spark, tables_dir)
    scores = {"test_accuracy": "Test Accuracy", "test_f1_macro": "Test F1 Macro", "test_f1_weighted": "Test F1 Weighted",
              "cv_f1_macro_mean": "CV F1 Macro", "cv_f1_macro_std": "CV F1 Std"}
    # All of these tables have one row per model, component or feature, so one sorted file each.
    results = spark.read.parquet(f"{linear}/results").repartition(1).sortWithinPartitions(F.desc("test_f1_macro"), "model")
    tables = {
        "linear_model_results": results.select(
            F.col("model").alias("Model"), *[F.round(c, 4).alias(n) for c, n in scores.items()], F.col("params_json").alias("Best Params")
        )
    }
    variance = spark.read.parquet(f"{models}/explained_variance")
    labels = sorted(config.LABELS)
    for name in VARIANTS:
        weights = LinearValuationModel.load(f"{models}/models/{name}").attribution()
        rows = [(f, *[float(weights[config.LABELS.index(c)][j]) for c in labels]) for j, f in enumerate(config.FEATURES)]
        tables[f"{name}_coefficients"] = spark.createDataFrame(rows, "feature string, " + ", ".join(f"{c} double" for c in labels)).coalesce(1)
        tables[f"{name}_pca_explained_variance"] = (
            variance.where(F.col("model") == name)
            .select((F.col("component") - 1).alias("component"), "explained_variance_ratio")
            .repartition(1)
            .sortWithinPartitions("component")
        )
    importance = spark.read.parquet(f"{forest_folder}/importance")
    tables["feature_importance"] = (
        importance.select(F.col("feature").alias("Feature"), F.col("importance").alias("Importance"))
        .repartition(1)
        .sortWithinPartitions(F.desc("Importance"), "Feature")
    )
    written = []
    for name, table in tables.items():
        csv_tables.write_csv(table, f"{run}/{name}")
        back = csv_tables.read_csv(spark, f"{run}/{name}")
        written.append((name, back.columns, back.count()))
    spark.createDataFrame(written, "table_name string, columns array<string>, rows long").coalesce(1).write.parquet(f"{run}/results")


def model_result_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish scores, coefficients, explained variance and the forest's feature importance as CSV; one row per table."""
    run = job_run(spark, tables_dir, "result_tables", lambda run: run_result_tables(spark, tables_dir, run))
    return spark.read.parquet(f"{run}/results")


def linear_attribution(spark: SparkSession, tables_dir: str, model: str = "linear_l2", top: int = 20) -> DataFrame:
    """Top features per label by absolute weight, component weights mapped back through the loadings."""
    m = LinearValuationModel.load(f"{linear_models_run(spark, tables_dir)}/models/{model}")
    w = m.attribution()
    rows = []
    for ci, label in enumerate(config.LABELS):
        pairs = sorted(((abs(float(w[ci][j])), config.FEATURES[j], float(w[ci][j])) for j in range(w.shape[1])),
                       key=lambda t: (-t[0], t[1]))
        for r, (_, feat, weight) in enumerate(pairs[:top]):
            rows.append((label, r + 1, feat, weight))
    return spark.createDataFrame(rows, "label string, rank int, feature string, weight double")


def forest_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a class-balanced random forest on the unscaled features of all training records, evaluate and save it."""
    return spark.read.parquet(f"{forest_run(spark, tables_dir)}/results")


def forest_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each feature splits a node of the fitted forest, descending."""
    from pyspark.sql import Window

    imp = spark.read.parquet(f"{forest_run(spark, tables_dir)}/importance")
    # One row per model feature (138): the ranking window covers a fixed-size table.
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return imp.withColumn("rank", F.row_number().over(w).cast("int"))


def forest_importance_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unused and weak features, top-ten share and sales-feature share of the forest's importances."""
    return metrics.importance_audit(spark.read.parquet(f"{forest_run(spark, tables_dir)}/importance"))


__all__ = [
    "N_COMPONENTS",
    "cross_validation",
    "forecast_backtest",
    "forest_importance",
    "forest_importance_audit",
    "forest_model_job",
    "label_forecast",
    "linear_attribution",
    "linear_model_job",
    "market_price_model",
    "model_result_tables",
    "model_scoring",
]


def linear_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fitted models ranked by test macro F1 (rounded to 4 decimals), flagged when 3 points below the best."""
    lin = linear_model_job(spark, tables_dir).select("model", F.col("test_f1_macro").alias("f1_macro"))
    return metrics.model_comparison(lin)


LINEAR_FAMILIES = ("linear_l2", "linear_l1", "linear_elasticnet")


def _search_result(spark: SparkSession, base: str, run_search) -> DataFrame:
    """The stored result of a finished search, else that of ``run_search``, which goes on where a stopped one ended."""
    result = f"{base}/result"
    if not (stages.reuse_enabled(spark) and stages.exists(spark, f"{result}/_SUCCESS")):
        base = base if stages.reuse_enabled(spark) else stages.fresh_dir(spark, "search")
        result = f"{base}/result"
        run_search(base).coalesce(1).write.parquet(result)
    return spark.read.parquet(result)


def linear_search_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resume the stopped search of the linear families: keep recorded scores, cross-validate only untried candidates."""
    from peerval.models import tuning

    matrix, ledger = pipeline.training_matrix(spark, tables_dir), pipeline.table(spark, tables_dir, "trial_ledger")
    base = stages.stage_dir(spark, tables_dir, "search_resumed")
    return _search_result(spark, base, lambda root: tuning.search(spark, matrix, root, LINEAR_FAMILIES, ledger))


def linear_search_forced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search the linear families anew, whatever was recorded: per family the number of candidates, the winner and the old best score."""
    from peerval.models import tuning

    matrix, ledger = pipeline.training_matrix(spark, tables_dir), pipeline.table(spark, tables_dir, "trial_ledger")
    base = stages.stage_dir(spark, tables_dir, "search_forced")
    return _search_result(spark, base, lambda root: tuning.forced_summary(tuning.search(spark, matrix, root, LINEAR_FAMILIES), ledger))
