"""Feature-matrix statistics: standardisation, principal components, correlation.

All statistics are distributed tree aggregations over the rows (``Summarizer``,
``Correlation``, MLlib ``PCA``); only the 138-wide results (means, scales,
a 138 x 138 matrix) reach the driver, a size fixed by the feature count.
"""

from __future__ import annotations

from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerval import config


def with_vector(df: DataFrame, col: str = "features", out: str = "vec") -> DataFrame:
    return df.withColumn(out, array_to_vector(F.col(col)))


def scaler_params(train: DataFrame, col: str = "features") -> tuple[list[float], list[float], list[float]]:
    """Means, population deviations and scales (deviation, or 1 when 0) of each feature."""
    v = with_vector(train, col)
    row = v.select(Summarizer.metrics("mean", "variance", "count").summary(F.col("vec")).alias("s")).first()["s"]
    n = int(row["count"])
    means = [float(x) for x in row["mean"].toArray()]
    var_samp = [float(x) for x in row["variance"].toArray()]
    std_pop = [((s * (n - 1) / n) if n > 0 else 0.0) ** 0.5 for s in var_samp]
    scales = [s if s > 0 else 1.0 for s in std_pop]
    return means, std_pop, scales


def standardizer(train: DataFrame, names=config.FEATURES) -> DataFrame:
    """One row per feature position: name, mean, population deviation and scale."""
    schema = "position int, feature string, mean double, std_pop double, scale double"
    if train.isEmpty():
        return train.sparkSession.createDataFrame([], schema)
    means, std_pop, scales = scaler_params(train)
    rows = [(i, names[i], means[i], std_pop[i], scales[i]) for i in range(len(means))]
    return train.sparkSession.createDataFrame(rows, schema)


def standardize(df: DataFrame, means: list[float], scales: list[float], col: str = "features", out: str = "scaled") -> DataFrame:
    """(x - mean) / scale per element, with the fitted parameters as literals."""
    m = F.array(*[F.lit(x) for x in means])
    s = F.array(*[F.lit(x) for x in scales])
    return df.withColumn(out, F.transform(F.col(col), lambda x, i: (x - m[i]) / s[i]))


def pca_variance(train: DataFrame, k: int = 60) -> DataFrame:
    """Explained variance share and running total of the first k components of the standardised rows."""
    schema = "component int, explained_variance_ratio double, cumulative double"
    if train.isEmpty():
        return train.sparkSession.createDataFrame([], schema)
    means, _, scales = scaler_params(train)
    scaled = with_vector(standardize(train, means, scales), "scaled", "svec")
    k = min(k, len(means))
    model = PCA(k=k, inputCol="svec", outputCol="pcs").fit(scaled)
    ratios = [float(x) for x in model.explainedVariance.toArray()]
    rows, total = [], 0.0
    for i, r in enumerate(ratios):
        total += r
        rows.append((i + 1, r, min(total, 1.0)))
    return train.sparkSession.createDataFrame(rows, schema)


def collinear_pairs(matrix: DataFrame, threshold: float = 0.97, names=config.FEATURES) -> DataFrame:
    """Feature pairs (in feature order) with |Pearson correlation| above the threshold; constant features form none."""
    schema = "feature_a string, feature_b string, correlation double"
    if matrix.isEmpty():
        return matrix.sparkSession.createDataFrame([], schema)
    v = with_vector(matrix)
    corr = Correlation.corr(v, "vec", "pearson").first()[0].toArray()
    rows = []
    n = len(names)
    for i in range(n):
        for j in range(i + 1, n):
            c = float(corr[i][j])
            if c == c and abs(c) > threshold:
                rows.append((names[i], names[j], c))
    return matrix.sparkSession.createDataFrame(rows, schema)
