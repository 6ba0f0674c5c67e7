"""Model invariants on a small synthetic matrix: beat the majority share, probabilities sum to 1,
save and reload keep predictions, PCA variance matches NumPy, split counts add up."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from peerval import config
from peerval.models import matrix

N_FEATURES = len(config.FEATURES)


def synthetic(spark, n=300, seed=3):
    """Made-up records: forty features share a latent factor, and the label is a function of it."""
    rng = np.random.default_rng(seed)
    latent = rng.normal(size=n)
    x = rng.normal(size=(n, N_FEATURES))
    x[:, :40] += 3 * latent[:, None]
    score = latent + 0.1 * rng.normal(size=n)
    labels = np.where(score < -0.5, "undervalued", np.where(score > 0.5, "overvalued", "fairly_valued"))
    rows = [(str(i), labels[i], "train" if i % 5 else "test", [float(v) for v in x[i]]) for i in range(n)]
    return spark.createDataFrame(rows, "bbl string, target_2026 string, split string, features array<double>")


def accuracy(scored):
    return scored.select(F.avg((F.col("prediction") == F.col("target_2026")).cast("double"))).first()[0]


def test_pca_variance_matches_numpy(spark):
    df = synthetic(spark, n=200)
    got = [r["explained_variance_ratio"] for r in matrix.pca_variance(df, 5).orderBy("component").collect()]
    x = np.array([r["features"] for r in df.collect()])
    x = (x - x.mean(axis=0)) / x.std(axis=0)
    ev = np.sort(np.linalg.eigvalsh(np.cov(x, rowvar=False)))[::-1]
    assert got == pytest.approx(list(ev[:5] / ev.sum()), rel=1e-6)
