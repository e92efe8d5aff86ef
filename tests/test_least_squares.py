"""Sparse least squares against numpy, known coefficients and its own distributed form."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from censuskit.operators.leastsquares import SparseLeastSquares


def small_rows(seed: int = 3, n: int = 60):
    """Year, a one-hot group of four and its redundant one-hot pair of groups, with a noisy label."""
    rng = np.random.default_rng(seed)
    group = rng.integers(0, 4, n)
    x = np.column_stack([rng.choice([2000.0, 2010.0, 2020.0], n), np.eye(4)[group], np.eye(2)[group // 2]])
    return x, 40 * x[:, 0] + 1000 * group + rng.normal(0, 50, n)


@pytest.mark.parametrize("driver_entries", [1_000, 0])
def test_equals_numpy_with_redundant_features(spark, driver_entries):
    x, y = small_rows()
    vectors = [Vectors.dense(r) if i % 2 else Vectors.sparse(len(r), np.flatnonzero(r).tolist(), r[r != 0].tolist()) for i, r in enumerate(x)]
    rows = spark.createDataFrame([(i, v, float(t)) for i, (v, t) in enumerate(zip(vectors, y))], ["id", "features", "label"])
    model = SparseLeastSquares(driver_entries=driver_entries).fit(rows)
    got = [r.prediction for r in model.transform(rows).orderBy("id").collect()]
    design = np.column_stack([x, np.ones(len(x))])
    coefficients, *_ = np.linalg.lstsq(design, y, rcond=None)
    assert np.allclose(got, design @ coefficients, rtol=1e-8)


def test_ten_thousand_one_hot_features(spark):
    rows = spark.range(30_000).select(
        (F.col("id") % 10_000).cast("double").alias("unit"), (F.col("id") / 10_000).cast("int").cast("double").alias("decade")
    ).withColumn("label", F.col("decade") * 7 + F.col("unit") % 101)
    encoded = OneHotEncoder(inputCols=["unit"], outputCols=["unit_oh"], dropLast=False).fit(rows).transform(rows)
    data = VectorAssembler(inputCols=["decade", "unit_oh"], outputCol="features").transform(encoded)
    model = SparseLeastSquares().fit(data)
    assert len(model.coefficients) == 10_001
    assert model.coefficients[0] == pytest.approx(7, rel=1e-8)
    worst = model.transform(data).agg(F.max(F.abs(F.col("prediction") - F.col("label")))).first()[0]
    assert worst < 1e-6


def test_constant_label_missing_values_and_empty_table(spark):
    pairs = [(Vectors.dense([1.0, 5.0]), 3.0), (Vectors.dense([2.0, 5.0]), 3.0), (Vectors.dense([9.0, 5.0]), None)]
    rows = spark.createDataFrame(pairs, ["features", "label"])
    model = SparseLeastSquares().fit(rows)
    assert model.coefficients.tolist() == [0.0, 0.0] and model.intercept == pytest.approx(3.0)
    with pytest.raises(ValueError):
        SparseLeastSquares().fit(rows.where("label > 99"))
