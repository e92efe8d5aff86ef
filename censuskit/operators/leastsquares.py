"""Linear least squares on sparse feature vectors, for designs with very many one-hot features.

MLlib's exact solver keeps a dense matrix and stops at 4,096 features, and needs
a small penalty when features are redundant (a state fixes its region). Here one
pass over the rows adds up the products of the features that occur together,
and conjugate gradients solve the resulting sparse equations. Of all equally good
solutions they give the one with the smallest standardized coefficients, so
redundant features need no penalty.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml import Estimator, Model
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABEL, ONE = -2, -1  # positions of the label and of the constant 1 among the products
TOLERANCE = 1e-10


def cross_products(rows: DataFrame, features: str, label: str) -> DataFrame:
    """``(i, j, total)``: the sum over all rows of feature i times feature j, for ``i <= j``; pairs that never occur together are absent.

    The label and a constant 1 take part at the positions ``LABEL`` and ``ONE``, so sums and the number of rows are there too.
    """
    vector = F.unwrap_udt(features)
    values = vector.getField("values")
    positions = F.coalesce(vector.getField("indices"), F.sequence(F.lit(0), F.size(values) - 1))
    fixed = F.array(F.struct(F.lit(LABEL), F.col(label).cast("double")), F.struct(F.lit(ONE), F.lit(1.0)))
    kind = "array<struct<i:int,x:double>>"
    entries = rows.select(F.concat(fixed.cast(kind), F.arrays_zip(positions, values).cast(kind)).alias("entries"))
    pairs = entries.select("entries", F.inline("entries")).select("i", "x", F.inline("entries").alias("j", "z")).where("i <= j")
    return pairs.groupBy("i", "j").agg(F.sum(F.col("x") * F.col("z")).alias("total"))


def _multiplier(products: DataFrame, size: int, driver_entries: int) -> Callable[[np.ndarray], np.ndarray]:
    """Multiplies a vector by the symmetric matrix of ``products``: on the driver up to ``driver_entries`` entries, else as a join."""
    if products.count() <= driver_entries:
        held = products.toPandas()
        i, j, total = (held[c].to_numpy() for c in ("i", "j", "total"))
        mirrored = np.where(i == j, 0.0, total)
        return lambda v: np.bincount(i, total * v[j], size) + np.bincount(j, mirrored * v[i], size)
    both = products.unionByName(products.where("i < j").selectExpr("j AS i", "i AS j", "total"))

    def multiply(v: np.ndarray) -> np.ndarray:
        factors = products.sparkSession.createDataFrame(pd.DataFrame({"j": np.arange(size), "v": v}))
        sums = both.join(F.broadcast(factors), "j").groupBy("i").agg(F.sum(F.col("total") * F.col("v")).alias("s")).toPandas()
        return np.bincount(sums["i"], sums["s"], size)

    return multiply


def conjugate_gradients(multiply: Callable[[np.ndarray], np.ndarray], target: np.ndarray, steps: int) -> tuple[np.ndarray, int]:
    """Smallest solution of ``multiply(x) = target`` and the steps taken; an error if ``steps`` are not enough."""
    solution, residual = np.zeros_like(target), target.copy()
    direction, left = residual, residual @ residual
    enough = TOLERANCE**2 * left
    for step in range(steps):
        if left <= enough:
            return solution, step
        image = multiply(direction)
        length = left / (direction @ image)
        solution = solution + length * direction
        residual = residual - length * image
        before, left = left, residual @ residual
        direction = residual + left / before * direction
    raise ArithmeticError(f"least squares did not converge in {steps} steps; some features are almost, but not quite, redundant")


class SparseLeastSquares(Estimator):
    """Fits ``label`` by the vector column ``features`` and an intercept; usable as a stage of an MLlib pipeline.

    Rows without a label or features are ignored; a table without any other row is an error. A feature that
    never varies gets the coefficient 0. The driver holds a few numbers per feature and up to
    ``driver_entries`` products of features; beyond these, every step is a Spark job over the products.
    """

    def __init__(self, features: str = "features", label: str = "label", prediction: str = "prediction", driver_entries: int = 5_000_000):
        super().__init__()
        self.features, self.label, self.prediction, self.driver_entries = features, label, prediction, driver_entries

    def _fit(self, dataset: DataFrame) -> SparseLinearModel:
        rows = dataset.where(F.col(self.label).isNotNull() & F.col(self.features).isNotNull())
        first = rows.select(self.features).first()
        if first is None:
            raise ValueError("no row has both a label and features")
        size = len(first[0])
        products = cross_products(rows, self.features, self.label).persist(StorageLevel.MEMORY_AND_DISK)
        edge = products.where("i < 0 OR i = j").toPandas()

        def totals(i: int) -> np.ndarray:
            part = edge[(edge["i"] == i) & (edge["j"] >= 0)]
            return np.bincount(part["j"], part["total"], size)

        of_one = edge[edge["j"] == ONE].set_index("i")["total"]
        n, label_mean = of_one[ONE], of_one[LABEL] / of_one[ONE]
        own = edge[edge["i"] >= 0]
        squares = np.bincount(own["i"], own["total"], size)
        mean = totals(ONE) / n
        spread = squares - n * mean**2
        varies = spread > 1e-12 * squares
        scale = np.where(varies, 1 / np.sqrt(np.where(varies, spread, 1.0)), 0.0)
        raw = _multiplier(products.where("i >= 0"), size, self.driver_entries)

        def centred(v: np.ndarray) -> np.ndarray:
            v = scale * v
            return scale * (raw(v) - n * mean * (mean @ v))

        solution, steps = conjugate_gradients(centred, scale * (totals(LABEL) - n * mean * label_mean), 100 + 10 * size)
        products.unpersist()
        coefficients = scale * solution
        return SparseLinearModel(coefficients, float(label_mean - mean @ coefficients), steps, self.features, self.prediction)


class SparseLinearModel(Model):
    """A fitted linear model; ``transform`` adds the prediction, without Python on the executors."""

    def __init__(self, coefficients: np.ndarray, intercept: float, steps: int, features: str, prediction: str):
        super().__init__()
        self.coefficients, self.intercept, self.steps = coefficients, intercept, steps
        self.features, self.prediction = features, prediction

    def _transform(self, dataset: DataFrame) -> DataFrame:
        weigh = ElementwiseProduct(scalingVec=Vectors.dense(self.coefficients), inputCol=self.features, outputCol="_terms")
        terms = F.unwrap_udt("_terms").getField("values")
        total = F.aggregate(terms, F.lit(self.intercept), lambda sum_, term: sum_ + term)
        return weigh.transform(dataset).withColumn(self.prediction, total).drop("_terms")
