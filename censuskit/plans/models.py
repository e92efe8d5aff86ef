"""Regression models over the panel, built as Spark MLlib pipelines.

* A ridge regression of regional totals on year and an ordinal region index.
  MLlib's normal-equation solver standardizes features and label, so the
  fitted coefficients solve ``(C + (reg / s) diag(C)) b = c`` with ``C`` the
  population covariance of the features, ``c`` their covariance with the label
  and ``s`` the label's population standard deviation.
* A linear model of district population on year and one-hot state, name and
  region, trained on a seeded 80 % of district rows by sparse least squares.
  The split hashes each row's key, so it does not depend on partitioning or
  row order.

Fitting aggregates the training rows on the executors (one pass builds the
normal equations); only the coefficients reach the driver.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.errors import UnsupportedOperationException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from censuskit.functions.ratios import unit_label
from censuskit.operators.compare import at_levels, complete_units
from censuskit.operators.leastsquares import SparseLeastSquares

STATE, DISTRICT = 40, 500
SPLIT_SEED = 1790


# --------------------------------------------------------------------------- regional ridge


def region_training_rows(panel: DataFrame) -> DataFrame:
    """One row per (year, region): the sum of the state totals, with year as a double."""
    rows = at_levels(panel, [STATE]).where(
        F.col("year").isNotNull() & F.col("region").isNotNull() & F.col("total_population").isNotNull()
    )
    return rows.groupBy("year", "region").agg(F.sum("total_population").cast("double").alias("y"))


def fit_region_ridge(training: DataFrame, reg: float = 0.1) -> PipelineModel:
    """Indexer (most frequent region first, ties alphabetical) -> features (year, index) -> ridge."""
    indexer = StringIndexer(inputCol="region", outputCol="region_index", stringOrderType="frequencyDesc")
    assembler = VectorAssembler(inputCols=["year_d", "region_index"], outputCol="features")
    ridge = LinearRegression(
        featuresCol="features", labelCol="y", regParam=reg, elasticNetParam=0.0, solver="normal", standardization=True
    )
    data = training.withColumn("year_d", F.col("year").cast("double"))
    return Pipeline(stages=[indexer, assembler, ridge]).fit(data)


def region_ridge_forecast(panel: DataFrame, target: int = 2030, reg: float = 0.1) -> DataFrame:
    """Each region's predicted total at ``target`` and its 2020 training total."""
    training = region_training_rows(panel)
    model = fit_region_ridge(training, reg)
    regions = training.groupBy("region").agg(F.max(F.when(F.col("year") == 2020, F.col("y"))).alias("y2020"))
    scored = model.transform(regions.withColumn("year_d", F.lit(float(target))))
    out = scored.select(
        "region",
        F.col("prediction").alias(f"prediction_{target}"),
        F.col("y2020").cast("long").alias("population_2020"),
    )
    return out


def region_model_summary(panel: DataFrame, reg: float = 0.1) -> DataFrame:
    """Coefficient table of the regional ridge model, intercept last, with fit metrics on every row.

    Standard errors, t and p values come from MLlib's normal-equation summary
    and are null where it cannot provide them.
    """
    training = region_training_rows(panel).persist(StorageLevel.MEMORY_AND_DISK)
    model = fit_region_ridge(training, reg)
    lr: LinearRegressionModel = model.stages[-1]
    summary = lr.summary
    terms = ["year", "region_index", "intercept"]
    estimates = [*lr.coefficients.toArray().tolist(), lr.intercept]

    def metric(name: str) -> list[float | None]:
        try:
            values = list(getattr(summary, name))
        except UnsupportedOperationException:
            return [None] * len(terms)
        return [None if v is None or math.isnan(v) else float(v) for v in values]

    se, tv, pv = metric("coefficientStandardErrors"), metric("tValues"), metric("pValues")
    rows = [
        (t, float(e), se[i], tv[i], pv[i], float(summary.meanSquaredError), float(summary.rootMeanSquaredError),
         float(summary.r2), int(summary.totalIterations))
        for i, (t, e) in enumerate(zip(terms, estimates))
    ]
    schema = T.StructType(
        [
            T.StructField("term", T.StringType()),
            T.StructField("estimate", T.DoubleType()),
            T.StructField("std_error", T.DoubleType()),
            T.StructField("t_value", T.DoubleType()),
            T.StructField("p_value", T.DoubleType()),
            T.StructField("mse", T.DoubleType()),
            T.StructField("rmse", T.DoubleType()),
            T.StructField("r2", T.DoubleType()),
            T.StructField("iterations", T.IntegerType()),
        ]
    )
    training.unpersist()
    return panel.sparkSession.createDataFrame(rows, schema)


# --------------------------------------------------------------------------- district model


def district_rows(panel: DataFrame, seed: int = SPLIT_SEED, train_share: float = 0.8) -> DataFrame:
    """District rows with a known total, marked ``train`` by a seeded hash of their key."""
    rows = at_levels(panel, [DISTRICT]).where(F.col("total_population").isNotNull())
    bucket = F.pmod(F.xxhash64(F.col("unique_key"), F.col("state_abbr"), F.col("name"), F.lit(seed)), F.lit(10_000))
    return rows.select(
        "unique_key",
        "state_abbr",
        "name",
        "region",
        F.col("year").cast("double").alias("year_d"),
        F.col("total_population").cast("double").alias("label"),
        (bucket < int(train_share * 10_000)).alias("train"),
    )


def fit_district_model(rows: DataFrame) -> PipelineModel:
    """Encoders fitted on all rows (as the split is made after encoding), regression on the train rows."""
    cats = ["state_abbr", "name", "region"]
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in cats]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in cats], outputCols=[f"{c}_oh" for c in cats])
    assembler = VectorAssembler(inputCols=["year_d", *[f"{c}_oh" for c in cats]], outputCol="features")
    encoding = Pipeline(stages=[*indexers, encoder, assembler]).fit(rows)
    train = encoding.transform(rows.where("train")).persist(StorageLevel.MEMORY_AND_DISK)
    regression = SparseLeastSquares().fit(train)
    train.unpersist()
    return PipelineModel(stages=[*encoding.stages, regression])


def district_forecast(panel: DataFrame, target: int = 2030, seed: int = SPLIT_SEED) -> DataFrame:
    """Predicted ``target`` population of every district (by name) present once in each census year."""
    rows = district_rows(panel, seed)
    model = fit_district_model(rows)
    units = complete_units(at_levels(panel, [DISTRICT]), ["state_abbr", "name"])
    latest = Window.partitionBy("state_abbr", "name").orderBy(F.col("year").desc())
    per_unit = units.groupBy("state_abbr", "name").agg(
        *[F.max(F.when(F.col("year") == y, F.col("total_population"))).alias(f"population_{y}") for y in (2000, 2010, 2020)]
    )
    regions = (
        units.where(F.col("region").isNotNull())
        .withColumn("_r", F.row_number().over(latest))
        .where(F.col("_r") == 1)
        .select("state_abbr", "name", "region")
    )
    unit_rows = per_unit.join(regions, ["state_abbr", "name"], "left").withColumn("year_d", F.lit(float(target)))
    scored = model.transform(unit_rows)
    return scored.select(
        F.lit(target).cast("int").alias("year"),
        unit_label("state_abbr", "name").alias("distinct_id"),
        "state_abbr",
        "name",
        "region",
        F.col("prediction").alias(f"predicted_population_{target}"),
        "population_2000",
        "population_2010",
        "population_2020",
    )


def district_model_evaluation(panel: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """RMSE and R2 of the district model on the held-out rows, with the row counts of both parts."""
    rows = district_rows(panel, seed)
    model = fit_district_model(rows)
    test = model.transform(rows.where(~F.col("train")))
    err = F.col("label") - F.col("prediction")
    stats = test.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop("label") * F.count(F.lit(1))).alias("_sst"),
    )
    train_rows = rows.where("train").agg(F.count(F.lit(1)).alias("train_rows"))
    both = stats.unionByName(train_rows, allowMissingColumns=True).agg(
        F.max("rmse").alias("rmse"),
        F.max(F.when(F.col("_sst") > 0, F.lit(1.0) - F.col("_sse") / F.col("_sst"))).alias("r2"),
        F.max("train_rows").cast("long").alias("train_rows"),
        F.max("test_rows").cast("long").alias("test_rows"),
    )
    return both
