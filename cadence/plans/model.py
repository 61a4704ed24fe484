"""A distance model trained on the curated sensor pairs.

The step trainer's distance reading is predicted from the accelerometer's x, y and z
taken at the same instant.  Training uses MLlib's distributed linear regression on the
weighted pairs: each distinct pair carries its number of copies as the row weight, so
repeated pairs count fully without being materialised.  A held-out share of the pairs
measures the error against a constant (mean) prediction.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ["x", "y", "z"]
REPORT_SCHEMA = ("model string, train_rows bigint, train_weight double, test_rows bigint, test_weight double, "
                 "rmse double, mae double, baseline_rmse double, r2 double, intercept double, "
                 "coefficients array<double>")
LABEL = "distanceFromObject"


def _weighted_rmse(df: DataFrame, prediction: str, weight: str):
    err = (F.col(prediction) - F.col(LABEL).cast("double"))
    return F.sqrt(F.sum(F.col(weight) * err * err) / F.sum(weight))


def train_distance_model(pairs: DataFrame, weight: str = "_copies", holdout: float = 0.2,
                         seed: int = 7, reg_param: float = 0.0):
    """Fit ``distanceFromObject ~ x + y + z`` and report held-out error.

    Returns ``(model, report)`` where ``report`` has one row: rows and weight used for
    training and testing, the held-out RMSE and MAE, the RMSE of predicting the training
    mean, the held-out R², and the fitted intercept and coefficients.
    """
    data = pairs.select(*FEATURES, F.col(LABEL).cast("double").alias(LABEL), F.col(weight).cast("double").alias("w"))
    train, test = data.randomSplit([1.0 - holdout, holdout], seed)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    regression = LinearRegression(featuresCol="features", labelCol=LABEL, weightCol="w", regParam=reg_param)
    model = Pipeline(stages=[assembler, regression]).fit(train)
    fitted = model.stages[-1]
    train_stats = train.agg(F.count(F.lit(1)).alias("rows"), F.sum("w").alias("weight"),
                            (F.sum(F.col("w") * F.col(LABEL)) / F.sum("w")).alias("mean")).first()
    scored = model.transform(test).withColumn("baseline", F.lit(train_stats["mean"]))
    test_stats = scored.agg(
        F.count(F.lit(1)).alias("rows"), F.sum("w").alias("weight"),
        _weighted_rmse(scored, "prediction", "w").alias("rmse"),
        (F.sum(F.col("w") * F.abs(F.col("prediction") - F.col(LABEL))) / F.sum("w")).alias("mae"),
        _weighted_rmse(scored, "baseline", "w").alias("baseline_rmse")).first()
    rmse, base = test_stats["rmse"], test_stats["baseline_rmse"]
    r2 = None if rmse is None or not base else 1.0 - (rmse / base) ** 2
    report = pairs.sparkSession.createDataFrame([(
        "linear_regression", train_stats["rows"], train_stats["weight"], test_stats["rows"], test_stats["weight"],
        rmse, test_stats["mae"], base, r2, float(fitted.intercept), [float(c) for c in fitted.coefficients],
    )], REPORT_SCHEMA)
    return model, report
