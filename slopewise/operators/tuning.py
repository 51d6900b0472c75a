"""Grid search, prediction and coefficient extraction for fitted ``pyspark.ml`` models."""

from __future__ import annotations

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import LinearRegressionModel
from pyspark.ml.tuning import TrainValidationSplit, TrainValidationSplitModel
from pyspark.sql import DataFrame, SparkSession


def grid_search(
    df: DataFrame,
    estimator: Estimator,
    grid: list[dict],
    label: str,
    train_ratio: float = 0.75,
    seed: int = 12345,
    parallelism: int = 4,
) -> TrainValidationSplitModel:
    """Train-validation search: each parameter map is fitted on ``train_ratio``
    of ``df`` and scored (rmse) on the rest; the best is refitted on all of ``df``.

    Candidates are fitted ``parallelism`` at a time as concurrent Spark jobs.
    Pass a cached ``df``: the split is drawn from it once per candidate.
    """
    tvs = TrainValidationSplit(
        estimator=estimator,
        estimatorParamMaps=grid,
        evaluator=RegressionEvaluator(labelCol=label, predictionCol="prediction", metricName="rmse"),
        trainRatio=train_ratio,
        seed=seed,
        parallelism=parallelism,
    )
    return tvs.fit(df)


def predict(model: Model, df: DataFrame, label: str = "label") -> DataFrame:
    """Applies a fitted model and keeps ``(prediction, label)``."""
    return model.transform(df).select("prediction", label)


def regression_stage(model: Model) -> LinearRegressionModel:
    """The linear regression inside a fitted pipeline (or the model itself)."""
    if isinstance(model, TrainValidationSplitModel):
        model = model.bestModel
    if isinstance(model, PipelineModel):
        for stage in model.stages:
            if isinstance(stage, LinearRegressionModel):
                return stage
        raise ValueError("the pipeline has no linear regression stage")
    if isinstance(model, LinearRegressionModel):
        return model
    raise TypeError(f"not a linear model: {type(model).__name__}")


def coefficients(model: Model, names: list[str] | None = None, spark: SparkSession | None = None) -> DataFrame:
    """``(term, value)`` rows of a fitted linear model, the intercept last.

    Term names default to ``x0, x1, …``.
    """
    lr = regression_stage(model)
    coefs = [float(v) for v in lr.coefficients.toArray()]
    names = names or [f"x{i}" for i in range(len(coefs))]
    rows = list(zip(names, coefs)) + [("intercept", float(lr.intercept))]
    session = spark or SparkSession.getActiveSession()
    return session.createDataFrame(rows, "term string, value double")
