"""Operators over DataFrames of ``(label, features)`` examples and listings.

The names below are the toolkit's public operator set; each is a Spark job
built from aggregations, joins, range partitioning and grouped functions:

- aggregates: :func:`example_count`, :func:`vec_sum`, :func:`gradient_sum`, :func:`moments`
- whole-table trainers: :func:`batch_gd`, :func:`sgd`, :func:`sgd_momentum`, :func:`accumulated_gd`
- per-key trainers: :func:`batch_gd_by_key`, :func:`sgd_by_key`, :func:`sgd_momentum_by_key`
- exact fits and diagnostics: :func:`least_squares`, :func:`stability_bound`
- encoders: :func:`index_categories`, :func:`one_hot_encode`, :func:`assemble_features`
- models: :func:`fit_linear`, :func:`fit_pipeline`, :func:`grid_search`, :func:`predict`,
  :func:`coefficients`
- metrics: :func:`rmse`, :func:`r2`, :func:`explained_variance`, :func:`residuals`
- frames: :func:`cast_label`, :func:`holdout_split`
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.operators.aggregates import example_count, gradient_sum, moments, vec_sum
from slopewise.operators.descent import batch_descent, finite_weights, least_squares, stability_bound
from slopewise.operators.frames import cast_label, holdout_split
from slopewise.operators.metrics import regression_metrics, residuals
from slopewise.operators.models import fit_linear, fit_pipeline
from slopewise.operators.sequential import accumulated_pass, ordered_pass
from slopewise.operators.tuning import coefficients, grid_search, predict


def infer_width(df: DataFrame, features: str = "features") -> int:
    """The common width of a feature column; raises when widths differ or a vector is null."""
    row = df.agg(
        F.min(F.size(features)).alias("lo"),
        F.max(F.size(features)).alias("hi"),
        F.count(F.when(F.col(features).isNull(), 1)).alias("nulls"),
    ).first()
    if row["nulls"]:
        raise ValueError(f"{row['nulls']} rows have a null {features} vector")
    if row["lo"] is None:
        raise ValueError("no rows to infer the feature width from")
    if row["lo"] != row["hi"]:
        raise ValueError(f"feature widths differ: {row['lo']} to {row['hi']}")
    return int(row["lo"])


def batch_gd(df: DataFrame, step: float, epochs: int, width: int | None = None) -> DataFrame:
    """Full-batch descent over the whole table: ``m, weights``."""
    return batch_descent(df, step, epochs, width or infer_width(df))


def batch_gd_by_key(
    df: DataFrame, keys: list[str], step: float, epochs: int, width: int | None = None
) -> DataFrame:
    """Full-batch descent per key, all keys in one aggregation: ``keys…, m, weights``."""
    return batch_descent(df, step, epochs, width or infer_width(df), keys=keys, strict=False)


def sgd(df: DataFrame, order_by: list[str], step: float, width: int | None = None) -> DataFrame:
    """One ordered SGD pass from zero weights: ``m, weights``."""
    out = ordered_pass(df, width or infer_width(df), order_by, step)
    return out.select("m", finite_weights(F.col("weights")).alias("weights"))


def sgd_momentum(
    df: DataFrame, order_by: list[str], step: float, momentum: float = 0.9, width: int | None = None
) -> DataFrame:
    """One ordered momentum pass from zero: ``m, weights, velocity``."""
    out = ordered_pass(df, width or infer_width(df), order_by, step, momentum)
    return out.withColumn("weights", finite_weights(F.col("weights")))


def accumulated_gd(
    df: DataFrame,
    order_by: list[str],
    step: float,
    init_sum: list[float] | None = None,
    width: int | None = None,
) -> DataFrame:
    """One ordered pass moving w by (η/m)·(running gradient total): ``m, weights``."""
    out = accumulated_pass(df, width or infer_width(df), order_by, step, init_total=init_sum)
    return out.select("m", finite_weights(F.col("weights")).alias("weights"))


def sgd_by_key(
    df: DataFrame,
    key: str,
    order_by: list[str],
    step: float,
    init: DataFrame | None = None,
    width: int | None = None,
) -> DataFrame:
    """One ordered SGD pass per key, from ``init`` (``key, weights``) or zeros."""
    if init is not None:
        init = init.select(key, "weights", F.lit(None).cast("array<double>").alias("velocity"))
    out = ordered_pass(df, width or infer_width(df), order_by, step, 0.0, key=key, init=init)
    return out.select(key, "m", "weights")


def sgd_momentum_by_key(
    df: DataFrame,
    key: str,
    order_by: list[str],
    step: float,
    momentum: float = 0.9,
    init: DataFrame | None = None,
    width: int | None = None,
) -> DataFrame:
    """One ordered momentum pass per key, from ``init`` (``key, weights, velocity``) or zeros."""
    return ordered_pass(df, width or infer_width(df), order_by, step, momentum, key=key, init=init)


def rmse(scored: DataFrame, prediction: str = "prediction", label: str = "label") -> DataFrame:
    return regression_metrics(scored, prediction=prediction, label=label).select("n", "mse", "rmse")


def r2(scored: DataFrame, prediction: str = "prediction", label: str = "label") -> DataFrame:
    return regression_metrics(scored, prediction=prediction, label=label).select("n", "r2")


def explained_variance(scored: DataFrame, prediction: str = "prediction", label: str = "label") -> DataFrame:
    return regression_metrics(scored, prediction=prediction, label=label).select("n", "explained_variance")


__all__ = [
    "accumulated_gd",
    "batch_gd",
    "batch_gd_by_key",
    "cast_label",
    "coefficients",
    "example_count",
    "explained_variance",
    "fit_linear",
    "fit_pipeline",
    "gradient_sum",
    "grid_search",
    "holdout_split",
    "infer_width",
    "least_squares",
    "moments",
    "predict",
    "r2",
    "residuals",
    "rmse",
    "sgd",
    "sgd_by_key",
    "sgd_momentum",
    "sgd_momentum_by_key",
    "stability_bound",
    "vec_sum",
]
