"""Accuracy of scored ``(prediction, label)`` pairs, per group, in one aggregation each.

All metrics come from single-pass aggregates (``avg``, ``var_pop``), so a hot
group is combined map-side before the shuffle.

- ``mse`` = mean((ŷ − y)²), ``rmse`` = √mse;
- ``r2`` = 1 − Σ(y − ŷ)² / Σ(y − ȳ)², centred even for models without an
  intercept, so it can be negative; null when the labels are constant;
- ``explained_variance`` = mean((ŷ − ȳ)²), in squared label units;
- ``bias`` = mean(ŷ − y).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = [0.05, 0.25, 0.5, 0.75, 0.95]


def _group(df: DataFrame, keys: list[str]):
    return df.groupBy(*keys) if keys else df.groupBy()


def regression_metrics(
    scored: DataFrame,
    keys: list[str] | None = None,
    prediction: str = "prediction",
    label: str = "label",
) -> DataFrame:
    """``keys…, n, mse, rmse, r2, explained_variance, bias`` per group."""
    keys = keys or []
    p, y = F.col(prediction), F.col(label)
    stats = _group(scored, keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((p - y) * (p - y)).alias("mse"),
        F.var_pop(y).alias("_vy"),
        F.var_pop(p).alias("_vp"),
        F.avg(p).alias("_mp"),
        F.avg(y).alias("_my"),
    )
    mse = F.col("mse")
    return stats.select(
        *keys,
        "n",
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        F.when(F.col("_vy") > 0, F.lit(1.0) - mse / F.col("_vy")).alias("r2"),
        (F.col("_vp") + (F.col("_mp") - F.col("_my")) * (F.col("_mp") - F.col("_my"))).alias(
            "explained_variance"
        ),
        (F.col("_mp") - F.col("_my")).alias("bias"),
    )


def residuals(
    scored: DataFrame,
    keep: list[str] | None = None,
    prediction: str = "prediction",
    label: str = "label",
) -> DataFrame:
    """Fitted value and residual ``y − ŷ`` per row: the data behind a residual plot."""
    return scored.select(
        *(keep or []),
        F.col(prediction).alias("fitted"),
        (F.col(label) - F.col(prediction)).alias("residual"),
    )


def residual_bins(
    scored: DataFrame,
    keys: list[str],
    width: float = 1000.0,
    prediction: str = "prediction",
    label: str = "label",
) -> DataFrame:
    """Binned fitted-versus-residual summary: bin = floor(ŷ / width)."""
    r = F.col(label) - F.col(prediction)
    staged = scored.select(
        *keys,
        F.floor(F.col(prediction) / F.lit(float(width))).cast("long").alias("bin"),
        r.alias("_r"),
    )
    return staged.groupBy(*keys, "bin").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("_r").alias("mean_residual"),
        F.sqrt(F.avg(F.col("_r") * F.col("_r"))).alias("rms_residual"),
    )


def residual_quantiles(
    scored: DataFrame,
    keys: list[str],
    quantiles: list[float] | None = None,
    accuracy: int = 10_000,
    prediction: str = "prediction",
    label: str = "label",
) -> DataFrame:
    """Approximate residual quantiles per group (rank error about n / accuracy)."""
    qs = quantiles or QUANTILES
    r = F.col(label) - F.col(prediction)
    stats = _group(scored, keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(r, [float(q) for q in qs], accuracy).alias("_v"),
    )
    q_arr = F.array(*[F.lit(float(q)) for q in qs])
    zipped = F.arrays_zip(q_arr.alias("q"), F.col("_v").alias("value"))
    return stats.select(*keys, "n", F.explode(zipped).alias("_z")).select(
        *keys, F.col("_z.q").alias("q"), "n", F.col("_z.value").alias("value")
    )
