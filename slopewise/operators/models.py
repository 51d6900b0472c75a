"""Linear price models: closed-form one-feature fits and encoded ``pyspark.ml`` pipelines.

The penalized objective is Spark's ``LinearRegression`` with standardization:
with population standard deviations σⱼ (features) and σ_y (label),

    Σ(ŷ − y)²/2m + λα·Σσⱼ|βⱼ| + λ(1 − α)·Σσⱼ²βⱼ²/(2σ_y),

the intercept unpenalized.  For a single feature it has the closed form in
:func:`single_feature_fits`, computed from one aggregation per group.  The
encoded model (one-hot categories plus numeric columns) is fitted with
``pyspark.ml``: its normal equations are aggregated on the executors in one
pass and solved on the driver, whose work depends on the feature count only.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATEGORICAL = ["cut", "color", "clarity"]
NUMERIC = ["carat", "depth"]

# Iteration cap and convergence tolerance of the L1 (quasi-Newton) solver.
MAX_ITER = 2000
TOLERANCE = 1e-12

# The four penalty cases of the one-feature fits: (elastic_net, fit_intercept).
PENALTY_CASES = [(0.0, True), (0.0, False), (1.0, True), (1.0, False)]


def single_feature_fits(
    df: DataFrame,
    x: str,
    y: str,
    keys: list[str] | None = None,
    reg_param: float = 0.1,
    cases: list[tuple[float, bool]] | None = None,
) -> DataFrame:
    """Closed-form ridge / lasso fits of ``y`` on one feature ``x`` per key.

    slope = sign(c)·max(|c| − λασₓ, 0) / (q + λ(1−α)σₓ²/σ_y), where (c, q) is
    (covar_pop(x, y), var_pop(x)) with an intercept and (mean(xy), mean(x²))
    without; intercept = mean(y) − slope·mean(x), or 0.  Both are null when
    σₓ or σ_y is 0.  Returns ``keys…, reg_param, elastic_net, fit_intercept,
    n, slope, intercept``.
    """
    keys = keys or []
    cases = cases or PENALTY_CASES
    xc, yc = F.col(x), F.col(y)
    grouped = df.groupBy(*keys) if keys else df.groupBy()
    stats = grouped.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(xc).alias("_mx"),
        F.avg(yc).alias("_my"),
        F.covar_pop(xc, yc).alias("_cov"),
        F.var_pop(xc).alias("_vx"),
        F.var_pop(yc).alias("_vy"),
        F.avg(xc * yc).alias("_mxy"),
        F.avg(xc * xc).alias("_mxx"),
    )
    case_rows = F.array(
        *[
            F.struct(F.lit(float(a)).alias("elastic_net"), F.lit(bool(i)).alias("fit_intercept"))
            for a, i in cases
        ]
    )
    exploded = stats.select("*", F.explode(case_rows).alias("_case")).select(
        "*", "_case.elastic_net", "_case.fit_intercept"
    )
    lam = F.lit(float(reg_param))
    alpha = F.col("elastic_net")
    sx, sy = F.sqrt(F.col("_vx")), F.sqrt(F.col("_vy"))
    c = F.when(F.col("fit_intercept"), F.col("_cov")).otherwise(F.col("_mxy"))
    q = F.when(F.col("fit_intercept"), F.col("_vx")).otherwise(F.col("_mxx"))
    shrunk = F.signum(c) * F.greatest(F.abs(c) - lam * alpha * sx, F.lit(0.0))
    denom = q + lam * (F.lit(1.0) - alpha) * sx * sx / sy
    defined = (F.col("_vx") > 0) & (F.col("_vy") > 0)
    slope = F.when(defined, shrunk / denom)
    intercept = F.when(
        defined,
        F.when(F.col("fit_intercept"), F.col("_my") - slope * F.col("_mx")).otherwise(F.lit(0.0)),
    )
    return exploded.select(
        *keys,
        lam.alias("reg_param"),
        "elastic_net",
        "fit_intercept",
        "n",
        slope.alias("slope"),
        intercept.alias("intercept"),
    )


def feature_pipeline(
    categorical: list[str] | None = None,
    numeric: list[str] | None = None,
    handle_invalid: str = "skip",
    out: str = "features",
) -> Pipeline:
    """Index, one-hot encode (last level dropped) and assemble the price-model features.

    A single multi-column ``StringIndexer`` learns all level tables in one
    pass.  ``handle_invalid="skip"`` drops rows whose level was not seen in
    fitting (or is null), instead of failing the job.
    """
    categorical = categorical or CATEGORICAL
    numeric = numeric if numeric is not None else NUMERIC
    idx = [f"{c}_idx" for c in categorical]
    vec = [f"{c}_vec" for c in categorical]
    return Pipeline(
        stages=[
            StringIndexer(
                inputCols=categorical,
                outputCols=idx,
                stringOrderType="frequencyDesc",
                handleInvalid=handle_invalid,
            ),
            OneHotEncoder(inputCols=idx, outputCols=vec, dropLast=True),
            VectorAssembler(inputCols=vec + numeric, outputCol=out),
        ]
    )


def term_names(
    feature_model: PipelineModel,
    categorical: list[str] | None = None,
    numeric: list[str] | None = None,
) -> list[str]:
    """Names of the assembled features: ``'<column>=<level>'`` blocks, then numerics."""
    categorical = categorical or CATEGORICAL
    numeric = numeric if numeric is not None else NUMERIC
    indexer = feature_model.stages[0]
    names: list[str] = []
    for col, labels in zip(categorical, indexer.labelsArray):
        names += [f"{col}={lv}" for lv in labels[:-1]]
    return names + list(numeric)


def linear_regression(
    label: str,
    reg_param: float,
    elastic_net: float,
    fit_intercept: bool,
    features: str = "features",
) -> LinearRegression:
    """Spark's least-squares regression with the standardized elastic-net penalty.

    The L1 solver runs on the aggregated normal equations (no data pass per
    iteration), so it is given enough iterations and a tight tolerance to
    reach the minimizer rather than stop at the default 100 iterations.
    """
    return LinearRegression(
        featuresCol=features,
        labelCol=label,
        regParam=float(reg_param),
        elasticNetParam=float(elastic_net),
        fitIntercept=bool(fit_intercept),
        standardization=True,
        maxIter=MAX_ITER,
        tol=TOLERANCE,
    )


def fit_linear(
    df: DataFrame,
    label: str,
    reg_param: float,
    elastic_net: float,
    fit_intercept: bool,
    features: str = "features",
) -> LinearRegressionModel:
    """Ridge (α = 0) or lasso (α = 1) least squares on a vector column."""
    return linear_regression(label, reg_param, elastic_net, fit_intercept, features).fit(df)


def fit_pipeline(
    df: DataFrame,
    label: str,
    categorical: list[str] | None = None,
    numeric: list[str] | None = None,
    reg_param: float = 0.1,
    elastic_net: float = 0.0,
    fit_intercept: bool = True,
) -> PipelineModel:
    """Encoders and regression fitted together, so encoders see only these rows."""
    feats = feature_pipeline(categorical, numeric)
    lr = linear_regression(label, reg_param, elastic_net, fit_intercept)
    return Pipeline(stages=[*feats.getStages(), lr]).fit(df)
