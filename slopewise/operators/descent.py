"""Full-batch gradient descent, exact least squares and step-size diagnostics.

For squared loss the epoch gradient is Σ 2·(w·x − y)·x = 2·(XᵀX·w − Xᵀy), so
one aggregation of the moments (:func:`slopewise.operators.aggregates.moments`)
serves every epoch.  The epochs then run per key as a Spark higher-order
function over the small moments row, on the executors, with no driver loop
and no further scan of the data.  The small dense solves (least squares,
eigenvalues) run vectorized in numpy inside ``mapInPandas`` over the moments
table, one row per key.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slopewise.functions.validation import not_finite
from slopewise.functions.vectors import NARROW, matvec, vec_dot, zeros
from slopewise.operators.aggregates import moments

# Relative eigenvalue threshold of XᵀX below which least squares has no unique minimizer.
RANK_TOLERANCE = 1e-10


def _epoch(w: Column, xtx: Column, xty: Column, scale: Column, width: int) -> Column:
    """One full-batch step: w − scale·2·(XᵀX·w − Xᵀy)."""
    if width > NARROW:
        gradient = F.zip_with(matvec(xtx, w, width), xty, lambda p, q: F.lit(2.0) * (p - q))
        return F.zip_with(w, gradient, lambda u, g: u - scale * g)
    out = []
    for i in range(width):
        prod = xtx[i * width] * w[0]
        for j in range(1, width):
            prod = prod + xtx[i * width + j] * w[j]
        out.append(w[i] - scale * (F.lit(2.0) * (prod - xty[i])))
    return F.array(*out)


def descend(moment_rows: DataFrame, step: float | Column, epochs: int, width: int) -> Column:
    """Weights after ``epochs`` full-batch steps from zero, as a column over moments rows."""
    if epochs < 0:
        raise ValueError("epochs must be non-negative")
    if epochs == 0:
        return zeros(width)
    step = step if isinstance(step, Column) else F.lit(float(step))
    scale = step / F.col("m").cast("double")
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(epochs)),
        zeros(width),
        lambda w, _i: _epoch(w, F.col("xtx"), F.col("xty"), scale, width),
    )


def trace(step: float | Column, epochs: int, width: int) -> Column:
    """Array of the weights at epochs 0..E (epoch 0 is the zero start)."""
    step = step if isinstance(step, Column) else F.lit(float(step))
    scale = step / F.col("m").cast("double")
    start = F.array(zeros(width))
    if epochs == 0:
        return start
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(epochs)),
        start,
        lambda acc, _i: F.concat(
            acc,
            F.array(_epoch(F.element_at(acc, -1), F.col("xtx"), F.col("xty"), scale, width)),
        ),
    )


def mse_at(w: Column, width: int) -> Column:
    """Mean of (w·x − y)² from the moments: (wᵀXᵀXw − 2wᵀXᵀy + yᵀy) / m."""
    xtx, xty = F.col("xtx"), F.col("xty")
    if width > NARROW:
        sse = vec_dot(w, matvec(xtx, w, width)) - F.lit(2.0) * vec_dot(w, xty) + F.col("yty")
        return sse / F.col("m").cast("double")
    quad = None
    for i in range(width):
        for j in range(width):
            term = w[i] * xtx[i * width + j] * w[j]
            quad = term if quad is None else quad + term
    lin = w[0] * xty[0]
    for i in range(1, width):
        lin = lin + w[i] * xty[i]
    return (quad - F.lit(2.0) * lin + F.col("yty")) / F.col("m").cast("double")


def all_finite(arr: Column) -> Column:
    return F.forall(arr, lambda e: e.isNotNull() & ~not_finite(e))


def finite_weights(weights: Column) -> Column:
    """The weights, or an error when training left a value that is not finite."""
    message = F.lit("training diverged: non-finite weights")
    return F.when(~all_finite(weights), F.raise_error(message)).otherwise(weights)


def batch_descent(
    examples: DataFrame,
    step: float,
    epochs: int,
    width: int,
    keys: list[str] | None = None,
    strict: bool = True,
) -> DataFrame:
    """Full-batch descent per key (or over the whole table when ``keys`` is empty).

    Each epoch applies w ← w − (η/m)·Σ 2·(w·x − y)·x with w fixed during the
    epoch, from w = 0.  Returns ``keys..., m, weights``.  With ``strict``,
    empty input (whole table) and non-finite weights raise an error.
    """
    keys = keys or []
    mom = moments(examples, width, keys)
    w = descend(mom, step, epochs, width)
    if strict:
        w = (
            F.when(F.col("m") == 0, F.raise_error(F.lit("batch descent needs at least one example")))
            .when(~all_finite(w), F.raise_error(F.lit("batch descent diverged: non-finite weights")))
            .otherwise(w)
        )
    return mom.select(*keys, "m", w.alias("weights"))


def _some_examples(mom: DataFrame) -> DataFrame:
    """The moments row, or an error when it has no example."""
    none = F.raise_error(F.lit("batch descent needs at least one example")).cast("long")
    return mom.withColumn("m", F.when(F.col("m") == 0, none).otherwise(F.col("m")))


def descent_trace(examples: DataFrame, step: float, epochs: int, width: int) -> DataFrame:
    """Weights and training mse after every epoch 0..E of whole-table batch descent.

    Non-finite values are reported, not raised.
    """
    mom = _some_examples(moments(examples, width))
    traced = mom.select("*", F.posexplode(trace(step, epochs, width)).alias("epoch", "weights"))
    return traced.select(
        F.col("epoch").cast("int").alias("epoch"), "weights", mse_at(F.col("weights"), width).alias("mse")
    )


def step_sweep(
    examples: DataFrame,
    steps: list[float],
    epochs: int,
    width: int,
) -> DataFrame:
    """Batch descent for several step sizes from one scan; flags those that diverge.

    ``diverged`` is true when the final mse exceeds the mse at zero weights or
    is not finite.
    """
    mom = _some_examples(moments(examples, width))
    by_step = mom.select(
        "*", F.explode(F.array(*[F.lit(float(s)) for s in steps])).alias("step")
    )
    w = descend(by_step, F.col("step"), epochs, width)
    fitted = by_step.select("step", "m", "xtx", "xty", "yty", w.alias("weights"))
    mse = mse_at(F.col("weights"), width)
    base = F.col("yty") / F.col("m").cast("double")
    return fitted.select(
        "step",
        "weights",
        mse.alias("mse"),
        (F.isnan(mse) | (F.abs(mse) == F.lit(float("inf"))) | mse.isNull() | (mse > base)).alias(
            "diverged"
        ),
    )


def _solve_rows(pdf: pd.DataFrame, width: int, keys: list[str]) -> pd.DataFrame:
    n = len(pdf)
    m = pdf["m"].to_numpy()
    xtx, xty, yty = np.zeros((n, width, width)), np.zeros((n, width)), np.zeros(n)
    # The sums of a table without examples are null; they count as zero.
    for i in np.flatnonzero(m):
        xtx[i] = np.reshape(pdf["xtx"].iloc[i], (width, width))
        xty[i], yty[i] = pdf["xty"].iloc[i], pdf["yty"].iloc[i]
    eig = np.linalg.eigvalsh(xtx) if n else np.zeros((0, width))
    lo, hi = eig[:, 0], eig[:, -1]
    ok = (m >= width) & (hi > 0) & (lo > RANK_TOLERANCE * np.where(hi > 0, hi, 1.0))
    weights: list = [None] * n
    sse: list = [None] * n
    if ok.any():
        sol = np.linalg.solve(xtx[ok], xty[ok][..., None])[..., 0]
        quad = np.einsum("ni,nij,nj->n", sol, xtx[ok], sol)
        resid = np.maximum(yty[ok] - 2.0 * np.einsum("ni,ni->n", sol, xty[ok]) + quad, 0.0)
        for pos, idx in enumerate(np.flatnonzero(ok)):
            weights[idx] = sol[pos].tolist()
            sse[idx] = float(resid[pos])
    out = pdf[keys + ["m"]].copy()
    out["weights"] = weights
    out["sse"] = sse
    return out


def least_squares(examples: DataFrame, width: int, keys: list[str] | None = None) -> DataFrame:
    """Exact least-squares weights per key from the normal equations.

    Null weights (and sse) when the minimizer is not unique: fewer examples
    than features, or XᵀX with relative smallest eigenvalue below
    :data:`RANK_TOLERANCE`.
    """
    keys = keys or []
    mom = moments(examples, width, keys)
    key_fields = [f for f in mom.schema.fields if f.name in keys]
    schema = T.StructType(
        key_fields
        + [
            T.StructField("m", T.LongType()),
            T.StructField("weights", T.ArrayType(T.DoubleType())),
            T.StructField("sse", T.DoubleType()),
        ]
    )

    def solve(batches):
        for pdf in batches:
            yield _solve_rows(pdf, width, keys)

    return mom.mapInPandas(solve, schema)


def stability_bound(examples: DataFrame, width: int, keys: list[str] | None = None) -> DataFrame:
    """Largest stable full-batch step per key: 2 / λmax(2·XᵀX / m); null when λmax is 0."""
    keys = keys or []
    mom = moments(examples, width, keys)
    key_fields = [f for f in mom.schema.fields if f.name in keys]
    schema = T.StructType(
        key_fields + [T.StructField("m", T.LongType()), T.StructField("max_step", T.DoubleType())]
    )

    def bound(batches):
        for pdf in batches:
            n = len(pdf)
            out = pdf[keys + ["m"]].copy()
            if n == 0:
                out["max_step"] = []
                yield out
                continue
            xtx = np.stack(pdf["xtx"].to_numpy()).reshape(n, width, width)
            lam = np.linalg.eigvalsh(2.0 * xtx / pdf["m"].to_numpy(dtype=float)[:, None, None])[:, -1]
            out["max_step"] = [None if v <= 0 else float(2.0 / v) for v in lam]
            yield out

    return mom.mapInPandas(bound, schema)
