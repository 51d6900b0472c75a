"""Jobs over training examples and saved optimizer state: checks, vector ops, trainers.

Valid examples have a finite label and exactly 4 finite features (bias last);
every trainer and aggregate here uses only those rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.functions.validation import example_reasons, is_valid_example
from slopewise.functions.vectors import matvec, row_gradient, vec_add, vec_dot, vec_scale, vec_sub
from slopewise.operators.aggregates import gradient_sum, gradient_sum_by_key, moments, vec_sum
from slopewise.operators.descent import (
    finite_weights,
    batch_descent,
    descent_trace,
    least_squares,
    stability_bound,
    step_sweep,
)
from slopewise.operators.learning_curve import learning_curve
from slopewise.operators.sequential import accumulated_pass, ordered_pass
from slopewise.operators.tables import upsert, write_split
from slopewise.plans.common import WIDTH, examples, states, valid
from slopewise.session import run_dir, write_table



def _zeros():
    return F.array(*[F.lit(0.0) for _ in range(WIDTH)])


def _with_weights(spark: SparkSession, folder: str, how: str = "inner") -> DataFrame:
    """Valid examples joined to their series' saved weights (``how`` = inner or left)."""
    saved = states(spark, folder).select("series", F.col("weights").alias("w"))
    return valid(spark, folder).join(saved, "series", how)


def load_training_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Valid training examples, with invalid rows written to a quarantine with reasons.

    One pass writes both parts (``status=clean`` / ``status=quarantined``);
    the clean part is returned.
    """
    raw = examples(spark, folder)
    checked = raw.select(
        "example_id", "series", "seq", "label", "features", example_reasons(width=WIDTH).alias("reasons")
    )
    out = write_split(checked, run_dir(spark, "training_examples"), F.size("reasons") > 0)
    return out["clean"].select("example_id", "series", "seq", "label", "features")


def example_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Training examples the trainers must not use, each with every failed check."""
    raw = examples(spark, folder)
    return raw.select("example_id", "series", example_reasons(width=WIDTH).alias("reasons")).filter(
        F.size("reasons") > 0
    )


def score_examples_with_state(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid example scored with its series' saved weights (w·x)."""
    rows = _with_weights(spark, folder)
    return rows.select(
        "example_id", "series", "label", vec_dot("w", "features", WIDTH).alias("prediction")
    )


def features_minus_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Element-wise features − saved weights for each valid example with a state."""
    rows = _with_weights(spark, folder)
    return rows.select("example_id", vec_sub("features", "w", WIDTH).alias("diff"))


def features_plus_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Element-wise features + saved weights for each valid example with a state."""
    rows = _with_weights(spark, folder)
    return rows.select("example_id", vec_add("features", "w", WIDTH).alias("total"))


def scaled_features(spark: SparkSession, folder: str, s: float = 2.0) -> DataFrame:
    """Every example's features times ``s``, keeping its width and nulls."""
    return examples(spark, folder).select("example_id", vec_scale(s, "features").alias("scaled"))


def row_gradients(spark: SparkSession, folder: str) -> DataFrame:
    """Per-example gradient 2·(w·x − y)·x at the saved weights (zeros without a state)."""
    rows = _with_weights(spark, folder, "left")
    w = F.coalesce(F.col("w"), _zeros())
    return rows.select("example_id", "series", row_gradient(w, "features", "label", WIDTH).alias("gradient"))


def example_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and valid examples per series (the m each trainer divides by)."""
    raw = examples(spark, folder)
    return raw.groupBy("series").agg(
        F.count(F.lit(1)).alias("rows_total"),
        F.count(F.when(is_valid_example(width=WIDTH), 1)).alias("examples"),
    )


def feature_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Element-wise sum of each series' valid feature vectors."""
    return vec_sum(valid(spark, folder), "features", WIDTH, ["series"])


def gradient_sum_by_series(spark: SparkSession, folder: str) -> DataFrame:
    """Σ of per-example gradients per series at its saved weights (zeros without a state)."""
    saved = states(spark, folder).select("series", F.col("weights").alias("w"))
    return gradient_sum_by_key(valid(spark, folder), saved, "series", WIDTH)


def gradient_sum_at_zero(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-table gradient sum at zero weights, with the example count; fails when empty."""
    summed = gradient_sum(valid(spark, folder), _zeros(), WIDTH)
    return summed.select(
        F.when(F.col("m") == 0, F.raise_error(F.lit("no valid training example")))
        .otherwise(F.col("m"))
        .alias("m"),
        "gradient_sum",
    )


def feature_moments_by_series(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares sufficient statistics per series: m, XᵀX, Xᵀy, yᵀy."""
    return moments(valid(spark, folder), WIDTH, ["series"])


def least_squares_by_series(spark: SparkSession, folder: str) -> DataFrame:
    """Exact least-squares weights per series (null when not unique) and the minimized sse."""
    return least_squares(valid(spark, folder), WIDTH, ["series"])


def least_squares_whole_table(spark: SparkSession, folder: str) -> DataFrame:
    """Exact least-squares weights over all valid examples, as one model."""
    return least_squares(valid(spark, folder), WIDTH)


def batch_descent_whole_table(
    spark: SparkSession, folder: str, step: float = 0.01, epochs: int = 10
) -> DataFrame:
    """Full-batch descent over all valid examples from zero weights."""
    fitted = batch_descent(valid(spark, folder), step, epochs, WIDTH)
    return fitted.select(F.lit(epochs).cast("int").alias("epochs"), "m", "weights")


def descent_trace_by_epoch(
    spark: SparkSession, folder: str, step: float = 0.01, epochs: int = 10
) -> DataFrame:
    """Weights and training mse after every epoch of whole-table batch descent."""
    return descent_trace(valid(spark, folder), step, epochs, WIDTH)


def sgd_whole_table(spark: SparkSession, folder: str, step: float = 0.01) -> DataFrame:
    """One ordered SGD pass (ascending seq) over all valid examples from zero weights."""
    fitted = ordered_pass(valid(spark, folder), WIDTH, ["seq"], step)
    return fitted.select("m", finite_weights(F.col("weights")).alias("weights"))


def momentum_whole_table(
    spark: SparkSession, folder: str, step: float = 0.01, momentum: float = 0.9
) -> DataFrame:
    """One ordered momentum pass over all valid examples; weights and velocity."""
    fitted = ordered_pass(valid(spark, folder), WIDTH, ["seq"], step, momentum)
    return fitted.select("m", finite_weights(F.col("weights")).alias("weights"), "velocity")


def accumulated_descent_whole_table(
    spark: SparkSession, folder: str, step: float = 0.01, init: list[float] | None = None
) -> DataFrame:
    """One ordered pass moving w by (η/m)·(running gradient total)."""
    fitted = accumulated_pass(valid(spark, folder), WIDTH, ["seq"], step, init_total=init)
    return fitted.select("m", "weights")


def batch_descent_by_series(
    spark: SparkSession, folder: str, step: float = 0.01, epochs: int = 10
) -> DataFrame:
    """Full-batch descent fitted separately for every series, all in one aggregation."""
    return batch_descent(valid(spark, folder), step, epochs, WIDTH, keys=["series"], strict=False)


def sgd_by_series(spark: SparkSession, folder: str, step: float = 0.01) -> DataFrame:
    """One ordered SGD pass per series, from its saved weights or zeros."""
    init = states(spark, folder).select("series", "weights", F.lit(None).cast("array<double>").alias("velocity"))
    fitted = ordered_pass(valid(spark, folder), WIDTH, ["seq"], step, 0.0, key="series", init=init)
    return fitted.select("series", "m", "weights")


def momentum_by_series(
    spark: SparkSession, folder: str, step: float = 0.01, momentum: float = 0.9
) -> DataFrame:
    """One ordered momentum pass per series from its saved (w, v) or zeros."""
    init = states(spark, folder).select("series", "weights", "velocity")
    return ordered_pass(valid(spark, folder), WIDTH, ["seq"], step, momentum, key="series", init=init)


def accumulated_descent_by_series(spark: SparkSession, folder: str, step: float = 0.01) -> DataFrame:
    """Per series, one ordered pass moving w by (η/m)·(running gradient total)."""
    fitted = accumulated_pass(valid(spark, folder), WIDTH, ["seq"], step, key="series")
    return fitted.select("series", "m", "weights")


def series_learning_curve(spark: SparkSession, folder: str, step: float = 0.01, size: int = 50) -> DataFrame:
    """Training error of every series after each ``size`` examples of its ordered SGD pass from zero."""
    return learning_curve(valid(spark, folder), "series", "seq", WIDTH, step, size)


def stability_bound_by_series(spark: SparkSession, folder: str) -> DataFrame:
    """Largest stable full-batch step per series: 2 / λmax(2·XᵀX/m)."""
    return stability_bound(valid(spark, folder), WIDTH, ["series"])


def step_size_sweep(
    spark: SparkSession,
    folder: str,
    steps: list[float] | None = None,
    epochs: int = 10,
) -> DataFrame:
    """Whole-table batch descent for several steps, flagging those that diverge."""
    steps = steps or [0.001, 0.01, 0.1, 1.0]
    return step_sweep(valid(spark, folder), steps, epochs, WIDTH)


def state_error_by_series(spark: SparkSession, folder: str) -> DataFrame:
    """How well each saved state fits its series: n, rmse and mean error of w·x − y."""
    rows = _with_weights(spark, folder)
    err = vec_dot("w", "features", WIDTH) - F.col("label")
    return (
        rows.select("series", err.alias("_e"))
        .groupBy("series")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sqrt(F.avg(F.col("_e") * F.col("_e"))).alias("rmse"),
            F.avg("_e").alias("bias"),
        )
    )


def resume_momentum_training(
    spark: SparkSession, folder: str, step: float = 0.01, momentum: float = 0.9
) -> DataFrame:
    """Continue per-series momentum training from the saved states and upsert them.

    Only examples newer than a series' ``last_seq`` are applied; series
    without a state start from zeros with all examples new.  The new state
    table is written as a new version, so a rerun after a failure starts from
    the same input and gives the same table, and a second run over its own
    output applies nothing.
    """
    saved = states(spark, folder).select("series", "weights", "velocity", "last_seq", "examples_seen")
    return resume_momentum(valid(spark, folder), saved, step, momentum, run_dir(spark, "model_states"))


def resume_momentum(
    examples_df: DataFrame, saved: DataFrame, step: float, momentum: float, path: str
) -> DataFrame:
    """One resume step: apply examples past each state's ``last_seq``, upsert, write to ``path``."""
    marks = saved.select("series", "last_seq")
    fresh = examples_df.join(marks, "series", "left").filter(
        F.col("last_seq").isNull() | (F.col("seq") > F.col("last_seq"))
    ).drop("last_seq")
    init = saved.select("series", "weights", "velocity")
    # The pass reports the highest seq it applied per series: no second scan of the examples.
    trained = ordered_pass(fresh, WIDTH, ["seq"], step, momentum, key="series", init=init, with_last=True)
    updates = (
        trained.join(saved.select("series", F.col("examples_seen").alias("_seen")), "series", "left")
        .select(
            "series",
            "weights",
            "velocity",
            F.col("last_order").alias("last_seq"),
            (F.coalesce(F.col("_seen"), F.lit(0).cast("long")) + F.col("m")).alias("examples_seen"),
        )
    )
    merged = upsert(saved, updates, "series")
    return write_table(merged, path)


def state_optimality_gap(spark: SparkSession, folder: str) -> DataFrame:
    """How far each saved series state is from that series' exact least-squares optimum.

    From one moments aggregation per series: the sum of squared errors at
    the saved weights and at the optimum (wᵀXᵀXw − 2wᵀXᵀy + yᵀy), and the
    Euclidean distance between the two weight vectors.  The optimum is null
    (and with it the gap) when it is not unique.  One row per series with a
    state and at least one valid example.
    """
    mom = moments(valid(spark, folder), WIDTH, ["series"])
    exact = least_squares(valid(spark, folder), WIDTH, ["series"]).select(
        "series", F.col("weights").alias("_opt"), F.col("sse").alias("sse_optimal")
    )
    saved = states(spark, folder).select("series", F.col("weights").alias("_w"))
    joined = mom.join(saved, "series").join(exact, "series", "left")
    quad = vec_dot(F.col("_w"), matvec(F.col("xtx"), F.col("_w"), WIDTH), WIDTH)
    sse_saved = quad - F.lit(2.0) * vec_dot(F.col("_w"), F.col("xty"), WIDTH) + F.col("yty")
    diff = vec_sub(F.col("_w"), F.col("_opt"), WIDTH)
    return joined.select(
        "series",
        "m",
        F.greatest(sse_saved, F.lit(0.0)).alias("sse_saved"),
        "sse_optimal",
        F.sqrt(vec_dot(diff, diff, WIDTH)).alias("weight_gap"),
    )


def momentum_sweep_by_series(
    spark: SparkSession,
    folder: str,
    step: float = 0.01,
    momentums: list[float] | None = None,
) -> DataFrame:
    """Final training error per series for several momentum values, to choose one.

    For each momentum γ, one ordered momentum pass per series from zeros
    (ascending seq); ``mse`` is the mean squared error of the final weights
    over the series' valid examples, from the series' moments
    (wᵀXᵀXw − 2wᵀXᵀy + yᵀy) / m.  One row per (series, momentum).
    """
    momentums = momentums if momentums is not None else [0.0, 0.5, 0.9, 0.99]
    rows = valid(spark, folder)
    passes = None
    for gamma in momentums:
        fitted = ordered_pass(rows, WIDTH, ["seq"], step, float(gamma), key="series").select(
            "series", F.lit(float(gamma)).alias("momentum"), "m", "weights"
        )
        passes = fitted if passes is None else passes.unionByName(fitted)
    mom = moments(rows, WIDTH, ["series"]).select("series", "xtx", "xty", "yty")
    joined = passes.join(mom, "series")
    w = F.col("weights")
    quad = vec_dot(w, matvec(F.col("xtx"), w, WIDTH), WIDTH)
    sse = quad - F.lit(2.0) * vec_dot(w, F.col("xty"), WIDTH) + F.col("yty")
    return joined.select(
        "series", "momentum", "m", "weights", (F.greatest(sse, F.lit(0.0)) / F.col("m")).alias("mse")
    )


def series_drift_alert(spark: SparkSession, folder: str, factor: float = 1.5) -> DataFrame:
    """Flag saved series states whose error grew on examples newer than the state.

    Per series with a state, over its valid examples: ``n_seen`` / ``rmse_seen``
    for examples at or below the state's ``last_seq`` (what it was trained
    through) and ``n_new`` / ``rmse_new`` for the later ones, both at the saved
    weights; ``ratio`` = rmse_new / rmse_seen and ``alert`` = ratio > ``factor``.
    Ratio and alert are null when either side has no examples or the seen
    error is 0.  One aggregation after a size-checked broadcast of the states.
    """
    saved = states(spark, folder).select("series", F.col("weights").alias("w"), "last_seq")
    rows = valid(spark, folder).join(saved, "series")
    err = vec_dot("w", "features", WIDTH) - F.col("label")
    new = F.col("seq") > F.col("last_seq")
    stats = rows.select("series", new.alias("_new"), (err * err).alias("_sq")).groupBy("series").agg(
        F.count(F.when(~F.col("_new"), 1)).alias("n_seen"),
        F.sqrt(F.avg(F.when(~F.col("_new"), F.col("_sq")))).alias("rmse_seen"),
        F.count(F.when(F.col("_new"), 1)).alias("n_new"),
        F.sqrt(F.avg(F.when(F.col("_new"), F.col("_sq")))).alias("rmse_new"),
    )
    ratio = F.when(F.col("rmse_seen") > 0, F.col("rmse_new") / F.col("rmse_seen"))
    return stats.select(
        "series",
        "n_seen",
        "rmse_seen",
        "n_new",
        "rmse_new",
        ratio.alias("ratio"),
        (ratio > F.lit(float(factor))).alias("alert"),
    )
