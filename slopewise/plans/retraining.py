"""Retraining of every series, with new weights put into use only where they predict better."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.functions.validation import not_finite
from slopewise.operators.aggregates import moments
from slopewise.operators.descent import mse_at
from slopewise.operators.learning_curve import numbered_rows
from slopewise.operators.sequential import ordered_pass
from slopewise.plans.common import WIDTH, states, valid
from slopewise.session import run_dir, write_table

# Errors closer than this share are equal: parallel sums may round differently in each run.
ROUNDING = 1e-9


def promote_retrained_states(spark: SparkSession, folder: str, step: float = 0.01) -> DataFrame:
    """The state table after each series was retrained and its new weights were tried out."""
    saved = states(spark, folder).select("series", "weights", "velocity", "last_seq")
    return promote_retrained(valid(spark, folder), saved, WIDTH, step, run_dir(spark, "promoted_states"))


def promote_retrained(examples: DataFrame, saved: DataFrame, width: int, step: float, path: str) -> DataFrame:
    """Retrains every series and writes the new state table to ``path``.

    ``examples`` holds series, seq, label and features, ``saved`` series, weights, velocity
    and last_seq.  The first three quarters of a series' examples train, in one ordered pass
    from zero weights.  The rest compares the result with the saved weights: a series is
    promoted if its new error is finite and lower, or if it has no state.  Then its new
    weights, no velocity and the last seq trained on replace the state; other states stay.
    A series with fewer than two examples isn't retrained.

    A run over its own output promotes nothing.
    """
    numbered = numbered_rows(examples.select("series", "seq", "label", "features"), "series", "seq")
    numbered = numbered.withColumn("trains", F.col("place") <= F.floor(F.col("total") * 3 / 4))
    trained = ordered_pass(numbered.filter("trains"), width, ["seq"], step, key="series", with_last=True)
    trained = trained.select("series", F.col("weights").alias("new_weights"), "last_order")
    old = saved.select("series", F.col("weights").alias("saved_weights"), "velocity", "last_seq")
    tested = (
        moments(numbered.filter("NOT trains"), width, ["series"])
        .join(trained, "series")
        .join(old.select("series", "saved_weights"), "series", "left")
        .select(
            "series",
            "new_weights",
            "last_order",
            mse_at(F.col("saved_weights"), width).alias("mse_saved"),
            mse_at(F.col("new_weights"), width).alias("mse_new"),
        )
    )
    better = F.col("saved_weights").isNull() | (F.col("mse_new") < F.col("mse_saved") * (1 - ROUNDING))
    promoted = F.coalesce(~not_finite(F.col("mse_new")) & better, F.lit(False))
    result = old.join(tested, "series", "full").withColumn("promoted", promoted)
    result = result.filter("promoted OR saved_weights IS NOT NULL").select(
        "series",
        F.when(F.col("promoted"), F.col("new_weights")).otherwise(F.col("saved_weights")).alias("weights"),
        F.when(~F.col("promoted"), F.col("velocity")).alias("velocity"),
        F.when(F.col("promoted"), F.col("last_order")).otherwise(F.col("last_seq")).alias("last_seq"),
        "mse_saved",
        "mse_new",
        "promoted",
    )
    return write_table(result, path)
