"""Aggregations over training examples: counts, vector sums, gradient sums, moments.

All are plain hash aggregates, so Spark combines partial results on the map side
before the shuffle; a hot key costs one partial result per task, not a large group.
Vectors of up to ``NARROW`` elements are summed as scalar expressions, wider ones by
position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopewise.functions.vectors import NARROW, matvec, row_gradient, vec_scale, vec_sub
from slopewise.operators.wide import wide_moments


def _group(df: DataFrame, keys: list[str]):
    return df.groupBy(*keys) if keys else df.groupBy()


def example_count(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Training-set size ``m`` (per key when ``keys`` is given)."""
    return _group(df, keys or []).agg(F.count(F.lit(1)).alias("m"))


def vec_sum(
    df: DataFrame, col: str, width: int, keys: list[str] | None = None, out: str = "sums"
) -> DataFrame:
    """Element-wise sum of a ``width``-wide array column, per key.

    A null vector or element adds nothing.  A vector of another width is an error.
    """
    keys = keys or []
    other = F.raise_error(F.lit("vector widths differ")).cast("array<double>")
    vector = F.when(F.size(col) != width, other).otherwise(F.col(col))
    if width > NARROW:
        # No vector at all still has a sum, as below: one null for each element.
        by_position = (
            df.select(*keys, F.posexplode_outer(vector).alias("_pos", "_value"))
            .groupBy(*keys, "_pos")
            .agg(F.sum("_value").alias("_sum"))
        )
        sums = F.sort_array(F.collect_list(F.when(F.col("_pos").isNotNull(), F.struct("_pos", "_sum"))))
        summed = by_position.groupBy(*keys).agg(sums.alias("_sums"))
        nothing = F.array_repeat(F.lit(None).cast("double"), width)
        values = F.transform("_sums", lambda s: s["_sum"])
        return summed.select(*keys, F.when(F.size("_sums") > 0, values).otherwise(nothing).alias(out))
    staged = df.select(*keys, vector.alias("_v"))
    parts = [F.sum(F.col("_v")[i]).alias(f"_s{i}") for i in range(width)]
    return _group(staged, keys).agg(*parts).select(
        *keys, F.array(*[F.col(f"_s{i}") for i in range(width)]).alias(out)
    )


def gradient_sum_by_key(examples: DataFrame, weights: DataFrame, key: str, width: int) -> DataFrame:
    """``key, m, gradient_sum`` at the weights that ``weights`` (key, w) holds for each key, else at zero.

    The examples are summed up by key first and only then meet the weights:
    Σ 2·(w·x − y)·x = 2·(XᵀX·w − Xᵀy).  So no example of a hot key is shuffled.
    """
    joined = moments(examples, width, [key]).join(weights, key, "left")
    at_zero = vec_scale(-2.0, "xty")
    moved = vec_scale(2.0, vec_sub(matvec("xtx", "w", width), "xty"))
    return joined.select(key, "m", F.when(F.col("w").isNull(), at_zero).otherwise(moved).alias("gradient_sum"))


def gradient_sum(
    df: DataFrame,
    weights: Column,
    width: int,
    keys: list[str] | None = None,
    label: str = "label",
    features: str = "features",
) -> DataFrame:
    """``m`` and Σ 2·(w·x − y)·x per key: a sum, not a mean.

    ``weights`` is any array expression over ``df`` (a literal, or a column
    joined in from a state table).
    """
    keys = keys or []
    g = row_gradient(weights, features, label, width)
    staged = df.select(*keys, g.alias("_g"))
    if width > NARROW:
        counted = example_count(staged, keys)
        summed = vec_sum(staged, "_g", width, keys, "gradient_sum")
        return counted.join(summed, keys) if keys else counted.withColumn("gradient_sum", summed.scalar())
    parts = [F.sum(F.col("_g")[i]).alias(f"_s{i}") for i in range(width)]
    return _group(staged, keys).agg(F.count(F.lit(1)).alias("m"), *parts).select(
        *keys,
        "m",
        F.array(*[F.col(f"_s{i}") for i in range(width)]).alias("gradient_sum"),
    )


def moments(
    df: DataFrame,
    width: int,
    keys: list[str] | None = None,
    label: str = "label",
    features: str = "features",
) -> DataFrame:
    """Sufficient statistics of least squares per key.

    ``m`` = count, ``xtx`` = Σ x·xᵀ flattened row by row (each symmetric pair
    is summed once), ``xty`` = Σ y·x and ``yty`` = Σ y².  One scan of the data
    gives everything full-batch descent, exact least squares and the step
    bound need, for any number of epochs.
    """
    keys = keys or []
    if width > NARROW:
        return wide_moments(df, width, keys, label, features)
    x = [F.col(features)[i] for i in range(width)]
    y = F.col(label)
    aggs = [F.count(F.lit(1)).alias("m")]
    for i in range(width):
        for j in range(i, width):
            aggs.append(F.sum(x[i] * x[j]).alias(f"_xx{i}_{j}"))
    aggs += [F.sum(y * x[i]).alias(f"_xy{i}") for i in range(width)]
    aggs.append(F.sum(y * y).alias("yty"))
    xtx = F.array(
        *[F.col(f"_xx{min(i, j)}_{max(i, j)}") for i in range(width) for j in range(width)]
    )
    xty = F.array(*[F.col(f"_xy{i}") for i in range(width)])
    return _group(df, keys).agg(*aggs).select(
        *keys, "m", xtx.alias("xtx"), xty.alias("xty"), "yty"
    )
