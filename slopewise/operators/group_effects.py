"""Linear models in which every group has an effect of its own, for any number of groups.

The effects are not penalized, so the best ones follow from the slopes: a group's mean
label less what the slopes make of its mean features.  What is left is a fit of the slopes
to the differences within groups.  It needs the products of all features, and what the
groups' means contribute to them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.functions.vectors import vec_dot
from slopewise.operators.aggregates import vec_sum
from slopewise.operators.category_model import combination_sums, normal_equations
from slopewise.operators.elastic_net import moments_from_gram
from slopewise.session import run_dir, write_table


def _products_of_means(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The products of the groups' means, each times its rows, summed over a task's groups."""
    found = 0.0
    for batch in batches:
        sums = np.stack(batch["sums"])
        found = found + sums.T @ (sums / batch["n"].to_numpy()[:, None])
    if isinstance(found, np.ndarray):
        yield pd.DataFrame({"products": [found.ravel()]})


def _slopes(gram: np.ndarray, between: np.ndarray, reg_param: float) -> np.ndarray:
    """The slopes with the least squared error within groups plus ridge penalty."""
    width = len(gram) - 2
    n, sx, sy, xtx, xty, yty = moments_from_gram(gram, width)
    second = np.diag(xtx) / n
    variance = second - (sx / n) ** 2
    spread = np.sqrt(max(yty / n - (sy / n) ** 2, 0.0))
    slopes = np.zeros(width)
    # A constant feature leaves rounding noise only.
    on = np.flatnonzero(variance > 1e-12 * second)
    if spread > 0:
        within = (xtx - between[:width, :width])[np.ix_(on, on)] / n
        target = (xty - between[:width, width])[on] / n
        slopes[on] = np.linalg.solve(within + np.diag(reg_param * variance[on] / spread), target)
    return slopes


def group_premiums(
    rows: DataFrame, group: str, categories: list[str], numbers: list[str], label: str, reg_param: float = 0.1
) -> DataFrame:
    """``group, n, premium, mean_label``: each group's effect on the label, less the mean effect of all rows.

    Features are those of :func:`slopewise.operators.category_model.normal_equations`, with a
    ridge penalty on their slopes.  Rows with a null don't belong in a model: filter them first.
    """
    levels, gram = normal_equations(combination_sums(rows, categories, numbers, label), categories, numbers, label)
    features = [(F.col(c) == F.lit(v)).cast("double") for c in categories for v in levels[c][:-1]]
    features += [F.col(c).cast("double") for c in [*numbers, label]]
    groups = rows.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.sum(f) for f in features]).alias("sums")
    )
    groups = write_table(groups, run_dir(rows.sparkSession, "group-sums"))
    if not gram[-2, -2]:
        return groups.select(group, "n", F.lit(0.0).alias("premium"), F.lit(0.0).alias("mean_label"))
    side = len(features)
    products = groups.mapInPandas(_products_of_means, "products array<double>")
    between = np.array(vec_sum(products, "products", side**2).first()["sums"]).reshape(side, side)
    slopes = _slopes(gram, between, reg_param)
    # An effect is the mean of the label less the slopes' share: one product with the means.
    weights = np.append(-slopes, 1.0)
    _, sx, sy, *_ = moments_from_gram(gram, side - 1)
    mean_effect = float(np.append(sx, sy) @ weights / gram[-2, -2])
    effect = vec_dot("sums", F.array(*[F.lit(w) for w in weights.tolist()])) / F.col("n")
    mean_label = F.element_at("sums", -1) / F.col("n")
    return groups.select(group, "n", (effect - mean_effect).alias("premium"), mean_label.alias("mean_label"))
