"""Linear models with category effects, fitted and measured from sums per combination of levels.

All rows with the same levels differ in their numbers only.  So one aggregate of the
count, sums and products of the numbers per combination of levels holds all that a
penalized fit or its squared error needs, for any part of the rows and any choice of
inputs.  It is built by Spark's own aggregates, and its size is that of the combinations
found, however many rows there are.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.operators import elastic_net
from slopewise.session import write_table

ONE = "_one"


def combination_sums(
    rows: DataFrame, categories: list[str], numbers: list[str], label: str, keys: Sequence[str] = ()
) -> pd.DataFrame:
    """``keys…, categories…`` and the sum of each product of two of the numbers, 1 and the label.

    Rows with a null category or number don't belong in a model: filter them first.
    """
    terms = {**{c: F.col(c) for c in [*numbers, label]}, ONE: F.lit(1.0)}
    products = [
        F.sum(terms[a].cast("double") * terms[b]).alias(f"{a}*{b}")
        for a, b in combinations_with_replacement(terms, 2)
    ]
    return rows.groupBy(*keys, *categories).agg(*products).toPandas()


def _products(sums: pd.DataFrame, terms: list[str]) -> np.ndarray:
    """The product sums of each combination as a symmetric matrix over ``terms``."""
    pairs = [[f"{a}*{b}" if f"{a}*{b}" in sums else f"{b}*{a}" for b in terms] for a in terms]
    return np.stack([sums[row].to_numpy(float) for row in pairs], axis=1).reshape(-1, len(terms), len(terms))


@dataclass
class CategoryModel:
    """Intercept, the effect of every level seen in fitting, and the slope of each number."""

    intercept: float
    effects: dict[str, dict[str, float]]
    slopes: dict[str, float]

    def prediction(self) -> Column:
        """The prediction as a column: null where an input is null or a level was not seen in fitting."""
        total = F.lit(self.intercept)
        for category, effects in self.effects.items():
            values = F.create_map(*[F.lit(v) for pair in effects.items() for v in pair])
            total = total + F.try_element_at(values, F.col(category))
        for number, slope in self.slopes.items():
            total = total + F.col(number) * F.lit(slope)
        return total

    def errors(self, sums: pd.DataFrame, label: str) -> dict:
        """Rows scored, ``rmse`` and ``r2`` over the rows behind ``sums`` whose levels are all known.

        ``rmse`` and ``r2`` are None where undefined.  ``sse`` is the sum of squared errors.
        """
        offset = np.full(len(sums), self.intercept)
        for category, effects in self.effects.items():
            offset += sums[category].map(effects).to_numpy(float)
        known = ~np.isnan(offset)
        products = _products(sums[known], [*self.slopes, ONE, label])
        # The error of a row is a sum over its terms, so its square is one over their products.
        weights = np.column_stack(
            [np.tile([*self.slopes.values()], (known.sum(), 1)), offset[known], np.full(known.sum(), -1.0)]
        )
        sse = max(float(np.einsum("ri,rij,rj->", weights, products, weights)), 0.0)
        n, total, squares = products[:, -2, -2].sum(), products[:, -2, -1].sum(), products[:, -1, -1].sum()
        spread = squares - total**2 / n if n else 0.0
        return {
            "n": int(n),
            "sse": sse,
            "rmse": float(np.sqrt(sse / n)) if n else None,
            "r2": float(1 - sse / spread) if spread > 1e-12 * squares else None,
        }

    def save(self, spark: SparkSession, path: str) -> None:
        """Writes the model as a table of (input, level, value); the intercept has no input."""
        rows = [(None, None, self.intercept), *[(n, None, s) for n, s in self.slopes.items()]]
        rows += [(c, level, e) for c, effects in self.effects.items() for level, e in effects.items()]
        write_table(spark.createDataFrame(rows, "input string, level string, value double").coalesce(1), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CategoryModel:
        """The model that :meth:`save` wrote."""
        model = cls(0.0, {}, {})
        for name, level, value in spark.read.parquet(path).collect():
            if name is None:
                model.intercept = value
            elif level is None:
                model.slopes[name] = value
            else:
                model.effects.setdefault(name, {})[level] = value
        return model


def normal_equations(
    sums: pd.DataFrame, categories: list[str], numbers: list[str], label: str
) -> tuple[dict[str, list[str]], np.ndarray]:
    """The levels of each category, and the products of all features, 1 and the label with each other.

    Levels are in order of count, most frequent first, ties by text.  Features are an
    indicator for each level but a category's last one, then the numbers.
    """
    products = _products(sums, [*numbers, ONE, label])
    counts = products[:, len(numbers), len(numbers)]
    levels, indicators = {}, [np.zeros((len(sums), 0))]
    for category in categories:
        found = pd.Series(counts).groupby(sums[category].to_numpy()).sum()
        levels[category] = sorted(found.index, key=lambda level: (-found[level], level))
        indicators.append(sums[category].to_numpy()[:, None] == np.array(levels[category][:-1], object))
    hot = np.concatenate(indicators, axis=1).astype(float)
    width = hot.shape[1] + len(numbers) + 2
    gram = np.zeros((width, width))
    gram[: hot.shape[1], : hot.shape[1]] = hot.T @ (hot * counts[:, None])
    gram[: hot.shape[1], hot.shape[1] :] = hot.T @ products[:, len(numbers)]
    gram[hot.shape[1] :, : hot.shape[1]] = gram[: hot.shape[1], hot.shape[1] :].T
    gram[hot.shape[1] :, hot.shape[1] :] = products.sum(axis=0)
    return levels, gram


def fit_category_model(
    sums: pd.DataFrame,
    categories: list[str],
    numbers: list[str],
    label: str,
    reg_param: float = 0.1,
    l1_ratio: float = 0.0,
    intercept: bool = True,
) -> CategoryModel:
    """The penalized least-squares fit over the rows behind ``sums``.

    See :func:`normal_equations` for the features and :mod:`slopewise.operators.elastic_net`
    for the penalty.  A category with a single level has no indicator, so its effect is 0.
    """
    if sums.empty:
        raise ValueError("a model needs at least one row")
    levels, gram = normal_equations(sums, categories, numbers, label)
    beta, constant = elastic_net.fit(gram, len(gram) - 2, reg_param, l1_ratio, intercept)
    values = iter(beta.tolist())
    effects = {c: {level: next(values) for level in levels[c][:-1]} | {levels[c][-1]: 0.0} for c in categories}
    return CategoryModel(constant, effects, dict(zip(numbers, values)))
