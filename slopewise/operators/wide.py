"""Kernels for examples with many features: cross-products and ordered passes in matrix blocks.

Column expressions with one term per pair of features suit a few of them.  Beyond
:data:`slopewise.functions.vectors.NARROW` the same sums are taken here by numpy, one
matrix per task, and summed again by key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.operators.batches import chunks

# Values of the matrices that a task holds at once; with more, it hands on what it has.
HELD_VALUES = 16_000_000

# Examples applied to a matrix at once in an ordered pass.
BLOCK_ROWS = 128


def _matrix(batch: pa.RecordBatch, label: str, features: str, width: int) -> np.ndarray:
    """Features and label of a batch as one matrix; raises where a vector has another width."""
    lists = batch.column(features)
    if lists.null_count or (batch.num_rows and set(lists.value_lengths().unique().to_pylist()) != {width}):
        raise ValueError(f"every {features} vector must have {width} elements")
    x = lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    y = batch.column(label).to_numpy(zero_copy_only=False)
    return np.column_stack([x, y]).astype(float)


def wide_moments(df: DataFrame, width: int, keys: list[str], label: str, features: str) -> DataFrame:
    """``keys…, m, xtx, xty, yty`` as :func:`slopewise.operators.aggregates.moments` gives them.

    Each task multiplies its rows out to one matrix per key, then the rows of these
    matrices are summed by key.  So a hot key costs one matrix per task.
    """
    names = [*keys, "_row", "_n", "_sums"]

    def multiplied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, list] = {}
        types: list[pa.DataType] = []

        def handed_on() -> Iterator[pa.RecordBatch]:
            for key, (count, matrix) in held.items():
                columns = [pa.array([value] * (width + 1), kind) for value, kind in zip(key, types)]
                ends = np.arange(width + 2, dtype=np.int32) * (width + 1)
                columns += [
                    pa.array(np.arange(width + 1)),
                    pa.array([count] * (width + 1), pa.int64()),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(matrix.ravel())),
                ]
                yield pa.RecordBatch.from_arrays(columns, names)
            held.clear()

        for batch in chunks(batches):
            types = [batch.schema.field(k).type for k in keys]
            rows = _matrix(batch, label, features, width)
            numbers: dict[tuple, int] = {}
            found = zip(*(batch.column(k).to_pylist() for k in keys)) if keys else [()] * len(rows)
            codes = np.array([numbers.setdefault(key, len(numbers)) for key in found])
            order = np.argsort(codes, kind="stable")
            parts = np.split(rows[order], np.cumsum(np.bincount(codes))[:-1])
            for key, part in zip(numbers, parts):
                total = held.setdefault(key, [0, np.zeros((width + 1, width + 1))])
                total[0] += len(part)
                total[1] += part.T @ part
                if len(held) * (width + 1) ** 2 > HELD_VALUES:
                    yield from handed_on()
        yield from handed_on()

    def summed(tasks: pa.Table) -> pa.Table:
        rows = tasks["_sums"].combine_chunks().flatten().to_numpy().reshape(tasks.num_rows, -1)
        count = int(np.sum(tasks["_n"].to_numpy()))
        first = tasks.slice(0, 1).drop_columns(["_n", "_sums"])
        return first.append_column("_n", pa.array([count])).append_column("_sums", pa.array([rows.sum(axis=0)]))

    kinds = [f"`{k}` {df.schema[k].dataType.simpleString()}" for k in keys]
    schema = ", ".join([*kinds, "_row long", "_n long", "_sums array<double>"])
    staged = df.select(*keys, F.col(label).cast("double").alias(label), features)
    by_row = staged.mapInArrow(multiplied, schema).groupBy(*keys, "_row").applyInArrow(summed, schema)
    rows = F.sort_array(F.collect_list(F.struct("_row", "_sums")))
    whole = by_row.groupBy(*keys).agg(F.coalesce(F.max("_n"), F.lit(0)).alias("m"), rows.alias("_rows"))
    last = F.get("_rows", F.lit(width))["_sums"]
    xtx = F.flatten(F.transform(F.slice("_rows", 1, width), lambda r: F.slice(r["_sums"], 1, width)))
    return whole.select(*keys, "m", xtx.alias("xtx"), F.slice(last, 1, width).alias("xty"), F.get(last, F.lit(width)).alias("yty"))


def apply_rows(
    state: np.ndarray, x: np.ndarray, y: np.ndarray, gamma: float, a: float, b: float
) -> np.ndarray:
    """``state`` after one ordered pass over the rows, by the rule of :mod:`slopewise.operators.sequential`.

    ``state`` has one row for each weight, each velocity and the constant 1, as linear
    functions of where the pass began.  Within a block of rows, the residual r of each
    row depends on those before it through products of their features only::

        rᵢ = xᵢ·w₀ − b·pᵢ·xᵢ·v₀ − yᵢ − 2ab·Σ cᵢ₋ⱼ₋₁·(xᵢ·xⱼ)·rⱼ   (j < i)

    with cₙ = 1 + γ + … + γⁿ and pᵢ = cᵢ − 1.  Solving this triangular system gives all
    residuals of a block at once, and from them the weights and velocities after it.
    """
    d = x.shape[1]
    w, v, one = state[:d], state[d : 2 * d], state[2 * d :]
    for start in range(0, len(x), BLOCK_ROWS):
        rows, labels = x[start : start + BLOCK_ROWS], y[start : start + BLOCK_ROWS]
        n = len(rows)
        powers = gamma ** np.arange(n + 1.0)
        c = np.cumsum(powers)
        before = np.arange(n)[:, None] - np.arange(n) - 1
        weight = np.where(before >= 0, c[np.maximum(before, 0)], 0.0)
        known = rows @ w - b * (c[:n, None] - 1.0) * (rows @ v) - labels[:, None] * one
        r = np.linalg.solve(np.eye(n) + 2.0 * a * b * weight * (rows @ rows.T), known)
        w = w - b * ((c[n] - 1.0) * v + 2.0 * a * rows.T @ (c[n - 1 :: -1, None][:n] * r))
        v = powers[n] * v + 2.0 * a * rows.T @ (powers[n - 1 :: -1, None][:n] * r)
    return np.concatenate([w, v, one])
