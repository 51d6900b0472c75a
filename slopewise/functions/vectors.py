"""Dense-vector arithmetic on ``array<double>`` columns.

Each function returns a native Spark expression.  With a ``width`` of at most
:data:`NARROW`, the expression is unrolled into scalar element accesses, which
keeps it inside whole-stage code generation; else Spark's higher-order array
functions handle any width.  Vectors of unequal width raise an error rather than being
silently truncated or padded; a null vector gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Expressions with a term per element, or per pair of them, stay small up to this width.
NARROW = 8


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _guarded(cols: list[Column], width: int | None, value: Column) -> Column:
    """``value``, null where a vector is, or an error where widths differ from each other or ``width``."""
    null, other = cols[0].isNull(), F.lit(False)
    for c in cols[1:]:
        null, other = null | c.isNull(), other | (F.size(c) != F.size(cols[0]))
    if width is not None:
        other = other | (F.size(cols[0]) != width)
    return F.when(null, None).when(other, F.raise_error(F.lit("vector widths differ"))).otherwise(value)


def _unrolled(width: int | None) -> bool:
    return width is not None and width <= NARROW


def zeros(width: int) -> Column:
    """A vector of zeros."""
    return F.array_repeat(F.lit(0.0), width)


def vec_dot(a: Column | str, b: Column | str, width: int | None = None) -> Column:
    """Σ aᵢ·bᵢ, summed left to right."""
    a, b = _col(a), _col(b)
    if _unrolled(width):
        total = F.get(a, F.lit(0)) * F.get(b, F.lit(0))
        for i in range(1, width):
            total = total + F.get(a, F.lit(i)) * F.get(b, F.lit(i))
        return _guarded([a, b], width, total)
    prods = F.zip_with(a, b, lambda x, y: x * y)
    return _guarded([a, b], width, F.aggregate(prods, F.lit(0.0), lambda s, v: s + v))


def vec_sub(a: Column | str, b: Column | str, width: int | None = None) -> Column:
    """Element-wise a − b."""
    a, b = _col(a), _col(b)
    if _unrolled(width):
        return _guarded([a, b], width, F.array(*[F.get(a, F.lit(i)) - F.get(b, F.lit(i)) for i in range(width)]))
    return _guarded([a, b], width, F.zip_with(a, b, lambda x, y: x - y))


def vec_add(a: Column | str, b: Column | str, width: int | None = None) -> Column:
    """Element-wise a + b."""
    a, b = _col(a), _col(b)
    if _unrolled(width):
        return _guarded([a, b], width, F.array(*[F.get(a, F.lit(i)) + F.get(b, F.lit(i)) for i in range(width)]))
    return _guarded([a, b], width, F.zip_with(a, b, lambda x, y: x + y))


def vec_scale(s: Column | float, a: Column | str, width: int | None = None) -> Column:
    """Scalar times vector; a null element stays null, a null vector gives null."""
    a = _col(a)
    s = s if isinstance(s, Column) else F.lit(float(s))
    if _unrolled(width):
        return _guarded([a], width, F.array(*[F.get(a, F.lit(i)) * s for i in range(width)]))
    return _guarded([a], width, F.transform(a, lambda e: e * s))


def row_gradient(
    weights: Column | str,
    features: Column | str,
    label: Column | str,
    width: int | None = None,
) -> Column:
    """Squared-loss gradient of one example: 2·(w·x − y)·x (the factor 2 is kept)."""
    x = _col(features)
    residual = F.lit(2.0) * (vec_dot(weights, x, width) - _col(label))
    return vec_scale(residual, x, width)


def matvec(matrix: Column | str, vector: Column | str, width: int) -> Column:
    """Product of a ``width``×``width`` matrix, flattened row by row, and a vector."""
    m, v = _col(matrix), _col(vector)
    if width > 2 * NARROW + 1:
        return F.transform(
            F.sequence(F.lit(0), F.lit(width - 1)),
            lambda i: F.aggregate(
                F.zip_with(F.slice(m, i * width + 1, width), v, lambda x, y: x * y),
                F.lit(0.0),
                lambda s, e: s + e,
            ),
        )
    rows = []
    for i in range(width):
        total = m[i * width] * v[0]
        for j in range(1, width):
            total = total + m[i * width + j] * v[j]
        rows.append(total)
    return F.array(*rows)
