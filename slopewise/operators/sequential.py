"""Ordered single-pass trainers (SGD, momentum, accumulated gradient) at scale.

A stochastic pass is strictly sequential: each example sees the weights left
by the one before it.  For squared loss every step is *affine* in the state
``s = (w, v, 1)``::

    v' = γ·v + a·g(w),   g(w) = 2·x·xᵀ·w − 2·y·x
    w' = w − b·v'

so ``s' = M·s`` with a (2d+1)×(2d+1) matrix ``M`` built from one example, and
a whole run of examples reduces to the product of their matrices.  Products
compose associatively, which turns the sequential pass into two parallel
passes with exactly the sequential result:

1. Range-partition the examples by ``(key, order…)`` and sort inside each
   partition.  Every partition then holds contiguous runs of each key's
   sequence; ``mapInArrow`` reduces each run to one matrix (a vectorized
   pairwise product tree in numpy).  A hot key is spread over many range
   partitions, so no task sees more than its partition.  With many features, a
   matrix for every example would be large: then blocks of examples are applied
   straight to their run's matrix (:func:`slopewise.operators.wide.apply_rows`).
2. Hash the per-run matrices by key, sort by their first order value and
   compose them again, one matrix per key.
3. Join the starting state per key and apply the matrix to it.

The three rules are special cases:

- plain SGD: γ = 0, a = η, b = 1;
- momentum: γ, a = η, b = 1 (v is the velocity);
- accumulated gradient: γ = 1, a = 1, b = η/m (v is the running gradient total).
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from slopewise.functions.vectors import NARROW, matvec, zeros
from slopewise.operators.batches import CHUNK_ROWS, chunks
from slopewise.operators.wide import HELD_VALUES, apply_rows


KEY = "_key"
SCALE = "_b"


def _row_matrices(x: np.ndarray, y: np.ndarray, gamma: float, a: float, b: np.ndarray) -> np.ndarray:
    n, d = x.shape
    k = 2 * d + 1
    xx = x[:, :, None] * x[:, None, :]
    eye = np.eye(d)
    ab2 = 2.0 * a * b
    mats = np.zeros((n, k, k))
    mats[:, :d, :d] = eye - ab2[:, None, None] * xx
    mats[:, :d, d : 2 * d] = -(b * gamma)[:, None, None] * eye
    mats[:, :d, 2 * d] = (ab2 * y)[:, None] * x
    mats[:, d : 2 * d, :d] = 2.0 * a * xx
    mats[:, d : 2 * d, d : 2 * d] = gamma * eye
    mats[:, d : 2 * d, 2 * d] = (-2.0 * a * y)[:, None] * x
    mats[:, 2 * d, 2 * d] = 1.0
    return mats


def chain(mats: np.ndarray) -> np.ndarray:
    """Product ``mats[n-1] @ … @ mats[0]`` (mats[0] applied first), by pairwise rounds."""
    while mats.shape[0] > 1:
        n = mats.shape[0]
        half = n // 2
        paired = np.matmul(mats[1 : 2 * half : 2], mats[0 : 2 * half : 2])
        if n % 2:
            paired = np.concatenate([paired, mats[-1:]], axis=0)
        mats = paired
    return mats[0]


class _Runs:
    """Collects one composed matrix per contiguous run of a key, across batches."""

    def __init__(self, n_order: int, k: int):
        self.n_order = n_order
        self.k = k
        self.keys: list = []
        self.firsts: list[list[int]] = [[] for _ in range(n_order)]
        self.lasts: list[list[int]] = [[] for _ in range(n_order)]
        self.counts: list[int] = []
        self.maps: list[np.ndarray] = []
        self.open = None  # (key, first order values, last order values, count, matrix)

    def add(self, key, first, last, count, after):
        """Adds a stretch of a run; ``after`` takes the matrix of the run so far to that after it."""
        if self.open is not None and self.open[0] == key:
            okey, ofirst, _olast, ocount, omat = self.open
            self.open = (okey, ofirst, last, ocount + count, after(omat))
            return
        self.flush_open()
        self.open = (key, first, last, count, after(np.eye(self.k)))

    def flush_open(self):
        if self.open is None:
            return
        key, first, last, count, mat = self.open
        self.keys.append(key)
        for i in range(self.n_order):
            self.firsts[i].append(first[i])
            self.lasts[i].append(last[i])
        self.counts.append(count)
        self.maps.append(mat.reshape(-1))
        self.open = None

    def batch(self, schema: pa.Schema, final: bool) -> pa.RecordBatch | None:
        if final:
            self.flush_open()
        if not self.keys:
            return None
        k2 = self.k * self.k
        values = pa.array(np.concatenate(self.maps), type=pa.float64())
        offsets = pa.array(np.arange(0, (len(self.maps) + 1) * k2, k2, dtype=np.int32))
        cols = [pa.array(self.keys, type=schema.field(KEY).type)]
        for name, values_of in (("_o", self.firsts), ("_l", self.lasts)):
            cols += [pa.array(f, type=schema.field(f"{name}{i}").type) for i, f in enumerate(values_of)]
        cols += [pa.array(self.counts, type=pa.int64()), pa.ListArray.from_arrays(offsets, values)]
        out = pa.RecordBatch.from_arrays(cols, schema=schema)
        self.keys, self.counts, self.maps = [], [], []
        self.firsts = [[] for _ in range(self.n_order)]
        self.lasts = [[] for _ in range(self.n_order)]
        return out


def _segments(keys: np.ndarray) -> list[tuple[int, int]]:
    n = len(keys)
    if n == 0:
        return []
    change = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    starts = np.concatenate([[0], change])
    ends = np.concatenate([change, [n]])
    return list(zip(starts.tolist(), ends.tolist()))


def _out_schema(key_type: T.DataType, order_types: list[T.DataType]) -> T.StructType:
    return T.StructType(
        [T.StructField(KEY, key_type)]
        + [T.StructField(f"_o{i}", t) for i, t in enumerate(order_types)]
        + [T.StructField(f"_l{i}", t) for i, t in enumerate(order_types)]
        + [
            T.StructField("_n", T.LongType()),
            T.StructField("_map", T.ArrayType(T.DoubleType())),
        ]
    )


def _rows_at_once(k: int) -> int:
    """Rows whose matrices fit in memory together, should each have its own."""
    return max(1, min(CHUNK_ROWS, HELD_VALUES // k**2))


def _first_pass(width: int, n_order: int, gamma: float, a: float, step_col: bool, out_arrow: pa.Schema):
    k = 2 * width + 1

    def run(batches):
        runs = _Runs(n_order, k)
        for rb in chunks(batches, _rows_at_once(k)):
            n = rb.num_rows
            keys = rb.column(KEY).to_numpy(zero_copy_only=False)
            orders = [rb.column(f"_o{i}").to_numpy(zero_copy_only=False) for i in range(n_order)]
            feats = rb.column("features")
            x = feats.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(n, width)
            y = rb.column("label").to_numpy(zero_copy_only=False).astype(float)
            b = (
                rb.column(SCALE).to_numpy(zero_copy_only=False).astype(float)
                if step_col
                else np.ones(n)
            )
            mats = _row_matrices(x, y, gamma, a, b) if width <= NARROW else None
            for s, e in _segments(keys):
                if mats is None:
                    after = partial(apply_rows, x=x[s:e], y=y[s:e], gamma=gamma, a=a, b=b[s])
                else:
                    after = partial(np.matmul, chain(mats[s:e]))
                runs.add(keys[s], [o[s].item() for o in orders], [o[e - 1].item() for o in orders], e - s, after)
            out = runs.batch(out_arrow, final=False)
            if out is not None:
                yield out
        out = runs.batch(out_arrow, final=True)
        if out is not None:
            yield out

    return run


def _second_pass(width: int, n_order: int, out_arrow: pa.Schema):
    k = 2 * width + 1

    def run(batches):
        runs = _Runs(n_order, k)
        for rb in chunks(batches, _rows_at_once(k)):
            n = rb.num_rows
            keys = rb.column(KEY).to_numpy(zero_copy_only=False)
            orders = [rb.column(f"_o{i}").to_numpy(zero_copy_only=False) for i in range(n_order)]
            lasts = [rb.column(f"_l{i}").to_numpy(zero_copy_only=False) for i in range(n_order)]
            counts = rb.column("_n").to_numpy(zero_copy_only=False)
            maps = rb.column("_map").flatten().to_numpy(zero_copy_only=False).reshape(n, k, k)
            for s, e in _segments(keys):
                runs.add(
                    keys[s],
                    [o[s].item() for o in orders],
                    [o[e - 1].item() for o in lasts],
                    int(counts[s:e].sum()),
                    partial(np.matmul, chain(maps[s:e])),
                )
            out = runs.batch(out_arrow, final=False)
            if out is not None:
                yield out
        out = runs.batch(out_arrow, final=True)
        if out is not None:
            yield out

    return run


def _order_value(col: Column, dtype: T.DataType) -> Column:
    """The order value as a number: whole where the column is, else a double."""
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(col)
    if isinstance(dtype, T.TimestampNTZType):
        return F.unix_micros(col.cast("timestamp"))
    if isinstance(dtype, T.DateType):
        return F.unix_date(col).cast("long")
    if isinstance(dtype, T.IntegralType):
        return col.cast("long")
    if isinstance(dtype, T.NumericType):
        return col.cast("double")
    raise TypeError(f"examples can be ordered by numbers, dates or timestamps, not by {dtype.simpleString()}")


def compose_runs(
    examples: DataFrame,
    key: Column,
    order_by: list[str],
    width: int,
    gamma: float,
    a: float,
    scale: Column | None = None,
) -> DataFrame:
    """One affine map per key for the ordered pass over ``examples``.

    Returns ``_key, _o0.., _n, _map`` with ``_map`` the flattened
    (2d+1)×(2d+1) matrix of the key's whole sequence and ``_n`` its length.
    """
    dtypes = dict((f.name, f.dataType) for f in examples.schema.fields)
    orders = [_order_value(F.col(c), dtypes[c]).alias(f"_o{i}") for i, c in enumerate(order_by)]
    cols = [key.alias(KEY), *orders, F.col("label"), F.col("features")]
    if scale is not None:
        cols.append(scale.alias(SCALE))
    staged = examples.select(*cols)
    order_cols = [f"_o{i}" for i in range(len(order_by))]
    key_type = staged.schema[KEY].dataType
    schema = _out_schema(key_type, [staged.schema[c].dataType for c in order_cols])
    arrow_schema = pa.schema(
        [pa.field(f.name, to_arrow_type(f.dataType)) for f in schema.fields[:-1]]
        + [pa.field("_map", pa.list_(pa.float64()))]
    )
    runs = (
        staged.repartitionByRange(KEY, *order_cols)
        .sortWithinPartitions(KEY, *order_cols)
        .mapInArrow(
            _first_pass(width, len(order_by), gamma, a, scale is not None, arrow_schema), schema
        )
    )
    return (
        runs.repartition(KEY)
        .sortWithinPartitions(KEY, *order_cols)
        .mapInArrow(_second_pass(width, len(order_by), arrow_schema), schema)
    )


def apply_maps(
    maps: DataFrame,
    width: int,
    init: DataFrame | None = None,
    init_key: str | None = None,
    velocity0: list[float] | None = None,
) -> DataFrame:
    """Apply each key's map to its starting state (zeros unless ``init`` has a row).

    ``init`` has columns ``init_key, weights, velocity``; a null velocity or
    a missing row starts from zeros.  ``velocity0`` instead gives every key
    the same starting velocity.  Returns ``_key, m, weights, velocity``.
    """
    zero = zeros(width)
    if velocity0 is not None:
        w0, v0 = zero, F.array(*[F.lit(float(v)) for v in velocity0])
    elif init is not None:
        start = init.select(
            F.col(init_key).alias(KEY),
            F.col("weights").alias("_w0"),
            F.col("velocity").alias("_v0"),
        )
        maps = maps.join(start, KEY, "left")
        w0 = F.coalesce(F.col("_w0"), zero)
        v0 = F.coalesce(F.col("_v0"), zero)
    else:
        w0, v0 = zero, zero
    k = 2 * width + 1
    state = F.concat(w0, v0, F.array(F.lit(1.0)))
    staged = maps.select(
        KEY, F.col("_n").alias("m"), F.col("_l0").alias("last_order"), F.col("_map"), state.alias("_s")
    )
    out = matvec(F.col("_map"), F.col("_s"), k)
    return staged.select(
        KEY,
        "m",
        F.slice(out, 1, width).alias("weights"),
        F.slice(out, width + 1, width).alias("velocity"),
        "last_order",
    )


def ordered_pass(
    examples: DataFrame,
    width: int,
    order_by: list[str],
    step: float,
    momentum: float = 0.0,
    key: str | None = None,
    init: DataFrame | None = None,
    with_last: bool = False,
) -> DataFrame:
    """One ordered SGD (``momentum = 0``) or momentum pass per key.

    ``examples`` are valid rows ``(key, order…, label, features)``;
    ``init`` optionally holds ``key, weights, velocity`` to resume from.
    Returns ``key, m, weights, velocity`` (one row per key with examples;
    with no ``key``, one row for the whole table, zero weights when empty).
    With ``with_last`` (keyed passes), also ``last_order``: the last value of
    the first ``order_by`` column that the key's pass applied (timestamps as
    microseconds), without another scan of the examples.
    """
    key_col = F.col(key) if key else F.lit("")
    maps = compose_runs(examples, key_col, order_by, width, gamma=momentum, a=step)
    applied = apply_maps(maps, width, init, key)
    return _finish(applied, key, width, with_last)


def accumulated_pass(
    examples: DataFrame,
    width: int,
    order_by: list[str],
    step: float,
    key: str | None = None,
    init_total: list[float] | None = None,
) -> DataFrame:
    """One ordered pass where w moves by (η/m)·(running gradient total).

    Per example: t ← t + g(w), then w ← w − (η/m)·t, with m the key's count
    and t starting at ``init_total`` (zeros by default).
    """
    key_col = F.col(key) if key else F.lit("")
    staged = examples.withColumn(KEY, key_col)
    if key:
        counts = staged.groupBy(KEY).agg(F.count(F.lit(1)).alias("_m"))
        staged = staged.join(counts, KEY)
    else:
        staged = staged.withColumn("_m", examples.agg(F.count(F.lit(1))).scalar())
    scale = F.lit(float(step)) / F.col("_m").cast("double")
    maps = compose_runs(staged, F.col(KEY), order_by, width, gamma=1.0, a=1.0, scale=scale)
    if init_total is not None and len(init_total) != width:
        raise ValueError("init_total must have one value per feature")
    applied = apply_maps(maps, width, velocity0=init_total)
    return _finish(applied, key, width)


def _finish(applied: DataFrame, key: str | None, width: int, with_last: bool = False) -> DataFrame:
    if key:
        extra = ["last_order"] if with_last else []
        return applied.select(F.col(KEY).alias(key), "m", "weights", "velocity", *extra)
    # Whole table: exactly one row, zero state when there was no example.
    one = applied.sparkSession.range(1).select(F.lit("").alias(KEY))
    joined = one.join(applied, KEY, "left")
    return joined.select(
        F.coalesce(F.col("m"), F.lit(0).cast("long")).alias("m"),
        F.coalesce(F.col("weights"), zeros(width)).alias("weights"),
        F.coalesce(F.col("velocity"), zeros(width)).alias("velocity"),
    )
