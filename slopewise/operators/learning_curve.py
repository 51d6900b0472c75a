"""Weights after every block of an ordered pass, found for all blocks in parallel.

Each block of examples is one affine map of the weights
(:mod:`slopewise.operators.sequential`), so the weights after every block are a prefix
scan over these maps.  Stretches of neighbouring blocks are first composed to one map
each.  The maps of a key's stretches give the weights at which each stretch starts, and
from there each stretch works through its own blocks.  So a hot key is spread over as many
tasks as it has stretches.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slopewise.operators.aggregates import moments
from slopewise.operators.descent import mse_at
from slopewise.operators.sequential import KEY, chain, compose_runs
from slopewise.session import run_dir, write_table

# Blocks that one task works through in order.
STRETCH = 1024


def numbered_rows(rows: DataFrame, key: str, order_by: str) -> DataFrame:
    """``rows`` with ``place``, each row's number in its key's order from 1, and ``total``, the key's rows.

    Rows are counted within sorted parts of the table, then the counts of a key's earlier
    parts are added, so no task needs all rows of a key.
    """
    parts = rows.repartitionByRange(key, order_by).withColumn("_part", F.spark_partition_id())
    parts = write_table(parts, run_dir(rows.sparkSession, "ordered-rows"))
    whole = Window.partitionBy(key)
    earlier = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = parts.groupBy(key, "_part").agg(F.count(F.lit(1)).alias("_n")).select(
        key,
        "_part",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_n").over(whole).alias("total"),
    )
    within = F.row_number().over(Window.partitionBy(key, "_part").orderBy(order_by))
    placed = parts.withColumn("_within", within).join(counts, [key, "_part"])
    return placed.withColumn("place", F.col("_before") + F.col("_within")).drop("_part", "_before", "_within")


def _maps(table: pa.Table) -> np.ndarray:
    """The table's maps in the order of its blocks or stretches, which it must be sorted by."""
    maps = table["_map"].combine_chunks().flatten().to_numpy()
    side = round((len(maps) / table.num_rows) ** 0.5)
    return maps.reshape(-1, side, side)


def _lists(rows: list[np.ndarray]) -> pa.Array:
    return pa.array([r.ravel().tolist() for r in rows], pa.list_(pa.float64()))


def learning_curve(
    examples: DataFrame, key: str, order_by: str, width: int, step: float, size: int
) -> DataFrame:
    """``key, block, applied, mse`` after every ``size`` examples of one ordered pass per key.

    The pass starts at zero weights and changes them by each example in turn.  ``applied``
    counts the examples so far, and ``mse`` is the mean squared error over all examples of
    the key at the weights reached.  Values that are not finite are reported.
    """
    numbered = numbered_rows(examples.select(key, order_by, "label", "features"), key, order_by)
    numbered = numbered.withColumn("block", F.floor((F.col("place") - 1) / size) + 1)
    name = F.concat_ws(":", F.col("block"), F.col(key))
    composed = compose_runs(numbered, name, [order_by], width, gamma=0.0, a=step)
    block = F.substring_index(KEY, ":", 1).cast("long")
    blocks = composed.select(
        F.expr(f"substring({KEY}, instr({KEY}, ':') + 1)").alias(key),
        F.floor((block - 1) / STRETCH).alias("stretch"),
        block.alias("block"),
        ((block - 1) * size + F.col("_n")).alias("applied"),
        "_map",
    )
    blocks = write_table(blocks, run_dir(examples.sparkSession, "block-maps"))

    def whole(stretch: pa.Table) -> pa.Table:
        first = stretch.sort_by("block")
        return first.select([key, "stretch"]).slice(0, 1).append_column("_map", _lists([chain(_maps(first))]))

    def starts(stretches: pa.Table) -> pa.Table:
        ordered = stretches.sort_by("stretch")
        maps = _maps(ordered)
        states = [np.eye(maps.shape[1])[-1]]
        for after in maps[:-1]:
            states.append(after @ states[-1])
        return ordered.select([key, "stretch"]).append_column("start", _lists(states))

    def within(stretch: pa.Table, start: pa.Table) -> pa.Table:
        ordered = stretch.sort_by("block")
        state, weights = np.array(start["start"][0].as_py()), []
        for after in _maps(ordered):
            state = after @ state
            weights.append(state[:width])
        return ordered.select([key, "block", "applied"]).append_column("weights", _lists(weights))

    by = f"`{key}` string, stretch long"
    composed = blocks.groupBy(key, "stretch").applyInArrow(whole, f"{by}, _map array<double>")
    begun = composed.groupBy(key).applyInArrow(starts, f"{by}, start array<double>")
    begun = begun.select(F.col(key).alias("_key"), F.col("stretch").alias("_stretch"), "start")
    reached = blocks.groupBy(key, "stretch").cogroup(begun.groupBy("_key", "_stretch")).applyInArrow(
        within, f"`{key}` string, block long, applied long, weights array<double>"
    )
    error = mse_at(F.col("weights"), width)
    return reached.join(moments(examples, width, [key]), key).select(key, "block", "applied", error.alias("mse"))
