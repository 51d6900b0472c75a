"""Gapless row numbers inside groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows that one numbering task should get; only the spread of the work depends on it.
PART_ROWS = 50_000


def number_rows(df: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Adds ``name``: 0, 1, 2, … without gaps over the rows of each ``group``.

    A group is dealt by a hash of ``order`` into parts of about ``PART_ROWS``
    rows.  Each part is numbered by itself and starts where the parts before it
    end, so no task holds a whole group.  Rows equal in ``order`` are numbered
    in any order.  ``group`` must not be null.  ``df`` is read twice, so pass a
    written table.
    """
    parts = df.count() // PART_ROWS + 1
    dealt = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(group, "_part")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select(group, "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    )
    inside = Window.partitionBy(group, "_part").orderBy(*order)
    return (
        dealt.withColumn("_row", F.row_number().over(inside) - 1)
        .join(starts, [group, "_part"])
        .withColumn(name, F.col("_start") + F.col("_row"))
        .drop("_part", "_row", "_start")
    )
