"""DataFrame-level helpers: label casting and holdout splits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cast_label(df: DataFrame, col: str, out: str) -> DataFrame:
    """Adds ``out``, a double copy of ``col``; text that is not a number gives null, never an error."""
    return df.withColumn(out, F.col(col).try_cast("double"))


def holdout_split(
    df: DataFrame,
    weights: tuple[float, float] = (0.75, 0.25),
    seed: int = 12345,
    key: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Disjoint train and test sets that together cover ``df``.

    With ``key``, the side comes from the md5 of ``"<seed>:<key>"`` (its first 32
    bits), so it is repeatable across runs and partitionings and every row of a
    key lands on one side.  A null key is on the test side.
    Without ``key``, Spark's seeded ``randomSplit`` is used, which depends on
    the input's partitioning.
    """
    if key is None:
        train, test = df.randomSplit(list(weights), seed=seed)
        return train, test
    share = weights[0] / float(sum(weights))
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    drawn = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    train = F.coalesce(drawn < F.lit(round(share * 2**32)), F.lit(False))
    return df.filter(train), df.filter(~train)
