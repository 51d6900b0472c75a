"""Repeatable holdout splits keyed by an id, independent of partitioning and runs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 12345


def holdout_side(key: Column | str, seed: int = DEFAULT_SEED, train_digits: str = "b") -> Column:
    """'train' or 'test' for each row, from the md5 of ``"<seed>:<key>"``.

    The first hex digit of the lowercase digest is uniform over 0-f, so
    digits 0..``train_digits`` give the train side: ``'b'`` keeps 12/16 = 75%.
    Every row with the same key lands on the same side.
    """
    col = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), col.cast("string")))
    return F.when(F.substring(digest, 1, 1) <= F.lit(train_digits), F.lit("train")).otherwise(
        F.lit("test")
    )
