"""Table maintenance: latest-version merges, keyed upserts and split writes.

Tables are Parquet folders.  A merge reads the current version and the new
rows and writes a *new* version folder, so a failed or replayed merge never
leaves a half-written table and re-running it gives the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

STATUS = "status"


def latest_by_key(df: DataFrame, key: str, version: str, columns: list[str]) -> DataFrame:
    """One row per ``key``: the row with the highest ``version`` (copies are identical).

    One aggregation keeps ``max(struct(version, …))`` per key, combining
    partial maxima map-side before the shuffle.
    """
    cols = [c for c in columns if c not in (key, version)]
    best = F.max(F.struct(F.col(version), *[F.col(c) for c in cols])).alias("_v")
    return df.groupBy(key).agg(best).select(
        key, F.col(f"_v.{version}").alias(version), *[F.col("_v")[c].alias(c) for c in cols]
    ).select(*columns)


def merge_latest(
    table: DataFrame | None, batch: DataFrame, key: str, version: str, columns: list[str]
) -> DataFrame:
    """Merge ``batch`` into ``table`` keeping the highest ``version`` per ``key``.

    A version that arrives after a higher one does not replace it, and merging
    the same rows again changes nothing, so the result does not depend on how
    the input is cut into batches.
    """
    incoming = batch.select(*columns)
    if table is None:
        return latest_by_key(incoming, key, version, columns)
    return latest_by_key(table.select(*columns).unionByName(incoming), key, version, columns)


def upsert(table: DataFrame | None, updates: DataFrame, key: str | list[str]) -> DataFrame:
    """Rows of ``updates`` replace rows of ``table`` with the same key; others stay."""
    if table is None:
        return updates
    keys = [key] if isinstance(key, str) else list(key)
    kept = table.join(updates.select(*keys), keys, "left_anti")
    return kept.unionByName(updates.select(*table.columns))


def write_split(df: DataFrame, path: str, quarantined: Column) -> dict[str, DataFrame]:
    """Writes rows in one pass into ``<path>/status=clean`` and ``status=quarantined``.

    Returns both parts read back from the files.
    """
    spark = df.sparkSession
    staged = df.withColumn(
        STATUS, F.when(quarantined, F.lit("quarantined")).otherwise(F.lit("clean"))
    )
    staged.write.mode("overwrite").partitionBy(STATUS).parquet(path)
    schema = T.StructType(df.schema.fields + [T.StructField(STATUS, T.StringType())])
    out = {}
    for part in ("clean", "quarantined"):
        out[part] = (
            spark.read.schema(schema)
            .option("basePath", path)
            .parquet(path)
            .filter(F.col(STATUS) == part)
            .drop(STATUS)
        )
    return out
