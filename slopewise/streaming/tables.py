"""Upsert logs: tables that micro-batches update by key, safe to replay.

Each micro-batch writes its changed rows into its own ``batch_id=N``
partition with dynamic partition overwrite, so a batch replayed after a
failure replaces exactly what it wrote before.  The current table is the
latest row per key across batches.  Now and then a batch writes the whole table
instead of its changes; the partition says so, and readers start from the last
such snapshot that the log holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch_id"
SNAPSHOT = "snapshot"


def append_batch(df: DataFrame, batch_id: int, path: str, snapshot: bool = False) -> None:
    """Write ``df`` as micro-batch ``batch_id`` of the log at ``path`` (idempotent).

    ``snapshot`` records that ``df`` is the whole table.
    """
    (
        df.withColumn(BATCH, F.lit(int(batch_id)).cast("long"))
        .withColumn(SNAPSHOT, F.lit(snapshot))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH, SNAPSHOT)
        .parquet(path)
    )


def latest_rows(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    key: list[str],
    before: int | None = None,
) -> DataFrame:
    """Current table of the log: per key, the row of the highest batch (below ``before``).

    Reads only the partitions from the last recorded snapshot on.  A log that is
    missing or can't be read is an error: it never counts as an empty table.
    """
    own = [T.StructField(BATCH, T.LongType()), T.StructField(SNAPSHOT, T.BooleanType())]
    log = spark.read.schema(T.StructType([*schema.fields, *own])).parquet(path)
    if before is not None:
        log = log.filter(F.col(BATCH) < F.lit(int(before)))
    last = log.filter(SNAPSHOT).agg(F.max(BATCH)).first()[0]
    if last is not None:
        log = log.filter(F.col(BATCH) >= F.lit(last))
    values = [f.name for f in schema.fields if f.name not in key]
    latest = F.max_by(F.struct(*[F.col(c) for c in values]), F.col(BATCH)).alias("_v")
    return log.groupBy(*key).agg(latest).select(*key, *[F.col("_v")[c].alias(c) for c in values])
