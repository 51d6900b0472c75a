"""Streaming error monitor: per model run and UTC day, as estimates arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from slopewise.functions.dates import utc_day
from slopewise.sources.listings import ESTIMATE_SCHEMA
from slopewise.operators.tables import upsert
from slopewise.streaming.tables import append_batch, latest_rows

KEYS = ["model_run", "day"]

DAILY_SCHEMA = T.StructType(
    [
        T.StructField("model_run", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("n", T.LongType()),
        T.StructField("rmse", T.DoubleType()),
    ]
)


def daily_rmse(
    spark: SparkSession,
    source: str,
    labels: DataFrame,
    checkpoint: str,
    output: str,
    max_files_per_trigger: int | None = None,
    snapshot_every: int = 50,
) -> DataStreamWriter:
    """RMSE per ``(model_run, day)`` of streamed estimates against listing labels.

    ``labels`` is a static table ``listing_id, revision, label`` (one row per
    version, null labels already removed).  The aggregation keeps one small
    state row per group and no watermark, so no estimate is dropped as late;
    each micro-batch upserts the groups it changed into the ``output`` log
    (read it with :func:`daily_rmse_table`).  Every ``snapshot_every``-th
    batch writes the whole table instead, so a reader needs only the
    partitions from the last snapshot on.
    """
    reader = spark.readStream.schema(ESTIMATE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    est = reader.parquet(source).filter(F.col("predicted_price").isNotNull())
    pairs = est.join(labels, ["listing_id", "revision"])
    err = F.col("predicted_price") - F.col("label")
    agg = pairs.groupBy("model_run", utc_day(F.col("scored_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(err * err).alias("_sse")
    )
    out = agg.select(
        "model_run", "day", "n", F.sqrt(F.col("_sse") / F.col("n")).alias("rmse")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        snapshot = batch_id > 0 and batch_id % snapshot_every == 0
        if snapshot:
            batch = upsert(latest_rows(spark, output, DAILY_SCHEMA, KEYS, before=batch_id), batch, KEYS)
        append_batch(batch, batch_id, output, snapshot)

    return (
        out.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
    )


def daily_rmse_table(spark: SparkSession, output: str) -> DataFrame:
    """The current per-day table kept by :func:`daily_rmse`."""
    return latest_rows(spark, output, DAILY_SCHEMA, KEYS)
