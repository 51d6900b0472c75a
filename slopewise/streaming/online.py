"""Streaming scoring and online training of per-series models on training examples."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from slopewise.functions.validation import FEATURE_WIDTH, is_valid_example
from slopewise.functions.vectors import vec_dot
from slopewise.operators.sequential import ordered_pass
from slopewise.operators.tables import upsert

from slopewise.sources.examples import EXAMPLE_SCHEMA
from slopewise.streaming.tables import append_batch, latest_rows

ONLINE_STATE_SCHEMA = T.StructType(
    [
        T.StructField("series", T.StringType()),
        T.StructField("m", T.LongType()),
        T.StructField("weights", T.ArrayType(T.DoubleType())),
    ]
)


def example_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(EXAMPLE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def score_examples(
    spark: SparkSession,
    source: str,
    states: DataFrame,
    checkpoint: str,
    width: int = FEATURE_WIDTH,
    max_files_per_trigger: int | None = None,
) -> DataStreamWriter:
    """Prediction w·x and error w·x − y of each valid streamed example with a saved state.

    ``states`` is the static state table (``series, weights``), joined to the
    stream (broadcast when its size is checked to be small).
    """
    rows = example_stream(spark, source, max_files_per_trigger).filter(is_valid_example(width=width))
    saved = states.select("series", F.col("weights").alias("_w"))
    pred = vec_dot("_w", "features", width)
    scored = rows.join(saved, "series").select(
        "example_id", "series", pred.alias("prediction"), (pred - F.col("label")).alias("error")
    )
    return (
        scored.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )


def online_sgd(
    spark: SparkSession,
    source: str,
    state: str,
    checkpoint: str,
    step: float,
    width: int = FEATURE_WIDTH,
    max_files_per_trigger: int | None = None,
    snapshot_every: int = 50,
) -> DataStreamWriter:
    """Per-series SGD trained online: each micro-batch continues from the saved state.

    Within a micro-batch, a series' valid examples are applied in ascending
    ``(arrival_time, seq)`` by the exact parallel pass of
    :func:`slopewise.operators.sequential.ordered_pass`, starting from the
    state left by earlier batches.  The updated rows go to the ``state`` log
    as this batch's partition, so a replayed batch rewrites its own output and
    restarts neither lose nor repeat an example.  Every ``snapshot_every``-th
    batch writes the whole state instead of the changed rows, so a batch reads
    at most that many partitions of the log, however long the stream runs.
    Read the current state with :func:`online_state`.
    """
    rows = (
        example_stream(spark, source, max_files_per_trigger)
        .filter(is_valid_example(width=width))
        .select("series", "seq", "arrival_time", "label", "features")
    )

    def train(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            prev = init = None
            if batch_id > 0:
                prev = latest_rows(spark, state, ONLINE_STATE_SCHEMA, ["series"], before=batch_id)
                prev = prev.persist(StorageLevel.MEMORY_AND_DISK)
                init = prev.select("series", "weights", F.lit(None).cast("array<double>").alias("velocity"))
            trained = ordered_pass(
                batch, width, ["arrival_time", "seq"], step, 0.0, key="series", init=init
            )
            if prev is not None:
                trained = trained.join(prev.select("series", F.col("m").alias("_m0")), "series", "left")
                m = F.col("m") + F.coalesce(F.col("_m0"), F.lit(0).cast("long"))
            else:
                m = F.col("m")
            updates = trained.select("series", m.alias("m"), "weights")
            snapshot = prev is not None and batch_id % snapshot_every == 0
            if snapshot:
                updates = upsert(prev.select("series", "m", "weights"), updates, "series")
            append_batch(updates, batch_id, state, snapshot)
            if prev is not None:
                prev.unpersist()
        finally:
            batch.unpersist()

    return rows.writeStream.foreachBatch(train).option("checkpointLocation", checkpoint)


def online_state(spark: SparkSession, state: str) -> DataFrame:
    """Current per-series weights kept by :func:`online_sgd`."""
    return latest_rows(spark, state, ONLINE_STATE_SCHEMA, ["series"])
