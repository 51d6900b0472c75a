"""Jobs over optical scans: wide vectors that stand in for a laboratory's measurement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.functions.splits import holdout_side
from slopewise.functions.validation import not_finite
from slopewise.functions.vectors import vec_dot, vec_sub
from slopewise.operators import batch_gd, sgd, sgd_momentum, vec_sum
from slopewise.plans.common import table_path
from slopewise.session import run_dir, write_table

BANDS = 120


def usable_scans(spark: SparkSession, folder: str) -> DataFrame:
    """``scan_id, absorption, label`` of the scans that have a finite value for every band."""
    finite = F.forall("absorption", lambda e: e.isNotNull() & ~not_finite(e))
    scans = spark.read.parquet(table_path(folder, "stone_scans"))
    return scans.filter((F.size("absorption") == BANDS) & finite).select(
        "scan_id", "absorption", F.col("fluorescence").alias("label")
    )


def estimate_lab_readings_from_scans(
    spark: SparkSession, folder: str, epochs: int = 1000, batch_step: float = 0.1, step: float = 0.005
) -> DataFrame:
    """The fluorescence that the laboratory has not measured, estimated from absorption.

    Three linear models are trained on three quarters of the measured scans: by full-batch
    descent and by one ordered pass of stochastic and of momentum descent.  Their weights
    and errors on the other measured scans are written as a table.  One row per unmeasured
    scan, with each model's value and, as ``estimate``, that of the model with the lowest
    error.
    """
    scans = usable_scans(spark, folder)
    measured = F.col("label").isNotNull() & ~not_finite(F.col("label"))
    side = F.when(measured, holdout_side("scan_id")).when(F.col("label").isNull(), "unmeasured")
    scans = scans.withColumn("side", side).filter("side IS NOT NULL")
    train = scans.filter("side = 'train'")
    count, totals = train.count(), vec_sum(train, "absorption", BANDS).first()
    if not count:
        raise ValueError("no measured scan to learn from")
    centre = F.lit([total / count for total in totals.sums])
    features = F.array_append(vec_sub("absorption", centre), F.lit(1.0))
    rows = write_table(scans.select("scan_id", "side", "label", features.alias("features")), run_dir(spark, "scans"))

    train, width = rows.filter("side = 'train'"), BANDS + 1
    trained = {
        "batch": batch_gd(train, batch_step, epochs, width),
        "sgd": sgd(train, ["scan_id"], step, width),
        "momentum": sgd_momentum(train, ["scan_id"], step, 0.9, width),
    }
    weights = {name: fitted.first().weights for name, fitted in trained.items()}
    values = {name: vec_dot("features", F.lit(w)) for name, w in weights.items()}
    errors = [F.sqrt(F.avg((value - F.col("label")) ** 2)).alias(name) for name, value in values.items()]
    errors = rows.filter("side = 'test'").agg(*errors).first().asDict()
    trainers = [(name, weights[name], errors[name]) for name in weights]
    schema = "trainer string, weights array<double>, test_rmse double"
    write_table(spark.createDataFrame(trainers, schema), run_dir(spark, "scan_trainers"))

    best = min(weights, key=lambda name: float("inf") if errors[name] is None else errors[name])
    estimates = rows.filter("side = 'unmeasured'").select("scan_id", *(v.alias(n) for n, v in values.items()))
    return estimates.withColumn("estimate", F.col(best))
