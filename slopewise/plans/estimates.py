"""Jobs that measure stored price estimates against the listing prices they scored.

A scored pair is a ``price_estimates`` row joined to the listing version it
scored; the label is that version's parsed price.  Estimates without a
matching version, with a null prediction or with a null label are left out;
repeat scorings all count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.functions.dates import utc_month
from slopewise.functions.parsing import price_value
from slopewise.operators.metrics import (
    regression_metrics,
    residual_bins,
    residual_quantiles,
    residuals,
)
from slopewise.plans.common import dealers, estimates, listings, table_path
from slopewise.session import run_dir, write_table


def version_labels(spark: SparkSession, folder: str, with_dealer: bool = False) -> DataFrame:
    """One row per listing version with a usable label: ``listing_id, revision, label``.

    The price is parsed before deduplication and the copies of a version
    (identical lines) are collapsed by a hash aggregate keyed on
    ``(listing_id, revision)``: the same key the estimates join on, so the
    join reuses this partitioning instead of shuffling the versions again.
    """
    parsed = listings(spark, folder).select(
        "listing_id",
        "revision",
        price_value("price").alias("label"),
        *(["dealer_id"] if with_dealer else []),
    )
    extra = [F.max("dealer_id").alias("dealer_id")] if with_dealer else []
    return (
        parsed.groupBy("listing_id", "revision")
        .agg(F.max("label").alias("label"), *extra)
        .filter(F.col("label").isNotNull())
    )


def pairs(spark: SparkSession, folder: str, with_dealer: bool = False) -> DataFrame:
    """``estimate_id, model_run, listing_id, revision, scored_at, prediction, label`` (+ dealer).

    Versions are deduplicated and filtered to a usable label before the join,
    so only rows that can match are shuffled; the join is a sort-merge join on
    the version key (adaptive execution splits a skewed key).
    """
    versions = version_labels(spark, folder, with_dealer)
    est = estimates(spark, folder).filter(F.col("predicted_price").isNotNull()).select(
        "estimate_id",
        "model_run",
        "listing_id",
        "revision",
        "scored_at",
        F.col("predicted_price").alias("prediction"),
    )
    return est.join(versions, ["listing_id", "revision"])


def scored_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Prediction and label of every stored estimate that can be scored."""
    return pairs(spark, folder).select("estimate_id", "model_run", "listing_id", "prediction", "label")


def rmse_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Mean squared error and its root per model run."""
    return regression_metrics(pairs(spark, folder), ["model_run"]).select("model_run", "n", "mse", "rmse")


def r2_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficient of determination per model run, centred on the label mean."""
    return regression_metrics(pairs(spark, folder), ["model_run"]).select("model_run", "n", "r2")


def explained_variance_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Explained variance per model run, mean((ŷ − ȳ)²) in squared price units."""
    return regression_metrics(pairs(spark, folder), ["model_run"]).select(
        "model_run", "n", "explained_variance"
    )


def estimate_residuals(spark: SparkSession, folder: str) -> DataFrame:
    """Fitted value and residual of every scored estimate."""
    return residuals(pairs(spark, folder), ["estimate_id", "model_run"])


def holdout_metrics_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """RMSE, R² and explained variance per model run, written as a table."""
    report = regression_metrics(pairs(spark, folder), ["model_run"]).select(
        "model_run", "n", "rmse", "r2", "explained_variance"
    )
    return write_table(report, run_dir(spark, "holdout_metrics"))


def metrics_by_country_and_run(spark: SparkSession, folder: str) -> DataFrame:
    """Error per model run and dealer country (null country for unknown dealers)."""
    scored = pairs(spark, folder, with_dealer=True)
    countries = F.broadcast(dealers(spark, folder).select("dealer_id", "country_code"))
    joined = scored.join(countries, "dealer_id", "left")
    return regression_metrics(joined, ["model_run", "country_code"]).select(
        "model_run", "country_code", "n", "rmse", "bias"
    )


def residual_bins_by_run(spark: SparkSession, folder: str, width: float = 1000.0) -> DataFrame:
    """Binned fitted-versus-residual summary per run: bin = floor(prediction / width)."""
    return residual_bins(pairs(spark, folder), ["model_run"], width)


def residual_quantiles_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate residual quantiles (5, 25, 50, 75, 95%) per model run."""
    return residual_quantiles(pairs(spark, folder), ["model_run"])


def approx_distinct_scored_listings_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Estimates per run and an approximate count of distinct listings scored.

    HyperLogLog++ with 1% relative standard deviation: a fixed-size sketch per
    run, merged map-side, whatever the number of listings.
    """
    return (
        estimates(spark, folder)
        .groupBy("model_run")
        .agg(
            F.count(F.lit(1)).alias("estimates"),
            F.approx_count_distinct("listing_id", rsd=0.01).alias("listings"),
        )
    )


def estimate_drift_by_run_and_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly error of each model run's estimates, to see whether a run degrades.

    Scored pairs grouped by model run and the UTC calendar month of
    ``scored_at``: ``n``, ``rmse`` and ``bias`` = mean(prediction − label).
    """
    scored = pairs(spark, folder).withColumn("month", utc_month(F.col("scored_at")))
    return regression_metrics(scored, ["model_run", "month"]).select("model_run", "month", "n", "rmse", "bias")


def compare_runs_on_shared_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Every two model runs compared on only the listing versions that both have scored.

    A run's latest estimate of a version counts.  The estimates of one version
    meet in one small array, at most one per run, and are paired there, so the
    table is not joined with itself.  An error that both make counts as no win.
    """
    scored = pairs(spark, folder).filter("model_run IS NOT NULL")
    latest = scored.groupBy("listing_id", "revision", "model_run").agg(
        F.max_by(F.col("prediction") - F.col("label"), F.struct("scored_at", "estimate_id")).alias("error")
    )
    runs = latest.groupBy("listing_id", "revision").agg(
        F.collect_list(F.struct(F.col("model_run").alias("run"), "error")).alias("runs")
    )
    both = runs.select(F.explode("runs").alias("a"), "runs").select("a", F.explode("runs").alias("b"))
    error_a, error_b = F.col("a.error"), F.col("b.error")
    return (
        both.filter("a.run < b.run")
        .groupBy(F.col("a.run").alias("run_a"), F.col("b.run").alias("run_b"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sqrt(F.avg(error_a * error_a)).alias("rmse_a"),
            F.sqrt(F.avg(error_b * error_b)).alias("rmse_b"),
            F.count_if(F.abs(error_a) < F.abs(error_b)).alias("wins_a"),
            F.count_if(F.abs(error_b) < F.abs(error_a)).alias("wins_b"),
        )
    )


def estimate_error_at_sale(spark: SparkSession, folder: str) -> DataFrame:
    """Each model run judged by what stones sold for, beside the asking price as a forecast.

    For every sale and run, the run's latest estimate before the sale counts, and the
    asking price is that of the latest revision that had arrived by then.  Sales without a
    price, such an estimate or a readable asking price are left out.  ``wins`` counts the
    sales where the estimate was closer than the asking price.
    """
    sales = spark.read.parquet(table_path(folder, "listing_sales")).filter("sold_price IS NOT NULL")
    asked = (
        listings(spark, folder)
        .select("listing_id", "revision", "ingested_at", "price")
        .join(sales, "listing_id")
        .filter("ingested_at <= sold_at")
        .groupBy("listing_id")
        .agg(price_value(F.max_by("price", "revision")).alias("asking"))
        .filter("asking IS NOT NULL")
    )
    estimated = (
        estimates(spark, folder)
        .filter("predicted_price IS NOT NULL")
        .join(sales, "listing_id")
        .filter("scored_at < sold_at")
        .groupBy("listing_id", "model_run")
        .agg(
            F.max_by("predicted_price", F.struct("scored_at", "estimate_id")).alias("prediction"),
            F.first("sold_price").alias("sold_price"),
        )
    )
    error, asking_error = F.col("prediction") - F.col("sold_price"), F.col("asking") - F.col("sold_price")
    return (
        estimated.join(asked, "listing_id")
        .groupBy("model_run")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
            F.avg(error).alias("bias"),
            F.sqrt(F.avg(asking_error * asking_error)).alias("asking_rmse"),
            F.count_if(F.abs(error) < F.abs(asking_error)).alias("wins"),
        )
    )
