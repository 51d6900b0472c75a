"""Jobs that put the price model to use: estimates, suspicious prices, backtests, worth of inputs.

The model is a ridge fit of the price on cut, color, clarity, carat and depth.  Every
job reads the listings once for all of its models
(:mod:`slopewise.operators.category_model`), and a second time where it scores them.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.functions.dates import utc_month
from slopewise.functions.splits import holdout_side
from slopewise.operators.category_model import CategoryModel, combination_sums, fit_category_model
from slopewise.operators.drift import drift_by_period
from slopewise.operators.group_effects import group_premiums
from slopewise.plans.common import current, listings, model_rows, tuning_grid
from slopewise.session import run_dir
from slopewise.sources.listings import with_price_value

CATEGORIES = ["cut", "color", "clarity"]
NUMBERS = ["carat", "depth"]
LABEL = "label"
MEASUREMENTS = ["table_pct", "length_mm", "width_mm", "height_mm"]


def _complete(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns]))


def _first_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Inputs and label of every listing's first version, and the month it arrived in."""
    first = F.min(F.struct("revision", "ingested_at", "price", *CATEGORIES, *NUMBERS)).alias("first")
    rows = with_price_value(listings(spark, folder).groupBy("listing_id").agg(first).select("first.*"), LABEL)
    return rows.select(LABEL, utc_month(F.col("ingested_at")).alias("month"), *CATEGORIES, *NUMBERS)


def estimate_unpriced_listings(spark: SparkSession, folder: str) -> DataFrame:
    """What current listings without a usable price should cost.

    The model is fitted on all current listings with a price, saved with its category
    levels, and loaded again for the estimates.  A listing with a missing input, or with
    a level that no priced listing has, gets null.
    """
    sums = combination_sums(model_rows(spark, folder, with_side=False), CATEGORIES, NUMBERS, LABEL)
    path = run_dir(spark, "price_estimator")
    fit_category_model(sums, CATEGORIES, NUMBERS, LABEL).save(spark, path)
    model = CategoryModel.load(spark, path)
    rows = with_price_value(current(spark, folder, ["dealer_id", *CATEGORIES, *NUMBERS, "price"]))
    return rows.filter("price_value IS NULL").select(
        "listing_id", "dealer_id", "price", model.prediction().alias("prediction")
    )


def flag_mispriced_listings(spark: SparkSession, folder: str, deviations: float = 3.0) -> DataFrame:
    """Current listings whose price is far from what the model expects of such a stone.

    Listings are dealt into four folds by a digest of their number, and each is judged by
    the model of the three other folds.  ``deviation`` counts typical errors: the root
    mean squared one over all listings.  Those beyond ``deviations`` are returned.
    """
    digit = F.conv(F.substring(F.md5(F.concat(F.lit("12345:"), F.col("listing_id").cast("string"))), 1, 1), 16, 10)
    rows = model_rows(spark, folder, with_side=False).withColumn("fold", F.floor(digit.cast("int") / 4))
    sums = combination_sums(rows, CATEGORIES, NUMBERS, LABEL, ["fold"])
    prediction, errors = F.lit(None).cast("double"), []
    for fold in sorted(sums["fold"].unique().tolist()):
        others = sums[sums["fold"] != fold]
        if len(others):
            model = fit_category_model(others, CATEGORIES, NUMBERS, LABEL)
            errors.append(model.errors(sums[sums["fold"] == fold], LABEL))
            prediction = F.when(F.col("fold") == fold, model.prediction()).otherwise(prediction)
    scored = sum(e["n"] for e in errors)
    typical = math.sqrt(sum(e["sse"] for e in errors) / scored) if scored else math.nan
    deviation = F.try_divide(F.col(LABEL) - F.col("prediction"), F.lit(typical))
    return (
        rows.withColumn("prediction", prediction)
        .select("listing_id", "dealer_id", LABEL, "prediction", deviation.alias("deviation"))
        .filter((F.abs("deviation") > deviations) & ~F.isnan("deviation"))
    )


def backtest_price_model_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """How well a model fitted on all listings of earlier months prices those that arrive in a month.

    Listings count by their first version.  Rows with a level that no earlier listing has
    are not scored.  ``rmse`` and ``r2`` are null where undefined.
    """
    rows = _complete(_first_versions(spark, folder), [LABEL, *CATEGORIES, *NUMBERS])
    sums = combination_sums(rows, CATEGORIES, NUMBERS, LABEL, ["month"])
    counted = []
    for month in sorted(sums["month"].unique())[1:]:
        earlier = sums[sums["month"] < month]
        found = fit_category_model(earlier, CATEGORIES, NUMBERS, LABEL).errors(sums[sums["month"] == month], LABEL)
        counted.append((month, int(earlier["_one*_one"].sum()), found["n"], found["rmse"], found["r2"]))
    return spark.createDataFrame(counted, "month date, n_train long, n_test long, rmse double, r2 double")


def input_drift_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Which inputs of the price model, or the price, moved away from the listings of earlier months.

    Listings count by their first version.  See :mod:`slopewise.operators.drift` for the distance.
    """
    rows = _first_versions(spark, folder).withColumnRenamed(LABEL, "price")
    return drift_by_period(rows, "month", CATEGORIES, [*NUMBERS, "price"])


def dealer_price_premium(spark: SparkSession, folder: str) -> DataFrame:
    """How much more (or less) each dealer asks than others for equal stones.

    One price model holds an effect for every dealer.  ``premium_share`` is the premium as a
    share of the dealer's mean price, null where that is 0.
    """
    rows = model_rows(spark, folder, with_side=False)
    found = group_premiums(rows, "dealer_id", CATEGORIES, NUMBERS, LABEL)
    share = F.try_divide(F.col("premium"), F.col("mean_label"))
    return found.select("dealer_id", "n", "premium", share.alias("premium_share"))


def price_input_value(spark: SparkSession, folder: str) -> DataFrame:
    """Error of the price model without each of its inputs, and with each measurement it ignores.

    One row per model: ``change`` is none, drop or add, and ``input`` the column dropped or
    added.  Models are fitted on the train side of the listings and measured on those of
    the test side whose levels the train side has, the same ones for all models.
    """
    columns = [*CATEGORIES, *NUMBERS, *MEASUREMENTS]
    rows = _complete(with_price_value(current(spark, folder, ["price", *columns]), LABEL), [LABEL, *columns])
    rows = rows.filter(" AND ".join(f"{c} > 0" for c in MEASUREMENTS[1:])).withColumn("side", holdout_side("listing_id"))
    sums = combination_sums(rows, CATEGORIES, [*NUMBERS, *MEASUREMENTS], LABEL, ["side"])
    train, test = (sums[sums["side"] == side] for side in ("train", "test"))
    for category in CATEGORIES:
        test = test[test[category].isin(train[category])]
    changes = [("none", ""), *[("drop", c) for c in CATEGORIES + NUMBERS], *[("add", c) for c in MEASUREMENTS]]
    found = []
    for change, column in changes if len(train) else []:
        categories = [c for c in CATEGORIES if c != column]
        numbers = [c for c in NUMBERS if c != column] + ([column] if change == "add" else [])
        model = fit_category_model(train, categories, numbers, LABEL)
        found.append((change, column, model.errors(test, LABEL)["rmse"]))
    return spark.createDataFrame(found, "change string, input string, rmse double")


def grid_search_listings(spark: SparkSession, folder: str, validation_seed: int = 54321) -> DataFrame:
    """Search over the candidates of the tuning grid; the winner is refitted and saved.

    Candidates are fitted on three quarters of the train side and compared on the rest.
    The one with the lowest error (ties: the first) is refitted on the whole train side.
    One row per candidate, with the path of the saved model, which
    :meth:`slopewise.operators.category_model.CategoryModel.load` reads.
    """
    rows = model_rows(spark, folder).filter("side = 'train'")
    rows = rows.withColumn("part", holdout_side("listing_id", seed=validation_seed))
    sums = combination_sums(rows, CATEGORIES, NUMBERS, LABEL, ["part"])
    fitting, validation = (sums[sums["part"] == part] for part in ("train", "test"))
    grid = [r.asDict() for r in tuning_grid(spark, folder).orderBy("candidate_id").collect()]

    def fitted(part, candidate: dict) -> CategoryModel:
        settings = candidate["reg_param"], candidate["elastic_net"], candidate["fit_intercept"]
        return fit_category_model(part, CATEGORIES, NUMBERS, LABEL, *settings)

    errors = [fitted(fitting, candidate).errors(validation, LABEL)["rmse"] for candidate in grid]
    best = min(range(len(grid)), key=lambda i: (math.inf if errors[i] is None else errors[i], i))
    path = run_dir(spark, "price_model")
    fitted(sums, grid[best]).save(spark, path)
    found = [
        (c["candidate_id"], c["reg_param"], c["fit_intercept"], c["elastic_net"], errors[i], i == best, path)
        for i, c in enumerate(grid)
    ]
    return spark.createDataFrame(
        found,
        "candidate_id long, reg_param double, fit_intercept boolean, elastic_net double, "
        "validation_rmse double, chosen boolean, model_path string",
    )
