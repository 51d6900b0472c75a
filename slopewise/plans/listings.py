"""Jobs over the listing feed: loading, validation, current versions, encoding, simple fits.

Every job is ``job(spark, folder) -> DataFrame`` where ``folder`` holds the
tables as ``<name>.parquet``; jobs that write tables put them in a fresh run
folder under the session's checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slopewise.functions.parsing import WHITE_SPACE
from slopewise.functions.splits import holdout_side
from slopewise.functions.validation import LISTING_CHECKS, listing_reasons
from slopewise.operators.descent import batch_descent
from slopewise.operators.encoding import CATEGORY_COLUMNS, assemble, category_levels, one_hot
from slopewise.operators.models import single_feature_fits
from slopewise.operators.tables import merge_latest, write_split
from slopewise.plans.common import (
    current,
    dealers,
    listings,
    model_rows,
    version_columns,
)
from slopewise.session import run_dir, write_table
from slopewise.sources.files import read_csv, write_csv
from slopewise.sources.listings import (
    LISTING_COLUMNS,
    LISTING_SCHEMA,
    listing_versions,
    with_price_value,
)


def load_listings(spark: SparkSession, folder: str) -> DataFrame:
    """The feed with re-delivered lines removed and a numeric price beside the text.

    One row per ``(listing_id, revision)``, all source columns unchanged, plus
    ``price_value``.  The result is written as a table in the shared
    checkpoint folder and returned from there, so later stages reuse it (by
    this DataFrame or by its path) without recomputing the deduplication,
    even after losing executors.
    """
    loaded = with_price_value(listing_versions(listings(spark, folder)))
    return write_table(loaded, run_dir(spark, "listing_versions"))


def listing_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Listing versions the price model cannot use, each with its failed checks.

    Versions are validated once and written in a single pass into two folders,
    clean and quarantined; the quarantined part is returned.
    """
    versions = version_columns(spark, folder, ["price", "cut", "color", "clarity", "carat", "depth"])
    checked = versions.select("listing_id", "revision", listing_reasons().alias("reasons"))
    out = write_split(checked, run_dir(spark, "listing_quarantine"), F.size("reasons") > 0)
    return out["quarantined"].select("listing_id", "revision", "reasons")


def upsert_current_listings(spark: SparkSession, folder: str, batches: int = 2) -> DataFrame:
    """A current-listings table kept by merging the feed batch by batch.

    The feed is cut into ``batches`` slices of ingestion time and each is
    merged into the table (highest revision per listing wins, whatever the
    arrival order).  Every merge writes a new table version, so replaying a
    batch after a failure gives the same table.
    """
    feed = listings(spark, folder)
    root = run_dir(spark, "current_listings")
    bounds = []
    if batches > 1:
        # Evenly spaced cuts of the ingestion-time range (one small aggregate).
        span = feed.agg(
            F.min(F.unix_micros("ingested_at")).alias("lo"), F.max(F.unix_micros("ingested_at")).alias("hi")
        ).first()
        if span["lo"] is not None:
            bounds = [span["lo"] + (span["hi"] - span["lo"]) * i / batches for i in range(1, batches)]
    table = None
    lo = None
    for i, hi in enumerate(bounds + [None]):
        t = F.unix_micros("ingested_at")
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (t > F.lit(int(lo)))
        if hi is not None:
            cond = cond & (t <= F.lit(int(hi)))
        table = merge_latest(table, feed.filter(cond), "listing_id", "revision", LISTING_COLUMNS)
        table = write_table(table, f"{root}/v{i:05d}")
        lo = hi
    return table.select(*LISTING_COLUMNS)


def cast_price_label(spark: SparkSession, folder: str) -> DataFrame:
    """Each listing version's price text with its double value beside it."""
    versions = version_columns(spark, folder, ["price"])
    return with_price_value(versions).select("listing_id", "revision", "price", "price_value")


def listing_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Current listings as training examples: price label, features [carat, depth, 1.0]."""
    cur = with_price_value(current(spark, folder, ["price", "carat", "depth"]))
    return cur.filter(
        F.col("price_value").isNotNull() & F.col("carat").isNotNull() & F.col("depth").isNotNull()
    ).select(
        "listing_id",
        F.col("price_value").alias("label"),
        F.array(F.col("carat"), F.col("depth"), F.lit(1.0)).alias("features"),
    )


def keyed_holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Every listing version's side of the repeatable 75/25 split (seed 12345)."""
    versions = version_columns(spark, folder, [])
    return versions.select("listing_id", "revision", holdout_side("listing_id").alias("side"))


def index_categories(spark: SparkSession, folder: str) -> DataFrame:
    """0-based index of each cut, color and clarity level, most frequent first."""
    cur = current(spark, folder, CATEGORY_COLUMNS)
    return category_levels(cur).select("column_name", "level", "rows", "idx")


def one_hot_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Indicator vectors (last level dropped) of each current listing's categories."""
    cur = current(spark, folder, CATEGORY_COLUMNS)
    encoded = one_hot(cur, category_levels(cur))
    return encoded.select("listing_id", "cut_vec", "color_vec", "clarity_vec")


def assemble_listing_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each current listing's feature vector: one-hot blocks, then carat and depth."""
    cur = current(spark, folder, CATEGORY_COLUMNS + ["carat", "depth"])
    encoded = assemble(one_hot(cur, category_levels(cur)))
    return encoded.select("listing_id", "features")


def unseen_holdout_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Category levels seen on the test side of the split but never on the train side."""
    cur = current(spark, folder, CATEGORY_COLUMNS).withColumn("side", holdout_side("listing_id"))
    stacked = cur.select(
        "side",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).alias("level"))
                    for c in CATEGORY_COLUMNS
                ]
            )
        ).alias("_c"),
    ).select("side", "_c.column_name", "_c.level")
    counts = (
        stacked.filter(F.col("level").isNotNull())
        .groupBy("column_name", "level")
        .agg(
            F.count(F.when(F.col("side") == "test", 1)).alias("test_rows"),
            F.count(F.when(F.col("side") == "train", 1)).alias("_train_rows"),
        )
    )
    return counts.filter((F.col("_train_rows") == 0) & (F.col("test_rows") > 0)).select(
        "column_name", "level", "test_rows"
    )


def batch_descent_by_cut(
    spark: SparkSession, folder: str, step: float = 0.1, epochs: int = 10
) -> DataFrame:
    """Price against carat by full-batch descent, one model per cut text as stored."""
    cur = with_price_value(current(spark, folder, ["cut", "price", "carat"]))
    rows = cur.filter(
        F.col("cut").isNotNull() & F.col("price_value").isNotNull() & F.col("carat").isNotNull()
    ).select(
        "cut",
        F.col("price_value").alias("label"),
        F.array(F.col("carat"), F.lit(1.0)).alias("features"),
    )
    fitted = batch_descent(rows, step, epochs, 2, keys=["cut"], strict=False)
    return fitted.select(
        "cut", "m", F.col("weights")[0].alias("w_carat"), F.col("weights")[1].alias("w_bias")
    )


def line_fit_by_dealer(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares line of price on carat for every known dealer.

    Aggregated per dealer first; only the small per-dealer result meets the
    dealer table.
    """
    cur = with_price_value(current(spark, folder, ["dealer_id", "price", "carat"]))
    rows = cur.filter(F.col("price_value").isNotNull() & F.col("carat").isNotNull())
    stats = rows.groupBy("dealer_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop("carat", "price_value").alias("_cov"),
        F.var_pop("carat").alias("_vx"),
        F.avg("carat").alias("_mx"),
        F.avg("price_value").alias("_my"),
    )
    defined = (F.col("n") >= 2) & (F.col("_vx") > 0)
    slope = F.when(defined, F.col("_cov") / F.col("_vx"))
    fitted = stats.select(
        "dealer_id",
        "n",
        slope.alias("slope"),
        F.when(defined, F.col("_my") - slope * F.col("_mx")).alias("intercept"),
    )
    names = F.broadcast(dealers(spark, folder).select("dealer_id", "dealer_name"))
    return fitted.join(names, "dealer_id").select("dealer_id", "dealer_name", "n", "slope", "intercept")


def fit_single_feature_models(spark: SparkSession, folder: str) -> DataFrame:
    """Ridge and lasso fits of price on carat alone, with and without intercept (train side)."""
    cur = with_price_value(current(spark, folder, ["price", "carat"]))
    rows = cur.filter(
        (holdout_side("listing_id") == "train")
        & F.col("price_value").isNotNull()
        & F.col("carat").isNotNull()
    )
    fits = single_feature_fits(rows, "carat", "price_value", reg_param=0.1)
    return fits.select("reg_param", "elastic_net", "fit_intercept", "slope", "intercept")


def single_feature_models_by_cut(spark: SparkSession, folder: str) -> DataFrame:
    """Per cut text, ridge and lasso fits of price on carat, with and without intercept."""
    cur = with_price_value(current(spark, folder, ["cut", "price", "carat"]))
    rows = cur.filter(
        F.col("cut").isNotNull() & F.col("price_value").isNotNull() & F.col("carat").isNotNull()
    )
    fits = single_feature_fits(rows, "carat", "price_value", keys=["cut"], reg_param=0.1)
    return fits.select("cut", "elastic_net", "fit_intercept", "n", "slope", "intercept")


def feature_standardization_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Population mean and standard deviation of every encoded feature and the label.

    Over the train side of the model rows, in one scan: each row is stacked
    into one entry per category column and per numeric value, and one
    aggregation counts the levels and takes the numeric moments.  An
    indicator of a level with share p has mean p and standard deviation
    √(p(1 − p)); the last level of each column (by count, then text) has no
    indicator.
    """
    rows = model_rows(spark, folder).filter(F.col("side") == "train")
    numeric = ["carat", "depth", "label"]
    entries = [
        F.struct(
            F.lit(c).alias("column_name"), F.col(c).alias("level"), F.lit(None).cast("double").alias("x")
        )
        for c in CATEGORY_COLUMNS
    ] + [
        F.struct(
            F.lit(t).alias("column_name"), F.lit(None).cast("string").alias("level"), F.col(t).cast("double").alias("x")
        )
        for t in numeric
    ]
    stacked = rows.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")
    stats = stacked.groupBy("column_name", "level").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("x").alias("mean"),
        F.stddev_pop("x").alias("std"),
    )
    # The aggregated table is tiny (one row per level), so windows over it are cheap.
    by_col = Window.partitionBy("column_name")
    order = by_col.orderBy(F.col("rows").desc(), F.col("level").asc())
    ranked = stats.select(
        "*",
        # Every model row has all three categories, so a column's level counts sum to n.
        F.sum("rows").over(by_col).alias("n"),
        (F.row_number().over(order) - 1).alias("idx"),
        F.count(F.lit(1)).over(by_col).alias("levels"),
    )
    p = F.col("rows") / F.col("n").cast("double")
    is_numeric = F.col("column_name").isin(*numeric)
    return ranked.filter(is_numeric | (F.col("idx") < F.col("levels") - 1)).select(
        F.when(is_numeric, F.col("column_name"))
        .otherwise(F.concat(F.col("column_name"), F.lit("="), F.col("level")))
        .alias("term"),
        "n",
        F.when(is_numeric, F.col("mean")).otherwise(p).alias("mean"),
        F.when(is_numeric, F.col("std")).otherwise(F.sqrt(p * (F.lit(1.0) - p))).alias("std"),
    )


def price_revision_changes(spark: SparkSession, folder: str) -> DataFrame:
    """How dealers re-price: per dealer, price changes between consecutive revisions.

    Versions with a usable price are ordered by revision within each listing
    (a listing has a handful of revisions, so the window groups stay small);
    each step from one priced revision to the next is a re-pricing.  One row
    per dealer with at least one: ``repricings``, ``mean_pct_change`` (mean of
    100·(new − old)/old) and ``share_down`` (fraction of steps that lowered
    the price).
    """
    versions = with_price_value(version_columns(spark, folder, ["dealer_id", "price"])).filter(
        F.col("price_value").isNotNull() & (F.col("price_value") > 0)
    )
    by_listing = Window.partitionBy("listing_id").orderBy("revision")
    steps = versions.select(
        "dealer_id",
        F.lag("price_value").over(by_listing).alias("_old"),
        F.col("price_value").alias("_new"),
    ).filter(F.col("_old").isNotNull())
    return steps.groupBy("dealer_id").agg(
        F.count(F.lit(1)).alias("repricings"),
        F.avg(F.lit(100.0) * (F.col("_new") - F.col("_old")) / F.col("_old")).alias("mean_pct_change"),
        F.avg(F.when(F.col("_new") < F.col("_old"), 1.0).otherwise(0.0)).alias("share_down"),
    )


def listing_time_to_reprice(spark: SparkSession, folder: str) -> DataFrame:
    """How long listings wait before a price change: days, per dealer and cut.

    Each later revision waits from the first time any version of its listing was
    listed to its own arrival.  Cut grades are compared without outer white space
    and in upper case.  Returns n, mean_days and the exact median_days.
    """
    versions = version_columns(spark, folder, ["dealer_id", "cut", "listed_at", "ingested_at"])
    first = F.min("listed_at").over(Window.partitionBy("listing_id"))
    waited = (F.unix_micros("ingested_at") - F.unix_micros("_first")) / F.lit(86_400_000_000)
    return (
        versions.withColumn("_first", first)
        .filter("revision > 0")
        .groupBy("dealer_id", F.upper(F.btrim("cut", F.lit(WHITE_SPACE))).alias("cut"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(waited).alias("mean_days"),
            F.median(waited).alias("median_days"),
        )
    )


def import_listings_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The listing feed written as CSV files with a header and read back without loss.

    Returns one row per listing version from those files alone, with the numeric
    price beside the text.
    """
    path = run_dir(spark, "listings_csv")
    write_csv(listings(spark, folder), path)
    return with_price_value(listing_versions(read_csv(spark, path, LISTING_SCHEMA)))


def listing_price_per_carat_by_grade(spark: SparkSession, folder: str) -> DataFrame:
    """Price per carat for every cut, color and clarity grade: a pricing reference.

    Over current listings with a price and a positive carat.  Grade text is
    cleaned (outer spaces removed, upper case), so ' Ideal' and 'IDEAL' count
    as one grade.  One row per ``(column_name, grade)``: ``n`` and approximate
    quartiles ``p25``, ``median``, ``p75`` of price per carat (rank error about
    n / 10,000), computed as one aggregation with fixed-size sketches.
    """
    cur = with_price_value(current(spark, folder, [*CATEGORY_COLUMNS, "price", "carat"]))
    rows = cur.filter(F.col("price_value").isNotNull() & (F.col("carat") > 0)).select(
        (F.col("price_value") / F.col("carat")).alias("ppc"),
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.upper(F.trim(F.col(c))).alias("grade"))
                    for c in CATEGORY_COLUMNS
                ]
            )
        ).alias("_g"),
    ).select("_g.column_name", "_g.grade", "ppc")
    stats = rows.filter(F.col("grade").isNotNull() & (F.col("grade") != "")).groupBy("column_name", "grade").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("ppc", [0.25, 0.5, 0.75], 10_000).alias("_q"),
    )
    return stats.select(
        "column_name",
        "grade",
        "n",
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("p75"),
    )


def dealer_listing_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which dealers send listings the price model cannot use, and why.

    Per dealer over its distinct listing versions: ``versions``,
    ``quarantined`` (versions failing at least one check), their ``share``,
    and ``top_reason``, the check failed most often (ties go to the earlier
    check in the checking order; null when nothing fails).  Two small
    aggregations keyed by dealer, so a dealer holding a large part of the
    feed is combined map-side.
    """
    versions = version_columns(
        spark, folder, ["dealer_id", "price", "cut", "color", "clarity", "carat", "depth"]
    ).select("dealer_id", listing_reasons().alias("reasons"))
    totals = versions.groupBy("dealer_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count(F.when(F.size("reasons") > 0, 1)).alias("quarantined"),
    )
    order = F.array_position(F.array(*[F.lit(c) for c in LISTING_CHECKS]), F.col("reason"))
    per_reason = (
        versions.select("dealer_id", F.explode("reasons").alias("reason"))
        .groupBy("dealer_id", "reason")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("dealer_id")
        .agg(F.max(F.struct(F.col("n"), -order, F.col("reason"))).alias("_top"))
        .select("dealer_id", F.col("_top.reason").alias("top_reason"))
    )
    return totals.join(per_reason, "dealer_id", "left").select(
        "dealer_id",
        "versions",
        "quarantined",
        (F.col("quarantined") / F.col("versions")).alias("share"),
        "top_reason",
    )
