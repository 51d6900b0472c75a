"""Prices of unsold stones, estimated from the most similar stones already sold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slopewise.functions.parsing import WHITE_SPACE
from slopewise.functions.validation import not_finite
from slopewise.plans.common import current, table_path

GRADES = ["cut", "color", "clarity"]


def price_unsold_by_comparable_sales(spark: SparkSession, folder: str, size: int = 10) -> DataFrame:
    """What each unsold listing would fetch, judged by up to ``size`` sold stones like it.

    Comparables have the same grades, apart from case and outer white space, and the nearest
    carat; of equally near ones, the latest sales count.  The estimate is the stone's carat
    times their median price per carat, and null without comparables.
    """
    grades = [F.upper(F.btrim(F.col(c), F.lit(WHITE_SPACE))).alias(c) for c in GRADES]
    stones = current(spark, folder, [*GRADES, "carat"]).select("listing_id", *grades, "carat")
    stones = stones.dropna(subset=GRADES).filter((F.col("carat") > 0) & ~not_finite(F.col("carat")))
    sales = spark.read.parquet(table_path(folder, "listing_sales"))
    priced = sales.filter((F.col("sold_price") > 0) & ~not_finite(F.col("sold_price")))
    sold = stones.join(priced, "listing_id").withColumn("per_carat", F.col("sold_price") / F.col("carat"))
    unsold = stones.join(sales, "listing_id", "left_anti")
    found = nearest_sales(unsold.select(*GRADES, "carat").distinct(), sold, size)
    ratios = F.sort_array(F.transform("nearest", lambda s: s["per_carat"]))
    count = F.size("nearest")
    median = (F.get(ratios, F.floor((count - 1) / 2).cast("int")) + F.get(ratios, F.floor(count / 2).cast("int"))) / 2
    found = found.select(
        *GRADES,
        "carat",
        count.cast("long").alias("found"),
        F.element_at("nearest", -1)["distance"].alias("max_distance"),
        (F.col("carat") * median).alias("estimate"),
    )
    return unsold.join(found, [*GRADES, "carat"], "left").select(
        "listing_id", F.coalesce("found", F.lit(0).cast("long")).alias("comparables"), "max_distance", "estimate"
    )


def nearest_sales(wanted: DataFrame, sold: DataFrame, size: int) -> DataFrame:
    """``wanted`` (distinct grades and carat) with ``nearest``, its ``size`` comparables in order.

    Stones of one carat are equally far, so only the latest ``size`` sales of each carat
    matter, and only the ``size`` nearest carats on either side.  Carats are given in
    hundredths, so few are left for each combination of grades, however many stones it has.
    """
    latest = Window.partitionBy(*GRADES, "carat").orderBy(F.desc("sold_at"), "listing_id")
    kept = sold.withColumn("place", F.row_number().over(latest)).filter(F.col("place") <= size)
    sale = F.struct((-F.unix_micros("sold_at")).alias("age"), "listing_id", "per_carat")
    carats = kept.groupBy(*GRADES, "carat").agg(F.collect_list(sale).alias("sales"))
    # Both sides in order of carat: the sold carats so far number each sold carat and
    # tell each wanted one where its neighbours are.
    both = carats.unionByName(wanted.select(*GRADES, "carat"), allowMissingColumns=True)
    in_order = Window.partitionBy(*GRADES).orderBy("carat").rangeBetween(Window.unboundedPreceding, 0)
    both = both.withColumn("place", F.count("sales").over(in_order))
    near = F.explode(F.sequence(F.col("place") - size, F.col("place") + size))
    pairs = (
        both.filter("sales IS NULL")
        .select(*GRADES, "carat", near.alias("place"))
        .join(both.filter("sales IS NOT NULL").select(*GRADES, "place", "sales", F.col("carat").alias("sold_carat")), [*GRADES, "place"])
        .select(*GRADES, "carat", F.round(F.abs(F.col("carat") - F.col("sold_carat")), 4).alias("distance"), F.inline("sales"))
    )
    ordered = F.sort_array(F.collect_list(F.struct("distance", "age", "listing_id", "per_carat")))
    return pairs.groupBy(*GRADES, "carat").agg(F.slice(ordered, 1, size).alias("nearest"))
