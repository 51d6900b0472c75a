"""Connected components of a large, sparse graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.session import run_dir, write_table


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node it reaches.

    Every round a node takes the smallest label among its neighbours and then the
    label of that node, so labels travel twice as far each round.  Rounds are
    written as tables, so a lost executor costs one round at most.
    """
    spark = links.sparkSession
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = write_table(both.distinct(), run_dir(spark, "links"))
    labels = both.groupBy("a").agg(F.least("a", F.min("b")).alias("label"))
    labels = write_table(labels.withColumnRenamed("a", "node"), run_dir(spark, "labels"))
    while True:
        near = (
            both.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("label").alias("near"))
        )
        nearest = labels.join(near, "node").select(
            "node", "label", F.least("label", "near").alias("next")
        )
        further = labels.select(F.col("node").alias("next"), F.col("label").alias("far"))
        moved = nearest.join(further, "next").select(
            "node", F.least("next", "far").alias("label"), (F.least("next", "far") < F.col("label")).alias("moved")
        )
        labels = write_table(moved, run_dir(spark, "labels"))
        if labels.filter("moved").isEmpty():
            return labels.select("node", F.col("label").alias("component"))
        labels = labels.select("node", "label")
