"""How far the values of each period lie from those of all periods before it."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.session import run_dir, write_table

# Different values that a task compares at once, each with a count for every period.
VALUES = 50_000


def drift_by_period(rows: DataFrame, period: str, texts: list[str], numbers: list[str]) -> DataFrame:
    """``period, input, n, n_before, distance`` for each date in ``period`` and each input column.

    ``distance`` is 0 for equal distributions and 1 for disjoint ones.  For ``numbers`` it is
    the largest difference between the shares of rows up to any value, for ``texts`` half
    the sum of the differences between the shares of each text.  Nulls are left out for
    their input only.  An input's first period has nothing before it, so it has no row.

    Values are counted once and sorted into parts.  The counts of earlier parts tell where
    each part's shares start, so no task needs all values of an input.
    """
    no_text, no_number = F.lit(None).cast("string"), F.lit(None).cast("double")
    values = [(c, F.col(c), no_number) for c in texts] + [(c, no_text, F.col(c).cast("double")) for c in numbers]
    inputs = [F.struct(F.lit(c).alias("input"), t.alias("text"), n.alias("number")) for c, t, n in values]
    counts = (
        rows.select(F.col(period).alias("period"), F.inline(F.array(*inputs)))
        .filter("period IS NOT NULL AND (text IS NOT NULL OR number IS NOT NULL)")
        .groupBy("input", "text", "number", "period")
        .agg(F.count(F.lit(1)).alias("n"))
        .repartitionByRange("input", "number", "text")
        .withColumn("part", F.spark_partition_id())
    )
    counts = write_table(counts, run_dir(rows.sparkSession, "value-counts"))

    def starts(found: pd.DataFrame) -> pd.DataFrame:
        by_part = found.pivot_table(index="part", columns="period", values="n", fill_value=0).sort_index()
        before = (by_part.cumsum() - by_part).stack().rename("before").reset_index()
        before["total"] = before["period"].map(by_part.sum())
        return before.assign(input=found["input"].iloc[0])[["input", "part", "period", "before", "total"]]

    def compare(found: pd.DataFrame, start: pd.DataFrame) -> pd.DataFrame:
        start = start.sort_values("period")
        name, periods = start["input"].iloc[0], start["period"].tolist()
        total = start["total"].to_numpy(float)
        earlier = np.cumsum(total) - total
        as_number = name in numbers
        values, place = np.unique(found["number" if as_number else "text"], return_inverse=True)
        found = found.assign(place=place, column=found["period"].map({p: i for i, p in enumerate(periods)}))
        found = found.sort_values("place")
        reached, distance = start["before"].to_numpy(float), np.zeros(len(periods))
        for first in range(0, len(values), VALUES):
            begin, end = np.searchsorted(found["place"], [first, first + VALUES])
            some = found.iloc[begin:end]
            held = np.zeros((min(VALUES, len(values) - first), len(periods)))
            held[some["place"] - first, some["column"]] = some["n"]
            if as_number:
                held = reached + np.cumsum(held, axis=0)
                reached = held[-1]
            gaps = np.abs(held / total - (np.cumsum(held, axis=1) - held) / np.maximum(earlier, 1))
            distance = np.maximum(distance, gaps.max(axis=0)) if as_number else distance + gaps.sum(axis=0) / 2
        return pd.DataFrame(
            {"period": periods, "input": name, "n": total, "n_before": earlier, "distance": distance}
        )

    totals = counts.groupBy("input", "part", "period").agg(F.sum("n").alias("n"))
    begun = totals.groupBy("input").applyInPandas(
        starts, "input string, part int, period date, before long, total long"
    )
    compared = counts.groupBy("input", "part").cogroup(begun.groupBy("input", "part")).applyInPandas(
        compare, "period date, input string, n long, n_before long, distance double"
    )
    distance = F.when(F.col("input").isin(numbers), F.max("distance")).otherwise(F.sum("distance"))
    return (
        compared.filter("n_before > 0")
        .groupBy("period", "input", "n", "n_before")
        .agg(distance.alias("distance"))
        .withColumnRenamed("period", period)
    )
