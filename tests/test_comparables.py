"""Estimates from comparable sales, against a search over all pairs."""

import statistics
from collections import defaultdict
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from slopewise.plans.comparables import GRADES, nearest_sales, price_unsold_by_comparable_sales


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_all_pairs(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    current = {}
    for row in pq.read_table(f"{folder}/gem_listings.parquet").to_pylist():
        kept = current.get(row["listing_id"])
        if not kept or row["revision"] > kept["revision"]:
            current[row["listing_id"]] = row
    sales = {r["listing_id"]: r for r in pq.read_table(f"{folder}/listing_sales.parquet").to_pylist()}
    sold, unsold = defaultdict(list), []
    for number, row in current.items():
        if any(row[c] is None for c in GRADES) or not (row["carat"] or 0) > 0:
            continue
        grades = tuple(row[c].strip(" \t\n\x0b\x0c\r").upper() for c in GRADES)
        if number not in sales:
            unsold.append((number, grades, row["carat"]))
        elif (sales[number]["sold_price"] or 0) > 0:
            sale = sales[number]
            sold[grades].append((row["carat"], sale["sold_at"].timestamp(), number, sale["sold_price"] / row["carat"]))
    found = {r.listing_id: r for r in price_unsold_by_comparable_sales(spark, folder).collect()}
    assert found.keys() == {number for number, *_ in unsold}
    for number, grades, carat in unsold:
        near = sorted((round(abs(carat - c), 4), -at, other, ratio) for c, at, other, ratio in sold[grades])[:10]
        row = found[number]
        assert row.comparables == len(near)
        if near:
            assert row.max_distance == near[-1][0]
            assert row.estimate == pytest.approx(carat * statistics.median(n[3] for n in near), rel=1e-12)
        else:
            assert row.max_distance is None and row.estimate is None


def test_ties_go_to_later_sales_then_lower_numbers(spark):
    early, late = datetime(2025, 1, 1), datetime(2025, 2, 1)
    rows = [(1, 1.1, early), (2, 0.9, late), (3, 1.1, late), (4, 1.0, early), (5, 1.2, late)]
    sold = spark.createDataFrame(
        [("A", "B", "C", carat, number, at, 1.0) for number, carat, at in rows],
        "cut string, color string, clarity string, carat double, listing_id long, sold_at timestamp, per_carat double",
    )
    wanted = spark.createDataFrame([("A", "B", "C", 1.0)], "cut string, color string, clarity string, carat double")
    assert [s.listing_id for s in nearest_sales(wanted, sold, 3).first().nearest] == [4, 2, 3]
    assert [s.listing_id for s in nearest_sales(wanted, sold, 9).first().nearest] == [4, 2, 3, 1, 5]
