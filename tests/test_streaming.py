"""Streaming jobs on small test-built feeds: duplicates across batches and restarts."""

import datetime as dt
import math

import numpy as np

from slopewise.sources.examples import EXAMPLE_SCHEMA
from slopewise.sources.listings import LISTING_SCHEMA
from slopewise.streaming import daily_rmse, ingest_listings, online_sgd, run_to_end, score_listings
from slopewise.streaming.monitor import daily_rmse_table
from slopewise.streaming.online import online_state

T0 = dt.datetime(2025, 1, 1)


def _listing(lid, rev, price, carat, hours):
    # A made-up listing line for the test.
    ts = T0 + dt.timedelta(hours=hours)
    return (lid, rev, 7, "Ideal", "E", "VS1", carat, 61.0, 57.0, 5.0, 5.0, 3.0, price, ts, ts, "feed/x.csv", None)


def _write(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def test_ingest_drops_copies_across_batches_and_restarts(spark, tmp_path):
    feed, out, ck = str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "ck")
    _write(spark, [_listing(1, 0, "100", 1.0, 1), _listing(2, 0, " 200 ", 0.5, 2)], LISTING_SCHEMA, feed)
    run_to_end(ingest_listings(spark, feed, ck, max_files_per_trigger=1), out)
    # The next file repeats a version already ingested, and a late revision.
    _write(spark, [_listing(1, 0, "100", 1.0, 1), _listing(1, 1, "n/a", 1.0, 900)], LISTING_SCHEMA, feed)
    _write(spark, [_listing(2, 0, " 200 ", 0.5, 2)], LISTING_SCHEMA, feed)
    run_to_end(ingest_listings(spark, feed, ck, max_files_per_trigger=1), out)
    run_to_end(ingest_listings(spark, feed, ck, max_files_per_trigger=1), out)
    got = sorted((r["listing_id"], r["revision"], r["price_value"]) for r in spark.read.parquet(out).collect())
    assert got == [(1, 0, 100.0), (1, 1, None), (2, 0, 200.0)]


def test_score_listings_once_per_version(spark, tmp_path):
    feed, out, ck = str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "ck")
    _write(spark, [_listing(1, 0, "100", 1.0, 1), _listing(1, 0, "100", 1.0, 1)], LISTING_SCHEMA, feed)
    run_to_end(score_listings(spark, feed, ck, [7000.0, -20.0, -800.0]), out)
    _write(spark, [_listing(1, 0, "100", 1.0, 1), _listing(3, 0, "5", None, 3)], LISTING_SCHEMA, feed)
    run_to_end(score_listings(spark, feed, ck, [7000.0, -20.0, -800.0]), out)
    got = sorted((r[0], r[1], r[2]) for r in spark.read.parquet(out).collect())
    assert got == [(1, 0, 7000.0 - 20 * 61.0 - 800.0), (3, 0, None)]


def _example(i, series, label, x, arrival_hours):
    return (i, series, i, label, x, T0, T0 + dt.timedelta(hours=arrival_hours))


def test_online_sgd_applies_arrival_order_across_restarts(spark, tmp_path):
    feed, state, ck = str(tmp_path / "feed"), str(tmp_path / "state"), str(tmp_path / "ck")
    rng = np.random.default_rng(7)
    rows = []
    for i in range(1, 121):
        x = [float(v) for v in rng.uniform(0, 2, 3)] + [1.0]
        series = "hot" if i % 3 else f"s{i % 5}"
        rows.append(_example(i, series, float(x[0] * 2 - x[1] + 0.5), x, int(rng.integers(0, 50))))
    rows.append(_example(500, "hot", None, [1.0, 1.0, 1.0, 1.0], 1))  # invalid: no label
    rows.sort(key=lambda r: (r[6], r[2]))
    for lo in range(0, 80, 20):
        _write(spark, rows[lo : lo + 20], EXAMPLE_SCHEMA, feed)
    # A snapshot every second batch: later batches read only the log since the last one.
    run_to_end(online_sgd(spark, feed, state, ck, 0.01, max_files_per_trigger=1, snapshot_every=2))
    _write(spark, rows[80:], EXAMPLE_SCHEMA, feed)
    run_to_end(online_sgd(spark, feed, state, ck, 0.01, max_files_per_trigger=1, snapshot_every=2))
    got = {r["series"]: r for r in online_state(spark, state).collect()}
    want = {}
    for r in rows:
        if r[3] is None:
            continue
        m, w = want.get(r[1], (0, np.zeros(4)))
        x = np.array(r[4])
        want[r[1]] = (m + 1, w - 0.01 * 2.0 * (float(w @ x) - r[3]) * x)
    assert got.keys() == want.keys()
    for s, (m, w) in want.items():
        assert got[s]["m"] == m and np.allclose(got[s]["weights"], w, rtol=1e-10, atol=1e-12)


def test_daily_rmse_keeps_late_estimates(spark, tmp_path):
    feed, out, ck = str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "ck")
    labels = spark.createDataFrame([(1, 0, 100.0), (2, 0, 50.0)], "listing_id long, revision int, label double")
    schema = "estimate_id long, listing_id long, revision int, model_run string, predicted_price double, scored_at timestamp"
    day2 = T0 + dt.timedelta(days=1, hours=3)
    _write(spark, [(1, 1, 0, "r", 110.0, day2), (2, 2, 0, "r", 40.0, day2)], schema, feed)
    run_to_end(daily_rmse(spark, feed, labels, ck, out, snapshot_every=2))
    # An estimate for an earlier day arrives late; one has no matching version.
    _write(spark, [(3, 1, 0, "r", 90.0, T0), (4, 9, 0, "r", 1.0, T0), (5, 2, 0, "r", None, day2)], schema, feed)
    run_to_end(daily_rmse(spark, feed, labels, ck, out, snapshot_every=2))
    # A third batch touching one day only: batch 2 is a snapshot holding both days.
    _write(spark, [(6, 2, 0, "r", 50.0, day2)], schema, feed)
    run_to_end(daily_rmse(spark, feed, labels, ck, out, snapshot_every=2))
    got = {(r["model_run"], r["day"]): r for r in daily_rmse_table(spark, out).collect()}
    assert got[("r", T0.date())]["n"] == 1 and math.isclose(got[("r", T0.date())]["rmse"], 10.0)
    # Day two: errors 10, −10 and 0.
    assert got[("r", day2.date())]["n"] == 3
    assert math.isclose(got[("r", day2.date())]["rmse"], math.sqrt(200.0 / 3))


def test_ingest_with_rocksdb_state(spark, tmp_path):
    from slopewise.streaming import use_rocksdb_state

    old = spark.conf.get("spark.sql.streaming.stateStore.providerClass", None)
    try:
        use_rocksdb_state(spark)
        feed, out, ck = str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "ck")
        _write(spark, [_listing(1, 0, "100", 1.0, 1), _listing(1, 0, "100", 1.0, 1)], LISTING_SCHEMA, feed)
        run_to_end(ingest_listings(spark, feed, ck), out)
        _write(spark, [_listing(1, 0, "100", 1.0, 1), _listing(2, 0, "7", 1.0, 2)], LISTING_SCHEMA, feed)
        run_to_end(ingest_listings(spark, feed, ck), out)
        got = sorted((r["listing_id"], r["revision"]) for r in spark.read.parquet(out).collect())
        assert got == [(1, 0), (2, 0)]
    finally:
        if old is None:
            spark.conf.unset("spark.sql.streaming.stateStore.providerClass")
        else:
            spark.conf.set("spark.sql.streaming.stateStore.providerClass", old)
