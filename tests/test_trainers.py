"""Trainers against plain sequential loops over the same rows, plus hand-worked goldens."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from slopewise.operators.descent import batch_descent, least_squares, stability_bound
from slopewise.operators.sequential import accumulated_pass, ordered_pass
from slopewise.plans import examples as ex


def _valid_rows(folder):
    t = pq.read_table(f"{folder}/training_examples.parquet").to_pylist()
    out = []
    for r in t:
        y, x = r["label"], r["features"]
        if y is None or not math.isfinite(y) or x is None or len(x) != 4:
            continue
        if any(e is None or not math.isfinite(e) for e in x):
            continue
        out.append(r)
    return sorted(out, key=lambda r: r["seq"])


def _states(folder):
    return {r["series"]: r for r in pq.read_table(f"{folder}/model_states.parquet").to_pylist()}


def _momentum_loop(rows, step, gamma, w=None, v=None):
    w = np.zeros(4) if w is None else np.array(w, dtype=float)
    v = np.zeros(4) if v is None else np.array(v, dtype=float)
    for r in rows:
        x = np.array(r["features"])
        g = 2.0 * (float(w @ x) - r["label"]) * x
        v = gamma * v + step * g
        w = w - v
    return w, v


def _accumulated_loop(rows, step, t0=None):
    m = len(rows)
    w = np.zeros(4)
    t = np.zeros(4) if t0 is None else np.array(t0, dtype=float)
    for r in rows:
        x = np.array(r["features"])
        t = t + 2.0 * (float(w @ x) - r["label"]) * x
        w = w - (step / m) * t
    return w


def _close(a, b, tol=1e-9):
    return np.allclose(np.array(a, dtype=float), np.array(b, dtype=float), rtol=tol, atol=tol)


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_sgd_whole_table_equals_sequential_loop(spark, folder):
    rows = _valid_rows(folder)
    w, _ = _momentum_loop(rows, 0.01, 0.0)
    got = ex.sgd_whole_table(spark, folder).collect()[0]
    assert got["m"] == len(rows)
    assert _close(got["weights"], w)


def test_momentum_whole_table_equals_sequential_loop(spark, folder):
    rows = _valid_rows(folder)
    w, v = _momentum_loop(rows, 0.01, 0.9)
    got = ex.momentum_whole_table(spark, folder).collect()[0]
    assert _close(got["weights"], w) and _close(got["velocity"], v)


def test_accumulated_whole_table_equals_sequential_loop(spark, folder):
    rows = _valid_rows(folder)
    got = ex.accumulated_descent_whole_table(spark, folder).collect()[0]
    assert _close(got["weights"], _accumulated_loop(rows, 0.01))


def test_by_series_trainers_equal_sequential_loops(spark, folder):
    rows = _valid_rows(folder)
    states = _states(folder)
    series = sorted({r["series"] for r in rows})
    sgd = {r["series"]: r for r in ex.sgd_by_series(spark, folder).collect()}
    mom = {r["series"]: r for r in ex.momentum_by_series(spark, folder).collect()}
    acc = {r["series"]: r for r in ex.accumulated_descent_by_series(spark, folder).collect()}
    assert set(sgd) == set(series) == set(mom) == set(acc)
    for s in series:
        sub = [r for r in rows if r["series"] == s]
        st = states.get(s)
        w0 = st["weights"] if st else None
        v0 = st["velocity"] if st and st["velocity"] is not None else None
        w, _ = _momentum_loop(sub, 0.01, 0.0, w0)
        assert sgd[s]["m"] == len(sub) and _close(sgd[s]["weights"], w), s
        w, v = _momentum_loop(sub, 0.01, 0.9, w0, v0)
        assert _close(mom[s]["weights"], w) and _close(mom[s]["velocity"], v), s
        assert _close(acc[s]["weights"], _accumulated_loop(sub, 0.01)), s


def test_resume_applies_only_new_examples_and_is_idempotent(spark, folder):
    rows = _valid_rows(folder)
    states = _states(folder)
    got = {r["series"]: r for r in ex.resume_momentum_training(spark, folder).collect()}
    assert set(got) == set(states) | {r["series"] for r in rows}
    for s, out in got.items():
        st = states.get(s)
        last = st["last_seq"] if st else None
        new = [r for r in rows if r["series"] == s and (last is None or r["seq"] > last)]
        if not new:
            assert out["weights"] == st["weights"] and out["last_seq"] == st["last_seq"]
            assert out["examples_seen"] == st["examples_seen"]
            continue
        w0 = st["weights"] if st else None
        v0 = st["velocity"] if st and st["velocity"] is not None else None
        w, v = _momentum_loop(new, 0.01, 0.9, w0, v0)
        assert _close(out["weights"], w) and _close(out["velocity"], v), s
        assert out["last_seq"] == max(r["seq"] for r in new)
        assert out["examples_seen"] == (st["examples_seen"] if st else 0) + len(new)


def test_sequential_pass_does_not_depend_on_partitioning(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    base = ex.sgd_by_series(spark, folder).collect()
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        other = ex.sgd_by_series(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    a = {r["series"]: r["weights"] for r in base}
    b = {r["series"]: r["weights"] for r in other}
    assert a.keys() == b.keys() and all(_close(a[k], b[k]) for k in a)


def test_least_squares_matches_numpy(spark, folder):
    rows = _valid_rows(folder)
    x = np.array([r["features"] for r in rows])
    y = np.array([r["label"] for r in rows])
    w, *_ = np.linalg.lstsq(x, y, rcond=None)
    got = ex.least_squares_whole_table(spark, folder).collect()[0]
    assert got["m"] == len(rows)
    assert _close(got["weights"], w, 1e-7)
    assert math.isclose(got["sse"], float(((x @ w - y) ** 2).sum()), rel_tol=1e-6)


def test_least_squares_is_null_when_not_unique(spark):
    # Three examples for four weights, and a series whose first feature repeats the bias.
    rows = [("a", float(i), [1.0, 2.0, 3.0, 1.0]) for i in range(3)]
    rows += [("b", float(i), [1.0, float(i), float(i * i), 1.0]) for i in range(10)]
    df = spark.createDataFrame(rows, "series string, label double, features array<double>")
    got = {r["series"]: r for r in least_squares(df, 4, ["series"]).collect()}
    assert got["a"]["weights"] is None and got["a"]["sse"] is None
    assert got["b"]["weights"] is None


def test_stability_bound_matches_numpy(spark, folder):
    rows = _valid_rows(folder)
    got = {r["series"]: r for r in ex.stability_bound_by_series(spark, folder).collect()}
    for s, out in got.items():
        x = np.array([r["features"] for r in rows if r["series"] == s])
        lam = np.linalg.eigvalsh(2.0 * x.T @ x / len(x))[-1]
        assert math.isclose(out["max_step"], 2.0 / lam, rel_tol=1e-9)


def test_descent_trace_and_sweep_agree_with_batch_descent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    trace = sorted(ex.descent_trace_by_epoch(spark, folder).collect(), key=lambda r: r["epoch"])
    final = ex.batch_descent_whole_table(spark, folder).collect()[0]
    assert [r["epoch"] for r in trace] == list(range(11))
    assert trace[0]["weights"] == [0.0] * 4
    assert _close(trace[-1]["weights"], final["weights"])
    rows = _valid_rows(folder)
    x = np.array([r["features"] for r in rows])
    y = np.array([r["label"] for r in rows])
    for r in trace:
        assert math.isclose(r["mse"], float(((x @ np.array(r["weights"]) - y) ** 2).mean()), rel_tol=1e-8)
    sweep = {r["step"]: r for r in ex.step_size_sweep(spark, folder).collect()}
    assert _close(sweep[0.01]["weights"], final["weights"])
    base = float((y**2).mean())
    for s, r in sweep.items():
        assert r["diverged"] == (not math.isfinite(r["mse"]) or r["mse"] > base)


# Hand-worked goldens on the first three rows of the ramp y = 5x + 2, step 0.01.
GOLDEN = [(1, 7.0, [1.0, 1.0]), (2, 17.0, [3.0, 1.0]), (3, 27.0, [5.0, 1.0])]


@pytest.fixture
def ramp(spark):
    return spark.createDataFrame(GOLDEN, "seq long, label double, features array<double>")


def test_goldens(ramp):
    assert _close(batch_descent(ramp, 0.01, 1, 2).collect()[0]["weights"], [1.286666667, 0.34], 1e-8)
    assert _close(batch_descent(ramp, 0.01, 2, 2).collect()[0]["weights"], [2.252711111, 0.596], 1e-8)
    assert _close(ordered_pass(ramp, 2, ["seq"], 0.01).collect()[0]["weights"], [3.21632, 0.886784])
    mom = ordered_pass(ramp, 2, ["seq"], 0.01, 0.9).collect()[0]
    assert _close(mom["weights"], [4.26788, 1.406984]) and _close(mom["velocity"], [-3.01548, -0.812184])
    acc = accumulated_pass(ramp, 2, ["seq"], 0.01).collect()[0]
    assert _close(acc["weights"], [1.634085926, 0.528488296], 1e-8)


def test_momentum_zero_equals_sgd_and_resume_equals_one_pass(spark, ramp):
    from slopewise import operators as ops

    # With γ = 0 the momentum rule is plain SGD: the hand-worked SGD golden.
    zero = ops.sgd_momentum(ramp.select("seq", "label", "features"), ["seq"], 0.01, 0.0).first()
    assert _close(zero["weights"], [3.21632, 0.886784])
    assert _close(zero["velocity"], [-2.08992, -0.417984])
    first = ramp.filter("seq <= 1")
    rest = ramp.filter("seq > 1").withColumn("k", ramp.seq * 0)
    part = ordered_pass(first.withColumn("k", first.seq * 0), 2, ["seq"], 0.01, 0.9, key="k").collect()[0]
    init = spark.createDataFrame(
        [(0, part["weights"], part["velocity"])], "k long, weights array<double>, velocity array<double>"
    )
    resumed = ordered_pass(rest, 2, ["seq"], 0.01, 0.9, key="k", init=init).collect()[0]
    whole = ordered_pass(ramp, 2, ["seq"], 0.01, 0.9).collect()[0]
    assert _close(resumed["weights"], whole["weights"]) and _close(resumed["velocity"], whole["velocity"])


def test_empty_input(spark):
    empty = spark.createDataFrame([], "seq long, label double, features array<double>")
    got = ordered_pass(empty, 2, ["seq"], 0.01, 0.9).collect()[0]
    assert got["m"] == 0 and got["weights"] == [0.0, 0.0] and got["velocity"] == [0.0, 0.0]
    with pytest.raises(Exception):
        batch_descent(empty, 0.01, 1, 2).collect()


def test_divergence_raises(spark, ramp):
    # Step 0.1 is far above the stable bound of this ramp.
    big = spark.range(1, 200).selectExpr("id as seq", "5.0 * id + 2 as label", "array(cast(id as double), 1.0) as features")
    with pytest.raises(Exception):
        batch_descent(big, 0.1, 100, 2).collect()
    assert stability_bound(ramp, 2).collect()[0]["max_step"] > 0


def test_state_optimality_gap_matches_numpy(spark, folder):
    rows = _valid_rows(folder)
    states = _states(folder)
    got = {r["series"]: r for r in ex.state_optimality_gap(spark, folder).collect()}
    assert set(got) == {s for s in states if any(r["series"] == s for r in rows)}
    for s, out in got.items():
        x = np.array([r["features"] for r in rows if r["series"] == s])
        y = np.array([r["label"] for r in rows if r["series"] == s])
        w = np.array(states[s]["weights"])
        assert math.isclose(out["sse_saved"], float(((x @ w - y) ** 2).sum()), rel_tol=1e-8)
        if out["sse_optimal"] is not None:
            opt, *_ = np.linalg.lstsq(x, y, rcond=None)
            assert math.isclose(out["weight_gap"], float(np.linalg.norm(w - opt)), rel_tol=1e-6)


def test_ramp_goldens(spark):
    from slopewise.operators.aggregates import gradient_sum
    from slopewise.sources.files import linear_dataset
    from pyspark.sql import functions as F

    ramp = linear_dataset(spark)
    zero = F.array(F.lit(0.0), F.lit(0.0))
    g = gradient_sum(ramp, zero, 2).first()
    assert g["m"] == 5000 and g["gradient_sum"] == [-1666766650000.0, -250020000.0]
    one = batch_descent(ramp, 1e-11, 1, 2).first()["weights"]
    ten = batch_descent(ramp, 1e-11, 10, 2).first()["weights"]
    assert _close(one, [3.3335333e-3, 5.0004e-7], 1e-7)
    assert np.allclose(ten, [3.323550458e-2, 4.985425737e-6], rtol=1e-8)
    # The documented default step diverges on this unscaled ramp, and descent says so.
    with pytest.raises(Exception):
        batch_descent(ramp, 0.01, 100, 2).collect()


def test_tiny_arrow_batches_give_the_same_pass(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    base = {r["series"]: r for r in ex.momentum_by_series(spark, folder).collect()}
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    old = spark.conf.get(key)
    try:
        spark.conf.set(key, "7")
        small = {r["series"]: r for r in ex.momentum_by_series(spark, folder).collect()}
    finally:
        spark.conf.set(key, old)
    assert base.keys() == small.keys()
    for s in base:
        assert _close(base[s]["weights"], small[s]["weights"]) and _close(base[s]["velocity"], small[s]["velocity"])


def test_momentum_sweep_matches_loops(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = _valid_rows(folder)
    got = {(r["series"], r["momentum"]): r for r in ex.momentum_sweep_by_series(spark, folder).collect()}
    series = {r["series"] for r in rows}
    assert len(got) == 4 * len(series)
    for s in sorted(series)[:5]:
        sub = [r for r in rows if r["series"] == s]
        x = np.array([r["features"] for r in sub])
        y = np.array([r["label"] for r in sub])
        for gamma in (0.0, 0.5, 0.9, 0.99):
            w, _ = _momentum_loop(sub, 0.01, gamma)
            out = got[(s, gamma)]
            assert _close(out["weights"], w)
            assert math.isclose(out["mse"], float(((x @ w - y) ** 2).mean()), rel_tol=1e-8)


def test_single_key_equals_whole_table(spark, data_dir):
    from slopewise import operators as ops
    from pyspark.sql import functions as F

    from slopewise.plans.common import valid

    rows = valid(spark, f"{data_dir}/sf0.01").withColumn("k", F.lit("one"))
    whole_b = ops.batch_gd(rows, 0.01, 10, 4).first()["weights"]
    keyed_b = ops.batch_gd_by_key(rows, ["k"], 0.01, 10, 4).first()["weights"]
    assert _close(whole_b, keyed_b)
    whole_s = ops.sgd(rows, ["seq"], 0.01, 4).first()["weights"]
    keyed_s = ops.sgd_by_key(rows, "k", ["seq"], 0.01, width=4).first()["weights"]
    assert _close(whole_s, keyed_s)
    whole_m = ops.sgd_momentum(rows, ["seq"], 0.01, 0.9, 4).first()
    keyed_m = ops.sgd_momentum_by_key(rows, "k", ["seq"], 0.01, 0.9, width=4).first()
    assert _close(whole_m["weights"], keyed_m["weights"]) and _close(whole_m["velocity"], keyed_m["velocity"])
