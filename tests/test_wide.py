"""Trainers and sums over many features, against plain loops in numpy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from slopewise.functions.vectors import vec_add, vec_dot, vec_sub
from slopewise.operators import (
    accumulated_gd,
    batch_gd,
    batch_gd_by_key,
    gradient_sum,
    least_squares,
    sgd,
    sgd_momentum,
    sgd_momentum_by_key,
    vec_sum,
)

ROWS, WIDTH, STEP = 2000, 100, 0.002


@pytest.fixture(scope="module")
def data():
    draw = np.random.default_rng(7)
    x = draw.normal(size=(ROWS, WIDTH))
    return x, x @ draw.normal(size=WIDTH) + draw.normal(size=ROWS), draw.integers(0, 3, ROWS) ** 2


@pytest.fixture(scope="module")
def examples(spark, data):
    x, y, keys = data
    rows = [(int(k), i, float(t), v.tolist()) for i, (k, t, v) in enumerate(zip(keys, y, x))]
    return spark.createDataFrame(rows, "k long, seq long, label double, features array<double>").repartition(7).cache()


def one_pass(x, y, gamma=0.0, a=STEP, b=1.0):
    w, v = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    for features, label in zip(x, y):
        v = gamma * v + a * 2 * (w @ features - label) * features
        w = w - b * v
    return w, v


def batch(x, y, step, epochs):
    w = np.zeros(x.shape[1])
    for _ in range(epochs):
        w = w - step / len(x) * 2 * x.T @ (x @ w - y)
    return w


def test_ordered_passes(examples, data):
    x, y, _ = data
    assert np.allclose(sgd(examples, ["seq"], STEP).first().weights, one_pass(x, y)[0], rtol=1e-9)
    fitted = sgd_momentum(examples, ["seq"], STEP / 4, 0.9).first()
    assert np.allclose([fitted.weights, fitted.velocity], one_pass(x, y, 0.9, STEP / 4), rtol=1e-8)
    w, _ = one_pass(x, y, 1.0, 1.0, 0.001 / ROWS)
    assert np.allclose(accumulated_gd(examples, ["seq"], 0.001).first().weights, w, rtol=1e-8)


def test_ordered_pass_by_key_resumes(examples, data):
    x, y, keys = data
    half = ROWS // 2
    started = sgd_momentum_by_key(examples.filter(f"seq < {half}"), "k", ["seq"], STEP / 4)
    resumed = sgd_momentum_by_key(examples.filter(f"seq >= {half}"), "k", ["seq"], STEP / 4, init=started)
    for row in resumed.collect():
        rows = keys == row.k
        assert np.allclose([row.weights, row.velocity], one_pass(x[rows], y[rows], 0.9, STEP / 4), rtol=1e-8)


def test_batch_descent(examples, data):
    x, y, keys = data
    assert np.allclose(batch_gd(examples, 0.1, 50).first().weights, batch(x, y, 0.1, 50), rtol=1e-9)
    fitted = batch_gd_by_key(examples, ["k"], 0.1, 5).collect()
    assert len(fitted) == 3
    for row in fitted:
        rows = keys == row.k
        assert row.m == rows.sum()
        assert np.allclose(row.weights, batch(x[rows], y[rows], 0.1, 5), rtol=1e-9)
    exact = np.linalg.lstsq(x, y, rcond=None)[0]
    assert np.allclose(least_squares(examples, WIDTH).first().weights, exact, rtol=1e-8)


def test_a_thousand_features(spark):
    draw = np.random.default_rng(3)
    x, y = draw.normal(size=(300, 1000)), draw.normal(size=300)
    rows = spark.createDataFrame([(float(t), v.tolist()) for t, v in zip(y, x)], "label double, features array<double>")
    assert np.allclose(batch_gd(rows, 0.05, 10).first().weights, batch(x, y, 0.05, 10), rtol=1e-9)


def test_no_examples(examples):
    none = examples.limit(0)
    assert sgd(none, ["seq"], STEP, width=WIDTH).first().weights == [0.0] * WIDTH
    with pytest.raises(Exception, match="at least one example"):
        batch_gd(none, STEP, 1, width=WIDTH).collect()


def test_sums_by_position(spark, examples, data):
    x, y, keys = data
    sums = {row.k: row.sums for row in vec_sum(examples, "features", WIDTH, ["k"]).collect()}
    assert all(np.allclose(sums[k], x[keys == k].sum(axis=0)) for k in set(keys.tolist()))
    w = np.linspace(-1, 1, WIDTH)
    at = F.array(*map(F.lit, w.tolist()))
    assert np.allclose(gradient_sum(examples, at, WIDTH).first().gradient_sum, 2 * x.T @ (x @ w - y))
    long = spark.range(50).select(F.transform(F.sequence(F.lit(1), F.lit(10_000)), lambda e: e * F.lit(0.5)).alias("v"))
    assert vec_sum(long, "v", 10_000).first().sums == [25.0 * i for i in range(1, 10_001)]
    with pytest.raises(Exception, match="widths differ"):
        vec_sum(long, "v", 9_999).collect()


@pytest.mark.parametrize("operator", [vec_dot, vec_sub, vec_add])
@pytest.mark.parametrize("width", [2, 3, 20])
def test_other_widths_are_errors(spark, operator, width):
    vectors = spark.sql("SELECT array(1D, 2D, 3D) AS a, array(1D, 2D, 3D) AS b, array(1D) AS c")
    assert (vectors.select(operator("a", "b", 3)).first()[0]) in (14.0, [0.0] * 3, [2.0, 4.0, 6.0])
    if width != 3:
        with pytest.raises(Exception, match="widths differ"):
            vectors.select(operator("a", "b", width)).collect()
    with pytest.raises(Exception, match="widths differ"):
        vectors.select(operator("a", "c", width)).collect()


def test_accumulated_pass_has_no_cross_join(examples, capsys):
    accumulated_gd(examples, ["seq"], STEP, width=WIDTH).explain()
    plan = capsys.readouterr().out
    assert "CartesianProduct" not in plan and "Cross" not in plan
