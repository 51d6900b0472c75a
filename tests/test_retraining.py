"""New states against a plain loop over every series."""

import math
from collections import defaultdict

import numpy as np
import pytest

from slopewise.plans.common import states, valid
from slopewise.plans.retraining import promote_retrained, promote_retrained_states


def by_series(rows):
    return {r["series"]: r for r in rows}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_a_loop(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    series = defaultdict(list)
    for row in sorted(valid(spark, folder).collect(), key=lambda r: r.seq):
        series[row.series].append(row)
    saved = by_series(states(spark, folder).collect())
    want = {name: (s.weights, s.velocity, s.last_seq, None, None, False) for name, s in saved.items()}
    for name, rows in series.items():
        cut = len(rows) * 3 // 4
        if not cut:
            continue
        w = np.zeros(4)
        for row in rows[:cut]:
            w = w - 0.02 * (w @ row.features - row.label) * np.array(row.features)
        x, y = np.array([r.features for r in rows[cut:]]), np.array([r.label for r in rows[cut:]])
        new, state = np.mean((x @ w - y) ** 2), saved.get(name)
        old = np.mean((x @ state.weights - y) ** 2) if state else None
        if math.isfinite(new) and (old is None or new < old):
            want[name] = (w.tolist(), None, rows[cut - 1].seq, old, new, True)
        elif state:
            want[name] = (state.weights, state.velocity, state.last_seq, old, new, False)
    found = by_series(promote_retrained_states(spark, folder).collect())
    assert found.keys() == want.keys()
    assert {r.promoted for r in found.values()} == {True, False}
    for name, (weights, velocity, last_seq, old, new, promoted) in want.items():
        row = found[name]
        assert (row.promoted, row.last_seq, row.velocity) == (promoted, last_seq, velocity)
        assert row.weights == pytest.approx(weights, rel=1e-7)
        for error, expected in ((row.mse_saved, old), (row.mse_new, new)):
            assert error == (expected if expected is None else pytest.approx(expected, rel=1e-7))


def test_a_second_run_changes_nothing(spark, data_dir, tmp_path):
    examples = valid(spark, f"{data_dir}/sf0.001")
    saved = states(spark, f"{data_dir}/sf0.001")
    first = promote_retrained(examples, saved, 4, 0.01, f"{tmp_path}/first")
    second = promote_retrained(examples, first, 4, 0.01, f"{tmp_path}/second")
    assert first.filter("promoted").count() and not second.filter("promoted").count()
    columns = ["series", "weights", "velocity", "last_seq"]
    assert sorted(first.select(*columns).collect()) == sorted(second.select(*columns).collect())
