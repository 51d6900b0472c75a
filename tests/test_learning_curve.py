"""Errors after every block of an ordered pass, against a plain loop."""

from collections import defaultdict

import numpy as np
import pytest

from slopewise.operators import learning_curve as module
from slopewise.plans.common import valid
from slopewise.plans.examples import series_learning_curve


@pytest.mark.parametrize("stretch", [3, module.STRETCH])
def test_matches_a_loop(spark, data_dir, monkeypatch, stretch):
    monkeypatch.setattr(module, "STRETCH", stretch)
    folder = f"{data_dir}/sf0.01"
    series = defaultdict(list)
    for row in sorted(valid(spark, folder).collect(), key=lambda r: r.seq):
        series[row.series].append((row.label, row.features))
    want = {}
    for name, rows in series.items():
        y, x = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
        w = np.zeros(4)
        for i in range(len(y)):
            w = w - 0.02 * (w @ x[i] - y[i]) * x[i]
            if i % 50 == 49 or i == len(y) - 1:
                want[name, i // 50 + 1] = (i + 1, np.mean((x @ w - y) ** 2))
    found = {(r.series, r.block): (r.applied, r.mse) for r in series_learning_curve(spark, folder).collect()}
    assert found.keys() == want.keys()
    assert max(len(rows) for rows in series.values()) > 500
    assert all(found[k] == pytest.approx(want[k], rel=1e-7) for k in want)
