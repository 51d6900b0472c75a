"""Estimated laboratory readings against plain loops in numpy."""

import hashlib

import numpy as np
import pyarrow.parquet as pq

from slopewise.plans.scans import BANDS, estimate_lab_readings_from_scans


def test_estimates(spark, data_dir):
    for name in ("sf0.01", "odd"):
        folder = f"{data_dir}/{name}"
        parts = {"train": [], "test": [], "unmeasured": []}
        for row in sorted(pq.read_table(f"{folder}/stone_scans.parquet").to_pylist(), key=lambda r: r["scan_id"]):
            x, y = row["absorption"], row["fluorescence"]
            if x is None or len(x) != BANDS or None in x or not np.isfinite(x).all():
                continue
            if y is None:
                parts["unmeasured"].append((row["scan_id"], x, 0.0))
            elif np.isfinite(y):
                digit = hashlib.md5(f"12345:{row['scan_id']}".encode()).hexdigest()[0]
                parts["train" if digit <= "b" else "test"].append((row["scan_id"], x, y))
        x = {part: np.array([r[1] for r in rows]) for part, rows in parts.items()}
        y = {part: np.array([r[2] for r in rows]) for part, rows in parts.items()}
        centre = x["train"].mean(axis=0)
        x = {part: np.column_stack([v - centre, np.ones(len(v))]) for part, v in x.items()}
        batch, sgd, momentum, velocity = np.zeros((4, BANDS + 1))
        for _ in range(1000):
            batch = batch - 0.2 / len(x["train"]) * x["train"].T @ (x["train"] @ batch - y["train"])
        for features, label in zip(x["train"], y["train"]):
            sgd = sgd - 0.01 * (sgd @ features - label) * features
            velocity = 0.9 * velocity + 0.01 * (momentum @ features - label) * features
            momentum = momentum - velocity
        errors = [np.mean((x["test"] @ w - y["test"]) ** 2) for w in (batch, sgd, momentum)]
        want = np.column_stack([x["unmeasured"] @ w for w in (batch, sgd, momentum)])
        want = np.column_stack([want, want[:, int(np.argmin(errors))]])
        found = sorted(estimate_lab_readings_from_scans(spark, folder).collect())
        assert [r.scan_id for r in found] == [r[0] for r in parts["unmeasured"]]
        assert np.allclose([r[1:] for r in found], want, rtol=1e-6)
