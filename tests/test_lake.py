"""Sensor lake zones against their SQL statements, and the weighted-bag expansion."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F


def test_distance_model_recovers_a_known_relation(spark):
    from cadence.plans.model import train_distance_model
    import random
    rng = random.Random(3)
    rows = []
    for i in range(600):
        x, y, z = rng.uniform(-5, 5), rng.uniform(-5, 5), rng.uniform(-5, 5)
        rows.append((x, y, z, int(round(100 + 2 * x - 3 * y + 0.5 * z)), 1 + i % 3))
    pairs = spark.createDataFrame(rows, "x double, y double, z double, distanceFromObject bigint, _copies bigint")
    _, report = train_distance_model(pairs)
    r = report.first()
    assert r.rmse < 0.5 < r.baseline_rmse
    assert r.coefficients == pytest.approx([2, -3, 0.5], abs=0.05)
