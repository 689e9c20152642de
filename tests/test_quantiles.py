"""Exact percentiles against a brute-force computation, including a value that holds a third of all rows."""

import random

import numpy as np
import pytest

from mercato.operators.quantiles import exact_percentiles


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_numpy_linear_interpolation(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for g in ("a", "b", "c"):
        n = rnd.randint(1, 400)
        for _ in range(n):
            rows.append((g, float(rnd.randint(-50, 50)) / 4))
    # group b gets one hot value holding a third of its rows
    hot = [("b", 7.25)] * (sum(1 for r in rows if r[0] == "b") // 2)
    rows += hot + [("a", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.2, 0.25, 0.5, 0.75, 0.8, 1.0]
    got = {(r.g, round(r.p, 4)): r.value for r in exact_percentiles(df, ["g"], "v", probs, slices=5).collect()}
    for g in ("a", "b", "c"):
        values = np.array([v for k, v in rows if k == g and v is not None])
        for p in probs:
            assert got[(g, p)] == pytest.approx(float(np.quantile(values, p, method="linear")))


def test_single_value_and_empty_groups(spark):
    df = spark.createDataFrame([("a", 3.0), ("b", None)], "g string, v double")
    got = {r.g: r.value for r in exact_percentiles(df, ["g"], "v", [0.5]).collect()}
    assert got == {"a": 3.0}
