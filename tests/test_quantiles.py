"""Distributed exact quantiles against sorting in Python."""

from __future__ import annotations

import math
import random

import pytest

from ledgercheck.operators.quantiles import exact_quantiles


def interpolated(values, q):
    xs = sorted(values)
    h = (len(xs) - 1) * q
    lo = math.floor(h)
    if lo + 1 >= len(xs) or h == lo or xs[lo] == xs[lo + 1]:
        return xs[lo]
    return xs[lo] + (xs[lo + 1] - xs[lo]) * (h - lo)


@pytest.mark.parametrize("slices", [1, 50, 100_000])
def test_matches_sorting(spark, slices):
    rng = random.Random(11)
    rows = []
    for i in range(12000):
        g = rng.choice(["a", "b", "c"])
        if g == "a" and rng.random() < 0.34:
            x = 100.0  # one value holding a third of the group
        else:
            x = round(rng.lognormvariate(4, 2), 2)
        if rng.random() < 0.001:
            x = rng.choice([float("inf"), -x, 0.0])
        rows.append((g, x))
    rows.append(("d", 5.0))
    df = spark.createDataFrame(rows, "g string, x double")
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.9, 0.99, 1.0]
    got = {r.g: r for r in exact_quantiles(df, "x", probs, group=["g"], slices=slices).collect()}
    for g in "abcd":
        values = [x for gg, x in rows if gg == g]
        assert got[g].n == len(values)
        for i, q in enumerate(probs):
            want = interpolated(values, q)
            have = got[g][f"q{i}"]
            assert have == want or math.isclose(have, want, rel_tol=1e-12), (g, q, have, want)
    total = exact_quantiles(df, "x", [0.5], slices=slices).first()
    assert total.n == len(rows) and total.q0 == interpolated([x for _, x in rows], 0.5)
