"""Model preparation, fit, metrics and diagnostics, checked against NumPy restatements."""

import math
import os
import tempfile

import numpy as np
import pytest
from wardwatch.plans import vitals as VP


def test_correlation_matches_numpy(spark, sf001):
    df = VP.features_and_target(spark, sf001).toPandas().astype(float)
    got = {(r["a"], r["b"]): r["r"] for r in VP.correlation_matrix(spark, sf001).collect()}
    assert len(got) == 196
    for (a, b), r in got.items():
        both = df[[a, b]].dropna()
        if a == b:
            assert r == 1.0
        else:
            assert r == pytest.approx(np.corrcoef(both[a], both[b])[0, 1], abs=1e-9)
            assert got[(b, a)] == r
