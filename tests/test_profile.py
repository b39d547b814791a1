"""The profile of the vitals dataset against pandas."""

import os

import pandas as pd
import pytest

from wardwatch.plans import vitals


def test_profile_of_every_column(spark, sf0001):
    table = pd.read_parquet(os.path.join(sf0001, "vital_readings.parquet"))
    got = {r["column"]: r for r in vitals.vitals_profiling_job(spark, sf0001).collect()}
    assert set(got) == set(table.columns)
    for name, r in got.items():
        column = table[name]
        assert (r["rows"], r["non_null"], r["nulls"], r["distinct"]) == (
            len(column), column.count(), column.isna().sum(), column.nunique())
        if r["mean"] is not None:
            x = column.astype(float)
            assert [r[k] for k in ("mean", "stddev", "min", "p25", "p50", "p75", "max")] == pytest.approx(
                [x.mean(), x.std(), x.min(), *x.quantile([0.25, 0.5, 0.75]), x.max()], rel=1e-9)
