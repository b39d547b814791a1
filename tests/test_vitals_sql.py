"""Vitals queries against their DuckDB statements, on two data folders."""

import math

import duckdb
import pytest

from wardwatch.plans import replay, vitals
from wardwatch.plans.sql import sql_statements

MODULES = [vitals, replay]


def duck(folder):
    con = duckdb.connect()
    for t in ("vital_readings", "patient_roster"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def sort_key(row):
    # coarse float rounding only orders the rows; values are compared with a tolerance below
    return repr(tuple(None if isinstance(v, float) and math.isnan(v) else
                      (float(f"{v:.6g}") if isinstance(v, float) else v) for v in row))


def same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def assert_same_bag(got, expect):
    assert len(got) == len(expect)
    for g, e in zip(sorted(got, key=sort_key), sorted(expect, key=sort_key)):
        assert len(g) == len(e) and all(same(x, y) for x, y in zip(g, e)), (g, e)


@pytest.mark.parametrize("name", sorted(sql_statements()))
@pytest.mark.parametrize("folder_fixture", ["sf001", "odd_dir"])
def test_query_matches_sql(spark, request, name, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    fn = next(getattr(m, name) for m in MODULES if hasattr(m, name))
    df = fn(spark, folder)
    con = duck(folder)
    rel = con.execute(sql_statements()[name])
    cols = [d[0] for d in rel.description]
    expect = rel.fetchall()
    assert df.columns == cols
    got = [tuple(r) for r in df.collect()]
    assert_same_bag(got, [tuple(r) for r in expect])
