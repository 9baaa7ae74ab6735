"""Exact distributed quartiles against a brute-force NumPy computation."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from metered.operators.profiling import profile_numeric, profile_numeric_approx
from metered.operators.quantiles import exact_quantiles


@pytest.mark.parametrize("buckets", [2, 16, 256])
def test_exact_quantiles_match_numpy(spark, buckets):
    rng = np.random.default_rng(7)
    # Made-up values: a hot value holding a third of the rows, repeats,
    # negatives, a tiny group and a single-value group.
    a = np.concatenate([np.full(3000, 12.5), rng.normal(20, 15, 6000).round(2), [-5.0, 1e6]])
    b = np.array([3.0, 1.0, 2.0, 4.0])
    c = np.array([7.0])
    rows = [("a", float(x)) for x in a] + [("b", float(x)) for x in b] + [("c", float(x)) for x in c]
    long = spark.createDataFrame(rows, "key string, value double").repartition(5)
    probs = [0.0, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = {(r["key"], r["prob"]): r["quantile"]
           for r in exact_quantiles(long, probs, buckets=buckets).collect()}
    for key, values in (("a", a), ("b", b), ("c", c)):
        for q in probs:
            assert got[(key, q)] == pytest.approx(float(np.percentile(values, q * 100)), rel=1e-12, abs=1e-12)
    assert got[("b", 0.25)] == 1.75


def test_profile_numeric_handles_nulls_nan_and_empty(spark):
    # Made-up rows: NaN and null are not values; tip has no values at all.
    rows = [(1.0, 2.0, 1.0, None), (2.0, float("nan"), 2.0, None), (3.0, 4.0, None, None),
            (4.0, 6.0, 1.0, None)]
    df = spark.createDataFrame(rows, "fare_amount double, trip_distance double, "
                                     "passenger_count double, tip_amount double")
    got = {r["column_name"]: r for r in profile_numeric(df).collect()}
    assert got["fare_amount"]["count"] == 4 and got["fare_amount"]["q25"] == 1.75
    assert got["trip_distance"]["count"] == 3 and got["trip_distance"]["q50"] == 4.0
    assert got["tip_amount"]["count"] == 0 and got["tip_amount"]["mean"] is None
    assert got["tip_amount"]["q50"] is None
    assert [r["column_name"] for r in profile_numeric(df).collect()] == [
        "fare_amount", "trip_distance", "passenger_count", "tip_amount"]


def test_approximate_quartiles_are_close_in_rank(spark, sf001):
    from metered.plans.inputs import MonthSource
    raw = MonthSource(spark, sf001).raw()
    exact = {r["column_name"]: r for r in profile_numeric(raw).collect()}
    approx = {r["column_name"]: r for r in profile_numeric_approx(raw).collect()}
    for name, row in exact.items():
        values = np.array([r[0] for r in raw.select(name).collect()
                           if r[0] is not None and not np.isnan(r[0])])
        values.sort()
        n = len(values)
        assert approx[name]["count"] == row["count"] == n
        for q, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            v = approx[name][col]
            lo, hi = np.searchsorted(values, v, "left"), np.searchsorted(values, v, "right")
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
            assert row[col] == pytest.approx(float(np.percentile(values, q * 100)), rel=1e-12)



@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]),
                          st.one_of(st.sampled_from([0.0, 1.0, -2.5, 7.25]),
                                    st.floats(-1e6, 1e6, allow_nan=False))),
                min_size=1, max_size=60),
       st.sampled_from([2, 3, 8]))
def test_exact_quantiles_property(spark, pairs, buckets):
    long = spark.createDataFrame(pairs, "key string, value double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 1.0]
    got = {(r["key"], r["prob"]): r["quantile"]
           for r in exact_quantiles(long, probs, buckets=buckets).collect()}
    for key in {k for k, _ in pairs}:
        values = np.array([v for k, v in pairs if k == key])
        for q in probs:
            assert got[(key, q)] == pytest.approx(float(np.percentile(values, q * 100)),
                                                  rel=1e-9, abs=1e-6)
