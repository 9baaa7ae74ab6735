"""Cleaning made-up rows agrees with a plain-Python statement of the rules."""

from __future__ import annotations

import datetime as dt
import math
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from metered.operators.cleaning import clean_trips
from metered.sources.raw_trips import conform_raw
from tests.conftest import trip, trips_df

EPOCH = dt.datetime(1970, 1, 1)


def half_up(x: float, places: int = 2) -> float:
    if math.isnan(x) or math.isinf(x):
        return x
    q = Decimal(repr(x)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)
    return float(q)


def gt(a, b):
    return a is not None and not (isinstance(a, float) and math.isnan(a)) and a > b or (
        a is not None and isinstance(a, float) and math.isnan(a))


def lt(a, b):
    return a is not None and not (isinstance(a, float) and math.isnan(a)) and a < b


def le(a, b):
    return a is not None and not (isinstance(a, float) and math.isnan(a)) and a <= b


def ge(a, b):
    return gt(a, b) or (a is not None and not (isinstance(a, float) and math.isnan(a)) and a == b)


def expected(row):
    """Derived measures of a kept row, or None when a rule drops it (NaN
    counts above every number, null fails every comparison)."""
    if not (gt(row["fare_amount"], 0) and lt(row["fare_amount"], 500)
            and gt(row["trip_distance"], 0) and lt(row["trip_distance"], 100)
            and gt(row["passenger_count"], 0) and le(row["passenger_count"], 6)
            and ge(row["tip_amount"], 0) and gt(row["total_amount"], 0)):
        return None
    if None in (row["tpep_pickup_datetime"], row["tpep_dropoff_datetime"],
                row["pulocationid"], row["dolocationid"]):
        return None
    seconds = int((row["tpep_dropoff_datetime"] - EPOCH).total_seconds()) - int(
        (row["tpep_pickup_datetime"] - EPOCH).total_seconds())
    duration = half_up(seconds / 60)
    speed = half_up(row["trip_distance"] / (duration / 60)) if duration > 0 else 0.0
    if not (0 < duration < 180 and speed < 100):
        return None
    return duration, speed, row["tpep_pickup_datetime"].hour


money = st.one_of(st.none(), st.just(float("nan")), st.sampled_from([0.0, 0.01, 499.99, 500.0, -5.0]),
                  st.floats(-50, 600).map(lambda x: round(x, 2)))
distance = st.one_of(st.none(), st.just(float("nan")), st.sampled_from([0.0, 0.01, 99.99, 100.0, 9.9996]),
                     st.floats(0, 120).map(lambda x: round(x, 2)))
passengers = st.one_of(st.none(), st.sampled_from([0.0, 1.0, 6.0, 7.0, float("nan")]))
seconds = st.one_of(st.sampled_from([0, 1, 60, 10_799, 10_800, -60, 360]), st.integers(-600, 12_000))
rows = st.lists(st.fixed_dictionaries({
    "fare_amount": money, "tip_amount": money, "total_amount": money,
    "trip_distance": distance, "passenger_count": passengers, "seconds": seconds,
    "pulocationid": st.one_of(st.none(), st.integers(0, 265)),
    "hour": st.integers(0, 23), "minute": st.integers(0, 59),
}), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_clean_trips_matches_plain_python(spark, drawn):
    built = []
    for d in drawn:
        pickup = dt.datetime(2025, 3, 14, d["hour"], d["minute"], 7)
        built.append(trip(tpep_pickup_datetime=pickup,
                          tpep_dropoff_datetime=pickup + dt.timedelta(seconds=d["seconds"]),
                          fare_amount=d["fare_amount"], tip_amount=d["tip_amount"],
                          total_amount=d["total_amount"], trip_distance=d["trip_distance"],
                          passenger_count=d["passenger_count"], pulocationid=d["pulocationid"]))
    want = sorted(e for e in (expected(r) for r in built) if e is not None)
    got = sorted((r["trip_duration_mins"], r["speed_mph"], r["hour_of_day"]) for r in
                 clean_trips(conform_raw(trips_df(spark, built))).collect())
    assert got == want
