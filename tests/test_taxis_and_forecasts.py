"""Waiting taxis, shared trips and forecasts, against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from metered.operators import demand, taxis
from metered.plans import model_jobs
from metered.plans.inputs import MonthSource
from tests.conftest import trip, trips_df

START = dt.datetime(2025, 3, 25)
ZONES = "locationid int, zone string, borough string, service_zone string"


@pytest.fixture(scope="module")
def busy(spark):
    """Made-up trips between three zones, many at the same instant, some repeated."""
    rng = random.Random(6)
    rows = []
    for _ in range(700):
        pickup = dt.datetime(2025, 3, 1, 21) + dt.timedelta(minutes=rng.randrange(600), microseconds=rng.choice([0, 0, 1]))
        rows.append(trip(tpep_pickup_datetime=pickup, seconds=60 * rng.randrange(1, 90), pulocationid=rng.randrange(1, 4),
                         dolocationid=rng.randrange(1, 4), passenger_count=float(rng.randrange(1, 5)), airport_fee=rng.choice([None, 0.0, -0.0])))
    rows += rows[:50]
    unique = {tuple(sorted((k, 0.0 if v == 0 else v) for k, v in r.items())): r for r in rows}.values()
    return trips_df(spark, rows), list(unique)


def test_each_pickup_takes_the_taxi_that_waited_longest(spark, busy):
    df, trips = busy
    zones = spark.createDataFrame([(1, "A", "X", ""), (2, "A", "X", ""), (9, "B", "X", "")], ZONES)
    events = sorted([(t["tpep_dropoff_datetime"], 0, t["dolocationid"]) for t in trips] + [(t["tpep_pickup_datetime"], 1, t["pulocationid"]) for t in trips])
    waiting, expected = defaultdict(list), defaultdict(lambda: [0, 0, 0.0])
    for at, is_pickup, zone in events:
        if not is_pickup:
            waiting[zone].append(at)
            expected[zone, at.hour][0] += 1
            continue
        while waiting[zone] and at - waiting[zone][0] > dt.timedelta(minutes=60):
            waiting[zone].pop(0)
        if waiting[zone]:
            since = waiting[zone].pop(0)
            expected[zone, since.hour][1] += 1
            expected[zone, since.hour][2] += (at - since).total_seconds() / 60
    found = taxis.next_fare_wait(df, zones).collect()
    assert {(r["locationid"], r["dropoff_hour"]) for r in found} == {k for k in expected if k[0] < 3}
    for r in found:
        dropoffs, fares, minutes = expected[r["locationid"], r["dropoff_hour"]]
        assert (r["dropoffs"], r["next_fares"]) == (dropoffs, fares)
        assert r["avg_wait_mins"] == (pytest.approx(minutes / fares) if fares else None)


@pytest.mark.parametrize("minutes", [1, 5])
def test_no_more_pairs_can_share(busy, minutes):
    df, trips = busy
    routes = defaultdict(list)
    for t in trips:
        if t["passenger_count"] <= 2:
            routes[t["pulocationid"], t["dolocationid"]].append(t["tpep_pickup_datetime"])
    found = {(r[0], r[1]): (r["trips"], r["shared_pairs"]) for r in taxis.shareable_trips(df, minutes).collect()}
    assert found.keys() == routes.keys()
    for route, times in routes.items():
        # The most pairs among the first i trips: the last is alone, or shares with the one before.
        times.sort()
        best = [0, 0]
        for a, b in zip(times, times[1:]):
            best.append(max(best[-1], best[-2] + (b - a <= dt.timedelta(minutes=minutes))))
        assert found[route] == (len(times), best[-1])


def test_forecast_beats_last_weeks_means_and_reads_no_later_trips(spark, sf001):
    month = MonthSource(spark, sf001)
    clean, zones = month.clean(), month.zones()
    forecast = {(r[0], r[1]): r[2] for r in demand.forecast_zone_demand(clean, zones, START).collect()}
    assert len(forecast) == 265 * 168 and min(forecast.values()) >= 0
    earlier = demand.forecast_zone_demand(clean.where(F.col("tpep_pickup_datetime") < F.lit(str(START)).cast("timestamp_ntz")), zones, START)
    assert {(r[0], r[1]): r[2] for r in earlier.collect()} == pytest.approx(forecast)
    counts = defaultdict(int)
    for r in clean.select("pulocationid", "tpep_pickup_datetime").collect():
        counts[r[0], r[1].replace(minute=0, second=0, microsecond=0)] += 1
    errors = [0.0, 0.0]
    for (zone, hour), expected in forecast.items():
        usual = sum(counts[zone, hour - dt.timedelta(weeks=w)] for w in (1, 2, 3)) / 3
        errors[0] += (expected - counts[zone, hour]) ** 2
        errors[1] += (usual - counts[zone, hour]) ** 2
    assert errors[0] < errors[1]


def test_forecast_without_any_trips_is_zero(spark):
    zones = spark.createDataFrame([(1, "A", "X", "")], ZONES)
    trips = trips_df(spark, [trip()])
    assert {r[2] for r in demand.forecast_zone_demand(trips, zones, START).collect()} == {0.0}


def test_predicted_durations_halve_the_error_of_a_mean_speed(spark, sf001, scratch_dir):
    predicted = model_jobs.predict_trip_duration(spark, sf001, model_path=f"{scratch_dir}/model")
    model_jobs.predict_trip_duration(spark, sf001, model_path=f"{scratch_dir}/model")
    clean = MonthSource(spark, sf001).clean()
    start = F.lit(str(START)).cast("timestamp_ntz")
    pace = clean.where(F.col("tpep_pickup_datetime") < start).agg(F.sum("trip_duration_mins") / F.sum("trip_distance")).first()[0]
    actual = F.col("trip_duration_mins")
    r = predicted.agg(F.count("*").alias("n"), F.min("predicted_mins").alias("least"), F.avg(F.abs(F.col("predicted_mins") - actual)).alias("error"),
                      F.avg(F.abs(F.col("trip_distance") * pace - actual)).alias("plain")).first()
    assert r["n"] == clean.where(F.col("tpep_pickup_datetime") >= start).count() and r["least"] > 0
    assert r["error"] <= r["plain"] / 2
