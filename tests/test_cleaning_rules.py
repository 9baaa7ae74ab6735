"""Boundary rows for the derived measures and every cleaning rule."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from metered.operators import cleaning
from metered.sources.raw_trips import conform_raw
from tests.conftest import trip, trips_df

NAN = float("nan")


def derived(spark, rows):
    raw = conform_raw(trips_df(spark, rows))
    return cleaning.derive_trip_features(raw)


@pytest.mark.parametrize("changes,duration,speed,kept", [
    ({}, 10.0, 12.0, True),
    ({"seconds": 500, "trip_distance": 2.5}, 8.33, 18.01, True),
    ({"seconds": 1, "trip_distance": 0.01}, 0.02, 30.0, True),
    ({"seconds": 10_799}, 179.98, 0.67, True),
    ({"seconds": 10_800}, 180.0, 0.67, False),
    ({"seconds": 360, "trip_distance": 9.99}, 6.0, 99.9, True),
    ({"seconds": 360, "trip_distance": 9.9996}, 6.0, 100.0, False),
    ({"seconds": 0}, 0.0, 0.0, False),
    ({"seconds": -60}, -1.0, 0.0, False),
    ({"tip_amount": NAN}, 10.0, 12.0, True),
    ({"fare_amount": NAN}, 10.0, 12.0, False),
])
def test_boundary_rows(spark, changes, duration, speed, kept):
    rows = derived(spark, [trip(**changes)]).collect()
    assert rows[0]["trip_duration_mins"] == duration
    assert rows[0]["speed_mph"] == speed
    assert rows[0]["hour_of_day"] == 8
    clean = cleaning.clean_trips(conform_raw(trips_df(spark, [trip(**changes)])))
    assert clean.count() == (1 if kept else 0)


@pytest.mark.parametrize("column,kept_values,dropped_values", [
    ("fare_amount", [0.01, 499.99], [-5.0, 0.0, 500.0, None]),
    ("passenger_count", [1.0, 6.0], [0.0, 7.0, None]),
    ("tip_amount", [0.0], [-0.01, None]),
    ("total_amount", [0.01], [0.0, None]),
])
def test_value_bounds(spark, column, kept_values, dropped_values):
    rows = [trip(**{column: v}) for v in kept_values + dropped_values]
    kept = cleaning.filter_value_ranges(conform_raw(trips_df(spark, rows))).collect()
    assert sorted(r[column] for r in kept) == sorted(kept_values)


def test_distance_bounds_over_long_trips(spark):
    values = [0.01, 99.99, 0.0, 100.0, None]
    rows = [trip(seconds=7_201, trip_distance=v) for v in values]
    kept = cleaning.clean_trips(conform_raw(trips_df(spark, rows))).collect()
    assert sorted(r["trip_distance"] for r in kept) == [0.01, 99.99]


def test_presence_and_what_is_not_checked(spark):
    import datetime as dt
    rows = [
        trip(tpep_pickup_datetime=None), trip(tpep_dropoff_datetime=None),
        trip(pulocationid=None), trip(dolocationid=None),
        # kept: out-of-month trip, midnight crossing, unknown zone id, exact duplicates
        trip(tpep_pickup_datetime=dt.datetime(2022, 12, 31, 23, 55),
             tpep_dropoff_datetime=dt.datetime(2023, 1, 1, 0, 5)),
        trip(pulocationid=999), trip(), trip(),
    ]
    clean = cleaning.clean_trips(conform_raw(trips_df(spark, rows))).collect()
    assert len(clean) == 4
    assert sorted(r["hour_of_day"] for r in clean) == [8, 8, 8, 23]


def test_duration_ignores_session_time_zone(spark):
    import datetime as dt
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = trip(tpep_pickup_datetime=dt.datetime(2023, 3, 12, 1, 50),
                   tpep_dropoff_datetime=dt.datetime(2023, 3, 12, 3, 10))
        got = derived(spark, [row]).first()
        assert got["trip_duration_mins"] == 80.0
        assert got["hour_of_day"] == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_duration_matches_decimal_rounding_on_many_values(spark):
    """The integer form equals round(seconds / 60, 2) for every second count."""
    secs = spark.range(-200_000, 200_000).select(F.col("id").alias("s"))
    from metered.functions.measures import trip_duration_mins
    ts = F.timestamp_seconds(F.col("s")).cast("timestamp_ntz")
    df = secs.select(trip_duration_mins(F.lit(0).cast("timestamp").cast("timestamp_ntz"), ts).alias("a"),
                     F.round(F.col("s") / 60.0, 2).alias("b"))
    assert df.where("a != b").count() == 0


def test_rule_violation_counts_count_each_failing_rule(spark):
    rows = [trip(fare_amount=0.0, tip_amount=-1.0), trip(seconds=0), trip(pulocationid=None), trip()]
    counts = {r["rule"]: r["failed"] for r in
              cleaning.rule_violation_counts(conform_raw(trips_df(spark, rows))).collect()}
    assert counts == {"fare_range": 1, "distance_range": 0, "passenger_range": 0, "tip_nonnegative": 1,
                      "total_positive": 0, "required_present": 1, "duration_range": 1, "speed_limit": 0}


def test_funnel_adds_up(spark, sf0001):
    from metered.plans.inputs import MonthSource
    month = MonthSource(spark, sf0001)
    funnel = cleaning.cleaning_funnel(month.raw()).first()
    assert funnel["raw_rows"] == month.raw().count()
    assert funnel["clean_rows"] == month.clean().count()
    assert funnel["removed_rows"] == funnel["raw_rows"] - funnel["clean_rows"]
    assert funnel["raw_rows"] >= funnel["after_value_rules"] >= funnel["clean_rows"]
    assert not math.isnan(funnel["raw_rows"])


def test_resent_rows_match_null_safely_and_count_copies(spark):
    base = [trip(), trip(fare_amount=11.0), trip(passenger_count=None), trip(tip_amount=NAN)]
    main = conform_raw(trips_df(spark, base + [trip()] * 5))        # a row copied five more times
    late_rows = [trip(), trip(), trip(passenger_count=None), trip(tip_amount=NAN),
                 trip(fare_amount=12.0), trip(store_and_fwd_flag=" N")]
    late = conform_raw(trips_df(spark, late_rows))
    got = cleaning.resent_trip_rows(main, {"late": late}).collect()
    assert [(r["delivery"], r["rows"], r["resent_rows"]) for r in got] == [("late", 6, 4)]
