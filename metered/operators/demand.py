"""Demand per clock hour: what was, what is usual and what is to come."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metered.sources.checkpoints import materialize

HOUR = 3600
WEEK = 7 * 24  # hours


def clock_hours(spark: SparkSession, start: dt.datetime, hours: int) -> DataFrame:
    """n and hour_start (timestamp_ntz) of consecutive hours on the wall clock, without gaps at a change of clocks."""
    first = F.lit(start.isoformat(sep=" ")).cast("timestamp_ntz")
    return spark.range(hours).select(F.col("id").alias("n"), F.timestamp_add("HOUR", F.col("id").cast("int"), first).alias("hour_start"))


def hours_since(start: dt.datetime, column: str = "tpep_pickup_datetime"):
    """Whole clock hours from ``start`` to a timestamp_ntz column; negative before it."""
    first = F.unix_timestamp(F.lit(start.isoformat(sep=" ")).cast("timestamp_ntz"))
    return F.floor((F.unix_timestamp(column) - first) / HOUR)


def hourly_demand_check(trips: DataFrame, year: int, month: int) -> DataFrame:
    """hour_start, trips, typical_trips, ratio for every clock hour of a month, ascending.

    ``typical_trips`` is the median of the month's other hours with the same
    weekday and hour of day, so an unusual hour is not part of its own
    measure. Hours without trips are there with 0, which shows missing data.
    ``ratio`` is null where nothing is typical.
    """
    start = dt.datetime(year, month, 1)
    hours = (dt.datetime(year + month // 12, month % 12 + 1, 1) - start).days * 24
    counts = trips.groupBy(hours_since(start).alias("n")).agg(F.count("*").alias("trips"))
    calendar = (clock_hours(trips.sparkSession, start, hours).join(counts, "n", "left")
                .select("n", "hour_start", F.coalesce("trips", F.lit(0)).alias("trips")))
    others = calendar.select((F.col("n") % WEEK).alias("hour_of_week"), F.col("n").alias("other"), F.col("trips").alias("other_trips"))
    typical = (calendar.join(others, (F.col("n") % WEEK == F.col("hour_of_week")) & (F.col("n") != F.col("other")))
               .groupBy("hour_start", "trips").agg(F.median("other_trips").alias("typical_trips")))
    ratio = F.when(F.col("typical_trips") > 0, F.col("trips") / F.col("typical_trips"))
    return typical.select("hour_start", "trips", "typical_trips", ratio.alias("ratio")).orderBy("hour_start")


def forecast_zone_demand(trips: DataFrame, zones: DataFrame, start: dt.datetime, weeks: int = 3, trust: float = 100.0) -> DataFrame:
    """locationid, hour_start, expected_pickups for every zone and hour of the week from ``start``.

    A zone's own count for an hour of the week is mostly chance where trips are
    few. So each zone starts from its share of all trips, spread over the week as
    those of all zones, and its own counts of the last ``weeks`` weeks count for
    more the more trips are expected; ``trust`` is the number of expected trips
    at which both count alike. Trips from ``start`` on are not read.
    """
    hour = hours_since(start)
    counts = (trips.where((hour >= -weeks * WEEK) & (hour < 0))
              .groupBy(F.col("pulocationid").alias("locationid"), F.pmod(hour, F.lit(WEEK)).alias("n")).agg(F.count("*").alias("seen")))
    counts = materialize(counts)  # at most one row per zone and hour of the week
    of_zone = counts.groupBy("locationid").agg(F.sum("seen").alias("of_zone"))
    of_hour = counts.groupBy("n").agg(F.sum("seen").alias("of_hour"))
    total = counts.agg(F.sum("seen")).first()[0] or 1
    grid = (zones.select("locationid", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(WEEK - 1).cast("long"))).alias("n"))
            .join(clock_hours(trips.sparkSession, start, WEEK), "n")
            .join(of_zone, "locationid", "left").join(of_hour, "n", "left").join(counts, ["locationid", "n"], "left").fillna(0))
    usual = F.col("of_zone") * F.col("of_hour") / float(total)  # in all weeks together
    expected = usual * (trust + F.col("seen")) / (trust + usual) / weeks
    return grid.select("locationid", "hour_start", expected.alias("expected_pickups"))
