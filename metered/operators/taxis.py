"""Where taxis find their next passenger, and which trips could share one.

Both look at events of a zone or route in the order of time. Events of the
same instant are counted before they are brought together, so a zone or route
has at most one row per instant of the month, however many trips there are:
recorded in whole seconds, that is under three million.
"""

from __future__ import annotations

from collections import deque

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metered.operators.cleaning import row_digest

MINUTE = 60_000_000  # microseconds


def distinct_trips(trips: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of each different row of ``trips``; rows are told apart by all they hold."""
    return trips.groupBy(*row_digest(trips.columns)).agg(*[F.first(c).alias(c) for c in columns]).select(*columns)


def _waits(events: pa.Table, most_minutes: int) -> pa.Table:
    """Drop-offs per hour of one zone, how many of these taxis were taken again, and after how long in all."""
    events = events.sort_by("at")
    hours = {h: [0, 0, 0] for h in range(24)}
    waiting = deque()
    for at, dropoffs, pickups in zip(events.column("at").cast(pa.int64()).to_pylist(), events.column("dropoffs").to_pylist(), events.column("pickups").to_pylist()):
        if dropoffs:
            of_hour = hours[at // (60 * MINUTE) % 24]
            of_hour[0] += dropoffs
            waiting.append([at, dropoffs, of_hour])
        while waiting and at - waiting[0][0] > most_minutes * MINUTE:
            waiting.popleft()
        while pickups and waiting:
            since, taxis, of_hour = waiting[0]
            taken = min(pickups, taxis)
            of_hour[1] += taken
            of_hour[2] += taken * (at - since)
            pickups -= taken
            waiting[0][1] -= taken
            if taken == taxis:
                waiting.popleft()
    found = [(h, *counts) for h, counts in hours.items() if counts[0]]
    zone = events.column("locationid")[0].as_py()
    return pa.table({"locationid": pa.array([zone] * len(found), pa.int32()), "dropoff_hour": pa.array([f[0] for f in found], pa.int32()),
                     **{name: pa.array([f[i] for f in found], pa.int64()) for i, name in enumerate(("dropoffs", "next_fares", "waited"), start=1)}})


def next_fare_wait(trips: DataFrame, zones: DataFrame, most_minutes: int = 60) -> DataFrame:
    """locationid, zone, borough, dropoff_hour, dropoffs, next_fares, avg_wait_mins.

    Every drop-off leaves an empty taxi in its zone, and every pickup takes the
    one that has waited longest there, unless it left after ``most_minutes``.
    Drop-offs of an instant come before its pickups. Repeated rows are one trip.
    """
    end = lambda zone, at, dropoff: F.struct(F.col(zone).alias("locationid"), F.col(at).alias("at"), F.lit(dropoff).alias("dropoff"))
    ends = distinct_trips(trips, "dolocationid", "tpep_dropoff_datetime", "pulocationid", "tpep_pickup_datetime").select(F.inline(F.array(
        end("dolocationid", "tpep_dropoff_datetime", 1), end("pulocationid", "tpep_pickup_datetime", 0))))
    events = ends.groupBy("locationid", "at").agg(F.sum("dropoff").alias("dropoffs"), F.sum(1 - F.col("dropoff")).alias("pickups"))
    waits = events.groupBy("locationid").applyInArrow(lambda of_zone: _waits(of_zone, most_minutes),
                                                      "locationid int, dropoff_hour int, dropoffs long, next_fares long, waited long")
    average = F.when(F.col("next_fares") > 0, F.col("waited") / F.col("next_fares") / MINUTE)
    return (waits.join(zones.select("locationid", "zone", "borough"), "locationid")
            .select("locationid", "zone", "borough", "dropoff_hour", "dropoffs", "next_fares", average.alias("avg_wait_mins")))


def shareable_trips(trips: DataFrame, most_minutes: int = 5, most_passengers: int = 2) -> DataFrame:
    """pulocationid, dolocationid, trips, shared_pairs.

    Two trips of a route can share a taxi if their pickups are at most
    ``most_minutes`` apart. In a row of pickups with no larger gap, neighbours
    can pair up until at most one is left, and no pair reaches over a gap; so
    the most pairs are half of each such row, rounded down. Only trips with at
    most ``most_passengers`` take part; repeated rows are one trip.
    """
    route = ["pulocationid", "dolocationid"]
    small = distinct_trips(trips.where(F.col("passenger_count") <= most_passengers), *route, "tpep_pickup_datetime")
    pickups = small.groupBy(*route, F.col("tpep_pickup_datetime").alias("at")).agg(F.count("*").alias("trips"))
    in_time = Window.partitionBy(*route).orderBy("at")
    gap = F.col("at") - F.lag("at").over(in_time) > F.make_dt_interval(mins=F.lit(most_minutes))
    rows = (pickups.withColumn("gap", F.coalesce(gap, F.lit(False)).cast("int")).withColumn("row", F.sum("gap").over(in_time))
            .groupBy(*route, "row").agg(F.sum("trips").alias("trips")))
    return rows.groupBy(*route).agg(F.sum("trips").alias("trips"), F.sum(F.floor(F.col("trips") / 2)).alias("shared_pairs"))
