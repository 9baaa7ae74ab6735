"""Month-level cleaning and report queries.

Each function takes a session and a month's input folder (see
:class:`metered.plans.inputs.MonthSource`) and returns a lazy DataFrame;
nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from metered.operators import cleaning, demand, reports, routes, taxis
from metered.operators.joins import with_pickup_zone as join_pickup_zone
from metered.plans.inputs import MONTH, YEAR, MonthSource
from metered.sources.raw_trips import conform_raw


def filter_value_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trips within the fare, distance, passenger, tip and total bounds."""
    month = MonthSource(spark, folder)
    return cleaning.filter_value_ranges(month.raw(), month.bounds)


def filter_required(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trips with both timestamps and both location ids."""
    return cleaning.filter_required(MonthSource(spark, folder).raw())


def derive_trip_features(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trips with known timestamps, plus duration, speed and pickup hour."""
    return cleaning.derive_trip_features(cleaning.with_timestamps(MonthSource(spark, folder).raw()))


def filter_plausible(spark: SparkSession, folder: str) -> DataFrame:
    """Trips with derived measures whose duration and speed are plausible."""
    month = MonthSource(spark, folder)
    derived = cleaning.derive_trip_features(cleaning.with_timestamps(month.raw()))
    return cleaning.filter_plausible(derived, month.bounds)


def clean_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned month C, without writing it."""
    return MonthSource(spark, folder).clean()


def with_pickup_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Clean trips with their pickup zone, borough and service zone."""
    month = MonthSource(spark, folder)
    return join_pickup_zone(month.clean(), month.zones())


def preview_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The first five clean trips by pickup, dropoff, distance and fare."""
    return reports.preview(MonthSource(spark, folder).clean(), 5)


def cleaning_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Raw, after-value-rules, clean and removed row counts of the month."""
    month = MonthSource(spark, folder)
    return cleaning.cleaning_funnel(month.raw(), month.bounds)


def rule_violation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows failing each cleaning rule."""
    month = MonthSource(spark, folder)
    return cleaning.rule_violation_counts(month.raw(), month.bounds)


def pickup_month_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Raw and clean counts per pickup calendar month."""
    month = MonthSource(spark, folder)
    return cleaning.pickup_month_profile(month.raw(), month.bounds)


def unmatched_pickup_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Clean trips per pickup id that has no zone row."""
    month = MonthSource(spark, folder)
    return reports.unmatched_pickup_zones(month.clean(), month.zones())


def trips_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and average fare, distance and duration per pickup hour."""
    return reports.trips_by_hour(MonthSource(spark, folder).clean())


def top_pickup_zones(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty busiest pickup zones with their average fare."""
    month = MonthSource(spark, folder)
    return reports.top_pickup_zones(month.clean(), month.zones(), 50)


def borough_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, average fare and distance per pickup borough."""
    month = MonthSource(spark, folder)
    return reports.borough_summary(month.clean(), month.zones())


def pickup_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """The ten busiest pickup zones with their counts."""
    month = MonthSource(spark, folder)
    return reports.pickup_hotspots(month.clean(), month.zones(), 10)


def trips_per_borough(spark: SparkSession, folder: str) -> DataFrame:
    """Clean trips per pickup borough, largest first."""
    month = MonthSource(spark, folder)
    return reports.trips_per_borough(month.clean(), month.zones())


def borough_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each pickup borough's percentage of all clean trips."""
    month = MonthSource(spark, folder)
    return reports.borough_share(month.clean(), month.zones())


def zone_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten pickup zones and trips per borough as two ranked reports."""
    month = MonthSource(spark, folder)
    return reports.zone_analysis(month.clean(), month.zones(), 10)


def headline_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Top pickup zone, busiest hour and highest-average-fare hour."""
    month = MonthSource(spark, folder)
    return reports.headline_metrics(month.clean(), month.zones())


def dashboard_series(spark: SparkSession, folder: str) -> DataFrame:
    """The data of the four dashboard charts as one long table."""
    month = MonthSource(spark, folder)
    return reports.dashboard_series(month.clean(), month.zones())


def dropoff_zone_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, average fare and distance per drop-off zone, busiest first."""
    month = MonthSource(spark, folder)
    return reports.dropoff_zone_summary(month.clean(), month.zones())


def trips_by_weekday_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and average fare per weekday and pickup hour (the weekly grid)."""
    return reports.trips_by_weekday_hour(MonthSource(spark, folder).clean())


def resent_trip_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each later delivery that exactly repeat a main-file row."""
    month = MonthSource(spark, folder)
    frames = [conform_raw(spark.read.parquet(p)) for p in month.trip_paths()]
    main = frames[0]
    later = {name: df.select(*main.columns) if all(c in df.columns for c in main.columns) else df
             for name, df in zip(month.trip_files[1:], frames[1:])}
    return cleaning.resent_trip_rows(main, later)


def driver_earnings(spark: SparkSession, folder: str) -> DataFrame:
    """What an hour and a mile of driving earn per pickup hour and zone."""
    month = MonthSource(spark, folder)
    return reports.driver_earnings(month.clean(), month.zones())


def route_fare_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Usual fares and duration between each pair of zones."""
    month = MonthSource(spark, folder)
    return routes.route_fare_quotes(month.clean(), month.zones())


def hourly_demand_check(spark: SparkSession, folder: str, year: int = YEAR, month: int = MONTH) -> DataFrame:
    """Raw pickups of each clock hour of the month beside what is usual for its weekday and hour."""
    return demand.hourly_demand_check(MonthSource(spark, folder).raw(), year, month)


def forecast_zone_demand(spark: SparkSession, folder: str, start: dt.datetime = dt.datetime(YEAR, MONTH, 25)) -> DataFrame:
    """Expected pickups per zone and hour of the week from ``start``."""
    month = MonthSource(spark, folder)
    return demand.forecast_zone_demand(month.clean(), month.zones(), start)


def next_fare_wait(spark: SparkSession, folder: str) -> DataFrame:
    """How often and how soon a taxi is taken again where a trip ends."""
    month = MonthSource(spark, folder)
    return taxis.next_fare_wait(month.clean(), month.zones())


def shareable_trips(spark: SparkSession, folder: str) -> DataFrame:
    """How many pairs of trips of each route could share a taxi."""
    return taxis.shareable_trips(MonthSource(spark, folder).clean())
