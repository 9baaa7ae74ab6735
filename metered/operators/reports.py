"""Demand and fare reports by pickup hour, zone and borough.

Every report starts from one compact aggregate of the clean trips keyed by
(hour_of_day, pulocationid): trip count and exact integer sums of fare,
distance and duration. That aggregate is combined map-side, so the shuffle
carries at most 24 x zones rows per task no matter how many trips there are
or how skewed the airport zone is. Zone names are joined to the aggregate,
not to the trips, and every later step works on a few thousand rows.
Averages are exact means rounded half up to cents, identical however the
rows were partitioned.

Each report accepts either clean trips or their :func:`trip_totals`; jobs
that publish several reports compute (and persist) the totals once so the
trips are read a single time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metered.functions.measures import exact_sum, rounded_mean, rounded_ratio
from metered.operators.joins import broadcast_if_small
from metered.sources.checkpoints import materialize

PREVIEW_ORDER = ("tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance", "fare_amount")
PREVIEW_COLUMNS = ("tpep_pickup_datetime", "trip_distance", "fare_amount",
                   "trip_duration_mins", "hour_of_day", "speed_mph")


TOTALS_COLUMNS = ("hour_of_day", "pulocationid", "trips", "fare_sum", "distance_sum", "duration_sum")


def trip_totals(trips: DataFrame) -> DataFrame:
    """Per (hour_of_day, pulocationid): trips and exact sums of the measures.

    Returns ``trips`` unchanged when it already is such a table.
    """
    if tuple(trips.columns) == TOTALS_COLUMNS:
        return trips
    return trips.groupBy("hour_of_day", "pulocationid").agg(
        F.count(F.lit(1)).alias("trips"),
        exact_sum("fare_amount").alias("fare_sum"),
        exact_sum("trip_distance").alias("distance_sum"),
        exact_sum("trip_duration_mins").alias("duration_sum"),
    )


def shared_totals(trips: DataFrame) -> DataFrame:
    """:func:`trip_totals` computed once and checkpointed, for results that
    read the totals in several branches (each branch prunes different
    columns, so Spark would otherwise scan the trips once per branch)."""
    if tuple(trips.columns) == TOTALS_COLUMNS:
        return trips
    return materialize(trip_totals(trips))


def _totals_by(trips: DataFrame, *keys: str) -> DataFrame:
    """Trips and exact sums per ``keys``, from clean trips or their totals.

    From clean trips the aggregate is taken directly on ``keys`` (one
    shuffle); from totals the partial sums are added up. Integer sums make
    both routes give identical results.
    """
    if "fare_sum" not in trips.columns:
        return trips.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("trips"),
            exact_sum("fare_amount").alias("fare_sum"),
            exact_sum("trip_distance").alias("distance_sum"),
            exact_sum("trip_duration_mins").alias("duration_sum"),
        )
    return trips.groupBy(*keys).agg(
        F.sum("trips").alias("trips"),
        F.sum("fare_sum").alias("fare_sum"),
        F.sum("distance_sum").alias("distance_sum"),
        F.sum("duration_sum").alias("duration_sum"),
    )


def zone_totals(trips: DataFrame, zones: DataFrame, keep_unmatched: bool = False) -> DataFrame:
    """Totals per pickup id joined to the lookup's zone, borough and service zone.

    With ``keep_unmatched`` ids without a lookup row stay, with null names.
    """
    per_id = _totals_by(trips, "pulocationid")
    lookup = broadcast_if_small(zones.select("locationid", "zone", "borough", "service_zone"))
    how = "left" if keep_unmatched else "inner"
    return per_id.join(lookup, per_id["pulocationid"] == lookup["locationid"], how)


def _name_groups(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Totals per (zone, borough) text pair; ids sharing both names merge."""
    return _totals_by(zone_totals(trips, zones), "zone", "borough")


def _borough_groups(trips: DataFrame, zones: DataFrame) -> DataFrame:
    return _totals_by(zone_totals(trips, zones), "borough")


def trips_by_hour(trips: DataFrame) -> DataFrame:
    """hour_of_day, trip_count, avg_fare, avg_distance, avg_duration by hour.

    Hours without trips are absent. No zone join, so every clean trip counts.
    """
    hourly = _totals_by(trips, "hour_of_day")
    return sort_report(hourly.select(
        "hour_of_day",
        F.col("trips").alias("trip_count"),
        rounded_mean("fare_sum", "trips").alias("avg_fare"),
        rounded_mean("distance_sum", "trips").alias("avg_distance"),
        rounded_mean("duration_sum", "trips").alias("avg_duration"),
    ), "hour_of_day")


def top_pickup_zones(trips: DataFrame, zones: DataFrame, k: int = 50) -> DataFrame:
    """The k busiest (Zone, Borough) pairs with pickup_count and avg_fare.

    Ties, also at the cut, go by Zone then Borough in code-point order.
    """
    groups = _name_groups(trips, zones).select(
        F.col("zone").alias("Zone"),
        F.col("borough").alias("Borough"),
        F.col("trips").alias("pickup_count"),
        rounded_mean("fare_sum", "trips").alias("avg_fare"),
    )
    return top_k(groups, "pickup_count", k, tie_break=("Zone", "Borough"))


def borough_summary(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Borough, trip_count, avg_fare, avg_distance; busiest first."""
    return sort_report(_borough_groups(trips, zones).select(
        F.col("borough").alias("Borough"),
        F.col("trips").alias("trip_count"),
        rounded_mean("fare_sum", "trips").alias("avg_fare"),
        rounded_mean("distance_sum", "trips").alias("avg_distance"),
    ), "trip_count", descending=True, tie_break=("Borough",))


def pickup_hotspots(trips: DataFrame, zones: DataFrame, k: int = 10) -> DataFrame:
    """Zone, Borough, count of the k busiest pickup zones."""
    return (_name_groups(trips, zones)
            .select(F.col("zone").alias("Zone"), F.col("borough").alias("Borough"),
                    F.col("trips").alias("count"))
            .orderBy(F.desc("count"), "Zone", "Borough").limit(k))


def trips_per_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Borough, count of clean trips joined to a zone; largest first."""
    return (_borough_groups(trips, zones)
            .select(F.col("borough").alias("Borough"), F.col("trips").alias("count"))
            .orderBy(F.desc("count"), "Borough"))


def borough_share(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Borough, trips, share_pct of all clean trips (one decimal).

    The denominator includes trips whose pickup id has no zone, so shares
    may sum below 100. Computed on the per-borough totals (a handful of
    rows), with unmatched trips kept as a null borough until the end.
    """
    per_borough = _totals_by(zone_totals(trips, zones, keep_unmatched=True), "borough")
    everything = Window.partitionBy()
    share = F.round(F.col("trips").cast("decimal(20,0)") * 100
                    / F.sum("trips").over(everything).cast("decimal(20,0)"), 1)
    return (per_borough
            .select("borough", "trips", share.cast("double").alias("share_pct"))
            .where(F.col("borough").isNotNull())
            .select(F.col("borough").alias("Borough"), "trips", "share_pct")
            .orderBy(F.desc("trips"), "Borough"))


def zone_analysis(trips: DataFrame, zones: DataFrame, k: int = 10) -> DataFrame:
    """Two rankings in one table: 'top_zones' (k busiest pickup zones) and
    'boroughs' (all boroughs), as report, rank, Zone, Borough, count."""
    trips = shared_totals(trips)
    top = pickup_hotspots(trips, zones, k)
    top_ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("count"), "Zone", "Borough")))
    boroughs = trips_per_borough(trips, zones).withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("count"), "Borough")))
    cols = ["report", "rank", "Zone", "Borough", "count"]
    return (top_ranked.withColumn("report", F.lit("top_zones")).select(*cols)
            .unionByName(boroughs.withColumn("report", F.lit("boroughs"))
                         .withColumn("Zone", F.lit(None).cast("string")).select(*cols))
            .withColumn("rank", F.col("rank").cast("int")))


def headline_metrics(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Top pickup zone, busiest hour and the hour with the highest average fare.

    Rows: metric, Zone, Borough, hour_of_day, value. Hour ties go to the
    smaller hour.
    """
    trips = shared_totals(trips)
    hourly = trips_by_hour(trips)
    top_zone = top_pickup_zones(trips, zones, k=1).select(
        F.lit("top_pickup_zone").alias("metric"), "Zone", "Borough",
        F.lit(None).cast("int").alias("hour_of_day"),
        F.col("pickup_count").cast("double").alias("value"))

    def best_hour(metric: str, by: str) -> DataFrame:
        return hourly.orderBy(F.desc(by), "hour_of_day").limit(1).select(
            F.lit(metric).alias("metric"), F.lit(None).cast("string").alias("Zone"),
            F.lit(None).cast("string").alias("Borough"), "hour_of_day",
            F.col(by).cast("double").alias("value"))

    return (top_zone.unionByName(best_hour("busiest_hour", "trip_count"))
            .unionByName(best_hour("highest_avg_fare_hour", "avg_fare")))


def dashboard_series(trips: DataFrame, zones: DataFrame, k: int = 50) -> DataFrame:
    """The four dashboard charts as one long table: chart, ord, label, value.

    Charts: trips_by_hour, avg_fare_by_hour, top_pickup_zones and
    trips_by_borough; ord follows the order of the source report.
    """
    trips = shared_totals(trips)
    hourly = trips_by_hour(trips).withColumn(
        "ord", F.row_number().over(Window.orderBy("hour_of_day")))
    top = top_pickup_zones(trips, zones, k).withColumn(
        "ord", F.row_number().over(Window.orderBy(F.desc("pickup_count"), "Zone", "Borough")))
    boroughs = borough_summary(trips, zones).withColumn(
        "ord", F.row_number().over(Window.orderBy(F.desc("trip_count"), "Borough")))

    def series(df: DataFrame, chart: str, label, value: str) -> DataFrame:
        return df.select(F.lit(chart).alias("chart"), F.col("ord").cast("int").alias("ord"),
                         label.alias("label"), F.col(value).cast("double").alias("value"))

    hour_label = F.col("hour_of_day").cast("string")
    return (series(hourly, "trips_by_hour", hour_label, "trip_count")
            .unionByName(series(hourly, "avg_fare_by_hour", hour_label, "avg_fare"))
            .unionByName(series(top, "top_pickup_zones",
                                F.concat(F.col("Zone"), F.lit(" ("), F.col("Borough"), F.lit(")")),
                                "pickup_count"))
            .unionByName(series(boroughs, "trips_by_borough", F.col("Borough"), "trip_count")))


def dropoff_zone_summary(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Zone, Borough, dropoff_count, avg_fare, avg_distance per drop-off
    zone text pair, busiest first (ties by Zone, then Borough).

    The drop-off counterpart of the pickup reports: trips are totalled per
    drop-off id (map-side), then the totals join the checked lookup, so
    trips whose drop-off id has no zone row drop out.
    """
    per_id = _totals_by(trips, "dolocationid")
    lookup = broadcast_if_small(zones.select("locationid", "zone", "borough"))
    joined = per_id.join(lookup, per_id["dolocationid"] == lookup["locationid"], "inner")
    return (_totals_by(joined, "zone", "borough").select(
        F.col("zone").alias("Zone"), F.col("borough").alias("Borough"),
        F.col("trips").alias("dropoff_count"),
        rounded_mean("fare_sum", "trips").alias("avg_fare"),
        rounded_mean("distance_sum", "trips").alias("avg_distance"),
    ).orderBy(F.desc("dropoff_count"), "Zone", "Borough"))


def driver_earnings(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """hour_of_day, Zone, Borough, trips, fare_per_hour, fare_per_mile, avg_speed.

    What an hour and a mile with a passenger earn, and how fast trips are, per
    pickup hour and zone: ratios of exact sums, so long trips weigh more than
    short ones. Fares are without tips, as cash tips are not recorded. Hours
    ascending, the best paid zones first.
    """
    lookup = broadcast_if_small(zones.select("locationid", "zone", "borough"))
    totals = trip_totals(trips)
    named = totals.join(lookup, totals["pulocationid"] == lookup["locationid"], "inner")
    hours = F.col("duration_sum")  # minutes; sixty times the sums above them make ratios per hour
    return (_totals_by(named, "hour_of_day", "zone", "borough").select(
        "hour_of_day", F.col("zone").alias("Zone"), F.col("borough").alias("Borough"), "trips",
        rounded_ratio(F.col("fare_sum") * 60, hours).alias("fare_per_hour"),
        rounded_ratio("fare_sum", "distance_sum").alias("fare_per_mile"),
        rounded_ratio(F.col("distance_sum") * 60, hours).alias("avg_speed"))
        .orderBy("hour_of_day", F.desc("fare_per_hour"), "Zone", "Borough"))


def trips_by_weekday_hour(trips: DataFrame) -> DataFrame:
    """weekday (1 = Monday ... 7 = Sunday), weekday_name, hour_of_day,
    trip_count and avg_fare: the weekly demand grid, at most 168 rows.

    Weekday comes from the pickup wall clock; one aggregation keyed by
    (weekday, hour), combined map-side.
    """
    weekday = (F.weekday(F.col("tpep_pickup_datetime")) + 1).alias("weekday")
    grid = trips.groupBy(weekday, "hour_of_day").agg(
        F.count(F.lit(1)).alias("trips"), exact_sum("fare_amount").alias("fare_sum"))
    names = F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), F.col("weekday"))
    return grid.select(
        F.col("weekday").cast("int").alias("weekday"), names.alias("weekday_name"), "hour_of_day",
        F.col("trips").alias("trip_count"), rounded_mean("fare_sum", "trips").alias("avg_fare"),
    ).orderBy("weekday", "hour_of_day")


# Weekday names in ISO order, Monday first.
WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def unmatched_pickup_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """pulocationid, trips for pickup ids that have no zone row."""
    per_id = _totals_by(trips, "pulocationid")
    lookup = broadcast_if_small(zones.select("locationid"))
    return (per_id.join(lookup, per_id["pulocationid"] == lookup["locationid"], "left_anti")
            .select("pulocationid", "trips")
            .orderBy(F.desc("trips"), "pulocationid"))


def select_columns(df: DataFrame, columns) -> DataFrame:
    """Project a named column set (the preview, model or prediction columns)."""
    return df.select(*columns)


def preview(df: DataFrame, n: int = 5, order_by=PREVIEW_ORDER, columns=PREVIEW_COLUMNS) -> DataFrame:
    """First n rows in a repeatable order (top-n per task, then one merge);
    with ``order_by=None`` any n rows, read from the first splits only."""
    if order_by is None:
        return select_columns(df.limit(n), columns)
    return select_columns(df.orderBy(*order_by).limit(n), columns)


def sort_report(df: DataFrame, by: str, descending: bool = False, tie_break=()) -> DataFrame:
    """Global sort of a report by one column, then tie-break columns ascending."""
    first = F.desc(by) if descending else F.asc(by)
    return df.orderBy(first, *tie_break)


def top_k(df: DataFrame, by: str, k: int, tie_break=()) -> DataFrame:
    """The k rows with the largest ``by``; ties by ``tie_break`` ascending."""
    return df.orderBy(F.desc(by), *tie_break).limit(k)
