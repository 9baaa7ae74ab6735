"""What a trip between two zones usually costs and how long it takes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metered.operators.joins import broadcast_if_small
from metered.sources.checkpoints import materialize


def grouped_quantiles(trips: DataFrame, keys: Sequence[str], wanted: Mapping[str, Sequence[float]]) -> DataFrame:
    """``keys``, rows and, per column of ``wanted``, exact quantiles as an array, for any number of groups.

    Quantiles are interpolated between neighbours at position (rows - 1) * q.
    Equal values are counted before they are shuffled. The counts are then
    sorted as a whole and cut into ranges, and the rows of a group in earlier
    ranges are added to those before a value in its own; so a group with a
    third of all trips is spread over many tasks like any other. The columns
    must hold no null or NaN, the keys no null.
    """
    values = F.array(*[F.struct(F.lit(i).alias("measure"), F.col(c).cast("double").alias("value")) for i, c in enumerate(wanted)])
    group = [*keys, "measure"]
    counts = trips.select(*keys, F.inline(values)).groupBy(*group, "value").agg(F.count("*").alias("rows"))
    ranges = materialize(counts.repartitionByRange(*group, "value").withColumn("part", F.spark_partition_id()))

    of_group = Window.partitionBy(*group)
    earlier = F.coalesce(F.sum("rows").over(of_group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = ranges.groupBy(*group, "part").agg(F.sum("rows").alias("rows")).select(
        *group, "part", earlier.alias("earlier"), F.sum("rows").over(of_group).alias("size"))
    up_to = F.sum("rows").over(Window.partitionBy(*group, "part").orderBy("value"))
    ranked = ranges.join(parts, [*group, "part"]).withColumn("last", F.col("earlier") + up_to - 1).withColumn("first", F.col("last") - F.col("rows") + 1)

    found = []
    for i, (name, shares) in enumerate(wanted.items()):
        quantiles = []
        for share in shares:
            place = (F.col("size") - 1) * share
            low, high = (F.max(F.when((F.col("measure") == i) & F.col("first").__le__(rank) & F.col("last").__ge__(rank), F.col("value")))
                         for rank in (F.floor(place), F.ceil(place)))
            between = F.max(place - F.floor(place))
            quantiles.append(low + between * (high - low))
        found.append(F.array(*quantiles).alias(name))
    return ranked.groupBy(*keys).agg(F.max("size").alias("rows"), *found)


def route_fare_quotes(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """pickup_zone, pickup_borough, dropoff_zone, dropoff_borough, trips, fare_low, fare_mid, fare_high, duration_mid.

    Quartiles of the fare and the median duration for each pair of zones, each
    direction for itself. Ids that share both names are one zone; trips with an
    id that the lookup lacks are left out.
    """
    one_id = Window.partitionBy("zone", "borough")
    lookup = zones.select("locationid", "zone", "borough", F.min("locationid").over(one_id).alias("zone_id"))
    ids, names = lookup.select("locationid", "zone_id"), lookup.where("locationid = zone_id").select("zone_id", "zone", "borough")
    routes = trips.select("pulocationid", "dolocationid", "fare_amount", "trip_duration_mins")
    for end, column in (("pickup", "pulocationid"), ("dropoff", "dolocationid")):
        of_end = broadcast_if_small(ids.select(F.col("locationid").alias(column), F.col("zone_id").alias(end)))
        routes = routes.join(of_end, column).drop(column)
    quotes = grouped_quantiles(routes, ["pickup", "dropoff"], {"fare_amount": (0.25, 0.5, 0.75), "trip_duration_mins": (0.5,)})
    for end in ("pickup", "dropoff"):
        quotes = quotes.join(broadcast_if_small(names.select(F.col("zone_id").alias(end), F.col("zone").alias(f"{end}_zone"),
                                                             F.col("borough").alias(f"{end}_borough"))), end)
    return quotes.select("pickup_zone", "pickup_borough", "dropoff_zone", "dropoff_borough", F.col("rows").alias("trips"),
                         *[F.col("fare_amount")[i].alias(name) for i, name in enumerate(("fare_low", "fare_mid", "fare_high"))],
                         F.col("trip_duration_mins")[0].alias("duration_mid"))
