"""Joining trips to the zone dimension.

A lookup is broadcast only after its size has been checked: counting at
most ``max_rows + 1`` of its rows proves the bound. A lookup over the bound
is left to the planner, which shuffles both sides on the key (sort-merge
join, with adaptive execution splitting a skewed key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension broadcast without a shuffle; the zone lookup has a few
# hundred rows.
MAX_BROADCAST_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast when ``df`` provably holds at most ``max_rows`` rows."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def with_pickup_zone(trips: DataFrame, zones: DataFrame,
                     max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Inner join of trips to their pickup zone; unmatched trips drop out.

    Adds locationid, borough, zone and service_zone. Zone ids are unique in
    the lookup, so no trip is repeated.
    """
    lookup = broadcast_if_small(zones.select("locationid", "borough", "zone", "service_zone"),
                                max_broadcast_rows)
    return trips.join(lookup, trips["pulocationid"] == lookup["locationid"], "inner")
