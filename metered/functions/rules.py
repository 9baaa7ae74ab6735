"""The cleaning rules, as one list of named conditions.

Filters, the cleaning funnel and the per-rule violation counts all read this
list, so a threshold changes in one place. A row passes a rule only when the
condition is TRUE: a null in a compared column fails it. Spark orders NaN
above every number, so a NaN fare, distance or passenger count fails its
upper bound while a NaN tip or total passes its lower bound.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

VALUE = "value"
PRESENCE = "presence"
PLAUSIBILITY = "plausibility"

# Columns whose presence rule 6 requires.
REQUIRED_PRESENT = ("tpep_pickup_datetime", "tpep_dropoff_datetime",
                    "pulocationid", "dolocationid")


@dataclass(frozen=True)
class Rule:
    """One named cleaning rule; ``stage`` tells which filter applies it."""

    name: str
    stage: str
    condition: Callable[[], Column]

    def passes(self) -> Column:
        """TRUE when the row passes; null inputs count as failing."""
        return F.coalesce(self.condition(), F.lit(False))

    def fails(self) -> Column:
        return ~self.passes()


@dataclass(frozen=True)
class CleaningBounds:
    """Thresholds of the cleaning job; defaults are the monthly job's."""

    fare_min: float = 0.0          # exclusive
    fare_max: float = 500.0        # exclusive
    distance_min: float = 0.0      # exclusive
    distance_max: float = 100.0    # exclusive
    passengers_min: float = 0.0    # exclusive
    passengers_max: float = 6.0    # inclusive
    tip_min: float = 0.0           # inclusive
    total_min: float = 0.0         # exclusive
    duration_min: float = 0.0      # exclusive, on the rounded duration
    duration_max: float = 180.0    # exclusive
    speed_max: float = 100.0       # exclusive, on the rounded speed

    def rules(self) -> list[Rule]:
        """The eight rules in their reporting order."""
        c = F.col
        return [
            Rule("fare_range", VALUE,
                 lambda: (c("fare_amount") > self.fare_min) & (c("fare_amount") < self.fare_max)),
            Rule("distance_range", VALUE,
                 lambda: (c("trip_distance") > self.distance_min)
                 & (c("trip_distance") < self.distance_max)),
            Rule("passenger_range", VALUE,
                 lambda: (c("passenger_count") > self.passengers_min)
                 & (c("passenger_count") <= self.passengers_max)),
            Rule("tip_nonnegative", VALUE, lambda: c("tip_amount") >= self.tip_min),
            Rule("total_positive", VALUE, lambda: c("total_amount") > self.total_min),
            Rule("required_present", PRESENCE,
                 lambda: all_of([c(name).isNotNull() for name in REQUIRED_PRESENT])),
            Rule("duration_range", PLAUSIBILITY,
                 lambda: (c("trip_duration_mins") > self.duration_min)
                 & (c("trip_duration_mins") < self.duration_max)),
            Rule("speed_limit", PLAUSIBILITY, lambda: c("speed_mph") < self.speed_max),
        ]

    def stage(self, *stages: str) -> list[Rule]:
        return [r for r in self.rules() if r.stage in stages]


DEFAULT_BOUNDS = CleaningBounds()


def all_of(conditions: Sequence[Column]) -> Column:
    """Conjunction of conditions (TRUE for an empty list)."""
    if not conditions:
        return F.lit(True)
    return reduce(lambda a, b: a & b, conditions)


def passes_all(rules: Sequence[Rule]) -> Column:
    """TRUE when a row passes every rule; never null."""
    return F.coalesce(all_of([r.condition() for r in rules]), F.lit(False))
