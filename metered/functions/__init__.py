"""Column-level building blocks: derived trip measures and cleaning rules."""

from metered.functions.measures import (
    exact_sum,
    hour_of_day,
    round_half_up,
    rounded_mean,
    speed_mph,
    trip_duration_mins,
)
from metered.functions.rules import DEFAULT_BOUNDS, CleaningBounds, Rule, passes_all

__all__ = [
    "CleaningBounds",
    "DEFAULT_BOUNDS",
    "Rule",
    "exact_sum",
    "hour_of_day",
    "passes_all",
    "round_half_up",
    "rounded_mean",
    "speed_mph",
    "trip_duration_mins",
]
