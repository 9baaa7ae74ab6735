"""Column expressions for the per-trip measures derived during cleaning.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from metered.functions.columns import ColumnLike, as_column

# Report averages sum money, miles and minutes as whole millionths: integer
# sums are exact and independent of summation order, so a mean rounded to
# cents never depends on how Spark partitioned the rows. Whole units and the
# millionths left over are summed as two 64-bit integers, which stay on
# Spark's fast primitive aggregation path and hold any total of up to 9.2e18
# units over 9.2e12 rows; the total is a decimal. Values with up to six
# decimals are represented exactly.
EXACT_UNITS = 1_000_000


def round_half_up(col: ColumnLike, scale: int = 2) -> Column:
    """Round half away from zero on the value's decimal form (1.005 -> 1.01).

    Spark's ``round`` converts a double through its shortest decimal string
    before rounding, which is the rounding every derived measure and report
    average uses. ``bround`` (half to even) would differ on ties.
    """
    return F.round(as_column(col), scale)


def trip_duration_mins(pickup: ColumnLike = "tpep_pickup_datetime",
                       dropoff: ColumnLike = "tpep_dropoff_datetime") -> Column:
    """Minutes between pickup and dropoff, from whole epoch seconds, 2 places.

    ``unix_timestamp`` truncates each timestamp to whole seconds first; on
    ``timestamp_ntz`` input it reads the wall clock, so the session time zone
    (and its daylight-saving jumps) never changes a duration. Negative when
    the dropoff precedes the pickup; null when either is null.

    The value equals ``round(seconds / 60, 2)`` rounded half up, computed in
    integer arithmetic: ``seconds * 100 / 60 = seconds * 5 / 3`` has a
    fractional part of 0, 1/3 or 2/3 and is never halfway, so the nearest
    hundredth is ``floor((10 * |seconds| + 3) / 6)`` (exact, as the quotient
    is never within 1/6 of an integer), and dividing it by 100.0 yields the
    same double as rounding the decimal form. This avoids a decimal
    conversion per row in the hottest expression of the cleaning job.
    """
    seconds = F.unix_timestamp(as_column(dropoff)) - F.unix_timestamp(as_column(pickup))
    hundredths = F.floor((F.abs(seconds) * 10 + 3) / F.lit(6.0))
    return F.signum(seconds) * hundredths / F.lit(100.0)


def hour_of_day(pickup: ColumnLike = "tpep_pickup_datetime") -> Column:
    """Pickup hour 0-23 on the wall clock."""
    return F.hour(as_column(pickup))


def speed_mph(distance: ColumnLike = "trip_distance",
              duration_mins: ColumnLike = "trip_duration_mins") -> Column:
    """Average speed from the distance and the already rounded duration.

    Rounded half up to 2 places; 0 when the duration is not positive. The
    guard sits inside the expression: with ANSI mode on, a division by zero
    raises, and a filter placed earlier does not fix evaluation order.
    """
    duration = as_column(duration_mins)
    return (F.when(duration > 0, round_half_up(as_column(distance) / (duration / 60.0), 2))
            .otherwise(F.lit(0.0)))


def exact_sum(col: ColumnLike) -> Column:
    """Aggregate: order-independent sum of a finite column, in millionths."""
    millionths = F.rint(as_column(col) * float(EXACT_UNITS)).cast("long")
    whole = F.sum(F.call_function("div", millionths, F.lit(EXACT_UNITS)))
    rest = F.sum(millionths % EXACT_UNITS)
    return (whole.cast("decimal(20,0)") * F.lit(EXACT_UNITS).cast("decimal(7,0)") + rest).cast("decimal(38,0)")


def rounded_mean(total: ColumnLike, count: ColumnLike, scale: int = 2) -> Column:
    """Mean from an :func:`exact_sum` total, rounded half up to ``scale`` places.

    Null when the count is zero.
    """
    return rounded_ratio(total, as_column(count).cast("decimal(38,0)") * EXACT_UNITS, scale)


def rounded_ratio(total: ColumnLike, divisor: ColumnLike, scale: int = 2) -> Column:
    """One whole number over another, rounded half up to ``scale`` places.

    Exact: with t over d and s rounding steps per unit, the rounded ratio is
    ``floor((2|t|*s + d) / 2d)`` steps, with the sign of t. Decimal division
    rounds its quotient at six places, which can only push it up to the next
    integer, so one exact integer check corrects the floor. Null unless the
    divisor is positive.
    """
    t, d = as_column(total).cast("decimal(38,0)"), as_column(divisor).cast("decimal(38,0)")
    num, den = F.abs(t) * (2 * 10 ** scale) + d, d * 2
    floor = F.floor(num / F.when(den > 0, den))
    steps = F.when(floor * den > num, floor - 1).otherwise(floor)
    return F.when(d > 0, F.signum(t) * steps.cast("double") / float(10 ** scale))
