"""Cleaning raw trips: value, presence and plausibility filters, derived
measures, and the counts that show what cleaning removed.

Every function here is a narrow transformation (no shuffle) or a single
global aggregate whose partial results are combined per task, so cost
grows linearly with the month and skewed zones or hours do not matter.
Filters are written as plain conjunctions so Catalyst splits them and
pushes each comparison into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metered.functions.measures import hour_of_day, speed_mph, trip_duration_mins
from metered.functions.rules import (
    DEFAULT_BOUNDS,
    PLAUSIBILITY,
    PRESENCE,
    REQUIRED_PRESENT,
    VALUE,
    CleaningBounds,
    all_of,
    passes_all,
)

DERIVED_COLUMNS = ("trip_duration_mins", "speed_mph", "hour_of_day")


def filter_value_ranges(df: DataFrame, bounds: CleaningBounds = DEFAULT_BOUNDS) -> DataFrame:
    """Keep rows within the fare, distance, passenger, tip and total bounds."""
    return df.where(all_of([r.condition() for r in bounds.stage(VALUE)]))


def filter_required(df: DataFrame, columns=REQUIRED_PRESENT) -> DataFrame:
    """Keep rows whose listed columns (both timestamps and both ids) are set."""
    return df.where(all_of([F.col(c).isNotNull() for c in columns]))


def derive_trip_features(df: DataFrame) -> DataFrame:
    """Append trip_duration_mins, speed_mph and hour_of_day; filter nothing.

    Speed is computed from the rounded duration, as published figures are.
    """
    with_duration = df.withColumn("trip_duration_mins", trip_duration_mins())
    return with_duration.select(
        *[F.col(f"`{c}`") for c in df.columns],
        F.col("trip_duration_mins"),
        speed_mph().alias("speed_mph"),
        hour_of_day().alias("hour_of_day"),
    )


def with_timestamps(df: DataFrame) -> DataFrame:
    """Rows whose pickup and dropoff are both known (a duration exists)."""
    return df.where(F.col("tpep_pickup_datetime").isNotNull()
                    & F.col("tpep_dropoff_datetime").isNotNull())


def filter_plausible(df: DataFrame, bounds: CleaningBounds = DEFAULT_BOUNDS) -> DataFrame:
    """Keep rows whose rounded duration and speed are physically plausible."""
    return df.where(all_of([r.condition() for r in bounds.stage(PLAUSIBILITY)]))


def clean_trips(raw: DataFrame, bounds: CleaningBounds = DEFAULT_BOUNDS) -> DataFrame:
    """The whole cleaning transform: value and presence rules, derived
    measures, then plausibility. Duplicates are kept; text is untouched."""
    checked = filter_required(filter_value_ranges(raw, bounds))
    return filter_plausible(derive_trip_features(checked), bounds)


def _early_and_clean(bounds: CleaningBounds) -> tuple[Column, Column]:
    early = passes_all(bounds.stage(VALUE, PRESENCE))
    clean = early & passes_all(bounds.stage(PLAUSIBILITY))
    return early, clean


def cleaning_funnel(raw: DataFrame, bounds: CleaningBounds = DEFAULT_BOUNDS) -> DataFrame:
    """One row: raw_rows, after_value_rules, clean_rows, removed_rows.

    A single pass: every rule becomes a ``count_if`` of one global
    aggregate, instead of one count action per stage.
    """
    early, clean = _early_and_clean(bounds)
    counts = derive_trip_features(raw).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(early).alias("after_value_rules"),
        F.count_if(clean).alias("clean_rows"),
    )
    return counts.withColumn("removed_rows", F.col("raw_rows") - F.col("clean_rows"))


def rule_violation_counts(raw: DataFrame, bounds: CleaningBounds = DEFAULT_BOUNDS) -> DataFrame:
    """Rows failing each rule, in rule order (ord, rule, failed).

    A row failing several value rules counts under each; the two
    plausibility rules count only among rows that pass the first six.
    """
    rules = bounds.rules()
    early = passes_all(bounds.stage(VALUE, PRESENCE))
    counters = []
    for ord_, rule in enumerate(rules, start=1):
        failing = rule.fails() if rule.stage != PLAUSIBILITY else (early & rule.fails())
        counters.append(F.count_if(failing).alias(f"r{ord_}"))
    one_row = derive_trip_features(raw).agg(*counters)
    rows = F.array(*[
        F.struct(F.lit(i).cast("int").alias("ord"), F.lit(r.name).alias("rule"),
                 F.col(f"r{i}").alias("failed"))
        for i, r in enumerate(rules, start=1)
    ])
    return one_row.select(F.inline(rows))


def pickup_month_profile(raw: DataFrame, bounds: CleaningBounds = DEFAULT_BOUNDS) -> DataFrame:
    """Raw and clean row counts per pickup calendar month ('yyyy-MM').

    Exposes stragglers from earlier months and faulty clock years in a
    month's files. One aggregation keyed by month, combined map-side.
    """
    _, clean = _early_and_clean(bounds)
    month = F.date_format(F.col("tpep_pickup_datetime"), "yyyy-MM").alias("month")
    return (derive_trip_features(raw)
            .groupBy(month)
            .agg(F.count(F.lit(1)).alias("raw_rows"), F.count_if(clean).alias("clean_rows"))
            .orderBy(F.col("month").asc_nulls_last()))


def row_digest(columns: Sequence[str]) -> list[Column]:
    """Two 64-bit hashes, equal for rows that are equal in ``columns``.

    Nulls equal nulls, NaN equals NaN and -0.0 equals 0.0, as in a grouping.
    """
    # Hashes pass over nulls, so the digest also covers which columns are null.
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    return [F.xxhash64(F.lit(seed), nulls, *columns).alias(f"_digest{seed}") for seed in (1, 2)]


def rejected_trips(raw: DataFrame, bounds: CleaningBounds = DEFAULT_BOUNDS) -> DataFrame:
    """The raw rows that cleaning drops, with the names of the rules each fails, in rule order.

    The two plausibility rules are judged only on rows that pass the others.
    """
    early = passes_all(bounds.stage(VALUE, PRESENCE))
    failed = F.array_compact(F.array(*[
        F.when((early & rule.fails()) if rule.stage == PLAUSIBILITY else rule.fails(), rule.name) for rule in bounds.rules()]))
    return (derive_trip_features(raw).select(*[F.col(f"`{c}`") for c in raw.columns], failed.alias("failed_rules"))
            .where(F.size("failed_rules") > 0))


def resent_trip_rows(main: DataFrame, deliveries: dict[str, DataFrame]) -> DataFrame:
    """delivery, rows, resent_rows: rows of each later delivery that exactly
    repeat a row of the month's main file.

    Rows are compared on the main file's columns (both sides conformed to
    the declared types); nulls match nulls and NaN matches NaN, as in a
    grouping. Instead of a join, all files are stacked and grouped once by a
    128-bit digest of the row, so a shuffled row is a few numbers however many
    columns it has: identical rows collapse map-side (a row copied a billion
    times is one group per task), each group records whether the main file
    holds it and how often each delivery does, and one global aggregate
    adds those counts up.
    """
    columns = main.columns
    names = list(deliveries)
    for name, df in deliveries.items():
        missing = [c for c in columns if c not in df.columns]
        if missing:
            raise ValueError(f"delivery {name} lacks columns {missing}")
    source = "_delivery"
    stacked = main.select(*columns, F.lit(None).cast("int").alias(source))
    for i, name in enumerate(names):
        stacked = stacked.unionByName(deliveries[name].select(*columns, F.lit(i).alias(source)))
    per_row = stacked.groupBy(*row_digest(columns)).agg(
        F.max(F.col(source).isNull()).alias("in_main"),
        *[F.count_if(F.col(source) == i).alias(f"n{i}") for i in range(len(names))])
    totals = per_row.agg(
        *[F.sum(f"n{i}").alias(f"rows{i}") for i in range(len(names))],
        *[F.sum(F.when(F.col("in_main"), F.col(f"n{i}")).otherwise(0)).alias(f"resent{i}")
          for i in range(len(names))])
    rows = F.array(*[
        F.struct(F.lit(name).alias("delivery"), F.coalesce(F.col(f"rows{i}"), F.lit(0)).alias("rows"),
                 F.coalesce(F.col(f"resent{i}"), F.lit(0)).alias("resent_rows"))
        for i, name in enumerate(names)])
    return totals.select(F.inline(rows))
