"""Invariants that tie the reports and the cleaning job together."""

from __future__ import annotations

from pyspark.sql import functions as F

from metered.operators import cleaning, reports
from metered.operators.joins import with_pickup_zone
from metered.plans.inputs import MonthSource


def _sum(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_report_counts_add_up(spark, odd):
    month = MonthSource(spark, odd)
    clean, zones = month.clean(), month.zones()
    n_clean = clean.count()
    n_joined = with_pickup_zone(clean, zones).count()
    assert _sum(reports.trips_by_hour(clean), "trip_count") == n_clean
    assert _sum(reports.borough_summary(clean, zones), "trip_count") == n_joined
    assert _sum(reports.trips_per_borough(clean, zones), "count") == n_joined
    assert _sum(reports.unmatched_pickup_zones(clean, zones), "trips") + n_joined == n_clean
    assert _sum(reports.top_pickup_zones(clean, zones, k=100_000), "pickup_count") == n_joined
    assert _sum(reports.trips_by_weekday_hour(clean), "trip_count") == n_clean
    shares = reports.borough_share(clean, zones)
    assert _sum(shares, "trips") == n_joined
    assert _sum(shares, "share_pct") <= 100.0 + 0.05 * shares.count()


def test_cleaning_is_idempotent(spark, odd):
    month = MonthSource(spark, odd)
    clean = month.clean()
    again = cleaning.clean_trips(clean.drop(*cleaning.DERIVED_COLUMNS))
    assert again.columns == clean.columns
    assert again.exceptAll(clean).count() == 0 and clean.exceptAll(again).count() == 0


def test_month_profile_adds_up(spark, odd):
    month = MonthSource(spark, odd)
    profile = cleaning.pickup_month_profile(month.raw())
    assert _sum(profile, "raw_rows") == month.raw().count()
    assert _sum(profile, "clean_rows") == month.clean().count()
    funnel = cleaning.cleaning_funnel(month.raw()).first()
    violations = {r["rule"]: r["failed"] for r in cleaning.rule_violation_counts(month.raw()).collect()}
    assert funnel["after_value_rules"] - funnel["clean_rows"] <= (
        violations["duration_range"] + violations["speed_limit"])
