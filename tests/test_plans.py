"""Physical plan properties the jobs rely on at scale."""

from __future__ import annotations

from metered.operators import joins, reports
from metered.plans.inputs import MonthSource


def plan_of(df) -> str:
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)


def test_value_rules_reach_the_parquet_scan(spark, sf0001):
    plan = plan_of(MonthSource(spark, sf0001).clean())
    assert "PushedFilters: [IsNotNull(fare_amount)" in plan
    assert "LessThan(fare_amount,500.0)" in plan and "GreaterThan(total_amount,0.0)" in plan


def test_hourly_report_reads_only_needed_columns(spark, sf0001):
    plan = plan_of(reports.trips_by_hour(MonthSource(spark, sf0001).clean()))
    for unused in ("vendorid", "store_and_fwd_flag", "extra", "airport_fee", "payment_type"):
        assert unused not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_zone_join_is_a_broadcast_after_a_size_check(spark, sf0001):
    month = MonthSource(spark, sf0001)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        # Within the checked bound the lookup is broadcast even with
        # automatic broadcasting off; over it, both sides are shuffled.
        plan = plan_of(joins.with_pickup_zone(month.clean(), month.zones()))
        assert "BroadcastHashJoin" in plan
        over_limit = joins.with_pickup_zone(month.clean(), month.zones(), max_broadcast_rows=10)
        assert "BroadcastHashJoin" not in plan_of(over_limit)
        assert over_limit.count() == joins.with_pickup_zone(month.clean(), month.zones()).count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_reports_aggregate_before_joining_zones(spark, sf0001):
    month = MonthSource(spark, sf0001)
    plan = plan_of(reports.top_pickup_zones(month.clean(), month.zones()))
    # Below the zone join, no scan of trips stands without an aggregate above it.
    depth = lambda line: len(line) - len(line.lstrip(" :+-*()0123456789"))
    lines = plan.split("\n")
    join = next(i for i, line in enumerate(lines) if "Join" in line)
    scan = next(i for i, line in enumerate(lines) if "Scan parquet" in line and "fare_amount" in line)
    assert any("HashAggregate" in line and depth(line) > depth(lines[join]) for line in lines[join:scan])
    assert "TakeOrderedAndProject" in plan
