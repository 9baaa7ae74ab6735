"""Profiles against brute-force computations on the stored files."""

from __future__ import annotations

import math
import os

import pyarrow.parquet as pq
import pytest

from metered.operators import profiling
from metered.plans import profile_jobs
from metered.plans.inputs import MonthSource

TABLES = ("trip_records", "late_trip_records", "zone_lookup")


def _arrow(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet"))


def test_nulls_match_a_row_by_row_count(spark, odd):
    got = {(r["table_name"], r["column_name"]): r["missing"]
           for r in profile_jobs.profile_nulls(spark, odd).collect()}
    for name in TABLES:
        table = _arrow(odd, name).to_pylist()
        for column in _arrow(odd, name).column_names:
            expected = sum(1 for row in table if row[column] is None
                           or (isinstance(row[column], float) and math.isnan(row[column])))
            assert got[(name, column)] == expected, (name, column)


def test_schema_and_shape_match_the_files(spark, odd):
    schema = profile_jobs.profile_schema(spark, odd).collect()
    shape = {r["table_name"]: r for r in profile_jobs.profile_shape(spark, odd).collect()}
    for name in TABLES:
        arrow = _arrow(odd, name)
        rows = sorted((r for r in schema if r["table_name"] == name), key=lambda r: r["position"])
        assert [r["column_name"] for r in rows] == arrow.column_names
        assert shape[name]["rows"] == arrow.num_rows and shape[name]["columns"] == arrow.num_columns
    types = {(r["table_name"], r["column_name"]): r["data_type"] for r in schema}
    assert types[("trip_records", "pulocationid")] == "int"
    assert types[("late_trip_records", "pulocationid")] == "bigint"
    assert types[("trip_records", "tpep_pickup_datetime")] == "timestamp_ntz"


def test_schema_check_reports_casts_and_fails_on_missing(spark, sf0001):
    month = MonthSource(spark, sf0001)
    rows = {(r["table_name"], r["column_name"]): r for r in
            profile_jobs.validate_raw_schema(spark, sf0001).collect()}
    assert rows[("late_trip_records", "pulocationid")]["status"] == "cast"
    assert rows[("late_trip_records", "passenger_count")]["physical_type"] == "bigint"
    assert rows[("trip_records", "fare_amount")]["status"] == "ok"
    broken = {"trip_records": spark.read.parquet(month.trip_paths()[0]).drop("fare_amount")}
    with pytest.raises(ValueError, match="fare_amount"):
        profiling.validate_raw_schema(spark, broken)
    report = profiling.validate_raw_schema(spark, broken, fail_on_missing=False).collect()
    assert [r["status"] for r in report if r["column_name"] == "fare_amount"] == ["missing"]


def test_distinct_boroughs_keep_labels(spark, sf0001):
    got = sorted(r["Borough"] for r in profile_jobs.distinct_boroughs(spark, sf0001).collect())
    expected = sorted(set(_arrow(sf0001, "zone_lookup").column("borough").to_pylist()))
    assert got == expected and "N/A" in got and "Unknown" in got
