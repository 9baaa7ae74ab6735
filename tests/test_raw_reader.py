"""Reading deliveries with different layouts into one declared frame."""

from __future__ import annotations

import pytest

from metered.sources.raw_trips import conform_raw, read_raw_trips
from tests.conftest import trip, trips_df


def test_layouts_are_conformed_and_stacked(spark, scratch_dir):
    main = trips_df(spark, [trip()])
    late = spark.createDataFrame(
        [(2, 7, 8, 3, 1.5, 20.0, 21.0, 0.75)],
        "VendorID bigint, PULocationID bigint, DOLocationID bigint, passenger_count bigint, "
        "trip_distance double, fare_amount double, total_amount double, cbd_congestion_fee double")
    from pyspark.sql import functions as F
    late = late.select("*", F.lit(None).cast("timestamp_ntz").alias("tpep_pickup_datetime"),
                       F.lit(None).cast("timestamp_ntz").alias("tpep_dropoff_datetime"),
                       F.lit(0.0).alias("tip_amount"))
    main.write.parquet(f"{scratch_dir}/main")
    late.write.parquet(f"{scratch_dir}/late")
    r = read_raw_trips(spark, [f"{scratch_dir}/main", f"{scratch_dir}/late"])
    types = dict(r.dtypes)
    assert r.columns[:19] == main.columns and r.columns[-1] == "cbd_congestion_fee"
    assert types["vendorid"] == "bigint" and types["pulocationid"] == "int"
    assert types["passenger_count"] == "double" and types["ratecodeid"] == "double"
    rows = sorted(r.collect(), key=lambda x: x["vendorid"])
    assert rows[0]["cbd_congestion_fee"] is None and rows[1]["cbd_congestion_fee"] == 0.75
    assert rows[1]["pulocationid"] == 7 and rows[1]["passenger_count"] == 3.0
    assert rows[1]["store_and_fwd_flag"] is None


def test_missing_required_column_fails(spark):
    df = trips_df(spark, [trip()]).drop("fare_amount")
    with pytest.raises(ValueError, match="fare_amount"):
        conform_raw(df)


def test_id_too_wide_for_int_becomes_null_and_is_cleaned_away(spark):
    from pyspark.sql import functions as F

    from metered.operators.cleaning import clean_trips
    df = trips_df(spark, [trip()]).withColumn("pulocationid", F.lit(2**40))
    r = conform_raw(df)
    assert r.first()["pulocationid"] is None
    assert clean_trips(r).count() == 0


def test_odd_rows_read_in_full(spark, odd):
    from metered.plans.inputs import MonthSource
    import pyarrow.parquet as pq
    import os
    month = MonthSource(spark, odd)
    expected = sum(pq.ParquetFile(os.path.join(odd, f"{t}.parquet")).metadata.num_rows
                   for t in ("trip_records", "late_trip_records"))
    assert month.raw().count() == expected
