"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="metered-tests-")
    builder = (SparkSession.builder.master("local[*]")
               .appName("metered-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse")))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="metered-case-")


# A valid trip used as the base of hand-built test rows: pickup
# 2023-01-15 08:00:00, 600 seconds, 2.0 miles, one passenger, fare 10,
# tip 1, total 12, zones 1 and 2. Tests change only what they check.
TRIP_SCHEMA = (
    "vendorid int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count double, trip_distance double, ratecodeid double, store_and_fwd_flag string, "
    "pulocationid int, dolocationid int, payment_type bigint, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
    "total_amount double, congestion_surcharge double, airport_fee double"
)


def trip(**changes):
    import datetime as dt
    pickup = dt.datetime(2023, 1, 15, 8, 0, 0)
    row = dict(vendorid=1, tpep_pickup_datetime=pickup,
               tpep_dropoff_datetime=pickup + dt.timedelta(seconds=600),
               passenger_count=1.0, trip_distance=2.0, ratecodeid=1.0, store_and_fwd_flag="N",
               pulocationid=1, dolocationid=2, payment_type=1, fare_amount=10.0, extra=0.0,
               mta_tax=0.5, tip_amount=1.0, tolls_amount=0.0, improvement_surcharge=0.5,
               total_amount=12.0, congestion_surcharge=0.0, airport_fee=0.0)
    if "seconds" in changes:
        row["tpep_dropoff_datetime"] = row["tpep_pickup_datetime"] + dt.timedelta(seconds=changes.pop("seconds"))
    row.update(changes)
    return row


def trips_df(spark, rows):
    names = [part.strip().split(" ")[0] for part in TRIP_SCHEMA.split(",")]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], TRIP_SCHEMA)
