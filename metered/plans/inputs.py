"""Locating one month's input tables and the folders jobs write to.

A month's input folder holds the month's main trip file, any later
deliveries for the same month, and the zone lookup, each as Parquet.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from dataclasses import dataclass, field
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession

from metered.functions.rules import DEFAULT_BOUNDS, CleaningBounds
from metered.operators.cleaning import clean_trips
from metered.sources.raw_trips import read_raw_trips
from metered.sources.warehouse import path_exists
from metered.sources.zones import read_zone_lookup

# File names of a month's deliveries: the main trip file first, later
# deliveries after it, and the zone dimension.
TRIP_FILES = ("trip_records", "late_trip_records")
ZONE_FILE = "zone_lookup"

# The service month that jobs write to unless told otherwise.
YEAR, MONTH = 2025, 3


def table_path(spark: SparkSession, folder: str, name: str) -> str:
    """Path of table ``name`` in ``folder``: ``name.parquet`` if it exists,
    else ``name`` (a file or a folder of Parquet files)."""
    base = folder.rstrip("/")
    candidate = f"{base}/{name}.parquet"
    return candidate if path_exists(spark, candidate) else f"{base}/{name}"


@dataclass
class MonthSource:
    """The raw deliveries and zone lookup of one month, in one folder."""

    spark: SparkSession
    folder: str
    trip_files: Sequence[str] = TRIP_FILES
    zone_file: str = ZONE_FILE
    bounds: CleaningBounds = field(default=DEFAULT_BOUNDS)

    def trip_paths(self) -> list[str]:
        return [table_path(self.spark, self.folder, name) for name in self.trip_files]

    def zone_path(self) -> str:
        return table_path(self.spark, self.folder, self.zone_file)

    def raw(self) -> DataFrame:
        """R: every delivery, conformed to the declared types and stacked."""
        return read_raw_trips(self.spark, self.trip_paths())

    def clean(self) -> DataFrame:
        """C: the cleaned month with its derived measures."""
        return clean_trips(self.raw(), self.bounds)

    def zones(self) -> DataFrame:
        return read_zone_lookup(self.spark, self.zone_path())


def warehouse_dir(spark: SparkSession) -> str:
    """The session's warehouse folder (a shared file system on a cluster)."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def folder_key(source_folder: str) -> str:
    """A short stable key naming an input folder."""
    name = source_folder if "://" in source_folder else os.path.abspath(source_folder)
    return hashlib.sha1(name.rstrip("/").encode()).hexdigest()[:12]


def run_root(spark: SparkSession, source_folder: str, job: str) -> str:
    """A new warehouse folder for one run of a job over one input folder.

    No run overwrites the output of another, so earlier results stay readable.
    """
    return f"{warehouse_dir(spark)}/metered/{folder_key(source_folder)}/{job}/{uuid.uuid4().hex[:12]}"
