"""Stored trips that know which delivery they came from.

The files of a delivery carry its name, so storing it again replaces its own
rows and no others. Compacting a month mixes the rows of its deliveries; from
then on they belong to the month, and storing one of them again changes nothing.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metered.sources import moves
from metered.sources.raw_trips import TRIP_COLUMN_ORDER
from metered.sources.warehouse import PARTITION_COLUMN, _file_system, one_partition_per_file, path_exists

COMPACTED = "_compacted"
FILE_NAME = r"^(delivery-[^.]+)\."


def delivery_key(delivery: str) -> str:
    """What the names of a delivery's files start with, before a dot."""
    return f"delivery-{re.sub('[^A-Za-z0-9_]+', '-', delivery)[:60]}-{hashlib.sha1(delivery.encode()).hexdigest()[:8]}"


def of_delivery(delivery: str) -> Column:
    """Whether a row read from a stored folder came from ``delivery``."""
    return F.startswith(F.col("_metadata.file_name"), F.lit(f"{delivery_key(delivery)}."))


def store_delivery(spark: SparkSession, rows: DataFrame, folder: str, delivery: str, partition_by: Sequence[str] = (PARTITION_COLUMN,),
                   months: str = "", target: Callable[[str], str] = str) -> bool:
    """Make ``rows`` what ``folder`` holds of ``delivery``; whether it could.

    Rows are written in ``partition_by`` folders, whose paths ``target`` maps
    to those in ``folder``. ``months`` is a pattern for the month folders below
    ``folder``, which is itself one by default. A stop at any moment leaves the
    earlier rows or a change that :func:`metered.sources.moves.finish_moves`
    completes. Returns False, and changes nothing, where the delivery is
    already part of a compacted month.
    """
    key = delivery_key(delivery)
    moves.finish_moves(spark, folder)
    if moves.matching(spark, folder, f"{months}{COMPACTED}/{key}"):
        return False
    staged = f"{moves.STAGED}/{moves.new_name()}"
    rows.hint("rebalance", *partition_by).write.partitionBy(*partition_by).parquet(f"{folder}/{staged}")
    written = moves.matching(spark, folder, f"{staged}/{'*/' * len(partition_by)}*.parquet")
    places = [target(path[len(staged) + 1:]).rpartition("/") for path in written]
    moves.replace(spark, folder, moves.matching(spark, folder, f"{months}{PARTITION_COLUMN}=*/{key}.*"),
                  [(path, f"{place}/{key}.{name}") for path, (place, _, name) in zip(written, places)])
    return True


def _in_order(trips: DataFrame, *last: str) -> DataFrame:
    """Columns in the order of a cleaned month, then ``last``."""
    known = [c for c in TRIP_COLUMN_ORDER if c in trips.columns]
    derived = ["trip_duration_mins", "speed_mph", PARTITION_COLUMN, *last]
    return trips.select(*known, *[c for c in trips.columns if c not in (*known, *derived)], *derived)


def read_stored_trips(spark: SparkSession, path: str) -> DataFrame:
    """A stored month whose files may differ in columns."""
    return _in_order(spark.read.option("mergeSchema", True).parquet(path))


def read_filed_trips(spark: SparkSession, folder: str, delivery: str) -> DataFrame:
    """What ``delivery`` has stored in the month folders ``<yyyy>/<mm>`` below ``folder``, with pickup_year and pickup_month.

    Fails where that is nothing.
    """
    files = (spark.read.option("mergeSchema", True).option("recursiveFileLookup", True)
             .option("pathGlobFilter", f"{delivery_key(delivery)}.*").parquet(folder))
    place = rf"/(\d{{4}})/(\d\d)/{PARTITION_COLUMN}=(\d+)/"
    parts = {name: F.regexp_extract("_metadata.file_path", place, i).cast("int")
             for i, name in enumerate(("pickup_year", "pickup_month", PARTITION_COLUMN), start=1)}
    return _in_order(files.withColumns(parts), "pickup_year", "pickup_month")


def compact_month(spark: SparkSession, path: str, target_bytes: int = 128 << 20) -> DataFrame:
    """Merge the files of each pickup hour of a stored month into few, and count them.

    Returns hour_of_day, trips, files_before and files_after, ascending. An
    hour whose files together are smaller than ``target_bytes`` becomes one
    file, a larger one as many as it needs. Rows, columns and types stay as
    they are. The month may be one that a stream wrote: only what the stream
    committed counts, and its log moves away with the old files, so that stream
    must have ended; one that goes on needs a folder of its own.
    """
    moves.finish_moves(spark, path)
    before = _hour_files(spark, path).collect()
    log = ["_spark_metadata"] if path_exists(spark, f"{path}/_spark_metadata") else []
    needed = {r[PARTITION_COLUMN]: max(1, -(-r["bytes"] // target_bytes)) for r in before}
    files = {r[PARTITION_COLUMN]: needed[r[PARTITION_COLUMN]] for r in before if log or r["files"] > needed[r[PARTITION_COLUMN]]}
    if files:
        _rewrite_hours(spark, path, files, {key for r in before for key in r["deliveries"]}, log)
    earlier = spark.createDataFrame([(r[PARTITION_COLUMN], r["files"]) for r in before], f"{PARTITION_COLUMN} int, files_before long")
    return (_hour_files(spark, path).join(F.broadcast(earlier), PARTITION_COLUMN)  # one row per hour
            .select(PARTITION_COLUMN, "trips", "files_before", F.col("files").alias("files_after")).orderBy(PARTITION_COLUMN))


def _rewrite_hours(spark: SparkSession, path: str, files: dict[int, int], deliveries: set[str], log: list[str]) -> None:
    """Write each hour in ``files`` as that many files, note whose rows they hold, and swap them in."""
    staged = f"{moves.STAGED}/{moves.new_name()}"
    rows = read_stored_trips(spark, path).where(F.col(PARTITION_COLUMN).isin(list(files)))
    one_partition_per_file(rows, files).write.partitionBy(PARTITION_COLUMN).parquet(f"{path}/{staged}")
    marks = [f"{COMPACTED}/{key}" for key in deliveries]
    for mark in marks:
        fs, file = _file_system(spark, f"{path}/{staged}/{mark}")
        fs.create(file).close()
    hours = [f"{PARTITION_COLUMN}={hour}" for hour in files]
    moves.replace(spark, path, log + hours, [(f"{staged}/{name}", name) for name in marks + hours])


def _hour_files(spark: SparkSession, path: str) -> DataFrame:
    """hour_of_day, trips, files, bytes and deliveries of a stored month: one row per hour."""
    per_file = (spark.read.parquet(path).groupBy(F.col(PARTITION_COLUMN).cast("int").alias(PARTITION_COLUMN), "_metadata.file_name", "_metadata.file_size")
                .agg(F.count("*").alias("trips")))
    key = F.regexp_extract("file_name", FILE_NAME, 1)
    return per_file.groupBy(PARTITION_COLUMN).agg(
        F.sum("trips").alias("trips"), F.count("*").alias("files"), F.sum("file_size").alias("bytes"),
        F.collect_set(F.when(key != "", key)).alias("deliveries"))
