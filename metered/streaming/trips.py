"""Structured Streaming jobs over raw trip files as they land.

Each delivery feed lands in its own folder; every feed is a file stream
read with that feed's schema, conformed to the declared types and stacked
by name, exactly like the batch reader. The streams apply the batch
cleaning transform, so streamed and batch months agree row for row.

Restarts resume from the checkpoint: the Parquet sink commits each
micro-batch through its metadata log (readers see committed files only,
a replayed batch is not appended twice), and the aggregating jobs keep
their running totals in the state store. The state is keyed by pickup
hour or pickup zone id, so it stays a few hundred rows however long the
stream runs, and no watermark is needed: late trips are never dropped,
they count in their pickup hour.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from metered.functions.measures import exact_sum, rounded_mean
from metered.functions.rules import DEFAULT_BOUNDS, CleaningBounds
from metered.operators.cleaning import clean_trips
from metered.operators.joins import broadcast_if_small
from metered.sources.raw_trips import conform_raw, stack_by_name
from metered.sources.warehouse import one_partition_per_file


@dataclass(frozen=True)
class Feed:
    """A landing folder of one delivery feed and the schema of its files."""

    folder: str
    schema: T.StructType
    #: Where files go once they are read, so that the folder stays quick to list.
    archive: str | None = None


# A file stream skips files that are older than the newest one it has seen by
# more than this. Deliveries keep the modification time of their sender, so
# the limit lies far beyond any delay; the stream remembers the names of all
# files that are younger.
MAX_FILE_AGE = "36500d"


def raw_trip_stream(spark: SparkSession, feeds: Sequence[Feed],
                    max_files_per_trigger: int | None = None,
                    max_file_age: str = MAX_FILE_AGE,
                    max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Streaming R: every feed's arriving files, conformed and stacked.

    A limit in files takes the place of one in bytes.
    """
    frames = []
    for feed in feeds:
        reader = spark.readStream.schema(feed.schema).option("maxFileAge", max_file_age)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        elif max_bytes_per_trigger:
            reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
        if feed.archive:
            reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", feed.archive)
        frames.append(conform_raw(reader.parquet(feed.folder)))
    return stack_by_name(frames)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


# State partitions of the aggregating streams. Their state is keyed by pickup
# hour or zone id, so it stays a few hundred rows at any input size; a few
# partitions avoid hundreds of near-empty state stores per micro-batch.
STATE_PARTITIONS = 8


def _start_with_state_partitions(spark: SparkSession, writer, partitions: int) -> StreamingQuery:
    """Start ``writer`` with ``partitions`` shuffle partitions for its state.

    A stream fixes its state partitioning at its first start and keeps it
    in the checkpoint, so the session setting only matters then; it is
    restored right after the start.
    """
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, previous)


# Files that a micro-batch writes at most for each pickup hour.
FILES_PER_HOUR = 2

# Bytes of each feed that a micro-batch takes, so that its files and the tasks
# that write them have a bounded size however much has arrived.
BATCH_BYTES = 1 << 30


def stream_clean_trips(spark: SparkSession, feeds: Sequence[Feed], table_path: str,
                       checkpoint: str, bounds: CleaningBounds = DEFAULT_BOUNDS,
                       available_now: bool = True, interval: str = "1 minute",
                       max_files_per_trigger: int | None = None,
                       files_per_hour: int = FILES_PER_HOUR,
                       max_bytes_per_trigger: int = BATCH_BYTES) -> StreamingQuery:
    """Clean arriving trips and append them to an hour-partitioned Parquet table.

    Each micro-batch gathers its rows by pickup hour before it writes, so it
    adds at most ``files_per_hour`` files per hour, however many tasks read it.
    With ``available_now`` the query processes every file present, in
    micro-batches, and stops; otherwise it keeps running on ``interval``.
    """
    raw = raw_trip_stream(spark, feeds, max_files_per_trigger, max_bytes_per_trigger=max_bytes_per_trigger)
    clean = one_partition_per_file(clean_trips(raw, bounds), dict.fromkeys(range(24), files_per_hour))
    writer = (clean.writeStream.format("parquet").outputMode("append")
              .partitionBy("hour_of_day")
              .option("path", table_path).option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start()


def hourly_report(totals: DataFrame) -> DataFrame:
    """trips_by_hour rows from running per-hour totals."""
    return totals.select(
        "hour_of_day", F.col("trips").alias("trip_count"),
        rounded_mean("fare_sum", "trips").alias("avg_fare"),
        rounded_mean("distance_sum", "trips").alias("avg_distance"),
        rounded_mean("duration_sum", "trips").alias("avg_duration"))


def _replace(df: DataFrame, path: str) -> None:
    df.coalesce(1).write.mode("overwrite").parquet(path)


def stream_trips_by_hour(spark: SparkSession, feeds: Sequence[Feed], report_path: str,
                         checkpoint: str, bounds: CleaningBounds = DEFAULT_BOUNDS,
                         available_now: bool = True, interval: str = "1 minute",
                         max_files_per_trigger: int | None = None,
                         state_partitions: int = STATE_PARTITIONS) -> StreamingQuery:
    """Keep the trips-by-hour report current as trip files arrive.

    Running totals per pickup hour (count and exact sums) live in the state
    store; after each micro-batch the whole 24-row report replaces
    ``report_path``, so replaying a batch after a restart rewrites the same
    report instead of double counting.
    """
    clean = clean_trips(raw_trip_stream(spark, feeds, max_files_per_trigger), bounds)
    totals = clean.groupBy("hour_of_day").agg(
        F.count(F.lit(1)).alias("trips"),
        exact_sum("fare_amount").alias("fare_sum"),
        exact_sum("trip_distance").alias("distance_sum"),
        exact_sum("trip_duration_mins").alias("duration_sum"))

    def publish(batch: DataFrame, _epoch: int) -> None:
        _replace(hourly_report(batch).orderBy("hour_of_day"), report_path)

    writer = (totals.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    return _start_with_state_partitions(spark, _trigger(writer, available_now, interval),
                                        state_partitions)


def stream_pickup_zone_counts(spark: SparkSession, feeds: Sequence[Feed], zones: DataFrame,
                              counts_path: str, checkpoint: str,
                              bounds: CleaningBounds = DEFAULT_BOUNDS, available_now: bool = True,
                              interval: str = "1 minute",
                              max_files_per_trigger: int | None = None,
                              state_partitions: int = STATE_PARTITIONS) -> StreamingQuery:
    """Keep running pickup counts per (Zone, Borough) as trip files arrive.

    The state holds one count per pickup zone id; each micro-batch joins
    those counts to the lookup (trips without a zone drop out), merges ids
    sharing both names, and replaces ``counts_path`` with the result.
    """
    clean = clean_trips(raw_trip_stream(spark, feeds, max_files_per_trigger), bounds)
    per_id = clean.groupBy("pulocationid").agg(F.count(F.lit(1)).alias("trips"))
    lookup = broadcast_if_small(zones.select("locationid", "zone", "borough"))

    def publish(batch: DataFrame, _epoch: int) -> None:
        joined = batch.join(lookup, batch["pulocationid"] == lookup["locationid"], "inner")
        counts = (joined.groupBy(F.col("zone").alias("Zone"), F.col("borough").alias("Borough"))
                  .agg(F.sum("trips").alias("pickup_count")))
        _replace(counts, counts_path)

    writer = (per_id.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    return _start_with_state_partitions(spark, _trigger(writer, available_now, interval),
                                        state_partitions)


def read_stream_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Read a streamed Parquet table: committed files only, hour last."""
    return spark.read.parquet(table_path)
