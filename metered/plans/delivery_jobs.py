"""Jobs for deliveries that arrive after a month was stored.

Each of the functions that take a month's input folder treats
``trip_records`` as stored already and ``late_trip_records`` as newly arrived,
where the two play different parts. ``root`` is the warehouse folder to write
to; by default every run has its own.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metered.functions.rules import DEFAULT_BOUNDS, CleaningBounds
from metered.operators import cleaning, fare_model
from metered.plans.inputs import MONTH, YEAR, MonthSource, run_root
from metered.sources import deliveries, moves, warehouse
from metered.sources.raw_trips import read_raw_trips


@dataclass
class MergeResult:
    """Rows of a merged delivery; ``added`` and ``resent`` are None where the month was compacted with it."""

    received: int
    rejected: int
    resent: int | None
    added: int | None


def merge_delivery(spark: SparkSession, delivery: DataFrame, name: str, path: str, match_on: Sequence[str],
                   bounds: CleaningBounds = DEFAULT_BOUNDS) -> MergeResult:
    """Add a raw delivery's clean trips to the stored month at ``path``, but for those sent again.

    A trip was sent again when the month holds one from another delivery that is
    equal in all ``match_on`` columns (nulls and NaN equal themselves). Trips that
    repeat within the delivery are all added. The month's rows are compared by
    128-bit digests, so they are read but not shuffled whole. Merging a delivery
    again, by its ``name``, replaces what it added before.
    """
    moves.finish_moves(spark, path)
    digest = cleaning.row_digest(match_on)
    stored = deliveries.read_stored_trips(spark, path).where(~deliveries.of_delivery(name)).select(*digest)
    clean = cleaning.clean_trips(delivery, bounds).select("*", *digest)
    names = stored.columns
    new = clean.join(stored, names, "left_anti").select(*clean.columns).drop(*names)
    done = deliveries.store_delivery(spark, new, path, name)
    counts = cleaning.cleaning_funnel(delivery, bounds).first()
    added = deliveries.read_stored_trips(spark, path).where(deliveries.of_delivery(name)).count() if done else None
    return MergeResult(counts["raw_rows"], counts["removed_rows"], counts["clean_rows"] - added if done else None, added)


def merge_late_delivery(spark: SparkSession, folder: str, root: str | None = None, year: int = YEAR, month: int = MONTH) -> DataFrame:
    """Store the month's main file, merge the late one into it, and return the month."""
    source = MonthSource(spark, folder)
    path = warehouse.processed_month_folder(root or run_root(spark, folder, "merge_late_delivery"), year, month)
    (_, main), (name, late) = zip(source.trip_files, (read_raw_trips(spark, p) for p in source.trip_paths()))
    warehouse.write_clean_trips(cleaning.clean_trips(main, source.bounds), path)
    result = merge_delivery(spark, late, name, path, main.columns, source.bounds)
    print(f"{name}: {result.received} rows received, {result.rejected} rejected by cleaning, {result.resent} sent again, {result.added} added")
    return deliveries.read_stored_trips(spark, path)


def _month_path(path: str) -> str:
    """Where a file written by pickup year and month belongs."""
    return re.sub(r"pickup_year=(\d+)/pickup_month=(\d+)", lambda m: f"{int(m[1]):04d}/{int(m[2]):02d}", path)


def file_trips(spark: SparkSession, trips: DataFrame, delivery: str, root: str) -> DataFrame:
    """Store clean trips under the month of their pickup, and return what the delivery has stored.

    Month folders keep what other deliveries stored there. Filing a delivery
    again replaces its own trips in all months, also those it no longer has
    trips in. The result has pickup_year and pickup_month beside the trip's columns.
    """
    processed, pickup = f"{root}/{warehouse.PROCESSED}", F.col("tpep_pickup_datetime")
    dated = trips.withColumn("pickup_year", F.year(pickup)).withColumn("pickup_month", F.month(pickup))
    deliveries.store_delivery(spark, dated, processed, delivery, ("pickup_year", "pickup_month", warehouse.PARTITION_COLUMN), "*/*/", _month_path)
    if not moves.matching(spark, processed, f"*/*/{warehouse.PARTITION_COLUMN}=*/{deliveries.delivery_key(delivery)}.*"):
        return dated.limit(0)
    return deliveries.read_filed_trips(spark, processed, delivery)


def file_trips_by_month(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """File all clean trips of the input folder, as one delivery, under their pickup months."""
    root = root or run_root(spark, folder, "file_trips_by_month")
    stored = file_trips(spark, MonthSource(spark, folder).clean(), "monthly", root)
    for row in stored.groupBy("pickup_year", "pickup_month").count().orderBy("pickup_year", "pickup_month").toLocalIterator():
        print(f"{row[0]:04d}-{row[1]:02d}: {row[2]} trips")
    return stored


def quarantine_rejected_trips(spark: SparkSession, folder: str, root: str | None = None, year: int = YEAR, month: int = MONTH) -> DataFrame:
    """Store the raw trips that cleaning rejects, with the rules they failed, apart from the clean month; replaces the month's earlier ones."""
    source = MonthSource(spark, folder)
    path = warehouse.month_folder(root or run_root(spark, folder, "quarantine_rejected_trips"), "rejected", year, month)
    rejected = cleaning.rejected_trips(source.raw(), source.bounds)
    rejected.hint("rebalance").write.mode("overwrite").parquet(path)
    return spark.read.schema(rejected.schema).parquet(path)


def score_delivery(delivery: DataFrame, model_path: str, bounds: CleaningBounds = DEFAULT_BOUNDS) -> DataFrame:
    """The model frame of a raw delivery with the fares that a saved model predicts; fails where no model is saved."""
    model = fare_model.load_model(model_path)
    return fare_model.predict_fares(model, fare_model.model_frame(cleaning.clean_trips(delivery, bounds)))


def score_late_delivery(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Score the late delivery with the model at ``model_path``; without one, with a model of the main file that is fitted and saved first."""
    source = MonthSource(spark, folder)
    main, late = (read_raw_trips(spark, p) for p in source.trip_paths())
    if model_path is None:
        model_path = run_root(spark, folder, "score_late_delivery") + "/fare_model"
        frame = fare_model.model_frame(cleaning.clean_trips(main, source.bounds))
        fare_model.save_model(fare_model.fit_fare_model(frame), model_path)
    return score_delivery(late, model_path, source.bounds)
