"""The monthly jobs: land, clean, register, export and train for one month.

Each job takes explicit paths and returns what it wrote or measured; the
month's figures (row counts, model metrics) come back as small Python
values, everything row-level stays in Spark.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from typing import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metered.functions.rules import DEFAULT_BOUNDS, CleaningBounds
from metered.operators import cleaning, fare_model, reports
from metered.sources import catalog, warehouse
from metered.sources.zones import read_zones_csv, write_zones_csv

log = logging.getLogger(__name__)


@dataclass
class CleanMonthResult:
    """What the cleaning job wrote and counted."""

    path: str
    raw_rows: int
    after_value_rules: int
    clean_rows: int
    written_rows: int
    written_columns: list[str] = field(default_factory=list)

    @property
    def removed_rows(self) -> int:
        return self.raw_rows - self.clean_rows


def clean_month_rows(raw: DataFrame, bounds: CleaningBounds = DEFAULT_BOUNDS) -> DataFrame:
    """The clean rows of a month, spread by pickup hour for writing.

    Only rows that stay are moved, and without the duration and speed, which
    follow from their other columns.
    """
    kept = cleaning.clean_trips(raw, bounds).drop("trip_duration_mins", "speed_mph")
    spread = kept.hint("rebalance", warehouse.PARTITION_COLUMN)
    return cleaning.derive_trip_features(spread.drop(warehouse.PARTITION_COLUMN))


def clean_month(spark: SparkSession, raw: DataFrame, root: str, year: int, month: int,
                bounds: CleaningBounds = DEFAULT_BOUNDS) -> CleanMonthResult:
    """Clean a month of raw trips and replace its processed folder.

    One aggregate counts the funnel (raw rows, rows passing rules 1-6, clean
    rows); it reads only the columns that the rules need, and retried tasks
    cannot count twice. The clean rows are then spread by pickup hour (the
    rebalance that sizes the output files) and written. The written folder is
    re-read to report its row and column counts.
    """
    path = warehouse.processed_month_folder(root, year, month)
    counts = cleaning.cleaning_funnel(raw, bounds).first()
    warehouse.write_clean_trips(clean_month_rows(raw, bounds), path, rebalance=False)
    written = warehouse.read_clean_trips(spark, path)
    result = CleanMonthResult(path=path, raw_rows=int(counts["raw_rows"]),
                              after_value_rules=int(counts["after_value_rules"]),
                              clean_rows=int(counts["clean_rows"]),
                              written_rows=written.count(), written_columns=written.columns)
    log.info("cleaned %04d-%02d: raw %d, after value rules %d, clean %d, written %d rows x %d columns",
             year, month, result.raw_rows, result.after_value_rules, result.clean_rows,
             result.written_rows, len(result.written_columns))
    return result


@dataclass
class IngestResult:
    raw_month: str
    lookup: str
    delivery_paths: list[str]


def ingest_month(spark: SparkSession, deliveries: Sequence[tuple[str, DataFrame]],
                 zones: DataFrame, root: str, year: int, month: int) -> IngestResult:
    """Land the month's raw deliveries unchanged and the lookup as CSV.

    Landing again replaces that month's raw folder and the lookup and
    leaves other months untouched.
    """
    raw_month = warehouse.raw_month_folder(root, year, month)
    paths = warehouse.land_deliveries(deliveries, raw_month)
    lookup = warehouse.lookup_folder(root)
    write_zones_csv(zones, lookup)
    return IngestResult(raw_month=raw_month, lookup=lookup, delivery_paths=paths)


def landed_counts(spark: SparkSession, ingest: IngestResult) -> DataFrame:
    """dataset, rows read back from what landing wrote."""
    raw = warehouse.read_landed_month(spark, ingest.raw_month)
    zones = read_zones_csv(spark, ingest.lookup)
    count = F.count(F.lit(1)).alias("rows")
    return (raw.agg(count).select(F.lit("raw_trips").alias("dataset"), "rows")
            .unionByName(zones.agg(count).select(F.lit("zone_lookup").alias("dataset"), "rows")))


def report_frames(trips: DataFrame, zones: DataFrame) -> dict[str, DataFrame]:
    """The three dashboard reports, each in its published order."""
    return {
        "trips_by_hour": reports.trips_by_hour(trips),
        "top_pickup_zones": reports.top_pickup_zones(trips, zones, 50),
        "borough_summary": reports.borough_summary(trips, zones),
    }


def export_reports(spark: SparkSession, trips: DataFrame, zones: DataFrame, root: str) -> dict[str, str]:
    """Write each report as one headed CSV file in its own folder.

    The trips are aggregated once into their (hour, pickup zone) totals, a
    table of at most 24 x zones rows that is persisted while the three
    reports are derived from it.
    """
    totals = reports.trip_totals(trips).persist()
    try:
        written = {}
        for name, df in report_frames(totals, zones).items():
            path = warehouse.export_folder(root, name)
            warehouse.write_report(df, path)
            written[name] = path
    finally:
        totals.unpersist()
    return written


def exported_lines(spark: SparkSession, written: dict[str, str]) -> DataFrame:
    """Every line of the exported files: report, line_no, line."""
    frames = [warehouse.report_lines(spark, path, name) for name, path in written.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


@dataclass
class TrainResult:
    """Sizes of the split, the fitted model and its held-out metrics."""

    model: PipelineModel
    model_path: str | None
    rows_before: int
    rows_after: int
    train_rows: int
    test_rows: int
    coefficients: list[tuple[str, float]]
    metrics: dict[str, float]

    def as_rows(self) -> list[tuple[str, float]]:
        rows = [("train_rows", float(self.train_rows)), ("test_rows", float(self.test_rows))]
        rows += [(t if t == "intercept" else f"coef_{t}", c) for t, c in self.coefficients]
        rows += [(k, float(self.metrics[k])) for k in ("rmse", "mae", "r2")]
        return rows


def split_trips(trips: DataFrame, weights: Sequence[float] = (0.8, 0.2), seed: int = 42) -> DataFrame:
    """Label, features and split part of each trip; the same for every pass and file layout."""
    labelled = fare_model.assign_split(trips, weights, seed, key=fare_model.SPLIT_KEY)
    return labelled.select(fare_model.LABEL, *fare_model.FEATURES, "split")


def train_fare_model(spark: SparkSession, trips: DataFrame, model_path: str | None,
                     weights: Sequence[float] = (0.8, 0.2), seed: int = 42, max_iter: int = 10,
                     reg_param: float = 0.1, elastic_net: float = 0.8) -> TrainResult:
    """Split the model frame at random, fit on the training part, evaluate
    on the test part and save the fitted pipeline (overwriting).

    Two passes over the trips and nothing cached: the fit reads the
    training rows, then one aggregate over all rows counts the frame before
    and after dropping incomplete rows, sizes both parts and computes the
    test metrics. The split follows from each trip's own values, so both
    passes see the same one.
    """
    cols = [fare_model.LABEL, *fare_model.FEATURES]
    labelled = split_trips(trips, weights, seed)
    complete = fare_model.complete_rows(labelled, cols)
    is_train = complete & (F.col("split") == "train")
    is_test = complete & (F.col("split") == "test")
    model = fare_model.fit_fare_model(labelled.where(is_train).select(*cols), max_iter=max_iter,
                                      reg_param=reg_param, elastic_net=elastic_net)
    test_label = F.when(is_test, F.col(fare_model.LABEL))
    test_pred = F.when(is_test, fare_model.prediction_column(model))
    row = labelled.agg(
        F.count(F.lit(1)).alias("rows_before"), F.count_if(complete).alias("rows_after"),
        F.count_if(is_train).alias("train_rows"), F.count_if(is_test).alias("test_rows"),
        *fare_model.error_metrics(test_label, test_pred)).first()
    if model_path is not None:
        fare_model.save_model(model, model_path)
    result = TrainResult(model=model, model_path=model_path, rows_before=int(row["rows_before"]),
                         rows_after=int(row["rows_after"]), train_rows=int(row["train_rows"]),
                         test_rows=int(row["test_rows"]),
                         coefficients=fare_model.coefficient_rows(model),
                         metrics={k: row[k] for k in ("rmse", "mae", "r2")})
    log.info("fare model: %d rows (%d complete), train %d, test %d, rmse %.4f, r2 %.4f",
             result.rows_before, result.rows_after, result.train_rows, result.test_rows,
             result.metrics["rmse"], result.metrics["r2"])
    return result


def test_part(trips: DataFrame, weights: Sequence[float] = (0.8, 0.2), seed: int = 42) -> DataFrame:
    """The test rows of :func:`train_fare_model`'s split, as model frame rows."""
    cols = [fare_model.LABEL, *fare_model.FEATURES]
    labelled = split_trips(trips, weights, seed)
    keep = fare_model.complete_rows(labelled, cols) & (F.col("split") == "test")
    return labelled.where(keep).select(*cols)


def model_folder(root: str, year: int, month: int) -> str:
    return warehouse.month_folder(root, "models", year, month) + "/fare_model"


@dataclass
class MonthlyRunResult:
    ingest: IngestResult
    clean: CleanMonthResult
    table: str
    table_rows: int
    exports: dict[str, str]
    training: TrainResult

    def summary_rows(self) -> list[tuple[str, str, float]]:
        rows = [("clean", "raw_rows", float(self.clean.raw_rows)),
                ("clean", "after_value_rules", float(self.clean.after_value_rules)),
                ("clean", "clean_rows", float(self.clean.clean_rows)),
                ("clean", "removed_rows", float(self.clean.removed_rows)),
                ("clean", "written_rows", float(self.clean.written_rows)),
                ("register", "table_rows", float(self.table_rows))]
        rows += [("train", name, value) for name, value in self.training.as_rows()]
        return rows


def monthly_run(spark: SparkSession, deliveries: Sequence[tuple[str, DataFrame]], zones: DataFrame,
                root: str, year: int, month: int, database: str = "taxi_warehouse",
                bounds: CleaningBounds = DEFAULT_BOUNDS) -> MonthlyRunResult:
    """Run one month end to end from the landed copy of its inputs:
    land, clean, register the SQL table, export reports, train the model."""
    ingest = ingest_month(spark, deliveries, zones, root, year, month)
    raw = warehouse.read_landed_month(spark, ingest.raw_month)
    cleaned = clean_month(spark, raw, root, year, month, bounds)
    table = catalog.register_trips_table(spark, cleaned.path, database)
    table_rows = spark.table(table).count()
    trips = warehouse.read_clean_trips(spark, cleaned.path)
    landed_zones = read_zones_csv(spark, ingest.lookup)
    exports = export_reports(spark, trips, landed_zones, root)
    training = train_fare_model(spark, trips, model_folder(root, year, month))
    return MonthlyRunResult(ingest, cleaned, table, table_rows, exports, training)
