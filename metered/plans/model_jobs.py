"""Month queries of the fare model: frame, split, fit, score, evaluate,
save and reload, and the published fare formula.

Each takes a session and a month's input folder and trains from the clean
month C. Saved models go under the session's warehouse folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from metered.operators import backtest, duration_model, fare_model
from metered.plans import monthly
from metered.plans.inputs import MONTH, YEAR, MonthSource, run_root


def _frame(spark: SparkSession, folder: str) -> DataFrame:
    return fare_model.model_frame(MonthSource(spark, folder).clean())


def model_frame(spark: SparkSession, folder: str, counts: Observation | None = None) -> DataFrame:
    """The fare label and six features of every complete clean trip.

    Once the result was computed, ``counts.get`` has rows_before and
    rows_after: the clean trips before and after dropping incomplete ones.
    """
    clean = MonthSource(spark, folder).clean()
    complete = fare_model.complete_rows(clean, [fare_model.LABEL, *fare_model.FEATURES])
    return fare_model.model_frame(clean.observe(
        counts or Observation(), F.count(F.lit(1)).alias("rows_before"), F.count_if(complete).alias("rows_after")))


def train_test_split(spark: SparkSession, folder: str, counts: Observation | None = None) -> DataFrame:
    """The model frame with split = 'train' (about 80%) or 'test'.

    Once the result was computed, ``counts.get`` has train_rows and test_rows.
    """
    labelled = fare_model.drop_incomplete(monthly.split_trips(MonthSource(spark, folder).clean()))
    return labelled.observe(counts or Observation(), *(F.count_if(F.col("split") == part).alias(f"{part}_rows")
                                                  for part in ("train", "test")))


def fit_fare_model(spark: SparkSession, folder: str) -> DataFrame:
    """Intercept and per-feature coefficients fitted on the whole frame."""
    model = fare_model.fit_fare_model(_frame(spark, folder))
    return fare_model.model_coefficients(spark, model)


def predict_fares(spark: SparkSession, folder: str) -> DataFrame:
    """The model frame with the prediction of a fit on all of it."""
    frame = _frame(spark, folder)
    return fare_model.predict_fares(fare_model.fit_fare_model(frame), frame)


def evaluate_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """rmse, mae and r2 of the whole-frame fit's predictions."""
    return fare_model.evaluate_predictions(predict_fares(spark, folder))


def train_fare_model(spark: SparkSession, folder: str) -> DataFrame:
    """Split 80/20 (seed 42), fit, evaluate on the test part and save."""
    month = MonthSource(spark, folder)
    path = run_root(spark, folder, "train_fare_model") + "/fare_model"
    result = monthly.train_fare_model(spark, month.clean(), path)
    return spark.createDataFrame(result.as_rows(), "name string, value double")


def sample_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Ten test trips with actual fare and the trained model's prediction."""
    clean = MonthSource(spark, folder).clean()
    result = monthly.train_fare_model(spark, clean, None)
    test = monthly.test_part(clean)
    return fare_model.sample_predictions(fare_model.predict_fares(result.model, test), 10)


def save_and_load_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on the whole frame, save, load back and score with the loaded model."""
    frame = _frame(spark, folder)
    model = fare_model.fit_fare_model(frame)
    path = run_root(spark, folder, "save_and_load_model") + "/fare_model"
    fare_model.save_model(model, path)
    return fare_model.predict_fares(fare_model.load_model(path), frame)


def score_with_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score every trip of the model frame with the training job's saved model."""
    month = MonthSource(spark, folder)
    path = run_root(spark, folder, "score_with_saved_model") + "/fare_model"
    monthly.train_fare_model(spark, month.clean(), path)
    return fare_model.predict_fares(fare_model.load_model(path), _frame(spark, folder))


def apply_fare_formula(spark: SparkSession, folder: str) -> DataFrame:
    """Each clean trip priced by the published formula and the meter rates."""
    return fare_model.apply_fare_formula(MonthSource(spark, folder).clean())


def fare_formula_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Errors of the published formula and the meter rates on the clean month."""
    return fare_model.fare_formula_comparison(MonthSource(spark, folder).clean())


def fare_residuals_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Mean error and RMSE of the whole-month fare model per pickup zone."""
    month = MonthSource(spark, folder)
    clean = month.clean()
    model = fare_model.fit_fare_model(fare_model.model_frame(clean))
    return fare_model.fare_residuals_by_zone(clean, month.zones(), model)


def backtest_fare_model(spark: SparkSession, folder: str, year: int = YEAR, month: int = MONTH) -> DataFrame:
    """Errors of models trained up to the 8th, 15th, 22nd and 29th, each on the trips until the next."""
    starts = [dt.datetime(year, month, day) for day in range(8, 30, 7) if day <= 28 or month != 2]
    return backtest.backtest_fare_model(MonthSource(spark, folder).clean(), starts)


def predict_trip_duration(spark: SparkSession, folder: str, start: dt.datetime = dt.datetime(YEAR, MONTH, 25), model_path: str | None = None) -> DataFrame:
    """Predict how long trips from ``start`` on take, with a model of the earlier ones that is saved to ``model_path``."""
    clean = MonthSource(spark, folder).clean()
    later = F.col("tpep_pickup_datetime") >= F.lit(start.isoformat(sep=" ")).cast("timestamp_ntz")
    path = model_path or run_root(spark, folder, "predict_trip_duration") + "/duration_model"
    fare_model.save_model(duration_model.fit_duration_model(clean.where(~later)), path)
    trips = clean.where(later).select(*duration_model.INPUTS, "trip_duration_mins")
    predicted = duration_model.predict_durations(fare_model.load_model(path), trips)
    error = predicted.agg(F.avg(F.abs(F.col("predicted_mins") - F.col("trip_duration_mins")))).first()[0]
    print(f"mean absolute error: {error} minutes")
    return predicted
