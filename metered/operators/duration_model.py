"""How long a trip will take, from what is known when it begins.

Times of the day differ by a factor, not by minutes, and a longer trip is a
faster one. So the logarithm of the duration is fitted: on powers of the
logarithm of the distance, and on the hour of weekdays and of weekends. All
steps are part of the saved model, which therefore takes trips as they are.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INPUTS = ("tpep_pickup_datetime", "pulocationid", "dolocationid", "passenger_count", "trip_distance")

FEATURES = """
SELECT *, ln(trip_distance) AS log1, pow(ln(trip_distance), 2) AS log2, pow(ln(trip_distance), 3) AS log3,
       hour(tpep_pickup_datetime) + IF(weekday(tpep_pickup_datetime) >= 5, 24, 0) AS hour_kind
FROM __THIS__"""
RESULT = "SELECT *, exp(log_mins) AS predicted_mins FROM __THIS__"


def fit_duration_model(trips: DataFrame) -> PipelineModel:
    """Fit on clean trips, whose distances and durations are positive."""
    hours = OneHotEncoder(inputCols=["hour_kind"], outputCols=["hours"], handleInvalid="keep")
    vector = VectorAssembler(inputCols=["log1", "log2", "log3", "hours"], outputCol="features")
    # A little regularisation settles hours without trips.
    regression = LinearRegression(labelCol="label", predictionCol="log_mins", regParam=1e-4)
    stages = [SQLTransformer(statement=FEATURES), hours, vector, regression, SQLTransformer(statement=RESULT)]
    return Pipeline(stages=stages).fit(trips.select(*INPUTS, F.ln("trip_duration_mins").alias("label")))


def predict_durations(model: PipelineModel, trips: DataFrame) -> DataFrame:
    """``trips`` with predicted_mins."""
    return model.transform(trips).select(*trips.columns, "predicted_mins")
