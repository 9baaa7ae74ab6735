"""The elastic-net linear fare model: features, split, fit, scoring and
evaluation, all on Spark and MLlib.

With six features, MLlib's ``auto`` solver fits through the normal
equations: one distributed pass aggregates a 7 x 7 Gram matrix and the
label moments, and the small elastic-net problem is then solved on the
driver, so no pass over the data is needed per iteration. (MLlib adds a
second pass for its training summary; the fit persists its input so the
trips are still scanned once.)
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metered.operators.joins import broadcast_if_small

LABEL = "fare_amount"
# Model features, in the order of the coefficient vector; hour and zone ids
# enter as plain numbers.
FEATURES = ("trip_distance", "hour_of_day", "pulocationid", "dolocationid",
            "trip_duration_mins", "passenger_count")


@dataclass(frozen=True)
class FareFormula:
    """A linear fare: base + per_mile * miles + per_minute * minutes."""

    name: str
    base: float
    per_mile: float
    per_minute: float

    def price(self, distance: str = "trip_distance", minutes: str = "trip_duration_mins") -> Column:
        return (F.lit(self.base) + F.lit(self.per_mile) * F.col(distance)
                + F.lit(self.per_minute) * F.col(minutes))


# The fitted formula published with the monthly results, and the meter
# rates it is compared with.
PUBLISHED_FORMULA = FareFormula("published", 3.60, 3.02, 0.32)
METER_FORMULA = FareFormula("meter", 3.00, 2.50, 0.50)


# What tells one trip from another: a seeded hash of these columns puts a trip
# into the same part of a split in every pass and for every file layout.
SPLIT_KEY = ("tpep_pickup_datetime", "tpep_dropoff_datetime", "pulocationid", "dolocationid",
             "trip_distance", "fare_amount", "total_amount")


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns`` (default: all)."""
    return df.dropna(how="any", subset=list(columns) if columns is not None else None)


def model_frame(trips: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL) -> DataFrame:
    """The label and features of each trip, dropping rows with a null or NaN."""
    return drop_incomplete(trips.select(label, *features))


def _assembler(features: Sequence[str], output: str) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol=output)


def assemble_features(df: DataFrame, features: Sequence[str] = FEATURES,
                      output: str = "features") -> DataFrame:
    """``df`` plus the features packed into one vector column."""
    return _assembler(features, output).transform(df)


def complete_rows(df: DataFrame, columns: Sequence[str]) -> Column:
    """TRUE when none of ``columns`` is null or NaN (what ``dropna`` keeps)."""
    types = dict(df.dtypes)
    complete = F.lit(True)
    for c in columns:
        ok = F.col(c).isNotNull()
        if types[c] in ("double", "float"):
            ok = ok & ~F.isnan(F.col(c))
        complete = complete & ok
    return complete


def assign_split(df: DataFrame, weights: Sequence[float] = (0.8, 0.2), seed: int = 42,
                 names: Sequence[str] = ("train", "test"), column: str = "split",
                 key: Sequence[str] | None = None) -> DataFrame:
    """Label each row with a random part, in one pass.

    Each row draws one uniform number; consecutive intervals of the
    normalised weights map it to a part name, so the parts are disjoint and
    complete by construction. By default the draw is ``rand(seed)``, which
    depends on the partition and the row's place in it, both fixed for a
    Parquet scan, so a recomputed partition after a lost executor gets the
    same labels. With ``key`` the draw is a seeded hash of those columns
    instead: the split is then repeatable across layouts and runs, and
    rows with equal keys share a part.
    """
    if len(weights) != len(names) or not weights:
        raise ValueError("one weight per part name is needed")
    total = float(sum(weights))
    if key:
        bits = F.xxhash64(F.lit(seed), *[F.col(k) for k in key])
        u = F.pmod(bits, F.lit(1 << 52)).cast("double") / float(1 << 52)
    else:
        u = F.rand(seed)
    label = None
    edge = 0.0
    for weight, name in zip(weights[:-1], names[:-1]):
        edge += weight / total
        label = (F.when(u < edge, name) if label is None else label.when(u < edge, name))
    label = F.lit(names[-1]) if label is None else label.otherwise(names[-1])
    return df.withColumn(column, label)


def fare_pipeline(features: Sequence[str] = FEATURES, label: str = LABEL, max_iter: int = 10,
                  reg_param: float = 0.1, elastic_net: float = 0.8, tol: float = 1e-6) -> Pipeline:
    """Feature assembler and elastic-net linear regression as one pipeline."""
    assembler = _assembler(features, "features")
    regression = LinearRegression(featuresCol="features", labelCol=label, maxIter=max_iter,
                                  regParam=reg_param, elasticNetParam=elastic_net, tol=tol)
    return Pipeline(stages=[assembler, regression])


def fit_fare_model(train: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL,
                   max_iter: int = 10, reg_param: float = 0.1, elastic_net: float = 0.8,
                   tol: float = 1e-6, persist_input: bool = False) -> PipelineModel:
    """Fit the pipeline; the minimised objective is MLlib's standardised
    least squares plus ``reg_param * (elastic_net * L1 + (1 - elastic_net) / 2 * L2)``.

    MLlib reads the training rows twice (the normal-equation statistics,
    then its training summary). Scanning seven columns again is cheaper than
    keeping them on the executors, so they are persisted (memory, spilling
    to disk) only with ``persist_input``, for inputs that are costly to make.
    """
    frame = train.select(label, *features)
    if persist_input:
        frame = frame.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return fare_pipeline(features, label, max_iter, reg_param, elastic_net, tol).fit(frame)
    finally:
        if persist_input:
            frame.unpersist()


def regression_stage(model: PipelineModel) -> LinearRegressionModel:
    return model.stages[-1]


def coefficient_rows(model: PipelineModel, features: Sequence[str] = FEATURES) -> list[tuple[str, float]]:
    """(term, coefficient) in original units: intercept, then each feature."""
    lr = regression_stage(model)
    return [("intercept", float(lr.intercept))] + [
        (name, float(c)) for name, c in zip(features, lr.coefficients.toArray())]


def model_coefficients(spark: SparkSession, model: PipelineModel,
                       features: Sequence[str] = FEATURES) -> DataFrame:
    """The fitted intercept and coefficients as a (term, coefficient) table."""
    schema = T.StructType([T.StructField("term", T.StringType()),
                           T.StructField("coefficient", T.DoubleType())])
    return spark.createDataFrame(coefficient_rows(model, features), schema)


def prediction_column(model: PipelineModel, features: Sequence[str] = FEATURES) -> Column:
    """The fitted model's prediction as a plain column expression.

    Sum of coefficient times feature, then the intercept, as the model
    computes it; null when a feature is null. Lets one aggregate score and
    evaluate rows without assembling vectors.
    """
    total = None
    for name, coef in coefficient_rows(model, features)[1:]:
        term = F.lit(coef) * F.col(name).cast("double")
        total = term if total is None else total + term
    return total + F.lit(float(regression_stage(model).intercept))


def predict_fares(model: PipelineModel, df: DataFrame) -> DataFrame:
    """``df`` plus the model's unrounded, unclamped ``prediction``."""
    return model.transform(df).select(*[F.col(f"`{c}`") for c in df.columns], "prediction")


def error_metrics(label: Column, prediction: Column, suffix: str = "") -> list[Column]:
    """rmse, mae and r2 (names ending in ``suffix``) as aggregates of one pass; r2 is null where all labels are equal."""
    e = label - prediction
    mse = F.avg(e * e)
    return [F.sqrt(mse).alias(f"rmse{suffix}"), F.avg(F.abs(e)).alias(f"mae{suffix}"),
            (F.lit(1.0) - mse / F.nullif(F.var_pop(label), F.lit(0.0))).alias(f"r2{suffix}")]


def evaluate_predictions(df: DataFrame, label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """One row: rmse, mae and r2 of the predictions (same values as
    MLlib's RegressionEvaluator, computed in a single aggregate)."""
    return df.agg(*error_metrics(F.col(label), F.col(prediction)))


def sample_predictions(predictions: DataFrame, n: int = 10) -> DataFrame:
    """n scored trips with distance, hour, duration, actual fare and prediction."""
    return predictions.select("trip_distance", "hour_of_day", "trip_duration_mins",
                              LABEL, "prediction").limit(n)


def apply_fare_formula(df: DataFrame, published: FareFormula = PUBLISHED_FORMULA,
                       meter: FareFormula = METER_FORMULA) -> DataFrame:
    """Each trip priced by the published formula and by the meter rates."""
    return df.select("trip_distance", "trip_duration_mins", LABEL,
                     published.price().alias("published_fare"),
                     meter.price().alias("meter_fare"))


def fare_formula_comparison(df: DataFrame,
                            formulas: Sequence[FareFormula] = (PUBLISHED_FORMULA, METER_FORMULA)
                            ) -> DataFrame:
    """Error of each formula against actual fares, all in one pass."""
    aggs = [m for i, f in enumerate(formulas) for m in error_metrics(F.col(LABEL), f.price(), f"_{i}")]
    one_row = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(f.name).alias("formula"), F.lit(f.base).cast("double").alias("base"),
                 F.lit(f.per_mile).cast("double").alias("per_mile"),
                 F.lit(f.per_minute).cast("double").alias("per_minute"),
                 F.col(f"rmse_{i}").alias("rmse"), F.col(f"mae_{i}").alias("mae"),
                 F.col(f"r2_{i}").alias("r2"))
        for i, f in enumerate(formulas)])
    return one_row.select(F.inline(rows))


def save_model(model: PipelineModel, path: str) -> None:
    """Save the whole pipeline (assembler and regression), overwriting."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def fare_residuals_by_zone(trips: DataFrame, zones: DataFrame, model: PipelineModel,
                           max_broadcast_rows: int = 100_000) -> DataFrame:
    """Zone, Borough, trips, mean_error, rmse of the model per pickup zone.

    error = fare_amount - prediction over complete model rows. Errors are
    summed per pickup id map-side (the prediction is a column expression,
    no vectors), the sums join the size-checked lookup and ids sharing both
    names merge. Busiest zones first, ties by Zone then Borough.
    """
    frame = model_frame(trips)
    e = F.col(LABEL) - prediction_column(model)
    per_id = frame.groupBy("pulocationid").agg(
        F.count(F.lit(1)).alias("trips"), F.sum(e).alias("err_sum"), F.sum(e * e).alias("sq_sum"))
    lookup = broadcast_if_small(zones.select("locationid", "zone", "borough"), max_broadcast_rows)
    joined = per_id.join(lookup, per_id["pulocationid"] == lookup["locationid"], "inner")
    groups = joined.groupBy("zone", "borough").agg(
        F.sum("trips").alias("trips"), F.sum("err_sum").alias("err_sum"), F.sum("sq_sum").alias("sq_sum"))
    return (groups.select(
        F.col("zone").alias("Zone"), F.col("borough").alias("Borough"), "trips",
        (F.col("err_sum") / F.col("trips")).alias("mean_error"),
        F.sqrt(F.col("sq_sum") / F.col("trips")).alias("rmse"))
        .orderBy(F.desc("trips"), "Zone", "Borough"))
