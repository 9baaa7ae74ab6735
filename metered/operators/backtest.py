"""How a fare model trained on past trips prices the week after.

A linear fit depends on its rows only through their number, means and
covariances. These come from sums that are taken once per week and add up, so
all training sets are summarised in one pass, however many weeks there are. The
model itself is fitted as always, on a few weighted rows that have the same
means and covariances as the trips.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metered.operators.fare_model import FEATURES, LABEL, drop_incomplete, error_metrics, fare_pipeline, prediction_column

COLUMNS = (*FEATURES, LABEL)


def equivalent_rows(rows: float, sums: np.ndarray, products: np.ndarray) -> np.ndarray:
    """As few rows as possible with the means and covariances that follow from sums and sums of products."""
    means = sums / rows
    values, vectors = np.linalg.eigh(products / rows - np.outer(means, means))
    spread = vectors * np.sqrt(values.clip(min=0))
    count = len(sums) + 1
    # Orthogonal directions that add up to zero over the rows.
    directions = np.linalg.qr(np.column_stack([np.ones(count), np.eye(count)[:, 1:]]))[0][:, 1:]
    return means + np.sqrt(count) * directions @ spread.T


def fit_from_sums(spark: SparkSession, rows: float, sums: np.ndarray, products: np.ndarray) -> PipelineModel:
    """The fare model that a fit on all rows behind the sums would give."""
    points = equivalent_rows(rows, sums, products)
    weighted = np.column_stack([points, np.full(len(points), rows / len(points))])
    frame = spark.createDataFrame(weighted.tolist(), [*COLUMNS, "weight"])
    pipeline = fare_pipeline()
    pipeline.getStages()[-1].setWeightCol("weight")
    return pipeline.fit(frame)


def backtest_fare_model(trips: DataFrame, starts: Sequence[dt.datetime]) -> DataFrame:
    """window_start, train_rows, test_rows, rmse, mae and r2 per window, ascending.

    ``trips`` are clean trips with their pickup time. A window goes from its
    start to the next one's, the last has no end. Its model learns from all
    complete trips before it. Windows without trips before or in them are left
    out; r2 is null where all fares of a window are equal.
    """
    starts = sorted(starts)
    passed = reduce(lambda n, s: n + (F.col("tpep_pickup_datetime") >= F.lit(s.isoformat(sep=" ")).cast("timestamp_ntz")).cast("int"), starts, F.lit(0))
    frame = drop_incomplete(trips.select(passed.alias("window"), *COLUMNS))  # window 0 lies before the first start

    pairs = [(i, j) for i in range(len(COLUMNS)) for j in range(i, len(COLUMNS))]
    value = [F.col(c).cast("double") for c in COLUMNS]
    summary = frame.groupBy("window").agg(F.count("*"), *map(F.sum, value), *[F.sum(value[i] * value[j]) for i, j in pairs]).collect()
    weeks = {r[0]: np.array(r[1:], float) for r in summary}

    spark, models = trips.sparkSession, []
    for window in range(1, len(starts) + 1):
        before = sum((weeks[w] for w in weeks if w < window), np.zeros(1 + len(COLUMNS) + len(pairs)))
        if window in weeks and before[0]:
            products = np.zeros((len(COLUMNS),) * 2)
            for (i, j), total in zip(pairs, before[1 + len(COLUMNS):]):
                products[i, j] = products[j, i] = total
            models.append((window, int(before[0]), fit_from_sums(spark, before[0], before[1:1 + len(COLUMNS)], products)))
    schema = "window int, window_start date, train_rows long"
    trained = spark.createDataFrame([(w, starts[w - 1].date(), rows) for w, rows, _ in models], schema)
    prediction = F.coalesce(F.lit(None).cast("double"), *[F.when(F.col("window") == w, prediction_column(model)) for w, _, model in models])
    errors = (frame.where(F.col("window").isin([w for w, _, _ in models])).groupBy("window")
              .agg(F.count("*").alias("test_rows"), *error_metrics(F.col(LABEL), prediction)))
    return (errors.join(F.broadcast(trained), "window")  # one row per window
            .select("window_start", "train_rows", "test_rows", "rmse", "mae", "r2").orderBy("window_start"))
