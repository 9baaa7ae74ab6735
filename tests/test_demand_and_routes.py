"""Quantiles of many groups, exact ratios and usual demand, against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from fractions import Fraction
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from metered.functions.measures import rounded_ratio
from metered.operators import demand, routes
from metered.operators.backtest import backtest_fare_model
from metered.operators.fare_model import FEATURES, LABEL, evaluate_predictions, fit_fare_model, model_frame, predict_fares
from metered.plans.inputs import MonthSource
from tests.conftest import trip, trips_df


def test_quantiles_of_groups_of_all_sizes(spark):
    rng = random.Random(4)
    # One group has most rows, and some of its values occur hundreds of times.
    rows = [(1, "hot", rng.choice([5.0, 7.25, rng.uniform(0, 50)]), float(rng.randrange(9))) for _ in range(4000)]
    rows += [(g, "x", rng.uniform(-5, 5), 1.0) for g in range(60) for _ in range(1 + g % 7)]
    df = spark.createDataFrame(rows, "a int, b string, v double, w double").repartition(8)
    found = routes.grouped_quantiles(df, ["a", "b"], {"v": (0.1, 0.25, 0.5), "w": (0.5, 1.0)}).collect()
    assert len(found) == 61
    for r in found:
        v, w = ([x[i] for x in rows if x[:2] == (r["a"], r["b"])] for i in (2, 3))
        assert r["rows"] == len(v)
        assert r["v"] == pytest.approx(list(np.quantile(v, [0.1, 0.25, 0.5]))) and r["w"] == pytest.approx(list(np.quantile(w, [0.5, 1.0])))


def test_ratios_are_exact_before_rounding(spark):
    rng = random.Random(9)
    pairs = [(1005, 100000), (1, 3), (0, 7), (10**24 + 5, 2 * 10**11), (5, 0)] + [(rng.randrange(10**12), rng.randrange(1, 10**9)) for _ in range(500)]
    df = spark.createDataFrame([(str(a), str(b)) for a, b in pairs], "a string, b string").select(
        "a", "b", rounded_ratio(F.col("a").cast("decimal(38,0)"), F.col("b").cast("decimal(38,0)")).alias("r"))
    for r in df.collect():
        a, b = int(r["a"]), int(r["b"])
        assert r["r"] == (float((Fraction(a, b) * 100 + Fraction(1, 2)).__floor__()) / 100 if b else None)


def test_an_hour_is_compared_with_others_of_its_weekday(spark):
    # Hours that clocks skip or repeat in many places, an hour without trips, and trips of other months.
    times = [dt.datetime(2025, 3, 2 + 7 * week, 2, minute) for week, n in enumerate([3, 0, 5, 8, 40]) for minute in range(n)]
    times += [dt.datetime(2025, 2, 28, 23, 59), dt.datetime(2025, 4, 1), dt.datetime(2025, 3, 31, 23, 59, 59), dt.datetime(2002, 3, 2, 2)]
    trips = trips_df(spark, [trip(tpep_pickup_datetime=t) for t in times] + [trip(tpep_pickup_datetime=None)])
    found = demand.hourly_demand_check(trips, 2025, 3).collect()
    counts = {r["hour_start"]: r["trips"] for r in found}
    assert list(counts) == [dt.datetime(2025, 3, 1) + dt.timedelta(hours=h) for h in range(744)]
    assert sum(counts.values()) == 57
    for r in found:
        others = [n for h, n in counts.items() if h != r["hour_start"] and (h - r["hour_start"]).total_seconds() % (7 * 86400) == 0]
        assert r["typical_trips"] == median(others)
        assert r["ratio"] == (r["trips"] / median(others) if median(others) else None)


def test_backtest_agrees_with_separate_fits(spark, sf0001):
    trips = MonthSource(spark, sf0001).clean()
    starts = [dt.datetime(2025, 3, day) for day in (8, 15, 29)]
    found = backtest_fare_model(trips, [dt.datetime(2000, 1, 1), *starts, dt.datetime(2030, 1, 1)]).collect()
    assert [r["window_start"] for r in found] == [s.date() for s in starts]
    for r, start, end in zip(found, starts, [*starts[1:], dt.datetime(2030, 1, 1)]):
        first = F.lit(str(start)).cast("timestamp_ntz")
        before = model_frame(trips.where(F.col("tpep_pickup_datetime") < first))
        window = model_frame(trips.where((F.col("tpep_pickup_datetime") >= first) & (F.col("tpep_pickup_datetime") < F.lit(str(end)).cast("timestamp_ntz"))))
        expected = evaluate_predictions(predict_fares(fit_fare_model(before), window)).first()
        assert (r["train_rows"], r["test_rows"]) == (before.count(), window.count())
        assert [r[m] for m in ("rmse", "mae", "r2")] == pytest.approx([expected[m] for m in ("rmse", "mae", "r2")], rel=1e-6)


def test_a_window_of_equal_fares_has_no_r2(spark):
    rows = [trip(tpep_pickup_datetime=dt.datetime(2025, 3, day, 8), trip_distance=day / 2, fare_amount=fare, seconds=600)
            for day, fare in [(1, 5.0), (2, 7.0), (3, 8.0), (9, 9.0), (10, 9.0)]]
    trips = trips_df(spark, rows).withColumns({"hour_of_day": F.lit(8), "trip_duration_mins": F.lit(10.0)})
    assert set(FEATURES) | {LABEL} <= set(trips.columns)
    found = backtest_fare_model(trips, [dt.datetime(2025, 3, 8)]).collect()
    assert len(found) == 1 and found[0]["r2"] is None and found[0]["rmse"] >= 0
