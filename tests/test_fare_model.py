"""The fare model against an independent NumPy solve of its objective."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Observation
from pyspark.sql import functions as F

from metered.operators import fare_model
from metered.plans import model_jobs, monthly
from metered.plans.inputs import MonthSource


def elastic_net_reference(x: np.ndarray, y: np.ndarray, reg=0.1, alpha=0.8, iters=20000):
    """Coordinate descent on the standardised elastic-net objective."""
    mean_x, sd_x = x.mean(axis=0), x.std(axis=0)
    mean_y, sd_y = y.mean(), y.std()
    keep = sd_x > 0
    z = np.zeros_like(x)
    z[:, keep] = (x[:, keep] - mean_x[keep]) / sd_x[keep]
    u = (y - mean_y) / sd_y
    lam1, lam2 = reg / sd_y * alpha, reg / sd_y * (1 - alpha)
    n, p = z.shape
    w = np.zeros(p)
    col_sq = (z * z).sum(axis=0) / n
    resid = u - z @ w
    for _ in range(iters):
        delta = 0.0
        for j in range(p):
            if not keep[j]:
                continue
            rho = (z[:, j] @ resid) / n + col_sq[j] * w[j]
            new = np.sign(rho) * max(abs(rho) - lam1, 0.0) / (col_sq[j] + lam2)
            resid -= z[:, j] * (new - w[j])
            delta = max(delta, abs(new - w[j]))
            w[j] = new
        if delta < 1e-13:
            break
    coef = np.where(keep, w * sd_y / np.where(keep, sd_x, 1.0), 0.0)
    return mean_y - coef @ mean_x, coef


@pytest.fixture(scope="module")
def frame(spark, sf0001):
    return fare_model.model_frame(MonthSource(spark, sf0001).clean()).cache()


def test_fit_matches_numpy_solve(spark, frame):
    model = fare_model.fit_fare_model(frame)
    pdf = frame.toPandas()
    x = pdf[list(fare_model.FEATURES)].to_numpy(dtype=float)
    y = pdf[fare_model.LABEL].to_numpy(dtype=float)
    intercept, coef = elastic_net_reference(x, y)
    got = dict(fare_model.coefficient_rows(model))
    assert got["intercept"] == pytest.approx(intercept, rel=1e-4, abs=1e-4)
    for name, c in zip(fare_model.FEATURES, coef):
        assert got[name] == pytest.approx(c, rel=1e-4, abs=1e-4)


def test_metrics_match_numpy(spark, frame):
    model = fare_model.fit_fare_model(frame)
    scored = fare_model.predict_fares(model, frame)
    m = fare_model.evaluate_predictions(scored).first()
    pdf = scored.toPandas()
    e = pdf["fare_amount"] - pdf["prediction"]
    assert m["rmse"] == pytest.approx(float(np.sqrt((e ** 2).mean())), rel=1e-9)
    assert m["mae"] == pytest.approx(float(e.abs().mean()), rel=1e-9)
    assert m["r2"] == pytest.approx(1 - float((e ** 2).mean()) / float(pdf["fare_amount"].var(ddof=0)), rel=1e-9)
    from pyspark.ml.evaluation import RegressionEvaluator
    ev = RegressionEvaluator(labelCol="fare_amount", predictionCol="prediction")
    assert m["rmse"] == pytest.approx(ev.evaluate(scored), rel=1e-9)


def test_split_is_disjoint_complete_and_near_weights(spark, frame):
    labelled = fare_model.assign_split(frame, (0.8, 0.2), 42).cache()
    n = frame.count()
    parts = {r["split"]: r["count"] for r in labelled.groupBy("split").count().collect()}
    assert sum(parts.values()) == n
    assert abs(parts["test"] / n - 0.2) <= 3 * (0.16 / n) ** 0.5
    assert labelled.drop("split").exceptAll(frame).count() == 0
    assert frame.exceptAll(labelled.drop("split")).count() == 0
    again = fare_model.assign_split(frame, (0.8, 0.2), 42)
    assert again.groupBy("split").count().collect() == labelled.groupBy("split").count().collect()


def test_saved_model_scores_identically(spark, frame, scratch_dir):
    model = fare_model.fit_fare_model(frame)
    path = f"{scratch_dir}/model"
    fare_model.save_model(model, path)
    fare_model.save_model(model, path)   # overwrites
    loaded = fare_model.load_model(path)
    a = fare_model.predict_fares(model, frame).withColumn("i", F.monotonically_increasing_id())
    b = fare_model.predict_fares(loaded, frame).withColumn("i", F.monotonically_increasing_id())
    diff = a.alias("a").join(b.alias("b"), "i").where(F.col("a.prediction") != F.col("b.prediction"))
    assert diff.count() == 0


def test_training_job_reports_everything(spark, sf0001, scratch_dir):
    result = monthly.train_fare_model(spark, MonthSource(spark, sf0001).clean(), f"{scratch_dir}/m")
    names = [n for n, _ in result.as_rows()]
    assert names == ["train_rows", "test_rows", "intercept"] + [f"coef_{f}" for f in fare_model.FEATURES] + [
        "rmse", "mae", "r2"]
    assert result.train_rows + result.test_rows == result.rows_after
    assert fare_model.load_model(f"{scratch_dir}/m") is not None


def test_formula_comparison_single_pass_matches_columns(spark, sf0001):
    clean = MonthSource(spark, sf0001).clean()
    priced = fare_model.apply_fare_formula(clean).toPandas()
    rows = {r["formula"]: r for r in fare_model.fare_formula_comparison(clean).collect()}
    for name, col in (("published", "published_fare"), ("meter", "meter_fare")):
        e = priced["fare_amount"] - priced[col]
        assert rows[name]["rmse"] == pytest.approx(float(np.sqrt((e ** 2).mean())), rel=1e-9)
        assert rows[name]["mae"] == pytest.approx(float(e.abs().mean()), rel=1e-9)


def test_prediction_column_equals_model_output(spark, frame):
    model = fare_model.fit_fare_model(frame)
    scored = fare_model.predict_fares(model, frame).withColumn("expr", fare_model.prediction_column(model))
    worst = scored.select(F.max(F.abs(F.col("prediction") - F.col("expr")))).first()[0]
    assert worst < 1e-9


def test_training_metrics_equal_scoring_the_test_part(spark, sf0001):
    clean = MonthSource(spark, sf0001).clean()
    result = monthly.train_fare_model(spark, clean, None)
    test = monthly.test_part(clean)
    assert test.count() == result.test_rows
    m = fare_model.evaluate_predictions(fare_model.predict_fares(result.model, test)).first()
    for k in ("rmse", "mae", "r2"):
        assert m[k] == pytest.approx(result.metrics[k], rel=1e-9)


def test_keyed_split_is_repeatable_and_follows_keys(spark):
    df = spark.range(0, 20_000).withColumn("k", F.col("id") % 1000)
    a = fare_model.assign_split(df, (0.8, 0.2), 42, key=["k"])
    b = fare_model.assign_split(df.repartition(7), (0.8, 0.2), 42, key=["k"])
    assert a.exceptAll(b).count() == 0
    per_key = a.groupBy("k").agg(F.countDistinct("split").alias("parts"))
    assert per_key.where("parts > 1").count() == 0
    share = a.where("split = 'test'").count() / 20_000
    assert abs(share - 0.2) < 0.06


def test_drop_incomplete_counts_nan_as_missing(spark):
    # Made-up rows: one complete, one with NaN, one with null.
    df = spark.createDataFrame([(1.0, 2), (float("nan"), 3), (None, 4)], "a double, b int")
    assert fare_model.drop_incomplete(df).count() == 1
    assert fare_model.drop_incomplete(df, ["b"]).count() == 3


def test_sample_predictions_come_from_the_test_part(spark, sf0001):
    from metered.plans import model_jobs
    sample = model_jobs.sample_predictions(spark, sf0001).collect()
    clean = MonthSource(spark, sf0001).clean()
    result = monthly.train_fare_model(spark, clean, None)
    scored = fare_model.predict_fares(result.model, monthly.test_part(clean)).collect()
    candidates = {}
    for r in scored:
        key = (r["trip_distance"], r["hour_of_day"], r["trip_duration_mins"], r["fare_amount"])
        candidates.setdefault(key, []).append(r["prediction"])
    assert 0 < len(sample) <= 10
    for row in sample:
        key = (row["trip_distance"], row["hour_of_day"], row["trip_duration_mins"], row["fare_amount"])
        assert key in candidates
        assert any(abs(p - row["prediction"]) < 1e-9 for p in candidates[key])


def test_residuals_by_zone_match_a_direct_computation(spark, sf0001):
    month = MonthSource(spark, sf0001)
    clean = month.clean()
    model = fare_model.fit_fare_model(fare_model.model_frame(clean))
    got = {(r["Zone"], r["Borough"]): r for r in
           fare_model.fare_residuals_by_zone(clean, month.zones(), model).collect()}
    scored = fare_model.predict_fares(model, fare_model.model_frame(clean)).toPandas()
    zones = month.zones().toPandas()
    merged = scored.merge(zones, left_on="pulocationid", right_on="locationid")
    merged["e"] = merged["fare_amount"] - merged["prediction"]
    for (zone, borough), g in merged.groupby(["zone", "borough"]):
        row = got[(zone, borough)]
        assert row["trips"] == len(g)
        assert row["mean_error"] == pytest.approx(g["e"].mean(), rel=1e-9, abs=1e-9)
        assert row["rmse"] == pytest.approx(float(np.sqrt((g["e"] ** 2).mean())), rel=1e-9)
    assert len(got) == merged.groupby(["zone", "borough"]).ngroups


def test_training_split_is_the_same_for_every_file_layout(spark, sf0001):
    clean = MonthSource(spark, sf0001).clean()
    test = lambda df: monthly.test_part(df)
    assert test(clean).exceptAll(test(clean.repartition(13))).count() == 0
    assert 0.1 < test(clean).count() / clean.count() < 0.3


def test_counts_can_be_read_once_the_result_is_there(spark, odd):
    clean = MonthSource(spark, odd).clean()
    frame, split = Observation(), Observation()
    kept = len(model_jobs.model_frame(spark, odd, frame).collect())
    parts = {r["split"] for r in model_jobs.train_test_split(spark, odd, split).collect()}
    assert frame.get == {"rows_before": clean.count(), "rows_after": kept}
    assert parts == {"train", "test"} and sum(split.get.values()) == kept and min(split.get.values()) > 0


def test_features_are_assembled_in_order(spark):
    row = spark.createDataFrame([(1.5, 7, 10, 20, 3.25, 2.0, "kept")], "trip_distance double, hour_of_day int, pulocationid int, "
                                "dolocationid int, trip_duration_mins double, passenger_count double, other string")
    found = fare_model.assemble_features(row).select("other", vector_to_array("features")).first()
    assert tuple(found) == ("kept", [1.5, 7.0, 10.0, 20.0, 3.25, 2.0])
