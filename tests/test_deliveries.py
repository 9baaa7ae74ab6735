"""Merging, filing and compacting stored months, also when a job stops midway."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from metered.operators import cleaning, fare_model
from metered.plans import delivery_jobs
from metered.plans.inputs import MonthSource
from metered.sources import deliveries, moves, warehouse
from metered.sources.raw_trips import read_raw_trips
from tests.conftest import trip, trips_df


def rows_of(df, columns=None):
    """Rows and how often each occurs; NaN equals itself as text, and -0.0 is 0.0."""
    return Counter(tuple(str(v + 0.0) if isinstance(v, float) else v for v in r) for r in df.select(*(columns or df.columns)).collect())


def stop_after(monkeypatch, steps: int):
    """Let the next job move ``steps`` files or folders, then fail."""
    real, left = moves._rename, [steps]

    def rename(*args):
        if not left[0]:
            raise KeyboardInterrupt
        left[0] -= 1
        real(*args)

    monkeypatch.setattr(moves, "_rename", rename)


@pytest.fixture()
def deliveries_of(spark):
    def read(folder):
        source = MonthSource(spark, folder)
        main, late = (read_raw_trips(spark, p) for p in source.trip_paths())
        return source, main, late
    return read


@pytest.mark.parametrize("folder_name", ["sf0001", "odd"])
def test_merged_month_holds_each_trip_once(spark, request, deliveries_of, folder_name):
    folder = request.getfixturevalue(folder_name)
    source, main, late = deliveries_of(folder)
    merged = delivery_jobs.merge_late_delivery(spark, folder)
    clean = source.clean()
    assert merged.columns == clean.columns and merged.dtypes == clean.dtypes
    known = set(rows_of(main))
    width = len(main.columns)
    late_clean = cleaning.clean_trips(late)
    expected = rows_of(cleaning.clean_trips(main).withColumn("cbd_congestion_fee", F.lit(None).cast("double")), clean.columns)
    expected += Counter({r[:-width]: n for r, n in rows_of(late_clean, [*clean.columns, *main.columns]).items() if r[-width:] not in known})
    assert rows_of(merged) == expected


def test_merging_again_changes_nothing_even_after_a_stop(spark, sf0001, deliveries_of, scratch_dir, monkeypatch):
    _, main, late = deliveries_of(sf0001)
    warehouse.write_clean_trips(cleaning.clean_trips(main), scratch_dir)
    stored = deliveries.read_stored_trips(spark, scratch_dir)
    clean_columns, before = stored.columns, rows_of(stored)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        stop_after(patch, 5)
        delivery_jobs.merge_delivery(spark, late, "late", scratch_dir, main.columns)
    results = [delivery_jobs.merge_delivery(spark, late, "late", scratch_dir, main.columns) for _ in range(2)]
    merged = rows_of(deliveries.read_stored_trips(spark, scratch_dir), clean_columns)
    result = results[0]
    assert results[0] == results[1] and before <= merged and sum(merged.values()) == sum(before.values()) + result.added
    assert result.received == late.count() == result.rejected + result.resent + result.added and result.resent and result.added
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        stop_after(patch, 30)
        delivery_jobs.merge_delivery(spark, late, "late", scratch_dir, main.columns)
    delivery_jobs.merge_delivery(spark, late, "late", scratch_dir, main.columns)
    assert rows_of(deliveries.read_stored_trips(spark, scratch_dir), clean_columns) == merged


def test_equal_rows_of_other_deliveries_count_once_within_one_each_time(spark, scratch_dir):
    odd = dict(ratecodeid=None, extra=float("nan"), tolls_amount=-0.0)
    warehouse.write_clean_trips(cleaning.clean_trips(trips_df(spark, [trip(**odd), trip(**odd)])), scratch_dir)
    late = trips_df(spark, [trip(**odd | dict(tolls_amount=0.0)), trip(ratecodeid=None), trip(ratecodeid=None), trip(fare_amount=-1.0)])
    result = delivery_jobs.merge_delivery(spark, late, "late", scratch_dir, late.columns)
    assert (result.received, result.rejected, result.resent, result.added) == (4, 1, 1, 2)


def test_filing_replaces_only_the_deliverys_own_trips(spark, sf0001, scratch_dir, monkeypatch):
    clean = MonthSource(spark, sf0001).clean()
    other = clean.where("hour_of_day < 3")
    delivery_jobs.file_trips(spark, other, "other feed", scratch_dir)
    delivery_jobs.file_trips(spark, clean, "feed", scratch_dir)
    fewer = clean.where("hour_of_day > 20 AND month(tpep_pickup_datetime) = 3")
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        stop_after(patch, 20)
        delivery_jobs.file_trips(spark, fewer, "feed", scratch_dir)
    for trips in (clean, fewer):
        filed = delivery_jobs.file_trips(spark, trips, "feed", scratch_dir)
        assert rows_of(filed, clean.columns) == rows_of(trips)
        assert filed.where("pickup_year <> year(tpep_pickup_datetime) OR pickup_month <> month(tpep_pickup_datetime)").count() == 0
    again = deliveries.read_filed_trips(spark, f"{scratch_dir}/processed", "other feed")
    assert rows_of(again, clean.columns) == rows_of(other)
    assert delivery_jobs.file_trips(spark, clean.limit(0), "feed", scratch_dir).count() == 0


@pytest.mark.parametrize("steps", [0, 1, 20, 40, 48])
def test_compaction_keeps_all_rows_wherever_it_stops(spark, sf0001, scratch_dir, monkeypatch, steps):
    path, neighbour = f"{scratch_dir}/2025/03", f"{scratch_dir}/2025/02"
    clean = MonthSource(spark, sf0001).clean()
    for part in range(3):
        clean.where(F.pmod(F.xxhash64("*"), F.lit(3)) == part).write.mode("append").partitionBy("hour_of_day").parquet(path)
    clean.where("hour_of_day = 5").write.partitionBy("hour_of_day").parquet(neighbour)
    untouched = sorted(os.listdir(f"{neighbour}/hour_of_day=5"))
    expected = rows_of(clean)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        stop_after(patch, steps)
        deliveries.compact_month(spark, path)
    counts = deliveries.compact_month(spark, path).collect()
    stored = warehouse.read_clean_trips(spark, path)
    assert rows_of(stored) == expected and stored.dtypes == clean.dtypes
    assert {r["files_after"] for r in counts} == {1} and sum(r["trips"] for r in counts) == clean.count()
    assert [r["hour_of_day"] for r in counts] == sorted(r["hour_of_day"] for r in counts)
    assert sorted(os.listdir(f"{neighbour}/hour_of_day=5")) == untouched


def test_large_hours_keep_several_files_and_a_compact_month_is_left_alone(spark, sf0001, scratch_dir):
    clean = MonthSource(spark, sf0001).clean()
    path = f"{scratch_dir}/month"
    clean.repartition(6).write.partitionBy("hour_of_day").parquet(path)
    first = deliveries.compact_month(spark, path, target_bytes=15_000).collect()
    assert max(r["files_after"] for r in first) > 1 and all(r["files_after"] <= r["files_before"] for r in first)
    deliveries.compact_month(spark, path).collect()
    files = {f for _, _, names in os.walk(path) for f in names}
    again = deliveries.compact_month(spark, path).collect()
    assert all(r["files_before"] == r["files_after"] == 1 for r in again) and {f for _, _, names in os.walk(path) for f in names} == files


def test_no_task_writes_more_than_one_file(spark, sf0001):
    files = {hour: 1 + hour % 3 for hour in range(24)}
    spread = warehouse.one_partition_per_file(MonthSource(spark, sf0001).clean(), files)
    hours = spread.groupBy(F.spark_partition_id().alias("task")).agg(F.collect_set("hour_of_day").alias("hours")).collect()
    assert all(len(r["hours"]) == 1 for r in hours)
    assert Counter(r["hours"][0] for r in hours) == files


def test_a_compacted_delivery_stays_in_the_month(spark, sf0001, deliveries_of, scratch_dir):
    _, main, late = deliveries_of(sf0001)
    warehouse.write_clean_trips(cleaning.clean_trips(main), scratch_dir)
    delivery_jobs.merge_delivery(spark, late, "late", scratch_dir, main.columns)
    merged = rows_of(deliveries.read_stored_trips(spark, scratch_dir))
    deliveries.compact_month(spark, scratch_dir)
    assert delivery_jobs.merge_delivery(spark, late, "late", scratch_dir, main.columns).added is None
    assert rows_of(deliveries.read_stored_trips(spark, scratch_dir)) == merged


def test_rejected_and_clean_trips_make_up_the_month(spark, odd, scratch_dir):
    source = MonthSource(spark, odd)
    for _ in range(2):
        rejected = delivery_jobs.quarantine_rejected_trips(spark, odd, scratch_dir)
    raw = source.raw()
    assert rows_of(rejected, raw.columns) + rows_of(source.clean(), raw.columns) == rows_of(raw)
    per_rule = {r[0]: r[1] for r in rejected.select(F.explode("failed_rules").alias("rule")).groupBy("rule").count().collect()}
    counted = {r["rule"]: r["failed"] for r in cleaning.rule_violation_counts(raw).collect()}
    assert per_rule == {rule: n for rule, n in counted.items() if n}


def test_a_delivery_is_scored_with_the_saved_model_only(spark, sf0001, deliveries_of, scratch_dir, monkeypatch):
    _, main, late = deliveries_of(sf0001)
    with pytest.raises(Exception, match="(?i)not exist"):
        delivery_jobs.score_delivery(late, f"{scratch_dir}/no_model")
    model = fare_model.fit_fare_model(fare_model.model_frame(cleaning.clean_trips(main)))
    fare_model.save_model(model, f"{scratch_dir}/model")
    monkeypatch.setattr(fare_model, "fit_fare_model", None)
    scored = delivery_jobs.score_late_delivery(spark, sf0001, f"{scratch_dir}/model")
    intercept, *weights = (c for _, c in fare_model.coefficient_rows(model))
    rows = scored.collect()
    assert len(rows) == fare_model.model_frame(cleaning.clean_trips(late)).count() > 0
    for r in rows:
        assert r["prediction"] == pytest.approx(intercept + sum(w * r[f] for w, f in zip(weights, fare_model.FEATURES)))
