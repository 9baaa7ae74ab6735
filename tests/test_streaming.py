"""Streaming jobs survive restarts and end with the batch results."""

from __future__ import annotations

import glob
import os
import time

from pyspark.sql import functions as F

from metered.operators import reports
from metered.plans.inputs import MonthSource
from metered.streaming import trips as streaming


def _land_in_three_arrivals(spark, month, landing):
    """One step per arrival of every delivery (split by pickup day).

    Files of later arrivals are ten and twenty days older than the first ones.
    """
    sources = [(name, spark.read.parquet(path)) for name, path in zip(month.trip_files, month.trip_paths())]
    feeds = [streaming.Feed(f"{landing}/{name}", df.schema) for name, df in sources]
    day = F.coalesce(F.dayofmonth("tpep_pickup_datetime"), F.lit(0))
    cuts = [(0, 10), (10, 20), (20, 99)]

    def arrive(age: int, lo: int, hi: int) -> None:
        for (_, df), feed in zip(sources, feeds):
            before = set(glob.glob(f"{feed.folder}/*.parquet"))
            df.where((day >= lo) & (day < hi)).write.mode("append").parquet(feed.folder)
            for path in set(glob.glob(f"{feed.folder}/*.parquet")) - before:
                os.utime(path, (time.time() - age * 86400,) * 2)

    return feeds, [lambda age=10 * i, lo=lo, hi=hi: arrive(age, lo, hi) for i, (lo, hi) in enumerate(cuts)]


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_clean_stream_restarts_without_loss_or_repeats(spark, sf0001, scratch_dir):
    month = MonthSource(spark, sf0001)
    feeds, arrivals = _land_in_three_arrivals(spark, month, f"{scratch_dir}/landing")
    table, checkpoint = f"{scratch_dir}/clean", f"{scratch_dir}/cp"
    for arrive in arrivals:
        arrive()
        _run(streaming.stream_clean_trips(spark, feeds, table, checkpoint, max_files_per_trigger=1))
    # A restart with nothing new must not append anything.
    _run(streaming.stream_clean_trips(spark, feeds, table, checkpoint))
    got = streaming.read_stream_table(spark, table)
    expected = month.clean()
    assert got.columns == expected.columns
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_large_arrivals_are_cleaned_in_bounded_batches(spark, sf0001, scratch_dir):
    month = MonthSource(spark, sf0001)
    feeds, arrivals = _land_in_three_arrivals(spark, month, f"{scratch_dir}/landing")
    for arrive in arrivals:
        arrive()
    query = streaming.stream_clean_trips(spark, feeds, f"{scratch_dir}/clean", f"{scratch_dir}/cp", max_bytes_per_trigger=1)
    _run(query)
    assert len([p for p in query.recentProgress if p["numInputRows"]]) > 1
    assert streaming.read_stream_table(spark, f"{scratch_dir}/clean").count() == month.clean().count()


def test_hourly_stream_equals_batch_report(spark, sf0001, scratch_dir):
    month = MonthSource(spark, sf0001)
    feeds, arrivals = _land_in_three_arrivals(spark, month, f"{scratch_dir}/landing")
    report, checkpoint = f"{scratch_dir}/hourly", f"{scratch_dir}/cp"
    for arrive in arrivals:
        arrive()
        _run(streaming.stream_trips_by_hour(spark, feeds, report, checkpoint))
    _run(streaming.stream_trips_by_hour(spark, feeds, report, checkpoint))
    got = spark.read.parquet(report).orderBy("hour_of_day").collect()
    assert got == reports.trips_by_hour(month.clean()).collect()


def test_zone_count_stream_equals_batch_counts(spark, sf0001, scratch_dir):
    month = MonthSource(spark, sf0001)
    feeds, arrivals = _land_in_three_arrivals(spark, month, f"{scratch_dir}/landing")
    counts, checkpoint = f"{scratch_dir}/zones", f"{scratch_dir}/cp"
    for arrive in arrivals:
        arrive()
        _run(streaming.stream_pickup_zone_counts(spark, feeds, month.zones(), counts, checkpoint))
    got = sorted(tuple(r) for r in spark.read.parquet(counts).collect())
    batch = reports.top_pickup_zones(month.clean(), month.zones(), k=10_000)
    assert got == sorted((r["Zone"], r["Borough"], r["pickup_count"]) for r in batch.collect())


def test_files_of_a_batch_do_not_grow_with_its_tasks(spark, sf0001, scratch_dir):
    month = MonthSource(spark, sf0001)
    df = spark.read.parquet(month.trip_paths()[0])
    for files in (1, 12):
        landing, table = f"{scratch_dir}/landing{files}", f"{scratch_dir}/clean{files}"
        df.repartition(files).write.parquet(landing)
        _run(streaming.stream_clean_trips(spark, [streaming.Feed(landing, df.schema)], table, f"{scratch_dir}/cp{files}"))
        assert len(glob.glob(f"{table}/*/*.parquet")) <= 24 * streaming.FILES_PER_HOUR
