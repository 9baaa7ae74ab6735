"""Round trips through the warehouse layout, the CSV sinks and the SQL table."""

from __future__ import annotations

import glob
import os
import re

from pyspark.sql import functions as F

from metered.plans import monthly
from metered.plans.inputs import MonthSource
from metered.sources import catalog, warehouse
from metered.sources.zones import read_zones_csv, write_zones_csv


def test_overwrite_replaces_only_the_month(spark, sf0001, scratch_dir):
    month = MonthSource(spark, sf0001)
    clean = month.clean()
    other = warehouse.processed_month_folder(scratch_dir, 2025, 2)
    warehouse.write_clean_trips(clean.where("hour_of_day = 3"), other)
    path = warehouse.processed_month_folder(scratch_dir, 2025, 3)
    # An earlier result with an hour the new data lacks.
    warehouse.write_clean_trips(clean.withColumn("hour_of_day", F.lit(99)), path)
    for _ in range(2):
        result = monthly.clean_month(spark, month.raw(), scratch_dir, 2025, 3)
    hours = sorted(os.path.basename(p) for p in glob.glob(f"{path}/hour_of_day=*"))
    expected = sorted(f"hour_of_day={r[0]}" for r in clean.select("hour_of_day").distinct().collect())
    assert hours == expected
    assert result.written_rows == result.clean_rows == clean.count()
    assert result.raw_rows == month.raw().count()
    assert warehouse.read_clean_trips(spark, other).count() == clean.where("hour_of_day = 3").count()
    back = warehouse.read_clean_trips(spark, path)
    assert back.columns == clean.columns
    assert back.exceptAll(clean).count() == 0 and clean.exceptAll(back).count() == 0


def test_only_clean_rows_are_moved_and_without_derived_measures(spark, sf0001):
    plan = monthly.clean_month_rows(MonthSource(spark, sf0001).raw())._jdf.queryExecution().optimizedPlan().toString()
    above, moved = re.split("RebalancePartitions", plan)
    assert "AS speed_mph" in above and "Filter" not in above
    assert "Filter" in moved and "AS speed_mph" not in moved


def test_zone_csv_round_trip_keeps_labels(spark, scratch_dir):
    # Made-up lookup rows with the awkward labels the real lookup carries.
    zones = spark.createDataFrame(
        [(1, "N/A", "Zoné/Ünïcode", "N/A"), (2, "Unknown", "N/A", "Airports"),
         (3, " Padded ", 'Quote "Q", comma', "")],
        "locationid int, borough string, zone string, service_zone string")
    write_zones_csv(zones, f"{scratch_dir}/lookup")
    assert len(glob.glob(f"{scratch_dir}/lookup/*.csv")) == 1
    back = read_zones_csv(spark, f"{scratch_dir}/lookup")
    assert dict(back.dtypes)["locationid"] == "int"
    by_id = {r["locationid"]: r for r in back.collect()}
    for row in zones.collect():
        got = by_id[row["locationid"]]
        assert (got["borough"], got["zone"]) == (row["borough"], row["zone"])
    # With every field quoted, empty text and null are both written as "".
    assert by_id[3]["service_zone"] is None
    assert by_id[1]["service_zone"] == "N/A" and by_id[2]["service_zone"] == "Airports"


def test_report_is_one_ordered_csv_file(spark, sf0001, scratch_dir):
    month = MonthSource(spark, sf0001)
    written = monthly.export_reports(spark, month.clean(), month.zones(), scratch_dir)
    for name, path in written.items():
        files = glob.glob(f"{path}/*.csv")
        assert len(files) == 1, name
    lines = open(glob.glob(f"{written['trips_by_hour']}/*.csv")[0], encoding="utf-8").read().splitlines()
    assert lines[0] == "hour_of_day,trip_count,avg_fare,avg_distance,avg_duration"
    hours = [int(line.split(",")[0]) for line in lines[1:]]
    assert hours == sorted(hours)
    assert all("." in line.split(",")[2] for line in lines[1:])
    exported = monthly.exported_lines(spark, written)
    first = exported.where("report = 'top_pickup_zones' AND line_no = 0").first()
    assert first["line"] == "Zone,Borough,pickup_count,avg_fare"


def test_sql_table_registration_and_partition_pruning(spark, sf0001, scratch_dir):
    month = MonthSource(spark, sf0001)
    result = monthly.clean_month(spark, month.raw(), scratch_dir, 2025, 3)
    table = catalog.define_trips_table(spark, result.path, "test_wh")
    assert spark.table(table).count() == 0          # no partitions registered yet
    parts = sorted(r[0] for r in catalog.recover_partitions(spark, table).collect())
    assert parts == sorted(f"hour_of_day={h}" for (h,) in
                           month.clean().select("hour_of_day").distinct().collect())
    name = catalog.register_trips_table(spark, result.path, "test_wh")   # rerun is a no-op
    assert spark.table(name).count() == month.clean().count()
    hours = catalog.query_warehouse(spark, catalog.hours_report_sql(name, 17, 19))
    plan = hours._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*hour_of_day#\d+ >= 17", plan)
    assert [r["hour_of_day"] for r in hours.collect()] == [17, 18, 19]


def test_ingest_replaces_the_month_only(spark, sf0001, scratch_dir):
    month = MonthSource(spark, sf0001)
    deliveries = [(n, spark.read.parquet(p)) for n, p in zip(month.trip_files, month.trip_paths())]
    monthly.ingest_month(spark, deliveries[:1], month.zones(), scratch_dir, 2025, 2)
    for _ in range(2):
        ingest = monthly.ingest_month(spark, deliveries, month.zones(), scratch_dir, 2025, 3)
    counts = {r["dataset"]: r["rows"] for r in monthly.landed_counts(spark, ingest).collect()}
    assert counts == {"raw_trips": month.raw().count(), "zone_lookup": 265}
    feb = warehouse.read_landed_month(spark, warehouse.raw_month_folder(scratch_dir, 2025, 2))
    assert feb.count() == deliveries[0][1].count()
    landed = warehouse.read_landed_month(spark, ingest.raw_month)
    assert landed.exceptAll(month.raw()).count() == 0


def test_rewriting_a_month_replaces_all_of_it_under_dynamic_overwrite(spark, sf0001, scratch_dir):
    month = MonthSource(spark, sf0001)
    deliveries = [(n, spark.read.parquet(p)) for n, p in zip(month.trip_files, month.trip_paths())]
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        for _ in range(2):
            ingest = monthly.ingest_month(spark, deliveries, month.zones(), scratch_dir, 2025, 3)
        assert warehouse.read_landed_month(spark, ingest.raw_month).count() == month.raw().count()
        path = f"{scratch_dir}/clean"
        warehouse.write_clean_trips(month.clean(), path)
        warehouse.write_clean_trips(month.clean().where("hour_of_day = 9"), path)
        assert [r["hour_of_day"] for r in warehouse.partition_row_counts(spark, path).collect()] == [9]
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_a_line_break_in_a_zone_name_is_read_back(spark, scratch_dir):
    # A made-up zone name.
    zones = spark.createDataFrame([(1, "North", "Pier\nEast", "Core Zone")], "locationid int, borough string, zone string, service_zone string")
    write_zones_csv(zones, f"{scratch_dir}/zones")
    assert read_zones_csv(spark, f"{scratch_dir}/zones").select("zone").collect()[0][0] == "Pier\nEast"
