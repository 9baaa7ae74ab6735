"""Month queries that profile the raw inputs as stored.

Each takes a session and a month's input folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metered.operators import profiling
from metered.plans.inputs import MonthSource


def stored_tables(month: MonthSource) -> dict[str, DataFrame]:
    """Each input table exactly as stored (own column names and types)."""
    spark = month.spark
    tables = {name: spark.read.parquet(path) for name, path in zip(month.trip_files, month.trip_paths())}
    tables[month.zone_file] = spark.read.parquet(month.zone_path())
    return tables


def _trip_tables(month: MonthSource) -> dict[str, DataFrame]:
    tables = stored_tables(month)
    tables.pop(month.zone_file)
    return tables


def profile_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and columns of each input table."""
    return profiling.profile_shape(stored_tables(MonthSource(spark, folder)))


def profile_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Column positions, names and types of each input table as read."""
    return profiling.profile_schema(spark, stored_tables(MonthSource(spark, folder)))


def profile_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values (null or NaN) per column of each input table."""
    return profiling.profile_nulls(stored_tables(MonthSource(spark, folder)))


def profile_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Summary with exact quartiles of fare, distance, passengers and tip."""
    return profiling.profile_numeric(MonthSource(spark, folder).raw())


def profile_numeric_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Summary with approximate quartiles, for inputs of any size."""
    return profiling.profile_numeric_approx(MonthSource(spark, folder).raw())


def distinct_boroughs(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct borough names of the zone lookup."""
    return profiling.distinct_values(MonthSource(spark, folder).zones(), "borough", "Borough")


def validate_raw_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Required trip columns per raw table: declared and stored type, status."""
    return profiling.validate_raw_schema(spark, _trip_tables(MonthSource(spark, folder)))


def profile_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """All input profiles in one long table: section, table_name, item, metric, value."""
    month = MonthSource(spark, folder)
    tables = stored_tables(month)
    as_text = F.col("value").cast("string")
    shape = (profiling.profile_shape(tables)
             .select("table_name", F.inline(F.array(
                 F.struct(F.lit("rows").alias("metric"), F.col("rows").cast("string").alias("value")),
                 F.struct(F.lit("columns").alias("metric"), F.col("columns").cast("string").alias("value")))))
             .select(F.lit("shape").alias("section"), "table_name", F.lit(None).cast("string").alias("item"),
                     "metric", "value"))
    schema = (profiling.profile_schema(spark, tables)
              .select(F.lit("schema").alias("section"), "table_name", F.col("column_name").alias("item"),
                      F.lit("data_type").alias("metric"), F.col("data_type").alias("value")))
    nulls = (profiling.profile_nulls(tables)
             .select(F.lit("nulls").alias("section"), "table_name", F.col("column_name").alias("item"),
                     F.lit("missing").alias("metric"), F.col("missing").cast("string").alias("value")))
    metrics = ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]
    numeric = (profiling.profile_numeric(month.raw())
               .select("column_name", F.inline(F.array(*[
                   F.struct(F.lit(m).alias("metric"), F.col(m).cast("string").alias("value"))
                   for m in metrics])))
               .select(F.lit("numeric").alias("section"), F.lit("raw_trips").alias("table_name"),
                       F.col("column_name").alias("item"), "metric", "value"))
    boroughs = (profiling.distinct_values(month.zones(), "borough", "value")
                .select(F.lit("boroughs").alias("section"), F.lit(month.zone_file).alias("table_name"),
                        F.lit("borough").alias("item"), F.lit("distinct").alias("metric"), as_text.alias("value")))
    return shape.unionByName(schema).unionByName(nulls).unionByName(numeric).unionByName(boroughs)
