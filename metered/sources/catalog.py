"""The clean month as an external SQL table partitioned by pickup hour.

The table is metadata over the hour-partitioned Parquet folder; queries that
filter on ``hour_of_day`` read only the matching partition folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The table's data columns and their SQL types; hour_of_day is the partition.
TRIPS_TABLE_COLUMNS = (
    ("tpep_pickup_datetime", "TIMESTAMP_NTZ"),
    ("tpep_dropoff_datetime", "TIMESTAMP_NTZ"),
    ("passenger_count", "DOUBLE"),
    ("trip_distance", "DOUBLE"),
    ("pulocationid", "INT"),
    ("dolocationid", "INT"),
    ("fare_amount", "DOUBLE"),
    ("tip_amount", "DOUBLE"),
    ("total_amount", "DOUBLE"),
    ("trip_duration_mins", "DOUBLE"),
    ("speed_mph", "DOUBLE"),
)
PARTITION = ("hour_of_day", "INT")


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def qualified(database: str, table: str) -> str:
    return f"{_quote(database)}.{_quote(table)}"


def _table_location(spark: SparkSession, database: str, table: str) -> str | None:
    if not spark.catalog.tableExists(f"{_quote(database)}.{_quote(table)}"):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified(database, table)}").collect()
    for row in rows:
        if row[0] == "Location":
            return row[1]
    return None


def _same_location(a: str, b: str) -> bool:
    def norm(p: str) -> str:
        p = p.rstrip("/")
        return p[len("file:"):] if p.startswith("file:") else p
    return norm(a).lstrip("/") == norm(b).lstrip("/")


def define_trips_table(spark: SparkSession, path: str, database: str = "taxi_warehouse",
                       table: str = "taxi_trips") -> str:
    """Create the database if absent and the external table over ``path``.

    Idempotent: an existing table over the same folder is kept as it is. A
    table of that name over another folder is re-pointed by dropping its
    definition (external, so no data is removed) and creating it again.
    Returns the qualified table name.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}")
    location = _table_location(spark, database, table)
    if location is not None and not _same_location(location, path):
        spark.sql(f"DROP TABLE {qualified(database, table)}")
    columns = ", ".join(f"{_quote(n)} {t}" for n, t in TRIPS_TABLE_COLUMNS + (PARTITION,))
    escaped = path.replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qualified(database, table)} ({columns}) "
        f"USING PARQUET PARTITIONED BY ({_quote(PARTITION[0])}) LOCATION '{escaped}'")
    return qualified(database, table)


def recover_partitions(spark: SparkSession, table: str) -> DataFrame:
    """Register the hour folders that exist and forget those that are gone.

    Returns ``SHOW PARTITIONS``: one row per registered partition.
    """
    spark.sql(f"MSCK REPAIR TABLE {table} SYNC PARTITIONS")
    spark.sql(f"REFRESH TABLE {table}")
    return spark.sql(f"SHOW PARTITIONS {table}")


def register_trips_table(spark: SparkSession, path: str, database: str = "taxi_warehouse",
                         table: str = "taxi_trips") -> str:
    """Define the table and register its partitions; returns its name."""
    name = define_trips_table(spark, path, database, table)
    recover_partitions(spark, name)
    return name


def query_warehouse(spark: SparkSession, sql: str) -> DataFrame:
    """Ad-hoc SQL over registered tables."""
    return spark.sql(sql)


def hours_report_sql(table: str, lo: int, hi: int) -> str:
    """Trips and average fare per pickup hour in [lo, hi] over the table.

    The predicate is on the partition column, so only those hour folders
    are listed and read.
    """
    return (
        "SELECT hour_of_day, count(*) AS trip_count, "
        "CAST(round(avg(CAST(fare_amount AS DECIMAL(18,6))), 2) AS DOUBLE) AS avg_fare "
        f"FROM {table} WHERE hour_of_day BETWEEN {int(lo)} AND {int(hi)} "
        "GROUP BY hour_of_day ORDER BY hour_of_day")
