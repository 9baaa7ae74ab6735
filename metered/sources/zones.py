"""The taxi zone dimension: reading it from Parquet or from a quoted CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ZONE_COLUMNS = ("locationid", "borough", "zone", "service_zone")


def conform_zones(df: DataFrame) -> DataFrame:
    """Lower-case the lookup's column names and type the id as int."""
    by_key = {name.lower(): name for name in df.columns}
    missing = [c for c in ZONE_COLUMNS if c not in by_key]
    if missing:
        raise ValueError(f"zone lookup lacks columns {missing}")
    return df.select(
        F.col(f"`{by_key['locationid']}`").cast("int").alias("locationid"),
        *[F.col(f"`{by_key[c]}`").alias(c) for c in ZONE_COLUMNS[1:]],
    )


def read_zone_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone lookup stored as Parquet."""
    return conform_zones(spark.read.parquet(path))


def write_zones_csv(zones: DataFrame, path: str) -> None:
    """Write the lookup as one UTF-8 CSV file with a header, strings quoted.

    The lookup is a dimension of a few hundred rows, so a single writer task
    is cheap. Leading and trailing blanks are kept, and 'N/A' stays text.
    With every field quoted, an empty text and a null are both written as
    ``""`` and read back as null; the lookup has neither.
    """
    (zones.coalesce(1).write.mode("overwrite")
     .option("header", True)
     .option("quoteAll", True)
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("encoding", "UTF-8")
     .csv(path))


ZONE_SCHEMA = "locationid int, borough string, zone string, service_zone string"


def read_zones_csv(spark: SparkSession, path: str, infer_schema: bool = True,
                   schema: str | None = None) -> DataFrame:
    """Read a quoted zone CSV with header.

    The labels 'N/A' and 'Unknown' are read as text. With an explicit
    ``schema`` (for example :data:`ZONE_SCHEMA`) nothing is inferred; with
    ``infer_schema`` the id column is typed by a pass over the (small) file;
    otherwise it is read as text and cast to int.
    """
    reader = spark.read.schema(schema) if schema else spark.read.option("inferSchema", infer_schema)
    df = (reader
          .option("header", True)
          .option("multiLine", True)
          .option("ignoreLeadingWhiteSpace", False)
          .option("ignoreTrailingWhiteSpace", False)
          .option("encoding", "UTF-8")
          .csv(path))
    return conform_zones(df)
