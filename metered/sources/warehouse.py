"""The warehouse folder layout and the Parquet and CSV sinks that fill it.

Layout under a warehouse root (any Hadoop-compatible URI):

* ``raw/<yyyy>/<mm>/delivery=<name>/`` - landed raw deliveries, each with its
  own physical schema;
* ``lookup/`` - the zone lookup as one CSV file with a header;
* ``processed/<yyyy>/<mm>/hour_of_day=<h>/`` - the clean month;
* ``exports/<report>/`` - single-file CSV reports.

Every write replaces exactly one month (or one report) through Spark's
static overwrite of that folder, so other months are never touched and a
stale hour folder cannot survive a rerun. Spark's commit protocol makes
task retries after a lost executor safe: only committed task output is
moved into place.
"""

from __future__ import annotations

from itertools import accumulate
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metered.sources.raw_trips import read_raw_trips

PARTITION_COLUMN = "hour_of_day"
DELIVERY_KEY = "delivery"
PROCESSED = "processed"


def month_folder(root: str, area: str, year: int, month: int) -> str:
    """``<root>/<area>/<yyyy>/<mm>``."""
    return f"{root.rstrip('/')}/{area}/{year:04d}/{month:02d}"


def raw_month_folder(root: str, year: int, month: int) -> str:
    return month_folder(root, "raw", year, month)


def processed_month_folder(root: str, year: int, month: int) -> str:
    return month_folder(root, PROCESSED, year, month)


def lookup_folder(root: str) -> str:
    return f"{root.rstrip('/')}/lookup"


def export_folder(root: str, report: str) -> str:
    return f"{root.rstrip('/')}/exports/{report}"


def _file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any Hadoop-compatible file system."""
    fs, hadoop_path = _file_system(spark, path)
    return bool(fs.exists(hadoop_path))


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the immediate subfolders of ``path`` (file system metadata)."""
    fs, hadoop_path = _file_system(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hadoop_path) if s.isDirectory())


def land_deliveries(deliveries: Sequence[tuple[str, DataFrame]], raw_month: str) -> list[str]:
    """Write each raw delivery, unchanged, under ``delivery=<name>``.

    The first write replaces the whole month folder; later deliveries are
    appended beside it, each keeping its own column types. Landing is
    idempotent: a landing stopped between deliveries is repaired by
    landing the month again.
    """
    written = []
    for i, (name, df) in enumerate(deliveries):
        mode = "overwrite" if i == 0 else "append"
        (df.withColumn(DELIVERY_KEY, F.lit(name))
         .write.mode(mode).option("partitionOverwriteMode", "static").partitionBy(DELIVERY_KEY).parquet(raw_month))
        written.append(f"{raw_month}/{DELIVERY_KEY}={name}")
    return written


def landed_delivery_paths(spark: SparkSession, raw_month: str) -> list[str]:
    """Folders of the deliveries landed in a raw month folder."""
    prefix = f"{DELIVERY_KEY}="
    return [f"{raw_month}/{name}" for name in list_subfolders(spark, raw_month)
            if name.startswith(prefix)]


def read_landed_month(spark: SparkSession, raw_month: str) -> DataFrame:
    """R from a landed raw month folder: each delivery read with its schema."""
    paths = landed_delivery_paths(spark, raw_month)
    if not paths:
        raise FileNotFoundError(f"no deliveries under {raw_month}")
    return read_raw_trips(spark, paths)


def write_clean_trips(df: DataFrame, path: str, partition_by: str = PARTITION_COLUMN,
                      rebalance: bool = True) -> None:
    """Replace ``path`` with ``df`` as Parquet partitioned by pickup hour.

    The rebalance hint shuffles rows by hour and lets adaptive execution
    split a busy hour across several writers of the advisory size, so the
    month lands as a few well-sized files per hour instead of up to 24
    small files per input task. Hours without rows get no folder. The whole
    folder is replaced also where the session overwrites partitions dynamically.
    """
    out = df.hint("rebalance", partition_by) if rebalance else df
    (out.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(partition_by).parquet(path))


def one_partition_per_file(trips: DataFrame, files: dict[int, int]) -> DataFrame:
    """Trips with every file to be written in a partition of its own.

    ``files`` says how many each pickup hour gets. No task has more than one
    file's rows, which hashing hours and parts to partitions would not ensure.
    """
    first = dict(zip(files, accumulate(files.values(), initial=0)))
    of_hour = lambda values: F.element_at(F.create_map(*[F.lit(x) for pair in values.items() for x in pair]), F.col(PARTITION_COLUMN))
    part = F.pmod(F.xxhash64("tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance", "total_amount"), of_hour(files))
    return trips.repartitionById(sum(files.values()), (of_hour(first) + part).cast("int"))


def read_clean_trips(spark: SparkSession, path: str) -> DataFrame:
    """Read an hour-partitioned clean folder; hour_of_day comes from the
    folder names, as int, and is the last column."""
    df = spark.read.parquet(path)
    if dict(df.dtypes).get(PARTITION_COLUMN) != "int":
        df = df.withColumn(PARTITION_COLUMN, F.col(PARTITION_COLUMN).cast("int"))
    return df


def verify_output(spark: SparkSession, path: str) -> DataFrame:
    """One row: row_count, column_count and the column names as read back."""
    df = read_clean_trips(spark, path)
    names = df.columns
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count",
        F.lit(len(names)).cast("int").alias("column_count"),
        F.array(*[F.lit(n) for n in names]).alias("columns"),
    )


def partition_row_counts(spark: SparkSession, path: str,
                         partition_by: str = PARTITION_COLUMN) -> DataFrame:
    """Rows stored under each ``partition_by=<value>`` subfolder, ascending.

    Only the partition column is requested, so the scan reads row counts
    from the Parquet footers instead of data pages.
    """
    return (read_clean_trips(spark, path).groupBy(partition_by)
            .agg(F.count(F.lit(1)).alias("rows")).orderBy(partition_by))


def write_report(df: DataFrame, path: str) -> None:
    """Replace ``path`` with one headed CSV file holding ``df`` in order.

    For bounded reports only: ``coalesce(1)`` keeps the sorted partitions
    in order and hands them to a single writer task. Fields are quoted only
    when they hold a comma or quote (quotes doubled), blanks are kept and
    doubles are written in Java's shortest round-trip form (16.0, 13.6).
    """
    (df.coalesce(1).write.mode("overwrite")
     .option("header", True)
     .option("quote", '"')
     .option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("encoding", "UTF-8")
     .csv(path))


def report_lines(spark: SparkSession, path: str, report: str) -> DataFrame:
    """The lines of the CSV written under ``path``: report, line_no, line.

    Each report is one small file read whole, so line numbers are exact.
    """
    files = spark.read.text(path, wholetext=True, pathGlobFilter="*.csv")
    lines = files.select(F.posexplode(F.split(F.col("value"), "\n")).alias("line_no", "line"))
    return (lines
            .where(~((F.col("line") == "") & (F.col("line_no") > 0)))
            .select(F.lit(report).alias("report"), F.col("line_no").cast("int").alias("line_no"),
                    F.regexp_replace("line", "\r$", "").alias("line")))
