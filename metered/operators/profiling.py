"""Profiling the raw inputs: shape, schema, numeric summaries, missing
values and distinct labels, plus a check of the required trip columns.

Data profiles are single aggregations over the table (combined map-side);
schema profiles read only Parquet footers.
"""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metered.operators.quantiles import quantiles_from_counts, value_counts
from metered.sources.checkpoints import materialize
from metered.sources.raw_trips import REQUIRED_COLUMNS

# Columns summarised by the numeric profile.
NUMERIC_PROFILE_COLUMNS = ("fare_amount", "trip_distance", "passenger_count", "tip_amount")
QUARTILES = (0.25, 0.5, 0.75)
APPROX_ACCURACY = 10_000

_FLOATING = (T.FloatType, T.DoubleType)


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def profile_shape(tables: Mapping[str, DataFrame]) -> DataFrame:
    """table_name, rows, columns for each table (one count per table)."""
    return _union_all([
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", F.lit(len(df.columns)).cast("int").alias("columns"))
        for name, df in tables.items()])


def profile_schema(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """table_name, position, column_name, data_type as read (footer metadata)."""
    rows = [(name, i, f.name, f.dataType.simpleString())
            for name, df in tables.items() for i, f in enumerate(df.schema.fields, start=1)]
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string")


def profile_nulls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """table_name, column_name, missing: nulls, and NaN in floating columns.

    One aggregate per table; empty strings and 'N/A' are values.
    """
    frames = []
    for name, df in tables.items():
        counters = []
        for i, f in enumerate(df.schema.fields):
            col = F.col(f"`{f.name}`")
            missing = col.isNull()
            if isinstance(f.dataType, _FLOATING):
                missing = missing | F.isnan(col)
            counters.append(F.count_if(missing).alias(f"m{i}"))
        rows = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"m{i}").alias("missing"))
                         for i, f in enumerate(df.schema.fields)])
        frames.append(df.agg(*counters).select(F.inline(rows))
                      .select(F.lit(name).alias("table_name"), "column_name", "missing"))
    return _union_all(frames)


def _long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value) for each listed column's non-null, non-NaN values."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
                      for c in columns])
    return (df.select(F.inline(pairs))
            .where(F.col("value").isNotNull() & ~F.isnan("value")))


def _column_list(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per profiled column, ordered, so empty columns still appear."""
    names = F.array(*[F.struct(F.lit(i).alias("pos"), F.lit(c).alias("column_name"))
                      for i, c in enumerate(columns)])
    return df.sparkSession.range(1).select(F.inline(names))


def _summary(df: DataFrame, columns: Sequence[str], stats: DataFrame) -> DataFrame:
    out = _column_list(df, columns).join(F.broadcast(stats), "column_name", "left")
    return out.orderBy("pos").select(
        "column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        "mean", "std", "min", "q25", "q50", "q75", "max")


def _moments_from_counts(counts: DataFrame) -> DataFrame:
    """count, mean, sample std, min, max per column from (value, cnt) rows.

    The variance is the two-pass sum of squared deviations from the mean,
    over distinct values weighted by their counts (numerically stable).
    """
    first = counts.groupBy("column_name").agg(
        F.sum("cnt").alias("count"),
        (F.sum(F.col("value") * F.col("cnt")) / F.sum("cnt")).alias("mean"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    spread = (counts.join(F.broadcast(first.select("column_name", "mean")), "column_name")
              .groupBy("column_name")
              .agg(F.sum(F.col("cnt") * (F.col("value") - F.col("mean")) ** 2).alias("ss")))
    return first.join(spread, "column_name").select(
        "column_name", "count", "mean",
        F.when(F.col("count") > 1, F.sqrt(F.col("ss") / (F.col("count") - 1))).alias("std"),
        "min", "max")


def profile_numeric(df: DataFrame, columns: Sequence[str] = NUMERIC_PROFILE_COLUMNS) -> DataFrame:
    """count, mean, sample std, min, exact interpolated quartiles and max.

    The input is read once: each column's distinct values are counted
    map-side and checkpointed, and both the moments and the exact quartiles
    (position (count - 1) * q, linear interpolation) are computed from those
    counts without gathering any column's values in one task.
    """
    counts = materialize(value_counts(_long_values(df, columns), "column_name", "value"))
    q = quantiles_from_counts(counts, QUARTILES, key="column_name")
    wide = q.groupBy("column_name").pivot("prob", list(QUARTILES)).agg(F.first("quantile"))
    wide = wide.select("column_name", *[F.col(f"`{p}`").alias(n)
                                        for p, n in zip(QUARTILES, ("q25", "q50", "q75"))])
    return _summary(df, columns, _moments_from_counts(counts).join(wide, "column_name", "left"))


def profile_numeric_approx(df: DataFrame, columns: Sequence[str] = NUMERIC_PROFILE_COLUMNS,
                           accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """As :func:`profile_numeric`, with quartiles from a mergeable sketch
    (rank error about count / accuracy): one aggregate, one pass."""
    stats = _long_values(df, columns).groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.percentile_approx("value", list(QUARTILES), accuracy).alias("qs"))
    stats = stats.select("column_name", "count", "mean", "std", "min", "max",
                         *[F.col("qs")[i].alias(n) for i, n in enumerate(("q25", "q50", "q75"))])
    return _summary(df, columns, stats)


def distinct_values(df: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    """The distinct values of one column, exactly as stored."""
    return df.select(F.col(column).alias(alias or column)).distinct()


def validate_raw_schema(spark: SparkSession, tables: Mapping[str, DataFrame],
                        required: Mapping[str, str] = REQUIRED_COLUMNS,
                        fail_on_missing: bool = True) -> DataFrame:
    """table_name, column_name, declared_type, physical_type, status.

    status is 'ok' when the file's type equals the declared one, 'cast'
    when reading will convert it and 'missing' when the column is absent
    (names match case-insensitively). Raises when a column is missing and
    ``fail_on_missing`` is set, so a monthly run stops before cleaning.
    """
    rows = []
    missing = []
    for name, df in tables.items():
        found = {f.name.lower(): f.dataType.simpleString() for f in df.schema.fields}
        for column, declared in required.items():
            physical = found.get(column)
            status = "missing" if physical is None else ("ok" if physical == declared else "cast")
            if physical is None:
                missing.append(f"{name}.{column}")
            rows.append((name, column, declared, physical, status))
    if missing and fail_on_missing:
        raise ValueError(f"required trip columns missing: {', '.join(missing)}")
    return spark.createDataFrame(rows, "table_name string, column_name string, "
                                       "declared_type string, physical_type string, status string")
