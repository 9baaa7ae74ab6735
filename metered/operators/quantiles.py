"""Exact quantiles with linear interpolation, computed without gathering a
column's values in one task.

For each key (a column name in a long table of ``key, value`` rows):

1. distinct values are counted with a map-side combined aggregation;
2. approximate quantiles of the distinct values cut them into ``buckets``
   value ranges of similar size;
3. per-bucket counts and their running offsets (a few hundred rows per
   key) locate the bucket holding each wanted rank;
4. only those buckets are ranked exactly, each in its own window group.

No group ever holds more than about ``distinct values / buckets`` rows, and
a value repeated a billion times is still a single counted row. The result
equals pandas' and Spark's ``percentile`` (position ``(n - 1) * q``, linear
interpolation between neighbours).
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metered.sources.checkpoints import materialize

DEFAULT_BUCKETS = 256


def value_counts(long: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """(key, value, cnt) for every distinct value of every key."""
    return long.groupBy(key, value).agg(F.count(F.lit(1)).alias("cnt"))


def exact_quantiles(long: DataFrame, probs: Sequence[float], key: str = "key",
                    value: str = "value", buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """(key, prob, quantile) for every key of ``long`` and every prob.

    ``long`` must hold no null or NaN values. The value counts are
    checkpointed once, so the several branches below read them instead of
    rescanning the input.
    """
    counts = materialize(value_counts(long, key, value))
    return quantiles_from_counts(counts, probs, key, value, buckets)


def quantiles_from_counts(vc: DataFrame, probs: Sequence[float], key: str = "key",
                          value: str = "value", buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """As :func:`exact_quantiles`, from a (key, value, cnt) table of counts."""
    grid = [i / buckets for i in range(1, buckets)]
    # Bucket bounds: approximate quantiles of the distinct values per key.
    bounds = vc.groupBy(key).agg(
        F.percentile_approx(value, grid, 10 * buckets).alias("bounds"),
        F.sum("cnt").alias("n"))
    # One row per key (the profiled columns), so broadcasting it is bounded.
    bounds = F.broadcast(bounds)
    bucketed = vc.join(bounds.select(key, "bounds"), key).select(
        key, value, "cnt",
        F.aggregate("bounds", F.lit(0),
                    lambda acc, b: acc + F.when(b < F.col(value), 1).otherwise(0)).alias("bucket"))

    # Rows per bucket and the number of rows in earlier buckets of the key.
    per_bucket = bucketed.groupBy(key, "bucket").agg(F.sum("cnt").alias("bucket_rows"))
    running = Window.partitionBy(key).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn(
        "offset", F.coalesce(F.sum("bucket_rows").over(running), F.lit(0)))

    # Wanted 0-based ranks: floor and ceil of (n - 1) * q.
    prob_rows = F.inline(F.array(*[F.struct(F.lit(float(q)).alias("prob")) for q in probs]))
    targets = (bounds.select(key, "n", prob_rows)
               .withColumn("pos", (F.col("n") - 1) * F.col("prob"))
               .withColumn("lo_rank", F.floor("pos"))
               .withColumn("hi_rank", F.ceil("pos"))
               .withColumn("frac", F.col("pos") - F.col("lo_rank")))
    ranks = (targets.select(key, F.explode(F.array("lo_rank", "hi_rank")).alias("rank"))
             .distinct())
    wanted = (ranks.join(per_bucket, key)
              .where((F.col("rank") >= F.col("offset"))
                     & (F.col("rank") < F.col("offset") + F.col("bucket_rows")))
              .select(key, "bucket", "offset", "rank"))

    # Rank exactly inside the wanted buckets only; ``wanted`` has at most
    # two rows per key and probability, so it is broadcast.
    needed = bucketed.join(F.broadcast(wanted.select(key, "bucket", "offset").distinct()),
                           [key, "bucket"])
    within = Window.partitionBy(key, "bucket").orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = needed.withColumn("upto", F.col("offset") + F.sum("cnt").over(within))
    located = (ranked.join(F.broadcast(wanted), [key, "bucket", "offset"])
               .where((F.col("rank") >= F.col("upto") - F.col("cnt")) & (F.col("rank") < F.col("upto")))
               .select(key, "rank", F.col(value).alias("at_rank")))

    lo = located.select(key, F.col("rank").alias("lo_rank"), F.col("at_rank").alias("lo_value"))
    hi = located.select(key, F.col("rank").alias("hi_rank"), F.col("at_rank").alias("hi_value"))
    return (targets.join(lo, [key, "lo_rank"]).join(hi, [key, "hi_rank"])
            .select(key, "prob",
                    (F.col("lo_value") + F.col("frac") * (F.col("hi_value") - F.col("lo_value")))
                    .alias("quantile")))
