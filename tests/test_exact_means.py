"""Report averages are exact means rounded half up, whatever the partitioning."""

from __future__ import annotations

import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from metered.functions.measures import exact_sum, rounded_mean


def test_rounded_mean_is_exact_including_ties(spark):
    rng = random.Random(3)
    rows = []
    for g in range(1500):
        n = rng.choice([1, 2, 3, 4, 7, 16, 500])
        values = [round(rng.uniform(-50, 500), rng.choice([0, 1, 2])) for _ in range(n)]
        if g % 3 == 0:
            values = [10.0, 10.01]          # mean 10.005 is a tie
        if g % 5 == 0:
            values = [1.005, 2.675, 0.125, 99.995][: max(1, n % 5)]
        rows += [(g, v) for v in values]
    by_group = defaultdict(list)
    for g, v in rows:
        by_group[g].append(v)
    for partitions in (1, 7):
        df = spark.createDataFrame(rows, "g int, v double").repartition(partitions)
        got = {r["g"]: r["m"] for r in
               df.groupBy("g").agg(rounded_mean(exact_sum("v"), F.count("v")).alias("m")).collect()}
        for g, values in by_group.items():
            mean = sum(Decimal(repr(v)) for v in values) / Decimal(len(values))
            expected = float(abs(mean).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
            assert got[g] == (expected if mean >= 0 else -expected), (g, values)


def test_means_of_totals_beyond_a_64_bit_number_of_millionths(spark):
    rows = spark.range(4).select(F.lit(9.0e12).alias("v"))
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        try:
            total, mean = rows.agg(exact_sum("v"), rounded_mean(exact_sum("v"), F.count("v"))).first()
        finally:
            spark.conf.unset("spark.sql.ansi.enabled")
        assert int(total) == 36 * 10**18 and mean == 9.0e12
