"""Hard-negative mining against a comparison of all rows. All vectors are made up."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from metered.llm import hard_negatives

SCHEMA = "vec_id long, label int, vector array<float>, score string"


def mined(spark, rows, **options):
    vectors = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA).repartition(3)
    return sorted(tuple(r) for r in hard_negatives.hard_negatives(vectors, F.col("vec_id") % 10 == 0, **options).collect())


def compared(rows, positives=5, negatives=10, least=30, most=90):
    usable = [(i, label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, label, v in rows
              if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for anchor, label, vector in usable:
        if anchor % 10:
            continue
        others = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, other, v in usable if i != anchor and len(v) == len(vector))
        for score, positive, _ in [o for o in others if o[2] == label][:positives]:
            window = [o for o in others if o[2] != label and least * -score <= 100 * -o[0] <= most * -score][:negatives]
            found += [(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(window, start=1)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    """Clusters of vectors, with copies of one vector, nulls, infinite numbers and other lengths among them."""
    rng = random.Random(11)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(3)]
    rows = [(i, rng.randrange(3), [c + rng.gauss(0, 0.5) for c in rng.choice(centres)]) for i in range(300)]
    rows += [(i, i % 2, centres[0]) for i in range(300, 360)]
    rows += [(400, 1, None), (None, 1, centres[0]), (410, None, centres[0]), (401, 1, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (402, 1, [math.nan] * 6),
             (403, 0, [math.inf] * 6), (420, 0, [1.0, 2.0]), (421, 0, [1.0, 1.0]), (422, 1, [0.5, 1.0]), (430, 7, centres[1]), (440, 0, [0.0] * 6)]
    return rows


@pytest.mark.parametrize("options", [{}, {"positives": 2, "negatives": 3}])
def test_all_windows_are_filled_as_by_comparing_all(spark, rows, options):
    expected = compared(rows, **options)
    assert len(expected) > 100 and mined(spark, rows, **options) == expected


def test_large_components_are_multiplied_exactly(spark):
    rng = random.Random(2)
    rows = [(i, i % 2, [rng.uniform(8000, 16000) for _ in range(40)]) for i in range(40)]
    assert mined(spark, rows, least_percent=0, most_percent=99) == compared(rows, least=0, most=99)


def test_empty_table_and_repeated_rows(spark):
    assert mined(spark, []) == []
    # Anchor 10 stands twice; of the others, each copy counts.
    rows = [(10, 0, [1.0]), (10, 0, [1.0]), (11, 0, [1.0]), (12, 1, [0.5]), (12, 1, [0.5])]
    assert mined(spark, rows) == [(10, 11, 1, 12, 65536, 32768), (10, 11, 2, 12, 65536, 32768)]
