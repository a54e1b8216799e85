"""Test histograms and quantiles against exact reference calculations."""

import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, create_df
from turnsmith.operators.distributions import Measure, describe, histogram


@pytest.mark.parametrize(
    ("units", "bins", "per_value"),
    [
        ([0, 1, 2, 3, 4], 2, 1),
        ([7, 7], 4, 1),
        ([7], 3, 4),
        (list(range(-300, 601)), 80, 60),
        ([1, 10**12], 7, 100),
    ],
)
def test_histogram(spark, units, bins, per_value):
    values = [Fraction(unit, per_value) for unit in units]
    margin = Fraction(min(values) == max(values), 2)
    low = min(values) - margin
    high = max(values) + margin
    edges = [low + (high - low) * i / bins for i in range(bins + 1)]
    expected = [
        (
            i,
            float(lo),
            float(hi),
            sum(lo <= value < hi or value == hi == high for value in values),
        )
        for i, (lo, hi) in enumerate(zip(edges, edges[1:]))
    ]
    df = create_df(spark, zip([*units, None]), "units bigint")
    assert_same_rows(histogram(df, Measure(F.col("units"), bins, per_value)), expected)


def test_quantiles(spark):
    rng = random.Random(3)
    groups = {
        size: [rng.randrange(-5, 20) for _ in range(size)]
        for size in (1, 2, 3, 21, 101, 400)
    }
    df = create_df(
        spark,
        [(size, v) for size, values in groups.items() for v in values],
        "size int, v int",
    )
    percentiles = [0, 50, 95, 99, 100]
    expected = [
        (
            size,
            size,
            min(values),
            max(values),
            sum(values),
            *np.percentile(values, percentiles),
        )
        for size, values in groups.items()
    ]
    assert_same_rows(describe(df, F.col("v"), "size", percentiles), expected)
