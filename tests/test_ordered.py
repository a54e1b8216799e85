"""Test that lag/lead values and running totals are exact regardless of how groups are range-partitioned."""

import random
from collections import Counter
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, create_df, physical_plan, session_settings
from turnsmith.operators.ordered import with_neighbours, with_running_totals

SCHEMA = "group string, time bigint, line bigint, value string"
OFFSETS = {"two_back": ("value", -2), "back": ("value", -1), "ahead": ("value", 1)}


def skewed_rows(hot_key) -> list[tuple]:
    """Return 600 rows in small groups and 600 in one skewed group whose i-th row has sort key ``hot_key(i)``."""
    rng = random.Random(7)
    keys = [
        (f"g{rng.randrange(150)}", rng.choice([None, 1, 2, 3]), line)
        for line in range(600)
    ]
    keys += [("g7 'hot' é", *hot_key(i)) for i in range(600)]
    rng.shuffle(keys)
    return [(*key, None if key[2] % 11 == 3 else repr(key)) for key in keys]


def reference_lag_lead(rows: list[tuple]) -> list[tuple]:
    expected = []
    sorted_rows = sorted(
        rows, key=lambda row: (row[0], row[1] is not None, row[1], row[2])
    )
    for _, group_rows in groupby(sorted_rows, key=lambda row: row[0]):
        group_rows = list(group_rows)
        values = [None, None, *(row[3] for row in group_rows), None]
        expected += [
            (*row, values[i], values[i + 1], values[i + 3])
            for i, row in enumerate(group_rows)
        ]
    return expected


HOT_KEYS = {
    "spread over time": lambda i: (i * 37 % 101, i),
    "all in one second": lambda i: (5, i),
    "all without a time": lambda i: (None, i),
    "each row twice": lambda i: (i // 2 % 13, i // 2),
    "mostly copies of one row": lambda i: (4, 4) if i % 10 else (i % 9, i),
}


@pytest.mark.parametrize("hot_key", HOT_KEYS.values(), ids=HOT_KEYS)
def test_lag_lead_across_range_boundaries(spark, hot_key):
    rows = skewed_rows(hot_key)
    result = with_neighbours(
        create_df(spark, rows, SCHEMA), "group", ["time", "line"], OFFSETS, max_rows=200
    )
    assert (
        "Generate" in physical_plan(result)
        and physical_plan(result).count("Exchange") == 1
    )
    assert_same_rows(result, reference_lag_lead(rows))


def test_lag_lead_skips_ranges_emptied_by_filter(spark):
    rows = skewed_rows(HOT_KEYS["all in one second"])
    predicate = F.col("line") % 29 < 2
    result = with_neighbours(
        create_df(spark, rows, SCHEMA),
        "group",
        ["time", "line"],
        OFFSETS,
        predicate,
        max_rows=24,
    )
    assert_same_rows(
        result, reference_lag_lead([row for row in rows if row[2] % 29 < 2])
    )


@pytest.mark.parametrize(
    "line", ["id", "0"], ids=["distinct rows", "copies of one row"]
)
def test_skewed_group_is_distributed_across_partitions(spark, line):
    df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, -1, id div 9) AS group",
        f"if(id % 3 = 0, {line}, id) AS line",
        "'x' AS value",
    )
    spark_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, spark_conf):
        result = with_neighbours(df, "group", ["line"], OFFSETS, max_rows=4_000)
        rows = result.select(F.spark_partition_id(), "back").collect()
    assert len(rows) == 60_000
    assert max(Counter(partition_id for partition_id, _ in rows).values()) < 6_000


def test_large_group_is_split_regardless_of_table_size(spark, monkeypatch):
    monkeypatch.setattr("turnsmith.operators.ordered.MAX_RANGES", 8)
    df = spark.range(60_000).selectExpr(
        "if(id % 30 = 0, -1, id div 9) AS group", "id AS line", "'x' AS value"
    )
    assert "Generate" in physical_plan(
        with_neighbours(df, "group", ["line"], OFFSETS, max_rows=1_000)
    )


def test_small_groups_need_one_shuffle(spark):
    df = spark.range(5_000).selectExpr(
        "id div 5 AS group", "id AS line", "'x' AS value"
    )
    plan = physical_plan(
        with_neighbours(df, "group", ["line"], OFFSETS, max_rows=1_000)
    )
    assert plan.count("Exchange") == plan.count("Window ") == 1


@pytest.mark.parametrize("max_rows", [16, 200, 10_000])
def test_running_totals(spark, max_rows):
    rows = [
        (group, line) for group, _, line, _ in skewed_rows(HOT_KEYS["spread over time"])
    ]
    amounts = {"place": F.lit(1), "sum": F.col("line")}
    df = create_df(spark, rows, "group string, line bigint")
    expected = []
    for group, group_rows in groupby(sorted(rows), key=lambda row: row[0]):
        lines = [line for _, line in group_rows]
        expected += [
            (group, lines[i], i + 1, total) for i, total in enumerate(accumulate(lines))
        ]
    assert_same_rows(
        with_running_totals(df, "group", ["line"], amounts, max_rows), expected
    )
