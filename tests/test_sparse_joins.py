"""Tests for joins with Bloom filter pre-filtering, compared against standard joins."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, create_df, physical_plan
from turnsmith.operators.joins import join_sparse_keys
from turnsmith.operators.key_filter import screen_by_keys

KEY = ["name", "number"]


@pytest.mark.parametrize("max_broadcast", [0, 1000])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_join_matches_standard_join(spark, how, max_broadcast):
    edge_cases = [
        (None, 1, "null name"),
        ("a", None, "null number"),
        ("0", 0, None),
        ("0", 0, None),
    ]
    regular_rows = [(str(n % 7), n, f"row {n}") for n in range(300)]
    df = create_df(
        spark, regular_rows + edge_cases, "name string, number bigint, block string"
    )
    key_rows = [(str(n % 7), n, -n) for n in range(0, 400, 9)] + [
        (None, 1, 1),
        ("a", None, 2),
    ]
    keys_df = create_df(spark, key_rows, "name string, number bigint, label bigint")
    joined_df = join_sparse_keys(df, keys_df, KEY, how, max_broadcast)
    expected_df = df.join(keys_df, KEY, how)
    assert joined_df.columns == expected_df.columns
    assert_same_rows(joined_df, expected_df)


def test_filter_has_few_false_positives_and_does_not_shuffle_input(spark):
    df = spark.range(200_000).select(
        F.struct("id", F.lit("x")).alias("key"), F.hex("id").alias("payload")
    )
    candidates_df, excluded_df = screen_by_keys(
        df, df.filter("key.id % 20 = 0").select("key"), ["key"]
    )
    assert excluded_df.filter("key.id % 20 = 0").isEmpty()
    assert 10_000 <= candidates_df.count() == 200_000 - excluded_df.count() < 10_500
    assert physical_plan(candidates_df).count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize(("max_blocks", "screens"), [(8, True), (7, False)])
def test_saturated_filter_has_no_false_negatives(spark, max_blocks, screens):
    candidates_df, excluded_df = screen_by_keys(
        spark.range(5_000), spark.range(1_000), ["id"], max_blocks
    )
    assert candidates_df.filter("id < 1000").count() == 1_000
    assert_same_rows(candidates_df.union(excluded_df), spark.range(5_000))
    assert excluded_df.isEmpty() != screens


def test_join_keys_of_narrower_type_match(spark):
    keys_df = spark.range(10).select(F.col("id").cast("int"))
    assert (
        join_sparse_keys(
            spark.range(100), keys_df, ["id"], "left_semi", max_broadcast=0
        ).count()
        == 10
    )


def test_empty_key_set_excludes_all_rows(spark):
    candidates_df, excluded_df = screen_by_keys(spark.range(5), spark.range(0), ["id"])
    assert (candidates_df.count(), excluded_df.count()) == (0, 5)
