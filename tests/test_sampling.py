"""Tests that splits and samples are uniform, reproducible and, where guaranteed, exact in size."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_binomial,
    assert_same_rows,
    create_df,
    expected_sample_positions,
    read_table_rows,
)
from turnsmith.operators import pair_reports
from turnsmith.operators.sampling import assign_splits, number_copies, sample_exact
from turnsmith.queries import chats, pairs
from turnsmith.schemas import SPLITS


@pytest.fixture
def ids(spark):
    return spark.range(40_000).selectExpr(
        "id", "array('train', 'train', 'val', 'other')[id % 4] AS split"
    )


@pytest.mark.parametrize("weights", [(0.8, 0.1, 0.1), (1, 3, 0)])
def test_split_sizes_match_weights(ids, weights):
    sizes = Counter(
        dict(assign_splits(ids, ["id"], weights).groupBy("split").count().collect())
    )
    assert sizes.total() == 40_000
    for split, weight in zip(SPLITS, weights):
        assert_binomial(sizes[split], 40_000, weight / sum(weights))


def test_split_assignment_is_deterministic_per_seed(ids):
    subset_df = ids.filter("id < 500")
    assert_same_rows(
        assign_splits(subset_df.repartition(7), ["id"]),
        assign_splits(ids, ["id"]).collect()[:500],
    )
    assert (
        assign_splits(subset_df, ["id"], seed=1).collect()
        != assign_splits(subset_df, ["id"]).collect()
    )


@pytest.mark.parametrize("weights", [(1, 1), (1, -1, 1), (0, 0, 0)])
def test_rejects_invalid_weights(ids, weights):
    with pytest.raises(ValueError, match="weight"):
        assign_splits(ids, ["id"], weights)


def test_duplicate_texts_are_assigned_to_same_split(spark, data_dir):
    source_rows = read_table_rows(data_dir, "pair_splits")
    assigned = pairs.assign_pair_splits(spark, data_dir).collect()
    assert Counter(row[:2] for row in assigned) == Counter(
        row[:2] for row in source_rows
    )
    split_by_key = {row[:2]: row.new_split for row in assigned}
    text_splits = {(row[3:5], split_by_key[row[:2]]) for row in source_rows}
    assert len(text_splits) == len({row[3:5] for row in source_rows})
    assert_binomial(
        sum(split == "val" for _, split in text_splits), len(text_splits), 0.1
    )


def test_each_dialogue_gets_one_split(spark, data_dir):
    assigned_df = pairs.assign_dialogue_splits(spark, data_dir)
    sizes = Counter(row[0] for row in read_table_rows(data_dir, "pair_splits"))
    assert_same_rows(assigned_df.drop("new_split"), sizes.items())
    assert_binomial(assigned_df.filter("new_split = 'train'").count(), len(sizes), 0.8)


def test_sample_is_exact_uniform_and_shuffled(ids):
    sampled = sample_exact(
        ids, ["id"], {"train": 5_000, "val": 50_000, "test": 5}
    ).collect()
    assert {row.split for row in sampled} == {"train", "val"}
    for split, size in {"train": 5_000, "val": 10_000}.items():
        positions, sampled_ids = zip(
            *sorted((row.sample_pos, row.id) for row in sampled if row.split == split)
        )
        assert positions == tuple(range(1, size + 1)) and len(set(sampled_ids)) == size
        for k in (100, 1_000, size):
            max_deviation = max(
                abs(row_id / 40_000 - i / k)
                for i, row_id in enumerate(sorted(sampled_ids[:k]))
            )
            assert max_deviation < 2 / math.sqrt(k)


def test_sample_is_deterministic_per_seed(ids):
    limits = {"train": 50, "val": 0}
    baseline = sample_exact(ids, ["id"], limits).collect()
    assert_same_rows(sample_exact(ids.repartition(7), ["id"], limits), baseline)
    assert not set(sample_exact(ids, ["id"], limits, seed=1).collect()) & set(baseline)


def test_sample_query_returns_source_chats_up_to_split_limits(spark, data_dir):
    source_rows = read_table_rows(data_dir, "chat_examples")
    sampled = chats.sample_exact(spark, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in sampled],
        expected_sample_positions(split for _, split, _ in source_rows),
    )
    assert len(
        {(row.example_id, row.split, row.full_text) for row in sampled}
        & set(source_rows)
    ) == len(sampled)


def test_duplicates_are_numbered_consecutively(spark):
    counts = {"a": 1, "b": 4, "c": 5, None: 13}
    df = create_df(spark, zip(Counter(counts).elements()), "value string")
    expected = [(value, copy_no) for value, n in counts.items() for copy_no in range(n)]
    assert_same_rows(number_copies(df, copies_per_task=4), expected)


def test_duplicates_are_sampled_individually(spark):
    pairs_df = spark.range(9_000).selectExpr(
        "'train' AS split",
        "'d' AS dialogue_id",
        "if(id % 3 = 0, -1, id) AS line_no",
        "'q' AS context",
        "'a' AS response",
        "30L AS time_gap_seconds",
    )
    sampled_df = pair_reports.sampled_profile(pairs_df, size=900)
    n_sampled, n_duplicates = sampled_df.agg(
        F.count("*"), F.count_if(F.col("line_no") == -1)
    ).first()
    assert n_sampled == 900
    assert_binomial(n_duplicates, 900, 1 / 3)


def test_profile_query_returns_all_rows_of_small_split(spark, data_dir):
    train_rows = [
        row for row in read_table_rows(data_dir, "pair_splits") if row[2] == "train"
    ]
    expected = [
        (row[0], row[1], len(row[3] + row[4]) / 4, row[5] / 60) for row in train_rows
    ]
    assert_same_rows(pairs.sampled_pair_profile(spark, data_dir), expected)


def test_approximate_quantiles_are_within_rank_tolerance(spark, data_dir):
    source_rows = read_table_rows(data_dir, "pair_splits")
    estimates = pairs.approx_token_quantiles(spark, data_dir).collect()
    assert {row[:2] for row in estimates} == {
        (row[2], pct) for row in source_rows for pct in (50, 95, 99)
    }
    for split, percentile, n_pairs, estimate in estimates:
        tokens = sorted(
            len(row[3] + row[4]) / 4 for row in source_rows if row[2] == split
        )
        target_rank = n_pairs * percentile / 100
        tolerance = n_pairs / 1000 + 1
        assert n_pairs == len(tokens) and estimate in tokens
        assert (
            bisect_left(tokens, estimate) + 1 - tolerance
            <= target_rank
            <= bisect_right(tokens, estimate) + tolerance
        )
