"""Test physical plan properties that affect performance on a large cluster."""

import re

import pytest

from tests.helpers import assert_same_rows, physical_plan, session_settings
from turnsmith.operators import chat_reports
from turnsmith.operators.distributions import frequencies
from turnsmith.operators.joins import join_keys
from turnsmith.queries import chats, corpus, evaluation, pairs, training


@pytest.fixture
def plan_of(spark, awkward_dir):
    return lambda query: physical_plan(query(spark, awkward_dir))


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (corpus.clean_messages, 0),
        (corpus.impute_participants, 1),
        (pairs.build_pairs, 1),
        (pairs.unique_pairs, 2),
        (pairs.assign_pair_splits, 0),
        (chats.assemble_dialogues, 1),
        (chats.score_chats, 0),
        (chats.curate_whole_dialogues, 3),
        (training.best_checkpoint, 1),
        (training.audit_export_files, 1),
        (evaluation.generation_prompts, 0),
    ],
)
def test_plan_has_expected_shuffles_and_no_python_udfs(plan_of, query, shuffles):
    plan = plan_of(query)
    assert plan.count("Exchange") == shuffles
    assert not re.search("Python|SinglePartition|NestedLoop|Cartesian", plan)


@pytest.mark.parametrize(
    ("query", "calls"),
    [
        (evaluation.binary_metrics, 0),
        (evaluation.compare_models, 1),
        (training.token_estimate_error, 1),
    ],
)
def test_python_udfs_run_at_most_once_per_row(plan_of, query, calls):
    assert plan_of(query).count("ArrowEvalPython") == calls


@pytest.mark.parametrize(
    "query",
    [
        chats.assemble_dialogues,
        chats.turn_cap_sweep,
        evaluation.attach_predictions,
        training.best_checkpoint,
    ],
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, query):
    assert re.search("WindowGroupLimit .* Partial", plan_of(query))


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (corpus.corpus_overview, {"dialogue_id", "timestamp_text"}),
        (pairs.usable_pairs, {"dialogue_id", "line_no", "timestamp_text", "message"}),
        (chats.dialogue_summary, {"dialogue_id", "split"}),
        (pairs.reply_gap_histogram, {"split", "time_gap_seconds"}),
    ],
)
def test_scans_prune_unused_columns(plan_of, query, columns):
    (scanned_columns,) = re.findall(r"FileScan parquet \[(.*?)\]", plan_of(query))
    assert set(re.findall(r"(\w+)#", scanned_columns)) == columns


@pytest.mark.parametrize(
    "query",
    [chats.score_scatter, pairs.pair_token_histogram, evaluation.rouge_l_scores],
)
def test_split_filter_is_pushed_down(plan_of, query):
    assert "EqualTo(split," in plan_of(query)


def test_score_filter_does_not_recompute_score(plan_of):
    assert plan_of(chats.context_fit_rate).count("lower(") == 1


@pytest.mark.parametrize(
    "report",
    [
        "quality_retention",
        "score_histograms",
        "score_scatter",
        "score_correlation",
        "token_stats",
        "context_fit_rate",
    ],
)
def test_preaggregated_input_gives_same_report_without_extra_shuffle(spark, report):
    scored_df = spark.range(500).selectExpr(
        "string(id % 2) AS split",
        "id % 7 * 10.25d AS composite_score",
        "id % 7 DIV 2 + id % 3 AS tech_hits",
        "id % 4 AS num_turns",
        "id % 3 * 1000 AS estimated_tokens",
    )
    counts_df = frequencies(scored_df, *scored_df.columns)
    report_df = getattr(chat_reports, report)(counts_df)
    assert physical_plan(report_df).count("Exchange") == physical_plan(counts_df).count(
        "Exchange"
    )
    assert_same_rows(report_df, getattr(chat_reports, report)(scored_df))


def test_join_above_broadcast_limit_splits_skewed_partition(spark):
    skewed_df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "uuid() AS payload"
    )
    keys_df = spark.range(2_000).selectExpr("id div 2 + 1 AS key").distinct()
    scaled_down_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with session_settings(spark, scaled_down_conf):
        joined_df = join_keys(
            skewed_df, keys_df, ["key"], "left_anti", max_broadcast=999
        )
        assert len(joined_df.collect()) == 90_000 - 667
    assert "skew=true" in physical_plan(joined_df)
