"""Test that each query with a SQL equivalent returns the same rows as that SQL in DuckDB."""

import pytest

from tests.helpers import assert_matches_sql
from turnsmith.queries import chats, corpus, evaluation, pairs, sql, training

QUERIES = [
    corpus.preview_utterances,
    corpus.profile_blanks,
    corpus.corpus_overview,
    corpus.parse_timestamps,
    corpus.clean_messages,
    corpus.impute_participants,
    corpus.speaker_audit,
    corpus.stage_funnel,
    pairs.build_pairs,
    pairs.usable_pairs,
    pairs.unique_pairs,
    pairs.speaker_change_pairs,
    pairs.dedup_pairs,
    pairs.write_and_verify_splits,
    pairs.split_counts,
    pairs.pair_token_stats,
    pairs.pairs_per_dialogue_stats,
    pairs.pair_token_histogram,
    pairs.pairs_per_dialogue_histogram,
    pairs.reply_gap_histogram,
    chats.assemble_dialogues,
    chats.assemble_latest_turns,
    chats.dialogue_summary,
    chats.turn_cap_sweep,
    chats.quality_retention,
    chats.technical_density,
    chats.score_chats,
    chats.score_chat_content,
    chats.quality_threshold_sweep,
    chats.score_histograms,
    chats.score_scatter,
    chats.score_correlation,
    chats.dialogue_token_histogram,
    chats.dialogue_token_stats,
    chats.context_fit_rate,
    training.read_training_log,
    training.training_curve_report,
    training.best_checkpoint,
    evaluation.split_last_reply,
    evaluation.display_text,
    evaluation.generation_prompts,
    evaluation.filter_good_references,
    evaluation.first_valid_examples,
    evaluation.generate_replies,
    evaluation.probe_report,
    evaluation.attach_predictions,
    evaluation.keyword_relevance,
    evaluation.binary_metrics,
    evaluation.classification_report,
    evaluation.example_previews,
]

REPORTS_WITH_FIXED_ROWS = [
    corpus.profile_blanks,
    corpus.corpus_overview,
    corpus.speaker_audit,
    corpus.stage_funnel,
    pairs.write_and_verify_splits,
    pairs.pair_token_histogram,
    chats.turn_cap_sweep,
]


@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(
        query(spark, data_dir), data_dir, sql.load_statement(query.__name__)
    )


@pytest.mark.parametrize("query", REPORTS_WITH_FIXED_ROWS)
def test_report_matches_reference_sql_on_empty_input(spark, empty_dir, query):
    assert_matches_sql(
        query(spark, empty_dir), empty_dir, sql.load_statement(query.__name__)
    )
