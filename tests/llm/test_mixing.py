"""Tests for source mixture weights and weighted sampling."""

import math
from collections import Counter, defaultdict

import pytest

from tests.helpers import assert_same_rows, read_table_rows
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, create_documents_df
from turnsmith.llm import queries
from turnsmith.llm.mixing import MixRules, mix_sources, mixture_schedule

SIZES = {"huge": 1500, "medium": 300, None: 90, "small": 30}
SOURCES = [source for source, size in SIZES.items() for _ in range(size)]
ROWS = [(n, "word " * (n % 19), "en", source) for n, source in enumerate(SOURCES)]


def build_and_check_schedule(spark, rules):
    """Build a schedule, assert its invariants, and return the sampled rows and each source's plan."""
    samples = mixture_schedule(create_documents_df(spark, ROWS), rules).collect()
    plans = {row.source: row for row in samples}
    sampled_tokens = Counter()
    input_tokens = Counter()
    for doc_id, _, _, source in ROWS:
        input_tokens[source] += doc_id % 19 + 1
    for row in samples:
        sampled_tokens[row.source] += row.n_tokens
    doc_counts = Counter(row.doc_id for row in samples)
    raw_weights = {
        source: (n / input_tokens.total()) ** samples[0].exponent
        for source, n in input_tokens.items()
    }
    for source, plan in plans.items():
        assert plan.weight == pytest.approx(
            raw_weights[source] / sum(raw_weights.values())
        )
        assert (
            abs(
                sampled_tokens[source]
                - plan.weight * rules.budget * input_tokens.total()
            )
            <= 10
        )
        epoch_counts = {
            doc_counts[doc_id]
            for doc_id, *_, doc_source in ROWS
            if doc_source == source
        }
        assert max(epoch_counts) - min(epoch_counts) <= 1 and max(
            epoch_counts
        ) <= math.ceil(rules.max_epochs)
    return samples, plans


def normalized_entropy(plans):
    return -sum(
        plan.weight * math.log(plan.weight) for plan in plans.values()
    ) / math.log(len(SIZES))


def test_exponent_achieves_target_entropy(spark):
    samples, plans = build_and_check_schedule(
        spark, MixRules(target_entropy=0.8, max_epochs=50, budget=1.5)
    )
    assert normalized_entropy(plans) == pytest.approx(0.8, abs=1e-5)

    blocks = defaultdict(set)
    for row in samples:
        blocks[row.source, row.epoch, row.block, row.block_order].add(row.doc_id)
    first_epoch = {
        (source, block): ids
        for (source, epoch, block, _), ids in blocks.items()
        if epoch == 0
    }
    truncated = Counter(
        source
        for (source, _, block, _), ids in blocks.items()
        if ids != first_epoch[source, block]
    )
    assert max(truncated.values()) == 1
    assert len({key[3] for key in blocks}) == len(blocks)


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    _, plans = build_and_check_schedule(spark, MixRules(target_entropy=1, max_epochs=3))
    assert plans["small"].weight / plans["small"].share == pytest.approx(3, abs=1e-4)
    assert normalized_entropy(plans) < 0.8


def test_max_entropy_gives_uniform_weights(spark):
    _, plans = build_and_check_schedule(
        spark, MixRules(target_entropy=1, max_epochs=20)
    )
    assert [plan.weight for plan in plans.values()] == pytest.approx(
        [0.25] * 4, abs=1e-5
    )


def test_corpus_above_target_entropy_is_unchanged(spark):
    docs = create_documents_df(spark, ROWS)
    assert_same_rows(
        mix_sources(docs, MixRules(target_entropy=0.2, token_column="n_chars")), docs
    )


def test_sampling_depends_on_seed_not_partitioning(spark):
    def sample_ids(partitions, seed):
        return sorted(
            mix_sources(
                create_documents_df(spark, ROWS, partitions), MixRules(seed=seed)
            )
            .select("doc_id")
            .collect()
        )

    assert sample_ids(1, seed=1) == sample_ids(5, seed=1) != sample_ids(5, seed=2)


def test_edge_case_rows_are_sampled_as_scheduled(spark):
    docs = corpora.with_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_DOCUMENTS)
    )
    rules = MixRules(max_epochs=4, budget=2)
    mixed = corpora.check_and_drop_conflicting_columns(mix_sources(docs, rules))
    assert set(mixed) == set(EDGE_CASE_DOCUMENTS)
    assert_same_rows(
        [(row[0], row[3]) for row in mixed],
        mixture_schedule(docs, rules).select("doc_id", "source"),
    )


def test_query_preserves_token_count(spark, sample_dir):
    n_tokens = sum(
        len(text.split()) + 1
        for _, text, *_ in read_table_rows(sample_dir, "documents")
    )
    samples = queries.source_mixture(spark, sample_dir).collect()
    assert sum(row.n_tokens for row in samples) == pytest.approx(n_tokens, rel=0.02)
    assert 0 < samples[0].exponent < 1


@pytest.mark.parametrize("rows", [[], [(1, "alone")]])
def test_empty_or_single_source_input_is_unchanged(spark, rows):
    assert_same_rows(
        mix_sources(create_documents_df(spark, rows)).select("doc_id", "text"), rows
    )


def test_rejects_budget_above_max_epochs():
    with pytest.raises(ValueError):
        MixRules(max_epochs=2, budget=3)
