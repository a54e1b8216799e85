"""Tests that results and counts are unchanged when tasks fail partway through and are retried."""

import pytest
from pyspark import TaskContext

from tests.helpers import assert_same_rows
from turnsmith.operators import corpus_reports, pairing
from turnsmith.operators.cleaning import CleaningRules
from turnsmith.operators.sampling import sample_exact
from turnsmith.plans.convert_logs import convert_log_files
from turnsmith.sources.tables import load_table


@pytest.fixture
def steady_and_flaky(spark, awkward_dir):
    """Return a loader for a table and a flaky copy whose tasks emit rows and then fail on their first attempt."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError("a failure made up for the test")

    def load(table_name):
        df = load_table(spark, awkward_dir, table_name)
        return df, df.mapInArrow(fail_first_attempt, df.schema)

    return load


def test_conversion_does_not_double_count_on_retry(steady_and_flaky, tmp_path):
    baseline, flaky = (
        convert_log_files(files_df, str(tmp_path / str(n)))
        for n, files_df in enumerate(steady_and_flaky("log_files"))
    )
    assert flaky.verified
    assert (flaky.n_files, flaky.n_unreadable, flaky.n_rows) == (
        baseline.n_files,
        baseline.n_unreadable,
        baseline.n_rows,
    )
    assert_same_rows(flaky.utterances, baseline.utterances)


def test_chunked_dialogue_pairs_are_unchanged_on_retry(steady_and_flaky):
    baseline_df, flaky_df = steady_and_flaky("utterances")
    assert_same_rows(
        pairing.build_pairs(flaky_df, CleaningRules(max_rows_per_sort=8)),
        pairing.build_pairs(baseline_df),
    )


def test_funnel_is_unchanged_on_retry(steady_and_flaky):
    funnels = (
        corpus_reports.stage_funnel(
            corpus_reports.corpus_totals(df), corpus_reports.dedup_pairs_with_counts(df)
        )
        for df in steady_and_flaky("utterances")
    )
    assert_same_rows(*funnels)


def test_sample_is_unchanged_on_retry(steady_and_flaky):
    samples = (
        sample_exact(df, ["example_id"], {"train": 3})
        for df in steady_and_flaky("chat_examples")
    )
    assert_same_rows(*samples)
