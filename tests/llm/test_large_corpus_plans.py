"""Tests that operators return the same rows when their join key tables are too large to broadcast."""

import pytest

from tests.helpers import assert_same_rows, session_settings
from tests.llm import corpora
from turnsmith.llm import exact_dedup, line_dedup, quality, simhash
from turnsmith.operators import joins


@pytest.mark.parametrize(
    "operator",
    [
        quality.drop_low_quality,
        exact_dedup.drop_exact_duplicates,
        simhash.drop_near_duplicates,
        line_dedup.remove_repeated_lines,
    ],
)
def test_shuffle_joins_match_broadcast_joins(spark, monkeypatch, operator):
    rows = corpora.EDGE_CASE_DOCUMENTS + [
        (100 + n, corpora.generate_text(n % 12) + "!" * (n % 5 == 0)) for n in range(30)
    ]
    docs = corpora.with_conflicting_columns(corpora.create_documents_df(spark, rows))
    expected = operator(docs)
    for join in (joins.join_keys, joins.join_sparse_keys):
        monkeypatch.setattr(join, "__defaults__", (0,))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = operator(docs)
        assert actual.dtypes == expected.dtypes
        assert_same_rows(actual, expected)
