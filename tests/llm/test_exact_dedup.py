"""Tests for exact deduplication against SQL and pure-Python reference implementations."""

import hashlib
import re
from collections import defaultdict

import pytest

from tests.helpers import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, create_documents_df
from turnsmith.llm import queries, sql
from turnsmith.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates


def reference_duplicate_groups(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub("[ \t-\r]+", " ", text or "")].append(doc_id)
    return [
        (
            doc_id,
            keep_id,
            len(ids),
            doc_id == keep_id,
            hashlib.sha256(text.encode()).digest(),
        )
        for text, ids in groups.items()
        for keep_id in [corpora.min_doc_id(ids)]
        for doc_id in ids
    ]


def test_query_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.exact_duplicates(spark, sample_dir),
        corpora.sql_rows(sample_dir, sql.EXACT_DUPLICATES),
    )


@pytest.mark.parametrize("hash_bytes", [16, 1, 0])
def test_hash_collisions_do_not_merge_distinct_texts(spark, hash_bytes):
    rows = EDGE_CASE_DOCUMENTS + [(100 + n, f"text {n % 90}") for n in range(120)]
    actual = find_exact_duplicates(
        corpora.with_conflicting_columns(create_documents_df(spark, rows)), hash_bytes
    )
    assert_same_rows(actual.drop("doc_key"), reference_duplicate_groups(rows))


def test_keeps_one_row_per_distinct_text(spark):
    deduped_df = drop_exact_duplicates(
        corpora.with_conflicting_columns(
            create_documents_df(spark, EDGE_CASE_DOCUMENTS)
        )
    )
    expected = [
        row for i, row in enumerate(EDGE_CASE_DOCUMENTS) if i not in (1, 4, 5, 9)
    ]
    assert_same_rows(corpora.check_and_drop_conflicting_columns(deduped_df), expected)


def test_handles_empty_input(spark):
    assert drop_exact_duplicates(create_documents_df(spark, [])).collect() == []
