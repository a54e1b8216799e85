"""Test both language models against reference implementations that process one symbol at a time."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, create_df, read_table_rows
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, create_documents_df, generate_text
from turnsmith.llm import corpus_tables, queries
from turnsmith.llm.context_tree import compute_ctw_log_probs
from turnsmith.llm.lm_scoring import score_documents

SHORT_DOCUMENTS = [row for row in EDGE_CASE_DOCUMENTS if len(row[1] or "") < 2000]


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 10 == 0


def split_words(text):
    return (text or "").encode().lower().split()


def reference_unigram_scores(rows):
    counts = Counter(
        token
        for row in rows
        if not is_held_out(row[0])
        for token in [*split_words(row[1]), None]
    )
    n_train = counts.total()
    return [
        (
            doc_id,
            is_held_out(doc_id),
            len(tokens),
            sum(token in counts for token in tokens),
            n_train,
            sum(
                math.log10((counts[token] + 0.1) / (n_train + 0.1 * (len(counts) + 1)))
                for token in tokens
            ),
        )
        for doc_id, text, *_ in rows
        for tokens in [[*split_words(text), None]]
    ]


class SequentialContextTree:
    """The original context-tree weighting algorithm: each bit updates the nodes on its path, from leaf to root."""

    def __init__(self, depth):
        self.depth = depth
        self.nodes = defaultdict(
            lambda: ((0, 0), 0.0, 0.0, 0.0)
        )  # Bit counts; KT, children and weighted log probs

    def read(self, text, learn):
        data = b"\xff" * self.depth + b" ".join(split_words(text)) + b"\xff"
        log_prob = 0.0
        for end in range(self.depth, len(data)):
            bits = f"{data[end]:08b}"
            for bit_index, bit in enumerate(map(int, bits)):
                delta = 0.0
                for depth in range(self.depth, -1, -1):
                    key = data[end - depth : end], bits[:bit_index]
                    counts, kt, children, prev_weighted = self.nodes[key]
                    kt = kt + math.log((counts[bit] + 0.5) / (sum(counts) + 1))
                    children = children + delta
                    weighted = (
                        kt
                        if depth == self.depth
                        else np.logaddexp(kt, children) - math.log(2)
                    )
                    delta = weighted - prev_weighted
                    if learn:
                        self.nodes[key] = (
                            (counts[0] + 1 - bit, counts[1] + bit),
                            kt,
                            children,
                            weighted,
                        )
                log_prob += delta
        return log_prob / math.log(10)


@pytest.mark.parametrize(("depth", "broadcast"), [(4, 250_000), (3, 40), (0, 0)])
def test_scores_match_reference_models(spark, monkeypatch, depth, broadcast):
    monkeypatch.setattr(corpus_tables, "MAX_BROADCAST_FEATURES", broadcast)
    rows = SHORT_DOCUMENTS + [(n, generate_text(n, 15)) for n in range(20, 50)]
    tree = SequentialContextTree(depth)
    for doc_id, text, *_ in rows:
        tree.read(text, learn=not is_held_out(doc_id))
    expected = [
        (*base, tree.read(row[1], learn=False))
        for base, row in zip(reference_unigram_scores(rows), rows)
    ]
    assert any(row[1] for row in expected)
    scored_df = score_documents(
        corpora.with_conflicting_columns(create_documents_df(spark, rows)), depth=depth
    )
    assert_same_rows(scored_df.drop("bits_per_byte"), expected)


def test_next_byte_probabilities_sum_to_one(spark):
    context = int.from_bytes(b"the") << 8
    rows = [(context + byte, {32: 50, 110: 7}.get(byte, 0), 1) for byte in range(256)]
    rows += [(int.from_bytes(ngram), 20, 20) for ngram in (b"shed", b"axe ", b"ring")]
    model = compute_ctw_log_probs(
        create_df(spark, rows, "feature bigint, n bigint, n_all bigint"), depth=3
    ).collect()
    assert sum(
        math.exp(row.log_prob) for row in model if row.feature >> 8 == context >> 8
    ) == pytest.approx(1)


def test_long_texts_are_not_truncated(spark):
    rows = [(1, "ab " * 1_500_000), (2, "x" * 200_000), (3, "ab")]
    untrained_df = score_documents(
        create_documents_df(spark, rows), held_out=F.lit(True)
    )
    sizes = [(1, 1_500_001, 4_500_000), (2, 2, 200_001), (3, 2, 3)]
    expected = [
        (doc_id, n_tokens, -n_bytes * math.log10(256), 8.0)
        for doc_id, n_tokens, n_bytes in sizes
    ]
    assert_same_rows(
        untrained_df.select("doc_id", "n_tokens", "score", "bits_per_byte"), expected
    )


def test_query_compresses_held_out_documents(spark, sample_dir):
    scored = queries.language_model_scores(spark, sample_dir).collect()
    assert_same_rows(
        [row[:6] for row in scored],
        reference_unigram_scores(read_table_rows(sample_dir, "documents")),
    )
    assert np.median([row.bits_per_byte for row in scored if row.held_out]) < 2.5


def test_empty_input(spark):
    assert score_documents(create_documents_df(spark, [])).collect() == []
