"""Tests for text statistics, robust estimates and quality filtering. The low-quality examples are synthetic."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, create_df, physical_plan, read_table_rows
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, create_documents_df, generate_text
from turnsmith.llm import quality, queries, robust, sql
from turnsmith.llm.quality import assess_quality, drop_low_quality, text_statistics

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_counts(text):
    words = re.findall("[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated = {
        start + i
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for i in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


@pytest.fixture(scope="module")
def verdicts(spark, sample_dir):
    return queries.quality_verdicts(spark, sample_dir).collect()


def test_fixed_rules_match_reference_sql(verdicts, sample_dir):
    assert_same_rows(
        [row[:7] for row in verdicts],
        corpora.sql_rows(sample_dir, sql.FIXED_QUALITY_RULES),
    )
    assert not any(row.kept and row.base_failed for row in verdicts)


def test_verdicts_agree_with_held_out_labels(verdicts, sample_dir):
    is_good = {
        doc_id: bool(label)
        for doc_id, label, _ in read_table_rows(sample_dir, "labels")
    }
    confusion = Counter(
        (is_good[r.doc_id], r.kept)
        for r in verdicts
        if r.doc_id in is_good and not r.base_failed
    )
    assert confusion[True, True] > 100 * confusion[True, False]
    assert confusion[False, False] > 10 * confusion[False, True]


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark, monkeypatch):
    monkeypatch.setattr(quality, "_START_BITS", 62)
    rows = [(n, f"{generate_text(n)} {generate_text(n, 3 * n)}") for n in range(1, 9)]
    stats_df = text_statistics(create_documents_df(spark, rows)).select(
        "doc_id", *COUNTS
    )
    assert_same_rows(
        stats_df, [(doc_id, *reference_counts(text)) for doc_id, text in rows]
    )


def test_edge_case_statistics_match_reference(spark):
    texts = [
        "a a a a",
        "a b c a b c d",
        "x\n \nx\n \nx\r\n",
        "a b c A b c",
        "ab c d a bc d",
        "#* $%&|<>",
    ]
    rows = EDGE_CASE_DOCUMENTS + list(enumerate([*texts, "y " * 90_000], start=100))
    stats_df = text_statistics(create_documents_df(spark, rows))
    assert not re.search("Python|Arrow", physical_plan(stats_df))
    assert_same_rows(
        stats_df.select("doc_id", *COUNTS),
        [(row[0], *reference_counts(row[1])) for row in rows],
    )


def test_small_corpus_falls_back_to_fixed_rules(spark):
    filtered_df = drop_low_quality(
        corpora.with_conflicting_columns(
            create_documents_df(spark, EDGE_CASE_DOCUMENTS)
        )
    )
    expected = [row for row in EDGE_CASE_DOCUMENTS if reference_counts(row[1])[0] >= 50]
    assert_same_rows(corpora.check_and_drop_conflicting_columns(filtered_df), expected)


def test_outliers_are_detected_per_source(spark):
    rows = [(n, generate_text(n), "en", None) for n in range(300)]
    rows += [(n, generate_text(n).upper(), "en", "telegrams") for n in range(300, 370)]
    rows += [
        (900, generate_text(900), "en", "tiny"),
        (901, generate_text(901), "rare", "tiny"),
    ]
    outliers = [
        (-1, generate_text(1).upper(), "en", None),
        (-2, generate_text(2), "en", "telegrams"),
    ]
    outliers += [
        (-3, generate_text(3).replace(" ", " | "), "en", "tiny"),
        (-4, generate_text(4).replace(" ", "$$ "), "rare", "tiny"),
    ]
    outliers += [
        (n, generate_text(5).replace(" ", "!! "), "en", None) for n in range(1000, 1150)
    ]
    rejected_df = assess_quality(create_documents_df(spark, rows + outliers)).filter(
        "NOT kept"
    )
    assert_same_rows(
        rejected_df.select("doc_id", "base_failed"),
        [(row[0], False) for row in outliers],
    )


def test_extreme_repetition_alone_rejects_a_document(spark):
    def make_text(n_lines, n_dup_lines, n_copied_words):
        words = generate_text(7, 1200).split()
        words[len(words) - n_copied_words :] = words[:n_copied_words]
        lines = [" ".join(line) for line in np.array_split(words, n_lines)]
        short_lines = np.random.default_rng(1).choice(
            generate_text(8, 8).split(), 8 + n_dup_lines
        )
        return "\n".join([*lines, *short_lines])

    rows = [(n, generate_text(n)) for n in range(200)]
    rows += [
        (-1, make_text(2, 90, 290)),
        (-2, make_text(2, 90, 0)),
        (-3, make_text(52, 30, 204)),
    ]
    results = {
        row.doc_id: row
        for row in assess_quality(create_documents_df(spark, rows)).collect()
    }
    both, lines_only, moderate = (results[doc_id] for doc_id in (-1, -2, -3))
    assert [
        row.n_dup_lines / row.n_lines for row in (both, lines_only, moderate)
    ] == pytest.approx([0.9, 0.9, 1 / 3])
    assert [
        row.n_repeat_words / row.n_words for row in (both, moderate)
    ] == pytest.approx([0.48, 0.34], abs=0.02)
    assert {
        doc_id: row.base_failed for doc_id, row in results.items() if not row.kept
    } == {-1: False, -2: False}


def test_estimates_are_robust_to_clustered_outliers(spark):
    rng = np.random.default_rng(5)
    center = np.array([5.0, -20, 0])
    covariance = np.array([[100.0, 80, 0], [80, 100, -10], [0, -10, 25]])
    inliers = rng.multivariate_normal(center, covariance, 8000)
    outliers = rng.normal([30, -45, 0], 0.5, (1500, 3))
    rows = [("big", *point) for point in np.vstack([inliers, outliers]).tolist()] + [
        ("small", 0.0, 0.0, 0.0)
    ]
    rows += [("flat", 1.0, 2.0, 3.0)] * 40
    df = create_df(
        spark, rows, "stratum string, x double, y double, z double"
    ).withColumn("point", F.array(*"xyz"))
    big, flat = sorted(
        robust.robust_estimates(df, 3, support=0.75, min_points=30).collect()
    )
    assert big.center == pytest.approx(center, abs=0.5)
    assert np.linalg.inv(np.reshape(big.precision, (3, 3))) == pytest.approx(
        covariance + np.eye(3), rel=0.12, abs=2
    )
    assert (flat.center, flat.precision) == (
        [1, 2, 3],
        pytest.approx(np.eye(3).ravel()),
    )


@pytest.mark.parametrize(
    ("chance", "degrees", "value"),
    [(0.95, 1, 3.8415), (0.5, 6, 5.3481), (0.999, 7, 24.3219)],
)
def test_chi_square_quantiles(chance, degrees, value):
    assert robust.chi_square_quantile(chance, degrees) == pytest.approx(value, abs=1e-4)


def test_empty_input(spark):
    assert drop_low_quality(create_documents_df(spark, [])).collect() == []
