"""Tests for line deduplication against a brute-force comparison of each line with all earlier lines."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_same_rows, read_table_rows
from tests.llm import corpora
from tests.llm.corpora import create_documents_df, generate_text
from turnsmith.llm import queries
from turnsmith.llm.line_dedup import remove_repeated_lines, variant_keys, within_edits


def levenshtein(first, second):
    prev_row = list(range(len(second) + 1))
    for i, a in enumerate(first, 1):
        row = [i]
        for j, b in enumerate(second):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
        prev_row = row
    return prev_row[-1]


def split_words(line):
    return tuple(re.findall("[^ \t-\r]+", line))


def wildcard_variants(line):
    """Return variant hashes. Two lines of 10+ words share one if and only if they are within one word edit."""
    words = split_words(line)
    positions = range(len(words) + 1) if len(words) >= 10 else ()
    return {hash((words[:i], words[i + skip :])) for i in positions for skip in (0, 1)}


def reference_line_dedup(rows, max_edits):
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), []
        for line_no, line in enumerate(lines):
            if line.strip(" \t\v\f\r"):
                if any(levenshtein(line, earlier) <= max_edits for earlier in seen):
                    removed.append(line_no)
                seen.add(line)
        result.append(
            (
                doc_id,
                "\n".join(line for n, line in enumerate(lines) if n not in removed),
                removed,
            )
        )
    return result


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.text("ab\U0001f427", max_size=6),
    st.text("ab\U0001f427", max_size=6),
    st.integers(1, 3),
)
def test_lines_share_variant_key_iff_within_edit_distance(first, second, max_edits):
    left, right = (
        {key for keys in variant_keys(line, max_edits) for key in keys}
        for line in (first, second)
    )
    is_near_duplicate = levenshtein(first, second) <= max_edits
    assert (
        bool(left & right)
        == within_edits(first, second, max_edits)
        == is_near_duplicate
    )


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_char_level_dedup_matches_brute_force(spark, max_edits):
    rng = random.Random(max_edits)

    def generate_line():
        return "".join(
            rng.choices("ab é\U0001f427", k=rng.randrange(7 + 2 * max_edits))
        )

    rows = [
        (doc_id, "\n".join(generate_line() for _ in range(8)))
        for doc_id in rng.sample(range(-50, 50), 50)
    ]
    deduped_df = remove_repeated_lines(create_documents_df(spark, rows), max_edits)
    assert_same_rows(
        deduped_df.select("doc_id", "text", "removed_lines"),
        reference_line_dedup(rows, max_edits),
    )


@pytest.mark.parametrize("max_word_edits", [1, 2])
def test_word_level_dedup_matches_brute_force(spark, max_word_edits):
    rng = random.Random(max_word_edits)
    words = ["one", "thé\u00a0x"]
    lines = [
        rng.choice([" ", " \t"]).join(rng.choices(words, k=rng.randint(8, 14)))
        for _ in range(150)
    ]

    def is_near_duplicate(line, earlier):
        left = split_words(line)
        right = split_words(earlier)
        is_word_match = (
            min(len(left), len(right)) >= 10
            and levenshtein(left, right) <= max_word_edits
        )
        return is_word_match or within_edits(line, earlier, 1)

    expected = [
        (n, [0] * any(is_near_duplicate(line, earlier) for earlier in lines[:n]))
        for n, line in enumerate(lines)
    ]
    deduped_df = remove_repeated_lines(
        create_documents_df(spark, enumerate(lines)), max_word_edits=max_word_edits
    )
    assert_same_rows(deduped_df.select("doc_id", "removed_lines"), expected)


def test_handles_edge_case_rows(spark):
    long_line = generate_text(1, 40_000).replace("\n", " ")
    cases = [
        (1, None, None, []),
        (2, "", "", []),
        (3, f"{long_line}\n\nfooter\n\nfooter", f"{long_line}\n\nfooter\n", [4]),
        (3, f"{long_line}\n\nfooter\n\nfooter", f"{long_line}\n\nfooter\n", [4]),
        (4, f"{long_line[:-9]}?{long_line[-9:]}\n{long_line[2:]}", long_line[2:], [0]),
        (5, "footers", "", [0]),
        (None, "a line of its own\nFooter", "a line of its own", [1]),
    ]
    docs = corpora.with_conflicting_columns(
        create_documents_df(spark, [case[:2] for case in cases])
    )
    expected = [
        (doc_id, text, "en", "web", removed) for doc_id, _, text, removed in cases
    ]
    assert_same_rows(
        corpora.check_and_drop_conflicting_columns(remove_repeated_lines(docs)),
        expected,
    )


def test_query_keeps_first_occurrence_unless_near_duplicate(spark, sample_dir):
    removed = {
        row.doc_id: row.removed_lines
        for row in queries.deduplicated_lines(spark, sample_dir).collect()
    }
    seen = set()
    seen_variants = set()
    n_char_matches = 0
    n_word_matches = 0
    for doc_id, text, *_ in sorted(read_table_rows(sample_dir, "documents")):
        for line_no, line in enumerate(text.split("\n")):
            if line in seen:
                assert line_no in removed[doc_id] or not line.strip()
            elif (
                is_word_match := not seen_variants.isdisjoint(wildcard_variants(line))
            ) or line_no in removed[doc_id]:
                is_char_match = any(
                    within_edits(line, earlier, 1)
                    for earlier in seen
                    if abs(len(earlier) - len(line)) < 2
                )
                assert line_no in removed[doc_id] and (is_char_match or is_word_match)
                n_char_matches += is_char_match
                n_word_matches += not is_char_match
            seen.add(line)
            seen_variants |= wildcard_variants(line)
    assert n_char_matches and n_word_matches


def test_handles_empty_input(spark):
    assert remove_repeated_lines(create_documents_df(spark, [])).collect() == []
