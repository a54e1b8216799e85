"""Tests for secret scanning. All keys and passwords here are fake and grant no access."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_same_rows, read_table_rows
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, create_documents_df
from turnsmith.llm import queries
from turnsmith.llm.secret_scan import (
    SecretRules,
    find_secrets,
    redact_secrets,
    scan_secrets,
    window_entropies,
)

HEX_KEY = "3f9a1c7be2d04865a7c19e3b5d8f2046"
MIXED_KEY = "q7ZpR2xK9vLm4TbW8nYc3HdF"


def detected_secrets(text, rules=SecretRules()):
    return [
        (span.kind, text[span.start : span.end]) for span in find_secrets(text, rules)
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(st.text("abc01", max_size=30), st.integers(1, 12))
def test_sliding_window_entropy_matches_brute_force(text, window):
    window_counts = (
        Counter(text[start : start + window]).values()
        for start in range(len(text) - window + 1)
    )
    expected = [
        -sum(n / window * math.log2(n / window) for n in counts)
        for counts in window_counts
    ]
    assert list(window_entropies(text, window)) == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (f'\U0001f427 Token = "{HEX_KEY}"', [("assign", HEX_KEY), ("hex", HEX_KEY)]),
        ("'API_KEY':'made.up-1' passwd=short12", [("assign", "made.up-1")]),
        ("secret=token= made-up-value", []),
        ("to\u212aen=made-up-value password\t=made-up-value", []),
        ("AKIAMADEUP000000 AKIAMADEUP00000", [("access", "AKIAMADEUP000000")]),
        (HEX_KEY[:31], [("entropy", HEX_KEY[:31])]),
        (f"Bearer {MIXED_KEY}.", [("entropy", MIXED_KEY)]),
        ("x" * 300 + MIXED_KEY, [("entropy", "x" * 300 + MIXED_KEY)]),
    ],
)
def test_detects_expected_secrets(text, expected):
    assert detected_secrets(text) == expected


@pytest.mark.parametrize(
    "harmless",
    [
        "123e4567-e89b-12d3-a456-426614174000",
        "Donaudampfschifffahrtsgesellschaftskapitaen",
        "AbstractSingletonProxyFactoryBean2",
        "src/main/java/org/quickbrownfox/v2/JumpsOverLazyDog",
        "3141592653589793238462643383279",
        f"sha384-{MIXED_KEY}",
        string.ascii_letters + string.digits,
    ],
)
def test_harmless_strings_are_not_flagged(harmless):
    assert detected_secrets(f"see {harmless} here") == []


def test_allow_list_suppresses_only_entropy_findings():
    rules = SecretRules(allow_list=(MIXED_KEY, HEX_KEY))
    assert detected_secrets(f"{MIXED_KEY} {HEX_KEY}", rules) == [("hex", HEX_KEY)]


@pytest.mark.parametrize(
    "alphabet",
    [
        "0123456789ABCDEF",
        string.ascii_uppercase + "234567",
        string.ascii_lowercase + string.digits,
        string.ascii_letters + string.digits + "+/",
    ],
)
def test_recall_on_random_keys(alphabet):
    rng = random.Random(1)
    keys = ["".join(rng.choices(alphabet, k=32)) for _ in range(500)]
    assert (
        sum(detected_secrets(f"use {key} today") == [("entropy", key)] for key in keys)
        >= 490
    )


@pytest.mark.parametrize("length", [16, 20, 24])
@pytest.mark.parametrize(
    ("letters", "digits"),
    [
        ("ABCDEF", string.digits),
        (string.ascii_uppercase, "234567"),
        (string.ascii_lowercase, string.digits),
        (string.ascii_letters, string.digits),
    ],
)
def test_recall_on_short_keys(letters, digits, length):
    # These keys are fake. Exclude single-case alphabetic keys, which the scanner treats as words.
    rng = random.Random(1)
    candidates = ("".join(rng.choices(letters + digits, k=length)) for _ in range(1000))
    keys = [key for key in candidates if not re.fullmatch("[A-Z]+|[a-z]+", key)]
    assert sum(
        detected_secrets(f"use {key} today") == [("entropy", key)] for key in keys
    ) >= 0.98 * len(keys)


def test_edge_case_rows_are_fully_scanned_and_redacted(spark):
    rows = [
        (doc_id, text and f"{text} token={HEX_KEY} end", *rest)
        for doc_id, text, *rest in EDGE_CASE_DOCUMENTS
    ]
    docs = corpora.with_conflicting_columns(create_documents_df(spark, rows))
    for _, text, _, _, secrets in corpora.check_and_drop_conflicting_columns(
        scan_secrets(docs)
    ):
        assert [text[span.start : span.end] for span in secrets] == (
            [HEX_KEY] * 2 if text else []
        )
    expected = [
        (doc_id, text and text.replace(HEX_KEY, "[SECRET]"), *rest)
        for doc_id, text, *rest in rows
    ]
    assert_same_rows(
        corpora.check_and_drop_conflicting_columns(redact_secrets(docs)), expected
    )


def test_query_matches_reference(spark, sample_dir):
    assignment_pattern = r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    detectors = [
        ("assign", assignment_pattern, 8),
        ("access", "(AKIA[A-Z0-9]+)", 16),
        ("hex", "([0-9a-f]+)", 32),
    ]
    expected = []
    for doc_id, text, *_ in read_table_rows(sample_dir, "documents"):
        spans = [
            [(*m.span(), kind) for m in re.finditer(p, text) if len(m[1]) >= n]
            for kind, p, n in detectors
        ]
        findings = ",".join(
            f"{kind}:{start}:{end}"
            for start, end, kind in sorted(sum(spans, []), key=lambda s: s[0])
        )
        expected.append(
            (
                doc_id,
                *map(len, spans),
                hashlib.sha256(findings.encode()).hexdigest(),
                findings,
            )
        )
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.secret_findings(spark, sample_dir), expected)


def test_reported_assignment_span_starts_at_key_name(spark, tmp_path):
    # These credentials are fake.
    text = f'\U0001f427 Token = "{HEX_KEY}" password=short12 AKIAMADEUP000000'
    create_documents_df(spark, [(1, text), (2, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    findings = "assign:2:43,hex:11:43,access:62:78"
    assert_same_rows(
        queries.secret_findings(spark, str(tmp_path)),
        [
            (1, 1, 1, 1, hashlib.sha256(findings.encode()).hexdigest(), findings),
            (2, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
        ],
    )


def test_empty_input(spark):
    assert scan_secrets(create_documents_df(spark, [])).collect() == []
