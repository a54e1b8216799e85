"""Detect credentials in text using three fixed regex patterns and an entropy scan.

A candidate is a long run of characters from one class, such as hexadecimal digits. It is flagged if any sliding
window reaches the class's Shannon entropy threshold, unless it matches the allow list. Sliding windows detect a
key embedded in a longer string whose overall entropy is low.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnsmith.llm.documents import to_valid_utf8

# Maps each fixed kind to (regex, minimum secret length). The last capture group is the secret.
# Entry order breaks ties between spans with the same start.
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
ENTROPY_KIND = "entropy"

# High-entropy strings that are not secrets: UUIDs, integrity checksums, placeholders, alphabets, and words joined
# into paths or identifiers.
ALLOW_LIST = (
    r"(?i)^(?:[a-z]+[-_/=])*+[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}(?:[-_/][a-z]*)*+$",
    r"^sha(?:1|256|384|512)-",
    r"(?i)example|placeholder|redacted|changeme",
    r"(?i)abcdefghij|0123456789|1234567890",
    r"^[-_/]*+(?:(?:(?:[A-Z][a-z]{2,}+|[a-z]{3,}+)++[0-9]*|[A-Z]+[0-9]?|[a-z]+[0-9]?|[0-9]+)(?:[-_/]++|$))++$",
)

_SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_MIXED_CHARS_PATTERN = re.compile(r"(?=.*[0-9])(?=.*[A-Za-z])|(?=.+[A-Z])(?=.*[a-z])")


class Span(NamedTuple):
    """Location of a secret as code point offsets. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class CharacterClass:
    """A regex character class (without brackets), its window size and its entropy threshold in bits per character."""

    characters: str
    window: int
    min_entropy: float


HEXADECIMAL = CharacterClass("0-9a-fA-F", window=20, min_entropy=3.0)
BASE32 = CharacterClass("A-Z0-9", window=20, min_entropy=3.5)
BASE36 = CharacterClass("a-z0-9", window=20, min_entropy=3.6)
BASE64 = CharacterClass(r"A-Za-z0-9+/_\-", window=20, min_entropy=3.8)

# Short keys have no 20-character window, or too few to reach the entropy threshold reliably.
SHORT_WINDOWS = (
    replace(BASE64, window=16, min_entropy=3.3),
    replace(BASE36, window=16, min_entropy=3.1),
    replace(BASE32, window=16, min_entropy=3.0),
    replace(HEXADECIMAL, window=16, min_entropy=2.5),
)


@dataclass(frozen=True)
class SecretRules:
    """Settings for the entropy scan and span boundaries. They do not affect what the fixed patterns match."""

    classes: tuple[CharacterClass, ...] = (
        BASE64,
        BASE36,
        BASE32,
        HEXADECIMAL,
        *SHORT_WINDOWS,
    )
    allow_list: tuple[str, ...] = ALLOW_LIST
    """Patterns that exclude a candidate from the entropy scan if they match anywhere in it."""
    whole_matches: bool = False
    """If true, an assignment's span starts at the key name (for reporting); otherwise it covers the value to mask."""


def scan_secrets(docs: DataFrame, rules: SecretRules = SecretRules()) -> DataFrame:
    """Add or overwrite a ``secrets`` column containing the spans from ``find_secrets``.

    A null or empty text has no spans, and long texts are not truncated. Rows are scanned independently without
    a shuffle, so null ids, duplicate rows and empty tables need no special handling.
    """

    @F.arrow_udf(_SPANS_SCHEMA)
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_secrets(text.as_py(), rules) for text in texts], pa.list_(_SPAN_TYPE)
        )

    return docs.withColumn("secrets", scan(to_valid_utf8()))


def redact_secrets(
    docs: DataFrame, mask: str = "[SECRET]", rules: SecretRules = SecretRules()
) -> DataFrame:
    """Replace each secret in ``text`` with ``mask``, merging overlapping spans. Nulls are preserved."""

    def redact_text(text: str) -> str:
        parts, cursor = [], 0
        for span in find_secrets(text, rules):
            if span.start >= cursor:
                parts += [text[cursor : span.start], mask]
            cursor = max(cursor, span.end)
        return "".join(parts) + text[cursor:]

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        return pa.array(
            [redact_text(text.as_py()) if text.is_valid else None for text in texts],
            pa.string(),
        )

    return docs.withColumn("text", redact(F.make_valid_utf8("text")))


def find_secrets(text: str, rules: SecretRules = SecretRules()) -> list[Span]:
    """Return secret spans ordered by start, then kind. Entropy spans already fully covered by others are omitted."""
    spans = [
        Span(kind, *match.span(0 if rules.whole_matches else match.lastindex))
        for kind, (pattern, min_chars) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[match.lastindex]) >= min_chars
    ]
    if entropy_spans := list(_find_high_entropy_spans(text, rules)):
        covered = bytearray(len(text))
        for span in [*spans, *entropy_spans]:
            if span.kind == ENTROPY_KIND and 0 in covered[span.start : span.end]:
                spans.append(span)
            covered[span.start : span.end] = b"\1" * (span.end - span.start)
    return sorted(spans, key=lambda span: span.start)


def window_entropies(text: str, window_size: int) -> Iterator[float]:
    """Yield each sliding window's Shannon entropy in bits, updating only the two counts that change per step."""
    terms = [0.0, *(count * math.log2(count) for count in range(1, window_size + 1))]
    deltas = [after - before for before, after in pairwise(terms)]
    counts = Counter(text[: window_size - 1])
    total = sum(terms[count] for count in counts.values())
    for outgoing, incoming in zip(text, text[window_size - 1 :]):
        total += deltas[counts[incoming]]
        counts[incoming] += 1
        yield math.log2(window_size) - total / window_size
        counts[outgoing] -= 1
        total -= deltas[counts[outgoing]]


def _find_high_entropy_spans(text: str, rules: SecretRules) -> Iterator[Span]:
    """Yield mixed-case or letter-and-digit runs with a high-entropy window. Plain words and numbers are skipped."""
    if not rules.classes:
        return
    alphabet = "".join(c.characters for c in rules.classes)
    min_window = min(c.window for c in rules.classes)
    for candidate in re.finditer(
        f"(?<![{alphabet}])[{alphabet}]{{{min_window},}}", text
    ):
        if any(re.search(pattern, candidate[0]) for pattern in rules.allow_list):
            continue
        for char_class in rules.classes:
            for run in re.compile(
                f"[{char_class.characters}]{{{char_class.window},}}"
            ).finditer(text, *candidate.span()):
                entropies = window_entropies(run[0], char_class.window)
                if _MIXED_CHARS_PATTERN.match(run[0]) and any(
                    entropy >= char_class.min_entropy for entropy in entropies
                ):
                    yield Span(ENTROPY_KIND, *run.span())
