"""Column helpers for blank checks, whitespace handling, word splitting and term matching.

Two definitions of empty text are used. *Blank* considers only spaces (U+0020) and applies to raw log
fields. *Whitespace* is the full Unicode set and applies to lines, chat bodies and word counts.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from turnsmith.functions.literals import string_array

CHARS_PER_TOKEN = 4

# U+3000 is the highest whitespace code point in Unicode.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
WORD_PATTERN = r"[^\p{Z}\t-\r\x1c-\x1f\x85]+"


def is_blank(text: Column) -> Column:
    """Return true if the text is null, empty or only spaces. The result is never null."""
    return text.isNull() | (F.trim(text) == "")


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def words(text: Column) -> Column:
    """Split the text into words (maximal runs of non-whitespace characters)."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Return the number of words, or null for null input."""
    return F.regexp_count(text, F.lit(WORD_PATTERN))


def replace_each(text: Column, replacements: Iterable[tuple[str, str]]) -> Column:
    """Apply literal replacements in order."""
    for old, new in replacements:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def quote_pattern(literal: str) -> str:
    """Return a Java regular expression that matches exactly ``literal``."""
    return "\\Q" + literal.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def to_search_bytes(text: Column) -> Column:
    """Cast text to binary for ``find_terms``. Spark searches bytes faster than strings."""
    return text.cast("binary")


def find_terms(text_bytes: Column, terms: Iterable[str]) -> Column:
    """Return the sorted, distinct ``terms`` found in the output of ``to_search_bytes``.

    ``text_bytes`` is evaluated once per term, so pass a plain column rather than an expression.
    """
    return F.filter(
        _encode_terms(terms), lambda term: F.contains(text_bytes, term)
    ).cast("array<string>")


def contains_any(text: Column, terms: Iterable[str]) -> Column:
    """Return true if any of ``terms`` is a case-insensitive substring of ``text``."""
    encoded_terms = _encode_terms(term.lower() for term in terms)
    # The outer lambda binds the lowercased text so it is computed once rather than per term.
    return F.exists(
        F.array(to_search_bytes(F.lower(text))),
        lambda text_bytes: F.exists(
            encoded_terms, lambda term: F.contains(text_bytes, term)
        ),
    )


def estimated_tokens(text: Column) -> Column:
    """Estimate the token count at four characters per token, rounded down, without running a tokenizer."""
    return F.floor(F.length(text) / CHARS_PER_TOKEN)


def _encode_terms(terms: Iterable[str]) -> Column:
    return string_array(sorted(set(terms))).cast("array<binary>")
