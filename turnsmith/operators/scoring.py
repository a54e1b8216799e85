"""Score chat quality on a scale of 0 to 90 points.

==================  ==========================================================
technical density   8 points per distinct technical term, at most 40
resolution          10 points per distinct resolution phrase, at most 20
turn balance        15 points for 3 to 8 turns, 10 for more, 5 for fewer
reply substance     0.75 points per word of mean reply length, at most 15
filler penalty      2 points deducted per distinct filler word, at most 10
==================  ==========================================================
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnsmith.functions import chat
from turnsmith.functions.numbers import ratio_or_zero
from turnsmith.functions.text import to_search_bytes, find_terms, word_count
from turnsmith.functions.wordlists import (
    FILLER_WORDS,
    RESOLUTION_PHRASES,
    TECHNICAL_TERMS,
)
from turnsmith.operators.columns import with_columns_once

QUALITY_THRESHOLD = 40.0

SCORE_COLUMNS = (
    "tech_hits",
    "tech_score",
    "resolution_score",
    "num_turns",
    "turn_score",
    "substance_score",
    "penalty",
    "composite_score",
)

_WORD_PATTERN = "[a-z0-9_]+"


@dataclass(frozen=True)
class ScoringRules:
    """Term lists and matching options for quality scoring.

    By default, terms match as substrings anywhere in the text, so the template alone scores 24 technical
    points and "ls" matches "also". ``messages_only`` and ``whole_words`` prevent these false positives.
    """

    technical_terms: tuple[str, ...] = TECHNICAL_TERMS
    resolution_phrases: tuple[str, ...] = RESOLUTION_PHRASES
    filler_words: tuple[str, ...] = FILLER_WORDS
    whole_words: bool = False
    messages_only: bool = False


CONTENT_ONLY = ScoringRules(whole_words=True, messages_only=True)


def technical_density(
    chats: DataFrame, rules: ScoringRules = ScoringRules()
) -> DataFrame:
    """Add the matched technical ``terms``, ``tech_hits`` and ``tech_score``, dropping chats with null text."""
    searchable = with_columns_once(
        _with_search_text(chats, rules), {"_searched": F.col("_searched")}
    )
    return (
        searchable.withColumn("terms", _matched_terms(rules.technical_terms, rules))
        .withColumns(
            {"tech_hits": F.size("terms"), "tech_score": _tech_score(F.size("terms"))}
        )
        .drop("_searched")
    )


def score_chats(chats: DataFrame, rules: ScoringRules = ScoringRules()) -> DataFrame:
    """Add ``SCORE_COLUMNS``, dropping chats with a null ``full_text``.

    The substance and composite scores are rounded half to even at two decimal places.
    """
    text = F.col("full_text")
    features = with_columns_once(
        _with_search_text(chats, rules).withColumn(
            "_replies", chat.extract_replies(text)
        ),
        {
            "tech_hits": F.size(_matched_terms(rules.technical_terms, rules)),
            "num_turns": chat.count_user_turns(text),
            "_resolutions": F.size(_matched_terms(rules.resolution_phrases, rules)),
            "_fillers": F.size(_matched_terms(rules.filler_words, rules)),
            "_n_replies": F.size("_replies"),
            "_reply_words": word_count(F.array_join("_replies", " ")),
        },
    )
    technical = _tech_score(F.col("tech_hits"))
    resolution = F.least(F.col("_resolutions") * 10.0, F.lit(20.0))
    turn_balance = (
        F.when(F.col("num_turns") > 8, 10)
        .when(F.col("num_turns") >= 3, 15)
        .otherwise(5)
    )
    penalty = F.least(F.col("_fillers") * 2, F.lit(10))
    # Round in hundredths of a point: .5 ties are exact in binary, and the other components are even integers.
    substance = F.least(
        F.rint(ratio_or_zero(F.col("_reply_words") * 75.0, F.col("_n_replies"))),
        F.lit(1500.0),
    )
    composite = (technical + resolution + turn_balance - penalty) * 100 + substance
    scored = features.withColumns(
        {
            "tech_score": technical,
            "resolution_score": resolution,
            "turn_score": turn_balance,
            "substance_score": substance / 100,
            "penalty": penalty,
            "composite_score": F.greatest(composite, F.lit(0.0)) / 100,
        }
    )
    return scored.select(*chats.drop(*SCORE_COLUMNS).columns, *SCORE_COLUMNS)


def score_assembled(
    chats: DataFrame, rules: ScoringRules = ScoringRules()
) -> DataFrame:
    """Score assembled chats, keeping ``num_turns`` as the pair count even if a message contains a role header."""
    return score_chats(chats, rules).withColumn("num_turns", F.size("line_nos"))


def meets_quality_threshold(threshold: float = QUALITY_THRESHOLD) -> Column:
    """Return a predicate for chats whose composite score is at least ``threshold``."""
    return F.col("composite_score") >= threshold


def filter_quality(
    scored: DataFrame, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Keep the scored chats that meet the quality threshold."""
    return scored.filter(meets_quality_threshold(threshold))


def _with_search_text(chats: DataFrame, rules: ScoringRules) -> DataFrame:
    """Drop chats with null text and add ``_searched``, the normalized text used for term matching."""
    text = F.col("full_text")
    search_text = F.lower(
        F.array_join(chat.message_bodies(text), "\n") if rules.messages_only else text
    )
    if rules.whole_words:
        # The text is lowercased, so uppercase letters are safe to use as word boundary markers.
        search_text = F.regexp_replace(search_text, _WORD_PATTERN, "S$0E")
    terms = (*rules.technical_terms, *rules.resolution_phrases, *rules.filler_words)
    if not rules.messages_only and not any("|" in term for term in terms):
        # Deduplicate template markers: they make up nearly half of the text, which is scanned once per term.
        search_text = F.array_join(F.array_distinct(F.split(search_text, r"\|")), "|")
    return chats.filter(text.isNotNull()).withColumn(
        "_searched", to_search_bytes(search_text)
    )


def _matched_terms(terms: Iterable[str], rules: ScoringRules) -> Column:
    terms = [term.lower() for term in terms]
    if not rules.whole_words:
        return find_terms(F.col("_searched"), terms)
    marked_terms = find_terms(
        F.col("_searched"), [re.sub(_WORD_PATTERN, r"S\g<0>E", term) for term in terms]
    )
    return F.transform(marked_terms, lambda term: F.translate(term, "SE", ""))


def _tech_score(hits: Column) -> Column:
    return F.least(hits * 8.0, F.lit(40.0))
