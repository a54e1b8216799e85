"""Build, filter, format and deduplicate context-response pairs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnsmith.operators.cleaning import (
    CleaningRules,
    clean_with_neighbours,
    impute_participants,
)

PAIR_TEXTS = ("context", "response")
PAIR_COLUMNS = (
    "dialogue_id",
    "line_no",
    *PAIR_TEXTS,
    "time_gap_seconds",
    "response_ts_epoch",
)

PAIR_ORIGIN = ("dialogue_id", "line_no", "time_gap_seconds")
"""Deduplication tiebreaker: among pairs with identical text, keep the one that sorts first by these columns."""

# Plain-text prompt template for a single pair.
HUMAN_LABEL = "### Human:\n"
ASSISTANT_LABEL = "\n### Assistant:\n"

PREVIOUS_MESSAGE = {
    "context": ("message", -1),
    "context_ts_epoch": ("timestamp_epoch", -1),
}


@dataclass(frozen=True)
class PairRules:
    """Criteria that adjacent messages must meet to form a training pair."""

    cleaning: CleaningRules = CleaningRules()
    max_gap_seconds: int = 600
    max_chars: int = 7500
    require_speaker_change: bool = False


def combined_length() -> Column:
    """Return the total character count of the context and response, excluding any template."""
    return F.length("context") + F.length("response")


def as_responses(messages: DataFrame) -> DataFrame:
    """Convert messages with ``PREVIOUS_MESSAGE`` columns to responses, adding the time gap and length.

    A dialogue's first message is retained with a null ``context``.
    """
    responses = messages.withColumnsRenamed(
        {
            "message": "response",
            "timestamp_epoch": "response_ts_epoch",
            "speaker": "response_speaker",
            "previous_speaker": "context_speaker",
        }
    )
    return responses.withColumns(
        {
            "time_gap_seconds": F.col("response_ts_epoch") - F.col("context_ts_epoch"),
            "combined_length": combined_length(),
        }
    )


def build_pairs(
    utterances: DataFrame,
    rules: CleaningRules = CleaningRules(),
    with_speakers: bool = True,
) -> DataFrame:
    """Pair each cleaned message with the previous one, so n messages produce n - 1 pairs.

    If ``with_speakers`` is false, the speaker columns are neither read nor imputed.
    """
    columns = [*PAIR_COLUMNS, "context_ts_epoch", "combined_length"]
    if with_speakers:
        messages = impute_participants(utterances, rules, PREVIOUS_MESSAGE)
        columns += ["context_speaker", "response_speaker"]
    else:
        messages = clean_with_neighbours(utterances, PREVIOUS_MESSAGE, rules)
    return as_responses(messages).filter(F.col("context").isNotNull()).select(*columns)


def pair_filters(rules: PairRules = PairRules()) -> dict[str, Column]:
    """Return the predicates that a usable pair must satisfy, keyed by name in reporting order."""
    filters = {}
    if rules.require_speaker_change:
        filters["speaker_change"] = F.col("context_speaker") != F.col(
            "response_speaker"
        )
    filters["within_gap"] = F.col("time_gap_seconds").between(0, rules.max_gap_seconds)
    filters["within_length"] = F.col("combined_length") <= rules.max_chars
    return filters


def filter_pairs(pairs: DataFrame, rules: PairRules = PairRules()) -> DataFrame:
    """Keep the pairs that satisfy all ``pair_filters``. Pairs with a null time gap are dropped."""
    for condition in pair_filters(rules).values():
        pairs = pairs.filter(condition)
    return pairs


def usable_pairs(utterances: DataFrame, rules: PairRules = PairRules()) -> DataFrame:
    """Build pairs and keep those within the time gap and length limits.

    Filtering runs after pairing, so dropping a pair never makes other messages adjacent.
    """
    return filter_pairs(
        build_pairs(utterances, rules.cleaning, rules.require_speaker_change), rules
    )


def format_pairs(pairs: DataFrame) -> DataFrame:
    """Add the prompt ``text`` and ``combined_length``. Call after shuffles, as this doubles the row size."""
    text = F.concat(F.lit(HUMAN_LABEL), "context", F.lit(ASSISTANT_LABEL), "response")
    return pairs.withColumns({"text": text, "combined_length": combined_length()})


def dedup_pairs(
    pairs: DataFrame,
    keep_cols: Sequence[str] = (*PAIR_ORIGIN, "response_ts_epoch"),
    tallies: Sequence[Column] = (),
) -> DataFrame:
    """Deduplicate pairs on exact (context, response), counting occurrences in ``n_copies``.

    All ``keep_cols`` values come from the duplicate that sorts first by those columns. ``tallies`` are extra
    aggregates over the duplicates. Map-side aggregation prevents common phrases from becoming hot keys.
    """
    # The aggregation is sort-based, so a leading hash key avoids comparing texts with common prefixes.
    deduped = pairs.groupBy(F.xxhash64(*PAIR_TEXTS).alias("_hash"), *PAIR_TEXTS).agg(
        F.min(F.struct(*keep_cols)).alias("_first"),
        F.count("*").alias("n_copies"),
        *tallies
    )
    return deduped.select("*", "_first.*").drop("_hash", "_first")


def unique_pairs(utterances: DataFrame, rules: PairRules = PairRules()) -> DataFrame:
    """Return the distinct usable pairs in a corpus, keeping the first occurrence of each."""
    speaker_cols = (
        ("context_speaker", "response_speaker") if rules.require_speaker_change else ()
    )
    keep_cols = (*PAIR_ORIGIN, *speaker_cols, "response_ts_epoch")
    return dedup_pairs(usable_pairs(utterances, rules), keep_cols).drop("n_copies")


def find_new_pairs(pairs: DataFrame, known_pairs: DataFrame) -> DataFrame:
    """Return the distinct ``pairs`` whose text is not in ``known_pairs``, using one shuffle for both inputs."""
    combined = pairs.select(*PAIR_COLUMNS).unionByName(
        known_pairs.select(*PAIR_TEXTS, F.lit(True).alias("is_known")),
        allowMissingColumns=True,
    )
    deduped = dedup_pairs(combined, tallies=[F.count("is_known").alias("n_known")])
    return deduped.filter(F.col("n_known") == 0).select(*PAIR_COLUMNS)
