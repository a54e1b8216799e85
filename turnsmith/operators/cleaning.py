"""Utterance cleaning and lag/lead lookups within each dialogue."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnsmith.functions.literals import string_array
from turnsmith.functions.text import is_blank
from turnsmith.functions.timestamps import LOG_TIME_PATTERN, epoch_seconds
from turnsmith.functions.wordlists import STOP_WORDS
from turnsmith.operators.ordered import MAX_NARROW_ROWS, with_neighbours

BLANK, NOTICE, FILLER, KEPT = MESSAGE_KINDS = ("blank", "notice", "filler", "kept")

_SPEAKER_NEIGHBOURS = {
    "_line_before": ("line_no", -1),
    "_two_before": ("speaker", -2),
    "_one_before": ("speaker", -1),
    "_one_after": ("speaker", 1),
}


@dataclass(frozen=True)
class CleaningRules:
    """Settings for filtering noise, parsing timestamps and imputing missing names."""

    notice_prefix: str = "-!-"
    stop_words: tuple[str, ...] = STOP_WORDS
    unknown_name: str = "unknown"
    time_pattern: str = LOG_TIME_PATTERN
    max_rows_per_sort: int = MAX_NARROW_ROWS
    """Longer dialogues are sorted across multiple tasks. Does not affect results."""


def with_epoch(
    utterances: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Add ``timestamp_epoch`` in whole seconds, or null if the timestamp cannot be parsed."""
    epoch = epoch_seconds(F.col("timestamp_text"), rules.time_pattern)
    return utterances.withColumn("timestamp_epoch", epoch)


def message_kind(rules: CleaningRules = CleaningRules()) -> Column:
    """Classify each message as the first matching kind in ``MESSAGE_KINDS``.

    The notice prefix is matched against the untrimmed message. Filler is a message consisting of a
    single stop word, ignoring case and surrounding spaces.
    """
    message = F.col("message")
    trimmed = F.trim(message)
    could_be_filler = F.length(trimmed) <= max(map(len, rules.stop_words), default=0)
    is_stop_word = F.array_contains(
        string_array(map(str.lower, rules.stop_words)), F.lower(trimmed)
    )
    return (
        F.when(is_blank(message), BLANK)
        .when(message.startswith(rules.notice_prefix), NOTICE)
        .when(could_be_filler & is_stop_word, FILLER)
        .otherwise(KEPT)
    )


def clean_messages(
    utterances: DataFrame,
    rules: CleaningRules = CleaningRules(),
    drop: tuple[str, ...] = (BLANK, NOTICE, FILLER),
) -> DataFrame:
    """Drop the message kinds in ``drop``: by default, blanks, channel notices and one-word filler."""
    return utterances.filter(
        message_kind(rules).isin([kind for kind in MESSAGE_KINDS if kind not in drop])
    )


def clean_with_neighbours(
    utterances: DataFrame,
    neighbours: Mapping[str, tuple[str, int]],
    rules: CleaningRules,
) -> DataFrame:
    """Clean messages, parse timestamps and add lag/lead columns computed over the cleaned rows.

    Each dialogue is ordered by epoch second (unparseable timestamps first), then by line number.
    """
    return with_neighbours(
        with_epoch(utterances, rules),
        "dialogue_id",
        ["timestamp_epoch", "line_no"],
        neighbours,
        keep=message_kind(rules) == KEPT,
        max_rows=rules.max_rows_per_sort,
    )


def impute_participants(
    utterances: DataFrame,
    rules: CleaningRules = CleaningRules(),
    neighbours: Mapping[str, tuple[str, int]] | None = None,
) -> DataFrame:
    """Clean the utterances and impute blank speakers and addressees from adjacent messages.

    A blank speaker falls back to the next message's logged speaker, then to the previous one's. A
    blank addressee falls back to the previous speaker. ``logged_speaker`` keeps the original value
    and ``previous_speaker`` is the previous message's speaker after imputation. Any additional
    ``neighbours`` columns are computed in the same shuffle.
    """
    messages = clean_with_neighbours(
        utterances, {**_SPEAKER_NEIGHBOURS, **(neighbours or {})}, rules
    )
    unknown = F.lit(rules.unknown_name)

    def impute_speaker(prev_col: str, curr_col: str, next_col: str) -> Column:
        candidates = [F.nullif(F.col(name), F.lit("")) for name in (next_col, prev_col)]
        return F.when(
            is_blank(F.col(curr_col)), F.coalesce(*candidates, unknown)
        ).otherwise(F.col(curr_col))

    has_previous = F.col("_line_before").isNotNull()
    previous_speaker = F.when(
        has_previous, impute_speaker("_two_before", "_one_before", "speaker")
    )
    addressee = F.col("addressee")
    return messages.withColumns(
        {
            "logged_speaker": F.col("speaker"),
            "speaker": impute_speaker("_one_before", "speaker", "_one_after"),
            "previous_speaker": previous_speaker,
            "addressee": F.when(
                is_blank(addressee), F.coalesce(previous_speaker, unknown)
            ).otherwise(addressee),
        }
    ).drop(*_SPEAKER_NEIGHBOURS)
