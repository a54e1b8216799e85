"""Queries that build, split, write and profile context-response pairs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnsmith.operators import pair_reports, pairing
from turnsmith.operators.assembly import count_pairs
from turnsmith.operators.pairing import PAIR_TEXTS, PairRules
from turnsmith.operators.sampling import assign_splits
from turnsmith.plans import maintain_splits, prepare_pairs
from turnsmith.schemas import TRAIN
from turnsmith.scratch import create_scratch_dir
from turnsmith.sources.tables import load_table, table_path

_PAIR_KEY = ("dialogue_id", "line_no")
_SPEAKER_COLUMNS = ("context_speaker", "response_speaker")
_FORMATTED_COLUMNS = ("text", "combined_length", "time_gap_seconds")


def prepare_pair_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job from utterances to verified splits and return the written pairs."""
    result = prepare_pairs.prepare_pair_splits(
        spark, table_path(data_dir, "utterances"), create_scratch_dir(spark, "pairs")
    )
    return result.pairs.select(*PAIR_TEXTS, *_PAIR_KEY, *_FORMATTED_COLUMNS, "split")


def build_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each cleaned message with the previous one, including both speakers and timestamps."""
    pairs = pairing.build_pairs(load_table(spark, data_dir, "utterances"))
    return pairs.select(
        *_PAIR_KEY,
        *PAIR_TEXTS,
        *_SPEAKER_COLUMNS,
        "context_ts_epoch",
        "response_ts_epoch"
    )


def usable_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs answered within ten minutes that fit the length limit, formatted as prompts."""
    pairs = pairing.usable_pairs(load_table(spark, data_dir, "utterances"))
    return pairing.format_pairs(pairs).select(
        *_PAIR_KEY, *PAIR_TEXTS, *_FORMATTED_COLUMNS
    )


def unique_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned, deduplicated prompt-response pairs without writing any output."""
    pairs = pairing.unique_pairs(load_table(spark, data_dir, "utterances"))
    return pairing.format_pairs(pairs).select(
        *PAIR_TEXTS, *_PAIR_KEY, *_FORMATTED_COLUMNS
    )


def speaker_change_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct usable pairs whose context and response have different speakers."""
    utterances = load_table(spark, data_dir, "utterances")
    pairs = pairing.unique_pairs(utterances, PairRules(require_speaker_change=True))
    return pairs.select(*PAIR_TEXTS, *_PAIR_KEY, *_SPEAKER_COLUMNS, "time_gap_seconds")


def dedup_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate pairs across dialogues and splits, and count each pair's occurrences."""
    retained_cols = (*_PAIR_KEY, "split", "time_gap_seconds")
    return pairing.dedup_pairs(_load_pairs(spark, data_dir), retained_cols).select(
        *PAIR_TEXTS, *retained_cols, "n_copies"
    )


def assign_pair_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign new 80/10/10 splits keyed on each pair's context and response."""
    assigned_pairs = assign_splits(
        _load_pairs(spark, data_dir), PAIR_TEXTS, column="new_split"
    )
    return assigned_pairs.select(*_PAIR_KEY, "new_split")


def assign_dialogue_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign new 80/10/10 splits keyed on dialogue, and count the pairs in each dialogue."""
    assigned_pairs = assign_splits(
        _load_pairs(spark, data_dir), ["dialogue_id"], column="new_split"
    )
    return count_pairs(assigned_pairs, ["dialogue_id", "new_split"])


def write_and_verify_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pairs to one directory per split and report whether each reads back in full."""
    pairs = _load_pairs(spark, data_dir)
    return maintain_splits.write_and_verify_splits(
        pairs, create_scratch_dir(spark, "splits")
    )


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each split's row count and share of the total."""
    return pair_reports.split_counts(_load_pairs(spark, data_dir))


def pair_token_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and 95th percentile of estimated tokens per pair in each split."""
    return pair_reports.token_stats(_load_pairs(spark, data_dir))


def approx_token_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate upper percentiles of estimated tokens per pair in each split."""
    return pair_reports.approx_token_quantiles(_load_pairs(spark, data_dir))


def pairs_per_dialogue_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the number of pairs per dialogue in each split."""
    return pair_reports.pairs_per_dialogue_stats(
        count_pairs(_load_pairs(spark, data_dir))
    )


def pair_token_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of estimated token counts for the training pairs."""
    return pair_reports.token_histogram(_load_training_pairs(spark, data_dir))


def pairs_per_dialogue_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of pair counts per training dialogue."""
    return pair_reports.pairs_per_dialogue_histogram(
        count_pairs(_load_training_pairs(spark, data_dir))
    )


def reply_gap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of reply gaps for the training pairs, in minutes."""
    return pair_reports.gap_histogram(_load_training_pairs(spark, data_dir))


def sampled_pair_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lengths and reply gaps of 50,000 randomly sampled training pairs, for plotting."""
    return pair_reports.sampled_profile(_load_pairs(spark, data_dir))


def _load_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "pair_splits")


def _load_training_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_pairs(spark, data_dir).filter(F.col("split") == TRAIN)
