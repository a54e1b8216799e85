"""Reports on pair splits: sizes, lengths, reply delays and pairs per dialogue."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnsmith.functions.numbers import DEFAULT_SEED
from turnsmith.functions.text import CHARS_PER_TOKEN
from turnsmith.operators.assembly import AssemblyRules, count_pairs
from turnsmith.operators.distributions import (
    Measure,
    describe,
    histogram,
    with_percentage,
)
from turnsmith.operators.pairing import combined_length
from turnsmith.operators.sampling import number_copies, sample_exact
from turnsmith.schemas import TRAIN

SECONDS_PER_MINUTE = 60


def split_counts(pairs: DataFrame) -> DataFrame:
    """Return the count and percentage of pairs in each split."""
    return with_percentage(count_pairs(pairs, ["split"]), "n_pairs", "pct")


def token_stats(pairs: DataFrame) -> DataFrame:
    """Return the mean, median and 95th percentile of estimated tokens per pair, by split."""
    return describe(pairs, _pair_length(pairs), "split", [50, 95]).select(
        "split",
        F.col("n").alias("n_pairs"),
        (F.col("sum") / F.col("n") / CHARS_PER_TOKEN).alias("mean_tokens"),
        (F.col("p50") / CHARS_PER_TOKEN).alias("median_tokens"),
        (F.col("p95") / CHARS_PER_TOKEN).alias("p95_tokens"),
    )


def approx_token_quantiles(
    pairs: DataFrame, percentiles: Sequence[int] = (50, 95, 99), accuracy: int = 10_000
) -> DataFrame:
    """Return approximate percentiles of estimated tokens per pair, by split. Rank error is at most n / accuracy."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = F.percentile_approx(
        _pair_length(pairs) / CHARS_PER_TOKEN, fractions, accuracy
    )
    split_stats = pairs.groupBy("split").agg(
        F.count("*").alias("n_pairs"),
        F.lit(list(percentiles)).alias("percentile"),
        quantiles.alias("approx_tokens"),
    )
    exploded = split_stats.select(
        "split", "n_pairs", F.inline(F.arrays_zip("percentile", "approx_tokens"))
    )
    return exploded.select("split", "percentile", "n_pairs", "approx_tokens")


def pairs_per_dialogue_stats(dialogues: DataFrame) -> DataFrame:
    """Aggregate ``count_pairs`` output by split: dialogue count and mean, median and max pairs per dialogue."""
    return describe(dialogues, F.col("n_pairs"), "split", [50]).select(
        "split",
        F.col("n").alias("n_dialogues"),
        (F.col("sum") / F.col("n")).alias("mean_pairs"),
        F.col("p50").alias("median_pairs"),
        F.col("most").alias("max_pairs"),
    )


def token_histogram(pairs: DataFrame, bins: int = 80) -> DataFrame:
    """Return a histogram of estimated tokens per pair."""
    return histogram(pairs, Measure(_pair_length(pairs), bins, CHARS_PER_TOKEN))


def pairs_per_dialogue_histogram(dialogues: DataFrame, bins: int = 60) -> DataFrame:
    """Return a histogram of pairs per dialogue, given the output of ``count_pairs``."""
    return histogram(dialogues, Measure(F.col("n_pairs"), bins))


def gap_histogram(pairs: DataFrame, bins: int = 80) -> DataFrame:
    """Return a histogram of reply delays in minutes."""
    return histogram(
        pairs, Measure(F.col("time_gap_seconds"), bins, SECONDS_PER_MINUTE)
    )


def dialogue_summary(
    pairs: DataFrame, rules: AssemblyRules = AssemblyRules()
) -> DataFrame:
    """Return the chat counts and turn range that assembly would produce per split, without reading text."""
    turns = F.least("n_pairs", F.lit(rules.turns_needed)).cast("int")
    valid_turns = F.when(rules.allows(turns), turns)
    return (
        count_pairs(pairs)
        .groupBy("split")
        .agg(
            F.count(valid_turns).alias("n_dialogues"),
            F.count_if(turns < rules.min_turns).alias("n_too_short"),
            F.min(valid_turns).alias("min_turns"),
            F.max(valid_turns).alias("max_turns"),
        )
    )


def sampled_profile(
    pairs: DataFrame, size: int = 50_000, split: str = TRAIN, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return lengths and reply delays for a uniform sample of one split's pairs, small enough to plot."""
    points = pairs.filter(F.col("split") == split).select(
        "split",
        "dialogue_id",
        "line_no",
        _pair_length(pairs).alias("chars"),
        "time_gap_seconds",
    )
    key_cols = ["dialogue_id", "line_no", "copy_no", "chars", "time_gap_seconds"]
    return sample_exact(number_copies(points), key_cols, {split: size}, seed).select(
        "dialogue_id",
        "line_no",
        (F.col("chars") / CHARS_PER_TOKEN).alias("approx_tokens"),
        (F.col("time_gap_seconds") / SECONDS_PER_MINUTE).alias("gap_minutes"),
    )


def _pair_length(pairs: DataFrame) -> Column:
    """Return the pair length, using the precomputed column if present to avoid reading the text columns."""
    return (
        F.col("combined_length")
        if "combined_length" in pairs.columns
        else combined_length()
    )
