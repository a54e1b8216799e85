"""Reports on scored chats, used to tune the turn cap, quality threshold and sequence length.

Length reports read the ``estimated_tokens`` column to avoid scanning a stored table's text.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnsmith.functions.literals import literal_table
from turnsmith.functions.numbers import percent, total, integer_divide
from turnsmith.functions.text import estimated_tokens
from turnsmith.operators.assembly import AssemblyRules, assemble_with_turn_caps
from turnsmith.operators.distributions import (
    Measure,
    describe,
    histogram,
    histograms,
    row_weight,
    with_percentage,
)
from turnsmith.operators.packing import BLOCK_TOKENS
from turnsmith.operators.scoring import (
    QUALITY_THRESHOLD,
    ScoringRules,
    meets_quality_threshold,
    score_assembled,
)


def with_estimated_tokens(chats: DataFrame) -> DataFrame:
    """Add ``estimated_tokens``: the character count of ``full_text`` divided by four, rounded down."""
    return chats.withColumn("estimated_tokens", estimated_tokens(F.col("full_text")))


def quality_retention(
    scored: DataFrame, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return each split's chat counts before and after the quality filter, and its share of retained chats."""
    counts = scored.groupBy("split").agg(
        _weighted_count(scored).alias("n_before"),
        _weighted_count(scored, meets_quality_threshold(threshold)).alias("n_after"),
    )
    retention = counts.withColumn(
        "kept_pct", percent(F.col("n_after"), F.col("n_before"))
    )
    return with_percentage(retention, "n_after", "share_pct")


def threshold_sweep(
    scored: DataFrame, thresholds: Sequence[int] = range(0, 101, 5)
) -> DataFrame:
    """Count the chats and estimated tokens that each threshold would retain, per split."""
    per_score = scored.groupBy("split", "composite_score").agg(
        F.count("*").alias("n"), F.sum("estimated_tokens").alias("tokens")
    )

    def sum_retained(column: str) -> Column:
        return total(
            F.when(F.col("composite_score") >= F.col("threshold"), F.col(column))
        )

    per_threshold = per_score.withColumn(
        "threshold", F.explode(F.lit(list(thresholds)))
    )
    return per_threshold.groupBy("split", "threshold").agg(
        sum_retained("n").alias("n_kept"),
        percent(sum_retained("n"), F.sum("n")).alias("kept_pct"),
        sum_retained("tokens").alias("kept_tokens"),
    )


def turn_cap_sweep(
    pairs: DataFrame,
    turn_caps: Sequence[int] = (3, 5, 8, 15, 20),
    assembly_rules: AssemblyRules = AssemblyRules(),
    scoring_rules: ScoringRules = ScoringRules(),
    threshold: float = QUALITY_THRESHOLD,
    max_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Count chats per turn cap, and how many are truncated, pass the threshold, or pass and fit ``max_tokens``."""
    scored = score_assembled(
        assemble_with_turn_caps(pairs, turn_caps, assembly_rules), scoring_rules
    )
    all_caps = literal_table(pairs.sparkSession, zip(turn_caps), "turn_cap int")
    fits_context = F.col("estimated_tokens") <= max_tokens
    return (
        with_estimated_tokens(scored)
        .withColumn("turn_cap", F.explode_outer("turn_caps"))
        .unionByName(all_caps, allowMissingColumns=True)
        .groupBy(F.col("turn_cap").alias("max_turns"))
        .agg(
            F.count("num_turns").alias("n_dialogues"),
            total("num_turns").alias("n_turns"),
            F.count_if("truncated").alias("n_truncated"),
            F.count_if(meets_quality_threshold(threshold)).alias("n_passing"),
            F.count_if(meets_quality_threshold(threshold) & fits_context).alias(
                "n_fitting"
            ),
        )
    )


def score_histograms(scored: DataFrame) -> DataFrame:
    """Compute histograms of composite score, technical hits and turn count."""
    return histograms(
        scored,
        {
            "composite_score": Measure(
                F.rint(F.col("composite_score") * 100), 40, per_value=100
            ),
            "tech_hits": Measure(F.col("tech_hits"), 30),
            "num_turns": Measure(F.col("num_turns"), 20),
        },
    )


def score_scatter(scored: DataFrame) -> DataFrame:
    """Return the chat count ``n`` for each combination of technical hits and composite score."""
    return scored.groupBy("tech_hits", "composite_score").agg(
        _weighted_count(scored).alias("n")
    )


def score_correlation(scored: DataFrame) -> DataFrame:
    """Compute Pearson's r between technical hits and composite score per split; null if either is constant."""
    # Scores have two decimal places, so scaling them to integers keeps all sums exact.
    hits = F.col("tech_hits")
    score = F.rint(F.col("composite_score") * 100).cast("long")
    weight = row_weight(scored)

    def weighted_sum(value: Column) -> Column:
        return F.sum(weight.cast("decimal(14,0)") * value.cast("decimal(9,0)")).cast(
            "decimal(23,0)"
        )

    def scaled_cov(x: Column, y: Column) -> Column:
        return (
            weighted_sum(F.lit(1)) * weighted_sum(x * y)
            - weighted_sum(x) * weighted_sum(y)
        ).cast("double")

    r = F.try_divide(
        scaled_cov(hits, score),
        F.sqrt(scaled_cov(hits, hits) * scaled_cov(score, score)),
    )
    clamped = F.when(F.abs(r) > 1, F.signum(r)).otherwise(r)
    return scored.groupBy("split").agg(
        _weighted_count(scored).alias("n_chats"), clamped.alias("pearson_r")
    )


def token_histogram(chats: DataFrame, bins: int = 40) -> DataFrame:
    """Compute a histogram of estimated tokens per chat."""
    return histogram(chats, Measure(F.col("estimated_tokens"), bins))


def token_stats(chats: DataFrame) -> DataFrame:
    """Return the min, median, mean, p95, p99 and max of estimated tokens per split, rounded down."""
    return describe(chats, F.col("estimated_tokens"), "split", [50, 95, 99]).select(
        "split",
        F.col("n").alias("n_chats"),
        F.col("least").alias("min_tokens"),
        F.floor("p50").alias("median_tokens"),
        integer_divide(F.col("sum"), F.col("n")).alias("mean_tokens"),
        F.floor("p95").alias("p95_tokens"),
        F.floor("p99").alias("p99_tokens"),
        F.col("most").alias("max_tokens"),
    )


def context_fit_rate(
    chats: DataFrame, limits: Sequence[int] = (BLOCK_TOKENS // 2, BLOCK_TOKENS)
) -> DataFrame:
    """Count the chats whose estimated tokens fit each sequence length ``max_tokens``, per split."""
    fits_context = F.col("estimated_tokens") <= F.col("max_tokens")
    return (
        chats.withColumn("max_tokens", F.explode(F.lit(list(limits))))
        .groupBy("split", "max_tokens")
        .agg(
            _weighted_count(chats).alias("n_chats"),
            _weighted_count(chats, fits_context).alias("n_fitting"),
        )
        .withColumn("fit_pct", percent(F.col("n_fitting"), F.col("n_chats")))
    )


def token_estimate_error(
    tokenized: DataFrame, max_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """Compare the token estimate with ``n_tokens`` per split, and count chats wrongly estimated to fit."""
    estimate = F.col("estimated_tokens")
    actual = F.col("n_tokens")
    return tokenized.groupBy("split").agg(
        F.count("*").alias("n_chats"),
        F.sum(estimate).alias("estimated_tokens"),
        F.sum(actual).alias("actual_tokens"),
        F.avg(F.abs(estimate - actual)).alias("mean_abs_error"),
        F.count_if(actual > max_tokens).alias("n_too_long"),
        F.count_if((actual > max_tokens) & (estimate <= max_tokens)).alias(
            "n_misjudged"
        ),
    )


def _weighted_count(chats: DataFrame, condition: Column | None = None) -> Column:
    return total(
        row_weight(chats) if condition is None else F.when(condition, row_weight(chats))
    )
