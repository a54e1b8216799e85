"""Queries that assemble, score, sample, export and profile chats."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnsmith.operators import (
    assembly,
    chat_reports,
    pair_reports,
    pairing,
    sampling,
    scoring,
)
from turnsmith.operators.assembly import CHAT_KEY, AssemblyRules
from turnsmith.plans import curate_chats
from turnsmith.schemas import TRAIN
from turnsmith.scratch import create_scratch_dir
from turnsmith.sources import chat_csv
from turnsmith.sources.tables import load_table


def curate_chat_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the curation job and return the passing chats with their position in the export."""
    curated = curate_chats.curate_pairs(
        _load_pairs(spark, data_dir), create_scratch_dir(spark, "curated")
    )
    return curated.chats.select(
        *CHAT_KEY,
        "full_text",
        "num_turns",
        "tech_hits",
        "composite_score",
        "sample_pos"
    )


def curate_whole_dialogues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build quality-filtered chats from utterances, with all turns in time order and one split per dialogue."""
    pairs = pairing.unique_pairs(load_table(spark, data_dir, "utterances"))
    chats = assembly.assemble_chats(
        pairs, AssemblyRules("time", turn_cap=None), ["dialogue_id"]
    )
    passing_chats = scoring.filter_quality(scoring.score_assembled(chats))
    return sampling.assign_splits(passing_chats, ["dialogue_id"]).select(
        "dialogue_id", "full_text", "num_turns", "composite_score", "split"
    )


def assemble_dialogues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble one chat per dialogue and split from the five pairs with the longest reply gaps."""
    return assembly.assemble_chats(_load_pairs(spark, data_dir)).drop("line_nos")


def assemble_latest_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble one chat per dialogue and split from its last five pairs, and count the dropped pairs."""
    pairs = _load_pairs(spark, data_dir)
    chats = assembly.assemble_chats(pairs, AssemblyRules(order="time"))
    n_dropped = (F.col("n_pairs") - F.col("num_turns")).alias("n_dropped")
    chats_with_counts = chats.join(assembly.count_pairs(pairs), list(CHAT_KEY))
    return chats_with_counts.select(
        *CHAT_KEY, "full_text", "num_turns", n_dropped, "line_nos"
    )


def dialogue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of assembled chats and the range of turn counts per split."""
    return pair_reports.dialogue_summary(_load_pairs(spark, data_dir))


def turn_cap_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the turn cap affects the truncation, quality and length of the training chats."""
    return chat_reports.turn_cap_sweep(
        _load_pairs(spark, data_dir).filter(F.col("split") == TRAIN)
    )


def quality_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the assembled chats that pass the quality threshold in each split."""
    chats = assembly.assemble_chats(_load_pairs(spark, data_dir))
    return chat_reports.quality_retention(scoring.score_assembled(chats))


def technical_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chat's matched technical terms, hit count and technical score."""
    scored_chats = scoring.technical_density(_load_chats(spark, data_dir))
    return scored_chats.select("example_id", "terms", "tech_hits", "tech_score")


def score_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each chat's quality score and its components."""
    return scoring.score_chats(_load_chats(spark, data_dir)).select(
        "example_id", *scoring.SCORE_COLUMNS
    )


def score_chat_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each chat's quality score using only whole-word matches in its messages."""
    scored_chats = scoring.score_chats(
        _load_chats(spark, data_dir), scoring.CONTENT_ONLY
    )
    return scored_chats.select("example_id", *scoring.SCORE_COLUMNS)


def quality_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention per split at each quality threshold."""
    return chat_reports.threshold_sweep(_load_scored_chats(spark, data_dir))


def score_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histograms of score, technical hits and turn count for the unfiltered training chats."""
    return chat_reports.score_histograms(_load_scored_train_chats(spark, data_dir))


def score_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the joint distribution of technical hits and score for the training chats."""
    return chat_reports.score_scatter(_load_scored_train_chats(spark, data_dir))


def score_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between technical hits and score per split."""
    return chat_reports.score_correlation(_load_scored_chats(spark, data_dir))


def dialogue_token_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of estimated token counts for the quality-filtered training chats."""
    return chat_reports.token_histogram(
        scoring.filter_quality(_load_scored_train_chats(spark, data_dir))
    )


def dialogue_token_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the estimated token counts of quality-filtered chats, to help choose a sequence length."""
    return chat_reports.token_stats(
        scoring.filter_quality(_load_scored_chats(spark, data_dir))
    )


def context_fit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of quality-filtered chats that fit context windows of 1024 and 2048 tokens."""
    return chat_reports.context_fit_rate(
        scoring.filter_quality(_load_scored_chats(spark, data_dir))
    )


def sample_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible, shuffled sample of 30,000 train, 3,000 val and 500 test chats."""
    sampled_chats = sampling.sample_exact(
        load_table(spark, data_dir, "chat_examples"), ["example_id"]
    )
    return sampled_chats.select("split", "sample_pos", "example_id", "full_text")


def export_chat_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all chats to CSV, partitioned by split, and read them back."""
    export_dir = create_scratch_dir(spark, "exports")
    chat_csv.write_chat_csv(_load_chats(spark, data_dir), export_dir)
    exported_chats = chat_csv.read_chat_csv(
        spark, export_dir, "example_id bigint, full_text string"
    )
    return exported_chats.select("example_id", "split", "full_text")


def _load_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "pair_splits")


def _load_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "chat_examples", spread=True)


def _load_scored_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    return chat_reports.with_estimated_tokens(
        scoring.score_chats(_load_chats(spark, data_dir))
    )


def _load_scored_train_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_scored_chats(spark, data_dir).filter(F.col("split") == TRAIN)
