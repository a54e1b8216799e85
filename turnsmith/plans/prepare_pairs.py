"""Stage 2: build cleaned, deduplicated pairs from utterances and write train, val and test splits."""

from collections import ChainMap
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnsmith import schemas, storage
from turnsmith.functions.numbers import DEFAULT_SEED
from turnsmith.operators import corpus_reports, pair_reports
from turnsmith.operators.assembly import count_pairs
from turnsmith.operators.distributions import frequencies
from turnsmith.operators.pairing import (
    PAIR_COLUMNS,
    PAIR_TEXTS,
    PairRules,
    combined_length,
    format_pairs,
)
from turnsmith.operators.sampling import SPLIT_WEIGHTS, assign_splits
from turnsmith.scratch import scratch_scope
from turnsmith.session import cached, run_concurrently
from turnsmith.sources import splits
from turnsmith.sources.reports import Reports, publish_reports
from turnsmith.sources.splits import FileLayout
from turnsmith.sources.utterances import read_utterances


@dataclass(frozen=True)
class PairSettings:
    """Settings for pair filtering, split assignment and output file layout."""

    rules: PairRules = PairRules()
    weights: tuple[float, float, float] = SPLIT_WEIGHTS
    seed: int = DEFAULT_SEED
    keep_dialogues_whole: bool = False
    """Split by dialogue. Adjacent pairs share a message, so splitting by pair leaks data into the test set."""
    layout: FileLayout = FileLayout()

    def with_split(self, pairs: DataFrame) -> DataFrame:
        """Label each pair with its split."""
        keys = ("dialogue_id",) if self.keep_dialogues_whole else PAIR_TEXTS
        return assign_splits(pairs, keys, self.weights, self.seed)


@dataclass(frozen=True)
class PreparedPairs:
    """The written pairs with their ``split``, and the job's reports."""

    pairs: DataFrame
    reports: Reports

    @property
    def verified(self) -> bool:
        """Whether every split has the expected row count when read back."""
        return all(row.status == "OK" for row in self.reports["verification"])


def prepare_pair_splits(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    settings: PairSettings = PairSettings(),
    changes_dir: str | None = None,
) -> PreparedPairs:
    """Clean utterances and fill in participants, then build, filter, deduplicate, split, write and verify pairs.

    ``changes_dir`` holds the changes merged into the input table since it was converted.
    """
    storage.require_disjoint_paths(spark, input_path, output_dir)
    utterances = read_utterances(spark, input_path, changes_dir)
    pairs_with_counts = corpus_reports.dedup_pairs_with_counts(
        utterances, settings.rules, audit_speakers=True
    )
    with (
        cached(
            corpus_reports.corpus_totals(utterances, settings.rules.cleaning)
        ) as totals,
        scratch_scope(spark),
    ):
        pairs_with_counts = splits.stage_splits(
            settings.with_split(pairs_with_counts).withColumn(
                "combined_length", combined_length()
            )
        )
        pairs = pairs_with_counts.filter(F.col("combined_length").isNotNull())
        counts, _ = run_concurrently(
            spark, [lambda: splits.count_splits(pairs), totals.count]
        )
        published = run_concurrently(
            spark,
            [
                lambda: _write_and_verify(pairs, output_dir, counts, settings.layout),
                lambda: publish_reports(
                    output_dir,
                    _audit_reports(totals, pairs_with_counts, settings.rules),
                ),
                lambda: _publish_distribution_reports(pairs, output_dir),
            ],
        )
    written = splits.read_splits(
        spark, output_dir, schemas.FORMATTED_PAIRS, schemas.SPLITS
    )
    return PreparedPairs(written, dict(ChainMap(*published)))


def _write_and_verify(
    pairs: DataFrame, output_dir: str, counts: dict[str, int], layout: FileLayout
) -> Reports:
    formatted = format_pairs(pairs.select(*PAIR_COLUMNS, "split"))
    splits.write_splits(formatted, output_dir, counts, layout, staged=True)
    return publish_reports(
        output_dir,
        {"verification": splits.verify_splits(pairs.sparkSession, output_dir, counts)},
    )


def _audit_reports(
    totals: DataFrame, pairs_with_counts: DataFrame, rules: PairRules
) -> dict[str, DataFrame]:
    return {
        "corpus_overview": corpus_reports.corpus_overview(totals),
        "profile_blanks": corpus_reports.profile_blanks(totals),
        "speaker_audit": corpus_reports.speaker_audit_from_counts(pairs_with_counts),
        "stage_funnel": corpus_reports.stage_funnel(totals, pairs_with_counts, rules),
    }


def _publish_distribution_reports(pairs: DataFrame, output_dir: str) -> Reports:
    """Publish distribution reports, reusing each metric's frequency table for its statistics and histogram."""
    is_train = F.col("split") == schemas.TRAIN
    with (
        cached(frequencies(pairs, "split", "combined_length")) as length_counts,
        cached(
            frequencies(count_pairs(pairs.filter(is_train)), "split", "n_pairs")
        ) as dialogue_size_counts,
    ):
        return publish_reports(
            output_dir,
            {
                "split_counts": pair_reports.split_counts(length_counts),
                "token_stats": pair_reports.token_stats(length_counts.filter(is_train)),
                "token_histogram": pair_reports.token_histogram(
                    length_counts.filter(is_train)
                ),
                "pairs_per_dialogue_stats": pair_reports.pairs_per_dialogue_stats(
                    dialogue_size_counts
                ),
                "pairs_per_dialogue_histogram": pair_reports.pairs_per_dialogue_histogram(
                    dialogue_size_counts
                ),
                "gap_histogram": pair_reports.gap_histogram(pairs.filter(is_train)),
            },
        )
