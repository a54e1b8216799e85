"""Stage 3: assemble pair splits into scored chats and export a sample as CSV."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnsmith import storage
from turnsmith.functions.numbers import DEFAULT_SEED
from turnsmith.operators import chat_reports
from turnsmith.operators.assembly import CHAT_KEY, AssemblyRules, assemble_chats
from turnsmith.operators.distributions import frequencies
from turnsmith.operators.joins import join_keys
from turnsmith.operators.sampling import SAMPLE_CAPS, sample_exact
from turnsmith.operators.scoring import (
    QUALITY_THRESHOLD,
    ScoringRules,
    filter_quality,
    score_assembled,
)
from turnsmith.schemas import TRAIN
from turnsmith.session import cached, run_concurrently
from turnsmith.sources import chat_csv
from turnsmith.sources.reports import Reports, publish_reports
from turnsmith.sources.splits import read_splits, require_pairs
from turnsmith.sources.tables import read_table, write_table

CHATS = "chats"
SAMPLE = "sample"
EXPORTS = "exports"

SAMPLE_SCHEMA = (
    "split string, dialogue_id string, line_nos array<bigint>, sample_pos int"
)


@dataclass(frozen=True)
class CurationSettings:
    """Settings that control which chats are exported."""

    assembly: AssemblyRules = AssemblyRules()
    scoring: ScoringRules = ScoringRules()
    threshold: float = QUALITY_THRESHOLD
    caps: Mapping[str, int] = field(default_factory=SAMPLE_CAPS.copy)
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class CuratedChats:
    """The chats that passed the quality filter, with a ``sample_pos`` if exported, and the job's reports."""

    chats: DataFrame
    reports: Reports
    verified: bool
    """Whether each export's non-null text count matches its sample size when read back."""


def curate_chat_exports(
    spark: SparkSession,
    splits_dir: str,
    output_dir: str,
    settings: CurationSettings = CurationSettings(),
) -> CuratedChats:
    """Recursively read the Parquet files of each split in ``splits_dir`` and curate their pairs."""
    storage.require_disjoint_paths(spark, splits_dir, output_dir)
    require_pairs(spark, splits_dir)
    return curate_pairs(read_splits(spark, splits_dir), output_dir, settings)


def curate_pairs(
    pairs: DataFrame, output_dir: str, settings: CurationSettings = CurationSettings()
) -> CuratedChats:
    """Assemble, score, filter and sample chats, then export and verify the sample.

    Writes all scored ``chats``, the ``sample``, its CSV ``exports`` and reports to ``output_dir``.
    """
    spark = pairs.sparkSession
    scored = score_assembled(assemble_chats(pairs, settings.assembly), settings.scoring)
    scored = write_table(
        chat_reports.with_estimated_tokens(scored), storage.join_path(output_dir, CHATS)
    )
    filtered_chats = filter_quality(scored, settings.threshold)
    export_reports, quality_reports = run_concurrently(
        spark,
        [
            lambda: _export_sample(filtered_chats, output_dir, settings),
            lambda: _publish_quality_reports(scored, output_dir, settings.threshold),
        ],
    )
    reports = export_reports | quality_reports
    chats = join_keys(
        filtered_chats,
        read_sample(spark, output_dir).drop("line_nos"),
        CHAT_KEY,
        "left",
    )
    return CuratedChats(chats, reports, _is_export_complete(reports, settings.caps))


def read_sample(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the exported chats of a completed run, with the ``line_nos`` of their source pairs."""
    return read_table(spark, storage.join_path(output_dir, SAMPLE), SAMPLE_SCHEMA)


def _export_sample(
    filtered_chats: DataFrame, output_dir: str, settings: CurationSettings
) -> Reports:
    sample_path, exports_dir = (
        storage.join_path(output_dir, name) for name in (SAMPLE, EXPORTS)
    )
    candidates = filtered_chats.select(*CHAT_KEY, "line_nos", "full_text")
    sample = write_table(
        sample_exact(candidates, ["dialogue_id"], settings.caps, settings.seed),
        sample_path,
    )
    # Part files are numbered by range partition, so the sort order holds across files.
    n_partitions = sum(settings.caps.values()) // chat_csv.RECORDS_PER_FILE + 1
    sorted_sample = sample.repartitionByRange(
        n_partitions, "split", "sample_pos"
    ).sortWithinPartitions("split", "sample_pos")
    chat_csv.write_chat_csv(
        sorted_sample.select("split", "full_text"), exports_dir, always=settings.caps
    )
    return publish_reports(
        output_dir,
        {"exports": chat_csv.verify_chat_csv(filtered_chats.sparkSession, exports_dir)},
    )


def _publish_quality_reports(
    scored: DataFrame, output_dir: str, threshold: float
) -> Reports:
    """Publish the quality reports, deriving them all from two small cached frequency tables."""
    is_train = F.col("split") == TRAIN
    with (
        cached(
            frequencies(scored, "split", "composite_score", "tech_hits", "num_turns")
        ) as score_counts,
        cached(
            frequencies(filter_quality(scored, threshold), "split", "estimated_tokens")
        ) as length_counts,
    ):
        return publish_reports(
            output_dir,
            {
                "quality_retention": chat_reports.quality_retention(
                    score_counts, threshold
                ),
                "score_histograms": chat_reports.score_histograms(
                    score_counts.filter(is_train)
                ),
                "score_scatter": chat_reports.score_scatter(
                    score_counts.filter(is_train)
                ),
                "score_correlation": chat_reports.score_correlation(score_counts),
                "token_histogram": chat_reports.token_histogram(
                    length_counts.filter(is_train)
                ),
                "token_stats": chat_reports.token_stats(length_counts),
                "context_fit_rate": chat_reports.context_fit_rate(length_counts),
            },
        )


def _is_export_complete(reports: Reports, caps: Mapping[str, int]) -> bool:
    actual_counts = {row.split: row.n_rows - row.n_null for row in reports["exports"]}
    expected_counts = {
        row.split: min(row.n_after, caps.get(row.split, 0))
        for row in reports["quality_retention"]
    }
    return actual_counts == {split: n for split, n in expected_counts.items() if n}
