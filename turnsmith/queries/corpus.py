"""Queries on raw log files and utterances."""

from pyspark.sql import DataFrame, SparkSession

from turnsmith.operators import cleaning, corpus_reports, logs
from turnsmith.plans import convert_logs, end_to_end, merge_logs
from turnsmith.scratch import create_scratch_dir
from turnsmith.sources.tables import load_table, table_path


def convert_log_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the log files to utterances and return the written table."""
    files = _load_log_files(spark, data_dir)
    return convert_logs.convert_log_files(
        files, create_scratch_dir(spark, "utterances")
    ).utterances


def ingest_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each log file's read status and its counts of parsed and malformed records."""
    return logs.file_report(_load_log_files(spark, data_dir))


def merge_new_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the utterances after upserting the dialogues from the log files."""
    files = _load_log_files(spark, data_dir)
    utterances_path = table_path(data_dir, "utterances")
    return merge_logs.merge_log_files(
        files, utterances_path, create_scratch_dir(spark, "changes")
    )


def logs_to_chat_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from log files to CSV exports and flag whether each unique pair was exported."""
    pairs = end_to_end.logs_to_chat_exports(
        spark,
        table_path(data_dir, "log_files"),
        create_scratch_dir(spark, "run"),
        packed=True,
    )
    return pairs.select(
        "context",
        "response",
        "dialogue_id",
        "line_no",
        "time_gap_seconds",
        "split",
        "exported",
    )


def preview_utterances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first ten utterances with long values truncated."""
    return corpus_reports.preview(_load_utterances(spark, data_dir))


def profile_blanks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of blank values in each raw column."""
    return corpus_reports.profile_blanks(
        corpus_reports.corpus_totals(_load_utterances(spark, data_dir))
    )


def corpus_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, unparseable timestamps and dialogues in the raw corpus."""
    return corpus_reports.corpus_overview(
        corpus_reports.corpus_totals(_load_utterances(spark, data_dir))
    )


def approx_corpus_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of dialogues, speakers and messages in a single scan."""
    return corpus_reports.approx_overview(_load_utterances(spark, data_dir))


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each utterance's timestamp to epoch seconds, or null if it is invalid."""
    parsed_utterances = cleaning.with_epoch(_load_utterances(spark, data_dir))
    return parsed_utterances.select(
        "dialogue_id", "line_no", "timestamp_text", "timestamp_epoch"
    )


def clean_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter blank messages, channel notices and one-word filler out of the utterances."""
    return cleaning.clean_messages(_load_utterances(spark, data_dir))


def impute_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned message's speaker and addressee, imputing blanks from neighbouring messages."""
    imputed_utterances = cleaning.impute_participants(_load_utterances(spark, data_dir))
    return imputed_utterances.select("dialogue_id", "line_no", "speaker", "addressee")


def speaker_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the speakers that are still blank or unknown after imputation."""
    return corpus_reports.speaker_audit(_load_utterances(spark, data_dir))


def stage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count after each stage from raw utterances to unique pairs."""
    utterances = _load_utterances(spark, data_dir)
    totals = corpus_reports.corpus_totals(utterances)
    return corpus_reports.stage_funnel(
        totals, corpus_reports.dedup_pairs_with_counts(utterances)
    )


def _load_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "log_files", spread=True)


def _load_utterances(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "utterances")
