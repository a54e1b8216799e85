"""Stage 1: convert a directory tree of raw chat logs into one Parquet table of utterances."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from turnsmith import storage
from turnsmith.operators.logs import file_report, parse_log_files, unreadable_files
from turnsmith.scratch import materialize, scratch_scope
from turnsmith.session import run_concurrently
from turnsmith.sources.file_tree import list_files, look_up_files
from turnsmith.sources.log_tree import read_listed_logs
from turnsmith.sources.reports import publish_rejects
from turnsmith.sources.tables import write_table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ConversionResult:
    """The output table with its file and row counts."""

    utterances: DataFrame
    n_files: int
    n_unreadable: int
    n_rows: int
    verified: bool
    """Whether the written row count matches the parsed row count."""


def convert_log_tree(
    spark: SparkSession,
    log_dir: str,
    output_path: str,
    inventory: DataFrame | None = None,
) -> ConversionResult:
    """Recursively convert every file under ``log_dir`` in one pass, regardless of file name.

    Pass an ``inventory`` with relative paths in a ``file_path`` column to skip the directory listing.
    """
    storage.require_disjoint_paths(spark, log_dir, output_path)
    with scratch_scope(spark):
        listing = (
            list_files(spark, log_dir)
            if inventory is None
            else look_up_files(inventory, log_dir)
        )

        def find_skipped(written: DataFrame) -> DataFrame:
            """Re-read the few files that produced no rows and return those that are not empty."""
            converted_paths = written.select(
                F.col("dialogue_id").alias("file_path")
            ).distinct()
            files_without_rows = materialize(
                listing.join(converted_paths, "file_path", "left_anti"), "listing"
            )
            return (
                file_report(read_listed_logs(files_without_rows, log_dir))
                .filter("status != 'empty'")
                .select("file_path")
            )

        return _convert(read_listed_logs(listing, log_dir), output_path, find_skipped)


def convert_log_files(files: DataFrame, output_path: str) -> ConversionResult:
    """Convert a table of log files. Unreadable files are skipped and listed in the reports."""
    return _convert(files, output_path, lambda _: unreadable_files(files))


def _convert(
    files: DataFrame, output_path: str, find_skipped: Callable[[DataFrame], DataFrame]
) -> ConversionResult:
    is_first_chunk = (
        F.col("first_line") == 0 if "first_line" in files.columns else F.lit(True)
    )
    file_metrics = Observation()
    row_metrics = Observation()
    observed = files.observe(
        file_metrics,
        F.count_if(is_first_chunk).alias("n"),
        F.bool_or(F.isnull("file_bytes")).alias("skips"),
    )
    written = write_table(
        parse_log_files(observed).observe(row_metrics, F.count("*").alias("n")),
        output_path,
    )
    skipped = (
        find_skipped(written)
        if file_metrics.get["skips"]
        else files.select("file_path").limit(0)
    )
    n_rows, n_unreadable = run_concurrently(
        files.sparkSession,
        [
            written.count,
            lambda: publish_rejects(skipped, output_path, "unreadable_files"),
        ],
    )
    n_files = file_metrics.get["n"]
    logger.info(
        "Converted %d files (%d unreadable) into %d rows", n_files, n_unreadable, n_rows
    )
    return ConversionResult(
        written, n_files, n_unreadable, n_rows, verified=n_rows == row_metrics.get["n"]
    )
