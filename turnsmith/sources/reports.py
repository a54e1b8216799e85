"""Publish job reports: aggregates whose size does not grow with the corpus."""

import csv
import io
import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql import functions as F

from turnsmith import storage
from turnsmith.session import run_concurrently

Reports = dict[str, list[Row]]

REPORT_FOLDER = "_reports"
"""The leading underscore makes Spark skip the reports when it scans the enclosing table directory."""

_MAX_LOGGED_ROWS = 16

logger = logging.getLogger(__name__)


def publish_reports(folder: str, reports: Mapping[str, DataFrame]) -> Reports:
    """Compute the reports concurrently, write each to ``_reports/<name>.csv`` and log it."""
    spark = next(iter(reports.values())).sparkSession
    actions = [
        partial(_publish_report, folder, name, report)
        for name, report in reports.items()
    ]
    return dict(zip(reports, run_concurrently(spark, actions)))


def publish_rejects(rejects: DataFrame, folder: str, name: str) -> int:
    """Write all of a job's rejected inputs to the table ``_reports/<name>`` and return their count."""
    return write_rejects(rejects, storage.join_path(folder, REPORT_FOLDER, name))


def write_rejects(rejects: DataFrame, path: str) -> int:
    """Overwrite the Parquet table at ``path`` with rejected inputs, warn if there are any, and return the count."""
    observation = Observation()
    rejects.observe(observation, F.count("*").alias("n")).write.parquet(
        path, mode="overwrite"
    )
    if n_rejects := observation.get.get("n", 0):
        logger.warning("Skipped %d inputs, listed in %s", n_rejects, path)
    return n_rejects


def _publish_report(folder: str, name: str, report: DataFrame) -> list[Row]:
    rows = sorted(
        report.collect(), key=lambda row: [(value is None, value) for value in row]
    )
    buffer = io.StringIO()
    csv.writer(buffer).writerows([report.columns, *rows])
    path = storage.join_path(folder, REPORT_FOLDER, f"{name}.csv")
    storage.write_text(report.sparkSession, path, buffer.getvalue())
    preview = f"\n{buffer.getvalue()}" if len(rows) <= _MAX_LOGGED_ROWS else ""
    logger.info("%s: %d rows in %s%s", name, len(rows), path, preview)
    return rows
