"""Report loss curves and best checkpoints for any number of training runs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from turnsmith import storage
from turnsmith.operators import training_log
from turnsmith.operators.training_log import SELECTED_STEP
from turnsmith.session import cached, run_concurrently
from turnsmith.sources.reports import publish_rejects
from turnsmith.sources.state_folders import read_state_folders
from turnsmith.sources.tables import write_table


@dataclass(frozen=True)
class TrainingCurves:
    """The written curve points, one summary row per run, and the number of unreadable states."""

    curves: DataFrame
    runs: DataFrame
    n_unreadable: int


def training_curve_report(
    spark: SparkSession,
    runs_dir: str,
    output_dir: str,
    selected_step: int = SELECTED_STEP,
    allow_non_finite: bool = False,
) -> TrainingCurves:
    """Report on each ``<run>/checkpoint-<step>/trainer_state.json`` below ``runs_dir``."""
    return report_on_states(
        read_state_folders(spark, runs_dir), output_dir, selected_step, allow_non_finite
    )


def report_on_states(
    states: DataFrame,
    output_dir: str,
    selected_step: int = SELECTED_STEP,
    allow_non_finite: bool = False,
) -> TrainingCurves:
    """Write the ``curves`` and ``runs`` tables, and list the unreadable states in the reports."""
    curves_path, runs_path = (
        storage.join_path(output_dir, name) for name in ("curves", "runs")
    )
    with cached(training_log.parse_states(states, allow_non_finite)) as parsed:
        n_unreadable = publish_rejects(
            training_log.unreadable_states(parsed), output_dir, "unreadable_states"
        )
        histories = training_log.latest_histories(parsed)
        curves, runs = run_concurrently(
            states.sparkSession,
            [
                lambda: write_table(
                    training_log.loss_curves(histories, selected_step), curves_path
                ),
                lambda: write_table(
                    training_log.summarise_runs(histories, selected_step), runs_path
                ),
            ],
        )
    return TrainingCurves(curves, runs, n_unreadable)


def load_training_log(states: DataFrame, output_path: str) -> DataFrame:
    """Write the events of all runs as one table, and list the unreadable states in its reports."""
    return _write_per_run(
        training_log.parse_states(states), training_log.training_events, output_path
    )


def training_divergence_report(
    spark: SparkSession, runs_dir: str, output_path: str
) -> DataFrame:
    """Write the first non-finite step and the best finite checkpoint of each run under ``runs_dir``.

    States may contain NaN and Infinity. Those that still fail to parse are listed in the table's reports.
    """
    parsed = training_log.parse_states(
        read_state_folders(spark, runs_dir), allow_non_finite=True
    )
    return _write_per_run(parsed, training_log.divergence_report, output_path)


def _write_per_run(
    parsed: DataFrame, transform: Callable[[DataFrame], DataFrame], output_path: str
) -> DataFrame:
    with cached(parsed):
        written = write_table(
            transform(training_log.latest_histories(parsed)), output_path
        )
        publish_rejects(
            training_log.unreadable_states(parsed), output_path, "unreadable_states"
        )
    return written
