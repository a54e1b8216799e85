"""Parse and summarise the loss histories of training runs from their trainer states.

The input has one row per saved checkpoint: ``run_id``, ``checkpoint_step`` and ``state_json``.
"""

import math
import operator
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnsmith.operators.columns import with_columns_once
from turnsmith.operators.ordered import first_n_per_group

SELECTED_STEP = 800

MEASURES = ("loss", "eval_loss", "grad_norm")

# Parse events as variants so that an invalid value nulls only its field, not the whole history.
STATE_SCHEMA = "struct<log_history: array<variant>>"

# Fallback for events with duplicate keys, which a variant cannot hold. The last value of a key is used.
_PER_FIELD_STATE_SCHEMA = f"struct<log_history: array<struct<{', '.join(f'{key}: variant' for key in ('step', *MEASURES))}>>>"


def parse_states(states: DataFrame, allow_non_finite: bool = False) -> DataFrame:
    """Parse each state into ``events``, an array of structs with pos, step and the ``MEASURES``.

    ``events`` is null unless the state is a complete JSON object whose ``log_history`` is an array. Diverged
    runs write unquoted NaN, Infinity and -Infinity, which are invalid JSON unless ``allow_non_finite`` is set.
    """
    # Spark ignores text after the first JSON value; wrapping the state in an array makes it a parse error.
    wrapped_json = F.concat(F.lit("["), "state_json", F.lit(",null]"))
    json_options = {
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": str(allow_non_finite),
    }

    def parse_events(schema: str, get_field: Callable[[Column, str], Column]) -> Column:
        def extract_events(values: Column) -> Column:
            history = F.when(F.array_size(values) == 2, F.get(values, 0)["log_history"])
            return F.transform(
                history,
                lambda event, position: _event_struct(
                    position, partial(get_field, event)
                ),
            )

        return F.transform(
            F.array(F.from_json(wrapped_json, f"array<{schema}>", json_options)),
            extract_events,
        )[0]

    events = parse_events(
        STATE_SCHEMA, lambda event, key: F.variant_get(event, f"$.{key}", "variant")
    )
    parsed = with_columns_once(
        states,
        {
            "events": F.coalesce(
                events, parse_events(_PER_FIELD_STATE_SCHEMA, operator.getitem)
            )
        },
    )
    return parsed.select("run_id", "checkpoint_step", "events")


def unreadable_states(parsed: DataFrame) -> DataFrame:
    """Return the run and checkpoint of each state that ``parse_states`` could not parse."""
    return parsed.filter(F.col("events").isNull()).drop("events")


def latest_histories(parsed: DataFrame) -> DataFrame:
    """Return each run's latest readable checkpoint, which includes the events of all earlier ones."""
    readable = parsed.filter(F.col("events").isNotNull())
    return first_n_per_group(
        readable, ["run_id"], [F.desc("checkpoint_step")], 1, "_age"
    ).drop("_age")


def training_events(histories: DataFrame) -> DataFrame:
    """Explode histories into one row per event, with its position ``pos`` in the run's history."""
    events = histories.select("run_id", "checkpoint_step", F.inline("events"))
    return events.select(
        "run_id", "pos", "checkpoint_step", "step", "loss", "eval_loss"
    )


def summarise_runs(
    histories: DataFrame, selected_step: int = SELECTED_STEP
) -> DataFrame:
    """Return each run's event counts, lowest validation loss and validation loss at ``selected_step``.

    Ties go to the earliest event. A loss is null if the run has no matching validation event.
    """
    return _with_best_and_selected_events(histories, selected_step).select(
        "run_id",
        "checkpoint_step",
        F.array_size("events").cast("long").alias("n_events"),
        F.array_size("_validations").cast("long").alias("n_evals"),
        F.col("_best.step").alias("best_step"),
        F.col("_best.eval_loss").alias("best_loss"),
        F.col("_selected.eval_loss").alias("selected_loss"),
    )


def loss_curves(histories: DataFrame, selected_step: int = SELECTED_STEP) -> DataFrame:
    """Return each run's training and validation ``series``, flagging the best and selected points.

    An event with both losses counts as validation; one with neither is dropped.
    """
    is_validation = F.col("eval_loss").isNotNull()
    points = _with_best_and_selected_events(histories, selected_step).select(
        "*", F.inline("events")
    )
    return points.filter(is_validation | F.col("loss").isNotNull()).select(
        "run_id",
        "pos",
        F.when(is_validation, "validation").otherwise("training").alias("series"),
        "step",
        F.coalesce("eval_loss", "loss").alias("loss"),
        F.col("pos").eqNullSafe(F.col("_best.pos")).alias("is_best"),
        F.col("pos").eqNullSafe(F.col("_selected.pos")).alias("is_selected"),
    )


def divergence_report(histories: DataFrame) -> DataFrame:
    """Return each run's count of events with a NaN or infinite metric, first such step, and best finite loss."""

    def is_finite(value: Column) -> Column:
        return F.abs(value) < math.inf

    def has_non_finite_metric(event: Column) -> Column:
        return F.exists(
            F.array(*[event[name] for name in MEASURES]),
            lambda value: ~is_finite(value),
        )

    annotated = histories.withColumns(
        {
            "n_events": F.array_size("events").cast("long"),
            "_bad": F.filter("events", has_non_finite_metric),
            "events": F.filter("events", lambda event: is_finite(event["eval_loss"])),
        }
    )
    return _with_best_and_selected_events(annotated, SELECTED_STEP).select(
        "run_id",
        "checkpoint_step",
        "n_events",
        F.array_size("_bad").cast("long").alias("n_non_finite"),
        F.get("_bad", 0)["step"].alias("first_bad_step"),
        F.col("_best.step").alias("best_step"),
        F.col("_best.eval_loss").alias("best_loss"),
    )


def _event_struct(position: Column, get_field: Callable[[str], Column]) -> Column:
    def extract_number(key: str, data_type: str) -> Column:
        is_number = F.schema_of_variant(get_field(key)).rlike(
            "^(BIGINT|DECIMAL|DOUBLE)"
        )
        return F.when(
            is_number, F.try_variant_get(get_field(key), "$", data_type)
        ).alias(key)

    return F.struct(
        position.alias("pos"),
        extract_number("step", "bigint"),
        *[extract_number(key, "double") for key in MEASURES],
    )


def _with_best_and_selected_events(
    histories: DataFrame, selected_step: int
) -> DataFrame:
    def loss_sort_key(event: Column) -> Column:
        return F.struct(
            *[event[name].alias(name) for name in ("eval_loss", "pos", "step")]
        )

    validation_events = F.filter("events", lambda event: event["eval_loss"].isNotNull())
    return histories.withColumn("_validations", validation_events).withColumns(
        {
            "_best": F.array_min(F.transform("_validations", loss_sort_key)),
            "_selected": F.get(
                F.filter("_validations", lambda event: event["step"] == selected_step),
                0,
            ),
        }
    )
