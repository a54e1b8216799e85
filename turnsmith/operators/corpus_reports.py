"""Reports on the raw utterances and on the results of cleaning and pairing.

Reports are projections of two summaries, ``corpus_totals`` and ``dedup_pairs_with_counts``. A job that
needs every report computes each summary once; for a single report, Spark prunes the unused columns.
"""

from collections.abc import Sequence
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnsmith.functions.numbers import percent, total
from turnsmith.functions.text import is_blank
from turnsmith.operators import cleaning, pairing
from turnsmith.operators.cleaning import CleaningRules
from turnsmith.operators.logs import LOG_FIELDS
from turnsmith.operators.ordered import take_ordered
from turnsmith.operators.pairing import PairRules

RAW_COLUMNS = ("dialogue_id", *LOG_FIELDS)

_SKETCH_BITS = 14


def preview(utterances: DataFrame, n: int = 10, max_chars: int = 80) -> DataFrame:
    """Return the first ``n`` utterances, numbered in ``pos``, with values truncated to ``max_chars``."""
    first_rows = take_ordered(utterances, ["dialogue_id", "line_no"], n)
    return first_rows.withColumns(
        {name: F.substring(name, 1, max_chars) for name in RAW_COLUMNS}
    )


def kind_counts(kind: Column) -> list[Column]:
    """Build an ``n_<kind>`` count aggregate for each of ``cleaning.MESSAGE_KINDS``."""
    return [
        F.count_if(kind == name).alias(f"n_{name}") for name in cleaning.MESSAGE_KINDS
    ]


def corpus_totals(
    utterances: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Compute all order-independent counts in a single scan and return them as one row."""
    classified = cleaning.with_epoch(utterances, rules).withColumn(
        "_kind", cleaning.message_kind(rules)
    )
    return classified.agg(
        F.count("*").alias("n_rows"),
        (F.count("*") - F.count("timestamp_epoch")).alias("n_bad_timestamps"),
        F.count_distinct("dialogue_id").alias("n_dialogues"),
        *[
            F.count_if(is_blank(F.col(name))).alias(f"blank_{name}")
            for name in RAW_COLUMNS
        ],
        *kind_counts(F.col("_kind")),
    )


def corpus_overview(totals: DataFrame) -> DataFrame:
    """Report exact counts of rows, unparseable timestamps and dialogues from ``corpus_totals``."""
    bad_timestamp_pct = percent(F.col("n_bad_timestamps"), F.col("n_rows")).alias(
        "bad_timestamp_pct"
    )
    return totals.select("n_rows", "n_bad_timestamps", bad_timestamp_pct, "n_dialogues")


def profile_blanks(totals: DataFrame) -> DataFrame:
    """Report the count and percentage of blank values in each raw column from ``corpus_totals``."""
    counts = [F.col(f"blank_{name}").alias(name) for name in RAW_COLUMNS]
    blank_pct = percent(F.col("n_blank"), F.col("n_rows")).alias("pct")
    return totals.unpivot("n_rows", counts, "column_name", "n_blank").select(
        "column_name", "n_blank", blank_pct
    )


def approx_overview(
    utterances: DataFrame,
    columns: Sequence[str] = ("dialogue_id", "speaker", "message"),
) -> DataFrame:
    """Return non-blank and approximate distinct counts (~1% error) per column, shuffling only HLL sketches."""

    def summarise_column(name: str) -> Column:
        value = F.when(~is_blank(F.col(name)), F.col(name))
        sketch = F.hll_sketch_agg(value, _SKETCH_BITS)
        # Union the sketch with itself to make the estimate independent of row order.
        estimate = F.hll_sketch_estimate(F.hll_union(sketch, sketch))
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(value).alias("n_values"),
            estimate.alias("approx_distinct"),
        )

    return utterances.agg(F.array(*map(summarise_column, columns)).alias("all")).select(
        F.inline_outer("all")
    )


def speaker_checks(rules: CleaningRules = CleaningRules()) -> dict[str, Column]:
    """Return the predicates that the speaker audit counts over the output of ``impute_participants``."""
    return {
        "n_rows": F.lit(True),
        "n_blank_before": is_blank(F.col("logged_speaker")),
        "n_blank_after": is_blank(F.col("speaker")),
        "n_unknown": F.col("speaker") == rules.unknown_name,
    }


def speaker_audit(
    utterances: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Count blank speakers before imputation, and blank or unknown speakers after it."""
    counts = [
        F.count_if(check).alias(name) for name, check in speaker_checks(rules).items()
    ]
    return cleaning.impute_participants(utterances, rules).agg(*counts)


def dedup_pairs_with_counts(
    utterances: DataFrame, rules: PairRules = PairRules(), audit_speakers: bool = False
) -> DataFrame:
    """Return deduplicated pairs, each with counts of its source messages.

    An extra row with null text columns counts the messages that produced no usable pair. Aggregating
    the counts during deduplication needs no extra pass and, unlike accumulators, stays exact when
    Spark retries a stage.
    """
    checks = speaker_checks(rules.cleaning) if audit_speakers else {}
    if audit_speakers or rules.require_speaker_change:
        messages = cleaning.impute_participants(
            utterances, rules.cleaning, pairing.PREVIOUS_MESSAGE
        )
    else:
        messages = cleaning.clean_with_neighbours(
            utterances, pairing.PREVIOUS_MESSAGE, rules.cleaning
        )
    stage_conditions = _pair_stage_conditions(rules)
    cumulative_conditions = dict(
        zip(stage_conditions, accumulate(stage_conditions.values(), and_))
    )
    is_usable = F.col(list(stage_conditions)[-1])
    flagged = (
        pairing.as_responses(messages.withColumns(checks))
        .withColumns(cumulative_conditions)
        .withColumns(
            {
                text_col: F.when(is_usable, F.col(text_col))
                for text_col in pairing.PAIR_TEXTS
            }
        )
    )
    counts = [F.count_if(name).alias(name) for name in (*checks, *stage_conditions)]
    return pairing.dedup_pairs(flagged, tallies=counts)


def speaker_audit_from_counts(pair_counts: DataFrame) -> DataFrame:
    """Derive the ``speaker_audit`` report from ``dedup_pairs_with_counts`` run with ``audit_speakers=True``."""
    return pair_counts.agg(*[total(name).alias(name) for name in speaker_checks()])


def stage_funnel(
    totals: DataFrame, pair_counts: DataFrame, rules: PairRules = PairRules()
) -> DataFrame:
    """Report the row count after each stage from ``corpus_totals`` and ``dedup_pairs_with_counts``."""
    cleaning_counts = totals.select(
        F.col("n_rows").alias("raw"),
        (F.col("n_rows") - F.col("n_blank")).alias("non_blank"),
        (F.col("n_kept") + F.col("n_filler")).alias("non_notice"),
        F.col("n_kept").alias("non_filler"),
    )
    pairing_counts = pair_counts.select(
        *_pair_stage_conditions(rules),
        F.col("context").isNotNull().cast("int").alias("unique"),
    )
    stage_counts = cleaning_counts.unionByName(pairing_counts, allowMissingColumns=True)
    stages = stage_counts.columns
    steps = [
        F.struct(
            F.lit(step).alias("step"),
            F.lit(stage).alias("stage"),
            F.col(stage).alias("n_rows"),
            (F.col(prev_stage) - F.col(stage)).alias("n_removed"),
            percent(F.col(stage), F.col("raw")).alias("pct_of_raw"),
        )
        for step, (prev_stage, stage) in enumerate(
            zip(["raw", *stages], stages), start=1
        )
    ]
    return stage_counts.agg(*[total(stage).alias(stage) for stage in stages]).select(
        F.inline(F.array(*steps))
    )


def _pair_stage_conditions(rules: PairRules) -> dict[str, Column]:
    return {"paired": F.col("context").isNotNull(), **pairing.pair_filters(rules)}
