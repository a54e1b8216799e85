"""Exact histograms and quantiles of integer measures such as lengths, delays and counts.

Both first reduce the input to one count per distinct value, using partial aggregation. All later
steps work on this frequency table, whose size depends on the range of the measure rather than the
row count. All comparisons use integers, so rounding errors cannot put a value in the wrong bin.

If a table has a ``WEIGHT`` column, each row counts that many times. This lets several reports share
a single pass over the data (see ``frequencies``).
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnsmith.functions.numbers import percent, integer_divide

WEIGHT = "_weight"


@dataclass(frozen=True)
class Measure:
    """A fixed-point measure with the value ``units / per_value``, where ``units`` is an integer."""

    units: Column
    bins: int
    per_value: int = 1


def row_weight(df: DataFrame) -> Column:
    """Return each row's frequency weight: the ``WEIGHT`` column if present, otherwise 1."""
    return F.col(WEIGHT) if WEIGHT in df.columns else F.lit(1)


def frequencies(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Build a frequency table over low-cardinality columns, with the counts in ``WEIGHT``.

    The result has a single partition, so downstream reports need no shuffle.
    """
    return df.groupBy(*columns).agg(F.sum(row_weight(df)).alias(WEIGHT)).repartition(1)


def histograms(df: DataFrame, measures: Mapping[str, Measure]) -> DataFrame:
    """Compute equal-width histograms of several measures in one scan: (measure, bin, lo, hi, n).

    Bins span the minimum to the maximum value, including empty bins, and the last bin includes its
    upper edge. A constant measure's range is padded by 0.5 on each side. Nulls are ignored.
    """
    measure_structs = [
        F.struct(
            F.lit(name).alias("measure"),
            F.lit(measure.bins).alias("bins"),
            F.lit(measure.per_value).alias("per_value"),
            (measure.units.cast("long") * 2).alias("halves"),
        )
        for name, measure in measures.items()
    ]
    half_units = F.col("halves")
    bins = F.col("bins")
    per_value = F.col("per_value")
    counts = (
        df.select(
            row_weight(df).alias(WEIGHT), F.inline_outer(F.array(*measure_structs))
        )
        .filter(half_units.isNotNull())
        .groupBy("measure", "bins", "per_value", "halves")
        .agg(F.sum(WEIGHT).alias("count"))
    )
    measure_window = Window.partitionBy("measure")
    with_bounds = counts.withColumns(
        {
            "least": F.min(half_units).over(measure_window),
            "most": F.max(half_units).over(measure_window),
        }
    )
    padding = F.when(F.col("least") == F.col("most"), per_value).otherwise(0)
    start = F.col("least") - padding
    span = F.col("most") - F.col("least") + 2 * padding
    bin_index = F.least(
        integer_divide((half_units - start) * bins, span), bins - 1
    ).cast("int")
    # Also explode the minimum value into every other bin, with zero weight, so that empty bins appear.
    all_bins = F.when(half_units == F.col("least"), F.sequence(F.lit(0), bins - 1))

    def bin_edge(index: Column) -> Column:
        return (start * bins + span * index) / (2 * per_value * bins)

    return (
        with_bounds.withColumn("bin", F.explode(all_bins.otherwise(F.array(bin_index))))
        .groupBy(
            "measure",
            "bin",
            bin_edge(F.col("bin")).alias("lo"),
            bin_edge(F.col("bin") + 1).alias("hi"),
        )
        .agg(
            F.sum(F.when(F.col("bin") == bin_index, F.col("count")).otherwise(0)).alias(
                "n"
            )
        )
    )


def histogram(df: DataFrame, measure: Measure) -> DataFrame:
    """Compute the histogram of a single measure: (bin, lo, hi, n)."""
    return histograms(df, {"value": measure}).drop("measure")


def describe(
    df: DataFrame, units: Column, group_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Compute ``n``, ``least`` (min), ``most`` (max), ``sum`` and each exact ``p<percentile>`` per group.

    Quantile p lies at position p(n - 1) of the sorted values and is interpolated linearly.
    """
    value, count = F.col("value"), F.col("count")
    counts = df.groupBy(group_col, units.cast("long").alias("value")).agg(
        F.sum(row_weight(df)).alias("count")
    )
    group_window = Window.partitionBy(group_col)
    cumulative_counts = counts.filter(value.isNotNull()).withColumns(
        {
            "n": F.sum(count).over(group_window),
            "end": F.sum(count).over(group_window.orderBy(value)),
            "next_value": F.lead(value).over(group_window.orderBy(value)),
        }
    )

    def quantile(p: int) -> Column:
        rank_x100 = (F.col("n") - 1) * p
        contains_rank = rank_x100.between(
            (F.col("end") - count) * 100, F.col("end") * 100 - 1
        )
        fraction_x100 = F.greatest(rank_x100 - (F.col("end") - 1) * 100, F.lit(0))
        gap_to_next = F.coalesce(F.col("next_value") - value, F.lit(0))
        return (
            F.max(F.when(contains_rank, value * 100 + gap_to_next * fraction_x100))
            / 100
        )

    return cumulative_counts.groupBy(group_col).agg(
        F.sum(count).alias("n"),
        F.min(value).alias("least"),
        F.max(value).alias("most"),
        F.sum(value * count).alias("sum"),
        *[quantile(p).alias(f"p{p}") for p in percentiles],
    )


def with_percentage(report: DataFrame, count_col: str, output_col: str) -> DataFrame:
    """Add ``count_col`` as a percentage of its total. Only for small reports, such as one row per split."""
    collected = report.agg(
        F.collect_list(F.struct("*")).alias("_rows"), F.sum(count_col).alias("_sum")
    )
    with_total = collected.select("_sum", F.inline("_rows"))
    return with_total.select(
        *report.columns, percent(F.col(count_col), F.col("_sum")).alias(output_col)
    )
