"""Skew-tolerant window operations for groups of any size.

A window sends each group to a single task, which fails when one dialogue or split is a third of the
corpus. This module detects skewed groups by sampling, range-partitions them on the sort key and runs
the window per range. For lag and lead, adjacent ranges overlap slightly; for running totals, each
range is offset by the sum of the preceding ranges. Sampling only affects load balancing: the result
is exact for any sample. If no group is skewed, the plan is a plain window.

The group and order columns must be strings or integers.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from turnsmith.functions.literals import array_literal
from turnsmith.scratch import materialize

MAX_NARROW_ROWS = 250_000
"""Groups of narrow rows, such as messages, are range-partitioned before they reach this size."""

MAX_WIDE_ROWS = 16_000
"""The equivalent limit for kilobyte-sized rows, such as whole chats."""

MAX_RANGES = 16_384
"""Cap on the number of ranges, which limits the boundary list. Very large groups get larger ranges."""

_RANGES_PER_LIMIT = 8
_SAMPLES_PER_RANGE = 64
_RANGE = "_range"
_SORTED_IN = "_sorted_in"
_COPY = "_copy"


def take_ordered(df: DataFrame, order_cols: Sequence[str], n: int) -> DataFrame:
    """Return the first ``n`` rows in sort order, numbered from 1 in ``pos``. Each task emits at most ``n``."""
    top_n = df.orderBy(*order_cols).limit(n)
    sorted_rows = F.sort_array(
        F.collect_list(F.struct(*order_cols, F.struct("*").alias("row")))
    )
    numbered = top_n.agg(sorted_rows.alias("head")).select(
        F.posexplode_outer("head.row").alias("index", "row")
    )
    return numbered.filter(F.col("index").isNotNull()).select(
        (F.col("index") + 1).alias("pos"), "row.*"
    )


def first_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit before the shuffle, so each task emits at most ``n`` rows per group.
    This holds for ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000 by default).
    """
    numbered = df.withColumn(
        rank_col,
        F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols)),
    )
    return numbered.filter(F.col(rank_col) <= n)


def with_neighbours(
    df: DataFrame,
    group_col: str,
    order_cols: Sequence[str],
    neighbours: Mapping[str, tuple[str, int]],
    keep: Column | None = None,
    max_rows: int = MAX_NARROW_ROWS,
) -> DataFrame:
    """Add ``lag`` and ``lead`` columns within each group, using a single shuffle.

    ``neighbours`` maps each new column to a source column and an offset, where -1 is the previous row.
    Rows that tie on ``order_cols`` must be exact duplicates. ``keep`` filters the rows first; passing
    it here lets skew detection avoid reading the columns that the predicate references.
    """
    keep = F.lit(True) if keep is None else keep
    reach = max(1, *(abs(offset) for _, offset in neighbours.values()))
    ranges = _Ranges.plan(df, group_col, order_cols, max_rows, keep, reach)
    if ranges.blocked_by_copies:
        # Heavily duplicated rows need a materialized ID as a tiebreaker to be split across ranges.
        df = materialize(
            df.withColumn(_COPY, F.monotonically_increasing_id()), "numbered"
        )
        order_cols = [*order_cols, _COPY]
        ranges = _Ranges.plan(df, group_col, order_cols, max_rows, keep, reach)

    window = Window.partitionBy(group_col, _SORTED_IN).orderBy(*order_cols)
    neighbour_cols = {
        name: F.lead(source, offset).over(window)
        for name, (source, offset) in neighbours.items()
    }
    return (
        ranges.with_overlaps(ranges.with_range(df.filter(keep)))
        .withColumns(neighbour_cols)
        .filter(F.col(_SORTED_IN) == F.col(_RANGE))
        .drop(_RANGE, _SORTED_IN, _COPY)
    )


def with_running_totals(
    df: DataFrame,
    group_col: str,
    order_cols: Sequence[str],
    value_exprs: Mapping[str, Column],
    max_rows: int = MAX_NARROW_ROWS,
) -> DataFrame:
    """Add a per-group cumulative sum of each expression, including the current row.

    ``order_cols`` must be unique within a group, and the values must not be null. ``df`` is scanned
    several times, so materialize it first if it is expensive to compute.
    """
    ranges = _Ranges.plan(df, group_col, order_cols, max_rows, F.lit(True), reach=1)
    ranged = ranges.with_range(df).withColumns(dict(value_exprs))
    window = (
        Window.partitionBy(group_col, _RANGE)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals = ranged.withColumns(
        {name: F.sum(name).over(window) for name in value_exprs}
    )
    if not ranges.cuts:
        return local_totals.drop(_RANGE)

    preceding_window = (
        Window.partitionBy(group_col)
        .orderBy(_RANGE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = F.struct(
        *[F.sum(name).over(preceding_window).alias(name) for name in value_exprs]
    )
    # One row per range of a skewed group, so MAX_RANGES bounds the broadcast size.
    range_offsets = (
        ranged.filter(F.col(group_col).isin(ranges.oversized))
        .groupBy(group_col, _RANGE)
        .agg(*[F.sum(name).alias(name) for name in value_exprs])
        .select(group_col, _RANGE, offsets.alias("_carried"))
    )
    totals = {
        name: F.col(name) + F.coalesce(F.col("_carried")[name], F.lit(0))
        for name in value_exprs
    }
    joined = local_totals.join(F.broadcast(range_offsets), [group_col, _RANGE], "left")
    return joined.withColumns(totals).select(local_totals.drop(_RANGE).columns)


@dataclass(frozen=True)
class _Ranges:
    """Range partitioning plan for skewed groups. A key consists of a row's group and order columns."""

    key_type: StructType
    oversized: list
    cuts: list[Row]
    """Sorted range boundaries: ``key`` is the inclusive upper bound; ``low`` and ``high`` delimit the overlap.

    All three are keys of sampled rows, which guarantees enough overlapping rows on either side.
    """
    blocked_by_copies: bool = False

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        group_col: str,
        order_cols: Sequence[str],
        max_rows: int,
        keep: Column,
        reach: int,
    ) -> "_Ranges":
        key_type = df.select(group_col, *order_cols).schema
        group_sizes = (
            _find_skewed_groups(df, group_col, max(max_rows // 2, 1))
            if df.count() > max_rows
            else {}
        )
        rows_per_range = math.ceil(
            max(
                max_rows / _RANGES_PER_LIMIT,
                sum(group_sizes.values()) / MAX_RANGES,
                reach,
            )
        )
        if not (
            skewed_groups := [
                name for name, size in group_sizes.items() if size >= rows_per_range
            ]
        ):
            return cls(key_type, [], [])

        stride = min(max(_SAMPLES_PER_RANGE, reach), rows_per_range)
        sample = df.sample(stride / rows_per_range, seed=0).filter(
            F.col(group_col).isin(skewed_groups) & keep
        )
        key = F.struct(group_col, *order_cols)
        window = Window.partitionBy(group_col).orderBy(*order_cols)
        keys = sample.select(
            key.alias("key"),
            F.lag(key, reach - 1).over(window).alias("low"),
            F.lead(key, reach).over(window).alias("high"),
            (key == F.lead(key).over(window)).alias("amid_copies"),
            (F.row_number().over(window) % stride == 0).alias("is_due"),
        )
        candidates = sorted(
            keys.filter(F.col("is_due") & F.col("high").isNotNull()).collect(),
            key=_nulls_first_key,
        )
        needs_tiebreaker = any(
            left.amid_copies and right.amid_copies
            for left, right in pairwise(candidates)
        )
        return cls(
            key_type,
            skewed_groups,
            [row for row in candidates if not row.amid_copies],
            needs_tiebreaker,
        )

    def with_range(self, df: DataFrame) -> DataFrame:
        """Assign each row a range ID by binary search over the boundaries, one bit per step."""
        df = df.withColumn(_RANGE, F.lit(0))
        for bit in reversed(range(len(self.cuts).bit_length())):
            pivot = self._pick(
                self.cuts[(1 << bit) - 1 :: 2 << bit], "key", F.col(_RANGE)
            )
            df = df.withColumn(
                _RANGE, 2 * F.col(_RANGE) + _indicator(self._key > pivot)
            )
        return df

    def with_overlaps(self, df: DataFrame) -> DataFrame:
        """Emit each row for its own range and replicate it to adjacent ranges whose overlap includes it."""
        range_id = F.col(_RANGE)
        if not self.cuts:
            return df.withColumn(_SORTED_IN, range_id)
        first_range = range_id - _indicator(
            self._key <= self._pick(self.cuts, "high", range_id - 1)
        )
        last_range = range_id + _indicator(
            self._key >= self._pick(self.cuts, "low", range_id)
        )
        return df.withColumn(_SORTED_IN, F.explode(F.sequence(first_range, last_range)))

    @property
    def _key(self) -> Column:
        return F.struct(*self.key_type.names)

    def _pick(self, boundaries: list[Row], field: str, index: Column) -> Column:
        return F.get(
            array_literal(
                (boundary[field].asDict() for boundary in boundaries), self.key_type
            ),
            index,
        )


def _find_skewed_groups(
    df: DataFrame, group_col: str, min_rows: int
) -> dict[object, float]:
    """Estimate the sizes of the largest groups with at least ``min_rows`` rows, sampling only ``group_col``."""
    min_samples = min(_SAMPLES_PER_RANGE, min_rows)
    counts = (
        df.select(group_col)
        .sample(min_samples / min_rows, seed=0)
        .groupBy(group_col)
        .count()
    )
    largest = (
        counts.filter(F.col("count") >= min_samples)
        .orderBy(F.desc("count"))
        .limit(MAX_RANGES)
    )
    return {name: count * min_rows / min_samples for name, count in largest.collect()}


def _indicator(condition: Column) -> Column:
    return F.when(condition, 1).otherwise(0)


def _nulls_first_key(boundary: Row) -> list[tuple]:
    return [(value is not None, value) for value in boundary.key]
