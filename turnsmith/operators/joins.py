"""Joins between a large, possibly skewed table and a table of keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnsmith.operators.key_filter import screen_by_keys

MAX_BROADCAST_KEYS = 500_000


def join_keys(
    rows: DataFrame,
    keys: DataFrame,
    on: Sequence[str],
    how: str,
    max_broadcast: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Join ``rows`` with ``keys``, a narrow table with one row per join key.

    ``keys`` is counted and, if small enough, broadcast to avoid shuffling ``rows``. Otherwise both sides
    are shuffled and adaptive query execution (AQE) splits skewed keys across tasks. AQE only does this if
    neither side is already partitioned by the join key, as an aggregated table is; hence the rebalance hint.
    """
    can_broadcast = keys.count() <= max_broadcast
    return rows.join(
        F.broadcast(keys) if can_broadcast else keys.hint("rebalance"), list(on), how
    )


def join_sparse_keys(
    rows: DataFrame,
    keys: DataFrame,
    on: Sequence[str],
    how: str,
    max_broadcast: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Like ``join_keys``, but for joins in which most of ``rows`` has no matching key.

    If ``keys`` is too large to broadcast, a Bloom filter keeps most unmatched rows out of the shuffle.
    ``how`` must be inner, left, left_semi or left_anti. The left and left_anti joins may scan ``rows`` twice.
    """
    keeps_unmatched = {
        "inner": False,
        "left_semi": False,
        "left": True,
        "left_anti": True,
    }[how]
    if keys.count() <= max_broadcast:
        return rows.join(F.broadcast(keys), list(on), how)
    candidates, unmatched = screen_by_keys(rows, keys, on)
    joined = candidates.join(keys.hint("rebalance"), list(on), how)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if keeps_unmatched
        else joined
    )


def prune_scan(
    rows: DataFrame, keys: DataFrame, column: str, max_values: int = 256
) -> DataFrame:
    """Add an IN filter for Parquet predicate pushdown if ``keys`` has few distinct values in ``column``.

    This enables data skipping on a table sorted by that column. It does not change the downstream join's result.
    """
    values = [value for (value,) in keys.select(column).distinct().take(max_values + 1)]
    return (
        rows.filter(F.col(column).isin(values)) if len(values) <= max_values else rows
    )
