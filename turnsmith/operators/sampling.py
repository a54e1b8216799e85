"""Deterministic dataset splitting and sampling.

Random values are seeded hashes of the row key, so results are unaffected by reruns, row order or task retries.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnsmith.functions.numbers import DEFAULT_SEED, seeded_uniform
from turnsmith.schemas import SPLITS, TEST, TRAIN, VAL

SPLIT_WEIGHTS = (0.8, 0.1, 0.1)
SAMPLE_CAPS = {TRAIN: 30_000, VAL: 3_000, TEST: 500}

_BANDS_PER_DOUBLING = 16
_COPIES_PER_TASK = 100_000


def assign_splits(
    df: DataFrame,
    key_cols: Sequence[str],
    weights: Sequence[float] = SPLIT_WEIGHTS,
    seed: int = DEFAULT_SEED,
    column: str = "split",
) -> DataFrame:
    """Assign each row to train, val or test with probability proportional to ``weights``.

    Rows with the same key share a split, and adding or removing rows never reassigns others. Splitting
    on the pair text allows a dialogue to span splits; splitting on ``dialogue_id`` prevents that.
    """
    if len(weights) != len(SPLITS) or min(weights) < 0 or sum(weights) <= 0:
        raise ValueError(
            f"Expected a non-negative weight for each of {SPLITS}, got {weights}"
        )
    train_end, val_end, total = accumulate(weights)
    rand = seeded_uniform("split", seed, *key_cols)
    split = (
        F.when(rand < train_end / total, TRAIN)
        .when(rand < val_end / total, VAL)
        .otherwise(TEST)
    )
    return df.withColumn(column, split)


def value_for_split(values: Mapping[str, int | None]) -> Column:
    """Look up the value for the row's split, returning null if the split is not in ``values``."""
    entries = [F.lit(item) for entry in values.items() for item in entry]
    return F.try_element_at(
        F.create_map(*entries).cast("map<string,bigint>"), F.col("split")
    )


def sample_exact(
    df: DataFrame,
    key_cols: Sequence[str],
    caps: Mapping[str, int] = SAMPLE_CAPS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample exactly ``min(cap, row count)`` rows per split, numbered from 1 in ``sample_pos``.

    ``key_cols`` must be unique within a split. The rows with the smallest random values are selected.
    A first pass over the keys counts those values in log-scale bands, each 4% wider than the last; a second
    shuffles only the bands needed to reach the cap. The shuffle is therefore only slightly larger than the
    sample, and each band is sorted separately, regardless of the table size or the cap.
    """
    banded = (
        df.filter(F.col("split").isin(*caps))
        .withColumn("_draw", seeded_uniform("sample", seed, "split", *key_cols))
        .withColumn(
            "_band", F.floor(F.log2(F.col("_draw") + 2.0**-53) * _BANDS_PER_DOUBLING)
        )
    )
    cumulative_window = Window.partitionBy("split").orderBy("_band")
    # Random values have 53 bits, so at most 53 * 16 + 1 bands are broadcast per requested split.
    selected_bands = (
        banded.groupBy("split", "_band")
        .count()
        .select(
            "split",
            "_band",
            (F.sum("count").over(cumulative_window) - F.col("count")).alias("_ahead"),
        )
        .filter(F.col("_ahead") < value_for_split(caps))
    )
    rank_in_band = F.row_number().over(
        Window.partitionBy("split", "_band").orderBy("_draw", *key_cols)
    )
    return (
        banded.join(F.broadcast(selected_bands), ["split", "_band"])
        .select(
            *df.columns,
            (F.col("_ahead") + rank_in_band).cast("int").alias("sample_pos"),
        )
        .filter(F.col("sample_pos") <= value_for_split(caps))
    )


def number_copies(df: DataFrame, copies_per_task: int = _COPIES_PER_TASK) -> DataFrame:
    """Add a zero-based ``copy_no`` within each set of duplicate rows, giving every row a unique key.

    Duplicates are counted and exploded rather than ranked with a window, so a heavily duplicated
    row is shuffled once per task and expanded across many tasks.
    """
    counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    last_copy_no = F.col("_copies") - 1
    non_skewed = counts.filter(last_copy_no < copies_per_task).withColumn(
        "_from", F.lit(0).cast("long")
    )
    skewed = (
        counts.filter(last_copy_no >= copies_per_task)
        .withColumn(
            "_from",
            F.explode(F.sequence(F.lit(0), last_copy_no, F.lit(copies_per_task))),
        )
        .repartition(*df.columns, "_from")
    )
    copy_nos = F.sequence(
        "_from", F.least(F.col("_from") + copies_per_task - 1, last_copy_no)
    )
    return non_skewed.unionByName(skewed).select(
        *df.columns, F.explode(copy_nos).alias("copy_no")
    )
