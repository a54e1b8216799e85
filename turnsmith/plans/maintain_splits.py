"""Write, compact and append to split directories."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from turnsmith import schemas, storage
from turnsmith.functions.literals import literal_table
from turnsmith.operators.pairing import format_pairs, find_new_pairs, usable_pairs
from turnsmith.plans.prepare_pairs import PairSettings
from turnsmith.scratch import scratch_scope
from turnsmith.sources import splits
from turnsmith.sources.splits import FileLayout


def write_and_verify_splits(
    pairs: DataFrame, output_dir: str, layout: FileLayout = FileLayout()
) -> DataFrame:
    """Overwrite the train, val and test directories and verify them against the input row counts."""
    counts = splits.count_splits(pairs)
    splits.write_splits(pairs, output_dir, counts, layout)
    return splits.verify_splits(pairs.sparkSession, output_dir, counts)


def compact_splits(
    spark: SparkSession, source_dir: str, output_dir: str, n_files: int | None = None
) -> DataFrame:
    """Compact each split's Parquet files into ``n_files`` files, preserving all columns.

    By default each split gets one file, or more if needed to stay within ``FileLayout.max_rows_per_file``.
    The source is not modified. Returns a DataFrame that reads the compacted copy.
    """
    storage.require_disjoint_paths(spark, source_dir, output_dir)
    split_names = splits.find_splits(spark, source_dir)
    source = splits.read_splits(spark, source_dir, schema=None, splits=split_names)
    counts = splits.count_splits(source, split_names)
    splits.write_splits(
        source, output_dir, counts, FileLayout(n_files, "snappy", usual_files=1)
    )
    return splits.read_splits(
        spark, output_dir, source.drop("split").schema, split_names
    )


def append_new_pairs(
    utterances: DataFrame, splits_dir: str, settings: PairSettings = PairSettings()
) -> DataFrame:
    """Append and return the pairs from ``utterances`` that are not already in any split.

    Existing files are never modified: each run writes a new subdirectory per split. Output committed
    by an interrupted run counts as existing data, so a rerun appends only the remaining pairs.
    """
    spark = utterances.sparkSession
    splits.require_pairs(spark, splits_dir)
    new_pairs = find_new_pairs(
        usable_pairs(utterances, settings.rules), splits.read_splits(spark, splits_dir)
    )
    subfolder = f"added-{uuid.uuid4().hex}"
    with scratch_scope(spark):
        staged_pairs = splits.stage_splits(settings.with_split(new_pairs))
        counts = {
            split: n for split, n in splits.count_splits(staged_pairs).items() if n
        }
        splits.write_splits(
            format_pairs(staged_pairs),
            splits_dir,
            counts,
            settings.layout,
            subfolder,
            True,
        )
    if not counts:
        return literal_table(spark, [], schemas.PAIR_SPLITS)
    return splits.read_splits(
        spark, splits_dir, splits=list(counts), subfolder=subfolder
    )
