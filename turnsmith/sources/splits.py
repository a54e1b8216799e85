"""Read and write context-response pairs as one Parquet directory per dataset split."""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from turnsmith import storage
from turnsmith.functions.literals import literal_table
from turnsmith.functions.numbers import total
from turnsmith.schemas import PAIRS, SPLITS
from turnsmith.scratch import create_scratch_dir
from turnsmith.session import run_concurrently
from turnsmith.sources.parquet_tree import list_parquet_files, read_parquet_tree
from turnsmith.sources.reports import REPORT_FOLDER
from turnsmith.sources.tables import require_columns

logger = logging.getLogger(__name__)

# Parquet scans are partitioned at row group boundaries, so small row groups balance the load across tasks.
_STAGED_ROW_GROUP_BYTES = 4 << 20


@dataclass(frozen=True)
class FileLayout:
    """Parquet file count and compression settings for each split."""

    files: int | None = None
    """Number of files per split. Defaults to ``usual_files``, or more if ``max_rows_per_file`` requires it."""
    compression: str = "none"
    usual_files: int = 8
    max_rows_per_file: int = 4_000_000

    def files_for(self, n_rows: int) -> int:
        """Return the number of output files for a split with ``n_rows`` rows."""
        return self.files or max(
            self.usual_files, math.ceil(n_rows / self.max_rows_per_file)
        )


def find_splits(spark: SparkSession, root: str) -> list[str]:
    """List the split directories in ``root``. Those starting with ``_`` or ``.`` are included if they hold data."""
    files = list_parquet_files(spark, root)
    if top_level_files := [path for path in files if "/" not in path]:
        logger.warning(
            "%d Parquet files in %s, such as %s, belong to no split",
            len(top_level_files),
            root,
            top_level_files[0],
        )
    data_dirs = {path.partition("/")[0] for path in files} - {REPORT_FOLDER}
    names = (
        name
        for name in storage.list_names(spark, root)
        if name in data_dirs or name[0] not in "_."
    )
    return [
        name
        for name in names
        if storage.is_folder(spark, storage.join_path(root, name))
    ]


def require_pairs(spark: SparkSession, root: str) -> None:
    """Validate that the dataset at ``root`` has the required pair columns.

    ``line_no`` and the timestamp are optional because they are only used to order turns.
    """
    actual_columns = read_splits(spark, root, schema=None).columns
    require_columns(
        root, actual_columns, ["dialogue_id", "context", "response", "time_gap_seconds"]
    )


def read_splits(
    spark: SparkSession,
    root: str,
    schema: StructType | str | None = PAIRS,
    splits: Sequence[str] | None = None,
    subfolder: str = "",
) -> DataFrame:
    """Recursively read all ``*.parquet`` files in each split directory, adding its name as ``split``.

    Hidden files are included; only uncommitted job output is skipped. If ``schema`` is None, the
    schemas of all files are merged.
    """
    splits = splits or find_splits(spark, root)
    if not splits:
        raise FileNotFoundError(f"No split folders in {root}")
    split_dfs = [
        read_parquet_tree(
            spark, storage.join_path(root, split, subfolder), schema
        ).withColumn("split", F.lit(split))
        for split in splits
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), split_dfs)


def count_splits(pairs: DataFrame, splits: Sequence[str] = SPLITS) -> dict[str, int]:
    """Return the row count for each of ``splits``, including empty ones."""
    counts = dict(
        pairs.filter(F.col("split").isin(*splits)).groupBy("split").count().collect()
    )
    return {split: counts.get(split, 0) for split in splits}


def stage_splits(pairs: DataFrame) -> DataFrame:
    """Materialize ``pairs`` as a compressed scratch table partitioned by split, and read it back.

    Unlike caching, this lets later passes read only the partitions and columns they need.
    """
    path = create_scratch_dir(pairs.sparkSession, "splits")
    writer = pairs.write.option("parquet.block.size", _STAGED_ROW_GROUP_BYTES)
    writer.parquet(path, mode="append", partitionBy="split", compression="zstd")
    return pairs.sparkSession.read.schema(pairs.schema).parquet(path)


def write_splits(
    pairs: DataFrame,
    root: str,
    counts: Mapping[str, int],
    layout: FileLayout = FileLayout(),
    subfolder: str = "",
    staged: bool = False,
) -> None:
    """Overwrite ``root/<split>/<subfolder>`` for each split in ``counts``.

    Set ``staged`` if ``pairs`` comes from ``stage_splits``. A split with enough input partitions is then
    written without another shuffle, and each task reads only the rows for its own output file.
    """

    def write_split(split: str) -> None:
        n_files = layout.files_for(counts[split])
        logger.info(
            "Writing the %d rows of %s into %d files", counts[split], split, n_files
        )
        df = pairs.filter(F.col("split") == split).drop("split")
        df = (
            df.coalesce(n_files)
            if staged and _has_min_nonempty_partitions(df, n_files)
            else df.repartition(n_files)
        )
        path = storage.join_path(root, split, subfolder)
        df.write.parquet(path, mode="overwrite", compression=layout.compression)

    run_concurrently(
        pairs.sparkSession, [partial(write_split, split) for split in counts]
    )


def verify_splits(
    spark: SparkSession, root: str, expected_counts: Mapping[str, int]
) -> DataFrame:
    """Read back each split and check its row count. ``status`` is OK or MISMATCH; a mismatch does not raise."""
    n_chars = F.length("context") + F.length("response")
    actual_df = read_splits(spark, root, splits=list(expected_counts)).select(
        "split", F.lit(1).alias("read_rows"), n_chars.alias("read_chars")
    )
    expected_df = literal_table(
        spark, expected_counts.items(), "split string, expected_rows bigint"
    )
    sums = [
        total(name).alias(name) for name in ("expected_rows", "read_rows", "read_chars")
    ]
    status = F.when(F.col("expected_rows") == F.col("read_rows"), "OK").otherwise(
        "MISMATCH"
    )
    combined_df = expected_df.unionByName(actual_df, allowMissingColumns=True)
    return combined_df.groupBy("split").agg(*sums).withColumn("status", status)


def _has_min_nonempty_partitions(df: DataFrame, n: int) -> bool:
    """Return whether ``df`` has at least ``n`` partitions and none of its partitions are empty."""
    n_partitions = df.rdd.getNumPartitions()
    return (
        n_partitions >= n
        and df.select(F.spark_partition_id()).distinct().count() == n_partitions
    )
