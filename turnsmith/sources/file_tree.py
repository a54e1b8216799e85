"""List and read directory trees of raw files in parallel.

Spark's built-in file sources keep the whole listing in one process, skip empty files and names that
start with ``_`` or ``.``, and cannot report which files they failed to read. Those limitations rule them
out for a corpus with one file per dialogue, so tasks list and read the files through ``pyarrow.fs``.

The unit of work is a *chunk*: a row of ``file_path``, ``n_bytes``, ``start`` and ``end``. A null
``end`` marks a file that is already known to be unreadable.
"""

import os
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from turnsmith.functions.numbers import total
from turnsmith.scratch import materialize
from turnsmith.storage import resolve_arrow_path, join_path, qualify_path

CHUNK_BYTES = 8 << 20

CHUNK_SCHEMA = "file_path string, n_bytes bigint, start bigint, end bigint"

ChunkReader = Callable[[pa.NativeFile, int, int], object]
"""A callable that computes a value from a byte range, given an open file and the start and end offsets."""

_BYTES_PER_TASK = 128 << 20
_BYTES_PER_BATCH = 16 << 20
_FILE_OPEN_COST_BYTES = 64 << 10
_ENTRIES_PER_BATCH = 10_000
_ENTRY_SCHEMA = "file_path string, n_bytes bigint, is_folder boolean"

# Non-retryable errors. Any other error fails the task, which Spark then retries.
_PERMANENT_ERRORS = (
    FileNotFoundError,
    PermissionError,
    IsADirectoryError,
    NotADirectoryError,
)


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list the files under ``root`` as one chunk each, with paths relative to ``root``.

    Each level of the tree is listed in parallel. Non-regular files are marked unreadable.
    Failing to list a directory is an error, as there is no way to report which files were missed.
    """
    list_level = partial(_list_folders, qualify_path(spark, root))
    folders = spark.range(1, numPartitions=1).select(F.lit("").alias("file_path"))
    files_by_level, n_folders = [], 1
    while n_folders:
        repartitioned = folders.repartition(
            min(n_folders, spark.sparkContext.defaultParallelism)
        )
        listing = repartitioned.mapInArrow(list_level, _ENTRY_SCHEMA)
        entries = materialize(listing, "listing")
        files_by_level.append(entries.where(~F.col("is_folder")).drop("is_folder"))
        folders = entries.where("is_folder").select("file_path")
        n_folders = folders.count()
    return _as_whole_file_chunks(reduce(DataFrame.unionByName, files_by_level))


def look_up_files(paths: DataFrame, root: str) -> DataFrame:
    """Build a listing like ``list_files``, but only for the relative paths in the ``file_path`` column.

    Listing a directory requires a single task to page through it. Using an object store inventory
    avoids that bottleneck for very large flat directories. Missing files are marked unreadable.
    """
    spark = paths.sparkSession
    uri = qualify_path(spark, root)

    def fetch_file_info(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = resolve_arrow_path(uri)
        for names in (batch["file_path"].to_pylist() for batch in batches):
            yield from _entries_to_batches(
                zip(
                    names,
                    filesystem.get_file_info([join_path(base, name) for name in names]),
                )
            )

    repartitioned = (
        paths.select("file_path")
        .dropna()
        .repartition(spark.sparkContext.defaultParallelism, "file_path")
    )
    entries = materialize(
        repartitioned.distinct().mapInArrow(fetch_file_info, _ENTRY_SCHEMA), "listing"
    )
    return _as_whole_file_chunks(entries.where(~F.col("is_folder")).drop("is_folder"))


def read_bytes(file: pa.NativeFile, start: int, end: int) -> bytes:
    """Read the raw bytes in ``[start, end)``. This is the default ``ChunkReader``."""
    return file.read_at(end - start, start)


def read_chunks(
    chunks: DataFrame, root: str, reader: ChunkReader = read_bytes
) -> DataFrame:
    """Read each chunk into a ``file_bytes`` column, which is null if the file is unreadable.

    Failing to read a chunk that covers only part of a file is an error, so that a partial read
    is never mistaken for the complete file.
    """
    is_partial_read = F.col("file_bytes").isNull() & (
        F.col("end") - F.col("start") < F.col("n_bytes")
    )
    read_error = F.raise_error(F.concat(F.lit("Could not read all of "), "file_path"))
    files = _apply_reader(chunks, root, reader, "file_bytes binary")
    return files.withColumn(
        "file_bytes", F.when(is_partial_read, read_error).otherwise(F.col("file_bytes"))
    )


def split_large_files(
    listing: DataFrame,
    root: str,
    piece_bytes: int,
    scan: ChunkReader,
    finalize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Split files larger than ``piece_bytes`` into chunks that can be read by separate tasks.

    Parsing a chunk depends on all preceding chunks, so ``scan`` first computes per-chunk statistics
    in the ``found`` array column. ``finalize`` then uses them to produce each file's final chunks.
    """
    is_large = F.coalesce(F.col("n_bytes") > piece_bytes, F.lit(False))
    if listing.where(is_large).isEmpty():
        return listing
    fixed_size_chunks = (
        listing.where(is_large)
        .withColumn(
            "start",
            F.explode(F.sequence(F.lit(0), F.col("n_bytes") - 1, F.lit(piece_bytes))),
        )
        .withColumn("end", F.least(F.col("start") + piece_bytes, "n_bytes"))
    )
    all_chunks_read = F.every(F.col("found").isNotNull()).over(
        Window.partitionBy("file_path")
    )
    scanned = materialize(
        _apply_reader(fixed_size_chunks, root, scan, "found array<bigint>"), "pieces"
    )
    scanned = scanned.withColumn("end", F.when(all_chunks_read, F.col("end")))
    unreadable = scanned.where(F.col("end").isNull() & (F.col("start") == 0))
    dfs = [
        listing.where(~is_large),
        unreadable,
        finalize(scanned.where(F.col("end").isNotNull())),
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs).drop(
        "found"
    )


def sum_preceding_chunks(value: Column) -> Column:
    """Sum ``value`` over the preceding chunks of the same file, excluding the current chunk."""
    return F.sum(value).over(Window.partitionBy("file_path").orderBy("start")) - value


def _as_whole_file_chunks(files: DataFrame) -> DataFrame:
    return files.withColumns({"start": F.lit(0).cast("long"), "end": F.col("n_bytes")})


def _estimate_num_tasks(chunks: DataFrame) -> int:
    parallelism = chunks.sparkSession.sparkContext.defaultParallelism
    if chunks.isStreaming:
        return parallelism
    n_chunks, n_bytes = chunks.agg(
        F.count("*"), total(F.col("end") - F.col("start"))
    ).first()
    return max(
        (n_bytes + n_chunks * _FILE_OPEN_COST_BYTES) // _BYTES_PER_TASK + 1,
        min(n_chunks, parallelism),
    )


def _apply_reader(
    chunks: DataFrame, root: str, reader: ChunkReader, column: str
) -> DataFrame:
    spark, (output_field,) = chunks.sparkSession, StructType.fromDDL(column)
    uri = qualify_path(spark, root)
    arrow_type = to_arrow_type(output_field.dataType)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = resolve_arrow_path(uri)
        for batch in batches:
            values, buffered_bytes = [], 0
            for n_read, chunk in enumerate(batch.to_pylist(), start=1):
                values.append(_try_read_chunk(filesystem, base, chunk, reader))
                buffered_bytes += (chunk["end"] or 0) - chunk["start"]
                if buffered_bytes >= _BYTES_PER_BATCH or n_read == len(batch):
                    rows = batch.slice(n_read - len(values), len(values))
                    yield rows.append_column(
                        output_field.name, pa.array(values, arrow_type)
                    )
                    values, buffered_bytes = [], 0

    repartitioned = chunks.repartition(
        _estimate_num_tasks(chunks), "file_path", "start"
    )
    return repartitioned.mapInArrow(
        read_partition, StructType([*chunks.schema, output_field])
    )


def _try_read_chunk(
    filesystem: fs.FileSystem, base: str, piece: dict, reader: ChunkReader
) -> object:
    if piece["end"] is None:
        return None
    try:
        with filesystem.open_input_file(join_path(base, piece["file_path"])) as file:
            return reader(file, piece["start"], piece["end"])
    except _PERMANENT_ERRORS:
        return None


def _list_folders(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base = resolve_arrow_path(uri)
    for batch in batches:
        for folder in batch["file_path"].to_pylist():
            entries = _iter_entries(filesystem, join_path(base, folder))
            yield from _entries_to_batches(
                (f"{folder}/{entry.base_name}".lstrip("/"), entry) for entry in entries
            )


def _iter_entries(filesystem: fs.FileSystem, folder: str) -> Iterator[fs.FileInfo]:
    """Yield directory entries, lazily on local filesystems. Elsewhere, ``pyarrow`` only offers full listings."""
    if not isinstance(filesystem, fs.LocalFileSystem):
        yield from filesystem.get_file_info(fs.FileSelector(folder))
        return
    with os.scandir(folder) as entries:
        yield from (filesystem.get_file_info(entry.path) for entry in entries)


def _entries_to_batches(
    entries: Iterable[tuple[str, fs.FileInfo]],
) -> Iterator[pa.RecordBatch]:
    entry_iter = iter(entries)
    while batch := list(islice(entry_iter, _ENTRIES_PER_BATCH)):
        yield pa.record_batch(
            {
                "file_path": pa.array([path for path, _ in batch], pa.string()),
                "n_bytes": pa.array([entry.size for _, entry in batch], pa.int64()),
                "is_folder": pa.array(
                    [entry.type == fs.FileType.Directory for _, entry in batch],
                    pa.bool_(),
                ),
            }
        )
