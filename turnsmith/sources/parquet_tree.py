"""Recursively read Parquet files, including the hidden paths that Spark normally skips.

Spark treats names starting with ``_`` or ``.`` as metadata. It can read a file in a hidden directory
when given the file's explicit path. Files whose own names are hidden are read with ``pyarrow``.
"""

import posixpath
import re
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import pyarrow as pa
from pyarrow import dataset
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from turnsmith import storage
from turnsmith.functions.literals import literal_table

_HIDDEN_DIR_PATTERN = re.compile(
    r"(?:\A|/)(?:\.[^/]*|_(?!metadata|common_metadata)[^/=]*)/"
)
_HIDDEN_NAME_PATTERN = re.compile(r"(?:\A|/)(?:\.[^/]*|_[^/=]*)\Z")


def list_parquet_files(spark: SparkSession, folder: str) -> list[str]:
    """Recursively list the relative paths of the committed ``*.parquet`` files under ``folder``."""
    paths = storage.list_paths_recursive(spark, folder)
    parent_dirs = set(map(posixpath.dirname, paths))
    parquet_paths = (
        path for path in paths if path.endswith(".parquet") and path not in parent_dirs
    )
    return [
        path
        for path in parquet_paths
        if not re.search(storage.UNCOMMITTED_PATH_PATTERN, path)
    ]


def read_parquet_tree(
    spark: SparkSession, folder: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read all files found by ``list_parquet_files``, merging their schemas if no ``schema`` is given."""
    files = list_parquet_files(spark, folder)
    hidden_files = [
        storage.join_path(folder, path)
        for path in files
        if _HIDDEN_NAME_PATTERN.search(path)
    ]
    hidden_dir_files = [
        path
        for path in files
        if _HIDDEN_DIR_PATTERN.search(path) and not _HIDDEN_NAME_PATTERN.search(path)
    ]
    dfs = []
    if schema or len(hidden_files) < len(files):
        reader = spark.read.options(
            recursiveFileLookup=True, pathGlobFilter="*.parquet", mergeSchema=True
        )
        paths = [
            folder,
            *(storage.join_path(folder, path) for path in hidden_dir_files),
        ]
        dfs.append(
            reader.load(list(map(storage.literal_pattern, paths)), "parquet", schema)
        )
    if hidden_files:
        dfs.append(
            _read_with_arrow(spark, hidden_files, dfs[0].schema if schema else None)
        )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        dfs or [spark.range(0).drop("id")],
    )


def _read_with_arrow(
    spark: SparkSession, paths: Sequence[str], schema: StructType | None
) -> DataFrame:
    uris = [storage.qualify_path(spark, path) for path in paths]
    schema = schema or from_arrow_schema(
        pa.unify_schemas([_open(uri).schema for uri in uris])
    )
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch["uri"].to_pylist():
                yield from _open(uri, arrow_schema).to_batches(
                    batch_size=4096, use_threads=False
                )

    return (
        literal_table(spark, zip(uris), "uri string")
        .repartition(len(uris))
        .mapInArrow(read_partition, schema)
    )


def _open(uri: str, schema: pa.Schema | None = None) -> dataset.Dataset:
    filesystem, path = storage.resolve_arrow_path(uri)
    return dataset.dataset(path, schema, "parquet", filesystem)
