"""File system utilities for markers and reports on any Spark-supported storage."""

import re
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession

UNCOMMITTED_PATH_PATTERN = r"(?:^|/)(?:_temporary|\.spark-staging-[^/]*)/|\._COPYING_$"
"""Matches paths of files that a job or copy has not finished writing."""

_SPARK_OUTPUT_PATTERN = re.compile(
    r"\.?(part-|_SUCCESS|_temporary|_reports|spark-staging-)|(split|step)="
)


def join_path(base_path: str, *parts: str) -> str:
    """Append segments to a path or URI."""
    return "/".join([str(base_path).rstrip("/"), *parts])


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves ``path`` to, without percent-encoding."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def resolve_arrow_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI from ``qualify_path`` to a PyArrow file system and path for use in Python tasks."""
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@"))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing directory."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        filesystem.exists(hadoop_path)
        and filesystem.getFileStatus(hadoop_path).isDirectory()
    )


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        path.rpartition("/")[2]
        for path in _statuses_to_paths(spark, filesystem.listStatus(hadoop_path))
    )


def list_paths_recursive(spark: SparkSession, directory: str) -> list[str]:
    """Recursively list the relative paths of all files and directories under ``directory``."""
    root = join_path(qualify_path(spark, directory), "")
    relative_paths = []
    pattern = literal_pattern(root) + "*"
    while True:
        filesystem, hadoop_path = _resolve_hadoop_path(spark, pattern)
        if not (
            matches := _statuses_to_paths(spark, filesystem.globStatus(hadoop_path))
        ):
            return relative_paths
        relative_paths += [path.removeprefix(root) for path in matches]
        pattern += "/*"


def literal_pattern(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, creating parent directories as needed."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def create_temp_dir(spark: SparkSession, path: str) -> None:
    """Create a new directory that is deleted when the application exits."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    if filesystem.exists(hadoop_path):
        raise FileExistsError(path)
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or directory. Callers must only pass paths they created in this run."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.delete(hadoop_path, True)
    filesystem.cancelDeleteOnExit(hadoop_path)


def require_disjoint_paths(spark: SparkSession, source: str, output: str) -> None:
    """Raise if the output would overwrite the input or be read as part of it."""
    source_uri, output_uri = (
        join_path(qualify_path(spark, path), "") for path in (source, output)
    )
    if source_uri.startswith(output_uri) or output_uri.startswith(source_uri):
        raise ValueError(
            f"The output {output} and the input {source} must not contain each other"
        )


def require_safe_overwrite(spark: SparkSession, output: str) -> None:
    """Raise if ``output`` has no ``_SUCCESS`` marker and contains anything other than Spark job output."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, output)
    if not filesystem.exists(hadoop_path) or exists(
        spark, join_path(output, "_SUCCESS")
    ):
        return
    if unexpected_names := [
        name
        for name in list_names(spark, output)
        if not _SPARK_OUTPUT_PATTERN.match(name)
    ]:
        raise FileExistsError(
            f"Will not replace {output}: {unexpected_names[0]} is not the output of a job"
        )


def _statuses_to_paths(spark: SparkSession, statuses) -> list[str]:
    # Fetch all paths in one JVM call; a call per path would take seconds on a large listing.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    return list(
        filter(
            None,
            spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0").split("\0"),
        )
    )


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
