"""Intermediate tables, stored in the cluster's shared directory so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from threading import get_ident

from pyspark.sql import DataFrame, SparkSession

from turnsmith import storage

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_LOCAL_DIR_CONFIG_KEY = "turnsmith.scratch.localFolder"

# Scratch directories created inside an active scope, keyed by thread id.
_scoped_scratch_dirs: dict[int, list[str]] = {}


def get_shared_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    if (
        shared_dir := spark.conf.get(SHARED_DIR_CONFIG_KEY, None)
        or sc.getCheckpointDir()
    ):
        return shared_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_DIR_CONFIG_KEY} to a folder that all executors can reach"
        )
    if not (shared_dir := spark.conf.get(_LOCAL_DIR_CONFIG_KEY, None)):
        shared_dir = storage.join_path(
            f"file:{tempfile.gettempdir()}", f"turnsmith-{uuid.uuid4().hex}"
        )
        storage.create_temp_dir(spark, shared_dir)
        spark.conf.set(_LOCAL_DIR_CONFIG_KEY, shared_dir)
    return shared_dir


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a directory under the shared one, deleted when its ``scratch_scope`` or the application exits."""
    scratch_dir = storage.join_path(
        get_shared_dir(spark), f"turnsmith-{label}-{uuid.uuid4().hex}"
    )
    storage.create_temp_dir(spark, scratch_dir)
    _scoped_scratch_dirs.get(get_ident(), []).append(scratch_dir)
    return scratch_dir


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories that the current thread created inside the block."""
    is_outermost = get_ident() not in _scoped_scratch_dirs
    created_dirs = _scoped_scratch_dirs.setdefault(get_ident(), [])
    n_outer_dirs = len(created_dirs)
    try:
        yield
    finally:
        if is_outermost:
            del _scoped_scratch_dirs[get_ident()]
        while len(created_dirs) > n_outer_dirs:
            storage.remove(spark, created_dirs.pop())


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back, so it is computed only once.

    This truncates the lineage like a checkpoint and allows column pruning on later reads.
    """
    path = create_scratch_dir(df.sparkSession, label)
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
