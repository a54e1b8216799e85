"""Read the checkpoint directories of training runs into a DataFrame of trainer states."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnsmith.sources.file_tree import list_files, read_chunks

STATE_FILE = "trainer_state.json"

STATE_PATH_PATTERN = (
    r"\A(?:(.*)/)?checkpoint-(\d{1,18})/" + re.escape(STATE_FILE) + r"\z"
)


def read_state_folders(spark: SparkSession, root: str) -> DataFrame:
    """Each ``<run>/checkpoint-<step>/trainer_state.json`` below ``root``; see ``as_trainer_states``."""
    listing = list_files(spark, root).filter(
        F.col("file_path").rlike(STATE_PATH_PATTERN)
    )
    return as_trainer_states(read_chunks(listing, root))


def as_trainer_states(files: DataFrame) -> DataFrame:
    """Extract ``run_id`` (the run directory), ``checkpoint_step`` and ``state_json`` from trainer state files."""
    return files.filter(F.col("file_path").rlike(STATE_PATH_PATTERN)).select(
        F.regexp_extract("file_path", STATE_PATH_PATTERN, 1).alias("run_id"),
        F.regexp_extract("file_path", STATE_PATH_PATTERN, 2)
        .try_cast("long")
        .alias("checkpoint_step"),
        F.try_validate_utf8(F.col("file_bytes").cast("string")).alias("state_json"),
    )
