"""Read stored utterances: the converted base table plus any incrementally merged log files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from turnsmith import storage
from turnsmith.schemas import UTTERANCES
from turnsmith.sources.tables import read_table, require_columns
from turnsmith.sources.upserts import GroupedTable

# Schema written by simpler converters, which omit line numbers and store each dialogue's rows in order.
UNNUMBERED_UTTERANCE_SCHEMA = "dialogue_id string, timestamp string, speaker string, addressee string, message string"


def get_merged_utterances(
    spark: SparkSession, path: str, changes_dir: str
) -> GroupedTable:
    """Return the base table at ``path`` merged with the dialogues upserted in ``changes_dir``."""
    require_columns(
        path, spark.read.parquet(path).columns, StructType.fromDDL(UTTERANCES).names
    )
    return GroupedTable(
        spark, changes_dir, f"{UTTERANCES}, origin string", ["dialogue_id"], path
    )


def read_utterances(
    spark: SparkSession, path: str, changes_dir: str | None = None
) -> DataFrame:
    """Read an utterance table, raising on missing columns instead of reading them as null.

    Tables with ``UNNUMBERED_UTTERANCE_SCHEMA`` are also accepted; the row index within each Parquet
    file is then used as ``line_no``.
    """
    if changes_dir:
        if not storage.is_folder(spark, changes_dir):
            raise FileNotFoundError(f"No changes were merged into {changes_dir}")
        return get_merged_utterances(spark, path, changes_dir).read().drop("origin")
    actual_columns = spark.read.parquet(path).columns
    if sorted(actual_columns) != sorted(
        StructType.fromDDL(UNNUMBERED_UTTERANCE_SCHEMA).names
    ):
        require_columns(path, actual_columns, StructType.fromDDL(UTTERANCES).names)
        return read_table(spark, path, UTTERANCES)
    return read_table(spark, path, UNNUMBERED_UTTERANCE_SCHEMA).select(
        "dialogue_id",
        F.col("_metadata.row_index").alias("line_no"),
        F.col("timestamp").alias("timestamp_text"),
        "speaker",
        "addressee",
        "message",
    )
