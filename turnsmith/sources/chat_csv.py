"""Chat CSV exports that round-trip losslessly through any standard CSV reader."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnsmith import storage

# RFC 4180 quoting: quotes are escaped by doubling, and there is no other escape character.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
}

RECORDS_PER_FILE = 100_000
"""Maximum chats per export file, since multi-line CSV is not splittable across tasks."""


def write_chat_csv(
    chats: DataFrame,
    root: str,
    always: Iterable[str] = (),
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Overwrite ``root`` with a CSV export partitioned by split, e.g. ``split=train``.

    The files contain every column except ``split``. Sort order within partitions is preserved if
    ``split`` is the leading sort key. Empty splits listed in ``always`` get a header-only file.
    """
    storage.require_safe_overwrite(chats.sparkSession, root)
    # A single-column null row is written as a blank line, which readers skip; an empty string keeps the row.
    filled_chats = chats.fillna("", subset=["full_text"])
    filled_chats.write.partitionBy("split").options(
        **_CSV_OPTIONS,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=records_per_file,
        partitionOverwriteMode="static",
    ).csv(root, mode="overwrite")
    header = ",".join(chats.drop("split").columns) + "\n"
    for partition_dir in (
        storage.join_path(root, f"split={split}") for split in always
    ):
        if not storage.exists(chats.sparkSession, partition_dir):
            storage.write_text(
                chats.sparkSession,
                storage.join_path(partition_dir, "part-00000.csv"),
                header,
            )


def read_chat_csv(
    spark: SparkSession, root: str, schema: str = "full_text string"
) -> DataFrame:
    """Read a ``write_chat_csv`` export, including the ``split`` column. Empty strings are read as null."""
    return spark.read.options(**_CSV_OPTIONS, multiLine=True).csv(
        root, f"{schema}, split string"
    )


def verify_chat_csv(
    spark: SparkSession, root: str, sample_chars: int = 80
) -> DataFrame:
    """Return each exported split's row count, null text count, size and a prefix of its first text."""
    file_stats = (
        read_chat_csv(spark, root)
        .groupBy("split", "_metadata.file_path", "_metadata.file_size")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("full_text").isNull()).alias("n_null"),
            F.first(F.substring("full_text", 1, sample_chars), ignorenulls=True).alias(
                "sample_text"
            ),
        )
    )
    return file_stats.groupBy("split").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_null").alias("n_null"),
        (F.sum("file_size") / 1e6).alias("size_mb"),
        F.min_by("sample_text", "file_path").alias("sample_text"),
    )
