"""Upsert new and re-delivered log files into the stored utterances."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnsmith import storage
from turnsmith.operators.joins import join_keys
from turnsmith.operators.logs import parse_log_files, unreadable_files
from turnsmith.session import cached, run_concurrently
from turnsmith.sources.log_tree import read_log_tree
from turnsmith.sources.reports import publish_rejects
from turnsmith.sources.tables import read_table
from turnsmith.sources.utterances import get_merged_utterances


def merge_log_tree(
    spark: SparkSession, log_dir: str, utterances_path: str, changes_dir: str
) -> DataFrame:
    """Merge every file under ``log_dir``; see ``merge_log_files``."""
    storage.require_disjoint_paths(spark, log_dir, changes_dir)
    with cached(read_log_tree(spark, log_dir)) as files:
        return merge_log_files(files, utterances_path, changes_dir)


def merge_log_files(
    files: DataFrame, utterances_path: str, changes_dir: str
) -> DataFrame:
    """Upsert each readable file as a whole dialogue and return the merged table.

    Only the incoming rows are written, as one atomic change in ``changes_dir``, and only IDs are read
    from the base table. An empty file deletes its dialogue; an unreadable file is reported and skipped.
    For merged rows, ``origin`` is ``replaced`` if the base table at ``utterances_path`` contains their
    dialogue and ``added`` otherwise, so the merge is idempotent. For all other rows it is ``kept``.
    """
    spark = files.sparkSession
    storage.require_disjoint_paths(spark, utterances_path, changes_dir)
    table = get_merged_utterances(spark, utterances_path, changes_dir)
    readable = files.filter(F.col("file_bytes").isNotNull())
    incoming_paths = readable.select("file_path").distinct()
    stored_paths = read_table(spark, utterances_path, "dialogue_id string").toDF(
        "file_path"
    )
    with cached(
        join_keys(stored_paths, incoming_paths, ["file_path"], "left_semi").distinct()
    ) as matched_paths:
        labelled = join_keys(
            readable,
            matched_paths.withColumn("origin", F.lit("replaced")),
            ["file_path"],
            "left",
        )
        utterances = parse_log_files(labelled.fillna("added", ["origin"]), "origin")
        run_concurrently(
            spark,
            [
                lambda: table.replace(
                    table.next_version(), incoming_paths.toDF("dialogue_id"), utterances
                ),
                lambda: publish_rejects(
                    unreadable_files(files), changes_dir, "unreadable_files"
                ),
            ],
        )
    return table.read().fillna("kept", ["origin"])
