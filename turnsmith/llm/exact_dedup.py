"""Exact document deduplication on whitespace-normalised text.

Rows are grouped by a 128-bit content hash. Only rows that share a hash are re-read and compared byte for byte,
so a hash collision never merges different texts. Duplicates are aggregated map-side before the shuffle, and a
group's members are never collected into a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnsmith.llm.documents import (
    KEY,
    WHITE_SPACE,
    document_key,
    keep_representatives,
    semi_join_documents,
    text_or_empty,
)
from turnsmith.operators.joins import join_keys
from turnsmith.scratch import materialize

HASH_BYTES = 16


def normalised_text() -> Column:
    """Collapse each run of whitespace to one space. The pattern skips single spaces, which need no replacement."""
    return F.regexp_replace(
        text_or_empty(), rf"{WHITE_SPACE}(?:{WHITE_SPACE}+|(?<!\x20))", " "
    )


def find_exact_duplicates(docs: DataFrame, hash_bytes: int = HASH_BYTES) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept, sha256 (of the normalised text) and doc_key for each input row.

    Within each duplicate group, the row with the smallest id is kept, with null ids ranked last. Null text is
    treated as empty, and texts are compared in full regardless of length. Identical rows each count towards
    ``group_size`` and get the same result. Empty input produces no rows. The hash is the first ``hash_bytes``
    bytes of the SHA-256 digest; its length affects performance but never the result.
    """
    hashes = materialize(_hash_documents(docs, hash_bytes).drop("content"), "hashes")
    hash_matches = join_keys(
        hashes, _find_duplicate_hashes(hashes), ["hash"], "left_semi"
    )
    candidates = _hash_documents(
        semi_join_documents(docs, materialize(hash_matches.select(KEY), "suspects")),
        hash_bytes,
    )
    min_id = F.min("doc_id").alias("keep_id")
    group_size = F.count("*").alias("group_size")
    min_key = F.min(KEY).alias("keep_key")
    groups = materialize(
        candidates.groupBy("hash", "content").agg(min_id, group_size, min_key), "copies"
    )

    collisions = _find_duplicate_hashes(groups)
    if collisions.isEmpty():
        return _select_dedup_results(
            join_keys(hashes, groups.drop("content"), ["hash"], "left")
        )
    by_hash = join_keys(
        join_keys(hashes, collisions, ["hash"], "left_anti"),
        groups.drop("content"),
        ["hash"],
        "left",
    )
    by_content = join_keys(candidates, collisions, ["hash"], "left_semi").join(
        groups, ["hash", "content"]
    )
    return _select_dedup_results(by_hash).union(_select_dedup_results(by_content))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by normalised text, keeping one row with the smallest id per group and preserving all columns."""
    return keep_representatives(docs, find_exact_duplicates(docs))


def _hash_documents(docs: DataFrame, hash_bytes: int) -> DataFrame:
    return (
        docs.select(
            "doc_id",
            document_key().alias(KEY),
            normalised_text().cast("binary").alias("content"),
        )
        .withColumn("sha256", F.unhex(F.sha2("content", 256)))
        .withColumn("hash", F.substring("sha256", 1, hash_bytes))
    )


def _find_duplicate_hashes(df: DataFrame) -> DataFrame:
    return materialize(
        df.groupBy("hash").count().filter("count > 1").select("hash"), "repeated"
    )


def _select_dedup_results(matched: DataFrame) -> DataFrame:
    return matched.select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce(F.col(KEY) == F.col("keep_key"), F.lit(True)).alias("kept"),
        "sha256",
        KEY,
    )
