"""Queries that run each corpus operator with its default settings on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnsmith.llm import (
    exact_dedup,
    html_extraction,
    line_dedup,
    lm_scoring,
    mixing,
    packing,
    quality,
    secret_scan,
    simhash,
)
from turnsmith.sources.tables import read_table, table_path

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def load_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Load one of ``TABLES`` from a data directory."""
    return read_table(spark, table_path(data_dir, name), TABLES[name], spread=True)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its connected component of near duplicates."""
    components = simhash.find_near_duplicates(load_table(spark, data_dir))
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return components.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the id retained from its duplicate group and the checksum of its normalised text."""
    groups = exact_dedup.find_exact_duplicates(load_table(spark, data_dir))
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("sha256")).alias("text_sha256"),
    )


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    articles = html_extraction.extract_articles(load_table(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sampling schedule for a corpus-sized mixture that rebalances the sources."""
    return mixing.mixture_schedule(load_table(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the training sequences."""
    return packing_manifest(load_table(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with unigram and context-tree models trained on nine of ten folds."""
    return lm_scoring.score_documents(load_table(spark, data_dir))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are within one character edit of an earlier line, or one word edit for long lines."""
    deduped = line_dedup.remove_repeated_lines(
        load_table(spark, data_dir).select("doc_id", "text"), max_word_edits=1
    )
    return deduped.withColumn("n_removed", F.size("removed_lines").cast("long"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed rules and its stratum's outlier check."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assessed = quality.assess_quality(load_table(spark, data_dir))
    return assessed.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as kind:start:end, with counts and a checksum of the fixed-pattern spans.

    A pattern's span covers the full match, so an assignment's span starts at the key name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    rules = secret_scan.SecretRules(whole_matches=True)
    return secret_scan.scan_secrets(load_table(spark, data_dir), rules).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERNS
        ],
        F.sha2(format_spans(filter_by_kind(*secret_scan.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
    )


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Pack ``docs``, replacing each piece's token ids with their CRC-32 to avoid shuffling tokens."""
    pieces = packing.split_into_pieces(docs)
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )
