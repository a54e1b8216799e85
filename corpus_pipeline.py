"""Pipeline from raw documents to packed training sequences: filter, drop exact and near duplicates, mix and pack.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last return
documents; a document sampled twice during source mixing appears twice and is packed twice.
"""

from pyspark.sql import DataFrame, SparkSession

from turnsmith.llm import exact_dedup, mixing, quality, queries, simhash
from turnsmith.scratch import create_scratch_dir, scratch_scope
from turnsmith.sources.tables import write_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or outliers for their language and source."""
    return quality.drop_low_quality(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by whitespace-normalized text, keeping the first of each group."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each cluster linked by SimHash Hamming distances of at most three."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, preserving the total token count."""
    return mixing.mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2,048-token sequence."""
    return queries.packing_manifest(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data directory, materializing each stage's output as Parquet."""
    docs = queries.load_table(spark, sf_dir)
    for name, stage in STAGES:
        output_dir = create_scratch_dir(spark, name)
        with scratch_scope(spark):
            docs = write_table(stage(spark, docs, sf_dir), output_dir)
    return docs
