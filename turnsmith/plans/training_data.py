"""Training data preparation: convert CSV exports into packed blocks of token ids."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnsmith import storage
from turnsmith.operators import exports
from turnsmith.operators.inference import Tokenizer, tokenize_runs
from turnsmith.operators.packing import BLOCK_TOKENS, pack_blocks
from turnsmith.schemas import TRAIN, VAL
from turnsmith.scratch import scratch_scope
from turnsmith.session import cached, run_concurrently
from turnsmith.sources.export_folder import read_export_folder
from turnsmith.sources.reports import Reports, publish_rejects, publish_reports
from turnsmith.sources.tables import write_table


@dataclass(frozen=True)
class TrainingBlocks:
    """The written blocks and an export audit covering rejected files and null texts."""

    blocks: DataFrame
    reports: Reports


def build_training_blocks(
    spark: SparkSession,
    exports_dir: str,
    output_dir: str,
    load_tokenizer: Callable[[], Tokenizer],
    block_tokens: int = BLOCK_TOKENS,
    limits: Mapping[str, int | None] | None = None,
) -> TrainingBlocks:
    """Pack the train and val CSV files under ``exports_dir``; see ``pack_export_files``."""
    storage.require_disjoint_paths(spark, exports_dir, output_dir)
    with cached(read_export_folder(spark, exports_dir)) as files:
        return pack_export_files(
            files, output_dir, load_tokenizer, block_tokens, limits
        )


def pack_export_files(
    files: DataFrame,
    output_dir: str,
    load_tokenizer: Callable[[], Tokenizer],
    block_tokens: int = BLOCK_TOKENS,
    limits: Mapping[str, int | None] | None = None,
) -> TrainingBlocks:
    """Tokenize each split's texts in file order and write ``blocks``, partitioned by split.

    ``limits`` restricts each split to its first N records, for short runs.
    """
    spark = files.sparkSession
    files = files.filter(F.col("split").isin(TRAIN, VAL))

    def write_blocks() -> DataFrame:
        position_cols = ("start", "first_record")
        records = (
            exports.load_subset(files, limits, *position_cols)
            if limits
            else exports.parse_export_files(files, *position_cols)
        )
        tokenized = tokenize_runs(
            records, load_tokenizer, "text", F.col("record_no") == F.col("first_record")
        )
        with scratch_scope(spark):
            blocks = pack_blocks(tokenized, exports.CHUNK_KEY, block_tokens)
            return write_table(
                blocks, storage.join_path(output_dir, "blocks"), partition_by="split"
            )

    def publish_audit() -> Reports:
        with cached(exports.summarise_files(files)) as summaries:
            publish_rejects(
                exports.rejected_files(summaries), output_dir, "rejected_files"
            )
            return publish_reports(
                output_dir, {"export_audit": exports.audit_exports(summaries)}
            )

    return TrainingBlocks(*run_concurrently(spark, [write_blocks, publish_audit]))


def load_export_folder(
    spark: SparkSession, exports_dir: str, output_path: str
) -> DataFrame:
    """Load the CSV files under ``exports_dir``; see ``load_export_files``."""
    storage.require_disjoint_paths(spark, exports_dir, output_path)
    with cached(read_export_folder(spark, exports_dir)) as files:
        return load_export_files(files, output_path)


def load_export_files(files: DataFrame, output_path: str) -> DataFrame:
    """Write the texts of all valid exports to one table and report the rejected files."""
    texts = write_table(exports.parse_export_files(files), output_path)
    publish_rejects(
        exports.rejected_files(exports.summarise_files(files)),
        output_path,
        "rejected_files",
    )
    return texts
