"""Streaming jobs that ingest log files and profile utterances."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnsmith import schemas
from turnsmith.functions.timestamps import utc_day
from turnsmith.operators.cleaning import CleaningRules, message_kind, with_epoch
from turnsmith.operators.corpus_reports import kind_counts
from turnsmith.operators.logs import parse_log_files
from turnsmith.scratch import materialize, scratch_scope
from turnsmith.session import run_concurrently
from turnsmith.sources.log_tree import read_listed_logs
from turnsmith.sources.upserts import KeyedTable
from turnsmith.streaming.job import StreamingJob, TreeStreamingJob, computed

_DAILY_COUNTS_SCHEMA = "log_day string, n_rows bigint, n_blank bigint, n_notice bigint, n_filler bigint, n_kept bigint"


class LogIngestion(StreamingJob):
    """Appends utterances parsed from incoming log files and records unreadable files."""

    input_schema = schemas.LOG_FILES

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        unreadable_df = batch_df.filter(F.col("file_bytes").isNull()).select(
            "file_path"
        )
        run_concurrently(
            self.spark,
            [
                lambda: self.append("utterances", batch_id, parse_log_files(batch_df)),
                lambda: self.report("unreadable_files", batch_id, unreadable_df),
            ],
        )

    def read(self) -> DataFrame:
        return self.appended("utterances", schemas.UTTERANCES)

    def unreadable_files(self) -> DataFrame:
        """Return the ``file_path`` of every skipped file."""
        return self.appended("unreadable_files", "file_path string")


class LogTreeIngestion(TreeStreamingJob, LogIngestion):
    """A ``LogIngestion`` job that reads raw log files from a directory tree."""

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            super().store(
                materialize(read_listed_logs(batch_df, self.inbox), "logs"), batch_id
            )


class CorpusProfile(StreamingJob):
    """Counts total messages and messages removed by cleaning, per UTC day.

    State holds one row per day. Unparseable timestamps are counted under the day ``unknown``.
    """

    input_schema = schemas.UTTERANCES
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        rules: CleaningRules = CleaningRules(),
    ) -> None:
        super().__init__(spark, output_dir)
        self.rules = rules
        self.days = KeyedTable(
            spark, self.path("daily_counts"), _DAILY_COUNTS_SCHEMA, ["log_day"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        day = F.coalesce(
            utc_day(F.col("timestamp_epoch")).cast("string"), F.lit("unknown")
        )
        return (
            with_epoch(stream_df, self.rules)
            .select(day.alias("log_day"), message_kind(self.rules).alias("kind"))
            .groupBy("log_day")
            .agg(F.count("*").alias("n_rows"), *kind_counts(F.col("kind")))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with computed(batch_df) as updates_df:
            self.days.upsert(batch_id, updates_df)

    def read(self) -> DataFrame:
        return self.days.read()
