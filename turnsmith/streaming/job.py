"""Base classes for streaming jobs: output directory, checkpointing and idempotent micro-batch writes."""

import time
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from turnsmith import storage
from turnsmith.functions.literals import literal_table
from turnsmith.schemas import PAIR_SPLITS, SPLITS
from turnsmith.scratch import scratch_scope
from turnsmith.session import cached
from turnsmith.sources.file_tree import CHUNK_SCHEMA, list_files
from turnsmith.sources.reports import write_rejects


class StreamingJob(ABC):
    """Incrementally updates the tables in ``output_dir`` from a stream of ``input_schema`` rows.

    On restart, Spark replays the last micro-batch with the same ID. Writes are keyed by that ID, so
    replays are idempotent. The checkpoint is also in ``output_dir`` because it must stay with the tables.
    """

    input_schema: str
    output_mode = "append"

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.spark, self.folder = spark, output_dir

    def watch(self, input_dir: str, files_per_batch: int | None = None) -> DataFrame:
        """Return a streaming DataFrame over the Parquet files in ``input_dir`` and its subdirectories."""
        return _read_parquet_stream(
            self.spark, input_dir, self.input_schema, files_per_batch
        )

    def follow(
        self,
        input_dir: str,
        files_per_batch: int | None = None,
        every: str | None = None,
    ) -> None:
        """Process the files in ``input_dir`` and return, or poll at interval ``every`` (e.g. ``"1 minute"``)."""
        self.start(self.watch(input_dir, files_per_batch), every).awaitTermination()

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. ``"1 minute"``), or ``availableNow`` if unset."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.path("_checkpoint"))
            .foreachBatch(self.store)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input and return the job's main table."""
        self.start(stream_df).awaitTermination()
        return self.read()

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operators."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one transformed micro-batch to the output tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def path(self, *parts: str) -> str:
        """Return a path under the job's output directory."""
        return storage.join_path(self.folder, *parts)

    def append(self, table: str, batch_id: int, df: DataFrame) -> None:
        """Write a micro-batch to its own partition of an append-only Parquet table."""
        df.write.parquet(self._partition(table, batch_id), mode="overwrite")

    def report(self, table: str, batch_id: int, rejects_df: DataFrame) -> None:
        """Append a micro-batch's rejected records and warn if there are any."""
        write_rejects(rejects_df, self._partition(table, batch_id))

    def appended(self, table: str, schema: str) -> DataFrame:
        """Read an append-only table, returning an empty DataFrame if it does not exist."""
        if not storage.exists(self.spark, self.path(table)):
            return literal_table(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(self.path(table)).drop("batch_id")

    def _partition(self, table: str, batch_id: int) -> str:
        return self.path(table, f"batch_id={batch_id}")


class PairStreamingJob(StreamingJob):
    """Base class for pair streams. The split comes from the ``split`` column, falling back to the file path."""

    input_schema = PAIR_SPLITS

    def watch(self, input_dir: str, files_per_batch: int | None = None) -> DataFrame:
        pairs_df = super().watch(input_dir, files_per_batch)
        split_dir = F.regexp_extract(
            pairs_df.metadataColumn("_metadata").file_path,
            f".*/({'|'.join(SPLITS)})/",
            1,
        )
        return pairs_df.withColumn(
            "split", F.coalesce("split", F.nullif(split_dir, F.lit("")))
        )


class TreeStreamingJob(StreamingJob):
    """Base class for streaming arbitrarily named raw files from a directory tree. Only move in complete files.

    Executors list the tree, and new paths are appended to the ``arrivals`` manifest table. The job
    streams that table, so the driver never holds a row per raw file.
    """

    path_pattern = ""
    """Regex that must match somewhere in a file's path for it to be ingested."""

    def watch(self, input_dir: str, files_per_batch: int | None = None) -> DataFrame:
        """Add new files in ``input_dir`` to the manifest and return the manifest as a stream."""
        self.inbox, path = input_dir, F.col("file_path")
        with scratch_scope(self.spark):
            files_df = list_files(self.spark, input_dir)
            committed_df = files_df.filter(
                path.rlike(self.path_pattern)
                & ~path.rlike(storage.UNCOMMITTED_PATH_PATTERN)
            )
            new_files_df = committed_df.join(
                self.appended("arrivals", CHUNK_SCHEMA), "file_path", "left_anti"
            )
            if not (
                storage.exists(self.spark, self.path("arrivals"))
                and new_files_df.isEmpty()
            ):
                writer = new_files_df.hint("rebalance").write.option(
                    "maxRecordsPerFile", files_per_batch or 0
                )
                writer.parquet(self.path("arrivals"), mode="append")
        return _read_parquet_stream(
            self.spark, self.path("arrivals"), CHUNK_SCHEMA, files_per_batch and 1
        )

    def follow(
        self,
        input_dir: str,
        files_per_batch: int | None = None,
        every: str | None = None,
    ) -> None:
        poll_seconds = (
            every
            and self.spark.range(1)
            .select(F.expr(f"INTERVAL {every!r}"))
            .first()[0]
            .total_seconds()
        )
        super().follow(input_dir, files_per_batch)
        while every:
            time.sleep(poll_seconds)
            super().follow(input_dir, files_per_batch)


@contextmanager
def computed(batch_df: DataFrame) -> Iterator[DataFrame]:
    """Cache and fully evaluate a stateful micro-batch. Spark needs this to commit state, even on replay."""
    with cached(batch_df) as cached_df:
        cached_df.count()
        yield cached_df


def _read_parquet_stream(
    spark: SparkSession, input_dir: str, schema: str, files_per_batch: int | None
) -> DataFrame:
    # By default Spark ignores files that are a week older than the newest one it has seen.
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(input_dir)
