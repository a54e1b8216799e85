"""Streaming jobs that build and deduplicate pairs."""

import numpy as np
import pyarrow as pa
from pyarrow import compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnsmith import schemas
from turnsmith.operators import pairing
from turnsmith.operators.cleaning import clean_messages, with_epoch
from turnsmith.operators.joins import join_sparse_keys, prune_scan
from turnsmith.operators.ordered import with_neighbours
from turnsmith.operators.pairing import PAIR_COLUMNS, PairRules
from turnsmith.scratch import scratch_scope
from turnsmith.session import cached
from turnsmith.sources.upserts import GroupedTable
from turnsmith.streaming.job import PairStreamingJob, StreamingJob

PERIOD_SECONDS = 6 * 3600

PERIODS_PER_FOLDER = 120
"""Number of periods in each ``era`` partition of the messages table, about one month."""

_MESSAGE_SCHEMA = "dialogue_id string, line_no bigint, timestamp_epoch bigint, message string, period bigint"
_PERIOD_KEY = ["dialogue_id", "period"]


class PairBuilder(StreamingJob):
    """Incrementally maintains valid pairs, including when a late message falls between two others.

    A message only affects pairs whose response follows it within the maximum gap. Pairs are therefore
    stored by dialogue and time period, and each micro-batch rebuilds only the affected periods from the
    stored messages. Messages are partitioned by time and sorted by period and dialogue, so a very late
    message adds just one partition to the scan. Long dialogues are never held in state or fully rebuilt.
    """

    input_schema = schemas.UTTERANCES

    def __init__(
        self, spark: SparkSession, output_dir: str, rules: PairRules = PairRules()
    ) -> None:
        if rules.require_speaker_change:
            raise ValueError(
                "Speakers are filled from neighbours at any distance; use the batch job"
            )
        super().__init__(spark, output_dir)
        self.rules = rules
        self.period_seconds = max(PERIOD_SECONDS, rules.max_gap_seconds)
        self.pairs = GroupedTable(
            spark, self.path("pairs"), f"{schemas.PAIRS}, period bigint", _PERIOD_KEY
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        messages_df = with_epoch(
            clean_messages(stream_df, self.rules.cleaning), self.rules.cleaning
        )
        return self._by_period(
            messages_df.select("dialogue_id", "line_no", "timestamp_epoch", "message")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        messages_df = batch_df.withColumns(
            {
                "era": F.floor(F.col("period") / PERIODS_PER_FOLDER),
                "batch_id": F.lit(batch_id),
            }
        )
        with cached(messages_df) as incoming_df, scratch_scope(self.spark):
            # Safe to collect: there are only about 12 eras per year of data in the batch.
            eras = [era for (era,) in incoming_df.select("era").distinct().collect()]
            if not eras:
                return
            order_cols = ["period", "dialogue_id", "line_no"]
            sorted_df = incoming_df.repartitionByRange(
                *order_cols
            ).sortWithinPartitions("era", "batch_id", *order_cols)
            writer = sorted_df.write.option("partitionOverwriteMode", "dynamic")
            writer.parquet(
                self.path("messages"), mode="overwrite", partitionBy=["era", "batch_id"]
            )
            reader = self.spark.read.schema(_MESSAGE_SCHEMA).option(
                "basePath", self.path("messages")
            )
            stored_df = reader.parquet(
                *[self.path("messages", f"era={era}") for era in eras]
            )
            # All messages in this batch are needed, so only those from other batches require a lookup.
            history_df = prune_scan(
                stored_df.filter(F.col("batch_id") != batch_id).select(
                    batch_df.columns
                ),
                incoming_df,
                "period",
            )
            with (
                cached(incoming_df.select(_PERIOD_KEY).distinct()) as affected_keys_df,
                cached(
                    join_sparse_keys(
                        history_df, affected_keys_df, _PERIOD_KEY, "left_semi"
                    )
                ) as matched_history_df,
            ):
                combined_df = (
                    incoming_df.select(batch_df.columns)
                    .dropna(subset=_PERIOD_KEY)
                    .unionByName(matched_history_df)
                )
                self.pairs.replace(
                    batch_id, affected_keys_df, self._pair_up(combined_df)
                )

    def read(self) -> DataFrame:
        return self.pairs.read().drop("period")

    def _period(self, epoch: Column) -> Column:
        return F.floor(epoch / self.period_seconds)

    def _by_period(self, messages_df: DataFrame) -> DataFrame:
        """Explode each message into one row per period in which it can be a context or a response.

        Messages with a null timestamp are dropped: they sort first and their gap is unknown.
        """
        epoch = F.col("timestamp_epoch")
        periods = F.sequence(
            self._period(epoch), self._period(epoch + self.rules.max_gap_seconds)
        )
        return messages_df.withColumn("period", F.explode(periods))

    def _pair_up(self, messages_df: DataFrame) -> DataFrame:
        # A preceding message from another period always exceeds the maximum gap.
        lagged_df = with_neighbours(
            messages_df,
            "dialogue_id",
            ["period", "timestamp_epoch", "line_no"],
            pairing.PREVIOUS_MESSAGE,
            max_rows=self.rules.cleaning.max_rows_per_sort,
        )
        in_period_df = lagged_df.filter(
            F.col("period") == self._period(F.col("timestamp_epoch"))
        )
        valid_pairs_df = pairing.filter_pairs(
            pairing.as_responses(in_period_df), self.rules
        )
        return valid_pairs_df.select(*PAIR_COLUMNS, "period")


class PairDeduplicator(PairStreamingJob):
    """Deduplicates pairs on (context, response), appending the first occurrence of each.

    State holds one SHA-256 digest per distinct pair and never expires. Large streams need the RocksDB
    state store, which ``build_session`` configures.
    """

    def transform(self, stream_df: DataFrame) -> DataFrame:
        dedup_key = F.concat_ws(
            ":", F.octet_length("context").cast("string"), "context", "response"
        )
        hashed_df = stream_df.withColumn("digest", F.unhex(F.sha2(dedup_key, 256)))
        # Deduplicate each Arrow batch first: streaming deduplication has no map-side step, so common phrases cause
        # skew. An aggregation has that step, but would keep all texts in state. Only the digests are sent to Python.
        is_first_udf = F.arrow_udf(_is_first_occurrence, "boolean").asNondeterministic()
        return (
            hashed_df.filter(is_first_udf("digest"))
            .dropDuplicates(["digest"])
            .drop("digest")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.append("pairs", batch_id, batch_df)

    def read(self) -> DataFrame:
        return self.appended("pairs", schemas.PAIR_SPLITS)


def _is_first_occurrence(values: pa.Array) -> pa.Array:
    return compute.equal(
        compute.index_in(values, value_set=values), np.arange(len(values))
    )
