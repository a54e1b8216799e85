"""Streaming jobs that assemble, score and filter chats."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from turnsmith import schemas
from turnsmith.operators import assembly, scoring
from turnsmith.operators.assembly import CHAT_KEY, TURN_ORDER
from turnsmith.operators.chat_reports import with_estimated_tokens
from turnsmith.operators.exports import to_training_text
from turnsmith.plans.curate_chats import CurationSettings
from turnsmith.session import cached
from turnsmith.sources.upserts import KeyedTable
from turnsmith.streaming.job import PairStreamingJob, StreamingJob, computed
from turnsmith.streaming.state import keep_last_n_per_key

_CHAT_SCHEMA = (
    "split string, dialogue_id string, full_text string, num_turns int, "
    "n_pairs_seen bigint, composite_score double"
)
_TRAINING_TEXT_SCHEMA = (
    "example_id bigint, split string, text string, composite_score double"
)
_SCORE_SCHEMA = (
    "example_id bigint, split string, tech_hits int, tech_score double, resolution_score double, "
    "num_turns int, turn_score int, substance_score double, penalty int, composite_score double, "
    "estimated_tokens bigint"
)


class ChatAssembler(PairStreamingJob):
    """Incrementally assembles and scores each dialogue's chat from a stream of pairs.

    State holds only the latest turns per dialogue, which is enough to merge in new pairs. Each
    micro-batch upserts the chats it changes without reading the stored ones.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        settings: CurationSettings = CurationSettings(),
    ) -> None:
        super().__init__(spark, output_dir)
        self.settings = settings
        self.chats = KeyedTable(spark, self.path("chats"), _CHAT_SCHEMA, CHAT_KEY)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        split_error = F.raise_error(
            "A pair has no split: it needs that column, or a train, val or test folder"
        )
        rules = self.settings.assembly
        pairs_df = assembly.with_turn_order(
            stream_df.withColumn("split", F.coalesce("split", split_error)), rules
        )
        latest_df = keep_last_n_per_key(
            pairs_df,
            CHAT_KEY,
            list(map(F.col, TURN_ORDER)),
            assembly.turn_struct(),
            rules.turns_needed,
        )
        turns_df = latest_df.select(
            *CHAT_KEY,
            F.col("kept").alias("turns"),
            F.col("n_seen").alias("n_pairs_seen")
        )
        # A dialogue outside the turn limits still emits a row, with empty text, to overwrite any earlier chat.
        text = F.when(rules.allows(F.col("num_turns")), F.col("full_text")).otherwise(
            ""
        )
        chats_df = assembly.with_chat_text(turns_df, rules).withColumn(
            "full_text", text
        )
        return scoring.score_assembled(chats_df, self.settings.scoring).select(
            StructType.fromDDL(_CHAT_SCHEMA).names
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with computed(batch_df) as updates_df:
            self.chats.upsert(batch_id, updates_df)

    def read(self) -> DataFrame:
        chats_df = assembly.filter_turn_count(
            self.chats.read().drop("turns"), self.settings.assembly
        )
        return chats_df.withColumn(
            "passes", scoring.meets_quality_threshold(self.settings.threshold)
        )


class ChatFilter(StreamingJob):
    """Scores incoming chats, appends those that pass as training texts, and stores all scores."""

    input_schema = schemas.CHAT_EXAMPLES

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        settings: CurationSettings = CurationSettings(),
    ) -> None:
        super().__init__(spark, output_dir)
        self.settings = settings

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return with_estimated_tokens(
            scoring.score_chats(stream_df, self.settings.scoring)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as scored_df:
            passing_df = to_training_text(
                scoring.filter_quality(scored_df, self.settings.threshold)
            )
            texts_df = passing_df.select(
                "example_id", "split", "text", "composite_score"
            )
            self.append("training_texts", batch_id, texts_df)
            self.append("scores", batch_id, scored_df.drop("full_text"))

    def read(self) -> DataFrame:
        return self.appended("training_texts", _TRAINING_TEXT_SCHEMA)

    def scores(self) -> DataFrame:
        """Return scores for all chats, including rejected ones, in the schema the chat reports expect."""
        return self.appended("scores", _SCORE_SCHEMA)
