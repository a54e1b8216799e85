"""Streaming jobs that track training runs and evaluate model answers."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnsmith import schemas
from turnsmith.operators import metrics, training_log
from turnsmith.operators.answers import ANSWER_KEY, score_answers
from turnsmith.operators.examples import usable_examples
from turnsmith.operators.joins import prune_scan
from turnsmith.scratch import materialize
from turnsmith.session import cached
from turnsmith.sources.file_tree import read_chunks
from turnsmith.sources.state_folders import STATE_PATH_PATTERN, as_trainer_states
from turnsmith.sources.upserts import KeyedTable
from turnsmith.streaming.job import StreamingJob, TreeStreamingJob, computed
from turnsmith.streaming.state import keep_last_n_per_key

_SCORED_ANSWER_SCHEMA = f"{schemas.MODEL_ANSWERS}, rouge_l double, prediction_label int, reference_label int"
_MODEL_METRICS_SCHEMA = (
    "model_name string, rouge_l_sum decimal(36,18), tp bigint, fp bigint, fn bigint, tn bigint, "
    "n_scored bigint, mean_rouge_l double, relevance_pct double, accuracy double, "
    "precision double, recall double, f1 double"
)
_RUN_SUMMARY_SCHEMA = "n_events bigint, n_evals bigint, best_step bigint, best_loss double, selected_loss double"


class AnswerEvaluator(StreamingJob):
    """Incrementally updates each model's metrics on the held-out ``chats`` from a stream of answers.

    State holds the latest attempt per model and example, regardless of arrival order. Metrics are
    updated by adding new attempts and retracting superseded ones in exact arithmetic, so a micro-batch
    never reads the stored answers.
    """

    input_schema = schemas.MODEL_ANSWERS
    output_mode = "update"

    def __init__(self, spark: SparkSession, output_dir: str, chats: DataFrame) -> None:
        super().__init__(spark, output_dir)
        self.chats = chats
        self.answers = KeyedTable(
            spark, self.path("answers"), _SCORED_ANSWER_SCHEMA, ANSWER_KEY
        )
        self.metrics = KeyedTable(
            spark, self.path("metrics"), _MODEL_METRICS_SCHEMA, ["model_name"]
        )

    @cached_property
    def examples(self) -> DataFrame:
        """Reference answers, extracted from the chats once and sorted so small batches can prune the scan."""
        examples_df = usable_examples(self.chats).select(
            "example_id", "reference_answer"
        )
        return materialize(examples_df.orderBy("example_id"), "examples")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        order_cols = [F.unix_micros("answered_at"), F.col("answer_id")]
        attempt = F.struct(
            "answer_id",
            "answered_at",
            F.coalesce("prediction", F.lit("")).alias("prediction"),
        )
        return keep_last_n_per_key(
            stream_df, ANSWER_KEY, order_cols, attempt, 1
        ).filter(F.col("kept") != F.col("before"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with computed(batch_df) as updates_df:
            exploded_df = updates_df.select(
                *ANSWER_KEY,
                F.posexplode(F.concat("kept", "before")).alias("age", "attempt"),
            )
            attempts_df = exploded_df.select(
                *ANSWER_KEY, "attempt.*", (1 - 2 * F.col("age")).alias("sign")
            )
            joined_df = attempts_df.join(
                prune_scan(self.examples, updates_df, "example_id"), "example_id"
            )
            with cached(score_answers(joined_df)) as scored_df:
                self.answers.upsert(batch_id, scored_df.filter("sign > 0"))
                self.metrics.upsert(batch_id, self._moved_metrics(scored_df, batch_id))

    def read(self) -> DataFrame:
        return self.metrics.read().drop("rouge_l_sum")

    def _moved_metrics(self, scored_df: DataFrame, batch_id: int) -> DataFrame:
        components = metrics.metric_components(*map(F.col, metrics.SCORE_COLUMNS))
        deltas = [
            F.when(F.col("sign") > 0, value).otherwise(-value).alias(name)
            for name, value in components.items()
        ]
        return (
            self.metrics.upserted(batch_id - 1)
            .select("model_name", *metrics.METRIC_COMPONENTS)
            .unionByName(scored_df.select("model_name", *deltas))
            .groupBy("model_name")
            .agg(*[F.sum(name).alias(name) for name in metrics.METRIC_COMPONENTS])
            .withColumns(metrics.metrics_from_totals())
        )


class CheckpointTracker(StreamingJob):
    """Maintains one summary per training run, from the readable checkpoint with the highest step so far."""

    input_schema = schemas.TRAINER_STATES
    output_mode = "update"
    state_key = "run_id bigint, checkpoint_step bigint"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        selected_step: int = training_log.SELECTED_STEP,
    ) -> None:
        super().__init__(spark, output_dir)
        self.selected_step = selected_step
        self.runs = KeyedTable(
            spark,
            self.path("runs"),
            f"{self.state_key}, {_RUN_SUMMARY_SCHEMA}",
            ["run_id"],
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        summaries_df = training_log.summarise_runs(
            training_log.parse_states(stream_df), self.selected_step
        )
        # Group each unreadable trainer state separately so it survives aggregation and can be reported.
        unreadable_step = F.when(
            F.col("n_events").isNull(), F.col("checkpoint_step")
        ).alias("unreadable_step")
        latest_summary = F.max(F.struct(*summaries_df.columns)).alias("highest")
        return (
            summaries_df.groupBy("run_id", unreadable_step)
            .agg(latest_summary)
            .select("highest.*")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_readable = F.col("n_events").isNotNull()
        with computed(batch_df) as updates_df:
            self.runs.upsert(batch_id, updates_df.filter(is_readable))
            self.report(
                "unreadable_states",
                batch_id,
                updates_df.filter(~is_readable).select("run_id", "checkpoint_step"),
            )

    def read(self) -> DataFrame:
        return self.runs.read()

    def unreadable_states(self) -> DataFrame:
        """Return the run ID and checkpoint step of every skipped trainer state."""
        return self.appended("unreadable_states", self.state_key)


class RunFolderTracker(TreeStreamingJob, CheckpointTracker):
    """A ``CheckpointTracker`` that reads trainer output directories, using the directory as the run ID."""

    state_key = "run_id string, checkpoint_step bigint"
    path_pattern = STATE_PATH_PATTERN

    def watch(self, input_dir: str, files_per_batch: int | None = None) -> DataFrame:
        return as_trainer_states(
            read_chunks(super().watch(input_dir, files_per_batch), input_dir)
        )
