"""Evaluate models on held-out chats, either by running inference or by scoring stored answers."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnsmith import storage
from turnsmith.functions.chat import generation_prompt
from turnsmith.functions.literals import literal_table
from turnsmith.functions.wordlists import RELEVANCE_KEYWORDS
from turnsmith.models.extractive import ExtractiveModel
from turnsmith.operators import metrics
from turnsmith.operators.answers import (
    attach_predictions,
    latest_answers,
    score_answers,
)
from turnsmith.operators.examples import is_usable, split_last_reply, usable_examples
from turnsmith.operators.inference import (
    Decoding,
    ReplyModel,
    answer_probes,
    generate_replies,
)
from turnsmith.session import cached
from turnsmith.sources.reports import Reports, publish_reports
from turnsmith.sources.tables import write_table

LEARNED_MODEL = "learned"
SUMMARY_METRICS = (
    "mean_rouge_l",
    "relevance_pct",
    "accuracy",
    "precision",
    "recall",
    "f1",
)

_EXAMPLE_COLUMNS = ("example_id", "context", "reference_answer")


@dataclass(frozen=True)
class EvaluationResult:
    """One summary row per model, the stored answers with their scores and labels, and reports."""

    summary: DataFrame
    answers: DataFrame
    reports: Reports


def store_replies(
    chats: DataFrame,
    models: Mapping[str, Callable[[], ReplyModel]],
    output_path: str,
    decoding: Decoding = Decoding(),
) -> DataFrame:
    """Run every model on every usable chat and write the answers for ``evaluate_stored_answers``."""
    prompts = usable_examples(chats).select("example_id", "prompt")
    answers = generate_replies(prompts, models, decoding).select(
        F.xxhash64("model_name", "example_id").alias("answer_id"),
        "example_id",
        "model_name",
        "prediction",
        F.current_timestamp().alias("answered_at"),
    )
    return write_table(answers, output_path)


def evaluate_checkpoints(
    chats: DataFrame,
    models: Mapping[str, Callable[[], ReplyModel]],
    output_dir: str,
    decoding: Decoding = Decoding(),
    keywords: Sequence[str] = RELEVANCE_KEYWORDS,
    baseline: str = metrics.BASELINE_MODEL,
) -> EvaluationResult:
    """Run every model on every usable chat, then score and store the answers and publish reports.

    ``n_skipped`` counts the chats without a usable last reply.
    """

    def predict(examples: DataFrame) -> DataFrame:
        return _generate_answers(examples, models, decoding)

    return _evaluate(chats, list(models), predict, output_dir, keywords, baseline)


def evaluate_saved_model(
    model_dir: str,
    chats: DataFrame,
    probes: DataFrame,
    other_models: Mapping[str, Callable[[], ReplyModel]],
    output_dir: str,
    decoding: Decoding = Decoding(),
    baseline: str = metrics.BASELINE_MODEL,
) -> tuple[EvaluationResult, DataFrame]:
    """Evaluate a saved reply model, named ``learned``, alongside ``other_models``; see ``evaluate_checkpoints``.

    Also writes and returns the ``probes`` table: every model's answer to each question, with the expected answer.
    """
    if LEARNED_MODEL in other_models:
        raise ValueError(f"The name {LEARNED_MODEL!r} is taken by the saved model")
    model = ExtractiveModel.load(chats.sparkSession, model_dir)

    def predict_with_saved_model(examples: DataFrame) -> DataFrame:
        return model.answer(examples).withColumn("model_name", F.lit(LEARNED_MODEL))

    def predict(examples: DataFrame) -> DataFrame:
        return _generate_answers(examples, other_models, decoding).unionByName(
            predict_with_saved_model(examples)
        )

    evaluation = _evaluate(
        chats,
        [*other_models, LEARNED_MODEL],
        predict,
        output_dir,
        RELEVANCE_KEYWORDS,
        baseline,
    )
    probe_answers = answer_probes(probes, other_models, decoding).drop("prompt")
    probe_examples = probes.withColumns(
        {"example_id": F.col("probe_id"), "context": F.col("question")}
    )
    probe_answers = probe_answers.unionByName(
        predict_with_saved_model(probe_examples).select(probe_answers.columns)
    )
    return evaluation, write_table(
        probe_answers, storage.join_path(output_dir, "probes")
    )


def select_checkpoint(
    chats: DataFrame,
    answers: DataFrame,
    keywords: Sequence[str] = RELEVANCE_KEYWORDS,
    baseline: str = metrics.BASELINE_MODEL,
) -> DataFrame:
    """Rank checkpoints by scoring their latest stored answers to the same held-out chats, ignoring loss."""
    examples = usable_examples(chats).select("example_id", "reference_answer")
    return metrics.rank_checkpoints(
        score_answers(attach_predictions(examples, answers), keywords), baseline
    )


def evaluate_stored_answers(
    chats: DataFrame,
    answers: DataFrame,
    output_dir: str,
    keywords: Sequence[str] = RELEVANCE_KEYWORDS,
    baseline: str = metrics.BASELINE_MODEL,
) -> EvaluationResult:
    """Score each model's latest answer to each usable chat, then store and report the scores.

    ``n_missing`` counts the usable chats that a model did not answer, and ``n_unmatched`` counts the
    examples it answered that match no usable chat.
    """

    def join_latest_answers(examples: DataFrame) -> DataFrame:
        return latest_answers(answers).join(examples, "example_id", "left")

    scored, (n_usable, n_skipped) = _score_and_count(
        chats, join_latest_answers, output_dir, keywords
    )
    matched = scored.filter(F.col("reference_answer").isNotNull())
    summary = (
        scored.groupBy("model_name")
        .count()
        .join(metrics.summarise(matched), "model_name", "left")
        .fillna(0, ["n_scored"])
        .select(
            "model_name",
            "n_scored",
            (n_usable - F.col("n_scored")).alias("n_missing"),
            n_skipped.alias("n_skipped"),
            (F.col("count") - F.col("n_scored")).alias("n_unmatched"),
            "mean_rouge_l",
            "relevance_pct",
        )
    )
    return _publish_evaluation(summary, matched, output_dir, baseline)


def _generate_answers(
    examples: DataFrame,
    models: Mapping[str, Callable[[], ReplyModel]],
    decoding: Decoding,
) -> DataFrame:
    prompts = examples.withColumn("prompt", generation_prompt(F.col("context")))
    return generate_replies(prompts, models, decoding).drop("prompt")


def _evaluate(
    chats: DataFrame,
    model_names: Sequence[str],
    get_answers: Callable[[DataFrame], DataFrame],
    output_dir: str,
    keywords: Sequence[str],
    baseline: str,
) -> EvaluationResult:
    answers, (_, n_skipped) = _score_and_count(chats, get_answers, output_dir, keywords)
    summary = (
        literal_table(chats.sparkSession, zip(model_names), "model_name string")
        .join(metrics.summarise(answers), "model_name", "left")
        .fillna(0, ["n_scored"])
        .select(
            "model_name", "n_scored", n_skipped.alias("n_skipped"), *SUMMARY_METRICS
        )
    )
    return _publish_evaluation(summary, answers, output_dir, baseline)


def _score_and_count(
    chats: DataFrame,
    get_answers: Callable[[DataFrame], DataFrame],
    output_dir: str,
    keywords: Sequence[str],
) -> tuple[DataFrame, list[Column]]:
    """Write scored answers for usable chats and count usable and skipped chats, splitting each chat only once."""
    with cached(
        split_last_reply(chats).select(*_EXAMPLE_COLUMNS, is_usable().alias("_usable"))
    ) as examples:
        counts = examples.agg(
            F.count_if("_usable"), F.count_if(~F.col("_usable"))
        ).first()
        scored = score_answers(
            get_answers(examples.filter("_usable").drop("_usable")), keywords
        )
        written = write_table(scored, storage.join_path(output_dir, "answers"))
    return written, [F.lit(count).cast("long") for count in counts]


def _publish_evaluation(
    summary: DataFrame, answers: DataFrame, output_dir: str, baseline: str
) -> EvaluationResult:
    reports = {
        "summary": summary,
        "classification_report": metrics.classification_report(answers),
        "model_comparison": metrics.compare_models(answers, baseline),
        "example_previews": metrics.example_previews(answers),
    }
    published = publish_reports(output_dir, reports)
    materialized_summary = literal_table(
        summary.sparkSession, published["summary"], summary.schema.toDDL()
    )
    return EvaluationResult(materialized_summary, answers, published)
