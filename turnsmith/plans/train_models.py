"""Train two baselines in Spark: an extractive reply model and a bigram language model for learning curves."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from turnsmith import storage
from turnsmith.functions.literals import literal_table
from turnsmith.models import token_bigram
from turnsmith.models.extractive import ExtractiveModel, ReplyStyle
from turnsmith.operators.answers import with_rouge_l
from turnsmith.operators.examples import split_last_reply, usable_examples
from turnsmith.schemas import TEST, TRAIN, VAL
from turnsmith.scratch import scratch_scope
from turnsmith.session import cached
from turnsmith.sources.reports import Reports, publish_reports
from turnsmith.sources.tables import write_table

STYLES = tuple(
    ReplyStyle(max_length, weight / 4)
    for max_length in (2, 4, 8, 12)
    for weight in range(5)
)

MIN_SPECIFICITY = 1.5
"""Minimum ratio of a style's mean ROUGE-L on the correct references to that on mismatched references."""

_CHATS_PER_PERMUTATION_GROUP = 64


@dataclass(frozen=True)
class ReplyTrainingResult:
    """The saved model's directory, its scored answers to the val and test chats, and the job's reports."""

    model_dir: str
    answers: DataFrame
    reports: Reports


@dataclass(frozen=True)
class LearningCurve:
    """The validation loss at each training set size, and the model fitted on the full training set."""

    losses: DataFrame
    model: DataFrame


def train_reply_model(
    chats: DataFrame, output_dir: str, styles: Sequence[ReplyStyle] = STYLES
) -> ReplyTrainingResult:
    """Fit an extractive model on all train chats, save it, and evaluate the saved model on val and test.

    Selects the style with the best validation mean ROUGE-L, preferring those that reach ``MIN_SPECIFICITY``
    because a generic reply overlaps well with any reference. Ties go to the earliest style, and the first
    style is used if there are no val chats.
    """
    spark, split = chats.sparkSession, F.col("split")
    model_dir, answers_path = (
        storage.join_path(output_dir, name) for name in ("model", "answers")
    )
    columns = ("example_id", "split", "context", "reference_answer")
    held_out_examples = usable_examples(chats.filter(split.isin(VAL, TEST))).select(
        *columns
    )
    val_examples = usable_examples(chats.filter(split == VAL)).select(*columns)
    with scratch_scope(spark):
        train_examples = split_last_reply(
            chats.filter((split == TRAIN) & F.col("full_text").isNotNull())
        )
        model = ExtractiveModel.fit(train_examples.select(*columns))
        tuning_reports = publish_reports(
            output_dir, {"styles": _score_styles(model, val_examples, styles)}
        )
        best_trial = max(
            tuning_reports["styles"], key=_trial_sort_key, default=Row(style_no=0)
        )
        replace(model, style=styles[best_trial.style_no]).save(model_dir)
    predictions = ExtractiveModel.load(spark, model_dir).answer(held_out_examples)
    answers = write_table(with_rouge_l(predictions.drop("context")), answers_path)
    scores = answers.groupBy("split").agg(
        F.count("*").alias("n_scored"), F.avg("rouge_l").alias("mean_rouge_l")
    )
    return ReplyTrainingResult(
        model_dir,
        answers,
        tuning_reports | publish_reports(output_dir, {"scores": scores}),
    )


def bigram_learning_curve(
    blocks: DataFrame,
    output_dir: str,
    vocab_size: int,
    prior: DataFrame | None = None,
    n_portions: int = token_bigram.PORTIONS,
    discount: float = token_bigram.DISCOUNT,
) -> LearningCurve:
    """Compute a token bigram model's validation loss on increasing fractions of the training blocks.

    A plateau means that more data of the same kind adds little. Training starts from the counts in
    ``prior``, or from a uniform model. The ``model`` fitted on all training blocks is written to ``output_dir``.
    """
    with cached(token_bigram.cumulative_counts(blocks, n_portions, prior)) as counts:
        full_counts = counts.filter(
            (F.col("n_portions") == n_portions) & (F.col("n") > 0)
        )
        model = write_table(
            full_counts.select("token", "next_token", "n"),
            storage.join_path(output_dir, "model"),
        )
        losses = token_bigram.held_out_losses(counts, vocab_size, discount).select(
            (100 * F.col("n_portions") / n_portions).alias("train_pct"),
            "n_transitions",
            "held_out_loss",
        )
        published = publish_reports(output_dir, {"learning_curve": losses})
    return LearningCurve(
        literal_table(
            blocks.sparkSession, published["learning_curve"], losses.schema.toDDL()
        ),
        model,
    )


def _score_styles(
    model: ExtractiveModel, examples: DataFrame, styles: Sequence[ReplyStyle]
) -> DataFrame:
    """Compute each style's mean ROUGE-L against the correct reference and against that of a random other chat."""
    n_groups = max(1, math.ceil(examples.count() / _CHATS_PER_PERMUTATION_GROUP))
    window = Window.partitionBy(
        F.pmod(F.xxhash64("example_id"), F.lit(n_groups))
    ).orderBy("example_id")
    references = F.array("reference_answer", F.lead("reference_answer").over(window))
    # Many styles produce the same reply to a chat, so score it once and reuse the score for each style.
    predictions = model.distinct_answers(
        examples.withColumn("_both", references), styles
    )
    comparisons = predictions.select(
        "style_nos",
        "prediction",
        F.posexplode("_both").alias("_swapped", "reference_answer"),
    )
    # Decimal sums are order-independent, which keeps style selection deterministic.
    rouge_l_decimal = F.col("rouge_l").cast("decimal(18,12)")
    scored = with_rouge_l(
        comparisons.filter("reference_answer IS NOT NULL")
    ).withColumn("_overlap", rouge_l_decimal)
    scores = (
        scored.withColumn("style_no", F.explode_outer("style_nos"))
        .groupBy("style_no")
        .agg(
            *[
                F.avg(F.when(F.col("_swapped") == swapped, F.col("_overlap")))
                .cast("double")
                .alias(name)
                for swapped, name in enumerate(["mean_rouge_l", "mismatched_rouge_l"])
            ]
        )
    )
    style_params = [F.lit(list(values))[F.col("style_no")] for values in zip(*styles)]
    return scores.withColumns(dict(zip(ReplyStyle._fields, style_params)))


def _trial_sort_key(trial: Row) -> tuple[bool, float]:
    return (
        trial.mean_rouge_l >= MIN_SPECIFICITY * (trial.mismatched_rouge_l or 0),
        trial.mean_rouge_l,
    )
