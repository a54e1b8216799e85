"""Join model answers to their examples and score them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnsmith.functions.overlap import f_measure, overlap_counts
from turnsmith.functions.text import contains_any
from turnsmith.functions.wordlists import RELEVANCE_KEYWORDS
from turnsmith.operators.ordered import first_n_per_group

ANSWER_KEY = ("model_name", "example_id")

ATTEMPT_ORDER = ("answered_at", "answer_id")
"""Sort columns for deduplicating a model's attempts at an example. The attempt that sorts last is kept."""


def latest_answers(answers: DataFrame) -> DataFrame:
    """Return the latest answer per model and example, replacing null predictions with empty strings."""
    latest = first_n_per_group(
        answers, ANSWER_KEY, list(map(F.desc, ATTEMPT_ORDER)), 1, "_age"
    )
    return latest.drop("_age").fillna("", subset=["prediction"])


def attach_predictions(examples: DataFrame, answers: DataFrame) -> DataFrame:
    """Inner join examples to each model's latest answer. Answers without a matching example are dropped.

    Answers are deduplicated before the join, so each example matches at most one row per model.
    """
    return latest_answers(answers).join(examples, "example_id")


def with_rouge_l(predictions: DataFrame, stem: bool = True) -> DataFrame:
    """Add the ROUGE-L F1 of ``prediction`` against ``reference_answer``, plus the token counts and LCS length."""
    overlap = overlap_counts(F.col("reference_answer"), F.col("prediction"), stem)
    with_counts = predictions.withColumn("_counts", overlap).withColumns(
        {
            "reference_tokens": F.col("_counts.left_size"),
            "prediction_tokens": F.col("_counts.right_size"),
            "lcs_length": F.col("_counts.common"),
        }
    )
    score = f_measure(
        F.col("lcs_length"), F.col("reference_tokens"), F.col("prediction_tokens")
    )
    return with_counts.withColumn("rouge_l", score).drop("_counts")


def with_relevance_labels(
    predictions: DataFrame, keywords: Sequence[str] = RELEVANCE_KEYWORDS
) -> DataFrame:
    """Add ``prediction_label`` and ``reference_label``: 1 if the text contains a keyword, otherwise 0."""

    def relevance_label(column_name: str) -> Column:
        return contains_any(F.col(column_name), keywords).cast("int")

    return predictions.withColumns(
        {
            "prediction_label": relevance_label("prediction"),
            "reference_label": relevance_label("reference_answer"),
        }
    )


def score_answers(
    predictions: DataFrame, keywords: Sequence[str] = RELEVANCE_KEYWORDS
) -> DataFrame:
    """Add ROUGE-L scores and relevance labels. Spark's column pruning skips any that are unused."""
    return with_rouge_l(with_relevance_labels(predictions, keywords))
