"""Queries that build evaluation examples, run model inference and score the answers."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnsmith.functions import chat
from turnsmith.functions.text import word_count
from turnsmith.models.next_word import next_word_models
from turnsmith.operators import answers, examples, metrics
from turnsmith.operators.answers import ANSWER_KEY
from turnsmith.operators.inference import (
    SAMPLING_TEMPERATURE,
    Decoding,
    ReplyModel,
    answer_probes,
)
from turnsmith.plans import evaluation, train_models
from turnsmith.schemas import TEST
from turnsmith.scratch import create_scratch_dir
from turnsmith.sources.tables import load_table


def split_last_reply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each chat into the model's input context and the last reply, used as the reference answer."""
    return examples.split_last_reply(load_table(spark, data_dir, "chat_examples")).drop(
        "full_text"
    )


def display_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each chat's context as a single line without special tokens or role names."""
    eval_examples = examples.split_last_reply(
        load_table(spark, data_dir, "chat_examples", spread=True)
    )
    return eval_examples.select(
        "example_id", chat.display_text(F.col("context")).alias("display")
    )


def generation_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prompt and reference answer for each usable test chat."""
    usable_examples = examples.usable_examples(_load_test_chats(spark, data_dir))
    return usable_examples.select("example_id", "prompt", "reference_answer")


def filter_good_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test chats whose last reply meets the minimum length and is not a question or link."""
    good_references = examples.split_last_reply(
        _load_test_chats(spark, data_dir)
    ).filter(examples.is_good_reference())
    n_words = word_count(F.col("reference_answer")).alias("n_words")
    return good_references.select(
        "example_id", "full_text", "reference_answer", n_words
    )


def first_valid_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 usable test chats and the number of chats skipped to reach them."""
    first_examples = examples.first_valid_examples(_load_test_chats(spark, data_dir))
    return first_examples.select("pos", "example_id", "reference_answer", "n_skipped")


def generate_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate each model's reply to each test prompt with greedy decoding and store it for scoring."""
    return _replies(spark, data_dir, Decoding())


def generate_replies_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate each model's reply to each test prompt with reproducible low-temperature sampling."""
    return _replies(spark, data_dir, Decoding(temperature=SAMPLING_TEMPERATURE))


def probe_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's answer to each regression probe, with the expected answer."""
    return answer_probes(
        load_table(spark, data_dir, "probe_questions"), _load_models(spark, data_dir)
    )


def evaluate_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the evaluation job and return each model's ROUGE-L, relevance and label agreement."""
    chats = _load_test_chats(spark, data_dir, spread=True)
    models = _load_models(spark, data_dir)
    return evaluation.evaluate_checkpoints(
        chats, models, create_scratch_dir(spark, "evaluation")
    ).summary


def evaluate_stored_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate externally generated answers and return each model's coverage, ROUGE-L and relevance."""
    chats = _load_test_chats(spark, data_dir, spread=True)
    stored_answers = load_table(spark, data_dir, "model_answers")
    return evaluation.evaluate_stored_answers(
        chats, stored_answers, create_scratch_dir(spark, "evaluation")
    ).summary


def evaluate_learned_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and reload a reply model, then return test and probe answers with metrics for it and the baseline."""
    chats = load_table(spark, data_dir, "chat_examples", spread=True)
    model_dir = train_models.train_reply_model(
        chats, create_scratch_dir(spark, "replies")
    ).model_dir
    baseline = {
        name: loader
        for name, loader in _load_models(spark, data_dir).items()
        if name == metrics.BASELINE_MODEL
    }
    test_chats = chats.filter(F.col("split") == TEST)
    probes = load_table(spark, data_dir, "probe_questions")
    test_results, probe_results = evaluation.evaluate_saved_model(
        model_dir, test_chats, probes, baseline, create_scratch_dir(spark, "tests")
    )
    test_answers = test_results.answers.selectExpr(
        "model_name",
        "'test' AS kind",
        "example_id AS item_id",
        "reference_answer AS expected",
        "prediction",
        *metrics.SCORE_COLUMNS,
    )
    probe_answers = probe_results.selectExpr(
        "model_name", "'probe' AS kind", "probe_id AS item_id", "expected", "prediction"
    )
    # Safe to broadcast: the summary has one row per model and at most two models.
    summary = F.broadcast(
        test_results.summary.select("model_name", *evaluation.SUMMARY_METRICS)
    )
    return test_answers.unionByName(probe_answers, allowMissingColumns=True).join(
        summary, "model_name"
    )


def select_checkpoint_by_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the checkpoints by their scores on the examples that all models answered."""
    chats = _load_test_chats(spark, data_dir, spread=True)
    stored_answers = load_table(spark, data_dir, "model_answers")
    return evaluation.select_checkpoint(chats, stored_answers)


def attach_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each usable reference answer to each model's latest prediction for that example."""
    return _load_answered_examples(spark, data_dir).select(
        *ANSWER_KEY, "answer_id", "reference_answer", "prediction"
    )


def rouge_l_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each answer's ROUGE-L F1 with stemming, and the underlying token counts."""
    return _load_scored_answers(spark, data_dir).select(
        *ANSWER_KEY, "reference_tokens", "prediction_tokens", "lcs_length", "rouge_l"
    )


def keyword_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each prediction and reference answer by whether it contains a technical keyword."""
    labelled_answers = answers.with_relevance_labels(
        _load_answered_examples(spark, data_dir)
    )
    return labelled_answers.select(*ANSWER_KEY, "prediction_label", "reference_label")


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, accuracy, precision, recall and F1 for relevance."""
    return metrics.summarise(_load_scored_answers(spark, data_dir)).select(
        "model_name", "tp", "fp", "fn", "tn", "accuracy", "precision", "recall", "f1"
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's metrics per relevance class, with accuracy and averages."""
    return metrics.classification_report(_load_scored_answers(spark, data_dir))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model with the baseline on the examples that both answered."""
    return metrics.compare_models(_load_scored_answers(spark, data_dir))


def example_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's first three examples, truncated for display."""
    return metrics.example_previews(_load_answered_examples(spark, data_dir))


def evaluation_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's running mean ROUGE-L every ten examples, to check convergence."""
    return metrics.evaluation_progress(_load_scored_answers(spark, data_dir))


def evaluate_good_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's metrics separately for good and poor reference answers."""
    flagged_answers = _load_scored_answers(spark, data_dir).withColumn(
        "good_reference", examples.is_good_reference()
    )
    group_cols = ("model_name", "good_reference")
    return metrics.summarise(flagged_answers, group_cols).select(
        *group_cols, "n_scored", "mean_rouge_l", "relevance_pct", "accuracy"
    )


def _load_test_chats(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    return load_table(spark, data_dir, "chat_examples", spread).filter(
        F.col("split") == TEST
    )


def _load_models(
    spark: SparkSession, data_dir: str
) -> dict[str, Callable[[], ReplyModel]]:
    return next_word_models(load_table(spark, data_dir, "reply_models"))


def _replies(spark: SparkSession, data_dir: str, decoding: Decoding) -> DataFrame:
    chats = _load_test_chats(spark, data_dir, spread=True)
    models = _load_models(spark, data_dir)
    stored_answers = evaluation.store_replies(
        chats, models, create_scratch_dir(spark, "answers"), decoding
    )
    n_words = word_count(F.col("prediction")).alias("n_words")
    return stored_answers.select("example_id", "model_name", "prediction", n_words)


def _load_answered_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    usable_examples = examples.usable_examples(
        _load_test_chats(spark, data_dir, spread=True)
    )
    return answers.attach_predictions(
        usable_examples, load_table(spark, data_dir, "model_answers")
    )


def _load_scored_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return answers.score_answers(_load_answered_examples(spark, data_dir))
