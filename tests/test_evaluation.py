"""Generating and scoring answers. The prompts and models here are made up for the tests."""

import math
from collections import Counter, defaultdict, namedtuple
from statistics import fmean

import pytest
from pyspark.errors import PythonException

from tests import plain
from tests.helpers import (
    assert_binomial,
    assert_same_rows,
    create_df,
    sql_rows,
    read_table_rows,
)
from turnsmith import schemas
from turnsmith.functions.chat import EOT
from turnsmith.functions.wordlists import RELEVANCE_KEYWORDS
from turnsmith.models.next_word import next_word_models
from turnsmith.operators import examples, metrics
from turnsmith.operators.inference import Decoding, generate_replies
from turnsmith.plans import evaluation as jobs
from turnsmith.queries import evaluation, sql
from turnsmith.sources.tables import load_table

SCORES = "model_name string, example_id bigint, rouge_l double, prediction_label int, reference_label int"

Score = namedtuple("Score", "rouge_l predicted truth")


def reference_score(reference: str, prediction: str) -> Score:
    labels = (
        any(word in text.lower() for word in RELEVANCE_KEYWORDS)
        for text in (prediction, reference)
    )
    return Score(plain.rouge_l(reference, prediction)[-1], *labels)


def reference_metrics(scores) -> list[float | None]:
    """Return mean ROUGE-L, relevance percentage, accuracy, precision, recall and F1."""
    if not (scores := list(scores)):
        return [None] * 6
    true_positives = sum(s.predicted and s.truth for s in scores)
    n_predicted = sum(s.predicted for s in scores)
    n_true = sum(s.truth for s in scores)
    return [
        fmean(s.rouge_l for s in scores),
        100 * n_predicted / len(scores),
        fmean(s.predicted == s.truth for s in scores),
        *(
            true_positives / n if n else 0.0
            for n in (n_predicted, n_true, (n_predicted + n_true) / 2)
        ),
    ]


@pytest.fixture(scope="module")
def attached(data_dir):
    return sql_rows(data_dir, sql.load_statement("attach_predictions"))


@pytest.fixture(scope="module")
def scores(attached) -> dict[str, dict[int, Score]]:
    by_model = defaultdict(dict)
    for model, example_id, _, reference, prediction in sorted(attached):
        by_model[model][example_id] = reference_score(reference, prediction)
    return dict(by_model)


@pytest.fixture(scope="module")
def coverage(data_dir) -> tuple[dict[int, str], int]:
    """Return usable reference answers by example ID and the number of skipped test chats."""
    references = {
        key: answer
        for key, _, answer in sql_rows(
            data_dir, sql.load_statement("generation_prompts")
        )
    }
    return references, sum(
        row[1] == "test" for row in read_table_rows(data_dir, "chat_examples")
    ) - len(references)


@pytest.fixture
def held_out(spark, awkward_dir):
    return load_table(spark, awkward_dir, "chat_examples").filter("split = 'test'")


def test_rouge_l_scores_query(spark, data_dir, attached):
    expected = [
        (model, key, *plain.rouge_l(reference, prediction))
        for model, key, _, reference, prediction in attached
    ]
    assert_same_rows(evaluation.rouge_l_scores(spark, data_dir), expected)


def test_stored_answers_query(spark, data_dir, scores, coverage):
    references, n_skipped = coverage
    ids_by_model = defaultdict(set)
    for _, example_id, model, *_ in read_table_rows(data_dir, "model_answers"):
        ids_by_model[model].add(example_id)
    expected = [
        (
            model,
            len(ids & set(references)),
            len(set(references) - ids),
            n_skipped,
            len(ids - set(references)),
            *reference_metrics(scores.get(model, {}).values())[:2],
        )
        for model, ids in ids_by_model.items()
    ]
    assert_same_rows(evaluation.evaluate_stored_answers(spark, data_dir), expected)


def test_checkpoints_query(spark, data_dir, coverage):
    references, n_skipped = coverage
    by_model = defaultdict(list)
    for example_id, model, prediction, _ in sql_rows(
        data_dir, sql.load_statement("generate_replies")
    ):
        by_model[model].append(reference_score(references[example_id], prediction))
    expected = [
        (model, len(group), n_skipped, *reference_metrics(group))
        for model, group in by_model.items()
    ]
    assert_same_rows(evaluation.evaluate_checkpoints(spark, data_dir), expected)


def test_compare_models_query(spark, data_dir, scores):
    def compute_summary_metrics(model_scores, shared_ids):
        mean_rouge_l, relevance, accuracy, _, _, f1 = reference_metrics(
            model_scores[key] for key in shared_ids
        )
        return mean_rouge_l, relevance, accuracy, f1

    expected = [
        (
            model,
            len(ids),
            *compute_summary_metrics(model_scores, ids),
            *compute_summary_metrics(scores["base"], ids),
        )
        for model, model_scores in scores.items()
        if (ids := model_scores.keys() & scores["base"].keys())
    ]
    assert_same_rows(evaluation.compare_models(spark, data_dir), expected)


def test_progress_query(spark, data_dir, scores):
    expected = [
        (
            model,
            n,
            list(model_scores)[n - 1],
            fmean(s.rouge_l for s in list(model_scores.values())[:n]),
        )
        for model, model_scores in scores.items()
        for n in range(10, len(model_scores) + 1, 10)
    ]
    assert_same_rows(evaluation.evaluation_progress(spark, data_dir), expected)


def test_good_references_query(spark, data_dir, scores):
    good_reference_ids = {
        row[0]
        for row in sql_rows(data_dir, sql.load_statement("filter_good_references"))
    }
    groups = defaultdict(list)
    for model, model_scores in scores.items():
        for example_id, score in model_scores.items():
            groups[model, example_id in good_reference_ids].append(score)
    expected = [
        (*key, len(group), *reference_metrics(group)[:3])
        for key, group in groups.items()
    ]
    assert_same_rows(evaluation.evaluate_good_references(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("n", "ids", "n_skipped"), [(2, [1, 3], 2), (3, [1, 3], 3), (1, [1], 1)]
)
def test_skipped_chats_are_counted_until_limit_is_reached(spark, n, ids, n_skipped):
    texts = ["word " * n_words for n_words in (1, 4, 2, 5, 1)]
    result = examples.first_valid_examples(
        create_df(spark, enumerate(texts), "example_id bigint, full_text string"), n
    )
    expected = [(pos, key, n_skipped) for pos, key in enumerate(ids, start=1)]
    assert_same_rows(result.select("pos", "example_id", "n_skipped"), expected)


def test_sampled_replies_follow_model_transitions(spark, data_dir):
    successors = defaultdict(set)
    for model, word, next_word, _ in read_table_rows(data_dir, "reply_models"):
        successors[model, word].add(next_word)
    sampled_replies = evaluation.generate_replies_sampled(spark, data_dir).collect()
    greedy_replies = sql_rows(data_dir, sql.load_statement("generate_replies"))
    assert_same_rows(
        [reply[:2] for reply in sampled_replies],
        [reply[:2] for reply in greedy_replies],
    )
    for _, model, prediction, n_words in sampled_replies:
        words = prediction.split()
        assert n_words == len(words) <= 150
        assert all(
            next_word in successors[model, word]
            for word, next_word in zip(words, words[1:])
        )
        if 0 < n_words < 150:
            assert EOT in (successors[model, words[-1]] or {EOT})


def test_sampling_matches_softmax_probabilities_and_is_reproducible(spark):
    logits = [
        ("m", "go", "a", 500.0),
        ("m", "go", "b", 499.9),
        ("m", "go", EOT, 499.8),
        ("m", "", "lost", 0.0),
    ]
    logits_df = create_df(spark, logits, schemas.REPLY_MODELS)
    prompts_df = spark.range(3_000).selectExpr("id AS example_id", "'go on' AS prompt")

    def sample_replies(df, seed=42, **model_options):
        replies_df = generate_replies(
            df,
            next_word_models(logits_df, **model_options),
            Decoding(temperature=0.1, seed=seed),
        )
        return dict(replies_df.select("example_id", "prediction").collect())

    samples = sample_replies(prompts_df)
    weights = {"a": 1, "b": math.exp(-1), "": math.exp(-2)}
    for reply, weight in weights.items():
        assert_binomial(
            Counter(samples.values())[reply], 3_000, weight / sum(weights.values())
        )
    assert (
        sample_replies(
            prompts_df.filter("example_id % 7 = 0").repartition(3), max_broadcast=1
        ).items()
        <= samples.items()
    )
    assert sample_replies(prompts_df, seed=1) != samples


def test_evaluates_custom_models(held_out, tmp_path):
    def make_stub_loader(reply):
        return lambda: lambda prompts, seeds, decoding: [reply] * len(prompts)

    models = {
        "base": make_stub_loader(None),
        "tuned": make_stub_loader(" reload the drivers\n"),
    }
    result = jobs.evaluate_checkpoints(
        held_out, models, str(tmp_path), Decoding(prompts_per_call=4)
    )
    best_df = result.answers.filter("rouge_l = 1").select(
        "model_name", "example_id", "prediction", "prediction_label"
    )
    assert_same_rows(best_df, [("tuned", 6, "reload the drivers", 1)])
    assert [
        (row.model_name, row.relevance_pct) for row in result.summary.collect()
    ] == [("base", 0), ("tuned", 100)]
    assert (
        len(result.reports["classification_report"]),
        len(result.reports["example_previews"]),
    ) == (10, 6)


def test_scoring_stored_replies_matches_direct_evaluation(
    spark, awkward_dir, held_out, tmp_path
):
    models = next_word_models(load_table(spark, awkward_dir, "reply_models"))
    stored_df = jobs.store_replies(held_out, models, str(tmp_path / "answers"))
    summary_df = jobs.evaluate_stored_answers(
        held_out, stored_df, str(tmp_path / "report")
    ).summary
    columns = ["model_name", "n_scored", "n_skipped", "mean_rouge_l", "relevance_pct"]
    assert_same_rows(
        summary_df.select(columns),
        evaluation.evaluate_checkpoints(spark, awkward_dir).select(columns),
    )


def test_metrics_are_null_without_usable_examples(held_out, tmp_path):
    unusable_df = held_out.filter("example_id IN (-5, 5)")
    summary_df = jobs.evaluate_checkpoints(
        unusable_df, {"base": lambda: None}, str(tmp_path)
    ).summary
    assert_same_rows(summary_df, [("base", 0, 2, *[None] * 6)])


def test_reply_count_mismatch_raises(held_out):
    faulty_models = {"m": lambda: lambda prompts, seeds, decoding: prompts[1:]}
    with pytest.raises(PythonException, match="replies to"):
        generate_replies(examples.usable_examples(held_out), faulty_models).collect()


def test_checkpoints_are_ranked_on_shared_examples(spark):
    score_rows = [
        ("base", 1, 0.9, 1, 1),
        ("base", 2, 0.9, 1, 0),
        ("a", 1, 0.2, 0, 1),
        ("a", 2, 0.4, 0, 0),
        ("a", 3, 1.0, 1, 1),
        ("b", 1, 0.3, 1, 1),
        ("b", 2, 0.3, 0, 0),
        ("b", 3, 0.0, 0, 1),
        ("B", 1, 0.1, 0, 1),
        ("B", 2, 0.5, 0, 0),
    ]
    assert_same_rows(
        metrics.rank_checkpoints(create_df(spark, score_rows, SCORES)),
        [
            ("base", 2, 2, 0.9, 100.0, 0.5, 2 / 3, None, False),
            ("b", 3, 2, 0.3, 50.0, 1.0, 1.0, 1, True),
            ("B", 2, 2, 0.3, 0.0, 0.5, 0.0, 2, False),
            ("a", 3, 2, 0.3, 0.0, 0.5, 0.0, 3, False),
        ],
    )


def test_checkpoints_without_shared_examples_are_unranked(spark):
    ranked_df = metrics.rank_checkpoints(
        create_df(spark, [("a", 1, 0.5, 1, 1), ("b", 2, 0.5, 1, 1)], SCORES)
    )
    assert_same_rows(
        ranked_df, [(name, 1, 0, None, None, None, None, None, False) for name in "ab"]
    )


def test_chats_are_scanned_once_for_multiple_models(spark, sample_dir, tmp_path):
    chats_df = load_table(spark, sample_dir, "chat_examples")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    models = dict.fromkeys(
        "abc", lambda: lambda prompts, seeds, decoding: ["reboot"] * len(prompts)
    )
    jobs.evaluate_checkpoints(
        chats_df.mapInArrow(count_rows, chats_df.schema), models, str(tmp_path)
    )
    assert rows_read.value == chats_df.count()
