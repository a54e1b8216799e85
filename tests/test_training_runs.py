"""The trainable models and the reports on runs. The chats and logs here are made up for the tests."""

import math
import random
import re
from collections import Counter, defaultdict
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from tests import plain
from tests.awkward_tables import TRAINER_STATES
from tests.helpers import (
    assert_same_rows,
    create_df,
    physical_plan,
    render_messages,
    sql_rows,
    write_files,
)
from turnsmith import schemas
from turnsmith.functions import chat
from turnsmith.models.extractive import FALLBACK_REPLY, ExtractiveModel, ReplyStyle
from turnsmith.operators.training_log import parse_states
from turnsmith.plans.train_models import (
    STYLES,
    bigram_learning_curve,
    train_reply_model,
)
from turnsmith.plans.training_curves import (
    training_curve_report,
    training_divergence_report,
)
from turnsmith.queries import evaluation, sql, training
from turnsmith.sources.tables import load_table


def test_curves_from_checkpoint_folders(spark, awkward_dir, tmp_path):
    files = [
        (f"{run}/checkpoint-{step}/trainer_state.json", text)
        for run, step, text, _ in TRAINER_STATES
    ]
    runs_dir = write_files(
        tmp_path / "runs", [*files, ("1/checkpoint-900/weights.bin", b"\0")]
    )
    report = training_curve_report(spark, runs_dir, str(tmp_path / "out"))
    expected = sql_rows(awkward_dir, sql.load_statement("training_curve_report"))
    assert_same_rows(report.curves, [(str(run), *rest) for run, *rest in expected])
    assert_same_rows(
        report.runs.filter("run_id = '1'"), [("1", 900, 8, 5, 200, 1.2, 1.4)]
    )
    assert report.n_unreadable == 6


def test_divergence_report_detects_non_finite_metrics(spark, tmp_path):
    histories = {
        "a/checkpoint-1": '{"step": 1, "loss": 2.0}',
        "a/checkpoint-5": '{"step": 1, "eval_loss": 1.5, "loss": "NaN"}, {"step": 2, "grad_norm": Infinity},'
        '{"step": 3, "eval_loss": -Infinity}, {"step": 4, "eval_loss": 1.5}, {"step": 5, "eval_loss": NaN}',
        "b/checkpoint-1": '{"step": 1, "loss": 1, "learning_rate": NaN}',
        "b/checkpoint-2": '{"step": 1, "loss": NaN}, {"step',
        "c/checkpoint-1": '{"step": 9, "loss": -Infinity, "eval_loss": NaN}',
    }
    files = [
        (f"{folder}/trainer_state.json", f'{{"log_history": [{events}]}}')
        for folder, events in histories.items()
    ]
    runs_dir = write_files(tmp_path / "runs", files)
    assert_same_rows(
        training_divergence_report(spark, runs_dir, str(tmp_path / "out")),
        [
            ("a", 5, 5, 3, 2, 1, 1.5),
            ("b", 1, 1, 0, None, None, None),
            ("c", 1, 1, 1, 9, None, None),
        ],
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/_reports/unreadable_states"), [("b", 2)]
    )
    assert (
        training_curve_report(spark, runs_dir, str(tmp_path / "strict")).n_unreadable
        == 4
    )


def test_parse_states_handles_duplicate_key_and_large_step(spark):
    state = '{"log_history": [{"step": 9007199254740993, "epoch": 1, "epoch": 2, "loss": 0.5}]}'
    (parsed,) = parse_states(
        create_df(spark, [(1, 1, state, None)], schemas.TRAINER_STATES)
    ).collect()
    assert [(event.step, event.loss) for event in parsed.events] == [(2**53 + 1, 0.5)]


def test_predictions_beat_mismatched_baseline_on_held_out_chats(spark, data_root):
    answers = sorted(
        training.learn_reply_model(spark, str(data_root / "sf0.1")).collect()
    )
    matched_scores = [
        plain.rouge_l(row.reference_answer, row.prediction)[-1] for row in answers
    ]
    shifted_pairs = zip(answers, answers[1:] + answers[:1])
    mismatched_mean = fmean(
        plain.rouge_l(other.reference_answer, row.prediction)[-1]
        for row, other in shifted_pairs
    )
    assert [row.rouge_l for row in answers] == pytest.approx(matched_scores)
    assert fmean(matched_scores) >= max(0.07, 1.2 * mismatched_mean)


def test_every_prompt_gets_a_reply(spark, awkward_dir):
    answers = training.learn_reply_model(spark, awkward_dir).collect()
    prompts = sql_rows(awkward_dir, sql.load_statement("generation_prompts"))
    assert_same_rows(
        [row[:2] for row in answers],
        [(key, reference) for key, _, reference in prompts],
    )
    assert all(row.prediction == row.prediction.strip() != "" for row in answers)


def test_no_leakage_from_test_replies(spark, sample_dir, tmp_path):
    chats_df = load_table(spark, sample_dir, "chat_examples")
    text = F.col("full_text")
    modified_text = F.concat(
        chat.generation_prompt(chat.before_last_reply(text)),
        F.lit("quite another reply"),
    )
    modified_df = chats_df.withColumn(
        "full_text", F.when(F.col("split") == "test", modified_text).otherwise(text)
    )

    def train_and_predict(df, run_name):
        result = train_reply_model(df, str(tmp_path / run_name))
        assert [row.split for row in result.reports["scores"]] == ["test", "val"]
        style_selection = (
            result.reports["styles"],
            ExtractiveModel.load(spark, result.model_dir).style,
        )
        return style_selection, dict(
            result.answers.select("example_id", "prediction").collect()
        )

    first = train_and_predict(chats_df, "first")
    second = train_and_predict(modified_df.repartition(3), "second")
    assert first[0] == second[0]
    assert first[1].items() <= second[1].items()


@pytest.mark.parametrize(
    ("val_reply", "longest"), [("red green blue", 3), ("red or none", 1)]
)
def test_selects_style_on_val_split_and_includes_short_train_replies(
    spark, tmp_path, val_reply, longest
):
    chats = [
        (
            n,
            "train",
            render_messages("red green blue", "red green blue" if n % 4 else "red"),
        )
        for n in range(40)
    ]
    chats.append((40, "val", render_messages("red green blue", val_reply)))
    styles = [ReplyStyle(2), ReplyStyle(1), ReplyStyle(3)]
    result = train_reply_model(
        create_df(spark, chats, schemas.CHAT_EXAMPLES), str(tmp_path), styles
    )
    model = ExtractiveModel.load(spark, result.model_dir)
    assert (model.style.longest_reply, model.reply_words) == (longest, 2.5)


def test_styles_select_best_span_without_ranking_per_word_rows(spark):
    rng = random.Random(5)
    shares = {"a": 0.5, "b": 0.125, "c": 0.0, "d": 0.25}
    lifts = [-0.25, 0.125, 0.0, 0.5]
    lexicon = [(term, 0, share) for term, share in shares.items()]
    model = ExtractiveModel(
        create_df(spark, lexicon, "term string, rarity int, reply_share double"),
        spark.createDataFrame(
            [
                (0, n + 1, in_opening, lift)
                for n, lift in enumerate(lifts)
                for in_opening in (False, True)
            ],
            "rarity int, mentions int, in_opening boolean, lift double",
        ),
        reply_words=3.0,
    )

    def best_reply(messages, style):
        counts = Counter(word for message in messages for word in message)
        scores = {
            word: style.generic_weight * shares[word] + lifts[min(n, 4) - 1]
            for word, n in counts.items()
        }
        lengths = range(1, style.longest_reply + 1)
        spans = [
            message[start : start + n]
            for message in messages
            for start in range(len(message))
            for n in lengths
        ]
        best_span = max(
            spans,
            key=lambda span: (sum(map(scores.get, span)) / (len(span) + 3), len(span)),
            default=(),
        )
        return " ".join(best_span) or FALLBACK_REPLY

    chats = [
        [rng.choices("abcd", k=size) for size in rng.sample(range(1, 15), n % 4)]
        for n in range(60)
    ]
    contexts = [
        (n, render_messages(*map(" ".join, messages)))
        for n, messages in enumerate(chats)
    ]
    answers_df = model.answer_in_styles(
        create_df(spark, contexts, "example_id bigint, context string"), STYLES
    )
    assert_same_rows(
        answers_df.select("example_id", "style_no", "prediction"),
        [
            (n, i, best_reply(messages, style))
            for n, messages in enumerate(chats)
            for i, style in enumerate(STYLES)
        ],
    )
    assert not re.search("(Sort|Window|Exchange).*style_no", physical_plan(answers_df))


def test_reloaded_model_answers_plain_text_without_windowed_collect_list(
    spark, tmp_path
):
    lexicon = create_df(
        spark,
        [("disk", 0, 0.5), ("full", 0, 0.25)],
        "term string, rarity int, reply_share double",
    )
    lifts = spark.createDataFrame(
        [(0, 1, True, 0.125)],
        "rarity int, mentions int, in_opening boolean, lift double",
    )
    ExtractiveModel(lexicon, lifts, reply_words=3.0).save(str(tmp_path))
    questions = enumerate(
        ["why is my Disk full? " + "tell me " * 2_000, "hello", " ", None]
    )
    prompts_df = create_df(spark, questions, "example_id bigint, context string")
    answers_df = ExtractiveModel.load(spark, str(tmp_path)).answer(prompts_df)
    expected = enumerate(["Disk full?", "hello", FALLBACK_REPLY, FALLBACK_REPLY])
    assert_same_rows(answers_df.select("example_id", "prediction"), expected)
    assert not re.search("Window.*collect_list", physical_plan(answers_df))


@pytest.fixture
def disk_model(spark):
    lexicon = create_df(
        spark,
        [("disk", 0, 0.5), ("full", 0, 0.25)],
        "term string, rarity int, reply_share double",
    )
    lifts = spark.createDataFrame(
        [(0, 1, True, 0.125)],
        "rarity int, mentions int, in_opening boolean, lift double",
    )
    return ExtractiveModel(lexicon, lifts, reply_words=3.0)


def test_answers_each_chat_without_shuffle(spark, disk_model):
    cases = [
        (1, "so " * 400_000 + "«DISK»\u2003full… again", "«DISK» full…"),
        (2, "disk\u0301 or _disk or (disk)", "(disk)"),
        (2, "it is full", "full"),
        (None, "which disk", "disk"),
        (3, "\u00a0", FALLBACK_REPLY),
    ]
    prompts_df = create_df(
        spark, cases, "example_id bigint, context string, wanted string"
    ).coalesce(1)
    answers_df = disk_model.answer(prompts_df)
    assert_same_rows(
        answers_df.select("example_id", "wanted", "prediction"),
        [(n, reply, reply) for n, _, reply in cases],
    )
    assert not re.search("Exchange|Sort|Window|Join", physical_plan(answers_df))


def test_deduplicates_answers_across_styles(spark, disk_model):
    prompts_df = create_df(
        spark,
        [(1, "my disk full again"), (2, None)],
        "example_id bigint, context string",
    )
    answers_df = disk_model.distinct_answers(
        prompts_df, [ReplyStyle(2), ReplyStyle(1), ReplyStyle(8)]
    )
    assert_same_rows(
        answers_df.select("example_id", "prediction", "style_nos"),
        [(1, "disk full", [0, 2]), (1, "disk", [1]), (2, FALLBACK_REPLY, [0, 1, 2])],
    )


def test_multi_partition_fit_matches_reference_implementation(spark):
    rng = random.Random(7)
    terms = {
        "Disk,": "disk",
        "disk": "disk",
        "(É-1)": "é-1",
        "--": "",
        "ok": "ok",
        "no": "no",
    }
    chats = [
        [rng.choices(list(terms), k=size) for size in rng.sample(range(9), 1 + n % 4)]
        for n in range(90)
    ]
    rows = [
        (n, render_messages(*map(" ".join, rest)), " ".join(reply))
        for n, (reply, *rest) in enumerate(chats)
    ]
    examples_df = create_df(
        spark, rows, "example_id bigint, context string, reference_answer string"
    )
    model = ExtractiveModel.fit(examples_df.repartition(3))

    reply_counts, observations, residuals = Counter(), [], defaultdict(list)
    for reply, *messages in (
        [[terms[word] for word in text if terms[word]] for text in texts]
        for texts in chats
    ):
        reply_counts.update(set(reply))
        mentions = Counter(term for message in messages for term in message)
        observations += [
            (term, min(n, 4), term in messages[0], term in reply)
            for term, n in mentions.items()
        ]
    rarity = {
        term: int(math.log(len(chats) / n, 3))
        for term, n in Counter(obs[0] for obs in observations).items()
    }
    for term, n, in_opening, in_reply in observations:
        residuals[rarity[term], n, in_opening].append(
            in_reply - reply_counts[term] / len(chats)
        )
    assert_same_rows(
        model.lexicon,
        [(term, rarity[term], reply_counts[term] / len(chats)) for term in rarity],
    )
    assert_same_rows(
        model.lifts,
        [
            (*key, round(sum(values) / (len(values) + 20), 9))
            for key, values in residuals.items()
        ],
    )


def test_evaluates_reloaded_model_alongside_base_model(spark, awkward_dir):
    rows = evaluation.evaluate_learned_model(spark, awkward_dir).collect()

    def get_answers(model, kind):
        return [
            (row.item_id, row.prediction) for row in rows if row[:2] == (model, kind)
        ]

    def select_base(query, *columns):
        return query(spark, awkward_dir).filter("model_name = 'base'").select(*columns)

    trained_answers = training.learn_reply_model(spark, awkward_dir).collect()
    assert_same_rows(
        get_answers("learned", "test"),
        [(row.example_id, row.prediction) for row in trained_answers],
    )
    assert_same_rows(
        get_answers("base", "test"),
        select_base(evaluation.generate_replies, "example_id", "prediction"),
    )
    assert_same_rows(
        get_answers("base", "probe"),
        select_base(evaluation.probe_report, "probe_id", "prediction"),
    )
    assert sorted(
        key for key, reply in get_answers("learned", "probe") if reply.strip()
    ) == [1, 2, 3, 4]
    assert all((row.rouge_l is None) == (row.kind == "probe") for row in rows)
    base_metrics, trained_metrics = sorted(
        {(row.model_name, *row[-6:]) for row in rows}
    )
    assert_same_rows(
        [base_metrics],
        select_base(evaluation.evaluate_checkpoints, "*").drop("n_scored", "n_skipped"),
    )
    assert trained_metrics[1] == pytest.approx(
        fmean(row.rouge_l for row in trained_answers)
    )


def test_model_learns_to_extract_topic_term(spark, tmp_path):
    def render_ticket(n):
        return render_messages(
            f"hello{n} pkg{n} fails",
            f"since{n} when{n}",
            f"pkg{n} today{n}",
            f"just purge pkg{n}",
        )

    chats = [(n, "test" if n < 5 else "train", render_ticket(n)) for n in range(400)]
    answers_df = train_reply_model(
        create_df(spark, chats, schemas.CHAT_EXAMPLES), str(tmp_path)
    ).answers
    assert_same_rows(
        answers_df.select("example_id", "prediction"),
        [(n, f"pkg{n}") for n in range(5)],
    )


def test_learning_curve_matches_reference_implementation(spark, tmp_path):
    rng = random.Random(11)
    train, val = ([rng.choice([0, 0, 0, 1, 2, 3]) for _ in range(n)] for n in (203, 40))
    blocks = [
        (
            split,
            start // 16,
            tokens[start : start + 16],
            len(tokens[start : start + 16]),
            1,
        )
        for split, tokens in (("train", train), ("val", val))
        for start in range(0, len(tokens), 16)
    ]
    prior = create_df(spark, [(4, 4, 9), (0, 3, 5)], schemas.TOKEN_TRANSITIONS)
    curve = bigram_learning_curve(
        create_df(spark, blocks, schemas.TRAINING_BLOCKS),
        str(tmp_path),
        5,
        prior,
        4,
        0.5,
    )

    bigram_counts = Counter({(4, 4): 9, (0, 3): 5})
    expected = []

    def get_bigrams(tokens, predicate=lambda i: True):
        return [
            (tokens[i], tokens[i + 1])
            for i in range(len(tokens) - 1)
            if i % 16 < 15 and predicate(i)
        ]

    def probability(token, next_token):
        backoff_prob = (
            sum(second == next_token for _, second in bigram_counts) + 1
        ) / (len(bigram_counts) + 5)
        counts = [n for (first, _), n in bigram_counts.items() if first == token]
        discounted_count = max(bigram_counts[token, next_token] - 0.5, 0)
        return (
            (discounted_count + 0.5 * len(counts) * backoff_prob) / sum(counts)
            if counts
            else backoff_prob
        )

    for portion in range(5):
        bigram_counts.update(
            get_bigrams(train, lambda i: i * 4 // len(train) + 1 == portion)
        )
        expected.append(
            (
                25.0 * portion,
                bigram_counts.total(),
                fmean(-math.log(probability(*pair)) for pair in get_bigrams(val)),
            )
        )
    assert_same_rows(curve.losses, expected)
    assert_same_rows(curve.model, [(*pair, n) for pair, n in bigram_counts.items()])


def test_more_data_lowers_the_held_out_loss_of_the_stored_model(spark, sample_dir):
    curve = training.bigram_learning_curve(spark, sample_dir).collect()
    assert [row.train_pct for row in curve] == list(range(0, 101, 10))
    assert (
        curve[-1].held_out_loss
        < curve[1].held_out_loss
        < curve[0].held_out_loss
        < math.log(2048)
    )
