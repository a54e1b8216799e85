"""Tests that streaming jobs match their batch results despite out-of-order input and a crash."""

import random
from contextlib import contextmanager
from functools import partial
from types import SimpleNamespace

import pytest
from pyarrow import parquet
from pyspark.errors import StreamingQueryException

from tests import plain
from tests.awkward_tables import LOG_FILES, NOON, TRAINER_STATES, timestamp_at
from tests.helpers import (
    arrow_table,
    assert_same_rows,
    create_df,
    render_messages,
    sql_rows,
    read_table_rows,
    write_files,
)
from turnsmith import schemas
from turnsmith.operators import answers, examples, metrics, training_log
from turnsmith.queries import sql
from turnsmith.sources.tables import load_table
from turnsmith.sources.upserts import KeyedTable
from turnsmith.streaming.chats import ChatAssembler, ChatFilter
from turnsmith.streaming.corpus import CorpusProfile, LogIngestion, LogTreeIngestion
from turnsmith.streaming.models import (
    AnswerEvaluator,
    CheckpointTracker,
    RunFolderTracker,
)
from turnsmith.streaming.pairs import PERIOD_SECONDS, PairBuilder, PairDeduplicator


def write_to_inbox(inbox, table_name, rows):
    inbox.mkdir(exist_ok=True)
    file_name = f"{len(list(inbox.iterdir()))}.parquet"
    parquet.write_table(
        arrow_table(rows, schemas.TABLES[table_name]), inbox / file_name
    )


@contextmanager
def unreadable(paths):
    """Corrupt Parquet files within the context so that any attempt to read them fails."""
    contents = {path: path.read_bytes() for path in paths}
    assert contents
    for path in contents:
        path.write_bytes(b"damage made up for the test")
    yield
    for path, content in contents.items():
        path.write_bytes(content)


@pytest.fixture
def replay(spark, data_dir, tmp_path):
    """Return a runner that feeds a job a shuffled table in three batches, crashing once after storing the second."""

    def run_job(job_cls, table_name, *job_args):
        class CrashingJob(job_cls):
            def store(self, batch, batch_id):
                super().store(batch, batch_id)
                raise InterruptedError("a crash made up for the test")

        rows = read_table_rows(data_dir, table_name)
        inbox = tmp_path / "inbox"
        random.Random(1).shuffle(rows)
        job, crashing_job = (
            cls(spark, str(tmp_path / "job"), *job_args)
            for cls in (job_cls, CrashingJob)
        )
        write_to_inbox(inbox, table_name, rows[0::3])
        job.catch_up(job.watch(str(inbox)))
        write_to_inbox(inbox, table_name, rows[1::3])
        with pytest.raises(StreamingQueryException, match="made up"):
            crashing_job.catch_up(crashing_job.watch(str(inbox)))
        write_to_inbox(inbox, table_name, rows[2::3])
        job.catch_up(job.watch(str(inbox)))
        return job

    return run_job


def test_ingestion(replay, data_dir):
    job = replay(LogIngestion, "log_files")
    files = read_table_rows(data_dir, "log_files")
    assert_same_rows(job.read(), plain.utterances(files))
    assert_same_rows(
        job.unreadable_files(),
        [(path,) for path, content, _ in files if content is None],
    )


def test_tree_ingestion_processes_each_file_exactly_once(spark, data_dir, tmp_path):
    class CrashingJob(LogTreeIngestion):
        def store(self, batch, batch_id):
            super().store(batch, batch_id)
            raise InterruptedError("a crash made up for the test")

    files = read_table_rows(data_dir, "log_files") + [(".dot/_b", b"late line")]
    inbox = tmp_path / "new logs é"
    job, crashing_job = (
        cls(spark, str(tmp_path / "job")) for cls in (LogTreeIngestion, CrashingJob)
    )
    job.follow(
        write_files(inbox, [*files[0::3], ("_temporary/0/unfinished", "not yet")]),
        files_per_batch=60,
    )
    with pytest.raises(StreamingQueryException, match="made up"):
        crashing_job.follow(write_files(inbox, files[1::3]))
    for new_files in (files[2::3], []):
        job.follow(write_files(inbox, new_files))
    assert_same_rows(job.read(), plain.utterances(files))
    assert_same_rows(
        job.unreadable_files(),
        [(path,) for path, content, *_ in files if content is None],
    )


def test_tree_ingestion_polls_for_new_files(spark, tmp_path, monkeypatch):
    job = LogTreeIngestion(spark, str(tmp_path / "job"))
    inbox = tmp_path / "logs"
    sleep_calls = []

    def fake_sleep(seconds):
        if sleep_calls:
            raise InterruptedError
        sleep_calls.append(seconds)
        write_files(inbox, LOG_FILES[:1])

    monkeypatch.setattr(
        "turnsmith.streaming.job.time", SimpleNamespace(sleep=fake_sleep)
    )
    inbox.mkdir()
    with pytest.raises(InterruptedError):
        job.follow(str(inbox), every="2 minutes")
    assert sleep_calls == [120]
    assert_same_rows(job.read(), plain.utterances(LOG_FILES[:1]))


def test_daily_profile(replay, data_dir):
    expected = sql_rows(data_dir, sql.load_statement("daily_message_counts"))
    assert_same_rows(replay(CorpusProfile, "utterances").read(), expected)


def test_pair_building(replay, data_dir):
    pairs_df = replay(PairBuilder, "utterances").read().drop("response_ts_epoch")
    expected = sql_rows(data_dir, sql.load_statement("usable_pairs"))
    assert_same_rows(pairs_df, [(*row[:4], row[-1]) for row in expected])


def test_late_message_splits_pair_spanning_two_periods(spark, tmp_path):
    job = PairBuilder(spark, str(tmp_path / "job"))
    inbox = tmp_path / "inbox"

    def ingest_and_get_pairs(*messages):
        # Synthetic messages, with time offsets relative to the end of a period.
        rows = [
            ("d", 900 + offset, timestamp_at(PERIOD_SECONDS + offset), "ann", "", text)
            for offset, text in messages
        ]
        write_to_inbox(inbox, "utterances", rows)
        return job.catch_up(job.watch(str(inbox))).select(
            "context", "response", "time_gap_seconds"
        )

    assert_same_rows(
        ingest_and_get_pairs((-500, "first"), (100, "last")), [("first", "last", 600)]
    )
    assert_same_rows(
        ingest_and_get_pairs((0, "-!- only a notice")), [("first", "last", 600)]
    )
    assert_same_rows(
        ingest_and_get_pairs((5 * PERIOD_SECONDS, "next day")), [("first", "last", 600)]
    )
    assert_same_rows(
        ingest_and_get_pairs((-499, "late")),
        [("first", "late", 1), ("late", "last", 599)],
    )


def test_very_late_message_skips_unaffected_partitions(spark, tmp_path):
    job = PairBuilder(spark, str(tmp_path / "job"))
    inbox = tmp_path / "inbox"

    def make_message(day, second, text):
        return (
            f"day {day}",
            second,
            timestamp_at(86_400 * day + second),
            "ann",
            "",
            text,
        )

    # The messages are synthetic.
    write_to_inbox(
        inbox, "utterances", [make_message(day, 0, "a question") for day in range(900)]
    )
    job.follow(str(inbox))
    write_to_inbox(
        inbox, "utterances", [make_message(day, 9, "an answer") for day in (0, 899)]
    )
    _, *unaffected_files, _ = sorted(
        (tmp_path / "job/messages").glob("era=*/*/*.parquet")
    )
    assert (
        sum(parquet.read_metadata(path).num_rows for path in unaffected_files)
        > 0.9 * 900
    )
    with unreadable(unaffected_files):
        job.follow(str(inbox))
    assert_same_rows(
        job.read().select("dialogue_id", "time_gap_seconds"),
        [("day 0", 9), ("day 899", 9)],
    )


def test_deduplication_keeps_row_from_earliest_batch(replay, tmp_path):
    deduplicated = replay(PairDeduplicator, "pair_splits").read().collect()
    earliest_by_key = {}
    for batch_id in range(3):
        for row in read_table_rows(tmp_path / "inbox", str(batch_id)):
            first_batch_id, candidates = earliest_by_key.setdefault(
                row[3:5], (batch_id, set())
            )
            if first_batch_id == batch_id:
                candidates.add(row)
    assert_same_rows([row[3:5] for row in deduplicated], earliest_by_key)
    assert all(tuple(row) in earliest_by_key[row[3:5]][1] for row in deduplicated)


def test_assembly(replay, data_dir):
    expected = sql_rows(data_dir, sql.load_statement("current_chats"))
    assert_same_rows(replay(ChatAssembler, "pair_splits").read(), expected)


def test_late_pair_does_not_scan_stored_chats(spark, tmp_path):
    job = ChatAssembler(spark, str(tmp_path / "job"))
    inbox = tmp_path / "inbox"
    # The pairs are synthetic.
    *history, late_pair = [
        (f"d{n % 100}", n, "val", "why?", f"because {n}", 1, n) for n in range(201)
    ]
    write_to_inbox(inbox, "pair_splits", history)
    job.follow(str(inbox))
    write_to_inbox(inbox, "pair_splits", [late_pair])
    with unreadable((tmp_path / "job/chats").rglob("*.parquet")):
        job.follow(str(inbox))
    assert_same_rows(job.read().groupBy("num_turns").count(), [(2, 99), (3, 1)])


def test_pair_split_is_inferred_from_directory(spark, awkward_dir, tmp_path):
    pairs_df = (
        load_table(spark, awkward_dir, "pair_splits")
        .filter("dialogue_id = 'twice'")
        .drop("split")
    )
    job = ChatAssembler(spark, str(tmp_path / "job"))
    inbox = tmp_path / "inbox"
    pairs_df.write.parquet(str(inbox / "val/added"))
    assert_same_rows(
        job.catch_up(job.watch(str(inbox))).select("split", "dialogue_id"),
        [("val", "twice")],
    )
    pairs_df.write.parquet(str(inbox / "elsewhere"))
    with pytest.raises(StreamingQueryException, match="has no split"):
        job.catch_up(job.watch(str(inbox)))


def test_filtering(replay, data_dir):
    job = replay(ChatFilter, "chat_examples")
    assert_same_rows(
        job.read(), sql_rows(data_dir, sql.load_statement("training_texts"))
    )
    scores_df = job.scores().drop("split", "estimated_tokens")
    assert_same_rows(scores_df, sql_rows(data_dir, sql.load_statement("score_chats")))


def test_evaluation(spark, replay, data_dir):
    chats_df = load_table(spark, data_dir, "chat_examples").filter("split = 'test'")
    job = replay(AnswerEvaluator, "model_answers", chats_df)
    answers_df = load_table(spark, data_dir, "model_answers")
    scored_df = answers.score_answers(
        answers.attach_predictions(examples.usable_examples(chats_df), answers_df)
    )
    assert sorted(job.read().collect()) == sorted(
        metrics.summarise(scored_df).collect()
    )
    assert_same_rows(job.answers.read(), scored_df.select(job.answers.read().columns))


def test_retry_does_not_scan_stored_answers(spark, tmp_path):
    # The chats and answers are synthetic.
    chats_df = create_df(
        spark,
        [(n, "test", render_messages("why?", "it is full")) for n in range(100)],
        schemas.CHAT_EXAMPLES,
    )
    job = AnswerEvaluator(spark, str(tmp_path / "job"), chats_df)
    inbox = tmp_path / "inbox"
    write_to_inbox(
        inbox, "model_answers", [(n, n, "base", "it is full", NOON) for n in range(100)]
    )
    job.follow(str(inbox))
    write_to_inbox(
        inbox,
        "model_answers",
        [(100, 5, "base", "no idea", NOON), (-1, 6, "base", "too early", NOON)],
    )
    with unreadable((tmp_path / "job/answers").rglob("*.parquet")):
        job.follow(str(inbox))
    assert_same_rows(job.read().select("n_scored", "mean_rouge_l"), [(100, 0.99)])


def test_results_remain_correct_after_old_versions_expire(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "turnsmith.streaming.models.KeyedTable",
        partial(KeyedTable, changes_per_snapshot=2),
    )
    # The chats and answers are synthetic.
    chats_df = create_df(
        spark,
        [(n, "test", render_messages("why?", "it is full")) for n in range(4)],
        schemas.CHAT_EXAMPLES,
    )
    job = AnswerEvaluator(spark, str(tmp_path / "job"), chats_df)
    inbox = tmp_path / "inbox"
    for n in range(7):
        write_to_inbox(
            inbox,
            "model_answers",
            [(n, n % 4, "base", "it is full" if n > 3 else "no idea", NOON)],
        )
    job.follow(str(inbox), files_per_batch=1)
    assert_same_rows(job.read().select("n_scored", "mean_rouge_l"), [(4, 0.75)])
    assert_same_rows(job.answers.read().select("answer_id"), zip(range(3, 7)))
    assert not (tmp_path / "job/answers/rows/version=0").exists()


def test_checkpoint_tracking(spark, replay, data_dir):
    job = replay(CheckpointTracker, "trainer_states")
    parsed_df = training_log.parse_states(load_table(spark, data_dir, "trainer_states"))
    assert_same_rows(
        job.read(),
        training_log.summarise_runs(training_log.latest_histories(parsed_df)),
    )
    assert_same_rows(job.unreadable_states(), training_log.unreadable_states(parsed_df))


def test_late_arriving_older_checkpoint_does_not_change_run_summary(spark, tmp_path):
    job = RunFolderTracker(spark, str(tmp_path / "job"))
    for _, step, text, _ in reversed(TRAINER_STATES[:3]):
        runs_dir = write_files(
            tmp_path / "runs",
            [(f"team/run 1/checkpoint-{step}/trainer_state.json", text)],
        )
        runs_df = job.catch_up(job.watch(runs_dir))
    assert_same_rows(runs_df, [("team/run 1", 900, 8, 5, 200, 1.2, 1.4)])
    assert_same_rows(job.unreadable_states(), [("team/run 1", 1000)])
