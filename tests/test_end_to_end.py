"""The restartable run from logs to exports. The logs here are made up for the tests."""

from collections import Counter

import pytest

from tests import awkward_tables, plain
from tests.helpers import (
    assert_same_rows,
    read_exported_texts,
    sql_rows,
    read_table_rows,
    write_files,
)
from turnsmith.plans import end_to_end
from turnsmith.plans.curate_chats import CurationSettings
from turnsmith.queries import corpus, sql
from turnsmith.sources import chat_csv


def test_query_matches_three_stage_reference(spark, sample_dir, tmp_path):
    pairs = corpus.logs_to_chat_exports(spark, sample_dir).collect()
    tables = dict.fromkeys(awkward_tables.TABLES, []) | {
        "utterances": plain.utterances(read_table_rows(sample_dir, "log_files")),
        "pair_splits": [
            (
                p.dialogue_id,
                p.line_no,
                p.split,
                p.context,
                p.response,
                p.time_gap_seconds,
                0,
            )
            for p in pairs
        ],
    }
    stages_dir = awkward_tables.write(tmp_path, tables)
    unique_sql = "SELECT context, response, dialogue_id, line_no, time_gap_seconds FROM ({{unique_pairs}})"
    turns_sql = """SELECT dialogue_id, line_no FROM ({{pairs_by_gap}})
               SEMI JOIN ({{passing_chats}}) USING (split, dialogue_id) WHERE from_end <= 5"""
    assert_same_rows(
        [pair[:5] for pair in pairs],
        sql_rows(stages_dir, sql.expand_template(unique_sql)),
    )
    assert_same_rows(
        [pair[2:4] for pair in pairs if pair.exported],
        sql_rows(stages_dir, sql.expand_template(turns_sql)),
    )


def test_restart_reruns_only_incomplete_or_stale_stages(spark, tmp_path, monkeypatch):
    logs = [
        (f"{n}.tsv", awkward_tables.make_support_log(f"topic {n}", 12))
        for n in range(20)
    ]
    log_dir = write_files(tmp_path / "logs", logs)
    output_dir = tmp_path / "out"
    stage_calls = Counter()

    def count_calls(name):
        stage = getattr(end_to_end, name)
        monkeypatch.setattr(
            end_to_end, name, lambda *args: stage_calls.update([name]) or stage(*args)
        )

    def run_pipeline(cap):
        stage_calls.clear()
        curation = CurationSettings(caps={"train": cap})
        return end_to_end.logs_to_chat_exports(
            spark, log_dir, str(output_dir), curation=curation
        ).collect()

    def fail_after_partial_write(chats, root, write=chat_csv.write_chat_csv, **options):
        write(chats.limit(2), root, **options)
        raise InterruptedError

    for name in ("convert_log_tree", "prepare_pair_splits", "curate_chat_exports"):
        count_calls(name)
    baseline_rows = run_pipeline(cap=5)
    baseline_texts = read_exported_texts(output_dir / "curated/exports")
    assert len(stage_calls) == 3 and len(baseline_texts["train"]) == 5

    assert_same_rows(run_pipeline(cap=5), baseline_rows)
    assert not stage_calls

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(chat_csv, "write_chat_csv", fail_after_partial_write)
        run_pipeline(cap=9)
    assert_same_rows(run_pipeline(cap=5), baseline_rows)
    assert list(stage_calls) == ["curate_chat_exports"]

    next((output_dir / "pairs/train").glob("*.parquet")).unlink()
    assert_same_rows(run_pipeline(cap=5), baseline_rows)
    assert list(stage_calls) == ["prepare_pair_splits", "curate_chat_exports"]
    assert read_exported_texts(output_dir / "curated/exports") == baseline_texts


def test_empty_input_produces_no_pairs(spark, empty_dir):
    assert corpus.logs_to_chat_exports(spark, empty_dir).isEmpty()
