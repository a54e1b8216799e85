"""Reading, converting and merging raw log files. All logs here are made up for the tests."""

import random
from functools import partial
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException, PythonException

from tests import plain
from tests.awkward_tables import LOG_FILES, UTTERANCES
from tests.helpers import assert_same_rows, create_df, read_table_rows, write_files
from turnsmith import storage
from turnsmith.operators import logs
from turnsmith.plans.convert_logs import convert_log_files, convert_log_tree
from turnsmith.plans.merge_logs import merge_log_files, merge_log_tree
from turnsmith.queries import corpus
from turnsmith.sources import file_tree
from turnsmith.sources.log_tree import read_log_tree
from turnsmith.sources.upserts import GroupedTable
from turnsmith.sources.utterances import UNNUMBERED_UTTERANCE_SCHEMA, read_utterances

FILES = "file_path string, file_bytes binary"


def reference_report(log_files) -> list[tuple]:
    report = []
    for path, content, *_ in log_files:
        lines = [line for _, line in plain.log_lines(content)]
        if content is None:
            report.append((path, "unreadable", None, 0, 0, False))
        else:
            n_short = sum(line.count("\t") < 3 for line in lines)
            has_invalid_utf8 = content.decode(errors="replace").encode() != content
            report.append(
                (
                    path,
                    "ok" if lines else "empty",
                    len(content),
                    len(lines),
                    n_short,
                    has_invalid_utf8,
                )
            )
    return report


def reference_merge(utterances, log_files) -> list[tuple]:
    existing_ids = {row[0] for row in utterances}
    incoming_ids = {path for path, content, *_ in log_files if content is not None}
    unchanged = [(*row, "kept") for row in utterances if row[0] not in incoming_ids]
    return unchanged + [
        (*row, "replaced" if row[0] in existing_ids else "added")
        for row in plain.utterances(log_files)
    ]


def test_parses_log_line_fields(spark):
    files_df = create_df(
        spark, [("f", b"ts\tann\t\ta\tb\n\nts\tann\r\tann\tbob\thi")], FILES
    )
    assert_same_rows(
        logs.parse_log_files(files_df),
        [
            ("f", 0, "ts", "ann", "", "a\tb"),
            ("f", 2, "ts", "ann", "", ""),
            ("f", 3, "ann", "bob", "hi", ""),
        ],
    )


def test_convert_query(spark, data_dir):
    expected = plain.utterances(read_table_rows(data_dir, "log_files"))
    assert_same_rows(corpus.convert_log_tree(spark, data_dir), expected)


def test_file_report_query(spark, data_dir):
    expected = reference_report(read_table_rows(data_dir, "log_files"))
    assert_same_rows(corpus.ingest_file_report(spark, data_dir), expected)


def test_merge_query(spark, data_dir):
    expected = reference_merge(
        read_table_rows(data_dir, "utterances"), read_table_rows(data_dir, "log_files")
    )
    assert_same_rows(corpus.merge_new_logs(spark, data_dir), expected)


def test_convert_log_tree_overwrites_existing_output(spark, tmp_path):
    log_dir = write_files(tmp_path / "logs 100%", LOG_FILES)
    output_dir = tmp_path / "utterances"
    spark.range(3).write.parquet(str(output_dir))

    conversion = convert_log_tree(spark, log_dir, str(output_dir))

    expected = plain.utterances(LOG_FILES)
    assert_same_rows(spark.read.parquet(str(output_dir)), expected)
    assert (conversion.n_files, conversion.n_unreadable, conversion.n_rows) == (
        len(LOG_FILES),
        1,
        len(expected),
    )
    assert conversion.verified
    assert_same_rows(
        spark.read.parquet(str(output_dir / "_reports/unreadable_files")), [("C",)]
    )


@pytest.mark.parametrize("piece_bytes", [1, 7, 64])
def test_large_files_are_read_in_chunks(spark, tmp_path, piece_bytes):
    rng = random.Random(piece_bytes)
    parts = [
        b"\r",
        b"\n",
        b"\r\n",
        b"\t",
        b"word",
        "é\U0001f427".encode(),
        b"\xff",
        b"x" * 20,
    ]
    log_files = [
        (f"{n}.tsv", b"".join(rng.choices(parts, k=n))) for n in (0, 1, 30, 90)
    ]
    chunks_df = read_log_tree(
        spark, write_files(tmp_path, log_files), piece_bytes
    ).cache()
    assert chunks_df.count() > len(log_files)
    assert_same_rows(logs.parse_log_files(chunks_df), plain.utterances(log_files))
    assert_same_rows(logs.file_report(chunks_df), reference_report(log_files))


def test_files_deleted_after_listing_are_unreadable(spark, tmp_path, monkeypatch):
    root = write_files(
        tmp_path, [("here", "hi"), ("short", "hi"), ("long", "hi\n" * 50)]
    )
    listing_df = file_tree.list_files(spark, root)
    monkeypatch.setattr("turnsmith.sources.log_tree.list_files", lambda *_: listing_df)
    for name in ("short", "long"):
        (tmp_path / name).unlink()
    assert_same_rows(
        read_log_tree(spark, root, 10),
        [("here", 0, b"hi"), ("short", 0, None), ("long", 0, None)],
    )


def test_read_timeout_is_retried_without_data_loss(spark, tmp_path):
    def time_out_once(file, start, end):
        if TaskContext.get().attemptNumber() == 0:
            raise TimeoutError("a failure made up for the test")
        return file_tree.read_bytes(file, start, end)

    root = write_files(tmp_path, LOG_FILES)
    files_df = file_tree.read_chunks(
        file_tree.list_files(spark, root), root, time_out_once
    )
    assert_same_rows(
        files_df.select("file_path", "file_bytes"), [row[:2] for row in LOG_FILES]
    )


def test_large_directory_is_listed_in_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(file_tree, "_ENTRIES_PER_BATCH", 4)
    files = [(f"{n}.tsv", "x" * n) for n in range(10)]
    listing_df = file_tree.list_files(spark, write_files(tmp_path, files))
    assert_same_rows(
        listing_df.select("file_path", "n_bytes"),
        [(name, len(text)) for name, text in files],
    )


def test_inventory_overrides_directory_listing(spark, tmp_path):
    log_dir = write_files(tmp_path / "logs", LOG_FILES)
    selected_file = LOG_FILES[0]
    inventory_df = create_df(
        spark,
        zip([selected_file[0], selected_file[0], "gone.tsv", None]),
        "file_path string",
    )
    conversion = convert_log_tree(spark, log_dir, str(tmp_path / "out"), inventory_df)
    assert_same_rows(conversion.utterances, plain.utterances([selected_file]))
    assert (conversion.n_files, conversion.n_unreadable) == (2, 1)


def test_empty_log_tree_produces_empty_table(spark, tmp_path):
    (tmp_path / "logs/nothing").mkdir(parents=True)
    conversion = convert_log_tree(spark, str(tmp_path / "logs"), str(tmp_path / "out"))
    assert (conversion.n_files, conversion.n_rows, conversion.verified) == (0, 0, True)


def test_missing_log_tree_raises(spark, tmp_path):
    with pytest.raises(PythonException, match="FileNotFoundError"):
        convert_log_tree(spark, str(tmp_path / "nowhere"), str(tmp_path / "out"))


def test_rejects_output_path_containing_input(spark, tmp_path):
    log_dir = write_files(tmp_path / "logs", LOG_FILES[:1])
    with pytest.raises(ValueError, match="must not contain"):
        convert_log_tree(spark, log_dir, str(tmp_path))
    assert Path(log_dir, LOG_FILES[0][0]).exists()


def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    write_files(tmp_path, [("notes.txt", "keep me")])
    with pytest.raises(FileExistsError, match="notes.txt"):
        convert_log_files(create_df(spark, [("f", b"line")], FILES), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_incomplete_read_of_chunked_file_raises(spark, tmp_path):
    chunks_df = read_log_tree(
        spark, write_files(tmp_path, LOG_FILES[:1]), piece_bytes=100
    )
    (tmp_path / LOG_FILES[0][0]).unlink()
    with pytest.raises(PySparkException, match="Could not read all of"):
        chunks_df.collect()


def test_merge_is_atomic_and_idempotent(spark, awkward_dir, tmp_path, monkeypatch):
    base_path = f"{awkward_dir}/utterances.parquet"
    changes_dir = str(tmp_path / "changes")
    files_df = create_df(spark, [row[:2] for row in LOG_FILES], FILES)

    def fail_write(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, "write_text", fail_write)
        merge_log_files(files_df, base_path, changes_dir)
    assert_same_rows(read_utterances(spark, base_path, changes_dir), UTTERANCES)

    expected = reference_merge(UTTERANCES, LOG_FILES)
    monkeypatch.setattr(
        "turnsmith.sources.utterances.GroupedTable",
        partial(GroupedTable, changes_per_snapshot=2),
    )
    for _ in range(2):
        assert_same_rows(merge_log_files(files_df, base_path, changes_dir), expected)
    assert (tmp_path / "changes/snapshot").exists()
    assert_same_rows(
        merge_log_tree(
            spark, write_files(tmp_path / "logs", LOG_FILES), base_path, changes_dir
        ),
        expected,
    )
    assert_same_rows(
        read_utterances(spark, base_path, changes_dir), [row[:-1] for row in expected]
    )


def test_utterances_without_line_numbers_preserve_stored_order(spark, tmp_path):
    rows = [("d", "t", "ann", "", "second is"), ("d", "t", "bob", "", "after first")]
    create_df(spark, rows, UNNUMBERED_UTTERANCE_SCHEMA).coalesce(1).write.parquet(
        str(tmp_path / "old")
    )
    numbered_df = read_utterances(spark, str(tmp_path / "old")).select(
        "line_no", "timestamp_text", "speaker"
    )
    assert_same_rows(numbered_df, [(0, "t", "ann"), (1, "t", "bob")])


def test_read_utterances_raises_on_missing_columns(spark, awkward_dir):
    with pytest.raises(ValueError, match="lacks the columns"):
        read_utterances(spark, f"{awkward_dir}/pair_splits.parquet")
