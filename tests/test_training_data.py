"""From CSV exports to packed blocks. The texts and damaged files here are made up for the tests."""

import csv
import io
import random
import re
from collections import Counter, defaultdict
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import plain
from tests.awkward_tables import EXPORT_FILES
from tests.helpers import (
    assert_same_rows,
    create_df,
    physical_plan,
    session_settings,
    read_table_rows,
    write_files,
)
from turnsmith import schemas
from turnsmith.functions.chat import EOT
from turnsmith.models.byte_pair import BytePairTokenizer, byte_pair_tokenizer
from turnsmith.operators import exports, packing
from turnsmith.operators.inference import tokenize, tokenize_runs
from turnsmith.plans import training_data
from turnsmith.queries import training
from turnsmith.session import cached
from turnsmith.sources.export_folder import read_export_folder
from turnsmith.sources.tables import load_table


def reference_tokenizer(data_dir):
    vocabulary = {
        piece.encode(): token_id
        for token_id, piece in read_table_rows(data_dir, "token_vocab")
    }
    return lambda text: None if text is None else plain.token_ids(text, vocabulary)


def load_code_points():
    return lambda texts: [list(map(ord, text)) for text in texts]


def reference_blocks(records, tokenizer, block_size):
    tokens_by_split = defaultdict(list)
    for index, (_, _, split, text) in enumerate(records):
        if split in ("train", "val"):
            tokens_by_split[split] += [
                (token, index) for token in tokenizer(text or "")
            ]
    return [
        (
            split,
            start // block_size,
            [token for token, _ in block],
            len(block),
            len({chat_id for _, chat_id in block}),
        )
        for split, tokens in tokens_by_split.items()
        for start in range(0, len(tokens), block_size)
        if (block := tokens[start : start + block_size])
    ]


@pytest.fixture(scope="module")
def tokenized_chats(data_dir):
    tokenizer = reference_tokenizer(data_dir)
    return [
        (*chat, tokenizer(chat[2]))
        for chat in sorted(read_table_rows(data_dir, "chat_examples"))
    ]


def test_read_query(spark, data_dir):
    expected = plain.export_records(read_table_rows(data_dir, "export_files"))
    assert_same_rows(training.read_export_files(spark, data_dir), expected)


def test_audit_query(spark, data_dir):
    expected = []
    files = sorted(
        read_table_rows(data_dir, "export_files"), key=lambda file: (file[1], file[0])
    )
    for split, split_files in groupby(files, key=lambda file: file[1]):
        contents = [content for _, _, content in split_files]
        parsed = [plain.csv_texts(content) for content in contents]
        texts = [text for file in parsed for text in file or []]
        size_mb = sum(len((content or "").encode()) for content in contents) / 1e6
        sample = next((text[:80] for text in texts if text), None)
        expected.append(
            (
                split,
                len(parsed),
                parsed.count(None),
                len(texts),
                texts.count(None),
                size_mb,
                sample,
            )
        )
    assert_same_rows(training.audit_export_files(spark, data_dir), expected)


def test_subsets(spark, data_dir):
    split_counts, numbered_rows = Counter(), []
    for path, record_no, split, text in plain.export_records(
        read_table_rows(data_dir, "export_files")
    ):
        split_counts[split] += 1
        numbered_rows.append((split, split_counts[split], path, record_no, text))
    all_rows = [row for row in numbered_rows if row[0] in schemas.SPLITS]
    assert_same_rows(training.load_training_subset(spark, data_dir), all_rows)
    limited_df = exports.load_subset(
        load_table(spark, data_dir, "export_files"), {"train": 5, "val": None}
    )
    assert_same_rows(
        limited_df,
        [
            row
            for row in all_rows
            if row[0] == "val" or (row[0] == "train" and row[1] <= 5)
        ],
    )


def test_parses_record_with_million_escaped_quotes(spark):
    files_df = create_df(
        spark,
        [("f", "val", 'text\n"' + 'a""\n' * 1_000_000 + '"')],
        schemas.EXPORT_FILES,
    )
    assert exports.parse_export_files(files_df).first().text == 'a"\n' * 1_000_000


def test_load_export_folder_reports_rejected_files(spark, tmp_path):
    files = [
        *EXPORT_FILES,
        ("validation.csv", "val", "text\nx"),
        ("split=test/part-0.csv", "test", "text\ny"),
    ]
    files += [
        (f"val/{name}", "val", "text\nx") for name in ("_b.csv", "C.CSV", ".d/e.csv")
    ]
    ignored = [
        ("train/_temporary/0/part.csv", "text\nz"),
        ("train/notes.txt", "text\nz"),
    ]
    export_dir = write_files(
        tmp_path / "exports", [(path, text) for path, _, text in files] + ignored
    )
    texts_df = training_data.load_export_folder(
        spark, export_dir, str(tmp_path / "texts")
    )
    assert_same_rows(texts_df, plain.export_records(files))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "texts/_reports/rejected_files")).drop(
            "split"
        ),
        [
            ("train/cut.csv", "cut_off"),
            ("val/case.csv", "no_text_column"),
            ("test/null.csv", "unreadable"),
            ("test/zero.csv", "no_text_column"),
        ],
    )


def assert_folder_matches_table(spark, tmp_path, files, piece_bytes):
    def build_outputs(df, output_name):
        packed = training_data.pack_export_files(
            df, str(tmp_path / output_name), load_code_points, block_tokens=50
        )
        summaries_df = exports.summarise_files(df)
        subset_df = exports.load_subset(df, {"train": 5, "val": 100})
        return (
            packed.blocks,
            exports.rejected_files(summaries_df),
            exports.audit_exports(summaries_df),
            subset_df,
        )

    export_dir = write_files(
        tmp_path / "exports", [(path, content) for path, _, content in files]
    )
    with cached(read_export_folder(spark, export_dir, piece_bytes)) as chunks_df:
        assert chunks_df.count() > len(files) + 2
        assert_same_rows(
            exports.parse_export_files(chunks_df), plain.export_records(files)
        )
        for outputs in zip(
            build_outputs(chunks_df, "folder"),
            build_outputs(create_df(spark, files, schemas.EXPORT_FILES), "table"),
        ):
            assert_same_rows(*outputs)


@pytest.mark.parametrize("piece_bytes", [1, 2, 13, 400])
def test_large_exports_are_chunked_at_record_boundaries(spark, tmp_path, piece_bytes):
    rng = random.Random(piece_bytes)
    buffer = io.StringIO()
    values = [
        "".join(rng.choices(['"', ",", "\n", "\r\n", "é", "word"], k=rng.randrange(9)))
        for _ in range(150)
    ]
    csv.writer(buffer).writerows([[], ["a\nb", "text"], *enumerate(values), []])
    files = [
        *EXPORT_FILES,
        ("val/many.csv", "val", buffer.getvalue()),
        ("val/cut.csv", "val", f'{buffer.getvalue()}1,"x'),
    ]
    assert_folder_matches_table(spark, tmp_path, files, piece_bytes)


@pytest.mark.parametrize("piece_bytes", [1, 7, 1 << 20])
def test_quote_inside_unquoted_field_is_literal(spark, tmp_path, piece_bytes):
    rng = random.Random(piece_bytes)
    fields = [
        '5" disk',
        'a""',
        'b"""c"',
        '"""x"",""\n"""',
        '"y,"',
        '"\n\n"',
        '""""',
        '""',
        "z",
    ]
    files = {
        f"train/{n}.csv": 'size",text\n'
        + "".join(",".join(rng.choices(fields, k=2)) + "\n" for _ in range(8))
        for n in range(12)
    }
    expected = [
        (path, record_no, "train", record["text"] or None)
        for path, text in files.items()
        for record_no, record in enumerate(
            csv.DictReader(io.StringIO(text), strict=True)
        )
    ]
    files["train/cut.csv"] = 'text\n5" disk\n"never ""closed""'
    chunks_df = read_export_folder(
        spark, write_files(tmp_path, files.items()), piece_bytes
    )
    assert_same_rows(exports.parse_export_files(chunks_df), expected)
    assert_same_rows(
        exports.rejected_files(exports.summarise_files(chunks_df)),
        [("train/cut.csv", "train", "cut_off")],
    )


def test_header_spanning_multiple_chunks(spark, tmp_path):
    content = (
        'text,"'
        + "remark\n" * 15_000
        + '"\n'
        + "".join(f"chat {n},{'x' * 900}\n" for n in range(200))
    )
    assert_folder_matches_table(
        spark, tmp_path, [("val/wide.csv", "val", content)], piece_bytes=30_000
    )


@pytest.mark.parametrize(
    "schema", ["full_text string, text string", "text string, note string"]
)
def test_training_text_prefers_full_text_column(spark, schema):
    assert (
        exports.to_training_text(create_df(spark, [("first", "second")], schema))
        .first()
        .text
        == "first"
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.text("abé ", min_size=2, max_size=4), unique=True, max_size=25),
    st.lists(st.sampled_from(["a", "b", "é", " ", "\n", EOT, "<|"]), max_size=40).map(
        "".join
    ),
)
def test_tokenizer_follows_bpe_merge_rule(pieces, text):
    vocabulary = list(enumerate(pieces, start=260))
    expected = plain.token_ids(
        text, {piece.encode(): token_id for token_id, piece in vocabulary}
    )
    assert BytePairTokenizer(vocabulary)([text])[0].tolist() == expected


def test_tokenize_query(spark, data_dir, tokenized_chats):
    expected = [
        (example_id, ids, None if ids is None else len(ids))
        for example_id, _, _, ids in tokenized_chats
    ]
    assert_same_rows(training.tokenize_chats(spark, data_dir), expected)


def test_tokenize_with_vocabulary_too_large_to_broadcast(spark, awkward_dir):
    tokenizer = byte_pair_tokenizer(
        load_table(spark, awkward_dir, "token_vocab"), max_broadcast=2
    )
    tokenized_df = tokenize(load_table(spark, awkward_dir, "chat_examples"), tokenizer)
    assert_same_rows(
        tokenized_df.drop("split", "full_text"),
        training.tokenize_chats(spark, awkward_dir),
    )


def test_estimate_error_query(spark, data_dir, tokenized_chats):
    counts_by_split = defaultdict(list)
    for _, split, text, ids in tokenized_chats:
        if text is not None:
            counts_by_split[split].append((len(text) // 4, len(ids)))
    expected = [
        (
            split,
            len(counts),
            *map(sum, zip(*counts)),
            sum(abs(est - actual) for est, actual in counts) / len(counts),
            sum(actual > 2048 for _, actual in counts),
            sum(est <= 2048 < actual for est, actual in counts),
        )
        for split, counts in counts_by_split.items()
    ]
    assert_same_rows(training.token_estimate_error(spark, data_dir), expected)


def test_pack_query(spark, data_dir, tokenized_chats):
    split_offsets, expected = Counter(), []
    for example_id, split, _, ids in tokenized_chats:
        token_offset = 0
        while token_offset < len(ids or []):
            block_no, block_offset = divmod(split_offsets[split], 2048)
            length = min(len(ids) - token_offset, 2048 - block_offset)
            expected.append(
                (example_id, block_no, split, block_offset, token_offset, length)
            )
            token_offset += length
            split_offsets[split] += length
    assert_same_rows(training.pack_sequences(spark, data_dir), expected)


def test_blocks_query(spark, data_dir):
    records = plain.export_records(read_table_rows(data_dir, "export_files"))
    expected = reference_blocks(records, reference_tokenizer(data_dir), 2048)
    assert_same_rows(training.build_training_blocks(spark, data_dir), expected)


def test_chunked_packing_yields_same_blocks_and_shuffles_token_ids_once(
    spark, sample_dir
):
    tokenizer = byte_pair_tokenizer(load_table(spark, sample_dir, "token_vocab"))
    records_df = exports.parse_export_files(
        load_table(spark, sample_dir, "export_files").filter("split != 'test'")
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        tokenized_df = tokenize_runs(
            records_df, tokenizer, "text", F.col("record_no") == 0
        )
        blocks_df = packing.pack_blocks(tokenized_df, ["file_path"], max_rows=16)
    shuffle_inputs = re.findall(
        r"Exchange\nInput \[\d+\]: (.*)", physical_plan(blocks_df, "formatted")
    )
    assert sum("token_ids" in columns for columns in shuffle_inputs) == 1
    assert_same_rows(blocks_df, training.build_training_blocks(spark, sample_dir))


def test_builds_blocks_from_folder_with_custom_tokenizer(spark, tmp_path):
    export_dir = write_files(
        tmp_path / "exports", [(path, text) for path, _, text in EXPORT_FILES]
    )
    for block_size in (7, 50):
        result = training_data.build_training_blocks(
            spark, export_dir, str(tmp_path / "out"), load_code_points, block_size
        )
    expected = reference_blocks(
        plain.export_records(EXPORT_FILES), lambda text: map(ord, text), 50
    )
    assert_same_rows(result.blocks, expected)
    audit = [
        (row.split, row.n_rejected, row.n_null)
        for row in result.reports["export_audit"]
    ]
    assert audit == [("train", 1, 3), ("val", 1, 1)]
