"""Assembling, scoring and exporting chats. All chats here are made up for the tests."""

import csv
from collections import Counter

import pytest

from tests.helpers import (
    assert_binomial,
    assert_matches_sql,
    assert_same_rows,
    read_exported_texts,
    create_df,
    render_messages,
    expected_sample_positions,
    read_table_rows,
)
from turnsmith.operators import assembly, scoring
from turnsmith.operators.assembly import AssemblyRules
from turnsmith.operators.scoring import ScoringRules
from turnsmith.plans.curate_chats import CurationSettings, curate_chat_exports
from turnsmith.plans.maintain_splits import write_and_verify_splits
from turnsmith.queries import chats, sql
from turnsmith.session import cached
from turnsmith.sources import chat_csv
from turnsmith.sources.tables import load_table


@pytest.mark.parametrize(
    ("rules", "line_nos"),
    [
        (AssemblyRules(), [3, 5, 4, 0, 2]),
        (AssemblyRules(order="time"), [1, 2, 3, 4, 5]),
        (AssemblyRules(order="time", turn_cap=None), [0, 1, 2, 3, 4, 5]),
    ],
)
def test_assembly_selects_and_orders_turns(spark, awkward_dir, rules, line_nos):
    pairs_df = load_table(spark, awkward_dir, "pair_splits").filter(
        "dialogue_id = 'slow'"
    )
    text = render_messages(
        *(f"{prefix}{line_no}" for line_no in line_nos for prefix in "qa")
    )
    assert_same_rows(
        assembly.assemble_chats(pairs_df, rules),
        [("train", "slow", text, len(line_nos), line_nos)],
    )


@pytest.mark.parametrize("settings", [{"order": "length"}, {"turn_cap": 0}])
def test_rejects_invalid_assembly_rules(settings):
    with pytest.raises(ValueError):
        AssemblyRules(**settings)


def test_scores_match_hand_computed_values(spark):
    resolved_chat = render_messages(
        "my disk is full",
        "run df -h then sudo apt-get clean",
        "ok that worked, thanks",
        "great",
    )
    expected = [
        (render_messages(*["x", "x"] * 2), 3, 24, 0, 2, 5, 0.75, 0, 29.75),
        (render_messages(*["x", "x x"] * 3), 3, 24, 0, 3, 15, 1.5, 0, 40.5),
        (render_messages(*["look", "also"] * 2), 4, 32, 0, 2, 5, 0.75, 2, 35.75),
        (render_messages(*["x", "x"] * 9), 3, 24, 0, 9, 10, 0.75, 0, 34.75),
        (render_messages("x", "x", "x", ""), 3, 24, 0, 2, 5, 0.38, 0, 29.38),
        (render_messages("x", "x", "x", "x x"), 3, 24, 0, 2, 5, 1.12, 0, 30.12),
        (resolved_chat, 7, 40, 20, 2, 5, 3, 2, 66),
        ("", 0, 0, 0, 0, 5, 0, 0, 5),
        ("lol haha hmm", 0, 0, 0, 0, 5, 0, 6, 0),
    ]
    df = create_df(spark, [(None,), *(row[:1] for row in expected)], "full_text string")
    assert_same_rows(scoring.score_chats(df), expected)


def test_quality_threshold_is_inclusive(spark):
    texts = [
        render_messages("x", "x", "x", "x", "x", last_reply)
        for last_reply in ("x", "x x")
    ]
    scored_df = scoring.score_chats(create_df(spark, zip(texts), "full_text string"))
    assert [
        row.composite_score for row in scoring.filter_quality(scored_df).collect()
    ] == [40.0]


def test_custom_terms_match_whole_words(spark):
    df = create_df(
        spark, [("Use APT-get; also my_ls and c++ or zfs.",)], "full_text string"
    )
    rules = ScoringRules(
        technical_terms=("apt", "apt-get", "ls", "ZFS", "use it"), whole_words=True
    )
    assert scoring.technical_density(df, rules).first().terms == [
        "apt",
        "apt-get",
        "zfs",
    ]


def test_curate_query(spark, data_dir):
    curated_df = chats.curate_chat_exports(spark, data_dir)
    assert_matches_sql(
        curated_df.drop("sample_pos"), data_dir, sql.load_statement("passing_chats")
    )
    passing = curated_df.select("split", "sample_pos").collect()
    assert_same_rows(
        [row for row in passing if row.sample_pos],
        expected_sample_positions(row.split for row in passing),
    )


def test_whole_dialogue_query(spark, data_dir):
    with cached(chats.curate_whole_dialogues(spark, data_dir)) as curated_df:
        assert_matches_sql(
            curated_df.drop("split"),
            data_dir,
            sql.load_statement("passing_whole_dialogues"),
        )
        assert_binomial(
            curated_df.filter("split = 'train'").count(), curated_df.count(), 0.8
        )


def test_exports_preserve_sample_order(spark, sample_dir, tmp_path):
    splits_dir = str(tmp_path / "splits")
    output_dir = tmp_path / "curated"
    write_and_verify_splits(load_table(spark, sample_dir, "pair_splits"), splits_dir)
    for caps in ({"train": 90, "val": 9, "test": 9}, {"train": 40, "val": 7}):
        curated = curate_chat_exports(
            spark,
            splits_dir,
            str(output_dir),
            CurationSettings(threshold=50, caps=caps),
        )

    sampled = (
        curated.chats.filter("sample_pos IS NOT NULL").orderBy("sample_pos").collect()
    )
    assert curated.verified and min(row.composite_score for row in sampled) >= 50
    assert Counter(row.split for row in sampled) == caps
    texts = {
        split: [row.full_text for row in sampled if row.split == split]
        for split in caps
    }
    assert read_exported_texts(output_dir / "exports") == texts
    sizes = {
        split: sum(
            f.stat().st_size for f in output_dir.glob(f"exports/*={split}/*.csv")
        )
        for split in caps
    }
    assert_same_rows(
        curated.reports["exports"],
        [(s, caps[s], 0, sizes[s] / 1e6, texts[s][0][:80]) for s in caps],
    )
    assert {path.stem for path in (output_dir / "_reports").glob("*.csv")} == set(
        curated.reports
    )


def test_splits_without_line_numbers_can_be_curated(spark, awkward_dir, tmp_path):
    pairs_df = load_table(spark, awkward_dir, "pair_splits").filter(
        "dialogue_id = 'slow'"
    )
    write_and_verify_splits(
        pairs_df.drop("line_no", "response_ts_epoch"), str(tmp_path / "splits")
    )
    curated = curate_chat_exports(
        spark,
        str(tmp_path / "splits"),
        str(tmp_path / "out"),
        CurationSettings(threshold=0),
    )
    assert curated.verified
    text = assembly.assemble_chats(pairs_df).first().full_text
    assert read_exported_texts(tmp_path / "out/exports") == {
        "train": [text],
        "val": [],
        "test": [],
    }


def test_rejects_splits_missing_required_columns(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "splits/train"))
    with pytest.raises(ValueError, match="lacks the columns"):
        curate_chat_exports(spark, str(tmp_path / "splits"), str(tmp_path / "out"))


def test_csv_query_round_trips_all_texts(spark, data_dir):
    expected = [
        (key, split, text or None)
        for key, split, text in read_table_rows(data_dir, "chat_examples")
    ]
    assert_same_rows(chats.export_chat_csv(spark, data_dir), expected)


def test_special_characters_round_trip_with_both_csv_readers(spark, tmp_path):
    fragments = [
        "",
        "a",
        " ",
        '"',
        ",",
        "\n",
        "\r",
        "\\",
        "\0",
        "\ufeff",
        "#",
        "null",
        "\u2028",
    ]
    texts = [
        None,
        *sorted({a + b + c for a in fragments for b in fragments for c in fragments}),
    ]
    df = create_df(
        spark, [("val", text) for text in texts], "split string, full_text string"
    )
    chat_csv.write_chat_csv(df, str(tmp_path), records_per_file=300)

    assert sorted(read_exported_texts(tmp_path)["val"]) == sorted(
        text or "" for text in texts
    )
    assert_same_rows(
        chat_csv.read_chat_csv(spark, str(tmp_path)),
        [(text or None, "val") for text in texts],
    )


def test_export_header_lists_column_names(spark, awkward_dir, tmp_path):
    chat_csv.write_chat_csv(
        load_table(spark, awkward_dir, "chat_examples"), str(tmp_path)
    )
    with open(
        next(tmp_path.glob("split=val/*.csv")), newline="", encoding="utf-8"
    ) as file:
        assert next(csv.reader(file)) == ["example_id", "full_text"]
