"""From utterances to stored pair splits. All messages here are made up for the tests."""

import csv
from collections import Counter

import pytest
from pyarrow import parquet
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.awkward_tables import PAIR_SPLITS
from tests.helpers import (
    assert_binomial,
    assert_matches_sql,
    assert_same_rows,
    sql_rows,
    read_table_rows,
)
from turnsmith.operators import cleaning, corpus_reports, pairing
from turnsmith.operators.cleaning import CleaningRules
from turnsmith.operators.pairing import PairRules
from turnsmith.plans import maintain_splits
from turnsmith.plans.prepare_pairs import PairSettings, prepare_pair_splits
from turnsmith.queries import corpus, pairs, sql
from turnsmith.schemas import SPLITS
from turnsmith.sources import splits
from turnsmith.sources.tables import load_table, table_path


@pytest.fixture
def utterances(spark, awkward_dir):
    return load_table(spark, awkward_dir, "utterances")


@pytest.fixture(scope="module")
def prepared(spark, sample_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("prepared")
    return output_dir, prepare_pair_splits(
        spark, table_path(sample_dir, "utterances"), str(output_dir)
    )


def test_imputes_missing_participants(utterances):
    imputed_df = cleaning.impute_participants(utterances).filter(
        "dialogue_id IN ('A', 'B')"
    )
    assert_same_rows(
        imputed_df.select("dialogue_id", "line_no", "speaker", "addressee"),
        [
            ("A", 8, "bob", "unknown"),
            ("A", 0, "ann", "bob"),
            ("A", 3, "ann", "ann"),
            ("A", 4, "ann", "bob"),
            ("A", 5, "bob", "ann"),
            ("A", 6, "ann", "bob"),
            ("B", 0, "unknown", "unknown"),
            ("B", 1, "unknown", "unknown"),
        ],
    )


def test_limits_are_inclusive_and_dedup_keeps_first_occurrence(utterances):
    unique_df = pairing.unique_pairs(utterances).filter(
        "dialogue_id IN ('A', 'B', 'D')"
    )
    assert_same_rows(
        pairing.format_pairs(unique_df).select(
            "dialogue_id", "line_no", "time_gap_seconds", "combined_length"
        ),
        [("A", 3, 60, 46), ("A", 4, 600, 29), ("A", 6, 0, 24), ("D", 1, 1, 7500)],
    )


def test_noise_filters_apply_independently(utterances):
    dialogue_df = utterances.filter("dialogue_id = 'A'")
    for noise_type, line_no in [
        (cleaning.BLANK, 7),
        (cleaning.NOTICE, 1),
        (cleaning.FILLER, 2),
    ]:
        dropped_df = dialogue_df.exceptAll(
            cleaning.clean_messages(dialogue_df, drop=(noise_type,))
        )
        assert [row.line_no for row in dropped_df.collect()] == [line_no]


def test_range_partitioning_long_dialogues_preserves_pairs(spark, sample_dir):
    pairs_df = pairing.build_pairs(
        load_table(spark, sample_dir, "utterances"),
        CleaningRules(max_rows_per_sort=300),
    )
    columns = pairs.build_pairs(spark, sample_dir).columns
    assert_matches_sql(
        pairs_df.select(columns), sample_dir, sql.load_statement("build_pairs")
    )


def test_funnel_includes_speaker_change_stage_when_enabled(utterances):
    rules = PairRules(require_speaker_change=True)
    totals = corpus_reports.corpus_totals(utterances)
    counts = corpus_reports.dedup_pairs_with_counts(utterances, rules)
    funnel = {
        row.stage: row.n_rows
        for row in corpus_reports.stage_funnel(totals, counts, rules).collect()
    }
    assert funnel["paired"] > funnel["speaker_change"] > funnel["within_gap"]
    assert funnel["unique"] == pairing.unique_pairs(utterances, rules).count()


def test_approx_overview_is_within_tolerance(spark, data_dir):
    rows = read_table_rows(data_dir, "utterances")
    estimates = {
        row.column_name: row
        for row in corpus.approx_corpus_overview(spark, data_dir).collect()
    }
    for name, index in {"dialogue_id": 0, "speaker": 3, "message": 5}.items():
        values = [row[index] for row in rows if (row[index] or "").strip(" ")]
        assert estimates[name].n_values == len(values)
        assert estimates[name].approx_distinct == pytest.approx(
            len(set(values)), rel=0.05, abs=2
        )


def test_approx_distinct_ignores_duplicates_and_row_order(spark):
    original_df = spark.range(50_000, numPartitions=1).selectExpr(
        "string(id % 40) AS dialogue_id",
        "string(id % 1700) AS speaker",
        "string(id) AS message",
    )
    duplicated_df = original_df.union(original_df.filter("id % 3 = 0")).repartition(7)
    assert_same_rows(
        *(
            corpus_reports.approx_overview(df).drop("n_values")
            for df in (duplicated_df, original_df)
        )
    )


def test_approx_overview_on_empty_input(spark, empty_dir):
    assert [
        row[1:] for row in corpus.approx_corpus_overview(spark, empty_dir).collect()
    ] == [(0, 0)] * 3


def test_prepare_query(spark, data_dir):
    written_df = pairs.prepare_pair_splits(spark, data_dir)
    assert_matches_sql(
        written_df.drop("split"), data_dir, sql.load_statement("unique_pairs")
    )
    split_counts = splits.count_splits(written_df)
    for split, probability in zip(SPLITS, (0.8, 0.1, 0.1)):
        assert_binomial(split_counts[split], sum(split_counts.values()), probability)


def test_each_split_has_eight_uncompressed_files(prepared):
    output_dir, result = prepared
    assert result.verified
    for split in SPLITS:
        files = list((output_dir / split).glob("*.parquet"))
        assert len(files) == 8
        assert (
            parquet.read_metadata(files[0]).row_group(0).column(0).compression
            == "UNCOMPRESSED"
        )


@pytest.mark.parametrize(
    "report", ["corpus_overview", "profile_blanks", "speaker_audit", "stage_funnel"]
)
def test_job_reports_match_reference_sql(prepared, sample_dir, report):
    assert_same_rows(
        prepared[1].reports[report], sql_rows(sample_dir, sql.load_statement(report))
    )


def test_job_writes_plot_data_as_csv(prepared):
    output_dir, result = prepared

    def read_column(report: str, name: str) -> list[int]:
        with open(output_dir / "_reports" / f"{report}.csv", newline="") as file:
            return [int(row[name]) for row in csv.DictReader(file)]

    train_df = result.pairs.filter("split = 'train'")
    assert (
        sum(read_column("token_histogram", "n"))
        == sum(read_column("gap_histogram", "n"))
        == train_df.count()
    )
    assert (
        sum(read_column("pairs_per_dialogue_histogram", "n"))
        == train_df.select("dialogue_id").distinct().count()
    )
    assert sum(read_column("split_counts", "n_pairs")) == result.pairs.count()


def test_keep_dialogues_whole_assigns_one_split_per_dialogue(spark, sample_dir):
    labelled_df = PairSettings(keep_dialogues_whole=True).with_split(
        load_table(spark, sample_dir, "pair_splits")
    )
    assert (
        labelled_df.groupBy("dialogue_id")
        .agg(F.count_distinct("split").alias("n"))
        .filter("n > 1")
        .isEmpty()
    )


def test_missing_input_path_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        prepare_pair_splits(spark, str(tmp_path / "nowhere"), str(tmp_path / "out"))


def test_write_overwrites_splits_and_verify_reports_mismatch(
    spark, sample_dir, awkward_dir, tmp_path
):
    for data_dir in (sample_dir, awkward_dir):
        report_df = maintain_splits.write_and_verify_splits(
            load_table(spark, data_dir, "pair_splits"), str(tmp_path)
        )
    assert_matches_sql(
        report_df, awkward_dir, sql.load_statement("write_and_verify_splits")
    )
    mismatch_df = splits.verify_splits(spark, str(tmp_path), {"val": 4, "test": 0})
    assert_same_rows(
        mismatch_df.select("split", "read_rows", "status"),
        [("val", 3, "MISMATCH"), ("test", 0, "OK")],
    )


@pytest.mark.parametrize(("files", "expected"), [(None, [4, 1, 1]), (1, [1, 1, 1])])
def test_file_count_scales_with_split_size_unless_specified(
    spark, awkward_dir, tmp_path, files, expected
):
    pairs_df = load_table(spark, awkward_dir, "pair_splits")
    layout = splits.FileLayout(files, usual_files=1, max_rows_per_file=10)
    splits.write_splits(pairs_df, str(tmp_path), splits.count_splits(pairs_df), layout)
    assert [
        len(list((tmp_path / split).glob("*.parquet"))) for split in SPLITS
    ] == expected


def test_compaction_reads_all_data_files_and_preserves_source(
    spark, awkward_dir, tmp_path
):
    table = parquet.read_table(table_path(awkward_dir, "pair_splits"))
    source = tmp_path / "source [1]"
    target = tmp_path / "copy"
    prefixes = [
        "",
        "deeper/",
        "deeper/t.parquet/",
        "_",
        ".",
        "_old/",
        ".d/e/",
        "_run=2/",
        "_old/_",
        "_k=v",
    ]
    for index, split in enumerate(table["split"].to_pylist()):
        for prefix in (prefixes[index % len(prefixes)], "_temporary/0/"):
            path = source / split / f"{prefix}{index}.parquet"
            path.parent.mkdir(parents=True, exist_ok=True)
            parquet.write_table(table.slice(index, 1).drop(["split"]), path)
            (path.parent / "notes.txt").write_text("not Parquet")
    original_mtimes = {path: path.stat().st_mtime_ns for path in source.rglob("*")}

    for _ in range(2):
        compacted_df = maintain_splits.compact_splits(spark, str(source), str(target))

    assert_same_rows(compacted_df.select(table.column_names), PAIR_SPLITS)
    assert Counter(path.parent.name for path in target.rglob("*.parquet")) == {
        "train": 1,
        "val": 1,
        "holdout": 1,
    }
    assert original_mtimes == {
        path: path.stat().st_mtime_ns for path in source.rglob("*")
    }


def test_append_adds_each_new_pair_exactly_once(
    spark, sample_dir, tmp_path, monkeypatch
):
    batch_df = load_table(spark, sample_dir, "utterances")
    root = str(tmp_path)
    unique_df = pairing.unique_pairs(batch_df).select(*pairing.PAIR_COLUMNS).cache()
    existing_df = unique_df.filter("line_no < 3").withColumn("split", F.lit("val"))
    maintain_splits.write_and_verify_splits(existing_df.unionByName(existing_df), root)
    write_splits = splits.write_splits

    def fail_after_one_split(new_df, root, counts, *settings):
        write_splits(new_df, root, {"test": counts["test"]}, *settings)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(splits, "write_splits", fail_after_one_split)
        maintain_splits.append_new_pairs(batch_df, root)
    remaining_df = maintain_splits.append_new_pairs(batch_df, root)

    new_df = PairSettings().with_split(unique_df.filter("line_no >= 3"))
    assert_same_rows(remaining_df, new_df.filter("split != 'test'"))
    assert_same_rows(
        splits.read_splits(spark, root),
        new_df.unionByName(existing_df).unionByName(existing_df),
    )
    assert maintain_splits.append_new_pairs(batch_df, root).isEmpty()
