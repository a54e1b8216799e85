"""The commands, chained as a user would chain them. The logs here are made up for the tests."""

import shlex

import pytest

from tests.awkward_tables import make_support_log
from tests.helpers import read_exported_texts, write_files
from turnsmith.cli import main


def run(command: str) -> None:
    assert main(shlex.split(command)) == 0


@pytest.fixture(scope="module")
def work(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("commands")
    write_files(
        root / "logs",
        [(f"{n}.tsv", make_support_log(f"topic {n}", 6)) for n in range(40)],
    )
    write_files(root / "new", [("late.tsv", make_support_log("a late topic", 6))])
    run(f"convert {root}/logs {root}/utterances")
    run(f"merge {root}/new {root}/changes --utterances {root}/utterances")
    run(
        f"prepare {root}/utterances {root}/pairs --changes {root}/changes --whole-dialogues --weights 2 1 1"
    )
    run(
        f"curate {root}/pairs {root}/curated --order time --turn-cap 3 --caps 8 4 4 --system-prompt 'Be kind.'"
    )
    return root


def test_pipeline_exports_chats_from_logs(spark, work):
    texts = read_exported_texts(work / "curated/exports")
    assert {split: len(split_texts) for split, split_texts in texts.items()} == {
        "train": 8,
        "val": 4,
        "test": 4,
    }
    assert all("Be kind." in text and "part 1" not in text for text in texts["train"])
    run(f"append {work}/utterances {work}/pairs")
    run(f"compact {work}/pairs {work}/compact")
    assert spark.read.parquet(*map(str, (work / "compact").iterdir())).count() == 41 * 5


def test_pack_and_bigram_produce_learning_curve(spark, work, awkward_dir):
    run(
        f"pack {work}/curated/exports {work}/packed --vocabulary {awkward_dir}/token_vocab.parquet"
    )
    run(f"bigram {work}/packed/blocks {work}/bigram --token-ids 300 --portions 2")
    _, *points = (work / "bigram/_reports/learning_curve.csv").read_text().split()
    first, middle, last = (float(point.split(",")[-1]) for point in points)
    assert first > middle > last


def test_reports_on_diverged_training_run(spark, tmp_path):
    state = '{"log_history": [{"step": 10, "eval_loss": 2.5}, {"step": 20, "eval_loss": NaN}]}'
    runs_dir = write_files(
        tmp_path / "runs", [("first/checkpoint-20/trainer_state.json", state)]
    )
    run(f"curves {runs_dir} {tmp_path}/curves --selected-step 10 --non-finite")
    assert spark.read.parquet(f"{tmp_path}/curves/runs").first() == (
        "first",
        20,
        2,
        2,
        10,
        2.5,
        2.5,
    )
    run(f"divergence {runs_dir} {tmp_path}/divergence")
    assert spark.read.parquet(f"{tmp_path}/divergence").first().first_bad_step == 20


def test_evaluation_commands_run_on_exports(spark, work, awkward_dir):
    exports_dir = f"{work}/curated/exports"
    model_args = f"--model-table {awkward_dir}/reply_models.parquet"
    run(
        f"evaluate {exports_dir} {work}/evaluation --csv --first 3 --good-references {model_args}"
    )
    assert spark.read.parquet(f"{work}/evaluation/answers").count() == 2 * 3
    run(f"generate {exports_dir} {work}/answers --csv --temperature 0.1 {model_args}")
    run(f"score {exports_dir} {work}/scored --csv --answers {work}/answers")
    assert "base,4,0,0,0," in (work / "scored/_reports/summary.csv").read_text()
    run(f"select {exports_dir} {work}/ranking --csv --answers {work}/answers")
    assert (
        spark.read.parquet(f"{work}/ranking").filter("is_selected").first().n_shared
        == 4
    )
    run(f"probe {awkward_dir}/probe_questions.parquet {work}/probes {model_args}")
    assert spark.read.parquet(f"{work}/probes").count() == 2 * 4


def test_stream_processes_backlog_and_terminates(spark, work):
    run(f"stream {work}/pairs {work}/unique --job dedup --files-per-batch 16")
    assert spark.read.parquet(f"{work}/unique/pairs").count() == 41 * 5


def test_pack_limits_records_per_split(spark, work, awkward_dir):
    run(
        f"pack {work}/curated/exports {work}/short --first 2 1 --vocabulary {awkward_dir}/token_vocab.parquet"
    )
    blocks = spark.read.parquet(f"{work}/short/blocks").collect()
    assert {block.split: block.n_chats for block in blocks} == {"train": 2, "val": 1}


def test_runs_query_by_name(spark, awkward_dir, tmp_path):
    run(f"query {awkward_dir} {tmp_path} --name split_counts")
    assert spark.read.parquet(str(tmp_path)).columns == ["split", "n_pairs", "pct"]


def test_load_learn_and_assess_run_on_exports(spark, work, awkward_dir):
    run(f"load {work}/curated/exports {work}/texts")
    assert spark.read.parquet(f"{work}/texts").count() == 8 + 4 + 4
    run(f"learn {work}/curated/exports {work}/learned --csv")
    assert spark.read.parquet(f"{work}/learned/answers").count() == 4 + 4
    table_args = f"--model-table {awkward_dir}/reply_models.parquet --probes {awkward_dir}/probe_questions.parquet"
    run(
        f"assess {work}/curated/exports {work}/assessed --csv --saved {work}/learned/model {table_args}"
    )
    assert spark.read.parquet(f"{work}/assessed/probes").count() == 3 * 4


def test_loads_models_from_custom_module(spark, awkward_dir, tmp_path, monkeypatch):
    module_source = "MODELS = {'parrot': lambda: lambda prompts, seeds, decoding: ['hello'] * len(prompts)}"
    monkeypatch.syspath_prepend(
        write_files(tmp_path / "code", [("own_models.py", module_source)])
    )
    run(
        f"probe {awkward_dir}/probe_questions.parquet {tmp_path}/answers --models own_models:MODELS"
    )
    answers_df = spark.read.parquet(f"{tmp_path}/answers").select(
        "model_name", "prediction"
    )
    assert answers_df.collect() == [("parrot", "hello")] * 4
