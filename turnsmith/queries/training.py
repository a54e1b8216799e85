"""Queries on training data and training logs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnsmith.models.byte_pair import byte_pair_tokenizer, vocabulary_size
from turnsmith.operators import chat_reports, exports, packing, training_log
from turnsmith.operators.inference import Tokenizer, tokenize
from turnsmith.plans import train_models, training_curves, training_data
from turnsmith.schemas import TEST
from turnsmith.scratch import create_scratch_dir
from turnsmith.sources.tables import load_table


def read_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the texts of all valid CSV exports into one table and report the rejected files."""
    return training_data.load_export_files(
        _load_export_files(spark, data_dir), create_scratch_dir(spark, "texts")
    )


def audit_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the exports before training: file, row and null text counts, size and a sample."""
    return exports.audit_exports(
        exports.summarise_files(_load_export_files(spark, data_dir))
    )


def load_training_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first 10,000 train and 2,000 val records and all test records, for a short run."""
    return exports.load_subset(_load_export_files(spark, data_dir))


def tokenize_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chat's token ids and token count."""
    return _load_tokenized_chats(spark, data_dir).select(
        "example_id", "token_ids", "n_tokens"
    )


def token_estimate_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the four-characters-per-token estimate with the actual token counts in each split."""
    chats = _load_tokenized_chats(spark, data_dir).filter(
        F.col("full_text").isNotNull()
    )
    return chat_reports.token_estimate_error(chat_reports.with_estimated_tokens(chats))


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack each split into 2048-token blocks and return each chat segment's block and offsets."""
    lengths = _load_tokenized_chats(spark, data_dir).select(
        "example_id", "split", "n_tokens"
    )
    segments = packing.pack_sequences(lengths, ["example_id"])
    return segments.select(
        "example_id", "block_no", "split", "block_offset", "chat_offset", "n_tokens"
    )


def build_training_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize and pack the train and val exports, and return the written blocks."""
    files = _load_export_files(spark, data_dir)
    load_tokenizer = _tokenizer(spark, data_dir)
    return training_data.pack_export_files(
        files, create_scratch_dir(spark, "blocks"), load_tokenizer
    ).blocks


def bigram_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored token bigram model's validation loss after each additional 10% of the train exports."""
    prior = load_table(spark, data_dir, "token_transitions")
    (max_token_id,) = prior.agg(F.max(F.greatest("token", "next_token"))).first()
    vocab_size = max(
        vocabulary_size(load_table(spark, data_dir, "token_vocab")),
        (max_token_id or 0) + 1,
    )
    blocks = build_training_blocks(spark, data_dir)
    return train_models.bigram_learning_curve(
        blocks, create_scratch_dir(spark, "curve"), vocab_size, prior
    ).losses


def learn_reply_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an extractive reply model on the training chats and score its test answers."""
    chats = load_table(spark, data_dir, "chat_examples", spread=True)
    answers = train_models.train_reply_model(
        chats, create_scratch_dir(spark, "replies")
    ).answers
    test_answers = answers.filter(F.col("split") == TEST)
    return test_answers.select(
        "example_id", "reference_answer", "prediction", "rouge_l"
    )


def read_training_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each run's events from its latest readable checkpoint and report the other checkpoints."""
    return training_curves.load_training_log(
        _load_trainer_states(spark, data_dir), create_scratch_dir(spark, "log")
    )


def training_curve_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each run's loss curves, flagging the best and the selected checkpoint."""
    states = _load_trainer_states(spark, data_dir)
    return training_curves.report_on_states(
        states, create_scratch_dir(spark, "curves")
    ).curves


def best_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each evaluated run's lowest validation loss and its loss at the selected step."""
    histories = training_log.latest_histories(
        training_log.parse_states(_load_trainer_states(spark, data_dir))
    )
    evaluated_runs = training_log.summarise_runs(histories).filter(F.col("n_evals") > 0)
    return evaluated_runs.select(
        "run_id", "n_evals", "best_step", "best_loss", "selected_loss"
    )


def _load_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "export_files", spread=True)


def _load_trainer_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "trainer_states", spread=True)


def _tokenizer(spark: SparkSession, data_dir: str) -> Callable[[], Tokenizer]:
    return byte_pair_tokenizer(load_table(spark, data_dir, "token_vocab"))


def _load_tokenized_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    chats = load_table(spark, data_dir, "chat_examples", spread=True)
    return tokenize(chats, _tokenizer(spark, data_dir))
