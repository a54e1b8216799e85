"""Turn chat logs into fine-tuning data, and score a model's answers, on Spark."""

import argparse
import logging
import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnsmith import schemas, storage
from turnsmith.functions.numbers import DEFAULT_SEED
from turnsmith.models.byte_pair import byte_pair_tokenizer
from turnsmith.models.next_word import next_word_models
from turnsmith.models.token_bigram import PORTIONS
from turnsmith.operators import (
    examples,
    exports,
    inference,
    metrics,
    packing,
    scoring,
    training_log,
)
from turnsmith.operators.assembly import TURN_ORDERS, AssemblyRules
from turnsmith.operators.inference import Decoding, ReplyModel, Tokenizer
from turnsmith.operators.pairing import PairRules
from turnsmith.operators.sampling import SAMPLE_CAPS
from turnsmith.plans import (
    convert_logs,
    curate_chats,
    end_to_end,
    evaluation,
    maintain_splits,
    merge_logs,
    prepare_pairs,
    train_models,
    training_curves,
    training_data,
)
from turnsmith.plans.curate_chats import CurationSettings
from turnsmith.plans.prepare_pairs import PairSettings
from turnsmith.queries.catalog import catalog
from turnsmith.session import build_session
from turnsmith.sources.export_folder import read_export_folder
from turnsmith.sources.splits import FileLayout
from turnsmith.sources.tables import read_validated_table, write_table
from turnsmith.sources.utterances import read_utterances
from turnsmith.streaming.chats import ChatAssembler, ChatFilter
from turnsmith.streaming.corpus import CorpusProfile, LogIngestion, LogTreeIngestion
from turnsmith.streaming.job import StreamingJob
from turnsmith.streaming.models import (
    AnswerEvaluator,
    CheckpointTracker,
    RunFolderTracker,
)
from turnsmith.streaming.pairs import PairBuilder, PairDeduplicator

Command = Callable[[SparkSession, Namespace], bool | None]
"""Runs a job. It returns false if the job's output did not verify."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The status is 1 if its output did not verify; errors are raised."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("turnsmith").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"turnsmith {args.command}"
    )
    storage.require_disjoint_paths(spark, args.input, args.output)
    return 1 if args.run(spark, args) is False else 0


def _convert(spark: SparkSession, args: Namespace) -> bool:
    """Convert a tree of tab-separated chat logs into a table of utterances."""
    inventory = (
        read_validated_table(spark, args.inventory, "file_path string")
        if args.inventory
        else None
    )
    return convert_logs.convert_log_tree(
        spark, args.input, args.output, inventory
    ).verified


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Record new and re-delivered log files as changes to a table of utterances."""
    merge_logs.merge_log_tree(spark, args.input, args.utterances, args.output)


def _prepare(spark: SparkSession, args: Namespace) -> bool:
    """Turn utterances into clean, unique pairs in train, val and test folders."""
    settings = _build_pair_settings(args)
    return prepare_pairs.prepare_pair_splits(
        spark, args.input, args.output, settings, args.changes
    ).verified


def _append(spark: SparkSession, args: Namespace) -> None:
    """Add the unknown pairs of new utterances to existing split folders."""
    maintain_splits.append_new_pairs(
        read_utterances(spark, args.input), args.output, _build_pair_settings(args)
    )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Copy each split's scattered Parquet files into a few."""
    maintain_splits.compact_splits(spark, args.input, args.output, args.files)


def _curate(spark: SparkSession, args: Namespace) -> bool:
    """Assemble pair splits into chats, score and sample them, and export CSV files."""
    return curate_chats.curate_chat_exports(
        spark, args.input, args.output, _build_curation_settings(args)
    ).verified


def _run(spark: SparkSession, args: Namespace) -> None:
    """Convert, prepare and curate in one run that resumes after a stop."""
    end_to_end.logs_to_chat_exports(
        spark,
        args.input,
        args.output,
        _build_pair_settings(args),
        _build_curation_settings(args),
        args.packed,
    )


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load CSV exports into one table of training texts, rejecting broken files."""
    training_data.load_export_folder(spark, args.input, args.output)


def _pack(spark: SparkSession, args: Namespace) -> None:
    """Tokenize the train and val exports and pack them into training blocks."""
    tokenizer = _tokenizer(spark, args)
    limits = dict(zip(schemas.SPLITS, args.first or ()))
    training_data.build_training_blocks(
        spark, args.input, args.output, tokenizer, args.block_tokens, limits
    )


def _bigram(spark: SparkSession, args: Namespace) -> None:
    """Show how a token bigram model's validation loss falls with the amount of training data."""
    blocks = read_validated_table(spark, args.input, schemas.TRAINING_BLOCKS)
    prior = None
    if args.prior:
        storage.require_disjoint_paths(spark, args.prior, args.output)
        prior = read_validated_table(spark, args.prior, schemas.TOKEN_TRANSITIONS)
    train_models.bigram_learning_curve(
        blocks, args.output, args.token_ids, prior, args.portions
    )


def _learn(spark: SparkSession, args: Namespace) -> None:
    """Learn an extractive reply model from the train chats and score it on the others."""
    train_models.train_reply_model(
        _read_chats(spark, args.input, args.csv), args.output
    )


def _assess(spark: SparkSession, args: Namespace) -> None:
    """Evaluate a saved reply model beside other models, on the test chats and the probe questions."""
    storage.require_disjoint_paths(spark, args.saved, args.output)
    chats = _read_eval_chats(spark, args)
    probes = read_validated_table(spark, args.probes, schemas.PROBE_QUESTIONS)
    evaluation.evaluate_saved_model(
        args.saved,
        chats,
        probes,
        _get_model_loaders(spark, args),
        args.output,
        _build_decoding_settings(args),
        args.baseline,
    )


def _curves(spark: SparkSession, args: Namespace) -> None:
    """Turn the trainer states of training runs into loss curves and best checkpoints."""
    training_curves.training_curve_report(
        spark, args.input, args.output, args.selected_step, args.non_finite
    )


def _divergence(spark: SparkSession, args: Namespace) -> None:
    """Show where each training run stopped being finite, and its best checkpoint with a finite loss."""
    training_curves.training_divergence_report(spark, args.input, args.output)


def _generate(spark: SparkSession, args: Namespace) -> None:
    """Let models answer the test chats and store their answers."""
    evaluation.store_replies(
        _read_eval_chats(spark, args),
        _get_model_loaders(spark, args),
        args.output,
        _build_decoding_settings(args),
    )


def _evaluate(spark: SparkSession, args: Namespace) -> None:
    """Let models answer the test chats and report their overlap, relevance and agreement."""
    chats = _read_eval_chats(spark, args)
    models = _get_model_loaders(spark, args)
    evaluation.evaluate_checkpoints(
        chats,
        models,
        args.output,
        _build_decoding_settings(args),
        baseline=args.baseline,
    )


def _score(spark: SparkSession, args: Namespace) -> None:
    """Evaluate stored answers against the test chats."""
    answers = read_validated_table(spark, args.answers, schemas.MODEL_ANSWERS)
    evaluation.evaluate_stored_answers(
        _read_eval_chats(spark, args), answers, args.output, baseline=args.baseline
    )


def _select(spark: SparkSession, args: Namespace) -> None:
    """Rank checkpoints by their stored answers to the same test chats."""
    answers = read_validated_table(spark, args.answers, schemas.MODEL_ANSWERS)
    ranking = evaluation.select_checkpoint(
        _read_eval_chats(spark, args), answers, baseline=args.baseline
    )
    write_table(ranking, args.output).orderBy(F.asc_nulls_last("place")).show()


def _probe(spark: SparkSession, args: Namespace) -> None:
    """Ask models a table of questions and store each answer beside the expected one."""
    probes = read_validated_table(spark, args.input, schemas.PROBE_QUESTIONS)
    write_table(
        inference.answer_probes(
            probes, _get_model_loaders(spark, args), _build_decoding_settings(args)
        ),
        args.output,
    )


_STREAMS: dict[str, Callable[[SparkSession, Namespace], StreamingJob]] = {
    "ingest": lambda spark, args: (LogIngestion if args.packed else LogTreeIngestion)(
        spark, args.output
    ),
    "profile": lambda spark, args: CorpusProfile(spark, args.output),
    "pairs": lambda spark, args: PairBuilder(
        spark, args.output, _build_pair_rules(args)
    ),
    "dedup": lambda spark, args: PairDeduplicator(spark, args.output),
    "assemble": lambda spark, args: ChatAssembler(
        spark, args.output, _build_chat_settings(args)
    ),
    "filter": lambda spark, args: ChatFilter(
        spark, args.output, _build_chat_settings(args)
    ),
    "evaluate": lambda spark, args: AnswerEvaluator(
        spark, args.output, _read_test_chats(spark, args.chats, args.csv)
    ),
    "checkpoints": lambda spark, args: (
        CheckpointTracker if args.packed else RunFolderTracker
    )(spark, args.output),
}


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a table current as files arrive in a folder."""
    if (args.job == "evaluate") != bool(args.chats):
        raise ValueError("--chats goes with --job evaluate, and only with that")
    _STREAMS[args.job](spark, args).follow(args.input, args.files_per_batch, args.every)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query or report on a data folder and store its result."""
    write_table(catalog()[args.name](spark, args.input), args.output).show()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="turnsmith", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def command(
        run: Command, paths: str, *groups: Callable[[ArgumentParser], None]
    ) -> Callable:
        """Register ``run`` under its own name, and return the function that adds an option to it."""
        own = commands.add_parser(
            run.__name__.lstrip("_"),
            help=run.__doc__,
            description=run.__doc__,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        for name, shown in zip(("input", "output"), paths.split(), strict=True):
            own.add_argument(name, metavar=shown)
        for add_group in groups:
            add_group(own)
        own.set_defaults(run=run)
        return own.add_argument

    option = command(_convert, "LOG_DIR UTTERANCES")
    option(
        "--inventory",
        help="table of the logs' relative paths in file_path, instead of listing them",
    )
    option = command(_merge, "LOG_DIR CHANGES_DIR")
    option(
        "--utterances", required=True, help="the converted table, which is only read"
    )
    option = command(_prepare, "UTTERANCES SPLITS_DIR", _pair_options, _seed_option)
    option("--changes", help="folder of changes that merge recorded")
    command(_append, "UTTERANCES SPLITS_DIR", _pair_options, _seed_option)
    option = command(_compact, "SPLITS_DIR OUTPUT_DIR")
    option(
        "--files",
        type=int,
        help="files per split; else one for every four million rows",
    )
    command(_curate, "SPLITS_DIR OUTPUT_DIR", _curation_options, _seed_option)
    option = command(
        _run, "LOG_DIR OUTPUT_DIR", _pair_options, _curation_options, _seed_option
    )
    option(
        "--packed",
        action="store_true",
        help="the logs are a Parquet table of paths and bytes",
    )
    command(_load, "EXPORTS_DIR TEXTS")
    option = command(_pack, "EXPORTS_DIR OUTPUT_DIR", _tokenizer_options)
    option(
        "--block-tokens",
        type=int,
        default=packing.BLOCK_TOKENS,
        help="tokens per block",
    )
    option(
        "--first",
        type=int,
        nargs=2,
        metavar="N",
        help="only so many train and val records",
    )
    option = command(_bigram, "BLOCKS OUTPUT_DIR")
    option(
        "--token-ids",
        type=int,
        required=True,
        help="size of the tokenizer's vocabulary",
    )
    option(
        "--prior",
        help="transition counts to start from, such as an earlier run's model",
    )
    option(
        "--portions",
        type=int,
        default=PORTIONS,
        help="equal parts in which the training data is added",
    )
    command(_learn, "CHATS OUTPUT_DIR", _csv_option)
    option = command(
        _assess, "CHATS OUTPUT_DIR", _example_options, _model_options, _baseline_option
    )
    option("--saved", required=True, help="the folder model that learn wrote")
    option("--probes", required=True, help="table of questions")
    option = command(_curves, "RUNS_DIR OUTPUT_DIR")
    option(
        "--selected-step",
        type=int,
        default=training_log.SELECTED_STEP,
        help="checkpoint to mark",
    )
    option(
        "--non-finite",
        action="store_true",
        help="accept states that hold NaN or Infinity",
    )
    command(_divergence, "RUNS_DIR REPORT")
    command(_generate, "CHATS ANSWERS", _example_options, _model_options)
    command(
        _evaluate,
        "CHATS OUTPUT_DIR",
        _example_options,
        _model_options,
        _baseline_option,
    )
    option = command(_score, "CHATS OUTPUT_DIR", _example_options, _baseline_option)
    option("--answers", required=True, help="table of answers, as generate writes it")
    option = command(_select, "CHATS RANKING", _example_options, _baseline_option)
    option("--answers", required=True, help="table of answers, as generate writes it")
    command(_probe, "QUESTIONS ANSWERS", _model_options)
    option = command(_query, "DATA_DIR RESULT")
    option(
        "--name",
        choices=catalog(),
        metavar="NAME",
        required=True,
        help="one of %(choices)s",
    )
    option = command(
        _stream,
        "INBOX_DIR OUTPUT_DIR",
        _pair_limit_options,
        _chat_rule_options,
        _csv_option,
    )
    option("--job", choices=_STREAMS, required=True)
    option(
        "--every",
        help="keep running at this interval, like '1 minute'; else stop when caught up",
    )
    option("--files-per-batch", type=int, help="most files in one batch")
    option(
        "--packed",
        action="store_true",
        help="logs or trainer states arrive as Parquet tables",
    )
    option("--chats", help="the chats that the answers refer to")
    return parser


def _seed_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--seed", type=int, default=DEFAULT_SEED, help="seed of all random choices"
    )


def _pair_limit_options(parser: ArgumentParser) -> None:
    option = parser.add_argument_group("usable pairs").add_argument
    option(
        "--max-gap",
        type=int,
        default=PairRules.max_gap_seconds,
        help="longest reply delay in seconds",
    )
    option(
        "--max-chars",
        type=int,
        default=PairRules.max_chars,
        help="most characters in a pair",
    )


def _build_pair_rules(args: Namespace) -> PairRules:
    return PairRules(max_gap_seconds=args.max_gap, max_chars=args.max_chars)


def _pair_options(parser: ArgumentParser) -> None:
    _pair_limit_options(parser)
    option = parser.add_argument_group("splits").add_argument
    option(
        "--speaker-change",
        action="store_true",
        help="drop speakers who answer themselves",
    )
    option(
        "--weights",
        type=float,
        nargs=3,
        default=PairSettings.weights,
        help="of train, val and test",
    )
    option(
        "--whole-dialogues", action="store_true", help="keep each dialogue in one split"
    )
    option(
        "--files",
        type=int,
        help="files per split; else eight, or one for every four million rows",
    )
    option("--compression", default=FileLayout.compression, help="Parquet codec")


def _build_pair_settings(args: Namespace) -> PairSettings:
    rules = replace(_build_pair_rules(args), require_speaker_change=args.speaker_change)
    layout = FileLayout(args.files, args.compression)
    return PairSettings(
        rules, tuple(args.weights), args.seed, args.whole_dialogues, layout
    )


def _chat_rule_options(parser: ArgumentParser) -> None:
    option = parser.add_argument_group("chats").add_argument
    option(
        "--order",
        choices=TURN_ORDERS,
        default=AssemblyRules.order,
        help="what orders a chat's turns",
    )
    option(
        "--turn-cap",
        type=int,
        default=AssemblyRules.turn_cap,
        help="last turns to keep; 0 for all",
    )
    option(
        "--system-prompt",
        default=AssemblyRules.system_prompt,
        help="body of the system block",
    )
    option(
        "--content-only",
        action="store_true",
        help="score whole words in the messages only",
    )
    option(
        "--threshold",
        type=float,
        default=scoring.QUALITY_THRESHOLD,
        help="lowest score that passes",
    )


def _build_chat_settings(args: Namespace) -> CurationSettings:
    assembly = AssemblyRules(
        args.order, args.turn_cap or None, system_prompt=args.system_prompt
    )
    rules = scoring.CONTENT_ONLY if args.content_only else scoring.ScoringRules()
    return CurationSettings(assembly, rules, args.threshold)


def _curation_options(parser: ArgumentParser) -> None:
    _chat_rule_options(parser)
    caps = list(SAMPLE_CAPS.values())
    parser.add_argument(
        "--caps",
        type=int,
        nargs=3,
        default=caps,
        help="chats to export for train, val and test",
    )


def _build_curation_settings(args: Namespace) -> CurationSettings:
    return replace(
        _build_chat_settings(args),
        caps=dict(zip(schemas.SPLITS, args.caps)),
        seed=args.seed,
    )


def _tokenizer_options(parser: ArgumentParser) -> None:
    option = parser.add_mutually_exclusive_group(required=True).add_argument
    option("--vocabulary", help="table of byte-pair pieces")
    option("--tokenizer", metavar="MODULE:NAME", help="your own tokenizer loader")


def _tokenizer(spark: SparkSession, args: Namespace) -> Callable[[], Tokenizer]:
    if args.tokenizer:
        return pkgutil.resolve_name(args.tokenizer)
    return byte_pair_tokenizer(
        read_validated_table(spark, args.vocabulary, schemas.TOKEN_VOCAB)
    )


def _model_options(parser: ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True).add_argument
    source("--model-table", help="table of next-word models")
    source(
        "--models",
        metavar="MODULE:NAME",
        help="your own mapping from model names to loaders",
    )
    parser.add_argument(
        "--max-new-tokens",
        type=int,
        default=Decoding.max_new_tokens,
        help="reply limit",
    )
    parser.add_argument(
        "--temperature", type=float, default=Decoding.temperature, help="0 is greedy"
    )
    _seed_option(parser)


def _get_model_loaders(
    spark: SparkSession, args: Namespace
) -> Mapping[str, Callable[[], ReplyModel]]:
    if args.models:
        return pkgutil.resolve_name(args.models)
    return next_word_models(
        read_validated_table(spark, args.model_table, schemas.REPLY_MODELS)
    )


def _build_decoding_settings(args: Namespace) -> Decoding:
    return Decoding(args.max_new_tokens, args.temperature, args.seed)


def _baseline_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--baseline",
        default=metrics.BASELINE_MODEL,
        help="model to compare the others with",
    )


def _csv_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--csv", action="store_true", help="the chats are a folder of CSV exports"
    )


def _example_options(parser: ArgumentParser) -> None:
    _csv_option(parser)
    parser.add_argument(
        "--good-references", action="store_true", help="skip questions, links and stubs"
    )
    parser.add_argument(
        "--first", type=int, metavar="N", help="only the first N usable chats"
    )


def _read_chats(spark: SparkSession, path: str, csv: bool) -> DataFrame:
    if csv:
        return exports.as_chat_examples(read_export_folder(spark, path))
    return read_validated_table(spark, path, schemas.CHAT_EXAMPLES, spread=True)


def _read_test_chats(spark: SparkSession, path: str, csv: bool) -> DataFrame:
    return _read_chats(spark, path, csv).filter(F.col("split") == schemas.TEST)


def _read_eval_chats(spark: SparkSession, args: Namespace) -> DataFrame:
    chats = _read_test_chats(spark, args.input, args.csv)
    if args.good_references:
        chats = examples.split_last_reply(chats).filter(examples.is_good_reference())
    return examples.take_through_nth_usable(chats, args.first) if args.first else chats
