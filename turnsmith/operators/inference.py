"""Batch inference and tokenization with caller-supplied models and tokenizers.

Both are passed as *loaders*: zero-argument functions called once per task. Weights are therefore
loaded on the executors, and only one text column is sent to the Python workers, in Arrow batches.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnsmith.functions.chat import generation_prompt
from turnsmith.functions.numbers import DEFAULT_SEED, seeded_hash
from turnsmith.functions.text import strip

SAMPLING_TEMPERATURE = 0.1

_TEXTS_PER_CALL = 512


@dataclass(frozen=True)
class Decoding:
    """Decoding settings for reply generation."""

    max_new_tokens: int = 150
    temperature: float = 0.0
    """Zero selects greedy decoding."""
    seed: int = DEFAULT_SEED
    prompts_per_call: int = 64

    def __post_init__(self) -> None:
        if self.temperature < 0 or self.max_new_tokens < 0 or self.prompts_per_call < 1:
            raise ValueError(f"Impossible decoding settings: {self}")


ReplyModel = Callable[[list[str], list[int], Decoding], Sequence[str]]
"""Takes prompts, a random seed per prompt and decoding settings, and returns one reply per prompt."""

Tokenizer = Callable[[list[str]], Sequence[Sequence[int]]]
"""Takes a batch of texts and returns the token ids for each."""


def generate_replies(
    prompts: DataFrame,
    model_loaders: Mapping[str, Callable[[], ReplyModel]],
    decoding: Decoding = Decoding(),
    key: str = "example_id",
) -> DataFrame:
    """Generate one row per ``prompt`` and model, with ``model_name`` and the stripped ``prediction``.

    Each prompt's seed is derived from the decoding seed, the model name and the row's ``key``, so
    sampling is reproducible. Each model runs in separate tasks, so no worker holds two models at once.
    """
    blank = F.lit("")
    predictions = prompts.limit(0).withColumns(
        {"model_name": blank, "prediction": blank}
    )
    for name, load_model in model_loaders.items():
        seed = seeded_hash(f"reply:{name}", decoding.seed, key)
        reply = F.coalesce(
            strip(_reply_column(load_model, decoding, F.col("prompt"), seed)), blank
        )
        predictions = predictions.unionByName(
            prompts.withColumns({"model_name": F.lit(name), "prediction": reply})
        )
    return predictions


def answer_probes(
    probes: DataFrame,
    model_loaders: Mapping[str, Callable[[], ReplyModel]],
    decoding: Decoding = Decoding(),
) -> DataFrame:
    """Prompt every model with each ``question``, without a system or user block."""
    prompts = probes.withColumn("prompt", generation_prompt(F.col("question")))
    predictions = generate_replies(prompts, model_loaders, decoding, key="probe_id")
    return predictions.select(
        "probe_id", "model_name", "question", "expected", "prompt", "prediction"
    )


def tokenize(
    df: DataFrame, load_tokenizer: Callable[[], Tokenizer], text_col: str = "full_text"
) -> DataFrame:
    """Add each text's untruncated ``token_ids`` and their count ``n_tokens``; both are null for null text."""

    @F.arrow_udf("array<bigint>")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = load_tokenizer()
        return (_encode(tokenizer, batch) for batch in batches)

    tokenized = df.withColumn("token_ids", token_ids(text_col))
    return tokenized.withColumn("n_tokens", F.array_size("token_ids"))


def tokenize_runs(
    df: DataFrame,
    load_tokenizer: Callable[[], Tokenizer],
    text_col: str,
    is_run_start: Column,
) -> DataFrame:
    """Like ``tokenize``, but also add ``tokens_before``: the row's token offset within its run.

    A run's rows must be consecutive within one partition, as rows exploded from a single row are.
    """

    @F.arrow_udf("struct<token_ids: array<bigint>, tokens_before: bigint>")
    def encode_runs(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        tokenizer, running_total = load_tokenizer(), 0
        for texts, start_flags in batches:
            ids, offsets = _encode(tokenizer, texts), []
            for n_tokens, is_start in zip(
                ids.value_lengths().to_pylist(), start_flags.to_pylist()
            ):
                offsets.append(0 if is_start else running_total)
                running_total = offsets[-1] + (n_tokens or 0)
            yield pa.StructArray.from_arrays(
                [ids, pa.array(offsets, pa.int64())], ["token_ids", "tokens_before"]
            )

    tokenized = df.withColumn(
        "_placed", encode_runs.asNondeterministic()(text_col, is_run_start)
    ).select("*", "_placed.*")
    return tokenized.withColumn("n_tokens", F.array_size("token_ids")).drop("_placed")


def _encode(tokenizer: Tokenizer, batch: pa.Array) -> pa.ListArray:
    chunks, ids_type = [], pa.list_(pa.int64())
    for texts in _iter_batches(batch, _TEXTS_PER_CALL):
        encoded = zip(texts, tokenizer([text or "" for text in texts]), strict=True)
        chunks.append(
            pa.array([None if text is None else ids for text, ids in encoded], ids_type)
        )
    return pa.chunked_array(chunks, ids_type).combine_chunks()


def _reply_column(
    load_model: Callable[[], ReplyModel],
    decoding: Decoding,
    prompt: Column,
    seed: Column,
) -> Column:
    @F.arrow_udf("string")
    def reply(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        model = load_model()
        for batch in batches:
            replies = []
            for prompts, seeds in zip(
                *(_iter_batches(column, decoding.prompts_per_call) for column in batch)
            ):
                answers = list(model(prompts, seeds, decoding))
                if len(answers) != len(prompts):
                    raise ValueError(
                        f"A model gave {len(answers)} replies to {len(prompts)} prompts"
                    )
                replies += answers
            yield pa.array(replies, pa.string())

    return reply(prompt, seed)


def _iter_batches(values: pa.Array, batch_size: int) -> Iterator[list]:
    return (
        values.slice(start, batch_size).to_pylist()
        for start in range(0, len(values), batch_size)
    )
