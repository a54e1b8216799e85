"""A word-level bigram reply model backed by a table of logits."""

import math
import random
from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame

from turnsmith.functions.chat import EOT, MARKERS, REPLY_PREFIX
from turnsmith.operators.inference import Decoding, ReplyModel
from turnsmith.sources.model_tables import MAX_BROADCAST_ROWS, distribute_rows


class NextWordModel:
    """Generates from the last in-vocabulary word of the context, falling back to the empty string.

    Generation stops at EOT, at a word without successors or at the token limit.
    """

    def __init__(self, transitions: Iterable[tuple[str, str, float]]) -> None:
        self._successors: dict[str, list[tuple[str, float]]] = defaultdict(list)
        for word, next_word, logit in sorted(
            transitions, key=lambda row: (-row[2], row[1])
        ):
            self._successors[word].append((next_word, logit))

    def __call__(
        self, prompts: list[str], seeds: list[int], decoding: Decoding
    ) -> list[str]:
        start_words = map(self._starting_word, prompts)
        return [
            self._continue(word, seed, decoding)
            for word, seed in zip(start_words, seeds)
        ]

    def _starting_word(self, prompt: str) -> str:
        context = prompt.removesuffix(REPLY_PREFIX)
        for marker in MARKERS:
            context = context.replace(marker, " ")
        return next(
            (word for word in reversed(context.split()) if word in self._successors), ""
        )

    def _continue(self, word: str, seed: int, decoding: Decoding) -> str:
        rng = random.Random(seed) if decoding.temperature else None
        reply: list[str] = []
        while len(reply) < decoding.max_new_tokens and (
            candidates := self._successors.get(word)
        ):
            word, max_logit = candidates[0]
            if rng:
                weights = [
                    math.exp((logit - max_logit) / decoding.temperature)
                    for _, logit in candidates
                ]
                word, _ = rng.choices(candidates, weights)[0]
            if word == EOT:
                break
            reply.append(word)
        return " ".join(reply)


def next_word_models(
    table: DataFrame, max_broadcast: int = MAX_BROADCAST_ROWS
) -> dict[str, Callable[[], ReplyModel]]:
    """Return a loader for each model in a (model_name, word, next_word, logit) table."""
    load_rows = distribute_rows(
        table.select("model_name", "word", "next_word", "logit"), max_broadcast
    )

    def load_model(name: str) -> NextWordModel:
        return NextWordModel(row[1:] for row in load_rows() if row[0] == name)

    model_names = sorted(
        name for (name,) in table.select("model_name").distinct().collect()
    )
    return {name: partial(load_model, name) for name in model_names}
