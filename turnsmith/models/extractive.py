"""An extractive reply model, trainable on Spark, that predicts the chat span most likely to recur in the reply.

Support replies repeat the subject of the chat, such as a package or a device. Training estimates how
likely a term is to recur from its rarity, its mention count in the chat and whether it appears in the
opening message. The prediction is the span with the highest expected overlap. This is the baseline
that a fine-tuned model has to beat.
"""

import json
import unicodedata
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnsmith import storage
from turnsmith.functions import chat
from turnsmith.functions.text import strip, word_count
from turnsmith.functions.word_batches import (
    positions_in_groups,
    slice_columns,
    split_words,
)
from turnsmith.operators.joins import join_keys
from turnsmith.scratch import materialize
from turnsmith.session import run_concurrently
from turnsmith.sources.model_tables import distribute_rows
from turnsmith.sources.tables import read_table, write_table

FALLBACK_REPLY = "What exactly is the problem?"

_TABLE_SCHEMAS = {
    "lexicon": "term string, rarity int, reply_share double",
    "lifts": "rarity int, mentions int, in_opening boolean, lift double",
}
_TERM_USAGE_SCHEMA = (
    "term string, mentions int, in_opening boolean, n bigint, n_recurring bigint"
)
_FEATURE_COLUMNS = ["rarity", "mentions", "in_opening"]
# A term of rarity r appears in about one in 3 ** r chats. All rarer terms share the last bucket and are
# not stored, so the lexicon does not grow with the corpus.
_MAX_RARITY = 5
_MAX_MENTIONS = 4
_SMOOTHING = 20
_JOINERS = "\u200c\u200d"


class ReplyStyle(NamedTuple):
    """Hyperparameters that are tuned on held-out chats rather than learned from counts."""

    longest_reply: int = 8
    generic_weight: float = 1.0
    """Weight of a term's prior probability of appearing in a reply. Lower values favor more specific replies."""


@dataclass(frozen=True)
class ExtractiveModel:
    """A fitted model: the learned tables, the mean reply length in words and the reply style."""

    lexicon: DataFrame
    """Common terms, with their rarity and the fraction of replies that contain them."""
    lifts: DataFrame
    """Increase over a term's prior probability of appearing in the reply, given its usage in the chat."""
    reply_words: float
    style: ReplyStyle = ReplyStyle()

    @classmethod
    def fit(cls, examples: DataFrame) -> "ExtractiveModel":
        """Fit the model on examples with ``example_id``, ``context`` and ``reference_answer`` columns."""
        answer = F.col("reference_answer")
        n_examples, reply_words = examples.agg(
            F.count("*"), F.avg(word_count(answer))
        ).first()
        n_examples = max(n_examples, 1)
        # Pre-aggregate within each task so that only per-term counts are shuffled.
        chats = examples.select(
            F.concat(
                F.array(F.make_valid_utf8(answer)), _distinct_messages(F.col("context"))
            ).alias("chat")
        )
        counts = materialize(
            chats.mapInArrow(_count_term_usage, _TERM_USAGE_SCHEMA)
            .groupBy("term", "mentions", "in_opening")
            .agg(F.sum("n").alias("n"), F.sum("n_recurring").alias("n_recurring")),
            "term-uses",
        )
        in_context = F.col("mentions") > 0
        rarity = F.floor(
            F.log(3.0, n_examples / F.sum(F.when(in_context, F.col("n"))))
        ).cast("int")
        reply_share = F.nullifzero(F.sum("n_recurring")) / n_examples
        terms = counts.groupBy("term").agg(
            rarity.alias("rarity"), reply_share.alias("reply_share")
        )
        context_counts = counts.filter(in_context)
        lexicon = materialize(terms.filter(F.col("rarity") < _MAX_RARITY), "lexicon")
        excess_count = F.sum(F.col("n_recurring") - F.col("n") * F.col("reply_share"))
        # Floating-point sums are order-dependent. Round so that this noise cannot break ties between replies.
        lift = F.round(excess_count / (F.sum("n") + _SMOOTHING), 9)
        lifts = (
            _with_lexicon(context_counts, lexicon)
            .groupBy(_FEATURE_COLUMNS)
            .agg(lift.alias("lift"))
        )
        return cls(lexicon, materialize(lifts, "lifts"), reply_words or 0.0)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "ExtractiveModel":
        """Load a model that ``save`` wrote to ``model_dir``."""
        tables = {
            name: read_table(spark, storage.join_path(model_dir, name), schema)
            for name, schema in _TABLE_SCHEMAS.items()
        }
        settings = json.loads(
            storage.read_text(spark, storage.join_path(model_dir, "settings.json"))
        )
        return cls(
            **tables,
            reply_words=settings.pop("reply_words"),
            style=ReplyStyle(**settings)
        )

    def save(self, model_dir: str) -> None:
        """Write the model to ``model_dir``, overwriting any existing model."""
        spark = self.lexicon.sparkSession
        paths = {name: storage.join_path(model_dir, name) for name in _TABLE_SCHEMAS}
        run_concurrently(
            spark, [partial(write_table, getattr(self, n), p) for n, p in paths.items()]
        )
        settings = json.dumps({"reply_words": self.reply_words, **self.style._asdict()})
        storage.write_text(
            spark, storage.join_path(model_dir, "settings.json"), settings
        )

    def answer(self, examples: DataFrame) -> DataFrame:
        """Add a ``prediction`` to each example, using only its ``context``."""
        return self.answer_in_styles(examples, [self.style]).drop("style_no")

    def answer_in_styles(
        self, examples: DataFrame, styles: Sequence[ReplyStyle]
    ) -> DataFrame:
        """Return one row per example and style, with the style index ``style_no`` and its ``prediction``."""
        predictions = self.distinct_answers(examples, styles)
        return predictions.select(
            examples["*"], F.explode_outer("style_nos").alias("style_no"), "prediction"
        )

    def distinct_answers(
        self, examples: DataFrame, styles: Sequence[ReplyStyle]
    ) -> DataFrame:
        """Return one row per example and distinct ``prediction``, with the indices of its styles in ``style_nos``.

        The model is distributed to the executors, so chats are neither shuffled nor exploded into a row per word.
        """
        load_lexicon = distribute_rows(
            self.lexicon.select("term", "rarity", "reply_share")
        )
        reply_words = self.reply_words
        # Safe to collect: one lift per feature combination, 48 rows at most.
        lifts = np.zeros((_MAX_RARITY + 1, _MAX_MENTIONS + 1, 2))
        for row in self.lifts.collect():
            lifts[row.rarity, row.mentions, int(row.in_opening)] = row.lift or 0.0

        @F.arrow_udf("array<string>")
        def predict_replies(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            lexicon = {
                term: (rarity, reply_share or 0.0)
                for term, rarity, reply_share in load_lexicon()
            }
            extract = partial(
                _replies,
                lexicon=lexicon,
                lifts=lifts,
                styles=styles,
                reply_words=reply_words,
            )
            return (
                pa.concat_arrays([extract(chats) for (chats,) in slice_columns(batch)])
                for batch in batches
            )

        replies_by_style = F.col("_replies")
        style_indices = F.sequence(F.lit(0), F.lit(len(styles) - 1))
        return (
            examples.withColumn(
                "_replies", predict_replies(_distinct_messages(F.col("context")))
            )
            .withColumn(
                "prediction", F.explode_outer(F.array_distinct(replies_by_style))
            )
            .withColumn(
                "style_nos",
                F.filter(
                    style_indices, lambda i: replies_by_style[i] == F.col("prediction")
                ),
            )
            .drop("_replies")
        )


class _WordIndex:
    """Maps each word in a batch of chats, in order, to its chat, its message and its (chat, term) pair."""

    def __init__(self, chats: pa.Array) -> None:
        n_messages = chats.value_lengths().to_numpy()
        self.text, message_indices = split_words(chats.flatten())
        self.chat_no = np.arange(len(chats)).repeat(n_messages)[message_indices]
        self.message_no = positions_in_groups(n_messages)[message_indices]
        # Term 0 is the empty string, which punctuation-only words normalize to.
        terms = pa.array(
            ["", *_normalize_words(self.text.dictionary.to_pylist())]
        ).dictionary_encode()
        self.terms, self.term_no = (
            terms.dictionary,
            terms.indices[1:].take(self.text.indices).to_numpy(),
        )
        chat_terms = pa.array(
            self.chat_no * len(self.terms) + self.term_no
        ).dictionary_encode()
        (
            self.use_no,
            self.term_of_use,
        ) = chat_terms.indices.to_numpy(), chat_terms.dictionary.to_numpy() % len(
            self.terms
        )

    def count(self, mask: np.ndarray, max_count: int = 1) -> np.ndarray:
        """Count the words selected by ``mask`` for each (chat, term) pair, capped at ``max_count``."""
        return np.minimum(
            np.bincount(self.use_no[mask], minlength=len(self.term_of_use)), max_count
        )


def _count_term_usage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts matching ``_TERM_USAGE_SCHEMA``. Each input chat lists its reply, then its messages.

    A term that appears only in the reply has zero mentions.
    """
    for batch in batches:
        for (chats,) in slice_columns(batch["chat"]):
            words = _WordIndex(chats)
            features = words.count(words.message_no > 0, _MAX_MENTIONS), words.count(
                words.message_no == 1
            )
            shape = len(words.terms), _MAX_MENTIONS + 1, 2, 2
            flat_indices = np.ravel_multi_index(
                (words.term_of_use, *features, words.count(words.message_no == 0)),
                shape,
            )
            counts = np.bincount(
                flat_indices[words.term_of_use > 0], minlength=np.prod(shape)
            ).reshape(shape)
            n = counts[..., 0] + counts[..., 1]
            n_recurring = counts[..., 1]
            term_no, mentions, in_opening = nonzero_indices = n.nonzero()
            yield pa.record_batch(
                {
                    "term": words.terms.take(term_no),
                    "mentions": mentions.astype(np.int32),
                    "in_opening": in_opening > 0,
                    "n": n[nonzero_indices],
                    "n_recurring": n_recurring[nonzero_indices],
                }
            )


def _replies(
    chats: pa.Array,
    lexicon: Mapping[str, tuple[int, float]],
    lifts: np.ndarray,
    styles: Sequence[ReplyStyle],
    reply_words: float,
) -> pa.Array:
    """Return a list of replies, one per style, for each chat. A chat is a list of messages."""
    words = _WordIndex(chats)
    term_stats = [
        lexicon.get(term, (_MAX_RARITY, 0.0)) for term in words.terms.to_pylist()
    ]
    rarity, reply_share = (
        np.array(values)[words.term_no] for values in zip(*term_stats)
    )
    has_term = words.term_no > 0
    mentions = words.count(has_term, _MAX_MENTIONS)
    in_opening = words.count(words.message_no == 0)
    lift = lifts[rarity, mentions[words.use_no], in_opening[words.use_no]]
    word_counts = np.bincount(words.chat_no, minlength=len(chats))
    spans = _find_best_spans(
        word_counts[word_counts > 0],
        words.message_no,
        reply_share * has_term,
        lift * has_term,
        styles,
        reply_words,
    )
    starts, lengths = np.zeros((2, len(chats), len(styles)), np.int64)
    starts[word_counts > 0], lengths[word_counts > 0] = spans
    starts, lengths = starts.ravel(), lengths.ravel()
    span_words = words.text.take(
        starts.repeat(lengths) + positions_in_groups(lengths)
    ).cast(pa.string())
    phrases = pc.binary_join(
        pa.ListArray.from_arrays(np.append(0, np.cumsum(lengths)), span_words), " "
    )
    offsets = np.arange(len(chats) + 1) * len(styles)
    return pa.ListArray.from_arrays(
        offsets, pc.if_else(lengths > 0, phrases, FALLBACK_REPLY)
    )


def _find_best_spans(
    word_counts: np.ndarray,
    message_no: np.ndarray,
    reply_share: np.ndarray,
    lift: np.ndarray,
    styles: Sequence[ReplyStyle],
    reply_words: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of the span with the highest expected overlap for each chat and style.

    ``word_counts`` has one positive value per chat; the other arrays have one value per word. Spans never cross
    message boundaries. Ties are broken by longest span, then earliest start.
    """
    chat_starts = np.cumsum(word_counts) - word_counts
    positions = np.arange(len(reply_share))
    is_message_start = (positions_in_groups(word_counts) == 0) | (
        message_no != np.roll(message_no, 1)
    )
    max_length = max(style.longest_reply for style in styles)
    best_spans = {}
    for weight in {style.generic_weight for style in styles}:
        span_scores = weight * reply_share + lift
        extension_scores = np.append(
            np.where(is_message_start, -np.inf, span_scores),
            np.full(max_length, -np.inf),
        )
        running_max = -np.inf
        start = chat_starts
        length = 1
        for n in range(1, max_length + 1):
            overlap = span_scores / (n + reply_words)
            max_overlap = np.maximum.reduceat(overlap, chat_starts)
            earliest_start = np.minimum.reduceat(
                np.where(
                    overlap == max_overlap.repeat(word_counts),
                    positions,
                    len(positions),
                ),
                chat_starts,
            )
            start = np.where(max_overlap >= running_max, earliest_start, start)
            length = np.where(max_overlap >= running_max, n, length)
            best_spans[ReplyStyle(n, weight)] = start, length
            running_max = np.maximum(running_max, max_overlap)
            span_scores = span_scores + extension_scores[n : n + len(span_scores)]
    starts, lengths = zip(*[best_spans[style] for style in styles])
    return np.column_stack(starts), np.column_stack(lengths)


def _normalize_words(words: Sequence[str]) -> list[str]:
    """Lowercase each word and strip leading and trailing punctuation."""
    lowercased = [word.lower() for word in words]
    punctuation = "".join(
        char for char in set("".join(lowercased)) if not _is_word_character(char)
    )
    return [word.strip(punctuation) for word in lowercased]


def _is_word_character(char: str) -> bool:
    """Check for a word character per Unicode UTS 18, which unlike Python includes accents and circled letters."""
    has_word_category = unicodedata.category(char).startswith(
        ("L", "M", "Nd", "Nl", "Pc")
    )
    return has_word_category or char.islower() or char.isupper() or char in _JOINERS


def _distinct_messages(context: Column) -> Column:
    """Return the distinct messages of a context, in order. Text without markers is treated as one message."""
    single_message = F.array(F.make_valid_utf8(context))
    bodies = F.when(
        context.rlike(chat.MARKER_PATTERN), chat.message_bodies(context)
    ).otherwise(single_message)
    return F.array_distinct(F.transform(bodies, strip))


def _with_lexicon(terms: DataFrame, lexicon: DataFrame) -> DataFrame:
    return join_keys(terms, lexicon, ["term"], "left").fillna(
        {"rarity": _MAX_RARITY, "reply_share": 0.0}
    )
