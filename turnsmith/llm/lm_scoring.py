"""Score documents with language models trained on the corpus itself.

Both models represent a text as its words, with ASCII letters lowercased, followed by an end-of-text token. A
null or empty text consists of that token alone, and long texts are not truncated. Duplicate rows each count in
training. Without training data the models are uniform, and an empty table returns no rows.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnsmith.llm.context_tree import byte_ngrams, compute_ctw_log_probs
from turnsmith.llm.corpus_tables import (
    FeatureExtractor,
    count_features,
    sum_by_document,
)
from turnsmith.llm.documents import KEY, document_key
from turnsmith.scratch import materialize

CONTEXT_BYTES = 4
SMOOTHING = 0.1

END = "END"
"""End-of-text token. It cannot collide with a word because words are lowercased."""


def in_held_out_fold(n_folds: int = 10) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string is divisible by ``n_folds``. False for a null id."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds == 0,
        F.lit(False),
    )


def score_documents(
    docs: DataFrame, held_out: Column | None = None, depth: int = CONTEXT_BYTES
) -> DataFrame:
    """Return doc_id, held_out and both models' columns for each input row, training on the rows not held out."""
    held_out = (
        in_held_out_fold() if held_out is None else F.coalesce(held_out, F.lit(False))
    )
    keyed_docs = docs.select(
        "doc_id", held_out.alias("held_out"), document_key().alias(KEY)
    )
    scores = unigram_scores(docs, ~held_out).join(
        context_tree_scores(docs, ~held_out, depth), KEY
    )
    return keyed_docs.join(materialize(scores, "scores"), KEY).drop(KEY)


def context_tree_scores(
    docs: DataFrame, is_training: Column, depth: int = CONTEXT_BYTES
) -> DataFrame:
    """Compute ``score`` (log10 probability) and ``bits_per_byte`` per ``doc_key`` using context-tree weighting."""
    extractor = byte_ngrams(depth)
    model = compute_ctw_log_probs(count_features(docs, extractor, is_training), depth)
    return sum_by_document(
        docs, extractor, model, {"log_prob": F.col("log_prob")}
    ).select(
        KEY,
        (F.col("log_prob") / math.log(10)).alias("score"),
        (-F.col("log_prob") / math.log(2) / F.col("n_features")).alias("bits_per_byte"),
    )


def unigram_scores(
    docs: DataFrame, is_training: Column, smoothing: float = SMOOTHING
) -> DataFrame:
    """Compute n_tokens, n_known, train_tokens and the baseline ``base_score`` per ``doc_key``.

    The score is the log10 probability under a unigram model with additive smoothing and one out-of-vocabulary class.
    """
    extractor = FeatureExtractor("string", _tokenize)
    n = F.col("n")
    counts = materialize(count_features(docs, extractor, is_training), "words")
    n_train, vocab_size = counts.agg(
        F.coalesce(F.sum(n), F.lit(0)), F.count_if(n > 0)
    ).first()
    log_prob = F.log10((n + smoothing) / (n_train + smoothing * (vocab_size + 1)))
    return sum_by_document(
        docs, extractor, counts, {"n_known": n > 0, "base_score": log_prob}
    ).select(
        KEY,
        F.col("n_features").alias("n_tokens"),
        F.col("n_known").cast("long"),
        F.lit(n_train).cast("long").alias("train_tokens"),
        "base_score",
    )


def _tokenize(texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
    terminated = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string())), END, " "
    )
    tokens = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))
    yield tokens.flatten(), tokens.value_parent_indices().to_numpy()
