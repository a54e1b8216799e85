"""Byte-level context-tree weighting (Willems, Shtarkov and Tjalkens, 1995), fitted to a whole corpus.

Each byte is modelled as eight binary decisions. Each decision has a node for every context of 0 to ``depth``
preceding bytes, holding the Krichevsky-Trofimov estimate of the training bits observed in that context. A node's
weighted probability is the mean of its own estimate and the product of its children's weighted probabilities.
Counts are order-independent, so the tree can be built from byte n-gram counts. Predictions use the posterior
mixture over all depths.

Weights are computed bottom-up in tiers of one or two depths. Subtrees within a tier are independent, and each
has at most 65,536 n-grams regardless of the corpus.

Each n-gram is packed into an integer, with the predicted byte least significant and earlier bytes more significant.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnsmith.llm.batches import (
    SLICE_BYTES,
    Batches,
    utf8_values,
    group_aligned_batches,
)
from turnsmith.llm.corpus_tables import FeatureExtractor
from turnsmith.operators.joins import join_keys
from turnsmith.scratch import materialize

MAX_DEPTH = 6

BOUNDARY = b"\xff"
"""Sentinel that terminates each text and pads its initial context. This byte never occurs in UTF-8."""

_BITS = 8
_MAX_BROADCAST_NGRAMS = 100_000
_TIER_SCHEMA = "feature bigint, n bigint, n_all bigint, evidence array<double>, mass array<double>, rest array<double>"


def byte_ngrams(depth: int) -> FeatureExtractor:
    """Return an extractor that emits each byte with its ``depth`` preceding bytes.

    Text is normalised first: A-Z is lowercased and words are joined with single spaces.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"The depth must be 0 to {MAX_DEPTH} bytes")
    padding = BOUNDARY * 7

    def extract(texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
        padded = [
            padding + b" ".join(text.lower().split()) + BOUNDARY
            for text in utf8_values(texts)
        ]
        starts = np.cumsum([0, *map(len, padded)])
        ends = starts[1:] - len(padding)
        windows = np.ndarray(ends[-1], ">i8", b"".join(padded), strides=(1,))
        for offset in range(0, len(windows), 2 * SLICE_BYTES):
            lows, highs = (
                bounds.clip(offset, offset + 2 * SLICE_BYTES)
                for bounds in (starts[:-1], ends)
            )
            ngrams = np.concatenate(
                [windows[low:high] for low, high in zip(lows, highs)], dtype=np.int64
            )
            yield pa.array(ngrams & _mask(depth)), np.arange(len(padded)).repeat(
                highs - lows
            )

    return FeatureExtractor("bigint", extract)


def compute_ctw_log_probs(counts: DataFrame, depth: int) -> DataFrame:
    """Add ``log_prob``, the natural log probability of each n-gram's last byte given its context, to the counts.

    N-grams with ``n`` = 0 are scored but do not affect other predictions.
    """
    tiers = []
    ngrams = counts.withColumn("evidence", F.lit(None).cast("array<double>"))
    for depths in _depth_tiers(depth):
        subtrees = ngrams.withColumn(
            "subtree", F.shiftright(_truncate_ngram(depths[-1]), _BITS)
        )
        partitioned = subtrees.repartition("subtree").sortWithinPartitions("subtree")
        tier = materialize(
            partitioned.mapInArrow(
                partial(_weight_subtrees, depths, depth), _TIER_SCHEMA
            ),
            "contexts",
        )
        tiers.append((depths[0], tier))
        ngrams = tier.groupBy(_truncate_ngram(depths[-1] - 1).alias("feature")).agg(
            F.sum("n").alias("n"),
            F.sum("n_all").alias("n_all"),
            _per_bit("sum(evidence[{}])").alias("evidence"),
        )

    parent_depth, mixture = tiers.pop()
    for tier_depth, tier in reversed(tiers):
        parents = mixture.select(
            F.col("feature").alias("parent"), F.struct("mass", "rest").alias("above")
        )
        children = tier.withColumn("parent", _truncate_ngram(parent_depth))
        mixture = join_keys(
            children, parents, ["parent"], "inner", _MAX_BROADCAST_NGRAMS
        ).withColumns(
            {
                "mass": _per_bit("above.mass[{0}] + above.rest[{0}] * mass[{0}]"),
                "rest": _per_bit("above.rest[{0}] * rest[{0}]"),
            }
        )
        parent_depth = tier_depth
    log_prob = F.expr(" + ".join(f"ln(mass[{bit}])" for bit in range(_BITS)))
    return materialize(
        mixture.select("feature", "n", "n_all", log_prob.alias("log_prob")), "grams"
    )


def _depth_tiers(depth: int) -> Iterator[range]:
    """Yield tiers of two depths, or one near the root, where two would leave too few subtrees for full parallelism."""
    while depth >= 0:
        parent_depth = depth - (2 if depth > 3 else 1)
        yield range(depth, parent_depth, -1)
        depth = parent_depth


def _mask(depth: int) -> int:
    return (1 << _BITS * (depth + 1)) - 1


def _truncate_ngram(depth: int) -> Column:
    return F.col("feature").bitwiseAND(_mask(depth))


def _per_bit(expression: str) -> Column:
    return F.array(*[F.expr(expression.format(bit)) for bit in range(_BITS)])


def _weight_subtrees(depths: range, leaf_depth: int, batches: Batches) -> Batches:
    """Compute weights for complete subtrees at the given depths, deepest first.

    For each bit of an n-gram, this tier predicts ``mass`` + ``rest`` * (the prediction of the deeper tiers). Each
    node's log weighted probability is propagated as the ``evidence`` of exactly one of its n-grams, so summing
    over n-grams gives the product over children in log space.
    """
    for subtrees in group_aligned_batches(batches, "subtree"):
        ngrams, counts = subtrees["feature"].to_numpy(), subtrees["n"].to_numpy()
        evidence, mass, rest = (
            np.full((_BITS, len(ngrams)), fill_value) for fill_value in (0.0, 0.0, 1.0)
        )
        if depths[0] < leaf_depth:
            evidence[:] = (
                subtrees["evidence"]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(-1, _BITS)
                .T
            )
        for depth in depths:
            distinct, first_indices, inverse = np.unique(
                ngrams & _mask(depth), return_index=True, return_inverse=True
            )
            for bit in range(_BITS):
                is_new_node = np.diff(distinct >> (_BITS - bit), prepend=-1) != 0
                node_ids = (np.cumsum(is_new_node) - 1)[inverse]
                bit_values = (ngrams >> (_BITS - 1 - bit)) & 1
                bit_counts = np.bincount(
                    2 * node_ids + bit_values, counts, 2 * is_new_node.sum()
                ).reshape(-1, 2)
                log_kt = _log_kt(bit_counts)
                log_children = np.bincount(node_ids, evidence[bit])
                log_weighted = (
                    log_kt
                    if depth == leaf_depth
                    else np.logaddexp(log_kt, log_children) - math.log(2)
                )
                stop_prob = (
                    1.0
                    if depth == leaf_depth
                    else np.exp(-np.logaddexp(0, log_children - log_kt))[node_ids]
                )
                estimate = (bit_counts[node_ids, bit_values] + 0.5) / (
                    bit_counts.sum(axis=1) + 1
                )[node_ids]
                mass[bit] = stop_prob * estimate + (1 - stop_prob) * mass[bit]
                rest[bit] *= 1 - stop_prob
                evidence[bit] = 0
                evidence[bit, first_indices[is_new_node]] = log_weighted
        offsets = np.arange(len(ngrams) + 1, dtype=np.int32) * _BITS
        result = subtrees.select(["feature", "n", "n_all"])
        for name, values in {"evidence": evidence, "mass": mass, "rest": rest}.items():
            result = result.append_column(
                name, pa.ListArray.from_arrays(offsets, values.T.ravel())
            )
        yield from result.combine_chunks().to_batches()


def _log_kt(bit_counts: np.ndarray) -> np.ndarray:
    """Return the log Krichevsky-Trofimov probability of sequences with the given counts of zeros and ones."""
    args, inverse = np.unique(
        np.column_stack([bit_counts + 0.5, bit_counts.sum(axis=1) + 1]),
        return_inverse=True,
    )
    lgamma_zeros, lgamma_ones, lgamma_total = np.array(
        [math.lgamma(arg) for arg in args]
    )[inverse.reshape(-1, 3)].T
    return lgamma_zeros + lgamma_ones - lgamma_total - math.log(math.pi)
