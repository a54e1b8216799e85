"""ROUGE-L (Lin, 2004): text overlap based on the longest common subsequence (LCS) of tokens."""

from collections.abc import Callable, Hashable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from turnsmith.functions.numbers import ratio_or_zero
from turnsmith.functions.stemming import porter_stem
from turnsmith.functions.word_batches import slice_columns, split_words

MAX_UNSTEMMED_LENGTH = 3
_STEM_CACHE_SIZE = 1 << 17


def overlap_counts(left: Column, right: Column, stem: bool = True) -> Column:
    """Return a struct with each text's token count (null for null input) and their LCS length, ``common``.

    Tokens are runs of a-z and 0-9 in the lowercased text. By default they are stemmed before comparison.
    """

    @F.arrow_udf("struct<left_size: int, right_size: int, common: int>")
    def lcs_length(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        normalize = lru_cache(_STEM_CACHE_SIZE)(_stem_long_token) if stem else str
        for batch in batches:
            yield pa.concat_arrays(
                [_count_overlaps(*chunk, normalize) for chunk in slice_columns(*batch)]
            )

    # Tokens are ASCII, so they can be matched on raw bytes even when the text is not valid UTF-8.
    return lcs_length(F.lower(left).cast("binary"), F.lower(right).cast("binary"))


def f_measure(common: Column, left_size: Column, right_size: Column) -> Column:
    """Compute the F1 score (harmonic mean of precision and recall) from overlap counts."""
    return ratio_or_zero(2 * common, left_size + right_size)


def _stem_long_token(token: str) -> str:
    return porter_stem(token) if len(token) > MAX_UNSTEMMED_LENGTH else token


def _count_overlaps(
    left_texts: pa.Array, right_texts: pa.Array, normalize: Callable[[str], str]
) -> pa.Array:
    """Compute the token counts and LCS length for each pair of texts.

    Tokens found on only one side cannot be in the LCS. Dropping them first lets most pairs skip the search.
    """
    n_pairs = len(left_texts)
    texts = pa.concat_arrays([left_texts, right_texts])
    tokens, text_indices = split_words(
        pc.replace_substring_regex(texts, "[^a-z0-9 ]+", " ").cast(pa.string())
    )
    sizes = pc.if_else(
        texts.is_valid(),
        np.bincount(text_indices, minlength=len(texts)).astype(np.int32),
        None,
    )
    term_ids = (
        pa.array(map(normalize, tokens.dictionary.to_pylist()), pa.string())
        .dictionary_encode()
        .indices
    )
    keys = pa.array(
        term_ids.take(tokens.indices).to_numpy().astype(np.int64) * n_pairs
        + text_indices % n_pairs
    )
    n_left = np.searchsorted(text_indices, n_pairs)
    right_keys = keys[n_left:].filter(pc.is_in(keys[n_left:], keys[:n_left]))
    left_keys = keys[:n_left].filter(pc.is_in(keys[:n_left], right_keys))
    sides = left_keys.to_numpy(), right_keys.to_numpy()
    bounds = [np.searchsorted(side % n_pairs, np.arange(n_pairs + 1)) for side in sides]
    lcs_lengths = np.minimum(*map(np.diff, bounds))
    for i in np.flatnonzero(lcs_lengths > 1).tolist():
        lcs_lengths[i] = _lcs_length(
            *[
                side[offsets[i] : offsets[i + 1]].tolist()
                for side, offsets in zip(sides, bounds)
            ]
        )
    counts = [sizes[:n_pairs], sizes[n_pairs:], pa.array(lcs_lengths, pa.int32())]
    return pa.StructArray.from_arrays(counts, ["left_size", "right_size", "common"])


def _lcs_length(left: Sequence[Hashable], right: Sequence[Hashable]) -> int:
    """Compute the LCS length with the bit-parallel algorithm of Crochemore et al. (2001).

    A single integer encodes a full row of the dynamic programming table.
    """
    position_masks: dict[Hashable, int] = {}
    for position, token in enumerate(left):
        position_masks[token] = position_masks.get(token, 0) | 1 << position
    full_mask = unmatched = (1 << len(left)) - 1
    for token in right:
        matches = unmatched & position_masks.get(token, 0)
        unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
    return len(left) - unmatched.bit_count()
