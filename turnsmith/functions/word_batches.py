"""Word splitting for Arrow batches, for operations that are cheaper per distinct word than per occurrence."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc

_BYTES_PER_SLICE = 1 << 20


def slice_columns(*columns: pa.Array) -> Iterator[list[pa.Array]]:
    """Split a batch's columns into slices averaging 1 MiB, since per-word arrays use far more memory than the text."""
    n_rows = max(len(columns[0]), 1)
    n_slices = 1 + sum(column.nbytes for column in columns) // _BYTES_PER_SLICE
    step = math.ceil(n_rows / n_slices)
    return (
        [column.slice(start, step) for column in columns]
        for start in range(0, n_rows, step)
    )


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all words in order, split as in ``text.words``, and the source row index of each word."""
    tokens = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(texts))
    is_word = pc.not_equal(tokens.flatten(), "")
    row_indices = pc.list_parent_indices(tokens).filter(is_word)
    return tokens.flatten().filter(is_word).dictionary_encode(), row_indices.to_numpy()


def positions_in_groups(sizes: np.ndarray) -> np.ndarray:
    """Return each item's zero-based index within its group, given the sizes of contiguous groups."""
    return np.arange(sizes.sum()) - (np.cumsum(sizes) - sizes).repeat(sizes)
