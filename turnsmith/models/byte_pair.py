"""A byte-pair encoding (BPE) tokenizer (Sennrich et al., 2016) backed by a vocabulary table.

Ids below 256 are single bytes, the next four are the chat markers, and the table's pieces follow.
"""

import heapq
import re
from array import array
from collections.abc import Callable, Iterable
from functools import lru_cache
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnsmith.functions.chat import MARKERS
from turnsmith.operators.inference import Tokenizer
from turnsmith.sources.model_tables import MAX_BROADCAST_ROWS, distribute_rows

MARKER_IDS = {marker: token_id for token_id, marker in enumerate(MARKERS, start=256)}

_MARKER_PATTERN = re.compile("(" + "|".join(map(re.escape, MARKERS)) + ")")
_CHUNK_PATTERN = re.compile(" [^ ]*|[^ ]+")
_CHUNK_CACHE_SIZE = 1 << 17


class BytePairTokenizer:
    """Splits text at markers and before spaces, then applies BPE merges within each chunk."""

    def __init__(self, pieces: Iterable[tuple[int, str]]) -> None:
        self._ids = {
            piece.encode(): token_id for token_id, piece in sorted(pieces, reverse=True)
        }
        # Words repeat, so cache their ids. Raw bytes are the fastest form to concatenate.
        self._packed_ids = lru_cache(_CHUNK_CACHE_SIZE)(
            lambda chunk: array("q", self._join_bytes(chunk)).tobytes()
        )

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        return [self._encode(text) for text in texts]

    def _encode(self, text: str) -> np.ndarray:
        chunks = chain.from_iterable(
            map(_CHUNK_PATTERN.findall, _MARKER_PATTERN.split(text))
        )
        return np.frombuffer(b"".join(map(self._packed_ids, chunks)), np.int64)

    def _join_bytes(self, chunk: str) -> tuple[int, ...]:
        """Repeatedly merge the adjacent pair whose piece has the smallest id, leftmost first on ties.

        A heap of candidate merges keeps this O(n log n) for long inputs without spaces.
        """
        if chunk in MARKER_IDS:
            return (MARKER_IDS[chunk],)
        data = chunk.encode()
        tokens = dict(enumerate(data))
        token_ends = list(range(1, len(data) + 1))
        prev_starts = list(range(-1, len(data)))
        candidates: list[tuple[int, int, int, int]] = []

        def push_candidate(start: int) -> None:
            if start >= 0 and (middle := token_ends[start]) < len(data):
                if (
                    piece_id := self._ids.get(data[start : token_ends[middle]])
                ) is not None:
                    heapq.heappush(
                        candidates, (piece_id, start, middle, token_ends[middle])
                    )

        for start in tokens:
            push_candidate(start)
        while candidates:
            piece_id, start, middle, end = heapq.heappop(candidates)
            if start in tokens and middle in tokens and token_ends[middle] == end:
                del tokens[middle]
                tokens[start], token_ends[start], prev_starts[end] = (
                    piece_id,
                    end,
                    start,
                )
                push_candidate(prev_starts[start])
                push_candidate(start)
        return tuple(tokens.values())


def byte_pair_tokenizer(
    vocabulary: DataFrame, max_broadcast: int = MAX_BROADCAST_ROWS
) -> Callable[[], Tokenizer]:
    """Return a tokenizer loader for a (token_id, piece) vocabulary table."""
    load_pieces = distribute_rows(vocabulary.select("token_id", "piece"), max_broadcast)
    return lambda: BytePairTokenizer(load_pieces())


def vocabulary_size(vocabulary: DataFrame) -> int:
    """Return the largest token id the tokenizer can emit, plus one."""
    max_token_id = vocabulary.agg(F.max("token_id")).first()[0]
    return max(max_token_id or 0, *MARKER_IDS.values()) + 1
