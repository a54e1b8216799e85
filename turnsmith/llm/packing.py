"""Pack documents into training sequences using best-fit decreasing on a histogram of lengths.

Only documents longer than a sequence are split (Ding et al., "Fewer Truncations Improve Language Modeling",
2024). Pieces of equal length are interchangeable, so the plan assigns groups of pieces to groups of identical
sequences (Krell et al., "Efficient Sequence Packing without Cross-contamination", 2021). Plan size depends on
the sequence length, not the corpus size. Each piece is then joined to its slot by length and rank.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from turnsmith.functions.literals import array_literal
from turnsmith.llm.batches import Batches, slices_by_size, utf8_values
from turnsmith.llm.documents import text_or_empty
from turnsmith.llm.tokens import ID_TYPE, Encoder, default_tokenizer_path
from turnsmith.operators.columns import unused_name
from turnsmith.scratch import materialize

SEQUENCE_LENGTH = 2048

MAX_SHARDS = 400_000
"""Maximum number of shards used to rank pieces of frequent lengths, in addition to one shard per length."""

_MIN_SHARD_ROWS = 128
_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


class Slots(NamedTuple):
    """Assignment of ``n_pieces`` consecutive ranks of one length to a run of sequences, ``per_sequence`` in each."""

    length: int
    first_rank: int
    n_pieces: int
    first_sequence: int
    per_sequence: int
    offset: int


def pack_documents(
    docs: DataFrame, tokenizer_path: str | None = None, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Apply ``split_into_pieces`` followed by ``pack_pieces``."""
    return pack_pieces(split_into_pieces(docs, tokenizer_path, capacity), capacity)


def split_into_pieces(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_LENGTH,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize documents into one row per piece: doc_id, piece, start, length and ids (little-endian uint32).

    ``eos_id`` is appended to every document, so a null or empty text becomes one piece of length 1. Documents
    longer than ``capacity`` are split into full pieces and a remainder. Document ids may be null, duplicate rows
    each produce their own pieces, and an empty table returns no rows.
    """
    with open(tokenizer_path or default_tokenizer_path(), encoding="utf-8") as file:
        tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(file.read())
    eos_bytes = np.array([eos_id], ID_TYPE).tobytes()
    bytes_per_piece = capacity * ID_TYPE.itemsize

    def tokenize_and_split(batches: Batches) -> Batches:
        encode = None
        for batch in slices_by_size(batches, "text"):
            encode = encode or Encoder(tokenizer_broadcast.value)
            encoded_docs = [
                encode(text) + eos_bytes for text in utf8_values(batch["text"])
            ]
            row_indices, piece_indices, pieces = zip(
                *[
                    (row_index, piece_index, ids[start : start + bytes_per_piece])
                    for row_index, ids in enumerate(encoded_docs)
                    for piece_index, start in enumerate(
                        range(0, len(ids), bytes_per_piece)
                    )
                ]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(pa.array(row_indices)),
                    "piece": np.array(piece_indices, np.int32),
                    "start": np.array(piece_indices, np.int64) * capacity,
                    "length": np.array(
                        [len(ids) // ID_TYPE.itemsize for ids in pieces], np.int64
                    ),
                    "ids": pa.array(pieces, pa.binary()),
                }
            )

    return docs.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    ).mapInArrow(tokenize_and_split, _PIECE_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to each piece. Every ``length`` must be between 1 and ``capacity``.

    Sequences are numbered from 0 and filled contiguously from offset 0. The sequence count exactly matches
    best-fit decreasing applied one piece at a time. Existing columns with either name are overwritten.
    """
    row_id_col = unused_name(pieces, "serial")
    pieces = materialize(
        pieces.withColumn(row_id_col, F.monotonically_increasing_id()), "pieces"
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length of 1 to {capacity}"
        )

    rank_col = unused_name(pieces, "rank")
    slots_col = unused_name(pieces, "slots")
    slot_type = pa.struct([(name, pa.int64()) for name in Slots._fields])
    plan = pa.table({slots_col: pa.array(plan_slots(histogram, capacity), slot_type)})
    slots = F.col(slots_col)
    slot_index = F.col(rank_col) - slots["first_rank"]
    index_in_sequence = slot_index % slots["per_sequence"]
    join_condition = (F.col("length") == slots["length"]) & slot_index.between(
        0, slots["n_pieces"] - 1
    )
    ranked = _with_rank_per_length(pieces, histogram, row_id_col, rank_col)
    assigned = ranked.join(
        F.broadcast(pieces.sparkSession.createDataFrame(plan)), join_condition
    )
    return assigned.withColumns(
        {
            "sequence_id": slots["first_sequence"]
            + ((slot_index - index_in_sequence) / slots["per_sequence"]).cast("long"),
            "offset": slots["offset"] + index_in_sequence * slots["length"],
        }
    ).drop(rank_col, slots_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: concatenated ``ids``, plus ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[Slots]:
    """Build a best-fit decreasing plan from ``histogram``, which maps each length to its piece count.

    Each length adds at most two runs of identical sequences, and a sequence holds fewer than
    sqrt(2 * capacity) distinct lengths, so the plan has fewer than 3 * capacity ** 1.5 entries.
    """
    plan: list[Slots] = []
    runs = [
        (capacity, 0, sum(histogram.values()))
    ]  # (free space, first sequence, run size), least free space first
    for length in sorted(histogram, reverse=True):
        rank = 0
        while remaining := histogram[length] - rank:
            free_space, first_sequence, run_size = runs.pop(
                bisect_left(runs, (length,))
            )
            per_sequence = min(free_space // length, remaining)
            n_used = min(run_size, remaining // per_sequence)
            plan.append(
                Slots(
                    length,
                    rank,
                    n_used * per_sequence,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            insort(runs, (free_space - per_sequence * length, first_sequence, n_used))
            if n_used < run_size:
                insort(runs, (free_space, first_sequence + n_used, run_size - n_used))
            rank += n_used * per_sequence
    return plan


def _with_rank_per_length(
    pieces: DataFrame, histogram: Mapping[int, int], row_id_col: str, rank_col: str
) -> DataFrame:
    """Add a zero-based rank per length: the row's index in its shard plus the row count of preceding shards.

    A row hash determines the shard and position, so input order does not matter. Only rows with more duplicates
    than fit in a shard are salted, using the materialized ``row_id_col``. ``MAX_SHARDS`` bounds both broadcasts.
    """
    shard_size = max(_MIN_SHARD_ROWS, math.ceil(sum(histogram.values()) / MAX_SHARDS))
    n_shards = [
        math.ceil(histogram.get(length, 1) / shard_size)
        for length in range(max(histogram, default=0) + 1)
    ]
    shard_col, hash_col, salted_col = (
        unused_name(pieces, name) for name in ("shard", "lot", "salted")
    )
    input_cols = [f"`{column}`" for column in pieces.drop(row_id_col).columns]
    hashed = pieces.withColumn(hash_col, F.xxhash64(*input_cols))
    hot_keys = (
        hashed.groupBy(hash_col)
        .count()
        .filter(F.col("count") > shard_size)
        .select(hash_col, F.lit(True).alias(salted_col))
    )
    sharded = (
        hashed.join(F.broadcast(materialize(hot_keys, "copied")), hash_col, "left")
        .withColumn(
            hash_col,
            F.when(F.col(salted_col), F.xxhash64(hash_col, row_id_col)).otherwise(
                F.col(hash_col)
            ),
        )
        .withColumn(
            shard_col,
            F.pmod(
                hash_col,
                array_literal(n_shards, LongType())[F.col("length").cast("int")],
            ),
        )
    )
    preceding_rows = F.sum("count").over(
        Window.partitionBy("length").orderBy(shard_col)
    ) - F.col("count")
    offsets = (
        sharded.groupBy("length", shard_col)
        .count()
        .select("length", shard_col, preceding_rows.alias(rank_col))
    )
    index_in_shard = (
        F.row_number().over(Window.partitionBy("length", shard_col).orderBy(hash_col))
        - 1
    )
    ranked = sharded.withColumn(hash_col, index_in_shard).join(
        F.broadcast(offsets), ["length", shard_col]
    )
    return ranked.select(
        *input_cols, (F.col(rank_col) + F.col(hash_col)).alias(rank_col)
    )
