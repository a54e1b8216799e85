"""Tests for tokenization, histogram-based bin packing and sequence assembly."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.helpers import assert_same_rows, create_df, session_settings, read_table_rows
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, create_documents_df
from turnsmith.llm import queries
from turnsmith.llm.packing import (
    assemble_sequences,
    pack_documents,
    pack_pieces,
    plan_slots,
)
from turnsmith.llm.tokens import Encoder, default_tokenizer_path


def best_fit(lengths, capacity):
    """Return the remaining capacity of each sequence after sequential best-fit-decreasing packing."""
    remaining = []
    for length in sorted(lengths, reverse=True):
        if candidates := [space for space in remaining if space >= length]:
            remaining.remove(min(candidates))
        remaining.append(min(candidates, default=capacity) - length)
    return sorted(remaining)


def remaining_capacities(placements, capacity):
    """Return each sequence's remaining capacity from (sequence_id, offset, length) rows, asserting no gaps."""
    used = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == used[sequence_id]
        used[sequence_id] += length
    assert list(used) == list(range(len(used)))
    return sorted(capacity - size for size in used.values())


def reference_pieces(rows, capacity=2048):
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    return [
        (doc_id, start // capacity, start, len(piece), np.array(piece, "<u4").tobytes())
        for doc_id, text, *_ in rows
        for ids in [tokenizer.encode(text or "", add_special_tokens=False).ids + [0]]
        for start in range(0, len(ids), capacity)
        for piece in [ids[start : start + capacity]]
    ]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both_encoders(request):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    )
    return tokenizer, Encoder(tokenizer.to_str())


FRAGMENTS = [
    *" \t\n\x0b\x1f\x85\xa0\N{COMBINING ACUTE ACCENT}~'sEÉßЖΣİ1.,\U0001f427",
    "word",
]
FRAGMENTS += ["<|endoftext|>", "<|ENDOFTEXT|>"]


@settings(max_examples=400, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), max_size=3
    )
)
def test_cached_encoder_matches_tokenizer(both_encoders, texts):
    tokenizer, encode = both_encoders
    actual = [np.frombuffer(encode(text.encode()), "<u4").tolist() for text in texts]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 15)))
def test_histogram_plan_matches_sequential_best_fit(histogram):
    plan = plan_slots(histogram, 24)
    slot_positions = [(s, rank) for s in plan for rank in range(s.n_pieces)]
    placed = [
        (
            s.first_sequence + i // s.per_sequence,
            s.offset + i % s.per_sequence * s.length,
            s.length,
        )
        for s, i in slot_positions
    ]
    assert remaining_capacities(placed, 24) == best_fit(
        Counter(histogram).elements(), 24
    )
    ranks = sorted((s.length, s.first_rank + i) for s, i in slot_positions)
    assert ranks == [
        (length, rank)
        for length in sorted(histogram)
        for rank in range(histogram[length])
    ]


def test_plan_size_is_bounded_for_large_corpus():
    assert (
        len(plan_slots({length: 10**12 // length for length in range(1, 2049)}, 2048))
        < 20_000
    )


def test_query_matches_reference(spark, sample_dir):
    packed = queries.packed_pieces(spark, sample_dir).collect()
    expected = reference_pieces(read_table_rows(sample_dir, "documents"))
    assert_same_rows(
        [row[:5] for row in packed],
        [(*row[:4], zlib.crc32(row[4])) for row in expected],
    )
    placements = [(row.sequence_id, row.offset, row.length) for row in packed]
    assert remaining_capacities(placements, 2048) == best_fit(
        [row[3] for row in expected], 2048
    )


def test_sequences_contain_every_piece_of_edge_case_rows(spark):
    packed_df = pack_documents(
        corpora.with_conflicting_columns(
            create_documents_df(spark, EDGE_CASE_DOCUMENTS)
        ),
        capacity=500,
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    unpacked = [
        (*p[:4], sequences[p.sequence_id].ids[4 * p.offset :][: 4 * p.length])
        for p in packed_df.collect()
    ]
    assert_same_rows(unpacked, reference_pieces(EDGE_CASE_DOCUMENTS, 500))
    assert sum(len(row.ids) for row in sequences.values()) == 4 * sum(
        row[3] for row in unpacked
    )


def test_frequent_length_is_ranked_in_shards(spark):
    rows = [(n // 2, 7 if n % 3 else n % 30 + 1) for n in range(2000)]
    pieces_df = corpora.with_conflicting_columns(
        create_df(spark, rows, "doc_id bigint, length bigint")
    )
    packed_df = pack_pieces(pieces_df, 30)
    assert packed_df.columns == [*pieces_df.columns, "sequence_id", "offset"]
    placements = packed_df.select("sequence_id", "offset", "length").collect()
    assert remaining_capacities(placements, 30) == best_fit(
        [length for _, length in rows], 30
    )
    assert_same_rows(pack_pieces(pieces_df.repartition(5), 30), packed_df)


def test_duplicate_rows_do_not_cause_partition_skew(spark):
    pieces_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS doc_id", "doc_id % 9 + 1 AS length"
    )
    conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, conf):
        packed = (
            pack_pieces(pieces_df, 9)
            .select("sequence_id", "offset", "length", F.spark_partition_id())
            .collect()
        )
    assert (
        len(packed) == 30_000
        and min(remaining_capacities([row[:3] for row in packed], 9)) == 0
    )
    assert max(Counter(row[3] for row in packed).values()) < 5_000


def test_rejects_oversized_and_null_length_pieces(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(create_df(spark, [(31,), (None,), (30,)], "length bigint"), 30)


def test_empty_input(spark):
    assert pack_documents(create_documents_df(spark, [])).collect() == []
