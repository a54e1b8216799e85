"""Remove exact and near-duplicate lines from a corpus, using character- or word-level edit distance.

A variant of a line has ``max_edits`` gaps, each replacing a character or inserted between two characters.
Two lines are within the edit distance threshold if and only if they share a variant (Bocek, Hunt and Stiller,
"Fast Similarity Search in Large Dictionaries", 2007). Variants encode their gap positions, so all lines sharing
one are near-duplicates of each other. Each is compared only with the earliest, avoiding an all-pairs comparison.

A line has more variants than characters, so three lossless pruning steps run first. Exact duplicates are grouped
by a 128-bit hash. Lines that share no segment with another are skipped, since the edits leave at least one of
``max_edits`` + 1 segments intact. Finally, lines that share no order-independent variant are skipped; there are
few such variants, so this check is cheap.

Word-level matching uses the same algorithm with words in place of characters.
"""

import os
import re
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnsmith.llm.batches import Batches, slices_by_size
from turnsmith.llm.documents import (
    KEY,
    WHITE_SPACE,
    WORD,
    to_valid_utf8,
    document_key,
    semi_join_documents,
)
from turnsmith.operators.columns import unused_name
from turnsmith.operators.joins import join_keys, join_sparse_keys
from turnsmith.scratch import materialize

MIN_WORDS = 10
"""Minimum word count for word-level matching. In shorter lines, changing one word changes the meaning."""

Symbols = str | list[str]
"""A line represented as a sequence of characters or words."""

_MAX_HELD_VARIANTS = 1 << 18
_GAP = 0x110000

# The multipliers of the SplitMix64 mixing function.
_HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = 1, max_word_edits: int = 0
) -> DataFrame:
    """Remove duplicate lines from ``text`` and record their line numbers in ``removed_lines``.

    All rows and columns are preserved. Null text stays null, and text with every line removed becomes empty.
    An existing ``removed_lines`` column is overwritten.
    """
    key_col = unused_name(docs, KEY)
    removed_col = unused_name(docs, "numbers")
    removals = find_repeated_lines(docs, max_edits, max_word_edits).groupBy(
        F.col(KEY).alias(key_col)
    )
    removals = materialize(
        removals.agg(F.sort_array(F.collect_set("line_no")).alias(removed_col)),
        "removals",
    )
    lines_col = unused_name(docs, "lines")
    retained_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), removed_col
    )
    deduped_text = F.array_join(
        F.transform(retained_line_nos, lambda line_no: F.col(lines_col)[line_no]), "\n"
    )
    # The arrays of removed line numbers are unbounded in size, so disable broadcasting.
    return (
        join_sparse_keys(
            docs.withColumn(key_col, document_key()),
            removals,
            [key_col],
            "left",
            max_broadcast=0,
        )
        .withColumn(
            lines_col, F.when(F.col(removed_col).isNotNull(), F.split("text", "\n"))
        )
        .withColumn(
            "text",
            F.when(F.col(lines_col).isNotNull(), deduped_text).otherwise(F.col("text")),
        )
        .withColumn(
            "removed_lines", F.coalesce(removed_col, F.array().cast("array<int>"))
        )
        .drop(key_col, removed_col, lines_col)
    )


def find_repeated_lines(
    docs: DataFrame, max_edits: int = 1, max_word_edits: int = 0
) -> DataFrame:
    """Return (doc_key, line_no) for each line within Levenshtein distance ``max_edits`` of any earlier line.

    Lines are split on line feeds and ordered by document ID (nulls last), then by zero-based line number. Lines
    without words are treated as formatting and always kept, and null text has no lines. Duplicate rows count as
    one document and have the same lines removed. Lines are never truncated; a line of n characters has about
    (2n) ** max_edits variants, so thresholds above 1 are practical only for short lines. Empty input returns no rows.

    If ``max_word_edits`` is positive, a line also duplicates an earlier one when both have at least ``MIN_WORDS``
    words and differ by at most ``max_word_edits`` word substitutions, insertions or deletions, ignoring whitespace.
    """
    if min(max_edits, max_word_edits) < 0:
        raise ValueError("The edit bound cannot be negative")
    segments = _segment_hashes("line", F.length, F.substring, max_edits)
    if max_word_edits:
        word_segments = _segment_hashes("words", F.size, F.slice, max_word_edits)
        segments = F.concat(
            segments,
            F.when(F.size("words") >= MIN_WORDS, word_segments).otherwise(F.array()),
        )
    lines = _explode_lines(docs).withColumn(
        "words", F.array_remove(F.split("line", f"{WHITE_SPACE}+"), "")
    )
    hashed = lines.select(
        "place", F.unhex(F.md5("line")).alias("hash"), segments.alias("parts")
    )
    occurrences = materialize(hashed, "lines")
    distinct_lines = occurrences.groupBy("hash", "parts").agg(
        F.min("place").alias("place"), F.count("*").alias("n")
    )
    distinct_lines = materialize(distinct_lines, "distinct")

    candidates = _find_candidate_lines(docs, distinct_lines)
    near_dups = _find_near_duplicate_lines(candidates, str, max_edits)
    if max_word_edits:
        word_candidates = candidates.filter(
            F.regexp_count("line", F.lit(WORD)) >= MIN_WORDS
        )
        near_dups = near_dups.union(
            _find_near_duplicate_lines(
                word_candidates, re.compile(WORD).findall, max_word_edits
            )
        ).distinct()
    near_dups = near_dups.withColumn("is_near", F.lit(True))
    duplicate_groups = join_sparse_keys(
        distinct_lines, near_dups, ["place"], "left"
    ).filter("n > 1 OR is_near")
    canonical_location = F.when(F.col("is_near").isNull(), F.col("place")).alias(
        "survivor"
    )
    canonical_by_hash = materialize(
        duplicate_groups.select("hash", canonical_location), "repeated"
    )
    duplicates = join_sparse_keys(occurrences, canonical_by_hash, ["hash"], "inner")
    return duplicates.filter(~F.col("place").eqNullSafe(F.col("survivor"))).select(
        "place.*"
    )


def variant_keys(line: Symbols, max_edits: int) -> Iterator[np.ndarray]:
    """Yield the hashes of all variants of ``line`` in chunks, in constant time per variant.

    Each hash is a sum of pseudorandom values, one per (symbol, position), so a substring's hash is a
    difference of prefix sums. An inserted gap shifts all later positions by one.
    """
    codes, size = _encode_symbols(line), len(line)
    positions = np.arange(size + max_edits + 1, dtype=np.uint64)
    gap_hashes = _positional_hashes(np.uint64(_GAP), positions)
    prefix_sums = np.zeros((max_edits + 1, size + 1), np.uint64)
    for shift in range(max_edits + 1):
        np.cumsum(
            _positional_hashes(codes, positions[shift : shift + size]),
            out=prefix_sums[shift, 1:],
        )

    def extend_prefix(
        prefix: np.ndarray, start: int, shift: int, gaps_left: int
    ) -> Iterator[np.ndarray]:
        prefixes = (
            prefix
            + prefix_sums[shift, start:]
            - prefix_sums[shift, start]
            + gap_hashes[start + shift : size + shift + 1]
        )
        for partial_hashes, next_start, next_shift in (
            (prefixes[:-1], start + 1, shift),
            (prefixes, start, shift + 1),
        ):
            if gaps_left == 1:
                yield (
                    partial_hashes
                    + prefix_sums[next_shift, size]
                    - prefix_sums[next_shift, next_start:]
                ).view(np.int64)
                continue
            for i in range(len(partial_hashes)):
                yield from extend_prefix(
                    partial_hashes[i : i + 1], next_start + i, next_shift, gaps_left - 1
                )

    if max_edits:
        yield from extend_prefix(np.zeros(1, np.uint64), 0, 0, max_edits)


def unordered_variant_keys(line: Symbols, max_edits: int) -> Iterator[np.ndarray]:
    """Yield the hashes of the line's symbol multiset with up to ``max_edits`` symbols removed."""
    symbol_hashes = _positional_hashes(_encode_symbols(line), np.zeros(1, np.uint64))
    removable = np.append(np.unique(symbol_hashes), np.uint64(0))
    keys = symbol_hashes.sum(keepdims=True)
    for _ in range(max_edits):
        keys = np.unique(keys[:, np.newaxis] - removable)
    yield keys.view(np.int64)


def within_edits(first: Symbols, second: Symbols, max_edits: int) -> bool:
    """Return whether the Levenshtein distance is at most ``max_edits``, in time linear in the input length."""
    if first == second or not max_edits:
        return first == second
    prefix_len = len(os.path.commonprefix([first, second]))
    edit_offsets = ((1, 1), (1, 0), (0, 1))
    return any(
        within_edits(first[prefix_len + i :], second[prefix_len + j :], max_edits - 1)
        for i, j in edit_offsets
    )


def _encode_symbols(line: Symbols) -> np.ndarray:
    if isinstance(line, str):
        return np.frombuffer(line.encode("utf-32-le"), "<u4").astype(np.uint64)
    return np.array([xxhash.xxh64_intdigest(word.encode()) for word in line], np.uint64)


def _positional_hashes(symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
    mixed = (positions + 1) << 21 ^ symbols
    mixed = (mixed ^ mixed >> 30) * _HASH_MULTIPLIERS[0]
    mixed = (mixed ^ mixed >> 27) * _HASH_MULTIPLIERS[1]
    return mixed ^ mixed >> 31


def _explode_lines(docs: DataFrame) -> DataFrame:
    keyed = docs.select(document_key().alias(KEY), "text")
    lines = keyed.select(
        KEY, F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    return lines.filter(F.col("line").rlike(WORD)).select(
        F.struct(KEY, "line_no").alias("place"), "line"
    )


def _segment_hashes(
    column: str,
    length_fn: Callable[..., Column],
    slice_fn: Callable[..., Column],
    max_edits: int,
) -> Column:
    """Hash the line's segments, plus the substrings that could match segments of a shorter near-duplicate.

    Substring selection follows Li et al., "Pass-Join: A Partition-based Method for Similarity Joins", 2011.
    """
    n_segments, hashes = max_edits + 1, []
    for length_diff in range(n_segments):
        size = length_fn(column) - length_diff
        for segment in range(n_segments):
            start, end = (
                F.floor(size * i / n_segments).cast("int")
                for i in (segment, segment + 1)
            )
            edits_after = max_edits - segment
            for shift in range(
                max(-segment, length_diff - edits_after),
                min(segment, length_diff + edits_after) + 1,
            ):
                substring = slice_fn(
                    column,
                    F.greatest(start + shift + 1, F.lit(1)),
                    F.greatest(end - start, F.lit(0)),
                )
                hashes.append(F.xxhash64(size, F.lit(segment), substring))
    return F.array(*hashes)


def _find_candidate_lines(docs: DataFrame, distinct_lines: DataFrame) -> DataFrame:
    segments = distinct_lines.select(
        "place", F.explode(F.array_distinct("parts")).alias("key")
    )
    locations = materialize(
        _filter_shared_keys(segments).select("place").distinct(), "places"
    )
    lines = _explode_lines(semi_join_documents(docs, locations.select(f"place.{KEY}")))
    candidates = join_sparse_keys(lines, locations, ["place"], "left_semi").distinct()
    return materialize(candidates.withColumn("line", to_valid_utf8("line")), "suspects")


def _filter_shared_keys(df: DataFrame) -> DataFrame:
    shared_keys = materialize(
        df.groupBy("key").count().filter("count > 1").select("key"), "shared"
    )
    return join_sparse_keys(df, shared_keys, ["key"], "left_semi")


def _find_near_duplicate_lines(
    lines: DataFrame, split: Callable[[str], Symbols], max_edits: int
) -> DataFrame:
    """Return the location (``place``) of each distinct line within ``max_edits`` edits of an earlier line."""
    location_schema = lines.select("place").schema

    def find_shared_variants(
        df: DataFrame, key_fn: Callable[[Symbols, int], Iterator[np.ndarray]]
    ) -> DataFrame:
        emit = partial(_emit_variants, lambda line: key_fn(split(line), max_edits))
        keys = df.mapInArrow(emit, f"{location_schema.toDDL()}, key bigint")
        return materialize(_filter_shared_keys(keys), "variants")

    locations = find_shared_variants(lines, unordered_variant_keys).select("place")
    lines = materialize(
        join_sparse_keys(lines, locations, ["place"], "left_semi"), "suspects"
    )
    variants = find_shared_variants(lines, variant_keys)
    earliest = materialize(
        variants.groupBy("key").agg(F.min("place").alias("earlier")), "earliest"
    )
    candidates = (
        join_keys(variants, earliest, ["key"], "inner")
        .filter("earlier < place")
        .drop("key")
        .distinct()
    )
    earlier_lines = lines.select(
        F.col("place").alias("earlier"), F.col("line").alias("earlier_line")
    )
    pairs = candidates.join(lines, "place").join(earlier_lines, "earlier")
    return materialize(
        pairs.mapInArrow(
            partial(_verify_candidates, split, max_edits), location_schema
        ).distinct(),
        "near",
    )


def _emit_variants(
    key_fn: Callable[[str], Iterator[np.ndarray]], batches: Batches
) -> Batches:
    for batch in slices_by_size(batches, "line"):
        row_indices, key_buffer, n_buffered = [], [], 0
        for row_index, line in enumerate(batch["line"].to_pylist()):
            for keys in key_fn(line):
                row_indices.append(row_index)
                key_buffer.append(keys)
                if (n_buffered := n_buffered + len(keys)) > _MAX_HELD_VARIANTS:
                    yield _build_variant_batch(batch["place"], row_indices, key_buffer)
                    row_indices, key_buffer, n_buffered = [], [], 0
        if key_buffer:
            yield _build_variant_batch(batch["place"], row_indices, key_buffer)


def _build_variant_batch(
    locations: pa.Array, row_indices: list[int], key_chunks: list[np.ndarray]
) -> pa.RecordBatch:
    take_indices = np.repeat(row_indices, [len(chunk) for chunk in key_chunks])
    return pa.record_batch(
        {"place": locations.take(take_indices), "key": np.concatenate(key_chunks)}
    )


def _verify_candidates(
    split: Callable[[str], Symbols], max_edits: int, batches: Batches
) -> Batches:
    for batch in slices_by_size(batches, "line"):
        pairs = zip(
            map(split, batch["line"].to_pylist()),
            map(split, batch["earlier_line"].to_pylist()),
        )
        yield batch.select(["place"]).filter(
            [within_edits(line, earlier, max_edits) for line, earlier in pairs]
        )
