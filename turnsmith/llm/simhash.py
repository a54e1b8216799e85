"""Near-duplicate detection using SimHash fingerprints and pigeonring similarity search.

Treat the m segments of a fingerprint as a ring. If two fingerprints differ in at most t bits, there is a
start segment from which every chain of l consecutive segments differs in at most l * t / m bits (Qin and Xiao,
"Pigeonring: A Principle for Faster Thresholded Similarity Search", 2018).

The distance thresholds of a short chain force most of its segments to match, and those segments form a bucket
key: 24 keys of 32 bits by default. Within a bucket, progressively longer chains prune candidate pairs before the
full Hamming distance check. Skewed buckets are not searched directly but split recursively, using the bits
outside their key as a new ring. No matches are missed, regardless of bucket size.
"""

from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate, combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnsmith.llm.batches import (
    Batches,
    slices_by_size,
    utf8_values,
    group_aligned_batches,
)
from turnsmith.llm.components import EDGE_SCHEMA, connected_components, spanning_stars
from turnsmith.llm.documents import (
    KEY,
    document_key,
    keep_representatives,
    text_or_empty,
)
from turnsmith.operators.joins import join_keys
from turnsmith.scratch import materialize

_BITS = 64
_ALL_BITS = (1 << _BITS) - 1
_ENTRY_SCHEMA = "fingerprint bigint, ring bigint, start int, key_bits bigint"
_SAMPLES_PER_BUCKET = 64
_HASH_BATCH_SIZE = (1 << 16) - 1
_MAX_BUFFERED_EDGES = 1 << 19


@dataclass(frozen=True)
class SimHashRules:
    """SimHash settings. The first three determine the result; the rest only affect performance."""

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    segments: int = 8
    key_chain: int = 5
    """Number of chain segments used to build bucket keys. A longer chain gives more and longer keys."""
    max_bucket: int = 2048
    """Approximate maximum number of fingerprints compared pairwise in one bucket."""

    def __post_init__(self) -> None:
        if not (
            0 <= self.max_distance < self.segments <= 16
            and 1 <= self.key_chain <= self.segments
        ):
            raise ValueError(
                "Need max_distance < segments <= 16 and 1 <= key_chain <= segments"
            )
        if self.shingle_words < 1:
            raise ValueError("A shingle needs at least one word")

    def budget(self, chain_length: int) -> int:
        """Return the maximum Hamming distance allowed for a chain of ``chain_length`` segments."""
        return chain_length * self.max_distance // self.segments


def find_near_duplicates(
    docs: DataFrame, rules: SimHashRules = SimHashRules()
) -> DataFrame:
    """Return doc_id, fingerprint, component_id, group_size, kept and doc_key for each input row.

    Near-duplicates form connected components, each identified by its smallest ``doc_id``. Null texts and
    texts without words get fingerprint zero and are matched normally. Long texts are never truncated.
    Null ids sort last, duplicate rows get identical results, and empty input produces empty output.
    """
    fingerprints = materialize(compute_fingerprints(docs, rules), "fingerprints")
    roots = connected_components(
        find_near_duplicate_edges(fingerprints, rules)
    ).withColumnRenamed("node", "fingerprint")
    with_roots = join_keys(fingerprints, roots, ["fingerprint"], "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    representative = F.min(F.struct(KEY, "doc_id")).alias("first")
    group_size = F.count("*").alias("group_size")
    components = materialize(
        with_roots.groupBy("root")
        .agg(representative, group_size)
        .filter("group_size > 1"),
        "components",
    )
    return join_keys(with_roots, components, ["root"], "left").select(
        "doc_id",
        "fingerprint",
        F.coalesce("first.doc_id", "doc_id").alias("component_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce(F.col(KEY) == F.col("first")[KEY], F.lit(True)).alias("kept"),
        KEY,
    )


def drop_near_duplicates(
    docs: DataFrame, rules: SimHashRules = SimHashRules()
) -> DataFrame:
    """Deduplicate to one row per component, keeping the row with the smallest id and all its columns."""
    return keep_representatives(docs, find_near_duplicates(docs, rules))


def compute_fingerprints(
    docs: DataFrame, rules: SimHashRules = SimHashRules()
) -> DataFrame:
    """Return each row's doc_id, doc_key and fingerprint (the bits set in over half of its XXH64 shingle hashes).

    Shingles are word n-grams with ASCII letters lowercased. A text with too few words is a single shingle.
    """

    def add_fingerprints(batches: Batches) -> Batches:
        for batch in slices_by_size(batches, "text"):
            fingerprints = [
                _compute_simhash(text, rules) for text in utf8_values(batch["text"])
            ]
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(fingerprints, pa.int64())
            )

    texts = docs.select(
        F.col("doc_id").cast("long"),
        document_key().alias(KEY),
        text_or_empty().alias("text"),
    )
    return texts.mapInArrow(
        add_fingerprints, texts.drop("text").schema.add("fingerprint", "long")
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, rules: SimHashRules = SimHashRules()
) -> DataFrame:
    """Return (node, root) edges between distinct ``fingerprint`` values that connect all near-duplicates.

    Each bucket emits fewer edges than it has members, regardless of how many of its pairs match.
    """
    edge_dfs = []
    members = fingerprints.select("fingerprint", F.lit(-1).cast("long").alias("ring"))
    while True:
        members = materialize(members.distinct(), "ring")
        entries = _build_bucket_entries(members, rules)
        skewed_buckets = materialize(_find_skewed_buckets(members, rules), "crowded")
        if skewed_buckets.isEmpty():
            return reduce(DataFrame.union, edge_dfs, _search_buckets(entries, rules))
        edge_dfs.append(
            _search_buckets(
                join_keys(entries, skewed_buckets, ["bucket"], "left_anti"), rules
            )
        )
        skewed_entries = join_keys(entries, skewed_buckets, ["bucket"], "left_semi")
        members = skewed_entries.select(
            "fingerprint", F.bitwise_not("key_bits").alias("ring")
        )


def _compute_simhash(text: bytes, rules: SimHashRules) -> int:
    if not (words := text.lower().split()):
        return 0
    shingles = map(
        b" ".join,
        zip(
            *(words[offset:] for offset in range(min(rules.shingle_words, len(words))))
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(rules.seed)), "<u8"
    )
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _rotated_segment_masks(ring: int, rules: SimHashRules) -> list[list[int]]:
    """Return every rotation of the ring's segment bitmasks, indexed by start segment."""
    bits = [1 << position for position in range(_BITS) if ring >> position & 1]
    n = rules.segments
    segments = [
        sum(bits[len(bits) * i // n : len(bits) * (i + 1) // n]) for i in range(n)
    ]
    return [segments[start:] + segments[:start] for start in range(n)]


def _bucket_key_masks(ring: int, rules: SimHashRules) -> list[tuple[int, int]]:
    """Return (start, mask of bits that must match) for each allowed mismatch pattern of a key chain."""
    mismatch_patterns = [
        mismatches
        for mismatches in combinations(
            range(rules.key_chain), rules.budget(rules.key_chain)
        )
        if all(
            n_mismatches <= rules.budget(position + 1)
            for n_mismatches, position in enumerate(mismatches, 1)
        )
    ]
    return [
        (
            start,
            (_ALL_BITS ^ ring)
            + sum(
                chain[position]
                for position in range(rules.key_chain)
                if position not in mismatches
            ),
        )
        for start, chain in enumerate(_rotated_segment_masks(ring, rules))
        for mismatches in mismatch_patterns
    ]


def _bucket_id() -> Column:
    return F.xxhash64(
        "ring", "start", "key_bits", F.col("fingerprint").bitwiseAND(F.col("key_bits"))
    )


def _build_bucket_entries(members: DataFrame, rules: SimHashRules) -> DataFrame:
    def generate_entries(batches: Batches) -> Batches:
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy()
            rings = batch["ring"].to_numpy()
            for ring in np.unique(rings):
                ring_fingerprints = fingerprints[rings == ring]
                starts, key_bits = zip(*_bucket_key_masks(int(ring) & _ALL_BITS, rules))
                yield pa.record_batch(
                    {
                        "fingerprint": np.tile(ring_fingerprints, len(starts)),
                        "ring": np.full(len(ring_fingerprints) * len(starts), ring),
                        "start": np.array(starts, np.int32).repeat(
                            len(ring_fingerprints)
                        ),
                        "key_bits": np.array(key_bits, np.uint64)
                        .view(np.int64)
                        .repeat(len(ring_fingerprints)),
                    }
                )

    return members.mapInArrow(generate_entries, _ENTRY_SCHEMA).withColumn(
        "bucket", _bucket_id()
    )


def _find_skewed_buckets(members: DataFrame, rules: SimHashRules) -> DataFrame:
    """Return oversized, splittable buckets. Sizes are estimated by sampling, since splitting does not affect matches."""
    stride = max(1, rules.max_bucket // _SAMPLES_PER_BUCKET)
    entries = _build_bucket_entries(
        members.filter(F.xxhash64("fingerprint") % stride == 0), rules
    )
    splittable = entries.filter(_BITS - F.bit_count("key_bits") > rules.segments)
    return (
        splittable.groupBy("bucket")
        .count()
        .filter(F.col("count") * stride > rules.max_bucket)
        .select("bucket")
    )


def _search_buckets(entries: DataFrame, rules: SimHashRules) -> DataFrame:
    # Recomputing the bucket id is cheaper than shuffling it.
    partitioned = (
        entries.drop("bucket")
        .repartition(_bucket_id())
        .withColumn("bucket", _bucket_id())
    )
    return materialize(
        partitioned.sortWithinPartitions("bucket").mapInArrow(
            partial(_generate_edges, rules), EDGE_SCHEMA
        ),
        "links",
    )


def _generate_edges(rules: SimHashRules, batches: Batches) -> Batches:
    for entries in group_aligned_batches(batches, "bucket"):
        fingerprints, buckets, starts = (
            entries[name].to_numpy() for name in ("fingerprint", "bucket", "start")
        )
        rings, ring_indices = np.unique(
            entries["ring"].to_numpy().view(np.uint64), return_inverse=True
        )
        chain_masks = np.array(
            [
                [
                    list(accumulate(rotation))
                    for rotation in _rotated_segment_masks(int(r), rules)
                ]
                for r in rings
            ],
            np.uint64,
        )
        n_following = (
            np.searchsorted(buckets, buckets, side="right")
            - np.arange(len(buckets))
            - 1
        )
        active_rows = np.flatnonzero(n_following)
        edge_buffer = [np.empty((2, 0), np.int64)]
        n_buffered = 0
        for offset in range(1, n_following.max() + 1):
            left = active_rows = active_rows[n_following[active_rows] >= offset]
            diff_bits = (fingerprints[left] ^ fingerprints[left + offset]).view(
                np.uint64
            )
            for length in range(1, rules.segments):
                chain_mask = chain_masks[ring_indices[left], starts[left], length - 1]
                within_budget = np.bitwise_count(
                    diff_bits & chain_mask
                ) <= rules.budget(length)
                left = left[within_budget]
                diff_bits = diff_bits[within_budget]
            left = left[np.bitwise_count(diff_bits) <= rules.max_distance]
            edge_buffer.append(fingerprints[[left, left + offset]])
            if (n_buffered := n_buffered + len(left)) > _MAX_BUFFERED_EDGES:
                edge_buffer = [np.stack(spanning_stars(*np.hstack(edge_buffer)))]
                n_buffered = 0
        yield pa.record_batch(
            list(spanning_stars(*np.hstack(edge_buffer))), ["node", "root"]
        )
