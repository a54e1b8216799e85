"""Test SimHash fingerprints, pigeonring search and connected components against brute-force implementations."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from tests.helpers import assert_same_rows, create_df, session_settings, read_table_rows
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, create_documents_df, generate_text
from turnsmith.llm import queries
from turnsmith.llm.components import EDGE_SCHEMA, connected_components
from turnsmith.llm.simhash import (
    SimHashRules,
    drop_near_duplicates,
    find_near_duplicates,
    find_near_duplicate_edges,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def reference_fingerprint(text):
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [words[i : i + 3] for i in range(len(words) - 2)] or [words] * bool(
        words
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def near_duplicate_pairs(fingerprints, max_distance=3):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_near_duplicates(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text, *_ in rows]
    distinct = {fp for _, fp in fingerprints}
    components = reference_components(distinct, near_duplicate_pairs(distinct))
    return [
        (
            doc_id,
            fp,
            corpora.min_doc_id(
                other_id
                for other_id, other_fp in fingerprints
                if other_fp in components[fp]
            ),
        )
        for doc_id, fp in fingerprints
    ]


def test_query_matches_brute_force(spark, sample_dir):
    expected = reference_near_duplicates(read_table_rows(sample_dir, "documents"))
    assert_same_rows(
        queries.simhash_components(spark, sample_dir),
        [(i, f"{fp:016x}", c) for i, fp, c in expected],
    )


def test_clusters_edge_case_rows_and_incrementally_edited_text(spark):
    rows = EDGE_CASE_DOCUMENTS + [
        (200 - n, f"{generate_text(7, 900)} {generate_text(8, 5 * n)}")
        for n in range(60)
    ]
    expected = reference_near_duplicates(rows)
    assert 8 < len({row[2] for row in expected}) < len({row[1] for row in expected}) / 2
    actual = find_near_duplicates(create_documents_df(spark, rows)).collect()
    assert_same_rows(
        [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual],
        expected,
    )


def test_deduplication_keeps_one_row_per_component(spark):
    deduplicated_df = drop_near_duplicates(
        corpora.with_conflicting_columns(
            create_documents_df(spark, EDGE_CASE_DOCUMENTS)
        )
    )
    expected = [
        row
        for index, row in enumerate(EDGE_CASE_DOCUMENTS)
        if index not in (1, 2, 4, 5, 6, 9)
    ]
    assert_same_rows(
        corpora.check_and_drop_conflicting_columns(deduplicated_df), expected
    )


def test_finds_all_pairs_at_hamming_distance_three(spark):
    rng = random.Random(3)
    masks = [sum(1 << bit for bit in bits) for bits in combinations(range(64), 3)]
    pairs = [
        sorted(value - 2**63 for value in (base, base ^ mask))
        for mask in masks
        for base in [rng.getrandbits(64)]
    ]
    edges_df = find_near_duplicate_edges(
        create_df(
            spark, [(value,) for pair in pairs for value in pair], "fingerprint bigint"
        )
    )
    assert {(root, node) for node, root in edges_df.collect()} == set(map(tuple, pairs))


@pytest.mark.parametrize(
    "rules",
    [
        SimHashRules(max_bucket=12),
        SimHashRules(max_distance=2, segments=4, key_chain=2, max_bucket=4),
        SimHashRules(max_distance=5, segments=7, key_chain=3),
    ],
)
def test_oversized_buckets_preserve_connectivity(spark, rules):
    rng = random.Random(rules.segments)
    varying_bits = rng.sample(range(63), 26)
    fingerprints = {
        sum(
            1 << bit
            for bit in rng.sample(varying_bits, rules.max_distance + rng.randint(0, 4))
        )
        for _ in range(500)
    }
    edges_df = find_near_duplicate_edges(
        create_df(spark, zip(fingerprints), "fingerprint bigint"), rules
    )
    components = reference_components(
        fingerprints, near_duplicate_pairs(fingerprints, rules.max_distance)
    )
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    assert 10 < len(expected) < len(fingerprints) - 1
    assert_same_rows(connected_components(edges_df), expected)


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(-200, 200), 400)
    edges = [*zip(path, path[1:]), *[(5000, leaf) for leaf in range(1000, 1300)]]
    with session_settings(spark, NO_COALESCE_CONF):
        roots_df = connected_components(
            create_df(spark, [(max(edge), min(edge)) for edge in edges], EDGE_SCHEMA)
        )
    expected_star = [(node, 1000) for node in [*range(1001, 1300), 5000]]
    assert_same_rows(
        roots_df, [(node, -200) for node in range(-199, 200)] + expected_star
    )


def test_empty_input(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_segments_must_exceed_max_distance():
    with pytest.raises(ValueError):
        SimHashRules(max_distance=8)
