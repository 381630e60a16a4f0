"""Test SimHash grouping and connected components against brute-force implementations."""

import random
import re
from itertools import combinations, pairwise

import pytest
import xxhash

from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    make_documents,
    reference_components,
    make_edge_case_documents,
    generate_text,
)
from tests.support import collect_by_key, make_df
from wardlens.llm.components import connected_components
from wardlens.llm.queries import read, simhash_groups
from wardlens.llm.simhash import (
    link_similar_fingerprints,
    drop_near_duplicates,
    near_duplicate_groups,
    simhash,
)


def plain_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def close_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]


def test_fingerprints_match_reference_implementation(spark):
    texts = [row[1] for row in EDGE_CASE_ROWS] + [
        "One",
        "Two WORDS",
        "É\u00a0é\x0bb c d",
        "a a a a b b b b",
    ]
    actual = make_documents(spark, texts).select(simhash("text")).collect()
    assert [row[0] % 2**64 for row in actual] == list(map(plain_simhash, texts))


@pytest.mark.parametrize("distance, slice_rows", [(1, 256), (2, 8), (3, 256)])
def test_index_groups_fingerprints_within_hamming_distance(spark, distance, slice_rows):
    rng, values = random.Random(distance), set()
    for cluster_size in [150, *[3] * 100]:
        centre = rng.getrandbits(64)
        values |= {
            centre ^ sum(1 << bit for bit in rng.sample(range(64), n % 5))
            for n in range(cluster_size)
        }
    fingerprints = dict(enumerate(sorted(values)))
    signed_rows = [
        (node, (value + 2**63) % 2**64 - 2**63) for node, value in fingerprints.items()
    ]
    edges = link_similar_fingerprints(
        make_df(spark, "node long, fingerprint long", signed_rows), distance, slice_rows
    ).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, close_pairs(fingerprints, distance)
    )


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_connected_components_of_path_and_star_graphs(spark, broadcast_rows):
    shuffled_nodes = random.Random(0).sample(range(100, 140), 40)
    edges = [
        *pairwise(range(40)),
        *pairwise(shuffled_nodes),
        *((299, leaf) for leaf in range(200, 299)),
        (7, 7),
        (1, 0),
    ]
    actual_df = connected_components(
        make_df(spark, "node long, root long", edges), broadcast_rows
    )
    expected = reference_components({node for edge in edges for node in edge}, edges)
    assert sorted(actual_df.collect()) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_query_matches_brute_force_groups(spark, tiny_dir):
    fingerprints = {
        row.doc_id: plain_simhash(row.text)
        for row in read(spark, tiny_dir, "documents").collect()
    }
    groups = reference_components(fingerprints, close_pairs(fingerprints, 2))
    assert len(set(groups.values())) < len(groups)
    expected = {
        doc_id: (doc_id, f"{value:016x}", groups[doc_id])
        for doc_id, value in fingerprints.items()
    }
    assert collect_by_key(simhash_groups(spark, tiny_dir), "doc_id") == expected


def test_drops_near_duplicate_and_keeps_distinct_text(spark):
    original, unrelated = (generate_text(random.Random(seed), 3000) for seed in (1, 2))
    deduped_df = drop_near_duplicates(
        make_documents(spark, [unrelated, original + " end", original.upper()])
    )
    assert set(collect_by_key(deduped_df, "doc_id")) == {0, 1}


def test_deduplicates_edge_case_rows_and_preserves_columns(spark):
    docs = make_edge_case_documents(spark)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = [
        EDGE_CASE_ROWS[i] + CONFLICTING_COLUMN_NAMES for i in (0, 3, 5, 6, 7, 8)
    ]
    assert sorted(map(tuple, deduped_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_documents(spark, [])).isEmpty()
