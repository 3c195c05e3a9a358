"""Test SimHash fingerprints, the Gray-order index and connected components against brute-force references."""

import itertools
import random
import re
import string

import numpy as np
import pytest
import xxhash

from daybook.llm.components import connected_components
from daybook.llm.gray_index import (
    GrayTree,
    SearchRadius,
    gray_rank,
    find_near_duplicate_edges,
)
from daybook.llm.simhash import drop_near_duplicates, near_duplicate_groups
from daybook.operators import joins
from tests.comparing import collect_sorted_rows
from tests.llm.texts import EDGE_CASE_TEXTS, prose, make_long_text

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def signed(number):
    return number - 2**64 * (number >= 2**63)


def compute_reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return signed(
        sum(
            2**bit
            for bit in range(64)
            if 2 * np.count_nonzero(hashes & 2**bit) > len(hashes)
        )
    )


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in itertools.combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def find_connected_components(edges):
    components = {}
    for left, right in edges:
        if right not in components.get(left, ()):
            merged = components.get(left, frozenset([left])) | components.get(
                right, {right}
            )
            components |= dict.fromkeys(merged, merged)
    return set(components.values())


def expected_groups(texts_by_id):
    fingerprints = {
        doc_id: compute_reference_simhash(text) for doc_id, text in texts_by_id
    }
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if find_near_duplicate_pairs([fingerprints[a], fingerprints[b]], 3)
    ]
    return sorted(
        (doc_id, fingerprints[doc_id], min(group))
        for group in find_connected_components(edges)
        for doc_id in group
    )


def make_clustered_fingerprints(seed, centres, cluster_size, max_flips):
    rng = random.Random(seed)
    fingerprints = {0, 2**63, 2**64 - 1}
    for centre in (rng.getrandbits(64) for _ in range(centres)):
        bit_flips = (
            rng.sample(range(64), rng.randint(1, max_flips))
            for _ in range(cluster_size)
        )
        fingerprints |= {centre ^ sum(2**bit for bit in bits) for bits in bit_flips}
    return sorted(fingerprints)


def test_neighbours_in_gray_order_differ_in_one_bit():
    codes = np.arange(256, dtype=np.uint64) << np.uint64(56)
    ordered = codes[np.argsort(gray_rank(codes))]
    assert set(np.bitwise_count(ordered[1:] ^ ordered[:-1])) == {1}


@pytest.mark.parametrize("size", [1, 2, 4, 5, 17, 700])
def test_gray_tree_finds_exactly_the_leaves_within_search_radius(size):
    codes = np.array(make_clustered_fingerprints(size, 3, 300, 4), np.uint64)
    tree = GrayTree(np.random.default_rng(0).choice(codes, size, replace=False))

    batches = tree.matches(
        codes, np.full(len(codes), size), SearchRadius(distance=3, lead=16)
    )

    differing_bits = codes[:, None] ^ tree.codes
    expected = np.argwhere(
        (np.bitwise_count(differing_bits) <= 3) & (differing_bits < 2**48)
    )
    assert sorted(pair for batch in batches for pair in zip(*batch)) == list(
        map(tuple, expected)
    )


@pytest.mark.parametrize(
    ("distance", "page_size"), [(0, 1000), (1, 1000), (3, 1000), (4, 1000), (3, 60)]
)
def test_edges_yield_same_components_as_pairwise_comparison(frame, distance, page_size):
    fingerprints = list(
        map(
            signed,
            {
                *make_clustered_fingerprints(0, 40, 6, 4),
                *make_clustered_fingerprints(1, 1, 400, 3),
            },
        )
    )
    fingerprints_df = frame("fingerprint bigint", *zip(fingerprints)).repartition(3)

    edges = collect_sorted_rows(
        find_near_duplicate_edges(fingerprints_df, distance, page_size)
    )

    assert find_connected_components(edges) == find_connected_components(
        find_near_duplicate_pairs(fingerprints, distance)
    )


def test_dense_cluster_produces_few_edges(frame):
    cluster = [2**a ^ 2**b for a, b in itertools.combinations(range(48), 2)]
    edges = collect_sorted_rows(
        find_near_duplicate_edges(frame("fingerprint bigint", *zip(cluster)), 3)
    )
    assert find_connected_components(edges) == {frozenset(cluster)}
    assert (
        len(edges) < 4 * len(cluster) < len(find_near_duplicate_pairs(cluster, 3)) / 10
    )


@pytest.mark.parametrize("links_per_task", [60, 10**6])
def test_connected_components_handles_path_and_star_graphs(frame, links_per_task):
    rng = random.Random(0)
    edges = (
        [(n, n + 1) for n in range(400)]
        + [(-1, -n) for n in range(2, 200)]
        + [(-(2**63), 2**63 - 1), (7, 7)]
    )
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(200)
    ]

    labels = collect_sorted_rows(
        connected_components(
            frame("left bigint, right bigint", *edges), links_per_task
        ),
        "label",
        "node",
    )

    actual = [
        frozenset(node for _, node in members)
        for _, members in itertools.groupby(labels, lambda row: row[0])
    ]
    assert set(actual) == find_connected_components(edges)
    assert sum(map(len, actual)) == len(labels)


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_groups_match_pairwise_comparison(documents, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(4)
    revisions = list(
        itertools.accumulate(
            [prose(rng, 600), *(" " + prose(rng, 4) for _ in range(40))]
        )
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *revisions,
        *["Same text", "same\tTEXT "] * 20,
        make_long_text(),
        make_long_text() + " more",
    ]
    rng.shuffle(texts)

    actual = collect_sorted_rows(near_duplicate_groups(documents(texts)))

    assert actual == expected_groups(enumerate(texts))
    assert any(
        not find_near_duplicate_pairs([fingerprint, actual[component_id][1]], 3)
        for _, fingerprint, component_id in actual
    )


def test_grouping_retains_duplicates_and_null_ids_but_prefers_non_null_component_ids(
    frame,
):
    docs = frame(
        "doc_id bigint, text string",
        (None, "a"),
        (5, "a"),
        (None, "b"),
        (7, "c"),
        (7, "c"),
    )
    actual = collect_sorted_rows(near_duplicate_groups(docs), "doc_id", "component_id")
    assert actual == [(5, 5), (7, 7), (7, 7), (None, 5), (None, None)]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(frame):
    rows = [
        (2, "a b", 1),
        (1, "A  b", None),
        (3, None, 3),
        (4, "", 4),
        (7, "c", 5),
        (7, "c", 5),
        (None, "a b", 6),
    ]
    deduplicated_df = drop_near_duplicates(
        frame("doc_id bigint, text string, leads int", *rows)
    )
    assert collect_sorted_rows(deduplicated_df) == [rows[1], rows[2], rows[4], rows[6]]


def test_empty_input_has_no_groups(documents):
    assert (
        near_duplicate_groups(documents([])).collect()
        == drop_near_duplicates(documents([])).collect()
        == []
    )
