import random
from itertools import combinations

import pytest
import xxhash

from tallydock.llm.popcount_join import find_spanning_edges
from tallydock.llm.simhash import deduplicate_by_group, find_near_duplicate_groups
from tests.compare import assert_rows, assert_same
from tests.llm.corpus import (
    ascii_lower,
    generate_text,
    with_edge_case_rows,
    split_words,
)


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def compute_simhash(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return to_signed_int64(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def cluster_by_hamming_distance(nodes, radius):
    return find_connected_components(
        nodes,
        (pair for pair in combinations(nodes, 2) if hamming_distance(*pair) <= radius),
    )


@pytest.mark.parametrize(
    "radius, options",
    [
        (4, {}),
        (4, {"cell_points": 20, "max_grids": 25}),
        (3, {"segment_bits": 8, "cell_points": 30}),
        (9, {"segment_bits": 16, "cell_points": 100}),
    ],
)
def test_spanning_edge_components_match_all_pairs_search(frame, radius, options):
    rng = random.Random(radius)

    def flip_random_bits(fingerprint, max_flips):
        return fingerprint ^ sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, max_flips))
        )

    fingerprints = [rng.getrandbits(64) for _ in range(200)] + [0, 2**64 - 1]
    fingerprints += [flip_random_bits(fingerprints[0], 6) for _ in range(300)]
    for _ in range(500):
        fingerprints.append(flip_random_bits(rng.choice(fingerprints), radius + 2))
    nodes = set(map(to_signed_int64, fingerprints))
    fingerprints_df = frame([(node,) for node in nodes], "fingerprint bigint")
    edges = find_spanning_edges(fingerprints_df, radius, **options).collect()
    assert find_connected_components(nodes, edges) == cluster_by_hamming_distance(
        nodes, radius
    )


def test_grouping_and_deduplication_match_brute_force(documents, passed_through):
    base_text = generate_text("base", 600)
    texts = [generate_text(n, 3 * n + 1) for n in range(20)] + [
        f"{base_text} {n}" for n in range(20)
    ]
    rows = with_edge_case_rows(
        [
            *texts,
            base_text.upper(),
            base_text,
            base_text,
            generate_text("long", 20_000),
            "a b c d e",
        ]
    )
    fingerprints = {text: compute_simhash(text) for _, text in rows}
    components = cluster_by_hamming_distance(set(fingerprints.values()), 4)

    def get_component_id(text):
        doc_ids = [
            n
            for n, other_text in rows
            if n is not None
            and fingerprints[other_text] in components[fingerprints[text]]
        ]
        return min(doc_ids, default=None)

    docs_df = documents(rows)
    groups_df = find_near_duplicate_groups(docs_df)
    expected = [
        (doc_id, fingerprints[text], get_component_id(text)) for doc_id, text in rows
    ]
    assert_rows(groups_df.select("doc_id", "fingerprint", "component_id"), expected)
    assert max(map(len, components.values())) > 2
    deduplicated_rows = [
        row[:2] for row in passed_through(deduplicate_by_group(docs_df, groups_df))
    ]
    assert_same(
        deduplicated_rows, {row for row in rows if row[0] == get_component_id(row[1])}
    )


def test_empty_input_returns_no_rows(documents):
    assert_rows(
        deduplicate_by_group(documents([]), find_near_duplicate_groups(documents([]))),
        [],
    )
