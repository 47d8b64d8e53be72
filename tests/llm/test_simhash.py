"""Tests for SimHash, the Hamming index and connected components against brute force."""

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from meterlake.llm import queries, simhash
from meterlake.llm.components import connected_components
from meterlake.llm.hamming_index import HammingIndex
from meterlake.session import overridden
from tests.llm.samples import (
    collect_sorted_by_id,
    make_df,
    lowered,
    generate_prose,
    read_texts,
    split_words,
)


def fingerprint(text: str | None) -> int:
    words = split_words(lowered(text))
    starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in starts]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def compute_expected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def test_query_matches_all_pairs_comparison(spark, corpus_dir):
    hashes = list(map(fingerprint, read_texts(corpus_dir)))
    ids = range(len(hashes))
    edges = [
        (a, b) for a, b in combinations(ids, 2) if distance(hashes[a], hashes[b]) <= 2
    ]
    roots = compute_expected_components(ids, edges)
    assert edges
    expected = [(n, f"{hashes[n]:016x}", roots[n]) for n in ids]
    assert collect_sorted_by_id(queries.simhash_groups(spark, corpus_dir)) == expected


@pytest.mark.parametrize(
    "index",
    [
        HammingIndex(),
        HammingIndex(2, 2, 3),
        HammingIndex(3, 2, 5),
        HammingIndex(1, 3, 0),
    ],
    ids=repr,
)
def test_index_finds_all_neighbours_with_skewed_buckets(spark, index):
    rng, hashes = random.Random(4), set()
    for centre in (0, 2**64 - 1, rng.getrandbits(64)):
        for _ in range(150):
            bit_flips = rng.sample(
                [0, 1, 2, 20, 21, 30, 31, 32, 33, 42, 62, 63], rng.randint(0, 5)
            )
            hashes.add((centre ^ sum(1 << bit for bit in bit_flips)) - 2**63)
    rows = index.neighbours(make_df(spark, zip(hashes), "fingerprint long")).collect()
    edges = {
        frozenset((row.node, neighbour)) for row in rows for neighbour in row.neighbours
    }
    expected = (
        pair
        for pair in combinations(hashes, 2)
        if distance(*pair) <= index.max_distance
    )
    assert edges == set(map(frozenset, expected))


def test_components_span_partitions_and_batches(spark):
    rng = random.Random(5)
    nodes = rng.sample(range(-(10**6), 10**6), 300)
    path = sorted(nodes[:40])
    spokes = nodes[41:150]
    other_nodes = nodes[150:]
    edges = [*zip(path, path[1:]), *[(nodes[40], spoke) for spoke in spokes], (7, 7)]
    edges += [tuple(rng.sample(other_nodes, 2)) for _ in range(70)]
    adjacency = make_df(
        spark, [(a, [b]) for a, b in edges], "node long, neighbours array<long>"
    )
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with overridden(spark, settings):
        actual = connected_components(adjacency).collect()
    roots = compute_expected_components([7, *nodes], edges)
    assert sorted(actual) == sorted(
        pair for pair in roots.items() if pair[0] != pair[1]
    )


def test_deduplication_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    rng = random.Random(6)
    original = generate_prose(rng, 5000)
    unrelated = generate_prose(rng, 50)
    singleton = generate_prose(rng, 50)
    near_duplicate = next(
        text
        for n in range(1, 99)
        if distance(
            fingerprint(original),
            fingerprint(text := f"{original} {generate_prose(rng, n)}"),
        )
        in (1, 2)
    )
    rows = [
        (9, original),
        (4, near_duplicate),
        (4, near_duplicate),
        (None, original),
        (4, unrelated),
        (None, singleton),
    ]
    docs = make_df(spark, [*rows, (8, None), (7, " ")], "doc_id long, text string")
    deduplicated = simhash.drop_near_duplicates(docs).collect()
    assert len(deduplicated) == 4
    assert set(deduplicated) == {
        (4, near_duplicate),
        (4, unrelated),
        (None, singleton),
        (7, " "),
    }
