"""Tests for SimHash near-duplicate grouping against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest
import xxhash

from reviewmill.llm import components
from reviewmill.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, words_of
from tests.rows import make_df

ROWS = [
    *enumerate(
        ["one", "ONE", "one two", "one\ntwo", "one two three", "É é", "x y z " * 4]
    ),
    *(
        (100 + i, f"{generate_text(i % 5, 400)} {generate_text(i, i % 7)}")
        for i in range(60)
    ),
    *make_edge_case_rows(),
]


def to_signed_int64(bits: int) -> int:
    return bits - 2**64 if bits >= 2**63 else bits


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_simhash(text: str | None) -> int:
    words = words_of(text)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
        )
    )


def reference_connected_components(nodes, edges) -> dict:
    groups = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = groups[src] | groups[dst]
        groups.update(dict.fromkeys(merged, merged))
    return groups


@pytest.fixture(scope="module")
def expected() -> list[tuple]:
    fingerprints = [reference_simhash(text) for _, text in ROWS]
    edges = [
        pair
        for pair in combinations(range(len(ROWS)), 2)
        if hamming_distance(*(fingerprints[i] for i in pair)) <= 2
    ]
    assert any(fingerprints[src] != fingerprints[dst] for src, dst in edges)
    groups = reference_connected_components(range(len(ROWS)), edges)
    member_ids = {
        i: [ROWS[member][0] for member in group if ROWS[member][0] is not None]
        for i, group in groups.items()
    }
    return [
        (row[0], fingerprints[i], min(member_ids[i], default=None), len(groups[i]))
        for i, row in enumerate(ROWS)
    ]


def test_fingerprints_and_groups_match_reference(spark, expected):
    assert_same_rows(
        find_near_duplicate_groups(documents(spark, ROWS)).drop("kept", "row_key"),
        expected,
    )


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_schema(
    spark, expected
):
    docs_df = documents(spark, ROWS)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduped_df.select("doc_id"),
        [row[:1] for row in set(expected) if row[0] == row[2]],
    )


@pytest.mark.parametrize(
    ("max_distance", "segment_bits"), [(0, 2), (1, 2), (2, 2), (2, 4), (3, 8), (4, 16)]
)
def test_finds_each_near_duplicate_pair_exactly_once(spark, max_distance, segment_bits):
    rng = random.Random(1)
    centres = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(5))]
    flippable_bits = [0, 1, 2, 3, 30, 31, 32, 62, 63]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(flippable_bits, rng.randrange(4)))
        for _ in range(30)
    )
    fingerprints = sorted(
        {to_signed_int64(centre ^ mask) for mask in flip_masks for centre in centres},
        reverse=True,
    )
    pairs_df = find_near_duplicate_pairs(
        make_df(spark, "fingerprint bigint", zip(fingerprints)),
        max_distance,
        segment_bits,
    )
    assert_same_rows(
        pairs_df,
        [
            pair
            for pair in combinations(fingerprints, 2)
            if hamming_distance(*pair) <= max_distance
        ],
    )


def test_connected_components_of_chain_and_star_graphs_across_partitions(
    spark, many_tasks, configure, monkeypatch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    monkeypatch.setattr(components, "BATCHES_PER_FOREST", 2)
    chain = random.Random(2).sample(range(-60, 60), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((2**63 - 1, leaf) for leaf in range(100, 160)),
        (900, -(2**63)),
    ]
    groups = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    edges_df = make_df(
        spark, "node bigint, parent bigint", [(max(edge), min(edge)) for edge in edges]
    )
    assert_same_rows(
        components.find_component_roots(edges_df),
        [(node, min(group)) for node, group in groups.items() if node != min(group)],
    )


def test_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
