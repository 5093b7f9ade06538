from collections import Counter, defaultdict

import numpy as np
import pytest

from purser.llm import components, exact_copies, near_copies
from purser.llm.components import connected_components
from purser.llm.exact_copies import drop_exact_duplicates, mark_exact_copies
from purser.llm.near_copies import (
    build_lsh_masks,
    drop_near_duplicates,
    link_fingerprints,
    mark_near_copies,
)
from tests.helpers import frame
from tests.llm import plain
from tests.llm.corpus import documents, preserves_conflicting_columns


def assert_exact_duplicate_groups(marked, rows):
    assert Counter((row.doc_id, row.text) for row in marked) == Counter(rows)
    for row in marked:
        group = [doc_id for doc_id, text in rows if (text or "") == (row.text or "")]
        assert (row.keep_id, row.group_size) == (
            max(set(group) - {None}, default=None),
            len(group),
        )
    deduplicated = [row for row in marked if row.kept]
    assert sorted(row.text or "" for row in deduplicated) == sorted(
        {text or "" for _, text in rows}
    )
    assert all(row.doc_id == row.keep_id for row in deduplicated)


def test_exact_deduplication_keeps_largest_id(docs, rows, either_method):
    marked = mark_exact_copies(docs, keep=docs.columns).collect()
    assert_exact_duplicate_groups(marked, rows)
    assert preserves_conflicting_columns(marked)


def test_length_prefix_and_bitmap_collisions_are_not_duplicates(spark, monkeypatch):
    monkeypatch.setattr(exact_copies, "BITMAP_WORDS", 1)
    rows = [
        (doc_id, "same start " + str(doc_id % 150) * (doc_id % 50))
        for doc_id in range(200)
    ]
    marked_df = mark_exact_copies(
        documents(spark, rows), keep=["doc_id", "text"], prefix_bytes=8
    )
    assert_exact_duplicate_groups(marked_df.collect(), rows)


def test_drop_exact_duplicates_keeps_one_full_row_per_text(docs, rows):
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.schema == docs.schema and preserves_conflicting_columns(
        deduplicated := deduplicated.collect()
    )
    assert sorted(row.text or "" for row in deduplicated) == sorted(
        {text or "" for _, text in rows}
    )


def test_near_duplicates_match_pairwise_reference(docs, rows):
    marked = mark_near_copies(docs, keep=docs.columns).collect()
    fingerprints = {text: plain.simhash(text) for _, text in rows}
    assert Counter((row.doc_id, row.text) for row in marked) == Counter(
        rows
    ) and preserves_conflicting_columns(marked)
    assert all(row.fingerprint % 2**64 == fingerprints[row.text] for row in marked)
    groups = plain.near_duplicate_groups(fingerprints.values())
    assert max(map(len, groups)) > 1
    for group in groups:
        members = [row for row in marked if fingerprints[row.text] in group]
        min_id = min({row.doc_id for row in members} - {None}, default=None)
        assert {row.component_id for row in members} == {min_id}
        assert [row.doc_id for row in members if row.kept] == [min_id]
    deduplicated = Counter(
        (row.doc_id, row.text) for row in drop_near_duplicates(docs).collect()
    )
    assert deduplicated == Counter((row.doc_id, row.text) for row in marked if row.kept)


@pytest.mark.parametrize(
    ("slice_rows", "cell_rows"),
    [(1024, 16), (20, 0)],
    ids=["whole cells", "sliced fine cells"],
)
def test_linking_preserves_connectivity_of_large_cluster_and_chain(
    spark, monkeypatch, slice_rows, cell_rows
):
    monkeypatch.setattr(near_copies, "SLICE_ROWS", slice_rows)
    monkeypatch.setattr(near_copies, "CELL_ROWS", cell_rows)
    rng = np.random.default_rng(0)

    def random_bit_mask(n_bits, width=64):
        return np.bitwise_or.reduce(1 << rng.choice(width, n_bits, replace=False))

    base_fingerprints = rng.integers(-(2**63), 2**63, 200)
    cluster = [
        base_fingerprints[0] ^ random_bit_mask(rng.integers(1, 9), width=24)
        for _ in range(300)
    ]
    chain = base_fingerprints[1] ^ np.bitwise_xor.accumulate(
        [random_bit_mask(4 + (step % 20 == 0)) for step in range(100)]
    )
    nodes = {*base_fingerprints.tolist(), *map(int, cluster), *chain.tolist()}
    edges = link_fingerprints(
        frame(spark, "fingerprint long", [(node,) for node in nodes]), 4
    ).collect()
    assert plain.components(nodes, edges) == plain.near_duplicate_groups(nodes)


def test_tiles_pair_unmatched_nodes_with_entire_cell_without_self_joining_connected_cluster(
    spark, monkeypatch
):
    monkeypatch.setattr(near_copies, "SLICE_ROWS", 10)
    unmatched_nodes = range(25)
    cluster = range(100, 1100)
    members = [(1, node, node) for node in unmatched_nodes] + [
        (cell, node, cluster[0]) for cell in (1, 2) for node in cluster
    ]
    rows = near_copies._build_unmatched_tiles(
        frame(spark, "cell long, fingerprint long, leader long", members)
    ).collect()
    tiles = defaultdict(set)
    for tile, node in rows:
        tiles[tile].add(node)
    for unmatched_node in unmatched_nodes:
        assert set().union(
            *(tile for tile in tiles.values() if unmatched_node in tile)
        ) == {*unmatched_nodes, *cluster}
    assert Counter(node for _, node in rows if node in cluster) == dict.fromkeys(
        cluster, 3
    )


@pytest.mark.parametrize("n_fingerprints", [10, 10**6, 10**9, 10**12])
def test_at_least_one_lsh_mask_matches_within_hamming_distance_four(n_fingerprints):
    masks = np.array(build_lsh_masks(n_fingerprints, 4))
    rng = np.random.default_rng(0)
    differences = np.bitwise_or.reduce(1 << rng.integers(64, size=(5000, 4)), axis=1)
    assert (differences[:, None] & masks == 0).any(axis=1).all()


@pytest.mark.parametrize("last_round_links", [0, 1000])
def test_connected_components_on_sorted_chain_and_star_graphs(
    spark, monkeypatch, last_round_links
):
    monkeypatch.setattr(components, "LAST_ROUND_LINKS", last_round_links)
    edges = (
        [(node, node + 1) for node in range(60)]
        + [(100, node) for node in range(101, 300)]
        + [(500, 501)] * 2
    )
    assignments = connected_components(
        frame(spark, "left long, right long", edges)
    ).collect()
    nodes = {node for edge in edges for node in edge}
    assert len(assignments) == len(nodes)
    groups = {
        frozenset(row.node for row in assignments if row.leader == leader)
        for _, leader in assignments
    }
    assert groups == plain.components(nodes, edges)


@pytest.mark.parametrize("mark", [mark_exact_copies, mark_near_copies])
def test_empty_table_has_no_duplicates(no_docs, mark):
    assert mark(no_docs).select("doc_id", "kept").collect() == []
