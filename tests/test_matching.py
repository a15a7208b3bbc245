"""Tests for connected components and the edit-distance join, checked against brute-force implementations."""

import random
from functools import cache
from itertools import combinations

import pytest

from lakeload.operators import components, similarity
from lakeload.operators.components import link_by_shared_value, with_components
from lakeload.operators.similarity import similar_pairs
from tests.compare import assert_same_rows
from tests.support import MULTI_PARTITION_CONF, create_df, get_physical_plan, settings


def collect_components(components_df):
    groups = {}
    for node, component in components_df.collect():
        groups.setdefault(component, set()).add(node)
    assert all(component in nodes for component, nodes in groups.items())
    return {frozenset(nodes) for nodes in groups.values()}


def compute_expected_components(nodes, edges):
    groups = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = groups[a] | groups[b]
        groups.update(dict.fromkeys(merged, merged))
    return set(groups.values())


@pytest.mark.parametrize("edges_in_sight", [1, 100, 10_000])
def test_connected_components_of_chain_star_and_random_graphs(
    spark, monkeypatch, edges_in_sight
):
    monkeypatch.setattr(components, "EDGES_AT_A_TIME", int(edges_in_sight))
    rng = random.Random(1)
    chain_edges = [(node, node + 1) for node in range(500)]
    star_edges = [(999, node) for node in range(600, 999)]
    random_edges = [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(200)
    ]
    edges = [*chain_edges, *star_edges, *random_edges, (550, 550), *random_edges[:5]]
    with settings(
        spark,
        {
            **MULTI_PARTITION_CONF,
            "spark.sql.execution.arrow.maxRecordsPerBatch": str(edges_in_sight),
        },
    ):
        components_df = with_components(
            spark.range(1400), "id", create_df(spark, edges, "a long, b long")
        )
    assert collect_components(components_df) == compute_expected_components(
        range(1400), edges
    )


def test_nodes_sharing_a_value_link_only_to_the_minimum_node(spark):
    rows = [
        *((node, "desk") for node in range(300)),
        (7, "desk"),
        (500, None),
        (501, None),
    ]
    node_values_df = create_df(spark, rows, "id int, v string")
    assert_same_rows(
        link_by_shared_value(node_values_df, "id", "v"),
        [(node, 0) for node in range(1, 300)],
    )


@cache
def edits_between(a, b):
    if not a or not b:
        return len(a) + len(b)
    substitution_cost = edits_between(a[1:], b[1:]) + (a[0] != b[0])
    return min(
        substitution_cost, edits_between(a[1:], b) + 1, edits_between(a, b[1:]) + 1
    )


def brute_force_similar_pairs(rows, max_edits):
    pairs = ((a, b) for a, b in combinations(rows, 2) if a[1] == b[1])
    pairs_with_distance = (
        (a[0], b[0], a[1], edits_between(a[2], b[2])) for a, b in pairs
    )
    return [pair for pair in pairs_with_distance if pair[3] <= max_edits]


@pytest.mark.parametrize(
    ("max_edits", "bucket_size"),
    [(2, 1000), (2, 40), (2, 3), (1, 2), (0, 2), (0, 1000)],
)
def test_each_similar_pair_is_returned_once_for_any_bucket_size(
    spark, max_edits, bucket_size
):
    rng = random.Random(max_edits)
    texts = (
        rng.choice(["", "ann "]) + "".join(rng.choices("ab🙂", k=rng.randint(1, 6)))
        for _ in range(160)
    )
    rows = [(key, rng.choice("xxxy"), text) for key, text in enumerate(texts)]
    names_df = create_df(spark, rows, "id int, zip string, name string")
    assert_same_rows(
        similar_pairs(names_df, "id", "zip", "name", max_edits, bucket_size),
        brute_force_similar_pairs(rows, max_edits),
    )


@pytest.mark.parametrize("keys", [60, 150])
def test_keys_of_frequent_strings_are_paired_in_chunks(spark, monkeypatch, keys):
    monkeypatch.setattr(similarity, "SHARE_SIZE", 4)
    rows = [(key, "x", ["walk-in", "walk in", "other"][key % 3]) for key in range(keys)]
    names_df = create_df(spark, rows, "id int, zip string, name string")
    assert_same_rows(
        similar_pairs(names_df, "id", "zip", "name", 2),
        brute_force_similar_pairs(rows, 2),
    )


def test_only_large_blocks_are_segmented(spark, monkeypatch):
    original_cut = similarity._cut
    segmented_blocks = set()

    def spy_on_cut(texts_df, *args):
        segmented_blocks.update(row.block for row in texts_df.collect())
        return original_cut(texts_df, *args)

    monkeypatch.setattr(similarity, "_cut", spy_on_cut)
    blocks = ["single", *["small"] * 128, *["large"] * 129]
    rows = [
        (key, block, f"{key * 7919 % 100_000:05d}") for key, block in enumerate(blocks)
    ]
    names_df = create_df(spark, rows, "id int, zip string, name string")
    with settings(spark, MULTI_PARTITION_CONF):
        assert_same_rows(
            similar_pairs(names_df, "id", "zip", "name", 2),
            brute_force_similar_pairs(rows, 2),
        )
    assert segmented_blocks == {"large"}


def test_oversized_buckets_are_excluded_from_only_one_join_side(spark):
    rows = [(key, "x", f"annabel {key * 37:04d}") for key in range(30)]
    pairs_df = similar_pairs(
        create_df(spark, rows, "id int, zip string, name string"),
        "id",
        "zip",
        "name",
        2,
        10,
    )
    plan = get_physical_plan(pairs_df)
    assert plan.count("LeftAnti") == plan.count("Join [bucket") - 1 > 0
    assert_same_rows(pairs_df, brute_force_similar_pairs(rows, 2))


@pytest.mark.parametrize("bucket_size", [1, 64])
def test_similar_pairs_handles_nulls_empty_strings_and_duplicate_keys(
    spark, bucket_size
):
    blocks = {
        None: [(1, "ann"), (2, "ann"), (3, "anne")],
        "no text": [(1, None), (2, None), (3, ""), (4, ""), (5, "al")],
        "no key": [(None, "ann"), (None, "ann"), (1, "ann"), (2, "anne")],
        "repeated": [(1, "ann"), (1, "ann"), (1, "anne"), (2, "ann")],
    }
    rows = [
        (key, block, text) for block, members in blocks.items() for key, text in members
    ]
    expected = [
        *[
            (3, 4, "no text", 0),
            (3, 5, "no text", 2),
            (4, 5, "no text", 2),
            (1, 2, "no key", 1),
            (1, 2, "repeated", 1),
        ],
        *[(2, 2, "no key", 1), (1, 1, "repeated", 1), (1, 2, "repeated", 0)] * 2,
    ]
    names_df = create_df(spark, rows, "id int, zip string, name string")
    assert_same_rows(
        similar_pairs(names_df, "id", "zip", "name", 2, bucket_size), expected
    )
    assert (
        similar_pairs(names_df.limit(0), "id", "zip", "name", 2, bucket_size).collect()
        == []
    )
