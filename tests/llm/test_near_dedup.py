"""Test the Hamming join and near-duplicate groups against brute-force comparison of signatures and shingle sets."""

import random
from collections import defaultdict
from itertools import combinations
from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeload.llm import near_dedup
from lakeload.llm.hamming import HammingIndex
from lakeload.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from lakeload.llm.queries import near_duplicates
from lakeload.llm.sql import NEAR_DUPLICATE_GROUPS
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.support import (
    corpus,
    make_numbered_corpus,
    make_edge_case_rows,
    generate_text,
    read_sample_texts,
    with_conflicting_columns,
    split_words,
)
from tests.support import create_df


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = split_words(text, lower=True)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_dedup(texts: dict[int, str | None]) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b in {
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    }:
        if components[a] is not components[b] and 100 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= 75 * len(shingle_sets[a] | shingle_sets[b]):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            min(components[doc_id]),
            doc_id == min(components[doc_id]),
        )
        for doc_id in shingle_sets
    ]


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = split_words(text)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"new{rng.random()}"
    return " ".join(words)


@pytest.fixture
def confirmations(monkeypatch) -> list[int]:
    """Record how many candidate pairs each step verifies against their full shingle sets."""
    pair_counts = []
    original_confirmed = near_dedup._confirmed

    def confirmed_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_confirmed(pairs, *args)

    monkeypatch.setattr(near_dedup, "_confirmed", confirmed_spy)
    return pair_counts


@pytest.mark.parametrize(
    "index",
    [HammingIndex(4, 5, 1, 8), HammingIndex(3, 6, 2, 12), HammingIndex(6, 3, 0, 4)],
)
def test_hamming_join_finds_each_pair_within_radius_exactly_once(spark, index):
    rng = np.random.default_rng(1)
    signatures = np.tile(rng.integers(2**index.bits, size=index.symbols), (120, 1))
    for signature in signatures:
        changed_positions = rng.choice(
            index.symbols, rng.integers(index.radius), replace=False
        )
        signature[changed_positions] = rng.integers(
            2**index.bits, size=len(changed_positions)
        )
    signatures = signatures.astype(np.min_scalar_type(2**index.bits - 1))
    signatures_df = create_df(
        spark, enumerate(map(bytes, signatures)), "node long, signature binary"
    ).repartition(3)

    member = F.struct("node", F.col("node").alias("component"), "signature")
    buckets_df = (
        index.shared_keys(signatures_df)
        .join(signatures_df, "node")
        .groupBy("key")
        .agg(F.collect_list(member).alias("left"))
    )
    pairs_df = index.close_pairs(
        buckets_df.selectExpr("*", "left AS right", "false AS crowded")
    ).filter("a < b")
    expected = [
        (a, b)
        for a, b in combinations(range(120), 2)
        if (signatures[a] != signatures[b]).sum() <= index.radius
    ]
    assert 0 < len(expected) < 120 * 119 / 2
    assert_same_rows(pairs_df, expected)


def test_default_index_has_low_false_negative_and_collision_rates():
    index = HammingIndex()
    missed_distances = range(index.radius + 1, index.symbols + 1)
    assert (
        sum(
            comb(index.symbols, n) * 0.25**n * 0.75 ** (index.symbols - n)
            for n in missed_distances
        )
        < 2.5e-5
    )
    assert (
        50e9 / 2 ** (index.bits * (index.chunk_symbols - index.chunk_errors))
        < 1 / 5_000
    )


def test_sample_corpus_matches_brute_force_and_sql(spark, sample_landing):
    result_df = near_duplicates(spark, sample_landing)
    assert_same_rows(result_df, brute_force_dedup(read_sample_texts(sample_landing)))
    assert_matches_sql(result_df, NEAR_DUPLICATE_GROUPS, sample_landing)


@pytest.mark.parametrize(
    "max_outsiders", [0, 3, 1_000], ids=["all crowded", "mixed", "all in tiles"]
)
def test_transitive_chains_threshold_pairs_and_loose_clusters_match_brute_force(
    spark, monkeypatch, max_outsiders
):
    monkeypatch.setattr(
        "lakeload.llm.corpus.MAX_BROADCAST_BYTES", 0 if max_outsiders == 3 else 10**6
    )
    rng = random.Random(3)
    chain = [generate_text("chain", 100)]
    for _ in range(25):
        chain.append(apply_random_edits(chain[-1], 2, rng))
    cluster = [
        apply_random_edits(generate_text("family", 100), rng.randint(1, 3), rng)
        for _ in range(60)
    ]
    threshold_texts = [
        " ".join(f"{prefix}{n}" for n in range(size + 4))
        for prefix, size in zip("aabb", (75, 100, 74, 100))
    ]
    texts = [
        *chain,
        *cluster,
        *threshold_texts,
        "Two words",
        "two\tWORDS ",
        "two words too",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    small_tile_config = SimilarityConfig(
        max_outsiders=max_outsiders,
        max_tiled_outsiders=max_outsiders + 2,
        block_members=4,
    )
    groups_df = near_duplicate_groups(
        make_numbered_corpus(spark, texts), small_tile_config
    )
    assert_same_rows(groups_df, brute_force_dedup(dict(enumerate(texts))))


def test_comparison_count_is_linear_for_large_groups_and_shared_passages(
    spark, confirmations
):
    rng = random.Random(4)
    original = generate_text("original", 150)
    passage = generate_text("passage", 100)
    texts = [apply_random_edits(original, 3, rng) for _ in range(300)] + [
        original
    ] * 300
    texts += [f"{passage} {generate_text(n, 50)}" for n in range(300)]
    texts += [apply_random_edits(original, 8, rng) for _ in range(100)]
    groups_df = near_duplicate_groups(
        make_numbered_corpus(spark, texts), SimilarityConfig(max_outsiders=4)
    )
    assert sorted(row.doc_id for row in groups_df.filter("kept").collect()) == [
        0,
        *range(600, 1_000),
    ]
    assert sum(confirmations) < 2 * 300


def test_deduplicates_edge_case_rows(spark):
    docs = with_conflicting_columns(
        corpus(spark, [*make_edge_case_rows(), (9, None, "web")])
    )
    group_rows = near_duplicate_groups(docs).collect()
    assert len(group_rows) == docs.count()
    assert [(row.doc_id, row.component_id) for row in group_rows if not row.kept] == [
        (None, 1)
    ]

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = {row[:2] for row in make_edge_case_rows()} - {
        (None, generate_text("one", 80))
    } | {(9, None)}
    assert_same_rows(deduplicated_df.select("doc_id", "text"), list(expected))


def test_handles_empty_corpus_and_rejects_oversized_index(spark):
    assert near_duplicate_groups(corpus(spark, [])).collect() == []
    with pytest.raises(ValueError):
        HammingIndex(bits=16)
