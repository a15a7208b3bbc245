"""Test the invariants of cube method sampling, and source mixing against targets computed with exact fractions."""

import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from lakeload.llm.mixing import (
    run_flight_phase,
    run_landing_phase,
    mix_sources,
    plan_mix,
)
from lakeload.llm.queries import MIX_OPTIONS, source_mix
from tests.compare import assert_same_rows, to_multiset
from tests.llm.support import (
    corpus,
    make_edge_case_rows,
    read_sample_texts,
    with_conflicting_columns,
    split_words,
)


def compute_expected_targets(
    sizes: dict[str | None, int],
) -> dict[str | None, Fraction]:
    sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights, targets = {
        source: (3, 1, 2)[i % 3] for i, source in enumerate(sources)
    }, {}
    while weights:
        remaining_budget = Fraction(3, 2) * sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped = {
            source: 2 * sizes[source]
            for source, share in shares.items()
            if share > 2 * sizes[source]
        }
        targets |= capped or shares
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    return targets


def assert_near_targets(rows: list) -> None:
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append((row, row.size * row.asDict().get("rows", 1)))
    expected = compute_expected_targets(
        {
            source: sum(size for _, size in entries)
            for source, entries in by_source.items()
        }
    )
    for source, entries in by_source.items():
        assert {row.source_size for row, _ in entries} == {
            sum(size for _, size in entries)
        }
        assert all(
            row.target == pytest.approx(float(expected[source]))
            and 0 <= row.copies <= 2
            for row, _ in entries
        )
        sampled_size = sum(row.copies * size for row, size in entries)
        assert (
            abs(sampled_size - expected[source])
            <= max(size for _, size in entries) / 2 + 1e-6
        )


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(5)
    inclusion_probs = rng.random(30)
    balance = np.column_stack(
        [[*rng.integers(1, 500, 20), *[7] * 5, *[0] * 5], np.ones(30)]
    ).astype(float)
    results = np.array(
        [
            run_flight_phase(inclusion_probs, balance, rng, leading_steps=6)
            for _ in range(2_000)
        ]
    )
    assert np.allclose(results @ balance, inclusion_probs @ balance)
    assert ((results > 0) & (results < 1)).sum(axis=1).max() <= 2
    assert np.abs(results.mean(axis=0) - inclusion_probs).max() < 0.04


def test_large_documents_are_resolved_before_landing_phase():
    rng = np.random.default_rng(7)
    sizes = np.sort(rng.lognormal(5.5, 1.0, 200).round())[::-1]
    inclusion_probs = np.full(200, 0.4)
    balance = np.column_stack([sizes, np.ones(200)])
    errors = np.abs(
        [
            (
                run_landing_phase(
                    run_flight_phase(inclusion_probs, balance, rng), balance
                )
                - inclusion_probs
            )
            @ balance
            for _ in range(50)
        ]
    )
    assert errors[:, 0].max() < 0.1 * sizes[0] and errors[:, 1].max() < 2


def test_flight_phase_defers_size_outlier_to_landing_phase():
    balance = np.column_stack([[900.0, *[10] * 40], np.ones(41)])
    result = run_flight_phase(np.full(41, 0.5), balance, np.random.default_rng(8))
    assert result[0] == pytest.approx(0.5) and sorted(result[1:]) == [0] * 20 + [1] * 20


def test_landing_phase_minimizes_word_count_error():
    balance = np.array([[50.0, 1], [100, 1], [10, 1]])
    assert run_landing_phase(np.array([1, 0.1, 0.2]), balance).tolist() == [1, 0, 1]
    assert run_landing_phase(np.array([1.0, 0, 1]), balance).tolist() == [1, 0, 1]


def test_sample_corpus_mix_is_within_tolerance_of_targets(spark, sample_landing):
    rows = source_mix(spark, sample_landing).collect()
    assert_near_targets(rows)
    assert all(row.taken == row.size * row.copies for row in rows)
    sizes = [
        (doc_id, len(split_words(text)))
        for doc_id, text in read_sample_texts(sample_landing).items()
    ]
    assert_same_rows([(row.doc_id, row.size) for row in rows], sizes)


def test_multilevel_sampling_of_skewed_source_is_balanced_and_independent_of_partitioning(
    spark,
):
    rng = random.Random(6)
    sources = ["hot"] * 8 + ["a", "Z", "é", "😀", "\uffff", None]
    rows = [(n, "w " * rng.randint(1, 60), rng.choice(sources)) for n in range(1500)]
    plan = plan_mix(corpus(spark, rows), **MIX_OPTIONS, block_documents=16).collect()
    assert_near_targets(plan)
    hot_rows = [row for row in plan if row.source == "hot"]
    assert (
        abs(
            sum(row.copies for row in hot_rows)
            - len(hot_rows) * hot_rows[0].target / hot_rows[0].source_size
        )
        < 2
    )
    assert_same_rows(
        plan_mix(
            corpus(spark, rows[::-1], partitions=7), **MIX_OPTIONS, block_documents=16
        ),
        plan,
    )


def test_named_weights_exclude_unlisted_sources(spark):
    docs = corpus(spark, [(n, "three more words", "abc"[n % 3]) for n in range(300)])
    mixed_df = mix_sources(docs, {"a": 3, "b": 1}, budget=0.4)
    assert Counter(row.source for row in mixed_df.collect()) == {"a": 90, "b": 30}
    with pytest.raises(ValueError):
        plan_mix(docs, [])


def test_edge_case_rows_are_sampled_unchanged_with_planned_copy_counts(spark):
    docs = with_conflicting_columns(corpus(spark, make_edge_case_rows()))
    plan = plan_mix(docs, **MIX_OPTIONS).collect()
    mixed_df = mix_sources(docs, **MIX_OPTIONS)
    assert_near_targets(plan)
    assert sum(row.rows for row in plan) == len(make_edge_case_rows())
    assert mixed_df.columns == docs.columns and set(to_multiset(mixed_df)) <= set(
        to_multiset(docs)
    )
    assert_same_rows(
        mixed_df.select("doc_id"),
        [(row.doc_id,) for row in plan for _ in range(row.rows * row.copies)],
    )
    assert mix_sources(corpus(spark, []), **MIX_OPTIONS).collect() == []
