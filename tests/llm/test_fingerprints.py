"""Test entropy and feature selection against their definitions, and similarity on edited, reordered and unrelated texts."""

import math
from collections import Counter

import pyarrow as pa
import pytest

from lakeload.llm.arrays import flatten_bytes
from lakeload.llm.fingerprints import (
    MIN_POPULARITY,
    WINDOW_BYTES,
    entropy_classes,
    rank_entropy_classes,
    select_feature_positions,
    fingerprint,
    fingerprint_similarity,
    with_fingerprints,
)
from tests.llm.support import (
    corpus,
    make_numbered_corpus,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, settings

TEXTS = [
    generate_text(1, 60),
    "",
    "short",
    "a" * 70 + "\0" * 40 + generate_text(2, 30),
    "".join(map(chr, range(32, 64))),
]


@pytest.fixture(scope="module")
def rarity(spark):
    return rank_entropy_classes(
        make_numbered_corpus(spark, [generate_text(n, 300) for n in range(40)])
    )


def get_entropy_classes(text: str) -> list[int]:
    return entropy_classes(*flatten_bytes(pa.array([text])))[
        : max(len(text.encode()) - WINDOW_BYTES + 1, 0)
    ].tolist()


def test_rolling_entropy_matches_per_window_entropy():
    for text in TEXTS:
        for start, actual in enumerate(get_entropy_classes(text)):
            probs = [
                count / WINDOW_BYTES
                for count in Counter(
                    text.encode()[start : start + WINDOW_BYTES]
                ).values()
            ]
            assert actual == pytest.approx(
                -1000 * sum(prob * math.log(prob, WINDOW_BYTES) for prob in probs),
                abs=1.1,
            )


def test_selects_features_meeting_min_popularity(rarity):
    data, offsets = flatten_bytes(pa.array(TEXTS))
    expected = []
    for text, offset in zip(TEXTS, offsets):
        ranks = rarity[get_entropy_classes(text)]
        windows = (
            range(max(first, 0), min(first + WINDOW_BYTES, len(ranks)))
            for first in range(1 - WINDOW_BYTES, len(ranks))
        )
        popularity = Counter(
            min(window, key=ranks.__getitem__) for window in windows if window
        )
        expected += sorted(
            offset + start
            for start, count in popularity.items()
            if count >= MIN_POPULARITY
        )
    assert (
        select_feature_positions(entropy_classes(data, offsets), rarity).tolist()
        == expected
    )


def test_rarer_entropy_classes_rank_first(rarity):
    counts = Counter(
        entropy
        for n in range(40)
        for entropy in get_entropy_classes(generate_text(n, 300))
    )
    counts_by_rank = [
        counts[entropy] for entropy in sorted(counts, key=rarity.__getitem__)
    ]
    assert counts_by_rank == sorted(counts_by_rank) and rarity[0] > max(
        rarity[list(counts)]
    )


@pytest.mark.parametrize("n_words", [60, 500, 6_000])
def test_similarity_reflects_text_overlap(spark, rarity, n_words):
    text = generate_text("text", n_words)
    unrelated = generate_text("other", n_words)
    split_at = len(text) * 3 // 4
    edited = text[:split_at] + unrelated[split_at:]
    reordered = text[split_at:] + text[:split_at]
    variants = {
        "same": text,
        "edited": edited,
        "moved": reordered,
        "other": unrelated,
        "null": None,
    }
    pairs_df = create_df(
        spark,
        [(name, text, variant) for name, variant in variants.items()],
        "name string, a string, b string",
    )
    a = fingerprint(pairs_df.a, rarity)
    b = fingerprint(pairs_df.b, rarity)
    rows = pairs_df.select(
        "name", fingerprint_similarity(a, b), fingerprint_similarity(b, a)
    ).collect()
    scores = {name: forward for name, forward, reverse in rows if forward == reverse}
    assert (scores["same"], scores["null"]) == (1, 0)
    assert (
        0.5 < scores["edited"] < 0.9
        and scores["moved"] > 0.35
        and scores["other"] < 0.05
    )


def test_edge_case_fingerprints_depend_only_on_text(spark):
    docs = with_conflicting_columns(corpus(spark, make_edge_case_rows()))
    ranks = rank_entropy_classes(docs)
    single_batch_df = with_fingerprints(docs.coalesce(1), ranks)
    assert single_batch_df.columns == docs.columns
    fingerprints = set(single_batch_df.select("text", "fingerprint").collect())
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        assert (
            set(with_fingerprints(docs, ranks).select("text", "fingerprint").collect())
            == fingerprints
        )
    assert len(fingerprints) == len({row[1] for row in make_edge_case_rows()})
    assert all(bool(text) == bool(digest) for text, digest in fingerprints)

    empty_df = corpus(spark, [])
    assert with_fingerprints(empty_df, rank_entropy_classes(empty_df)).collect() == []
