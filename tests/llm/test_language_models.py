"""Test the subword lattice against brute-force segmentation, and word unigram scores against reference counts."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lakeload.llm.lattice import (
    SubwordModel,
    adapt_model,
    read_piece_scores,
    score_documents,
)
from lakeload.llm.queries import (
    PIECE_FILE,
    language_model_scores,
    read_documents,
    tokenizer_file,
)
from lakeload.llm.word_counts import count_words, unigram_scores
from lakeload.runtime import stage_as_parquet
from tests.compare import assert_same_rows
from tests.llm.support import (
    collect_by_id,
    corpus,
    make_numbered_corpus,
    make_edge_case_rows,
    read_sample_texts,
    with_conflicting_columns,
    split_words,
)

SCORES = {
    b" a": -1.0,
    b" ": -2.0,
    b"a": -1.5,
    b"b": -2.5,
    b"ab": -2.0,
    b"aba": -3.5,
    "é".encode(): -4.0,
    b"c": -9.0,
}
WEIGHTS = dict.fromkeys(
    [b"", *(bytes([byte]) for byte in range(256))], math.exp(-9)
) | {piece: math.exp(score) for piece, score in SCORES.items()}
PROBABILITIES = {
    piece: weight / sum(WEIGHTS.values()) for piece, weight in WEIGHTS.items()
}


def enumerate_segmentations(data: bytes) -> list[list[bytes]]:
    prefixes = (
        data[:size] for size in range(1, len(data) + 1) if data[:size] in PROBABILITIES
    )
    return (
        [
            [prefix, *rest]
            for prefix in prefixes
            for rest in enumerate_segmentations(data[len(prefix) :])
        ]
        if data
        else [[]]
    )


def probability(pieces: list[bytes]) -> float:
    return math.prod(map(PROBABILITIES.get, pieces))


def compute_expected_unigram_rows(
    rows: list[tuple], training_texts: list[str | None]
) -> list[tuple]:
    counts = Counter(
        token
        for text in training_texts
        for token in [*split_words(text, lower=True), None]
    )
    total, expected = counts.total(), []
    for doc_id, text in rows:
        token_counts = [
            counts[token] for token in [*split_words(text, lower=True), None]
        ]
        score = math.fsum(
            math.log10((count + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for count in token_counts
        )
        expected.append(
            (
                doc_id,
                len(token_counts),
                sum(map(bool, token_counts)),
                total,
                round(score, 4),
            )
        )
    return expected


def test_score_marginalizes_over_all_segmentations(spark):
    texts = ["ababa AB", "a\tb\nbé 中", "abab abab", "", None]
    scored_rows = collect_by_id(
        score_documents(
            make_numbered_corpus(spark, texts), SubwordModel.from_scores(SCORES)
        )
    )
    for doc_id, text in enumerate(texts):
        marginals = [
            sum(map(probability, enumerate_segmentations(f" {word}".encode())))
            for word in split_words(text, lower=True)
        ]
        assert scored_rows[doc_id].score == pytest.approx(
            math.log10(math.prod(marginals) * PROBABILITIES[b""])
        )


def test_expected_piece_counts_are_weighted_by_segmentation_probability():
    expected = Counter()
    for word, count in {"ababa": 3, "bé": 2}.items():
        segmentations = enumerate_segmentations(f" {word}".encode())
        for segmentation in segmentations:
            for piece in segmentation:
                expected[piece] += (
                    count
                    * probability(segmentation)
                    / sum(map(probability, segmentations))
                )
    actual = SubwordModel.from_scores(SCORES).expected_uses(
        pa.array(["ababa", "bé"]), np.array([3, 2])
    )
    assert actual == pytest.approx([expected[piece] for piece in PROBABILITIES])


def test_sample_corpus_base_scores_match_reference_and_adaptation_improves_held_out_scores(
    spark, sample_landing
):
    texts = read_sample_texts(sample_landing)
    rows = collect_by_id(language_model_scores(spark, sample_landing))
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    assert {doc_id for doc_id, row in rows.items() if row.held_out} == held_out_ids
    actual = [
        (row.doc_id, *row[2:5], round(row.base_score, 4)) for row in rows.values()
    ]
    assert_same_rows(
        actual,
        compute_expected_unigram_rows(
            list(texts.items()),
            [texts[doc_id] for doc_id in texts.keys() - held_out_ids],
        ),
    )

    pretrained_model = SubwordModel.from_scores(
        read_piece_scores(tokenizer_file(PIECE_FILE))
    )
    unadapted_rows = collect_by_id(
        score_documents(read_documents(spark, sample_landing), pretrained_model)
    )
    score_before, score_after = (
        sum(scored[doc_id].score for doc_id in held_out_ids)
        for scored in (unadapted_rows, rows)
    )
    assert 0.8 * score_before < score_after < 0


@pytest.mark.parametrize("max_frequent_words", [0, 50, 10**6])
def test_edge_case_unigram_scores_are_independent_of_max_frequent_words(
    spark, max_frequent_words
):
    rows = make_edge_case_rows()
    docs = with_conflicting_columns(corpus(spark, make_edge_case_rows()))
    counts_df = stage_as_parquet(count_words(corpus(spark, rows[:10])))
    actual = unigram_scores(
        docs, counts_df, max_frequent_words=max_frequent_words
    ).collect()
    expected = compute_expected_unigram_rows(
        [row[:2] for row in rows], [row[1] for row in rows[:10]]
    )
    assert_same_rows(
        [(*row[:-1], round(row.unigram_score, 4)) for row in actual], expected
    )


def test_edge_case_scores_are_finite_and_empty_corpus_leaves_model_unchanged(spark):
    model = SubwordModel.from_scores(SCORES)
    docs = with_conflicting_columns(corpus(spark, make_edge_case_rows()))
    empty_df = corpus(spark, [])
    scored_df = score_documents(docs, adapt_model(model, count_words(docs), passes=1))
    assert scored_df.columns == docs.columns
    assert [-math.inf < row.score < 0 for row in scored_df.collect()] == [True] * len(
        make_edge_case_rows()
    )

    empty_counts_df = stage_as_parquet(count_words(empty_df))
    assert adapt_model(model, empty_counts_df).log_probabilities == pytest.approx(
        model.log_probabilities
    )
    assert unigram_scores(
        make_numbered_corpus(spark, ["a b"]), empty_counts_df
    ).collect() == [(0, 3, 0, 0, 0.0)]
    assert (
        unigram_scores(score_documents(empty_df, model), empty_counts_df).collect()
        == []
    )
