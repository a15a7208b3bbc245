"""Test the corpus pipeline per stage and end to end. The credential used here is synthetic test data."""

import pytest

import corpus_pipeline
from lakeload.runtime import stage_as_parquet
from tests.compare import assert_same_rows, to_multiset
from tests.llm.support import (
    CORPUS_SCHEMA,
    corpus,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import create_df


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_rows = [(n, generate_text(n, 60), "ab"[n % 2]) for n in range(100, 140)]
    dirty_rows = [
        (200, "buy " * 50, "a"),
        (201, generate_text(100, 60) + " One more.", "a"),
        (202, generate_text(101, 60) + "\nAll rights reserved.", "b"),
        (203, f"{generate_text('leak', 40)} Use password=hunter2hunter2 now.", "a"),
    ]
    docs = with_conflicting_columns(
        corpus(spark, [*clean_rows, *dirty_rows, *make_edge_case_rows()])
    )
    outputs = [docs]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(stage_as_parquet(stage(spark, outputs[-1], str(tmp_path))))
    assert all(output.dtypes == docs.dtypes for output in outputs[:-1])

    cleaned, deduplicated, masked, mixed = (
        [(row.doc_id, row.text) for row in df.collect()] for df in outputs[1:-1]
    )
    assert {row[0] for row in docs.collect()} - set(dict(cleaned)) == {
        200,
        3,
        4,
        5,
        7,
        8,
    }
    assert set(dict(cleaned)) - set(dict(deduplicated)) == {201, 202}
    assert len(deduplicated) == len(set(deduplicated)) == len(masked) and {
        row[:2] for row in clean_rows
    } <= set(masked)
    assert set(masked) - set(deduplicated) == {
        (203, f"{generate_text('leak', 40)} Use [ASSIGN] now.")
    }
    assert set(mixed) <= set(masked) and len(masked) < len(mixed) <= 2 * len(masked)
    assert_same_rows(
        outputs[-1].filter("piece = 0").select("doc_id"), [row[:1] for row in mixed]
    )


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Return the edge-case rows plus an all-null row, to test later stages on input that cleaning would drop."""
    return stage_as_parquet(
        with_conflicting_columns(
            corpus(spark, make_edge_case_rows()).union(
                create_df(spark, [(None,) * 5], CORPUS_SCHEMA)
            )
        )
    )


def test_clean_keeps_edge_case_rows_meeting_min_word_count(spark, odd_docs):
    expected = [row for row in odd_docs.collect() if len(split_words(row.text)) >= 10]
    assert_same_rows(corpus_pipeline.clean(spark, odd_docs, ""), expected)


def test_deduplicate_drops_exact_and_null_id_duplicates(spark, odd_docs):
    deduplicated = to_multiset(corpus_pipeline.deduplicate(spark, odd_docs, ""))
    assert deduplicated <= to_multiset(odd_docs)
    dropped = [row[:2] for row in (to_multiset(odd_docs) - deduplicated).elements()]
    assert_same_rows(
        dropped, [(1, generate_text("one", 80)), (None, generate_text("one", 80))]
    )


def test_masking_leaves_edge_case_rows_without_secrets_unchanged(spark, odd_docs):
    assert_same_rows(corpus_pipeline.hide_secrets(spark, odd_docs, ""), odd_docs)


def test_mix_samples_edge_case_rows_unchanged_and_at_most_twice(spark, odd_docs):
    input_counts = to_multiset(odd_docs)
    mixed_counts = to_multiset(corpus_pipeline.mix(spark, odd_docs, ""))
    assert mixed_counts and all(
        count in (input_counts[row], 2 * input_counts[row])
        for row, count in mixed_counts.items()
    )


def test_pack_starts_a_sequence_for_every_edge_case_row(spark, odd_docs):
    first_pieces_df = corpus_pipeline.pack(spark, odd_docs, "").filter("piece = 0")
    assert_same_rows(
        first_pieces_df.select("doc_id", first_pieces_df.length == 1),
        [(row[0], not row[1]) for row in odd_docs.collect()],
    )


def test_empty_corpus_produces_no_batches(spark, tmp_path):
    corpus(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
