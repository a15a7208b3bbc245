"""Test bucket boundaries against exhaustive search, and packed batches by reconstructing their token sequences."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeload.llm.packing import Vocabulary, collate, optimal_boundaries, pack_documents
from lakeload.llm.queries import RANK_FILE, length_bucketed_batches, tokenizer_file
from tests.compare import assert_same_rows
from tests.llm.support import (
    corpus,
    make_numbered_corpus,
    make_edge_case_rows,
    generate_text,
    read_sample_texts,
    with_conflicting_columns,
)
from tests.support import MULTI_PARTITION_CONF, get_physical_plan
from tests.support import settings as spark_settings

BYTE_VOCABULARY = Vocabulary({bytes([byte]): byte for byte in range(256)})


def count_padded_tokens(histogram: dict[int, int], boundaries: list[int]) -> int:
    return sum(
        count * min(boundary for boundary in boundaries if boundary >= length)
        for length, count in histogram.items()
    )


def assert_full_batches(rows: list, batch_tokens: int) -> None:
    slots_by_length = defaultdict(list)
    for row in rows:
        assert len(row.token_ids) == row.length <= row.padded_length
        slots_by_length[row.padded_length].append((row.batch, row.slot))
    for length, slots in slots_by_length.items():
        assert sorted(slots) == [
            divmod(i, batch_tokens // length) for i in range(len(slots))
        ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 40), min_size=1, max_size=10),
    st.integers(1, 5),
)
def test_optimal_boundaries_minimize_padding(histogram, buckets):
    boundaries = optimal_boundaries(histogram, buckets)
    candidates = (
        [*lower, max(histogram)]
        for size in range(buckets)
        for lower in combinations(histogram, size)
    )
    assert boundaries == sorted(set(boundaries)) and len(boundaries) <= buckets
    assert count_padded_tokens(histogram, boundaries) == min(
        count_padded_tokens(histogram, candidate) for candidate in candidates
    )


def test_sample_corpus_is_packed_losslessly_with_low_padding(spark, sample_landing):
    rows = length_bucketed_batches(spark, sample_landing).collect()
    assert_full_batches(rows, 65_536)
    assert sum(row.padded_length for row in rows) < 1.1 * sum(
        row.length for row in rows
    )

    tokens_by_doc = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.piece):
        tokens_by_doc[row.doc_id] += row.token_ids
    vocabulary = Vocabulary.read(tokenizer_file(RANK_FILE))
    encoder = tiktoken.Encoding(
        "own",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    end_id = vocabulary.end_id
    assert tokens_by_doc == {
        doc_id: [*encoder.encode(text), end_id]
        for doc_id, text in read_sample_texts(sample_landing).items()
    }


def test_batches_are_padded_matrices_independent_of_partitioning(spark):
    rows = [(n, generate_text(n % 40, 1 + n % 9)) for n in range(200)]
    packed_df = pack_documents(
        corpus(spark, rows), BYTE_VOCABULARY, max_length=40, buckets=3, batch_tokens=200
    )
    assert_same_rows(
        packed_df,
        pack_documents(corpus(spark, rows[::-1], 5), BYTE_VOCABULARY, 40, 3, 200),
    )
    unpadded = []
    for batch in collate(packed_df, pad_id=-1).collect():
        assert len(batch.token_ids) * batch.padded_length <= 200
        for doc_id, length, tokens in zip(
            batch.doc_ids, batch.lengths, batch.token_ids, strict=True
        ):
            assert tokens[length:] == [-1] * (batch.padded_length - length)
            unpadded.append((doc_id, tokens[:length]))
    assert_same_rows(packed_df.select("doc_id", "token_ids"), unpadded)


def test_skewed_bucket_spans_tasks_without_broadcast_and_duplicates_span_batches(spark):
    docs = corpus(spark, [(n // 2, "one length") for n in range(4_000)])
    with spark_settings(spark, MULTI_PARTITION_CONF):
        packed_df = pack_documents(
            docs, BYTE_VOCABULARY, max_length=11, batch_tokens=110
        ).withColumn("task", F.spark_partition_id())
        rows = packed_df.collect()
    assert_full_batches(rows, 110)
    assert "Broadcast" not in get_physical_plan(packed_df)
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 3
    assert len({(row.doc_id, row.batch) for row in rows}) > 0.99 * len(rows)


def test_heavily_duplicated_row_spans_tasks_and_packing_is_independent_of_partitioning(
    spark,
):
    rows = [(None, "one length")] * 3_000 + [(n, "one length") for n in range(300)]
    with spark_settings(spark, MULTI_PARTITION_CONF):
        packed_df = pack_documents(
            corpus(spark, rows, 12), BYTE_VOCABULARY, 11, 1, 110
        ).withColumn("task", F.spark_partition_id())
        packed_rows = packed_df.collect()
    assert_full_batches(packed_rows, 110)
    assert max(Counter(row.task for row in packed_rows).values()) < len(rows) / 2
    assert_same_rows(
        [row[:-1] for row in packed_rows],
        pack_documents(corpus(spark, rows, 2), BYTE_VOCABULARY, 11, 1, 110),
    )


def test_edge_case_rows_are_packed_losslessly(spark):
    rows = [*make_edge_case_rows(), (9, "<|endoftext|>" + " " * 250_000, "web")]
    packed_rows = pack_documents(
        with_conflicting_columns(corpus(spark, rows)), BYTE_VOCABULARY, 1_000, 4, 5_000
    ).collect()
    assert_full_batches(packed_rows, 5_000)
    tokenized = [(doc_id, [*(text or "").encode(), 256]) for doc_id, text, _ in rows]
    expected = [
        (doc_id, start // 1_000, ids[start : start + 1_000])
        for doc_id, ids in tokenized
        for start in range(0, len(ids), 1_000)
    ]
    assert_same_rows(
        [(row.doc_id, row.piece, row.token_ids) for row in packed_rows], expected
    )


def test_handles_empty_corpus_and_rejects_batch_tokens_below_max_length(spark):
    assert pack_documents(corpus(spark, []), BYTE_VOCABULARY).collect() == []
    with pytest.raises(ValueError):
        pack_documents(
            make_numbered_corpus(spark, ["a"]),
            BYTE_VOCABULARY,
            max_length=100,
            batch_tokens=99,
        )
