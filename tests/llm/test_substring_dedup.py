"""Test deep-shallow sorting against `sorted`, and substring deduplication against a brute-force reference."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeload.llm.queries import repeated_passages
from lakeload.llm.sql import REPEATED_PASSAGES
from lakeload.llm.substring_dedup import _compute_anchors, remove_repeated_passages
from lakeload.llm.suffix_sort import sort_suffixes
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.support import (
    collect_by_id,
    corpus,
    make_numbered_corpus,
    make_edge_case_rows,
    generate_text,
    read_sample_texts,
    with_conflicting_columns,
)
from tests.support import MULTI_PARTITION_CONF, create_df, get_physical_plan
from tests.support import settings as spark_settings


def brute_force_dedup(
    texts: list[str | None], window: int = 100
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return the removed spans and the remaining bytes for each text."""
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append(
            (
                [match.span() for match in re.finditer(b"\1+", duplicate_mask)],
                kept_bytes,
            )
        )
    return results


def assert_matches_brute_force(spark, texts, window=100, **options):
    actual_df = remove_repeated_passages(
        make_numbered_corpus(spark, texts), window, **options
    ).select("doc_id", "removed", "kept")
    expected = [
        (doc_id, *result)
        for doc_id, result in enumerate(brute_force_dedup(texts, window))
    ]
    assert_same_rows(
        [(row.doc_id, row.removed, bytes(row.kept)) for row in actual_df.collect()],
        expected,
    )


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 12, b"a" * 30]),
        min_size=1,
        max_size=30,
    ),
    st.randoms(),
)
def test_deep_shallow_sort_matches_stable_sort(parts, rng):
    data = b"".join(parts)
    sizes = [
        min(rng.choice([3, 17, 40, 40]), len(data) - start)
        for start in range(len(data))
    ]
    keys = [(start % 2, data[start : start + size]) for start, size in enumerate(sizes)]
    starts = np.arange(len(data))
    order, is_new_key = sort_suffixes(
        np.frombuffer(data, np.uint8), starts, np.array(sizes), starts % 2
    )
    assert order.tolist() == sorted(range(len(data)), key=keys.__getitem__)
    assert is_new_key.tolist() == [True] + [
        keys[prev] != keys[curr] for prev, curr in zip(order, order[1:])
    ]


def test_sample_corpus_matches_brute_force(spark, sample_landing):
    texts = dict(sorted(read_sample_texts(sample_landing).items()))
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, kept_bytes) in zip(
            texts.items(), brute_force_dedup(list(texts.values()))
        )
    ]
    result_df = repeated_passages(spark, sample_landing)
    assert_same_rows(result_df, expected)
    assert "ReusedExchange" in get_physical_plan(result_df)


def test_smallest_corpus_matches_sql(spark, tables):
    assert_matches_sql(
        repeated_passages(spark, f"{tables}/sf0.001"),
        REPEATED_PASSAGES,
        f"{tables}/sf0.001",
    )


@pytest.mark.parametrize("window", [32, 100, 143])
def test_random_passages_match_brute_force(spark, window):
    rng = random.Random(window)
    source_text = generate_text("pool", 300) + "ab" * 150 + "é" * 200 + "a" * 260

    def sample_passage() -> str:
        start = rng.randrange(len(source_text))
        return source_text[
            start : start + rng.choice([40, window - 1, window, window + 1, 300])
        ] + rng.choice(["", "#"])

    with spark_settings(spark, MULTI_PARTITION_CONF):
        texts = [
            "".join(sample_passage() for _ in range(rng.randint(0, 4)))
            for _ in range(150)
        ]
        assert_matches_brute_force(spark, texts, window)


def test_deduplicates_common_passage_with_skewed_buckets(spark):
    common_passage = generate_text("common", 40)
    short_line = generate_text("line", 8)
    texts = [
        f"{generate_text(n, 12)} {common_passage} {generate_text(-n, 20)} {short_line} {generate_text(n % 7, 9)}"
        for n in range(1, 200)
    ]
    with spark_settings(
        spark,
        MULTI_PARTITION_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"},
    ):
        assert_matches_brute_force(spark, texts, segments_per_sort=16)


def test_anchors_are_independent_of_input_row_order(spark):
    rows = [
        (n, f"{generate_text(n, 30)} {generate_text('common', 30)}") for n in range(20)
    ]

    def get_anchors(input_rows):
        texts_df = create_df(spark, input_rows, "_id long, text string").coalesce(1)
        return _compute_anchors(
            texts_df.selectExpr(
                "_id", "0L AS _version", "struct(binary(text) AS text) AS document"
            ),
            100,
        )

    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_same_rows(get_anchors(rows), get_anchors(rows[::-1]))


def test_removed_span_can_split_multibyte_character(spark):
    docs_df = make_numbered_corpus(
        spark, ["k" + "0123456789" * 4 + "é", "0123456789" * 4 + "è!"]
    )
    row = collect_by_id(remove_repeated_passages(docs_df, window=35))[1]
    assert (bytes(row.kept), row.kept_text) == (b"\xa8!", "!")


def test_handles_edge_case_rows(spark):
    rows = make_edge_case_rows()
    actual_rows = remove_repeated_passages(
        with_conflicting_columns(corpus(spark, rows))
    ).collect()
    documents = sorted(
        {(doc_id, text) for doc_id, text, _ in rows},
        key=lambda doc: (doc[0] is None, doc[0] or 0),
    )
    expected = {
        doc: kept_bytes
        for doc, (_, kept_bytes) in zip(
            documents, brute_force_dedup([text for _, text in documents])
        )
    }
    assert expected[None, generate_text("one", 80)] == b""
    assert_same_rows(
        [(row.doc_id, bytes(row.kept)) for row in actual_rows],
        [(row[0], expected[row[:2]]) for row in rows],
    )


def test_accepts_empty_corpus_and_rejects_out_of_range_window(spark):
    assert remove_repeated_passages(corpus(spark, [])).collect() == []
    with pytest.raises(ValueError):
        remove_repeated_passages(corpus(spark, []), window=8)
