"""Test quality metrics against a Python reference, and filtering decisions against labels."""

import random
import re
from collections import Counter
from statistics import mean

from lakeload.llm.quality import (
    QualityRules,
    assess_quality,
    first_failed_rule,
    keep_clean_documents,
)
from lakeload.llm.queries import quality_verdicts
from tests.compare import assert_same_rows
from tests.llm.support import (
    collect_by_id,
    corpus,
    make_numbered_corpus,
    make_edge_case_rows,
    generate_text,
    read_sample_labels,
    read_sample_texts,
    with_conflicting_columns,
    split_words,
)
from tests.support import create_df, get_physical_plan

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_base_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for i in range(5)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_sample_corpus_metrics_match_reference_and_filtering_agrees_with_labels(
    spark, sample_landing
):
    result_df = quality_verdicts(spark, sample_landing)
    rows = collect_by_id(result_df)
    expected = [
        compute_base_metrics(*doc) for doc in read_sample_texts(sample_landing).items()
    ]
    assert_same_rows(
        [[row[name] for name in BASE_COLUMNS] for row in rows.values()], expected
    )
    assert not any(row.kept and row.base_failed for row in rows.values())
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))

    all_labels = read_sample_labels(sample_landing, "quality").items()
    labels = {
        doc_id: is_good
        for doc_id, is_good in all_labels
        if not rows[doc_id].base_failed
    }
    assert (
        mean(rows[doc_id].kept for doc_id, is_good in labels.items() if is_good) >= 0.99
    )
    assert (
        mean(rows[doc_id].kept for doc_id, is_good in labels.items() if not is_good)
        <= 0.2
    )


def test_metrics_match_reference_for_fuzzed_and_edge_case_texts(spark):
    rng = random.Random(2)
    fragments = [
        "a ",
        "b ",
        "a ",
        "A\t",
        "\n",
        "\r\n",
        "\v",
        "\f",
        "😀 ",
        "#",
        "\xa0",
        "\x1c",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(80))))
        for n in range(100, 700)
    ] + make_edge_case_rows()
    assessed_df = assess_quality(with_conflicting_columns(corpus(spark, rows)))
    assert_same_rows(
        assessed_df.select(*BASE_COLUMNS),
        [compute_base_metrics(*row[:2]) for row in rows],
    )


def test_reports_first_failed_rule_for_each_line(spark):
    expected = {
        "Home | Shop | About us | Contact": "navigation",
        "Books > Crime > New in stock.": "navigation",
        "  Read more »": "navigation",
        "Copyright 2024. All Rights Reserved.": "boilerplate",
        "a heading without an end": "punctuation",
        "BUY!! IT!! NOW!! TODAY.": "punctuation",
        "so### many$$$ symbols%%% here.": "punctuation",
        "We went home. It cost 5% more & was late": None,
        'She said "no."': None,
        "这是一个句子。": None,
        "The menu was long.": None,
        f"{generate_text(1, 35)} It is licensed under odd terms. {generate_text(2, 35)}": None,
        " \r": None,
    }
    lines_df = create_df(spark, zip(expected), "line string")
    assert (
        dict(
            lines_df.select(
                "line", first_failed_rule(lines_df.line, QualityRules())
            ).collect()
        )
        == expected
    )


def test_removes_failing_lines_and_drops_documents_over_removal_threshold(spark):
    body = generate_text("body", 30)[:119] + "."
    menu = "alpha | beta | gamma | " + "x" * 57
    texts = [f"{menu}\n{body}\n", f"{menu}x\n{body}", body, "Too short.", None]
    cleaned_df = keep_clean_documents(make_numbered_corpus(spark, texts))
    assert_same_rows(
        cleaned_df, [(0, f"{body}\n", "en", "web", 121), (2, body, "en", "web", 120)]
    )


def test_preserves_edge_case_columns_and_handles_empty_corpus(spark):
    docs = with_conflicting_columns(corpus(spark, make_edge_case_rows()))
    assert_same_rows(
        keep_clean_documents(docs),
        [row for row in docs.collect() if len(split_words(row.text)) >= 10],
    )
    assert assess_quality(corpus(spark, [])).collect() == []
