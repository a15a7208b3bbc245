"""Test known secret formats against a Python regex reference, and the Markov models on unseen strings.

All keys and passwords are synthetic test data.
"""

import hashlib
import random
import re
import string

import pyarrow as pa
import pytest

from lakeload.llm.queries import read_documents, secret_spans
from lakeload.llm.secret_scan import (
    MIN_BITS_PER_CHAR,
    find_secrets,
    fit_randomness_model,
    generate_training_samples,
    mask_secrets,
)
from tests.compare import assert_same_rows
from tests.llm.support import (
    collect_by_id,
    corpus,
    make_numbered_corpus,
    make_edge_case_rows,
    read_sample_texts,
    with_conflicting_columns,
)
from tests.support import create_df, get_physical_plan

SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}
SAMPLE_SECRET = "q8Zr3LmX0vTb7KdW2pYc9HsN4uJf"


def find_known_secret_spans(text: str) -> list[tuple[int, int, str]]:
    spans = [
        (*match.span(), kind)
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[0])


@pytest.fixture(scope="module")
def model(spark, sample_landing):
    return fit_randomness_model(
        generate_training_samples(read_documents(spark, sample_landing))
    )


def test_detects_known_formats_in_sample_corpus_without_false_positives(
    spark, sample_landing
):
    def build_expected_row(doc_id, spans):
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, end, kind in spans
        )
        counts = [sum(span[2] == kind for span in spans) for kind in SECRET_PATTERNS]
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    result_df = secret_spans(spark, sample_landing)
    texts = read_sample_texts(sample_landing)
    assert_same_rows(
        result_df,
        [
            build_expected_row(doc_id, find_known_secret_spans(text))
            for doc_id, text in texts.items()
        ],
    )
    assert "Exchange" not in get_physical_plan(result_df)


def test_fuzzed_texts_match_regex_reference(spark, model):
    rng = random.Random(3)
    fragments = [
        "token",
        "Api_Key",
        "PASSWD",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "\n",
    ]
    fragments += ["AKIA", "A1B2C3", "0123456789abcdef"]
    texts = [
        "".join(rng.choices([*fragments, SAMPLE_SECRET], k=rng.randrange(20)))
        for _ in range(1500)
    ]
    for doc_id, row in collect_by_id(
        find_secrets(make_numbered_corpus(spark, texts), model)
    ).items():
        known_spans = find_known_secret_spans(texts[doc_id])
        assert [
            span[:3] for span in row.secrets if span.kind in SECRET_PATTERNS
        ] == known_spans
        model_spans = [span for span in row.secrets if span.kind not in SECRET_PATTERNS]
        assert not any(
            span.start < end and start < span.end
            for span in model_spans
            for start, end, _ in known_spans
        )


def test_model_distinguishes_unseen_keys_from_identifiers(model):
    rng = random.Random(4)
    alphabets = [
        string.ascii_letters + string.digits + extra for extra in ("", "+/", "-_")
    ]
    alphabets += [
        string.ascii_uppercase + "234567",
        string.ascii_lowercase + string.digits,
        "0123456789ABCDEF",
    ]
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(20, 44)))
        for alphabet in alphabets
        for _ in range(200)
    ]
    identifiers = [
        name
        for module in (pa, re, random, pytest, string)
        for name in dir(module)
        if len(name) >= 16
    ]
    assert (model.bits_per_char(pa.array(keys)) >= MIN_BITS_PER_CHAR).mean() >= 0.95
    assert (
        model.bits_per_char(pa.array(identifiers)) >= MIN_BITS_PER_CHAR
    ).mean() <= 0.03


def test_masking_replaces_known_and_random_secrets(spark, model):
    expected = {
        f"é Bearer {SAMPLE_SECRET}== and getConnectionManager()": "é Bearer [RANDOM] and getConnectionManager()",
        'a token = "' + "0f" * 20 + '" b': 'a [ASSIGN]" b',
        f"{SAMPLE_SECRET} {'ab12' * 8} " * 5_000: "[RANDOM] [HEX] " * 5_000,
        "password: short": "password: short",
        None: None,
    }
    rows = collect_by_id(mask_secrets(make_numbered_corpus(spark, expected), model))
    assert [rows[doc_id].text for doc_id in range(len(expected))] == list(
        expected.values()
    )


def test_handles_edge_case_rows_and_missing_training_samples(spark, model):
    docs = with_conflicting_columns(corpus(spark, make_edge_case_rows()))
    edge_case_model = fit_randomness_model(generate_training_samples(docs))
    result_df = find_secrets(docs, edge_case_model)
    assert result_df.columns == docs.columns
    assert [row.secrets for row in result_df.collect()] == [[]] * len(
        make_edge_case_rows()
    )

    single_class_df = create_df(
        spark,
        [("name", False), (None, True), ("x", None)],
        "value string, is_random boolean",
    )
    for samples_df in (single_class_df, generate_training_samples(corpus(spark, []))):
        assert (
            not fit_randomness_model(samples_df)
            .bits_per_char(pa.array([SAMPLE_SECRET]))
            .any()
        )
    assert find_secrets(corpus(spark, []), model).collect() == []
