"""Test PII detection against a Python regex reference. All addresses and numbers are synthetic test data."""

import hashlib
import random
import re

from lakeload.llm.pii import find_personal_data, mask_personal_data
from lakeload.llm.queries import personal_data_spans
from tests.compare import assert_same_rows
from tests.llm.support import (
    collect_by_id,
    corpus,
    make_numbered_corpus,
    make_edge_case_rows,
    read_sample_texts,
    with_conflicting_columns,
)
from tests.support import get_physical_plan


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_terms = (
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(extract_digits(value)))
    )
    return 16 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


CORE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def find_core_pii_spans(text: str) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in CORE_PII_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_sample_corpus_matches_regex_reference_without_python_udfs_or_shuffle(
    spark, sample_landing
):
    def build_expected_row(doc_id, spans):
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind in CORE_PII_RULES]
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    result_df = personal_data_spans(spark, sample_landing)
    texts = read_sample_texts(sample_landing)
    assert_same_rows(
        result_df,
        [
            build_expected_row(doc_id, find_core_pii_spans(text))
            for doc_id, text in texts.items()
        ],
    )
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))


def test_fuzzed_texts_match_regex_reference(spark):
    rng = random.Random(1)
    fragments = [
        "a@b.c",
        "_",
        "@",
        ".",
        "-",
        "+",
        " ",
        "😀",
        "é",
        "\n",
        "1",
        "007",
        "255.",
        "256",
        "1.2.3",
        "(0)",
    ]
    fragments += ["4111 1111 1111 1111", "+49 30 1234", "version ", "order ", "0" * 30]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)]
    for doc_id, row in collect_by_id(
        find_personal_data(make_numbered_corpus(spark, texts))
    ).items():
        assert [
            span[:3] for span in row.personal_data if span.kind in CORE_PII_RULES
        ] == find_core_pii_spans(texts[doc_id])


def test_checksums_validate_matches_and_context_words_adjust_scores(spark):
    expected = {
        "4111 1111 1111 1111": [("card", 0.7)],
        "Visa: 4111 1111 1111 1111": [("card", 1.0)],
        "order 4111 1111 1111 1111": [("card", 0.5)],
        "card 4111 1111 1111 1112": [],
        "GB82 WEST 1234 5698 7654 32 is the account": [("iban", 1.0)],
        "to DE89370400440532013000.": [("iban", 0.8)],
        "IBAN GB83 WEST 1234 5698 7654 32": [],
        "amex 3782-822463-10005": [("short_card", 0.6)],
        "3782-822463-10005": [],
        "discard 3782-822463-10005": [],
        "card" + " " * 50 + "3782-822463-10005": [],
        "SSN 078-05-1120": [("ssn", 0.6)],
        "SSN 666-05-1120": [],
        "routing 011000015": [("routing", 0.5)],
        "call (555) 010-0199": [("local_phone", 0.6)],
    }
    rows = find_personal_data(make_numbered_corpus(spark, expected)).collect()
    assert {
        row.text: [(span.kind, span.score) for span in row.personal_data]
        for row in rows
    } == expected


def test_context_window_extends_forty_characters_across_adjacent_matches(spark):
    phone = "555-010-0199"
    expected = {
        "call 555-123-4567 or 555-987-6543": [("local_phone", 5), ("local_phone", 21)],
        "Amex (exp. 12/27): 378282246310005": [("short_card", 19)],
        "378282246310005 (12/27, Amex)": [("short_card", 0)],
        "078-05-1120, 219-09-9999 (SSN)": [("ssn", 0), ("ssn", 13)],
        "routing 123456789 or 011000015": [("routing", 21)],
        "call "
        + f"{phone}, "
        * 5: [("local_phone", 5), ("local_phone", 19), ("local_phone", 33)],
    }
    for offset in range(41):
        prefix = "😀" * offset
        for distance in (40, 41):
            gap = "\n😀".ljust(distance - len(f"call {phone}"))
            starts_after_keyword, starts_before_keyword = [
                offset + 5,
                offset + distance,
            ], [offset, offset + len(phone + gap)]
            if distance > 40:
                starts_after_keyword, starts_before_keyword = (
                    starts_after_keyword[:1],
                    starts_before_keyword[1:],
                )
            expected[f"{prefix}call {phone}{gap}{phone}"] = [
                ("local_phone", start) for start in starts_after_keyword
            ]
            expected[f"{prefix}{phone}{gap}{phone} call"] = [
                ("local_phone", start) for start in starts_before_keyword
            ]
    rows = find_personal_data(make_numbered_corpus(spark, expected)).collect()
    assert {
        row.text: [(span.kind, span.start) for span in row.personal_data]
        for row in rows
    } == expected


def test_masking_handles_overlapping_spans_and_long_texts(spark):
    expected = {
        "😀 a@b.cc, 10.0.0.1!": "😀 [EMAIL], [IP]!",
        "x 10.0.0.1@mail.example+49 30 123456": "x [IP][PHONE]",
        "nothing": "nothing",
        None: None,
        "é a@b.cc " * 20_000: "é [EMAIL] " * 20_000,
        "1" * 300_000
        + "a" * 300_000
        + "@ x@y.zz": "1" * 300_000
        + "a" * 300_000
        + "@ [EMAIL]",
    }
    rows = collect_by_id(mask_personal_data(make_numbered_corpus(spark, expected)))
    for doc_id, text in enumerate(expected.values()):
        assert (rows[doc_id].text, rows[doc_id].n_chars) == (text, text and len(text))


def test_finds_no_pii_in_edge_case_rows_or_empty_corpus(spark):
    docs = with_conflicting_columns(corpus(spark, make_edge_case_rows()))
    result_df = find_personal_data(docs)
    assert result_df.columns == docs.columns
    assert [row.personal_data for row in result_df.collect()] == [[]] * len(
        make_edge_case_rows()
    )
    assert find_personal_data(corpus(spark, [])).collect() == []
