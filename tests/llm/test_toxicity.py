"""Test text normalization, term matching and lexicon learning. The insults and their obfuscations are synthetic."""

import math
import zlib

import pytest

from lakeload.llm.folding import normalize_text, build_folding_table
from lakeload.llm.queries import toxicity_scores
from lakeload.llm.toxicity import Lexicon, learn_lexicon, score_toxicity
from tests.llm.support import (
    collect_by_id,
    corpus,
    make_numbered_corpus,
    make_edge_case_rows,
    generate_text,
    read_sample_labels,
    with_conflicting_columns,
)
from tests.support import create_df

WEIGHTS = {"idiot": 2.0, "stupid*": 1.0, "trash": 0.5, "shut up": 0.25}
LEXICON = Lexicon(WEIGHTS, exceptions=["trash can", "trash bag*", "idiot proof"])


def test_normalizes_obfuscated_text():
    folding_table = build_folding_table()
    for obfuscated in [
        "IDIOT!!",
        "1d10t",
        "id!ot",
        "іdіоt",
        "ｉｄｉｏｔ",
        "𝐢𝐝𝐢𝐨𝐭",
        "id\u200biot",
        "(idio7)",
        "idiot$$$",
    ]:
        assert normalize_text(obfuscated, folding_table) == " idiot "
    assert (
        normalize_text("$tupid: 455 été\0x,\n\n what!!", folding_table)
        == " stupid 455 été x what "
    )


def test_score_applies_weights_length_normalization_and_exceptions(spark):
    expected_rates = {
        "you 1d10t": 2 / 102,
        "idiot idiot, stupidity": 5 / 103,
        "SHUT   up!": 0.25 / 102,
        "idiot " + "word " * 899: 2 / 1000,
        "an idiotic unstupid remark": 0,
        "the trash can and idiot-proof trash bags": 0,
        "trash cannot be a trash can": 0.5 / 106,
        "": 0,
    }
    rows_by_text = {
        row.text: row
        for row in score_toxicity(
            make_numbered_corpus(spark, expected_rates), LEXICON
        ).collect()
    }
    assert {text: row.score for text, row in rows_by_text.items()} == pytest.approx(
        {text: 1 - math.exp(-100 * rate) for text, rate in expected_rates.items()}
    )
    assert rows_by_text["idiot idiot, stupidity"].toxic_terms == ["idiot", "stupid*"]


def test_precision_and_recall_on_held_out_documents(spark, tables):
    rows = collect_by_id(toxicity_scores(spark, f"{tables}/sf0.1"))
    labels = read_sample_labels(f"{tables}/sf0.1", "toxic")
    for doc_id, row in rows.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    outcomes = [
        (label, rows[doc_id].predicted)
        for doc_id, label in labels.items()
        if rows[doc_id].held_out
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives >= 0.9 * (true_positives + outcomes.count((1, 0)))
    assert true_positives >= 0.97 * (true_positives + outcomes.count((0, 1)))


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    def compute_scores(name, flip_held_out):
        docs_df = make_numbered_corpus(
            spark, [generate_text(n, 40) + " zorgle" * (n % 2) for n in range(90)]
        )
        docs_df.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        labels = [
            (n, (n + (flip_held_out and zlib.crc32(str(n).encode()) % 3 == 1)) % 2)
            for n in range(90)
        ]
        create_df(spark, labels, "doc_id long, toxic int").write.parquet(
            f"{tmp_path}/{name}/labels.parquet"
        )
        return collect_by_id(toxicity_scores(spark, f"{tmp_path}/{name}"))

    baseline = compute_scores("honest", flip_held_out=False)
    assert baseline == compute_scores("lying", flip_held_out=True)
    assert [baseline[n].predicted for n in range(90)] == [n % 2 for n in range(90)]


def test_learn_lexicon_respects_max_examples(spark):
    docs_df = make_numbered_corpus(
        spark, [generate_text(n, 40) + " zorgle" * (n % 2) for n in range(400)]
    )
    labels_df = create_df(
        spark, [(n, n % 2) for n in range(400)], "doc_id long, toxic int"
    )
    assert "zorgle" in learn_lexicon(docs_df, labels_df, max_examples=60).weights
    assert learn_lexicon(docs_df, labels_df, max_examples=4).weights == {}


def learn_lexicon_from_examples(spark, examples, **options):
    labels_df = create_df(
        spark,
        [(n, label) for n, (_, label) in enumerate(examples)],
        "doc_id long, toxic int",
    )
    return learn_lexicon(
        make_numbered_corpus(spark, [text for text, _ in examples]),
        labels_df,
        **options,
    )


def test_lexicon_retains_term_among_thousands_of_stronger_terms(spark):
    long_toxic_examples = [
        (f"{generate_text('rant', 3_000)} {generate_text(n, 5)}", 1) for n in range(14)
    ]
    short_toxic_examples = [
        (f"{generate_text(n, 40)} zorgle", 1) for n in range(100, 110)
    ]
    lexicon = learn_lexicon_from_examples(
        spark,
        long_toxic_examples
        + short_toxic_examples
        + [(generate_text(n, 1_000), 0) for n in range(200, 280)],
    )
    assert len(lexicon.weights) > 5_000
    assert (
        score_toxicity(make_numbered_corpus(spark, ["you zorgle"]), lexicon)
        .first()
        .score
        >= 0.7
    )


@pytest.mark.parametrize("options", [{}, {"max_examples": 61}])
def test_deduplicates_training_examples(spark, options):
    examples = [(generate_text(n, 40) + " zorgle" * (n % 2), n % 2) for n in range(40)]
    examples += [(generate_text(n, 400), 0) for n in range(40, 60)]
    duplicate_example = (generate_text("rant", 3_000), 1)
    lexicon = learn_lexicon_from_examples(
        spark, examples + [duplicate_example] * 500, **options
    )
    assert (
        score_toxicity(make_numbered_corpus(spark, ["you zorgle"]), lexicon)
        .first()
        .score
        >= 0.7
    )
    assert lexicon == learn_lexicon_from_examples(spark, [*examples, duplicate_example])


def test_duplicates_use_majority_label_and_ties_resolve_to_toxic(spark):
    examples = [(generate_text(n, 40) + " zorgle" * (n % 2), n % 2) for n in range(40)]
    (clean_text, _), (toxic_text, _) = examples[:2]
    assert learn_lexicon_from_examples(
        spark, [*examples, (clean_text, 0), (clean_text, 1), (toxic_text, 0)]
    ) == learn_lexicon_from_examples(spark, examples)


def test_handles_edge_case_rows_invalid_labels_and_empty_input(spark):
    docs_df = with_conflicting_columns(corpus(spark, make_edge_case_rows()))
    for labels in (
        [],
        [(None, 1), (1, None), (2, 0), (2, 1), (3, 1), (4, 0), (6, 0), (99, 1)],
    ):
        lexicon = learn_lexicon(
            docs_df, create_df(spark, labels, "doc_id long, toxic int")
        )
        scored_df = score_toxicity(docs_df, lexicon)
        assert scored_df.columns == [*docs_df.columns, "toxic_terms"]
        assert [0 < row.score < 1 for row in scored_df.collect()] == [True] * len(
            make_edge_case_rows()
        )
    assert score_toxicity(corpus(spark, []), LEXICON).collect() == []
