"""End-to-end tests for the corpus CLI commands. The email address, password and toxic word are synthetic."""

import inspect
from collections import Counter

import pytest

from lakeload.llm.cli import COMMANDS, OPTIONS, main
from lakeload.llm.queries import PIECE_FILE, RANK_FILE, tokenizer_file
from tests.llm.support import collect_by_id, corpus, generate_text
from tests.support import create_df

SENSITIVE_TEXT = (
    "Mail a@b.example with password=hunter2hunter2 before the end of the week."
)
TEXTS = [
    f"Home | Shop | Help\n{generate_text(0, 40)}",
    generate_text(0, 40),
    SENSITIVE_TEXT,
    *(generate_text(n, 40) for n in range(3, 40)),
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a command on texts from alternating sources a and b, and reads its output."""

    def run_command(command, *options, texts=TEXTS):
        input_path = f"{tmp_path}/{command}/given"
        output_path = f"{tmp_path}/{command}/result"
        corpus(
            spark, [(n, text, "ab"[n % 2]) for n, text in enumerate(texts)]
        ).write.parquet(input_path)
        main(
            [command, "--input", input_path, "--save", output_path, *map(str, options)]
        )
        return spark.read.parquet(output_path)

    return run_command


def test_every_parameter_has_an_option():
    parameters = {
        name for job in COMMANDS.values() for name in inspect.signature(job).parameters
    }
    assert parameters == {"spark", *OPTIONS}


def test_commands_that_transform_text(run):
    assert collect_by_id(run("clean"))[0].text == generate_text(0, 40)
    assert collect_by_id(run("cut-repeats", "--window", 50))[1].text == ""
    assert collect_by_id(run("mask-personal-data"))[2].text == SENSITIVE_TEXT.replace(
        "a@b.example", "[EMAIL]"
    )
    assert collect_by_id(run("mask-secrets"))[2].text == SENSITIVE_TEXT.replace(
        "password=hunter2hunter2", "[ASSIGN]"
    )


def test_commands_that_deduplicate_or_sample_rows(run):
    assert sorted(collect_by_id(run("dedup"))) == [0, *range(2, 40)]
    mixed_df = run("mix", "--weights", "a=0,b=1", "--budget", 9, "--max-repeats", 3)
    assert Counter(row.doc_id for row in mixed_df.collect()) == dict.fromkeys(
        range(1, 40, 2), 3
    )


def test_commands_that_add_columns(spark, run, tmp_path):
    create_df(
        spark, [(n, n % 2) for n in range(30)], "doc_id long, toxic int"
    ).write.parquet(f"{tmp_path}/labels")
    texts = [generate_text(n, 40) + " zorgle" * (n % 2) for n in range(40)]
    toxicity_by_id = collect_by_id(
        run("toxicity", "--labels", tmp_path / "labels", texts=texts)
    )
    assert toxicity_by_id[38].score < 0.5 < toxicity_by_id[39].score

    likelihood_by_id = collect_by_id(
        run(
            "likelihood",
            "--pieces",
            tokenizer_file(PIECE_FILE),
            texts=["the house", "xqz jkvwq"],
        )
    )
    assert likelihood_by_id[1].score < likelihood_by_id[0].score < 0
    fingerprints_by_id = collect_by_id(
        run("fingerprint", texts=[SENSITIVE_TEXT, SENSITIVE_TEXT, generate_text(1, 12)])
    )
    assert (
        fingerprints_by_id[0].fingerprint
        == fingerprints_by_id[1].fingerprint
        != fingerprints_by_id[2].fingerprint
    )


def test_packing_saves_one_row_per_batch(run):
    batches = run(
        "pack",
        "--ranks",
        tokenizer_file(RANK_FILE),
        "--max-length",
        64,
        "--batch-tokens",
        256,
    ).collect()
    assert {doc_id for batch in batches for doc_id in batch.doc_ids} == set(range(40))
    assert all(sum(map(len, batch.token_ids)) <= 256 for batch in batches)
