"""Helpers for small test corpora. All texts, addresses, numbers and keys in this directory are synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

CORPUS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names the operators use for output or internal columns, plus some that need escaping.
CONFLICTING_COLUMN_NAMES = (
    "score kept size copies row rows node unit key count component _id _version digest length piece batch secrets "
    "personal_data fingerprint n_words clean_text document word sketch target first a.b `"
).split()

_ASCII_LOWERCASE_TABLE = str.maketrans(
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
)
_SYLLABLES = (
    "an be ch de el fo ga hi in jo ka lo mi ne or pa qu re st ti un ve é ü".split()
)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE if lower else {}),
    )


def generate_text(seed: object, n_words: int) -> str:
    """Generate sentences of synthetic words. Texts from different seeds share no long passages."""
    rng = random.Random(str(seed))
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )
    separators = [" ", " ", " ", ", ", " ", " ", " ", " ", " ", " ", " ", ". "] * 3 + [
        ".\n"
    ]
    return (
        "".join(
            word + separators[i % len(separators)] for i, word in enumerate(words)
        ).rstrip(" ,.\n")
        + "."
    )


def corpus(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a corpus DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    rows_with_source = ((*row, "web")[:3] for row in rows)
    corpus_rows = (
        (doc_id, text, "en", source, None if text is None else len(text))
        for doc_id, text, source in rows_with_source
    )
    return create_df(spark, corpus_rows, CORPUS_SCHEMA).repartition(partitions)


def make_numbered_corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return corpus(spark, enumerate(texts))


def make_edge_case_rows() -> list[tuple]:
    """Return edge cases: nulls in every column; empty, blank and very long texts; duplicate rows and ids; extreme ids."""
    return [
        (1, generate_text("one", 80), "web"),
        (1, generate_text("one", 80), "web"),
        (2, generate_text("two", 60), "web"),
        (2, generate_text("other two", 60), "news"),
        (None, generate_text("one", 80), None),
        (None, generate_text("nameless", 50), "news"),
        (3, None, None),
        (4, "", "web"),
        (5, " \t\n\v\f\r ", ""),
        (6, generate_text("long", 40_000), "books"),
        (7, "x" * 150_000, "books"),
        (8, "😀 naïve ÉTÉ \x00 中文。 end", "news"),
        (-(2**63), generate_text("least", 30), "web"),
        (2**63 - 1, generate_text("greatest", 30), "web"),
    ]


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    extra_columns = (
        F.create_map(F.lit("from"), F.lit("caller")).alias(name)
        for name in CONFLICTING_COLUMN_NAMES
    )
    return docs_df.select("*", *extra_columns)


def read_sample_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def read_sample_labels(data_dir: str, label_column: str) -> dict[int, int]:
    table = pq.read_table(f"{data_dir}/labels.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table[label_column].to_pylist()))


def collect_by_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}
