"""Corpus operators with production settings, run on a directory with `documents.parquet` and `labels.parquet`.

Vocabulary files are read from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable.
"""

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm.corpus import assign_fold
from lakeload.llm.lattice import (
    SubwordModel,
    adapt_model,
    read_piece_scores,
    score_documents,
)
from lakeload.llm.mixing import plan_mix
from lakeload.llm.near_dedup import near_duplicate_groups
from lakeload.llm.packing import Vocabulary, pack_documents
from lakeload.llm.pii import CORE_RECOGNIZERS, find_personal_data
from lakeload.llm.quality import assess_quality
from lakeload.llm.secret_scan import (
    SECRET_PATTERNS,
    find_secrets,
    fit_randomness_model,
    generate_training_samples,
)
from lakeload.llm.spans import format_spans, filter_by_kind
from lakeload.llm.substring_dedup import remove_repeated_passages
from lakeload.llm.toxicity import learn_lexicon, score_toxicity
from lakeload.llm.word_counts import count_words, unigram_scores
from lakeload.runtime import stage_as_parquet

PIECE_FILE = "piece_bpe_32k.model"
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

TOXICITY_THRESHOLD = 0.7

# Weights cycle over the sources in code point order. The budget is 150% of the word count, at most 2 epochs per source.
MIX_OPTIONS = {"weights": (3, 1, 2), "budget": 1.5, "max_repeats": 2}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PII spans in each document, with counts and a digest for the four core kinds."""
    pii_df = find_personal_data(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return _build_span_report(
        pii_df, "personal_data", [recognizer.kind for recognizer in CORE_RECOGNIZERS]
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute each document's log10 probability under the subword model and a word unigram baseline.

    Both models are trained on 90% of the documents; the remaining 10% are marked `held_out`.
    """
    held_out = assign_fold(F.col("doc_id"), 10) == 0
    docs = read_documents(spark, data_dir).select(
        "doc_id", "text", held_out.alias("held_out")
    )
    counts = stage_as_parquet(
        count_words(docs.filter(~F.col("held_out"))), "word-counts"
    )
    model = adapt_model(
        SubwordModel.from_scores(
            read_piece_scores(tokenizer_file(PIECE_FILE, tokenizer_dir))
        ),
        counts,
    )
    scored_df = unigram_scores(
        score_documents(docs, model), counts, keep=["doc_id", "held_out", "score"]
    )
    base_score = F.col("unigram_score").alias("base_score")
    return scored_df.select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", base_score, "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity using a lexicon trained on the labels of two thirds of the documents."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    held_out = assign_fold(F.col("doc_id"), 3) == 1
    lexicon = learn_lexicon(
        docs, spark.read.parquet(f"{data_dir}/labels.parquet").filter(~held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, lexicon).select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "toxic_terms"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality filter result after line-level cleaning, with the underlying metrics."""
    return assess_quality(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).drop("text", "clean_text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with the size and target of its source."""
    plan = plan_mix(read_documents(spark, data_dir), **MIX_OPTIONS)
    exploded = plan.withColumn("repeat", F.explode(F.sequence(F.lit(1), "rows")))
    return exploded.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics on duplicate passages of 100+ bytes, with a digest of the remaining bytes."""
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the secret spans in each document, with counts and a digest for those matching known patterns."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return _build_span_report(
        find_secrets(docs, fit_randomness_model(generate_training_samples(docs))),
        "secrets",
        list(SECRET_PATTERNS),
    )


def length_bucketed_batches(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and pack all documents into sequences, each with its length bucket and batch position."""
    return pack_documents(
        read_documents(spark, data_dir),
        Vocabulary.read(tokenizer_file(RANK_FILE, tokenizer_dir)),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep per group."""
    return near_duplicate_groups(read_documents(spark, data_dir))


def _build_span_report(df: DataFrame, column: str, kinds: Sequence[str]) -> DataFrame:
    spans = F.col(column)
    return df.select(
        "doc_id",
        *(
            F.size(filter_by_kind(spans, kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(spans, *kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )
