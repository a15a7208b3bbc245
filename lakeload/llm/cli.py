"""CLI for the corpus operators. Each command reads a Parquet table of documents."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from lakeload.commands import Options, add_commands, run_command
from lakeload.llm.fingerprints import rank_entropy_classes, with_fingerprints
from lakeload.llm.lattice import (
    SubwordModel,
    adapt_model,
    read_piece_scores,
    score_documents,
)
from lakeload.llm.mixing import Weights, mix_sources
from lakeload.llm.near_dedup import drop_near_duplicates
from lakeload.llm.packing import (
    BATCH_TOKENS,
    BUCKETS,
    MAX_LENGTH,
    Vocabulary,
    collate,
    pack_documents,
)
from lakeload.llm.pii import MIN_SCORE, mask_personal_data
from lakeload.llm.quality import QualityRules, keep_clean_documents
from lakeload.llm.secret_scan import (
    fit_randomness_model,
    generate_training_samples,
    mask_secrets,
)
from lakeload.llm.substring_dedup import WINDOW_BYTES, remove_repeated_passages
from lakeload.llm.toxicity import learn_lexicon, score_toxicity
from lakeload.llm.word_counts import count_words
from lakeload.runtime import stage_as_parquet


def _parse_weights(text: str) -> Weights:
    pairs = (pair.rpartition("=") for pair in text.split(","))
    return {source: float(weight) for source, _, weight in pairs}


OPTIONS: Options = {
    "corpus": ("--input", str, "the Parquet table of documents"),
    "labels": ("--labels", str, "a Parquet table of doc_id and toxic, 0 or 1"),
    "samples": (
        "--samples",
        str,
        "a Parquet table of value and is_random; by default it is derived from the input",
    ),
    "training": (
        "--adapt-to",
        str,
        "a Parquet table of documents to estimate the probabilities of the pieces from",
    ),
    "model_file": ("--pieces", str, "a local SentencePiece model file"),
    "rank_file": ("--ranks", str, "a local file of BPE merge ranks"),
    "min_score": (
        "--min-score",
        float,
        "the least score, from 0 to 1, of a span that is masked",
    ),
    "max_lost_share": (
        "--max-lost-share",
        float,
        "the share of its characters that a document may lose",
    ),
    "window": (
        "--window",
        int,
        "the bytes of the shortest passage that counts as a repeat",
    ),
    "weights": (
        "--weights",
        _parse_weights,
        "the weight of each source, like web=1,books=3",
    ),
    "budget": (
        "--budget",
        float,
        "the words of the mix, as a multiple of those of the input",
    ),
    "max_repeats": ("--max-repeats", int, "how often a document may be taken"),
    "max_length": ("--max-length", int, "the tokens of the longest sequence"),
    "buckets": ("--buckets", int, "the number of lengths that sequences are padded to"),
    "batch_tokens": ("--batch-tokens", int, "the tokens of a batch, padding included"),
    "seed": ("--seed", int, "runs with the same seed make the same random choices"),
}


def clean(
    spark: SparkSession,
    corpus: str,
    max_lost_share: float = QualityRules.max_lost_share,
) -> DataFrame:
    """Remove boilerplate and low-quality lines, and drop documents that lose too much text."""
    return keep_clean_documents(
        spark.read.parquet(corpus), QualityRules(max_lost_share=max_lost_share)
    )


def deduplicate(spark: SparkSession, corpus: str) -> DataFrame:
    """Keep one document from each cluster of near-duplicates."""
    return drop_near_duplicates(spark.read.parquet(corpus))


def cut_repeats(
    spark: SparkSession, corpus: str, window: int = WINDOW_BYTES
) -> DataFrame:
    """Remove previously seen passages, returning the remaining text and the removed byte spans."""
    return remove_repeated_passages(spark.read.parquet(corpus), window).selectExpr(
        "doc_id", "kept_text AS text", "removed"
    )


def hide_personal_data(
    spark: SparkSession, corpus: str, min_score: float = MIN_SCORE
) -> DataFrame:
    """Mask PII such as addresses, phone numbers and card numbers."""
    return mask_personal_data(spark.read.parquet(corpus), min_score=min_score)


def hide_secrets(
    spark: SparkSession, corpus: str, samples: str | None = None
) -> DataFrame:
    """Mask passwords, keys and other random-looking strings."""
    docs = spark.read.parquet(corpus)
    return mask_secrets(
        docs,
        fit_randomness_model(
            spark.read.parquet(samples) if samples else generate_training_samples(docs)
        ),
    )


def rate_toxicity(spark: SparkSession, corpus: str, labels: str) -> DataFrame:
    """Learn a lexicon from labelled documents and add a toxicity score to every document."""
    docs = spark.read.parquet(corpus)
    return score_toxicity(docs, learn_lexicon(docs, spark.read.parquet(labels)))


def rate_likelihood(
    spark: SparkSession, corpus: str, model_file: str, training: str | None = None
) -> DataFrame:
    """Add the log10 probability of each text under a subword model."""
    model = SubwordModel.from_scores(read_piece_scores(model_file))
    if training:
        model = adapt_model(
            model,
            stage_as_parquet(count_words(spark.read.parquet(training)), "word-counts"),
        )
    return score_documents(spark.read.parquet(corpus), model)


def take_fingerprints(spark: SparkSession, corpus: str) -> DataFrame:
    """Add a similarity digest to each document. Digests are only comparable within the same run."""
    docs = spark.read.parquet(corpus)
    return with_fingerprints(docs, rank_entropy_classes(docs))


def mix(
    spark: SparkSession,
    corpus: str,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Resample documents so that each source approximates its target share of the word count."""
    return mix_sources(spark.read.parquet(corpus), weights, budget, max_repeats, seed)


def pack(
    spark: SparkSession,
    corpus: str,
    rank_file: str,
    max_length: int = MAX_LENGTH,
    buckets: int = BUCKETS,
    batch_tokens: int = BATCH_TOKENS,
    seed: int = 0,
) -> DataFrame:
    """Tokenise the documents into padded batches, one batch per row."""
    vocabulary = Vocabulary.read(rank_file)
    sequences = pack_documents(
        spark.read.parquet(corpus), vocabulary, max_length, buckets, batch_tokens, seed
    )
    return collate(sequences, vocabulary.end_id)


COMMANDS: dict[str, Callable[..., DataFrame]] = {
    "clean": clean,
    "dedup": deduplicate,
    "cut-repeats": cut_repeats,
    "mask-personal-data": hide_personal_data,
    "mask-secrets": hide_secrets,
    "toxicity": rate_toxicity,
    "likelihood": rate_likelihood,
    "fingerprint": take_fingerprints,
    "mix": mix,
    "pack": pack,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="lakeload.llm", description="Prepare a text corpus for training."
    )
    add_commands(
        parser.add_subparsers(required=True, metavar="COMMAND").add_parser,
        COMMANDS,
        OPTIONS,
    )
    run_command(parser, argv)
