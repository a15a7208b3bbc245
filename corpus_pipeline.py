"""Build training batches from raw documents: clean, remove near-duplicates, mask secrets, mix sources and pack.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. Texts are never
truncated, and empty input produces empty output. All stages but the last preserve the input columns, including
extra columns of any name. Their values, including nulls, pass through, except that `n_chars` tracks the text length.
"""

from pyspark.sql import DataFrame, SparkSession

from lakeload.llm.mixing import mix_sources
from lakeload.llm.near_dedup import drop_near_duplicates
from lakeload.llm.packing import Vocabulary, pack_documents
from lakeload.llm.quality import keep_clean_documents
from lakeload.llm.queries import MIX_OPTIONS, RANK_FILE, read_documents, tokenizer_file
from lakeload.llm.secret_scan import (
    fit_randomness_model,
    generate_training_samples,
    mask_secrets,
)
from lakeload.runtime import stage_as_parquet


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines and documents that fail the quality rules, including all documents with null or empty text.

    Documents exactly at a threshold are kept, and duplicate rows all get the same result.
    """
    return keep_clean_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest ID in each cluster of near-duplicates.

    Null IDs sort last, ties are broken by text hash, and duplicate rows are kept once. A null or empty text is
    never a near-duplicate of another document.
    """
    return drop_near_duplicates(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask every secret, merging overlapping matches into a single mask.

    All rows are kept, including duplicates. Texts without secrets, including null and empty ones, are unchanged.
    """
    return mask_secrets(docs, fit_randomness_model(generate_training_samples(docs)))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero, one or two times so that every source approximates its target size.

    A null source sorts last, and null or empty text counts as zero words. Duplicate rows are sampled together, and
    ties in size are broken by hash.
    """
    return mix_sources(docs, **MIX_OPTIONS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row, including duplicates, and assign its sequences to batch positions.

    Null or empty text becomes a single end token, and ties in length are broken by hash. `doc_id`, which may be
    null, is the only input column retained.
    """
    return pack_documents(docs, Vocabulary.read(tokenizer_file(RANK_FILE)))


STAGES = [
    ("quality_rules", clean),
    ("near_dedup", deduplicate),
    ("secret_scan", hide_secrets),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, staging each result as Parquet for the next stage."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stage_as_parquet(stage(spark, docs, sf_dir), name)
    return docs
