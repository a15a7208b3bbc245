"""Corpus word counts and a smoothed unigram model that serves as the baseline for other models."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.functions.text import quoted
from lakeload.llm.arrays import (
    MEBIBYTE,
    Batches,
    sizes_to_offsets,
    split_words,
    slice_texts,
    text_udf,
)
from lakeload.llm.corpus import filter_most_frequent, text_or_empty, with_struct_fields
from lakeload.operators.joins import lookup_join
from lakeload.runtime import stage_as_parquet

# End-of-text token. Words are never empty, so it cannot collide with one.
END_TOKEN = ""

SLICE_BYTES = 8 * MEBIBYTE

# Limits on the number and length of the words in the lookup table sent to each task.
MAX_FREQUENT_WORDS = 400_000
MAX_FREQUENT_WORD_BYTES = 40


def count_words(docs: DataFrame) -> DataFrame:
    """Return each ASCII-lowercased `word` in the corpus with its `count`. `END_TOKEN` is counted once per row.

    Counts are pre-aggregated within each task, so frequent words do not skew the shuffle.
    """

    def count_partition_words(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in slice_texts(batch["text"], SLICE_BYTES):
                words = split_words(batch["text"][row_slice])
                counts = np.append(
                    np.bincount(words.codes), row_slice.stop - row_slice.start
                )
                tokens = pa.concat_arrays(
                    [words.distinct.cast(pa.string()), pa.array([END_TOKEN])]
                )
                yield pa.record_batch({"word": tokens, "count": counts})

    partial_counts = docs.select(text_or_empty().alias("text")).mapInArrow(
        count_partition_words, "word string, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def unigram_scores(
    docs: DataFrame,
    counts: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    smoothing: float = 0.1,
    max_frequent_words: int = MAX_FREQUENT_WORDS,
) -> DataFrame:
    """Return each row's `keep` columns with `n_tokens`, `n_known`, `train_tokens` and `unigram_score`.

    The score sums log10((c + smoothing) / (N + smoothing * (V + 1))) over a text's words and end token, where
    `counts`, the materialised output of `count_words`, has N tokens and vocabulary size V. The most frequent
    words are looked up in memory in each task and the rest through a join, so the vocabulary can be any size.

    A null or empty text has only the end token. Rows are identified by position, so null and duplicate ids
    are safe. If `counts` is empty, every token is unknown and every score is 0.
    """
    train_tokens, vocab_size = counts.agg(
        F.zeroifnull(F.sum("count")), F.count("*")
    ).first()
    short_words = counts.filter(
        F.octet_length("word").between(1, MAX_FREQUENT_WORD_BYTES)
    )
    frequent = filter_most_frequent(short_words, "count", max_frequent_words).union(
        counts.filter(F.col("word") == END_TOKEN)
    )
    frequent = frequent.toArrow().combine_chunks()

    score_udf = text_udf(
        lambda texts: _score_frequent_words(texts, frequent, smoothing),
        "n_tokens long, n_known long, gain double, other_words array<string>",
        SLICE_BYTES,
    )
    passthrough = F.struct(*map(quoted, keep)).alias("kept")
    indexed = docs.select(
        F.monotonically_increasing_id().alias("row"),
        passthrough,
        score_udf(text_or_empty()).alias("seen"),
    )
    partial_scores = stage_as_parquet(
        indexed.select("row", "kept", "seen.*"), "unigram-scores"
    )
    other_words = partial_scores.select("row", F.explode("other_words").alias("word"))
    other_scores = lookup_join(other_words, counts, ["word"], "inner").groupBy("row")
    other_scores = other_scores.agg(
        F.count("*").alias("n_others"),
        F.sum(F.log10(1 + F.col("count") / smoothing)).alias("more"),
    )

    oov_log_prob = math.log10(smoothing / (train_tokens + smoothing * (vocab_size + 1)))
    scores = F.struct(
        "n_tokens",
        (F.col("n_known") + F.zeroifnull("n_others")).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("n_tokens") * oov_log_prob + F.col("gain") + F.zeroifnull("more")).alias(
            "unigram_score"
        ),
    )
    scored = lookup_join(partial_scores, other_scores, ["row"]).select(
        "kept.*", scores.alias("unigram figures")
    )
    return with_struct_fields(scored, F.col("unigram figures")).drop("unigram figures")


def _score_frequent_words(
    texts: pa.Array, frequent: pa.Table, smoothing: float
) -> pa.Array:
    """Score the frequent words in each text. `gain` is their log10 probability relative to unknown words."""
    words = split_words(texts)
    tokens = pa.concat_arrays([words.distinct.cast(pa.string()), pa.array([END_TOKEN])])
    counts = (
        frequent["count"]
        .take(pc.index_in(tokens, frequent["word"]))
        .fill_null(0)
        .to_numpy()
    )
    gains = np.log10(1 + counts / smoothing)
    is_other = (counts == 0)[words.codes]
    other_offsets = sizes_to_offsets(is_other)[words.offsets]
    fields = {
        "n_tokens": np.diff(words.offsets) + 1,
        "n_known": np.diff(words.offsets - other_offsets) + (counts[-1] > 0),
        "gain": words.sums(gains) + gains[-1],
        "other_words": pa.ListArray.from_arrays(
            other_offsets.astype(np.int32), tokens.take(words.codes[is_other])
        ),
    }
    return pa.record_batch(fields).to_struct_array()
