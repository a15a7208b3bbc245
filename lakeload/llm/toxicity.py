"""Toxicity scoring with a weighted lexicon, matched in a single Aho-Corasick pass over each normalised text.

The weights of all matches outside exception phrases are summed and divided by the text length. The resulting
rate r gives the score 1 - exp(-r), which treats each match as an independent chance that the text is toxic.
Scoring requires no shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.llm.arrays import MEBIBYTE, text_udf
from lakeload.llm.corpus import with_join_hint, text_or_empty, with_struct_fields
from lakeload.llm.folding import normalize_text, build_folding_table
from lakeload.runtime import stage_as_parquet

# Harmless phrases that contain a common insult.
EXCEPTION_PHRASES = (
    "clown fish",
    "dumb luck",
    "dumb waiter",
    "garbage collect*",
    "idiot proof",
    "knee jerk",
    "pond scum",
    "soap scum",
    "trash bag*",
    "trash bin*",
    "trash can",
    "trash cans",
)

# Match rates are per this many words. It is also added to each word count to smooth the rates of very short texts.
RATE_WORDS = 100

# Thresholds for including a word or stem in a learned lexicon.
STEM_CHARS = range(4, 9)
MAX_TERM_CHARS = 40
MIN_TOXIC_TEXTS = 2
MIN_TOXIC_SHARE = 0.6
MIN_LOG_LIKELIHOOD_RATIO = 6.0

_EM_ITERATIONS = 20
_SLICE_BYTES = 4 * MEBIBYTE


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms. A term is a word or phrase; a trailing `*` matches its last word as a prefix."""

    weights: Mapping[str, float]
    exceptions: Sequence[str] = EXCEPTION_PHRASES
    background_rate: float = 0.0


class _TermMatcher:
    """Matches terms, indexed from 0, and exception phrases with a single automaton."""

    def __init__(
        self, terms: Sequence[str], exceptions: Sequence[str], table: np.ndarray
    ):
        self.table = table
        ids_by_pattern: dict[str, list[int]] = {}
        for term_id, term in [
            *enumerate(terms),
            *((-1, phrase) for phrase in exceptions),
        ]:
            pattern = normalize_text(term, table).removesuffix(
                " " if term.endswith("*") else ""
            )
            if pattern.strip():
                ids_by_pattern.setdefault(pattern, []).append(term_id)
        self.automaton = ahocorasick.Automaton()
        for pattern, term_ids in ids_by_pattern.items():
            self.automaton.add_word(
                pattern, (min(term_ids), len(pattern), len(pattern.rstrip()))
            )
        self.automaton.make_automaton()

    def hits(self, text: str) -> tuple[list[int], float]:
        """Return the term id of every match outside the exception phrases, and the rate contributed per match."""
        normalized = normalize_text(text, self.table)
        matches = []
        for last, (term_id, size, stripped_size) in (
            self.automaton.iter(normalized) if len(self.automaton) else ()
        ):
            start = last + 1 - size
            end = (
                normalized.index(" ", start + stripped_size)
                if term_id < 0
                else start + stripped_size
            )
            matches.append((start, term_id, end))
        term_ids, exception_end = [], 0
        for _, term_id, end in sorted(matches):
            if term_id < 0:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                term_ids.append(term_id)
        return term_ids, RATE_WORDS / (normalized.count(" ") - 1 + RATE_WORDS)


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add `score`, from 0 to 1, and `toxic_terms`, the distinct matched terms.

    Texts with no matches, including null and empty ones, are scored by the lexicon's background rate alone.
    Overlapping matches all count. Each score depends only on the row's full text, so duplicate rows get equal
    scores. An empty corpus returns no rows. Existing columns with these names are replaced.
    """
    terms = list(lexicon.weights)
    weights = list(lexicon.weights.values())
    matcher = _TermMatcher(terms, lexicon.exceptions, build_folding_table())
    background = lexicon.background_rate

    def score_batch(texts: pa.Array) -> pa.Array:
        matches = [matcher.hits(text) for text in texts.to_pylist()]
        rates = np.array(
            [
                background + unit_rate * sum(weights[i] for i in ids)
                for ids, unit_rate in matches
            ]
        )
        matched_terms = [sorted({terms[i] for i in ids}) for ids, _ in matches]
        fields = {
            "score": -np.expm1(-rates.clip(0)),
            "toxic_terms": pa.array(matched_terms, pa.list_(pa.string())),
        }
        return pa.record_batch(fields).to_struct_array()

    return with_struct_fields(
        docs,
        text_udf(score_batch, "score double, toxic_terms array<string>", _SLICE_BYTES)(
            text_or_empty()
        ),
    )


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    exceptions: Sequence[str] = EXCEPTION_PHRASES,
) -> Lexicon:
    """Learn a lexicon from at most `max_examples` distinct texts that have `labels` (`doc_id`, `toxic`).

    Examples are sampled by a hash of their id. Every word or stem that is significantly more frequent in
    toxic texts becomes a term, with no limit on the number of terms. The weights are fitted jointly, so a
    word that merely co-occurs with real insults gets a low weight.

    Null ids and labels are ignored. An id with several labels is toxic if any label is, and an id with
    several texts contributes one example. Identical texts are deduplicated into one example with their
    smallest id, labelled toxic if at least half of their ids are. Without toxic examples the lexicon is empty.
    """
    examples = _sample_examples(docs, labels, max_examples)

    table = build_folding_table()
    ranked_terms = (
        _find_discriminative_terms(examples, table)
        .orderBy(F.desc("evidence"), "term")
        .collect()
    )
    terms = [row.term for row in ranked_terms]
    matcher = _TermMatcher(terms, exceptions, table)

    def compute_term_rates(texts: pa.Array) -> pa.Array:
        hit_type = pa.struct(
            [("terms", pa.list_(pa.int32())), ("rates", pa.list_(pa.float64()))]
        )
        matches = map(matcher.hits, texts.to_pylist())
        term_counts = (
            (*np.unique(ids, return_counts=True), unit_rate)
            for ids, unit_rate in matches
        )
        return pa.array(
            [
                (ids.tolist(), counts * unit_rate)
                for ids, counts, unit_rate in term_counts
            ],
            hit_type,
        )

    hits = text_udf(
        compute_term_rates, "terms array<int>, rates array<double>", _SLICE_BYTES
    )("text").alias("hits")
    features = examples.select("doc_id", "toxic", hits).toArrow().sort_by("doc_id")
    weights, background = _fit_weights(
        features, np.array([row.evidence for row in ranked_terms])
    )
    return Lexicon(dict(zip(terms, weights.tolist())), exceptions, background)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample (`doc_id`, `toxic`, `text`) rows, deduplicating first so duplicates do not count towards the limit."""
    texts = docs.select(
        "doc_id",
        text_or_empty().alias("text"),
        F.unhex(F.sha2(text_or_empty(), 256)).alias("digest"),
    )
    sample = _sample_by_hash(_labelled_digests(texts, labels), max_examples)
    sampled_texts = texts.join(
        with_join_hint(sample, row_bytes=48), ["doc_id", "digest"]
    )
    return stage_as_parquet(
        sampled_texts.groupBy("doc_id", "toxic").agg(F.max("text").alias("text")),
        "examples",
    )


def _labelled_digests(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the `digest` of each distinct labelled text, with its smallest `doc_id` and a single label."""
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).dropna()
    labels_by_id = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic") > 0).alias("toxic")
    )
    digests = texts.groupBy("doc_id").agg(F.max("digest").alias("digest"))
    by_digest = digests.join(labels_by_id.hint("merge"), "doc_id").groupBy("digest")
    is_toxic = 2 * F.count_if("toxic") >= F.count("*")
    return stage_as_parquet(
        by_digest.agg(F.min("doc_id").alias("doc_id"), is_toxic.alias("toxic")),
        "labelled-digests",
    )


def _sample_by_hash(labelled: DataFrame, max_examples: int) -> DataFrame:
    """Return the rows with the lowest id hashes. A prefilter limits the sort to about twice `max_examples` rows."""
    scaled_hash = F.xxhash64("doc_id") / 2.0**64 + 0.5
    sample = (
        labelled.filter(scaled_hash * labelled.count() <= 2 * max_examples)
        .orderBy(scaled_hash, "doc_id")
        .limit(max_examples)
    )
    return stage_as_parquet(sample, "labels")


def _find_discriminative_terms(examples: DataFrame, table: np.ndarray) -> DataFrame:
    """Find each `term` overrepresented in toxic examples; `evidence` is its log-likelihood ratio against chance."""

    def extract_distinct_words(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                list(set(normalize_text(text, table).split()))
                for text in texts.to_pylist()
            ],
            pa.list_(pa.string()),
        )

    word = F.explode(
        text_udf(extract_distinct_words, "array<string>", _SLICE_BYTES)("text")
    ).alias("word")
    by_word = examples.select("toxic", word).groupBy("word")
    words = stage_as_parquet(
        by_word.agg(F.count_if("toxic").alias("toxic"), F.count("*").alias("texts")),
        "example-words",
    )
    toxic_occurrences, total_occurrences = words.agg(
        F.sum("toxic"), F.sum("texts")
    ).first()
    base_rate = ((toxic_occurrences or 0) + 1) / ((total_occurrences or 0) + 2)

    stems = (
        F.when(
            F.length("word") >= size, F.concat(F.left("word", F.lit(size)), F.lit("*"))
        )
        for size in STEM_CHARS
    )
    full_word = F.when(F.length("word") <= MAX_TERM_CHARS, F.col("word"))
    terms = words.select(
        F.explode(F.array_compact(F.array(full_word, *stems))).alias("term"),
        "toxic",
        "texts",
    )
    terms = terms.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts")
    )

    def log_likelihood_term(count: Column, expected_share: float) -> Column:
        return F.when(
            count > 0, count * F.ln(count / F.col("texts") / expected_share)
        ).otherwise(0.0)

    n_toxic, n_texts = F.col("toxic"), F.col("texts")
    evidence = log_likelihood_term(n_toxic, base_rate) + log_likelihood_term(
        n_texts - n_toxic, 1 - base_rate
    )
    candidates = terms.filter(
        (n_toxic >= MIN_TOXIC_TEXTS)
        & (n_toxic >= max(MIN_TOXIC_SHARE, base_rate) * n_texts)
    )
    return candidates.select("term", evidence.alias("evidence")).filter(
        F.col("evidence") >= MIN_LOG_LIKELIHOOD_RATIO
    )


def _fit_weights(features: pa.Table, evidence: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit the term weights and background rate by expectation maximisation.

    Each toxic example is attributed to its matches in proportion to their contribution to its rate.
    """
    is_toxic = features["toxic"].to_numpy()
    hits = features["hits"].combine_chunks()
    example_ids = hits.field("terms").value_parent_indices().to_numpy()
    term_ids, rates = (
        hits.field(name).flatten().to_numpy() for name in ("terms", "rates")
    )
    exposure = np.bincount(term_ids, rates, len(evidence)) + 1 / evidence
    weights, background = np.ones(len(evidence)), 0.02
    for _ in range(_EM_ITERATIONS):
        scale = is_toxic / -np.expm1(
            -background
            - np.bincount(example_ids, rates * weights[term_ids], len(is_toxic))
        )
        weights = (
            weights
            * np.bincount(term_ids, rates * scale[example_ids], len(evidence))
            / exposure
        )
        background = (background * scale.sum() + 0.1) / (len(is_toxic) + 10)
    return weights, float(background)
