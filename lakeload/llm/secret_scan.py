"""Detect secrets in text using regexes for known formats and a randomness score for unknown ones.

Two character-level Markov models are trained on labelled samples, one on random strings and one on ordinary
identifiers. A long token is flagged as a secret if it is much more likely under the first model. Scanning needs no
shuffle, and only long tokens are sent from the JVM to Python.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.llm.arrays import flatten_bytes, sizes_to_offsets, parent_indices
from lakeload.llm.corpus import let, text_or_empty, with_struct_fields, replace_text
from lakeload.llm.spans import mask_spans, find_matches, drop_overlapping_spans

# Known secret patterns by kind: credential assignments, cloud access key IDs and long hexadecimal strings.
SECRET_PATTERNS = {
    "assign": r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)""",
    "access": "AKIA[A-Z0-9]{12,}+",
    "hex": "[0-9a-f]{32,}+",
}
MIN_ASSIGNED_CHARS = 8
RANDOM_KIND = "random"

MIN_TOKEN_CHARS = 16
MIN_BITS_PER_CHAR = 1.0

# The alphabet is a start-of-token symbol followed by the valid token characters.
_START_SYMBOL = "^"
_ALPHABET = _START_SYMBOL + string.ascii_letters + string.digits + "+/_-"
_TOKEN_CHAR_PATTERN = "[A-Za-z0-9+/_-]"
_TOKEN_PATTERN = f"{_TOKEN_CHAR_PATTERN}{{{MIN_TOKEN_CHARS},}}+"
_CONTEXT_CHARS = 2

# Common words in identifiers, URLs and paths that a prose corpus would not cover.
_CODE_WORDS = (
    "get set is has add remove create update delete find load save read write parse build make init open close "
    "user name value key id index list map array string number count size length type class object data file path "
    "request response client server service manager factory handler controller provider listener adapter context "
    "config default error exception message event buffer stream input output result status connection session "
    "http https www com org api src main test lib bin usr local share docs images static assets module package"
).split()


@dataclass(frozen=True)
class RandomnessModel:
    """Character trigram model: `log_ratios[a, b, c]` is log2(P_random(c | a, b) / P_identifier(c | a, b))."""

    log_ratios: np.ndarray

    def bits_per_char(self, tokens: pa.Array) -> np.ndarray:
        """Return each token's mean log-likelihood ratio. Positive values suggest a random string."""
        data, offsets = flatten_bytes(tokens)
        token_idx = parent_indices(offsets)
        padded = np.zeros(len(data) + _CONTEXT_CHARS * len(tokens), np.uint8)
        positions = np.arange(len(data)) + _CONTEXT_CHARS * (token_idx + 1)
        padded[positions] = _to_alphabet_indices(data)
        ratios = self.log_ratios[
            padded[positions - 2], padded[positions - 1], padded[positions]
        ]
        return np.bincount(token_idx, ratios, len(tokens)) / np.maximum(
            np.diff(offsets), 1
        )


def fit_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Train both Markov models on all `samples`, which have a `value` column and an `is_random` label.

    Spark counts the character trigrams, producing at most 2 * 67**3 rows. Samples with a null are
    ignored. If either class is missing there is nothing to compare, so the model scores every token as zero.
    """
    token = F.regexp_replace("value", f"[^{_TOKEN_CHAR_PATTERN[1:]}", "")
    padded = samples.dropna(subset=["value", "is_random"]).select(
        F.col("is_random").cast("int"),
        F.concat(F.lit(_START_SYMBOL * _CONTEXT_CHARS), token).alias("token"),
    )
    trigram = F.explode(F.regexp_extract_all("token", F.lit("(?=(...))"), 1)).alias(
        "triple"
    )
    count_table = (
        padded.select("is_random", trigram)
        .groupBy("is_random", "triple")
        .count()
        .toArrow()
    )

    counts = np.zeros((2, *[len(_ALPHABET)] * 3))
    trigrams = _to_alphabet_indices(
        flatten_bytes(count_table["triple"].combine_chunks())[0]
    ).reshape(-1, 3)
    counts[(count_table["is_random"].to_numpy(), *trigrams.T)] = count_table[
        "count"
    ].to_numpy()
    identifier_counts, random_counts = counts
    if not (identifier_counts.any() and random_counts.any()):
        return RandomnessModel(np.zeros(random_counts.shape, np.float32))
    return RandomnessModel(
        np.log2(
            _transition_probabilities(random_counts)
            / _transition_probabilities(identifier_counts)
        ).astype(np.float32)
    )


def generate_training_samples(docs: DataFrame, max_documents: int = 2_000) -> DataFrame:
    """Generate synthetic training samples (`value`, `is_random`) from an unlabelled corpus.

    About `max_documents` documents are sampled by text hash. Their words, alone or combined into
    identifiers, form the negative samples, so the model covers the languages of the corpus.
    Digests of those words, in common key encodings, form the positive samples.
    """
    fraction = max_documents / max(docs.count(), 1)
    sampled_docs = docs.filter(
        F.pmod(F.xxhash64("text"), F.lit(2**40)) < fraction * 2**40
    )
    word = F.explode(
        F.array_distinct(F.regexp_extract_all("text", F.lit("[A-Za-z]{2,}"), 0))
    )
    words = (
        sampled_docs.select(word.alias("word"))
        .select(F.lower("word").alias("word"))
        .distinct()
    )
    negative_sample = F.struct(
        _generate_identifier(F.col("word")).alias("value"),
        F.lit(False).alias("is_random"),
    )
    positive_sample = F.struct(
        _generate_random_string(F.col("word")).alias("value"),
        F.lit(True).alias("is_random"),
    )
    return words.select(F.inline(F.array(negative_sample, positive_sample)))


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_bits_per_char: float = MIN_BITS_PER_CHAR,
) -> DataFrame:
    """Add a `secrets` column of spans (`start`, `end`, `kind`, `bits_per_char`), sorted by start.

    It contains the matches of `SECRET_PATTERNS`, with ties broken by pattern order, plus spans of kind `random`:
    tokens of at least `MIN_TOKEN_CHARS` characters that overlap no pattern match, score at least
    `min_bits_per_char` and contain a letter.

    Null or empty text has no spans. Each text is scanned independently and in full, so duplicate rows get identical
    spans and other columns have no effect. An empty corpus returns no rows. An existing `secrets` column is replaced.
    """
    return with_struct_fields(
        docs,
        F.struct(
            _detect_secret_spans(text_or_empty(), model, min_bits_per_char).alias(
                "secrets"
            )
        ),
    )


def mask_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_bits_per_char: float = MIN_BITS_PER_CHAR,
) -> DataFrame:
    """Replace each secret in `text` with a mask such as `[HEX]`, preserving rows, columns and nulls."""
    return replace_text(
        docs,
        mask_spans(
            F.col("text"),
            _detect_secret_spans(text_or_empty(), model, min_bits_per_char),
        ),
        docs.columns,
    )


def _detect_secret_spans(
    text: Column, model: RandomnessModel, min_bits_per_char: float
) -> Column:
    kinds = [*SECRET_PATTERNS, RANDOM_KIND]

    def build_span(match: Column, kind: str, score: Column) -> Column:
        fields = {
            "start": match["start"],
            "rank": F.lit(kinds.index(kind)),
            "end": match["end"],
            "kind": F.lit(kind),
        }
        return F.struct(
            *(value.alias(name) for name, value in fields.items()),
            score.alias("bits_per_char"),
        )

    def find_pattern_spans(kind: str) -> Column:
        matches = find_matches(text, SECRET_PATTERNS[kind])
        if kind == "assign":
            matches = F.filter(matches, _has_min_assigned_length)
        return F.transform(
            matches, lambda match: build_span(match, kind, F.lit(None).cast("double"))
        )

    def score_tokens(tokens: pa.Array) -> pa.Array:
        offsets = sizes_to_offsets(tokens.value_lengths().to_numpy()).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, pa.array(model.bits_per_char(tokens.flatten()), pa.float64())
        )

    def find_random_spans(scores: Column) -> Column:
        candidate_text = F.when(
            F.array_max(scores) >= min_bits_per_char, text
        ).otherwise("")
        scored_spans = F.zip_with(
            find_matches(candidate_text, _TOKEN_PATTERN + "={0,2}"),
            scores,
            lambda match, score: F.when(
                match["value"].rlike("[A-Za-z]"), build_span(match, RANDOM_KIND, score)
            ),
        )
        return F.filter(
            scored_spans, lambda span: span["bits_per_char"] >= min_bits_per_char
        )

    def combine_spans(detections: Column) -> Column:
        sorted_spans = F.sort_array(
            F.concat(
                detections["known"],
                drop_overlapping_spans(detections["random"], detections["known"]),
            )
        )
        return F.transform(sorted_spans, lambda span: span.dropFields("rank"))

    random_spans = let(
        F.arrow_udf(score_tokens, "array<double>")(
            F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0)
        ),
        find_random_spans,
    )
    return let(
        F.struct(
            F.concat(*map(find_pattern_spans, SECRET_PATTERNS)).alias("known"),
            random_spans.alias("random"),
        ),
        combine_spans,
    )


def _has_min_assigned_length(match: Column) -> Column:
    return (
        F.length(F.regexp_extract(match["value"], SECRET_PATTERNS["assign"], 1))
        >= MIN_ASSIGNED_CHARS
    )


def _choose_by_hash(word: Column, salt: str, *choices: Column) -> Column:
    """Select one of `choices` deterministically using a salted hash of `word`."""
    return F.elt(F.pmod(F.hash(F.lit(salt), word), F.lit(len(choices))) + 1, *choices)


def _generate_identifier(word: Column) -> Column:
    prefix, suffix = (
        _choose_by_hash(word, salt, *map(F.lit, _CODE_WORDS))
        for salt in ("first", "last")
    )
    number = F.pmod(F.hash(word), F.lit(2100)).cast("string")
    return _choose_by_hash(
        word,
        "style",
        word,
        F.initcap(word),
        F.upper(word),
        F.concat_ws("_", prefix, word, suffix),
        F.upper(F.concat_ws("_", prefix, word, suffix)),
        F.concat(prefix, F.initcap(word), F.initcap(suffix)),
        F.concat(F.initcap(prefix), F.initcap(suffix), F.initcap(word)),
        F.concat_ws("-", word, suffix, number),
        F.concat_ws("/", prefix, number, word, suffix),
    )


def _generate_random_string(word: Column) -> Column:
    digest = F.sha2(word, 256)
    base64 = F.base64(F.unhex(digest))
    alphanumeric = F.regexp_replace(base64, "[^A-Za-z0-9]", "")
    return _choose_by_hash(
        word,
        "encoding",
        F.left(digest, F.lit(32)),
        F.upper(F.left(digest, F.lit(32))),
        base64,
        F.translate(base64, "+/", "-_"),
        alphanumeric,
        F.lower(alphanumeric),
        F.upper(alphanumeric),
    )


def _to_alphabet_indices(data: np.ndarray) -> np.ndarray:
    """Map each byte to its index in the alphabet."""
    lookup = np.zeros(256, np.uint8)
    lookup[list(_ALPHABET.encode())] = range(len(_ALPHABET))
    return lookup[data]


def _transition_probabilities(trigram_counts: np.ndarray) -> np.ndarray:
    """Estimate P(c | a, b) from trigram counts, smoothing rare contexts towards the next lower-order model."""
    alphabet_size = len(_ALPHABET)
    probabilities = np.full(alphabet_size, 1 / alphabet_size)
    for counts in (trigram_counts.sum((0, 1)), trigram_counts.sum(0), trigram_counts):
        probabilities = (counts + alphabet_size * probabilities) / (
            counts.sum(-1, keepdims=True) + alphabet_size
        )
    return probabilities
