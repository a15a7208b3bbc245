"""Marginal probability of a text under a unigram subword model, summed over all segmentations.

The vocabulary pieces that occur in a word form a lattice over its bytes. The forward algorithm sums all paths
through it in log space (Kudo, 2018). Pieces never cross word boundaries, so a text's probability is the product
over its words and the end token, and each task builds only one lattice per distinct word in a batch.
"""

import math
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lakeload.llm.arrays import (
    MEBIBYTE,
    Batches,
    flatten_bytes,
    sizes_to_offsets,
    parent_indices,
    split_words,
    slice_texts,
    text_udf,
)
from lakeload.llm.corpus import text_or_empty
from lakeload.llm.word_counts import END_TOKEN, SLICE_BYTES

LATTICE_BYTES = MEBIBYTE // 8

# ID of the end-of-text token, which is represented by the empty piece.
_END_PIECE = 0


class PieceTrie:
    """A trie of vocabulary pieces, stored in flat arrays for vectorised traversal. State 0 is the root."""

    def __init__(self, pieces: list[bytes]):
        prefixes = sorted(
            {piece[:size] for piece in pieces for size in range(len(piece) + 1)}
        )
        prefix_to_state = {prefix: state for state, prefix in enumerate(prefixes)}
        self.parent = np.array(
            [-1] + [prefix_to_state[prefix[:-1]] for prefix in prefixes[1:]], np.int32
        )
        self.piece = np.full(len(prefixes), -1, np.int32)
        self.piece[[prefix_to_state[piece] for piece in pieces]] = range(len(pieces))

        # Each state's slots span its minimum to maximum next byte; `parent` detects out-of-range transitions.
        parents = self.parent[1:]
        last_bytes = np.array([prefix[-1] for prefix in prefixes[1:]])
        min_byte = np.full(len(prefixes), 255)
        max_byte = np.full(len(prefixes), -1)
        np.minimum.at(min_byte, parents, last_bytes)
        np.maximum.at(max_byte, parents, last_bytes)
        slot_offsets = 256 + sizes_to_offsets(np.maximum(max_byte - min_byte + 1, 0))
        self.base = (slot_offsets[:-1] - min_byte).astype(np.int32)
        self.child = np.zeros(slot_offsets[-1] + 256, np.int32)
        self.child[self.base[parents] + last_bytes] = np.arange(1, len(prefixes))


class Lattice(NamedTuple):
    """Segmentation lattices for a batch of words. `steps` groups edges by their start offset within the word."""

    source: np.ndarray
    target: np.ndarray
    piece: np.ndarray
    steps: list[int]
    first_node: np.ndarray
    last_node: np.ndarray


@dataclass(frozen=True)
class SubwordModel:
    """Vocabulary pieces and their natural-log probabilities. Words are prefixed with a space before segmentation."""

    trie: PieceTrie
    log_probabilities: np.ndarray

    @classmethod
    def from_scores(cls, scores: dict[bytes, float]) -> "SubwordModel":
        """Build a model by normalising log scores.

        Single bytes and the end token default to the minimum score, so every text can be segmented.
        """
        min_score = min(scores.values(), default=0.0)
        all_scores = (
            dict.fromkeys([b"", *(bytes([byte]) for byte in range(256))], min_score)
            | scores
        )
        log_scores = np.array(list(all_scores.values()))
        return cls(
            PieceTrie(list(all_scores)), log_scores - np.logaddexp.reduce(log_scores)
        )

    def word_log_probabilities(self, words: pa.Array) -> np.ndarray:
        """Return the marginal log probability of each word."""
        lattices = (
            self._lattice(words[part]) for part in slice_texts(words, LATTICE_BYTES)
        )
        return np.concatenate(
            [self._forward(lattice)[lattice.last_node] for lattice in lattices]
        )

    def expected_uses(self, words: pa.Array, counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece over all segmentations, weighting words by `counts`."""
        lattice = self._lattice(words)
        forward = self._forward(lattice)
        backward = self._backward(lattice)
        scale = np.repeat(
            np.log(counts) - forward[lattice.last_node],
            lattice.last_node - lattice.first_node + 1,
        )
        log_counts = (
            (forward + scale)[lattice.source]
            + self.log_probabilities[lattice.piece]
            + backward[lattice.target]
        )
        return np.bincount(
            lattice.piece, np.exp(log_counts), len(self.log_probabilities)
        )

    def _lattice(self, words: pa.Array) -> Lattice:
        data, offsets = flatten_bytes(
            pc.binary_join_element_wise("", words.cast(pa.string()), " ")
        )
        byte_to_word = parent_indices(offsets)
        depth = np.arange(len(data)) - offsets[byte_to_word]
        remaining_bytes = np.diff(offsets)[byte_to_word] - depth

        starts = np.arange(len(data))
        states = np.zeros(len(data), np.int32)
        edges = []
        while len(starts) or not edges:
            size = len(edges) + 1
            next_states = self.trie.child[
                self.trie.base[states] + data[starts + (size - 1)]
            ]
            in_trie = self.trie.parent[next_states] == states
            pieces = self.trie.piece[next_states]
            matched = np.flatnonzero(in_trie & (pieces >= 0))
            edges.append(
                (starts[matched], np.full(len(matched), size), pieces[matched])
            )
            active = np.flatnonzero(in_trie & (remaining_bytes[starts] > size))
            starts = starts[active]
            states = next_states[active]

        starts, sizes, pieces = map(np.concatenate, zip(*edges))
        edge_depths = depth[starts].astype(np.min_scalar_type(depth.max(initial=0)))
        order = np.argsort(edge_depths, kind="stable")
        source = (starts + byte_to_word[starts])[order]
        word_idx = np.arange(len(words))
        steps = sizes_to_offsets(np.bincount(edge_depths)).tolist()
        target = source + sizes[order]
        return Lattice(
            source,
            target,
            pieces[order],
            steps,
            offsets[:-1] + word_idx,
            offsets[1:] + word_idx,
        )

    def _forward(self, lattice: Lattice) -> np.ndarray:
        """Return the log of the total probability of all paths from the start of the word to each node."""
        sums = _init_path_sums(lattice, lattice.first_node)
        weights = self.log_probabilities[lattice.piece]
        for start, stop in pairwise(lattice.steps):
            np.logaddexp.at(
                sums,
                lattice.target[start:stop],
                sums[lattice.source[start:stop]] + weights[start:stop],
            )
        return sums

    def _backward(self, lattice: Lattice) -> np.ndarray:
        """Return the log of the total probability of all paths from each node to the end of the word."""
        sums = _init_path_sums(lattice, lattice.last_node)
        weights = self.log_probabilities[lattice.piece]
        for stop, start in pairwise(reversed(lattice.steps)):
            np.logaddexp.at(
                sums,
                lattice.source[start:stop],
                sums[lattice.target[start:stop]] + weights[start:stop],
            )
        return sums


def read_piece_scores(model_file: str) -> dict[bytes, float]:
    """Read the log score of each piece from a local SentencePiece model file.

    Unigram scores are returned unchanged. BPE scores are integers that only rank the pieces, so they are
    converted to log scores using Zipf's law.
    """
    tokenizer = SentencePieceProcessor(model_file=model_file)
    special_token_checks = (
        tokenizer.is_control,
        tokenizer.is_unknown,
        tokenizer.is_unused,
        tokenizer.is_byte,
    )
    scores = {
        tokenizer.id_to_piece(piece_id)
        .replace("\N{LOWER ONE EIGHTH BLOCK}", " ")
        .encode(): tokenizer.get_score(piece_id)
        for piece_id in range(tokenizer.get_piece_size())
        if not any(is_special(piece_id) for is_special in special_token_checks)
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    return {
        piece: -math.log(rank)
        for rank, piece in enumerate(sorted(scores, key=scores.get, reverse=True), 1)
    }


def adapt_model(
    model: SubwordModel,
    word_counts: DataFrame,
    passes: int = 2,
    prior_strength: float = 1_000.0,
) -> SubwordModel:
    """Adapt piece probabilities to a corpus, given its `count_words` output. The vocabulary is unchanged.

    Each expectation-maximisation pass scans all distinct words and aggregates one expected count per piece. The
    initial probabilities act as a prior of `prior_strength` pseudo-counts, so empty input leaves them unchanged.
    """
    prior = prior_strength * np.exp(model.log_probabilities)
    repartitioned = word_counts.repartition(
        word_counts.sparkSession.sparkContext.defaultParallelism, "word"
    )
    for _ in range(passes):
        piece_counts = prior + _expected_piece_counts(model, repartitioned)
        model = replace(
            model, log_probabilities=np.log(piece_counts / piece_counts.sum())
        )
    return model


def score_documents(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """Add or replace `score`, the log10 marginal probability of the ASCII-lowercased words and the end token.

    Null or empty text is scored as just the end token. Rows are scored independently and without truncation,
    regardless of word length. The score depends only on the text, so duplicate rows get the same score. An
    empty corpus returns no rows.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        log_probs = (
            words.sums(model.word_log_probabilities(words.distinct))
            + model.log_probabilities[_END_PIECE]
        )
        return pa.array(log_probs / math.log(10))

    return docs.withColumn(
        "score", text_udf(score_batch, "double", SLICE_BYTES)(text_or_empty())
    )


def _expected_piece_counts(model: SubwordModel, word_counts: DataFrame) -> np.ndarray:
    def aggregate_partition(batches: Batches) -> Batches:
        piece_counts = np.zeros(len(model.log_probabilities))
        for batch in batches:
            is_end = pc.equal(batch["word"], END_TOKEN)
            piece_counts[_END_PIECE] += batch["count"].filter(is_end).to_numpy().sum()
            words = batch.filter(pc.invert(is_end))
            for part in slice_texts(words["word"], LATTICE_BYTES):
                piece_counts += model.expected_uses(
                    words["word"][part], words["count"][part].to_numpy()
                )
        piece_ids = np.flatnonzero(piece_counts)
        yield pa.record_batch({"piece": piece_ids, "uses": piece_counts[piece_ids]})

    by_piece = (
        word_counts.select("word", "count")
        .mapInArrow(aggregate_partition, "piece long, uses double")
        .groupBy("piece")
    )
    totals = by_piece.agg(F.sum("uses").alias("uses")).toArrow()
    return np.bincount(
        totals["piece"].to_numpy(),
        totals["uses"].to_numpy(),
        len(model.log_probabilities),
    )


def _init_path_sums(lattice: Lattice, start_nodes: np.ndarray) -> np.ndarray:
    sums = np.full(lattice.last_node.max(initial=0) + 1, -np.inf)
    sums[start_nodes] = 0.0
    return sums
