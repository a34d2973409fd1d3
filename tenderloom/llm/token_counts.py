"""Token counting with a unigram model, using a trie to share the Viterbi forward pass between words.

A text is split into *pre-tokens*, each a word with its leading spaces. A task inserts the distinct pre-tokens of a
chunk of texts into a trie. The best segmentation of a prefix does not depend on what follows, so its forward score
is computed once, at the prefix's node, for all the words that share it. A pre-token's terminal node then holds
its token count, and a text's count is the sum over its pre-tokens. Tokens are never materialised, and no shuffle is
needed.
"""

import re
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tenderloom.llm.batches import (
    Texts,
    make_batch_udf,
    broadcast,
    lengths_to_offsets,
    segmented_sum,
)
from tenderloom.llm.columns import append_struct_fields
from tenderloom.llm.vocabulary import Vocabulary, utf8_lengths, add_leading_space

_CHUNK_BYTES = 2 << 20
_CODE_POINT_BITS = 21
# An out-of-vocabulary character costs this much more than the rarest piece, as in SentencePiece.
_UNKNOWN_PENALTY = 10.0
# Costs are rounded to this step so that sums are exact and equal-cost segmentations tie regardless of summation order.
_COST_STEP = 2.0**-20


def count_tokens(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add `n_pre_tokens` and `n_tokens`, the number of pieces in the most likely segmentation of the full text.

    `model_path` points to a SentencePiece model; see `Vocabulary.load` and `compute_piece_costs`. An out-of-vocabulary
    character counts as one token per UTF-8 byte. Ties go to the segmentation with the fewest tokens. Null and empty
    texts have no tokens, and document ids are not used.
    """
    spark = docs.sparkSession
    broadcast_model = broadcast(spark, UnigramModel(Vocabulary.load(model_path)))
    count_udf = make_batch_udf(
        spark,
        lambda texts: broadcast_model.value.count(texts),
        "n_pre_tokens bigint, n_tokens bigint",
        _CHUNK_BYTES,
    )
    return append_struct_fields(docs, ["text"], count_udf("text"))


def compute_piece_costs(vocabulary: Vocabulary) -> np.ndarray:
    """Return each piece's negative log-probability. BPE models only provide ranks, so Zipf's law is assumed for them."""
    costs = -vocabulary.scores
    if vocabulary.is_merge_type():
        weights = 1 / (vocabulary.ranks() + 1)
        costs = -np.log(weights / weights.sum())
    return np.round(costs / _COST_STEP) * _COST_STEP


@dataclass(frozen=True)
class Trie:
    """An array-backed trie with one node per distinct prefix, numbered in level order. Node 0 is the empty prefix.

    Each node stores its `parent` and its last code `point`. Nodes at depth `d + 1` start at `levels[d]`, and word `i`
    ends at node `terminal[i]`.
    """

    parent: np.ndarray
    point: np.ndarray
    levels: np.ndarray
    terminal: np.ndarray

    @classmethod
    def of(cls, words: Texts) -> "Trie":
        """Build a trie of non-empty words. Once sorted, each shares its longest existing prefix with its predecessor."""
        order = pc.array_sort_indices(words.as_binary()).to_numpy().astype(np.int64)
        words = words.take(order)
        lengths = words.lengths
        position = np.arange(len(words.points))
        word_start = np.repeat(words.offsets[:-1], lengths)
        depth = position - word_start
        prev_length = np.repeat(np.concatenate(([0], lengths))[:-1], lengths)
        mismatch_counts = lengths_to_offsets(
            (depth >= prev_length)
            | (words.points != words.points[position - prev_length])
        )
        is_new_node = mismatch_counts[1:] > mismatch_counts[word_start]

        level_order = np.argsort(
            depth.astype(np.min_scalar_type(depth.max(initial=0))), kind="stable"
        )
        node = np.empty(len(position), np.int64)
        node[level_order] = np.cumsum(is_new_node[level_order])
        node_positions = level_order[is_new_node[level_order]]
        terminal = np.empty(len(words), np.int64)
        terminal[order] = node[words.offsets[1:] - 1]
        return cls(
            parent=np.concatenate(
                ([0], np.where(depth[node_positions] > 0, node[node_positions - 1], 0))
            ),
            point=np.concatenate(([0], words.points[node_positions])),
            levels=lengths_to_offsets(np.bincount(depth[node_positions])) + 1,
            terminal=terminal,
        )


class UnigramModel:
    """A unigram model that uses a trie of reversed pieces to find the pieces ending at a given position."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        if any(re.search("[^ ] ", piece) for piece in vocabulary.pieces):
            raise ValueError(
                "The model has pieces that span words, so words cannot be counted on their own."
            )
        costs = compute_piece_costs(vocabulary)
        suffixes = Trie.of(Texts.of([piece[::-1] for piece in vocabulary.pieces]))
        self._steps = pd.Index(
            suffixes.parent[1:] << _CODE_POINT_BITS | suffixes.point[1:]
        )
        self._cost = np.full(len(suffixes.parent), np.inf)
        self._cost[suffixes.terminal] = costs
        self._unknown_cost = costs.max() + _UNKNOWN_PENALTY

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the pre-token count and the token count of each text."""
        prefixed_texts = add_leading_space(texts)
        is_space = prefixed_texts.points == ord(" ")
        pre_tokens = prefixed_texts.cut(~is_space[:-1] & is_space[1:])
        distinct_pre_tokens, inverse_indices = pre_tokens.distinct()
        trie = Trie.of(distinct_pre_tokens)
        terminal_counts = self._forward(trie)[trie.terminal]
        offsets = np.searchsorted(pre_tokens.offsets, prefixed_texts.offsets)
        return np.diff(offsets), segmented_sum(
            terminal_counts[inverse_indices], offsets
        )

    def _forward(self, trie: Trie) -> np.ndarray:
        """Return the token count of the minimum-cost segmentation of each node's prefix.

        Scores are complex numbers: the real part is the cost and the imaginary part is the token count. NumPy compares
        real parts first, so a single minimum selects the cheapest path, breaks ties and propagates the count.
        """
        start, piece_scores, offsets = self._last_pieces(trie)
        forward_scores = np.zeros(len(trie.parent), complex)
        for level_start, level_end in pairwise(trie.levels.tolist()):
            first = offsets[level_start]
            last = offsets[level_end]
            path_scores = forward_scores[start[first:last]] + piece_scores[first:last]
            forward_scores[level_start:level_end] = np.minimum.reduceat(
                path_scores, offsets[level_start:level_end] - first
            )
        return forward_scores.imag.astype(np.int64)

    def _last_pieces(self, trie: Trie) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start nodes, scores and per-node offsets of the pieces that can end each node's prefix."""
        end = np.arange(1, len(trie.parent))
        start = trie.parent[end]
        suffix = self._extend(np.zeros_like(end), trie.point[end])
        byte_fallback_scores = self._unknown_cost + 1j * utf8_lengths(trie.point[end])
        candidates = [
            (
                end,
                start,
                np.where(
                    np.isfinite(self._cost[suffix]),
                    self._cost[suffix] + 1j,
                    byte_fallback_scores,
                ),
            )
        ]
        while len(active := np.flatnonzero((suffix > 0) & (start > 0))):
            end, start = end[active], start[active]
            start, suffix = trie.parent[start], self._extend(
                suffix[active], trie.point[start]
            )
            matches = np.flatnonzero(np.isfinite(self._cost[suffix]))
            candidates.append(
                (end[matches], start[matches], self._cost[suffix[matches]] + 1j)
            )
        end, start, piece_scores = map(np.concatenate, zip(*candidates, strict=True))
        end_order = np.argsort(end, kind="stable")
        return (
            start[end_order],
            piece_scores[end_order],
            lengths_to_offsets(np.bincount(end, minlength=len(trie.parent))),
        )

    def _extend(self, suffix: np.ndarray, code_point: np.ndarray) -> np.ndarray:
        """Prepend a code point to each suffix and return the resulting node, or 0 if no piece has that suffix."""
        return self._steps.get_indexer(suffix << _CODE_POINT_BITS | code_point) + 1
