"""Count tokens under a unigram model, using Viterbi decoding over a trie.

Each task splits its texts into pre-tokens and inserts the distinct ones into a trie. A node's forward score is the
score of the best segmentation of its prefix, so it is computed once for all pre-tokens sharing that prefix. Each
pre-token's count is then read from its terminal node. No shuffle is required.
See Kudo, "Subword Regularization" (2018), for the model.
"""

import math
from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundcast.llm.batches import (
    counts_to_bounds,
    dictionary_encode_parts,
    flatten_bytes,
    map_texts,
    bounds_to_part_indices,
    struct_array,
)
from moundcast.llm.tables import PassthroughColumns
from moundcast.operators.tasks import broadcast_value

# The character SentencePiece uses to represent a space.
SPACE_MARKER = "▁"

# Subtracted from the rarest piece's log probability to score an out-of-vocabulary byte.
FALLBACK_PENALTY = 10.0

# Costs are quantized to multiples of this so that sums and tie comparisons are exact.
_COST_UNIT = 2.0**-16


def load_pieces(model_file: str) -> dict[str, float]:
    """Load the pieces and their log probabilities from a SentencePiece model file.

    BPE models store ranks instead, which are converted to probabilities using Zipf's law. Token counts then match
    a unigram tokenizer with the same vocabulary and only approximate those of the BPE model.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    regular_ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = {piece_id: model.get_score(piece_id) for piece_id in regular_ids}
    if all(score.is_integer() for score in scores.values()):
        total = sum(1 / (piece_id + 1) for piece_id in regular_ids)
        scores = {
            piece_id: -math.log((piece_id + 1) * total) for piece_id in regular_ids
        }
    return {
        model.id_to_piece(piece_id).replace(SPACE_MARKER, " "): score
        for piece_id, score in scores.items()
    }


class _Vocabulary:
    """An automaton that matches pieces in reverse byte order. State 0 is both the initial and the failure state."""

    def __init__(self, pieces: Mapping[str, float]) -> None:
        fallback = min(pieces.values(), default=0.0) - FALLBACK_PENALTY
        scores = {bytes([byte]): fallback for byte in range(256)} | {
            key.encode(): pieces[key] for key in pieces if key
        }
        transitions, costs = {}, {}
        self.joins = np.zeros((256, 256), bool)
        for piece, score in scores.items():
            state = 0
            for byte in reversed(piece):
                state = transitions.setdefault(state << 8 | byte, len(transitions) + 1)
            costs[state] = round(-score / _COST_UNIT) * _COST_UNIT
            for pair in pairwise(piece):
                self.joins[pair] = True
        self._moves, self._targets = np.array(sorted(transitions.items())).T.copy()
        self.costs = np.full(len(transitions) + 1, np.inf)
        self.costs[list(costs)] = list(costs.values())

    def step(self, states: np.ndarray, labels: np.ndarray) -> np.ndarray:
        transition_keys = states << 8 | labels
        indices = np.searchsorted(self._moves, transition_keys, "right") - 1
        return np.where(
            self._moves[indices] == transition_keys, self._targets[indices], 0
        )


class Trie:
    """A trie of distinct, non-empty byte strings. Nodes are numbered in breadth-first order, with the root at 0."""

    def __init__(self, strings: pa.Array) -> None:
        order = pc.sort_indices(strings).to_numpy()
        data, bounds = flatten_bytes(strings.take(order))
        lengths = np.diff(bounds)
        string_ids = bounds_to_part_indices(bounds)
        offsets = np.arange(len(data))
        # In sorted order, a string only needs new nodes after the prefix it shares with the previous string.
        depths = offsets - bounds[string_ids] + 1
        prev_lengths = np.append(0, lengths)[string_ids]
        is_mismatch = (depths > prev_lengths) | (data != data[offsets - prev_lengths])
        node_offsets = np.flatnonzero(
            np.maximum.accumulate(np.where(is_mismatch, offsets, -1))
            >= bounds[string_ids]
        )
        # Key each node by its depth and the string that created it. Its parent is the most recent node one level up.
        node_keys = depths[node_offsets] * len(strings) + string_ids[node_offsets]
        level_order = np.argsort(node_keys)
        node_keys = np.append(0, node_keys[level_order])
        self.labels = np.append(0, data[node_offsets[level_order]])
        self.parents = np.searchsorted(node_keys, node_keys - len(strings), "right") - 1
        self.levels = np.searchsorted(
            node_keys, np.arange(1, lengths.max() + 2) * len(strings)
        )
        self.terminals = np.empty(len(strings), np.int64)
        self.terminals[order] = np.searchsorted(
            node_keys, lengths * len(strings) + np.arange(len(strings))
        )


def _build_lattice(
    trie: Trie, vocabulary: _Vocabulary
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the pieces ending at each node. Return their bounds per node, their starting ancestors and their costs."""
    nodes = cursors = np.arange(1, len(trie.parents))
    states, matches = np.zeros_like(nodes), []
    while len(nodes):
        states = vocabulary.step(states, trie.labels[cursors])
        cursors = trie.parents[cursors]
        matches.append(
            np.int32([nodes, cursors, states])[:, np.isfinite(vocabulary.costs[states])]
        )
        is_active = (states > 0) & (cursors > 0)
        nodes = nodes[is_active]
        cursors = cursors[is_active]
        states = states[is_active]
    nodes, ancestors, states = np.concatenate(matches, axis=1)
    node_order = np.argsort(nodes, kind="stable")
    return (
        counts_to_bounds(np.bincount(nodes)),
        ancestors[node_order],
        vocabulary.costs[states[node_order]],
    )


def _find_best_segmentations(
    pretokens: pa.Array, vocabulary: _Vocabulary
) -> np.ndarray:
    """Return each pre-token's best (cost, token count) as a complex number, which NumPy orders lexicographically."""
    if not len(pretokens):
        return np.zeros(0, complex)
    trie = Trie(pretokens)
    bounds, ancestors, costs = _build_lattice(trie, vocabulary)
    forward = np.zeros(len(trie.parents), complex)
    edge_weights = costs + 1j
    for start, end in pairwise(trie.levels.tolist()):
        pieces = slice(bounds[start], bounds[end])
        candidates = forward[ancestors[pieces]] + edge_weights[pieces]
        forward[start:end] = np.minimum.reduceat(
            candidates, bounds[start:end] - pieces.start
        )
    return forward[trie.terminals]


def _count_batch_tokens(texts: pa.Array, vocabulary: _Vocabulary) -> pa.Array:
    data, bounds = flatten_bytes(texts)
    # Split only between bytes that are never adjacent in a piece. This preserves segmentation in any writing system.
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.joins.take(
        data[:-1].astype(np.uint16) << 8 | data[1:]
    )
    is_boundary[bounds] = True
    pretoken_bounds = np.flatnonzero(is_boundary)
    pretokens, ids = dictionary_encode_parts(data, pretoken_bounds)
    prefix_sums = np.append(
        0, _find_best_segmentations(pretokens, vocabulary)[ids].cumsum()
    )
    text_totals = np.diff(prefix_sums[np.searchsorted(pretoken_bounds, bounds)])
    return struct_array(
        n_tokens=text_totals.imag.astype(np.int64),
        log_probability=0.0 - text_totals.real,
    )


def count_tokens(
    docs: DataFrame, pieces: Mapping[str, float], add_prefix_space: bool = True
) -> DataFrame:
    """Add ``n_tokens`` and ``log_probability`` for the most likely segmentation of each row's text.

    ``pieces`` maps pieces to log probabilities, as returned by ``load_pieces``, and is broadcast to the executors.
    Out-of-vocabulary text falls back to one token per byte. Ties go to the segmentation with the fewest tokens.
    ``add_prefix_space`` prepends a space so the first word is tokenized like any other, as in SentencePiece.

    Null or empty text has zero tokens. Rows are processed independently, so IDs and duplicate rows have no effect.
    """
    vocabulary = broadcast_value(docs.sparkSession, _Vocabulary(pieces))
    normalized = F.concat(
        F.lit(" " * add_prefix_space),
        F.replace("text", F.lit(SPACE_MARKER), F.lit(" ")),
    )
    text = F.when(F.col("text") != "", normalized)
    counts = map_texts(
        text,
        lambda texts: _count_batch_tokens(texts, vocabulary.value),
        "n_tokens bigint, log_probability double",
    )
    passthrough = PassthroughColumns(docs)
    counts_df = passthrough.beside(counts=counts).select(
        *passthrough.columns, F.inline(F.array("counts"))
    )
    return passthrough.restore(counts_df, "n_tokens", "log_probability")
