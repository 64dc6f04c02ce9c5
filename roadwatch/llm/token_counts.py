"""Count tokens under a unigram model, sharing the Viterbi search across common word prefixes."""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from roadwatch.llm.arrays import (
    to_struct_array,
    list_sums,
    lengths_to_offsets,
    list_parent_indices,
    find_sorted_indices,
    concat_ranges,
)
from roadwatch.llm.columns import apply_text_udf, with_struct_fields
from roadwatch.llm.words import Words

WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
MAX_PRE_TOKEN_BYTES = 4096

# A cost packs a fixed-point negative log probability (high bits) and a token count (low bits).
# Sums are exact, and the minimum cost is the most likely segmentation, with fewest tokens on ties.
UNITS_PER_NAT = 10_000
_COUNT_BITS = MAX_PRE_TOKEN_BYTES.bit_length()
_NO_PIECE = 1 << 61
_BYTE_PENALTY = 10.0
# Larger batches share more prefixes, so each word adds fewer trie nodes.
_TRIE_TEXT_BYTES = 4 << 20


def load_sentencepiece_log_probs(model_file: str) -> dict[str, float]:
    """Load the log probability of each non-special piece in a SentencePiece model.

    Unigram models store log probabilities. BPE models store only integer ranks, so probabilities
    are derived from piece order using Zipf's law, and token counts only approximate the model's.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    scores = {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in range(model.get_piece_size())
        if not any(is_special(piece_id) for is_special in special_checks)
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    normalizer = sum(1 / rank for rank in range(1, len(scores) + 1))
    return {
        piece: -math.log(rank * normalizer)
        for rank, piece in enumerate(scores, start=1)
    }


def count_tokens(docs_df: DataFrame, log_probs: Mapping[str, float]) -> DataFrame:
    """Add ``n_words``, plus ``n_tokens`` and ``log_prob`` for each text's most likely segmentation.

    A pre-token is a word delimited by ASCII whitespace, prefixed with :data:`WORD_BOUNDARY_MARKER`.
    It is split further if it exceeds :data:`MAX_PRE_TOKEN_BYTES`. Any single byte can be a fallback
    token, with lower probability than every piece. Ties go to the segmentation with fewest tokens.

    Each task reuses computation across its own words, so no shuffle is needed. Null or empty
    texts count as 0, and duplicate rows each get their counts.
    """
    schema = "n_words BIGINT, n_tokens BIGINT, log_prob DOUBLE"
    return with_struct_fields(
        docs_df,
        apply_text_udf(_UnigramAutomaton(log_probs).count, schema, _TRIE_TEXT_BYTES),
    )


class _UnigramAutomaton:
    """Byte-level automaton with one state per piece prefix. State 0 is the empty prefix."""

    def __init__(self, log_probs: Mapping[str, float]):
        fallback_log_prob = min(log_probs.values(), default=0.0) - _BYTE_PENALTY
        pieces = {bytes([byte]): fallback_log_prob for byte in range(256)}
        pieces |= {
            piece.encode(): log_prob for piece, log_prob in log_probs.items() if piece
        }
        prefixes = {
            piece[:length] for piece in pieces for length in range(len(piece) + 1)
        }
        # This ordering also sorts the edges, so edge n leads to state n + 1.
        states = {
            p: n for n, p in enumerate(sorted(prefixes, key=lambda p: (len(p), p)))
        }
        self._edges = np.array([states[p[:-1]] << 8 | p[-1] for p in states if p])
        self._costs = np.full(len(states), _NO_PIECE)
        for piece, log_prob in pieces.items():
            self._costs[states[piece]] = (
                round(-log_prob * UNITS_PER_NAT) << _COUNT_BITS
            ) + 1

    def count(self, texts: pa.Array) -> pa.StructArray:
        """Segment each distinct word once, then sum the results per text."""
        words = Words(texts)
        encoded = words.values().dictionary_encode()
        data, byte_offsets, word_offsets = _pre_tokens(encoded.dictionary)
        costs = self._terminal_costs(data, byte_offsets[:-1], np.diff(byte_offsets))

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return list_sums(
                list_sums(values, word_offsets)[encoded.indices.to_numpy()],
                words.offsets,
            )

        return to_struct_array(
            n_words=words.counts,
            n_tokens=sum_per_text(costs & ((1 << _COUNT_BITS) - 1)),
            log_prob=-sum_per_text(costs >> _COUNT_BITS) / UNITS_PER_NAT,
        )

    def _terminal_costs(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Insert pre-tokens into a trie level by level and return each one's terminal node cost.

        Each node tracks the forward cost of its prefix and its *active matches*: the states of
        pieces that started at an ancestor and still match, each with that ancestor's cost.
        """
        terminal_costs = np.zeros(len(starts), np.int64)
        pending = np.arange(len(starts))
        node = np.zeros(len(starts), np.int64)
        active_offsets = np.array([0, 1])
        states = np.array([0])
        base_costs = np.array([0])
        depth = 0
        while pending.size:
            edges, node = np.unique(
                node << 8 | data[starts[pending] + depth], False, True
            )
            parent, depth = edges >> 8, depth + 1
            n_active = np.diff(active_offsets)[parent]
            child = list_parent_indices(n_active)
            inherited = concat_ranges(active_offsets[parent], n_active)
            states = (
                find_sorted_indices(
                    self._edges, states[inherited] << 8 | edges[child] & 255
                )
                + 1
            )
            matched = np.flatnonzero(states)
            states = states[matched]
            base_costs = base_costs[inherited[matched]]
            offsets = np.searchsorted(child[matched], np.arange(len(edges) + 1))
            forward_costs = np.minimum.reduceat(
                base_costs + self._costs[states], offsets[:-1]
            )

            states = np.insert(states, offsets[1:], 0)
            base_costs = np.insert(base_costs, offsets[1:], forward_costs)
            active_offsets = offsets + np.arange(len(offsets))
            is_terminal = lengths[pending] == depth
            terminal_costs[pending[is_terminal]] = forward_costs[node[is_terminal]]
            pending = pending[~is_terminal]
            node = node[~is_terminal]
        return terminal_costs


def _pre_tokens(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return marker-prefixed word bytes, pre-token byte offsets and each word's pre-token range."""
    prefixed = pc.binary_replace_slice(words, 0, 0, WORD_BOUNDARY_MARKER)
    lengths = pc.binary_length(prefixed).to_numpy()
    data = np.frombuffer(prefixed.buffers()[2] or b"", np.uint8)
    offsets = lengths_to_offsets(lengths)
    n_parts = -(-lengths // MAX_PRE_TOKEN_BYTES)
    starts = np.repeat(offsets[:-1], n_parts) + MAX_PRE_TOKEN_BYTES * concat_ranges(
        0, n_parts
    )
    while (is_continuation_byte := data[starts] & 0xC0 == 0x80).any():
        starts -= is_continuation_byte
    return data, np.append(starts, offsets[-1]), lengths_to_offsets(n_parts)
