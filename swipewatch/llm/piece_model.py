"""A SentencePiece vocabulary stored as NumPy lookup tables for the Viterbi search."""

from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np
import sentencepiece

from swipewatch.llm.batches import splitmix64

SPACE = "▁"
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_DIRECTORY_BITS = 18
_CACHE_BITS = 20


def _trace_bpe_merges(
    piece: str, scores: Mapping[str, float]
) -> list[tuple[float, str, str]] | None:
    """Return the BPE merge steps that build a piece from its characters, or None if unreachable.

    Each step holds the score of the next merge, and the first and last symbol before that merge.
    """
    symbols, history = list(piece), []
    while len(symbols) > 1:
        merge_scores = [
            scores.get(left + right, -np.inf) for left, right in pairwise(symbols)
        ]
        if (best_score := max(merge_scores)) == -np.inf:
            return None
        history.append((best_score, symbols[0], symbols[-1]))
        idx = merge_scores.index(best_score)
        symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]
    return [*history, (-np.inf, piece, piece)]


class PieceModel:
    """The vocabulary of a SentencePiece model with byte fallback and no normalisation.

    ``pieces`` maps each normal piece to its id and score, and ``surfaces`` gives the bytes that
    each id decodes to. With ``merged``, scores are BPE merge priorities; otherwise they are log
    probabilities.
    """

    def __init__(
        self,
        pieces: Mapping[str, tuple[int, float]],
        byte_ids: Sequence[int],
        surfaces: Sequence[bytes],
        merged: bool,
    ):
        vocab_size = len(surfaces)
        self.byte_ids = np.array(byte_ids)
        self.surfaces = list(surfaces)
        self.merged = merged
        self.longest = max(map(len, pieces))
        self.scores = np.zeros(vocab_size)
        self.lengths = np.ones(vocab_size, np.int32)
        self.opens_word = np.zeros(vocab_size, bool)
        ids = {piece: piece_id for piece, (piece_id, _) in pieces.items()}

        # A piece's lookup key is a polynomial hash of its character ids.
        piece_chars = np.zeros((vocab_size, self.longest), np.uint64)
        piece_chars[byte_ids, -1] = self.byte_ids + 1
        for piece, (piece_id, score) in pieces.items():
            self.scores[piece_id], self.lengths[piece_id] = score, len(piece)
            self.opens_word[piece_id] = piece[0] == SPACE
            piece_chars[piece_id, -len(piece) :] = [
                ids[character] + 1 for character in piece
            ]
        self._powers = HASH_BASE ** np.arange(self.longest + 1, dtype=np.uint64)
        self._keys = piece_chars @ self._powers[-2::-1]
        self._by_key = np.argsort(self._keys).astype(np.int32)
        self._sorted_keys = self._keys[self._by_key]
        prefixes = (
            np.arange(1 << _DIRECTORY_BITS, dtype=np.uint64) << 64 - _DIRECTORY_BITS
        )
        self._directory = np.searchsorted(self._sorted_keys[:-1], prefixes).astype(
            np.int32
        )

        code_point_ids = {
            ord(piece): piece_id for piece, piece_id in ids.items() if len(piece) == 1
        }
        self.character_ids = np.full(max(code_point_ids) + 2, -1, np.int32)
        self.character_ids[list(code_point_ids)] = list(code_point_ids.values())
        bigrams = {(ids[a], ids[b]) for piece in pieces for a, b in pairwise(piece)}
        self._index_neighbours(np.array(sorted(bigrams), int).reshape(-1, 2))
        if merged:
            self._record_merges(
                {piece: score for piece, (_, score) in pieces.items()}, ids
            )

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a ``.model`` file. SentencePiece is used to list pieces, not to encode documents."""
        processor = sentencepiece.SentencePieceProcessor(model_file=str(path))
        piece_ids = range(processor.get_piece_size())
        byte_ids = [piece_id for piece_id in piece_ids if processor.is_byte(piece_id)]
        sample = " A  ﬁ\n"
        if len(byte_ids) != 256 or processor.normalize(sample) != f" {sample}".replace(
            " ", SPACE
        ):
            raise ValueError(
                f"{path} needs byte fallback, a leading space and no normalisation"
            )

        pieces, surfaces = {}, []
        for piece_id in piece_ids:
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                surfaces.append(bytes([byte_ids.index(piece_id)]))
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                pieces[piece] = piece_id, processor.get_score(piece_id)
                surfaces.append(piece.replace(SPACE, " ").encode())
        merged = all(score.is_integer() for _, score in pieces.values())
        return cls(pieces, byte_ids, surfaces, merged)

    def _index_neighbours(self, bigrams: np.ndarray) -> None:
        char_ids = np.unique(bigrams)
        self._letter = np.zeros(len(self.surfaces), np.int32)
        self._letter[char_ids] = np.arange(1, len(char_ids) + 1)
        self._neighbours = np.zeros((len(char_ids) + 1,) * 2, bool)
        self._neighbours[self._letter[bigrams[:, 0]], self._letter[bigrams[:, 1]]] = (
            True
        )

    def _record_merges(
        self, scores: Mapping[str, float], ids: Mapping[str, int]
    ) -> None:
        shape = len(self.surfaces), self.longest
        self._next_merge = np.full(shape, -np.inf, np.float32)
        self._first, self._last = np.zeros(shape, np.int32), np.zeros(shape, np.int32)
        self._remembered = None
        for piece, piece_id in ids.items():
            if not (history := _trace_bpe_merges(piece, scores)):
                self.scores[piece_id] = -np.inf
                continue
            for step, (score, first, last) in enumerate(history):
                self._next_merge[piece_id, step] = score
                self._first[piece_id, step], self._last[piece_id, step] = (
                    ids[first],
                    ids[last],
                )

    def starts_word(self, symbols: np.ndarray) -> np.ndarray:
        """Flag characters that no piece joins to the previous one, such as a word's leading space."""
        char_indices = self._letter[symbols]
        return ~self._neighbours.take(
            np.roll(char_indices, 1) * len(self._neighbours) + char_indices
        )

    def probe(self, hashes: np.ndarray) -> np.ndarray:
        """Return the piece id for each hash, or -1 if there is no match."""
        # The first key with the same prefix resolves nearly every lookup without a binary search.
        idx = self._directory.take((hashes >> 64 - _DIRECTORY_BITS).view(np.int64))
        needs_search = self._sorted_keys.take(idx) < hashes
        idx[needs_search] = np.searchsorted(
            self._sorted_keys[:-1], hashes[needs_search]
        )
        return np.where(
            self._sorted_keys.take(idx) == hashes, self._by_key.take(idx), -1
        )

    def may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether BPE-encoding two concatenated pieces yields the same two pieces."""
        if self._remembered is None:
            self._remembered = np.full(1 << _CACHE_BITS, -1)
        pair_keys = left.astype(np.int64) * len(self.surfaces) + right
        slots = (splitmix64(pair_keys) >> 64 - _CACHE_BITS).view(np.int64)
        cache_entries = self._remembered[slots]
        if len(misses := np.flatnonzero(cache_entries >> 1 != pair_keys)):
            unique_keys, inverse = np.unique(pair_keys[misses], return_inverse=True)
            is_compatible = self._stay_apart(
                *np.divmod(unique_keys, len(self.surfaces))
            )
            self._remembered[slots[misses]] = cache_entries[misses] = (
                2 * pair_keys[misses] + is_compatible[inverse]
            )
        return cache_entries & 1 == 1

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges by priority, leftmost first; check none crosses the boundary."""
        is_compatible = np.ones(len(left), bool)
        active_pairs = np.arange(len(left))
        left_step = left * self.longest
        right_step = right * self.longest
        while len(active_pairs):
            left_score = self._next_merge.take(left_step)
            right_score = self._next_merge.take(right_step)
            left_symbol = self._last.take(left_step)
            right_symbol = self._first.take(right_step)
            boundary_key = (
                self._keys[left_symbol] * self._powers[self.lengths[right_symbol]]
                + self._keys[right_symbol]
            )
            merged_id = self.probe(boundary_key)
            boundary_score = np.where(merged_id >= 0, self.scores[merged_id], -np.inf)
            crosses_boundary = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            is_compatible[active_pairs[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.maximum(left_score, right_score) > -np.inf
            )
            left_step = (left_step + (left_score >= right_score))[is_active]
            right_step = (right_step + (left_score < right_score))[is_active]
            active_pairs = active_pairs[is_active]
        return is_compatible
