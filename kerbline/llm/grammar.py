"""Re-Pair grammar compression (Larsson and Moffat, 2000) for token ids, with random-access decoding.

Symbols below ``len(terminals)`` map to token ids; every other symbol is a rule that expands to two earlier
symbols. A serialized grammar is ``MAGIC`` followed by its five arrays. Each array is stored as a one-byte element
width, an eight-byte element count, and the elements as unsigned little-endian integers.
"""

import struct
from typing import NamedTuple

import numpy as np

from kerbline.llm.arrays import lengths_to_offsets

MAGIC = b"KRP1"

_ARRAY_HEADER = struct.Struct("<BQ")
# Storing a rule costs three symbols, and each replacement saves one.
_MIN_PAIR_COUNT = 4


class Grammar(NamedTuple):
    """A compressed symbol ``sequence``, with its rules' ``left`` and ``right`` children and ``lengths`` in tokens."""

    terminals: np.ndarray
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def to_bytes(self) -> bytes:
        parts = [MAGIC]
        for array in self:
            width = np.min_scalar_type(array.max(initial=0)).itemsize
            parts += [
                _ARRAY_HEADER.pack(width, len(array)),
                array.astype(f"<u{width}").tobytes(),
            ]
        return b"".join(parts)

    @classmethod
    def from_bytes(cls, data: bytes) -> "Grammar":
        if not data.startswith(MAGIC):
            raise ValueError("not a token grammar")
        arrays, offset = [], len(MAGIC)
        for _ in cls._fields:
            width, count = _ARRAY_HEADER.unpack_from(data, offset)
            arrays.append(
                np.frombuffer(
                    data, f"<u{width}", count, offset + _ARRAY_HEADER.size
                ).astype(np.int64)
            )
            offset += _ARRAY_HEADER.size + width * count
        return cls(*arrays)

    def expand(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decode the token ids in ``[start, stop)``, expanding only the symbols that overlap that range."""
        first_rule = len(self.terminals)
        lengths = np.concatenate([np.ones(first_rule, np.int64), self.lengths])
        offsets = lengths_to_offsets(lengths[self.sequence])
        start, stop, _ = slice(start, stop).indices(offsets[-1])
        if start >= stop:
            return np.zeros(0, np.uint32)
        first = np.searchsorted(offsets, start, "right") - 1
        last = np.searchsorted(offsets, stop)
        symbols = self.sequence[first:last]
        positions = offsets[first:last] - offsets[first]
        expanded = np.empty(offsets[last] - offsets[first], np.int64)
        while len(symbols):
            expanded[positions] = symbols
            nonterminal_idx = np.flatnonzero(symbols >= first_rule)
            rules = symbols[nonterminal_idx] - first_rule
            positions = positions[nonterminal_idx]
            left = self.left[rules]
            symbols = np.r_[left, self.right[rules]]
            positions = np.r_[positions, positions + lengths[left]]
        return self.terminals.astype(np.uint32)[
            expanded[start - offsets[first] : stop - offsets[first]]
        ]


def _rank_pairs(
    sequence: np.ndarray, num_symbols: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the frequent pairs in ascending order of count, and the rank of the pair at each position.

    Pairs are encoded as ``left * num_symbols + right``. Infrequent pairs have rank -1.
    """
    position_bits = len(sequence).bit_length()
    packed = sequence[:-1] * num_symbols
    packed += sequence[1:]
    packed <<= position_bits
    packed |= np.arange(len(packed))
    packed.sort()
    pairs = packed >> position_bits
    starts = np.flatnonzero(np.r_[True, pairs[1:] != pairs[:-1]])
    counts = np.diff(starts, append=len(pairs))
    frequent = np.flatnonzero(counts >= _MIN_PAIR_COUNT)
    frequent = frequent[np.argsort(counts[frequent], kind="stable")]
    rank_by_pair = np.full(len(starts), -1, np.int32)
    ranks = np.empty(len(packed), np.int32)
    rank_by_pair[frequent] = np.arange(len(frequent))
    packed &= (1 << position_bits) - 1
    ranks[packed] = np.repeat(rank_by_pair, counts)
    return pairs[starts[frequent]], ranks


def _select_replacements(
    sequence: np.ndarray, num_symbols: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the pairs that become rules, the positions to replace, and the index of the pair at each position.

    When two occurrences overlap, the more frequent pair takes precedence, as in sequential Re-Pair.
    """
    pairs, ranks = _rank_pairs(sequence, num_symbols)
    # In a run of identical symbols a pair overlaps itself, so skip every second occurrence.
    ranks[np.flatnonzero((ranks[1:] == ranks[:-1]) & (ranks[1:] >= 0)) | 1] = -1
    is_candidate = ranks >= 0
    is_candidate[1:] &= ranks[1:] > ranks[:-1]
    is_candidate[:-1] &= ranks[:-1] > ranks[1:]
    positions = np.flatnonzero(is_candidate)
    candidate_ranks = ranks[positions]
    meets_min_count = (
        np.bincount(candidate_ranks, minlength=len(pairs)) >= _MIN_PAIR_COUNT
    )
    selected = np.flatnonzero(meets_min_count[candidate_ranks])
    return (
        pairs[meets_min_count],
        positions[selected],
        (np.cumsum(meets_min_count) - 1)[candidate_ranks[selected]],
    )


def compress(token_ids: np.ndarray, min_gain: float = 0.01) -> Grammar:
    """Build a grammar by replacing frequent pairs with new symbols, many pairs per pass.

    Stops once a pass saves at most ``min_gain`` times the remaining sequence length. Also stops if a pair and its
    position no longer fit in 63 bits, which takes tens of millions of tokens.
    """
    is_present = np.bincount(token_ids) > 0
    terminals = np.flatnonzero(is_present)
    sequence = (np.cumsum(is_present) - 1)[token_ids]
    left = right = np.zeros(0, np.int64)
    lengths = np.ones(len(terminals), np.int64)
    while (
        len(sequence) > 1 and len(lengths) ** 2 << len(sequence).bit_length() < 1 << 63
    ):
        pairs, positions, pair_idx = _select_replacements(sequence, len(lengths))
        sequence[positions] = len(lengths) + pair_idx
        keep_mask = np.ones(len(sequence), bool)
        keep_mask[positions + 1] = False
        sequence = sequence[np.flatnonzero(keep_mask)]
        new_left, new_right = np.divmod(pairs, len(lengths))
        left = np.r_[left, new_left]
        right = np.r_[right, new_right]
        lengths = np.r_[lengths, lengths[new_left] + lengths[new_right]]
        if len(positions) <= min_gain * len(sequence):
            break
    return Grammar(terminals, left, right, lengths[len(terminals) :], sequence)
