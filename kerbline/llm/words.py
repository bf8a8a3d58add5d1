"""Vectorised word splitting, shingling and 64-bit hashing over the UTF-8 bytes of a batch of texts."""

import string
from collections.abc import Iterable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kerbline.llm.arrays import flatten_bytes, mix64, lengths_to_offsets, concat_ranges

_SPACE = ord(" ")
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_split_table(separators: Iterable[int]) -> bytes:
    """Build a translation table that lowercases ASCII letters and maps the separators to spaces."""
    table = bytearray(bytes(range(256)).lower())
    for byte in separators:
        table[byte] = _SPACE
    return bytes(table)


# Words are delimited by ASCII whitespace.
SPLIT_ON_WHITESPACE = _build_split_table(string.whitespace.encode())
# Words are sequences of ASCII letters, ASCII digits and non-ASCII characters.
SPLIT_ON_PUNCTUATION = _build_split_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)


class Words:
    """The words of a text column, with ASCII letters lowercased. A null text has no words.

    Words are indexed across all texts; text ``i`` covers indices ``offsets[i]`` to ``offsets[i + 1]``.
    ``starts`` and ``ends`` are byte offsets into ``original``, the concatenated texts with a space after each.
    """

    def __init__(self, texts: pa.Array, split_table: bytes) -> None:
        padded_texts = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b" "
        )
        self.original, self.byte_offsets = flatten_bytes(padded_texts)
        self._folded = self.original.tobytes().translate(split_table) + b" " * 8
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(self._folded, np.uint8) != _SPACE, prepend=False)
        )
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)

    def spelling(self, start: int, stop: int) -> bytes:
        """Return the words in ``[start, stop)`` joined by single spaces. The range must not be empty."""
        return b" ".join(self._folded[self.starts[start] : self.ends[stop - 1]].split())

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each full word. Words are read in eight-byte chunks, and most fit in one chunk."""
        chunk_view = np.ndarray(len(self._folded) - 7, "<u8", self._folded, strides=1)

        def hash_chunks(
            positions: np.ndarray, remaining_bytes: np.ndarray
        ) -> np.ndarray:
            chunks = (
                chunk_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            return mix64(chunks + remaining_bytes.astype(np.uint64) * _ODD_MULTIPLIER)

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, tail_counts)
        chunk_offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
        tail_hashes = hash_chunks(
            self.starts[word_indices] + chunk_offsets,
            lengths[word_indices] - chunk_offsets,
        )
        hashes[long_words] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(tail_counts)[:-1]
        )
        return hashes

    def run_hashes(self, width: int) -> np.ndarray:
        """Hash every n-gram of ``width`` words, including those that cross text boundaries."""
        count = max(len(self.hashes) - width + 1, 0)
        combined = self.hashes[:count].copy()
        for offset in range(1, width):
            combined *= _ODD_MULTIPLIER
            combined += self.hashes[offset : offset + count]
        return mix64(combined)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return hashes and offsets of each text's ``width``-word shingles, in order. A shorter text has none."""
        counts = np.maximum(self.counts - width + 1, 0)
        return self.run_hashes(width)[
            concat_ranges(self.offsets[:-1], counts)
        ], lengths_to_offsets(counts)

    def shingle_sets(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted, distinct shingle hashes and offsets per text. A text of 1 to ``width`` words is one shingle."""
        widths = np.minimum(self.counts, width)
        hashes_by_width = {n: self.run_hashes(n) for n in np.unique(widths[widths > 0])}
        offsets = lengths_to_offsets(np.where(widths > 0, self.counts - widths + 1, 0))
        hashes = np.empty(offsets[-1], np.uint64)
        for text_index in np.flatnonzero(widths):
            text_hashes = hashes[offsets[text_index] : offsets[text_index + 1]]
            text_hashes[:] = hashes_by_width[widths[text_index]][
                self.offsets[text_index] :
            ][: len(text_hashes)]
            text_hashes.sort()
        is_first_occurrence = np.ones(len(hashes) + 1, bool)
        is_first_occurrence[1:-1] = hashes[1:] != hashes[:-1]
        is_first_occurrence[offsets] = True
        return (
            hashes[is_first_occurrence[:-1]],
            lengths_to_offsets(is_first_occurrence)[offsets],
        )
