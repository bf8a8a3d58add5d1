"""Encode text to token ids with a ``tokenizers`` vocabulary file, caching the ids of repeated words."""

import os
import re
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from tokenizers import Tokenizer, pre_tokenizers

from kerbline.llm.arrays import (
    as_strings,
    to_binary_column,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

# Larger slices contain more repeated words.
ENCODING_SLICE_BYTES = 2 << 20

_CACHE_SLOTS = 1 << 21
_CACHED_IDS = 8
_PIECES_PER_CALL = 512
_IS_ALPHANUMERIC = np.array([byte < 128 and chr(byte).isalnum() for byte in range(256)])


def _splits_at_word_ends(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer is plain byte-level BPE, whose tokens never cross word boundaries."""
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and all(
            re.fullmatch("<[!-~]*>", token.content)
            and not (token.lstrip or token.rstrip or token.single_word)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


class _WholeTextEncoder:
    """Encoder that passes each text to the tokenizer unchanged."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids_per_text = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in as_strings(texts)
        ]
        return np.fromiter(
            chain.from_iterable(ids_per_text), np.uint32
        ), lengths_to_offsets([len(ids) for ids in ids_per_text])


class _CachingEncoder:
    """Encoder that splits texts at pre-tokenizer boundaries and tokenizes only pieces missing from a fixed-size cache.

    A piece of up to 15 bytes is its own cache key, with its length as the 16th byte, so there are no false hits.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._ends_word = (np.arange(256) < 128) & ~_IS_ALPHANUMERIC
        for added_token in tokenizer.get_added_tokens_decoder().values():
            self._ends_word[list(added_token.content.encode())] = False
        self._keys = np.zeros((_CACHE_SLOTS, 2), np.uint64)
        self._ids = np.zeros(
            (_CACHE_SLOTS, _CACHED_IDS), np.min_scalar_type(len(self._token_bytes))
        )
        self._counts = np.zeros(_CACHE_SLOTS, np.uint8)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flatten_bytes(texts)
        boundaries = self._cuts(data, text_offsets)
        pieces = to_binary_column(data, boundaries).dictionary_encode()
        ids, starts, counts = self._encode_distinct(pieces.dictionary)
        codes = pieces.indices.to_numpy()
        counts = counts[codes]
        return (
            ids[concat_ranges(starts[codes], counts)],
            lengths_to_offsets(counts)[np.searchsorted(boundaries, text_offsets)],
        )

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return split offsets: at text boundaries, after each ASCII word, and before the space preceding one."""
        is_alphanumeric = _IS_ALPHANUMERIC[data]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & is_alphanumeric[1:]
        is_boundary[text_offsets - 1] = False
        is_boundary[1:-1] |= is_alphanumeric[:-1] & self._ends_word[data[1:]]
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_distinct(
        self, pieces: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode pieces through the cache. Return a flat id buffer and each piece's start offset and token count."""
        data, offsets = flatten_bytes(pieces)
        sizes = np.diff(offsets)
        padded = sliding_window_view(np.r_[data, np.zeros(16, np.uint8)], 16)[
            offsets[:-1]
        ]
        padded *= np.arange(16) < sizes[:, None]
        padded[:, 15] = np.minimum(sizes, 16)
        keys = padded.view(np.uint64)
        slots = (
            mix64(mix64(keys[:, 0]) + keys[:, 1]) % np.uint64(len(self._keys))
        ).astype(np.int64)
        is_cached = (self._keys[slots] == keys).all(axis=1)
        cached_ids = self._ids[slots].ravel()
        counts = self._counts[slots].astype(np.int64)
        starts = np.arange(len(pieces)) * _CACHED_IDS

        misses = np.flatnonzero(~is_cached)
        new_ids, new_offsets = self._tokenize(as_strings(pieces.take(misses)))
        starts[misses], counts[misses] = len(cached_ids) + new_offsets[:-1], np.diff(
            new_offsets
        )
        ids = np.concatenate([cached_ids, new_ids, np.zeros(_CACHED_IDS, np.uint32)])

        cacheable = misses[(sizes[misses] < 16) & (counts[misses] <= _CACHED_IDS)]
        target_slots, first_indices = np.unique(slots[cacheable], return_index=True)
        self._keys[target_slots], self._counts[target_slots] = (
            keys[cacheable[first_indices]],
            counts[cacheable[first_indices]],
        )
        self._ids[target_slots] = sliding_window_view(ids, _CACHED_IDS)[
            starts[cacheable[first_indices]]
        ]
        return ids, starts, counts

    def _tokenize(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and offsets for the pieces, recovering the offsets from cumulative token byte lengths."""
        chunks = (
            pieces[start : start + _PIECES_PER_CALL]
            for start in range(0, len(pieces), _PIECES_PER_CALL)
        )
        encode = partial(
            self._tokenizer.encode_batch_fast,
            is_pretokenized=True,
            add_special_tokens=False,
        )
        ids = np.fromiter(
            chain.from_iterable(encode([chunk])[0].ids for chunk in chunks), np.uint32
        )
        byte_offsets = lengths_to_offsets([len(piece.encode()) for piece in pieces])
        return ids, np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), byte_offsets
        )


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer JSON file, which must be available at ``path`` on every executor.

    With ``specials_as_text``, special token strings that appear in a text are encoded as ordinary text.
    """

    path: str
    specials_as_text: bool = False

    @classmethod
    def named(
        cls, name: str, folder: str | None = None, specials_as_text: bool = False
    ) -> "Vocabulary":
        """Return the vocabulary ``name`` in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        return cls(
            os.path.join(folder or os.environ["TOKENIZER_DIR"], name), specials_as_text
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-text offsets, without truncating or adding special tokens. A null text has no ids."""
        return _get_encoder(self).encode(texts)


@lru_cache(maxsize=1)
def _get_encoder(vocabulary: Vocabulary) -> _CachingEncoder | _WholeTextEncoder:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(vocabulary.path)
    tokenizer.encode_special_tokens = vocabulary.specials_as_text
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return (
        _CachingEncoder(tokenizer)
        if _splits_at_word_ends(tokenizer)
        else _WholeTextEncoder(tokenizer)
    )
