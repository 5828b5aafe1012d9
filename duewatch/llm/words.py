"""Vectorised word tokenization for batches of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from duewatch.llm.batches import (
    to_binary_array,
    flatten_bytes,
    sizes_to_offsets,
    splitmix64,
)

# Inclusive byte ranges treated as word separators.
Separators = tuple[tuple[int, int], ...]
WHITE_SPACE: Separators = ((0x09, 0x0D), (0x20, 0x20))
NON_ALPHANUMERIC_ASCII: Separators = ((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))


class Words(NamedTuple):
    """Dictionary-encoded words of a batch. Text ``t`` is ``codes[offsets[t]:offsets[t + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit content hash of each word, stable across batches."""
        return hash_values(self.vocabulary)[self.codes]


def split_words(texts: pa.Array, separators: Separators) -> Words:
    """Lowercase ASCII letters and split each text into maximal runs of non-separator bytes."""
    data, text_offsets = flatten_bytes(pc.ascii_lower(texts))
    # Surround each text with newlines so that words cannot span adjacent texts.
    data = np.insert(data, text_offsets, ord("\n"))
    in_word = np.ones(len(data), bool)
    for low, high in separators:
        in_word &= data - np.uint8(low) > high - low
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, stops = boundaries[0::2], boundaries[1::2]
    encoded = to_binary_array(
        data[in_word], sizes_to_offsets(stops - starts)
    ).dictionary_encode()
    offsets = np.searchsorted(starts, text_offsets + np.arange(len(text_offsets)))
    return Words(
        encoded.dictionary.cast(pa.string()), encoded.indices.to_numpy(), offsets
    )


def hash_values(values: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string from the sum of its (position, byte) hashes."""
    data, offsets = flatten_bytes(values)
    positions = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    prefix_sums = np.cumsum(splitmix64(np.append(0, positions << 8 | data)))
    return splitmix64(np.diff(prefix_sums[offsets]))
