"""Near-duplicate document detection using a multi-index Hamming join of b-bit MinHash signatures.

The Hamming distance of two signatures is the number of differing slots. If it is at most ``r``
and the slots are split into ``r // (e + 1) + 1`` chunks, some chunk differs in at most ``e`` slots
(Norouzi, Punjani and Fleet, 2012). Each chunk is indexed once per combination of ``e`` omitted
slots, so every pair within ``r`` shares a key. Candidates are verified on the full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewatch.llm.batches import (
    SLICE_BYTES,
    matrix_to_binary,
    chunk_by_size,
    concat_ranges,
    binary_to_matrix,
    sizes_to_offsets,
    run_start_mask,
    splitmix64,
)
from duewatch.llm.linking import group_similar, deduplicate_by_component
from duewatch.llm.words import WHITE_SPACE, split_words

# Sized so that the shingles stay in the CPU cache while all permutations are applied.
_SHINGLES_PER_PASS = 2**16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class MinHash:
    """Matches texts whose word shingle sets have a Jaccard similarity of at least ``min_percent``.

    Words are split on ASCII whitespace, and A to Z is lower-cased. A text shorter than
    ``shingle_words`` is one shingle. A pair exactly at the threshold exceeds :attr:`radius` with
    probability at most ``miss_chance``, which bounds the false negative rate for any matching pair.
    """

    shingle_words: int = 5
    min_percent: int = 80
    slots: int = 128
    bits: int = 16
    chunk_errors: int = 1
    miss_chance: float = 1e-6
    seed: int = 0

    slice_bytes = SLICE_BYTES

    def __post_init__(self) -> None:
        if not (
            self.shingle_words >= 1
            and 0 < self.min_percent <= 100
            and 1 <= self.bits <= 16
        ):
            raise ValueError(
                "need shingle_words >= 1, min_percent in 1..100 and bits in 1..16"
            )
        if min(map(len, self.chunks)) <= self.chunk_errors:
            raise ValueError(
                "too few slots for this threshold: a chunk would match anything"
            )

    @cached_property
    def radius(self) -> int:
        """The maximum Hamming distance between the signatures of a candidate pair."""
        n = self.slots
        p = (1 - self.min_percent / 100) * (1 - 2.0**-self.bits)
        probs = [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n, 0, -1)]
        return sum(tail > self.miss_chance for tail in accumulate(probs))

    @property
    def chunks(self) -> list[range]:
        """The slot range of each chunk."""
        n_chunks = self.radius // (self.chunk_errors + 1) + 1
        boundaries = (self.slots * chunk // n_chunks for chunk in range(n_chunks + 1))
        return [range(*bounds) for bounds in pairwise(boundaries)]

    @property
    def slot_type(self) -> np.dtype:
        """The NumPy dtype of a signature slot."""
        return np.dtype("u1" if self.bits <= 8 else "<u2")

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct 64-bit shingle hashes as a flat array with offsets."""
        words = split_words(texts, WHITE_SPACE)
        padding = self.shingle_words - 1
        padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
        window_hashes = np.zeros(len(padded) - padding, np.uint64)
        for shift in range(self.shingle_words):
            window_hashes *= _HASH_MULTIPLIER
            window_hashes += padded[shift : shift + len(window_hashes)]

        n_words = np.diff(words.offsets)
        sizes = np.maximum(n_words - padding, n_words > 0)
        shingles = window_hashes[
            concat_ranges(words.offsets[:-1] + padding * np.arange(len(sizes)), sizes)
        ]
        offsets = sizes_to_offsets(sizes)
        for start, stop in pairwise(offsets.tolist()):
            shingles[start:stop].sort()
        is_first = run_start_mask(shingles)
        is_first[offsets[:-1][sizes > 0]] = True
        unique_indices = np.flatnonzero(is_first)
        return shingles[unique_indices], np.searchsorted(unique_indices, offsets)

    def sign(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return each text's distinct shingle count and MinHash signature."""
        shingles, offsets = self.shingle_sets(texts)
        sizes = np.diff(offsets)
        hashes = splitmix64(shingles).astype(np.uint32) | 1
        multipliers = (
            splitmix64(np.arange(self.slots) + (self.seed << 32)).astype(np.uint32) | 1
        )
        min_hashes = np.zeros((self.slots, len(sizes)), np.uint32)
        non_empty = np.flatnonzero(sizes)
        for batch in chunk_by_size(sizes[non_empty], _SHINGLES_PER_PASS):
            rows = non_empty[batch]
            batch_hashes = hashes[offsets[rows[0]] : offsets[rows[-1] + 1]]
            starts, permuted = offsets[rows] - offsets[rows[0]], np.empty_like(
                batch_hashes
            )
            min_hashes[:, rows] = [
                np.minimum.reduceat(
                    np.multiply(batch_hashes, multiplier, out=permuted), starts
                )
                for multiplier in multipliers
            ]
        return sizes, matrix_to_binary(
            (splitmix64(min_hashes.T) % 2**self.bits).astype(self.slot_type)
        )

    def keys(self, signature: Column) -> Column:
        """Return a blocking key per chunk and combination of ``chunk_errors`` omitted slots."""
        slot_bytes = self.slot_type.itemsize
        byte_ranges = [
            ", ".join(
                f"{(before + 1) * slot_bytes + 1}, {(after - before - 1) * slot_bytes}"
                for before, after in pairwise([chunk.start - 1, *omitted, chunk.stop])
            )
            for chunk in self.chunks
            for omitted in combinations(chunk, self.chunk_errors)
        ]

        def build_key(ranges: Column, key_index: Column) -> Column:
            pair_offsets = range(0, 2 * self.chunk_errors + 2, 2)
            parts = [
                F.substr(signature, ranges[i], ranges[i + 1]) for i in pair_offsets
            ]
            return F.xxhash64(key_index, *parts)

        return F.transform(
            F.expr(f"array(array({'), array('.join(byte_ranges)}))"), build_key
        )

    def are_near(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        """Return an ``(n_left, n_right)`` mask of signature pairs within :attr:`radius`."""
        mismatches = binary_to_matrix(left, self.slot_type)[
            :, None
        ] != binary_to_matrix(right, self.slot_type)
        return mismatches.sum(axis=2, dtype=np.uint16) <= self.radius

    def checker(self, texts: pa.Array) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a function that verifies a text's candidates by exact Jaccard similarity."""
        shingles, offsets = self.shingle_sets(texts)
        encoded = pa.array(shingles).dictionary_encode()
        sizes = np.diff(offsets)
        shingle_ids = np.split(
            encoded.indices.to_numpy().astype(np.intp), offsets[1:-1]
        )

        def verify(query: int, candidates: np.ndarray) -> np.ndarray:
            in_query = np.zeros(len(encoded.dictionary), bool)
            in_query[shingle_ids[query]] = True
            is_shared = in_query[
                np.concatenate([shingle_ids[i] for i in candidates.tolist()])
            ]
            n_shared = np.add.reduceat(
                is_shared, sizes_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            return 100 * n_shared >= self.min_percent * (
                sizes[query] + sizes[candidates] - n_shared
            )

        return verify


def near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the connected component (nulls last), and ``kept`` is
    true when it equals the row's own id. Texts that are null or have no words have no shingles and
    never match. Duplicate rows get the same result, and sharing an id alone does not link rows.
    """
    return group_similar(docs, minhash).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        "component_id",
        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one row per component, choosing the smallest id and preserving all columns.

    Texts without words are kept. Rows with the same id and text are always deduplicated.
    """
    return deduplicate_by_component(docs, group_similar(docs, minhash))
