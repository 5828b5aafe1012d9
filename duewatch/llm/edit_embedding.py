"""CGK fingerprints that embed edit distance into Hamming distance (Chakraborty et al., 2016).

A random walk scans a text from the start. At each step it emits the current character and advances
if the random bit for that step and character is set. All texts share the same random bits, so after
an edit the walks over two texts diverge until they resynchronize, then emit identical output.

Walks are sampled to give fixed-size fingerprints. Each sample is a uniformly random step of the
whole walk, chosen by reservoir sampling, so walks of similar length mostly sample the same steps.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewatch.llm.batches import (
    SLICE_BYTES,
    matrix_to_binary,
    chunk_by_size,
    to_code_points,
    binary_to_matrix,
    sizes_to_offsets,
    splitmix64,
    make_text_udf,
)
from duewatch.llm.linking import group_similar

# Large batches amortize the per-step overhead across more texts.
_WALK_BATCH_BYTES = 2**25
_MAX_STEPS_PER_PASS = 4096
_MIN_VECTORIZED_WALKS = 24
_NUM_CODE_POINTS = 0x110000


@dataclass(frozen=True)
class EditEmbedding:
    """CGK embedding with ``walks`` independent walks and ``samples`` fingerprint bytes per walk.

    Each byte is a hash of a step and its character. Equal texts have equal fingerprints, and null
    or empty text has an all-zero fingerprint.
    """

    walks: int = 8
    samples: int = 24
    seed: int = 0

    def fingerprint(self, text: Column) -> Column:
        """Return the binary fingerprint of each value in a text column."""

        def compute_fingerprints(texts: pa.Array) -> pa.Array:
            return matrix_to_binary(self.embed(texts))

        valid_text = F.coalesce(F.make_valid_utf8(text), F.lit(""))
        return make_text_udf(compute_fingerprints, "binary", _WALK_BATCH_BYTES)(
            valid_text
        )

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return a (texts, fingerprint bytes) matrix, advancing all walks in lockstep."""
        lengths = pc.utf8_length(texts).to_numpy()
        symbols = self._symbols(texts, lengths)
        order = np.argsort(-lengths)
        positions = np.tile(sizes_to_offsets(lengths + 2)[order] + 1, (self.walks, 1))
        fingerprints = np.zeros((self.walks * self.samples, len(texts)), np.uint8)
        schedule = self.schedule()
        boundaries = (
            step
            for span in pairwise(sorted(schedule))
            for step in range(*span, _MAX_STEPS_PER_PASS)
        )
        for step, next_boundary in pairwise(boundaries):
            active_indices = np.flatnonzero(symbols[positions].any(axis=0))
            if not len(active_indices):
                break
            positions = np.ascontiguousarray(positions[:, : active_indices[-1] + 1])
            for slot in schedule.get(step, ()):
                symbol = symbols[positions[slot // self.samples]].astype(np.int64)
                sample = splitmix64(step << 16 | symbol).astype(np.uint8)
                np.copyto(fingerprints[slot, : len(symbol)], sample, where=symbol > 0)
            _advance_walks(symbols, positions, self.coins(step, next_boundary - step))
        return fingerprints.T[np.argsort(order)]

    def coins(self, first_step: int, num_steps: int) -> np.ndarray:
        """Return a (steps, walks) matrix of pseudorandom 16-bit multipliers.

        A walk advances if the 16-bit product of its multiplier and symbol has the top bit set.
        """
        counters = np.arange(
            first_step * self.walks, (first_step + num_steps) * self.walks
        )
        return (
            splitmix64(counters + (self.seed << 48))
            .astype(np.uint16)
            .reshape(num_steps, self.walks)
        )

    def schedule(self) -> dict[int, list[int]]:
        """Map step ``t`` to the fingerprint bytes it replaces, each with probability 1 / (t + 1)."""
        slots_by_step = defaultdict(list)
        for slot in range(self.walks * self.samples):
            step = 0
            for random_value in splitmix64(
                ~(np.arange(64) + (slot << 8) + (self.seed << 48))
            ).tolist():
                slots_by_step[step].append(slot)
                step = (step + 1 << 64) // (random_value + 1)
        return slots_by_step

    @staticmethod
    def alphabet() -> np.ndarray:
        """Return a lookup table mapping each code point to an odd 16-bit symbol."""
        return splitmix64(np.arange(_NUM_CODE_POINTS)).astype(np.uint16) | 1

    def _symbols(self, texts: pa.Array, lengths: np.ndarray) -> np.ndarray:
        """Concatenate the texts as symbols, wrapping each in 0 sentinels that walks cannot pass."""
        alphabet = self.alphabet()
        offsets = sizes_to_offsets(lengths + 2)
        symbols = np.empty(offsets[-1], np.uint16)
        for chunk in chunk_by_size(lengths, SLICE_BYTES):
            code_points, _ = to_code_points(texts[chunk], " ")
            symbols[offsets[chunk.start] : offsets[chunk.stop]] = alphabet[code_points]
        symbols[offsets[:-1]] = symbols[offsets[1:] - 1] = 0
        return symbols


def _advance_walks(
    symbols: np.ndarray, positions: np.ndarray, multipliers: np.ndarray
) -> None:
    """Update the (walks, texts) ``positions`` in place, one step per row of ``multipliers``."""
    if positions.size >= _MIN_VECTORIZED_WALKS:
        for step_multipliers in multipliers[:, :, None]:
            positions += symbols.take(positions) * step_multipliers >= 2**15
        return
    for (walk_index, text_index), position in np.ndenumerate(positions):
        lookahead = symbols[position : position + len(multipliers)].tolist()
        offset = 0
        for multiplier in multipliers[:, walk_index].tolist():
            if lookahead[offset] * multiplier & 2**15:
                offset += 1
        positions[walk_index, text_index] += offset


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bytes in two fingerprints, or null if either is null."""

    def compute_similarity(lhs: pa.Array, rhs: pa.Array) -> pa.Array:
        both_valid = pc.and_(lhs.is_valid(), rhs.is_valid()).to_numpy(
            zero_copy_only=False
        )
        scores = np.zeros(len(both_valid))
        if both_valid.any():
            lhs, rhs = (
                binary_to_matrix(side.filter(both_valid), np.uint8)
                for side in (lhs, rhs)
            )
            scores[both_valid] = (lhs == rhs).mean(axis=1)
        return pa.array(scores, mask=~both_valid)

    return F.arrow_udf(compute_similarity, "double")(left, right)


@dataclass(frozen=True)
class EditSimilarity:
    """Matches texts that share an LSH band and are verified to be within ``max_edits`` edits.

    Banding can produce false negatives, which become more likely as edit density increases.
    """

    max_edits: int = 8
    band_bytes: int = 6
    embedding: EditEmbedding = EditEmbedding()

    slice_bytes = _WALK_BATCH_BYTES

    def __post_init__(self) -> None:
        if self.embedding.samples % self.band_bytes:
            raise ValueError("band_bytes must divide the samples of a walk")

    def sign(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return the length and fingerprint of each text."""
        return pc.utf8_length(texts).to_numpy(), matrix_to_binary(
            self.embedding.embed(texts)
        )

    def keys(self, signature: Column) -> Column:
        """Return one LSH bucket key per band."""
        size = self.embedding.walks * self.embedding.samples
        band_size = F.lit(self.band_bytes)
        starts = F.sequence(F.lit(1), F.lit(size), band_size)
        return F.transform(
            starts,
            lambda start: F.xxhash64(start, F.substr(signature, start, band_size)),
        )

    def are_near(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        """Return a (left, right) boolean matrix marking fingerprint pairs that share a band."""
        band_dtype = np.dtype(f"S{self.band_bytes}")
        return (
            binary_to_matrix(left, band_dtype)[:, None]
            == binary_to_matrix(right, band_dtype)
        ).any(axis=2)

    def checker(self, texts: pa.Array) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a function that verifies a text's candidates by full-text edit distance."""
        strings = texts.to_pylist()
        return lambda i, candidate_indices: np.array(
            [
                is_within_edit_distance(strings[i], strings[j], self.max_edits)
                for j in candidate_indices
            ]
        )


def edit_classes(
    docs: DataFrame, similarity: EditSimilarity = EditSimilarity()
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_chars`` and ``component_id`` per row.

    ``component_id`` is the smallest id in the connected component, with null ids sorted last. Null
    or empty text matches nothing. Duplicate rows get the same result, other columns are ignored,
    and empty input yields empty output.
    """
    clusters = group_similar(docs, similarity)
    return clusters.select("doc_id", F.col("size").alias("n_chars"), "component_id")


def is_within_edit_distance(left: str, right: str, limit: int) -> bool:
    """Return whether the Levenshtein distance is at most ``limit``.

    Uses the diagonal transition algorithm (Ukkonen, 1985).
    """
    target_diagonal = len(right) - len(left)
    if abs(target_diagonal) > limit:
        return False
    # Furthest position in the left text reachable on each diagonal with the current edit count.
    frontier = {0: _match_length(left, 0, right, 0)}
    for edits in range(1, limit + 1):
        prev_frontier, frontier = frontier, {}
        for diagonal in range(max(-edits, -len(left)), min(edits, len(right)) + 1):
            transitions = ((diagonal - 1, 0), (diagonal, 1), (diagonal + 1, 1))
            pos = max(
                prev_frontier[src] + delta
                for src, delta in transitions
                if src in prev_frontier
            )
            pos = min(pos, len(left), len(right) - diagonal)
            frontier[diagonal] = pos + _match_length(left, pos, right, pos + diagonal)
    return frontier[target_diagonal] == len(left)


def _match_length(left: str, left_start: int, right: str, right_start: int) -> int:
    """Return the common prefix length from the given offsets, using exponential search."""
    length, stride = 0, 1
    while stride:
        chunk = left[left_start + length : left_start + length + stride]
        if chunk and right.startswith(chunk, right_start + length):
            length, stride = length + len(chunk), 2 * stride
        else:
            stride //= 2
    return length
