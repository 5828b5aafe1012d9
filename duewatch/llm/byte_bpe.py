"""Byte-level BPE encoding and decoding, using a hierarchical-bitmap priority queue of merge ranks.

The segments of a pre-token form a linked list. Each mergeable adjacent pair is queued in the bucket
for its rank, and find-first-set on a tree of bitmaps locates the lowest non-empty bucket. Merges
never rescan the pre-token, so a run of a million letters costs no more per byte than a short word.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewatch.llm.batches import (
    to_binary_array,
    chunk_by_size,
    flatten_bytes,
    select_id_and_text,
    to_list_array,
    map_texts,
    sizes_to_offsets,
)
from duewatch.llm.pieces import BYTE_LEVEL_PATTERN, PieceEncoder
from duewatch.runtime import broadcast_with_code, repartition_if_needed

# Short pre-tokens are batched into one queue, up to this many bytes.
_BYTES_PER_QUEUE = 2**16


def encode_documents(
    docs: DataFrame,
    ranks_path: str,
    pattern: str = BYTE_LEVEL_PATTERN,
    round_trip: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` per row, plus ``decoded`` bytes if ``round_trip`` is set.

    ``ranks_path`` is a ``.tiktoken`` file. Each match of ``pattern`` is encoded separately, with no
    special tokens. Null or empty text yields no ids. Rows are encoded independently.
    """
    broadcast_codec = broadcast_with_code(
        docs.sparkSession, BytePairCodec.load(ranks_path, pattern)
    )

    def encode(texts: pa.Array) -> list[pa.Array]:
        ids = to_list_array(*broadcast_codec.value.encode(texts))
        return [ids, broadcast_codec.value.decode(ids)] if round_trip else [ids]

    output_ddl = "ids array<int>, decoded binary" if round_trip else "ids array<int>"
    return map_texts(
        repartition_if_needed(select_id_and_text(docs)), encode, output_ddl
    )


def decode_ids(ids: Column, ranks_path: str) -> Column:
    """Decode a column of token id arrays. A null array yields empty bytes; an unknown id raises."""
    codec = BytePairCodec.load(ranks_path)

    def decode(id_lists: pa.Array) -> pa.Array:
        return codec.decode(id_lists)

    return F.arrow_udf(decode, "binary")(ids)


class RankQueue:
    """Priority queue of merge positions, ordered by ascending rank and then by position."""

    def __init__(self, rank_count: int) -> None:
        self._buckets: dict[int, list[int]] = defaultdict(list)
        self._sorted_sizes: dict[int, int] = {}
        self._floor = 0
        # Level 0 has one bit per bucket; each higher level has one bit per word of the level below.
        self._levels = [[0] * (rank_count // 64 + 1)]
        while len(self._levels[-1]) > 1:
            self._levels.append([0] * (len(self._levels[-1]) // 64 + 1))

    def push(self, rank: int, position: int) -> None:
        """Enqueue a position. Safe while draining, except for the most recently yielded rank."""
        bucket = self._buckets[rank]
        if not bucket:
            self._floor = min(self._floor, rank)
            self._flip(rank)
        bucket.append(position)

    def drain(self) -> Iterator[tuple[int, int]]:
        """Pop and yield every ``(rank, position)``, including those pushed during iteration."""
        while self._levels[-1][0]:
            self._floor = rank = self._lowest()
            bucket = self._buckets[rank]
            # A bucket preempted by a lower rank is still sorted, unless it has grown since.
            if self._sorted_sizes.get(rank) != len(bucket):
                bucket.sort(reverse=True)
            while bucket and self._floor == rank:
                yield rank, bucket.pop()
            self._sorted_sizes[rank] = len(bucket)
            if not bucket:
                self._flip(rank)

    def _lowest(self) -> int:
        index = 0
        for level in reversed(self._levels):
            word = level[index]
            index = 64 * index + (word & -word).bit_length() - 1
        return index

    def _flip(self, index: int) -> None:
        """Toggle a bucket's bit, propagating upward as long as no other bit in the word is set."""
        for level in self._levels:
            index, bit = index >> 6, 1 << (index & 63)
            level[index] ^= bit
            if level[index] & ~bit:
                return


class BytePairCodec(PieceEncoder):
    """Byte-level BPE codec in which each token's id is also its merge rank."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = BYTE_LEVEL_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        super().__init__(cuts_are_safe=pattern == BYTE_LEVEL_PATTERN)
        self.ranks = dict(ranks)
        self.pattern = regex.compile(pattern)
        id_to_token = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        )

    @classmethod
    def load(cls, path: str, pattern: str = BYTE_LEVEL_PATTERN) -> BytePairCodec:
        """Load a vocabulary file with one Base64-encoded token and its rank per line."""
        with open(path, "rb") as file:
            entries = [line.split() for line in file if line.strip()]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        tokens = self.tokens.take(id_lists.flatten())
        if tokens.null_count:
            raise ValueError("some ids are null or not in the vocabulary")
        data, offsets = flatten_bytes(tokens)
        return to_binary_array(
            data, offsets[sizes_to_offsets(id_lists.value_lengths().fill_null(0))]
        )

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        pretokens, piece_offsets = [], [0]
        for piece in pieces:
            pretokens += [
                match[0].encode() for match in self.pattern.finditer(piece.decode())
            ]
            piece_offsets.append(len(pretokens))
        sizes = np.fromiter(map(len, pretokens), np.int64)
        chunks = chunk_by_size(sizes, _BYTES_PER_QUEUE)
        tokens = [token for chunk in chunks for token in self.merge(pretokens[chunk])]
        token_offsets = sizes_to_offsets(np.fromiter(map(len, tokens), np.int64))
        ids = np.fromiter(map(self.ranks.get, tokens), np.int32)
        return ids, np.searchsorted(
            token_offsets, sizes_to_offsets(sizes)[piece_offsets]
        )

    def merge(self, pretokens: list[bytes]) -> Iterator[bytes]:
        """Apply BPE merges and yield the tokens. Pre-tokens in the vocabulary are not split."""
        data = b"".join(pretokens)
        get_rank = self.ranks.get
        queue = RankQueue(len(self.tokens))
        push = queue.push
        # Segments are indexed by start offset. A pre-token's first segment has no predecessor.
        next_start: list[int] = list(range(1, len(data) + 2))
        prev_start: list[int | None] = list(range(-1, len(data)))
        # Rank of the pair starting at each segment. Queue entries with any other rank are stale.
        pair_ranks: list[int | None] = [None] * len(data)

        start, prev_start[0] = 0, None
        for pretoken in filter(None, pretokens):
            stop = start + len(pretoken)
            if pretoken in self.ranks:
                next_start[start] = stop
            else:
                for left in range(start, stop - 1):
                    pair_ranks[left] = rank = get_rank(data[left : left + 2])
                    if rank is not None:
                        push(rank, left)
            start, prev_start[stop] = stop, None

        for rank, left in queue.drain():
            if pair_ranks[left] != rank:
                continue
            right = next_start[left]
            next_start[left] = stop = next_start[right]
            pair_ranks[left] = pair_ranks[right] = None
            if prev_start[stop] is not None:
                prev_start[stop] = left
                pair_ranks[left] = rank = get_rank(data[left : next_start[stop]])
                if rank is not None:
                    push(rank, left)
            if (previous := prev_start[left]) is not None:
                pair_ranks[previous] = rank = get_rank(data[previous:stop])
                if rank is not None:
                    push(rank, previous)

        start = 0
        while start < len(data):
            yield data[start : next_start[start]]
            start = next_start[start]
