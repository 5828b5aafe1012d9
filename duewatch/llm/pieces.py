"""Fast batch tokenization that encodes each distinct piece of text only once.

Texts are split into pieces at guaranteed pre-token boundaries. Most pieces are single words, so
they nearly always hit the worker's cache.
"""

from __future__ import annotations

import json
import os
from functools import cached_property
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from duewatch.llm.batches import to_binary_array, flatten_bytes, sizes_to_offsets
from duewatch.llm.words import hash_values

# Pre-tokenizer patterns for byte-level BPE and end-of-word BPE. Splitting is safe for both.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Normalizers that give the same result whether applied to a whole text or piece by piece.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

# Per-worker size limit for cached pieces and their token ids. Fits about two million words.
MAX_CACHE_BYTES = 80 * 2**20

_PIECES_PER_CALL = 128


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class PieceEncoder:
    """Base encoder that splits texts into pieces and caches each piece's token ids.

    A broadcast encoder is deserialized once per worker, so its cache is reused across tasks.
    """

    def __init__(self, cuts_are_safe: bool) -> None:
        self.cuts_are_safe = cuts_are_safe
        self._memory = _PieceCache()

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the start offset of each piece."""
        raise NotImplementedError

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the start offset of each text."""
        data, offsets = flatten_bytes(texts)
        is_split = (
            _safe_split_mask(data)
            if self.cuts_are_safe
            else np.zeros(len(data) + 1, bool)
        )
        is_split[offsets] = True
        split_offsets = np.flatnonzero(is_split)
        pieces = to_binary_array(data, split_offsets).dictionary_encode()
        packed_ids, indices = self._look_up(pieces.dictionary)
        ids, starts = flatten_bytes(packed_ids.take(indices).take(pieces.indices))
        return ids.view(np.int32), starts[np.searchsorted(split_offsets, offsets)] // 4

    def _look_up(self, pieces: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return packed ids and each distinct piece's index into them, encoding cache misses."""
        hashes = hash_values(pieces)
        hits, packed_ids = self._memory.find(pieces, hashes)
        misses = np.delete(np.arange(len(pieces)), hits)
        if len(misses):
            uncached = pieces.take(misses)
            ids, offsets = self.encode_pieces(
                uncached.to_numpy(zero_copy_only=False).tolist()
            )
            encoded = to_binary_array(ids.astype(np.int32), offsets)
            self._memory.add(uncached, hashes[misses], encoded)
            packed_ids = pa.concat_arrays([packed_ids, encoded])
        indices = np.empty(len(pieces), np.intp)
        indices[np.append(hits, misses)] = np.arange(len(pieces))
        return packed_ids.cast(pa.large_binary()), indices


class _PieceCache:
    """Cache of packed token ids by piece, with a sorted hash index for vectorized lookups."""

    def __init__(self) -> None:
        self._pieces = self._ids = pa.array([], pa.binary())
        self._hashes = np.zeros(0, np.uint64)
        self._entries = np.zeros(0, np.int32)

    def find(self, pieces: pa.Array, hashes: np.ndarray) -> tuple[np.ndarray, pa.Array]:
        """Return the indices and token ids of cached pieces, ruling out hash collisions."""
        order = np.argsort(hashes)
        positions = np.searchsorted(self._hashes, hashes[order])
        positions = positions[positions < len(self._hashes)]
        is_hit = self._hashes[positions] == hashes[order[: len(positions)]]
        hits = order[: len(positions)][is_hit]
        entries = self._entries[positions[is_hit]]
        is_equal = np.array(
            pc.equal(pieces.take(hits), self._pieces.take(entries)), bool
        )
        return hits[is_equal], self._ids.take(entries[is_equal])

    def add(self, pieces: pa.Array, hashes: np.ndarray, ids: pa.Array) -> None:
        """Cache new pieces. When full, evict the newer half, since frequent pieces appear early."""
        order = np.argsort(hashes)
        positions = np.searchsorted(self._hashes, hashes[order])
        self._hashes = np.insert(self._hashes, positions, hashes[order])
        self._entries = np.insert(self._entries, positions, len(self._pieces) + order)
        self._pieces = pa.concat_arrays([self._pieces, pieces])
        self._ids = pa.concat_arrays([self._ids, ids])
        while self._pieces.nbytes + self._ids.nbytes > MAX_CACHE_BYTES:
            half = len(self._pieces) // 2
            self._pieces, self._ids = self._pieces[:half], self._ids[:half]
            keep_mask = self._entries < half
            self._hashes, self._entries = (
                self._hashes[keep_mask],
                self._entries[keep_mask],
            )


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Mark split points: a space or newline after non-whitespace, a comma or period after a-z."""
    padded = np.concatenate([np.zeros(3, np.uint8), data, np.zeros(1, np.uint8)])
    byte = padded[3:]
    prev1 = padded[2:-1]
    prev2 = padded[1:-2]
    prev3 = padded[:-3]
    # In UTF-8, all non-ASCII whitespace starts with one of the bytes C2, E1, E2 and E3.
    after_non_space = (prev1 > 0x20) & (prev2 != 0xC2) & (prev3 - np.uint8(0xE1) > 2)
    after_letter = prev1 - np.uint8(ord("a")) < 26
    is_space = (byte == ord(" ")) | (byte == ord("\n"))
    return (
        is_space & after_non_space
        | ((byte == ord(",")) | (byte == ord("."))) & after_letter
    )


class LibraryEncoder(PieceEncoder):
    """Encoder for a ``tokenizers`` JSON file that never inserts special tokens, pads or truncates.

    A special token's string in the input is encoded as that token, matching the library's default.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            self.definition = file.read()
        config = json.loads(self.definition)
        self.added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        super().__init__(_supports_splitting(config))
        self.keeps_bytes = self.cuts_are_safe and _is_byte_level(config)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The underlying tokenizer, built lazily and single-threaded since a task has one core."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """The byte length of each token in a byte-level vocabulary, indexed by token id."""
        sizes = {
            token_id: len(token)
            for token, token_id in self.tokenizer.get_vocab().items()
        }
        sizes |= {
            token_id: len(token.encode())
            for token, token_id in self.added_tokens.items()
        }
        return np.bincount(list(sizes), list(sizes.values())).astype(np.int64)

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        if self.keeps_bytes:
            return self._encode_joined(pieces)
        starts = range(0, len(pieces), _PIECES_PER_CALL)
        texts = [piece.decode() for piece in pieces]
        delimited = np.concatenate(
            [self._marked(texts[i : i + _PIECES_PER_CALL]) for i in starts]
        )
        ends = np.flatnonzero(delimited < 0)
        return delimited[delimited >= 0], np.append(0, ends - np.arange(len(ends)))

    def _encode_joined(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode pieces concatenated at safe split points, recovering offsets from byte lengths."""
        data = b"".join(pieces)
        offsets = sizes_to_offsets(list(map(len, pieces)))
        is_break = ~_safe_split_mask(np.frombuffer(data, np.uint8))[offsets]
        is_break[::_PIECES_PER_CALL] = is_break[-1] = True
        texts = (
            data[start:stop].decode()
            for start, stop in pairwise(offsets[is_break].tolist())
        )
        ids = np.fromiter(
            chain.from_iterable(self._ids([text])[0] for text in texts), np.int32
        )
        return ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)

    def _marked(self, pieces: list[str]) -> np.ndarray:
        """Return the token ids of the pieces, with a -1 delimiter after each piece.

        The library encodes the text between special tokens independently, so joining on a special
        token that appears in no piece lets one call encode them all.
        """
        text = "".join(pieces)
        for separator, separator_id in self.added_tokens.items():
            if self.cuts_are_safe and separator not in text:
                ids = np.array(self._ids([separator.join([*pieces, ""])])[0])
                if np.count_nonzero(ids == separator_id) == len(pieces):
                    return np.where(ids == separator_id, -1, ids)
        return np.concatenate([[*ids, -1] for ids in self._ids(pieces)])

    def _ids(self, texts: list[str]) -> list[list[int]]:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


def _is_byte_level(config: dict) -> bool:
    """Return whether the tokens reproduce the input exactly, with one character per byte."""
    model = config["model"]
    return (
        config["normalizer"] is None
        and (config["pre_tokenizer"]["type"], model.get("type")) == ("ByteLevel", "BPE")
        and not (model["continuing_subword_prefix"] or model["end_of_word_suffix"])
        and all(char in model["vocab"] for char in ByteLevel.alphabet())
    )


def _supports_splitting(config: dict) -> bool:
    """Return whether every tokenizer component is known not to operate across split points."""

    def get_steps(key: str, sequence_key: str) -> list[dict]:
        return config[key].get(sequence_key, [config[key]]) if config[key] else []

    match get_steps("pre_tokenizer", "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            is_safe_pre_tokenizer = True
        case [
            {
                "type": "Split",
                "pattern": pattern,
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False},
        ]:
            is_safe_pre_tokenizer = pattern == {"Regex": WORD_PATTERN}
        case _:
            is_safe_pre_tokenizer = False
    return (
        is_safe_pre_tokenizer
        and all(
            step in _LOCAL_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and not any(
            set(token["content"]) & set(" \n,.")
            or any(
                token[option]
                for option in ("lstrip", "rstrip", "single_word", "normalized")
            )
            for token in config["added_tokens"]
        )
    )
