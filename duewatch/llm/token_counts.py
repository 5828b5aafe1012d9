"""Exact token counts for texts of any size, computed by encoding and merging overlapping chunks.

A tokenizer splits a text into pre-tokens from left to right and encodes each independently, so
chunking can only affect tokens near the ends of a chunk. If two adjacent chunks produce the same
ids at the same offsets for two consecutive pre-tokens, both well inside their overlap, the chunks
are aligned and can be merged at the boundary between those pre-tokens. If any overlap has no such
boundary, the text is re-chunked with wider overlaps.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Encoding

from duewatch.llm.batches import select_id_and_text, map_texts, slice_text_batches
from duewatch.llm.pieces import LibraryEncoder
from duewatch.runtime import (
    materialize,
    scratch_tables,
    broadcast_with_code,
    repartition_if_needed,
)

_WIDENING_FACTOR = 4

# Maps each boundary's signature to the number of tokens dropped when merging at that boundary.
_BOUNDARIES_TYPE = pa.map_(pa.int64(), pa.int64())


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``n_chunks`` for each document.

    The count matches the ``tokenizers`` library on the full text without adding special tokens, and
    is 0 for a null or empty text. Chunks of long texts are distributed across all tasks. A text
    whose overlaps never align, such as one very long word, is eventually encoded as a single chunk.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("overlap_chars must be positive and at most chunk_chars")
    spark = docs.sparkSession
    encoder = broadcast_with_code(spark, LibraryEncoder(tokenizer_path))
    texts = select_id_and_text(docs)
    fits_in_one_chunk = F.octet_length("text") <= chunk_chars + overlap_chars

    def count_unchunked(chunks: pa.Array) -> list:
        _, offsets = encoder.value.encode(chunks)
        return [
            pc.binary_length(chunks),
            np.diff(offsets),
            np.ones(len(chunks), np.int64),
        ]

    schema = "n_bytes long, n_tokens long, n_chunks long"
    results = [
        map_texts(
            repartition_if_needed(texts.filter(fits_in_one_chunk)),
            count_unchunked,
            schema,
        )
    ]
    with scratch_tables(spark) as checkpoint:
        metadata_cols = {
            "row": F.monotonically_increasing_id(),
            "n_bytes": F.octet_length("text"),
        }
        pending = checkpoint(
            texts.filter(~fits_in_one_chunk).withColumns(metadata_cols)
        )
        while not pending.isEmpty():
            chunks = checkpoint(
                _chunk_and_encode(pending, encoder, chunk_chars, overlap_chars)
            )
            merged = materialize(
                _merge_chunk_counts(chunks).join(pending.drop("text"), "row")
            )
            results.append(merged.filter("aligned").drop("row", "aligned"))
            unaligned = merged.filter(~F.col("aligned"))
            if unaligned.isEmpty():
                break
            pending = checkpoint(pending.join(unaligned, "row", "semi"))
            overlap_chars *= _WIDENING_FACTOR
            chunk_chars = max(chunk_chars, overlap_chars)
    return reduce(DataFrame.unionByName, results)


def _chunk_and_encode(
    texts: DataFrame, encoder: Broadcast, stride: int, overlap: int
) -> DataFrame:
    """Return each chunk's token count and the boundaries in its ``head`` and ``tail`` overlaps."""

    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "row": row_id,
                        "chunk": index,
                        "text": text[start : start + stride + overlap],
                    }
                    for row_id, text in zip(
                        batch["row"].to_pylist(), batch["text"].to_pylist()
                    )
                    for index, start in enumerate(
                        range(0, max(len(text) - overlap, 1), stride)
                    )
                ]
            )

    chunks = texts.select("row", "text").mapInArrow(
        split_into_chunks, "row long, chunk long, text string"
    )
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return map_texts(
        chunks.repartition(num_partitions, "row", "chunk"),
        partial(_encode_chunks, encoder, stride, overlap),
        "n_tokens long, head map<long, long>, tail map<long, long>",
    )


def _encode_chunks(
    encoder: Broadcast, stride: int, overlap: int, chunks: pa.Array
) -> list:
    # Leave a margin because a chunk may start or end in the middle of a special token.
    margin = max(map(len, encoder.value.added_tokens), default=1)
    counts, heads, tails = [], [], []
    for chunk in chunks.to_pylist():
        encoding = encoder.value.tokenizer.encode(chunk, add_special_tokens=False)
        ids = encoding.ids
        counts.append(len(ids))
        heads.append(_find_boundaries(encoding, ids, margin, overlap - margin))
        tail = _find_boundaries(
            encoding, ids, stride + margin, stride + overlap - margin
        )
        tails.append(
            [(signature, len(ids) - token_offset) for signature, token_offset in tail]
        )
    return [
        counts,
        pa.array(heads, _BOUNDARIES_TYPE),
        pa.array(tails, _BOUNDARIES_TYPE),
    ]


def _find_boundaries(
    encoding: Encoding, ids: list[int], start: int, stop: int
) -> list[tuple[int, int]]:
    """Find the boundaries between complete pre-tokens within a character range.

    Returns ``(signature, token_offset)`` pairs. The signature hashes the ids and offsets of the two
    adjacent pre-tokens, and the token offset is the number of tokens before the boundary.
    """
    indices = range(len(ids))
    first = bisect_left(indices, start, key=lambda i: encoding.token_to_chars(i)[0])
    last = bisect_left(indices, stop, key=lambda i: encoding.token_to_chars(i)[1])
    word_ids = [encoding.token_to_word(i) for i in indices[first:last]]
    token_spans = [(ids[i], *encoding.token_to_chars(i)) for i in indices[first:last]]
    relative_spans = np.array(token_spans, np.int64).reshape(-1, 3) - (0, start, start)
    boundaries = (np.flatnonzero(np.diff(word_ids)) + 1).tolist()
    signatures = {
        xxhash.xxh3_64_intdigest(relative_spans[left:right].tobytes())
        >> 1: first + boundary
        for left, boundary, right in zip(boundaries, boundaries[1:], boundaries[2:])
    }
    return list(signatures.items())


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Sum tokens per text without double-counting overlaps, and flag whether all ``aligned``."""
    previous_tails = chunks.select("row", (F.col("chunk") + 1).alias("chunk"), "tail")
    boundary = F.get(F.array_intersect(F.map_keys("tail"), F.map_keys("head")), 0)
    duplicate_count = F.try_element_at("tail", boundary) + F.try_element_at(
        "head", boundary
    )
    return (
        chunks.drop("tail")
        .join(previous_tails, ["row", "chunk"], "left")
        .withColumn(
            "cut_off", F.when(F.col("chunk") == 0, 0).otherwise(duplicate_count)
        )
        .groupBy("row")
        .agg(
            F.sum(F.col("n_tokens") - F.col("cut_off")).alias("n_tokens"),
            F.count("*").alias("n_chunks"),
            F.every(F.col("cut_off").isNotNull()).alias("aligned"),
        )
    )
