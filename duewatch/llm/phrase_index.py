"""Positional inverted index over a corpus, with phrase and proximity search.

The index is partitioned by document. Each segment covers a few megabytes of text and has its own
posting list per term, so list sizes do not grow with the corpus, even for common terms. A search
loads the posting lists for its terms and intersects them per segment, rarest term first.

Words are runs of digits, letters a-z and non-ASCII characters, after lowercasing A-Z.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from duewatch.llm.batches import (
    to_binary_array,
    chunk_by_size,
    clean_text,
    flatten_bytes,
    concat_ranges,
    sizes_to_offsets,
    offsets_to_parent_indices,
    text_digest,
    slice_text_batches,
)
from duewatch.llm.words import NON_ALPHANUMERIC_ASCII, Words, split_words
from duewatch.runtime import broadcast_with_code, repartition_if_needed

_INDEX_SCHEMA = (
    "segment long, term string, gaps binary, "
    "document int, doc_id long, digest binary, n_words long"
)
_MATCHES_SCHEMA = (
    "segment long, document int, doc_id long, item_id string, start long, stop long"
)

_CANDIDATE_BATCH_SIZE = 2**20
_SENTINEL_POSITION = 2**31


def build_index(docs: DataFrame, segment_bytes: int = 2**23) -> DataFrame:
    """Build the inverted index, which can be written to a table once and searched repeatedly.

    Rows with a ``term`` store its delta-encoded positions (``gaps``) within a ``segment``. Other
    rows describe the segment's n-th ``document``: its ``doc_id``, text ``digest`` and ``n_words``.
    """
    schema = to_arrow_schema(StructType.fromDDL(_INDEX_SCHEMA))

    def make_batch(segment: int, num_rows: int, **columns: object) -> pa.RecordBatch:
        columns["segment"] = np.full(num_rows, segment)
        arrays = [
            columns.get(field.name, pa.nulls(num_rows, field.type)) for field in schema
        ]
        return pa.record_batch(arrays, schema=schema)

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment_ids = count(TaskContext.get().partitionId() << 32)
        for segment, batch in zip(
            segment_ids, slice_text_batches(batches, segment_bytes)
        ):
            terms, codes, offsets = split_words(batch["text"], NON_ALPHANUMERIC_ASCII)
            positions = np.sort(
                codes.astype(np.int64) << 32 | np.arange(len(codes))
            ).astype("<i4")
            term_offsets = sizes_to_offsets(np.bincount(codes))
            gaps = np.diff(positions, prepend=np.int32(0))
            gaps[term_offsets[:-1]] = positions[term_offsets[:-1]]
            yield make_batch(
                segment,
                len(terms),
                term=terms,
                gaps=to_binary_array(gaps, term_offsets),
            )
            doc_metadata = {name: batch[name] for name in ("doc_id", "digest")}
            doc_metadata["n_words"] = np.diff(offsets)
            yield make_batch(
                segment, len(batch), document=np.arange(len(batch)), **doc_metadata
            )

    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    texts = docs.select(
        doc_id, text_digest().alias("digest"), clean_text().alias("text")
    )
    return repartition_if_needed(texts).mapInArrow(index_partition, _INDEX_SCHEMA)


def indexed_documents(index: DataFrame) -> DataFrame:
    """Return the document metadata rows of an index."""
    return index.filter(F.col("document").isNotNull()).drop("term", "gaps")


def find_matches(
    index: DataFrame,
    items: DataFrame,
    window: int = 10,
    slop: int = 0,
    block_bytes: int = 2**22,
) -> DataFrame:
    """Find document spans that match ``window`` consecutive words of an item's ``text``.

    A shorter, non-empty item is treated as a single window. ``slop`` allows up to that many extra
    words within a match. Overlapping matches of an item are merged into one row with ``segment``,
    ``document``, ``doc_id``, ``item_id`` (as a string) and the zero-based word range from ``start``
    to ``stop`` (exclusive). Items are broadcast in blocks of about ``block_bytes``.
    """
    if window < 1 or slop < 0:
        raise ValueError("window must be positive, and slop not negative")
    spark = index.sparkSession
    item_id = F.col("item_id").cast("string").alias("item_id")
    items = items.select(item_id, clean_text().alias("text")).distinct()
    num_blocks = (
        items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    ) // block_bytes + 1
    schema = to_arrow_schema(StructType.fromDDL(_MATCHES_SCHEMA))

    def search_block(block_id: int) -> DataFrame:
        block = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), num_blocks) == block_id
        ).toArrow()
        words = split_words(block["text"].combine_chunks(), NON_ALPHANUMERIC_ASCII)
        windows = _Windows.of(words, block["item_id"].combine_chunks(), window)
        term_codes = pa.table(
            {"term": words.vocabulary, "code": np.arange(len(words.vocabulary))}
        )
        terms = F.broadcast(spark.createDataFrame(term_codes))
        postings = index.join(terms, "term").select("segment", "code", "gaps")
        # Rename the grouping key to avoid an ambiguous column: both sides come from the index.
        documents = (
            indexed_documents(index).drop("digest").withColumnRenamed("segment", "part")
        )
        search_fn = partial(
            _search_segment, broadcast_with_code(spark, windows), slop, schema
        )
        return (
            postings.groupBy("segment")
            .cogroup(documents.groupBy("part"))
            .applyInArrow(
                lambda lists, metadata: search_fn(lists, metadata), _MATCHES_SCHEMA
            )
        )

    return reduce(DataFrame.union, map(search_block, range(num_blocks)))


class _Windows(NamedTuple):
    """Sliding windows over a block of items: each one's item index and term codes, -1 padded."""

    item_ids: pa.Array
    items: np.ndarray
    terms: np.ndarray
    term_count: int

    @classmethod
    def of(cls, words: Words, item_ids: pa.Array, width: int) -> _Windows:
        n_words = np.diff(words.offsets)
        windows_per_item = np.maximum(n_words - width + 1, n_words > 0)
        item_indices = offsets_to_parent_indices(sizes_to_offsets(windows_per_item))
        positions = concat_ranges(words.offsets[:-1], windows_per_item)[
            :, None
        ] + np.arange(width)
        in_bounds = positions < words.offsets[item_indices + 1, None]
        terms = np.append(words.codes, np.int32(-1))[np.where(in_bounds, positions, -1)]
        return cls(item_ids, item_indices, terms, len(words.vocabulary))


class _Postings:
    """A segment's posting lists, stored as one sorted array of packed (term, position) keys."""

    def __init__(self, lists: pa.Table, term_count: int) -> None:
        lists = lists.sort_by("code")
        gaps, offsets = flatten_bytes(lists["gaps"].combine_chunks())
        gap_sums = sizes_to_offsets(gaps.view("<i4"))
        offsets = offsets // 4
        codes = lists["code"].to_numpy()
        entries = gap_sums[1:] + np.repeat(
            (codes << 32) - gap_sums[offsets[:-1]], np.diff(offsets)
        )
        self.entries = np.append(entries, np.iinfo(np.int64).max // 2)
        self.starts = np.searchsorted(entries, np.arange(term_count + 1) << 32)
        # Treat the padding term (-1) as more frequent than any real term.
        self.sizes = np.append(np.diff(self.starts), _SENTINEL_POSITION)

    def positions(self, terms: np.ndarray) -> np.ndarray:
        """Return the concatenated posting lists of the given terms."""
        return (
            self.entries[concat_ranges(self.starts[terms], self.sizes[terms])] % 2**32
        )

    def next_position(self, terms: np.ndarray, min_positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after ``min_positions``."""
        term_keys = terms.astype(np.int64) << 32
        next_entries = self.entries[
            np.searchsorted(self.entries, term_keys + min_positions)
        ]
        return np.minimum(next_entries - term_keys, _SENTINEL_POSITION)


def _search_segment(
    shared: Broadcast,
    slop: int,
    schema: pa.Schema,
    lists: pa.Table,
    documents: pa.Table,
) -> pa.Table:
    windows = shared.value
    documents = documents.sort_by("document")
    postings = _Postings(lists, windows.term_count)
    offsets = sizes_to_offsets(documents["n_words"].to_numpy())

    min_term_freqs = postings.sizes[windows.terms].min(axis=1)
    candidates = np.flatnonzero(min_term_freqs)
    results = [schema.empty_table()]
    for chunk in chunk_by_size(
        min_term_freqs[candidates] * (slop + 1), _CANDIDATE_BATCH_SIZE
    ):
        matched, starts, stops = _intersect_postings(
            postings, windows.terms[candidates[chunk]], slop
        )
        in_one_document = stops <= offsets[np.searchsorted(offsets, starts, "right")]
        spans = np.array([windows.items[candidates[chunk][matched]], starts, stops])
        items, starts, stops = _merge_overlaps(*spans[:, in_one_document])
        doc_idx = np.searchsorted(offsets, starts, "right") - 1
        columns = documents.select(["part", "document", "doc_id"]).take(doc_idx).columns
        columns += [
            windows.item_ids.take(items),
            starts - offsets[doc_idx],
            stops - offsets[doc_idx],
        ]
        results.append(pa.table(columns, schema=schema))
    return pa.concat_tables(results)


def _intersect_postings(
    postings: _Postings, terms: np.ndarray, slop: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index in ``terms``, start position and stop position of every match."""
    freq_order = np.argsort(postings.sizes[terms], axis=1)
    rarest_terms = terms[np.arange(len(terms)), freq_order[:, 0]]
    rows = offsets_to_parent_indices(sizes_to_offsets(postings.sizes[rarest_terms]))
    # Candidate starts are the rarest term's positions minus its window offset and 0 to slop words.
    starts = (postings.positions(rarest_terms) - freq_order[rows, 0])[
        :, None
    ] - np.arange(slop + 1)
    rows, starts = np.divmod(
        np.unique(((rows << 32)[:, None] + starts)[starts >= 0]), 2**32
    )

    for offsets in freq_order.T[1:]:
        term = terms[rows, offsets[rows]]
        min_positions = starts + offsets[rows]
        in_range = (term < 0) | (
            postings.next_position(term, min_positions) <= min_positions + slop
        )
        rows, starts = rows[in_range], starts[in_range]

    # Remaining candidates must also have their terms in order, with the first exactly at the start.
    stops = starts
    for column in terms.T:
        term = column[rows]
        stops = np.where(term < 0, stops, postings.next_position(term, stops) + 1)
    is_match = stops - starts <= (terms >= 0).sum(axis=1)[rows] + slop
    is_match &= postings.next_position(terms[rows, 0], starts) == starts
    return rows[is_match], starts[is_match], stops[is_match]


def _merge_overlaps(
    items: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge spans of the same item that overlap by at least one word."""
    order = np.lexsort((starts, items))
    starts = (items << 32 | starts)[order]
    stops = np.maximum.accumulate((items << 32 | stops)[order])
    is_start = starts >= np.append(0, stops)[:-1]
    return (
        starts[is_start] >> 32,
        starts[is_start] % 2**32,
        stops[np.roll(is_start, -1)] % 2**32,
    )
