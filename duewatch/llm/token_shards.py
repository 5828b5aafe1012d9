"""Store a corpus as one token id stream, in Re-Pair-compressed shards that support random access.

A token store is a directory with two Parquet tables:

* ``shards`` has one row per group of consecutive documents: their ids and token counts, plus the
  grammar's rules, expansion lengths and top-level sequence, each bit-packed at minimum width.
* ``index`` has one row per shard: its ``start`` offset in the stream and its ``n_tokens``. It is
  written last, so its presence marks the store as complete.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from duewatch.llm.batches import (
    to_binary_array,
    select_id_and_text,
    sizes_to_offsets,
    slice_text_batches,
)
from duewatch.llm.pieces import LibraryEncoder
from duewatch.llm.repair import Grammar, compress
from duewatch.operators.ordering import with_running_totals
from duewatch.runtime import broadcast_with_code

_SHARDS_SCHEMA = (
    "shard long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
    "terminals int, rules binary, rule_lengths binary, sequence binary"
)
_INDEX_SCHEMA = "shard long, start long, n_tokens long"


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_bytes: int = 2**21,
) -> None:
    """Tokenize the documents, append ``end_id`` to each, and write them to a new directory.

    Documents are sorted by ascending ``doc_id`` with nulls last, and ties are broken by text. A
    null or empty text is stored as just ``end_id``. Each shard holds whole documents totalling
    about ``shard_bytes`` of text. The texts are shuffled once, to range-partition them by id.
    """
    spark = docs.sparkSession
    encoder = broadcast_with_code(spark, LibraryEncoder(tokenizer_path))
    schema = to_arrow_schema(StructType.fromDDL(_SHARDS_SCHEMA))

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_ids = count(TaskContext.get().partitionId() << 32)
        for shard_id, batch in zip(shard_ids, slice_text_batches(batches, shard_bytes)):
            ids, offsets = encoder.value.encode(batch["text"])
            grammar = compress(np.insert(ids, offsets[1:], end_id))
            shard = {
                "shard": shard_id,
                "n_tokens": len(ids) + len(batch),
                "doc_ids": batch["doc_id"].to_pylist(),
                "doc_tokens": np.diff(offsets) + 1,
                "terminals": grammar.terminals,
                "rules": pack_bits(grammar.rules.ravel()),
                "rule_lengths": pack_bits(grammar.rule_lengths),
                "sequence": pack_bits(grammar.sequence),
            }
            yield pa.RecordBatch.from_pylist([shard], schema)

    # A text prefix reduces skew from frequently repeated ids while keeping the range bounds small.
    sort_keys = [F.asc_nulls_last("doc_id"), F.substring("text", 1, 64)]
    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys, "text")
    )
    sorted_docs.mapInArrow(build_shards, _SHARDS_SCHEMA).write.parquet(f"{path}/shards")

    sizes = (
        spark.read.schema(_SHARDS_SCHEMA)
        .parquet(f"{path}/shards")
        .select("shard", "n_tokens")
    )
    totals = with_running_totals(sizes, [], ["shard"], ["n_tokens"])
    start = (F.col("n_tokens_so_far") - F.col("n_tokens")).alias("start")
    totals.select("shard", start, "n_tokens").write.parquet(f"{path}/index")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and ``ids``.

    Token ids are encoded as little-endian unsigned 32-bit integers for ``numpy.frombuffer``.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, grammar in _deserialize_grammars(batches):
            offsets = sizes_to_offsets(shard["doc_tokens"])
            columns = {
                "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                "start": shard["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary_array(grammar.expand().astype("<u4"), offsets),
            }
            yield pa.record_batch(columns)

    shards = _read_shards(spark, path, _read_index(spark, path))
    return shards.mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Read the tokens in ``[start, stop)``, returning ``start`` and ``ids`` per overlapping shard.

    Only overlapping shards are read, and only the rules that cover the range are expanded.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, grammar in _deserialize_grammars(batches):
            slice_start = max(start, shard["start"])
            ids = grammar.expand(slice_start - shard["start"], stop - shard["start"])
            yield pa.record_batch(
                {"start": [slice_start], "ids": [ids.astype("<u4").tobytes()]}
            )

    shard_stop = F.col("start") + F.col("n_tokens")
    overlaps_range = F.greatest("start", F.lit(start)) < F.least(
        shard_stop, F.lit(stop)
    )
    pruned_index = _read_index(spark, path).filter(overlaps_range)
    min_id, max_id = pruned_index.agg(F.min("shard"), F.max("shard")).first()
    shards = _read_shards(spark, path, pruned_index).filter(
        F.col("shard").between(min_id, max_id)
    )
    return shards.mapInArrow(decode, "start long, ids binary")


def pack_bits(values: np.ndarray) -> bytes:
    """Pack non-negative integers as an 8-byte count and bit planes, least significant first."""
    bit_width = int(values.max(initial=0)).bit_length()
    planes = [
        np.packbits(values & (1 << bit) != 0).tobytes() for bit in range(bit_width)
    ]
    return b"".join([len(values).to_bytes(8, "little"), *planes])


def unpack_bits(packed: bytes) -> np.ndarray:
    """Unpack integers encoded by :func:`pack_bits`."""
    values = np.zeros(int.from_bytes(packed[:8], "little"), np.int32)
    planes = np.frombuffer(packed, np.uint8)[8:].reshape(
        -1, max(1, (len(values) + 7) // 8)
    )
    for plane in planes[::-1]:
        values <<= 1
        values |= np.unpackbits(plane, count=len(values))
    return values


def _read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")


def _read_shards(spark: SparkSession, path: str, index: DataFrame) -> DataFrame:
    shards = spark.read.schema(_SHARDS_SCHEMA).parquet(f"{path}/shards")
    return shards.join(index.select("shard", "start"), "shard")


def _deserialize_grammars(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, Grammar]]:
    for batch in batches:
        for i in range(len(batch)):
            (shard,) = batch[i : i + 1].to_pylist()
            rules = unpack_bits(shard["rules"]).reshape(-1, 2)
            lengths = unpack_bits(shard["rule_lengths"])
            sequence = unpack_bits(shard["sequence"])
            yield shard, Grammar(shard["terminals"], rules, lengths, sequence)
