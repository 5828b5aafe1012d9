"""Vectorized helpers for moving text between Spark and NumPy in size-bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Keep slices small: intermediate arrays are tens of times larger than the input text.
SLICE_BYTES = 2**21

# Maps a slice of texts to output columns, each with one value per text.
TextFunction = Callable[[pa.Array], Sequence]


def clean_text(col_name: str = "text") -> Column:
    """Return the column as valid UTF-8, with nulls replaced by empty strings."""
    return F.coalesce(F.make_valid_utf8(col_name), F.lit(""))


def text_digest() -> Column:
    """Return the SHA-256 digest of the ``text`` column, truncated to 128 bits."""
    return F.unhex(F.substring(F.sha2(F.coalesce("text", F.lit("")), 256), 1, 32))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select the operator input columns: ``doc_id`` and a non-null ``text``."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), clean_text().alias("text")
    )


def map_texts(
    df: DataFrame, func: TextFunction, output_ddl: str, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Replace the ``text`` column with the output of ``func``, whose schema is ``output_ddl``."""
    schema = StructType([*df.drop("text").schema, *StructType.fromDDL(output_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, slice_bytes):
            arrays = [*batch.drop_columns("text").columns, *func(batch["text"])]
            yield pa.record_batch(arrays, schema=arrow_schema)

    return df.mapInArrow(process_batches, schema)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to size-bounded slices of a text column."""

    def process_batch(texts: pa.Array) -> pa.Array:
        chunks = chunk_by_size(pc.binary_length(texts).to_numpy(), slice_bytes)
        return pa.concat_arrays([func(texts[chunk]) for chunk in chunks])

    return F.arrow_udf(process_batch, return_type)


def slice_text_batches(
    batches: Iterator[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``slice_bytes`` of ``text``, preserving row order."""
    for batch in batches:
        for chunk in chunk_by_size(
            pc.binary_length(batch["text"]).to_numpy(), slice_bytes
        ):
            yield batch[chunk]


def chunk_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Group consecutive items into chunks. Only a chunk's last item can push it over ``limit``."""
    starts = np.flatnonzero(run_start_mask(sizes_to_offsets(sizes)[:-1] // limit))
    return [
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    ]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort non-negative 64-bit integers and return them with their original indices."""
    index_bits = len(values).bit_length()
    if int(values.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(values, kind="stable")
        return values[order], order
    # Pack the indices into the low bits: a plain sort is several times faster than argsort.
    packed = values << index_bits
    packed |= np.arange(len(values))
    packed.sort()
    return packed >> index_bits, packed & 2**index_bits - 1


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent item for each element of a flattened array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting the buffer of ``data`` at the given element offsets."""
    byte_offsets = np.asarray(offsets, np.int64) * data.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(byte_offsets) - 1, buffers
    ).cast(pa.binary())


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    """Serialize each row of a matrix as one binary value."""
    return to_binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def binary_to_matrix(values: pa.Array, dtype: np.dtype) -> np.ndarray:
    """Deserialize the output of :func:`matrix_to_binary`. Requires at least one value."""
    return flatten_bytes(values)[0].view(dtype).reshape(len(values), -1)


def to_list_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a list array by splitting ``data`` at the given offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), data)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash each integer to 64 well-mixed bits using the SplitMix64 output function."""
    hashes = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= np.uint64(multiplier)
    return hashes ^ (hashes >> np.uint64(31))


def to_code_points(texts: pa.Array, padding: str) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text on both sides and return the concatenated code points and their offsets."""
    padded = [f"{padding}{text}{padding}" for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    return code_points, sizes_to_offsets([len(text) for text in padded])
