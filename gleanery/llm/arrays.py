"""Vectorised helpers that process batches of text as flat NumPy arrays, avoiding per-word Python loops.

Variable-length rows are stored as a flat `values` array and an `offsets` array: row i is
`values[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Batches = Iterator[pa.RecordBatch]

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, chunk_bytes: int
) -> Batches:
    """Split batches on row boundaries into chunks with about `chunk_bytes` of `column`, to bound task memory."""
    for batch in batches:
        for start, stop in chunk_by_size(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), chunk_bytes
        ):
            yield batch.slice(start, stop - start)


def coalesce_batches(batches: Iterable[pa.RecordBatch], min_bytes: int) -> Batches:
    """Concatenate small batches until they reach `min_bytes`, to amortise per-batch overhead."""
    pending, pending_bytes = [], 0
    for batch in batches:
        pending.append(batch)
        pending_bytes += batch.nbytes
        if pending_bytes >= min_bytes:
            yield batch if len(pending) == 1 else pa.concat_batches(pending)
            pending, pending_bytes = [], 0
    if pending:
        yield pa.concat_batches(pending)


def chunk_by_size(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Return (start, stop) indices of consecutive chunks whose `sizes` sum to about `target_size`."""
    return find_key_runs(np.cumsum(sizes) // target_size)


def find_key_runs(keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return (start, stop) indices for each run of equal keys."""
    return pairwise([*np.flatnonzero(is_run_start(keys)).tolist(), len(keys)])


def is_run_start(keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first key in each run of equal keys."""
    mask = np.ones(len(keys), bool)
    mask[1:] = keys[1:] != keys[:-1]
    return mask


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each row, or 0 for empty rows."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    sums[non_empty_rows] = np.add.reduceat(values, offsets[non_empty_rows])
    return sums


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte values and offsets of a string or binary array. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from values of any item size. The inverse of `raw_bytes`."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def is_non_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def word_spans(
    in_word: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts and ends of the runs of `in_word` bytes, and per-text offsets into those runs."""
    prev_in_word = np.insert(in_word, 0, False)
    next_in_word = np.append(in_word, False)
    is_interior = prev_in_word & next_in_word
    is_interior[offsets] = False
    starts = np.flatnonzero(next_in_word ^ is_interior)
    return (
        starts,
        np.flatnonzero(prev_in_word ^ is_interior),
        np.searchsorted(starts, offsets),
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span, in 8-byte blocks."""
    blocks = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    lengths = ends - starts
    hashes = mix64(
        blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    num_tail_blocks = (lengths[long_spans] - 1) // 8
    block_offsets = 8 * concat_ranges(1, num_tail_blocks)
    span_idx = np.repeat(long_spans, num_tail_blocks)
    tail_hashes = mix64(
        blocks[starts[span_idx] + block_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - block_offsets, 8)]
    )
    hashes[long_spans] += row_sums(
        mix64(tail_hashes + block_offsets.view(np.uint64)),
        lengths_to_offsets(num_tail_blocks),
    )
    return mix64(hashes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a pseudorandom permutation of the 64-bit integers."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def sum_over_tasks(
    df: DataFrame, accumulate: Callable[[np.ndarray, Batches], None], shape: tuple
) -> np.ndarray:
    """Call `accumulate` with a zeroed array and each partition's batches, and return the sum of the arrays.

    Spark computes the element-wise sum, so only one array is collected regardless of the number of tasks.
    """

    def aggregate_partition(batches: Batches) -> Batches:
        partial_sums = np.zeros(shape)
        accumulate(partial_sums, batches)
        nonzero_idx = np.flatnonzero(partial_sums)
        yield pa.record_batch(
            {"cell": nonzero_idx, "value": partial_sums.ravel()[nonzero_idx]}
        )

    partials_df = df.mapInArrow(aggregate_partition, "cell bigint, value double")
    sums = partials_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(shape)
    total.ravel()[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return total
