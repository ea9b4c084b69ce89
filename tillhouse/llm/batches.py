"""Helpers for running NumPy code on Arrow batches, sliced to bound per-task memory usage."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.session import materialise

SLICE_BYTES = 1 << 20

Columns = Mapping[str, np.ndarray | pa.Array | list]


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> list[slice]:
    """Return consecutive row slices of at most ``limit`` bytes each, not counting a slice's last text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    slice_starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // limit, prepend=-1)
    )
    return [
        slice(start, stop)
        for start, stop in pairwise([*slice_starts.tolist(), len(texts)])
    ]


def slice_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch by the byte size of its ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"], limit)
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields name-to-column mappings, casting the output to ``schema``."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(
                [columns[name] for name in arrow_schema.names], schema=arrow_schema
            )
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to batch slices that each hold about ``limit`` bytes of the ``text`` column."""
    return map_partitions(
        df, lambda batches: map(func, slice_batches(batches, limit)), schema
    )


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Build an Arrow UDF that applies ``func`` to slices of a text column. Other columns stay in the JVM."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in text_slices(texts)]
        )

    return F.arrow_udf(apply_to_slices, return_type)


def sum_over_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
    block: int = 4096,
) -> np.ndarray:
    """Sum the vectors of length ``size`` that ``func`` returns for each partition.

    The vectors are split into blocks and summed per block on the executors, so the driver collects only one vector
    regardless of the number of partitions.
    """

    def reduce_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums = _sum_blocks(batches, block)
        yield {"block": list(sums), "values": list(sums.values())}

    sums = map_partitions(
        _shuffle_vector_blocks(df, func, size, block),
        reduce_blocks,
        "block int, values array<double>",
    ).toArrow()
    total = np.zeros((-(-size // block), block))
    total[sums["block"].to_numpy()] = list_array_to_matrix(sums["values"], block)
    return total.ravel()[:size]


def sum_and_finalise_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    finalise: Callable[[np.ndarray], np.ndarray],
    size: int,
    block: int = 4096,
) -> np.ndarray:
    """Like :func:`sum_over_partitions`, but in float32, for vectors too large to keep multiple copies in memory.

    ``finalise`` is applied to each summed block on the executors and must map zeros to zeros. The blocks are then
    streamed to the driver and written into a preallocated array.
    """

    def reduce_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums = _sum_blocks(batches, block)
        yield {
            "block": list(sums),
            "values": [
                finalise(values).astype(np.float32).tobytes()
                for values in sums.values()
            ],
        }

    blocks_df = materialise(
        map_partitions(
            _shuffle_vector_blocks(df, func, size, block),
            reduce_blocks,
            "block int, values binary",
        )
    )
    total = np.zeros((-(-size // block), block), np.float32)
    for block_id, values in blocks_df.toLocalIterator():
        total[block_id] = np.frombuffer(values, np.float32)
    return total.ravel()[:size]


def _shuffle_vector_blocks(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
    block: int,
) -> DataFrame:
    def split_into_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        blocks = np.pad(func(batches), (0, -size % block)).reshape(-1, block)
        nonzero_ids = np.flatnonzero(blocks.any(axis=1))
        yield {
            "block": nonzero_ids,
            "values": matrix_to_list_array(blocks[nonzero_ids].astype(np.float32)),
        }

    return map_partitions(
        df, split_into_blocks, "block int, values array<float>"
    ).repartition("block")


def _sum_blocks(batches: Iterator[pa.RecordBatch], block: int) -> dict[int, np.ndarray]:
    sums = {}
    for batch in batches:
        for block_id, values in zip(
            batch["block"].to_pylist(), list_array_to_matrix(batch["values"], block)
        ):
            sums[block_id] = sums.get(block_id, 0.0) + values.astype(np.float64)
    return sums


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each ``(start, length)`` pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[0::2], edges[1::2]


def lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return lists(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def list_array_to_matrix(
    list_array: pa.Array | pa.ChunkedArray, width: int
) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(-1, width)


def strings_to_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def buffers_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
    """Build a string array from UTF-8 ``data`` and ``offsets`` without copying the data."""
    offsets_buffer = pa.py_buffer(np.ascontiguousarray(offsets, np.int64))
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )
