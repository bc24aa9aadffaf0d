"""Shuffle keyed arrays between numbered blocks as a few large rows, for workloads with one entry per token.

The arrays are opaque to Spark, so each is packed as one binary value in a struct whose field name is its
NumPy dtype. An array column would be converted element by element on every shuffle, write and read.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from curbcast.llm.batches import lengths_to_offsets, find_run_starts, utf8_bytes
from curbcast.session import get_task_count

BLOCK = "block"
SENDER = "sender"

INTS, LONGS, FLOATS, DOUBLES = (
    f"struct<{dtype}: binary>" for dtype in ("int32", "int64", "float32", "float64")
)

# Each block gets its own task, up to this multiple of the session's shuffle partition count.
MAX_TASK_WAVES = 2

# Light blocks (one entry per word, repeated pair or document) take less time to process than a task takes to launch.
LIGHT_BLOCKS_PER_TASK = 6


def assign_blocks(keys: np.ndarray, n_blocks: int) -> np.ndarray:
    """Range-partition signed 64-bit hashes into equal-width blocks, so block order follows key order."""
    return (((keys >> 32) + (1 << 31)) * n_blocks >> 32).astype(
        np.min_scalar_type(n_blocks)
    )


def pack_block_row(block: int, **arrays: np.ndarray) -> pa.Table:
    """Pack a block's arrays into a single row."""
    packed = {
        name: _pack_arrays([0, len(values)], values) for name, values in arrays.items()
    }
    return pa.table({BLOCK: pa.array([block], pa.int32()), **packed})


def pack_by_block(blocks: np.ndarray, **arrays: np.ndarray) -> pa.RecordBatch:
    """Pack entries into one row per destination block, preserving input order within each block."""
    order = np.argsort(blocks, kind="stable")
    starts = find_run_starts(blocks[order])
    bounds = np.append(starts, len(order))
    packed = {
        name: _pack_arrays(bounds, values[order]) for name, values in arrays.items()
    }
    return pa.record_batch({BLOCK: blocks[order[starts]].astype(np.int32), **packed})


def unpack_arrays(rows: pa.Table | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Unpack each named column into one NumPy array, concatenated across its non-null rows."""

    def unpack_column(column: pa.ChunkedArray) -> np.ndarray:
        chunks = [
            utf8_bytes(chunk).values for chunk in pc.struct_field(column, 0).chunks
        ]
        return np.concatenate([np.empty(0, np.uint8), *chunks]).view(
            column.type[0].name
        )

    return [unpack_column(column) for column in pa.table(rows.select(names)).columns]


def flat_map_blocks(
    df: DataFrame, func: Callable[[int, pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Call ``func(block, row)`` on each row and concatenate the results."""

    def map_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            func(batch[BLOCK][i].as_py(), batch[i : i + 1])
            for batch in batches
            for i in range(len(batch))
        )

    return df.mapInArrow(map_rows, f"{BLOCK} int, {schema}")


def group_by_block(df: DataFrame, n_blocks: int) -> GroupedData:
    """Group rows by block, assigning blocks to tasks round-robin because hashing so few keys would cause skew."""
    n_tasks = min(n_blocks, MAX_TASK_WAVES * get_task_count(df.sparkSession))
    return df.repartitionById(n_tasks, BLOCK).groupBy(BLOCK)


def group_by_block_coalesced(df: DataFrame, n_blocks: int) -> GroupedData:
    """Group rows by block, coalescing several blocks into each task as long as no core is left idle."""
    n_tasks = max(
        math.ceil(n_blocks / LIGHT_BLOCKS_PER_TASK),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return group_by_block(df, min(n_blocks, n_tasks))


def lookup_by_key(
    keys_df: DataFrame, table: DataFrame, key: str, n_blocks: int
) -> DataFrame:
    """Look up the value arrays of ``table`` for each block of ``keys_df``. Keys must be sorted and exist in ``table``.

    Each block requests a key only once, so hot keys do not cause skew. When sorted by ``sender``,
    the responses align with the requested keys, so the keys do not need to be shuffled back.
    """
    value_schema = table.drop(BLOCK, key).schema

    def build_requests(block: int, row: pa.RecordBatch) -> pa.RecordBatch:
        (keys,) = unpack_arrays(row, key)
        requests = pack_by_block(assign_blocks(keys, n_blocks), sought=keys)
        return requests.append_column(
            SENDER, pa.repeat(pa.scalar(block, pa.int32()), len(requests))
        )

    def build_responses(requests: pa.Table, shard: pa.Table) -> pa.Table:
        (lookup_keys,) = unpack_arrays(requests, "sought")
        indices = np.searchsorted(*unpack_arrays(shard, key), lookup_keys)
        bounds = lengths_to_offsets(
            pc.binary_length(pc.struct_field(requests["sought"], 0)).to_numpy()
            // lookup_keys.itemsize
        )
        values = {
            name: _pack_arrays(bounds, unpack_arrays(shard, name)[0][indices])
            for name in value_schema.names
        }
        return pa.table({BLOCK: requests[SENDER], SENDER: requests[BLOCK], **values})

    requests = flat_map_blocks(
        keys_df.select(BLOCK, key), build_requests, f"sought {LONGS}, {SENDER} int"
    )
    cogrouped = group_by_block_coalesced(requests, n_blocks).cogroup(
        group_by_block_coalesced(table, n_blocks)
    )
    return cogrouped.applyInArrow(
        build_responses, f"{BLOCK} int, {SENDER} int, {value_schema.toDDL()}"
    )


def _pack_arrays(bounds: Sequence[int], values: np.ndarray) -> pa.StructArray:
    """Pack the values between each pair of consecutive bounds into one row."""
    offsets = pa.array(np.asarray(bounds) * values.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(np.ascontiguousarray(values))]
    packed = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
    return pa.StructArray.from_arrays([packed], [values.dtype.name])
