"""Least-squares gradient boosting for datasets that MLlib cannot fit in memory.

MLlib caches a few hundred bytes per row and scans every row for every level of every tree. This module caches
compressed blocks of binned columns instead, and aggregates rows with identical features into one entry, since no
split can separate them. Each tree level is one aggregation by node, computed only for the smaller child of each split.
Rows are never sampled, and splits, step sizes and early stopping follow ``GBTRegressor``. Bin thresholds are computed
from all training rows, whereas MLlib uses a sample.
"""

from __future__ import annotations

import math
import pickle
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from functools import partial
from operator import add
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbcast.columns import COUNT
from curbcast.functions.numeric import added
from curbcast.models.encoding import CODE
from curbcast.models.forest import TreeSettings
from curbcast.session import (
    NARROW_ROW_ARROW_CONFIG,
    WINDOW_BUFFER_CONFIG,
    checkpoint_to_shared_dir,
    get_small_split_config,
    tuned,
)

IS_VALIDATION = "is_validation"
PART = "part"

# Row counts before rows with identical features are aggregated.
BLOCK_ROWS = 500_000
MAX_TASK_ROWS = 16_000_000

# Spark's cost of sending a row to Python is per field rather than per byte, so shorts are bit-packed into longs.
SHORTS_PER_WORD = 4

# Adjacent features share a joint histogram as long as their bins have at most this many combinations.
MAX_BUNDLE_CELLS = 2**14

# Up to this many cells in total (16 MB), per-task histograms are merged on the driver to avoid a shuffle.
MAX_COLLECTED_CELLS = 1_000_000

# A boolean mask over the whole column is faster than indexing, until a node has less than this fraction of the rows.
MIN_MASKED_SHARE = 1 / 24

# The children of node n are 2n and 2n + 1, which leaves 0 free as the key for the validation error.
ROOT = 1
_VALIDATION = 0


class PackedRows(NamedTuple):
    """Row counts and label sums for each distinct combination of part, category and features, sorted by part.

    Until the thresholds are computed, each of a feature's ``values`` has its own bin. ``squares`` holds the sum of
    squared labels for each part.
    """

    values: Sequence[np.ndarray]
    parts: np.ndarray
    bins: list[np.ndarray]
    n_rows: np.ndarray
    totals: np.ndarray
    squares: np.ndarray


class Block(NamedTuple):
    """Aggregated training or validation entries, with bin indices per feature (category last) and row counts.

    ``residual`` is the sum of residuals over each entry's rows. ``spread`` is the total within-entry squared
    error, which no tree can reduce.
    """

    is_validation: bool
    bins: list[np.ndarray]
    n_rows: np.ndarray
    residual: np.ndarray
    spread: float


class Fold(NamedTuple):
    """The training and validation parts of the packed rows, with an optional remapping of their category codes."""

    training: slice
    validation: slice
    codes: np.ndarray | None = None


class BinnedRows(NamedTuple):
    """Cached, compressed blocks, with the bin thresholds of each numeric feature and the bin count of every feature.

    Residuals are multiples of ``unit``, so their sums are exact in any order and reproducible on any cluster.
    """

    blocks: RDD
    thresholds: list[np.ndarray]
    widths: list[int]
    unit: float
    n_entries: int


class Split(NamedTuple):
    """A node's split feature, a mask of the bins that go left, and the reduction in squared error."""

    feature: int
    goes_left: np.ndarray
    gain: float


class Node(NamedTuple):
    n_rows: int
    mean: float
    split: Split | None = None


Tree = dict[int, Node]

# Compressed bytes and the uncompressed size. Decompressing a block is faster than sending it to Python uncompressed.
CompressedPickle = tuple[bytes, int]


def cache_binned_rows(
    df: DataFrame,
    inputs: Sequence[str],
    n_categories: int,
    max_bins: int,
    expected_rows: int,
) -> AbstractContextManager[BinnedRows]:
    """Scan ``df`` once into cached blocks. Requires the count, ``is_validation``, feature and category code columns."""
    packed = pack_rows(
        df.withColumn(PART, F.col(IS_VALIDATION).cast("short")), inputs, expected_rows
    )
    return binned_fold(
        df.sparkSession,
        packed,
        Fold(slice(0, 1), slice(1, 2)),
        len(inputs),
        n_categories,
        max_bins,
    )


def pack_rows(df: DataFrame, inputs: Sequence[str], expected_rows: int) -> RDD:
    """Scan ``df`` once into ``PackedRows``. Requires the count, 0-based ``part``, feature and category code columns."""
    spark, df = df.sparkSession, df.select(COUNT, PART, *inputs, CODE)
    short_cols = [name for name, dtype in df.dtypes if dtype == "smallint"]
    words = {
        f"word_{i}": short_cols[i : i + SHORTS_PER_WORD]
        for i in range(0, len(short_cols), SHORTS_PER_WORD)
    }

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = _coalesce_batches(_unpack_shorts(batch, words) for batch in batches)
        # Buffer the compressed blocks (a few bytes per row): Spark reads no output while it is still writing input.
        buffered = [_compress(_pack_table(table, inputs)) for table in tables]
        yield from (
            pa.record_batch({"block": [data], "size": [size]})
            for data, size in buffered
        )

    n_cores = spark.sparkContext.defaultParallelism
    n_tasks = n_cores * (expected_rows // (n_cores * MAX_TASK_ROWS) + 1)
    with tuned(
        spark,
        NARROW_ROW_ARROW_CONFIG | WINDOW_BUFFER_CONFIG | get_small_split_config(spark),
    ):
        narrow_df = df.withColumns(
            {word: _pack_shorts(names) for word, names in words.items()}
        ).drop(*short_cols)
        packed_df = narrow_df.mapInArrow(pack_partition, "block binary, size bigint")
        # The session config reaches tasks only in a DataFrame action, not when they run through ``rdd``.
        return checkpoint_to_shared_dir(packed_df.repartition(n_tasks)).rdd.map(
            _decompress
        )


@contextmanager
def binned_fold(
    spark: SparkSession,
    packed: RDD,
    fold: Fold,
    n_inputs: int,
    n_categories: int,
    max_bins: int,
) -> Iterator[BinnedRows]:
    """Bin and cache the blocks of one fold. No data leaks in from parts outside the fold."""
    raw = packed.flatMap(partial(_iter_fold_blocks, fold))
    counts_df = spark.createDataFrame(
        raw.mapPartitions(_value_counts), "input int, value double, n_rows bigint"
    )
    thresholds = compute_bin_thresholds(counts_df, n_inputs, max_bins)
    widths = [*(len(edges) + 1 for edges in thresholds), n_categories]
    blocks = (
        raw.map(partial(_rebin_block, thresholds))
        .map(_compress)
        .persist(StorageLevel.MEMORY_AND_DISK_DESER)
    )
    try:
        block_stats = blocks.map(_decompress).map(
            lambda block: np.append(_squared_error(block), len(block.n_rows))
        )
        squared_error, n_rows, n_entries = block_stats.sum()
        # No tree increases the squared error, so this square root bounds the sum of absolute residuals.
        unit = 2.0 ** (math.frexp(math.sqrt(n_rows * squared_error))[1] - 52)
        yield BinnedRows(blocks, thresholds, widths, unit, int(n_entries))
    finally:
        blocks.unpersist()


def compute_bin_thresholds(
    counts_df: DataFrame, n_inputs: int, max_bins: int
) -> list[np.ndarray]:
    """Return each feature's thresholds: midpoints of its distinct values, or quantiles if there are over ``max_bins``.

    ``counts_df`` has the columns ``input`` (feature index), ``value`` and ``n_rows``, and may contain partial counts.
    """
    totals_df = counts_df.groupBy("input", "value").agg(F.sum("n_rows").alias("n_rows"))
    feature_window = Window.partitionBy("input")
    ordered_window = feature_window.orderBy("value")
    quantile = (F.sum("n_rows").over(ordered_window) - F.col("n_rows") / 2) / F.sum(
        "n_rows"
    ).over(feature_window)
    bucket = F.when(
        F.count("*").over(feature_window) > max_bins, F.floor(quantile * max_bins)
    ).otherwise(F.col("value"))
    midpoint = (F.col("value") + F.lag("value").over(ordered_window)) / 2
    is_bin_start = F.col("bin") != F.lag("bin").over(ordered_window)
    edge_rows = (
        totals_df.withColumn("bin", bucket)
        .select("input", F.when(is_bin_start, midpoint))
        .dropna()
        .collect()
    )
    return [
        np.sort([edge for feature, edge in edge_rows if feature == index])
        for index in range(n_inputs)
    ]


def fit_boosted_trees(dataset: BinnedRows, settings: TreeSettings) -> list[Tree]:
    """Fit trees with early stopping on the validation error. Leaf means are weighted by their tree's ``step_size``."""
    trees = []
    blocks = dataset.blocks
    prev_blocks = dataset.blocks
    best_error = math.inf
    stats = _tally(blocks, dataset.widths, {}, [ROOT])
    try:
        for index in range(settings.n_trees):
            tree = _grow_tree(blocks, dataset.widths, stats[ROOT], settings)
            prev_blocks, blocks = blocks, blocks.map(
                partial(
                    _update_residuals, tree, step_size(index, settings), dataset.unit
                )
            )
            stats = _tally(
                blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER),
                dataset.widths,
                {},
                [ROOT],
            )
            if prev_blocks is not dataset.blocks:
                prev_blocks.unpersist()
            squared_error, n_rows = stats.get(_VALIDATION, (0, 1))
            error = squared_error / n_rows
            if (
                best_error - error
                < settings.min_progress * settings.learning_rate * max(error, 0.01)
            ):
                break
            best_error = error
            trees.append(tree)
    finally:
        for cached_rdd in {prev_blocks, blocks} - {dataset.blocks}:
            cached_rdd.unpersist()
    return trees


def step_size(tree_index: int, settings: TreeSettings) -> float:
    """Return a tree's weight: 1 for the first. Later trees follow the squared error gradient, twice the residual."""
    return 2 * settings.learning_rate if tree_index else 1.0


def _compress(value: Any) -> CompressedPickle:
    pickled = pickle.dumps(value, pickle.HIGHEST_PROTOCOL)
    return pa.compress(pickled, asbytes=True), len(pickled)


def _decompress(compressed: CompressedPickle) -> Any:
    return pickle.loads(pa.decompress(*compressed))


def _pack_shorts(short_cols: Sequence[str]) -> Column:
    """Bit-pack short columns into one long, with the first in the lowest bits. Null if any column is null."""
    return added(
        F.shiftleft(F.col(name).cast("long").bitwiseAND(0xFFFF), 16 * i)
        for i, name in enumerate(short_cols)
    )


def _unpack_shorts(
    batch: pa.RecordBatch, words: dict[str, list[str]]
) -> pa.RecordBatch:
    if any(column.null_count for column in batch.columns):
        raise ValueError("rows to learn from must not have a NULL value")
    columns = dict(zip(batch.schema.names, batch.columns))
    for word, short_cols in words.items():
        bits = columns.pop(word).to_numpy()
        columns |= {
            name: (bits >> 16 * i).astype(np.int16) for i, name in enumerate(short_cols)
        }
    return pa.record_batch(columns)


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= BLOCK_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _pack_table(table: pa.Table, inputs: Sequence[str]) -> PackedRows:
    values, value_indices = zip(*[_factorize(table[name]) for name in inputs])
    parts = table[PART].to_numpy()
    codes = table[CODE].to_numpy()
    labels = table[COUNT].to_numpy().astype(float)
    keys = _row_keys([parts, codes, *value_indices])
    order = keys.argsort()
    group_starts = np.flatnonzero(np.diff(keys.take(order), prepend=-1))
    first_indices = order.take(group_starts)
    return PackedRows(
        values,
        parts.take(first_indices),
        [_downcast(column.take(first_indices)) for column in (*value_indices, codes)],
        _downcast(np.diff(group_starts, append=len(order))),
        np.add.reduceat(labels.take(order), group_starts),
        np.bincount(parts, np.square(labels)),
    )


def _factorize(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode a column into distinct values and per-row indices. Some of the values may be unused."""
    if column.type == pa.int16():
        values = column.to_numpy().astype(np.int32)
        return np.arange(values.min(), values.max() + 1), _downcast(
            values - values.min()
        )
    encoded = column.combine_chunks().dictionary_encode()
    return encoded.dictionary.to_numpy(), _downcast(encoded.indices.to_numpy())


def _downcast(numbers: np.ndarray) -> np.ndarray:
    return numbers.astype(np.min_scalar_type(numbers.max()))


def _row_keys(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Combine columns of non-negative integers into one sort key per row, preserving lexicographic order."""
    keys = np.zeros(len(columns[0]), np.int64)
    n_keys = 1
    for column in columns:
        radix = int(column.max()) + 1
        if n_keys * radix >= 2**63:
            unique_keys, keys = np.unique(keys, return_inverse=True)
            n_keys = len(unique_keys)
        keys *= radix
        keys += column
        n_keys *= radix
    return keys


def _iter_fold_blocks(
    fold: Fold, packed: PackedRows
) -> Iterator[tuple[Block, Sequence[np.ndarray]]]:
    for is_validation, parts in ((False, fold.training), (True, fold.validation)):
        span = slice(*np.searchsorted(packed.parts, [parts.start, parts.stop]))
        if span.start < span.stop:
            bins = [column[span] for column in packed.bins]
            n_rows = packed.n_rows[span]
            totals = packed.totals[span]
            if fold.codes is not None:
                bins[-1] = _downcast(fold.codes).take(bins[-1])
            within_entry_error = (
                packed.squares[parts].sum() - (np.square(totals) / n_rows).sum()
            )
            yield Block(
                is_validation, bins, n_rows, totals, within_entry_error
            ), packed.values


def _value_counts(
    raw: Iterable[tuple[Block, Sequence[np.ndarray]]],
) -> Iterator[tuple[int, float, int]]:
    counts = Counter()
    for block, distinct_values in raw:
        if not block.is_validation:
            for feature, (values, indices) in enumerate(
                zip(distinct_values, block.bins)
            ):
                for value, n in zip(
                    values.tolist(), np.bincount(indices, block.n_rows).tolist()
                ):
                    counts[feature, float(value)] += int(n)
    return ((feature, value, n) for (feature, value), n in counts.items() if n)


def _rebin_block(
    thresholds: list[np.ndarray], raw: tuple[Block, Sequence[np.ndarray]]
) -> Block:
    block, distinct_values = raw
    bins = [
        np.searchsorted(edges, values)
        .astype(np.min_scalar_type(len(edges)))
        .take(indices)
        for edges, values, indices in zip(thresholds, distinct_values, block.bins)
    ]
    return block._replace(bins=[*bins, block.bins[-1]])


def _squared_error(block: Block) -> np.ndarray:
    """Return the block's sum of squared residuals and its row count."""
    return np.array(
        [
            block.spread + (np.square(block.residual) / block.n_rows).sum(),
            block.n_rows.sum(),
        ]
    )


def _grow_tree(
    blocks: RDD, widths: list[int], root_histogram: np.ndarray, settings: TreeSettings
) -> Tree:
    """Grow one tree level by level, starting from the histogram of all training rows."""
    tree, frontier = {ROOT: _make_leaf(root_histogram[: widths[0]].sum())}, {
        ROOT: root_histogram
    }
    for depth in range(1, settings.max_depth + 1):
        smaller_ids = []
        for node_id, histogram in frontier.items():
            feature_histograms = np.split(histogram, np.cumsum(widths[:-1]))
            if split := _find_best_split(feature_histograms, settings.min_leaf_rows):
                tree[node_id] = tree[node_id]._replace(split=split)
                for child_id, mask in enumerate(
                    (split.goes_left, ~split.goes_left), 2 * node_id
                ):
                    tree[child_id] = _make_leaf(
                        feature_histograms[split.feature][mask].sum()
                    )
                smaller_ids.append(
                    min(
                        2 * node_id,
                        2 * node_id + 1,
                        key=lambda child_id: tree[child_id].n_rows,
                    )
                )
        if not smaller_ids or depth == settings.max_depth:
            break
        histograms = _tally(blocks, widths, tree, smaller_ids)
        frontier = histograms | {
            node_id ^ 1: frontier[node_id // 2] - histograms[node_id]
            for node_id in smaller_ids
        }
    return tree


def _make_leaf(total: complex) -> Node:
    return Node(int(total.imag), float(total.real / total.imag))


def _find_best_split(
    feature_histograms: list[np.ndarray], min_leaf_rows: int
) -> Split | None:
    """Find the split that most reduces squared error. Categories are sorted by mean residual; absent ones go right."""
    best = None
    for feature, histogram in enumerate(feature_histograms):
        order = np.flatnonzero(histogram.imag)
        if is_categorical := feature == len(feature_histograms) - 1:
            order = order[
                np.argsort(histogram.real[order] / histogram.imag[order], kind="stable")
            ]
        left = histogram[order].cumsum()
        n, total = left[-1].imag, left[-1].real
        is_valid = np.minimum(left.imag, n - left.imag) >= max(min_leaf_rows, 1)
        gain = np.zeros(len(left))
        np.divide(
            n * (left.real - total * left.imag / n) ** 2,
            left.imag * (n - left.imag),
            out=gain,
            where=is_valid,
        )
        split_index = gain.argmax()
        # If two features split the rows identically, prefer the earlier one regardless of rounding error in the gains.
        if gain[split_index] > (best.gain * (1 + 1e-9) if best else 1e-9):
            goes_left = np.zeros(len(histogram), bool)
            goes_left[
                (
                    order[: split_index + 1]
                    if is_categorical
                    else slice(order[split_index] + 1)
                )
            ] = True
            best = Split(feature, goes_left, float(gain[split_index]))
    return best


def _tally(
    blocks: RDD, widths: list[int], tree: Tree, numbers: list[int]
) -> dict[int, np.ndarray]:
    """Aggregate histograms for the given node IDs. The root pass also returns validation squared error and row count.

    A histogram has one complex number per feature and bin. The real part is the residual sum and the imaginary
    part is the row count, so a single addition updates both.
    """
    bundles = _bundle_features(widths)

    def aggregate_partition(
        partition: Iterable[CompressedPickle],
    ) -> Iterator[tuple[int, np.ndarray]]:
        accumulators = {
            node_id: [
                np.zeros(math.prod(widths[bundle]), complex) for bundle in bundles
            ]
            for node_id in numbers
        }
        validation_stats = np.zeros(2)
        for block in map(_decompress, partition):
            if block.is_validation:
                if not tree:
                    validation_stats += _squared_error(block)
            elif indices_by_node := (
                dict(_iter_leaf_indices(block, tree, numbers)) if tree else {ROOT: None}
            ):
                bundle_columns = [
                    _bundle_cell_index(block.bins[bundle], widths[bundle])
                    for bundle in bundles
                ]
                columns = [block.residual, block.n_rows, *bundle_columns]
                for node_id, indices in indices_by_node.items():
                    residual, n_rows, *bundle_cells = (
                        [column.take(indices) for column in columns]
                        if tree
                        else columns
                    )
                    increments = np.empty(len(residual), complex)
                    increments.real, increments.imag = residual, n_rows
                    for totals, cell_indices in zip(
                        accumulators[node_id], bundle_cells
                    ):
                        np.add.at(totals, cell_indices, increments)
        for node_id, totals in accumulators.items():
            marginals = [
                _marginal_histograms(joint.reshape(widths[bundle]))
                for joint, bundle in zip(totals, bundles)
            ]
            yield node_id, np.concatenate(marginals)
        if validation_stats.any():
            yield _VALIDATION, validation_stats

    partials = blocks.mapPartitions(aggregate_partition)
    n_cells = len(numbers) * sum(widths)
    n_tasks = blocks.getNumPartitions()
    if n_cells * n_tasks <= MAX_COLLECTED_CELLS:
        return partials.reduceByKeyLocally(add)
    return partials.reduceByKey(
        add, min(math.ceil(n_cells / 50_000), len(numbers), n_tasks)
    ).collectAsMap()


def _bundle_features(widths: list[int]) -> list[slice]:
    """Group adjacent features into bundles that share a joint histogram, so each row needs one update per bundle."""
    starts = [0]
    for index in range(1, len(widths)):
        if math.prod(widths[starts[-1] : index + 1]) > MAX_BUNDLE_CELLS:
            starts.append(index)
    return list(map(slice, starts, [*starts[1:], len(widths)]))


def _bundle_cell_index(columns: list[np.ndarray], widths: list[int]) -> np.ndarray:
    """Return each row's flat index into a bundle's joint histogram."""
    indices = columns[0]
    for bins, width in zip(columns[1:], widths[1:]):
        indices = indices.astype(np.uint16, copy=False) * width + bins
    return indices


def _marginal_histograms(table: np.ndarray) -> np.ndarray:
    """Reduce a bundle's joint histogram to concatenated per-feature histograms."""
    marginals = []
    for width in table.shape:
        table = table.reshape(width, -1)
        marginals.append(table.sum(axis=1))
        table = table.sum(axis=0)
    return np.concatenate(marginals)


def _iter_leaf_indices(
    block: Block, tree: Tree, leaf_ids: Iterable[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the block's row indices for each requested non-empty leaf. Large nodes are traversed with boolean masks."""
    path_ids = {
        leaf_id >> shift
        for leaf_id in leaf_ids
        for shift in range(leaf_id.bit_length())
    }
    stack = [(ROOT, np.ones(len(block.residual), bool))]
    while stack:
        node_id, rows = stack.pop()
        split = tree[node_id].split
        is_mask = rows.dtype == bool
        if not (n_rows := np.count_nonzero(rows) if is_mask else len(rows)):
            continue
        is_numeric = split is not None and split.feature < len(block.bins) - 1
        if is_mask and (
            split is None
            or n_rows < len(rows) * (MIN_MASKED_SHARE if is_numeric else 0.25)
        ):
            rows, is_mask = np.flatnonzero(rows), False
        if split is None:
            yield node_id, rows
            continue
        bins = (
            block.bins[split.feature]
            if is_mask
            else block.bins[split.feature].take(rows)
        )
        goes_left = (
            bins < int(np.count_nonzero(split.goes_left))
            if is_numeric
            else split.goes_left.take(bins)
        )
        for child_id, child_mask in enumerate((goes_left, ~goes_left), 2 * node_id):
            if child_id in path_ids:
                stack.append(
                    (
                        child_id,
                        rows & child_mask if is_mask else rows.compress(child_mask),
                    )
                )


def _update_residuals(
    tree: Tree, step: float, unit: float, compressed: CompressedPickle
) -> CompressedPickle:
    block = _decompress(compressed)
    predictions = np.empty(len(block.residual))
    for leaf_id, indices in _iter_leaf_indices(
        block, tree, [node_id for node_id, node in tree.items() if node.split is None]
    ):
        predictions[indices] = round(step * tree[leaf_id].mean / unit) * unit
    return _compress(
        block._replace(residual=block.residual - predictions * block.n_rows)
    )
