"""Exact substring deduplication with suffix arrays.

A window is a fixed-length substring starting at any byte offset. Its anchor (minimizer) is the smallest hash
of its short substrings, so equal windows have equal anchors, and adjacent windows usually share an anchor.
The corpus's suffix array is partitioned by anchor: each run of windows is shuffled as one text fragment to
its anchor's block, where a task sorts the suffixes and finds the first occurrence of each window. A run
whose anchor is unique cannot contain duplicates, so its text is not shuffled to a block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbcast.llm.batches import (
    GOLDEN,
    MIXERS,
    expand_ranges,
    iter_chunk_slices,
    find_run_starts,
    utf8_bytes,
    rebatch_by_key,
)
from curbcast.llm.corpus import DOC_ID, TEXT, select_doc_texts, bind_once
from curbcast.llm.staging import stored
from curbcast.llm.suffix_array import compute_lcp_array, extract_prefixes, sort_suffixes

# Together these limit a bucket, which a single task sorts in memory, to a few hundred thousand suffixes.
MAX_RUN_WINDOWS = 256
MAX_BUCKET_RUNS = 1024


def remove_repeated_substrings(
    docs: DataFrame, length: int = 100, max_bucket_runs: int = MAX_BUCKET_RUNS
) -> DataFrame:
    """Remove from each text the UTF-8 bytes covered by any ``length``-byte substring that also occurs earlier.

    Earlier means a smaller ``doc_id``, or a smaller offset in the same text; occurrences may overlap, but
    never cross documents. Returns ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed ranges, as
    ``start`` and exclusive ``end``), ``kept_bytes``, and ``text``, in which partially removed characters
    become U+FFFD. Null text is treated as empty. Duplicate rows count as one document, and each gets its result.
    """
    if length < 8:
        raise ValueError("repeats must be at least 8 bytes long")
    texts = select_doc_texts(docs).withColumn(TEXT, F.col(TEXT).cast("binary"))
    candidates = _find_candidate_runs(texts, length, max_bucket_runs)
    fragment = F.substring(TEXT, F.col("start") + 1, F.col("n") + length - 1).alias(
        "fragment"
    )
    runs = texts.join(candidates, DOC_ID).select(DOC_ID, TEXT, F.inline("runs"))
    first_runs = _find_first_occurrences(
        runs.select("bucket", "split", DOC_ID, "start", fragment), length
    )

    # First occurrences lie within candidate runs, so consecutive pairs of their sorted endpoints delimit the duplicates.
    all_runs = (
        candidates.select(DOC_ID, F.inline("runs"))
        .select(*first_runs.columns)
        .union(first_runs)
    )
    endpoints = F.sort_array(
        F.flatten(F.collect_list(F.array("start", F.col("start") + F.col("n"))))
    )
    removed_spans = all_runs.groupBy(DOC_ID).agg(
        bind_once(endpoints, lambda points: _merge_byte_ranges(points, length)).alias(
            "spans"
        )
    )

    with_spans = texts.join(removed_spans, DOC_ID, "left").withColumn(
        "spans", F.coalesce("spans", F.array())
    )
    deduplicated = bind_once(
        F.col(TEXT), lambda text: _remove_spans(text, F.col("spans"))
    )
    n_bytes = F.length(TEXT).cast("long").alias("n_bytes")
    kept_bytes = deduplicated.cast("binary").alias("kept_bytes")
    return with_spans.select(
        DOC_ID,
        n_bytes,
        "spans",
        kept_bytes,
        F.make_valid_utf8(deduplicated).alias(TEXT),
    )


def _find_candidate_runs(
    texts: DataFrame, length: int, max_bucket_runs: int
) -> DataFrame:
    """Return each document's runs whose anchor occurs more than once. Frequent anchors are salted across buckets."""

    def compute_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _compute_anchor_runs(batch[chunk], length)
            for batch in batches
            for chunk in iter_chunk_slices(batch[TEXT])
        )

    runs = texts.mapInArrow(
        compute_runs, f"anchor long, {DOC_ID} long, start int, n int, recurs boolean"
    )
    anchor_counts = runs.groupBy("anchor").agg(
        F.sum(1 + F.col("recurs").cast("int")).alias("n_runs")
    )
    n_buckets = F.ceil(F.col("n_runs") / max_bucket_runs).alias("ways")
    shared_anchors = stored(
        anchor_counts.filter("n_runs > 1").select("anchor", n_buckets)
    )
    bucket = F.xxhash64("anchor", F.pmod(F.xxhash64(DOC_ID, "start"), "ways")).alias(
        "bucket"
    )
    run = F.struct("start", "n", bucket, (F.col("ways") > 1).alias("split"))
    # The number of shared anchors grows with the corpus, so always use a sort-merge join.
    return stored(
        runs.join(shared_anchors.hint("merge"), "anchor")
        .groupBy(DOC_ID)
        .agg(F.collect_set(run).alias("runs"))
    )


def _compute_anchor_runs(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Group consecutive windows with the same anchor into runs. ``recurs`` flags runs in which the anchor repeats."""
    texts = utf8_bytes(batch[TEXT])
    padded = np.pad(texts.values, (0, length))
    hashes = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,)) * GOLDEN
    width = 8
    while 2 * width <= length / 3:
        hashes = (hashes[:-width] ^ (hashes[:-width] >> 29)) * MIXERS[0] + hashes[
            width:
        ]
        width = 2 * width
    anchors = hashes
    n_covered = 1
    hashes_per_window = length - width + 1
    while step := min(n_covered, hashes_per_window - n_covered):
        anchors = np.minimum(anchors[:-step], anchors[step:])
        n_covered = n_covered + step

    limits = texts.offsets[:-1] + np.maximum(texts.lengths - length + 1, 0)
    boundaries = np.unique(
        np.concatenate([find_run_starts(anchors), texts.offsets, limits])
    )
    doc_idx = np.searchsorted(texts.offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < limits[doc_idx]
    starts = boundaries[:-1][in_bounds]
    stops = boundaries[1:][in_bounds]
    doc_idx = doc_idx[in_bounds]

    n_hashes = stops - starts + hashes_per_window - 1
    anchor_positions = np.flatnonzero(
        hashes[expand_ranges(starts, n_hashes)] == np.repeat(anchors[starts], n_hashes)
    )
    recurs = (
        np.diff(np.searchsorted(anchor_positions, np.cumsum(n_hashes)), prepend=0) > 1
    )

    n_parts = -((starts - stops) // MAX_RUN_WINDOWS)
    run_idx = np.repeat(np.arange(len(starts)), n_parts)
    starts = starts[run_idx] + MAX_RUN_WINDOWS * expand_ranges(
        np.zeros_like(n_parts), n_parts
    )
    columns = {
        "anchor": anchors[starts].view(np.int64),
        DOC_ID: batch[DOC_ID].take(doc_idx[run_idx]),
        "start": (starts - texts.offsets[doc_idx[run_idx]]).astype(np.int32),
        "n": np.minimum(stops[run_idx] - starts, MAX_RUN_WINDOWS).astype(np.int32),
        "recurs": recurs[run_idx],
    }
    return pa.record_batch(columns)


def _find_first_occurrences(fragments: DataFrame, length: int) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``n`` for the runs of windows that have no earlier occurrence.

    An unsplit bucket is fully resolved within its block. For a salted bucket, each block emits its local first
    occurrence of each window as a candidate (``nominee``), and a second aggregation picks the earliest.
    """

    def process_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_block_first_occurrences(block, length)
            for block in rebatch_by_key(batches, "bucket", "fragment")
        )

    blocks = fragments.repartition("bucket").sortWithinPartitions("bucket")
    local_firsts = stored(
        blocks.mapInArrow(
            process_blocks, f"{DOC_ID} long, start int, n int, nominee binary"
        )
    )
    position = F.struct(DOC_ID, "start", "n")
    is_candidate = F.length("nominee") > 0
    global_firsts = (
        local_firsts.filter(is_candidate)
        .groupBy("nominee")
        .agg(F.min(position).alias("place"))
        .select("place.*")
    )
    return local_firsts.filter(~is_candidate).drop("nominee").union(global_firsts)


def _find_block_first_occurrences(block: pa.RecordBatch, length: int) -> pa.RecordBatch:
    block = block.sort_by([(DOC_ID, "ascending"), ("start", "ascending")])
    fragments = utf8_bytes(block["fragment"])
    window_starts = expand_ranges(
        fragments.offsets[:-1], np.maximum(fragments.lengths - length + 1, 0)
    )
    suffix_array = sort_suffixes(fragments.values, window_starts, length)
    group_starts = np.flatnonzero(
        compute_lcp_array(fragments.values, suffix_array, length) < length
    )
    first_offsets = np.sort(np.minimum.reduceat(suffix_array, group_starts))

    fragment_idx = np.searchsorted(fragments.offsets, first_offsets, "right") - 1
    is_candidate = block["split"].to_numpy(zero_copy_only=False)[fragment_idx]
    run_starts = np.flatnonzero(is_candidate | (np.diff(first_offsets, prepend=-2) > 1))
    value_offsets = np.append(0, np.cumsum(is_candidate[run_starts] * length)).astype(
        np.int32
    )
    buffers = [
        None,
        pa.py_buffer(value_offsets),
        pa.py_buffer(
            extract_prefixes(fragments.values, first_offsets[is_candidate], length)
        ),
    ]
    starts = (
        first_offsets
        + (block["start"].to_numpy() - fragments.offsets[:-1])[fragment_idx]
    )
    columns = {
        DOC_ID: block[DOC_ID].take(fragment_idx[run_starts]),
        "start": starts[run_starts].astype(np.int32),
        "n": np.diff(run_starts, append=len(first_offsets)).astype(np.int32),
        "nominee": pa.Array.from_buffers(pa.binary(), len(run_starts), buffers),
    }
    return pa.record_batch(columns)


def _merge_byte_ranges(endpoints: Column, length: int) -> Column:
    """Convert the window runs delimited by each pair of ``endpoints`` to byte ranges, merging any that touch or overlap."""

    def to_byte_range(i: Column) -> Column:
        return F.struct(
            endpoints[i].alias("start"), (endpoints[i + 1] + length - 1).alias("end")
        )

    def merge_overlapping(ranges: Column) -> Column:
        first_ranges = F.filter(
            ranges,
            lambda r, i: F.coalesce(
                F.get(ranges, i - 1)["end"] < r["start"], F.lit(True)
            ),
        )
        last_ranges = F.filter(
            ranges,
            lambda r, i: F.coalesce(
                r["end"] < F.get(ranges, i + 1)["start"], F.lit(True)
            ),
        )
        return F.zip_with(
            first_ranges,
            last_ranges,
            lambda a, b: F.struct(a["start"].alias("start"), b["end"].alias("end")),
        )

    non_empty_idx = F.filter(
        F.sequence(F.lit(0), F.size(endpoints) - 2, F.lit(2)),
        lambda i: endpoints[i] < endpoints[i + 1],
    )
    return bind_once(F.transform(non_empty_idx, to_byte_range), merge_overlapping)


def _remove_spans(text: Column, spans: Column) -> Column:
    """Return the bytes outside ``spans`` as a string, which may not be valid UTF-8."""
    starts = F.array_prepend(spans["end"], 0)
    stops = F.array_append(spans["start"], F.length(text))
    return F.concat_ws(
        "",
        F.zip_with(
            starts, stops, lambda a, b: F.substring(text, a + 1, b - a).cast("string")
        ),
    )
