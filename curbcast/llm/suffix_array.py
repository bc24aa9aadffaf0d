"""Depth-limited two-stage suffix sorting (Itoh and Tanaka, 1999) for a single block of bytes."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from curbcast.llm.batches import expand_ranges, find_run_starts


def sort_suffixes(data: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Sort the ascending offsets ``starts`` by the first ``depth`` bytes of their suffixes, zero-padded at the end.

    Only S-type suffixes (those smaller than their successors) are sorted directly. The order of the remaining
    L-type suffixes is induced from the next S-type suffix in a single scan over the first-byte buckets.
    """
    text = np.append(data, np.uint8(0))
    run_starts = find_run_starts(text)
    # In a run of equal bytes, the byte after the run determines the type. Trailing zeros are always S-type.
    is_s_type = np.append(text[run_starts[:-1]] < text[run_starts[1:]], True)
    s_suffixes = np.flatnonzero(
        np.repeat(is_s_type, np.diff(run_starts, append=len(text)))
    )

    seeds = s_suffixes[np.searchsorted(s_suffixes, starts)]
    seeds = seeds[find_run_starts(seeds)]
    keys = pa.Array.from_buffers(
        pa.binary(depth),
        len(seeds),
        [None, pa.py_buffer(extract_prefixes(text, seeds, depth))],
    )
    suffix_array = _induced_sort(
        text, seeds[pc.sort_indices(keys).to_numpy()], run_starts
    )

    is_requested = np.zeros(len(text), bool)
    is_requested[starts] = True
    return suffix_array[is_requested[suffix_array]]


def compute_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix and the previous one, capped at ``depth``."""
    prefixes = extract_prefixes(data, suffix_array, depth)
    mismatches = np.ones((len(suffix_array), depth + 1), bool)
    np.not_equal(prefixes[1:], prefixes[:-1], out=mismatches[1:, :depth])
    return mismatches.argmax(axis=1)


def extract_prefixes(data: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Return one row of ``depth`` bytes per start offset, zero-padded past the end of ``data``."""
    return sliding_window_view(np.pad(data, (0, depth)), depth)[starts]


def _induced_sort(
    text: np.ndarray, s_suffixes: np.ndarray, run_starts: np.ndarray
) -> np.ndarray:
    """Merge into the sorted S-type suffixes all the L-type suffixes induced from them.

    L-type suffixes come first in each bucket, ordered by their successors. Those successors lie in
    earlier buckets, except within a run of the bucket's byte, which is expanded in one step.
    """
    run_length = np.zeros(len(text), np.int32)
    run_length[run_starts[1:] - 1] = np.diff(run_starts)
    bounds = np.searchsorted(text[s_suffixes], np.arange(257))
    pending: list[list[np.ndarray]] = [[] for _ in range(256)]
    buckets = [s_suffixes[:0]]
    for byte in range(256):
        bucket = s_suffixes[bounds[byte] : bounds[byte + 1]]
        if pending[byte]:
            run_ends = np.concatenate(pending[byte])
            steps_back = expand_ranges(np.zeros_like(run_ends), run_length[run_ends])
            l_suffixes = (np.repeat(run_ends, run_length[run_ends]) - steps_back)[
                np.argsort(steps_back, kind="stable")
            ]
            bucket = np.concatenate([l_suffixes, bucket])
        if not len(bucket):
            continue
        buckets.append(bucket)
        predecessors = bucket[text[bucket - 1] > byte] - 1
        predecessors = predecessors[np.argsort(text[predecessors], kind="stable")]
        for start, stop in pairwise(
            [*find_run_starts(text[predecessors]), len(predecessors)]
        ):
            pending[text[predecessors[start]]].append(predecessors[start:stop])
    return np.concatenate(buckets)
