"""Shingling, MinHash signatures, and the inverted-index similarity join that runs within each tile."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa

from curbcast.llm.batches import (
    GOLDEN,
    RaggedArray,
    expand_ranges,
    hash_words,
    mix_hashes,
    lengths_to_offsets,
    find_run_starts,
)


@dataclass(frozen=True)
class MinHash:
    """Matches texts whose shingle sets have a Jaccard similarity of at least ``min_percent`` percent.

    ``miss_rate`` bounds the false negative rate of the signature filter for a pair exactly at the threshold.
    """

    min_percent: int = 80
    shingle_words: int = 5
    coordinates: int = 64
    miss_rate: float = 1e-8

    def __post_init__(self) -> None:
        if (
            not 0 < self.min_percent <= 100
            or self.shingle_words < 1
            or self.min_matches < 1
        ):
            raise ValueError(
                f"{self} needs a similarity in (0, 100], a shingle of a word, and enough coordinates"
            )

    @cached_property
    def min_matches(self) -> int:
        """Minimum number of matching coordinates for a candidate pair: the binomial quantile at ``miss_rate``."""
        n, p = self.coordinates, self.min_percent / 100
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(probability <= self.miss_rate for probability in cdf)

    @property
    def prefix_length(self) -> int:
        """Prefix filter length: matching signatures agree on at least one of any this many coordinates."""
        return self.coordinates - self.min_matches + 1

    def shingle_sets(self, texts: pa.Array) -> RaggedArray:
        """Return each text's distinct shingles as 64-bit hashes. A non-empty text shorter than a shingle yields one."""
        words = hash_words(texts)
        padding = self.shingle_words - 1
        starts = words.offsets[:-1] + padding * np.arange(len(texts))
        padded = np.zeros(len(words.values) + padding * len(texts), np.uint64)
        padded[expand_ranges(starts, words.lengths)] = words.values
        rolling_hash = padded[: len(padded) - padding]
        for i in range(1, self.shingle_words):
            rolling_hash = rolling_hash * GOLDEN + padded[i : i + len(rolling_hash)]

        counts = np.maximum(words.lengths - padding, words.lengths > 0)
        shingles = RaggedArray(
            mix_hashes(rolling_hash[expand_ranges(starts, counts)]),
            lengths_to_offsets(counts),
        )
        for i in range(len(texts)):
            shingles.row(i).sort()
        is_first = np.zeros(len(shingles.values) + 1, bool)
        is_first[find_run_starts(shingles.values)] = is_first[shingles.offsets] = True
        distinct_indices = np.flatnonzero(is_first[:-1])
        return RaggedArray(
            shingles.values[distinct_indices],
            np.searchsorted(distinct_indices, shingles.offsets),
        )

    def signatures(self, sets: RaggedArray) -> np.ndarray:
        """Return one signature per set. Each coordinate permutes the hashes by an odd multiplier and takes the minimum."""
        multipliers = (
            mix_hashes(np.arange(1, self.coordinates + 1, dtype=np.uint64) * GOLDEN) | 1
        )
        return np.column_stack(
            [
                RaggedArray(sets.values * factor, sets.offsets).reduce(np.minimum)
                for factor in multipliers
            ]
        )

    def link(
        self, sets: RaggedArray, signatures: np.ndarray, labels: np.ndarray, n_left: int
    ) -> np.ndarray:
        """Cluster matching sets and return the labels, with each cluster assigned its minimum label.

        The first ``n_left`` sets are joined with the remaining sets, or self-joined if there are none.
        Pairs that already share a label are skipped, so a group of duplicates needs only one probe.
        """
        labels, n, sizes = labels.copy(), len(labels), sets.lengths
        postings, list_ids = _build_inverted_index(signatures)
        list_lengths = postings.lengths
        vocabulary, shingle_ids = np.unique(sets.values, return_inverse=True)
        shingles = RaggedArray(shingle_ids, sets.offsets)
        for probe in range(n_left):
            right_start = n_left if n_left < n else probe + 1
            right_rows = right_start + np.flatnonzero(
                labels[right_start:] != labels[probe]
            )
            if not len(right_rows):
                continue
            # Prefix filter: merge only the shortest posting lists, then check the long ones for just the rows found.
            prefix, suffix = np.split(
                np.argsort(list_lengths[list_ids[probe]]), [self.prefix_length]
            )
            collisions = np.bincount(
                postings.take(list_ids[probe, prefix]).values, minlength=n
            )
            prefix_hits = right_rows[collisions[right_rows] > 0]
            match_counts = collisions[prefix_hits] + (
                list_ids[prefix_hits] == list_ids[probe]
            )[:, suffix].sum(axis=1)
            candidates = prefix_hits[match_counts >= self.min_matches]

            in_probe = np.zeros(len(vocabulary), np.int32)
            in_probe[shingles.row(probe)] = 1
            candidate_sets = shingles.take(candidates)
            overlap = (
                RaggedArray(in_probe[candidate_sets.values], candidate_sets.offsets)
                .reduce()
                .astype(np.int64)
            )
            verified = candidates[
                100 * overlap
                >= self.min_percent * (sizes[probe] + sizes[candidates] - overlap)
            ]
            labels_to_merge = labels[np.append(verified, probe)]
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        return labels


def _build_inverted_index(signatures: np.ndarray) -> tuple[RaggedArray, np.ndarray]:
    """Return the posting list for each (coordinate, value) pair, and each row's posting list id per coordinate."""
    n, width = signatures.shape
    row_ids = np.argsort(signatures.T, axis=1).ravel()
    coordinates = np.repeat(np.arange(width), n)
    offsets = np.union1d(
        find_run_starts(signatures[row_ids, coordinates]), n * np.arange(width + 1)
    )
    postings = RaggedArray(row_ids, offsets)
    list_ids = np.empty((n, width), np.int32)
    list_ids[row_ids, coordinates] = postings.rows
    return postings, list_ids
