"""NumPy and Arrow helpers for processing batches of text on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Intermediate arrays are tens of times larger than the input text, so process it in 1 MiB chunks.
PIECE_BYTES = 1 << 20

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
MIXERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

BLANK = 0x20
LIMB_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


class RaggedArray(NamedTuple):
    """Variable-length rows in a flat array: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def row(self, i: int) -> np.ndarray:
        return self.values[self.offsets[i] : self.offsets[i + 1]]

    def take(self, indices: np.ndarray) -> RaggedArray:
        lengths = self.offsets[indices + 1] - self.offsets[indices]
        return RaggedArray(
            self.values[expand_ranges(self.offsets[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def reduce(self, operation: np.ufunc = np.add) -> np.ndarray:
        """Reduce each row to a single value, returning 0 for empty rows."""
        non_empty = self.lengths > 0
        result = np.zeros(len(non_empty), self.values.dtype)
        result[non_empty] = operation.reduceat(
            self.values, self.offsets[:-1][non_empty]
        )
        return result


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` in order."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    hashes = (hashes ^ (hashes >> 30)) * MIXERS[0]
    hashes = (hashes ^ (hashes >> 27)) * MIXERS[1]
    return hashes ^ (hashes >> 31)


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable argsort of signed 64-bit hashes, and the sorted hashes.

    Sorting values is several times faster than argsort, so each index is packed into the low bits of
    its hash. A final stable sort corrects the order of the rare hashes that differ only in those bits.
    """
    index_mask = (1 << len(hashes).bit_length()) - 1
    order = hashes & ~index_mask
    order |= np.arange(len(hashes))
    order.sort()
    order &= index_mask
    ordered = hashes[order]
    correction = (
        np.argsort(ordered, kind="stable")
        if np.any(ordered[1:] < ordered[:-1])
        else slice(None)
    )
    return order[correction], ordered[correction]


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes and the index of each input hash in that array."""
    order, ordered = sort_hashes(hashes)
    starts = find_run_starts(ordered)
    ranks = np.empty(len(hashes), np.int32)
    ranks[order] = np.repeat(
        np.arange(len(starts), dtype=np.int32), np.diff(starts, append=len(hashes))
    )
    return ordered[starts], ranks


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return 64-bit hashes that are deterministic across processes."""
    return pd.util.hash_array(
        strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False), categorize=False
    )


def utf8_bytes(texts: pa.Array) -> RaggedArray:
    """Return a zero-copy view of each text's bytes. Null texts are treated as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
    )
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array) -> tuple[RaggedArray, pa.Array]:
    """Split texts on whitespace and return the dictionary-encoded words and the batch's vocabulary."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = tokens.flatten().dictionary_encode()
    indices = encoded.indices.to_numpy()
    offsets = tokens.offsets.to_numpy()
    # Leading or trailing whitespace produces empty tokens.
    empty = np.flatnonzero(indices == encoded.dictionary.index("").as_py())
    return (
        RaggedArray(
            np.delete(indices, empty), offsets - np.searchsorted(empty, offsets)
        ),
        encoded.dictionary,
    )


def hash_words(texts: pa.Array) -> RaggedArray:
    """Return a 64-bit hash of each word in each text after ASCII lowercasing. Words are read in 8-byte limbs."""
    lowered = utf8_bytes(pc.ascii_lower(texts))
    data = np.pad(
        np.insert(lowered.values, lowered.offsets[:-1], BLANK),
        (0, 8),
        constant_values=BLANK,
    )
    in_word = (data != BLANK) & ((data < 0x09) | (data > 0x0D))
    starts, stops = (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def read_limbs(start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return uint64_view[start] & LIMB_MASKS[np.minimum(stop - start, 8)]

    hashes = (
        mix_hashes(read_limbs(starts, stops))
        + (stops - starts).astype(np.uint64) * GOLDEN
    )
    long_words = np.flatnonzero(stops - starts > 8)
    n_extra_limbs = (stops[long_words] - starts[long_words] - 1) // 8
    limb_idx = expand_ranges(np.ones_like(n_extra_limbs), n_extra_limbs)
    word_idx = np.repeat(long_words, n_extra_limbs)
    limb_hashes = mix_hashes(
        read_limbs(starts[word_idx] + 8 * limb_idx, stops[word_idx])
        + limb_idx.astype(np.uint64) * GOLDEN
    )
    hashes[long_words] += RaggedArray(
        limb_hashes, lengths_to_offsets(n_extra_limbs)
    ).reduce()
    return RaggedArray(
        hashes, np.searchsorted(starts, lowered.offsets + np.arange(len(texts) + 1))
    )


def iter_chunk_slices(texts: pa.Array, max_bytes: int = PIECE_BYTES) -> Iterator[slice]:
    """Yield slices that divide a batch into chunks of about ``max_bytes``. Individual texts are never split."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    return (
        slice(start, stop)
        for start, stop in pairwise([*find_run_starts(starts // max_bytes), len(texts)])
    )


def make_text_udf(
    func: Callable[[pa.Array], dict[str, pa.Array]], schema: str
) -> Callable[[Column], Column]:
    """Wrap ``func``, which maps a chunk of texts to named arrays, as an Arrow UDF that returns a struct."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.record_batch(func(texts[chunk])).to_struct_array()
                for chunk in iter_chunk_slices(texts)
            ]
        )

    return F.arrow_udf(apply_in_chunks, schema)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, payload_col: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` to about ``PIECE_BYTES`` of ``payload_col`` per batch, never splitting a key."""
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        group_starts = find_run_starts(rows[key].to_numpy())
        split_points = group_starts[
            find_run_starts(
                utf8_bytes(rows[payload_col]).offsets[group_starts] // PIECE_BYTES
            )
        ]
        yield from (rows[start:stop] for start, stop in pairwise(split_points))
        pending = rows[split_points[-1] :] if len(split_points) else None
    if pending is not None:
        yield pending


def build_count_matrix(
    rows: np.ndarray, columns: np.ndarray, n_rows: int, bits: int
) -> tuple[RaggedArray, np.ndarray]:
    """Build a CSR count matrix with ``2 ** bits`` columns, returning each row's column indices and their counts."""
    cell_dtype = np.uint32 if n_rows << bits < 1 << 32 else np.uint64
    cells = np.sort(
        (rows.astype(cell_dtype) << bits) | columns.astype(cell_dtype, copy=False),
        axis=None,
    )
    run_starts = find_run_starts(cells)
    distinct = cells[run_starts]
    offsets = np.searchsorted(distinct, np.arange(n_rows + 1, dtype=cell_dtype) << bits)
    return RaggedArray(
        (distinct & ((1 << bits) - 1)).astype(np.intp), offsets
    ), np.diff(run_starts, append=len(cells))
