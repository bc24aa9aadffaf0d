import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from curbcast.llm import batches
from curbcast.llm.batches import (
    hash_words,
    factorize_hashes,
    sort_hashes,
    split_words,
    rebatch_by_key,
)
from curbcast.llm.blocks import pack_by_block, unpack_arrays
from tests.llm.support import words_of

TEXT_FRAGMENTS = [
    "a",
    "A",
    "é",
    "É",
    "\0",
    "\x1c",
    "\xa0",
    "eightbyt",
    "12345678",
    *" \t\n\x0b\x0c\r",
]
TEXTS_STRATEGY = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
    min_size=1,
    max_size=12,
)


@given(TEXTS_STRATEGY)
def test_words_split_on_ascii_whitespace_and_hash_without_collisions(texts):
    sliced = pa.array(["skipped", *texts], pa.string())[1:]
    (indexes, distinct), hashes = split_words(sliced), hash_words(sliced)
    assert [
        distinct.take(indexes.row(i)).to_pylist() for i in range(len(texts))
    ] == list(map(words_of, texts))

    lowercased = [word for text in texts for word in words_of(text, lower=True)]
    assert hashes.lengths.tolist() == indexes.lengths.tolist()
    assert (
        len(set(lowercased))
        == len(set(hashes.values))
        == len(set(zip(lowercased, hashes.values)))
    )


@given(st.lists(st.integers(-9, 9) | st.integers(-(2**63), 2**63 - 1)))
def test_sorts_and_factorizes_hashes_including_low_bit_differences(values):
    hashes = np.array(values, np.int64)
    order, sorted_hashes = sort_hashes(hashes)
    assert (order.tolist(), sorted_hashes.tolist()) == (
        sorted(range(len(values)), key=values.__getitem__),
        sorted(values),
    )
    distinct, ranks = factorize_hashes(hashes)
    assert (distinct.tolist(), distinct[ranks].tolist()) == (
        sorted(set(values)),
        values,
    )


@given(
    st.lists(st.integers(0, 4)),
    st.sampled_from(["int32", "int64", "float32", "float64"]),
)
def test_pack_unpack_preserves_values_and_dtype_and_skips_null_rows(block_ids, dtype):
    block_ids, values = np.array(block_ids, np.uint8), np.arange(
        len(block_ids), dtype=dtype
    )
    packed = pack_by_block(block_ids, value=values)
    null_batch = pa.record_batch([[0], [None]], schema=packed.schema)
    for i, block_id in enumerate(packed["block"].to_pylist()):
        assert (
            unpack_arrays(packed[i : i + 1], "value")[0].tolist()
            == values[block_ids == block_id].tolist()
        )
    (unpacked,) = unpack_arrays(
        pa.Table.from_batches([null_batch, packed, null_batch]), "value"
    )
    assert (
        unpacked.dtype == dtype
        and unpacked.tolist() == values[np.argsort(block_ids, kind="stable")].tolist()
    )


def test_rebatching_does_not_split_key_groups(monkeypatch):
    monkeypatch.setattr(batches, "PIECE_BYTES", 5)
    rows = pa.record_batch({"key": [1, 1, 1, 1, 2, 3, 3, 4], "text": ["abc"] * 8})
    rebatched = rebatch_by_key([rows[:0], rows[:2], rows[2:6], rows[6:]], "key", "text")
    assert [batch["key"].to_pylist() for batch in rebatched] == [
        [1, 1, 1, 1],
        [2],
        [3, 3],
        [4],
    ]
