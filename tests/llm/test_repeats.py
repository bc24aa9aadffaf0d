import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbcast.llm.repeats import remove_repeated_substrings
from curbcast.llm.suffix_array import compute_lcp_array, sort_suffixes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_words,
    generate_text,
    brute_force_repeated_spans,
    with_conflicting_columns,
)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.tuples(st.sampled_from([0, 1, 97, 98, 255]), st.booleans()), max_size=60
    ),
    st.integers(1, 70),
)
def test_two_stage_suffix_sort_matches_naive_sort(flagged_bytes, depth):
    data = bytes(byte for byte, _ in flagged_bytes)
    starts = np.flatnonzero([is_start for _, is_start in flagged_bytes])
    array = np.frombuffer(data, np.uint8)
    suffix_array = sort_suffixes(array, starts, depth)
    keys = [data[start : start + depth].ljust(depth, b"\0") for start in suffix_array]
    assert sorted(suffix_array) == list(starts) and keys == sorted(keys)
    expected_lcp = [
        next((i for i in range(depth) if a[i] != b[i]), depth)
        for a, b in zip(keys, keys[1:])
    ]
    assert list(compute_lcp_array(array, suffix_array, depth)[1:]) == expected_lcp


@pytest.mark.parametrize(
    ("length", "max_bucket_runs"), [(100, 1024), (100, 2), (12, 16)]
)
def test_substring_removal_matches_brute_force(spark, length, max_bucket_runs):
    passage = generate_text("passage", 60)
    long_text = generate_text("long", 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            f"{generate_text(i, 5 * i)} {passage} {generate_text(-i, 20)}"
            for i in range(1, 13)
        ],
        *[
            f"{i}<{generate_text('edge', 40)[: length - 3 + i // 2]}>{i}"
            for i in range(8)
        ],
        *[
            f"{i}{(generate_text(i, 30)[:i] * length)[: length + i]}#"
            for i in range(1, 90)
        ],
        passage,
        passage,
        replace_words(passage, [30], "once"),
        "a" * 5_000,
        "\0" * 300,
        "é" * 70 + "è" + "é" * 70 + "ê",
        long_text,
        long_text[100_000:] + long_text[:50],
        generate_text("halves", 40)[:60],
        generate_text("halves", 40)[60:120],
        generate_text("halves", 40),
    ]
    ids = [(i * 37) % 131 - 20 for i in range(len(texts))]
    deduped_rows = remove_repeated_substrings(
        make_documents_df(spark, texts, doc_id=ids), length, max_bucket_runs
    ).collect()
    expected = brute_force_repeated_spans(dict(zip(ids, texts)), length)
    assert {
        row.doc_id: ([tuple(span) for span in row.spans], bytes(row.kept_bytes))
        for row in deduped_rows
    } == expected
    assert all(
        row.text == expected[row.doc_id][1].decode(errors="replace")
        for row in deduped_rows
    )
    assert {row.doc_id: row.n_bytes for row in deduped_rows} == {
        i: len((text or "").encode()) for i, text in zip(ids, texts)
    }


def test_duplicate_rows_count_as_one_document_and_null_ids_are_dropped(spark):
    text = generate_text(1, 50)
    docs_df = make_documents_df(
        spark, [text] * 5 + ["other"], doc_id=[None, 1, 1, 2, 3, 3]
    )
    deduped_df = remove_repeated_substrings(
        with_conflicting_columns(docs_df, "start", "n", "spans", "runs")
    ).filter("doc_id < 3 OR doc_id IS NULL")
    assert sorted((row.doc_id, row.text) for row in deduped_df.collect()) == [
        (1, text),
        (1, text),
        (2, ""),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(make_documents_df(spark, [])).collect() == []
