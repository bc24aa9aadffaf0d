import random

import pytest

from curbcast.llm import staging
from curbcast.llm.decontamination import extra_signature_bits, find_leaks, remove_leaks
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_words,
    brute_force_contamination,
    generate_text,
    runs_python,
    with_conflicting_columns,
)
from tests.support import frames_computed


def make_benchmark_items_df(spark, items):
    ids, texts = zip(*items) if items else ((), ())
    return make_documents_df(spark, texts, doc_id=ids).selectExpr(
        "doc_id AS item_id", "text"
    )


@pytest.mark.parametrize("max_broadcast_rows", [staging.MAX_BROADCAST_ROWS, -1])
def test_leaks_match_brute_force(spark, monkeypatch, max_broadcast_rows):
    monkeypatch.setattr(staging, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    rng = random.Random(5)
    prompt = generate_text("prompt", 30)
    plain = [generate_text(f"item {n}", n) for n in (5, 6, 9, 14, 14, 29, 60, 200)]
    templated = [f"{prompt} {generate_text(f'question {i}', 15)}" for i in range(30)]
    items = [
        *enumerate([*plain, *templated, "too short to tell", *EDGE_CASE_TEXTS]),
        (3, plain[3]),
        (None, plain[5]),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            f"{generate_text(i, rng.choice([0, 40, 900]))} {rng.choice(plain)}\n{generate_text(-i, 30)}"
            for i in range(80)
        ],
        *[
            f"{generate_text(i, 300)} {replace_words(plain[i % 3 + 5], rng.sample(range(29), 1 + i % 4), i)}"
            for i in range(60)
        ],
        *[" ".join(plain[3].split()[:n]) for n in (11, 12)],
        plain[6].upper().replace(" ", "!! \n"),
        f"{generate_text('long', 30_000)} {plain[0]} {plain[3]} {generate_text('longer', 30_000)}",
        f"too short to tell {prompt}",
        templated[7],
    ]
    with frames_computed() as computed_dfs:
        leaks = find_leaks(
            make_documents_df(spark, texts), make_benchmark_items_df(spark, items)
        ).collect()
    expected = brute_force_contamination(dict(enumerate(texts)), items)
    assert {row[:4] for row in leaks} == expected and len(leaks) == len(expected) > 120
    assert not any(map(runs_python, computed_dfs))


def test_larger_items_need_shorter_signatures():
    bits = [extra_signature_bits(1 << power, 1e-4) for power in range(12)]
    assert bits == sorted(bits, reverse=True) and bits[0] > 10 and bits[-1] < -6


def test_leaks_are_deduplicated_and_removal_preserves_clean_rows(spark):
    item_text = generate_text("item", 20)
    clean_text = generate_text("clean", 20)
    docs = make_documents_df(
        spark,
        [item_text, item_text, clean_text, clean_text, None, clean_text],
        doc_id=[1, 1, 2, 2, 3, None],
    )
    docs = with_conflicting_columns(docs, "item_id", "hash", "shingle")
    leaks = find_leaks(
        docs,
        with_conflicting_columns(
            make_benchmark_items_df(spark, [(9, item_text)]), "doc_id", "item"
        ),
    )
    assert [tuple(row) for row in leaks.collect()] == [(1, 9, 16, 16, 1.0)]
    clean_rows = remove_leaks(docs, leaks).collect()
    assert sorted((row.doc_id, row.hash) for row in clean_rows) == [
        (2, "clash"),
        (2, "clash"),
        (3, "clash"),
    ]


def test_empty_benchmark_returns_no_leaks(spark):
    assert (
        find_leaks(
            make_documents_df(spark, [generate_text(1, 20)]),
            make_benchmark_items_df(spark, []),
        ).collect()
        == []
    )
