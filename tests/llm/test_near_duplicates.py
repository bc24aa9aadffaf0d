import random

import numpy as np
import pyarrow as pa
import pytest

from curbcast.llm import near_duplicates
from curbcast.llm.components import connected_components
from curbcast.llm.minhash import MinHash
from curbcast.llm.near_duplicates import (
    deduplicate_by_group,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    replace_words,
    brute_force_duplicate_groups,
    generate_text,
    shingle_set,
    find_connected_components,
    with_conflicting_columns,
)


def make_numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{i}" for i in range(start, stop))


def assert_matches_brute_force(spark, texts, threshold_pct, **options):
    ids = random.Random(1).sample(range(-500, 500), len(texts))
    groups = collect_by_doc_id(
        find_near_duplicate_groups(
            make_documents_df(spark, texts, doc_id=ids),
            MinHash(threshold_pct),
            **options,
        )
    )
    assert {
        i: row.component_id for i, row in groups.items()
    } == brute_force_duplicate_groups(dict(zip(ids, texts)), threshold_pct)
    assert [groups[i].n_shingles for i in ids] == [
        len(shingle_set(text)) for text in texts
    ]
    assert all(row.kept == (i == row.component_id) for i, row in groups.items())


def test_duplicate_groups_match_brute_force(spark):
    long_text = generate_text("long", 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *["Three SHORT words", " three short\nwords ", "three short", "É", "é"],
        *[make_numbered_words(1000, 1000 + 4 + size) for size in (100, 85)],
        *[make_numbered_words(2000, 2000 + 4 + size) for size in (100, 84)],
        *[make_numbered_words(7 * step, 7 * step + 104) for step in range(12)],
        *[
            replace_words(generate_text(seed, 150), range(0, 30 * n, 30), n)
            for seed in range(10)
            for n in range(5)
        ],
        long_text,
        replace_words(long_text, range(0, 40_000, 100), "long"),
    ]
    assert_matches_brute_force(spark, texts, 85)


def test_tiling_oversized_buckets_preserves_duplicate_groups(spark):
    rng = random.Random(2)
    base_text = generate_text("crowd", 200)
    variants = [
        replace_words(base_text, rng.sample(range(200), rng.randint(0, 8)), i)
        for i in range(90)
    ]
    derived_variants = [
        replace_words(text, rng.sample(range(200), rng.randint(1, 4)), -i)
        for i, text in enumerate(variants[:50])
    ]
    assert_matches_brute_force(
        spark, variants + derived_variants, 80, block_load=20_000
    )


def test_near_duplicates_and_shared_boilerplate_require_linear_work(spark, monkeypatch):
    tile_row_counts = []
    original_tile_links = near_duplicates._tile_links

    def spy_tile_links(tiles, *args):
        tile_row_counts.append(tiles.count())
        return original_tile_links(tiles, *args)

    monkeypatch.setattr(near_duplicates, "_tile_links", spy_tile_links)
    near_duplicate_texts = [
        replace_words(generate_text("copied", 300), [i], i) for i in range(200)
    ]
    boilerplate_texts = [
        f"{generate_text('passage', 200)} {generate_text(i, 30)}" for i in range(200)
    ]
    groups = collect_by_doc_id(
        find_near_duplicate_groups(
            make_documents_df(spark, near_duplicate_texts + boilerplate_texts),
            MinHash(85),
            block_load=12_000,
        )
    )
    assert [groups[i].component_id for i in range(400)] == [0] * 200 + list(
        range(200, 400)
    )
    assert tile_row_counts[0] < 4 * 400 and tile_row_counts[1] == 0


def test_deduplication_keeps_one_row_per_group_with_duplicate_ids(spark):
    duplicate_text = generate_text(1, 80)
    unique_text = generate_text(2, 80)
    docs = make_documents_df(
        spark,
        [
            duplicate_text,
            duplicate_text,
            duplicate_text,
            duplicate_text,
            unique_text,
            None,
        ],
        doc_id=[None, 4, 4, 5, 6, 7],
    )
    docs = with_conflicting_columns(docs, "kept", "component_id", "n_rows", "list")
    deduplicated = deduplicate_by_group(docs, find_near_duplicate_groups(docs))
    assert deduplicated.columns == docs.columns
    assert sorted((row.doc_id, row.kept) for row in deduplicated.collect()) == [
        (4, "clash"),
        (6, "clash"),
        (7, "clash"),
    ]


def test_signature_agreement_matches_independent_permutations():
    minhash = MinHash()
    texts = [
        make_numbered_words(1000 * i + shift, 1000 * i + shift + 94)
        for i in range(400)
        for shift in (0, 10)
    ]
    signatures = minhash.signatures(minhash.shingle_sets(pa.array(texts)))
    matches = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert matches.mean() == pytest.approx(0.8 * 64, abs=0.6)
    assert matches.std() == pytest.approx(np.sqrt(64 * 0.8 * 0.2), rel=0.15)
    assert matches.min() > minhash.min_matches > 24


def test_connected_components_on_long_path_and_random_graph(spark):
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(16)] + [
        (rng.randint(100, 160), rng.randint(100, 160)) for _ in range(40)
    ]
    actual = connected_components(
        spark.createDataFrame(edges, "one long, other long").coalesce(2)
    )
    expected = find_connected_components(range(161), edges)
    assert sorted(map(tuple, actual.collect())) == [
        (node, root) for node, root in expected.items() if root < node
    ]
