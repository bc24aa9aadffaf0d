from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from curbcast.llm.license_templates import BSD_2_CLAUSE, MIT, TEMPLATES, LicenseTemplate
from curbcast.llm.licenses import LicenseScanner, scan_licenses
from curbcast.llm.patience import align, longest_increasing_subsequence
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_words,
    generate_text,
    with_conflicting_columns,
)

SCANNER = LicenseScanner(TEMPLATES, 0.8)


def detect_licenses(text: str) -> list[str]:
    return [
        match.license
        for match in SCANNER.scan(
            pa.array([f"{generate_text(1, 50)} {text} {generate_text(2, 50)}"])
        )[0]
    ]


@given(st.lists(st.integers(0, 30), unique=True, max_size=9))
def test_patience_sorting_finds_longest_increasing_subsequence(values):
    subsequence = longest_increasing_subsequence(list(enumerate(values)))
    max_length = max(
        n
        for n in range(len(values) + 1)
        for candidate in combinations(values, n)
        if list(candidate) == sorted(candidate)
    )
    assert len(subsequence) == max_length and all(
        a[0] < b[0] and a[1] < b[1] for a, b in pairwise(subsequence)
    )


@given(st.text("abcdefg", max_size=25), st.text("abcdefg", max_size=25))
def test_alignment_pairs_equal_words_in_order(text, template):
    pairs = align(text, template)
    assert all(text[i] == template[j] for i, j in pairs)
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in pairwise(pairs))


def test_repeated_words_are_aligned_between_anchors():
    assert align("xAtyBzt-Ctt", "AtBtCtt") == [
        (1, 0),
        (2, 1),
        (4, 2),
        (6, 3),
        (8, 4),
        (9, 5),
        (10, 6),
    ]


@given(st.lists(st.sampled_from("abcdexy"), max_size=30))
def test_window_pruning_matches_exhaustive_scan(words):
    matches = LicenseScanner(
        [LicenseTemplate("L", "permissive", "a b c d e")], 0.8
    ).scan(pa.array([" ".join(words)]))[0]
    starts = [start for start, word in enumerate(words) if word in "abcde"]
    assert bool(matches) == any(
        len(align(words[start : start + 8], "abcde")) >= 4 for start in starts
    )


@pytest.mark.parametrize("template", TEMPLATES, ids=lambda template: template.license)
def test_each_template_matches_only_its_own_license(template):
    assert detect_licenses(template.text) == [template.license]


def test_tolerates_edits_and_comment_markers_but_rejects_partial_or_reordered_text():
    one_line = " ".join(MIT.split())
    assert detect_licenses(
        replace_words(one_line, range(5, 160, 9), "").upper().replace(" ", "\n * ")
    ) == ["MIT"]
    assert detect_licenses(f"{MIT} {MIT}") == ["MIT", "MIT"]
    assert (
        detect_licenses(MIT[:600])
        == detect_licenses(" ".join(sorted(one_line.split())))
        == []
    )
    assert (
        detect_licenses(
            "Released under the Acme License, Version 2.0. All our rights stay, with seats reserved."
        )
        == []
    )


def test_selects_most_restrictive_grant_and_returns_null_for_edge_cases(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text('long', 200_000)} Released under the MIT License.\nPictures are licensed under CC BY-NC 4.0.",
        f"All rights reserved. {BSD_2_CLAUSE}",
        *2 * ["© Nobody. “All rights reserved”"],
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts, doc_id=[None] * len(texts)),
        "license",
        "matches",
    )
    rows = scan_licenses(docs).collect()
    assert [(row.license, row.category, len(row.matches)) for row in rows] == [
        *len(EDGE_CASE_TEXTS) * [(None, None, 0)],
        ("CC-BY-NC-4.0", "restricted", 2),
        ("BSD-2-Clause", "permissive", 2),
        *2 * [("All-Rights-Reserved", "proprietary", 1)],
    ]
    assert tuple(rows[-4].matches[0]) == ("MIT", "permissive", 1.0, 200_001, 200_004)
    assert scan_licenses(docs.limit(0)).collect() == []
