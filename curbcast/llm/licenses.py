"""License detection using patience alignment of documents against license templates."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbcast.llm.batches import (
    RaggedArray,
    find_run_starts,
    split_words,
    make_text_udf,
)
from curbcast.llm.corpus import TEXT, with_struct_fields
from curbcast.llm.license_templates import CATEGORIES, TEMPLATES, LicenseTemplate
from curbcast.llm.patience import align

# Maximum match length as a multiple of the template length. Leaves room for names, years and addresses.
WINDOW_LENGTH_FACTOR = 1.5

MATCH_FIELDS = (
    "license string, category string, coverage double, first_word long, last_word long"
)


class LicenseMatch(NamedTuple):
    """A template match over an inclusive word range. ``coverage`` is the fraction of template words aligned."""

    license: str
    category: str
    coverage: float
    first_word: int
    last_word: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Scan each full text and add its ``matches``, in text order, and its effective ``license`` and ``category``.

    Matching ignores case, punctuation and line breaks. Overlaps are resolved by most aligned words, then
    highest coverage, then template order. The most restrictive license applies, except that any license
    grant overrides "All rights reserved", which commonly precedes one. Null, empty or unmatched texts get
    an empty ``matches`` array and a null license and category. Does not shuffle.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError("the coverage must lie in (0, 1]")
    scanner = LicenseScanner(templates, min_coverage)
    match_type = pa.struct(
        zip(
            LicenseMatch._fields,
            (pa.string(), pa.string(), pa.float64(), pa.int64(), pa.int64()),
        )
    )

    def scan_batch(texts: pa.Array) -> dict[str, pa.Array]:
        doc_matches = scanner.scan(texts)
        effective = pa.array(
            [
                max(matches, key=_strictness_key, default=None)
                for matches in doc_matches
            ],
            match_type,
        )
        fields = {
            name: pc.struct_field(effective, name) for name in ("license", "category")
        }
        return {**fields, "matches": pa.array(doc_matches, pa.list_(match_type))}

    schema = f"license string, category string, matches array<struct<{MATCH_FIELDS}>>"
    return with_struct_fields(docs, make_text_udf(scan_batch, schema)(F.col(TEXT)))


class LicenseScanner:
    """Matches batches of texts against license templates encoded as word ids."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], min_coverage: float
    ) -> None:
        self.templates = templates
        template_texts = [template.text for template in templates] + [
            template.required for template in templates
        ]
        self.words, self.vocabulary = _split_normalized_words(
            pa.array(template_texts, pa.string())
        )
        self.needed = np.ceil(np.round(min_coverage * self.words.lengths, 9)).clip(1)

    def scan(self, texts: pa.Array) -> list[list[LicenseMatch]]:
        words, batch_vocabulary = _split_normalized_words(texts)
        oov_id = len(self.vocabulary)
        word_ids = (
            pc.index_in(batch_vocabulary, self.vocabulary.cast(batch_vocabulary.type))
            .fill_null(oov_id)
            .to_numpy()
        )
        words = RaggedArray(word_ids[words.values], words.offsets)
        in_vocab = np.flatnonzero(words.values != oov_id)
        doc_word_keys, counts = np.unique(
            words.rows[in_vocab] * oov_id + words.values[in_vocab], return_counts=True
        )

        doc_candidates: list[list[tuple]] = [[] for _ in range(len(texts))]
        for template_idx in range(len(self.templates)):
            term_freqs = np.bincount(self.words.row(template_idx), minlength=oov_id + 1)
            overlap = np.bincount(
                doc_word_keys // oov_id,
                np.minimum(counts, term_freqs[doc_word_keys % oov_id]),
                len(texts),
            )
            for row in np.flatnonzero(overlap >= self.needed[template_idx]):
                doc_candidates[row] += self._matches(
                    words.row(row), template_idx, term_freqs
                )
        return [
            _remove_overlaps([match for *_, match in sorted(candidates)])
            for candidates in doc_candidates
        ]

    def _matches(
        self, text: np.ndarray, template_idx: int, term_freqs: np.ndarray
    ) -> Iterator[tuple]:
        """Yield each match of one template, prefixed with the sort keys used to resolve overlaps."""
        template = self.templates[template_idx]
        word_ids = self.words.row(template_idx).tolist()
        required = set(self.words.row(len(self.templates) + template_idx))
        width = math.ceil(WINDOW_LENGTH_FACTOR * len(word_ids))
        for start in _find_candidate_starts(
            text, term_freqs, width, self.needed[template_idx]
        ):
            pairs = align(text[start : start + width].tolist(), word_ids)
            if len(pairs) >= self.needed[template_idx] and required <= {
                word_ids[pos] for _, pos in pairs
            }:
                coverage = len(pairs) / len(word_ids)
                first = start + pairs[0][0]
                last = start + pairs[-1][0]
                yield -len(pairs), -coverage, template_idx, LicenseMatch(
                    template.license, template.category, coverage, first, last
                )


def _split_normalized_words(texts: pa.Array) -> tuple[RaggedArray, pa.Array]:
    """Like ``split_words``, but for lowercased alphanumeric runs. Each distinct token is normalized only once."""
    tokens, distinct_tokens = split_words(texts)
    token_parts, vocabulary = split_words(
        pc.replace_substring_regex(pc.utf8_lower(distinct_tokens), r"[^\pL\pN]+", " ")
    )
    expanded = token_parts.take(tokens.values)
    return RaggedArray(expanded.values, expanded.offsets[tokens.offsets]), vocabulary


def _find_candidate_starts(
    text: np.ndarray, term_freqs: np.ndarray, width: int, min_overlap: int
) -> list[int]:
    """Return the start positions of windows that share at least ``min_overlap`` words with a template.

    This bag-of-words overlap is an upper bound on the alignment length. Each word's count is capped at its
    frequency in the template, given by ``term_freqs``. Among windows that end on the same template word,
    only the longest is returned, since it contains the others.
    """
    positions = np.flatnonzero(term_freqs[text])
    by_word = positions[np.argsort(text[positions], kind="stable")]
    lag_indices = np.arange(len(by_word)) - term_freqs[text[by_word]]
    lag_positions = by_word[lag_indices.clip(0)]
    cap_reached_at = np.where(
        (lag_indices >= 0) & (text[lag_positions] == text[by_word]), lag_positions, -1
    )
    earliest_starts = np.sort(np.maximum(by_word - width, cap_reached_at) + 1)
    overlap = np.searchsorted(earliest_starts, positions, "right") - np.arange(
        len(positions)
    )
    starts = positions[overlap >= min_overlap]
    return starts[find_run_starts(np.searchsorted(positions, starts + width))].tolist()


def _remove_overlaps(ranked_matches: Sequence[LicenseMatch]) -> list[LicenseMatch]:
    selected, covered_positions = [], set()
    for match in ranked_matches:
        span = range(match.first_word, match.last_word + 1)
        if covered_positions.isdisjoint(span):
            selected.append(match)
            covered_positions.update(span)
    return sorted(selected, key=lambda match: match.first_word)


def _strictness_key(match: LicenseMatch) -> tuple[bool, int, float]:
    return (
        match.category != "proprietary",
        CATEGORIES.index(match.category),
        match.coverage,
    )
