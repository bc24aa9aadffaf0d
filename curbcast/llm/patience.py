"""Align two word sequences using the patience diff algorithm."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Hashable, Sequence
from itertools import pairwise

Pair = tuple[int, int]


def align(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Return the index pairs of matching words in ``text`` and ``template``, increasing in both indices.

    Words that occur exactly once in each sequence are candidate anchors, and their longest common
    subsequence is kept. The gaps between anchors, where more words become unique, are aligned the same way.
    """
    pairs = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        text_lo, text_hi, template_lo, template_hi = gaps.pop()
        # Extend matches outward from anchors only, since the text boundaries are arbitrary.
        while (
            0 < text_lo < text_hi
            and template_lo < template_hi
            and text[text_lo] == template[template_lo]
        ):
            pairs.append((text_lo, template_lo))
            text_lo = text_lo + 1
            template_lo = template_lo + 1
        while (
            text_lo < text_hi < len(text)
            and template_lo < template_hi
            and text[text_hi - 1] == template[template_hi - 1]
        ):
            text_hi = text_hi - 1
            template_hi = template_hi - 1
            pairs.append((text_hi, template_hi))
        text_index, template_index = _unique_word_positions(
            text, text_lo, text_hi
        ), _unique_word_positions(template, template_lo, template_hi)
        anchors = longest_increasing_subsequence(
            [
                (pos, template_index[word])
                for word, pos in text_index.items()
                if word in template_index
            ]
        )
        if anchors:
            pairs += anchors
            boundaries = [
                (text_lo - 1, template_lo - 1),
                *anchors,
                (text_hi, template_hi),
            ]
            gaps += [
                (i + 1, k, j + 1, m)
                for (i, j), (k, m) in pairwise(boundaries)
                if i + 1 < k and j + 1 < m
            ]
    return sorted(pairs)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest subsequence of ``pairs`` whose second elements strictly increase, using patience sorting."""
    pile_tops: list[int] = []
    chains: list[tuple] = [()]
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile + 1 : pile + 2] = [(pair, chains[pile])]
    longest, chain = [], chains[-1]
    while chain:
        pair, chain = chain
        longest.append(pair)
    return longest[::-1]


def _unique_word_positions(
    words: Sequence[Hashable], start: int, stop: int
) -> dict[Hashable, int]:
    positions: dict[Hashable, int | None] = {}
    for pos in range(start, stop):
        positions[words[pos]] = None if words[pos] in positions else pos
    return {word: pos for word, pos in positions.items() if pos is not None}
