"""Align two word sequences using the patience diff algorithm."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Hashable, Sequence
from itertools import pairwise

Pair = tuple[int, int]


def align(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Return index pairs of matching words in ``text`` and ``template``, increasing in both.

    The anchors are the longest common subsequence of the words that occur once in each input.
    Gaps between anchors are aligned the same way, since more words are unique within a gap. A gap
    without anchors falls back to matching its common prefix and suffix.
    """
    pairs: list[Pair] = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        text_span, template_span = gaps.pop()
        template_positions = _unique_words(template, template_span)
        unique_matches = [
            (idx, template_positions[word])
            for word, idx in _unique_words(text, text_span).items()
            if word in template_positions
        ]
        anchors = longest_increasing_subsequence(
            unique_matches
        ) or _match_prefix_and_suffix(text, template, text_span, template_span)
        if anchors:
            pairs.extend(anchors)
            boundaries = [
                (text_span.start - 1, template_span.start - 1),
                *anchors,
                (text_span.stop, template_span.stop),
            ]
            new_gaps = (
                (range(a + 1, c), range(b + 1, d))
                for (a, b), (c, d) in pairwise(boundaries)
            )
            gaps.extend(filter(all, new_gaps))
    return sorted(pairs)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest subsequence with increasing second elements, using patience sorting."""
    tail_values: list[int] = []
    tail_indices: list[int] = []
    predecessors = []
    for idx, (_, value) in enumerate(pairs):
        pile = bisect_left(tail_values, value)
        predecessors.append(tail_indices[pile - 1] if pile else None)
        tail_values[pile : pile + 1], tail_indices[pile : pile + 1] = [value], [idx]
    subsequence = []
    idx = tail_indices[-1] if tail_indices else None
    while idx is not None:
        subsequence.append(pairs[idx])
        idx = predecessors[idx]
    return subsequence[::-1]


def _unique_words(words: Sequence[Hashable], span: range) -> dict[Hashable, int]:
    positions: dict[Hashable, int | None] = {}
    for idx in span:
        positions[words[idx]] = None if words[idx] in positions else idx
    return {word: idx for word, idx in positions.items() if idx is not None}


def _match_prefix_and_suffix(
    text: Sequence[Hashable],
    template: Sequence[Hashable],
    text_span: range,
    template_span: range,
) -> list[Pair]:
    max_matches = min(len(text_span), len(template_span))
    prefix_len = next(
        (
            n
            for n in range(max_matches)
            if text[text_span[n]] != template[template_span[n]]
        ),
        max_matches,
    )
    suffix_len = next(
        (
            n
            for n in range(max_matches - prefix_len)
            if text[text_span[~n]] != template[template_span[~n]]
        ),
        max_matches - prefix_len,
    )
    return [
        (text_span[n], template_span[n])
        for n in (*range(prefix_len), *range(-suffix_len, 0))
    ]
