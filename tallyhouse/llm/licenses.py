"""Detection of license texts and notices by template alignment."""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    with_computed_columns,
)
from tallyhouse.llm.license_texts import TEMPLATES, Template
from tallyhouse.llm.patience import align
from tallyhouse.sources.storage import Location

MATCHES_SCHEMA = (
    "licenses array<struct<"
    "license: string, coverage: double, n_words: long, start: long, end: long>>"
)
# Maximum ratio of match length to template length, to allow names, numbering and comment markers.
MAX_SPAN_RATIO = 1.3
UNKNOWN_WORD_ID = -1
# Limit the total size because every task holds all templates in memory.
MAX_TEMPLATE_BYTES = 16 << 20

_WORD = re.compile(rb"[a-z0-9]+")
# Maps ASCII alphanumeric bytes to lowercase and all other bytes to 0.
_CASE_FOLD_TABLE = bytes(
    byte if bytes([byte]).isalnum() else 0 for byte in range(256)
).lower()


class Match(NamedTuple):
    """A match in ``[start, end)`` aligning ``n_words``, a ``coverage`` fraction of the template."""

    license: str
    coverage: float
    n_words: int
    start: int
    end: int


def scan_licenses(
    df: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.8,
    text_col: str = "text",
) -> DataFrame:
    """Add a ``licenses`` column listing each full text's matches in order, with code point offsets.

    Words are case-insensitive runs of ASCII letters and digits, so line breaks, punctuation and
    comment markers are ignored. A template matches when patience alignment covers ``min_coverage``
    of its words and all its required words. Overlaps are resolved by most aligned words, then
    highest coverage, shortest span, and license name.

    Null or empty text yields no matches. Other columns and duplicate rows are preserved, and no
    shuffle is needed.
    """
    scanner = LicenseScanner(templates, min_coverage)
    return with_computed_columns(
        df, text_col, lambda texts: [scanner.scan(texts)], MATCHES_SCHEMA
    )


def read_templates(spark: SparkSession, folder: str) -> list[Template]:
    """Read one template per ``IDENTIFIER.txt`` file in ``folder``, named by SPDX identifier."""
    source = Location(spark, folder)
    files = {name: source / name for name in source.names() if name.endswith(".txt")}
    if not 0 < sum(file.size() for file in files.values()) <= MAX_TEMPLATE_BYTES:
        raise ValueError(
            f"{folder} must hold 1 to {MAX_TEMPLATE_BYTES} bytes of .txt files"
        )
    return [
        Template(name.removesuffix(".txt"), file.read_text())
        for name, file in files.items()
    ]


class LicenseScanner:
    """Scans batches of texts against templates encoded as word IDs."""

    def __init__(
        self, templates: Sequence[Template] = TEMPLATES, min_coverage: float = 0.8
    ) -> None:
        if not 0 < min_coverage <= 1:
            raise ValueError("min_coverage must be above 0 and at most 1")
        word_to_id: dict[bytes, int] = {}

        def encode_words(text: str) -> list[int]:
            words = _WORD.findall(text.encode().lower())
            return [word_to_id.setdefault(word, len(word_to_id)) for word in words]

        self._templates = [
            _TemplateMatcher(
                template.license,
                encode_words(template.text),
                set(encode_words(template.required)),
                min_coverage,
            )
            for template in templates
        ]
        self._vocabulary = pa.array(list(word_to_id), pa.large_binary())

    def scan(self, texts: pa.Array) -> list[list[Match]]:
        """Return the license matches for each text."""
        data, offsets = flatten_bytes(texts)
        normalized = np.frombuffer(data.tobytes().translate(_CASE_FOLD_TABLE), np.uint8)
        starts, ends = _word_spans(normalized > 0, offsets)
        words = to_binary_array(
            normalized[normalized > 0], sizes_to_offsets(ends - starts)
        )
        batch = _TokenizedBatch(
            pc.index_in(words, value_set=self._vocabulary)
            .fill_null(UNKNOWN_WORD_ID)
            .to_numpy(),
            starts.searchsorted(offsets),
            len(self._vocabulary),
        )
        candidates = defaultdict(list)
        for template in self._templates:
            for row, match in template.matches(batch):
                candidates[row].append(match)

        matches_by_row: list[list[Match]] = [[]] * len(texts)
        for row, matches in candidates.items():
            text_start = offsets[row]
            to_char_offset = sizes_to_offsets(
                data[text_start : offsets[row + 1]] & 0xC0 != 0x80
            ).item
            matches_by_row[row] = [
                match._replace(
                    start=to_char_offset(starts[match.start] - text_start),
                    end=to_char_offset(ends[match.end - 1] - text_start),
                )
                for match in _remove_overlaps(matches)
            ]
        return matches_by_row


class _TokenizedBatch:
    """Concatenated word IDs for a batch of texts, with the positions of in-vocabulary words."""

    def __init__(
        self, word_ids: np.ndarray, offsets: np.ndarray, vocab_size: int
    ) -> None:
        self.numbers = word_ids
        self.bounds = offsets
        self.known_at = np.flatnonzero(word_ids != UNKNOWN_WORD_ID)
        self.known = word_ids[self.known_at].astype(np.int64)
        self.occurs = np.bincount(self.known, minlength=vocab_size) > 0

    def positions_of(self, target_ids: list[int]) -> np.ndarray:
        is_target = np.zeros(len(self.occurs), bool)
        is_target[target_ids] = True
        return self.known_at[is_target[self.known]]


class _TemplateMatcher:
    """Matches a single template, reporting spans as word offsets within the batch."""

    def __init__(
        self, name: str, word_ids: list[int], required: set[int], min_coverage: float
    ) -> None:
        if not word_ids or not required <= set(word_ids):
            raise ValueError(
                f"A template of {name} has no words, or lacks one that it requires"
            )
        self._name = name
        self._words = word_ids
        self._required = required
        self._needed = max(1, math.ceil(round(min_coverage * len(word_ids), 9)))
        self._window = math.ceil(MAX_SPAN_RATIO * len(word_ids))

    def matches(self, batch: _TokenizedBatch) -> Iterator[tuple[int, Match]]:
        for row, start, end in self._windows(batch):
            pairs = align(batch.numbers[start:end].tolist(), self._words)
            aligned_ids = {self._words[position] for _, position in pairs}
            if len(pairs) >= self._needed and self._required <= aligned_ids:
                span = start + pairs[0][0], start + pairs[-1][0] + 1
                yield row, Match(
                    self._name, len(pairs) / len(self._words), len(pairs), *span
                )

    def _windows(self, batch: _TokenizedBatch) -> Iterator[tuple[int, int, int]]:
        """Yield candidate windows that contain enough template words for a match.

        The count filter has no false negatives. Candidates with nearby starts share one window.
        """
        has_enough_words = batch.occurs[self._words].sum() >= self._needed
        if not has_enough_words or not batch.occurs[list(self._required)].all():
            return
        positions = batch.positions_of(self._words)
        last_positions = positions[self._needed - 1 :]
        first_positions = positions[: len(last_positions)]
        starts = first_positions[last_positions - first_positions < self._window]
        for word_id in self._required:
            occurrences = positions[batch.numbers[positions] == word_id]
            starts = starts[
                occurrences.searchsorted(starts)
                < occurrences.searchsorted(starts + self._window)
            ]
        step, covered_until = len(self._words) // 8, -1
        rows = batch.bounds.searchsorted(starts, "right") - 1
        for start, row in zip(starts.tolist(), rows.tolist(), strict=True):
            if start > covered_until:
                text_end = batch.bounds.item(row + 1)
                covered_until = min(start + step, text_end - 1)
                yield row, start, min(covered_until + self._window, text_end)


def _word_spans(
    in_word: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's start and exclusive end byte offsets. Words never span two texts."""
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    return (
        np.flatnonzero(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )


def _remove_overlaps(matches: list[Match]) -> list[Match]:
    selected: list[Match] = []
    for match in sorted(
        matches, key=lambda m: (-m.n_words, -m.coverage, m.end - m.start, m)
    ):
        index = bisect_right(selected, match.start, key=lambda other: other.end)
        if index == len(selected) or selected[index].start >= match.end:
            selected.insert(index, match)
    return selected
