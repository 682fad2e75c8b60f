"""Secret detection in text, with proximity linking of credential components.

A credential has up to three components: an identity, a secret and an endpoint. Strong patterns are
specific enough to be reported wherever they occur. Weak patterns, such as a user name or 40 random
characters, are ambiguous on their own and are reported only near a complementary component.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyhouse.functions.sql import identifier
from tallyhouse.llm.batches import Columns, with_computed_columns

SPANS_SCHEMA = """secrets array<struct<
    kind: string, start: long, end: long, linked_to: long, match_start: long>>"""
MAX_LINK_DISTANCE = 200
PLACEHOLDER = "[REDACTED]"


def _is_high_entropy(value: str) -> bool:
    probabilities = [n / len(value) for n in Counter(value).values()]
    mixed_case = not value.islower() and not value.isupper()
    return mixed_case and -sum(p * math.log2(p) for p in probabilities) >= 4.2


@dataclass(frozen=True)
class DetectionRule:
    """A regex rule whose ``value`` group captures a component, validated by ``accepts``."""

    kind: str
    is_secret: bool
    is_weak: bool
    pattern: str
    accepts: Callable[[str], bool] = bool


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_WORD_START = r"(?<![A-Za-z0-9])"
_URL_NAME = r"[^\s:/@]{1,128}"
_URL_PASSWORD = r"[^\s/@]{1,256}"
_HOST = r"(?P<value>[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*(?::[0-9]{1,5})?)"

# Rule order breaks ties between spans with the same start offset.
RULES = (
    DetectionRule(
        "assign",
        is_secret=True,
        is_weak=False,
        pattern=(
            rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT}"
            r"(?P<value>[A-Za-z0-9+/_.=-]+)"
        ),
        accepts=lambda value: len(value) >= 6,
    ),
    DetectionRule(
        "access",
        is_secret=False,
        is_weak=False,
        pattern=r"(?P<value>AKIA[A-Z0-9]{16,})",
    ),
    DetectionRule(
        "hex", is_secret=True, is_weak=False, pattern=r"(?P<value>[0-9a-f]{24,})"
    ),
    DetectionRule(
        "key",
        is_secret=True,
        is_weak=True,
        pattern=r"(?<![\w+/.-])(?P<value>[A-Za-z0-9+/]{40,88}={0,2})(?![\w+/=-])",
        accepts=_is_high_entropy,
    ),
    DetectionRule(
        "password",
        is_secret=True,
        is_weak=True,
        pattern=(
            rf"{_WORD_START}(?i:pass(?:word|wd|phrase)?|pwd|pin|(?:secret|access|account)_?key)"
            rf"""{_ASSIGNMENT}(?P<value>[^\s"'\[<$,;&][^\s"',;&]{{2,}})"""
        ),
    ),
    DetectionRule(
        "password",
        is_secret=True,
        is_weak=True,
        pattern=rf"://{_URL_NAME}:(?P<value>{_URL_PASSWORD})@",
    ),
    DetectionRule(
        "user",
        is_secret=False,
        is_weak=True,
        pattern=(
            rf"{_WORD_START}(?i:user(?:_?name|_?id)?|uid|login|(?:client|account|app|key)_?id)"
            rf"{_ASSIGNMENT}(?P<value>\w(?:[\w.@+-]*\w)?)"
        ),
    ),
    DetectionRule(
        "user",
        is_secret=False,
        is_weak=True,
        pattern=rf"://(?P<value>{_URL_NAME}):{_URL_PASSWORD}@",
    ),
    DetectionRule(
        "endpoint",
        is_secret=False,
        is_weak=True,
        pattern=rf"://(?:[^\s/@]{{1,385}}@)?{_HOST}",
    ),
    DetectionRule(
        "endpoint",
        is_secret=False,
        is_weak=True,
        pattern=(
            rf"{_WORD_START}(?i:host(?:_?name)?|server|endpoint)"
            rf"{_ASSIGNMENT}(?![\w+.:-]{{1,32}}//){_HOST}"
        ),
    ),
)
_PATTERNS = [re.compile(rule.pattern, re.ASCII) for rule in RULES]

# Matches every text containing a strong match or a secret. Arrow evaluates it in one pass without
# backtracking.
PREFILTER_PATTERN = (
    r"""(?i:pass[a-z]*|pwd|pin|secret|token|key)["']? *[:=]"""
    r"|AKIA|[0-9a-f]{24}|[A-Za-z0-9+/]{40}|://[^ /]*@"
)
# A scope ends at a blank line, a separator such as ---, or a [section] header. The two whitespace
# quantifiers must never be adjacent, or a long indent would cause quadratic backtracking.
_SCOPE_END = re.compile(r"\n(?:[ \t]*(?:-{3,}|={3,}|\[[^\]\n]{1,80}\]))?[ \t\r]*(?=\n)")


class RuleMatch(NamedTuple):
    """A match of ``RULES[rule]``. Offsets are in code points and ``end`` is exclusive."""

    start: int
    rule: int
    end: int
    scope: int
    match_start: int


class Span(NamedTuple):
    """A reported match. ``linked_to`` is the start of the nearest complementary match, if any.

    ``match_start`` is the start of the full regex match, including prefixes like a variable name.
    """

    kind: str
    start: int
    end: int
    linked_to: int | None
    match_start: int


def scan_secrets(
    df: DataFrame, reach: int = MAX_LINK_DISTANCE, text_col: str = "text"
) -> DataFrame:
    """Add a ``secrets`` column with the spans that ``find_secrets`` returns for each full text.

    Null or empty text yields no spans. Other columns and duplicate rows are preserved. No shuffle
    is needed because scopes never cross document boundaries.
    """

    def scan_batch(texts: pa.Array) -> Columns:
        spans_by_row: list[list[Span]] = [[]] * len(texts)
        for row, candidate in _prefilter_texts(texts):
            spans_by_row[row] = find_secrets(candidate, reach)
        return [spans_by_row]

    return with_computed_columns(df, text_col, scan_batch, SPANS_SCHEMA)


def redact_secrets(
    df: DataFrame, reach: int = MAX_LINK_DISTANCE, text_col: str = "text"
) -> DataFrame:
    """Replace every reported span in ``text_col`` with ``PLACEHOLDER``.

    Overlapping spans are merged. Nulls, texts without secrets and all other columns are left
    unchanged.
    """

    def redact_batch(texts: pa.Array) -> Columns:
        redacted_texts = texts.to_numpy(zero_copy_only=False).tolist()
        for row, candidate in _prefilter_texts(texts):
            redacted_texts[row] = _redact_spans(
                candidate, find_secrets(candidate, reach)
            )
        return [redacted_texts]

    redacted_df = with_computed_columns(
        df, text_col, redact_batch, f"{identifier(text_col)} string", keep_source=False
    )
    return redacted_df.select(*map(identifier, df.columns))


def find_secrets(text: str, reach: int = MAX_LINK_DISTANCE) -> list[Span]:
    """Return all strong matches and any linked weak matches, sorted by start offset, then rule.

    A secret and a non-secret match are linked when they are in the same scope and at most ``reach``
    characters apart.
    """
    matches = _find_rule_matches(text)
    secrets = [match for match in matches if RULES[match.rule].is_secret]
    non_secrets = [match for match in matches if not RULES[match.rule].is_secret]
    links = _interval_join(secrets, non_secrets, reach) | _interval_join(
        non_secrets, secrets, reach
    )
    return [
        Span(
            RULES[match.rule].kind,
            match.start,
            match.end,
            links.get(match),
            match.match_start,
        )
        for match in matches
        if match in links or not RULES[match.rule].is_weak
    ]


def _prefilter_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    is_candidate = pc.match_substring_regex(
        texts.cast(pa.large_string()), PREFILTER_PATTERN
    ).fill_null(False)
    for row in np.flatnonzero(is_candidate.to_numpy(zero_copy_only=False)).tolist():
        yield row, texts[row].as_py()


def _find_rule_matches(text: str) -> list[RuleMatch]:
    """Return accepted matches, skipping weak ones that start where an earlier rule matched."""
    scope_ends = [match.start() for match in _SCOPE_END.finditer(text)]
    matches, seen_starts = [], set()
    for rule_index, (rule, pattern) in enumerate(zip(RULES, _PATTERNS, strict=True)):
        for match in pattern.finditer(text):
            start, end = match.span("value")
            is_suppressed = rule.is_weak and (
                start in seen_starts or match["value"] == PLACEHOLDER
            )
            if not is_suppressed and rule.accepts(match["value"]):
                scope = bisect_right(scope_ends, start)
                matches.append(RuleMatch(start, rule_index, end, scope, match.start()))
                seen_starts.add(start)
    return sorted(matches)


def _interval_join(
    matches: Sequence[RuleMatch], candidates: Sequence[RuleMatch], reach: int
) -> dict[RuleMatch, int]:
    """Map each match to the start of the nearest candidate in its scope and within ``reach``.

    Both inputs are sorted, so one pass suffices: the nearest is either the next candidate to start
    or the preceding one that ends last. This avoids enumerating all pairs, even with dense matches.
    """
    nearest, next_index, preceding = {}, 0, []
    for match in matches:
        while (
            next_index < len(candidates) and candidates[next_index].start <= match.start
        ):
            preceding = [
                max(
                    [*preceding, candidates[next_index]],
                    key=lambda candidate: candidate.end,
                )
            ]
            next_index += 1
        gaps = [
            (
                max(candidate.start - match.end, match.start - candidate.end),
                candidate.start,
            )
            for candidate in (*preceding, *candidates[next_index : next_index + 1])
            if candidate.scope == match.scope
        ]
        if gaps and min(gaps)[0] <= reach:
            nearest[match] = min(gaps)[1]
    return nearest


def _redact_spans(text: str, spans: Sequence[Span]) -> str:
    segments, position = [], 0
    for span in spans:
        if span.start >= position:
            segments.append(text[position : span.start])
        position = max(position, span.end)
    return PLACEHOLDER.join([*segments, text[position:]])
