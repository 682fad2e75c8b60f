"""Tests for patience alignment and license scanning. The text around the notices is synthetic."""

import random
import textwrap
from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import license_texts, queries
from tallyhouse.llm.license_texts import TEMPLATES, Template
from tallyhouse.llm.licenses import LicenseScanner, Match
from tallyhouse.llm.patience import align, longest_increasing_subsequence
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_rows

deterministic_settings = settings(database=None, derandomize=True, deadline=None)
NOTICES = {
    "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0": "Apache-2.0",
    "Released under the MIT License": "MIT",
    "All rights reserved": "LicenseRef-All-Rights-Reserved",
}


def scan(*texts: str | None, templates=TEMPLATES) -> list[list[Match]]:
    return LicenseScanner(templates).scan(pa.array(texts, pa.string()))


def names(text: str) -> list[str]:
    return [match.license for match in scan(text)[0]]


def test_detects_all_notices_without_false_positives(spark, data_dir):
    def summarize_notices(text):
        matches = sorted(
            (text.index(notice), notice) for notice in NOTICES if notice in text
        )
        return len(matches), ",".join(
            f"{NOTICES[notice]}:{start}:{start + len(notice)}"
            for start, notice in matches
        )

    licenses_df = queries.document_licenses(spark, data_dir)
    expected = [
        (doc_id, *summarize_notices(text)) for doc_id, text in documents(data_dir)
    ]
    assert_rows(licenses_df.select("doc_id", "n_matches", "spans"), expected)
    assert licenses_df.where(
        "(n_matches > 0) != (contains(spans, license) <=> true)"
    ).isEmpty()


@deterministic_settings
@given(st.permutations(range(8)))
def test_increasing_subsequence_has_maximum_length(values):
    subsequence = [
        value for _, value in longest_increasing_subsequence(list(enumerate(values)))
    ]
    assert subsequence == sorted(subsequence)
    assert not any(
        list(longer) == sorted(longer)
        for longer in combinations(values, len(subsequence) + 1)
    )


@deterministic_settings
@given(st.text("abcdef"), st.text("abcdef"))
def test_aligned_words_are_equal_and_in_order(text, template):
    pairs = align(text, template)
    assert all(text[a] == template[b] for a, b in pairs)
    assert all(a < c and b < d for (a, b), (c, d) in pairwise(pairs))
    assert len(align(text, text)) == len(text)


def test_aligns_repeated_words_separated_by_anchors():
    assert align("_a_X_a_", "aXa") == [(1, 0), (3, 1), (5, 2)]
    assert align("CAB", "ABC") == [(1, 0), (2, 1)]


def test_distinguishes_each_template_from_similar_licenses():
    padding = generate_text(random.Random(1), 50, "cc") + " 😀\n"
    matches_per_text = scan(
        *(f"{padding}{template.text}\n{padding}" for template in TEMPLATES)
    )
    assert [
        [(m.license, m.coverage, m.start) for m in matches]
        for matches in matches_per_text
    ] == [[(template.license, 1.0, len(padding))] for template in TEMPLATES]


def test_rewrapped_and_edited_license_matches_with_partial_coverage():
    words = license_texts.MIT.lower().split()
    words[40:50], words[100:100] = [], ["made", "up", "company"]
    comment = textwrap.indent(textwrap.fill(" ".join(words), 50), " * ")
    ((match,),) = scan(f"{'the of and to ' * 5000}\n/*\n{comment}\n */")
    assert match.license == "MIT" and 0.9 < match.coverage < 0.95


@pytest.mark.parametrize(
    ("text", "wanted"),
    [
        ("Distributed under the MIT license.", ["MIT"]),
        ("Released under the Other License", []),
        ("reserved rights all", []),
        ("All rights reserved. " * 3, ["LicenseRef-All-Rights-Reserved"] * 3),
        (f"{license_texts.MIT}\n{license_texts.MIT}", ["MIT"] * 2),
        (
            f"{license_texts.BSD_3_CLAUSE} or CC BY-SA 4.0",
            ["BSD-3-Clause", "CC-BY-SA-4.0"],
        ),
        (" ".join(sorted(license_texts.MIT.split())), []),
        (license_texts.BSD_2_CLAUSE[:200], []),
    ],
    ids=range(8),
)
def test_matching_checks_word_order_coverage_and_required_words(text, wanted):
    assert names(text) == wanted


def test_no_matches_across_text_boundaries_or_in_edge_case_texts():
    assert not any(
        scan("All rights", "reserved", "All rig", "hts reserved", *EDGE_CASE_TEXTS)
    )


def test_breaks_ties_by_license_name():
    duplicate_templates = [
        Template("B", "use it freely"),
        Template("A", "use it freely"),
    ]
    assert scan("é Use it, freely!", templates=duplicate_templates) == [
        [Match("A", 1.0, 3, 2, 16)]
    ]
