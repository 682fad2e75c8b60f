"""Secret scans. Every key, password, name and host here is made up for the tests."""

import hashlib
import random
import re
import time

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.credentials import RULES, find_secrets, redact_secrets, scan_secrets
from tests.llm.corpus import TEXT_SCHEMA, documents
from tests.support import assert_rows, column

ACCESS_KEY_ID = "AKIA" + "MADEUP0123456789"
SECRET_KEY = "madeUp/Zq8Xw3Rv7Tn1Ks5Jh9Gf2Lb6Cy4Mo0PiE"
HEX_TOKEN = "0123456789abcdef" * 2
REFERENCE_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]
FRAGMENTS = [
    *(
        ACCESS_KEY_ID,
        ACCESS_KEY_ID[:-1],
        SECRET_KEY,
        HEX_TOKEN,
        HEX_TOKEN[:23],
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "pwd",
    ),
    *(
        "user",
        "host",
        "db://",
        "@",
        "abc",
        "abcdef",
        "😀",
        "\n\n",
        "x" * 90,
        '"',
        *"=: " * 3,
    ),
]


def find_reference_spans(text: str, whole: bool = False) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span(0 if whole else group))
        for kind, pattern, group, min_length in REFERENCE_PATTERNS
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def describe_detected_secrets(text: str) -> list[str]:
    return [f"{span.kind} {text[span.start : span.end]}" for span in find_secrets(text)]


@pytest.fixture(scope="module")
def jumbles() -> list[str]:
    rng = random.Random(12)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 40))) for _ in range(4000)]


def test_base_spans_match_reference_patterns(spark, data_dir):
    def summarize_spans(text):
        spans = find_reference_spans(text, whole=True)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans) for kind, *_ in REFERENCE_PATTERNS
        ]
        return *counts, hashlib.sha256(serialized.encode()).hexdigest(), serialized

    expected = [
        (doc_id, *summarize_spans(text)) for doc_id, text in documents(data_dir)
    ]
    assert_rows(queries.secret_spans(spark, data_dir), expected)


def test_assignment_span_starts_at_key_name(spark, frame, write_tables):
    docs_df = frame([(1, f'😀 Token = "{HEX_TOKEN}" user=ann')], TEXT_SCHEMA)
    spans_df = queries.secret_spans(spark, write_tables(documents=docs_df))
    base_spans = "assign:2:43,hex:11:43"
    digest = hashlib.sha256(base_spans.encode()).hexdigest()
    assert_rows(spans_df, [(1, 1, 0, 1, digest, f"{base_spans},user:50:53")])


def test_linking_and_prefilter_preserve_all_base_spans(frame, jumbles):
    spans_per_doc = column(
        scan_secrets(frame(enumerate(jumbles), TEXT_SCHEMA)), "secrets", "doc_id"
    )
    for text, spans in zip(jumbles, spans_per_doc, strict=True):
        assert list(map(tuple, spans)) == find_secrets(text)
        assert [
            s[:3] for s in spans if s.kind in ("assign", "access", "hex")
        ] == find_reference_spans(text)


def test_sweep_linking_matches_brute_force(jumbles):
    is_secret = {rule.kind: rule.is_secret for rule in RULES}
    for text in (text for text in jumbles if "\n" not in text):
        spans = find_secrets(text, reach=len(text))
        expected = {
            a[:3]
            for a in spans
            for b in spans
            if is_secret[a.kind] != is_secret[b.kind]
            and max(a.start - b.end, b.start - a.end) <= 20
        }
        assert {
            s[:3] for s in find_secrets(text, reach=20) if s.linked_to is not None
        } == expected


@pytest.mark.parametrize(
    ("text", "wanted"),
    [
        (f"see {SECRET_KEY} here", []),
        ("user=ann host=db.example", []),
        ("pwd=hunt3r! and pin: 1234", []),
        (f"{ACCESS_KEY_ID} {'Ab' * 20}", [f"access {ACCESS_KEY_ID}"]),
        (
            f"id {ACCESS_KEY_ID}\nand {SECRET_KEY}",
            [f"access {ACCESS_KEY_ID}", f"key {SECRET_KEY}"],
        ),
        (f"{ACCESS_KEY_ID}\n\n{SECRET_KEY}", [f"access {ACCESS_KEY_ID}"]),
        (f"{ACCESS_KEY_ID}\r\n[other]\r\n{SECRET_KEY}", [f"access {ACCESS_KEY_ID}"]),
        (f"{ACCESS_KEY_ID}\n \t \r\n{SECRET_KEY}", [f"access {ACCESS_KEY_ID}"]),
        (f"{ACCESS_KEY_ID}\n  ---- \n{SECRET_KEY}", [f"access {ACCESS_KEY_ID}"]),
        (
            f"{ACCESS_KEY_ID}{' ' * 200}{SECRET_KEY}",
            [f"access {ACCESS_KEY_ID}", f"key {SECRET_KEY}"],
        ),
        (f"{ACCESS_KEY_ID}{' ' * 201}{SECRET_KEY}", [f"access {ACCESS_KEY_ID}"]),
        (
            "Server=db.example;Uid=ann;Pwd=x!9",
            ["endpoint db.example", "user ann", "password x!9"],
        ),
        (
            "é sql://ann:x!9@db.example:54/a",
            ["user ann", "password x!9", "endpoint db.example:54"],
        ),
        (
            "endpoint: https://a.example/v1 token: abcdef",
            ["endpoint a.example", "assign abcdef"],
        ),
        (f'token = "{HEX_TOKEN}"', [f"assign {HEX_TOKEN}", f"hex {HEX_TOKEN}"]),
        ("token=token: abcdefgh", []),
    ],
)
def test_weak_matches_require_complementary_match_in_scope(text, wanted):
    assert describe_detected_secrets(text) == wanted


def test_text_with_many_matches_is_fully_scanned():
    spans = find_secrets("user=ann pwd=x!9 " * 30_000)
    assert len(spans) == 60_000 and spans[-1].linked_to == spans[-2].start


@pytest.mark.parametrize(
    "run", [" ", "\t ", "-", "=", "[", "a.", "://a:", "pin ", "Ab3"]
)
def test_repetitive_input_avoids_catastrophic_backtracking(run):
    start_time = time.process_time()
    assert describe_detected_secrets(f"token=abcdef\n\n{run * 100_000}!") == [
        "assign abcdef"
    ]
    assert time.process_time() - start_time < 10


def test_redaction_masks_only_detected_spans(frame):
    texts = [
        None,
        "",
        "plain é",
        f'😀 user=ann token="{HEX_TOKEN}" end',
        "db://ann:x!9@db.example/a",
    ]
    docs_df = frame(
        [(text, n) for n, text in enumerate(texts)], "text string, secrets int"
    )
    redacted_df = redact_secrets(docs_df)
    masked = [
        '😀 user=[REDACTED] token="[REDACTED]" end',
        "db://[REDACTED]:[REDACTED]@[REDACTED]/a",
    ]
    assert_rows(
        redacted_df, [(text, n) for n, text in enumerate([*texts[:3], *masked])]
    )
    assert scan_secrets(redacted_df).where("size(secrets) > 0").isEmpty()
