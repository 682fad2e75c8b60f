"""Tests for language identification, evaluated on held-out texts."""

import random
import zlib

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.language import (
    CompressionClassifier,
    fit_dictionaries,
    identify_language,
)
from tallyhouse.sources.tables import load_table
from tests.llm.corpus import SYLLABLES, TEXT_SCHEMA, generate_text, read_table_rows
from tests.support import assert_rows

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def dictionaries(frame):
    rng = random.Random(8)
    return fit_dictionaries(
        frame(
            [(generate_text(rng, 80, lang), lang) for lang in [*SYLLABLES] * 40],
            LABELLED_SCHEMA,
        )
    )


def test_predicts_language_of_held_out_documents(spark, data_dir):
    docs = read_table_rows(data_dir, "documents", "doc_id", "text", "lang")
    predictions = queries.document_languages(spark, data_dir).collect()
    assert len(predictions) == len(docs)
    predictions_by_id = {row.doc_id: row for row in predictions}
    is_correct = []
    for doc_id, text, lang in docs:
        row = predictions_by_id[doc_id]
        assert row.held_out == (
            doc_id is not None and zlib.crc32(b"%d" % doc_id) % 5 == 0
        )
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, text or "")))
        assert 0 <= row.score <= 1
        if row.held_out and lang and len((text or "").split()) >= 20:
            is_correct.append(row.lang_pred == lang and not row.rejected)
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_held_out_labels_do_not_leak_into_predictions(spark, tables, write_tables):
    docs_df = load_table(spark, tables, "documents")
    relabelled_df = docs_df.selectExpr(
        "doc_id", "text", f"if({queries.HELD_OUT}, 'xx', lang) AS lang"
    )
    expected = queries.document_languages(spark, tables).collect()
    assert_rows(
        queries.document_languages(spark, write_tables(documents=relabelled_df)),
        expected,
    )


def test_sample_is_bounded_and_independent_of_partitioning(frame):
    rng = random.Random(9)
    rows = [(generate_text(rng, 100), "aa") for _ in range(400)] + [("copy", "bb")] * 30
    rows += [(None, "cc"), ("12", "cc"), ("words", None)]
    first, second = (
        fit_dictionaries(
            frame(rows, LABELLED_SCHEMA).repartition(n), excerpts=16, excerpt_chars=50
        )
        for n in (1, 5)
    )
    assert first == second and list(first) == ["aa", "bb"]
    assert 12 * 51 < len(first["aa"]) <= 16 * 51 + 1
    assert first["bb"] == b" copy "
    with pytest.raises(ValueError, match="more than 1 "):
        fit_dictionaries(frame(rows, LABELLED_SCHEMA), max_languages=1)


def test_classifier_uses_full_text_and_ignores_case(dictionaries):
    rng = random.Random(1)
    text = f"{generate_text(rng, 3000, 'aa')} {generate_text(rng, 9000, 'bb')}".upper()
    assert CompressionClassifier(dictionaries).classify(text)[0] == "bb"


def test_rejects_low_margin_predictions(frame, dictionaries):
    texts = [
        generate_text(random.Random(1), 30, "cc"),
        "これは学習していない言語で書かれた文章です",
        "12 34",
        None,
    ]
    predictions_df = identify_language(
        frame(enumerate(texts), TEXT_SCHEMA), dictionaries
    )
    flags_df = predictions_df.selectExpr("doc_id", "lang_pred = 'und'", "lang_rejected")
    assert_rows(
        flags_df,
        [(0, False, False), (1, False, True), (2, True, True), (3, True, True)],
    )


def test_tie_picks_first_language_and_single_language_uses_baseline(dictionaries):
    text = generate_text(random.Random(1), 30)
    tied_classifier = CompressionClassifier(
        {"z": dictionaries["aa"], "a": dictionaries["aa"]}
    )
    assert tied_classifier.classify(text) == ("z", 0)
    assert CompressionClassifier({"aa": dictionaries["aa"]}).classify(text)[1] > 0.1
    assert CompressionClassifier({"cc": dictionaries["cc"]}).classify(text)[1] < 0.01
    assert CompressionClassifier({}).classify(text) == (None, 0)


def test_classifies_short_texts(dictionaries):
    rng = random.Random(2)
    classifier = CompressionClassifier(dictionaries)
    predictions = [classifier.classify(generate_text(rng, 2, "bb")) for _ in range(200)]
    assert sum(lang == "bb" and margin >= 0.01 for lang, margin in predictions) >= 190
