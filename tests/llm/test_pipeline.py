"""The stages from raw documents to packed sequences. The secrets are made up for the tests."""

import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tallyhouse.sources.scratch import ScratchSpace
from tallyhouse.sources.tables import load_table
from tests.llm.conftest import SCHEMAS
from tests.llm.corpus import SYLLABLES, library_ids, generate_text
from tests.support import assert_rows


def test_cleaning_preserves_schema_and_all_remaining_documents_are_packed(
    spark, data_dir
):
    docs_df = input_df = load_table(spark, data_dir, "documents")
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    with ScratchSpace(spark, "test") as scratch:
        for _, stage in cleaning_stages:
            docs_df = scratch.save(stage(spark, docs_df, data_dir))
            assert docs_df.dtypes == input_df.dtypes
        cleaned_rows = docs_df.select("doc_id", "text").collect()
        token_counts = dict(
            pack(spark, docs_df, data_dir).groupBy("doc_id").sum("length").collect()
        )
    assert len(token_counts) == len(cleaned_rows) >= 0.7 * input_df.count()
    assert token_counts == {
        doc_id: len(library_ids(text)) + 1 for doc_id, text in cleaned_rows
    }


def test_packed_ids_reflect_filtering_deduplication_and_masking(
    spark, frame, write_tables
):
    rng = random.Random(21)
    clean_texts = [(generate_text(rng, 120, lang), lang) for lang in [*SYLLABLES] * 15]
    text_before_secret = generate_text(rng, 100)
    dropped_texts = [
        (None, "aa"),
        ("123 456", "aa"),
        ("学習していない言語の文章です", None),
    ]
    dropped_texts += [
        clean_texts[0],
        (clean_texts[1][0].replace(" ", "\n"), "bb"),
        (clean_texts[3][0] + " ka", "aa"),
    ]
    texts = [
        *clean_texts,
        (f"{text_before_secret} user=ann password=made-up-42", "aa"),
        *dropped_texts,
    ]
    docs_df = frame(
        [(doc_id, text, lang, "web", 0) for doc_id, (text, lang) in enumerate(texts)],
        SCHEMAS["documents"],
    )

    ids_by_doc = {}
    pieces_df = corpus_pipeline.run(spark, write_tables(documents=docs_df))
    for piece in pieces_df.orderBy("start").collect():
        ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.token_ids, "<u4").tolist()
        )
    expected_texts = [
        *(text for text, _ in clean_texts),
        f"{text_before_secret} user=[REDACTED] password=[REDACTED]",
    ]
    assert ids_by_doc == {
        doc_id: [*library_ids(text), 1] for doc_id, text in enumerate(expected_texts)
    }


def test_masking_updates_only_rows_with_secrets(spark, frame):
    unchanged_rows = [(1, "plain", "aa", None, 99), (2, None, None, None, None)] * 2
    docs_df = frame(
        [*unchanged_rows, (3, "é token=abcdef", "aa", "web", 14)], SCHEMAS["documents"]
    )
    masked_df = corpus_pipeline.mask_secrets(spark, docs_df, "")
    assert_rows(
        masked_df, [*unchanged_rows, (3, "é token=[REDACTED]", "aa", "web", 18)]
    )


def test_language_filter_keeps_texts_with_letters_when_no_labels_exist(spark, frame):
    docs_df = frame(
        [(doc_id, text, None, None, 0) for doc_id, text in enumerate(["a", "1", None])],
        SCHEMAS["documents"],
    )
    filtered_df = corpus_pipeline.keep_clear_languages(spark, docs_df, "")
    assert Counter(row.doc_id for row in filtered_df.collect()) == {0: 1}


def test_failed_run_resumes_after_last_completed_stage(
    spark, tables, tmp_path, monkeypatch
):
    stage_calls = []

    def filter_even_ids(spark, docs_df, sf_dir):
        stage_calls.append("even_ids")
        return docs_df.where("doc_id % 2 = 0")

    def fail_once(spark, docs_df, sf_dir):
        stage_calls.append("fails_once")
        is_first_attempt = stage_calls.count("fails_once") == 1
        return (
            docs_df.where("boolean(raise_error('made up for the test'))")
            if is_first_attempt
            else docs_df
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("even", filter_even_ids), ("shaky", fail_once)]
    )
    with pytest.raises(Exception, match="made up for the test"):
        corpus_pipeline.run(spark, tables, str(tmp_path))
    resumed_df = corpus_pipeline.run(spark, tables, str(tmp_path))
    assert stage_calls == ["even_ids", "fails_once", "fails_once"]
    assert (
        resumed_df.count()
        == load_table(spark, tables, "documents").where("doc_id % 2 = 0").count()
    )
