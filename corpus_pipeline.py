"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage. The
last stage returns sequence segments; the others preserve their input columns, regardless of name.
Texts are never truncated, and every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.sql import identifier
from tallyhouse.llm.credentials import redact_secrets
from tallyhouse.llm.language import fit_dictionaries, identify_language
from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.llm.packing import pack_texts
from tallyhouse.llm.queries import BYTE_VOCABULARY
from tallyhouse.llm.words import tokenizer_file
from tallyhouse.sources.scratch import ScratchSpace
from tallyhouse.sources.storage import Location
from tallyhouse.sources.tables import load_table

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language dictionaries on the labelled documents and drop unidentifiable documents.

    Null texts, texts without letters and ties between languages are dropped. Labels are optional.
    If no document has one, nothing can be fitted and every text containing a letter is kept.
    """
    dictionaries = fit_dictionaries(docs)
    if not dictionaries:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return (
        identify_language(_wrap_row_as_struct(docs), dictionaries)
        .where("NOT lang_rejected")
        .select("row.*")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ``doc_id`` per group.

    Texts without words and rows with a null id are never grouped and are always kept.
    """
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and their associated credential fields, and update ``n_chars``.

    No rows are dropped. Rows with no secrets or a null text are unchanged.
    """
    redacted_df = redact_secrets(_wrap_row_as_struct(docs))
    columns = {name: redacted_df["row"][name] for name in docs.columns} | {
        "text": redacted_df["text"]
    }
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(F.expr("text != row.text"), length).otherwise(
            columns["n_chars"]
        )
    return redacted_df.select(*(value.alias(name) for name, value in columns.items()))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, treating null text as empty, and pack the token ids into sequences.

    Returns one row per segment with its position, its token ids and their checksum.
    """
    vocabulary = tokenizer_file(BYTE_VOCABULARY)
    return pack_texts(docs, vocabulary, END_OF_DOCUMENT, SEQUENCE_TOKENS).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(token_ids) AS ids_crc32",
        "* EXCEPT (doc_id, start, length)",
    )


STAGES = [
    ("language_id", keep_clear_languages),
    ("near_dedup", keep_one_per_group),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is checkpointed as Parquet, so losing an executor only recomputes part of
    one stage. By default, outputs go to the shared scratch folder and intermediate outputs are
    deleted at the end.

    If ``folder`` is given, every output is retained there under its stage name, and a rerun resumes
    after the last completed stage. Use a different folder for a different set of documents.
    """
    docs = load_table(spark, sf_dir, "documents")
    if folder:
        return _run_stages(STAGES, docs, sf_dir, Location(spark, folder))
    with ScratchSpace(spark, "corpus-stages") as scratch:
        cleaned_docs = _run_stages(STAGES[:-1], docs, sf_dir, scratch.folder)
        return _run_stages(
            STAGES[-1:], cleaned_docs, sf_dir, ScratchSpace(spark, "corpus").folder
        )


def _run_stages(
    stages: Sequence[Stage], docs: DataFrame, sf_dir: str, folder: Location
) -> DataFrame:
    """Run the stages not yet completed in ``folder``. Each attempt writes to its own directory."""
    spark = folder.spark
    for name, stage in stages:
        stage_dir = folder / name
        output_dir = _find_completed_attempt(stage_dir)
        if output_dir is None:
            output_dir = stage_dir.new_child("attempt")
            stage(spark, docs, sf_dir).write.parquet(output_dir.path)
        docs = spark.read.parquet(output_dir.path)
    return docs


def _find_completed_attempt(stage_dir: Location) -> Location | None:
    attempt_dirs = (stage_dir / name for name in stage_dir.names())
    return next((path for path in attempt_dirs if (path / "_SUCCESS").exists()), None)


def _wrap_row_as_struct(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest all columns in ``row`` to avoid collisions with operator columns."""
    return docs.select("text", F.struct(*map(identifier, docs.columns)).alias("row"))
