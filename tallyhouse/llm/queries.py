"""Corpus jobs over a directory with the ``documents``, ``pages`` and ``embeddings`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.sql import aliased_columns
from tallyhouse.llm import near_duplicates
from tallyhouse.llm.credentials import RULES, scan_secrets
from tallyhouse.llm.language import fit_dictionaries, identify_language
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.llm.neighbours import build_partition_index
from tallyhouse.llm.packing import pack_texts
from tallyhouse.llm.pieces import encode_pieces
from tallyhouse.llm.token_files import read_token_files, tokenize_to_files
from tallyhouse.llm.top_scores import build_metric_tree, quantize_embeddings
from tallyhouse.llm.warc import read_warc, write_warc
from tallyhouse.llm.words import tokenizer_file
from tallyhouse.sources.scratch import ScratchSpace
from tallyhouse.sources.tables import load_table

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
HELD_OUT = "coalesce(crc32(string(doc_id)) % 5 = 0, false)"


def archived_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, then read back and return the verified records.

    Archives are written to ``folder``, which defaults to a new directory in shared scratch space.
    """
    folder = folder or ScratchSpace(spark, "archives").folder.path
    write_warc(load_table(spark, data_dir, "pages"), folder)
    records = read_warc(spark, folder)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def nearest_neighbours(
    spark: SparkSession, data_dir: str, k: int = 5, query_stride: int = 50
) -> DataFrame:
    """Find the ``k`` nearest neighbours by cosine for each id divisible by ``query_stride``."""
    vectors = load_table(spark, data_dir, "embeddings")
    return build_partition_index(vectors, k).search(
        vectors.where(f"vec_id % {query_stride} = 0")
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through SentencePiece and hash the ids and the decoded text."""
    model_path = tokenizer_file(PIECE_VOCABULARY, tokenizer_dir)
    return encode_pieces(_texts(spark, data_dir), model_path, with_decoded=True).select(
        "doc_id",
        *aliased_columns(
            n_tokens="bigint(size(piece_ids))",
            ids_sha256="sha2(array_join(CAST(piece_ids AS array<string>), ' '), 256)",
            decoded_sha256="sha2(decoded, 256)",
        ),
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents that share at least 75% of their five-word shingles."""
    return near_duplicates.near_duplicate_groups(_texts(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of the labelled documents and predict the language of every document."""
    docs = load_table(spark, data_dir, "documents")
    dictionaries = fit_dictionaries(
        docs.where(f"doc_id IS NOT NULL AND NOT {HELD_OUT}")
    )
    return identify_language(docs.select("doc_id", "text"), dictionaries).selectExpr(
        "doc_id",
        f"{HELD_OUT} AS held_out",
        "lang_pred",
        "lang_margin AS score",
        "lang_rejected AS rejected",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of secrets and linked credential parts in each document.

    Spans of strong patterns cover the full match, so an assignment starts at the variable name.
    """
    strong_kinds = [rule.kind for rule in RULES if not rule.is_weak]

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    count_exprs = {
        f"n_{kind}": f"bigint(size(filter(secrets, s -> s.kind = '{kind}')))"
        for kind in strong_kinds
    }
    strong_spans = f"filter(secrets, s -> s.kind IN {tuple(strong_kinds)})"
    start = f"if(s.kind IN {tuple(strong_kinds)}, s.match_start, s.start)"
    matches = f"transform(secrets, (s, place) -> struct({start} AS start, place, s.kind, s.end))"
    scanned = scan_secrets(_texts(spark, data_dir))
    return scanned.select(
        "doc_id", *aliased_columns(secrets=f"sort_array({matches})")
    ).select(
        "doc_id",
        *aliased_columns(
            **count_exprs,
            base_sha256=f"sha2({format_spans(strong_spans)}, 256)",
            spans=format_spans("secrets"),
        ),
    )


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files, then read back each document's offset, token count and checksum.

    Files are written to ``folder``, which defaults to a new directory in shared scratch space.
    """
    folder = folder or ScratchSpace(spark, "token-files").folder.path
    tokenizer_path = tokenizer_file(BYTE_VOCABULARY, tokenizer_dir)
    tokenize_to_files(_texts(spark, data_dir), folder, tokenizer_path, end_id=0)
    return read_token_files(spark, folder).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(token_ids) AS ids_crc32"
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    capacity: int = 2048,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pack the documents into training sequences and return the position of each chunk."""
    tokenizer_path = tokenizer_file(BYTE_VOCABULARY, tokenizer_dir)
    chunks = pack_texts(
        _texts(spark, data_dir), tokenizer_path, end_id=1, capacity=capacity
    )
    return chunks.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(token_ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def top_inner_products(
    spark: SparkSession, data_dir: str, k: int = 20, query_stride: int = 20
) -> DataFrame:
    """Run an exact top-``k`` inner product search over the quantized embeddings.

    The queries are the embeddings whose id is divisible by ``query_stride``.
    """
    vectors = quantize_embeddings(load_table(spark, data_dir, "embeddings"))
    return build_metric_tree(vectors).search(
        vectors.where(f"vec_id % {query_stride} = 0"), k
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license matches and the license with the longest match, if any."""
    longest_match = (
        "array_min(transform(licenses, m -> struct(-m.n_words, m.start, m))).m"
    )
    spans = "transform(licenses, m -> concat_ws(':', m.license, m.start, m.end))"
    return scan_licenses(_texts(spark, data_dir)).select(
        "doc_id",
        *aliased_columns(
            license=f"{longest_match}.license",
            coverage=f"{longest_match}.coverage",
            n_matches="bigint(size(licenses))",
            spans=f"array_join({spans}, ',')",
        ),
    )


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "documents").select("doc_id", "text")
