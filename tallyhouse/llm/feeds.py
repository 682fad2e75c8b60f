"""Corpus jobs that read from files: archives, tables and saved indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.license_texts import TEMPLATES
from tallyhouse.llm.licenses import read_templates, scan_licenses
from tallyhouse.llm.neighbours import PartitionIndex, build_partition_index
from tallyhouse.llm.warc import read_warc
from tallyhouse.sources.tables import small_frame


def archive_records(
    spark: SparkSession, archives: str, strict: bool = True
) -> DataFrame:
    """Read and verify every record of the ``*.warc.gz`` files in a directory tree.

    If ``strict`` is false, corrupt records are returned with ``problem`` set and reading continues.
    """
    return read_warc(spark, archives, strict)


def license_matches(
    spark: SparkSession,
    documents: str,
    templates: str | None = None,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Return one row per license match in a Parquet table of ``doc_id`` and ``text``.

    ``templates`` is a directory of ``IDENTIFIER.txt`` files that extend the built-in templates.
    """
    all_templates = [
        *TEMPLATES,
        *(read_templates(spark, templates) if templates else ()),
    ]
    documents_df = spark.read.parquet(documents).select("doc_id", "text")
    return scan_licenses(documents_df, all_templates, min_coverage).selectExpr(
        "doc_id", "inline(licenses)"
    )


def index_embeddings(
    spark: SparkSession,
    embeddings: str,
    index: str,
    k: int = 5,
    target_recall: float = 0.97,
) -> DataFrame:
    """Index Parquet ``vec_id`` and ``embedding`` rows into a new directory and return a summary."""
    partition_index = build_partition_index(
        spark.read.parquet(embeddings), k, target_recall
    )
    partition_index.save(index)
    summary = (
        sum(partition_index.rows_per_partition),
        partition_index.router.n_partitions,
        partition_index.probes,
        partition_index.recall,
    )
    return small_frame(
        spark, [summary], "n_rows long, n_partitions int, probes int, recall double"
    )


def search_index(spark: SparkSession, index: str, queries: str) -> DataFrame:
    """Find the nearest neighbours in a saved index for a Parquet table of query embeddings."""
    return PartitionIndex.load(spark, index).search(spark.read.parquet(queries))
