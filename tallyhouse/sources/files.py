"""CSV and text file I/O."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# RFC 4180: include a header row, escape quotes by doubling them, and preserve whitespace.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# A custom null sentinel stops Spark from reading quoted empty strings as null.
PRESERVE_EMPTY_STRING_OPTIONS = {"nullValue": "\0null"}
ROWS_PER_FILE = 2_000_000


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: str,
    line_breaks: bool = False,
) -> DataFrame:
    """Read CSV files, directories or glob patterns into one DataFrame with an explicit schema.

    ``line_breaks`` enables multiline quoted values. This makes files non-splittable, so leave it
    off for fact tables unless they span many files, like the output of ``write_csv``.
    """
    reader = spark.read.options(
        **CSV_DIALECT, **PRESERVE_EMPTY_STRING_OPTIONS, multiLine=line_breaks
    )
    return reader.schema(schema).csv(paths if isinstance(paths, str) else list(paths))


def write_csv(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write ``df`` to a new directory as CSV that round-trips through ``read_csv``.

    ``rows_per_file`` bounds the work per task when files are read without splitting.
    """
    writer = df.write.options(
        **CSV_DIALECT, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    )
    writer.option("maxRecordsPerFile", rows_per_file).csv(path)


def read_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Read each ``line`` of the matching files, with a ``position`` that sorts by file and line."""
    return spark.read.text(pattern).selectExpr(
        "value AS line",
        """named_struct(
            'file', _metadata.file_path,
            'block', _metadata.file_block_start,
            'line', monotonically_increasing_id()) AS position""",
    )
