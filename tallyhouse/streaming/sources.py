"""File and Kafka streaming sources. Existing data is included and processed oldest first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.files import CSV_DIALECT

FILES_PER_BATCH = 1000
RECORDS_PER_BATCH = 10_000_000


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files recursively from ``folder``, up to ``files_per_batch`` per trigger."""
    return _read_file_stream(
        spark, "parquet", folder, schema, maxFilesPerTrigger=files_per_batch
    )


def read_csv_stream(
    spark: SparkSession,
    folder: str,
    schema: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream CSV files with headers recursively, up to ``files_per_batch`` per trigger."""
    return _read_file_stream(
        spark, "csv", folder, schema, maxFilesPerTrigger=files_per_batch, **CSV_DIALECT
    )


def read_kafka_stream(
    spark: SparkSession,
    brokers: str,
    topic: str,
    records_per_batch: int = RECORDS_PER_BATCH,
) -> DataFrame:
    """Stream records from a Kafka topic. Requires the ``spark-sql-kafka`` package."""
    options = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": records_per_batch,
    }
    return spark.readStream.format("kafka").options(**options).load()


def _read_file_stream(
    spark: SparkSession,
    file_format: str,
    folder: str,
    schema: str,
    **options: str | int,
) -> DataFrame:
    # By default Spark silently skips files more than a week older than the newest one it has seen,
    # which would drop late-arriving files copied in with their original timestamps.
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge="36500d", **options
    )
    return reader.format(file_format).schema(schema).load(folder)
