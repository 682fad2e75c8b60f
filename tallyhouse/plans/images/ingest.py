"""Ingest photo files into a table without shuffling their binary content."""

from __future__ import annotations

import math
import re
import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.sql import literal
from tallyhouse.plans.images.headers import image_size_column
from tallyhouse.sources.folder_trees import LISTING_SCHEMA, list_files, read_files
from tallyhouse.sources.scratch import ScratchSpace
from tallyhouse.sources.storage import Location
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.runs import build_stream_writer, await_streams
from tallyhouse.streaming.sources import read_parquet_stream

PHOTO_TABLE = "photos"
SIZE_VIEW = "photo_sizes"

SUFFIX = ".jpg"
LABEL_PARENT = "photos"
FILES_PER_BATCH = 100_000
LARGE_THRESHOLD_PIXELS = 400
# Photos are compressed already; compressing them again would only cost time.
CODEC = "uncompressed"


def stream_photos(
    folder: Location, listings_dir: Location, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream ``file_path`` and ``file_content`` for the photos now under ``folder``, oldest first.

    Executors list the directory tree and append new photo paths to the table in ``listings_dir``,
    one listing file per micro-batch. The stream reads that table, so Spark tracks one file name per
    batch instead of one per photo. Empty files are left for a later run, as they may still be
    uploading.
    """
    spark, root = folder.spark, folder.absolute().path
    listings_dir.make_folder()
    known_files = spark.read.schema(LISTING_SCHEMA).parquet(
        listings_dir.path, recursiveFileLookup=True
    )
    with ScratchSpace(spark, "listing") as scratch:
        photos = list_files(scratch, root).where(
            f"endswith(file_path, {literal(SUFFIX)}) AND size > 0"
        )
        new_files, num_new_files = scratch.save_counted(
            photos.join(known_files, "file_path", "left_anti")
        )
        if num_new_files:
            num_batches = math.ceil(num_new_files / files_per_batch)
            _append_ordered_listings(
                new_files.repartitionByRange(num_batches, "modified_ms", "file_path"),
                listings_dir,
            )
    return read_files(
        read_parquet_stream(
            spark, listings_dir.path, LISTING_SCHEMA, files_per_batch=1
        ),
        root,
    )


def extract_photo_metadata(
    files: DataFrame, label_parent: str = LABEL_PARENT
) -> DataFrame:
    """Return non-empty photos with their size, labeled by their subfolder of ``label_parent``."""
    label_expr = (
        f"regexp_extract(file_path, {literal(re.escape(label_parent) + '/([^/]*)')}, 1)"
    )
    photos = files.where(
        f"endswith(file_path, {literal(SUFFIX)}) AND length(file_content) > 0"
    )
    return photos.select(
        "file_path",
        image_size_column("file_content").alias("size"),
        F.expr(f"{label_expr} AS label"),
        F.expr("file_content AS content"),
    )


def ingest_photos(
    warehouse: Warehouse,
    source_dir: str,
    table_path: str | None = None,
    checkpoint_path: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally append new photos from a directory tree to the ``photos`` table.

    The table data and the checkpoint are stored in the warehouse unless explicit paths are given.
    """
    spark = warehouse.spark
    table_dir = (
        Location(spark, table_path).absolute()
        if table_path
        else warehouse.folder(PHOTO_TABLE)
    )
    checkpoint_dir = Location(
        spark, checkpoint_path or warehouse.progress_path(PHOTO_TABLE)
    )
    photos = extract_photo_metadata(
        stream_photos(
            Location(spark, source_dir), checkpoint_dir / "listings", files_per_batch
        )
    )
    writer = build_stream_writer(photos, checkpoint_dir.path, None)
    await_streams(
        writer.format("parquet").option("compression", CODEC).start(table_dir.path)
    )
    warehouse.register_table(PHOTO_TABLE, table_dir, photos.schema)
    return warehouse.table(PHOTO_TABLE)


def save_photos(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Overwrite the ``photos`` table from a DataFrame of file paths and contents."""
    return warehouse.replace_table(
        PHOTO_TABLE, extract_photo_metadata(files), compression=CODEC
    )


def build_photo_manifest(photos: DataFrame) -> DataFrame:
    """Return photo metadata, with the content replaced by its byte length and SHA-256 checksum."""
    return photos.selectExpr(
        "file_path",
        "label",
        "size.width",
        "size.height",
        "bigint(length(content)) AS content_bytes",
        "sha2(content, 256) AS content_sha256",
    )


def count_photos_by_label(
    warehouse: Warehouse, large_threshold_pixels: int = LARGE_THRESHOLD_PIXELS
) -> DataFrame:
    """Count total and large photos per label via the ``photo_sizes`` view, which reads no content."""
    warehouse.replace_view(
        SIZE_VIEW,
        f"SELECT file_path, label, size.* FROM {warehouse.qualified(PHOTO_TABLE)}",
    )
    return warehouse.spark.sql(
        f"""
        SELECT label, count(*) AS image_count,
            count_if(width >= :pixels AND height >= :pixels) AS large_count
        FROM {warehouse.qualified(SIZE_VIEW)}
        GROUP BY label
        """,
        args={"pixels": large_threshold_pixels},
    )


def _append_ordered_listings(listings_df: DataFrame, listings_dir: Location) -> None:
    """Atomically add one file per partition, with increasing mtimes to preserve stream order."""
    staging_dir = listings_dir.new_child("_run")
    listings_df.write.parquet(staging_dir.path)
    for modified_ms, name in enumerate(staging_dir.names(), int(time.time() * 1000)):
        (staging_dir / name).set_modified(modified_ms)
    staging_dir.move_to(listings_dir / staging_dir.name.removeprefix("_"))
