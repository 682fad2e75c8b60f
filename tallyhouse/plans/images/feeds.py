"""Ingestion jobs for a directory tree of photos."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.plans.images import ingest
from tallyhouse.sources.warehouse import Warehouse


def ingest_folder(
    warehouse: Warehouse,
    folder: str,
    table_path: str | None = None,
    checkpoint_path: str | None = None,
    files_per_batch: int = ingest.FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally append new photos to the photo table and return a manifest of all its photos."""
    photos = ingest.ingest_photos(
        warehouse, folder, table_path, checkpoint_path, files_per_batch
    )
    return ingest.build_photo_manifest(photos)
