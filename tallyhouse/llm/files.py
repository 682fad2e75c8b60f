"""Output directories, index persistence, and streaming I/O on shared storage from Spark tasks."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.folder_trees import resolve_filesystem
from tallyhouse.sources.storage import Location


def create_output_folder(spark: SparkSession, path: str) -> Location:
    """Create an output directory. Raise if it is not empty; existing files are never deleted."""
    folder = Location(spark, path).absolute()
    if folder.names():
        raise FileExistsError(f"{folder.path} is not empty")
    folder.make_folder()
    return folder


def save_index(
    folder: str, index_type: str, index_df: DataFrame, metadata: Mapping[str, object]
) -> None:
    """Write the index table and then its JSON ``metadata`` to a new directory."""
    target = create_output_folder(index_df.sparkSession, folder)
    index_df.write.parquet((target / "table").path)
    (target / f"{index_type}.json").create_text(
        json.dumps(metadata, default=np.ndarray.tolist)
    )


def load_index(
    spark: SparkSession, folder: str, index_type: str
) -> tuple[DataFrame, dict]:
    """Load the table and metadata of a fully written index of the given type."""
    source = Location(spark, folder)
    metadata_file = source / f"{index_type}.json"
    if not metadata_file.exists():
        raise FileNotFoundError(f"{folder} holds no whole {index_type}")
    return spark.read.parquet((source / "table").path), json.loads(
        metadata_file.read_text()
    )


def part_file_name(suffix: str) -> str:
    """Return the file name for the current task's partition, which is stable across retries."""
    return f"part-{TaskContext.get().partitionId():07d}{suffix}"


def open_file(path: str) -> pa.NativeFile:
    """Open a Spark-style file path for random-access reading."""
    filesystem, fs_path = resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to ``path`` on success.

    A lost executor leaves no visible partial file, and a retried task overwrites its own output.
    """
    filesystem, fs_path = resolve_filesystem(path)
    temp_path = f"{fs_path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, fs_path)
