"""Distributed recursive file listing and reading.

Spark's built-in file sources list files on the driver, hold every path in driver memory, and skip
names that start with a dot or an underscore. These functions run on the executors and avoid those
limitations.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame

from tallyhouse.session import distribute_package, get_task_count
from tallyhouse.sources.scratch import ScratchSpace
from tallyhouse.sources.tables import small_frame

LISTING_SCHEMA = "file_path string, modified_ms bigint, size bigint"
CONTENT_BATCH_BYTES = 16 << 20
ENTRIES_PER_TASK = 20_000
# The overhead of one directory listing request roughly equals the cost of this many entries.
ENTRIES_PER_REQUEST = 100

_HADOOP_PATH = re.compile(
    r"(?:(?P<scheme>[\w+.-]+):)?(?://(?P<host>[^/]*))?(?P<path>.*)", re.S
)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_ENTRY_TYPE = pa.struct(
    {
        "file_path": pa.string(),
        "modified_ms": pa.int64(),
        "size": pa.int64(),
        "is_folder": pa.bool_(),
    }
)


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow file system and a path within it."""
    scheme, host, fs_path = _HADOOP_PATH.fullmatch(path).groups()
    if scheme in (None, "file"):
        return LocalFileSystem(), fs_path
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host or ''}{quote(fs_path)}"
    )


def list_files(
    scratch: ScratchSpace, root: str, entries_per_task: int = ENTRIES_PER_TASK
) -> DataFrame:
    """Recursively list all files under ``root`` as a DataFrame with ``LISTING_SCHEMA``.

    Each task traverses subdirectories until it exhausts its ``entries_per_task`` budget. Unvisited
    directories are redistributed across tasks in the next iteration, so depth alone does not add
    iterations.
    """
    spark = scratch.spark
    distribute_package(spark)
    files_df = small_frame(spark, [], LISTING_SCHEMA)
    pending_dirs_df = small_frame(spark, [("",)], "folder string")
    num_pending = 1
    walk = partial(_list_entries, root=root, allowance=entries_per_task)
    while num_pending:
        repartitioned_df = pending_dirs_df.repartition(
            min(num_pending, get_task_count(spark))
        )
        listing_df = repartitioned_df.mapInArrow(
            walk, f"{LISTING_SCHEMA}, is_folder boolean"
        )
        entries_df, num_pending = scratch.save_counted(
            listing_df, "count_if(is_folder)"
        )
        files_df = files_df.union(entries_df.where("NOT is_folder").drop("is_folder"))
        pending_dirs_df = entries_df.where("is_folder").selectExpr(
            "file_path AS folder"
        )
    return files_df


def read_files(listing_df: DataFrame, root: str) -> DataFrame:
    """Read listed files as ``file_path`` and ``file_content``; deleted files have null content."""
    spark = listing_df.sparkSession
    distribute_package(spark)
    num_partitions = spark.sparkContext.defaultParallelism
    paths_df = listing_df.select("file_path").repartition(num_partitions, "file_path")
    return paths_df.mapInArrow(
        partial(_read_contents, root=root), "file_path string, file_content binary"
    )


def _list_entries(
    batches: Iterator[pa.RecordBatch], root: str, allowance: int
) -> Iterator[pa.RecordBatch]:
    """Yield files under the input directories, plus subdirectories deferred to other tasks."""
    fs, base_path = resolve_filesystem(root)
    for start_dir in chain.from_iterable(
        batch["folder"].to_pylist() for batch in batches
    ):
        queue = deque([start_dir])
        while queue and (allowance > 0 or queue[0] == start_dir):
            directory, rows = queue.popleft(), []
            selector = FileSelector(
                f"{base_path}/{directory}", allow_not_found=bool(directory)
            )
            entries = fs.get_file_info(selector)
            allowance -= ENTRIES_PER_REQUEST + len(entries)
            for entry in entries:
                path = directory + entry.base_name
                if entry.type == FileType.Directory:
                    queue.append(f"{path}/")
                else:
                    rows.append(
                        (path, (entry.mtime_ns or 0) // 10**6, entry.size, False)
                    )
            yield pa.RecordBatch.from_struct_array(pa.array(rows, _ENTRY_TYPE))
        deferred_dirs = [(directory, None, None, True) for directory in queue]
        yield pa.RecordBatch.from_struct_array(pa.array(deferred_dirs, _ENTRY_TYPE))


def _read_contents(
    batches: Iterator[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    fs, base_path = resolve_filesystem(root)
    schema = pa.schema({"file_path": pa.string(), "file_content": pa.binary()})
    rows, batch_bytes = [], 0
    for path in chain.from_iterable(
        batch["file_path"].to_pylist() for batch in batches
    ):
        try:
            with fs.open_input_file(f"{base_path}/{path}") as stream:
                content = stream.read()
        except FileNotFoundError:
            content = None
        rows.append({"file_path": path, "file_content": content})
        batch_bytes += len(path) + len(content or b"")
        if batch_bytes >= CONTENT_BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)
